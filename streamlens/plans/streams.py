"""Reports that replay an entire stored table through a streaming job and read back its output.

Each run uses new output and checkpoint locations in the shared scratch folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, unix_micros

from streamlens.functions.ticks import MICROS_PER_SECOND
from streamlens.sources.archives import read_post_archive, read_text_batches
from streamlens.sources.request_archive import read_request_records
from streamlens.sources.scratch import scratch_folder
from streamlens.sources.sinks import SnapshotTable, read_result
from streamlens.sources.tables import table_path
from streamlens.streaming import (
    alarms,
    capture,
    dashboard,
    feed,
    ingest,
    matching,
    outages,
    posts,
    rankings,
    session_store,
    sessions,
    traffic,
    watchdog,
)
from streamlens.streaming.job import Run
from streamlens.streaming.replay import replay_table

LIVE_ENTRY_PAGES_SQL = """
SELECT clickstream[0] AS entry_url, count(*) AS sessions, sum(session_length) AS requests,
       sum(statuses.error) AS errors
FROM sessionData
GROUP BY entry_url
"""


def top_referrers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten referrers over a five-minute sliding window, as emitted every second."""
    output_path = replay_table(spark, folder, "access_log", rankings.run_top_referrers)
    return read_result(spark, output_path, rankings.TOP_REFERRERS_SCHEMA)


def top_urls_job(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most requested URLs over a five-minute sliding window, as emitted every second."""
    output_path = replay_table(
        spark, folder, "access_log", rankings.run_top_request_parts
    )
    return read_result(
        spark, output_path, rankings.TOP_REQUEST_PARTS_SCHEMA
    ).withColumnRenamed("name", "url")


def trending_terms_job(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten hashtags and long words over a five-minute sliding window, as emitted every ten seconds."""
    output_path = replay_table(spark, folder, "posts", rankings.run_trending_terms)
    return read_result(spark, output_path, rankings.TRENDING_TERMS_SCHEMA)


def error_alarm_job(spark: SparkSession, folder: str) -> DataFrame:
    """Return the error monitor's totals, action and stall flag for each second."""
    return read_result(
        spark,
        replay_table(spark, folder, "access_log", alarms.run_error_alarm),
        alarms.ERROR_TIMELINE_SCHEMA,
    )


def outage_monitor_job(
    spark: SparkSession, folder: str, *, silence: int = 30
) -> DataFrame:
    """Return the monitor's output for each second of an outage, up to ten minutes after the log ends."""
    output_path = replay_table(spark, folder, "access_log", outages.run_outage_monitor)
    timeline_df = read_result(spark, output_path, outages.OUTAGE_TIMELINE_SCHEMA).drop(
        "changed_at"
    )
    return timeline_df.filter(
        (col("tick") - silence) * MICROS_PER_SECOND > unix_micros("last_arrival")
    )


def site_alarms(spark: SparkSession, folder: str) -> DataFrame:
    """Return the alarms raised for each site, with an independent cooldown per site."""
    return read_result(
        spark,
        replay_table(spark, folder, "access_log", alarms.run_site_alarms),
        alarms.SITE_ALARMS_SCHEMA,
    )


def live_stall_watchdog(
    spark: SparkSession, folder: str, *, patience: float = 1.0
) -> DataFrame:
    """Monitor the log stream until it is idle for ``patience`` seconds, and return each site's stall warning."""
    work_dir = scratch_folder(spark, "watchdog")
    source_path = table_path(folder, "access_log")
    job = watchdog.run_stall_watchdog(
        spark,
        source_path,
        f"{work_dir}/output",
        f"{work_dir}/checkpoint",
        Run(interval=patience / 4),
        patience=patience,
    )
    job.wait(until=lambda: watchdog.is_idle_for(job, patience))
    return read_result(spark, f"{work_dir}/output", watchdog.FEED_EVENTS_SCHEMA)


def log_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Return one dashboard row per minute with totals, health, top referrer and active sessions."""
    return read_result(
        spark,
        replay_table(spark, folder, "access_log", dashboard.run_dashboard),
        dashboard.DASHBOARD_SCHEMA,
    )


def approx_window_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Count requests and estimate distinct visitors over a five-minute window that slides every ten seconds."""
    output_path = replay_table(spark, folder, "access_log", traffic.run_window_visitors)
    return read_result(spark, output_path, traffic.WINDOW_VISITORS_SCHEMA)


def event_time_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count lines per status class in event-time sliding windows, dropping those more than a minute late."""
    output_path = replay_table(
        spark, folder, "access_log", traffic.run_event_time_status_counts
    )
    return read_result(spark, f"{output_path}/counts", traffic.STATUS_COUNTS_SCHEMA)


def late_traffic_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Return traffic per site and event-time minute, including all late-arriving lines."""
    output_path = replay_table(spark, folder, "access_log", traffic.run_minute_traffic)
    return traffic.read_minute_traffic(spark, output_path)


def request_export_job(spark: SparkSession, folder: str) -> DataFrame:
    """Return the URL, status and user agent records exported as JSON."""
    return read_request_records(
        spark, replay_table(spark, folder, "access_log", ingest.run_request_export)
    )


def log_table_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct line's ingestion outcome: stored in the request table, or quarantined with a reason."""
    output_path = replay_table(spark, folder, "access_log", ingest.run_log_ingest)
    stored_df = read_result(
        spark, f"{output_path}/requests", ingest.REQUEST_TABLE_SCHEMA
    ).withColumn("outcome", lit("stored"))
    quarantined_df = read_result(
        spark, f"{output_path}/quarantine", ingest.LINE_QUARANTINE_SCHEMA
    )
    outcomes_df = stored_df.unionByName(quarantined_df, allowMissingColumns=True)
    return outcomes_df.select(
        "seq", "site", "outcome", "event_ts", "ip", "url", "status"
    )


def post_feed_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the typed post records decoded from the raw feed."""
    output_path = replay_table(spark, folder, "post_feed", feed.run_feed_ingest)
    return read_result(spark, f"{output_path}/posts", feed.FEED_POSTS_SCHEMA)


def post_store_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current posts after applying all updates and deletes from the feed."""
    return feed.read_post_store(
        spark, replay_table(spark, folder, "post_feed", feed.run_post_store)
    )


def post_feed_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Count posts, deletes, rejected records and withheld posts in the raw feed per minute."""
    return read_result(
        spark,
        replay_table(spark, folder, "post_feed", feed.run_feed_monitor),
        feed.FEED_MINUTES_SCHEMA,
    )


def session_tracking_job(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sessions that are active at the end of the log."""
    return SnapshotTable(
        spark, replay_table(spark, folder, "access_log", sessions.run_session_tracking)
    ).latest()


def session_expiry_job(spark: SparkSession, folder: str) -> DataFrame:
    """Return expired and active sessions as of 15 minutes after the log ends."""
    output_path = replay_table(spark, folder, "access_log", sessions.run_session_expiry)
    return sessions.read_session_lifetimes(spark, output_path)


def session_adhoc_sql(
    spark: SparkSession, folder: str, *, sql: str = LIVE_ENTRY_PAGES_SQL
) -> DataFrame:
    """Query the active sessions after each batch and return the last result. Defaults to an entry page summary."""
    output_path = replay_table(
        spark,
        folder,
        "access_log",
        sessions.run_session_tracking,
        sql=sql,
        drop_malformed=True,
    )
    return SnapshotTable(spark, output_path).latest()


def session_update_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return the session state changelog, with one update per active IP address every ten seconds."""
    output_path = replay_table(
        spark, folder, "access_log", sessions.run_session_updates
    )
    return read_result(spark, output_path, sessions.SESSION_UPDATES_SCHEMA)


def session_store_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest session for each IP address, using the saved sessions as the initial state."""
    saved_sessions_path = table_path(folder, "saved_sessions")
    output_path = replay_table(
        spark,
        folder,
        "access_log",
        session_store.run_session_store,
        saved_sessions=saved_sessions_path,
    )
    return session_store.read_session_store(spark, output_path)


def event_time_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize requests by event time, per site and IP address."""
    output_path = replay_table(
        spark, folder, "access_log", sessions.run_event_time_sessions
    )
    return read_result(
        spark, f"{output_path}/sessions", sessions.EVENT_TIME_SESSIONS_SCHEMA
    )


def failed_request_retries(spark: SparkSession, folder: str) -> DataFrame:
    """Return every server error with the visitor's successful retry, if one occurred within five minutes."""
    return read_result(
        spark,
        replay_table(spark, folder, "access_log", matching.run_retry_matching),
        matching.RETRIES_SCHEMA,
    )


def post_link_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Report requests to a linked page in the five minutes before and after each post."""
    log_path = table_path(folder, "access_log")
    output_path = replay_table(
        spark, folder, "posts", matching.run_link_traffic, log_source=log_path
    )
    return read_result(spark, output_path, matching.LINK_TRAFFIC_SCHEMA)


def post_length_job(spark: SparkSession, folder: str) -> DataFrame:
    """Return the running post count and maximum length after each second that has posts."""
    return read_result(
        spark,
        replay_table(spark, folder, "posts", posts.run_post_lengths),
        posts.POST_LENGTHS_SCHEMA,
    )


def post_length_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """Return the running post count, mean length and maximum length per language and minute."""
    return read_result(
        spark,
        replay_table(spark, folder, "posts", posts.run_language_lengths),
        posts.LANGUAGE_LENGTHS_SCHEMA,
    )


def post_capture_job(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lines written in one-second batches until more than 1,000 posts were captured."""
    return capture.read_capture(
        spark, replay_table(spark, folder, "posts", capture.run_post_capture)
    )


def post_text_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lines of the text archive, which is partitioned into ten-minute intervals."""
    return read_text_batches(
        spark, replay_table(spark, folder, "posts", posts.run_text_archive)
    )


def post_json_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Return the JSON archive, deduplicated to the first delivery of each post."""
    return read_post_archive(
        spark, replay_table(spark, folder, "posts", posts.run_json_archive)
    )
