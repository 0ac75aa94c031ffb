"""Reports on the lines of a stored access log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from streamlens.functions.access_log import ascii_lower, referrer_host, status_class
from streamlens.functions.rows import pushdown_barrier, unpivot_values
from streamlens.operators import parsing, sketches, traffic
from streamlens.operators.ranking import sliding_top_k
from streamlens.operators.windows import sliding_count
from streamlens.sources.request_archive import (
    read_request_records,
    write_request_records,
)
from streamlens.sources.scratch import materialize, scratch_folder
from streamlens.sources.tables import read_requests, read_table

AGENT_REPORT_SQL = """
WITH pages AS (
    SELECT agent, url, count(*) AS requests,
           count_if(status BETWEEN 200 AND 299) AS success,
           count_if(status BETWEEN 500 AND 599) AS failure
    FROM request_records
    GROUP BY agent, url
)
SELECT agent, sum(requests) AS requests, sum(success) AS success, sum(failure) AS failure, count(*) AS urls,
       sum(requests) / (SELECT count(*) FROM request_records) AS share
FROM pages
GROUP BY agent
"""


def log_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Parse lines into typed columns, keeping and flagging malformed ones. ``ts`` falls back to the arrival time."""
    parsed_df = parsing.with_event_time(
        parsing.parse_lines(read_table(spark, folder, "access_log"))
    )
    fields = [
        "ip",
        "ident",
        "auth_user",
        "request",
        "status",
        "bytes",
        "referrer",
        "agent",
    ]
    return parsed_df.select(
        "seq",
        "site",
        "matched",
        coalesce("event_ts", "arrival_ts").alias("ts"),
        *fields,
    )


def request_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each request's method, URL (parsed both strictly and leniently), protocol and status class."""
    return parsing.with_request_parts(read_requests(spark, folder)).select(
        "seq",
        "method",
        "strict_url",
        "protocol",
        "url",
        status_class(col("status")).alias("status_class"),
    )


def log_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report duplicate, malformed, late and clock-skewed log lines per site and hour."""
    return traffic.quality_report(read_table(spark, folder, "access_log"))


def request_archive_report(spark: SparkSession, folder: str) -> DataFrame:
    """Export the log as JSON request records, then query traffic, errors and distinct URLs per user agent."""
    archive_path = scratch_folder(spark, "request-records")
    write_request_records(
        parsing.request_records(read_table(spark, folder, "access_log")), archive_path
    )
    read_request_records(spark, archive_path).createOrReplaceTempView("request_records")
    return spark.sql(AGENT_REPORT_SQL)


def top_referrers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten referrers over a five-minute window that slides every second."""
    requests_df = read_requests(spark, folder).withColumn(
        "referrer", pushdown_barrier(parsing.referrer_or_null())
    )
    return sliding_top_k(requests_df.filter(col("referrer").isNotNull()), "referrer")


def top_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most requested URLs over a five-minute window that slides every second."""
    requests_df = parsing.with_request_parts(read_requests(spark, folder))
    return sliding_top_k(requests_df.withColumn("url", col("strict_url")), "url")


def top_methods_protocols(spark: SparkSession, folder: str) -> DataFrame:
    """Rank request methods and protocol versions over a five-minute window that slides every second."""
    unpivoted_parts = unpivot_values(
        "kind", "name", {"method": col("method"), "protocol": col("protocol")}
    )
    requests_df = parsing.with_request_parts(read_requests(spark, folder))
    return sliding_top_k(
        requests_df.select("arrival_ts", unpivoted_parts), "name", by=["kind"]
    )


def site_top_referrer_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each site's top ten external referrer hosts over a five-minute window that slides every minute."""
    host = col("host")
    requests_df = read_requests(spark, folder).withColumn(
        "host", pushdown_barrier(referrer_host(col("referrer")))
    )
    external_df = requests_df.filter((host != "") & (host != ascii_lower(col("site"))))
    return sliding_top_k(external_df, "host", by=["site"], slide=60).select(
        "site", "tick", "rank", "host", "n"
    )


def status_class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count successful, failed and other requests over a five-minute window that slides every second."""
    parsed_df = parsing.parse_lines(read_table(spark, folder, "access_log"))
    return sliding_count(
        parsed_df.withColumn("status_class", status_class(col("status"))),
        ["status_class"],
    )


def sliding_key_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count sparse events by type over a five-minute window that slides every ten seconds."""
    events_df = read_table(spark, folder, "events").filter(
        col("event_type").isNotNull()
    )
    return sliding_count(events_df, ["event_type"], slide=10, ts="ts")


def client_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Find each IP address's peak five-minute window, to detect request floods and tune rate limits."""
    return traffic.find_peak_windows(read_requests(spark, folder))


def url_status_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report traffic, server errors and not-found responses per site and path."""
    return traffic.path_report(read_requests(spark, folder))


def broken_links(spark: SparkSession, folder: str) -> DataFrame:
    """Report each broken link with its referring page, its visitor count and whether it is internal."""
    return traffic.broken_links(read_requests(spark, folder))


def traffic_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up hourly requests, failures, bytes and distinct visitors per site, per tenant and overall."""
    return traffic.hourly_rollup(
        read_requests(spark, folder), read_table(spark, folder, "sites")
    )


def visitor_summary_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize one visitor sketch per site and hour, then estimate distinct visitors from the sketches alone."""
    sketches_df = materialize(
        sketches.hourly_visitor_summaries(read_requests(spark, folder)),
        "visitor-summaries",
    )
    return sketches.combine_visitor_summaries(
        sketches_df, read_table(spark, folder, "sites")
    )


def approx_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate arrival delay quantiles per site, to tune the allowed lateness of streaming windows."""
    return sketches.estimate_delay_quantiles(
        parsing.filter_timestamped_lines(read_table(spark, folder, "access_log"))
    )
