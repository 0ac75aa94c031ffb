"""Reports on the sessions, navigation paths and visitors in a stored access log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from streamlens.operators import navigation, sessions, visitors
from streamlens.operators.parsing import well_formed_lines
from streamlens.operators.windows import arrival_ticks
from streamlens.sources.scratch import materialize
from streamlens.sources.tables import read_requests, read_table

CHECKOUT_FUNNEL = {"cart": "/cart", "checkout": "/checkout", "done": "/checkout/done"}

LENGTH_PROFILE_SQL = """
SELECT shiftleft(1L, length(bin(session_length)) - 1) AS length_band,
       count(*) AS sessions,
       sum(session_length) AS requests,
       count_if(statuses.error > 0) AS with_errors,
       count_if(size(array_distinct(clickstream)) < size(clickstream)) AS with_revisits,
       avg((unix_micros(last_ts) - unix_micros(first_ts)) / 1e6) AS mean_seconds
FROM sessionData
GROUP BY length_band
"""


def _navigation_graph(spark: SparkSession, folder: str) -> DataFrame:
    return materialize(
        navigation.step_counts(read_requests(spark, folder)), "step-counts"
    )


def session_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return every session, open or closed, with its length, first ten URLs and status counters."""
    sessions_df = sessions.sessionize(
        sessions.lines_with_placeholders(read_table(spark, folder, "access_log"))
    )
    return sessions_df.select(
        "ip",
        "first_ts",
        "last_ts",
        "session_length",
        "clickstream",
        *sessions.STATUS_COUNTERS,
    )


def session_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Return snapshots of the active sessions at 15-minute intervals."""
    log_df = read_table(spark, folder, "access_log")
    snapshots_df = sessions.snapshots(
        well_formed_lines(log_df), arrival_ticks(log_df, 900)
    )
    return snapshots_df.select(
        "as_of",
        "ip",
        "last_ts",
        "session_length",
        "clickstream",
        *sessions.STATUS_COUNTERS,
    )


def live_session_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count active, new and newly expired sessions at ten-second intervals."""
    log_df = read_table(spark, folder, "access_log")
    return sessions.live_counts(well_formed_lines(log_df), arrival_ticks(log_df, 10))


def session_sql_summary(
    spark: SparkSession, folder: str, *, sql: str = LENGTH_PROFILE_SQL
) -> DataFrame:
    """Run a SQL query over all sessions. The default query profiles sessions by length."""
    return sessions.query_sessions(
        sessions.sessionize(read_requests(spark, folder)), sql
    )


def entry_exit_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Report session entries, exits and bounces per URL."""
    return navigation.entries_and_exits(read_requests(spark, folder))


def url_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the navigation graph: URL transitions within sessions, with their frequency and elapsed time."""
    return navigation.transitions(_navigation_graph(spark, folder))


def url_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the PageRank of each URL in the navigation graph."""
    return navigation.url_pagerank(_navigation_graph(spark, folder))


def conversion_chance(spark: SparkSession, folder: str) -> DataFrame:
    """For each URL, compute the probability of completing checkout within ten more clicks."""
    return navigation.conversion_probabilities(
        _navigation_graph(spark, folder), CHECKOUT_FUNNEL["done"]
    )


def top_clickstreams(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most common clickstream prefixes for each length from one to ten clicks."""
    return navigation.top_session_prefixes(
        sessions.sessionize(read_requests(spark, folder))
    )


def frequent_click_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Find URL subsequences, not necessarily contiguous, that occur in at least 1% of sessions."""
    return navigation.frequent_sequences(
        sessions.sessionize(read_requests(spark, folder))
    )


def session_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count the sessions per entry site that reach each funnel stage in order: cart, checkout and completion."""
    depths_df = navigation.funnel_depths(
        read_requests(spark, folder), list(CHECKOUT_FUNNEL.values())
    )
    stage_counts = [
        count_if(col("depth") > index).alias(stage)
        for index, stage in enumerate(CHECKOUT_FUNNEL)
    ]
    return depths_df.groupBy("site").agg(count("*").alias("sessions"), *stage_counts)


def referrer_session_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Compare referrer hosts by session depth, bounces and errors."""
    return visitors.referrer_quality(read_requests(spark, folder))


def visitor_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each IP address across its sessions by visit frequency, duration and user agent."""
    return visitors.profiles(read_requests(spark, folder))


def visitor_stitching(spark: SparkSession, folder: str) -> DataFrame:
    """Stitch IP addresses that share accounts into visitor identities, excluding shared gateways."""
    return visitors.stitch_visitors(read_requests(spark, folder))
