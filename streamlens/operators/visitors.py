"""Visitor analytics: referrer attribution, behaviour profiles and identity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    when,
)

from streamlens.functions.access_log import MISSING_VALUE, is_failure, referrer_host
from streamlens.functions.ticks import MICROS_PER_SECOND, bucket_start, micros_between
from streamlens.operators.graphs import connected_components
from streamlens.operators.sessions import SESSION_GAP, number_sessions, session_totals
from streamlens.operators.skew import with_group_aggregate
from streamlens.sources.scratch import materialize

NO_HOST = "(none)"
# An IP with more accounts than this is treated as a shared gateway rather than a single visitor.
GATEWAY_ACCOUNT_THRESHOLD = 20


def referrer_quality(lines: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Attribute each session to the referrer host of its first line and aggregate session metrics per host."""
    sessions = session_totals(
        lines,
        gap,
        entry=(F.min(struct("arrival_ts", "seq", "referrer")), F.min("entry")),
        failed=(bool_or(is_failure(col("status"))), bool_or("failed")),
    )
    attributed = sessions.withColumn(
        "host", referrer_host(col("entry.referrer"))
    ).replace("", NO_HOST, "host")
    return attributed.groupBy("host").agg(
        count("*").alias("sessions"),
        count_if(col("session_length") == 1).alias("bounces"),
        count_if("failed").alias("with_errors"),
        avg("session_length").alias("mean_length"),
    )


def profiles(lines: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Return one row per IP with its session statistics, active time and most frequent user agent."""
    activity = materialize(
        lines.groupBy(
            "ip", "site", "agent", bucket_start("arrival_ts", gap).alias("bucket")
        ).agg(
            count("*").alias("n"),
            F.min("arrival_ts").alias("first_ts"),
            F.max("arrival_ts").alias("last_ts"),
        ),
        "activity",
    )
    merge_aggs = [
        F.sum("n").alias("n"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    ]
    parts = activity.groupBy("ip", "bucket").agg(*merge_aggs)
    sessions = number_sessions(parts, gap=gap).groupBy("ip", "session").agg(*merge_aggs)
    session_stats = sessions.groupBy("ip").agg(
        count("*").alias("sessions"),
        F.sum("n").alias("requests"),
        F.max("n").alias("longest_session"),
        (F.sum(micros_between("first_ts", "last_ts")) / MICROS_PER_SECOND).alias(
            "active_seconds"
        ),
        F.max("last_ts").alias("last_ts"),
    )
    site_counts = activity.groupBy("ip").agg(count_distinct("site").alias("sites"))
    agent_counts = activity.groupBy("ip", "agent").agg(F.sum("n").alias("n"))
    top_agents = agent_counts.groupBy("ip").agg(
        F.min(struct(-col("n"), "agent"))["agent"].alias("top_agent")
    )
    return (
        session_stats.join(site_counts, "ip")
        .join(top_agents, "ip")
        .select(
            "ip",
            "sessions",
            "requests",
            "sites",
            "longest_session",
            "active_seconds",
            "last_ts",
            "top_agent",
        )
    )


def stitch_visitors(
    lines: DataFrame, gateway_threshold: int = GATEWAY_ACCOUNT_THRESHOLD
) -> DataFrame:
    """Assign one ``visitor`` ID to non-gateway IPs that share accounts, directly or transitively."""
    account = when(col("auth_user") != MISSING_VALUE, col("auth_user"))
    logins = materialize(
        lines.select("ip", account.alias("account")).distinct(), "logins"
    )
    addresses = materialize(
        logins.groupBy("ip").agg(count("account").alias("accounts")), "addresses"
    )
    gateways = addresses.filter(col("accounts") > gateway_threshold)
    non_gateway_logins = logins.filter(col("account").isNotNull()).join(
        gateways, "ip", "left_anti"
    )
    # Linking each IP to its account's minimum IP connects them all without generating every pair.
    edges = with_group_aggregate(
        non_gateway_logins, "anchor", F.min, "ip", by="account", spread="ip"
    )
    components = connected_components(edges, "ip", "anchor")
    return addresses.join(
        components.withColumnRenamed("node", "ip"), "ip", "left"
    ).select(
        "ip",
        "accounts",
        coalesce("component", "ip").alias("visitor"),
        coalesce("size", lit(1)).alias("addresses"),
    )
