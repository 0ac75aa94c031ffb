"""Reports on errors, alarms and outages in a stored access log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamlens.operators import health, impact, traffic
from streamlens.operators.parsing import well_formed_lines
from streamlens.operators.windows import arrival_ticks
from streamlens.sources.tables import read_table

SWEPT_RATIO_PERCENTS = (10, 25, 50, 100)
SWEPT_COOLDOWNS = (300, 1800, 3600)


def error_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the streaming error monitor's per-second output in batch mode."""
    return health.timeline(read_table(spark, folder, "access_log"))


def incident_report(spark: SparkSession, folder: str) -> DataFrame:
    """Group consecutive threshold breaches into incidents, each with its peak and the alarms it raised."""
    return health.incidents(read_table(spark, folder, "access_log"))


def tenant_health(spark: SparkSession, folder: str) -> DataFrame:
    """Return each tenant's health status per minute across all its sites, including minutes with no traffic."""
    return health.tenant_verdicts(
        read_table(spark, folder, "access_log"), read_table(spark, folder, "sites")
    )


def stall_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each site's stall warning periods. A ``total`` of 0 means the window was actually empty."""
    log_df = read_table(spark, folder, "access_log")
    return health.detect_stalls(
        health.status_panes(log_df, ["site"]), ["site"], arrival_ticks(log_df, 1)
    )


def alarm_failing_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten URLs with the most failures in the window that triggered each alarm."""
    log_df = read_table(spark, folder, "access_log")
    return impact.failing_urls(well_formed_lines(log_df), health.alarm_ticks(log_df))


def alarm_session_impact(spark: SparkSession, folder: str) -> DataFrame:
    """For each alarm, count the sessions affected by its errors and those that ended on one of them."""
    log_df = read_table(spark, folder, "access_log")
    return impact.session_impact(well_formed_lines(log_df), health.alarm_ticks(log_df))


def alarm_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Count the alarms each site would have raised under different ratio thresholds and cooldowns."""
    return health.sweep_thresholds(
        read_table(spark, folder, "access_log"), SWEPT_RATIO_PERCENTS, SWEPT_COOLDOWNS
    )


def error_budget_burns(spark: SparkSession, folder: str) -> DataFrame:
    """Find when each site's error rate put a 99.9% SLO at risk, which the ratio alarm is too coarse to detect."""
    return health.detect_budget_burns(read_table(spark, folder, "access_log"))


def site_silences(spark: SparkSession, folder: str) -> DataFrame:
    """Detect outages as gaps of over 30 seconds in a site's log, including registered sites with no traffic."""
    return traffic.find_silent_periods(
        read_table(spark, folder, "access_log"), read_table(spark, folder, "sites")
    )


def traffic_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Detect minutes in which a site's traffic spiked or dropped relative to the previous 30 minutes."""
    return traffic.detect_anomalies(read_table(spark, folder, "access_log"))
