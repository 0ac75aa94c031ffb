"""Read plain or compressed log files as report input, or backfill them into a typed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    when,
)

from streamlens.functions.access_log import as_byte_total, event_time, summable_bytes
from streamlens.operators.parsing import parse_lines, with_event_time
from streamlens.sources.sinks import read_result

LOG_TABLE_SCHEMA = (
    "matched boolean, event_ts timestamp, ip string, ident string, auth_user string, request string,"
    " status int, bytes bigint, referrer string, agent string, unmatched_line string, hour_start bigint"
)
UNMATCHED_STATUS = -1


def read_as_access_log(spark: SparkSession, path: str, site: str) -> DataFrame:
    """Read raw web server log files into the access-log table schema.

    Raw logs have no arrival time, so the event time is used instead, falling back to the file's modification
    time. Filter out incorrect timestamps before running a report that emits a row for every tick.
    """
    line = col("value")
    return spark.read.text(path, recursiveFileLookup=True).select(
        monotonically_increasing_id().alias("seq"),
        coalesce(event_time(line), "_metadata.file_modification_time").alias(
            "arrival_ts"
        ),
        lit(site).alias("site"),
        line.alias("line"),
    )


def read_log_files(spark: SparkSession, log_dir: str) -> DataFrame:
    """Read rotated log files partitioned by ``hour_start=<epoch seconds>``, returning one row per ``line``."""
    lines_df = spark.read.text(log_dir)
    hour = col("hour_start") if "hour_start" in lines_df.columns else lit(None)
    return lines_df.select(
        col("value").alias("line"), hour.cast("bigint").alias("hour_start")
    )


def load_log_files(
    spark: SparkSession,
    log_dir: str,
    table_path: str,
    hours: Sequence[int] | None = None,
) -> None:
    """Load the given hours, or all by default. Each hour overwrites its own partition, so the load is idempotent."""
    lines_df = read_log_files(spark, log_dir)
    if hours is not None:
        lines_df = lines_df.filter(col("hour_start").isin(list(hours)))
    df = with_event_time(parse_lines(lines_df)).withColumn(
        "unmatched_line", when(~col("matched"), col("line"))
    )
    writer = df.drop("line", "url").write.partitionBy("hour_start")
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
        table_path
    )


def compute_reconciliation_totals(spark: SparkSession, table_path: str) -> DataFrame:
    """Return a loaded table's line and byte totals by hour and status. Unmatched lines are assigned status -1."""
    df = read_result(spark, table_path, LOG_TABLE_SCHEMA).fillna(
        {"status": UNMATCHED_STATUS}
    )
    return df.groupBy("hour_start", "status").agg(
        count("*").alias("n"), as_byte_total(F.sum(summable_bytes()))
    )
