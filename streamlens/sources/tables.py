"""Schemas and readers for the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamlens.operators.parsing import well_formed_lines

SCHEMAS = {
    "access_log": "seq bigint, arrival_ts timestamp, site string, line string",
    "posts": (
        "post_id bigint, arrival_ts timestamp, created_at timestamp, author_id bigint,"
        " lang string, text string, reply_to_id bigint"
    ),
    "post_feed": "feed_seq bigint, arrival_ts timestamp, payload string",
    "saved_sessions": (
        "ip string, last_seen timestamp, session_length bigint, clickstream array<string>,"
        " statuses struct<success: int, error: int, other: int>"
    ),
    "robot_labels": "ip string, is_robot boolean, fold int",
    "sites": "site string, tenant string",
    "stop_words": "word string, lang string",
    # Declaring ts as timestamp makes Spark read timezone-naive values as UTC.
    "events": "event_id bigint, ts timestamp, event_type string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` in ``data_dir``, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the input tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the well-formed access log lines with their parsed fields."""
    return well_formed_lines(read_table(spark, data_dir, "access_log"))
