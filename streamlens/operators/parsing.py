"""Parse raw log lines and feed messages into typed rows. Supports both batch and streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, trim, when

from streamlens.functions import feed
from streamlens.functions.access_log import (
    MISSING_VALUE,
    MALFORMED,
    event_time,
    is_well_formed,
    log_fields,
    split_request,
    request_url,
    strict_request_parts,
)
from streamlens.functions.rows import pushdown_barrier
from streamlens.functions.ticks import MICROS_PER_SECOND, micros_between

# A line that arrives more than this many seconds after its event time is late.
ALLOWED_DELAY = 60


def _with_fields(df: DataFrame, line: Column) -> DataFrame:
    fields = log_fields(line)
    return df.withColumns(
        {**fields, "url": when(line.isNotNull(), request_url(fields["request"]))}
    )


def parse_lines(log: DataFrame) -> DataFrame:
    """Add ``matched``, the log fields and ``url`` to every row. Malformed lines get null fields."""
    flagged = log.withColumn("matched", pushdown_barrier(is_well_formed(col("line"))))
    return _with_fields(flagged, when(col("matched"), col("line")))


def well_formed_lines(log: DataFrame) -> DataFrame:
    """Filter to well-formed lines and add their parsed fields and ``url``."""
    return _with_fields(log.filter(is_well_formed(col("line"))), col("line"))


def with_event_time(lines: DataFrame) -> DataFrame:
    """Add ``event_ts`` to parsed lines; it is null if the line is malformed or its timestamp is invalid."""
    return lines.withColumn(
        "event_ts",
        pushdown_barrier(when(col("ip").isNotNull(), event_time(col("line")))),
    )


def filter_timestamped_lines(log: DataFrame) -> DataFrame:
    """Filter to well-formed lines with a valid event time."""
    return with_event_time(well_formed_lines(log)).filter(col("event_ts").isNotNull())


def is_late(allowed_delay: int = ALLOWED_DELAY) -> Column:
    """Return whether a line arrived more than ``allowed_delay`` seconds after its event time."""
    return micros_between("event_ts", "arrival_ts") > allowed_delay * MICROS_PER_SECOND


def with_request_parts(lines: DataFrame) -> DataFrame:
    """Add ``method``, ``strict_url`` and ``protocol`` to well-formed lines."""
    tokenized = lines.withColumn("pieces", split_request(col("request")))
    return tokenized.withColumns(strict_request_parts(col("pieces"))).drop("pieces")


def referrer_or_null() -> Column:
    """Return a parsed line's referrer, or null if it is empty or missing."""
    return when(~col("referrer").isin("", MISSING_VALUE), col("referrer"))


def request_records(log: DataFrame, *extra_cols: Column) -> DataFrame:
    """Return one ``(url, status, agent)`` record per row, with placeholders for malformed lines."""
    return parse_lines(log).select(
        coalesce("url", lit(MALFORMED)).alias("url"),
        coalesce("status", lit(0)).alias("status"),
        coalesce("agent", lit(MALFORMED)).alias("agent"),
        *extra_cols,
    )


def validate_lines(log: DataFrame) -> DataFrame:
    """Parse every row and add its ``outcome``: ``blank``, ``malformed``, ``bad_time`` or ``stored``."""
    outcome = (
        when(col("line").isNull() | (trim("line") == ""), "blank")
        .when(~col("matched"), "malformed")
        .when(col("event_ts").isNull(), "bad_time")
        .otherwise("stored")
    )
    return with_event_time(parse_lines(log)).withColumn("outcome", outcome)


def decode_feed(messages: DataFrame) -> DataFrame:
    """Add each feed message's ``kind`` and typed fields.

    The kind is ``blank``, ``broken``, ``post``, ``delete``, ``limit`` or ``unknown``. ``post_id`` identifies
    the created or deleted post, and ``missed`` is the count reported by a limit notice.
    """
    payload = col("payload")
    message = col("message")
    decoded = (
        messages.withColumn(
            "parsed", pushdown_barrier(feed.parse_with_sentinel(payload))
        )
        .withColumn(
            "message", pushdown_barrier(feed.extract_message(col("parsed"), payload))
        )
        .withColumns(
            {
                "post_id": feed.json_integer(message["id"]),
                "withdrawn_id": feed.json_integer(message["delete"]["id"]),
                "missed": feed.json_integer(message["limit"]["missed"]),
                "created_at": feed.json_timestamp(message["created_at"]),
                "author_id": feed.json_integer(message["user"]["id"]),
                "lang": feed.json_string(message["lang"]),
                "text": feed.json_string(message["text"]),
            }
        )
    )
    kind = (
        when(feed.is_keep_alive(payload), "blank")
        .when(message.isNull(), "broken")
        .when(col("post_id").isNotNull(), "post")
        .when(col("withdrawn_id").isNotNull(), "delete")
        .when(col("missed").isNotNull(), "limit")
        .otherwise("unknown")
    )
    return (
        decoded.withColumn("kind", kind)
        .withColumn("post_id", coalesce("post_id", "withdrawn_id"))
        .withColumn("missed", when(col("kind") == "limit", col("missed")))
        .drop("parsed", "message", "withdrawn_id")
    )
