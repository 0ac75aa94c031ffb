"""Strict decoding of the JSON messages on the raw post feed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    from_json,
    get,
    lit,
    schema_of_variant,
    size,
    try_to_timestamp,
    when,
    xxhash64,
)

# Variants preserve each value's JSON type, so that "7" and 7.0 are not coerced to the integer 7.
MESSAGE_SCHEMA = (
    "struct<id: variant, created_at: variant, text: variant, lang: variant,"
    " user: struct<id: variant>, delete: struct<id: variant>, limit: struct<missed: variant>, _seal: variant>"
)
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
JSON_WHITE_SPACE = " \t\r\n"
TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ssX"


def parse_with_sentinel(payload: Column) -> Column:
    """Parse ``[payload, sentinel]``; use :func:`extract_message` to get the message.

    Spark's parser ignores anything after the first JSON value. The sentinel, which holds the payload's
    hash, is parsed as the second of two elements only if the payload is exactly one value.
    """
    wrapped = concat(
        lit("["),
        payload,
        lit(',{"_seal":'),
        xxhash64(payload).cast("string"),
        lit("}]"),
    )
    return from_json(wrapped, f"array<{MESSAGE_SCHEMA}>", STRICT_JSON)


def extract_message(parsed: Column, payload: Column) -> Column:
    """Return the message struct if the payload is exactly one JSON object, else null."""
    is_valid = (size(parsed) == 2) & (
        json_integer(get(parsed, 1)["_seal"]) == xxhash64(payload)
    )
    return when(is_valid, get(parsed, 0))


def is_keep_alive(payload: Column) -> Column:
    """Check whether a payload is null or contains only whitespace."""
    return payload.isNull() | (btrim(payload, lit(JSON_WHITE_SPACE)) == "")


def json_integer(value: Column) -> Column:
    """Return the value if it is an unquoted integer that fits in a bigint, else null."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def json_string(value: Column) -> Column:
    """Return the decoded value if it is a JSON string, else null."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def json_timestamp(value: Column) -> Column:
    """Return the parsed value if it is a valid timestamp formatted like ``2025-02-28T21:00:05Z``, else null."""
    text = json_string(value)
    return when(
        text.rlike(TIMESTAMP_PATTERN), try_to_timestamp(text, lit(TIMESTAMP_FORMAT))
    )
