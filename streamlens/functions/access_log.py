"""Column expressions for parsing access-log lines in the combined log format.

Only :func:`is_well_formed` evaluates the full regex. In a well-formed line, the last six quotes
always delimit request, referrer and agent, so fields are extracted with substring searches. That is
about twice as fast as one regex capture per field, and Spark prunes the fields a query doesn't read.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    count_if,
    get,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract,
    rtrim,
    size,
    split,
    substring,
    substring_index,
    translate,
    try_to_timestamp,
    when,
)

# The combined log format: ip, ident, auth_user, [time], "request", status, bytes, "referrer", "agent".
COMBINED_FORMAT = r'\A\S+ \S+ \S+ \[[^\]]+\] "[^"]*" \d{3} (?:\d+|-) "[^"]*" "[^"]*"\z'
TIME_FIELD = r"\A\S+ \S+ \S+ \[(\d\d/[A-Z][a-z]{2}/\d{4}:\d\d:\d\d:\d\d [+-]\d{4})\]"
TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"

# Placeholders: a field without a value, a missing part of a request, and any field of a malformed line.
MISSING_VALUE = "-"
BAD_REQUEST = "[error]"
MALFORMED = "error"


def is_well_formed(line: Column) -> Column:
    """Check whether the entire line matches the combined log format; false for null."""
    return line.isNotNull() & line.rlike(COMBINED_FORMAT)


def log_fields(line: Column) -> dict[str, Column]:
    """Extract the typed fields of a well-formed line, except its timestamp. All are null for a null line."""

    def get_token(text: Column, position: int) -> Column:
        return substring_index(substring_index(text, " ", position), " ", -1)

    def extract_after_quote(position_from_end: int) -> Column:
        return substring_index(substring_index(line, '"', -position_from_end), '"', 1)

    status_and_bytes = extract_after_quote(5)
    return {
        "ip": substring_index(line, " ", 1),
        "ident": get_token(line, 2),
        "auth_user": get_token(line, 3),
        "request": extract_after_quote(6),
        "status": substring(status_and_bytes, 2, 3).try_cast("int"),
        "bytes": nullif(get_token(status_and_bytes, 3), lit(MISSING_VALUE)).try_cast(
            "bigint"
        ),
        "referrer": extract_after_quote(4),
        "agent": extract_after_quote(2),
    }


def event_time(line: Column) -> Column:
    """Parse the timestamp of a well-formed line; null if it has a different format or is invalid."""
    return try_to_timestamp(regexp_extract(line, TIME_FIELD, 1), lit(TIME_FORMAT))


def split_request(request: Column) -> Column:
    """Split the request on single spaces after trimming trailing ones. Empty parts are preserved."""
    return split(rtrim(request), " ")


def request_url(request: Column) -> Column:
    """Extract the URL leniently: take the second part of the request, regardless of the part count."""
    return coalesce(get(split_request(request), 1), lit(BAD_REQUEST))


def strict_request_parts(parts: Column) -> dict[str, Column]:
    """Return the method, URL and protocol of a request with exactly three parts; otherwise placeholders."""
    is_complete = size(parts) == 3
    return {
        name: when(is_complete, get(parts, index)).otherwise(BAD_REQUEST)
        for index, name in enumerate(("method", "strict_url", "protocol"))
    }


def url_path(url: Column) -> Column:
    """Strip the query string from a URL."""
    return substring_index(url, "?", 1)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only, which is how host names are compared."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def referrer_host(referrer: Column) -> Column:
    """Extract the lowercased host after a referrer's first ``://``; empty if there is none."""
    return ascii_lower(regexp_extract(referrer, r"://([^/?#:]*)", 1))


def is_success(status: Column) -> Column:
    """Check whether a status is 2xx."""
    return status.between(200, 299)


def is_failure(status: Column) -> Column:
    """Check whether a status is 5xx. Client errors do not count as server failures."""
    return status.between(500, 599)


def status_class(status: Column) -> Column:
    """Classify a status as ``Success`` (2xx), ``Failure`` (5xx) or ``Other`` (anything else, including null)."""
    return (
        when(is_success(status), "Success")
        .when(is_failure(status), "Failure")
        .otherwise("Other")
    )


def outcome_counts(status: Column) -> list[Column]:
    """Return aggregate expressions for the ``success`` and ``failure`` counts."""
    return [
        count_if(is_success(status)).alias("success"),
        count_if(is_failure(status)).alias("failure"),
    ]


def summable_bytes() -> Column:
    """Cast ``bytes`` to decimal so that sums don't overflow, treating null as 0."""
    return coalesce("bytes", lit(0)).cast("decimal(19, 0)")


def as_byte_total(total: Column) -> Column:
    """Cast a sum of :func:`summable_bytes` to bigint ``total_bytes``. Overflow yields null instead of failing a report."""
    return total.try_cast("bigint").alias("total_bytes")
