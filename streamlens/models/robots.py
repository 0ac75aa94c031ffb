"""Classify IP addresses as robots or humans from their request behaviour."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, lit, log1p, when

from streamlens.functions.access_log import MISSING_VALUE
from streamlens.functions.ticks import bucket_start
from streamlens.operators.sessions import SESSION_GAP, duration_seconds, number_sessions
from streamlens.operators.windows import sum_aggregates
from streamlens.sources.scratch import materialize

HELD_OUT_FOLD = 0


def _request_indicators() -> dict[str, Column]:
    url = col("url")
    status = col("status")
    agent = col("agent")
    return {
        "no_referrer": col("referrer").isin("", MISSING_VALUE),
        "internal_referrer": col("referrer").contains(col("site")),
        "signed_in": col("auth_user") != MISSING_VALUE,
        "bare_agent": ~agent.contains("("),
        "tool_agent": agent.rlike("(?i)bot|crawl|spider|fetch|scan|http"),
        "head_request": col("request").startswith("HEAD "),
        "old_protocol": col("request").endswith("HTTP/1.0"),
        "robots_file": url == "/robots.txt",
        "has_query": url.contains("?"),
        "cached": status == 304,
        "client_error": status.between(400, 499),
    }


def address_features(log: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Compute each IP address's ``requests`` count and a ``features`` array of volume, timing and request mix."""
    indicators = _request_indicators()
    count_cols = ["requests", *indicators]
    buckets = log.groupBy("ip", bucket_start("arrival_ts", gap)).agg(
        F.min("arrival_ts").alias("first_ts"),
        F.max("arrival_ts").alias("last_ts"),
        count("*").alias("requests"),
        *[count_if(condition).alias(name) for name, condition in indicators.items()],
    )
    sessions = (
        number_sessions(buckets, gap=gap)
        .groupBy("ip", "session")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            *sum_aggregates(count_cols),
        )
    )
    addresses = sessions.groupBy("ip").agg(
        count("*").alias("sessions"),
        F.sum(duration_seconds()).alias("seconds"),
        *sum_aggregates(count_cols),
    )
    requests = col("requests")
    seconds = col("seconds")
    features = array(
        F.log(requests),
        F.log("sessions"),
        log1p(seconds),
        log1p(seconds / requests),
        *[col(name) / requests for name in indicators],
    )
    return addresses.select("ip", "requests", features.alias("features"))


def score_addresses(
    log: DataFrame, labels: DataFrame, held_out_fold: int = HELD_OUT_FOLD
) -> DataFrame:
    """Assign every IP address a robot ``score`` from 0 to 1, training on the labels outside ``held_out_fold``."""
    labelled = labels.filter(col("is_robot").isNotNull())
    held_out = col("fold").eqNullSafe(held_out_fold)
    label = when(~held_out, col("is_robot").cast("double"))
    addresses = (
        address_features(log)
        .join(labelled, "ip", "left")
        .withColumns({"held_out": held_out, "label": label})
    )
    addresses = materialize(addresses, "addresses").withColumn(
        "features", array_to_vector("features")
    )
    training = addresses.filter(col("label").isNotNull())

    num_robots, num_examples = training.agg(
        count_if(col("label") == 1), count("*")
    ).first()
    if num_robots in (0, num_examples):
        # Fitting needs both classes, so fall back to the Laplace-smoothed base rate.
        scored = addresses.withColumn(
            "score", lit((num_robots + 1) / (num_examples + 2))
        )
    else:
        model = LogisticRegression(regParam=0.01, maxIter=30, tol=1e-4).fit(training)
        scored = model.transform(addresses).withColumn(
            "score", vector_to_array("probability")[1]
        )
    return scored.select("ip", "requests", "held_out", "score")
