"""Cluster sessions into behavioural segments."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    lit,
    log1p,
    stddev_pop,
)

from streamlens.functions.access_log import is_failure
from streamlens.functions.ticks import MINUTE, bucket_start
from streamlens.operators.sessions import SESSION_GAP, duration_seconds, number_sessions
from streamlens.operators.windows import sum_aggregates
from streamlens.sources.scratch import materialize

FEATURES = ("log_length", "log_duration", "error_share", "variety")
# A feature with a standard deviation below this is constant apart from floating-point error.
MIN_STDDEV = 1e-12


def session_features(log: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Return one row per session with its length, duration, server error rate and distinct URL ratio."""
    time_bounds = [
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    ]
    aggregates = [*time_bounds, *sum_aggregates(["session_length", "errors"])]
    visits = log.groupBy(
        "ip", bucket_start("arrival_ts", min(MINUTE, gap)).alias("slice"), "url"
    ).agg(
        F.min("arrival_ts").alias("first_ts"),
        F.max("arrival_ts").alias("last_ts"),
        count("*").alias("session_length"),
        count_if(is_failure(col("status"))).alias("errors"),
    )
    visits = materialize(visits, "visits")
    # Sessionize one row per IP and minute, then include the minute in the join key to avoid skew from hot IPs.
    slices = number_sessions(
        visits.groupBy("ip", "slice").agg(*time_bounds), gap=gap
    ).select("ip", "slice", "session")
    per_url = (
        visits.join(slices, ["ip", "slice"])
        .groupBy("ip", "session", "url")
        .agg(*aggregates)
    )
    sessions = per_url.groupBy("ip", "session").agg(
        *aggregates, count("*").alias("urls")
    )
    length = col("session_length")
    features = (
        F.log(length),
        log1p(duration_seconds()),
        col("errors") / length,
        col("urls") / length,
    )
    return sessions.select(
        "ip",
        "first_ts",
        length,
        *[expr.alias(name) for name, expr in zip(FEATURES, features)],
    )


def segment_sessions(
    log: DataFrame, k: int = 5, seed: int = 1, gap: int = SESSION_GAP
) -> DataFrame:
    """Assign each session a ``segment`` using k-means on standardized features."""
    sessions = materialize(session_features(log, gap), "session-features")
    feature_stats = sessions.agg(
        *[array(avg(name), stddev_pop(name)) for name in FEATURES]
    ).first()
    scaled_features = [
        (col(name) - mean) / stddev
        for name, (mean, stddev) in zip(FEATURES, feature_stats)
        if (stddev or 0) > MIN_STDDEV
    ]
    if scaled_features:
        points = sessions.withColumn(
            "features", array_to_vector(array(*scaled_features))
        )
        segmented = (
            KMeans(k=k, seed=seed, maxIter=40, tol=0.01, predictionCol="segment")
            .fit(points)
            .transform(points)
        )
    else:
        segmented = sessions.withColumn("segment", lit(0))
    return segmented.select("ip", "first_ts", "session_length", "segment")
