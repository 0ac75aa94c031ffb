"""Skew-resistant helpers for distributed row numbering and pairwise comparison."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    signum,
    xxhash64,
)

from streamlens.operators.skew import broadcast_or_salted_join
from streamlens.sources.scratch import materialize

# Number of low bits that monotonically_increasing_id uses for the row number within a partition.
ROW_BITS = 33


def with_partition_offset(df: DataFrame, size: Column) -> DataFrame:
    """Add ``part_start``, the total ``size`` of all preceding partitions.

    The input must be materialized, with its partition id in ``part``. Only partition totals are sorted and broadcast.
    """
    window = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = df.groupBy("part").agg(F.sum(size).alias("total"))
    offsets = totals.select(
        "part", coalesce(F.sum("total").over(window), lit(0)).alias("part_start")
    )
    return df.join(broadcast(offsets), "part")


def with_position(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add ``position``, the zero-based global row number in the given order, using a distributed sort."""
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn("position", monotonically_increasing_id()),
        "ordered",
    )
    with_offsets = with_partition_offset(
        sorted_df.withColumn("part", shiftright("position", ROW_BITS)), lit(1)
    )
    position = col("part_start") + col("position") % (1 << ROW_BITS)
    return with_offsets.withColumn("position", position).drop("part", "part_start")


def partition_into_tiles(df: DataFrame, *, spread: str, chunk_rows: int) -> DataFrame:
    """Partition each ``bucket`` into bounded-size tiles, sorted so that each tile is contiguous within one partition.

    Skewed buckets are split into chunks by hashing the unique column ``spread``, and each pair of chunks forms a
    ``tile``. ``side`` is -1 or 1 for the two chunks, or 0 when a chunk is paired with itself. Every pair of rows in
    a bucket therefore appears in exactly one tile either on side 0 or on opposite sides.
    """
    chunk_counts = df.groupBy("bucket").agg(
        ceil(count("*") / chunk_rows).alias("chunks")
    )
    skewed_buckets = materialize(
        chunk_counts.filter(col("chunks") > 1), "crowded-buckets"
    )
    num_chunks = coalesce("chunks", lit(1))
    chunk = pmod(xxhash64(spread), num_chunks)
    other_chunk = col("other")
    joined = broadcast_or_salted_join(df, skewed_buckets, by="bucket", spread=spread)
    tiles = joined.withColumn(
        "other", explode(sequence(lit(0), num_chunks - 1))
    ).select(
        *df.columns,
        (least(chunk, other_chunk) * num_chunks + greatest(chunk, other_chunk)).alias(
            "tile"
        ),
        signum(chunk - other_chunk).cast("tinyint").alias("side"),
    )
    # An explicit partition count stops AQE from coalescing partitions that are small but compute-heavy.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return tiles.repartition(num_partitions, "bucket", "tile").sortWithinPartitions(
        "bucket", "tile"
    )


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Assign connected rows in a task their minimum label in place, so one link per row represents all pairs."""
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent_labels := labels[labels], labels):
            labels[:] = parent_labels
