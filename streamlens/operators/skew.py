"""Data skew mitigation: distribute hot keys across multiple tasks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    lit,
    octet_length,
    pmod,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from streamlens.sources.scratch import materialize

NUM_SALTS = 1024
BROADCAST_BYTES = 4 << 20


def deterministic_salt(spread: str, num_salts: int = NUM_SALTS) -> Column:
    """Hash column ``spread`` to a salt in ``[0, num_salts)`` that is stable across task retries."""
    return pmod(xxhash64(spread), lit(num_salts))


def with_range_slice(df: DataFrame, *order: Column | str) -> DataFrame:
    """Range-partition by ``order`` into roughly equal partitions and add the partition ID as ``slice``.

    A key's rows can then be sorted within each slice, leaving only one summary per slice to sort per key. A unique
    sort key spreads even a burst at one timestamp. Range boundaries are sampled, so the result is materialized to
    keep them stable.
    """
    return materialize(
        df.repartitionByRange(*order).withColumn("slice", spark_partition_id()),
        "slices",
    )


def salted_left_join(
    df: DataFrame, table: DataFrame, *, by: str, spread: str
) -> DataFrame:
    """Left-join ``df`` to a lookup table with one row per key, salting the join key to handle skew.

    Only the key and salt pairs present in ``df`` are looked up, so the table is not replicated for every salt.
    """
    salted = df.withColumn("salt", deterministic_salt(spread))
    salted_lookup = salted.select(by, "salt").distinct().join(table, by)
    return salted.join(salted_lookup, [by, "salt"], "left").drop("salt")


def is_broadcastable(table: DataFrame) -> bool:
    """Return whether a materialized table is small enough to broadcast, based on its size as JSON."""
    return (
        table.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    ) <= BROADCAST_BYTES


def broadcast_or_salted_join(
    df: DataFrame, table: DataFrame, *, by: str, spread: str
) -> DataFrame:
    """Left-join a materialized table: broadcast it if small to avoid a shuffle, else use :func:`salted_left_join`."""
    if is_broadcastable(table):
        return df.join(broadcast(table), by, "left")
    return salted_left_join(df, table, by=by, spread=spread)


def split_by_changed_keys(
    df: DataFrame, changes: DataFrame, *, by: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose key may be in the materialized ``changes`` and the rest.

    If there are too many keys to broadcast, all rows go to the first DataFrame. Column ``by`` must not be null.
    """
    changed_keys = changes.select(by).distinct()
    if not is_broadcastable(changed_keys):
        return df, df.limit(0)
    return df.join(broadcast(changed_keys), by, "left_semi"), df.join(
        broadcast(changed_keys), by, "left_anti"
    )


def with_group_aggregate(
    df: DataFrame,
    output_col: str,
    agg_func: Callable[[Column | str], Column],
    value: Column | str,
    *,
    by: str,
    spread: str,
) -> DataFrame:
    """Add ``output_col``: the sum, minimum or maximum of ``value`` over each row's group. ``by`` must not be null.

    A window function would send the whole group to one task. So would a join with its aggregate, which
    Spark's skew join optimization does not split. Instead, the group is salted by column ``spread``, only one
    partial aggregate per salt is merged in a single task, and the result is joined back on key and salt.
    """
    salted = df.withColumn("salt", deterministic_salt(spread))
    partial_aggs = salted.groupBy(by, "salt").agg(agg_func(value).alias(output_col))
    totals = partial_aggs.withColumn(
        output_col, agg_func(output_col).over(Window.partitionBy(by))
    )
    return salted.join(totals, [by, "salt"]).drop("salt")
