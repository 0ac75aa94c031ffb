"""Drop duplicate and redelivered rows across batches and restarts, no matter how late they arrive.

Spark's streaming ``dropDuplicates`` shuffles all duplicates of a key to a single task, keeps an arbitrary row from
a batch, and evicts keys older than the watermark. Here each batch is first deduplicated map-side and then checked
against only those partitions of a key table that could contain its keys.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, shiftright, unix_seconds

from streamlens.functions.ticks import HOUR, floor_to
from streamlens.operators.skew import is_broadcastable
from streamlens.sources.keyed import KeyedTable
from streamlens.streaming.job import BatchHandler, Job, cached

POST_SHARDS = 64
_ID_RANGE_BITS = 24


def post_shard() -> Column:
    """Assign ranges of ``post_id`` to shards round-robin.

    Increasing ids touch few shards, and the shard count stays bounded for scattered ids.
    """
    return pmod(shiftright("post_id", _ID_RANGE_BITS), lit(POST_SHARDS))


class SeenKeyStore:
    """A persistent store of the keys of all rows delivered so far. Keys never expire."""

    def __init__(self, job: Job, keys: dict[str, Column], shard: Column) -> None:
        schema = ", ".join(f"{name} bigint" for name in keys)
        self._keys = keys
        self._table = KeyedTable(
            job.spark, f"{job.checkpoint}/seen", schema, list(keys), shard
        )

    @classmethod
    def posts(cls, job: Job) -> SeenKeyStore:
        """Create a store keyed by post id alone, since a redelivered post has a different arrival time."""
        return cls(job, {"post_id": col("post_id")}, post_shard())

    @classmethod
    def copies(cls, job: Job, key: str) -> SeenKeyStore:
        """Create a store for deduplicating by ``key``. Duplicates share an arrival time, so only that hour is read."""
        keys = {"arrival_second": unix_seconds("arrival_ts"), key: col(key)}
        return cls(job, keys, floor_to(col("arrival_second"), HOUR))

    def repeats(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Return the keys in this batch that were already seen in an earlier batch."""
        return self._table.read(
            before=batch_id, keys=df.withColumns(self._keys).select(*self._keys)
        )

    def admit(
        self, df: DataFrame, batch_id: int, repeats: DataFrame | None = None
    ) -> DataFrame:
        """Record a batch's keys and return the rows not seen in earlier batches. ``df`` must have one row per key.

        Unless ``repeats`` is provided, every action on the result reruns the :meth:`repeats` lookup.
        """
        keyed_df = df.withColumns(self._keys)
        key_cols = list(self._keys)
        new_df = keyed_df.join(
            self.repeats(df, batch_id) if repeats is None else repeats,
            key_cols,
            "left_anti",
        )
        self._table.upsert(new_df.dropna(subset=key_cols), batch_id)
        return new_df.select(df.columns)


@contextmanager
def _cached_duplicate_keys(repeats: DataFrame) -> Iterator[DataFrame]:
    """Cache a batch's duplicate keys for reuse in joins. Usually there are none, and Spark optimizes the joins away."""
    if not repeats.inputFiles():
        yield repeats
        return
    with cached(repeats):
        if not repeats.count():
            yield repeats.limit(0)
        else:
            # Cached keys are compressed, so Spark would underestimate their size when choosing a join strategy.
            yield repeats.hint("broadcast" if is_broadcastable(repeats) else "merge")


def with_deduplication(job: Job, key: str, handler: BatchHandler) -> BatchHandler:
    """Wrap a batch handler to deduplicate its input by ``key``. The handler may read its batch multiple times."""
    store = SeenKeyStore.copies(job, key)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df.distinct()) as df, _cached_duplicate_keys(
            store.repeats(df, batch_id)
        ) as duplicate_keys:
            handler(store.admit(df, batch_id, duplicate_keys), batch_id)

    return process_batch
