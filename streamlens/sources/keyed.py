"""A Parquet table that supports upserts, sharded so that a batch only touches the partitions containing its keys."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, max_by, struct
from pyspark.sql.types import StructType

from streamlens.sources.files import Files
from streamlens.sources.sinks import VersionCleaner, publish_partitions, read_folders

_CHANGES, _WHOLE = "changes", "whole"


class _ShardFolder(NamedTuple):
    batch_id: int
    whole: bool
    path: str


class KeyedTable:
    """A merge-on-read table that returns the latest row for each key.

    Each batch appends a delta to ``shard=<n>/changes=<batch>``, where ``shard`` is an integer expression over ``key``.
    Only shards that reach ``compact_every`` deltas are compacted, into a ``whole=<batch>`` snapshot. Files are sorted
    by the first key column, so lookups also skip files outside their key range. Writes are not atomic across
    shards: a reader may see an in-progress batch in some shards before others.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        shard: Column,
        compact_every: int = 30,
    ) -> None:
        self._spark = spark
        self._path = path
        self._files = Files(spark, path)
        self.key = list(key)
        self._shard = shard
        self._compact_every = compact_every
        self._schema = StructType.fromDDL(f"{schema}, version bigint")
        self._versions = VersionCleaner(self._files)

    def read(
        self, before: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest row per key, optionally limited to batch IDs below ``before`` and to ``keys``."""
        if keys is None or not self._files.exists(self._path):
            return self._newest(self._folders(None, before).values())
        sort_key = col(self.key[0])
        shards, min_key, max_key = keys.agg(
            collect_set(self._shard), F.min(sort_key), F.max(sort_key)
        ).first()

        def filter_by_keys(df: DataFrame) -> DataFrame:
            return df.filter(sort_key.between(min_key, max_key)).join(
                keys, self.key, "left_semi"
            )

        return self._newest(self._folders(shards, before).values(), filter_by_keys)

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Insert or replace rows. ``df`` must have at most one row per key; missing columns are set to null."""
        updated_shards = self._folders(
            self._publish(df, _CHANGES, batch_id), batch_id + 1
        ).values()
        to_compact = [
            folders
            for folders in updated_shards
            if len(_get_active_folders(folders)) > self._compact_every
        ]
        if to_compact:
            self._publish(self._newest(to_compact), _WHOLE, batch_id)
        for folders in to_compact:
            # Retain the directories that were active before this compaction for concurrent readers and batch retries.
            for folder in folders[: -len(_get_active_folders(folders))]:
                self._versions.retire(folder.path)

    def merge(
        self, df: DataFrame, combine: Callable[[DataFrame], DataFrame], batch_id: int
    ) -> None:
        """Combine new and existing rows by key and upsert the result. ``combine`` must return one row per key."""
        updates_df = combine(df)
        existing_df = self.read(before=batch_id, keys=updates_df.select(*self.key))
        self.upsert(combine(existing_df.unionByName(updates_df)), batch_id)

    def _publish(self, df: DataFrame, kind: str, batch_id: int) -> list[int]:
        """Write one directory per affected shard and return the shard IDs."""
        versioned_df = df.withColumn("version", lit(batch_id)).to(self._schema)
        sharded_df = versioned_df.withColumns(
            {"shard": self._shard, kind: lit(batch_id)}
        ).hint("rebalance", "shard")
        writer = sharded_df.sortWithinPartitions(
            "shard", kind, self.key[0]
        ).write.format("parquet")
        published = publish_partitions(self._spark, writer, self._path, ["shard", kind])
        self._versions.claim(*[path for path, is_new in published.items() if is_new])
        return [_parse_partition_value(path.split("/")[-2]) for path in published]

    def _folders(
        self, shards: Iterable[int] | None, before: int | None
    ) -> dict[str, list[_ShardFolder]]:
        """List each shard's directories, oldest first. Include all shards if ``shards`` is None."""
        by_shard = defaultdict(list)
        for shard_pattern in ["*"] if shards is None else shards:
            for path in self._files.glob(f"{self._path}/shard={shard_pattern}/*=*"):
                shard, name = path.split("/")[-2:]
                if before is None or _parse_partition_value(name) < before:
                    by_shard[shard].append(
                        _ShardFolder(
                            _parse_partition_value(name),
                            name.startswith(_WHOLE),
                            f"{self._path}/{shard}/{name}",
                        )
                    )
        return {shard: sorted(folders) for shard, folders in by_shard.items()}

    def _newest(
        self,
        shards: Iterable[list[_ShardFolder]],
        row_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        active = list(map(_get_active_folders, shards))
        columns = self._schema.fieldNames()[:-1]
        df = row_filter(
            read_folders(
                self._spark,
                [folder.path for shard in active for folder in shard],
                self._schema,
            )
        )
        if any(len(folders) > 1 for folders in active):
            df = (
                df.groupBy(*self.key)
                .agg(max_by(struct(*columns), "version").alias("row"))
                .select("row.*")
            )
        return df.select(*columns)


def _get_active_folders(folders: list[_ShardFolder]) -> list[_ShardFolder]:
    """Return a shard's latest snapshot, if any, and all subsequent deltas."""
    return folders[
        max(
            (index for index, folder in enumerate(folders) if folder.whole), default=0
        ) :
    ]


def _parse_partition_value(folder_name: str) -> int:
    return int(folder_name.rpartition("=")[2])
