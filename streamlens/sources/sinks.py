"""Exactly-once table sinks for micro-batches.

Spark may retry a batch after a failure. Each batch therefore writes to a hidden staging directory and
renames it to ``batch=<id>`` unless that already exists. Readers never see a partial batch, retries are
idempotent, and committed data is never overwritten. The file system must support atomic directory
renames, as HDFS and cloud stores with a hierarchical namespace do.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from streamlens.session import scoped_settings
from streamlens.sources.files import Files

# Reserved batch IDs for a table's initial load and for the final flush when a job finishes.
INITIAL_BATCH = -1
FINAL_BATCH = 999_999_999_999
SUPERSEDED_MARKER = "_superseded"
RENAMING_THREADS = 8
# The rename commits a staged write, so no _SUCCESS marker is needed.
STAGED_WRITE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
# By default, Spark launches one task per directory when listing files.
LISTING_PARALLELISM_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def publish(
    df: DataFrame,
    sink_format: str,
    path: str | None = None,
    checkpoint: str | None = None,
    **options: str,
) -> StreamingQuery | None:
    """Write a batch or streaming DataFrame to any Spark sink, such as ``parquet``, ``json`` or ``console``.

    Batch writes run immediately and the path must not already exist. Streaming writes return the running query.
    """
    if sink_format == "console":
        options = {"truncate": "false", **options}
    if df.isStreaming:
        return df.writeStream.start(
            path, sink_format, checkpointLocation=checkpoint, **options
        )
    return df.write.save(path, sink_format, **options)


def publish_partitions(
    spark: SparkSession, writer: DataFrameWriter, path: str, partition_by: Sequence[str]
) -> dict[str, bool]:
    """Write partitions under ``path``, skipping existing ones. Return ``{partition_path: is_new}``."""
    files = Files(spark, path)
    staging_dir = staging_folder(path)
    writer.options(**STAGED_WRITE_OPTIONS).partitionBy(*partition_by).save(staging_dir)

    def commit_partition(staged_path: str) -> tuple[str, bool]:
        target = "/".join([path, *staged_path.split("/")[-len(partition_by) :]])
        if is_new := not files.exists(target):
            files.make_folder(target.rpartition("/")[0])
            files.move(staged_path, target)
        return target, is_new

    with ThreadPoolExecutor(RENAMING_THREADS) as pool:
        published = dict(
            pool.map(
                commit_partition,
                files.glob(
                    "/".join([staging_dir, *[f"{col}=*" for col in partition_by]])
                ),
            )
        )
    files.remove(staging_dir)
    return published


def append_batch(
    df: DataFrame,
    path: str,
    batch_id: int,
    file_format: str = "parquet",
    **options: str,
) -> bool:
    """Append one batch to a table. Return False if the batch was already committed."""
    files = Files(df.sparkSession, path)
    staging_dir = staging_folder(path)
    target = batch_folder(path, batch_id)
    if files.exists(target):
        return False
    df.write.format(file_format).options(**STAGED_WRITE_OPTIONS, **options).save(
        staging_dir
    )
    files.move(staging_dir, target)
    return True


def read_result(
    spark: SparkSession,
    path: str,
    schema: str,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read the ``schema`` columns of a job's output table. Return an empty DataFrame if there is no output yet."""
    if not Files(spark, path).exists(path):
        return read_folders(spark, [], schema)
    return read_folders(spark, [path], schema, file_format, **options).select(
        StructType.fromDDL(schema).fieldNames()
    )


def read_folders(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType | str,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read the given directories or files. Return an empty DataFrame if ``paths`` is empty."""
    if not paths:
        struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        return spark.range(0).select().to(struct_type.toNullable()).limit(0)
    with scoped_settings(
        spark, {LISTING_PARALLELISM_SETTING: str(spark.sparkContext.defaultParallelism)}
    ):
        return (
            spark.read.format(file_format)
            .schema(schema)
            .options(**options)
            .load(list(paths))
        )


def batch_folder(path: str, batch_id: int) -> str:
    """Return the partition directory for one batch of a table."""
    return f"{path}/batch={batch_id}"


def staging_folder(path: str) -> str:
    """Return a unique staging path inside a table, hidden from its readers."""
    return f"{path}/_staging-{uuid.uuid4().hex}"


def list_superseded_folders(spark: SparkSession, root: str) -> list[str]:
    """List checkpoint or output directories from earlier runs that no job or reader needs anymore."""
    files = Files(spark, root)
    markers = [
        marker
        for depth in range(1, 4)
        for marker in files.glob(f"{root}{'/*' * depth}/{SUPERSEDED_MARKER}")
    ]
    return [marker.rpartition("/")[0] for marker in markers]


class VersionCleaner:
    """Deletes superseded directories created by this run, and only marks the others for their owner to clean up."""

    def __init__(self, files: Files) -> None:
        self._files = files
        self._own: set[str] = set()
        self._marked: set[str] = set()

    def claim(self, *folders: str) -> None:
        """Register directories as created by this run."""
        self._own.update(folders)

    def retire(self, folder: str) -> None:
        """Delete an obsolete directory if this run created it; otherwise mark it as superseded."""
        if folder in self._own:
            self._files.remove(folder)
            self._own.remove(folder)
        elif folder not in self._marked:
            self._files.make_folder(f"{folder}/{SUPERSEDED_MARKER}")
            self._marked.add(folder)


class BatchTable:
    """A Parquet table partitioned by batch ID."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path
        self.files = Files(spark, path)
        self.versions = VersionCleaner(self.files)

    def ids(self, before: int | None = None) -> list[int]:
        """Return committed batch IDs in ascending order, optionally only those below ``before``."""
        batch_ids = sorted(
            int(folder.rpartition("=")[2])
            for folder in self.files.glob(f"{self.path}/batch=*")
        )
        return [
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        ]

    def read(self, batch_ids: Sequence[int], schema: StructType | str) -> DataFrame:
        """Read the given batches."""
        return read_folders(
            self.spark,
            [batch_folder(self.path, batch_id) for batch_id in batch_ids],
            schema,
        )

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch unless it is already committed."""
        if append_batch(df, self.path, batch_id):
            self.versions.claim(batch_folder(self.path, batch_id))

    def retire(self, batch_ids: Iterable[int]) -> None:
        """Delete superseded batches, or mark them for cleanup if another run created them."""
        for batch_id in batch_ids:
            self.versions.retire(batch_folder(self.path, batch_id))


class SnapshotTable(BatchTable):
    """A table where each batch writes a full snapshot. The previous one is retained for readers and batch retries."""

    def replace(self, df: DataFrame, batch_id: int) -> None:
        """Commit a new snapshot."""
        self.append(df, batch_id)
        self.retire(self.ids(before=batch_id)[:-1])

    def latest(self) -> DataFrame | None:
        """Return the latest snapshot, or None if none exists."""
        batch_ids = self.ids()
        return (
            self.spark.read.parquet(batch_folder(self.path, batch_ids[-1]))
            if batch_ids
            else None
        )
