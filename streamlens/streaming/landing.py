"""Land a live feed of raw lines as an access-log table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    current_timestamp,
    monotonically_increasing_id,
    spark_partition_id,
)

from streamlens.sources.sinks import BatchTable
from streamlens.sources.streams import DEFAULT_SITE, Source, stream_raw_lines
from streamlens.streaming.job import LIVE, Job, Run


def _assign_sequence_numbers(batch: DataFrame, first_seq: int) -> DataFrame:
    """Assign consecutive ``seq`` values, broadcasting one offset per partition to avoid shuffling the lines.

    A batch's partitions are fixed ranges of files or offsets, so it is safe to read it once to count and again to
    write. Caching it would store an entire backlog uncompressed.
    """
    indexed = batch.withColumns(
        {"part": spark_partition_id(), "place": monotonically_increasing_id()}
    )
    partition_stats = indexed.groupBy("part").agg(
        F.min("place").alias("first_place"), count("*").alias("n")
    )
    seq_offset = (
        F.sum("n").over(Window.orderBy("part"))
        - col("n")
        - col("first_place")
        + first_seq
    )
    with_offsets = indexed.join(
        broadcast(partition_stats.select("part", seq_offset.alias("shift"))), "part"
    )
    return with_offsets.select(
        (col("place") + col("shift")).alias("seq"), "arrival_ts", "site", "line"
    )


def run_line_landing(
    spark: SparkSession,
    source: Source,
    output: str,
    checkpoint: str,
    run: Run = LIVE,
    *,
    site: str = DEFAULT_SITE,
) -> Job:
    """Ingest lines from a socket, Kafka topic or spool directory into an access-log table that other jobs can stream.

    Each line gets its batch timestamp as ``arrival_ts`` and the next available ``seq``. Kafka and file sources resume
    from the checkpoint. A socket is not replayable, so data sent while this job is down is lost; lines that have
    already been ingested remain available to downstream jobs.

    Publishing the lines is a batch's only write, and sequence numbers continue from the last published batch,
    so a failure at any point requires no cleanup.
    """
    with Job(spark, checkpoint, run) as job:
        table = BatchTable(spark, output)
        last_id = max(table.ids(), default=-1)
        # Socket offsets are not valid across connections, so each run starts a new query that continues the batch IDs.
        query_name, id_offset = (
            (uuid.uuid4().hex, last_id + 1)
            if source.format == "socket"
            else ("output", 0)
        )

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            nonlocal last_id
            if id_offset + batch_id > last_id and not batch.isEmpty():
                last_seq = (
                    table.read([last_id], "seq bigint").agg(F.max("seq")).first()[0]
                    if last_id >= 0
                    else -1
                )
                table.append(
                    _assign_sequence_numbers(batch, last_seq + 1), id_offset + batch_id
                )
                last_id = id_offset + batch_id

        lines = stream_raw_lines(spark, source, site, run.files_per_batch)
        job.for_each_batch(
            lines.withColumn("arrival_ts", current_timestamp()),
            process_batch,
            query_name,
        )
    return job
