"""Capture posts until a quota is exceeded."""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest

from streamlens.functions.rows import codegen_parameter
from streamlens.functions.ticks import next_tick, tick_after
from streamlens.operators.posts import (
    CAPTURE_QUOTA,
    batches_within_quota,
    filter_posts_with_text,
)
from streamlens.sources.archives import read_text_batches, write_text_batches
from streamlens.sources.sinks import BatchTable, append_batch, read_result
from streamlens.sources.streams import Source
from streamlens.streaming.carry import CarryoverState
from streamlens.streaming.job import LIVE, Job, Run

CAPTURE_TOTALS_SCHEMA = "batch_ms bigint, total_posts bigint"


class _CaptureWriter:
    """Buffers posts in open intervals and writes closed intervals until the quota is exceeded.

    Batch metadata tracks the number of posts written so far. Late posts are assigned to the next open interval.
    """

    def __init__(self, job: Job, output: str, quota: int, batch: int) -> None:
        self._job = job
        self._output = output
        self._quota = quota
        self._batch = batch
        self._carry = CarryoverState(job)

    def is_full(self) -> bool:
        """Return whether the quota was exceeded and the batch that exceeded it is fully committed."""
        metadata_store = self._carry.notes
        totals = BatchTable(self._job.spark, f"{self._output}/totals")
        return (
            metadata_store.last().get("saved", 0) > self._quota
            and totals.ids()[-1:] == metadata_store.ids()[-1:]
        )

    def take(self, posts_df: DataFrame, batch_id: int) -> None:
        prev_metadata = self._carry.notes.last(batch_id)
        tick = col("tick")
        saved_count = prev_metadata.get("saved", 0)
        prev_horizon = prev_metadata["horizon"]
        if saved_count > self._quota:
            return
        new_df = posts_df.withColumn(
            "tick",
            greatest(
                tick, codegen_parameter(tick_after(prev_horizon, self._batch), tick)
            ),
        )
        pending_df = new_df.unionByName(self._carry.rows(new_df, batch_id))
        totals, latest_start = self._totals(pending_df, saved_count)
        clock = self._job.clock(prev_metadata["clock"], latest_start)
        horizon = max(prev_horizon, math.floor(clock) - self._job.run.disorder)
        saved_count = max(
            (total for ts, total in totals.items() if ts <= horizon),
            default=saved_count,
        )
        metadata = self._carry.notes.settle(
            batch_id, clock=clock, horizon=horizon, saved=saved_count
        )

        is_open = tick.between(
            codegen_parameter(metadata["horizon"] + 1, tick),
            codegen_parameter(max(totals, default=prev_horizon), tick),
        )
        self._carry.save(pending_df.filter(is_open), batch_id)
        self._save(
            pending_df,
            {ts: total for ts, total in totals.items() if ts <= metadata["horizon"]},
            batch_id,
        )
        if metadata["saved"] > self._quota:
            self._job.request_stop()

    def finish(self) -> None:
        if (saved_count := self._carry.notes.last().get("saved", 0)) <= self._quota:
            self._carry.flush(
                lambda df, _, __, batch_id: self._save(
                    df, self._totals(df, saved_count)[0], batch_id
                )
            )

    def _totals(
        self, pending_df: DataFrame, saved_count: int
    ) -> tuple[dict[int, int], int | None]:
        """Compute running totals per tick within the quota and the latest batch's start time in one aggregation.

        The collected result is bounded: at most one row per second of input, and at most one per post in the quota.
        """
        counts_df = pending_df.groupBy("tick").agg(count("*").alias("n")).coalesce(1)
        counts_df = counts_df.withColumn(
            "latest", F.max("tick").over(Window.partitionBy()) - self._batch
        )
        rows = batches_within_quota(counts_df, self._quota, saved_count).collect()
        return {row.tick: row.total_posts for row in rows}, (
            rows[0].latest if rows else None
        )

    def _save(
        self, pending_df: DataFrame, totals: dict[int, int], batch_id: int
    ) -> None:
        if totals:
            complete_df = pending_df.filter(
                col("tick") <= codegen_parameter(max(totals), col("tick"))
            )
            write_text_batches(complete_df, f"{self._output}/texts", len(totals))
            table = pa.table(
                {
                    "batch_ms": [1000 * tick for tick in totals],
                    "total_posts": list(totals.values()),
                }
            )
            append_batch(
                self._job.spark.createDataFrame(table).coalesce(1),
                f"{self._output}/totals",
                batch_id,
            )


def run_post_capture(
    spark: SparkSession,
    source: Source | str,
    output: str,
    checkpoint: str,
    run: Run = LIVE,
    *,
    quota: int = CAPTURE_QUOTA,
    batch: int = 1,
) -> Job:
    """Write post texts to one directory per batch under ``output/texts``, stopping once ``quota`` is exceeded.

    Only complete batches are written. ``output/totals`` records the running total after each one.
    """
    with Job(spark, checkpoint, run) as job:
        writer = _CaptureWriter(job, output, quota, batch)
        if not writer.is_full():
            texts_df = filter_posts_with_text(job.read(source, "posts")).select(
                next_tick("arrival_ts", batch).alias("tick"), "text"
            )
            job.for_each_batch(texts_df, writer.take, ticking=True)
        if job.finishing:
            writer.finish()
    return job


def read_capture(spark: SparkSession, output: str) -> DataFrame:
    """Read the lines written by :func:`run_post_capture`, each with its batch time and that batch's running total."""
    totals_df = read_result(spark, f"{output}/totals", CAPTURE_TOTALS_SCHEMA)
    return read_text_batches(spark, f"{output}/texts").join(totals_df, "batch_ms")
