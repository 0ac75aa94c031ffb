"""Lifecycle management for a job's streaming queries."""

from __future__ import annotations

import threading
import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from streamlens.session import is_local, get_unset_defaults, scoped_settings
from streamlens.sources.files import Files
from streamlens.sources.sinks import LISTING_PARALLELISM_SETTING
from streamlens.sources.streams import Source, stream_files
from streamlens.sources.tables import SCHEMAS

BatchHandler = Callable[[DataFrame, int], None]

# Sentinel bounds in epoch seconds, outside the range of four-digit years.
MAX_EPOCH_SECONDS = 400_000_000_000
MIN_EPOCH_SECONDS = -MAX_EPOCH_SECONDS
# Side table under an output path that records late rows, which arrived after their time range was emitted.
DELAYED_TABLE = "_delayed"

SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
QUERY_SETTINGS = {
    # Lets state timeouts fire when there is no new input.
    "spark.sql.streaming.noDataMicroBatches.enabled": "true",
    # Lets a job with a heartbeat source process a backlog in rate-limited batches.
    "spark.sql.streaming.triggerAvailableNowWrapper.enabled": "true",
}
# On a local disk the default checkpoint writer starts several shell processes for every file.
LOCAL_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


class Mode(Enum):
    """Execution mode, which determines when a job terminates."""

    LIVE = "live"
    """Run continuously; the entry point returns immediately."""
    CATCH_UP = "catch-up"
    """Process the available input and return. Open windows and sessions remain in the checkpoint."""
    FINISH = "finish"
    """Process the available input, treat the stream as ended, and flush open windows and sessions."""


@dataclass(frozen=True)
class Run:
    """Run configuration for a job.

    ``interval`` overrides the job's live trigger interval, in seconds. ``disorder`` is the allowed lateness: how many
    seconds a row may lag the job's clock and still be counted at its own timestamp. Output is delayed by that amount.

    The clock tracks the latest arrival time. With ``heartbeat``, a live job's clock also advances at least as fast as
    the wall clock, so ticks are emitted and sessions expire while the source is idle. Setting ``files_per_batch``
    disables the heartbeat, because the clock could otherwise advance past unprocessed files.
    """

    mode: Mode = Mode.LIVE
    interval: float | None = None
    files_per_batch: int | None = None
    disorder: int = 2
    heartbeat: bool = True

    @property
    def follows_wall_clock(self) -> bool:
        return self.heartbeat and self.mode is Mode.LIVE and not self.files_per_batch


LIVE, CATCH_UP, FINISH = Run(Mode.LIVE), Run(Mode.CATCH_UP), Run(Mode.FINISH)


class Job:
    """A group of streaming queries that share a checkpoint directory and are started inside a ``with`` block.

    Unless the job is live, each query runs to completion before the next one starts.
    """

    def __init__(
        self, spark: SparkSession, checkpoint: str, run: Run = LIVE, interval: float = 1
    ) -> None:
        self.spark = spark
        self.checkpoint = checkpoint
        self.run = run
        self.queries: list[StreamingQuery] = []
        self._interval = interval if run.interval is None else run.interval
        self._files = Files(spark, checkpoint)
        self._stop_wanted = threading.Event()
        self._elapsed = 0.0

    def __enter__(self) -> Job:
        # A failed FINISH run can be retried, but only in FINISH mode.
        blocking_marker = "finished" if self.finishing else "finishing"
        if self._files.exists(f"{self.checkpoint}/{blocking_marker}"):
            raise RuntimeError(
                f"the job in {self.checkpoint} has closed its last windows and cannot take more input"
            )
        if self.finishing:
            self._files.make_folder(f"{self.checkpoint}/finishing")
        return self

    def __exit__(self, error_type, error, traceback) -> None:
        if error_type is not None:
            self.stop()
        elif self.finishing:
            self._files.make_folder(f"{self.checkpoint}/finished")

    @property
    def finishing(self) -> bool:
        """Whether this is the final run, after which the job accepts no more input."""
        return self.run.mode is Mode.FINISH

    def read(self, source: Source | str, table: str) -> DataFrame:
        """Read ``source`` as a stream, using the declared schema of the input ``table``."""
        return stream_files(
            self.spark, source, SCHEMAS[table], self.run.files_per_batch
        )

    def clock(self, prev_clock: float, max_arrival: int | None) -> float:
        """Return the job's clock in epoch seconds, given its previous value and this batch's latest arrival time."""
        current = (
            prev_clock + self._elapsed
            if self.run.follows_wall_clock and prev_clock > MIN_EPOCH_SECONDS
            else prev_clock
        )
        return current if max_arrival is None else max(current, max_arrival)

    def to_files(
        self,
        rows: DataFrame,
        path: str,
        query_name: str = "output",
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
        **options: str,
    ) -> None:
        """Append a stream to a directory using Spark's exactly-once file sink."""
        writer = rows.writeStream.format(file_format).options(path=path, **options)
        self._start(
            writer.partitionBy(*partition_by) if partition_by else writer, query_name
        )

    def for_each_batch(
        self,
        rows: DataFrame,
        handler: BatchHandler,
        query_name: str = "output",
        *,
        ticking: bool = False,
    ) -> None:
        """Pass each micro-batch and its ID to ``handler``, which must be idempotent as the last batch may be replayed.

        A ``ticking`` query runs a batch on every trigger, even without input, and drives the job's :meth:`clock`.
        """
        if ticking:
            heartbeat = (
                self.spark.readStream.format("rate-micro-batch")
                .options(rowsPerBatch=1, numPartitions=1)
                .load()
            )
            rows = rows.unionByName(
                heartbeat.filter(col("value") < 0).select(), allowMissingColumns=True
            )
        self._start(
            rows.writeStream.foreachBatch(self._timed(handler) if ticking else handler),
            query_name,
        )

    def request_stop(self) -> None:
        """Request an asynchronous stop. Unlike :meth:`stop`, this is safe to call from a batch handler."""
        self._stop_wanted.set()
        if self.run.mode is Mode.LIVE:
            threading.Thread(target=self.stop, daemon=True).start()

    def stop(self) -> None:
        """Stop all queries; a later run resumes from the checkpoint."""
        for query in self.queries:
            query.stop()

    def wait(self, until: Callable[[], bool] = lambda: False) -> None:
        """Block until all queries end, one fails, a stop is requested or ``until()`` is true; then stop them all."""
        try:
            active_queries = list(self.queries)
            while active_queries and not self._stop_wanted.is_set() and not until():
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(0.1)
                ]
        finally:
            self.stop()

    def _timed(self, handler: BatchHandler) -> BatchHandler:
        """Wrap ``handler`` to measure the time between batches. Job downtime does not count as idle time."""
        prev_start = None

        def timed_handler(batch: DataFrame, batch_id: int) -> None:
            nonlocal prev_start
            now = time.monotonic()
            self._elapsed, prev_start = now - (prev_start or now), now
            handler(batch, batch_id)

        return timed_handler

    def _start(self, writer: DataStreamWriter, query_name: str) -> None:
        is_live = self.run.mode is Mode.LIVE
        trigger = (
            {"processingTime": f"{round(self._interval * 1000)} milliseconds"}
            if is_live
            else {"availableNow": True}
        )
        writer = writer.option(
            "checkpointLocation", f"{self.checkpoint}/queries/{query_name}"
        ).trigger(**trigger)
        with scoped_settings(self.spark, self._settings()):
            self.queries.append(writer.start())
        if not is_live:
            self.wait()

    def _settings(self) -> dict[str, str]:
        """Return the Spark settings to apply when starting the next query."""
        settings = QUERY_SETTINGS | {
            LISTING_PARALLELISM_SETTING: str(self.spark.sparkContext.defaultParallelism)
        }
        if is_local(self.spark):
            settings |= get_unset_defaults(self.spark, LOCAL_DEFAULTS)
            # State partitions are never coalesced, and each one adds file I/O to every batch.
            num_partitions = min(
                int(self.spark.conf.get(SHUFFLE_PARTITIONS_SETTING)),
                self.spark.sparkContext.defaultParallelism,
            )
            settings[SHUFFLE_PARTITIONS_SETTING] = str(num_partitions)
        return settings


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a batch for reuse across several outputs, and unpersist it on exit."""
    # Let AQE coalesce the cached plan, or a small batch would keep every shuffle partition and write a file for each.
    with scoped_settings(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
