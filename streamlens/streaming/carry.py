"""State persisted between micro-batches: pending rows and progress metadata.

Spark's streaming operators can't rank, keep a session's first ten URLs, split a hot key, or process rows that arrive
behind the watermark. Jobs that need this run the regular batch operators in ``foreachBatch``, over the union of
new and carried-over rows.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame

from streamlens.sources.sinks import (
    FINAL_BATCH,
    BatchTable,
    SnapshotTable,
    batch_folder,
    staging_folder,
)
from streamlens.streaming.job import MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS, Job


class BatchMetadataStore(BatchTable):
    """Stores per-batch metadata. Values may depend on wall-clock time, so retries reuse those first committed."""

    def __init__(self, job: Job, **initial) -> None:
        super().__init__(job.spark, f"{job.checkpoint}/notes")
        self._initial = initial

    def last(self, before: int | None = None) -> dict:
        """Return the latest batch's metadata, optionally considering only batch IDs below ``before``."""
        batch_ids = self.ids(before)
        return self._read(batch_ids[-1]) if batch_ids else self._initial

    def settle(self, batch_id: int, **metadata) -> dict:
        """Commit the batch's metadata unless it already exists, and return the committed values."""
        batch_dir = batch_folder(self.path, batch_id)
        staging_dir = staging_folder(self.path)
        if self.files.exists(batch_dir):
            return self._read(batch_id)
        self.files.write_text(f"{staging_dir}/note.json", json.dumps(metadata))
        self.files.move(staging_dir, batch_dir)
        self.versions.claim(batch_dir)
        self.retire(self.ids(batch_id)[:-1])
        return metadata

    def _read(self, batch_id: int) -> dict:
        return json.loads(
            self.files.read_text(f"{batch_folder(self.path, batch_id)}/note.json")
        )


class CarryoverState:
    """Tracks carried-over rows and the *horizon*: the watermark, in epoch seconds, up to which results were emitted.

    A batch only reads state saved by earlier batches, so retries are idempotent.
    """

    def __init__(self, job: Job) -> None:
        self._job = job
        self._table = SnapshotTable(job.spark, f"{job.checkpoint}/carry")
        self.notes = BatchMetadataStore(
            job, clock=MIN_EPOCH_SECONDS, horizon=MIN_EPOCH_SECONDS
        )

    def horizon(self, before: int | None = None) -> int:
        """Return the latest batch's horizon, optionally considering only batch IDs below ``before``."""
        return self.notes.last(before)["horizon"]

    def rows(self, template_df: DataFrame, batch_id: int) -> DataFrame:
        """Read the rows carried over into a batch, using the schema of ``template_df``."""
        return self._table.read(self._table.ids(batch_id)[-1:], template_df.schema)

    def save(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Save rows for the next batch and return them as read back from storage."""
        self._table.replace(df, batch_id)
        return self._table.read([batch_id], df.schema)

    def advance(self, df: DataFrame, max_time_expr: Column, batch_id: int) -> int:
        """Advance the job clock using ``max_time_expr`` and return the horizon, which lags by the allowed lateness."""
        prev_metadata = self.notes.last(batch_id)
        clock = self._job.clock(
            prev_metadata["clock"], df.agg(max_time_expr).first()[0]
        )
        horizon = max(
            prev_metadata["horizon"], math.floor(clock) - self._job.run.disorder
        )
        return self.notes.settle(batch_id, clock=clock, horizon=horizon)["horizon"]

    def flush(
        self,
        publish: Callable[[DataFrame, int, int, int], None],
        until: int = MAX_EPOCH_SECONDS,
    ) -> None:
        """Emit any pending results with a final call to ``publish(df, since, until, batch_id)``."""
        pending_df = self._table.latest()
        if pending_df is not None:
            publish(pending_df, self.horizon(), until, FINAL_BATCH)
