"""An intermediate table that connects a job's first streaming query to its second.

Spark does not support custom state after an aggregation in the same query, so the aggregate is written out and
read back as a stream.
"""

from __future__ import annotations

import time
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from streamlens.sources.sinks import BatchTable
from streamlens.sources.streams import Source, stream_files
from streamlens.streaming.job import Job


class IntermediateTable(BatchTable):
    """A batch table that cleans up batches consumed by the downstream query to keep file listing fast."""

    def __init__(self, job: Job) -> None:
        super().__init__(job.spark, f"{job.checkpoint}/relay")
        self._queries = job.queries
        self._published_at: dict[int, float] = {}
        self._first_taken: int | None = None

    def stream(self, schema: StructType | str) -> DataFrame:
        """Read the table as a stream for the downstream query."""
        self.files.make_folder(self.path)
        return stream_files(
            self.spark,
            Source(self.path, options={"ignoreMissingFiles": "true"}),
            schema,
        )

    def append(self, df: DataFrame, batch_id: int) -> None:
        super().append(df, batch_id)
        self._published_at[batch_id], consumed_until = time.time(), self._taken_until()
        self.retire(
            consumed_ids := [
                old_id
                for old_id, ts in self._published_at.items()
                if ts < consumed_until
            ]
        )
        for old_id in consumed_ids:
            del self._published_at[old_id]

    def _taken_until(self) -> float:
        """Return the start time of the downstream query's last completed batch.

        The first batch is ignored because it may be a replay.
        """
        progress = self._queries[1].lastProgress if len(self._queries) > 1 else None
        if progress is None:
            return 0
        if self._first_taken is None:
            self._first_taken = progress.batchId
        return (
            datetime.fromisoformat(progress.timestamp).timestamp()
            if progress.batchId > self._first_taken
            else 0
        )
