"""Pane-based sliding window aggregation on streams.

Each micro-batch pre-aggregates its rows into panes and writes them once. As soon as the job's clock passes a tick,
that tick's result is computed from the panes in its window. Spark's built-in watermark would silently drop late
rows; here they are counted from the next open tick and recorded in the output's ``_delayed`` table.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    timestamp_millis,
    unix_seconds,
    when,
)

from streamlens.functions.rows import codegen_parameter
from streamlens.functions.ticks import next_tick
from streamlens.sources.sinks import FINAL_BATCH, BatchTable, append_batch
from streamlens.streaming.carry import BatchMetadataStore
from streamlens.streaming.job import (
    MIN_EPOCH_SECONDS,
    DELAYED_TABLE,
    MAX_EPOCH_SECONDS,
    Job,
)
from streamlens.streaming.relay import IntermediateTable
from streamlens.streaming.repeats import with_deduplication

# Compaction fan-in and maximum level. These keep the file count per window low while rarely rewriting a pane.
MERGE_PIECES = 8
MERGE_LEVELS = 2
DELAYED_ROWS_SCHEMA = "due_tick bigint, counted_from bigint, n bigint"

ReportBuilder = Callable[[DataFrame, range], DataFrame]


class _PaneSegment(NamedTuple):
    """Metadata for the panes written by one batch."""

    batch_id: int
    level: int
    last_pane: int


class WindowAggregator:
    """Computes the row count ``n`` and additional ``measures``, grouped by ``keys`` and the ``pane`` of ``ts``.

    The clock tracks ``arrival_ts``, and a tick stays open ``delay`` more seconds for rows whose ``ts`` lags it. Rows
    are deduplicated on the ``once_per`` column, if given. Reports may get several partial aggregates per key and pane.
    """

    def __init__(
        self,
        job: Job,
        rows: DataFrame,
        *,
        size: int,
        slide: int,
        keys: Sequence[str] = (),
        measures: Sequence[Column] = (),
        ts: str = "arrival_ts",
        delay: int = 0,
        once_per: str | None = None,
    ) -> None:
        self._job = job
        self._rows = rows
        self._keys = keys
        self._measures = measures
        self._ts = ts
        self._size = size
        self._slide = slide
        self._lag = delay + job.run.disorder
        self._once_per = once_per
        self._table = BatchTable(job.spark, f"{job.checkpoint}/panes")
        self._schema = self._panes(
            self._table.read([], rows.schema), MIN_EPOCH_SECONDS
        ).schema
        self._notes = BatchMetadataStore(
            job,
            clock=MIN_EPOCH_SECONDS,
            first=MAX_EPOCH_SECONDS,
            horizon=MIN_EPOCH_SECONDS,
            pieces=[],
            reported=[],
        )
        self._reported: list[int] = []

    def publish(self, build_report: ReportBuilder, output: str, tail: int = 0) -> None:
        """Append ``build_report(panes, ticks)`` to ``output`` for each range of newly closed ticks.

        In ``FINISH`` mode, ticks are emitted until ``tail`` seconds after the last pane.
        """
        self._run(
            build_report,
            BatchTable(self._job.spark, output),
            f"{output}/{DELAYED_TABLE}",
            tail,
        )

    def relay(self, merge_aggs: Sequence[Column], output: str) -> DataFrame:
        """Return the closed panes as a stream for a downstream query, merging partial aggregates with ``merge_aggs``.

        Spark does not support arbitrary stateful processing after an aggregation in the same query. Whenever the clock
        advances, the stream includes a marker row with only ``pane`` set. A watermark can't be negative, so this one
        encodes each second from ``MIN_EPOCH_SECONDS`` to the latest pane as one millisecond.
        """

        def merge_panes(panes: DataFrame, ticks: range) -> DataFrame:
            marker = panes.sparkSession.range(
                ticks[-1], ticks[-1] + 1, numPartitions=1
            ).toDF("pane")
            return (
                panes.unionByName(marker, allowMissingColumns=True)
                .groupBy("pane", *self._keys)
                .agg(*merge_aggs)
            )

        intermediate_table = IntermediateTable(self._job)
        self._run(merge_panes, intermediate_table, f"{output}/{DELAYED_TABLE}")
        closed_panes = intermediate_table.stream(
            merge_panes(self._read([]), range(1)).schema
        )
        timestamped = closed_panes.withColumn(
            "closed_at", timestamp_millis(col("pane") - MIN_EPOCH_SECONDS)
        )
        return timestamped.withWatermark("closed_at", "0 seconds")

    def last_report(self, output: str, schema: str) -> DataFrame:
        """Read the previously published report, for reports that build on their own output."""
        return BatchTable(self._job.spark, output).read(self._reported, schema)

    def _run(
        self,
        build_report: ReportBuilder,
        output: BatchTable,
        late_rows_path: str,
        tail: int = 0,
    ) -> None:
        def emit_closed_ticks(before: dict, after: dict, batch_id: int) -> None:
            self._reported = before["reported"]
            if ticks := self._ticks(
                before["horizon"], after["first"], after["horizon"]
            ):
                pane = col("pane")
                in_range = pane.between(
                    codegen_parameter(ticks[0] - self._size + 1, pane),
                    codegen_parameter(ticks[-1], pane),
                )
                panes = self._read(after["pieces"]).filter(in_range)
                output.append(
                    build_report(panes.drop("due_tick", "heard"), ticks), batch_id
                )

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            before = self._notes.last(batch_id)
            emit_closed_ticks(
                before, self._absorb(batch, batch_id, before, late_rows_path), batch_id
            )

        handler = (
            with_deduplication(self._job, self._once_per, process_batch)
            if self._once_per
            else process_batch
        )
        self._job.for_each_batch(self._rows, handler, "panes", ticking=True)
        if self._job.finishing and (metadata := self._notes.last())["pieces"]:
            final_watermark = (
                max(_PaneSegment(*segment).last_pane for segment in metadata["pieces"])
                + tail
            )
            emit_closed_ticks(
                metadata, metadata | {"horizon": final_watermark}, FINAL_BATCH
            )

    def _absorb(
        self, batch: DataFrame, batch_id: int, before: dict, late_rows_path: str
    ) -> dict:
        """Write a batch's panes, advance the watermark and return the updated batch metadata."""
        prev_watermark = before["horizon"]
        pane = col("pane")
        segments = [
            segment
            for segment in map(_PaneSegment._make, before["pieces"])
            if segment.last_pane > prev_watermark - self._size
        ]
        level, to_compact = _plan_compaction(segments)
        panes = self._panes(batch, prev_watermark)
        if to_compact:
            panes = panes.unionByName(
                self._read(to_compact).drop("due_tick"), allowMissingColumns=True
            ).hint("rebalance")
        self._table.append(panes, batch_id)

        stored = self._table.read([batch_id], self._schema)
        first_pane, last_pane, max_arrival, late_count = stored.agg(
            F.min(pane), F.max(pane), F.max("heard"), count("due_tick")
        ).first()
        if late_count:
            late_groups = stored.dropna(subset="due_tick").groupBy(
                "due_tick", pane.alias("counted_from")
            )
            append_batch(
                late_groups.agg(F.sum("n").alias("n")), late_rows_path, batch_id
            )
        if last_pane is not None:
            segments = [
                *[segment for segment in segments if segment not in to_compact],
                _PaneSegment(batch_id, level, last_pane),
            ]
        self._table.retire(
            set(self._table.ids(batch_id))
            - {segment[0] for segment in before["pieces"]}
        )

        clock = self._job.clock(before["clock"], max_arrival)
        watermark = max(
            prev_watermark, math.floor(clock - self._lag) // self._slide * self._slide
        )
        first_pane = (
            before["first"] if first_pane is None else min(before["first"], first_pane)
        )
        reported_ids = (
            [batch_id]
            if self._ticks(prev_watermark, first_pane, watermark)
            else before["reported"]
        )
        return self._notes.settle(
            batch_id,
            clock=clock,
            first=first_pane,
            horizon=watermark,
            pieces=segments,
            reported=reported_ids,
        )

    def _ticks(self, since: int, first_pane: int, until: int) -> range:
        return range(max(since + self._slide, first_pane), until + 1, self._slide)

    def _panes(self, rows: DataFrame, watermark: int) -> DataFrame:
        due_tick = next_tick(self._ts, self._slide)
        first_open_tick = codegen_parameter(watermark + self._slide, col(self._ts))
        pane_cols = [
            greatest(due_tick, first_open_tick).alias("pane"),
            when(due_tick < first_open_tick, due_tick).alias("due_tick"),
        ]
        aggs = [
            count("*").alias("n"),
            unix_seconds(F.max("arrival_ts")).alias("heard"),
            *self._measures,
        ]
        return rows.dropna(subset=self._ts).groupBy(*pane_cols, *self._keys).agg(*aggs)

    def _read(self, pieces: Sequence[Sequence[int]]) -> DataFrame:
        return self._table.read([batch_id for batch_id, *_ in pieces], self._schema)


def _plan_compaction(pieces: Sequence[_PaneSegment]) -> tuple[int, list[_PaneSegment]]:
    """Return the next segment's compaction level and the existing segments to merge into it."""
    level_counts = Counter(segment.level for segment in pieces)
    level = next(
        (
            level
            for level in range(MERGE_LEVELS)
            if level_counts[level] + 1 < MERGE_PIECES
        ),
        MERGE_LEVELS,
    )
    return level, [segment for segment in pieces if segment.level < level]
