"""Helpers for replaying input to a streaming job in batches, with restarts and failures in between."""

from __future__ import annotations

import os
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.errors import StreamingQueryException
from pyspark.sql import Row, SparkSession

from streamlens.sources.files import Files
from streamlens.sources.sinks import read_result
from streamlens.sources.tables import table_path
from streamlens.streaming.job import Job, Run
from tests.tables import arrow_table


def split_in_arrival_order(
    folder: str, table_name: str, split_fractions: list[float]
) -> list[pa.Table]:
    """Sort a table by arrival time and split it at the given fractions of its row count.

    Duplicate rows and rows with equal timestamps may end up in different splits.
    """
    table = pq.read_table(table_path(folder, table_name)).sort_by("arrival_ts")
    boundaries = [
        0,
        *[round(fraction * table.num_rows) for fraction in split_fractions],
        table.num_rows,
    ]
    return [
        table.slice(start, end - start)
        for start, end in zip(boundaries, boundaries[1:])
    ]


def deliver(table: pa.Table, input_dir: Path) -> None:
    """Atomically add a Parquet file to the input directory, with a later modification time than previous files."""
    input_dir.mkdir(exist_ok=True)
    file_index = len(list(input_dir.iterdir()))
    staging_path = input_dir / "_landing"
    pq.write_table(table, staging_path)
    mtime = staging_path.stat().st_mtime + file_index
    os.utime(staging_path, (mtime, mtime))
    staging_path.rename(input_dir / f"delivery-{file_index}.parquet")


def delete_last_commits(checkpoint_dir: Path) -> None:
    """Delete each query's latest commit to simulate a crash after writing a batch but before committing it."""
    for commits_dir in checkpoint_dir.glob("queries/*/commits"):
        batch_ids = [
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        ]
        if batch_ids:
            (commits_dir / str(max(batch_ids))).unlink()
            (commits_dir / f".{max(batch_ids)}.crc").unlink(missing_ok=True)


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the whole application."""


@contextmanager
def crashing(monkeypatch, after_renames: int) -> Iterator[None]:
    """Allow `after_renames` file renames, then fail the batch that next tries to publish output."""
    original_move = Files.move
    rename_counter = count()

    def move_or_crash(fs: Files, source: str, target: str) -> None:
        if next(rename_counter) >= after_renames:
            raise SimulatedCrash("made to crash")
        original_move(fs, source, target)

    with monkeypatch.context() as patch:
        patch.setattr(Files, "move", move_or_crash)
        try:
            yield
        except (SimulatedCrash, StreamingQueryException) as error:
            assert "made to crash" in str(error)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily set Spark SQL configs for a job run. Keys are unset on exit, not restored."""
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in values:
            spark.conf.unset(key)


def eventually(condition: Callable[[], object], timeout_seconds: float = 120) -> None:
    """Poll until the condition is true, failing on timeout."""
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline, "the condition was not met in time"
        time.sleep(0.3)


class JobHarness:
    """Manages the input, output and checkpoint directories for a job under test."""

    def __init__(self, spark: SparkSession, folder: Path) -> None:
        self.spark = spark
        self.inbox = folder / "inbox"
        self.output = folder / "output"
        self.checkpoint = folder / "checkpoint"
        self.inbox.mkdir()

    def deliver(self, table_name: str, rows: list[tuple]) -> None:
        deliver(arrow_table(table_name, rows), self.inbox)

    def run(self, job_factory: Callable[..., Job], run: Run, **options) -> Job:
        return job_factory(
            self.spark,
            str(self.inbox),
            str(self.output),
            str(self.checkpoint),
            run,
            **options,
        )

    def rows(self, schema: str, table_name: str = "") -> list[Row]:
        return sorted(
            read_result(self.spark, str(self.output / table_name), schema).collect()
        )
