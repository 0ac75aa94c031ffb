"""Test batch tables, archives, backfills and scratch folders."""

from __future__ import annotations

import gzip
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit

from streamlens.sources.files import Files
from streamlens.sources.keyed import KeyedTable
from streamlens.sources.log_files import load_log_files, compute_reconciliation_totals
from streamlens.sources.request_archive import RequestArchive
from streamlens.sources.scratch import materialize, scratch_folder, scratch_scope
from streamlens.sources.sinks import (
    SnapshotTable,
    append_batch,
    read_result,
    list_superseded_folders,
)
from streamlens.streaming.ingest import run_request_export
from streamlens.streaming.job import CATCH_UP
from tests.replay import crashing
from tests.tables import START, log_line, log_rows

KEY_VALUE_SCHEMA = "key int, value int"


def test_append_batch_is_idempotent(spark, tmp_path):
    assert append_batch(spark.range(2), str(tmp_path), 0)
    assert not append_batch(spark.range(5), str(tmp_path), 0)
    assert read_result(spark, str(tmp_path), "id bigint").count() == 2
    assert [path.name for path in tmp_path.iterdir()] == ["batch=0"]


def test_failed_batch_exposes_no_partial_output(spark, tmp_path):
    with pytest.raises(Exception, match="made to fail"):
        append_batch(
            spark.range(8).filter("id < 7 OR raise_error('made to fail')"),
            str(tmp_path),
            0,
        )
    assert read_result(spark, str(tmp_path), "id bigint").count() == 0


def test_snapshot_table_prunes_own_versions_and_lists_earlier_runs_as_superseded(
    spark, tmp_path
):
    for batch_ids in (range(3), range(3, 6)):
        table = SnapshotTable(spark, str(tmp_path))
        for batch_id in batch_ids:
            table.replace(spark.range(batch_id), batch_id)
    assert table.ids() == [1, 2, 4, 5] and table.latest().count() == 5
    assert list_superseded_folders(spark, str(tmp_path)) == [
        f"file:{tmp_path}/batch={batch_id}" for batch_id in (1, 2)
    ]


def test_keyed_table_keeps_latest_rows_across_compactions(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], lit(0), compact_every=2
    )
    expected = {}
    for batch_id in range(7):
        updates = {batch_id: batch_id, batch_id // 2: batch_id}
        table.upsert(
            spark.createDataFrame(list(updates.items()), KEY_VALUE_SCHEMA), batch_id
        )
        assert dict(table.read(before=batch_id).collect()) == expected
        expected |= updates
    assert dict(table.read().collect()) == expected
    assert len(list(tmp_path.glob("shard=0/*"))) == 4


def test_small_batch_reads_and_rewrites_only_affected_shard(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path),
        KEY_VALUE_SCHEMA,
        ["key"],
        col("key") % 10,
        compact_every=1,
    )
    table.upsert(
        spark.createDataFrame([(key, 0) for key in range(100)], KEY_VALUE_SCHEMA), 0
    )
    files_before = set(tmp_path.rglob("*.parquet"))
    updates = spark.createDataFrame([(13, 1)], KEY_VALUE_SCHEMA)
    assert [
        path.split("/")[-3]
        for path in table.read(keys=updates.select("key")).inputFiles()
    ] == ["shard=3"]
    table.upsert(updates, 1)
    assert {
        path.parts[-3] for path in set(tmp_path.rglob("*.parquet")) ^ files_before
    } == {"shard=3"}
    assert dict(table.read().collect()) == {key: int(key == 13) for key in range(100)}


def test_archive_returns_each_record_once_after_interrupted_compaction(
    rig, monkeypatch
):
    def export_requests(*seconds: int) -> None:
        rig.deliver(
            "access_log",
            log_rows([(second, log_line(agent="é \\")) for second in seconds]),
        )
        rig.run(run_request_export, CATCH_UP)

    def read_archive_state() -> list[tuple]:
        intact_rows = [row for row in archive.read().collect() if row.agent == "é \\"]
        return sorted((row.hour_start - START, row.compacted) for row in intact_rows)

    archive = RequestArchive(rig.spark, str(rig.output))
    export_requests(0, 3600)
    export_requests(10, 7200)
    with crashing(monkeypatch, after_renames=1):
        archive.compact()
    assert read_archive_state() == [(0, True), (0, True), (3600, False), (7200, False)]
    assert (archive.compact(), archive.compact()) == ([START + 3600], [])
    assert len(list(rig.output.glob("_compacted/hour_start=*/part-*"))) == 2

    export_requests(20)
    for path in archive.replaced_files():
        Path(path).unlink()
    assert read_archive_state() == [
        (0, False),
        (0, True),
        (0, True),
        (3600, True),
        (7200, False),
    ]


def test_backfill_overwrites_only_requested_hour_partition(spark, tmp_path):
    input_dir = tmp_path / "files"
    table_path = str(tmp_path / "table")
    plain_log = input_dir / "hour_start=0" / "access.log"
    gzip_log = input_dir / "hour_start=3600" / "access.log.gz"
    for path in (plain_log, gzip_log):
        path.parent.mkdir(parents=True)
    plain_log.write_text(f"{log_line(size=5)}\n\n")
    gzip_log.write_bytes(gzip.compress(f"{log_line(status=404, size='-')}\n".encode()))
    load_log_files(spark, str(input_dir), table_path)
    assert sorted(compute_reconciliation_totals(spark, table_path).collect()) == [
        (0, -1, 1, 0),
        (0, 200, 1, 5),
        (3600, 404, 1, 0),
    ]

    plain_log.write_text(f"{log_line(size=7)}\n")
    gzip_log.write_bytes(gzip.compress(b"must not be loaded\n"))
    load_log_files(spark, str(input_dir), table_path, hours=[0])
    assert sorted(compute_reconciliation_totals(spark, table_path).collect()) == [
        (0, 200, 1, 7),
        (3600, 404, 1, 0),
    ]


def test_scratch_folder_is_under_shared_checkpoint_dir(spark):
    assert scratch_folder(spark, "work").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_scope_deletes_only_files_created_in_scope(spark):
    (unscoped_file,) = materialize(
        spark.range(1, numPartitions=1), "outside"
    ).inputFiles()
    with scratch_scope(spark):
        (scoped_file,) = materialize(
            spark.range(1, numPartitions=1), "inside"
        ).inputFiles()
    assert [
        Files(spark, path).exists(path) for path in (unscoped_file, scoped_file)
    ] == [True, False]


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(fake_spark, "work")
