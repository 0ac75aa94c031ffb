"""JSON archive of request records, with small-file compaction.

The export job appends a few files to ``hour_start=<epoch second>`` in every batch. Compaction rewrites a completed
hour under ``_compacted`` with a manifest of the files it replaces, and commits both in a single rename. Readers use
the compacted files in place of those in the manifest, so they always see each record exactly once, including
late-arriving records. Replaced files are not deleted, since they may be externally owned or still open in a reader.
"""

from __future__ import annotations

import json
import math
import re
from collections import defaultdict
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, regexp_extract

from streamlens.sources.files import Files
from streamlens.sources.sinks import read_folders, read_result, staging_folder

REQUEST_RECORD_SCHEMA = "url string, status int, agent string"
HOURLY_RECORD_SCHEMA = f"{REQUEST_RECORD_SCHEMA}, hour_start bigint"
_HOUR_PARTITION_PATTERN = r".*/hour_start=(-?\d+)(?:/|$)"


def write_request_records(df: DataFrame, path: str) -> None:
    """Append request records to a JSON directory."""
    df.write.mode("append").json(path)


def read_request_records(spark: SparkSession, path: str) -> DataFrame:
    """Read both compacted and uncompacted request records from a JSON directory."""
    return RequestArchive(spark, path).read().drop("hour_start", "compacted")


class RequestArchive:
    """Reads and compacts the request archive at ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path
        self._files = Files(spark, path)
        self._compacted = f"{path}/_compacted"

    def read(self) -> DataFrame:
        """Return each record exactly once, with its ``hour_start`` and a ``compacted`` flag."""
        hours = self._compacted_hours()
        if not hours:
            return self._exported().withColumn("compacted", lit(False))
        replaced = {name for hour in hours for name in self._replaced_names(hour)}
        raw_files = [
            path
            for path in self._exported_files()
            if _relative_file_path(path) not in replaced
        ]
        compacted_dirs = [f"{self._compacted}/hour_start={hour}" for hour in hours]
        return self._records(raw_files, compacted=False).unionByName(
            self._records(compacted_dirs, compacted=True)
        )

    def compact(self, records_per_file: int = 2_000_000) -> list[int]:
        """Compact all pending hours except the latest, which is still open. Return the newly compacted hours."""
        files_by_hour = defaultdict(list)
        for path in self._exported_files():
            files_by_hour[int(re.match(_HOUR_PARTITION_PATTERN, path)[1])].append(path)
        pending_hours = sorted(
            set(sorted(files_by_hour)[:-1]) - set(self._compacted_hours())
        )
        for hour in pending_hours:
            self._compact_hour(hour, files_by_hour[hour], records_per_file)
        return pending_hours

    def replaced_files(self) -> list[str]:
        """List the small files superseded by compaction."""
        return [
            f"{self._path}/{name}"
            for hour in self._compacted_hours()
            for name in self._replaced_names(hour)
        ]

    def _compact_hour(self, hour: int, paths: list[str], records_per_file: int) -> None:
        """Compact one hourly partition, copying records as raw text to preserve them byte for byte."""
        df = read_folders(self._spark, paths, "value string", "text")
        staging_dir = staging_folder(self._compacted)
        source_count = df.count()
        df.repartition(max(1, math.ceil(source_count / records_per_file))).write.text(
            staging_dir
        )
        if (
            written_count := self._spark.read.text(f"{staging_dir}/part-*").count()
        ) != source_count:
            self._files.remove(staging_dir)
            raise OSError(
                f"hour {hour} has {source_count} records, but its compacted copy has {written_count}"
            )
        self._files.write_text(
            f"{staging_dir}/_replaces",
            json.dumps(sorted(map(_relative_file_path, paths))),
        )
        self._files.move(staging_dir, f"{self._compacted}/hour_start={hour}")

    def _exported(self) -> DataFrame:
        return read_result(self._spark, self._path, HOURLY_RECORD_SCHEMA, "json")

    def _exported_files(self) -> list[str]:
        """List the exported files. Spark only includes those the export job has committed."""
        return list(map(unquote, self._exported().inputFiles()))

    def _compacted_hours(self) -> list[int]:
        return [
            int(re.match(_HOUR_PARTITION_PATTERN, folder)[1])
            for folder in self._files.glob(f"{self._compacted}/hour_start=*")
        ]

    def _replaced_names(self, hour: int) -> list[str]:
        return json.loads(
            self._files.read_text(f"{self._compacted}/hour_start={hour}/_replaces")
        )

    def _records(self, paths: list[str], compacted: bool) -> DataFrame:
        hour = (
            regexp_extract("_metadata.file_path", _HOUR_PARTITION_PATTERN, 1)
            if paths
            else lit(None)
        )
        df = read_folders(self._spark, paths, REQUEST_RECORD_SCHEMA, "json")
        return df.withColumns(
            {"hour_start": hour.cast("bigint"), "compacted": lit(compacted)}
        )


def _relative_file_path(path: str) -> str:
    """Return the file path starting at its hour partition, which stays the same if the archive is moved."""
    return path[path.rindex("/hour_start=") + 1 :]
