"""Streaming readers for landed tables and for the ingest job's raw line sources."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from streamlens.sources.files import Files

KAFKA_RECORD_SCHEMA = "key binary, value binary"
DEFAULT_SITE = "default"


@dataclass(frozen=True)
class Source:
    """Configuration for a streaming source.

    ``location`` is a file or directory, ``host:port`` for a socket, or the bootstrap servers for Kafka.
    ``options`` are passed to Spark's reader unchanged.
    """

    location: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)


def stream_files(
    spark: SparkSession,
    source: Source | str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a landing directory or a single file as a stream with an explicit schema."""
    source = Source(source) if isinstance(source, str) else source
    if any(option.lower().endswith("pertrigger") for option in source.options):
        raise ValueError(
            "limit batches with files_per_batch, so that a finishing job knows to wait for all files"
        )
    path = source.location
    if Files(spark, path).is_file(path):
        # Spark only streams directories and globs, so use a glob that matches just this file.
        parent_dir, separator, filename = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{filename}}}"
    options = {"recursiveFileLookup": "true", **source.options}
    if files_per_batch:
        options["maxFilesPerTrigger"] = str(files_per_batch)
    return (
        spark.readStream.format(source.format)
        .schema(schema)
        .options(**options)
        .load(path)
    )


def connection_options(source: Source) -> dict[str, str]:
    """Return the reader options for connecting to a ``socket`` or ``kafka`` source."""
    if source.format == "socket":
        host, _, port = source.location.rpartition(":")
        return {"host": host, "port": port, **source.options}
    return {
        "kafka.bootstrap.servers": source.location,
        "startingOffsets": "earliest",
        **source.options,
    }


def stream_raw_lines(
    spark: SparkSession,
    source: Source,
    default_site: str = DEFAULT_SITE,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream ``(site, line)`` from a socket, a Kafka topic, text files, or files of Kafka records.

    The Kafka record key identifies the site. Lines without a key are assigned to ``default_site``.
    """
    if source.format in ("socket", "kafka"):
        raw_df = (
            spark.readStream.format(source.format)
            .options(**connection_options(source))
            .load()
        )
    else:
        schema = "value string" if source.format == "text" else KAFKA_RECORD_SCHEMA
        raw_df = stream_files(spark, source, schema, files_per_batch)
    key = col("key") if "key" in raw_df.columns else lit(None)
    return raw_df.select(
        coalesce(key.cast("string"), lit(default_site)).alias("site"),
        col("value").cast("string").alias("line"),
    )
