"""Text and JSON archives of posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, size, spark_partition_id, split

from streamlens.sources.files import Files
from streamlens.sources.sinks import publish_partitions, read_folders, read_result
from streamlens.sources.tables import SCHEMAS

# Spark's default format truncates timestamps to milliseconds.
LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
# Keep text files small because they are read back in wholetext mode.
TEXT_WRITE_OPTIONS = {"maxRecordsPerFile": "50000"}


def to_text_rows(posts_df: DataFrame) -> DataFrame:
    """Select the text archive columns: ``text`` and the partition column ``batch_ms``, derived from ``tick``."""
    return posts_df.select("text", (col("tick") * 1000).alias("batch_ms"))


def write_text_batches(posts_df: DataFrame, path: str, num_ticks: int) -> None:
    """Write post text to one partition per ``tick`` (``num_ticks`` in total), skipping existing partitions."""
    spark = posts_df.sparkSession
    text_df = to_text_rows(posts_df)
    if num_ticks > (parallelism := spark.sparkContext.defaultParallelism):
        # Creating many small directories is slow, so spread them across all cores without sending a large batch to one task.
        text_df = text_df.repartition(parallelism, "batch_ms", spark_partition_id())
    publish_partitions(
        spark,
        text_df.write.format("text").options(**TEXT_WRITE_OPTIONS),
        path,
        ["batch_ms"],
    )


def read_text_batches(spark: SparkSession, path: str) -> DataFrame:
    """Read a text archive as one row per ``line``, with its ``batch_ms``. Multiline posts produce multiple rows."""
    if not Files(spark, path).has_match(f"{path}/batch_ms=*"):
        return spark.createDataFrame([], "batch_ms bigint, line string")
    # Reading line by line would strip a file's leading U+FEFF as a BOM, but here it is part of a post.
    files_df = read_folders(spark, [path], "value string", "text", wholetext="true")
    lines = split("value", r"\r\n|\r|\n")
    return files_df.withColumn("lines", lines).select(
        col("batch_ms").cast("bigint"),
        explode(F.slice("lines", 1, size("lines") - 1)).alias("line"),
    )


def read_post_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON archive of posts."""
    return read_result(spark, path, SCHEMAS["posts"], "json", **LOSSLESS_JSON_OPTIONS)
