"""Jobs that export and validate a log stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from streamlens.functions.ticks import HOUR, bucket_start, utc_date
from streamlens.operators.parsing import request_records, validate_lines
from streamlens.sources.sinks import append_batch, publish_partitions
from streamlens.sources.streams import Source
from streamlens.streaming.job import LIVE, Job, Run
from streamlens.streaming.repeats import with_deduplication

REQUEST_TABLE_SCHEMA = (
    "seq bigint, site string, arrival_ts timestamp, event_ts timestamp, ip string, auth_user string, url string,"
    " status int, bytes bigint, referrer string, agent string"
)
LINE_QUARANTINE_SCHEMA = (
    "seq bigint, site string, arrival_ts timestamp, outcome string, line string"
)


def run_request_export(
    spark: SparkSession,
    source: Source | str,
    output: str,
    checkpoint: str,
    run: Run = LIVE,
) -> Job:
    """Append each log line's URL, status and user agent to ``output`` as JSON, partitioned by arrival hour."""
    with Job(spark, checkpoint, run, interval=10) as job:
        records = request_records(
            job.read(source, "access_log"),
            bucket_start("arrival_ts", HOUR).alias("hour_start"),
        )
        # A partitioned sink only opens a file when it has rows to write, so empty batches create no files.
        job.to_files(records, output, file_format="json", partition_by=["hour_start"])
    return job


def run_log_ingest(
    spark: SparkSession,
    source: Source | str,
    output: str,
    checkpoint: str,
    run: Run = LIVE,
) -> Job:
    """Validate, deduplicate and store access log lines.

    Valid lines go to ``output/requests``, partitioned by UTC event date, and the rest to ``output/quarantine``.
    """
    is_valid = col("outcome") == "stored"
    metadata_cols = ["seq", "site", "arrival_ts"]
    request_cols = [
        "event_ts",
        "ip",
        "auth_user",
        "url",
        "status",
        "bytes",
        "referrer",
        "agent",
    ]

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        partition_cols = {"event_date": utc_date("event_ts"), "batch": lit(batch_id)}
        requests = (
            batch.filter(is_valid)
            .select(*metadata_cols, *request_cols)
            .withColumns(partition_cols)
        )
        publish_partitions(
            spark,
            requests.write.format("parquet"),
            f"{output}/requests",
            list(partition_cols),
        )
        append_batch(
            batch.filter(~is_valid).select(*metadata_cols, "outcome", "line"),
            f"{output}/quarantine",
            batch_id,
        )

    with Job(spark, checkpoint, run, interval=10) as job:
        validated = validate_lines(job.read(source, "access_log"))
        lines = validated.select(
            *metadata_cols,
            *request_cols,
            "outcome",
            when(~is_valid, col("line")).alias("line"),
        )
        job.for_each_batch(lines, with_deduplication(job, "seq", process_batch))
    return job
