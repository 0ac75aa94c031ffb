"""Run a streaming job over a stored table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from streamlens.functions.ticks import bucket_start
from streamlens.sources.files import Files
from streamlens.sources.scratch import scratch_folder
from streamlens.sources.streams import Source
from streamlens.sources.tables import SCHEMAS, read_table, table_path
from streamlens.streaming.job import CATCH_UP, FINISH, Job

PERIOD_SETTING = "spark.streamlens.replay.periodSeconds"


def replay_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    run_job: Callable[..., Job],
    **options,
) -> str:
    """Replay an entire table through a streaming job and return the job's output path in the scratch directory.

    A stored table's files are unordered, so by default they are ingested all at once and the job orders the rows
    itself. For a long history, set ``PERIOD_SETTING``: the table is then copied once, partitioned by arrival
    period, and each period is processed and committed before the next. A job's ``log_source`` is partitioned into
    the same periods. Both modes produce the same result.
    """
    work_dir = scratch_folder(spark, run_job.__name__)
    source = table_path(data_dir, table)
    job_paths = f"{work_dir}/output", f"{work_dir}/checkpoint"
    if period := int(spark.conf.get(PERIOD_SETTING, "0")):
        fs = Files(spark, work_dir)
        source = f"{work_dir}/inbox"
        inputs = {source: read_table(spark, data_dir, table)}
        if "log_source" in options:
            inputs[f"{work_dir}/log"] = _read_stored_log(spark, options["log_source"])
            options["log_source"] = f"{work_dir}/log"
        for input_dir, df in inputs.items():
            df = df.withColumn("period", bucket_start("arrival_ts", period))
            df.hint("rebalance", "period").write.partitionBy("period").parquet(
                f"{input_dir}-periods"
            )
            fs.make_folder(input_dir)
        for start in sorted(
            {
                int(path.rpartition("=")[2])
                for path in fs.glob(f"{work_dir}/*-periods/period=*")
            }
        ):
            for input_dir in inputs:
                if fs.exists(partition_path := f"{input_dir}-periods/period={start}"):
                    fs.move(partition_path, f"{input_dir}/{start}")
            run_job(spark, source, *job_paths, CATCH_UP, **options)
    run_job(spark, source, *job_paths, FINISH, **options)
    return job_paths[0]


def _read_stored_log(spark: SparkSession, source: Source | str) -> DataFrame:
    source = Source(source) if isinstance(source, str) else source
    options = {"recursiveFileLookup": "true", **source.options}
    return spark.read.load(
        source.location, source.format, SCHEMAS["access_log"], **options
    )
