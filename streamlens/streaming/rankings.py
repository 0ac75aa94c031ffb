"""Streaming top-k rankings of referrers, request parts, hashtags and words."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from streamlens.operators.parsing import (
    referrer_or_null,
    parse_lines,
    well_formed_lines,
    with_request_parts,
)
from streamlens.operators.posts import explode_terms
from streamlens.operators.ranking import TOP_K, rank_panes
from streamlens.operators.windows import WINDOW_SECONDS
from streamlens.sources.streams import Source
from streamlens.streaming.job import LIVE, Job, Run
from streamlens.streaming.panes import WindowAggregator

TOP_REFERRERS_SCHEMA = "tick bigint, rank int, referrer string, n bigint"
TOP_REQUEST_PARTS_SCHEMA = "tick bigint, rank int, name string, n bigint"
TRENDING_TERMS_SCHEMA = "tick bigint, kind string, rank int, token string, n bigint"


def rank_stream(
    job: Job,
    rows: DataFrame,
    key: str,
    output: str,
    *,
    by: Sequence[str] = (),
    size: int,
    slide: int,
    k: int,
) -> None:
    """Append each tick's ``k`` most frequent values of ``key``. Rows with a null key only advance the clock."""

    def build_report(panes: DataFrame, ticks: range) -> DataFrame:
        return rank_panes(
            panes.filter(col(key).isNotNull()),
            key,
            by=by,
            size=size,
            slide=slide,
            k=k,
            ticks=ticks,
        )

    keyed_rows = rows.select("arrival_ts", *by, key)
    WindowAggregator(job, keyed_rows, size=size, slide=slide, keys=[*by, key]).publish(
        build_report, output, tail=size - slide
    )


def run_top_referrers(
    spark: SparkSession,
    source: Source | str,
    output: str,
    checkpoint: str,
    run: Run = LIVE,
    *,
    size: int = WINDOW_SECONDS,
    slide: int = 1,
    k: int = TOP_K,
) -> Job:
    """Rank referrers over a five-minute window that slides every second."""
    with Job(spark, checkpoint, run) as job:
        lines = parse_lines(job.read(source, "access_log")).withColumn(
            "referrer", referrer_or_null()
        )
        rank_stream(job, lines, "referrer", output, size=size, slide=slide, k=k)
    return job


def run_top_request_parts(
    spark: SparkSession,
    source: Source | str,
    output: str,
    checkpoint: str,
    run: Run = LIVE,
    *,
    part: str = "strict_url",
    size: int = WINDOW_SECONDS,
    slide: int = 1,
    k: int = TOP_K,
) -> Job:
    """Rank ``strict_url``, ``method`` or ``protocol`` values over a five-minute window that slides every second."""
    with Job(spark, checkpoint, run) as job:
        requests = with_request_parts(well_formed_lines(job.read(source, "access_log")))
        rank_stream(
            job,
            requests.withColumn("name", col(part)),
            "name",
            output,
            size=size,
            slide=slide,
            k=k,
        )
    return job


def run_trending_terms(
    spark: SparkSession,
    source: Source | str,
    output: str,
    checkpoint: str,
    run: Run = LIVE,
    *,
    size: int = WINDOW_SECONDS,
    slide: int = 10,
    k: int = TOP_K,
) -> Job:
    """Rank hashtags and long words over a five-minute window that slides every ten seconds."""
    with Job(spark, checkpoint, run) as job:
        rank_stream(
            job,
            explode_terms(job.read(source, "posts")),
            "token",
            output,
            by=["kind"],
            size=size,
            slide=slide,
            k=k,
        )
    return job
