"""Jobs that compute running statistics for a post stream and archive it."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from streamlens.functions.text import language
from streamlens.functions.ticks import next_tick
from streamlens.operators.posts import (
    deduplicate_posts,
    length_aggregates,
    filter_posts_with_text,
    with_utf16_length,
)
from streamlens.operators.windows import sum_aggregates
from streamlens.sources.archives import (
    LOSSLESS_JSON_OPTIONS,
    TEXT_WRITE_OPTIONS,
    to_text_rows,
)
from streamlens.sources.sinks import append_batch
from streamlens.sources.streams import Source
from streamlens.streaming.job import LIVE, Job, Run, cached
from streamlens.streaming.panes import WindowAggregator
from streamlens.streaming.repeats import SeenKeyStore

POST_LENGTHS_SCHEMA = "tick bigint, batch_posts bigint, batch_max bigint, total_posts bigint, max_length bigint"
LANGUAGE_LENGTHS_SCHEMA = "lang string, tick bigint, total_posts bigint, mean_length double, max_length bigint"

_RUNNING_OUTPUT_SCHEMA = f"lang string, {POST_LENGTHS_SCHEMA}, mean_length double"
_RUNNING_STATE_SCHEMA = "posts bigint, units bigint, longest bigint"


def _update_length_state(
    key: tuple, batches: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Update one language's running length statistics from its newly closed panes, one per tick."""
    prev_posts, prev_units, prev_max = state.get if state.exists else (0, 0, 0)
    panes = pd.concat(batches, ignore_index=True).sort_values("pane")
    total_posts = prev_posts + panes["batch_posts"].cumsum()
    total_units = prev_units + panes["batch_units"].cumsum()
    max_length = panes["batch_max"].cummax().clip(lower=prev_max)
    state.update(
        (int(total_posts.iloc[-1]), int(total_units.iloc[-1]), int(max_length.iloc[-1]))
    )
    yield panes[["lang", "batch_posts", "batch_max"]].assign(
        tick=panes["pane"],
        total_posts=total_posts,
        max_length=max_length,
        mean_length=total_units / total_posts,
    )


def _compute_running_lengths(
    job: Job, source: Source | str, lang: Column, batch: int, output: str
) -> DataFrame:
    lengths = with_utf16_length(
        filter_posts_with_text(job.read(source, "posts"))
    ).select("arrival_ts", lang.alias("lang"), "units")
    aggregator = WindowAggregator(
        job,
        lengths,
        size=batch,
        slide=batch,
        keys=["lang"],
        measures=length_aggregates(),
    )
    closed_panes = aggregator.relay(
        [
            *sum_aggregates(["batch_posts", "batch_units"]),
            F.max("batch_max").alias("batch_max"),
        ],
        output,
    )
    return (
        closed_panes.where(col("batch_posts") > 0)
        .groupBy("lang")
        .applyInPandasWithState(
            _update_length_state,
            _RUNNING_OUTPUT_SCHEMA,
            _RUNNING_STATE_SCHEMA,
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )


def run_post_lengths(
    spark: SparkSession,
    source: Source | str,
    output: str,
    checkpoint: str,
    run: Run = LIVE,
    *,
    batch: int = 1,
) -> Job:
    """Emit the running post count and maximum length after each non-empty window of ``batch`` seconds."""
    with Job(spark, checkpoint, run) as job:
        running_stats = _compute_running_lengths(job, source, lit("all"), batch, output)
        job.to_files(running_stats.drop("lang", "mean_length"), output)
    return job


def run_language_lengths(
    spark: SparkSession,
    source: Source | str,
    output: str,
    checkpoint: str,
    run: Run = LIVE,
    *,
    batch: int = 60,
) -> Job:
    """Emit each language's running post count, mean length and maximum length, by minute."""
    with Job(spark, checkpoint, run, interval=10) as job:
        running_stats = _compute_running_lengths(
            job, source, language(col("lang")), batch, output
        )
        job.to_files(running_stats.drop("batch_posts", "batch_max"), output)
    return job


def run_text_archive(
    spark: SparkSession,
    source: Source | str,
    output: str,
    checkpoint: str,
    run: Run = LIVE,
    *,
    batch: int = 600,
) -> Job:
    """Archive all post texts, partitioned by the end time of their ``batch``-second arrival window."""
    with Job(spark, checkpoint, run, interval=10) as job:
        posts = filter_posts_with_text(job.read(source, "posts")).withColumn(
            "tick", next_tick("arrival_ts", batch)
        )
        job.to_files(
            to_text_rows(posts),
            output,
            file_format="text",
            partition_by=["batch_ms"],
            **TEXT_WRITE_OPTIONS,
        )
    return job


def run_json_archive(
    spark: SparkSession,
    source: Source | str,
    output: str,
    checkpoint: str,
    run: Run = LIVE,
) -> Job:
    """Append the first occurrence of each post to a JSON archive, losslessly and exactly once."""
    with Job(spark, checkpoint, run, interval=10) as job:
        seen_keys = SeenKeyStore.posts(job)

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            content_cols = {
                name: col(name)
                for name in batch.columns
                if name not in ("post_id", "arrival_ts")
            }
            with cached(deduplicate_posts(batch, **content_cols)) as posts:
                append_batch(
                    seen_keys.admit(posts, batch_id),
                    output,
                    batch_id,
                    "json",
                    **LOSSLESS_JSON_OPTIONS,
                )

        job.for_each_batch(job.read(source, "posts"), process_batch)
    return job
