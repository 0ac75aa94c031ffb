"""A table of the latest session per IP address, seeded from an earlier run and updated from a stream.

Each row stores the ``saved`` session and the ``latest`` session from the log in separate columns, which are
merged on read. This makes the result independent of batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    greatest,
    least,
    lit,
    max_by,
    struct,
    when,
)

from streamlens.functions.ticks import MICROS_PER_SECOND, micros_between
from streamlens.operators.parsing import well_formed_lines
from streamlens.operators.sessions import (
    CLICK_COLUMNS,
    COUNTERS,
    MAX_CLICKS,
    SESSION_GAP,
    STATUS_COUNTERS,
    build_session_fragments,
    merge_sessions,
)
from streamlens.operators.skew import deterministic_salt
from streamlens.sources.files import Files
from streamlens.sources.keyed import KeyedTable
from streamlens.sources.sinks import INITIAL_BATCH
from streamlens.sources.streams import Source
from streamlens.sources.tables import SCHEMAS
from streamlens.streaming.job import LIVE, Job, Run, cached

STORE_SHARDS = 16
_COUNTER_FIELDS = ", ".join(f"{name}: bigint" for name in COUNTERS)
_STORE_SCHEMA = (
    f"ip string, first_heard timestamp, saved struct<last_seen: timestamp, {_COUNTER_FIELDS}, clickstream: array<string>>,"
    f" latest struct<first_ts: timestamp, last_ts: timestamp, {_COUNTER_FIELDS},"
    " clicks: array<struct<ts: timestamp, seq: bigint, url: string>>>"
)


def run_session_store(
    spark: SparkSession,
    source: Source | str,
    output: str,
    checkpoint: str,
    run: Run = LIVE,
    *,
    saved_sessions: str | None = None,
    shards: int = STORE_SHARDS,
    gap: int = SESSION_GAP,
    max_clicks: int = MAX_CLICKS,
) -> Job:
    """Upsert the latest session per IP address into a store seeded from an earlier run's ``saved_sessions`` table.

    IP addresses are spread across ``shards`` partitions. This number must not change for the lifetime of the store.
    """
    store = _open_store(spark, output, shards)
    fs = Files(spark, output)
    marker_path = f"{output}/_resumed"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with (
            cached(
                build_session_fragments(batch_df, width=gap, max_clicks=max_clicks)
            ) as fragments,
            cached(
                store.read(before=batch_id, keys=fragments.select("ip"))
            ) as stored_df,
        ):
            previous_sessions = stored_df.filter(col("latest").isNotNull()).select(
                "ip", "latest.*"
            )
            sessions = merge_sessions(
                previous_sessions.unionByName(fragments), gap=gap, max_clicks=max_clicks
            )
            latest_sessions = sessions.groupBy("ip").agg(
                max_by(
                    struct("first_ts", "last_ts", *COUNTERS, "clicks"), "first_ts"
                ).alias("latest"),
                F.min("first_ts").alias("first_ts"),
            )
            updates = latest_sessions.join(stored_df.drop("latest"), "ip", "left")
            store.upsert(
                updates.withColumn("first_heard", least("first_heard", "first_ts")),
                batch_id,
            )

    with Job(spark, checkpoint, run, interval=10) as job:
        if saved_sessions is not None and not fs.exists(marker_path):
            saved_df = spark.read.schema(SCHEMAS["saved_sessions"]).parquet(
                saved_sessions
            )
            store.upsert(_to_store_rows(saved_df), INITIAL_BATCH)
            fs.make_folder(marker_path)
        job.for_each_batch(
            well_formed_lines(job.read(source, "access_log")).select(*CLICK_COLUMNS),
            process_batch,
        )
    return job


def read_session_store(
    spark: SparkSession, path: str, gap: int = SESSION_GAP, max_clicks: int = MAX_CLICKS
) -> DataFrame:
    """Return the latest session per IP address with its change type.

    ``change`` is ``inserted``, ``kept``, ``continued`` or ``replaced``. An IP's first session in the log continues
    its saved session unless it starts more than ``gap`` seconds after that session's last activity.
    """
    saved, latest = col("saved"), col("latest")
    is_first = latest["first_ts"] == col("first_heard")
    change_type = (
        when(saved.isNull(), "inserted")
        .when(latest.isNull(), "kept")
        .when(
            is_first
            & (
                micros_between(saved["last_seen"], "first_heard")
                <= gap * MICROS_PER_SECOND
            ),
            "continued",
        )
        .otherwise("replaced")
    )
    retained = when(col("change") != "replaced", saved)
    url_arrays = [
        coalesce(urls, array())
        for urls in (retained["clickstream"], latest["clicks"]["url"])
    ]
    totals = {
        name: coalesce(retained[name], lit(0)) + coalesce(latest[name], lit(0))
        for name in COUNTERS
    }
    return (
        _open_store(spark, path)
        .read()
        .withColumn("change", change_type)
        .withColumn("last_seen", greatest(retained["last_seen"], latest["last_ts"]))
        .withColumns(
            {**totals, "clickstream": F.slice(concat(*url_arrays), 1, max_clicks)}
        )
        .select(
            "ip",
            "change",
            "last_seen",
            "session_length",
            "clickstream",
            *STATUS_COUNTERS,
        )
    )


def _open_store(
    spark: SparkSession, path: str, shards: int = STORE_SHARDS
) -> KeyedTable:
    return KeyedTable(
        spark, path, _STORE_SCHEMA, ["ip"], deterministic_salt("ip", shards)
    )


def _to_store_rows(saved_df: DataFrame) -> DataFrame:
    counters = [
        coalesce(col("statuses")[name], lit(0)).cast("bigint").alias(name)
        for name in STATUS_COUNTERS
    ]
    return saved_df.select(
        "ip",
        struct("last_seen", "session_length", *counters, "clickstream").alias("saved"),
    )
