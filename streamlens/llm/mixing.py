"""Mix sources in configurable proportions using balanced sampling of whole documents."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    floor,
    get,
    least,
    lit,
    pmod,
    to_json,
    try_divide,
    when,
    xxhash64,
)

from streamlens.llm import cube
from streamlens.llm.batches import rebatch_by_group
from streamlens.llm.corpus import select_doc_texts, split_words
from streamlens.llm.spread import with_position
from streamlens.operators.skew import broadcast_or_salted_join
from streamlens.sources.scratch import materialize

# Number of cells merged per level. The flight phase leaves one in this many of a cell's documents undecided.
MERGE_FAN_IN = 32

Weighting = Callable[[DataFrame], DataFrame]


def weight_by_name(weights: Mapping[str | None, float]) -> Weighting:
    """Assign weights by source name, defaulting to zero for unlisted sources."""
    cases = [
        when(col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn("weight", coalesce(*cases, lit(0.0)))


def weight_round_robin(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to the sources in code-point order, with the null source last."""
    weight_array = lit([float(weight) for weight in weights])
    weight = get(weight_array, (col("position") % len(weights)).cast("int"))
    return lambda sources: with_position(sources, asc_nulls_last("source")).withColumn(
        "weight", weight
    )


def mix_sources(
    docs: DataFrame,
    weighting: Weighting,
    *,
    fraction: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    cell_docs: int = 8192,
) -> DataFrame:
    """Compute how many ``copies`` of each document to include in the mix.

    A budget of ``fraction`` of all words is split by the ``weight`` column that ``weighting`` adds to the sources.
    Each ``target`` is capped at ``max_repeats`` times its ``source_size``, and the excess is redistributed by weight.
    A document gets the integer part of its source's sampling rate, and the cube method rounds the fractional part
    so that the source's word and document counts both match their expected values. Returns ``doc_id``, ``source``,
    ``size`` in words, ``source_size``, ``target`` and ``copies``.

    Each source is sampled in cells of about ``cell_docs`` documents, and undecided documents are merged level by
    level, so no task holds a large source. The result is independent of row order and partitioning.
    Null and empty texts have size zero, a source without words gets no copies, null is treated as a regular source,
    and long texts are never truncated. Duplicate rows are sampled separately. Rows without a ``doc_id`` and extra
    columns are ignored, and empty input returns no rows.
    """
    source = col("source").cast("string")
    size = F.size(split_words("text")).cast("bigint")
    units = materialize(
        select_doc_texts(docs, source).select("doc_id", "source", size.alias("size")),
        "sizes",
    )
    totals = units.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("documents")
    )
    sources = _with_targets(
        materialize(weighting(totals), "sources"), fraction, max_repeats
    )

    join_key = to_json(array("source")).alias("key")
    sources = sources.select(
        join_key,
        "source_size",
        "target",
        ceil(col("documents") / cell_docs).alias("cells"),
    )
    rate = least(
        coalesce(try_divide("target", "source_size"), lit(0.0)), lit(max_repeats)
    )
    units = broadcast_or_salted_join(
        units.select("*", join_key), sources, by="key", spread="doc_id"
    )
    units = units.withColumns({"whole": floor(rate), "chance": rate - floor(rate)})

    sampled = _draw_balanced_sample(
        units,
        sources.agg(F.max("cells")).first()[0] or 1,
        max(2, cell_docs // MERGE_FAN_IN),
        seed,
    )
    copies = (col("whole") + col("chance")).cast("bigint").alias("copies")
    return sampled.select("doc_id", "source", "size", "source_size", "target", copies)


def _with_targets(sources: DataFrame, fraction: float, max_repeats: int) -> DataFrame:
    """Add each source's ``target`` by water-filling the word budget. Each iteration collects one row of totals."""
    weight = col("weight")
    cap = (max_repeats * col("source_size")).cast("double")
    words_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = cap <= words_per_weight * weight
        remaining_budget = F.sum("source_size") * fraction - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        n_capped, remaining_words, uncapped_weight = sources.agg(
            count_if(is_capped), remaining_budget, F.sum(when(~is_capped, weight))
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", least(cap, words_per_weight * weight))
        words_per_weight = max(words_per_weight, remaining_words / uncapped_weight)
        prev_n_capped = n_capped


def _draw_balanced_sample(
    units: DataFrame, max_cells: int, leave: int, seed: int
) -> DataFrame:
    """Round every ``chance`` to 0 or 1. A source's landing phase runs once it is down to a single cell."""
    decided_by_level = []
    while True:
        doc_hash = xxhash64("doc_id", lit(seed), lit(len(decided_by_level)))
        cell_id = xxhash64(
            "key", pmod(doc_hash, "cells"), lit(seed), lit(len(decided_by_level))
        )
        cells = units.withColumn("cell", cell_id).repartition("cell")
        cells = cells.sortWithinPartitions("cell", desc("size"), doc_hash, "doc_id")
        sampled = materialize(
            cells.mapInArrow(partial(_sample_cells, leave=leave), cells.schema),
            "flight",
        )
        is_decided = col("chance").isin(0.0, 1.0)
        decided_by_level.append(sampled.filter(is_decided))
        if max_cells == 1:
            return reduce(DataFrame.unionByName, decided_by_level)
        units = sampled.filter(~is_decided).withColumn(
            "cells", ceil(col("cells") / MERGE_FAN_IN)
        )
        max_cells = math.ceil(max_cells / MERGE_FAN_IN)


def _sample_cells(
    batches: Iterable[pa.RecordBatch], leave: int
) -> Iterator[pa.RecordBatch]:
    for batch, bounds in rebatch_by_group(batches, "cell"):
        probs = batch["chance"].to_numpy().copy()
        sizes = batch["size"].to_numpy().astype(float)
        seeds = batch["cell"].to_numpy().view(np.uint64)
        cell_counts = batch["cells"].to_numpy()
        for start, end in zip(bounds, bounds[1:]):
            rng = np.random.default_rng(seeds[start])
            if cell_counts[start] == 1:
                cube.run_landing_phase(probs[start:end], sizes[start:end], rng)
            else:
                cube.run_flight_phase(probs[start:end], sizes[start:end], rng, leave)
        yield batch.set_column(
            batch.schema.get_field_index("chance"), "chance", pa.array(probs)
        )
