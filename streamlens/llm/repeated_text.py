"""Exact substring deduplication using a distributed prefix-free parse.

Suffixes with a common prefix start in phrases that end with the same trigger, so the suffix sort can be
partitioned by trigger, and triggers that occur only once can be skipped:

1. Parse blocks of documents and shuffle only the trigger counts, excluding exact duplicate documents.
2. Group the phrases of repeated triggers by trigger, each with a few bytes of trailing context.
3. Sort their substrings by suffix rank in that phrase dictionary, breaking ties on the raw bytes that follow.
   Mark the first occurrence of each distinct substring.
4. In each block, remove duplicate documents and the unmarked substrings of phrases with repeated triggers.

Substrings are compared byte for byte and whole documents by SHA-256, so the result is exact.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    octet_length,
    pmod,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from streamlens.llm.batches import binary_array, rebatch_by_group
from streamlens.llm.corpus import select_doc_bytes
from streamlens.llm.prefix_free import PrefixFreeParser, Phrases
from streamlens.operators.skew import with_group_aggregate
from streamlens.sources.scratch import materialize

MIN_LENGTH = 16
_COUNTS_SCHEMA = "trigger bigint, block int, n bigint"
_OCCURRENCES_SCHEMA = "crowded boolean, block int, low tinyint, context binary, doc_id bigint, origin bigint"
# `columns` is a bitmask of first occurrences, offset from `origin`. Skewed triggers set one bit and include `string`.
_MARKS_SCHEMA = "doc_id bigint, origin bigint, block int, columns bigint, string binary"
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"


def remove_repeated_text(
    docs: DataFrame,
    *,
    length: int = 100,
    block_bytes: int = 4 << 20,
    trigger_rows: int = 20_000,
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that also occurs earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by start offset. Substrings never span documents and are matched
    against the original input. Returns ``doc_id``, ``n_bytes``, the maximal ``removed`` spans, and the ``kept``
    bytes, which may be split inside a multi-byte character.

    Each task holds one block of about ``block_bytes``, or one very long text, at a time. Triggers with more than
    ``trigger_rows`` occurrences are partitioned by context, and their substrings are then deduplicated individually.
    Neither setting affects the result. Nothing is removed from null, empty or short texts. Rows with the same id
    each produce an output row and are ordered by their bytes, so the second of two identical texts is removed.
    Rows with a null id and extra columns are ignored. Empty input returns no rows.
    """
    if length < MIN_LENGTH:
        raise ValueError(f"length must be at least {MIN_LENGTH}")
    parser = PrefixFreeParser(length)
    texts = select_doc_bytes(docs)
    digest = unhex(sha2("text", 256)).alias("digest")
    size = octet_length("text").alias("n_bytes")
    digests = materialize(texts.select("doc_id", digest, size), "digests")
    block_id = _block_id(digests, block_bytes)
    duplicates = materialize(
        _exact_duplicates(digests, length).withColumn("block", block_id), "copies"
    )
    # The texts are shuffled only once; all three passes over the blocks reuse this shuffle.
    blocks = texts.withColumn("block", block_id).repartition("block").groupBy("block")

    def apply_per_block(
        func: Callable[[_Block, pa.Table], pa.Table], metadata: DataFrame, schema: str
    ) -> DataFrame:
        cogrouped = blocks.cogroup(metadata.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda rows, block_metadata: func(_Block(rows, parser), block_metadata),
            schema,
        )

    triggers = _repeated_triggers(
        apply_per_block(_Block.trigger_counts, duplicates, _COUNTS_SCHEMA), trigger_rows
    )
    marks = _first_occurrence_marks(
        apply_per_block(_Block.occurrences, triggers, _OCCURRENCES_SCHEMA),
        parser,
        trigger_rows,
    )
    metadata = triggers.unionByName(marks, allowMissingColumns=True).unionByName(
        duplicates, allowMissingColumns=True
    )
    return apply_per_block(_Block.without_repeats, metadata, _RESULT_SCHEMA)


def _block_id(digests: DataFrame, block_bytes: int) -> Column:
    total_bytes = digests.agg(F.sum("n_bytes")).first()[0] or 0
    num_blocks = max(
        math.ceil(total_bytes / block_bytes),
        int(digests.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    return pmod(xxhash64("doc_id"), lit(num_blocks)).cast("int")


def _exact_duplicates(digests: DataFrame, length: int) -> DataFrame:
    eligible = digests.filter(col("n_bytes") >= length)
    with_first_id = with_group_aggregate(
        eligible, "first_id", F.min, "doc_id", by="digest", spread="doc_id"
    )
    return with_first_id.filter(col("doc_id") > col("first_id")).select(
        "doc_id", "digest"
    )


def _repeated_triggers(counts: DataFrame, trigger_rows: int) -> DataFrame:
    """Return the triggers that occur more than once in the corpus, with at most one row per trigger and block."""
    totals = counts.withColumn(
        "n", F.sum("n").over(Window.partitionBy("trigger"))
    ).filter(col("n") > 1)
    return totals.select(
        "block", "trigger", (col("n") > trigger_rows).alias("crowded")
    ).repartition("block")


def _first_occurrence_marks(
    occurrences: DataFrame, parser: PrefixFreeParser, trigger_rows: int
) -> DataFrame:
    # Each block emits a context only once, so groups for skewed triggers have the same size bound as the rest.
    context_key = xxhash64("context", floor(col("block") / trigger_rows))
    trigger_key = xxhash64(
        substring("context", parser.reach - col("low"), parser.trigger_bytes)
    )
    group_key = when(col("crowded"), context_key).otherwise(trigger_key)
    sorted_df = (
        occurrences.repartition(group_key)
        .withColumn("group", group_key)
        .sortWithinPartitions("group")
    )
    marks = sorted_df.mapInArrow(
        lambda batches: _mark_first_occurrences(batches, parser), _MARKS_SCHEMA
    )
    location = struct("doc_id", "origin", "block", "columns")
    passthrough_key = when(col("string").isNull(), struct("block", "origin"))
    first_marks = marks.groupBy("string", passthrough_key).agg(
        F.min(location).alias("first")
    )
    return first_marks.select("first.block", "first.origin", "first.columns")


def _mark_first_occurrences(
    batches: Iterable[pa.RecordBatch], parser: PrefixFreeParser
) -> Iterator[pa.RecordBatch]:
    for batch, _ in rebatch_by_group(batches, "group"):
        batch = batch.sort_by([("doc_id", "ascending"), ("origin", "ascending")])
        low = batch["low"].to_numpy().astype(np.int64)
        high = low + pc.binary_length(batch["context"]).to_numpy() - (parser.length - 1)
        contexts = np.zeros((len(batch), parser.context_bytes), np.uint8)
        contexts[parser.used_bytes(low, high)] = np.frombuffer(
            b"".join(np.asarray(batch["context"])), np.uint8
        )
        is_first = parser.first_strings(contexts, low, high)
        is_skewed = np.asarray(batch["crowded"])
        locations = batch.select(["doc_id", "origin", "block"])

        indices = np.flatnonzero(is_first.any(axis=1) & ~is_skewed)
        bitmasks = is_first[indices] @ (1 << np.arange(parser.reach))
        yield _build_marks_batch(
            locations.take(indices), bitmasks, pa.nulls(len(indices), pa.binary())
        )

        indices, offsets = np.nonzero(is_first & is_skewed[:, None])
        substrings = sliding_window_view(contexts, parser.length, axis=1)[
            indices, offsets
        ].ravel()
        yield _build_marks_batch(
            locations.take(indices),
            1 << offsets,
            binary_array(substrings, np.full(len(indices), parser.length)),
        )


def _build_marks_batch(
    locations: pa.RecordBatch, bitmasks: np.ndarray, substrings: pa.Array
) -> pa.RecordBatch:
    return locations.append_column("columns", pa.array(bitmasks)).append_column(
        "string", substrings
    )


class _Block:
    """A block of texts in corpus order. Each pass reparses them, which is cheaper than storing the parse."""

    def __init__(self, texts: pa.Table, parser: PrefixFreeParser) -> None:
        texts = texts.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.parser = parser
        self.number = texts["block"][0]
        self.doc_ids = texts["doc_id"].to_numpy()
        self.data, self.bounds = parser.lay_out(texts["text"].to_pylist())

    def trigger_counts(self, duplicates: pa.Table) -> pa.Table:
        """Count the occurrences of each trigger, excluding the given duplicate documents."""
        is_original = ~self._are_copies(duplicates)
        chunks = [
            phrases.trigger[is_original[phrases.document]]
            for phrases in self.parser.parse(self.data, self.bounds)
        ]
        triggers, counts = np.unique(
            np.concatenate([np.empty(0, np.int64), *chunks]), return_counts=True
        )
        return pa.table(
            {
                "trigger": triggers,
                "block": pa.repeat(self.number, len(triggers)),
                "n": counts,
            }
        )

    def occurrences(self, triggers: pa.Table) -> pa.Table:
        """Return the first occurrence in this block of each distinct context of the given triggers."""
        skewed_triggers = triggers.filter(triggers["crowded"])["trigger"].to_numpy()
        empty_phrases = Phrases(*np.empty((len(Phrases._fields), 0), np.int64))
        tables = [
            _earliest_per_context(self._contexts(phrases, skewed_triggers))
            for phrases in self._phrases_of(triggers)
        ]
        return _earliest_per_context(
            pa.concat_tables([self._contexts(empty_phrases, skewed_triggers), *tables])
        )

    def without_repeats(self, metadata: pa.Table) -> pa.Table:
        """Deduplicate the block using its repeated triggers, first-occurrence marks and duplicate documents."""
        starts, ends = self._repeated_spans(metadata)
        span_offsets = np.searchsorted(starts, self.bounds)
        doc_starts = np.repeat(self.bounds[:-1], np.diff(span_offsets))
        spans = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        sizes = np.diff(self.bounds)
        removed_sizes = np.diff(np.append(0, np.cumsum(ends - starts))[span_offsets])
        kept_spans = zip([self.bounds[0], *ends], [*starts, self.bounds[-1]])
        kept = binary_array(
            np.concatenate([self.data[start:end] for start, end in kept_spans]),
            sizes - removed_sizes,
        )
        removed = pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans)
        return pa.table(
            {"doc_id": self.doc_ids, "n_bytes": sizes, "removed": removed, "kept": kept}
        )

    def _are_copies(self, metadata: pa.Table) -> np.ndarray:
        """Return a mask of the texts listed as duplicates. The digest distinguishes texts with the same id."""
        doc_ids, digests = (
            metadata[name].drop_null().to_pylist() for name in ("doc_id", "digest")
        )
        duplicate_keys = set(zip(doc_ids, digests))
        is_duplicate = np.isin(self.doc_ids, doc_ids)
        for row in np.flatnonzero(is_duplicate):
            text = self.data[self.bounds[row] : self.bounds[row + 1]]
            is_duplicate[row] = (
                self.doc_ids[row],
                hashlib.sha256(text).digest(),
            ) in duplicate_keys
        return is_duplicate

    def _phrases_of(self, triggers: pa.Table) -> Iterator[Phrases]:
        targets = np.sort(triggers["trigger"].drop_null().to_numpy())
        for phrases in (
            self.parser.parse(self.data, self.bounds) if len(targets) else ()
        ):
            yield phrases.take(
                targets.take(np.searchsorted(targets, phrases.trigger), mode="clip")
                == phrases.trigger
            )

    def _contexts(self, phrases: Phrases, skewed_triggers: np.ndarray) -> pa.Table:
        windows = sliding_window_view(self.data, self.parser.context_bytes)[
            phrases.origin
        ]
        context_data = windows[self.parser.used_bytes(phrases.low, phrases.high)]
        columns = {
            "crowded": np.isin(phrases.trigger, skewed_triggers),
            "block": pa.repeat(self.number, len(windows)),
            "low": phrases.low.astype(np.int8),
            "context": binary_array(
                context_data, phrases.high - phrases.low + self.parser.length - 1
            ),
            "doc_id": self.doc_ids[phrases.document],
            "origin": phrases.origin,
        }
        return pa.table(columns)

    def _repeated_spans(self, metadata: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and ends of the maximal byte spans covered by repeated substrings in each text."""
        deltas = np.zeros(len(self.data), np.int8)
        for phrases in self._phrases_of(metadata):
            deltas[phrases.origin + phrases.low] += 1
            deltas[phrases.origin + phrases.high] -= 1
        repeated = np.cumsum(deltas, dtype=np.int8)
        origins, bitmasks = (
            metadata[name].drop_null().to_numpy() for name in ("origin", "columns")
        )
        for offset in range(self.parser.reach):
            repeated[origins[bitmasks >> offset & 1 == 1] + offset] = 0
        for row in np.flatnonzero(self._are_copies(metadata)):
            repeated[
                self.bounds[row] : self.bounds[row + 1] - self.parser.length + 1
            ] = 1
        transitions = np.flatnonzero(repeated[1:] != repeated[:-1]) + 1
        starts = transitions[::2]
        ends = transitions[1::2] + self.parser.length - 1
        merge_indices = np.flatnonzero(
            (starts[1:] <= ends[:-1]) & ~np.isin(starts[1:], self.bounds)
        )
        return np.delete(starts, merge_indices + 1), np.delete(ends, merge_indices)


def _earliest_per_context(occurrences: pa.Table) -> pa.Table:
    """Return the earliest row per context. Ids increase with origin in a block, so both minima come from one row."""
    column_names = occurrences.column_names
    groups = occurrences.group_by(column_names[:-2], use_threads=False)
    return groups.aggregate([("doc_id", "min"), ("origin", "min")]).rename_columns(
        column_names
    )
