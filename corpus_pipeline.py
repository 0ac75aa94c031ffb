"""Pipeline from raw documents to training sequences: filter, deduplicate, redact, mix and pack.

Every stage takes a session, the previous stage's output, and the corpus directory. All but the last return the
``documents`` schema. Rows with a null ``doc_id`` and extra columns are dropped, null text is treated as empty, long
texts are not truncated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    explode,
    length,
    lit,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from streamlens.llm.corpus import DOCUMENT_COLUMNS, read_corpus_table
from streamlens.llm.mixing import weight_round_robin, mix_sources
from streamlens.llm.quality_rules import evaluate_quality
from streamlens.llm.queries import SOURCE_WEIGHTS, training_sequences
from streamlens.llm.secret_ledger import SecretLedger, redact
from streamlens.llm.simhash import simhash_groups
from streamlens.sources.scratch import materialize, scratch_folder


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows that pass the quality rules. Each row is evaluated on its own text, and duplicates are preserved."""
    quality_results = evaluate_quality(
        _select_documents(docs).withColumn("doc_id", _row_key())
    )
    return _replicate_rows(docs, quality_results, col("kept").cast("int"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each SimHash group, breaking ties by the remaining columns."""
    groups = simhash_groups(docs, shingle_words=3, max_distance=3)
    canonical_ids = (
        groups.filter(col("doc_id") == col("component_id")).select("doc_id").distinct()
    )
    unique_docs = (
        _select_documents(docs)
        .groupBy("doc_id")
        .agg(F.min(struct(*DOCUMENT_COLUMNS)).alias("row"))
    )
    return unique_docs.join(canonical_ids, "doc_id", "left_semi").select("row.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and recompute ``n_chars`` for the redacted texts. All rows are retained."""
    docs = _select_documents(docs)
    ledger = SecretLedger(spark, scratch_folder(spark, "secret-ledger"))
    ledger.scan(docs)
    redacted = redact(
        ledger.findings(docs, DOCUMENT_COLUMNS).withColumn(
            "changed", size("findings") > 0
        )
    )
    n_chars = when(col("changed"), length("text")).otherwise(col("n_chars"))
    return redacted.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the source weights, emitting each row zero to three times. Copies keep their ``doc_id``."""
    mix = mix_sources(
        _select_documents(docs).withColumn("doc_id", _row_key()),
        weight_round_robin(SOURCE_WEIGHTS),
        max_repeats=3,
    )
    return _replicate_rows(docs, mix, col("copies"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split every row, including each copy, into token id sequences with power-of-two lengths."""
    return training_sequences(docs)


STAGES = [
    ("quality_rules", drop_poor_documents),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each result in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _select_documents(docs: DataFrame) -> DataFrame:
    return docs.select(*DOCUMENT_COLUMNS).filter(col("doc_id").isNotNull())


def _row_key() -> Column:
    """Build a surrogate key that distinguishes different rows with the same ``doc_id``."""
    null_flags = [col(name).isNull() for name in DOCUMENT_COLUMNS]
    return concat_ws(":", "doc_id", xxhash64(*DOCUMENT_COLUMNS, *null_flags))


def _replicate_rows(
    docs: DataFrame, decisions: DataFrame, num_copies: Column
) -> DataFrame:
    """Replicate each row by the sum of ``num_copies`` for its key. Identical rows are deduplicated before the shuffle."""
    copy_counts = (
        decisions.groupBy(col("doc_id").alias("key"))
        .agg(F.sum(num_copies).alias("times"))
        .filter("times > 0")
    )
    rows = (
        _select_documents(docs)
        .withColumn("key", _row_key())
        .dropDuplicates(["key"])
        .join(copy_counts, "key")
    )
    return rows.withColumn("copy", explode(sequence(lit(1), "times"))).select(
        *DOCUMENT_COLUMNS
    )
