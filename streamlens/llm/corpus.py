"""Corpus table loading and input normalization shared by all operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_extract_all,
)

from streamlens.sources.tables import table_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_corpus_table(
    spark: SparkSession, corpus_dir: str, table_name: str
) -> DataFrame:
    """Read ``documents``, ``labels``, ``pages`` or ``embeddings``."""
    return spark.read.parquet(table_path(corpus_dir, table_name))


def sanitized_text() -> Column:
    """Return the ``text`` column, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def select_doc_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id``, the full sanitized ``text`` and ``extra_cols`` from documents with a non-null id."""
    return docs.filter(col("doc_id").isNotNull()).select(
        "doc_id", sanitized_text().alias("text"), *extra_cols
    )


def select_doc_bytes(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as bigint and ``text`` as UTF-8 bytes."""
    return select_doc_texts(docs).select(
        col("doc_id").cast("bigint"), col("text").cast("binary")
    )


def split_words(text: Column | str) -> Column:
    """Split text into an array of words."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)
