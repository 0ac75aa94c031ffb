"""Queries that run each operator with production settings on a full corpus table and return a compact report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
)

from streamlens.llm.corpus import select_doc_texts, read_corpus_table
from streamlens.llm.embedding_groups import embedding_groups
from streamlens.llm.importance import fit_log_ratios, labelled_examples, resample
from streamlens.llm.mixing import weight_round_robin, mix_sources
from streamlens.llm.packing import pack_documents
from streamlens.llm.quality_rules import evaluate_quality
from streamlens.llm.repeated_text import remove_repeated_text
from streamlens.llm.secret_ledger import RULES, SecretLedger
from streamlens.llm.simhash import simhash_groups
from streamlens.llm.token_shards import write_token_shards
from streamlens.llm.tokens import ID_TYPE, vocabulary_file
from streamlens.llm.url_examples import starter_classifier
from streamlens.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from streamlens.sources.scratch import scratch_folder

BASE_SECRET_KINDS = ("assign", "access", "hex")
SOURCE_WEIGHTS = (1, 2, 3)
URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's secrets as ``kind:start:end``, with counts and a digest of the base kinds.

    Scans into a new ledger. A base kind's span covers the full match, so an assignment starts at the variable name.
    """
    docs = select_doc_texts(read_corpus_table(spark, folder, "documents"))
    rules = [
        rule._replace(whole_match=rule.kind in BASE_SECRET_KINDS) for rule in RULES
    ]
    ledger = SecretLedger(spark, scratch_folder(spark, "secret-ledger"), rules)
    ledger.scan(docs)

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding.kind.isin(*kinds))

    def format_spans(findings: Column) -> Column:
        return array_join(
            transform(
                findings, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return ledger.findings(docs, ["doc_id"]).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in BASE_SECRET_KINDS
        ],
        sha2(format_spans(filter_by_kind(*BASE_SECRET_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("findings")).alias("spans"),
    )


def token_shard_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents as token shards, then read back each document's offset, token count and checksum."""
    docs = read_corpus_table(spark, folder, "documents")
    output_dir = scratch_folder(spark, "token-shards")
    shards = write_token_shards(
        docs, output_dir, vocabulary_file("word_bpe_49k.json"), end_id=1
    )
    n_tokens = (octet_length("ids") / ID_TYPE.itemsize).cast("bigint")
    return shards.documents().select(
        "doc_id", "start", n_tokens.alias("n_tokens"), crc32("ids").alias("ids_crc32")
    )


def repeated_text_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove previously seen 100-byte substrings and report per-document counts and a digest of the remaining text."""
    return remove_repeated_text(
        read_corpus_table(spark, folder, "documents"), length=100
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def training_sequences(docs: DataFrame) -> DataFrame:
    """Return sequences of up to 1024 token ids with checksums. Each is a single chunk, so ``offset`` is always zero."""
    sequences = pack_documents(
        docs, vocabulary_file("byte_bpe_50k.json"), end_id=0, max_length=1024
    )
    checksum = crc32("ids").alias("ids_crc32")
    offset = lit(0).cast("bigint").alias("offset")
    return sequences.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        offset,
        "batch_id",
        "ids",
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Report the sequence and batch assigned to each document chunk."""
    return training_sequences(read_corpus_table(spark, folder, "documents")).drop("ids")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report the word count sampled from each document for a corpus-sized mix, with at most three copies of each."""
    mix = mix_sources(
        read_corpus_table(spark, folder, "documents"),
        weight_round_robin(SOURCE_WEIGHTS),
        max_repeats=3,
    )
    sampled_words = (col("copies") * col("size")).alias("taken")
    return mix.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page by its matching URL rule, falling back to a classifier trained on the starter labels."""
    return classify_urls(
        read_corpus_table(spark, folder, "pages"), URL_RULES, starter_classifier(spark)
    ).drop("url")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's counts, its distances from its language's references, and whether it is kept."""
    return evaluate_quality(read_corpus_table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's hex SimHash over three-word shingles and its group at a Hamming distance of up to 3."""
    groups = simhash_groups(
        read_corpus_table(spark, folder, "documents"), shingle_words=3, max_distance=3
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def importance_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Resample the documents towards those labelled good, using the fraction of good labels as the sampling rate."""
    docs, labels = (
        read_corpus_table(spark, folder, name) for name in ("documents", "labels")
    )
    is_good = col("quality") == 1
    good_fraction = labels.agg(coalesce(avg(is_good.cast("double")), lit(1.0))).first()[
        0
    ]
    log_ratios = fit_log_ratios(docs, labelled_examples(docs, labels.filter(is_good)))
    return resample(docs, log_ratios, round(good_fraction * docs.count()))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Report each vector's edges at cosine similarity >= 0.95, its group, and whether it is the representative."""
    groups = embedding_groups(
        read_corpus_table(spark, folder, "embeddings"), cosine=0.95
    )
    return groups.withColumn("kept", col("vec_id") == col("component_id"))
