"""Allow or block URLs using a short rule list, falling back to a character n-gram classifier."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from streamlens.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"
GRAM_LENGTHS = (3, 4, 5)
NUM_FEATURES = 1 << 17


class UrlRule(NamedTuple):
    """A rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlClassifier:
    """A fitted logistic regression, or a constant ``prior`` if the training data didn't contain both classes."""

    model: LogisticRegressionModel | None
    prior: float

    def score(self, urls: DataFrame) -> DataFrame:
        """Add the predicted probability ``block_chance`` to rows with ``host`` and ``path``."""
        if self.model is None:
            return urls.withColumn("block_chance", lit(self.prior))
        block_probability = vector_to_array(col("probability"))[1]
        return self.model.transform(_with_features(urls)).select(
            *urls.columns, block_probability.alias("block_chance")
        )


def train_url_classifier(
    labelled: DataFrame, *, max_examples: int = 20_000, reg_param: float = 1e-4
) -> UrlClassifier:
    """Fit a logistic regression on hashed character n-grams to rows of ``url`` and ``verdict``.

    Examples are deduplicated by host, path and verdict, then sampled by hash down to at most ``max_examples``.
    Rows with a verdict other than allow or block are dropped. With no examples, the classifier allows every URL.
    """
    valid = labelled.filter(col("verdict").isin(ALLOW, BLOCK))
    examples = valid.select(
        *_host_and_path(), (col("verdict") == BLOCK).cast("double").alias("label")
    ).distinct()
    examples = materialize(
        examples.orderBy(xxhash64(*examples.columns)).limit(max_examples),
        "url-examples",
    )
    prior = examples.agg(avg("label")).first()[0] or 0.0
    if prior in (0, 1):
        return UrlClassifier(None, prior)
    estimator = LogisticRegression(
        regParam=reg_param, standardization=False, maxIter=30, tol=1e-4
    )
    return UrlClassifier(estimator.fit(_with_features(examples)), prior)


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Return ``page_id``, ``url``, ``host`` and ``path``, with the longest matching ``rule`` and its ``verdict``.

    ``rule`` and ``verdict`` are null if no rule matches. Ties in length are broken by list order.
    """
    host, path = col("host"), col("path")
    matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(lit(rule.name).alias("rule"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    longest_match = coalesce(
        *matches, lit(None).cast("struct<rule: string, verdict: string>")
    )
    parsed_urls = pages.select("page_id", "url", *_host_and_path())
    return parsed_urls.withColumns(
        {"rule": longest_match["rule"], "verdict": longest_match["verdict"]}
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    classifier: UrlClassifier,
    *,
    threshold: float = 0.5,
) -> DataFrame:
    """Apply the rules, then block unmatched pages whose ``block_chance`` exceeds ``threshold``. Needs no shuffle.

    A URL that is null, empty or lacks ``://`` gets an empty host and path and falls back to the classifier. Long
    URLs are not truncated. Every row is classified, including duplicates and null ids. Extra columns are ignored,
    and empty input returns no rows.
    """
    prediction = when(col("block_chance") > threshold, BLOCK).otherwise(ALLOW)
    return classifier.score(apply_rules(pages, rules)).withColumn(
        "verdict", coalesce("verdict", prediction)
    )


def _host_and_path() -> tuple[Column, Column]:
    url = coalesce(col("url").cast("string"), lit(""))
    host, path = (
        regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    return translate(host, string.ascii_uppercase, string.ascii_lowercase).alias(
        "host"
    ), path.alias("path")


def _with_features(urls: DataFrame) -> DataFrame:
    """Add hashed n-gram features, L2-normalized so that long URLs carry no more weight than short ones."""
    ngrams = urls.withColumn(
        "grams", concat(_char_ngrams("host"), _char_ngrams("path"))
    )
    hashed = HashingTF(
        numFeatures=NUM_FEATURES, binary=True, inputCol="grams", outputCol="present"
    ).transform(ngrams)
    return Normalizer(inputCol="present", outputCol="features").transform(hashed)


def _char_ngrams(col_name: str) -> Column:
    """Extract a column's overlapping character n-grams, with boundary markers, each prefixed with the column name."""
    padded = concat(lit("^"), col_name, lit("$"))
    ngrams = [
        regexp_extract_all(padded, lit(f"(?s)(?=(.{{{length}}}))."))
        for length in GRAM_LENGTHS
    ]
    return transform(concat(*ngrams), lambda ngram: concat(lit(f"{col_name}:"), ngram))
