"""Incremental secret scanning over a corpus's full history, applying each rule only once per distinct text.

Each version's text is a *blob* addressed by its SHA-256, and each rule is identified by a digest of its definition.
The ledger is an append-only Parquet table of the rule versions applied to each blob and their findings. Entries are
self-contained, so interrupted or repeated scans need no cleanup. The ledger stores offsets, never secret values.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    broadcast,
    coalesce,
    collect_set,
    element_at,
    flatten,
    get,
    lit,
    make_valid_utf8,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    unhex,
    xxhash64,
)

from streamlens.llm.batches import slice_text_batches
from streamlens.llm.corpus import sanitized_text
from streamlens.operators.skew import broadcast_or_salted_join, is_broadcastable
from streamlens.sources.files import Files
from streamlens.sources.scratch import materialize


class Rule(NamedTuple):
    """Reports ``group`` of each leftmost, non-overlapping match if the group has at least ``min_length`` characters.

    With ``whole_match``, the length check still uses the group, but the finding is the full match (e.g. with key name).
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    @property
    def version(self) -> str:
        """A digest that changes whenever any field of the rule changes."""
        # Omit whole_match when unset so that ledgers written without this option remain valid.
        fields = tuple(self) if self.whole_match else self[:-1]
        return hashlib.sha256(repr(fields).encode()).hexdigest()[:16]

    def spans(self, text: str) -> list[tuple[int, int]]:
        """Return the start and exclusive end offsets of each finding, in code points."""
        matches = re.finditer(self.pattern, text, re.ASCII)
        span_group = 0 if self.whole_match else self.group
        return [
            match.span(span_group)
            for match in matches
            if len(match[self.group] or "") >= self.min_length
        ]


# Credential assignments, cloud access keys and long hex strings, followed by common token and key formats.
RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]{0,40}-----",
    ),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{16,}"),
    Rule("code_host_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{20,}"),
    Rule("url_password", r"://[^\s/:@]+:([^\s/@]+)@", 1, 6),
)

LEDGER_SCHEMA = "blob binary, rules array<string>, spans array<struct<rule: string, start: bigint, end: bigint>>"
FINDINGS_TYPE = "array<struct<kind: string, start: bigint, end: bigint>>"
_SPANS = pa.list_(
    pa.struct([("rule", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)


class SecretLedger:
    """The scan ledger in ``folder``, filtered to the given rules. Other rule versions are retained but ignored.

    Document versions are rows with a ``text`` column. Null and empty texts map to a single blob with no findings.
    Texts are scanned in full regardless of length, and empty input is a no-op.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rules: Sequence[Rule] = RULES
    ) -> None:
        self._spark, self._folder = spark, folder
        self._rules = {rule.version: rule for rule in rules}

    def entries(self) -> DataFrame:
        """Return one row per blob and scan, with the ``rules`` applied and the ``spans`` found."""
        if not Files(self._spark, self._folder).exists(self._folder):
            return self._spark.createDataFrame([], LEDGER_SCHEMA).limit(0)
        return self._spark.read.schema(LEDGER_SCHEMA).parquet(self._folder)

    def scan(self, versions: DataFrame) -> int:
        """Scan the (blob, rule version) pairs missing from the ledger, append the results and return the pair count."""
        texts = versions.select(
            _content_hash().alias("blob"), sanitized_text().alias("text")
        )
        unscanned = materialize(self._unseen(texts.select("blob")), "unseen-blobs")
        num_pairs = unscanned.agg(F.sum(size("rules"))).first()[0] or 0
        if not num_pairs:
            return 0
        # Duplicates are dropped before the shuffle. For a small increment, only the new texts are shuffled.
        if is_broadcastable(unscanned):
            pending = texts.join(broadcast(unscanned), "blob").dropDuplicates(["blob"])
        else:
            pending = texts.dropDuplicates(["blob"]).join(unscanned, "blob")
        rules = self._rules
        pending.mapInArrow(
            lambda batches: _scan_batches(batches, rules), LEDGER_SCHEMA
        ).write.parquet(self._folder, mode="append")
        return num_pairs

    def findings(self, versions: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Return the given columns (e.g. path and revision) and the ``findings`` of every scanned version.

        Findings are structs of ``kind``, ``start`` and ``end``, sorted by start offset and then by rule order.
        Every row is returned, including duplicates and rows with null values. Other columns are ignored.
        """
        paths = versions.select(
            struct(*columns).alias("path"), _content_hash().alias("blob")
        )
        # Include the partition id in the salt, since nothing else distinguishes fully identical rows.
        paths = paths.withColumn("spread", xxhash64("path", spark_partition_id()))
        joined = broadcast_or_salted_join(
            paths,
            materialize(self._current_findings(), "findings"),
            by="blob",
            spread="spread",
        )
        return joined.select(
            "path.*",
            coalesce("findings", array().cast(FINDINGS_TYPE)).alias("findings"),
        )

    def _unseen(self, blobs: DataFrame) -> DataFrame:
        scanned = (
            self.entries()
            .groupBy("blob")
            .agg(flatten(collect_set("rules")).alias("seen"))
        )
        missing_rules = array_except(lit(list(self._rules)), coalesce("seen", array()))
        blob_rules = (
            blobs.distinct()
            .join(scanned, "blob", "left")
            .select("blob", missing_rules.alias("rules"))
        )
        return blob_rules.filter(size("rules") > 0)

    def _current_findings(self) -> DataFrame:
        rule_versions = lit(list(self._rules))
        kinds = lit([rule.kind for rule in self._rules.values()])

        def to_sort_key(span: Column) -> Column:
            rule_index = array_position(rule_versions, span.rule).cast("int")
            return struct(
                span.start.alias("start"),
                rule_index.alias("rule"),
                span.end.alias("end"),
            )

        def to_finding(span: Column) -> Column:
            kind = element_at(kinds, span.rule)
            return struct(
                kind.alias("kind"), span.start.alias("start"), span.end.alias("end")
            )

        spans = transform(flatten(collect_set("spans")), to_sort_key)
        current_spans = sort_array(F.filter(spans, lambda span: span.rule > 0))
        blobs = (
            self.entries()
            .filter(size("spans") > 0)
            .groupBy("blob")
            .agg(current_spans.alias("spans"))
        )
        # Concurrent scans may have recorded the same finding twice.
        distinct_spans = F.filter(
            "spans", lambda span, i: ~span.eqNullSafe(get("spans", i - 1))
        )
        return blobs.select(
            "blob", transform(distinct_spans, to_finding).alias("findings")
        )


def _content_hash() -> Column:
    return unhex(sha2(sanitized_text(), 256))


def _scan_batches(
    batches: Iterable[pa.RecordBatch], rules: dict[str, Rule]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        spans = [
            [
                (version, *span)
                for version in rule_versions
                for span in rules[version].spans(text)
            ]
            for text, rule_versions in zip(
                batch["text"].to_pylist(), batch["rules"].to_pylist()
            )
        ]
        yield pa.record_batch(
            {
                "blob": batch["blob"],
                "rules": batch["rules"],
                "spans": pa.array(spans, _SPANS),
            }
        )


def redact(df: DataFrame, placeholder: str = "[REDACTED]") -> DataFrame:
    """Redact the ``findings`` in ``text``, merging overlaps. Null texts and texts without findings are unchanged."""
    schema = df.drop("findings").schema

    def redact_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            rows = zip(batch["text"].to_pylist(), batch["findings"].to_pylist())
            texts = [
                (
                    placeholder.join(_split_around_findings(text, findings))
                    if findings
                    else text
                )
                for text, findings in rows
            ]
            columns = {name: batch[name] for name in schema.names}
            yield pa.record_batch(
                columns | {"text": pa.array(texts, batch["text"].type)}
            )

    return df.withColumn("text", make_valid_utf8("text")).mapInArrow(
        redact_batches, schema
    )


def _split_around_findings(text: str, findings: list[dict]) -> Iterator[str]:
    """Yield the segments of a text before, between and after its findings."""
    cursor = 0
    for finding in findings:
        if finding["start"] >= cursor:
            yield text[cursor : finding["start"]]
        cursor = max(cursor, finding["end"])
    yield text[cursor:]
