"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
COMMON = "the of and to in a is that it for on was".split()
SYLLABLES = "ba re mi to lu ne ka so di fa ren tal".split()
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "blob block bucket cell chance common component copies count digest filters findings fingerprint host ids kept key"
    " length n node part path position rank row rule salt size spread start target times verdict weight words"
).split()


def generate_prose(seed: int, num_words: int = 200) -> str:
    """Generate random sentences in which about a third of the words are stop words."""
    rng = random.Random(seed)

    def generate_word() -> str:
        return (
            rng.choice(COMMON)
            if rng.random() < 0.35
            else "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))
        )

    return " ".join(
        " ".join(generate_word() for _ in range(10)).capitalize() + "."
        for _ in range(num_words // 10)
    )


def edge_case_texts() -> list[str | None]:
    """Return texts that are null, blank, very short, repetitive, very long, or full of unusual characters."""
    return [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "Two Words",
        "a a a a",
        "a" * 700,
        "ab " * 400,
        "line\nline\n\n \n \nline\r\nline",
        "İstanbul ÉCOLE ΟΔΟΣ e\u0301 😀😀 漢字\u3000no\xa0break\u2028x\x1c!\x1cy \x85 z\x00z",
        "it's   they'll \n \n\n  go,on... 123456 a.b ,c <|endoftext|> x<|endoftext|>y \t",
        generate_prose(99, 40_000),
    ]


def documents(
    spark: SparkSession, texts: list[str | None], *extra_rows: tuple
) -> DataFrame:
    """Create a documents DataFrame from ``texts`` with ids starting at zero, followed by any ``extra_rows``."""
    rows = [
        (doc_id, text, "en", f"s{doc_id % 3}", text and len(text) or None)
        for doc_id, text in enumerate(texts)
    ]
    return spark.createDataFrame([*rows, *extra_rows], DOCUMENTS_SCHEMA).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.withColumns({name: lit("clash") for name in CONFLICTING_COLUMNS})


def make_edge_case_documents(
    spark: SparkSession, texts: list[str | None]
) -> tuple[DataFrame, list[tuple[int, str]]]:
    """Build a DataFrame from ``texts`` plus edge-case texts, duplicates, nulls and conflicting columns.

    Return it along with the sorted ``(doc_id, text)`` pairs of its rows that have an id.
    """
    texts = [*texts, *edge_case_texts()]
    extra_rows = [(1000, generate_prose(7), None, None, None)] * 2 + [
        (1000, generate_prose(8), "xx", "", 0),
        (-5, generate_prose(9), "en", "s0", 1),
    ]
    df = with_conflicting_columns(
        documents(spark, texts, *extra_rows, (None, generate_prose(10), "en", "s0", 1))
    )
    return df, sorted(
        (doc_id, text or "") for doc_id, text, *_ in [*enumerate(texts), *extra_rows]
    )


def reference_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component, using naive label propagation."""
    labels, edges = {node: node for node in nodes}, list(edges)
    while unmerged_edges := [
        (left, right) for left, right in edges if labels[left] != labels[right]
    ]:
        for left, right in unmerged_edges:
            labels[left] = labels[right] = min(labels[left], labels[right])
    return labels
