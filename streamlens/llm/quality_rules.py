"""Quality rules based on how far a document's character and common-word distributions diverge from its language's.

Uses only built-in Spark functions, and text metrics are computed map-side. Nearly all distinct words are too rare to
be common, so words are first aggregated into hash slots, and only those in the most frequent slots are counted
individually. A slot's total is an upper bound for every word in it, which shows whether a common word could have been
missed; if so, that language falls back to a full count. Only these counts and one small profile per document are
shuffled, as long as the lists of common words and of duplicate or repetitive texts are small enough to broadcast.
Otherwise, the counted words are shuffled too.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    desc,
    explode,
    flatten,
    get,
    greatest,
    least,
    lit,
    log2,
    pmod,
    posexplode,
    regexp_replace,
    rint,
    row_number,
    sequence,
    sha2,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    stack,
    struct,
    transform,
    try_divide,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from streamlens.llm.corpus import WORD_PATTERN, select_doc_texts, split_words
from streamlens.operators.skew import broadcast_or_salted_join, split_by_changed_keys
from streamlens.sources.scratch import materialize

UNKNOWN_LANGUAGE = "und"
SYMBOLS = r"#*$%&|<>"
# Character histogram bins: lowercase or uncased letters and marks, then these classes, then everything else.
_LETTERS = r"a-z\p{Ll}\p{Lo}\p{Lm}\p{M}"
_CHARACTER_CLASSES = (SYMBOLS, r"\p{Lu}\p{Lt}", r"\p{N}", r".,;:'\x22()\-", "!?")
_HISTOGRAMS = ("characters", "vocabulary")
# Word histogram bins: one per top-ranked word, one for the remaining common words, then everything else.
# The remaining words are too rare to test individually in one text, and each bin widens the sampling-noise margin.
_LEADING_WORDS = 16
# Two-bin histograms: the first N bins of the word histogram pooled together, versus the rest.
_POOLED_BINS = {"leading": _LEADING_WORDS, "common": _LEADING_WORDS + 1}
# Proportions are summed as integer millionths so that reference distributions don't depend on row order.
_MILLION = 1_000_000
# Hash slots per language, the rank cutoff for frequent slots, and the cap on frequent slots across all languages. These
# only affect performance. For rank limits up to 1000, Spark applies the window group limit before the shuffle.
_SLOTS = 16_384
_CEILING_RANK = 1000
_MAX_BUSY_SLOTS = 32_000


class Tolerance(NamedTuple):
    """Maximum distance from the reference distribution, applied to histograms with at least ``min_length`` items."""

    distance: float
    min_length: int

    def exceeded(self, histogram: str) -> Column:
        """Flag outliers. Short texts are noisy, so the threshold adds a multiple of the expected sampling divergence."""
        length = _array_sum(col(histogram))
        noise_margin = 3 * try_divide(size(histogram) - 1, 8 * math.log(2) * length)
        is_outlier = col(f"{histogram}_distance") > sqrt(
            self.distance**2 + noise_margin
        )
        return coalesce((length >= self.min_length) & is_outlier, lit(False))


def evaluate_quality(
    docs: DataFrame,
    *,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    characters: Tolerance = Tolerance(distance=0.25, min_length=200),
    vocabulary: Tolerance = Tolerance(distance=0.2, min_length=50),
    common_coverage: float = 0.4,
    min_reference_docs: int = 10,
) -> DataFrame:
    """Compute quality metrics for each ``text`` and flag whether it is ``kept``.

    A document is ``base_failed`` if it has fewer than ``min_words`` words, or more than ``max_repeat_percent`` of
    them are in repeated trigrams. The rest are compared, by Jensen-Shannon distance, with two reference histograms
    for their ``lang``: character classes, and common words versus all others. Common words are taken in descending
    document frequency until they cover ``common_coverage`` of all word occurrences in those texts. The references
    are averaged over the corpus itself and then recomputed without outliers, so most of a language's distinct texts
    must be of good quality. Duplicates count once, both in selecting the words and in the references.

    In a short text, sampling noise across many bins can mask real divergence, so ``vocabulary`` also applies to
    two pooled two-bin histograms: all common words versus the rest, and the top-ranked ones versus the rest.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, both flags,
    ``characters_distance`` and ``vocabulary_distance``. A distance is null, and never rejects a document, if its
    language has fewer than ``min_reference_docs`` passing documents; a null language is compared on characters only.
    Null and empty texts get zero counts and fail, long texts are not truncated, and duplicate rows are preserved.
    Rows without a ``doc_id`` and extra columns are ignored, and empty input returns no rows.
    """
    texts = select_doc_texts(
        docs, coalesce(col("lang").cast("string"), lit(UNKNOWN_LANGUAGE)).alias("lang")
    )
    texts = texts.withColumn(
        "digest", concat(unhex(sha2("text", 256)), col("lang").cast("binary"))
    )
    is_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    has_lang = col("lang") != UNKNOWN_LANGUAGE
    tokenized = (
        texts.filter(has_lang)
        .withColumn("words", split_words("text"))
        .withColumn("n_words", size("words"))
    )
    frequent_slots, upper_bounds = _frequent_slots(tokenized, min_words)
    profiles = materialize(_build_profiles(texts, frequent_slots), "base-profiles")
    profiles = profiles.withColumn(
        "base_failed", (col("n_words") < min_words) | is_repetitive
    )

    distinct_texts = profiles.groupBy("digest", "lang", "n_words", "base_failed").agg(
        F.count("*").alias("copies")
    )
    distinct_texts = materialize(distinct_texts, "distinct-texts")
    word_totals = (
        distinct_texts.filter(~col("base_failed"))
        .groupBy("lang")
        .agg(F.sum("n_words").alias("running"))
    )
    word_totals = materialize(word_totals, "running-words")
    weights = _text_weights(distinct_texts, min_words)

    candidates = profiles.filter(has_lang).select(
        "doc_id", "digest", "lang", "n_words", "candidates"
    )
    word_freqs = _shared_word_frequencies(candidates, weights, min_words)
    fallback_langs = _languages_below_coverage(
        word_freqs, upper_bounds, word_totals, common_coverage
    )
    if not fallback_langs.isEmpty():
        fallback_texts = split_by_changed_keys(tokenized, fallback_langs, by="lang")[0]
        fallback_texts = fallback_texts.withColumn(
            "candidates", _concat_words(col("words"))
        ).select(candidates.columns)
        candidates = split_by_changed_keys(candidates, fallback_langs, by="lang")[
            1
        ].unionByName(fallback_texts)
        word_freqs = split_by_changed_keys(word_freqs, fallback_langs, by="lang")[
            1
        ].unionByName(_shared_word_frequencies(fallback_texts, weights, min_words))
    common = _common_words(word_freqs, word_totals, common_coverage)
    profiles = materialize(
        _with_word_histogram(profiles.drop("candidates"), candidates, common),
        "profiles",
    )

    passes_rules = ~col("base_failed") & ~characters.exceeded("characters")
    for histogram in ("vocabulary", *_POOLED_BINS):
        passes_rules &= ~vocabulary.exceeded(histogram)
    first_pass = _with_reference_distances(
        profiles,
        _reference_distributions(
            profiles.filter(~col("base_failed")), min_reference_docs
        ),
    )
    evaluated = _with_reference_distances(
        profiles,
        _reference_distributions(first_pass.filter(passes_rules), min_reference_docs),
    ).withColumn("kept", passes_rules)
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluated.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        "characters_distance",
        "vocabulary_distance",
    )


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Return the Jensen-Shannon distance, from 0 to 1, between two probability arrays."""

    def kl_term(p: Column, q: Column) -> Column:
        return when(p == 0, 0.0).otherwise(p * log2(2 * p / (p + q)))

    return sqrt(
        F.abs(
            _array_sum(
                zip_with(left, right, lambda p, q: kl_term(p, q) + kl_term(q, p))
            )
            / 2
        )
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _normalize_counts(counts: str) -> Column:
    return zip_with(
        counts,
        array_repeat(_array_sum(col(counts)), size(counts)),
        lambda n, total: try_divide(n, total),
    )


def _term() -> Column:
    return concat_ws(" ", "lang", "word").alias("term")


def _hash_slot(word: Column | str) -> Column:
    return F.hash("lang", pmod(F.hash(word), lit(_SLOTS)))


def _concat_words(words: Column) -> Column:
    """Join words into one string, which is much smaller to shuffle than an array. Null if the text has no words."""
    return when(size("words") > 0, concat_ws(" ", words))


def _frequent_slots(texts: DataFrame, min_words: int) -> tuple[list[int], DataFrame]:
    """Return the most frequent slots and a per-language upper bound (``ceiling``) on other words' document frequency.

    Duplicate and repetitive texts are fully counted here, which can only raise the bound. A language has no bound
    if no word outside those slots can occur in two texts.
    """
    distinct_words = explode(
        when(col("n_words") >= min_words, array_distinct("words"))
    ).alias("word")
    totals = (
        texts.select("lang", distinct_words)
        .groupBy("lang", _hash_slot("word").alias("slot"))
        .agg(F.count("*").alias("holders"))
    )
    sort_order = [desc("holders"), "slot", "lang"]
    rank = row_number().over(Window.partitionBy("lang").orderBy(*sort_order))
    ranked = totals.filter(col("holders") > 1).withColumn("rank", rank)
    ranked = materialize(ranked.filter(col("rank") <= _CEILING_RANK), "busiest-slots")
    frequent = (
        ranked.filter(col("rank") < _CEILING_RANK)
        .orderBy(*sort_order)
        .limit(_MAX_BUSY_SLOTS)
    )
    remaining = ranked.join(broadcast(frequent), ["lang", "slot"], "left_anti")
    return [row.slot for row in frequent.collect()], remaining.groupBy("lang").agg(
        F.max("holders").alias("ceiling")
    )


def _languages_below_coverage(
    word_freqs: DataFrame,
    upper_bounds: DataFrame,
    word_totals: DataFrame,
    coverage: float,
) -> DataFrame:
    """Return languages whose words above the bound don't reach ``coverage``, so an uncounted word may be common."""
    freq_groups = upper_bounds.join(word_totals, "lang").join(
        _uses_by_doc_frequency(word_freqs), "lang", "left"
    )
    count_above_bound = F.sum(
        when(col("holders") > col("ceiling"), col("uses")).otherwise(0)
    )
    covered = freq_groups.groupBy("lang", "running").agg(
        count_above_bound.alias("above")
    )
    return materialize(
        covered.filter(col("above") < coverage * col("running")).select("lang"),
        "unsettled-languages",
    )


def _uses_by_doc_frequency(word_freqs: DataFrame) -> DataFrame:
    return word_freqs.groupBy("lang", "holders").agg(F.sum("uses").alias("uses"))


def _text_weights(distinct_texts: DataFrame, min_words: int) -> DataFrame:
    """Return each text's ``weight`` for word counting, omitting weights of 1 and texts shorter than ``min_words``.

    Each of a text's n duplicates has weight 1/n, so they count once without a shuffle to deduplicate them.
    """
    weights = distinct_texts.filter(col("n_words") >= min_words).select(
        "digest",
        when(col("base_failed"), 0.0).otherwise(1 / col("copies")).alias("weight"),
    )
    return materialize(weights.filter(col("weight") < 1), "weights")


def _shared_word_frequencies(
    texts: DataFrame, weights: DataFrame, min_words: int
) -> DataFrame:
    """Return the document frequency (``holders``) and occurrence count (``uses``) of the words in ``candidates``.

    Only words found in multiple distinct texts that pass the base rules are included.
    """
    weight = col("weight")
    df = (
        broadcast_or_salted_join(texts, weights, by="digest", spread="doc_id")
        .fillna({"weight": 1.0})
        .filter(weight > 0)
    )
    df = df.withColumn("words", split("candidates", " "))
    df = df.withColumn("held", array_distinct("words")).withColumn(
        "n_held", size("held")
    )
    distinct_then_all = when(col("n_words") >= min_words, concat("held", "words"))
    words = df.select(
        "lang", "weight", "n_held", posexplode(distinct_then_all).alias("place", "word")
    )

    def weighted_count(condition: Column) -> Column:
        return rint(F.sum(when(condition, weight))).cast("bigint")

    in_distinct = col("place") < col("n_held")
    counts = words.groupBy("lang", "word").agg(
        weighted_count(in_distinct).alias("holders"),
        weighted_count(~in_distinct).alias("uses"),
    )
    return materialize(counts.filter(col("holders") > 1), "shared-words")


def _common_words(
    word_freqs: DataFrame, word_totals: DataFrame, coverage: float
) -> DataFrame:
    """Return the ``term`` and ``bin`` of each language's top words by document frequency, until ``coverage`` is met.

    Words with equal document frequency are selected together, so the cumulative sum runs over groups, not all words.
    """
    freq_groups = _uses_by_doc_frequency(word_freqs).join(word_totals, "lang")
    lang_window = Window.partitionBy("lang")
    freq_groups = freq_groups.withColumn(
        "above", F.sum("uses").over(lang_window.orderBy(desc("holders"))) - col("uses")
    )
    selected = freq_groups.filter(col("above") < coverage * col("running"))
    cutoffs = materialize(
        selected.groupBy("lang").agg(F.min("holders").alias("lowest")), "lowest-levels"
    )
    common = broadcast_or_salted_join(
        word_freqs, cutoffs, by="lang", spread="word"
    ).filter(col("holders") >= col("lowest"))
    rank = row_number().over(lang_window.orderBy(desc("holders"), desc("uses"), "word"))
    return materialize(
        common.select(_term(), least(rank - 1, lit(_LEADING_WORDS)).alias("bin")),
        "common-words",
    )


def _with_word_histogram(
    profiles: DataFrame, texts: DataFrame, common: DataFrame
) -> DataFrame:
    """Add the word histogram of the given texts. Lookup is a join, so cost doesn't grow with the common-word count."""
    words = texts.select(
        "doc_id",
        "digest",
        "lang",
        posexplode(split("candidates", " ")).alias("place", "word"),
    )
    words = broadcast_or_salted_join(
        words.select("doc_id", "digest", "place", _term()),
        common,
        by="term",
        spread="doc_id",
    )
    # Duplicate rows share a group, so divide by the number of first words, which equals the number of rows.
    is_first_word = col("place") == 0
    doc_keys = ["doc_id", "digest"]
    bins = [
        (count_if(col("bin") == n) / count_if(is_first_word)).cast("int")
        for n in range(_LEADING_WORDS + 1)
    ]
    bin_counts = (
        words.filter(is_first_word | col("bin").isNotNull())
        .groupBy(doc_keys)
        .agg(array(*bins).alias("uses"))
    )
    other_count = (col("n_words") - _array_sum(col("uses"))).cast("int")
    profiles = profiles.join(bin_counts, doc_keys, "left")
    return profiles.withColumn("vocabulary", concat("uses", array(other_count))).drop(
        "digest", "uses"
    )


def _build_profiles(texts: DataFrame, frequent_slots: list[int]) -> DataFrame:
    """Compute counts, the character histogram and ``candidates`` (the first word plus words in ``frequent_slots``).

    Lambdas only reference columns from earlier steps, so their inputs are evaluated once.
    """
    df = texts.withColumns(
        {
            "words": split_words("text"),
            "lines": F.filter(
                split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
            "unlettered": regexp_replace("text", rf"[\x20{_LETTERS}\x09-\x0D]+", ""),
        }
    )
    df = _with_repeated_windows(df).withColumns(
        {
            "word_chars": F.length(concat_ws("", "words")),
            "classes": array(
                *[
                    F.length(regexp_replace("unlettered", f"[^{chars}]+", ""))
                    for chars in _CHARACTER_CLASSES
                ]
            ),
        }
    )
    letter_count = col("word_chars") - F.length("unlettered")
    other_count = (F.length("unlettered") - _array_sum(col("classes"))).cast("int")
    repeated_positions = array_distinct(
        flatten(transform("repeated", lambda start: array(start, start + 1, start + 2)))
    )
    counts = {
        "n_words": size("words"),
        "word_chars": col("word_chars"),
        "n_symbols": col("classes")[_CHARACTER_CLASSES.index(SYMBOLS)],
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": size(repeated_positions),
    }
    return df.select(
        "doc_id",
        "digest",
        "lang",
        *[count.cast("bigint").alias(name) for name, count in counts.items()],
        concat(array(letter_count), "classes", array(other_count)).alias("characters"),
        _concat_words(
            F.filter(
                "words",
                lambda word, pos: (pos == 0) | _hash_slot(word).isin(frequent_slots),
            )
        ).alias("candidates"),
    )


def _with_repeated_windows(df: DataFrame) -> DataFrame:
    """Add ``repeated``: the start positions of the trigrams in ``words`` that occur at least twice.

    Each trigram is packed into an integer (hash in the high bits, start in the low bits), which is fast to sort.
    Only trigrams whose hash matches an adjacent entry are then sorted and compared as text.
    """

    def trigram_at(start: Column) -> list[Column]:
        return [get("words", start + offset) for offset in range(3)]

    def encode_key(start: Column) -> Column:
        return shiftleft(xxhash64(*trigram_at(start)), 32) + start

    def decode_key(key: Column) -> Column:
        start = key.bitwiseAND(0xFFFFFFFF).cast("int")
        return struct(
            concat_ws(" ", *trigram_at(start)).alias("text"), start.alias("start")
        )

    def find_adjacent_duplicates(array_col: str, key_fn) -> Column:
        def matches_neighbour(item: Column, pos: Column) -> Column:
            prev_key, next_key = (
                key_fn(get(array_col, pos + step)) for step in (-1, 1)
            )
            return (key_fn(item) == prev_key) | (key_fn(item) == next_key)

        return F.filter(array_col, matches_neighbour)

    starts = sequence(lit(0), greatest(size("words") - 3, lit(0)))
    df = df.withColumn("keys", sort_array(transform(starts, encode_key)))
    hash_matches = find_adjacent_duplicates("keys", lambda key: shiftright(key, 32))
    df = df.withColumn("suspects", sort_array(transform(hash_matches, decode_key)))
    return df.withColumn(
        "repeated",
        find_adjacent_duplicates("suspects", lambda item: item["text"])["start"],
    )


def _reference_distributions(profiles: DataFrame, min_docs: int) -> DataFrame:
    """Return each language's mean distributions. Distinct profiles are weighted equally, regardless of text length."""
    stack_args = [
        arg for name in _HISTOGRAMS for arg in (lit(name), _normalize_counts(name))
    ]
    distinct_profiles = profiles.select("lang", *_HISTOGRAMS).distinct()
    histograms = distinct_profiles.select(
        "lang", stack(lit(2), *stack_args).alias("histogram", "shares")
    )
    bins = histograms.select(
        "lang", "histogram", posexplode("shares").alias("bin", "share")
    )
    weight = F.sum((col("share") * _MILLION).cast("bigint")).alias("weight")
    bin_totals = bins.groupBy("lang", "histogram", "bin").agg(
        weight, F.count("*").alias("documents")
    )

    def collect_histogram(name: str) -> Column:
        bin_weights = collect_list(
            when(col("histogram") == name, struct("bin", "weight"))
        )
        return sort_array(bin_weights)["weight"].alias(f"usual_{name}")

    references = (
        bin_totals.filter(col("documents") >= min_docs)
        .groupBy("lang")
        .agg(*map(collect_histogram, _HISTOGRAMS))
    )
    return materialize(
        references.withColumns(
            {name: _normalize_counts(name) for name in references.columns[1:]}
        ),
        "references",
    )


def _pool_bins(histogram: str, n_bins: int) -> Column:
    pooled = _array_sum(F.slice(histogram, 1, n_bins))
    return array(pooled, _array_sum(col(histogram)) - pooled)


def _with_reference_distances(profiles: DataFrame, references: DataFrame) -> DataFrame:
    df = broadcast_or_salted_join(profiles, references, by="lang", spread="doc_id")
    for name, n_bins in _POOLED_BINS.items():
        df = df.withColumns(
            {
                name: _pool_bins("vocabulary", n_bins),
                f"usual_{name}": _pool_bins("usual_vocabulary", n_bins),
            }
        )
    names = (*_HISTOGRAMS, *_POOLED_BINS)
    distances = {
        f"{name}_distance": jensen_shannon_distance(
            _normalize_counts(name), col(f"usual_{name}")
        )
        for name in names
    }
    return df.withColumns(distances)
