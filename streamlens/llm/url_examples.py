"""A small labelled starter dataset for users who have no reviewed URLs of their own.

The URLs are synthetic and come in pairs. The blocked URL has a block keyword among neutral words and random names,
and the allowed URL replaces that keyword with another neutral word or random name. A classifier therefore learns
the keywords rather than the URL structure, and allows unseen names.
"""

from __future__ import annotations

import random
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from streamlens.llm.url_filter import ALLOW, BLOCK, UrlClassifier, train_url_classifier

# Keywords typical of gambling, adult, drug, piracy and scam sites.
BLOCK_KEYWORDS = """
    casino poker roulette jackpot blackjack betting gambling slots lottery
    adult porn xxx escort camgirl nudes hentai erotic hookup
    viagra cialis pills steroids
    warez torrent keygen cracked
    payday replica getrich freemoney
""".split()
# Words typical of benign sites. The last line holds hard negatives that resemble block keywords.
NEUTRAL_WORDS = """
    news daily journal review science history library school university museum city council health garden travel
    recipes music sports weather market forum wiki docs manual guide help support project software open data
    research archive article story photo video shop store best free cheap online world home club games win top live
    specialist socialism spills replication jacket blackboard better letting pocket popcorn current payment hardware
""".split()
SUBDOMAINS = ("", "www.", "m.", "blog.", "cdn.")
DOMAINS = ("com", "net", "org", "info", "de", "es", "fr", "co.uk", "io")
SECTIONS = ("", "/en", "/de", "/es", "/fr", "/p")
PATH_SUFFIXES = ("", "/", ".html", ".php")


def starter_classifier(spark: SparkSession) -> UrlClassifier:
    """Train a URL classifier on the starter dataset."""
    return train_url_classifier(starter_labels(spark))


def starter_labels(spark: SparkSession, *, pairs_per_keyword: int = 200) -> DataFrame:
    """Generate deterministic ``url`` and ``verdict`` rows, with ``pairs_per_keyword`` block/allow pairs per keyword."""
    rng, rows = random.Random(0), []
    for keyword in BLOCK_KEYWORDS * pairs_per_keyword:
        template = _random_url_template(rng)
        name = _random_name(rng)
        rows += [
            {"url": template.format(keyword), "verdict": BLOCK},
            {"url": template.format(name), "verdict": ALLOW},
        ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def _random_name(rng: random.Random) -> str:
    letters = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(4, 9)))
    return rng.choice([letters, rng.choice(NEUTRAL_WORDS)])


def _random_url_template(rng: random.Random) -> str:
    """Generate a benign URL with a placeholder for one word in its host or path."""
    host_words, path_words = (
        [_random_name(rng) for _ in range(rng.randint(min_words, 2))]
        for min_words in (1, 0)
    )
    target_words = rng.choice([host_words, path_words])
    target_words.insert(rng.randint(0, len(target_words)), "{}")
    host = f"{rng.choice(SUBDOMAINS)}{rng.choice(['', '-']).join(host_words)}.{rng.choice(DOMAINS)}"
    path = rng.choice("/-").join(
        path_words + [str(rng.randrange(10_000))] * rng.randint(0, 1)
    )
    return f"https://{host}{rng.choice(SECTIONS)}/{path}{rng.choice(PATH_SUFFIXES)}"
