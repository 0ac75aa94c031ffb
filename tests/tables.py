"""Builders for small input tables. All addresses, accounts, posts and malformed rows are synthetic."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from streamlens.sources.tables import table_path

# 2025-02-28 23:00:00 UTC, so that the test data spans midnight.
START = 1_740_783_600

INSTANT = pa.timestamp("us", "UTC")
LONG = pa.int64()
TEXT = pa.string()
COLUMNS = {
    "access_log": {"seq": LONG, "arrival_ts": INSTANT, "site": TEXT, "line": TEXT},
    "posts": {
        "post_id": LONG,
        "arrival_ts": INSTANT,
        "created_at": INSTANT,
        "author_id": LONG,
        "lang": TEXT,
        "text": TEXT,
        "reply_to_id": LONG,
    },
    "post_feed": {"feed_seq": LONG, "arrival_ts": INSTANT, "payload": TEXT},
    "saved_sessions": {
        "ip": TEXT,
        "last_seen": INSTANT,
        "session_length": LONG,
        "clickstream": pa.list_(TEXT),
        "statuses": pa.struct(
            {"success": pa.int32(), "error": pa.int32(), "other": pa.int32()}
        ),
    },
    "robot_labels": {"ip": TEXT, "is_robot": pa.bool_(), "fold": pa.int32()},
    "sites": {"site": TEXT, "tenant": TEXT},
    "stop_words": {"word": TEXT, "lang": TEXT},
    "events": {"event_id": LONG, "ts": pa.timestamp("us"), "event_type": TEXT},
}


def epoch_micros_at(seconds: float) -> int:
    """Convert an offset in seconds from ``START`` to epoch microseconds."""
    return START * 1_000_000 + round(seconds * 1_000_000)


def log_line(
    logged: float | str = 0,
    ip: str = "10.0.0.1",
    request: str = "GET / HTTP/1.1",
    status: int = 200,
    size: int | str = 100,
    referrer: str = "-",
    agent: str = "agent/1",
    user: str = "-",
    zone_minutes: int = 0,
) -> str:
    """Build a Combined Log Format line. ``logged`` is seconds since ``START`` or a literal timestamp field."""
    if not isinstance(logged, str):
        zone = timezone(timedelta(minutes=zone_minutes))
        logged = datetime.fromtimestamp(START + int(logged), zone).strftime(
            "%d/%b/%Y:%H:%M:%S %z"
        )
    return f'{ip} - {user} [{logged}] "{request}" {status:03d} {size} "{referrer}" "{agent}"'


def log_rows(
    lines: list[tuple[float, str | None]], site: str = "a.example"
) -> list[tuple]:
    """Build sequentially numbered ``access_log`` rows for one site from ``(arrival second, line)`` pairs."""
    return [
        (seq, epoch_micros_at(second), site, line)
        for seq, (second, line) in enumerate(lines)
    ]


def post_rows(texts: list[tuple[float, str | None]]) -> list[tuple]:
    """Build ``posts`` rows with sequential IDs from ``(arrival second, text)`` pairs."""
    return [
        (post_id, epoch_micros_at(second), None, 1, "qaa", text, None)
        for post_id, (second, text) in enumerate(texts)
    ]


def arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    columns = COLUMNS[name]
    return pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], pa.schema(columns)
    )


def write_tables(folder: Path, **rows_by_table: list[tuple]) -> str:
    """Write each input table round-robin across three Parquet files. Tables that are not supplied are empty."""
    for name in COLUMNS:
        path = Path(table_path(str(folder), name))
        path.mkdir(parents=True)
        for part in range(3):
            pq.write_table(
                arrow_table(name, rows_by_table.get(name, [])[part::3]),
                path / f"part-{part}.parquet",
            )
    return str(folder)


SITES = ["a.example", "a.example", "B.example", "c.example", "unregistered.example"]
URLS = [
    "/",
    "/",
    "/cart",
    "/cart?x=1",
    "/checkout",
    "/checkout/done",
    "/checkout/done?id=2",
    "/Cart",
    "/é",
    "/😀",
    "/～",
]
EDGE_CASE_REQUESTS = [
    "-",
    "",
    "GET ",
    "GET /cart",
    "GET  /two HTTP/1.1",
    "GET / HTTP/1.1  ",
    "get / HTTP/1.0",
    "A B C D",
    " /",
]
REFERRERS = [
    "-",
    "",
    " ",
    "https://A.example/page",
    "http://b.example:80",
    "https://Search.test?q=x",
    "https://ÉCOLE.test#top",
    "no-scheme.test/path",
    "file:///local",
    "app://x/https://y.test",
    *[f"https://blog{number}.test/" for number in range(14)],
]
INVALID_TIMESTAMPS = [
    "-",
    "30/Feb/2025:10:00:00 +0000",
    "28/Feb/2025:25:00:00 +0000",
    "28/Feb/2025:23:00:00",
    'a "quoted" time',
]
WORDS = [
    "four",
    "five!",
    "abc😀",
    "ab😀",
    "Longer",
    "longer",
    "common",
    "COMMON",
    "слово",
    "tab\tbed",
    "no\xa0break",
]
TAGS = [
    "#",
    "#Tag",
    "#tag",
    "#tag.",
    "#😀",
    "#～",
    *[f"#topic{number}" for number in range(12)],
]
EDGE_CASE_TEXTS = [
    None,
    "",
    "   ",
    "two\nlines",
    "cr\rand\r\ncrlf",
    "ends in\r",
    "\n",
    "\N{ZERO WIDTH NO-BREAK SPACE}marked",
    'a "quote" and \\',
    "x\n#tag",
]
EVENT_TYPES = [None, "", "view", "View"]
EDGE_CASE_PAYLOADS = [
    None,
    "",
    " \r\n",
    "[]",
    "null",
    "7",
    "Service busy",
    '{"id":1',
    '{"id":1}{"id":2}',
    '{"id":1},{"id":2}',
    '{"id":1}]',
    "{'id':1}",
    '[{"id":1}]',
    "{}",
    '{"id":"3","text":"quoted id"}',
    '{"id":3.0}',
    '{"id":3e0}',
    '{"id":9223372036854775808}',
    ' {"id":-4,"text":5,"lang":["qaa"],"user":"x","created_at":"2025-02-30T00:00:00Z"} ',
    '{"id":90,"text":"\\ud83d\\ude00\\n","user":{"id":"5"},"created_at":"2025-02-28 23:00:00","delete":{"id":1}}',
    '{"id":91,"user":null,"limit":{"missed":1000}}',
    '{"delete":{"id":"5"}}',
    '{"delete":5,"limit":{"missed":2}}',
    '{"limit":{"missed":1.5}}',
]


def _random_offset_seconds(rng: random.Random) -> float:
    """Return an offset within three hours, biased toward window boundaries and excluding one simulated outage."""
    second = rng.choice(
        [
            rng.randrange(0, 5400, 10),
            rng.randrange(0, 5400, 300),
            rng.randrange(7500, 10_800, 30),
        ]
    )
    return second + rng.choice([0, 0, 0, 0.000001, 0.999999, 1, 3.5, 9.999999])


def _with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.choices(rows, k=len(rows) // 20) + [rng.choice(rows)] * 25
    rng.shuffle(rows)
    return rows


def _generate_edge_case_log(rng: random.Random) -> list[tuple]:
    def make_entry(second: float, site: str | None = None, **overrides) -> tuple:
        visitor = rng.randrange(70)
        delays = [0, 0, 1, 60, 61, 4000, -90]
        fields = {
            "logged": (
                rng.choice(INVALID_TIMESTAMPS)
                if rng.random() < 0.04
                else second - rng.choice(delays)
            ),
            "ip": "198.51.100.7" if rng.random() < 0.33 else f"10.0.0.{visitor}",
            "user": rng.choice(
                ["-"] * 12 + [f"user{visitor // 2}", f"user{(visitor + 1) // 2}"]
            ),
            "request": (
                rng.choice(EDGE_CASE_REQUESTS)
                if rng.random() < 0.08
                else f"GET {rng.choice(URLS)} HTTP/1.1"
            ),
            "status": rng.choice(
                [200, 200, 200, 200, 299, 500, 599, 0, 199, 300, 404, 600]
            ),
            "size": rng.choice([0, 512, "007", "-", 5_000_000_000, 10**20]),
            "referrer": rng.choice(REFERRERS),
            "agent": rng.choice(
                [
                    "agent/1 (x)",
                    "Agent/1 (x)",
                    "",
                    "-",
                    "error",
                    "back\\slash",
                    "new\nline",
                ]
            ),
            "zone_minutes": rng.choice([0, 330, -480]),
        }
        return second, site or rng.choice(SITES), log_line(**{**fields, **overrides})

    entries = [make_entry(_random_offset_seconds(rng)) for _ in range(900)]
    for start, site in [
        (600, "a.example"),
        (1200, "a.example"),
        (2390, "a.example"),
        (2500, "B.example"),
    ]:
        entries += [
            make_entry(start + n // 4, site, status=rng.choice([200, 503, 503]))
            for n in range(130)
        ]
    # This site stops sending logs, so it only breaches the threshold once the successes leave the window.
    entries += [make_entry(8000, "d.example", status=200) for _ in range(220)]
    entries += [make_entry(8100, "d.example", status=500) for _ in range(105)]
    entries += [
        make_entry(second, ip="2001:db8::1", logged=second)
        for second in (0, 1800, 3600.000001, 9000, 9000, 10_800)
    ]
    entries += [make_entry(50, ip='qu"ote', user="[x]"), make_entry(70, ip="error")]
    outlier_timestamps = [
        400_000,
        -8e8,
        "02/Jan/0001:00:00:00 +0000",
        "30/Dec/9999:23:59:59 -0800",
    ]
    entries += [make_entry(90, logged=logged) for logged in outlier_timestamps]
    valid_line = log_line()
    malformed_lines = [
        None,
        "",
        "  ",
        "\t",
        "garbage",
        valid_line + " ",
        " " + valid_line,
        valid_line + "\n",
        valid_line[:-5],
        valid_line * 2,
    ]
    malformed_lines.append(log_line(agent='\\"'))
    entries += [
        (_random_offset_seconds(rng), rng.choice(SITES), line)
        for line in malformed_lines * 3
    ]
    entries += [(-45, "only-noise.example", "garbage"), (10_851, "a.example", None)]
    seq_numbers = rng.sample(range(10 * len(entries)), len(entries))
    return _with_duplicates(
        rng,
        [
            (seq, epoch_micros_at(second), site, line)
            for seq, (second, site, line) in zip(seq_numbers, entries)
        ],
    )


def _generate_edge_case_posts(rng: random.Random) -> list[tuple]:
    def make_text() -> str | None:
        if rng.random() < 0.12:
            return rng.choice(EDGE_CASE_TEXTS)
        chain_index = rng.randrange(40)
        links = [f"https://a.example{rng.choice(URLS)}", "https://elsewhere.test/"]
        tags = rng.choice(
            [
                [],
                rng.choices(TAGS, k=3),
                [f"#link{chain_index}", f"#link{chain_index + 1}"],
            ]
        )
        return rng.choice([" ", "  "]).join(
            rng.choices(WORDS + links, k=rng.randrange(6)) + tags
        )

    # A self-reply, a three-node cycle with a child, a missing parent, and a chain whose parents have higher IDs.
    parents = {
        1: 1,
        2: 3,
        3: 4,
        4: 2,
        5: 4,
        6: 999_999,
        7: 6,
        **{n: n + 1 for n in range(100, 170)},
    }
    rows = []
    for post_id in range(1200):
        parent = parents.get(
            post_id, rng.choice([None, None, None, 200, rng.randrange(1200)])
        )
        author = rng.choice([None, *range(30)])
        lang = rng.choice([None, "und", "qaa", "qaa", "QAA"])
        second = rng.randrange(0, 5400, 150) + rng.choice([0, 0.000001, 0.999999, 1])
        rows.append(
            (
                post_id,
                epoch_micros_at(second),
                rng.choice([None, epoch_micros_at(int(second))]),
                author,
                lang,
                make_text(),
                parent,
            )
        )
        if rng.random() < 0.05:
            rows.append(
                (
                    post_id,
                    epoch_micros_at(second + rng.choice([0.5, 6000])),
                    None,
                    author,
                    lang,
                    make_text(),
                    None,
                )
            )
    return _with_duplicates(rng, rows)


def _generate_edge_case_feed(rng: random.Random) -> list[tuple]:
    def make_post() -> dict:
        body = {
            "text": rng.choice(WORDS + EDGE_CASE_TEXTS),
            "lang": "qaa",
            "user": {"id": rng.randrange(9)},
            "extra": [1],
        }
        return {"id": rng.randrange(60), "created_at": "2025-02-28T23:00:05Z", **body}

    messages = [make_post() for _ in range(200)]
    messages += [{"delete": {"id": rng.randrange(70)}} for _ in range(20)]
    messages += [{"limit": {"missed": n}} for n in range(9)]
    payloads = [json.dumps(message) for message in messages] + EDGE_CASE_PAYLOADS
    return _with_duplicates(
        rng,
        [
            (feed_seq, epoch_micros_at(_random_offset_seconds(rng)), payload)
            for feed_seq, payload in enumerate(payloads)
        ],
    )


def generate_edge_case_rows(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for every input table, covering as many edge cases and boundary values as possible."""
    rng = random.Random(seed)
    saved_sessions = [
        (
            f"10.0.0.{visitor}",
            epoch_micros_at(rng.choice([-9000, -1800, -10, 9000, 20_000])),
            length,
            [f"/saved{n}" for n in range(min(length, 10))],
            {"success": rng.choice([None, length]), "error": 0, "other": None},
        )
        for visitor, length in zip(range(30, 80), rng.choices([1, 4, 30], k=50))
    ]
    return {
        "access_log": _generate_edge_case_log(rng),
        "posts": _generate_edge_case_posts(rng),
        "post_feed": _generate_edge_case_feed(rng),
        "saved_sessions": [
            *saved_sessions,
            (
                'qu"ote',
                epoch_micros_at(50 - 1800),
                2,
                ["/a", "/b"],
                {"success": 1, "error": 1, "other": 0},
            ),
        ],
        "robot_labels": [
            (f"10.0.0.{n}", rng.choice([None, True, False, False]), n % 5)
            for n in range(10, 90)
        ],
        "sites": [
            ("a.example", "north"),
            ("b.example", "south"),
            ("c.example", None),
            ("d.example", "north"),
        ],
        "stop_words": [("Common", "qaa"), ("common", "qab"), ("СЛОВО", "qac")],
        "events": [
            (
                n // 2,
                rng.choice(
                    [
                        None,
                        epoch_micros_at(_random_offset_seconds(rng) * 50),
                        epoch_micros_at(_random_offset_seconds(rng)),
                    ]
                ),
                rng.choice(EVENT_TYPES),
            )
            for n in range(300)
        ],
    }


def make_input_df(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from ``rows`` using the schema of the named input table."""
    return spark.createDataFrame(arrow_table(name, rows))
