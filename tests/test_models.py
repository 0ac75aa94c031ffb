"""Test model quality against baselines, holdout data leakage and edge-case inputs."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import unix_micros

from streamlens.models.topics import discover_topics
from streamlens.plans import models
from streamlens.sources.tables import read_table
from tests.compare import sql_rows
from tests.tables import (
    START,
    epoch_micros_at,
    generate_edge_case_rows,
    log_line,
    log_rows,
    post_rows,
    write_tables,
)


def test_robot_classifier_meets_auc_threshold(spark, large_sample):
    holdout_sql = (
        "SELECT ip, is_robot FROM robot_labels WHERE fold = 0 AND is_robot IS NOT NULL"
    )
    counts_sql = "-- uses: log_lines\nSELECT ip, count(*) FROM log_lines WHERE matched GROUP BY ip"
    labels = dict(sql_rows(large_sample, holdout_sql))
    request_counts = dict(sql_rows(large_sample, counts_sql))
    rows = models.robot_classifier(spark, large_sample).collect()
    assert {row.ip: row.requests for row in rows} == request_counts
    assert all(
        row.held_out == (row.ip in labels) and 0 <= row.score <= 1 for row in rows
    )
    robot_scores, human_scores = (
        np.array([row.score for row in rows if labels.get(row.ip) is label])
        for label in (True, False)
    )
    auc = (np.sign(robot_scores[:, None] - human_scores).mean() + 1) / 2
    assert auc >= 0.85


def test_holdout_labels_do_not_affect_robot_scores(spark, awkward, tmp_path):
    rows = generate_edge_case_rows()
    rows["robot_labels"] = [
        (ip, not label if fold == 0 else label, fold)
        for ip, label, fold in rows["robot_labels"]
    ]
    before, after = (
        {row.ip: row.score for row in models.robot_classifier(spark, folder).collect()}
        for folder in (awkward, write_tables(tmp_path, **rows))
    )
    assert after == pytest.approx(before, abs=1e-9)


@pytest.mark.parametrize("tables", ["sample", "large_sample"])
def test_segments_are_compact_and_stable(spark, request, tables):
    folder = request.getfixturevalue(tables)
    sessions = sql_rows(
        folder,
        """-- uses: whole_sessions
        SELECT ip, began, lines, ln(lines), ln(1 + (ended - began) / 1e6), errors / lines, list_unique(urls) / lines
        FROM whole_sessions""",
    )
    result = models.session_segments(spark, folder).withColumn(
        "first_ts", unix_micros("first_ts")
    )
    assignments = {tuple(row[:3]): row.segment for row in result.collect()}
    assert len(assignments) == len(sessions)
    segments, features = np.array([assignments[row[:3]] for row in sessions]), np.array(
        [row[3:] for row in sessions]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.95
    assert ((features - centroids[segments]) ** 2).sum() <= 0.4 * (features**2).sum()


@pytest.mark.parametrize("tables", ["sample", "large_sample"])
def test_next_url_model_beats_popularity_baseline(spark, request, tables):
    folder = request.getfixturevalue(tables)
    steps = sql_rows(
        folder,
        """-- uses: session_steps
        SELECT from_url, to_url, arrived >= (SELECT epoch_us(max(arrival_ts)) - 3600000000 FROM access_log)
        FROM session_steps""",
    )
    train_steps = [
        (source, target) for source, target, held_out in steps if not held_out
    ]
    target_counts = Counter(target for _, target in train_steps)
    model = {row.url: row for row in models.next_url_model(spark, folder).collect()}
    assert {url: row.train_steps for url, row in model.items()} == Counter(
        source for source, _ in train_steps
    )
    assert all(
        len(set(row.predictions) & target_counts.keys()) == len(row.predictions) == 3
        for row in model.values()
    )

    popular_urls = [url for url, _ in target_counts.most_common(3)]
    holdout_steps = [
        (source, target)
        for source, target, held_out in steps
        if held_out and source in model
    ]
    hits = sum(target in model[source].predictions for source, target in holdout_steps)
    assert hits >= 1.2 * sum(target in popular_urls for _, target in holdout_steps)


def test_holdout_steps_do_not_affect_predictions(spark, tmp_path):
    def train_model(holdout_pages: str) -> list:
        visits = [*enumerate("abcabdabc"), *enumerate(holdout_pages, 9000)]
        log = log_rows(
            [
                (second, log_line(request=f"GET /{page} HTTP/1.1"))
                for second, page in visits
            ]
        )
        (tmp_path / holdout_pages).mkdir()
        return sorted(
            models.next_url_model(
                spark, write_tables(tmp_path / holdout_pages, access_log=log)
            ).collect()
        )

    assert train_model("ab") == train_model("azazazbdbdbd") != []


@pytest.mark.parametrize("tables", ["sample", "large_sample"])
def test_forecast_mse_is_within_tolerance_of_naive_baseline(spark, request, tables):
    folder = request.getfixturevalue(tables)
    counts_sql = "SELECT site, epoch_us(arrival_ts) // 300000000 * 300 + 300, count(*) FROM access_log GROUP BY ALL"
    expected_counts = Counter({row[:2]: row[2] for row in sql_rows(folder, counts_sql)})
    rows = models.traffic_forecast(spark, folder).collect()
    assert len(rows) == 12 * len({site for site, _ in expected_counts})
    assert all(row.actual == expected_counts[row.site, row.tick] for row in rows)
    assert all(
        row.previous == expected_counts[row.site, row.tick - 300] for row in rows
    )
    actual, previous, forecast = np.array([row[2:] for row in rows]).T
    assert (forecast >= 0).all() and (forecast != previous).any()
    assert ((forecast - actual) ** 2).mean() <= 1.1 * ((previous - actual) ** 2).mean()


def test_forecast_ignores_current_and_future_periods(spark, awkward, tmp_path):
    rows = generate_edge_case_rows()
    rows["access_log"] += [
        (-n, epoch_micros_at(9000), "a.example", None) for n in range(1, 500)
    ]
    before, after = (
        {
            row[:2]: row.forecast
            for row in models.traffic_forecast(spark, folder).collect()
            if row.tick <= START + 9300
        }
        for folder in (awkward, write_tables(tmp_path, **rows))
    )
    assert before and after == before


def test_hashtag_suggestions_beat_popularity_baseline(spark, large_sample):
    posts = sql_rows(
        large_sample,
        """-- uses: first_posts
        SELECT post_id, list_distinct(list_filter(string_split(text, ' '), lambda piece: piece[1] = '#')),
               arrival_ts >= (SELECT max(arrival_ts) - INTERVAL 1 HOUR FROM posts)
        FROM first_posts WHERE text IS NOT NULL""",
    )
    holdout_tags = {post_id: set(tags) for post_id, tags, is_new in posts if is_new}
    train_tag_counts = Counter(
        tag for _, tags, is_new in posts if not is_new for tag in tags
    )
    rows = models.hashtag_suggestion(spark, large_sample).collect()
    assert {row.post_id: row.tagged for row in rows} == {
        post_id: bool(tags) for post_id, tags in holdout_tags.items()
    }
    assert all(
        len(set(row.suggestions) & train_tag_counts.keys()) == len(row.suggestions) == 3
        for row in rows
    )

    popular_tags = {tag for tag, _ in train_tag_counts.most_common(3)}
    hits = sum(bool(holdout_tags[row.post_id] & set(row.suggestions)) for row in rows)
    assert hits >= 2 * sum(bool(tags & popular_tags) for tags in holdout_tags.values())


def test_holdout_hashtags_do_not_affect_suggestions(spark, tmp_path):
    train_posts = [(0, "rain clouds #weather")] * 9 + [(0, "goal match #sport")] * 12
    holdout_posts = [(9000, "Rain! #sport #new"), (9000, "rain"), (9000, "")]
    folder = write_tables(tmp_path, posts=post_rows(train_posts + holdout_posts))
    assert [
        tuple(row[1:])
        for row in sorted(models.hashtag_suggestion(spark, folder).collect())
    ] == [
        (True, ["#weather", "#sport"]),
        (False, ["#weather", "#sport"]),
        (False, ["#sport", "#weather"]),
    ]


def test_topic_model_recovers_synthetic_topics(spark, tmp_path):
    rng = np.random.default_rng(3)
    vocabularies = [[f"{stem}{n}" for n in range(8)] for stem in ("garden", "engine")]
    texts = [
        (
            n,
            " ".join(
                [*rng.choice(vocabularies[n % 2], 6), "Common", "#tagged", "tiny"]
            ),
        )
        for n in range(200)
    ]
    folder = write_tables(
        tmp_path,
        posts=post_rows([*texts, (0, "common"), (0, None)]),
        stop_words=[("COMMON", "qaa")],
    )
    result = discover_topics(
        read_table(spark, folder, "posts"), read_table(spark, folder, "stop_words"), k=2
    )

    *topic_rows, stop_word_row = sorted(result.collect())
    assert len(topic_rows) == 200 and all(
        set(row.topic_words) <= set(vocabularies[row.post_id % 2]) for row in topic_rows
    )
    assert all(
        sum(row.mix) == pytest.approx(1) and row.weight == row.mix[row.topic]
        for row in topic_rows
    )
    assert (stop_word_row.topic, stop_word_row.mix) == (None, [0.5, 0.5])


def test_rare_words_are_retained_when_vocabulary_exceeds_feature_count(spark, tmp_path):
    frequent = [
        (0, " ".join(f"garden{(n + step) % 8}" for step in range(5)))
        for n in range(200)
    ]
    rare = [
        (0, " ".join(f"engine{(n + step) % 6}" for step in range(5))) for n in range(12)
    ]
    unique = [(0, f"garden1 solitary{n}") for n in range(150)] + [(0, "unheard")]
    folder = write_tables(tmp_path, posts=post_rows(rare + frequent + unique))
    posts, stop_words = (
        read_table(spark, folder, name) for name in ("posts", "stop_words")
    )
    rows = sorted(discover_topics(posts, stop_words, k=6, features=128).collect())
    assert len(rows) == 363 and all(row.topic is not None for row in rows)
    assert all(
        word.startswith("engine") for row in rows[:12] for word in row.topic_words
    )


def test_topics_predict_hashtags_excluded_from_training(spark, large_sample):
    topics = dict(
        models.post_topics(spark, large_sample).select("post_id", "topic").collect()
    )
    post_hashtags = sql_rows(
        large_sample,
        "-- uses: first_tokens\nSELECT post_id, token FROM first_tokens WHERE token[1] = '#'",
    )
    counts_by_topic = defaultdict(Counter)
    for post_id, hashtag in post_hashtags:
        counts_by_topic[topics[post_id]][hashtag] += 1
    baseline_hits = max(Counter(hashtag for _, hashtag in post_hashtags).values())
    assert (
        sum(max(counts.values()) for counts in counts_by_topic.values())
        >= 2 * baseline_hits
    )


@pytest.mark.parametrize(
    ("report", "rows"),
    [
        (models.robot_classifier, 2),
        (models.session_segments, 2),
        (models.next_url_model, 0),
        (models.traffic_forecast, 12),
        (models.hashtag_suggestion, 1),
        (models.post_topics, 1),
    ],
)
def test_models_handle_insufficient_training_data(spark, tmp_path, report, rows):
    log = log_rows(
        [(0, log_line()), (1, log_line(ip="10.0.0.2", status=500)), (2, None)]
    )
    labels = [("10.0.0.1", True, 1)]
    folder = write_tables(
        tmp_path,
        access_log=log,
        posts=post_rows([(0, "solitary")]),
        robot_labels=labels,
    )
    result = report(spark, folder).collect()
    assert len(result) == rows and all(row[-1] is not None for row in result)
