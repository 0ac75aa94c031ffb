"""Reports that train a model and apply it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamlens.functions.ticks import HOUR
from streamlens.models.forecast import forecast_traffic
from streamlens.models.next_url import predict_next_urls
from streamlens.models.robots import score_addresses
from streamlens.models.segments import segment_sessions
from streamlens.models.suggestions import suggest_hashtags
from streamlens.models.topics import discover_topics
from streamlens.operators.navigation import steps
from streamlens.operators.parsing import well_formed_lines
from streamlens.operators.windows import arrived_in_last
from streamlens.sources.tables import read_requests, read_table


def robot_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each IP address is a bot. Fold 0 labels are held out for evaluation."""
    return score_addresses(
        read_requests(spark, folder), read_table(spark, folder, "robot_labels")
    )


def session_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster sessions into five segments by length, duration, errors and diversity."""
    return segment_sessions(read_requests(spark, folder))


def next_url_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict three URLs to prefetch after each URL. The last hour of the log is held out for evaluation."""
    log_df = read_table(spark, folder, "access_log")
    return predict_next_urls(
        steps(well_formed_lines(log_df)).filter(~arrived_in_last(log_df, HOUR))
    )


def traffic_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return actual and forecast traffic per site for each five-minute interval of the last hour."""
    return forecast_traffic(read_table(spark, folder, "access_log"))


def hashtag_suggestion(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest hashtags from the words in the last hour's posts, using a model trained on all earlier posts."""
    posts_df = read_table(spark, folder, "posts")
    return suggest_hashtags(posts_df, arrived_in_last(posts_df, HOUR))


def post_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a topic model and return the topics and each post's topic distribution."""
    return discover_topics(
        read_table(spark, folder, "posts"), read_table(spark, folder, "stop_words")
    )
