"""Streaming jobs, backfilled by replaying full tables. Each returns the final state of its output table."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.plans import inputs
from tallyworks.sources.workspace import new_temp_path
from tallyworks.streaming.comments import (
    StreamingBursts,
    StreamingComments,
    StreamingDailyWords,
    StreamingHourlyActivity,
    StreamingMonthlyChart,
)
from tallyworks.streaming.forecasts import StreamingLookupMatches, StreamingOutlooks
from tallyworks.streaming.replay import replay_table
from tallyworks.streaming.sessions import StreamingSessions

# Each backfill micro-batch spans weeks of comments.
BACKFILL_PARTITION_DAYS = 28


def stream_comment_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw lines and upsert the latest version of each comment."""
    job = StreamingComments(
        spark, new_temp_path(spark, "live"), BACKFILL_PARTITION_DAYS
    )
    latest_comments = job.catch_up(
        _replay_as_stream(inputs.lines(spark, data_dir), "line_id")
    )
    return latest_comments.select(
        "id",
        "line_id",
        "retrieved_on",
        "created_at",
        "subreddit",
        "body",
        "gilded",
        "score",
    )


def stream_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly total and gilded comment counts, deduplicating redelivered comments."""
    job = StreamingHourlyActivity(
        spark, new_temp_path(spark, "live"), BACKFILL_PARTITION_DAYS
    )
    return job.catch_up(_replay_comments(spark, data_dir, "id", "gilded"))


def stream_monthly_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top 25 communities per month, with their rank changes."""
    return StreamingMonthlyChart(spark, new_temp_path(spark, "live")).catch_up(
        _replay_comments(spark, data_dir, "subreddit")
    )


def stream_daily_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the 25 most frequent words per day."""
    job = StreamingDailyWords(
        spark,
        new_temp_path(spark, "live"),
        inputs.stop_words(spark, data_dir),
        BACKFILL_PARTITION_DAYS,
    )
    return job.catch_up(_replay_comments(spark, data_dir, "body"))


def stream_community_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of community activity over one-hour sliding windows."""
    job = StreamingBursts(spark, new_temp_path(spark, "live"), BACKFILL_PARTITION_DAYS)
    return job.catch_up(_replay_comments(spark, data_dir, "subreddit"))


def stream_author_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize comments by author."""
    job = StreamingSessions(
        spark, new_temp_path(spark, "live"), BACKFILL_PARTITION_DAYS
    )
    return job.catch_up(_replay_comments(spark, data_dir, "id", "author", "subreddit"))


def stream_latest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest 24-hour forecast summary for each location."""
    responses = _replay_as_stream(inputs.read_responses(spark, data_dir), "response_id")
    return StreamingOutlooks(spark, new_temp_path(spark, "live")).catch_up(responses)


def stream_city_forecast_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each city lookup to the forecast responses fetched for its coordinates within the next minute."""
    lookups = _replay_as_stream(inputs.read_lookups(spark, data_dir), "lookup_id")
    responses = _replay_as_stream(inputs.read_responses(spark, data_dir), "response_id")
    return (
        StreamingLookupMatches(spark, new_temp_path(spark, "live"))
        .catch_up(lookups, responses)
        .drop("asked_at")
    )


def _replay_comments(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    return _replay_as_stream(
        inputs.comments(spark, data_dir).select("retrieved_on", "created_utc", *fields),
        "retrieved_on",
    )


def _replay_as_stream(table: DataFrame, arrival_col: str) -> DataFrame:
    return replay_table(table, arrival_col, new_temp_path(table.sparkSession, "inbox"))
