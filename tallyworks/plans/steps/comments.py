"""Intermediate steps for reading comments, filtering them and parsing their timestamps."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions import times
from tallyworks.jobs.reports import STUDY_MONTH
from tallyworks.operators.comments import with_comment_date, filter_by_month, is_gilded
from tallyworks.operators.sql_views import with_calendar_columns
from tallyworks.operators.words import STUDY_DAYS
from tallyworks.plans import inputs
from tallyworks.sources.dumps import (
    DumpFiles,
    parse_comments,
    format_dump_name,
    parse_lines,
)
from tallyworks.sources.inference import parse_with_inferred_schema

FETCH_KEY_COLUMNS = ["id", "retrieved_on"]
ANALYSIS_COLUMNS = ["id", "subreddit", "created_utc", "gilded", "body"]


def text_line_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dump files as text, one row per line."""
    return inputs.restore_dumps(spark, data_dir).lines().select("file_name", "raw_line")


def compressed_line_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read gzipped dump files as text, repartitioning across all tasks because gzip is not splittable."""
    return (
        inputs.restore_dumps(spark, data_dir, compression="gzip")
        .lines()
        .select("file_name", "raw_line")
    )


def json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the comments in all dumps using a schema inferred from every line."""
    return parse_with_inferred_schema(
        inputs.restore_dumps(spark, data_dir).lines(reread=True)
    )


def json_declared_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the comments in the March 2015 dump using the declared schema."""
    return parse_comments(
        inputs.restore_dumps(
            spark, data_dir, only=format_dump_name(STUDY_MONTH)
        ).lines(),
        ANALYSIS_COLUMNS,
    ).select(*ANALYSIS_COLUMNS)


def json_glob_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the comments from all dumps matching a glob pattern into one DataFrame."""
    dumps = DumpFiles(
        spark, inputs.restore_dumps(spark, data_dir).paths, "comments_*.json"
    )
    return parse_comments(dumps.lines(), ANALYSIS_COLUMNS).select(
        "file_name", *ANALYSIS_COLUMNS
    )


def json_field_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract `created_utc` and `body` from each raw line, returning null where parsing fails."""
    return parse_lines(inputs.lines(spark, data_dir), ["created_utc", "body"]).select(
        "line_id", "created_utc", "body"
    )


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of the comment table."""
    comments = inputs.comments(spark, data_dir)
    return comments.agg(
        F.count("*").alias("n_rows"),
        F.lit(len(comments.columns)).cast("long").alias("n_columns"),
    )


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the two input columns of the monthly ranking."""
    return inputs.comments(spark, data_dir).select("subreddit", "created_utc")


def filter_gilded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to comments with exactly one award."""
    return (
        inputs.comments(spark, data_dir).filter(is_gilded()).select(*ANALYSIS_COLUMNS)
    )


def filter_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to comments created in March 2015."""
    return filter_by_month(inputs.comments(spark, data_dir), STUDY_MONTH).select(
        *ANALYSIS_COLUMNS
    )


def filter_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to comments created on the three study days."""
    return with_comment_date(inputs.comments(spark, data_dir), STUDY_DAYS).select(
        *ANALYSIS_COLUMNS
    )


def cast_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast `created_utc` to epoch seconds, returning null for invalid values."""
    return _select_calendar_columns(spark, data_dir, "created_utc", "epoch")


def derive_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each comment's month and community, the grouping keys of the monthly ranking."""
    period = times.month_of(F.col("epoch"))
    community = F.lower("subreddit")
    return _select_calendar_columns(
        spark, data_dir, period.alias("period"), community.alias("community")
    )


def epoch_to_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each comment's creation time as a string."""
    return _select_calendar_columns(spark, data_dir, "time_text")


def epoch_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each comment's creation time to a timestamp."""
    return _select_calendar_columns(spark, data_dir, "created_at")


def epoch_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each comment's creation time to a UTC date."""
    return _select_calendar_columns(spark, data_dir, "comment_date")


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the month, day and hour from each comment's creation time."""
    return _select_calendar_columns(spark, data_dir, "month_no", "day_no", "hour_no")


def weekday_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each comment's weekday name in English, regardless of the system locale."""
    return _select_calendar_columns(spark, data_dir, "weekday")


def _select_calendar_columns(
    spark: SparkSession, data_dir: str, *columns: Column | str
) -> DataFrame:
    return with_calendar_columns(inputs.comments(spark, data_dir)).select(
        *FETCH_KEY_COLUMNS, *columns
    )
