"""Queries for comment activity over time."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.jobs import ingest, reports
from tallyworks.jobs.reports import STUDY_MONTH
from tallyworks.operators import activity
from tallyworks.operators.comments import is_gilded
from tallyworks.plans import inputs
from tallyworks.sources.workspace import new_temp_path


def activity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly and weekday series for each dump's month, for all comments and for gilded comments."""
    return reports.build_activity_report(
        inputs.restore_dumps(spark, data_dir),
        new_temp_path(spark, "activity"),
        needs_dumps=False,
    )


def comment_reports_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the restartable report job and return the sizes of the chart, activity and word tables."""
    comments = inputs.comments(spark, data_dir)
    stop_words = inputs.stop_words(spark, data_dir)
    return reports.run_reports(comments, stop_words, new_temp_path(spark, "reports"))


def hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count comments per hour in March 2015."""
    return activity.compute_hourly_activity(
        inputs.comments(spark, data_dir), STUDY_MONTH
    )


def ingested_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the dumps by month and count comments per hour in March 2015, pruning all other partitions."""
    ingested = ingest.ingest(
        inputs.lines(spark, data_dir), new_temp_path(spark, "ingest")
    )
    return activity.compute_hourly_activity(ingested.comments, STUDY_MONTH)


def gilded_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count gilded comments per hour in March 2015."""
    return activity.compute_hourly_activity(
        inputs.comments(spark, data_dir).filter(is_gilded()), STUDY_MONTH
    )


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count comments in March 2015 by weekday and hour."""
    return activity.compute_weekday_profile(
        inputs.comments(spark, data_dir), STUDY_MONTH
    )


def gilded_weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count gilded comments in March 2015 by weekday and hour."""
    return activity.compute_weekday_profile(
        inputs.comments(spark, data_dir).filter(is_gilded()), STUDY_MONTH
    )


def gilded_profile_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how over- or under-represented gilded comments are in each hour of the week."""
    return activity.compare_gilded_profile(inputs.comments(spark, data_dir))


def count_by_second(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total and gilded comment counts per second."""
    return activity.count_by_second(inputs.comments(spark, data_dir))


def hourly_activity_local_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count comments per hour in the America/New_York time zone."""
    return activity.compute_local_hourly_activity(
        inputs.comments(spark, data_dir), "America/New_York"
    )


def hourly_activity_smoothed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gap-filled hourly series with a 24-hour moving average and a one-week lag."""
    return activity.compute_smoothed_hourly_activity(inputs.comments(spark, data_dir))


def unusual_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days whose comment count is unusually high or low for their weekday."""
    return activity.flag_anomalous_days(inputs.comments(spark, data_dir))
