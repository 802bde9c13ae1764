"""Intermediate steps for aggregating comments into counts, rankings and time series."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions import ranks
from tallyworks.operators import activity, charts
from tallyworks.operators.comments import with_valid_epoch
from tallyworks.operators.ordering import number_rows, top_k
from tallyworks.plans import inputs
from tallyworks.sources.tables import write_table
from tallyworks.sources.workspace import new_temp_path


def count_by_item_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count comments by month and community."""
    return charts.count_by_month(inputs.comments(spark, data_dir))


def result_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the monthly counts to a table and read them back."""
    return write_table(
        count_by_item_month(spark, data_dir), new_temp_path(spark, "counts"), "monthly"
    )


def split_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the monthly counts partitioned by month and read them back with each row's partition value in `part`."""
    partitioned_df = write_table(
        count_by_item_month(spark, data_dir),
        new_temp_path(spark, "counts"),
        "monthly",
        "period",
    )
    return partitioned_df.withColumn(
        "part", F.regexp_extract("_metadata.file_path", "part=([^/]+)/[^/]+$", 1)
    )


def sort_by_count_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign global row numbers to the monthly counts in descending order."""
    return number_rows(
        count_by_item_month(spark, data_dir), [], [*charts.ranking_order(), "period"]
    )


def rank_within_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank communities by comment count within each month."""
    return charts.rank_within_months(count_by_item_month(spark, data_dir))


def top_k_per_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 25 communities by comment count for each month."""
    return top_k(
        count_by_item_month(spark, data_dir),
        ["period"],
        charts.ranking_order(),
        charts.CHART_SIZE,
    )


def prior_period_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each community's monthly rank to its rank in the previous month."""
    return charts.build_monthly_ranking(count_by_item_month(spark, data_dir))


def rank_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each community's month-over-month rank change as NEW, UP, DOWN or TIE."""
    return prior_period_join(spark, data_dir).withColumn(
        "status", ranks.rank_status(*_rank_columns())
    )


def rank_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of rank positions each community gained since the previous month."""
    return prior_period_join(spark, data_dir).withColumn(
        "change", ranks.rank_change(*_rank_columns())
    )


def sum_by_day_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count comments by date and hour."""
    return _load_hourly_counts(spark, data_dir).select("comment_date", "hour_no", "n")


def sum_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the hourly counts by weekday and hour."""
    return (
        _load_hourly_counts(spark, data_dir)
        .groupBy("weekday_no", "hour_no")
        .agg(F.sum("n").alias("n"))
    )


def hour_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the hours that have comments chronologically within each month."""
    sort_columns = ["comment_date", "hour_no"]
    return _load_hourly_counts(spark, data_dir).select(
        "period", *sort_columns, activity.position_in_month(sort_columns)
    )


def sort_by_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign global row numbers to the hourly counts, ordered by date and hour."""
    return number_rows(
        sum_by_day_hour(spark, data_dir), [], ["comment_date", "hour_no"]
    )


def sort_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's weekday totals numbered in weekday order (Monday first) rather than alphabetically."""
    return _load_weekday_totals(spark, data_dir).select(
        "period", "weekday", "hour_no", "n", "pos"
    )


def concat_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's weekday totals with their axis labels."""
    return _load_weekday_totals(spark, data_dir).select("period", "mark", "n")


def _rank_columns() -> tuple[Column, Column]:
    return F.col("pos"), F.col("prev_pos")


def _load_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.count_by_hour(with_valid_epoch(inputs.comments(spark, data_dir)))


def _load_weekday_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.compute_weekday_totals(
        with_valid_epoch(inputs.comments(spark, data_dir))
    )
