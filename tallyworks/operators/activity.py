"""Time series of comment activity.

Each series aggregates the comments once. All later steps operate on hourly or daily rows, so their
input size depends on the date range rather than the number of comments.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.functions import times
from tallyworks.operators.comments import (
    comment_count_aggs,
    filter_by_month,
    with_valid_epoch,
)
from tallyworks.sources.workspace import materialize

HOURS_PER_WEEK = 168


def count_by_second(comments: DataFrame) -> DataFrame:
    return (
        with_valid_epoch(comments)
        .groupBy(F.timestamp_seconds("epoch").alias("created_at"))
        .agg(*comment_count_aggs())
    )


def count_by_hour(comments_with_epoch: DataFrame) -> DataFrame:
    """Return hourly `n` and `n_gilded` counts with `comment_date`, `hour_no`, `weekday_no` and `period`."""
    epoch, day = F.col("epoch"), F.col("comment_date")
    return (
        comments_with_epoch.groupBy(
            times.epoch_to_date(epoch).alias("comment_date"),
            times.hour_of_day(epoch).alias("hour_no"),
        )
        .agg(*comment_count_aggs())
        .withColumns(
            {"weekday_no": times.weekday_number(day), "period": F.trunc(day, "month")}
        )
    )


def hour_of_week() -> list[Column]:
    """Return the grouping columns `weekday_no` and `hour_no`, derived from `epoch`."""
    epoch = F.col("epoch")
    return [
        times.weekday_number(times.epoch_to_date(epoch)).alias("weekday_no"),
        times.hour_of_day(epoch).alias("hour_no"),
    ]


def hour_label(weekday: Column, hour: Column) -> Column:
    """Format an axis label such as 'Monday Hour: 7'."""
    return F.concat(weekday, F.lit(" Hour: "), hour.cast("string"))


def position_in_month(
    order_cols: Sequence[str], partition_cols: Sequence[str] = ()
) -> Column:
    """Return `pos`, the row number within a monthly series. Each window partition has at most 744 rows."""
    return (
        F.row_number()
        .over(Window.partitionBy("period", *partition_cols).orderBy(*order_cols))
        .cast("long")
        .alias("pos")
    )


def compute_hourly_activity(
    comments: DataFrame, month: date, zone: str | None = None
) -> DataFrame:
    """Count a month's comments per hour in UTC or `zone`, numbered chronologically. Empty hours are omitted."""
    hourly_counts = count_by_hour(filter_by_month(comments, month, zone))
    return hourly_counts.select(
        "comment_date", "hour_no", "n", position_in_month(["comment_date", "hour_no"])
    )


def compute_weekday_totals(comments_with_epoch: DataFrame) -> DataFrame:
    """Count each month's comments by weekday and hour, numbering the rows from Monday."""
    weekday = times.weekday_name(F.col("weekday_no"))
    totals = comments_with_epoch.groupBy(
        times.month_of(F.col("epoch")).alias("period"), *hour_of_week()
    ).count()
    return totals.select(
        "period",
        "weekday_no",
        "hour_no",
        weekday.alias("weekday"),
        F.col("count").alias("n"),
        hour_label(weekday, F.col("hour_no")).alias("mark"),
        position_in_month(["weekday_no", "hour_no"]),
    )


def compute_weekday_profile(
    comments: DataFrame, month: date, zone: str | None = None
) -> DataFrame:
    """Return the weekday totals for one month in UTC or `zone`."""
    return compute_weekday_totals(filter_by_month(comments, month, zone)).drop("period")


def build_activity_series(comments_with_epoch: DataFrame) -> DataFrame:
    """Build four series per month in a single scan: hourly and by weekday, for all and for gilded comments."""
    hourly_counts = count_by_hour(comments_with_epoch).select(
        "period",
        "hour_no",
        F.dayofmonth("comment_date").cast("long").alias("hourly"),
        F.col("weekday_no").alias("weekday"),
        F.col("n").alias("all"),
        F.col("n_gilded").alias("gilded"),
    )
    return (
        hourly_counts.unpivot(
            ["period", "hour_no", "hourly", "weekday"], ["all", "gilded"], "subset", "n"
        )
        .filter(F.col("n") > 0)
        .unpivot(
            ["period", "subset", "hour_no", "n"],
            ["hourly", "weekday"],
            "series",
            "day_no",
        )
        .groupBy("period", "subset", "series", "day_no", "hour_no")
        .agg(F.sum("n").alias("n"))
        .select("*", position_in_month(["day_no", "hour_no"], ["subset", "series"]))
    )


def build_paired_series(comments_with_epoch: DataFrame) -> DataFrame:
    """Build each month's hourly and weekday series, with `n` and `n_gilded` as separate columns."""
    day_cols = {
        "hourly": F.dayofmonth("comment_date").cast("long"),
        "weekday": F.col("weekday_no"),
    }
    return (
        count_by_hour(comments_with_epoch)
        .withColumns(day_cols)
        .unpivot(
            ["period", "hour_no", "n", "n_gilded"], list(day_cols), "series", "day_no"
        )
        .groupBy("period", "series", "day_no", "hour_no")
        .agg(F.sum("n").alias("n"), F.sum("n_gilded").alias("n_gilded"))
    )


def compute_local_hourly_activity(comments: DataFrame, zone: str) -> DataFrame:
    """Count comments per local hour in `zone`. An hour repeated by a DST change is merged into one row."""
    hourly_counts = count_by_hour(
        with_valid_epoch(comments).withColumn(
            "epoch", times.to_local_epoch(F.col("epoch"), zone)
        )
    )
    return hourly_counts.select(
        F.col("comment_date").alias("local_date"), "hour_no", "n", "n_gilded"
    )


def compare_gilded_profile(comments: DataFrame) -> DataFrame:
    """Compute the share of gilded and of all comments in each hour of the week; `lift` is their ratio."""
    global_window = Window.partitionBy()
    return (
        with_valid_epoch(comments)
        .groupBy(*hour_of_week())
        .agg(*comment_count_aggs())
        .withColumn("share_all", F.col("n") / F.sum("n").over(global_window))
        .withColumn(
            "share_gilded",
            F.try_divide("n_gilded", F.sum("n_gilded").over(global_window)),
        )
        .withColumn("lift", F.col("share_gilded") / F.col("share_all"))
    )


def compute_gap_filled_counts(comments: DataFrame, bucket_seconds: int) -> DataFrame:
    """Count comments per time bucket (`step`), filling gaps between the first and last bucket with 0."""
    bucket = F.floor(F.col("epoch") / bucket_seconds).alias("step")
    counts = materialize(
        with_valid_epoch(comments).groupBy(bucket).agg(F.count("*").alias("n"))
    )
    start, end = counts.agg(F.min("step"), F.max("step") + 1).first()
    all_buckets = comments.sparkSession.range(start or 0, end or 0).toDF("step")
    return all_buckets.join(counts, "step", "left").fillna({"n": 0})


def compute_smoothed_hourly_activity(comments: DataFrame) -> DataFrame:
    """Return gap-filled hourly counts with a trailing 24-hour mean and a one-week lag."""
    # Each weekly partition includes a copy of the previous week, avoiding a window over the entire series.
    source_week = F.floor(F.col("step") / HOURS_PER_WEEK)
    two_week_window = Window.partitionBy("week").orderBy("step")
    return (
        compute_gap_filled_counts(comments, times.SECONDS_PER_HOUR)
        .withColumn("week", F.explode(F.array(source_week, source_week + 1)))
        .withColumn("mean_24h", F.avg("n").over(two_week_window.rowsBetween(-23, 0)))
        .withColumn("n_week_before", F.lag("n", HOURS_PER_WEEK).over(two_week_window))
        .filter(F.col("week") == source_week)
        .select(
            F.timestamp_seconds(F.col("step") * times.SECONDS_PER_HOUR).alias(
                "hour_start"
            ),
            "n",
            "mean_24h",
            "n_week_before",
        )
    )


def flag_anomalous_days(
    comments: DataFrame, high_ratio: float = 1.5, low_ratio: float = 0.5
) -> DataFrame:
    """Label each day HIGH, LOW or USUAL by comparing its comment count with the median for its weekday."""
    day = times.epoch_to_date(F.col("step") * times.SECONDS_PER_DAY)
    n = F.col("n")
    median = F.col("typical")
    return (
        compute_gap_filled_counts(comments, times.SECONDS_PER_DAY)
        .select(
            day.alias("comment_date"),
            times.weekday_name(times.weekday_number(day)).alias("weekday"),
            "n",
        )
        .withColumn("typical", F.median("n").over(Window.partitionBy("weekday")))
        .withColumn("ratio", F.try_divide(n, median))
        .withColumn(
            "verdict",
            F.when(n > high_ratio * median, "HIGH")
            .when(n < low_ratio * median, "LOW")
            .otherwise("USUAL"),
        )
    )
