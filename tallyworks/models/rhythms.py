"""Activity forecasting and community clustering based on daily and weekly seasonality."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.functions import times
from tallyworks.models.periods import CUTOFF
from tallyworks.operators.activity import hour_of_week
from tallyworks.operators.comments import (
    filter_by_time_ranges,
    with_community,
    with_valid_epoch,
)
from tallyworks.sources.workspace import materialize

HISTORY_START = date(2015, 1, 1)
HOURS = range(24)
MIN_GAIN = 1e-4


def forecast_activity(
    comments: DataFrame, month: date = CUTOFF, since: date = HISTORY_START
) -> DataFrame:
    """Forecast a month's hourly comment counts from earlier data, returning the actual `n` and `predicted`.

    Each hour of the week has only one sample per week, so its mean is noisy. The mean is shrunk towards a
    multiplicative weekday-by-hour baseline, by the fraction of their difference attributable to noise.
    """
    month_start, month_end = times.month_epoch_range(month)
    history_start = times.day_start(since)
    hour = (F.col("epoch") - F.col("epoch") % times.SECONDS_PER_HOUR).alias("epoch")
    counts = (
        filter_by_time_ranges(comments, [(history_start, month_end)])
        .groupBy(hour)
        .agg(F.count("*").alias("n"))
    )
    hours = (
        comments.sparkSession.range(history_start, month_end, times.SECONDS_PER_HOUR)
        .toDF("epoch")
        .join(counts, "epoch", "left")
        .fillna(0)
    )

    # From here on there is one row per calendar hour, which bounds the window sizes.
    history = F.when(F.col("epoch") < month_start, F.col("n"))
    global_window = Window.partitionBy()
    slot_window = Window.partitionBy("weekday_no", "hour_no")
    seasonal_product = F.avg(history).over(Window.partitionBy("weekday_no")) * F.avg(
        history
    ).over(Window.partitionBy("hour_no"))
    slot_mean = F.col("own")
    baseline = F.col("smooth")
    shrinkage = F.least(
        F.try_divide(
            F.avg("noise").over(global_window),
            F.avg((slot_mean - baseline) ** 2).over(global_window),
        ),
        F.lit(1.0),
    )
    return (
        hours.select("*", *hour_of_week())
        .withColumn("overall", F.avg(history).over(global_window))
        .withColumn(
            "smooth",
            F.coalesce(
                F.try_divide(seasonal_product, "overall"), "overall", F.lit(0.0)
            ),
        )
        .withColumn("own", F.coalesce(F.avg(history).over(slot_window), baseline))
        .withColumn(
            "noise",
            F.try_divide(
                F.var_samp(history).over(slot_window),
                F.count(history).over(slot_window),
            ),
        )
        .withColumn("predicted", (1 - shrinkage) * slot_mean + shrinkage * baseline)
        .filter(F.col("epoch") >= month_start)
        .select(F.timestamp_seconds("epoch").alias("hour_start"), "n", "predicted")
    )


def cluster_by_hourly_activity(
    comments: DataFrame,
    num_clusters: int = 4,
    min_comments: int = 20,
    max_iterations: int = 20,
) -> DataFrame:
    """Cluster communities with k-means on their distribution of comments by hour of day.

    Initial clusters are assigned by busiest part of the day, an initialisation Spark ML's k-means does not
    support. No iteration increases the cost, and the result does not depend on a random seed.
    """
    hour = times.hour_of_day(F.col("epoch")).alias("hour_no")
    hourly_counts = (
        with_community(with_valid_epoch(comments))
        .groupBy("community", hour)
        .agg(F.count("*").alias("n"))
    )
    shares = F.array(
        *(F.expr(f"sum(if(hour_no = {hour}, n, 0)) / sum(n)") for hour in HOURS)
    )
    bucket_counts = F.array(
        *(
            F.expr(f"sum(if(hour_no * {num_clusters} DIV 24 = {bucket}, n, 0))")
            for bucket in range(num_clusters)
        )
    )
    peak_bucket = F.array_position(bucket_counts, F.array_max(bucket_counts))
    profiles = hourly_counts.groupBy("community").agg(
        F.sum("n").alias("n"), shares.alias("profile"), peak_bucket.alias("start")
    )
    profiles = materialize(profiles.filter(F.col("n") >= min_comments))

    mean_profile = F.array(*(F.expr(f"avg(profile[{hour}])") for hour in HOURS))
    cluster, score = F.col("start"), 0.0
    for _ in range(max_iterations):
        cluster_stats = sorted(
            profiles.groupBy(cluster).agg(F.count("*"), mean_profile).collect()
        )
        # The k-means cost is a constant minus this score, so a gain in score is an equal drop in cost.
        score, prev_score = (
            sum(
                size * math.sumprod(centroid, centroid)
                for _, size, centroid in cluster_stats
            ),
            score,
        )
        if score <= prev_score * (1 + MIN_GAIN):
            break
        cluster = _nearest_centroid([centroid for *_, centroid in cluster_stats])
    return profiles.select("community", "n", cluster.alias("cluster_no"))


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    """Return the 1-based index of the centroid closest to `profile`."""

    def squared_distance(centroid: Column, index: Column) -> Column:
        squared_diffs = F.zip_with(
            "profile", centroid, lambda share, mean: (share - mean) ** 2
        )
        return F.struct(
            F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x),
            index.alias("index"),
        )

    return (
        F.array_min(F.transform(F.lit(centroids), squared_distance))["index"].cast(
            "long"
        )
        + 1
    )
