"""Burst detection for community activity, using one-hour windows that slide every 15 minutes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions import times
from tallyworks.operators.comments import with_community, with_valid_epoch

QUARTER_HOUR_SECONDS = times.SECONDS_PER_HOUR // 4


def bucket_by_quarter_hour(comments: DataFrame) -> DataFrame:
    """Map each comment to its `community` and 15-minute bucket (`quarter`), with a count `n` of 1."""
    bucket_start = F.col("epoch") - F.col("epoch") % QUARTER_HOUR_SECONDS
    unit_count = F.lit(1).cast("long")
    return with_community(with_valid_epoch(comments)).select(
        "community", bucket_start.alias("quarter"), unit_count.alias("n")
    )


def detect_bursts(
    quarter_counts: DataFrame, min_count: int = 5, min_ratio: int = 3
) -> DataFrame:
    """Return windows with at least `min_count` comments and at least `min_ratio` times the previous hour's count."""
    # Each bucket falls in four sliding windows (offsets -3 to 0) and in the previous-hour baseline of the next four.
    is_in_window = F.col("offset") <= 0
    return (
        quarter_counts.withColumn("offset", F.explode(F.lit(list(range(-3, 5)))))
        .groupBy(
            "community",
            F.timestamp_seconds(
                F.col("quarter") + F.col("offset") * QUARTER_HOUR_SECONDS
            ).alias("span_start"),
        )
        .agg(
            F.sum(F.when(is_in_window, F.col("n")).otherwise(0)).alias("n"),
            F.sum(F.when(~is_in_window, F.col("n")).otherwise(0)).alias("n_before"),
        )
        .filter(
            (F.col("n") >= min_count) & (F.col("n") >= min_ratio * F.col("n_before"))
        )
    )
