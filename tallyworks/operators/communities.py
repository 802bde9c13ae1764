"""Per-community metrics: peak hours, gilding rates and audience sizes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.operators.activity import hour_of_week
from tallyworks.operators.comments import (
    with_community_month,
    comment_count_aggs,
    with_community,
    known_author,
    get_latest_comments,
    with_valid_epoch,
)
from tallyworks.sources.workspace import materialize

SATURDAY = 6


def find_peak_hours(comments: DataFrame) -> DataFrame:
    """Return each community's peak hour of the week and its weekend share. Ties go to the earliest hour."""
    hourly_counts = (
        with_community(with_valid_epoch(comments))
        .groupBy("community", *hour_of_week())
        .agg(F.count("*").alias("n"))
    )
    peak = F.min(F.struct((-F.col("n")).alias("rank"), "weekday_no", "hour_no"))
    weekend_count = F.sum(
        F.when(F.col("weekday_no") >= SATURDAY, F.col("n")).otherwise(0)
    )
    return hourly_counts.groupBy("community").agg(
        F.sum("n").alias("n"),
        peak["weekday_no"].alias("weekday_no"),
        peak["hour_no"].alias("hour_no"),
        F.max("n").alias("n_peak"),
        (weekend_count / F.sum("n")).alias("weekend_share"),
    )


def compute_gilding_rates(comments: DataFrame) -> DataFrame:
    """Compute comment counts, gilding rates and exact distinct author counts over a cube of community and month."""
    per_author = (
        with_community_month(comments)
        .groupBy("community", "period", known_author().alias("author"))
        .agg(*comment_count_aggs())
    )
    grains = F.lit(["community_month", "community", "month", "total"])
    totals = per_author.cube("community", "period").agg(
        F.get(grains, F.grouping_id().cast("int")).alias("grain"),
        F.sum("n").alias("n"),
        F.sum("n_gilded").alias("n_gilded"),
        F.count_distinct("author").alias("n_authors"),
    )
    rate = (F.col("n_gilded") / F.col("n")).alias("gilded_rate")
    return totals.select(
        "grain", "community", "period", "n", "n_gilded", rate, "n_authors"
    )


def compute_author_retention(comments: DataFrame) -> DataFrame:
    """Count new, retained, returning and churned authors per community and month.

    Each window partition holds one author's months in one community, so its size is bounded by the date range.
    """
    author_activity = with_community_month(get_latest_comments(comments)).select(
        "community", known_author().alias("author"), "period"
    )
    author_window = Window.partitionBy("community", "author").orderBy("period")
    period = F.col("period")
    kind = F.col("kind")
    prev_active_month = F.lag(period).over(author_window)
    next_month = F.add_months(period, 1)
    active_status = (
        F.when(prev_active_month.isNull(), "new")
        .when(prev_active_month == F.add_months(period, -1), "stayed")
        .otherwise("returned")
    )
    churn_status = F.when(
        ~F.lead(period).over(author_window).eqNullSafe(next_month), "left"
    )
    transitions = F.arrays_zip(
        F.array(period, next_month).alias("period"),
        F.array(active_status, churn_status).alias("kind"),
    )
    counts = materialize(
        author_activity.dropna()
        .distinct()
        .select("community", transitions.alias("moves"))
        .select("community", F.inline("moves"))
        .filter(kind.isNotNull())
        .groupBy("community", "period")
        .agg(
            F.count_if(kind != "left").alias("n_authors"),
            *(
                F.count_if(kind == status).alias(f"n_{status}")
                for status in ("new", "stayed", "returned", "left")
            ),
        )
    )
    return counts.filter(
        period <= counts.filter(F.col("n_authors") > 0).agg(F.max(period)).scalar()
    )
