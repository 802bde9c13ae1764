"""Top-N rankings (charts) of the most active communities and their changes over time.

Comments are aggregated before any other shuffle. Windows cover one community's months and only lists
of dates are broadcast, so both are bounded by the date range.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.functions.ranks import rank_change, rank_status
from tallyworks.operators.comments import (
    with_community_month,
    with_comment_date,
    with_community,
)
from tallyworks.operators.ordering import number_rows, top_k
from tallyworks.sources.workspace import materialize

CHART_SIZE = 25


def ranking_order() -> list[Column]:
    return [F.desc("n"), F.asc("community")]


def month_index(period: Column) -> Column:
    """Return an integer index that increases by 1 each calendar month."""
    return F.year(period) * 12 + F.month(period)


def count_by_month(comments: DataFrame, zone: str | None = None) -> DataFrame:
    """Count comments per `period` and `community` as `n`."""
    return (
        with_community_month(comments, zone)
        .groupBy("period", "community")
        .agg(F.count("*").alias("n"))
    )


def rank_within_months(counts: DataFrame) -> DataFrame:
    """Add `pos`, each community's rank within the month."""
    return number_rows(
        counts.select("period", "community", "n"), ["period"], ranking_order()
    )


def build_monthly_ranking(counts: DataFrame) -> DataFrame:
    """Add `pos` and the previous calendar month's `prev_pos`, which is null if the community was inactive then."""
    community_window = Window.partitionBy("community").orderBy("period")
    active_prev_month = F.lag("period").over(community_window) == F.add_months(
        "period", -1
    )
    return rank_within_months(counts).withColumn(
        "prev_pos", F.when(active_prev_month, F.lag("pos").over(community_window))
    )


def ranking_to_chart(ranking: DataFrame, size: int = CHART_SIZE) -> DataFrame:
    """Return each month's top `size` communities with their month-over-month rank change."""
    rank, prev_rank = F.col("pos"), F.col("prev_pos")
    change_cols = [
        rank_status(rank, prev_rank).alias("status"),
        rank_change(rank, prev_rank).alias("change"),
    ]
    return ranking.filter(rank <= size).select(
        "period", "pos", "community", "n", *change_cols
    )


def monthly_chart(
    comments: DataFrame,
    size: int = CHART_SIZE,
    include_first: bool = False,
    zone: str | None = None,
) -> DataFrame:
    """Return each month's most active communities, compared with the previous month's full ranking.

    A move from 40th to 10th is therefore UP by 30, not NEW. The earliest month has no baseline and is
    excluded unless `include_first` is set. Month boundaries are in UTC, or in `zone` if given.
    """
    ranking = build_monthly_ranking(count_by_month(comments, zone))
    chart = ranking_to_chart(ranking, size)
    return (
        chart
        if include_first
        else chart.filter(F.col("period") > ranking.agg(F.min("period")).scalar())
    )


def overall_chart(comments: DataFrame, size: int = CHART_SIZE) -> DataFrame:
    """Return the most active communities across all comments, including comments without a valid timestamp."""
    counts = with_community(comments).groupBy("community").agg(F.count("*").alias("n"))
    return top_k(counts, [], ranking_order(), size).select("pos", "community", "n")


def find_chart_dropouts(comments: DataFrame, size: int = CHART_SIZE) -> DataFrame:
    """Return communities that dropped off the chart since the previous month, with their new rank."""
    counts = materialize(count_by_month(comments))
    community_window = Window.partitionBy("community").orderBy("period")
    next_month = F.add_months("period", 1)
    active_next_month = F.lead("period").over(community_window) == next_month
    transitions = rank_within_months(counts).select(
        next_month.alias("period"),
        "community",
        F.col("pos").alias("prev_pos"),
        F.col("n").alias("prev_n"),
        F.when(active_next_month, F.lead("pos").over(community_window)).alias("pos"),
        F.when(active_next_month, F.lead("n").over(community_window))
        .otherwise(0)
        .alias("n"),
    )
    dropouts = transitions.filter(
        (F.col("prev_pos") <= size) & (F.col("pos").isNull() | (F.col("pos") > size))
    )
    return dropouts.join(
        F.broadcast(counts.select("period").distinct()), "period", "semi"
    )


def summarise_chart_history(comments: DataFrame, size: int = CHART_SIZE) -> DataFrame:
    """Summarise each charted community's months on the chart, best rank and longest consecutive run."""
    charted = top_k(count_by_month(comments), ["period"], ranking_order(), size)
    # Gaps and islands: month index minus row number is constant across consecutive months.
    run_id = month_index(F.col("period")) - F.row_number().over(
        Window.partitionBy("community").orderBy("period")
    )
    return (
        charted.withColumn("run", run_id)
        .withColumn(
            "run_length", F.count("*").over(Window.partitionBy("community", "run"))
        )
        .groupBy("community")
        .agg(
            F.count("*").alias("months_charted"),
            F.min("period").alias("first_period"),
            F.max("period").alias("last_period"),
            F.min("pos").alias("best_pos"),
            F.min_by("period", F.struct("pos", "period")).alias("best_period"),
            F.max("run_length").alias("longest_run"),
        )
    )


def build_rolling_chart(
    comments: DataFrame, window_days: int = 7, size: int = CHART_SIZE
) -> DataFrame:
    """Build a chart for each date with comments, over a trailing window of `window_days` days including that date."""
    daily_counts = (
        with_community(with_comment_date(comments))
        .groupBy("comment_date", "community")
        .agg(F.count("*").alias("n"))
    )
    daily_counts = materialize(daily_counts)
    chart_dates = daily_counts.select(
        F.col("comment_date").alias("chart_date")
    ).distinct()
    rolling_counts = (
        daily_counts.withColumn("age", F.explode(F.lit(list(range(window_days)))))
        .withColumn("chart_date", F.date_add("comment_date", "age"))
        .join(F.broadcast(chart_dates), "chart_date", "semi")
        .groupBy("chart_date", "community")
        .agg(F.sum("n").alias("n"))
    )
    return top_k(rolling_counts, ["chart_date"], ranking_order(), size).select(
        "chart_date", "pos", "community", "n"
    )


def compute_community_trends(comments: DataFrame) -> DataFrame:
    """Compute the least-squares `slope` of each community's monthly share of comments.

    `growth` is the slope divided by the mean share. Months in which a community is inactive count as share 0;
    they contribute nothing to the sums, so no gap filling is needed.
    """
    counts = materialize(count_by_month(comments))
    monthly_totals = counts.groupBy("period").agg(F.sum("n").alias("total"))
    month = month_index(F.col("period"))
    global_window = Window.partitionBy()
    monthly_totals = (
        monthly_totals.withColumn("elapsed", month - F.min(month).over(global_window))
        .withColumn("centred", F.col("elapsed") - F.avg("elapsed").over(global_window))
        .withColumn("spread", F.sum(F.col("centred") ** 2).over(global_window))
        .withColumn("all_months", F.count("*").over(global_window))
    )
    share = F.col("n") / F.col("total")
    slope = F.try_divide(F.sum(F.col("centred") * share), F.max("spread"))
    return (
        counts.join(F.broadcast(monthly_totals), "period")
        .groupBy("community")
        .agg(
            F.sum("n").alias("n"),
            F.count("*").alias("n_months"),
            slope.alias("slope"),
            (slope / (F.sum(share) / F.max("all_months"))).alias("growth"),
        )
    )
