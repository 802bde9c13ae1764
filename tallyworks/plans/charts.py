"""Queries for community rankings and profiles."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.jobs import reports
from tallyworks.jobs.ranking import StoredRanking
from tallyworks.operators import audiences, charts, communities
from tallyworks.plans import inputs
from tallyworks.sources.workspace import new_temp_path


def monthly_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each month's top 25 communities by comment count from the dumps, with month-over-month rank changes."""
    return reports.build_chart_report(
        inputs.restore_dumps(spark, data_dir), new_temp_path(spark, "chart")
    )


def monthly_chart_local_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly chart using month boundaries in the America/New_York time zone."""
    return reports.build_chart_report(
        inputs.restore_dumps(spark, data_dir),
        new_temp_path(spark, "chart"),
        zone="America/New_York",
    )


def monthly_ranking_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full monthly ranking incrementally, loading the first half of the dumps and then the rest."""
    dumps = inputs.restore_dumps(spark, data_dir)
    ranking = StoredRanking(spark, new_temp_path(spark, "ranking"))
    file_names = dumps.names()
    ranking.take_in(dumps, file_names[: len(file_names) // 2])
    ranking.take_in(dumps)
    return ranking.table.read()


def overall_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 25 communities by comment count over the whole period."""
    return charts.overall_chart(inputs.comments(spark, data_dir))


def rolling_week_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's top 25 communities by comment count over a trailing seven-day window."""
    return charts.build_rolling_chart(inputs.comments(spark, data_dir))


def chart_dropouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the communities that dropped out of the monthly chart, with their new rank."""
    return charts.find_chart_dropouts(inputs.comments(spark, data_dir))


def chart_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each charted community's months on the chart, best rank and longest streak."""
    return charts.summarise_chart_history(inputs.comments(spark, data_dir))


def community_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the linear trend in each community's monthly share of comments."""
    return charts.compute_community_trends(inputs.comments(spark, data_dir))


def community_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each community's peak hour of the week and the share of its comments posted on weekends."""
    return communities.find_peak_hours(inputs.comments(spark, data_dir))


def community_gilding_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute comment counts, distinct authors and gilding rates by community and month, with subtotals."""
    return communities.compute_gilding_rates(inputs.comments(spark, data_dir))


def community_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each community, find the five others with the most authors in common."""
    return audiences.compute_audience_overlap(inputs.comments(spark, data_dir))


def community_author_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, reactivated and churned authors by community and month."""
    return communities.compute_author_retention(inputs.comments(spark, data_dir))
