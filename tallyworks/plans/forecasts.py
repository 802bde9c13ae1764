"""Queries for city locations and weather forecasts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.jobs import forecasts as jobs
from tallyworks.operators import forecasts
from tallyworks.plans import inputs
from tallyworks.sources.workspace import new_temp_path


def city_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one latitude and longitude per city."""
    return jobs.locate_cities(
        inputs.read_lookups(spark, data_dir), new_temp_path(spark, "locations")
    )


def city_nearest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest stored forecast to each city, with its distance."""
    return forecasts.nearest_forecasts(
        inputs.read_lookups(spark, data_dir), inputs.read_responses(spark, data_dir)
    )


def hourly_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each stored response into hourly rows, converting units to Celsius and percent."""
    return jobs.flatten_forecasts(
        inputs.read_responses(spark, data_dir), new_temp_path(spark, "hourly")
    )


def forecast_all_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode all hourly fields except `icon`, including unknown ones, with known metrics in Celsius and percent."""
    return forecasts.explode_all_fields(inputs.read_responses(spark, data_dir))


def forecast_reports_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the location, hourly and series tables from the response directories and return each city's status."""
    input_dirs = (
        inputs.restore_documents(spark, data_dir, table)
        for table in ("geocode_responses", "forecast_responses")
    )
    return jobs.run_reports(spark, *input_dirs, new_temp_path(spark, "reports"))


def forecast_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's current forecast as one hourly series per metric."""
    lookups = inputs.read_lookups(spark, data_dir)
    responses = inputs.read_responses(spark, data_dir)
    return jobs.build_series(lookups, responses, new_temp_path(spark, "series"))


def metric_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum, maximum and display range of each metric in each city's current forecast."""
    lookups = inputs.read_lookups(spark, data_dir)
    responses = inputs.read_responses(spark, data_dir)
    return forecasts.compute_metric_ranges(
        forecasts.build_forecast_series(lookups, responses)
    )


def forecast_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all responses in two batches and return the latest forecast per location and hour."""
    responses = inputs.read_responses(spark, data_dir)
    archive = jobs.ForecastArchive(spark, new_temp_path(spark, "archive"))
    in_first_batch = (
        F.col("response_id")
        <= responses.agg(F.percentile_approx("response_id", 0.5)).first()[0]
    )
    archive.merge(responses.filter(in_first_batch))
    archive.merge(responses.filter(~in_first_batch))
    return archive.table.read()


def forecast_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each city's current forecast by day."""
    return forecasts.summarise_by_day(
        inputs.read_lookups(spark, data_dir), inputs.read_responses(spark, data_dir)
    )


def forecast_rain_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive hours with likely rain in each location's current forecast."""
    return forecasts.find_rain_spells(inputs.read_responses(spark, data_dir))


def forecast_revision_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate temperature revisions by forecast lead time in hours."""
    return forecasts.compute_revision_drift(inputs.read_responses(spark, data_dir))


def forecast_as_of_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each city lookup to the latest forecast fetched before it, using an as-of join."""
    return forecasts.join_forecasts_as_of(
        inputs.read_lookups(spark, data_dir), inputs.read_responses(spark, data_dir)
    )


def forecast_response_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each stored response for errors, gaps and duplicates."""
    return forecasts.audit_responses(inputs.read_responses(spark, data_dir))
