"""Jobs for saved geocoding lookups and forecast responses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions import times
from tallyworks.operators import forecasts
from tallyworks.operators.forecasts import LOCATION_KEYS, RECENCY_COLUMNS
from tallyworks.operators.merge import upsert_latest
from tallyworks.operators.ordering import get_latest_records
from tallyworks.sources.responses import (
    parse_forecasts,
    parse_lookups,
    read_saved_forecasts,
    read_saved_lookups,
)
from tallyworks.sources.tables import write_table
from tallyworks.sources.versioned import VersionedTable
from tallyworks.sources.workspace import materialize


def locate_cities(lookups: DataFrame, output: str) -> DataFrame:
    """Write each city's coordinates, and quarantine failed lookups with their `status`."""
    status = F.when(F.col("city").isNull(), "no_city").otherwise(F.col("status"))
    parsed = _quarantine_failures(
        parse_lookups(lookups).withColumn("status", status), output, "failed_lookups"
    )
    return write_table(forecasts.get_latest_locations(parsed), output, "locations")


def flatten_forecasts(responses: DataFrame, output: str) -> DataFrame:
    """Write each response's hourly records, and quarantine responses that have none with their `status`."""
    parsed = _quarantine_failures(
        parse_forecasts(responses), output, "unusable_responses"
    )
    return write_table(forecasts.explode_hourly_records(parsed), output, "hourly")


def run_reports(
    spark: SparkSession, lookup_dir: str, response_dir: str, output: str
) -> DataFrame:
    """Build `locations`, `city_hours` and `series` from saved API responses, and return each city's outcome.

    A restart skips completed tables and rebuilds the rest. New input requires a new output directory.
    """
    lookups = read_saved_lookups(spark, lookup_dir)

    def read_if_committed(table_name: str) -> DataFrame | None:
        table = VersionedTable(spark, f"{output}/{table_name}")
        return table.read() if table.version else None

    def build_city_forecasts(locations: DataFrame) -> DataFrame:
        parsed = _quarantine_failures(
            parse_forecasts(read_saved_forecasts(spark, response_dir)),
            output,
            "unusable_responses",
        )
        return forecasts.city_hours(
            locations,
            get_latest_records(
                forecasts.with_timed_records(parsed), LOCATION_KEYS, RECENCY_COLUMNS
            ),
        )

    locations = read_if_committed("locations") or locate_cities(lookups, output)
    city_forecasts = read_if_committed("city_hours") or write_table(
        build_city_forecasts(locations), output, "city_hours"
    )
    series = read_if_committed("series") or write_table(
        forecasts.unpivot_metrics(city_forecasts), output, "series"
    )
    return read_if_committed("outcomes") or write_table(
        _summarize_city_outcomes(lookups, locations, city_forecasts, series),
        output,
        "outcomes",
    )


def _quarantine_failures(parsed: DataFrame, output: str, table_name: str) -> DataFrame:
    """Write rows whose `status` is not ok to `table_name` and return the rest. Materializes to avoid reparsing."""
    is_invalid = F.col("status") != "ok"
    parsed = materialize(
        parsed.withColumn("payload", F.when(is_invalid, F.col("payload")))
    )
    write_table(parsed.filter(is_invalid).drop("records"), output, table_name)
    return parsed.filter(~is_invalid)


def _summarize_city_outcomes(
    lookups: DataFrame,
    locations: DataFrame,
    city_forecasts: DataFrame,
    series: DataFrame,
) -> DataFrame:
    cities = (
        lookups.dropna(subset="city")
        .groupBy("city")
        .agg(F.count("*").alias("n_lookups"))
    )
    for city_details in (
        locations,
        city_forecasts.groupBy("city", "response_id").agg(
            F.count("*").alias("n_hours")
        ),
        series.groupBy("city").agg(F.count("*").alias("n_readings")),
    ):
        cities = cities.join(city_details, "city", "left")
    status = F.when(F.col("lookup_id").isNull(), "no_location").when(
        F.col("response_id").isNull(), "no_forecast"
    )
    count_columns = (
        F.zeroifnull(name).alias(name) for name in ("n_hours", "n_readings")
    )
    cities = cities.withColumn("status", status.otherwise("ok"))
    return cities.select(
        "city", "status", "n_lookups", "lookup_id", "response_id", *count_columns
    )


def build_series(
    lookups: DataFrame,
    responses: DataFrame,
    output: str,
    city: str | None = None,
    metrics: Sequence[str] = tuple(forecasts.METRICS),
) -> DataFrame:
    """Write the hourly series of temperature and the selected `metrics`, for one city or all cities."""
    return write_table(
        forecasts.build_forecast_series(lookups, responses, city, metrics),
        output,
        "series",
    )


class ForecastArchive:
    """Table of the latest forecast for each location and hour, partitioned by day."""

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        schema = (
            "latitude double, longitude double, forecast_time timestamp, "
            "response_id long, fetched_at timestamp, temperature_c long, precip_pct double"
        )
        forecast_date = times.epoch_to_date(F.unix_seconds("forecast_time"))
        self.table = VersionedTable(
            spark, f"{base_dir}/forecasts", forecast_date, schema
        )

    def merge(self, responses: DataFrame) -> DataFrame:
        """Upsert a batch, touching only the day partitions it covers; return the `outcome` of each changed row."""
        merge_keys = [*LOCATION_KEYS, "forecast_time"]
        return upsert_latest(
            self.table,
            get_latest_records(
                forecasts.get_hourly_forecasts(responses), merge_keys, RECENCY_COLUMNS
            ),
            merge_keys,
            RECENCY_COLUMNS,
        )
