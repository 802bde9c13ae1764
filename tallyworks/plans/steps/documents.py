"""Steps that transform saved JSON documents into hourly records in metric units."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators import forecasts
from tallyworks.plans import inputs
from tallyworks.sources.responses import (
    get_geocoded_lookups,
    parse_forecasts,
    parse_lookups,
    read_saved_lookups,
)


def json_document_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read geocoding lookups from a folder of JSON documents and return each one's status and coordinates."""
    lookups = read_saved_lookups(
        spark, inputs.restore_documents(spark, data_dir, "geocode_responses")
    )
    return parse_lookups(lookups).select(
        "lookup_id", "status", *forecasts.LOCATION_KEYS
    )


def reshape_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the ID, city, latitude and longitude of each successful lookup."""
    return get_geocoded_lookups(inputs.read_lookups(spark, data_dir)).select(
        "lookup_id", "city", *forecasts.LOCATION_KEYS
    )


def json_array_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each response into one row per hourly record, keeping the source units."""
    parsed = parse_forecasts(
        inputs.read_responses(spark, data_dir),
        ["time", "summary", "temperature", "humidity"],
    )
    return parsed.select("response_id", F.inline("records"))


def fraction_to_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's precipitation probability and humidity as percentages."""
    return _load_hourly_forecasts(spark, data_dir).select(
        "response_id", "pos", "precip_pct", "humidity_pct"
    )


def fahrenheit_to_celsius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's actual and apparent temperature in whole degrees Celsius."""
    return _load_hourly_forecasts(spark, data_dir).select(
        "response_id", "pos", "temperature_c", "apparent_c"
    )


def city_forecast_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each city to the hourly records of the latest forecast for its coordinates."""
    return forecasts.get_city_forecasts(
        inputs.read_lookups(spark, data_dir), inputs.read_responses(spark, data_dir)
    )


def _load_hourly_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasts.explode_hourly_records(
        parse_forecasts(inputs.read_responses(spark, data_dir))
    )
