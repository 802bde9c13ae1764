"""Transform stored geocoding lookups and forecast responses into locations, hourly tables and summaries."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.functions import times
from tallyworks.functions.evaluation import evaluate_once
from tallyworks.functions.units import celsius, percent, rounded_celsius
from tallyworks.operators.joins import lookup_join
from tallyworks.operators.nearest import find_nearest_sites
from tallyworks.operators.ordering import forward_fill, get_latest_records
from tallyworks.sources import json_values
from tallyworks.sources.responses import get_geocoded_lookups, parse_forecasts
from tallyworks.sources.schemas import DOUBLE
from tallyworks.sources.workspace import materialize

LOCATION_KEYS = ["latitude", "longitude"]
RECENCY_COLUMNS = ["fetched_at", "response_id"]
MEASURES = (
    "precipProbability",
    "temperature",
    "apparentTemperature",
    "humidity",
    "windSpeed",
    "pressure",
)
DROPPED_FIELDS = ("icon",)
AXIS_PADDING = 10
VALID_EPOCH_RANGE = (0, 9_999_999_999)

# Maps each metric to its source field and the conversion to its display unit.
METRICS = {
    "temperature": ("temperature", celsius),
    "precipitation": ("precipProbability", percent),
    "humidity": ("humidity", percent),
    "wind": ("windSpeed", lambda mph: mph),
    "pressure": ("pressure", lambda millibar: millibar),
}


def get_city_locations(lookups: DataFrame) -> DataFrame:
    """Return each city's coordinates from its latest successful lookup. City names are matched exactly."""
    return get_latest_locations(
        get_geocoded_lookups(lookups.filter(F.col("city").isNotNull()))
    )


def get_latest_locations(geocoded: DataFrame) -> DataFrame:
    return get_latest_records(geocoded, ["city"], ["fetched_at", "lookup_id"]).select(
        "city", *LOCATION_KEYS, "lookup_id"
    )


def explode_hourly_records(parsed: DataFrame) -> DataFrame:
    """Explode parsed responses to one row per record, in Celsius and percent, without filtering or deduplicating."""
    record = F.col("record")
    return parsed.select(
        "response_id", *LOCATION_KEYS, F.posexplode("records").alias("index", "record")
    ).select(
        "response_id",
        (F.col("index") + 1).cast("long").alias("pos"),
        *LOCATION_KEYS,
        F.timestamp_seconds(record["time"]).alias("forecast_time"),
        record["summary"].alias("summary"),
        percent(record["precipProbability"]).alias("precip_pct"),
        percent(record["humidity"]).alias("humidity_pct"),
        celsius(record["temperature"]).alias("temperature_c"),
        celsius(record["apparentTemperature"]).alias("apparent_c"),
        record["windSpeed"].alias("wind_speed"),
        record["pressure"].alias("pressure"),
    )


def explode_all_fields(
    responses: DataFrame, excluded_fields: Iterable[str] = DROPPED_FIELDS
) -> DataFrame:
    """Explode parseable responses to one row per record and field, including fields not defined in any schema.

    Numbers go in `number_value`, with known measures converted to Celsius and percent. Other values go in `text_value`.
    """
    value = F.col("value")
    field_name = F.col("field_name")
    hourly = json_values.parse_object(
        json_values.get_member(F.col("document"), "hourly")
    )
    elements = F.posexplode(
        json_values.parse_array(json_values.get_member(hourly, "data"))
    ).alias("index", "element")
    time = json_values.cast_strict(
        json_values.get_member(F.col("record"), "time"), DOUBLE
    )
    records = (
        json_values.parse_members(responses, F.col("payload"), "document")
        .select("response_id", elements)
        .withColumn("record", evaluate_once(json_values.parse_object(F.col("element"))))
        .withColumn(
            "forecast_time",
            F.timestamp_seconds(times.to_epoch_seconds(time, VALID_EPOCH_RANGE)),
        )
    )
    number = json_values.cast_strict(value, DOUBLE)
    converted = (
        F.when(field_name.isin("precipProbability", "humidity"), percent(number))
        .when(
            field_name.isin("temperature", "apparentTemperature"),
            rounded_celsius(number),
        )
        .otherwise(number)
    )
    fields = json_values.explode_members(records, "record").filter(
        ~field_name.isin("time", *excluded_fields)
    )
    return fields.select(
        "response_id",
        (F.col("index") + 1).cast("long").alias("pos"),
        field_name,
        "forecast_time",
        converted.alias("number_value"),
        F.when(
            json_values.get_json_type(value) != "number", json_values.to_text(value)
        ).alias("text_value"),
    )


def get_valid_forecasts(responses: DataFrame, fields: Iterable[str] = ()) -> DataFrame:
    """Return responses with coordinates and timestamped `records`, keeping each response's last record per timestamp."""
    return with_timed_records(parse_forecasts(responses, ["time", *fields]))


def with_timed_records(parsed: DataFrame) -> DataFrame:
    """Apply the filtering and deduplication of `get_valid_forecasts` to already parsed responses."""
    records = F.col("records")
    reversed_times = F.col("times_backwards")

    def is_last_occurrence(record: Column, index: Column) -> Column:
        return (
            F.array_position(reversed_times, record["time"])
            == F.size(reversed_times) - index
        )

    has_unique_times = F.size(
        F.array_except(reversed_times, F.array(F.lit(None)))
    ) == F.size(records)
    return (
        parsed.dropna(subset=LOCATION_KEYS)
        .withColumn("times_backwards", F.reverse(records["time"]))
        .withColumn(
            "records",
            evaluate_once(
                F.when(has_unique_times, records).otherwise(
                    F.filter(records, is_last_occurrence)
                )
            ),
        )
        .filter(F.size(records) > 0)
        .select(*LOCATION_KEYS, *RECENCY_COLUMNS, "records")
    )


def get_latest_forecasts(responses: DataFrame, fields: Iterable[str]) -> DataFrame:
    """Return the latest valid response for each location."""
    return get_latest_records(
        get_valid_forecasts(responses, fields), LOCATION_KEYS, RECENCY_COLUMNS
    )


def get_city_forecasts(
    lookups: DataFrame, responses: DataFrame, metrics: Sequence[str] = tuple(METRICS)
) -> DataFrame:
    """Return each city's latest forecast, with one row per `forecast_time` and one column per metric."""
    if unknown := sorted(set(metrics) - set(METRICS)):
        raise ValueError(f"unknown metrics {unknown}; choose from {list(METRICS)}")
    latest_forecasts = get_latest_forecasts(
        responses, [METRICS[name][0] for name in metrics]
    )
    return city_hours(get_city_locations(lookups), latest_forecasts, metrics).drop(
        "response_id"
    )


def city_hours(
    locations: DataFrame,
    latest_forecasts: DataFrame,
    metrics: Sequence[str] = tuple(METRICS),
) -> DataFrame:
    """Join each geocoded city to the hourly records and `response_id` of its location's latest forecast."""
    hourly = lookup_join(
        locations, materialize(latest_forecasts), LOCATION_KEYS
    ).select("city", "response_id", F.inline("records"))
    metric_cols = [
        METRICS[name][1](F.col(METRICS[name][0])).alias(name) for name in metrics
    ]
    return hourly.select(
        "city",
        "response_id",
        F.timestamp_seconds("time").alias("forecast_time"),
        *metric_cols,
    )


def nearest_forecasts(lookups: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each geocoded city's nearest valid response, with its coordinates and `distance_km`, or nulls if none exists.

    Distances are rounded to whole metres for comparison, and ties are broken by the latest response.
    """
    cities = materialize(get_city_locations(lookups))
    in_bounds = responses.filter(
        F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    )
    nearest = find_nearest_sites(
        cities,
        get_latest_forecasts(in_bounds, []),
        F.struct(*RECENCY_COLUMNS, *LOCATION_KEYS),
    )
    joined = lookup_join(cities, nearest, LOCATION_KEYS, "left")
    return joined.select(
        "city", "site.response_id", "site.latitude", "site.longitude", "distance_km"
    )


def build_forecast_series(
    lookups: DataFrame,
    responses: DataFrame,
    city: str | None = None,
    metrics: Sequence[str] = tuple(METRICS),
) -> DataFrame:
    """Build hourly `reading` series for temperature and any other requested metrics, for one city or all cities."""
    if city is not None:
        lookups = lookups.filter(F.col("city") == city)
        responses = responses.join(
            F.broadcast(get_city_locations(lookups)), LOCATION_KEYS, "semi"
        )
    metrics = list(dict.fromkeys(["temperature", *metrics]))
    return unpivot_metrics(get_city_forecasts(lookups, responses, metrics), metrics)


def unpivot_metrics(
    hourly: DataFrame, metrics: Sequence[str] = tuple(METRICS)
) -> DataFrame:
    """Unpivot to one row per city, hour and `metric`, dropping rows with a null `reading`."""
    hourly = hourly.withColumn("temperature", F.col("temperature").cast("double"))
    metrics = list(metrics)
    return hourly.unpivot(
        ["city", "forecast_time"], metrics, "metric", "reading"
    ).filter(F.col("reading").isNotNull())


def compute_metric_ranges(series: DataFrame) -> DataFrame:
    """Compute the minimum, maximum and chart axis range for each series."""
    metric = F.col("metric")
    min_reading = F.min("reading")
    padding = F.when(metric == "temperature", 0).otherwise(AXIS_PADDING)
    return series.groupBy("city", "metric").agg(
        min_reading.alias("lowest"),
        F.max("reading").alias("highest"),
        F.when(metric.isin("temperature", "pressure"), min_reading - padding)
        .otherwise(0.0)
        .alias("range_low"),
        (F.max("reading") + padding).alias("range_high"),
    )


def summarise_by_day(lookups: DataFrame, responses: DataFrame) -> DataFrame:
    """Aggregate each city's latest forecast by UTC day."""
    forecast_date = times.epoch_to_date(F.unix_seconds("forecast_time")).alias(
        "forecast_date"
    )
    grouped = get_city_forecasts(
        lookups, responses, ["temperature", "precipitation", "humidity", "wind"]
    ).groupBy("city", forecast_date)
    return grouped.agg(
        F.count("*").alias("n_hours"),
        F.min("temperature").alias("low_c"),
        F.max("temperature").alias("high_c"),
        F.max("precipitation").alias("max_precip_pct"),
        F.avg("humidity").alias("mean_humidity_pct"),
        F.max("wind").alias("max_wind"),
    )


def find_rain_spells(responses: DataFrame, min_probability: float = 0.5) -> DataFrame:
    """Find runs of consecutive hours with a rain probability of at least `min_probability` in each location's latest forecast.

    Runs advance in steps of exactly one hour, so a record between two steps neither extends nor breaks the run.
    """
    hourly = get_latest_forecasts(responses, ["precipProbability"]).select(
        *LOCATION_KEYS, F.inline("records")
    )
    window = Window.partitionBy(*LOCATION_KEYS).orderBy(
        F.pmod("time", F.lit(times.SECONDS_PER_HOUR)), "time"
    )
    is_consecutive = (
        F.lag("time").over(window).eqNullSafe(F.col("time") - times.SECONDS_PER_HOUR)
    )
    return (
        hourly.filter(F.col("precipProbability") >= min_probability)
        .withColumn("opens_spell", ~is_consecutive)
        .withColumn("spell", F.count_if("opens_spell").over(window))
        .groupBy(*LOCATION_KEYS, "spell")
        .agg(
            F.timestamp_seconds(F.min("time")).alias("starts_at"),
            F.timestamp_seconds(F.max("time") + times.SECONDS_PER_HOUR).alias(
                "ends_at"
            ),
            F.count("*").alias("n_hours"),
            percent(F.max("precipProbability")).alias("peak_pct"),
        )
        .drop("spell")
    )


def get_hourly_forecasts(responses: DataFrame) -> DataFrame:
    """Return the temperature and precipitation probability for each valid response and forecast hour."""
    hourly = get_valid_forecasts(
        responses, ["temperature", "precipProbability"]
    ).select("*", F.inline("records"))
    return hourly.select(
        *LOCATION_KEYS,
        F.timestamp_seconds("time").alias("forecast_time"),
        "response_id",
        "fetched_at",
        celsius(F.col("temperature")).alias("temperature_c"),
        percent(F.col("precipProbability")).alias("precip_pct"),
    )


def compute_outlooks(responses: DataFrame, horizon_hours: int = 24) -> DataFrame:
    """Compute each valid response's temperature range and peak precipitation probability for `horizon_hours` after its fetch."""
    start = -times.floor_div(-F.unix_micros("fetched_at"), times.MICROS_PER_SECOND)
    horizon_records = F.filter(
        "records",
        lambda record: (record["time"] - start).between(
            0, horizon_hours * times.SECONDS_PER_HOUR - 1
        ),
    )
    return (
        get_valid_forecasts(responses, ["temperature", "precipProbability"])
        .withColumn("ahead", horizon_records)
        .select(
            *LOCATION_KEYS,
            "response_id",
            "fetched_at",
            F.size("ahead").cast("long").alias("n_hours"),
            celsius(F.array_min("ahead.temperature")).alias("low_c"),
            celsius(F.array_max("ahead.temperature")).alias("high_c"),
            percent(F.array_max("ahead.precipProbability")).alias("max_precip_pct"),
        )
    )


def compute_revision_drift(responses: DataFrame) -> DataFrame:
    """Aggregate the differences between each hour's final and earlier temperature forecasts by the earlier `lead_hours`."""
    hourly = get_valid_forecasts(responses, ["temperature"]).select(
        *LOCATION_KEYS, *RECENCY_COLUMNS, F.inline("records")
    )
    hourly = materialize(hourly.filter(F.col("temperature").isNotNull()))
    join_keys = [*LOCATION_KEYS, "time"]
    final = get_latest_records(hourly, join_keys, RECENCY_COLUMNS).select(
        *join_keys, F.struct("fetched_at", "temperature").alias("final")
    )
    revision = (F.col("final.temperature") - F.col("temperature")) * 5 / 9
    lead_hours = -times.floor_div(
        F.unix_seconds("fetched_at") - F.col("time"), times.SECONDS_PER_HOUR
    )
    return (
        lookup_join(hourly, materialize(final), join_keys)
        .filter(F.col("fetched_at") < F.col("final.fetched_at"))
        .groupBy(lead_hours.alias("lead_hours"))
        .agg(
            F.count("*").alias("n"),
            F.avg(revision).alias("mean_revision"),
            F.avg(F.abs(revision)).alias("mean_abs_revision"),
            F.max(F.abs(revision)).alias("max_abs_revision"),
        )
    )


def join_forecasts_as_of(lookups: DataFrame, responses: DataFrame) -> DataFrame:
    """As-of join each lookup to the latest response fetched before it for the same location.

    Lookups and responses are unioned into one timeline per location, and the latest response is forward-filled.
    """
    response = F.struct(*RECENCY_COLUMNS, F.col("records.time").alias("times")).alias(
        "response"
    )
    forecasts = get_valid_forecasts(responses).select(
        *LOCATION_KEYS, *RECENCY_COLUMNS, response
    )
    timeline = materialize(
        get_geocoded_lookups(lookups).unionByName(forecasts, allowMissingColumns=True)
    )
    # Lookups have a null response_id, so they sort before responses with the same timestamp.
    filled = forward_fill(
        timeline, LOCATION_KEYS, [*RECENCY_COLUMNS, "lookup_id"], "response"
    ).filter(F.col("lookup_id").isNotNull())
    lookup_hour = (
        times.floor_div(F.unix_seconds("fetched_at"), times.SECONDS_PER_HOUR)
        * times.SECONDS_PER_HOUR
    )
    return filled.select(
        "lookup_id",
        "city",
        "response.response_id",
        times.seconds_between(F.col("response.fetched_at"), F.col("fetched_at")).alias(
            "age_seconds"
        ),
        F.coalesce(F.array_contains("response.times", lookup_hour), F.lit(False)).alias(
            "covers_now"
        ),
    )


def audit_responses(responses: DataFrame) -> DataFrame:
    """Report each response's status and its counts of null timestamps, duplicates, missing hours and incomplete records."""

    def is_incomplete(record: Column) -> Column:
        return reduce(or_, (record[field].isNull() for field in MEASURES))

    hours = F.col("hours")
    counts = {
        "n_records": F.array_size("records"),
        "n_untimed": F.array_size("records") - F.array_size("times"),
        "n_repeated": F.array_size("times") - F.array_size(F.array_distinct("times")),
        "n_missing_hours": F.array_max(hours)
        - F.array_min(hours)
        + 1
        - F.array_size(hours),
        "n_incomplete": F.array_size(F.filter("records", is_incomplete)),
    }
    return (
        parse_forecasts(responses, ["time", *MEASURES])
        .withColumn("times", F.array_compact("records.time"))
        .withColumn(
            "hours",
            F.array_distinct(
                F.transform(
                    "times", lambda time: times.floor_div(time, times.SECONDS_PER_HOUR)
                )
            ),
        )
        .select(
            "response_id",
            "status",
            *(F.zeroifnull(n).cast("long").alias(name) for name, n in counts.items()),
        )
    )
