"""Read and parse saved geocoding and forecast API responses, each a JSON `payload`."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from tallyworks.functions import times
from tallyworks.functions.evaluation import evaluate_once
from tallyworks.sources.documents import parse_objects, read_documents
from tallyworks.sources.schemas import (
    DOUBLE,
    FORECAST_RECORD_FIELDS,
    LONG,
    STRING,
    select_fields,
    to_struct_type,
)

LOOKUP_SCHEMA = to_struct_type(
    {"coord": to_struct_type({"lat": DOUBLE, "lon": DOUBLE})}
)


def read_saved_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """Read geocoding lookups from a folder of bundles, or of single-response files named CITY.json."""
    derived_cols = {
        "lookup_id": F.xxhash64("path"),
        "city": F.regexp_replace("name", r"\.json$", ""),
    }
    return read_documents(
        spark, folder, {"lookup_id": LONG, "city": STRING}, derived_cols
    )


def read_saved_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Read forecasts from a folder of bundles, or of single-response files whose payloads supply the coordinates."""
    coord_fields = {"latitude": DOUBLE, "longitude": DOUBLE}
    coord_cols = {
        name: F.from_json("payload", to_struct_type(coord_fields))[name]
        for name in coord_fields
    }
    return read_documents(
        spark,
        folder,
        {"response_id": LONG, **coord_fields},
        {"response_id": F.xxhash64("path"), **coord_cols},
    )


def parse_lookups(lookups_df: DataFrame) -> DataFrame:
    """Add `latitude`, `longitude` and `status`: malformed, no_coordinates, out_of_range or ok."""
    latitude = F.col("document.coord.lat")
    longitude = F.col("document.coord.lon")
    status = (
        F.when(F.col("document").isNull(), "malformed")
        .when(latitude.isNull() | longitude.isNull(), "no_coordinates")
        .when(latitude.between(-90, 90) & longitude.between(-180, 180), "ok")
        .otherwise("out_of_range")
    )
    parsed_df = parse_objects(lookups_df, F.col("payload"), LOOKUP_SCHEMA, "document")
    return parsed_df.withColumns(
        {"latitude": latitude, "longitude": longitude, "status": status}
    ).drop("document")


def get_geocoded_lookups(lookups_df: DataFrame) -> DataFrame:
    """Return the successful lookups with their coordinates."""
    return (
        parse_lookups(lookups_df)
        .filter(F.col("status") == "ok")
        .drop("status", "payload")
    )


def parse_forecasts(
    responses_df: DataFrame, fields: Iterable[str] = tuple(FORECAST_RECORD_FIELDS)
) -> DataFrame:
    """Add `records`, the selected fields of each hourly record, and `status`: malformed, no_hourly, empty or ok.

    A `time` that is missing, or is not a whole number of seconds within the supported date range, is null.
    """
    selected_fields = select_fields(FORECAST_RECORD_FIELDS, fields)
    record_schema = to_struct_type(selected_fields)
    parsed_df = parse_objects(
        responses_df,
        F.col("payload"),
        _build_forecast_schema(record_schema),
        "document",
    )
    # A single non-object element makes the whole typed array null, so fall back to parsing each element separately.
    raw_records = F.from_json("payload", _build_forecast_schema(STRING))["hourly"][
        "data"
    ]
    fallback = F.when(
        F.col("document.hourly").isNotNull(),
        F.transform(raw_records, lambda x: F.from_json(x, record_schema)),
    )
    status = (
        F.when(F.col("document").isNull(), "malformed")
        .when(F.col("records").isNull(), "no_hourly")
        .when(F.size("records") == 0, "empty")
        .otherwise("ok")
    )
    records = F.coalesce("document.hourly.data", fallback)
    if "time" in selected_fields:
        records = F.transform(
            records,
            lambda record: record.withField(
                "time", times.to_epoch_seconds(record["time"])
            ),
        )
    return (
        parsed_df.withColumn("records", evaluate_once(records))
        .withColumn("status", status)
        .drop("document")
    )


def _build_forecast_schema(element_type: DataType) -> StructType:
    return to_struct_type({"hourly": to_struct_type({"data": ArrayType(element_type)})})
