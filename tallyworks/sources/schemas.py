"""Input schema definitions and schema validation."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

Fields = dict[str, DataType]

STRING = StringType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()

# The 21 fields of a comment in a dump. `created_utc` holds epoch seconds, usually in quotes.
COMMENT_FIELDS: Fields = {
    "id": STRING,
    "name": STRING,
    "link_id": STRING,
    "parent_id": STRING,
    "subreddit": STRING,
    "subreddit_id": STRING,
    "author": STRING,
    "author_flair_text": STRING,
    "author_flair_css_class": STRING,
    "body": STRING,
    "created_utc": STRING,
    "retrieved_on": LONG,
    "gilded": LONG,
    "score": LONG,
    "ups": LONG,
    "downs": LONG,
    "controversiality": LONG,
    "edited": BOOLEAN,
    "archived": BOOLEAN,
    "score_hidden": BOOLEAN,
    "distinguished": STRING,
}

MATRIX_SHAPE_FIELDS: Fields = {
    "matrix_id": LONG,
    "layout": STRING,
    "nrow": LONG,
    "ncol": LONG,
}
SPARSE_ENTRY_FIELDS: Fields = {
    "matrix_id": LONG,
    "pos": LONG,
    "row_no": LONG,
    "col_no": LONG,
    "val": DOUBLE,
}
DENSE_ROW_FIELDS: Fields = {
    "matrix_id": LONG,
    "row_no": LONG,
    "vals": ArrayType(DOUBLE),
}
MATRIX_REQUEST_FIELDS: Fields = {
    "request_id": LONG,
    "task": STRING,
    "left_id": LONG,
    "right_id": LONG,
}

# One hourly record of a forecast response. Units: epoch seconds, fractions, Fahrenheit, mph and millibar.
FORECAST_RECORD_FIELDS: Fields = {
    "time": DOUBLE,
    "summary": STRING,
    "precipProbability": DOUBLE,
    "temperature": DOUBLE,
    "apparentTemperature": DOUBLE,
    "humidity": DOUBLE,
    "windSpeed": DOUBLE,
    "pressure": DOUBLE,
}


class SchemaError(ValueError):
    """Raised when a required input column is missing or has an incompatible type."""


def select_fields(fields: Fields, names: Iterable[str]) -> Fields:
    return {name: fields[name] for name in names}


def to_struct_type(fields: Fields) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def conform_to_schema(df: DataFrame, fields: Fields, input_name: str) -> DataFrame:
    """Select `fields` by name, widening numeric types. Raise SchemaError for missing or incompatible columns."""
    actual_types = {field.name: field.dataType for field in df.schema}
    errors = []
    for name, expected_type in fields.items():
        if name not in actual_types:
            errors.append(f"{name} is missing")
        elif not _is_compatible_type(actual_types[name], expected_type):
            errors.append(
                f"{name} is {actual_types[name].simpleString()}, not {expected_type.simpleString()}"
            )
    if errors:
        raise SchemaError(f"unusable {input_name}: {'; '.join(errors)}")
    return df.selectExpr(
        *(
            f"CAST({name} AS {data_type.simpleString()}) AS {name}"
            for name, data_type in fields.items()
        )
    )


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    if isinstance(expected, ArrayType):
        return isinstance(actual, ArrayType) and _is_compatible_type(
            actual.elementType, expected.elementType
        )
    return isinstance(
        actual, {LONG: IntegralType, DOUBLE: NumericType}.get(expected, type(expected))
    )
