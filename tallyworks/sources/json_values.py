"""Type-preserving JSON parsing for fields that are not in a declared schema.

Read as text, "12" and 12 are indistinguishable, so every string, including keys, is first tagged with an s prefix.
Each value of a tagged document is then a decoded string or compact JSON, and its first character identifies its type.
"""

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from tallyworks.sources.documents import parse_objects
from tallyworks.sources.schemas import STRING, SchemaError, to_struct_type

_MEMBERS_TYPE = MapType(STRING, STRING)
_STRING_TAIL_PATTERN = r'((?:[^"\\]++|\\.)*+"?)'

# Match the text before the next number with a fraction or exponent, then that number, unless it is in key position.
_UP_TO_FLOAT_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++|-?\d++(?![.eE]))*+)'
_FLOAT_PATTERN = r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?!\s*:)"
# Delimits a temporarily quoted number. It is random so that it cannot collide with the input.
_SENTINEL = uuid4().hex


class MixedType(StringType):
    """Marker for a mixed-type field: strings are stored unchanged, and any other value as compact JSON."""


def parse_objects_lossless(
    df: DataFrame, json_col: Column, schema: StructType, output_col: str
) -> DataFrame:
    """Parse JSON objects into the single column `output_col`, dropping malformed rows. `schema` must fit their values.

    When Spark reads a number as a string it converts through a double, turning 1423915200.0 into 1.4239152E9 and 1e999
    into Infinity. Such numbers are therefore quoted during parsing to preserve their original text.
    When keys differ only in case, the lowercase one keeps its name and the others are suffixed with _2, _3 and so on.
    """
    quoted = F.regexp_replace(
        json_col,
        _UP_TO_FLOAT_PATTERN + _FLOAT_PATTERN,
        f'$1"<{_SENTINEL}$2_{_SENTINEL}>"',
    )
    parsed_df = parse_objects(
        df.select(quoted.alias("_text")),
        F.col("_text"),
        _replace_doubles_with_strings(schema),
        output_col,
    )
    renamed = F.col(output_col).cast(
        disambiguate_field_names(parsed_df.schema[output_col].dataType)
    )
    valid_df = parsed_df.filter(F.col(output_col).isNotNull()).select(
        renamed.alias(output_col)
    )
    return valid_df.select(
        _unquote_numbers(F.col(output_col), disambiguate_field_names(schema)).alias(
            output_col
        )
    )


def parse_members(df: DataFrame, json_col: Column, output_col: str) -> DataFrame:
    """Add `output_col`, a map of tagged keys and values, or null if `json_col` is not a single well-formed object."""
    return parse_objects(
        df,
        F.regexp_replace(json_col, f'"{_STRING_TAIL_PATTERN}', '"s$1'),
        _MEMBERS_TYPE,
        output_col,
    )


def explode_members(df: DataFrame, members_col: str) -> DataFrame:
    """Explode a members map into rows of `field_name` and tagged `value`, keeping the last value of duplicate keys."""
    keys = F.map_keys(members_col)
    key = F.col("field_name")
    position = F.col("_place")
    reversed_keys = F.when(
        F.size(F.array_distinct(keys)) < F.size(keys), F.reverse(keys)
    )
    entry = F.posexplode(members_col).alias("_place", "field_name", "value")
    exploded_df = df.withColumn("_backwards", reversed_keys).select("*", entry)
    is_last = F.array_position("_backwards", key) == F.size("_backwards") - position
    deduplicated_df = exploded_df.filter(F.col("_backwards").isNull() | is_last).drop(
        "_backwards", "_place"
    )
    return deduplicated_df.withColumn("field_name", to_text(key))


def parse_object(value: Column) -> Column:
    return F.from_json(F.when(value.startswith("{"), value), _MEMBERS_TYPE)


def get_member(members: Column, name: str) -> Column:
    return members[f"s{name}"]


def parse_array(value: Column) -> Column:
    return F.from_json(F.when(value.startswith("["), value), ArrayType(STRING))


def get_json_type(value: Column) -> Column:
    first_char = F.substring(value, 1, 1)
    return (
        F.when(first_char.isNull(), "null")
        .when(first_char == "s", "string")
        .when(first_char.isin("t", "f"), "boolean")
        .when(first_char == "[", "array")
        .when(first_char == "{", "object")
        .otherwise("number")
    )


def to_text(value: Column) -> Column:
    """Remove the tags from a value, returning strings decoded and any other value as compact JSON."""
    untagged = F.regexp_replace(value, f'"s{_STRING_TAIL_PATTERN}', '"$1')
    return F.coalesce(cast_strict(value, STRING), untagged)


def to_text_map(members: Column) -> Column:
    """Return a map from each decoded key to its value converted with `to_text`."""
    keys = F.array_distinct(F.map_keys(members))
    return F.map_from_entries(
        F.transform(keys, lambda key: F.struct(to_text(key), to_text(members[key])))
    )


def cast_strict(value: Column, data_type: DataType) -> Column:
    """Cast the value if its JSON type matches, else return null. Integers must have no fraction or exponent."""
    match data_type:
        case StringType():
            return F.when(value.startswith("s"), F.substr(value, F.lit(2)))
        case BooleanType():
            return F.when(value.isin("true", "false"), value == "true")
        case NumericType():
            return value.try_cast(data_type)
        case ArrayType():
            return F.transform(
                parse_array(value),
                lambda element: cast_strict(element, data_type.elementType),
            )
        case StructType():
            return F.when(
                value.startswith("{"),
                F.struct(*extract_fields(parse_object(value), data_type)),
            )
    raise SchemaError(f"JSON has no values of the type {data_type.simpleString()}")


def extract_fields(members: Column, schema: StructType) -> list[Column]:
    return [
        cast_strict(get_member(members, field.name), field.dataType).alias(field.name)
        for field in schema
    ]


def _replace_doubles_with_strings(data_type: DataType) -> DataType:
    match data_type:
        case DoubleType():
            return STRING
        case ArrayType():
            return ArrayType(_replace_doubles_with_strings(data_type.elementType))
        case StructType():
            return to_struct_type(
                {
                    field.name: _replace_doubles_with_strings(field.dataType)
                    for field in data_type
                }
            )
    return data_type


def _unquote_numbers(value: Column, data_type: DataType) -> Column:
    match data_type:
        case MixedType() | DoubleType():
            return F.regexp_replace(
                value, f'"?<{_SENTINEL}|_{_SENTINEL}>"?', ""
            ).try_cast(data_type)
        case ArrayType():
            return F.transform(
                value, lambda element: _unquote_numbers(element, data_type.elementType)
            )
        case MapType():
            return F.transform_values(
                value, lambda _, item: _unquote_numbers(item, data_type.valueType)
            )
        case StructType():
            fields = (
                _unquote_numbers(value[field.name], field.dataType).alias(field.name)
                for field in data_type
            )
            return F.when(value.isNotNull(), F.struct(*fields))
    return value


def disambiguate_field_names(data_type: DataType) -> DataType:
    """Suffix field names that differ only in case, matching the output of `parse_objects_lossless`."""
    if isinstance(data_type, ArrayType):
        return ArrayType(disambiguate_field_names(data_type.elementType))
    if not isinstance(data_type, StructType):
        return data_type
    key_by_lower_name = {key.lower(): key for key in sorted(data_type.names)}
    new_names = {}
    for key in sorted(data_type.names, reverse=True):
        new_names[key], suffix = key, 1
        while key_by_lower_name.setdefault(new_names[key].lower(), key) != key:
            suffix += 1
            new_names[key] = f"{key}_{suffix}"
    return to_struct_type(
        {
            new_names[field.name]: disambiguate_field_names(field.dataType)
            for field in data_type
        }
    )
