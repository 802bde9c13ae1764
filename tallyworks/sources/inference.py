"""Schema inference and parsing for JSON lines that have no declared schema.

There is no sampling, so even a field that occurs once is found. Spark counts value types by path, one nesting level
at a time. Only the first level scans the lines; each later one scans the distinct objects and arrays of its parent
level. Scalars are aggregated before the shuffle, and a path's type depends only on its counts, regardless of line
order or how the lines are split across files:

    booleans, strings, objects or arrays only    boolean, string, struct or array
    64-bit integers only                         bigint
    any other mix of numbers                     double
    mixed types, or nulls only                   string, which preserves each value as text

As text, strings are unchanged and any other value is compact JSON, in which numbers keep all their digits as written.
"""

import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from tallyworks.operators.joins import lookup_join
from tallyworks.sources import json_values
from tallyworks.sources.schemas import (
    BOOLEAN,
    DOUBLE,
    LONG,
    STRING,
    SchemaError,
    to_struct_type,
)
from tallyworks.sources.workspace import materialize

# These limit the schema size without losing data. A nested object with more than MAX_KEYS distinct keys is assumed
# to have dynamic keys and becomes a map of strings. So does one nested beyond MAX_DEPTH, and one with no keys,
# which Parquet cannot store as a struct.
MAX_KEYS = 500
MAX_DEPTH = 16
# A schema with more fields than this in total is rejected.
MAX_FIELDS = 10_000

_MIXED_TYPE = json_values.MixedType()
_SCALAR_TYPES = {
    "boolean": BOOLEAN,
    "bigint": LONG,
    "double": DOUBLE,
    "string": STRING,
    "mixed": _MIXED_TYPE,
}


@dataclass(frozen=True)
class FieldCensus:
    """Field statistics for JSON lines: one materialized table per nesting level, with no limit on width or depth."""

    levels: list[DataFrame]

    @classmethod
    def of(cls, lines: DataFrame) -> "FieldCensus":
        """Profile every `raw_line` that is a single well-formed JSON object. Duplicate keys use their last value."""
        parsed_df = json_values.parse_members(
            lines.select("raw_line"), F.col("raw_line"), "members"
        )
        values = _explode_objects(
            parsed_df.withColumns({"parent": F.lit(""), "n": F.lit(1)})
        )
        levels = []
        while True:
            counts_df = materialize(_count_value_types(values))
            levels.append(materialize(_merged(counts_df)))
            parents_df = _select_container_paths(levels[-1])
            if parents_df.isEmpty():
                return cls(levels)
            values = _explode_containers(
                lookup_join(
                    counts_df.filter("container IS NOT NULL"),
                    parents_df,
                    ["field_path"],
                    "semi",
                )
            )

    @classmethod
    def combining(cls, *parts: DataFrame) -> "FieldCensus":
        """Merge the statistics of several datasets from the `fields` of each, without rescanning their lines.

        A path that holds only objects, or only arrays, in the combined data also does so in each dataset. Each
        dataset has therefore already counted its nested fields, and the counts can be summed.
        """
        observed_type = F.when(F.col("n_values") > 0, F.col("data_type"))
        widened_type = F.replace(observed_type, F.lit("bigint"), F.lit("double"))
        is_mixed = F.bool_or("is_mixed") | ~F.min(widened_type).eqNullSafe(
            F.max(widened_type)
        )
        data_type = F.coalesce(F.when(~is_mixed, F.max(observed_type)), F.lit("string"))
        parent = F.regexp_replace("field_path", r"/[^/]*\z", "").alias("parent")
        by_path = reduce(DataFrame.union, parts).groupBy(parent, "field_path")
        n_values = F.sum("n_values").alias("n_values")
        merged_df = materialize(
            by_path.agg(
                data_type.alias("data_type"), n_values, is_mixed.alias("is_mixed")
            )
        )
        levels = [merged_df.filter(F.col("parent") == "")]
        while not (parents_df := _select_container_paths(levels[-1])).isEmpty():
            levels.append(
                materialize(
                    lookup_join(
                        merged_df, parents_df.toDF("parent"), ["parent"], "semi"
                    )
                )
            )
        return cls(levels)

    def fields(self) -> DataFrame:
        """Return `field_path, data_type, n_values, is_mixed` for every path not nested under a mixed-type path.

        Paths are JSON pointers such as /media/width, with * for the elements of an array. Nulls are not counted.
        """
        return reduce(DataFrame.union, self.levels).drop("parent")

    def schema(self) -> StructType:
        """Return a schema that fits every value of every line, with the sorted JSON keys as field names."""
        children = self._children()

        def build_type(path: str, type_name: str) -> DataType:
            fields = {
                _key_from_path(child): build_type(child, child_type)
                for child, child_type in children.get(path, [])
            }
            if type_name == "array":
                return ArrayType(fields.get("*", STRING))
            if type_name == "struct":
                return (
                    to_struct_type(dict(sorted(fields.items())))
                    if fields or not path
                    else MapType(STRING, _MIXED_TYPE)
                )
            return _SCALAR_TYPES[type_name]

        return build_type("", "struct")

    def _children(self) -> dict[str, list[tuple[str, str]]]:
        """Map each path that the schema expands to the paths and types of its children."""
        children = {}
        parents = [""]
        remaining_fields = MAX_FIELDS
        for level_df in self.levels[:MAX_DEPTH]:
            child_counts = (
                level_df.filter(F.col("parent").isin(parents))
                .groupBy("parent")
                .count()
                .collect()
            )
            expanded = {
                parent: count
                for parent, count in child_counts
                if count <= MAX_KEYS or not parent
            }
            if (remaining_fields := remaining_fields - sum(expanded.values())) < 0:
                raise SchemaError(
                    f"the lines have more than {MAX_FIELDS} fields; read them with `custom_fields`"
                )
            fields = level_df.filter(F.col("parent").isin(*expanded)).collect()
            for field in fields:
                type_name = "mixed" if field.is_mixed else field.data_type
                children.setdefault(field.parent, []).append(
                    (field.field_path, type_name)
                )
            parents = [
                field.field_path
                for field in fields
                if field.data_type not in _SCALAR_TYPES
            ]
        return children


def parse_with_inferred_schema(
    lines: DataFrame,
    field_stats: FieldCensus | None = None,
    expected: Iterable[str] = (),
) -> DataFrame:
    """Parse each `raw_line` that is a single well-formed JSON object, with a typed column for every key in any line.

    Without precomputed `field_stats`, the lines are scanned twice. Any `expected` keys missing from the data are
    added as null columns. Spark column names are case-insensitive, so when keys differ only in case, the lowercase
    one keeps its name and the others are suffixed with _2, _3 and so on.
    """
    schema = (field_stats or FieldCensus.of(lines)).schema()
    for key in sorted(set(expected) - set(schema.names)):
        schema = schema.add(key, STRING)
    parsed_df = json_values.parse_objects_lossless(
        lines, F.col("raw_line"), schema, "row"
    )
    return parsed_df.select(
        *(
            F.col("row")[name].alias(name)
            for name in parsed_df.schema["row"].dataType.names
        )
    )


def get_field_signatures(schema: StructType) -> set[str]:
    """Return a signature for each path of an inferred schema, with its name and type in `parse_with_inferred_schema`.

    Stored rows are compatible with any later schema that still contains all of their signatures.
    """

    def iter_signatures(
        path: str, name: str, data_type: DataType, renamed_type: DataType
    ) -> Iterator[str]:
        yield json.dumps(
            [
                path,
                name,
                "string" if isinstance(data_type, StringType) else data_type.typeName(),
            ]
        )
        if isinstance(data_type, ArrayType):
            yield from iter_signatures(
                f"{path}/*", "", data_type.elementType, renamed_type.elementType
            )
        elif isinstance(data_type, StructType):
            for field, column in zip(data_type, renamed_type):
                yield from iter_signatures(
                    f"{path}/{json.dumps(field.name)}",
                    column.name,
                    field.dataType,
                    column.dataType,
                )

    return set(
        iter_signatures("", "", schema, json_values.disambiguate_field_names(schema))
    )


def _select_container_paths(level_df: DataFrame) -> DataFrame:
    return level_df.filter(F.col("data_type").isin("struct", "array")).select(
        "field_path"
    )


def _explode_objects(objects_df: DataFrame) -> DataFrame:
    """Return `parent, field_path, value, n` for the `members` of objects that occur `n` times at the path `parent`."""
    escaped_key = F.replace(
        F.replace("field_name", F.lit("~"), F.lit("~0")), F.lit("/"), F.lit("~1")
    )
    path = F.concat("parent", F.lit("/"), escaped_key).alias("field_path")
    return json_values.explode_members(objects_df, "members").select(
        "parent", path, "value", "n"
    )


def _explode_containers(containers_df: DataFrame) -> DataFrame:
    container = F.col("container")
    parents_df = containers_df.select(
        F.col("field_path").alias("parent"), container, "n"
    )
    path = F.concat("parent", F.lit("/*"))
    element = F.explode(json_values.parse_array(container))
    members_df = _explode_objects(
        parents_df.withColumn("members", json_values.parse_object(container))
    )
    return members_df.union(parents_df.select("parent", path, element, "n"))


def _count_value_types(values: DataFrame) -> DataFrame:
    value = F.col("value")
    json_type = json_values.get_json_type(F.col("value"))
    return values.groupBy(
        "parent",
        "field_path",
        F.when(value.isNotNull(), json_type).alias("kind"),
        F.when(json_type == "number", value.try_cast("long").isNull()).alias(
            "needs_double"
        ),
        F.when(json_type.isin("object", "array"), value).alias("container"),
    ).agg(F.sum("n").alias("n"))


def _merged(counts_df: DataFrame) -> DataFrame:
    json_type = F.min("kind")
    is_mixed = ~json_type.eqNullSafe(F.max("kind"))
    data_type = (
        F.when(is_mixed | json_type.isNull(), "string")
        .when(
            json_type == "number",
            F.when(F.bool_or("needs_double"), "double").otherwise("bigint"),
        )
        .when(json_type == "object", "struct")
        .otherwise(json_type)
    )
    n_values = F.sum(F.when(F.col("kind").isNotNull(), F.col("n")).otherwise(0))
    return counts_df.groupBy("parent", "field_path").agg(
        data_type.alias("data_type"),
        n_values.alias("n_values"),
        is_mixed.alias("is_mixed"),
    )


def _key_from_path(path: str) -> str:
    return path.rpartition("/")[2].replace("~1", "/").replace("~0", "~")
