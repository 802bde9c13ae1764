"""Jobs for dumps with no declared schema: loading with schema inference, and ad hoc SQL queries."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyworks.sources.dumps import DumpFiles
from tallyworks.sources.inference import FieldCensus, parse_with_inferred_schema
from tallyworks.sources.tables import write_table
from tallyworks.sources.versioned import VersionedTable


@dataclass(frozen=True)
class TypedLoadResult:
    """The loaded `comments`, and a `fields` report with each field path's inferred type and the reason for it."""

    comments: DataFrame
    fields: DataFrame


def load_typed(dumps: DumpFiles, output: str) -> TypedLoadResult:
    """Write the parseable lines of all dumps to `typed_comments`, and their field profile to `field_types`."""
    lines = dumps.lines(reread=True)
    field_profile = FieldCensus.of(lines)
    comments = parse_with_inferred_schema(lines, field_profile)
    table = VersionedTable(dumps.spark, f"{output}/typed_comments")
    if comments.columns:
        table.replace(comments)
    else:
        table.clear(comments.schema)
    return TypedLoadResult(
        table.read(), write_table(field_profile.fields(), output, "field_types")
    )


def run_sql(
    dumps: DumpFiles,
    view_name: str,
    sql: str,
    output: str,
    expected_fields: Iterable[str] = (),
) -> DataFrame:
    """Run `sql` on a temp view of the parseable lines with their inferred schema, and write the result to `answer`.

    The query may reference `expected_fields` even if no line contains them. Any other unknown column is an error.
    """
    parse_with_inferred_schema(
        dumps.lines(reread=True), expected=expected_fields
    ).createOrReplaceTempView(view_name)
    try:
        return write_table(dumps.spark.sql(sql), output, "answer")
    finally:
        dumps.spark.catalog.dropTempView(view_name)
