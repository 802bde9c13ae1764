"""Data profiling and quality checks for the raw dumps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions import text, times
from tallyworks.sources import json_values
from tallyworks.sources.dumps import is_in_expected_dump, parse_lines

LINE_KINDS = ("blank", "malformed", "bad_time", "other_month", "good")


def audit_dump_files(lines: DataFrame) -> DataFrame:
    """Report line counts by kind, the duplicate count and the maximum line length for each dump file."""
    epoch = times.parse_epoch(F.col("created_utc"))
    timestamp_status = (
        F.when(epoch.isNull(), "bad_time")
        .when(is_in_expected_dump(epoch), "good")
        .otherwise("other_month")
    )
    distinct_lines = (
        parse_lines(lines, ["created_utc"])
        .groupBy(
            "file_name",
            F.coalesce("fault", timestamp_status).alias("kind"),
            text.fingerprint(F.col("raw_line")),
            F.length("raw_line").cast("long").alias("length"),
        )
        .agg(F.count("*").alias("copies"))
    )
    copies = F.col("copies")
    return distinct_lines.groupBy("file_name").agg(
        F.sum(copies).alias("n_lines"),
        *(
            F.sum(F.when(F.col("kind") == kind, copies).otherwise(0)).alias(f"n_{kind}")
            for kind in LINE_KINDS
        ),
        F.sum(F.when(F.col("length").isNotNull(), copies - 1).otherwise(0)).alias(
            "n_repeats"
        ),
        F.max("length").alias("longest_line"),
    )


def profile_json_fields(lines: DataFrame) -> DataFrame:
    """Count top-level fields by name and JSON type across all parseable lines."""
    fields = json_values.explode_members(
        json_values.parse_members(lines, F.col("raw_line"), "members"), "members"
    )
    return fields.groupBy(
        "field_name", json_values.get_json_type(F.col("value")).alias("json_type")
    ).agg(
        F.count("*").alias("n_lines"),
        F.count_distinct("file_name").alias("n_files"),
        F.min("line_id").alias("first_line_id"),
    )
