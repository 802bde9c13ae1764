"""Jobs that ingest comment dumps into tables and export them back to dumps."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions import times
from tallyworks.operators.comments import get_latest_comments, with_period
from tallyworks.operators.history import TRACKED_FIELDS, build_change_history
from tallyworks.operators.merge import upsert_latest
from tallyworks.operators.ordering import get_latest_records
from tallyworks.sources import schemas
from tallyworks.sources.dumps import parse_lines
from tallyworks.sources.tables import read_table_metrics, write_table
from tallyworks.sources.versioned import VersionedTable
from tallyworks.sources.workspace import materialize

QUARANTINE_SCHEMA = "line_id long, file_name string, raw_line string, reason string"
REJECTION_REASONS = ("blank", "malformed", "no_id", "bad_time")


@dataclass(frozen=True)
class ValidationResult:
    """Typed `comments`, and raw `quarantine` lines with a rejection `reason`. Each input line is in exactly one."""

    comments: DataFrame
    quarantine: DataFrame


def validate_lines(
    lines: DataFrame, field: str, is_valid: Column, rejection_reason: str
) -> ValidationResult:
    """Accept parseable lines that have an id and a valid `field`, and reject the rest. Each line is parsed once."""
    reason = F.coalesce(
        "fault", F.when(F.col("id").isNull(), "no_id").when(~is_valid, rejection_reason)
    )
    parsed = parse_lines(lines).withColumn("reason", reason)
    is_rejected = F.col("reason").isNotNull()
    parsed = materialize(
        parsed.withColumn("raw_line", F.when(is_rejected, F.col("raw_line")))
    )
    return ValidationResult(
        parsed.filter(~is_rejected).select(
            "line_id", "file_name", *schemas.COMMENT_FIELDS
        ),
        parsed.filter(is_rejected).select("line_id", "file_name", "raw_line", "reason"),
    )


def validate_fetches(lines: DataFrame) -> ValidationResult:
    """Accept the lines that have a comment id and a fetch time."""
    return validate_lines(
        lines, "retrieved_on", F.col("retrieved_on").isNotNull(), "no_fetch_time"
    )


def ingest(lines: DataFrame, output: str) -> ValidationResult:
    """Load dump lines into the `comment_log` table, partitioned by creation month."""
    epoch = times.parse_epoch(F.col("created_utc"))
    validated = validate_lines(lines, "created_utc", epoch.isNotNull(), "bad_time")
    comments = with_period(
        validated.comments.withColumn("created_at", F.timestamp_seconds(epoch))
    )
    time_range_metrics = {
        "first_second": F.min(F.unix_seconds("created_at")),
        "last_second": F.max(F.unix_seconds("created_at")),
    }
    rejection_metrics = {
        f"n_{reason}": F.count_if(F.col("reason") == reason)
        for reason in REJECTION_REASONS
    }
    return ValidationResult(
        write_table(
            comments,
            output,
            "comment_log",
            split_by="period",
            metrics=time_range_metrics,
        ),
        write_table(
            validated.quarantine, output, "quarantine", metrics=rejection_metrics
        ),
    )


def load_summary(spark: SparkSession, output: str) -> DataFrame:
    """Summarize what `ingest` loaded and quarantined in one row. Uses its write metrics, so no table is scanned."""
    comment_metrics, quarantine_metrics = (
        read_table_metrics(spark, output, name)
        for name in ("comment_log", "quarantine")
    )
    metrics = {
        "n_comments": comment_metrics["n_rows"],
        **comment_metrics,
        "n_set_aside": quarantine_metrics["n_rows"],
        **quarantine_metrics,
    }
    columns = (
        F.lit(value).cast("long").alias(name)
        for name, value in sorted(metrics.items())
        if name != "n_rows"
    )
    return spark.range(1).select(*columns)


class CommentArchive:
    """The `comment_log` table, which holds the latest fetch of each comment and is updated by batch upserts."""

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        schema = schemas.to_struct_type(schemas.COMMENT_FIELDS).add("period", "date")
        self.table = VersionedTable(spark, f"{base_dir}/comment_log", "period", schema)
        self.quarantine = VersionedTable(
            spark, f"{base_dir}/quarantine", schema=QUARANTINE_SCHEMA
        )

    def start_from(self, fetches: DataFrame) -> None:
        """Initialize the archive from a fetch log. Does nothing if it is already initialized."""
        if not self.table.version:
            self.table.replace(
                with_period(
                    get_latest_comments(
                        schemas.conform_to_schema(
                            fetches, schemas.COMMENT_FIELDS, "comments"
                        )
                    )
                )
            )

    def merge(self, lines: DataFrame) -> DataFrame:
        """Upsert a batch and return the `outcome` of each changed id. A stale fetch never overwrites a newer one."""
        validated = validate_fetches(lines)
        self.quarantine.append(validated.quarantine.exceptAll(self.quarantine.read()))
        updates = get_latest_records(
            validated.comments, ["id"], ["retrieved_on", "line_id"]
        ).select(*schemas.COMMENT_FIELDS)
        return upsert_latest(
            self.table, with_period(updates), ["id"], ["retrieved_on"], keys_move=True
        )


def store_history(fetches: DataFrame, output: str) -> DataFrame:
    """Write each comment's author, text, awards and score, with their validity intervals, to `comment_history`."""
    required_fields = schemas.select_fields(
        schemas.COMMENT_FIELDS, ["id", "retrieved_on", *TRACKED_FIELDS]
    )
    return write_table(
        build_change_history(
            schemas.conform_to_schema(fetches, required_fields, "comments")
        ),
        output,
        "comment_history",
    )


def export_monthly(fetches: DataFrame, output: str) -> DataFrame:
    """Export each comment's latest fetch as JSON lines partitioned by month, then read it back for monthly stats."""
    comments = get_latest_comments(
        schemas.conform_to_schema(fetches, schemas.COMMENT_FIELDS, "comments")
    )
    month = times.month_label(times.parse_epoch(F.col("created_utc")))
    dumps = VersionedTable(
        fetches.sparkSession, f"{output}/dumps", month, file_format="json"
    )
    dumps.replace(comments)
    grouped_by_month = dumps.read().groupBy(dumps.part.alias("month_label"))
    return grouped_by_month.agg(
        F.count("*").alias("n"),
        F.count_if(F.col("body").isNull()).alias("n_null_bodies"),
        F.zeroifnull(F.sum(F.length("body"))).alias("body_chars"),
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
    )
