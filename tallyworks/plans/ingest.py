"""Queries for ingesting, upserting, exporting and inspecting comments."""

from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.jobs import exploration, ingest
from tallyworks.jobs.typed_archive import TypedArchive
from tallyworks.operators import audits, sql_views, threads
from tallyworks.plans import inputs
from tallyworks.sources.dumps import DumpFiles, parse_custom_fields
from tallyworks.sources.workspace import new_temp_path


def _parse_number_sql(text: str) -> str:
    return rf"try_cast(regexp_extract({text}, r'\A-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?\z', 0) AS DOUBLE)"


# Fields with type drift are loaded as strings, so the report casts every field to string to work with any dumps.
EDITING_REPORT = f"""
SELECT lower(string(subreddit)) AS community, string(distinguished) AS distinguished, count(*) AS n,
    count_if(string(edited) = 'true' OR {_parse_number_sql("string(edited)")} IS NOT NULL) AS n_edited,
    count_if(string(score_hidden) = 'true') AS n_hidden,
    avg({_parse_number_sql("string(ups)")}) AS mean_ups,
    avg({_parse_number_sql("string(heat)")}) AS mean_heat,
    max({_parse_number_sql("get_json_object(get_json_object(to_json(struct(media)), '$.media'), '$.width')")}) AS max_width
FROM dumped_comments
GROUP BY 1, 2
"""
EDITING_REPORT_FIELDS = (
    "subreddit",
    "distinguished",
    "edited",
    "score_hidden",
    "ups",
    "heat",
    "media",
)


def comment_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the dumps and return the stored comment or the quarantine reason for each line."""
    ingested = ingest.ingest(
        inputs.restore_dumps(spark, data_dir, numbered=True).lines(),
        new_temp_path(spark, "ingest"),
    )
    output_columns = [
        "id",
        "subreddit",
        "author",
        "body",
        "gilded",
        "score",
        "created_at",
        "period",
    ]
    accepted = ingested.comments.select(
        "line_id", F.lit("ok").alias("status"), *output_columns
    )
    rejected = ingested.quarantine.select("line_id", F.col("reason").alias("status"))
    return accepted.unionByName(rejected, allowMissingColumns=True)


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the dumps and return the write metrics: lines stored, and lines quarantined by reason."""
    output_dir = new_temp_path(spark, "ingest")
    ingest.ingest(inputs.lines(spark, data_dir), output_dir)
    return ingest.load_summary(spark, output_dir)


def dump_typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dumps with schema inference and return the merged type of each field, including nested fields."""
    return exploration.load_typed(
        inputs.restore_dumps(spark, data_dir), new_temp_path(spark, "typed")
    ).fields


def dump_schema_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the dumps to a typed table in file name order and return each dump's new fields and type changes."""
    dumps = inputs.restore_dumps(spark, data_dir)
    archive = TypedArchive(spark, new_temp_path(spark, "typed"))
    files_by_name = groupby(
        sorted(dumps.files().items(), key=itemgetter(1)), itemgetter(1)
    )
    batches = [
        (archive.add(DumpFiles(spark, [path for path, _ in files])), name)
        for name, files in files_by_name
    ]
    batch_files = spark.createDataFrame(batches, "delivery long, file_name string")
    return batch_files.join(archive.changes(), "delivery").drop("delivery")


def dump_sql_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report edits, votes and media by community, using SQL over dump fields outside the declared schema."""
    dumps = inputs.restore_dumps(spark, data_dir)
    output_dir = new_temp_path(spark, "answer")
    return exploration.run_sql(
        dumps, "dumped_comments", EDITING_REPORT, output_dir, EDITING_REPORT_FIELDS
    )


def comment_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each comment, with its validity interval and changed fields."""
    return ingest.store_history(
        inputs.comments(spark, data_dir), new_temp_path(spark, "history")
    )


def comment_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the dump lines into the stored comments and label each comment as inserted, updated or kept."""
    archive = ingest.CommentArchive(spark, new_temp_path(spark, "archive"))
    archive.start_from(inputs.comments(spark, data_dir))
    changes = archive.merge(inputs.lines(spark, data_dir))
    merged = (
        archive.table.read().join(changes, "id", "left").fillna({"outcome": "kept"})
    )
    return merged.select(
        "id",
        "outcome",
        "retrieved_on",
        "subreddit",
        "created_utc",
        "gilded",
        "score",
        "body",
    )


def comment_export_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the comments as monthly JSON dumps, then read them back and return their sizes."""
    return ingest.export_monthly(
        inputs.comments(spark, data_dir), new_temp_path(spark, "export")
    )


def dump_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dump file's size and its invalid line counts by error type."""
    return audits.audit_dump_files(inputs.lines(spark, data_dir))


def json_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields in the dumps and their observed JSON types to show schema drift."""
    return audits.profile_json_fields(inputs.lines(spark, data_dir))


def comment_custom_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse dump fields outside the comment schema, including nested fields, using a custom schema."""
    schema = "id string, edited long, heat double, media struct<kind: string, width: long>, reports array<string>"
    return parse_custom_fields(inputs.lines(spark, data_dir), schema).select(
        "line_id",
        "fields.id",
        F.col("fields.edited").alias("edited_seconds"),
        "fields.heat",
        F.col("fields.media.kind").alias("media_kind"),
        F.col("fields.media.width").alias("media_width"),
        F.array_size("fields.reports").cast("long").alias("n_reports"),
    )


def sql_view_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each comment's calendar columns from the `comments` SQL view."""
    return sql_views.query_comments(inputs.comments(spark, data_dir))


def thread_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each comment's root comment and its depth in the reply tree."""
    return threads.compute_thread_depth(inputs.comments(spark, data_dir))


def thread_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each thread's size, authors, awards, duration and reply latency."""
    return threads.summarize_threads(inputs.comments(spark, data_dir))
