"""Spark jobs for forum comment dumps, stored matrices and saved weather forecasts."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyworks.jobs import exploration, forecasts, ingest, matrices, reports
from tallyworks.jobs.ranking import StoredRanking
from tallyworks.jobs.typed_archive import TypedArchive
from tallyworks.matrices.buckets import RowBuckets
from tallyworks.matrices.store import MatrixStore
from tallyworks.operators.forecasts import (
    DROPPED_FIELDS,
    METRICS,
    explode_all_fields,
    nearest_forecasts,
)
from tallyworks.operators.words import CLOUD_MIN_COUNT, STUDY_DAYS
from tallyworks.plans import catalog, inputs
from tallyworks.session import build_session
from tallyworks.sources.dumps import (
    MONTHLY_FILE_NAME_FORMAT,
    DumpFiles,
    parse_custom_fields,
)
from tallyworks.sources.responses import read_saved_forecasts, read_saved_lookups
from tallyworks.sources.stop_words import default_stop_words
from tallyworks.sources.tables import write_table
from tallyworks.sources.workspace import scratch_scope
from tallyworks.streaming.comments import (
    StreamingBursts,
    StreamingComments,
    StreamingDailyWords,
    StreamingHourlyActivity,
    StreamingMonthlyChart,
)
from tallyworks.streaming.forecasts import StreamingLookupMatches, StreamingOutlooks
from tallyworks.streaming.replay import read_parquet_stream
from tallyworks.streaming.sessions import StreamingSessions

Paths = Sequence[str]

LIVE_JOBS = {
    "comments": StreamingComments,
    "hourly-activity": StreamingHourlyActivity,
    "monthly-chart": StreamingMonthlyChart,
    "daily-words": StreamingDailyWords,
    "bursts": StreamingBursts,
    "sessions": StreamingSessions,
    "outlooks": StreamingOutlooks,
    "matches": StreamingLookupMatches,
}

# A command's options are its parameters after the session; those without a default are required.
OPTIONS = {
    "name": {
        "choices": catalog.queries(),
        "metavar": "NAME",
        "help": "one of the names that `list` prints",
    },
    "data": {"help": "folder with the input tables"},
    "dumps": {
        "nargs": "+",
        "help": "JSON-lines dumps, plain or packed: files, folders or patterns like 'a/*/*.gz'",
    },
    "naming": {
        "help": "how a monthly dump is named, with %%Y and %%m; by default comments_%%Y-%%m.json"
    },
    "table": {
        "help": "the name under which the SQL finds the dumps; by default comments"
    },
    "sql": {"help": "the query, which can use every field of every line"},
    "expected": {
        "nargs": "+",
        "metavar": "FIELD",
        "help": "fields that the SQL may use even if no line has them",
    },
    "buckets": {"help": "a folder that `bucket-matrices` made from the same data"},
    "exact": {
        "action": "store_true",
        "help": "compute dense products without rounding errors, which takes longer",
    },
    "count": {
        "type": int,
        "help": "the number of buckets; by default that of the shuffle partitions",
    },
    "pattern": {
        "help": "read only the dumps whose names match, such as 'comments_2015-0*'"
    },
    "output": {"help": "folder for the result tables"},
    "month": {
        "type": lambda text: date.fromisoformat(f"{text}-01"),
        "metavar": "YYYY-MM",
    },
    "zone": {
        "help": "the time zone whose months count, such as America/New_York; by default UTC"
    },
    "schema": {
        "help": "the fields to read, such as 'id string, media struct<width: long>'; by default all, as text"
    },
    "dropped": {
        "nargs": "*",
        "metavar": "FIELD",
        "help": "the hourly fields to leave out; by default icon",
    },
    "days": {"type": date.fromisoformat, "nargs": "+", "metavar": "YYYY-MM-DD"},
    "stop_words": {
        "help": "Parquet table with a column `word`; by default a built-in English list"
    },
    "min_count": {
        "type": int,
        "help": "how often a word must occur to be in the day's cloud",
    },
    "count_copies": {
        "action": "store_true",
        "help": "count a text as often as it was posted, not once a day",
    },
    "left": {"type": int, "help": "the matrix_id of the left operand"},
    "right": {"type": int, "help": "the matrix_id of the right operand"},
    "lookups": {"help": "folder with saved place lookups, named CITY.json"},
    "responses": {"help": "folder with saved forecast responses"},
    "city": {"help": "the city exactly as it was looked up; by default all"},
    "metrics": {
        "choices": METRICS,
        "nargs": "*",
        "help": "the measures besides temperature",
    },
    "job": {"choices": LIVE_JOBS},
    "inboxes": {
        "nargs": "+",
        "help": "the folder to follow; for matches, those of lookups and responses",
    },
    "every": {
        "help": "an interval such as '1 minute'; by default, take in what has arrived and stop"
    },
}


def run_query(
    spark: SparkSession, name: str, data: str, output: str | None = None
) -> DataFrame:
    """Run a predefined query, and write its result if an output directory is given."""
    result = catalog.queries()[name](spark, data)
    return write_table(result, output, name) if output else result


def load_dumps(
    spark: SparkSession, dumps: Paths, output: str, pattern: str = "*"
) -> DataFrame:
    """Load dumps into a typed table partitioned by month, and quarantine invalid lines."""
    ingest.ingest(DumpFiles(spark, dumps, pattern).lines(), output)
    return ingest.load_summary(spark, output)


def load_typed(
    spark: SparkSession, dumps: Paths, output: str, pattern: str = "*"
) -> DataFrame:
    """Load all fields of the dumps, using a schema inferred from every line."""
    return exploration.load_typed(
        DumpFiles(spark, dumps, pattern), output
    ).fields.orderBy("field_path")


def add_typed(
    spark: SparkSession, dumps: Paths, output: str, pattern: str = "*"
) -> DataFrame:
    """Incrementally load new dumps into a typed table, and show the fields they add or change."""
    archive = TypedArchive(spark, output)
    batch_id = archive.add(DumpFiles(spark, dumps, pattern))
    changes = archive.changes()
    return changes.filter(changes["delivery"] == batch_id).orderBy("field_path")


def run_sql(
    spark: SparkSession,
    dumps: Paths,
    sql: str,
    output: str,
    table: str = "comments",
    expected: Sequence[str] = (),
) -> DataFrame:
    """Run a SQL query with access to every field of the dumps."""
    return exploration.run_sql(DumpFiles(spark, dumps), table, sql, output, expected)


def merge_dumps(
    spark: SparkSession, dumps: Paths, output: str, pattern: str = "*"
) -> DataFrame:
    """Upsert dumps into the comment archive, keeping the latest fetch of each comment."""
    archive = ingest.CommentArchive(spark, output)
    return (
        archive.merge(DumpFiles(spark, dumps, pattern).lines())
        .groupBy("outcome")
        .count()
    )


def export_dumps(spark: SparkSession, data: str, output: str) -> DataFrame:
    """Write the comments as monthly JSON-lines dumps."""
    return ingest.export_monthly(inputs.comments(spark, data), output)


def history(spark: SparkSession, data: str, output: str) -> DataFrame:
    """Build each comment's version history from its fetches."""
    return ingest.store_history(inputs.comments(spark, data), output)


def dump_fields(
    spark: SparkSession,
    dumps: Paths,
    output: str,
    pattern: str = "*",
    schema: str | None = None,
) -> DataFrame:
    """Extract arbitrary fields from the dumps, including nested and undeclared ones."""
    return write_table(
        parse_custom_fields(DumpFiles(spark, dumps, pattern).lines(), schema),
        output,
        "fields",
    )


def chart(
    spark: SparkSession,
    dumps: Paths,
    output: str,
    pattern: str = "*",
    zone: str | None = None,
) -> DataFrame:
    """Rank each month's most active communities."""
    return reports.build_chart_report(
        DumpFiles(spark, dumps, pattern), output, zone=zone
    ).orderBy("period", "pos")


def refresh_ranking(
    spark: SparkSession, dumps: Paths, output: str, pattern: str = "*"
) -> DataFrame:
    """Incrementally update the full monthly ranking from unprocessed dumps."""
    ranking = StoredRanking(spark, output)
    ranking.take_in(DumpFiles(spark, dumps, pattern))
    return ranking.table.read().orderBy("period", "pos")


def activity(
    spark: SparkSession,
    dumps: Paths,
    output: str,
    month: date | None = None,
    naming: str = MONTHLY_FILE_NAME_FORMAT,
) -> DataFrame:
    """Build the hourly and weekday series for all monthly dumps, or overwrite those of one month."""
    series = reports.build_activity_report(
        DumpFiles(spark, dumps), output, month, naming
    )
    return series.orderBy("period", "subset", "series", "pos")


def archive_activity(
    spark: SparkSession, dumps: Paths, output: str, month: date | None = None
) -> DataFrame:
    """Build the hourly and weekday series for all months, or overwrite one month, from dumps with any file name."""
    series = reports.archive_activity(DumpFiles(spark, dumps), output, month)
    return series.orderBy("period", "series", "day_no", "hour_no")


def words(
    spark: SparkSession,
    dumps: Paths,
    output: str,
    days: Sequence[date] = STUDY_DAYS,
    stop_words: str | None = None,
    min_count: int = CLOUD_MIN_COUNT,
    count_copies: bool = False,
) -> DataFrame:
    """Rank words by frequency for the selected days."""
    stop_words_df = _stop_words(spark, stop_words)
    ranked = reports.build_word_report(
        DumpFiles(spark, dumps), stop_words_df, output, days, min_count, count_copies
    )
    return ranked.orderBy("pos", "comment_date")


def all_reports(
    spark: SparkSession,
    data: str,
    output: str,
    month: date = reports.STUDY_MONTH,
    days: Sequence[date] = STUDY_DAYS,
) -> DataFrame:
    """Build the chart, activity and word tables; a restart skips completed tables."""
    return reports.run_reports(
        inputs.comments(spark, data),
        inputs.stop_words(spark, data),
        output,
        month,
        days,
    )


def bucket_matrices(
    spark: SparkSession, data: str, output: str, count: int | None = None
) -> DataFrame:
    """Write the sparse matrices bucketed by row, so later multiplications avoid shuffling the right operand."""
    return (
        RowBuckets.write(MatrixStore(spark, data), output, count)
        .rows.groupBy("right_id")
        .count()
    )


def multiply(
    spark: SparkSession,
    data: str,
    output: str,
    buckets: str | None = None,
    exact: bool = False,
) -> DataFrame:
    """Process the requests to multiply stored matrices."""
    store = MatrixStore(spark, data)
    requests = inputs.matrix_requests(spark, data)
    row_buckets = RowBuckets.open(store, buckets) if buckets else None
    return (
        matrices.multiply(store, requests, output, buckets=row_buckets, exact=exact)
        .outcomes.groupBy("status")
        .count()
    )


def multiply_pair(
    spark: SparkSession, data: str, left: int, right: int, output: str
) -> DataFrame:
    """Multiply two stored matrices."""
    return matrices.multiply_pair(MatrixStore(spark, data), left, right, output).shapes


def densify(spark: SparkSession, data: str, output: str) -> DataFrame:
    """Process the requests to convert sparse matrices to dense format."""
    result = matrices.densify(
        MatrixStore(spark, data), inputs.matrix_requests(spark, data), output
    )
    return result.outcomes.groupBy("status").count()


def sparsify(spark: SparkSession, data: str, output: str) -> DataFrame:
    """Write every valid dense matrix in sparse format."""
    return matrices.sparsify(MatrixStore(spark, data), output).shapes


def repair(spark: SparkSession, data: str, output: str) -> DataFrame:
    """Repair invalid sparse matrices."""
    return matrices.repair(MatrixStore(spark, data), output)


def load_responses(
    spark: SparkSession, lookups: str, responses: str, output: str
) -> DataFrame:
    """Load saved geocoding lookups and forecast responses into the tables of a data directory."""
    write_table(read_saved_forecasts(spark, responses), output, "forecast_responses")
    return forecasts.locate_cities(
        write_table(read_saved_lookups(spark, lookups), output, "geocode_responses"),
        output,
    )


def forecast(
    spark: SparkSession,
    data: str,
    output: str,
    city: str | None = None,
    metrics: Sequence[str] = tuple(METRICS),
) -> DataFrame:
    """Build the hourly forecast series for one city or all cities."""
    series = forecasts.build_series(
        inputs.read_lookups(spark, data),
        inputs.read_responses(spark, data),
        output,
        city,
        metrics,
    )
    return series.orderBy("city", "forecast_time", "metric")


def nearest_forecast(spark: SparkSession, data: str, output: str) -> DataFrame:
    """Find the nearest saved forecast to every city."""
    nearest = nearest_forecasts(
        inputs.read_lookups(spark, data), inputs.read_responses(spark, data)
    )
    return write_table(nearest, output, "nearest_forecasts")


def forecast_fields(
    spark: SparkSession, data: str, output: str, dropped: Sequence[str] = DROPPED_FIELDS
) -> DataFrame:
    """List every hourly field of every forecast response, including undeclared ones."""
    return write_table(
        explode_all_fields(inputs.read_responses(spark, data), dropped),
        output,
        "hourly_fields",
    )


def forecast_reports(
    spark: SparkSession, lookups: str, responses: str, output: str
) -> DataFrame:
    """Build each city's hourly forecasts and series from saved API responses; a restart skips completed tables."""
    return forecasts.run_reports(spark, lookups, responses, output).orderBy("city")


def merge_forecasts(spark: SparkSession, data: str, output: str) -> DataFrame:
    """Upsert a batch of responses, keeping the latest forecast for each location and hour."""
    return (
        forecasts.ForecastArchive(spark, output)
        .merge(inputs.read_responses(spark, data))
        .groupBy("outcome")
        .count()
    )


def follow(
    spark: SparkSession,
    job: str,
    inboxes: Sequence[str],
    output: str,
    every: str | None = None,
    stop_words: str | None = None,
) -> DataFrame:
    """Run a streaming job that updates a table as Parquet files arrive in the input directories."""
    streams = [
        read_parquet_stream(spark, input_dir, spark.read.parquet(input_dir).schema)
        for input_dir in inboxes
    ]
    job_kwargs = (
        {"stop_words": _stop_words(spark, stop_words)} if job == "daily-words" else {}
    )
    streaming_job = LIVE_JOBS[job](spark, output, **job_kwargs)
    streaming_job.start(*streams, every=every).awaitTermination()
    return streaming_job.result.read()


def _stop_words(spark: SparkSession, path: str | None) -> DataFrame:
    return spark.read.parquet(path) if path else default_stop_words(spark)


COMMANDS: dict[str, Callable[..., DataFrame]] = {
    "query": run_query,
    "load-dumps": load_dumps,
    "load-typed": load_typed,
    "add-typed": add_typed,
    "sql": run_sql,
    "merge-dumps": merge_dumps,
    "export-dumps": export_dumps,
    "history": history,
    "dump-fields": dump_fields,
    "chart": chart,
    "refresh-ranking": refresh_ranking,
    "activity": activity,
    "archive-activity": archive_activity,
    "words": words,
    "reports": all_reports,
    "bucket-matrices": bucket_matrices,
    "multiply": multiply,
    "multiply-pair": multiply_pair,
    "densify": densify,
    "sparsify": sparsify,
    "repair": repair,
    "load-responses": load_responses,
    "forecast": forecast,
    "nearest-forecast": nearest_forecast,
    "forecast-fields": forecast_fields,
    "forecast-reports": forecast_reports,
    "merge-forecasts": merge_forecasts,
    "follow": follow,
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyworks", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="Print the ready-made queries.")
    for name, command in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        for parameter in list(inspect.signature(command).parameters.values())[1:]:
            flag = f"--{parameter.name.replace('_', '-')}"
            is_required = parameter.default is parameter.empty
            subparser.add_argument(
                flag,
                required=is_required,
                default=argparse.SUPPRESS,
                **OPTIONS[parameter.name],
            )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command and show the first rows of its result."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    if command == "list":
        for name, query in catalog.queries().items():
            print(f"{name:28} {query.__doc__}")
        return
    spark = spark or build_session()
    with scratch_scope(spark):
        COMMANDS[command](spark, **options).show(25)
