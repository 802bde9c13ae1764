"""The chart, activity and word reports."""

import warnings
from calendar import monthrange
from collections.abc import Callable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.operators import activity, charts, sketches, words
from tallyworks.operators.comments import (
    with_comment_date,
    filter_by_month,
    with_valid_epoch,
)
from tallyworks.sources import schemas
from tallyworks.sources.dumps import (
    MONTHLY_FILE_NAME_FORMAT,
    DumpFiles,
    parse_comments,
    is_in_expected_dump,
    prefilter_lines_by_date,
    parse_dump_month,
)
from tallyworks.sources.tables import write_table
from tallyworks.sources.versioned import VersionedTable

STUDY_MONTH = date(2015, 3, 1)
REPORT_FIELDS = ("subreddit", "created_utc", "gilded", "body")
ACTIVITY_FIELDS = ("created_utc", "gilded")


def build_chart_report(
    dumps: DumpFiles,
    output: str,
    size: int = charts.CHART_SIZE,
    zone: str | None = None,
) -> DataFrame:
    """Write the monthly charts, assigning comments to months in `zone` (default UTC) regardless of source dump."""
    comments = parse_comments(dumps.lines(), ["subreddit", "created_utc"])
    return write_table(
        charts.monthly_chart(comments, size, zone=zone),
        output,
        "chart",
        split_by="period",
    )


def build_activity_report(
    dumps: DumpFiles,
    output: str,
    month: date | None = None,
    naming: str = MONTHLY_FILE_NAME_FORMAT,
    needs_dumps: bool = True,
) -> DataFrame:
    """Write each monthly dump's four activity series. With `month`, read and overwrite only that month.

    `naming` is the file name format used to parse a dump's month; comments outside that month are dropped. Dumps
    that do not match the format are skipped with a warning. If there is no dump to read, FileNotFoundError is
    raised and nothing is overwritten. Setting `needs_dumps` to False disables both the warning and the error.
    """
    dump_months = {name: parse_dump_month(name, naming) for name in dumps.names()}
    selected = [
        name
        for name, dump_month in dump_months.items()
        if dump_month and (month is None or dump_month == month.replace(day=1))
    ]
    if needs_dumps and not selected:
        raise FileNotFoundError(
            f"no dump at {dumps.paths} is named {month.strftime(naming) if month else naming}"
        )
    if needs_dumps and (
        unmatched := [
            name for name, dump_month in dump_months.items() if not dump_month
        ]
    ):
        warnings.warn(
            f"{len(unmatched)} dumps, such as {unmatched[0]}, are not named {naming}",
            stacklevel=2,
        )
    comments = with_valid_epoch(
        parse_comments(dumps.lines(selected), ACTIVITY_FIELDS)
    ).filter(is_in_expected_dump(F.col("epoch"), naming))
    table = VersionedTable(dumps.spark, f"{output}/activity", "period")
    table.replace(activity.build_activity_series(comments), _month_partitions(month))
    return table.read()


def archive_activity(
    dumps: DumpFiles, output: str, month: date | None = None
) -> DataFrame:
    """Write each month's hourly and weekday series, assigning comments to months by timestamp, not dump name.

    With `month`, only that partition is overwritten. If the month has no comments, EmptyResultError is raised
    and the table is left unchanged.
    """
    if month is None:
        comments = with_valid_epoch(parse_comments(dumps.lines(), ACTIVITY_FIELDS))
    else:
        days = [
            month.replace(day=day + 1)
            for day in range(monthrange(month.year, month.month)[1])
        ]
        comments = filter_by_month(
            parse_comments(
                prefilter_lines_by_date(dumps.lines(), days), ACTIVITY_FIELDS
            ),
            month,
        )
    table = VersionedTable(dumps.spark, f"{output}/monthly_activity", "period")
    table.replace(
        activity.build_paired_series(comments),
        _month_partitions(month),
        needs_rows=month is not None,
    )
    return table.read()


def build_word_report(
    dumps: DumpFiles,
    stop_words: DataFrame,
    output: str,
    days: Sequence[date] = words.STUDY_DAYS,
    cloud_min_count: int = words.CLOUD_MIN_COUNT,
    count_duplicates: bool = False,
) -> DataFrame:
    """Write the ranked word frequencies for the given days, plus a separate table for the daily word clouds."""
    counts = words.count_daily_words(
        _read_comment_bodies(dumps, days), stop_words, days, count_duplicates
    )
    frequencies = write_table(
        words.rank_daily_words(counts, cloud_min_count),
        output,
        "words",
        split_by="comment_date",
    )
    write_table(
        words.cloud_words(frequencies, cloud_min_count),
        output,
        "cloud_words",
        split_by="comment_date",
    )
    return frequencies


def build_duplicate_body_report(
    dumps: DumpFiles, output: str, days: Sequence[date] = words.STUDY_DAYS
) -> DataFrame:
    """Write the count of each distinct comment body for the given days."""
    return write_table(
        words.count_bodies(
            with_comment_date(_read_comment_bodies(dumps, days), days), ["comment_date"]
        ),
        output,
        "body_copies",
    )


def build_wording_report(
    dumps: DumpFiles, output: str, days: Sequence[date] = words.STUDY_DAYS
) -> DataFrame:
    """Write the count of each distinct token sequence for the given days."""
    return write_table(
        words.count_token_sequences(
            with_comment_date(_read_comment_bodies(dumps, days), days), ["comment_date"]
        ),
        output,
        "wordings",
    )


def build_vocabulary_report(comments: DataFrame, output: str) -> DataFrame:
    """Write a vocabulary sketch per day, then estimate daily, monthly and total vocabulary sizes from them."""
    return sketches.estimate_vocabulary_sizes(
        write_table(
            sketches.build_daily_vocabulary_sketches(comments), output, "vocabulary"
        )
    )


def run_reports(
    comments: DataFrame,
    stop_words: DataFrame,
    output: str,
    month: date = STUDY_MONTH,
    days: Sequence[date] = words.STUDY_DAYS,
) -> DataFrame:
    """Build the chart, hourly, weekday and words tables, followed by a `summary` of their row counts and totals.

    A rerun skips tables that were already built for the same month and days. New input data requires a new
    output folder.
    """
    comments = schemas.conform_to_schema(
        comments,
        schemas.select_fields(schemas.COMMENT_FIELDS, REPORT_FIELDS),
        "comments",
    )
    stop_words = schemas.conform_to_schema(
        stop_words, {"word": schemas.STRING}, "stop words"
    )

    def build_and_summarize(
        name: str, scope: Sequence[date], build: Callable[[], DataFrame]
    ) -> DataFrame:
        table = VersionedTable(comments.sparkSession, f"{output}/{name}")
        scope = sorted(map(str, scope))
        if table.notes.get("scope") != scope:
            table.replace(build(), scope=scope)
        totals = table.read().agg(
            F.count("*").alias("n_rows"), F.zeroifnull(F.sum("n")).alias("n_total")
        )
        return totals.select(F.lit(name).alias("report"), "*")

    summaries = [
        build_and_summarize("chart", [], lambda: charts.monthly_chart(comments)),
        build_and_summarize(
            "hourly", [month], lambda: activity.compute_hourly_activity(comments, month)
        ),
        build_and_summarize(
            "weekday",
            [month],
            lambda: activity.compute_weekday_profile(comments, month),
        ),
        build_and_summarize(
            "words", days, lambda: words.count_daily_words(comments, stop_words, days)
        ),
    ]
    return write_table(reduce(DataFrame.unionByName, summaries), output, "summary")


def _read_comment_bodies(dumps: DumpFiles, days: Sequence[date]) -> DataFrame:
    return parse_comments(
        prefilter_lines_by_date(dumps.lines(), days), ["created_utc", "body"]
    )


def _month_partitions(month: date | None) -> list[str] | None:
    return [str(month.replace(day=1))] if month else None
