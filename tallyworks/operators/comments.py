"""Shared filters and derived columns for a comment's timestamp, community, author and gilded status."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions import times
from tallyworks.operators.ordering import get_latest_records

DELETED_AUTHOR = "[deleted]"

# Tags a column as the month of `created_utc`, to distinguish it from an unrelated caller-defined `period`.
_PERIOD_METADATA = {"month_of": "created_utc"}


def with_valid_epoch(comments: DataFrame) -> DataFrame:
    """Keep comments with a valid `created_utc` and add its numeric value as `epoch`."""
    created_utc = F.col("created_utc")
    return comments.filter(times.is_epoch(created_utc)).withColumn(
        "epoch", created_utc.try_cast("long")
    )


def with_period(comments: DataFrame) -> DataFrame:
    """Add `period`, each comment's UTC month. Partitioning by it lets `filter_by_time_ranges` prune partitions."""
    period = times.month_of(times.parse_epoch(F.col("created_utc")))
    return comments.withColumn("period", period).withMetadata(
        "period", _PERIOD_METADATA
    )


def filter_by_time_ranges(
    comments: DataFrame, time_ranges: Iterable[tuple[int, int]]
) -> DataFrame:
    """Keep comments within any of the inclusive (start, end) ranges of epoch seconds, and add `epoch`."""
    created_utc = F.col("created_utc")
    time_filter = F.lit(False)
    partition_filter = F.lit(False)
    period_col = next(
        (field.name for field in comments.schema if field.metadata == _PERIOD_METADATA),
        None,
    )
    for start, end in time_ranges:
        in_range = created_utc.try_cast("long").between(start, end)
        if 10**9 <= start and end < 10**10:
            # Ten-digit numbers sort the same as strings, and filtering the raw string allows predicate pushdown.
            in_range = created_utc.between(str(start), str(end)) & in_range
        time_filter |= in_range
        if period_col:
            partition_filter |= F.col(period_col).between(
                times.month_of(F.lit(start)), times.month_of(F.lit(end))
            )
    return with_valid_epoch(
        comments.filter(time_filter & partition_filter if period_col else time_filter)
    )


def filter_by_month(
    comments: DataFrame, month: date, zone: str | None = None
) -> DataFrame:
    """Keep one month's comments and add `epoch`. If `zone` is given, the month and `epoch` use its local time."""
    start, end = times.month_epoch_range(month)
    if zone is None:
        return filter_by_time_ranges(comments, [(start, end)])
    candidates = filter_by_time_ranges(
        comments, [(start - times.SECONDS_PER_DAY, end + times.SECONDS_PER_DAY)]
    )
    localised = candidates.withColumn(
        "epoch", times.to_local_epoch(F.col("epoch"), zone)
    )
    return localised.filter(F.col("epoch").between(start, end))


def with_comment_date(
    comments: DataFrame, days: Iterable[date] | None = None
) -> DataFrame:
    """Keep comments with a valid timestamp, optionally restricted to `days`, and add `comment_date`."""
    filtered = (
        with_valid_epoch(comments)
        if days is None
        else filter_by_time_ranges(comments, map(times.day_span, days))
    )
    return filtered.withColumn("comment_date", times.epoch_to_date(F.col("epoch")))


def with_community(comments: DataFrame) -> DataFrame:
    """Keep comments with a non-null `subreddit` and add its lowercase value as `community`."""
    return comments.filter(F.col("subreddit").isNotNull()).withColumn(
        "community", F.lower("subreddit")
    )


def with_community_month(comments: DataFrame, zone: str | None = None) -> DataFrame:
    """Keep comments with a valid timestamp and a community, and add `period`, the month's first day in UTC or `zone`."""
    epoch = (
        F.col("epoch") if zone is None else times.to_local_epoch(F.col("epoch"), zone)
    )
    return with_community(with_valid_epoch(comments)).withColumn(
        "period", times.month_of(epoch)
    )


def get_latest_comments(comments: DataFrame) -> DataFrame:
    """Deduplicate comments by `id`, keeping the most recently retrieved record."""
    return get_latest_records(comments, ["id"], ["retrieved_on"])


def is_gilded() -> Column:
    """Return whether a comment has exactly one award; comments with more are not counted as gilded."""
    return F.col("gilded").eqNullSafe(1)


def known_author() -> Column:
    """Return the author, or null for a deleted account."""
    return F.when(F.col("author") != DELETED_AUTHOR, F.col("author"))


def comment_count_aggs() -> list[Column]:
    """Return aggregate expressions for the total (`n`) and gilded (`n_gilded`) comment counts."""
    return [F.count("*").alias("n"), F.count_if(is_gilded()).alias("n_gilded")]
