"""Sessionization of comments by author."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.functions import times
from tallyworks.operators.comments import known_author, with_valid_epoch
from tallyworks.operators.joins import lookup_join
from tallyworks.operators.sizing import materialize_for_join

SESSION_GAP_SECONDS = 1800


def get_author_events(comments: DataFrame) -> DataFrame:
    """Return the author, epoch, ID and community of each comment with a known author and a valid timestamp."""
    valid_comments = with_valid_epoch(comments).filter(known_author().isNotNull())
    return valid_comments.select(
        "author", "epoch", "id", F.lower("subreddit").alias("community")
    )


def sessionize(events: DataFrame, gap: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Group each author's events into sessions and count the distinct comments and communities in each.

    A session ends after more than `gap` seconds of inactivity, so events in the same `gap`-second time bucket
    always share a session. The window therefore runs over an author's buckets, whose count is bounded by the
    time range, rather than over raw events, of which a bot may have billions.
    """
    events = events.withColumn("slot", times.floor_div(F.col("epoch"), gap))
    author_window = Window.partitionBy("author").orderBy("slot")
    continuation_slots = (
        events.groupBy("author", "slot")
        .agg(F.min("epoch").alias("first"), F.max("epoch").alias("last"))
        .withColumn(
            "opens",
            F.coalesce(
                F.col("first") - F.lag("last").over(author_window) > gap, F.lit(True)
            ),
        )
        .withColumn(
            "opening_slot",
            F.max(F.when(F.col("opens"), F.col("slot"))).over(author_window),
        )
        .filter(~F.col("opens"))
        .select("author", "slot", "opening_slot")
    )
    return (
        lookup_join(
            events, materialize_for_join(continuation_slots), ["author", "slot"], "left"
        )
        .groupBy("author", F.coalesce("opening_slot", "slot").alias("session"))
        .agg(
            F.timestamp_seconds(F.min("epoch")).alias("started_at"),
            F.timestamp_seconds(F.max("epoch")).alias("ended_at"),
            F.count_distinct("id").alias("n"),
            F.count_distinct("community").alias("n_communities"),
        )
        .drop("session")
    )
