"""Approximate aggregations using bounded-size sketches, which each task builds before the shuffle."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions import times
from tallyworks.operators.comments import (
    with_community_month,
    with_comment_date,
    is_gilded,
    known_author,
    with_valid_epoch,
)
from tallyworks.operators.sizing import repartition_if_small
from tallyworks.operators.words import drop_stop_words, explode_words

# HyperLogLog with 2^14 registers has a standard error of 0.8%.
REGISTER_BITS = 14
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_distinct_authors(comments: DataFrame) -> DataFrame:
    """Return the comment count and approximate distinct author count per community and month."""
    # Hash the author first because the sketch ignores empty strings.
    author_hash = F.when(known_author().isNotNull(), F.xxhash64("author"))
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(author_hash, REGISTER_BITS))
    by_community_month = with_community_month(comments).groupBy("period", "community")
    return by_community_month.agg(F.count("*").alias("n"), estimate.alias("n_authors"))


def build_daily_vocabulary_sketches(comments: DataFrame) -> DataFrame:
    """Return each day's total word count and a HyperLogLog `sketch` (at most 16 KB) of its distinct words."""
    by_day = explode_words(
        repartition_if_small(with_comment_date(comments)), "comment_date"
    ).groupBy("comment_date")
    return by_day.agg(
        F.count("*").alias("n_words"),
        F.hll_sketch_agg("word", REGISTER_BITS).alias("sketch"),
    )


def estimate_vocabulary_sizes(daily_sketches: DataFrame) -> DataFrame:
    """Estimate daily, monthly and overall vocabulary sizes by merging the daily sketches."""
    day = F.col("comment_date")
    span_starts = F.create_map(
        F.lit("day"),
        day,
        F.lit("month"),
        F.trunc(day, "month"),
        F.lit("total"),
        F.lit(None),
    )
    return (
        daily_sketches.select(
            F.explode(span_starts).alias("grain", "span_start"), "n_words", "sketch"
        )
        .groupBy("grain", "span_start")
        .agg(
            F.sum("n_words").alias("n_words"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_distinct"),
        )
    )


def frequent_words(
    comments: DataFrame, stop_words: DataFrame, share: float = 0.002
) -> DataFrame:
    """Return each month's heavy hitters: all words with at least `share` of occurrences, and none below half of that.

    A frequent-items sketch tracking m words has an error of at most 3.5/m of the total count. The sketch is sized
    to keep the error within 0.25 * `share`, and results are filtered at 0.75 * `share`.
    """
    period = times.month_of(F.col("epoch")).alias("period")
    top_words = F.call_function(
        "approx_top_k",
        F.col("word"),
        F.lit(math.ceil(2 / share)),
        F.lit(math.ceil(14 / share)),
    )
    return (
        drop_stop_words(
            explode_words(repartition_if_small(with_valid_epoch(comments)), period),
            stop_words,
        )
        .groupBy("period")
        .agg(top_words.alias("leaders"), F.count("*").alias("n_total"))
        .select("period", F.inline("leaders").alias("word", "n_estimate"), "n_total")
        .filter(F.col("n_estimate") >= 0.75 * share * F.col("n_total"))
    )


def estimate_gilded_quantiles(comments: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate score and length quantiles by month and gilded status, with a relative rank error of 1/`accuracy`."""
    measures = with_valid_epoch(comments).select(
        times.month_of(F.col("epoch")).alias("period"),
        is_gilded().alias("is_gilded"),
        "score",
        F.length("body").cast("long").alias("length"),
    )
    quantiles = F.percentile_approx("value", list(QUANTILES.values()), accuracy)
    return (
        measures.unpivot(
            ["period", "is_gilded"], ["score", "length"], "measure", "value"
        )
        .filter(F.col("value").isNotNull())
        .groupBy("period", "is_gilded", "measure")
        .agg(
            F.count("*").alias("n"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )
