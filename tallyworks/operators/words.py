"""Word frequencies by day and community, with burst detection and keyword extraction.

Comment bodies are deduplicated before tokenization, so a message that a bot posts a million times is
tokenized once. Word counts are partially aggregated within each task before the shuffle.
"""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.functions import text
from tallyworks.operators.comments import with_comment_date, with_community
from tallyworks.operators.joins import lookup_join
from tallyworks.operators.ordering import number_rows, top_k
from tallyworks.operators.sizing import materialize_for_join
from tallyworks.sources.workspace import materialize

HOLIDAY = date(2015, 2, 14)
COMPARISON_DAYS = (date(2015, 2, 2), date(2015, 2, 27))
STUDY_DAYS = (HOLIDAY, *COMPARISON_DAYS)
CLOUD_MIN_COUNT = 5000


def frequency_sort_order() -> list[Column]:
    return [F.desc("n"), F.asc("word")]


def count_bodies(comments: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Return the distinct non-null bodies in each group, with their occurrence count as `n`."""
    return (
        comments.filter(F.col("body").isNotNull())
        .groupBy(*groups, "body")
        .agg(F.count("*").alias("n"))
    )


def count_token_sequences(comments: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Count comments by group and normalized `tokens`, ignoring differences in case and punctuation."""
    normalized_text = F.array_join(text.tokens(F.col("body")), " ").alias("tokens")
    return (
        comments.filter(F.col("body").isNotNull())
        .groupBy(*groups, normalized_text)
        .agg(F.count("*").alias("n"))
    )


def explode_words(comments: DataFrame, *columns: Column | str) -> DataFrame:
    """Explode each body into one row per `word` occurrence, keeping the given columns."""
    return comments.select(*columns, F.explode(text.words(F.col("body"))).alias("word"))


def drop_stop_words(df: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Remove stop words with an anti join on `word`. Spark broadcasts the list if it is small enough."""
    return df.join(stop_words.select("word"), "word", "anti").select(*df.columns)


def count_words(
    texts: DataFrame, groups: Sequence[str], stop_words: DataFrame
) -> DataFrame:
    """Count the occurrences of each word per group as `n`, excluding stop words."""
    return (
        drop_stop_words(explode_words(texts, *groups), stop_words)
        .groupBy(*groups, "word")
        .agg(F.count("*").alias("n"))
    )


def word_frequencies(
    comments: DataFrame, groups: Sequence[str], stop_words: DataFrame
) -> DataFrame:
    """Deduplicate bodies within each group, then apply `count_words`."""
    return count_words(count_bodies(comments, groups), groups, stop_words)


def count_daily_words(
    comments: DataFrame,
    stop_words: DataFrame,
    days: Iterable[date] | None = None,
    count_copies: bool = False,
) -> DataFrame:
    """Count words for each of `days` (default: all). Bodies are deduplicated per day unless `count_copies` is set."""
    count_fn = count_words if count_copies else word_frequencies
    return count_fn(with_comment_date(comments, days), ["comment_date"], stop_words)


def count_community_words(comments: DataFrame, stop_words: DataFrame) -> DataFrame:
    return word_frequencies(with_community(comments), ["community"], stop_words)


def count_all_words(comments: DataFrame) -> DataFrame:
    """Count words per day, including stop words: `n` over all comments, `n_in_distinct` over distinct bodies."""
    occurrences = explode_words(
        count_bodies(with_comment_date(comments), ["comment_date"]), "comment_date", "n"
    )
    return occurrences.groupBy("comment_date", "word").agg(
        F.sum("n").alias("n"), F.count("*").alias("n_in_distinct")
    )


def rank_daily_words(
    frequencies: DataFrame, cloud_min_count: int = CLOUD_MIN_COUNT
) -> DataFrame:
    """Add each word's daily rank as `pos`, and an `in_cloud` flag for words that meet the word cloud threshold."""
    ranked = number_rows(frequencies, ["comment_date"], frequency_sort_order())
    return ranked.withColumn("in_cloud", F.col("n") >= cloud_min_count)


def cloud_words(frequencies: DataFrame, min_count: int = CLOUD_MIN_COUNT) -> DataFrame:
    return frequencies.filter(F.col("n") >= min_count).select(
        "comment_date", "word", "n"
    )


def compute_day_word_contrast(
    comments: DataFrame,
    stop_words: DataFrame,
    holiday: date = HOLIDAY,
    baseline_days: Sequence[date] = COMPARISON_DAYS,
) -> DataFrame:
    """Compute the `log_ratio` of each word's relative frequency on the holiday to that on the baseline days.

    Add-one smoothing keeps the ratio finite for words missing from either side.
    """
    n_on_holiday = F.when(F.col("comment_date") == holiday, F.col("n")).otherwise(0)
    counts = materialize(
        count_daily_words(comments, stop_words, [holiday, *baseline_days])
        .groupBy("word")
        .agg(
            F.sum(n_on_holiday).alias("n_holiday"),
            F.sum(F.col("n") - n_on_holiday).alias("n_baseline"),
        )
    )
    holiday_count = F.col("n_holiday") + 1
    baseline_count = F.col("n_baseline") + 1
    holiday_total, baseline_total = counts.agg(
        F.sum(holiday_count), F.sum(baseline_count)
    ).first()
    return counts.withColumn(
        "log_ratio",
        F.log((holiday_count / holiday_total) / (baseline_count / baseline_total)),
    )


def detect_word_bursts(
    comments: DataFrame,
    stop_words: DataFrame,
    lookback_days: int = 7,
    min_count: int = 5,
    min_lift: int = 3,
) -> DataFrame:
    """Return words whose daily relative frequency is at least `min_lift` times that in the lookback window."""
    counts = materialize(count_daily_words(comments, stop_words))
    lookback_window = Window.orderBy(F.unix_date("comment_date")).rangeBetween(
        -lookback_days, -1
    )
    # One row per day. Cast to decimal so the products below stay exact where 64-bit integers would overflow.
    daily_totals = (
        counts.groupBy("comment_date")
        .agg(F.sum("n").cast("decimal(18,0)").alias("total"))
        .withColumn("total_before", F.sum("total").over(lookback_window))
    )
    observed = F.col("n") * F.col("total_before")
    expected = (F.col("n_before") + 1) * F.col("total")
    return (
        counts.withColumn(
            "n_before",
            F.coalesce(F.sum("n").over(lookback_window.partitionBy("word")), F.lit(0)),
        )
        .filter(F.col("n") >= min_count)
        .join(F.broadcast(daily_totals), "comment_date")
        .filter(observed >= min_lift * expected)
        .select(
            "comment_date",
            "word",
            "n",
            "n_before",
            (observed.cast("double") / expected.cast("double")).alias("lift"),
        )
    )


def extract_community_keywords(
    comments: DataFrame, stop_words: DataFrame, num_keywords: int = 10
) -> DataFrame:
    """Return each community's top words by TF-IDF `weight`, treating each community as a document."""
    counts = materialize(count_community_words(comments, stop_words))
    document_frequencies = materialize_for_join(
        counts.groupBy("word").agg(F.count("*").alias("n_communities"))
    )
    total_communities = counts.agg(F.count_distinct("community")).scalar()
    tf_idf = F.col("n") * F.log(total_communities / F.col("n_communities"))
    weighted = lookup_join(counts, document_frequencies, ["word"]).withColumn(
        "weight", tf_idf
    )
    # Round so that weights differing only by floating-point error are treated as ties.
    keywords = top_k(
        weighted, ["community"], [F.round("weight", 6).desc(), "word"], num_keywords
    )
    return keywords.select("community", "pos", "word", "n", "n_communities", "weight")
