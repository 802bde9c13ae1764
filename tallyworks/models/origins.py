"""Predict which community a comment was posted in from its text.

Uses multinomial naive Bayes with the model stored as a table, so it scales to any vocabulary size.
"""

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.models.periods import CUTOFF, split_by_cutoff
from tallyworks.operators import charts, words
from tallyworks.operators.comments import (
    with_community,
    get_latest_comments,
    with_valid_epoch,
)
from tallyworks.operators.joins import lookup_join
from tallyworks.sources.workspace import materialize

# Log likelihoods are summed as fixed-point integers so that summation order cannot change a prediction.
LOG_LIKELIHOOD_SCALE = 1_000_000
# Each word gets a fixed pseudocount plus a fraction of its own count, distributed across communities in
# proportion to their size. This down-weights rare words and prevents any one word from ruling out a community.
SMOOTHING_COUNT = 10
SMOOTHING_SHARE = 0.5


def predict_communities(
    comments: DataFrame, cutoff: date = CUTOFF, n_classes: int = charts.CHART_SIZE
) -> DataFrame:
    """Train on the top communities' comments before the cutoff and return a `predicted` community for their later ones."""
    examples = materialize(
        with_community(with_valid_epoch(get_latest_comments(comments))).select(
            "id", "epoch", "community", "body"
        )
    )
    train_df, test_df = split_by_cutoff(examples, cutoff)
    counts = train_df.groupBy("community").agg(F.count("*").alias("n"))
    class_counts = dict(counts.orderBy(*charts.ranking_order()).take(n_classes))
    is_top_community = F.col("community").isin(*class_counts)
    train_df = train_df.filter(is_top_community)
    test_df = test_df.filter(is_top_community)
    if not class_counts:
        return test_df.select("id", "community", F.col("community").alias("predicted"))
    return _predict(
        test_df,
        class_counts,
        materialize(_compute_word_log_likelihoods(train_df, list(class_counts))),
    )


def _compute_word_log_likelihoods(train_df: DataFrame, classes: list[str]) -> DataFrame:
    """Compute each word's log likelihood per class, up to an additive term shared by all classes."""
    texts = words.count_bodies(train_df, ["community"])
    word_counts = materialize(
        words.explode_words(texts, "community")
        .groupBy("community", "word")
        .agg(F.count("*").alias("n"))
    )
    words_per_class = dict(word_counts.groupBy("community").sum("n").collect())
    pseudocount = SMOOTHING_COUNT + SMOOTHING_SHARE * F.sum("n")
    log_likelihoods = []
    for community in classes:
        class_share = words_per_class.get(community, 1) / max(
            sum(words_per_class.values()), 1
        )
        observed_count = F.zeroifnull(
            F.sum(F.when(F.col("community") == community, F.col("n")))
        )
        log_likelihoods.append(
            (
                F.log1p(observed_count / (pseudocount * class_share))
                * LOG_LIKELIHOOD_SCALE
            ).cast("long")
        )
    return word_counts.groupBy("word").agg(F.array(*log_likelihoods).alias("evidence"))


def _predict(
    comments: DataFrame, class_counts: dict[str, int], log_likelihoods: DataFrame
) -> DataFrame:
    """Predict each comment's community. Comments with no in-vocabulary words get the majority class."""
    matched_words = lookup_join(
        words.explode_words(comments, "id", "community"), log_likelihoods, ["word"]
    ).drop("word")
    log_priors = (
        int(math.log(count) * LOG_LIKELIHOOD_SCALE) for count in class_counts.values()
    )
    class_scores = (
        log_prior + F.zeroifnull(F.sum(F.col("evidence")[index]))
        for index, log_prior in enumerate(log_priors)
    )
    best_position = F.array_position("totals", F.array_max("totals")).cast("int")
    return (
        comments.select("id", "community")
        .unionByName(matched_words, allowMissingColumns=True)
        .groupBy("id", "community")
        .agg(F.array(*class_scores).alias("totals"))
        .select(
            "id",
            "community",
            F.element_at(F.lit(list(class_counts)), best_position).alias("predicted"),
        )
    )
