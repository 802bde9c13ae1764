"""Vocabulary similarity between days and between communities."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.joins import lookup_join
from tallyworks.operators.ordering import top_k, with_sort_key
from tallyworks.operators.pairs import generate_pairs
from tallyworks.operators.sparse_vectors import (
    find_nearest_neighbors,
    pack_vectors,
    compute_pair_cosines,
)
from tallyworks.operators.words import count_community_words, count_daily_words
from tallyworks.sources.workspace import materialize

PROBES = 400
STANDARD_ERRORS = 3
MAX_CHAMPIONS = 2048
ROUNDING_TOLERANCE = 1e-6


def compute_day_vocabulary_similarity(
    comments: DataFrame, stop_words: DataFrame
) -> DataFrame:
    """Return the number of shared words and the word-count `cosine` similarity for each pair of non-empty days."""
    counts = materialize(count_daily_words(comments, stop_words))
    day_norms = materialize(_compute_vector_norms(counts, "comment_date"))
    # Add an empty sentinel word with count 0 to every day so that days with no shared words are still paired.
    sentinel_rows = day_norms.select(
        "comment_date", F.lit("").alias("word"), F.lit(0).alias("n")
    )
    entries = lookup_join(
        counts.unionByName(sentinel_rows), day_norms, ["comment_date"]
    )
    weighted_day = F.struct(
        "comment_date", (F.col("n") / F.col("length")).alias("weight")
    )
    return (
        generate_pairs(entries, "word", weighted_day, F.lit(day_norms.count()))
        .groupBy(
            F.col("a.comment_date").alias("date_a"),
            F.col("b.comment_date").alias("date_b"),
        )
        .agg((F.count("*") - 1).alias("n_shared"), _cosine("a.weight", "b.weight"))
    )


def find_similar_communities(
    comments: DataFrame,
    stop_words: DataFrame,
    size: int = 5,
    champions: int = 32,
    quality: float = 0.92,
) -> DataFrame:
    """Return each community's `size` approximate nearest neighbors by word counts, with their exact `cosine`.

    Each word has a champion list: its top `champions` communities by count and by normalized weight. A community
    scores the candidates in its words' champion lists and reranks the best by exact cosine similarity, so the cost
    scales with the size of the word count table rather than quadratically with the number of communities.

    An exact search on a random sample of communities provides the baseline. The search is widened on that sample
    until the total cosine similarity reaches `quality` times the baseline with a margin of three standard errors,
    and only then run for all communities. Falls back to exact search if `MAX_CHAMPIONS` per word is not enough.
    """
    counts = materialize(count_community_words(comments, stop_words))
    communities = with_sort_key(
        _compute_vector_norms(counts, "community"), ["community"], "item"
    )
    shared_words = (
        counts.groupBy("word")
        .agg(F.count("*").alias("breadth"))
        .filter(F.col("breadth") > 1)
    )
    shared_words = materialize(
        shared_words.withColumn("word_no", F.monotonically_increasing_id())
    )
    entries = lookup_join(
        lookup_join(counts, communities, ["community"]), shared_words, ["word"]
    )
    weight = (F.col("n") / F.col("length")).alias("weight")
    entries = materialize(
        entries.select("item", F.col("word_no").alias("word"), "breadth", "n", weight)
    )
    vectors = pack_vectors(entries)

    def search_and_rerank(
        queries: DataFrame, index: DataFrame, n_candidates: int
    ) -> DataFrame:
        scored = compute_pair_cosines(
            find_nearest_neighbors(queries, index, n_candidates), vectors
        )
        return top_k(scored, ["item"], [F.desc("cosine"), "other"], size)

    sample_ids = [
        row.item for row in communities.orderBy(F.xxhash64("community")).take(PROBES)
    ]
    sample = entries.filter(F.col("item").isin(sample_ids))
    unsampled_fraction = 1 - len(sample_ids) / max(communities.count(), 1)
    exact_sums = _sum_cosines(find_nearest_neighbors(sample, entries, size))
    champions, n_candidates = max(champions, size + 1), 4 * size
    while True:
        index = _build_champion_lists(entries, champions)
        neighbors = materialize(search_and_rerank(sample, index, n_candidates))
        approx_sums = _sum_cosines(neighbors)
        margins = [
            approx_sums.get(item, 0) - quality * exact_sums.get(item, 0)
            for item in sample_ids
        ]
        if _is_mean_confidently_nonnegative(margins, unsampled_fraction):
            if unsampled_fraction:
                neighbors = materialize(search_and_rerank(entries, index, n_candidates))
            break
        if champions >= MAX_CHAMPIONS:
            neighbors = materialize(find_nearest_neighbors(entries, entries, size))
            break
        champions, n_candidates = min(4 * champions, MAX_CHAMPIONS), 2 * n_candidates

    names = communities.select("item", "community")
    neighbors = lookup_join(
        neighbors, names.toDF("other", "other_community"), ["other"]
    ).join(names, "item")
    return neighbors.select("community", "other_community", "pos", "cosine")


def _compute_vector_norms(counts: DataFrame, key: str) -> DataFrame:
    return counts.groupBy(key).agg(
        F.count("*").alias("n_words"), F.sqrt(F.sum(F.col("n") ** 2)).alias("length")
    )


def _cosine(weight: str, other_weight: str) -> Column:
    return F.least(F.sum(F.col(weight) * F.col(other_weight)), F.lit(1.0)).alias(
        "cosine"
    )


def _build_champion_lists(uses: DataFrame, champions: int) -> DataFrame:
    """Build a pruned inverted index of each word's top `champions` communities by weight and by count."""
    needs_pruning = F.col("breadth") > champions
    entry_cols = ["item", "word", "weight"]
    by_weight, by_count = (
        top_k(
            uses.filter(needs_pruning), ["word"], [F.desc(measure), "item"], champions
        ).select(*entry_cols)
        for measure in ("weight", "n")
    )
    return materialize(
        by_weight.union(by_count)
        .distinct()
        .union(uses.filter(~needs_pruning).select(*entry_cols))
    )


def _sum_cosines(sample_neighbors: DataFrame) -> dict[int, float]:
    return dict(sample_neighbors.groupBy("item").agg(F.sum("cosine")).collect())


def _is_mean_confidently_nonnegative(
    sample: list[float], unsampled_fraction: float
) -> bool:
    """Return whether the lower confidence bound on the population mean is nonnegative."""
    mean = sum(sample) / max(len(sample), 1)
    sum_std_error = math.sqrt(
        unsampled_fraction * sum((value - mean) ** 2 for value in sample)
    )
    return sum(sample) - STANDARD_ERRORS * sum_std_error >= -ROUNDING_TOLERANCE
