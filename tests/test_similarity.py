"""Test community similarity search: check shuffle size and compare tiled results with brute force."""

from itertools import product

import numpy as np
import pandas as pd
import pytest

from tallyworks.operators import similarity, sparse_vectors
from tests.compare import collect_sorted_rows


def normalize_rows(counts):
    return counts / np.linalg.norm(counts, axis=1, keepdims=True)


def test_search_avoids_shuffling_one_row_per_pair_and_word(
    spark, configure, monkeypatch, shuffled_bytes
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(similarity, "PROBES", 100)
    vocabulary = np.array(["".join(letters) for letters in product("abcd", repeat=4)])
    k = 25
    counts = np.random.default_rng(0).integers(0, 3, (150, len(vocabulary)))
    rows = [
        (str(index), " ".join(np.repeat(vocabulary, row)))
        for index, row in enumerate(counts)
    ]
    comments_df = spark.createDataFrame(rows, "subreddit string, body string")
    actual = similarity.find_similar_communities(
        comments_df, spark.sql("SELECT 'about' AS word"), size=k
    ).toPandas()

    exact_cosines = (
        normalize_rows(counts) @ normalize_rows(counts).T * (1 - np.eye(len(counts)))
    )
    np.testing.assert_allclose(
        actual.cosine,
        exact_cosines[actual.community.astype(int), actual.other_community.astype(int)],
    )
    assert (
        len(actual) == k * len(counts)
        and actual.cosine.sum() >= 0.92 * np.sort(exact_cosines)[:, -k:].sum()
    )
    num_candidate_products = 4 * k * np.count_nonzero(counts)
    assert shuffled_bytes() < 8 * num_candidate_products


def test_cosines_match_brute_force_with_small_tiles(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(sparse_vectors, "CELLS_PER_SIDE", 30)
    rng = np.random.default_rng(0)
    counts = (
        rng.random((40, 30)) * (rng.random((40, 30)) < 0.15)
        + np.eye(40, 30)
        + np.eye(40, 30, -30)
    )
    # Make one vector fully dense, and three identical to exercise tie-breaking.
    counts[0], counts[1:3] = 1 + rng.random(30), counts[3]
    normalized, (items, words) = normalize_rows(counts), counts.nonzero()
    cells_df = spark.createDataFrame(
        pd.DataFrame({"item": items, "word": words, "weight": normalized[items, words]})
    )
    exact_cosines = normalized @ normalized.T * (1 - np.eye(len(normalized)))

    top_indices = np.argsort(-exact_cosines.round(12), kind="stable")[:, :2]
    expected = [
        (item, pos + 1, other)
        for (item, pos), other in np.ndenumerate(top_indices)
        if exact_cosines[item, other] > 0
    ]
    pairs_df = sparse_vectors.find_nearest_neighbors(cells_df, cells_df, 2)
    assert collect_sorted_rows(pairs_df, "item", "pos", "other") == expected

    overlapping_pairs = [
        (int(item), int(other)) for item, other in zip(*exact_cosines.nonzero())
    ]
    pairs_df = spark.createDataFrame(overlapping_pairs, "item long, other long")
    cosines_df = sparse_vectors.compute_pair_cosines(
        pairs_df, sparse_vectors.pack_vectors(cells_df)
    )
    assert collect_sorted_rows(cosines_df) == [
        (item, other, pytest.approx(exact_cosines[item, other]))
        for item, other in overlapping_pairs
    ]


def test_communities_without_shared_words_have_no_neighbors(spark):
    rows = [("one", "roses"), ("two", "dress"), ("few", "a")]
    comments_df = spark.createDataFrame(rows, "subreddit string, body string")
    assert similarity.find_similar_communities(
        comments_df, spark.sql("SELECT 'about' AS word")
    ).isEmpty()
