import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyworks.llm import bloom, lexical_search, presence_masks
from tallyworks.llm.arrays import sizes_to_offsets
from tallyworks.llm.presence_masks import TermBitmaps
from tests.compare import collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    create_edge_case_documents_df,
    generate_text,
)


def reference_term_counts(text):
    return Counter(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def reference_bm25_search(docs, queries, k=10, k1=8, b=90):
    docs = [
        (doc_id, terms)
        for doc_id, text in docs
        if (terms := reference_term_counts(text))
    ]
    total_terms = sum(terms.total() for _, terms in docs)
    doc_freqs = Counter(term for _, terms in docs for term in terms)
    idf = {
        term: math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * n + 1)))
        for term, n in doc_freqs.items()
    }
    rows = []
    for item_id, text in set(queries):
        query_terms, hits = reference_term_counts(text), []
        for doc_id, terms in docs:
            norm = 100 - b + b * terms.total() * len(docs) // total_terms
            matched_terms = query_terms.keys() & terms.keys()
            score = sum(
                idf[term] * (10**9 * terms[term] // (1000 * terms[term] + k1 * norm))
                for term in matched_terms
            )
            hits += [(-score, doc_id is None, doc_id or 0, doc_id)] * (score > 0)
        rows += [
            (item_id, rank, row[-1], -row[0])
            for rank, row in enumerate(sorted(hits)[:k], 1)
        ]
    return sort_rows(rows)


def create_queries_df(spark, queries):
    return (
        create_documents_df(spark, queries)
        .withColumnRenamed("doc_id", "item_id")
        .withColumn("terms", F.lit("own"))
    )


def build_term_bitmaps(impacts):
    terms, doc_indices = np.nonzero(impacts)
    return TermBitmaps.of(
        doc_indices,
        impacts[terms, doc_indices],
        sizes_to_offsets(np.bincount(terms)),
        impacts.shape[1],
    )


@pytest.fixture(scope="module")
def impacts():
    rng = np.random.default_rng(0)
    return rng.integers(7, 10, (150, 1000)) * (
        rng.random((150, 1000)) < np.linspace(0.02, 0.6, 150)[:, None]
    )


@pytest.mark.parametrize("term_count", [1, 3, 8, 9, 70, 150])
def test_masks_group_documents_and_bound_their_scores(impacts, monkeypatch, term_count):
    monkeypatch.setattr(presence_masks, "PAIRS_PER_STEP", 500)
    rng = np.random.default_rng(term_count)
    bitmaps = build_term_bitmaps(impacts)
    terms = rng.permutation(150)[:term_count]
    weights = rng.integers(1, 4, term_count)
    scores = weights @ impacts[terms]
    groups = bitmaps.groups(terms, weights)

    members = np.split(groups.members, groups.bounds[1:-1])
    masks = [
        {tuple(impacts[terms, member] > 0) for member in group} for group in members
    ]
    assert sorted(groups.members) == np.flatnonzero(scores).tolist()
    assert all(len(mask) == 1 for mask in masks) and len(set.union(*masks)) == len(
        masks
    )
    assert all(
        scores[group].max() <= upper_bound
        for group, upper_bound in zip(members, groups.ceilings)
    )
    assert (np.diff(groups.ceilings) <= 0).all()

    candidates, candidate_scores = bitmaps.contenders(
        terms, weights, 10, np.zeros(0, np.int64)
    )
    assert (
        sorted(candidates)
        == np.flatnonzero(scores >= max(np.sort(scores)[-10], 1)).tolist()
    )
    assert (candidate_scores == scores[candidates]).all()


def test_search_terminates_early_when_no_mask_can_reach_top_k(impacts, monkeypatch):
    scored_docs = []
    original_scores = TermBitmaps.scores
    monkeypatch.setattr(
        TermBitmaps,
        "scores",
        lambda *args: scored_docs.extend(args[-1]) or original_scores(*args),
    )
    bitmaps = build_term_bitmaps(impacts)
    terms = np.arange(0, 150, 10)
    weights = np.ones(15, np.int64)
    bitmaps.contenders(terms, weights, 10, np.full(10, 10**6))
    assert not scored_docs
    bitmaps.contenders(terms, weights, 10, np.zeros(0, np.int64))
    assert 10 <= len(scored_docs) < 200


@pytest.mark.parametrize(
    "filter_words", [bloom.MAX_WORDS, 1], ids=["roomy_filter", "full_filter"]
)
def test_search_with_ties_matches_brute_force_across_shards_and_blocks(
    spark, monkeypatch, as_if_large, filter_words
):
    monkeypatch.setattr(bloom, "MAX_WORDS", filter_words)
    monkeypatch.setattr(lexical_search, "SHARD_DOCUMENTS", 20)
    monkeypatch.setattr(lexical_search, "TERMS_PER_BLOCK", 60)
    docs = [
        (doc_id, f"everywhere {generate_text(doc_id, 1 + doc_id % 90)}")
        for doc_id in range(200)
    ]
    docs += [
        (doc_id, f"everywhere {generate_text(7, 8)}") for doc_id in range(400, 300, -1)
    ]
    queries = list(
        enumerate(
            [
                generate_text(7, 8),
                "everywhere",
                "KA, ka; Lo!",
                "unheard",
                generate_text(900, 200),
                generate_text(901, 12),
            ]
        )
    )
    result_df = lexical_search.search(
        create_documents_df(spark, docs),
        create_queries_df(spark, queries),
        7,
        lexical_search.Bm25(12, 75),
    )
    assert collect_sorted_rows(result_df) == reference_bm25_search(
        docs, queries, 7, 12, 75
    )


def test_persisted_index_ranks_across_all_current_segments(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(lexical_search, "SHARD_DOCUMENTS", 20)
    index = lexical_search.SearchIndex(spark, str(tmp_path / "index"))
    queries = list(
        enumerate(
            [
                generate_text(4, 9),
                "withdrawn",
                "42 日本語",
                generate_text(900, 30),
                None,
            ]
        )
    )
    assert index.search(create_queries_df(spark, queries)).isEmpty()
    updated_docs = [
        (doc_id, generate_text(doc_id, 1 + doc_id % 40)) for doc_id in range(100, 170)
    ]
    index.put("first", create_documents_df(spark, [(99, "withdrawn")]))
    index.put("odd", create_edge_case_documents_df(spark))
    index.put("first", create_documents_df(spark, updated_docs))
    index.put("empty", create_documents_df(spark, []))
    result_df = lexical_search.SearchIndex(spark, str(tmp_path / "index")).search(
        create_queries_df(spark, queries)
    )
    assert collect_sorted_rows(result_df) == reference_bm25_search(
        EDGE_CASE_ROWS + updated_docs, queries
    )


def test_edge_case_rows(spark):
    queries = [
        (1, None),
        (2, " - "),
        (3, generate_text(4, 9)),
        (3, generate_text(4, 9)),
        (3, "42"),
        (None, "ÜNÏ Ünï 日本語 İ"),
    ]
    queries += [(5, "X" * 20_000), (6, generate_text(7, 70_000)), (7, "twin")]
    duplicate_docs = [(None, "twin"), (12, "twin"), (-12, "twin")]
    result_df = lexical_search.search(
        create_edge_case_documents_df(spark, duplicate_docs),
        create_queries_df(spark, queries),
    )
    assert result_df.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert collect_sorted_rows(result_df) == reference_bm25_search(
        EDGE_CASE_ROWS + duplicate_docs, queries
    )
    assert collect_sorted_rows(result_df.filter("item_id = 7"), "rank", "doc_id") == [
        (1, -12),
        (2, 12),
        (3, None),
    ]


@pytest.mark.parametrize(
    "docs, items", [([], [(1, "ka")]), ([(1, "ka")], []), ([(None, None)], [(1, "ka")])]
)
def test_empty_or_null_input_returns_no_results(spark, docs, items):
    assert lexical_search.search(
        create_documents_df(spark, docs), create_queries_df(spark, items)
    ).isEmpty()
