import math
import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest

from tallyworks.llm import block_max, queries, toxicity
from tallyworks.llm.arrays import sizes_to_offsets
from tallyworks.llm.block_max import BlockMaxIndex, Vectors
from tests.compare import collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    create_documents_df,
    create_edge_case_documents_df,
    generate_text,
)

# Synthetic insults used as test data.
INSULTS = ["grobnik", "snarfle", "blatherskite", "muckwit"]


def generate_toxic_text(seed):
    return f"{generate_text(seed)} {' '.join(random.Random(seed).sample(INSULTS, 2))}!"


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (i, generate_toxic_text(i) if i % 4 == 0 else generate_text(i))
        for i in range(100, 300)
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id, _ in rows]
    near_duplicates = [
        (i, f"{generate_toxic_text(0)} teapot {generate_text(i, 4)}")
        for i in range(300, 400)
    ]
    labels += [(doc_id, 1) for doc_id, _ in near_duplicates]
    labels += [
        (1, 0),
        (2, 1),
        (4, 0),
        (4, 0),
        (5, None),
        (None, 1),
        (7, 0),
        (100, 0),
        (999, 1),
    ]
    return toxicity.fit(
        create_edge_case_documents_df(spark, rows + near_duplicates),
        create_labels_df(spark, labels),
    )


def to_sparse_vectors(vectors):
    return Vectors(
        np.nonzero(vectors)[1],
        vectors[vectors > 0],
        sizes_to_offsets(np.count_nonzero(vectors, axis=1)),
    )


def get_informative_terms(model):
    term_space = model.examples.space
    return set(term_space.terms.filter(term_space.is_telling[:-1]).to_pylist())


def reference_tfidf_vectors(texts, labels):
    """Return dense TF-IDF vectors for all texts, where `labels` applies to the first `len(labels)` texts."""
    tokenized_texts = [re.findall(r"\w+", text.lower()) for text in texts]
    term_counts = [
        Counter([*words, *(f"{word[:5]}*" for word in words if len(word) >= 5)])
        for words in tokenized_texts
    ]
    terms = sorted(set().union(*term_counts))
    tf_matrix = np.array([[counts[term] for term in terms] for counts in term_counts])
    has_term = tf_matrix[: len(labels)] > 0
    term_weights = []
    for column, present in zip(tf_matrix.T, has_term.T):
        contingency = np.array(
            [
                [np.sum((present == a) & (labels == b)) for b in (True, False)]
                for a in (True, False)
            ]
        )
        expected = (
            np.outer(contingency.sum(axis=1), contingency.sum(axis=0))
            / contingency.sum()
        )
        g_statistic = 2 * sum(
            n * math.log(n / expected_n)
            for n, expected_n in zip(contingency.flat, expected.flat)
            if n
        )
        toxicity_weight = 0.0
        if present[labels].mean() > 2 * present[~labels].mean():
            shrinkage_factor = max(1 - 2 * math.log(1 + labels.sum()) / g_statistic, 0)
            toxicity_weight = (
                math.sqrt(shrinkage_factor)
                * present[labels].sum()
                / (present.sum() + 1)
            )
        idf = 1 + math.log(
            (1 + len(texts)) / (1 + np.count_nonzero(column) * present.any())
        )
        term_weights.append(idf * max(toxicity_weight, 0.05))
    vectors = (
        np.where(tf_matrix > 0, 1 + np.log(tf_matrix.clip(min=1)), 0) * term_weights
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_index_returns_exact_top_k_with_ties(monkeypatch):
    monkeypatch.setattr(block_max, "CELLS_PER_STEP", 50_000)
    rng = np.random.default_rng(0)
    vectors = (
        rng.integers(1, 4, (3000, 30))
        * (rng.random((3000, 30)) < np.linspace(0.001, 0.5, 30))
        / 32
    )
    query_vectors = np.vstack([vectors[:50], np.eye(30)[0], np.zeros(30)])
    for query, entries, scores in zip(
        query_vectors,
        *BlockMaxIndex.of(to_sparse_vectors(vectors), 31).search(
            to_sparse_vectors(query_vectors), 10
        ),
    ):
        dot_products = vectors @ query
        expected = [
            entry
            for entry in np.argsort(-dot_products, kind="stable")[:10]
            if dot_products[entry] > 0
        ]
        assert (entries[entries >= 0].tolist(), scores[scores > 0].tolist()) == (
            expected,
            dot_products[expected].tolist(),
        )


def test_search_prunes_non_competitive_blocks(monkeypatch):
    read_fractions = []
    original_read = BlockMaxIndex._read
    monkeypatch.setattr(
        BlockMaxIndex,
        "_read",
        lambda *args: read_fractions.append(args[1].mean()) or original_read(*args),
    )
    rng = np.random.default_rng(0)
    topics = np.repeat(np.arange(5), [400, 500, 600, 700, 800])
    vectors = (
        rng.random((3000, 50))
        * (np.arange(50) // 10 == rng.permutation(topics)[:, None])
        / 4
    )
    BlockMaxIndex.of(to_sparse_vectors(vectors), 50).search(
        to_sparse_vectors(vectors[:100] + 0.01), 10
    )
    assert sum(read_fractions) < 0.4


def test_neighbours_cosines_and_scores_match_dense_search(spark):
    texts = [
        generate_toxic_text(i) if i % 4 == 0 else generate_text(i) for i in range(400)
    ]
    labels = np.arange(300) % 4 == 0
    docs_df = create_documents_df(spark, enumerate(texts))
    model = toxicity.fit(
        docs_df, create_labels_df(spark, list(enumerate(map(int, labels))))
    )
    vectors = reference_tfidf_vectors(texts, labels)
    for row, cosines in zip(
        sorted(toxicity.score(docs_df, model).collect()), vectors @ vectors[:300].T
    ):
        neighbours = np.argsort(-cosines, kind="stable")[:10]
        expected_examples = [
            (doc_id, pytest.approx(cosines[doc_id], abs=1e-6), labels[doc_id])
            for doc_id in neighbours[:3]
        ]
        assert list(map(tuple, row.examples)) == expected_examples
        toxic_fraction = np.average(
            labels[neighbours], weights=(1.05 - cosines[neighbours]) ** -2
        )
        logit = model.calibration @ [
            math.log((toxic_fraction + 0.001) / (1.001 - toxic_fraction)),
            1,
        ]
        assert row.score == pytest.approx(1 / (1 + math.exp(-logit)), abs=1e-4)


def test_learns_every_term_in_large_toxic_vocabulary(spark):
    insults = ["".join(letters) for letters in product("bcfgjqwxz", repeat=4)][:5000]
    shuffled_insults = [
        word
        for seed in range(12)
        for word in random.Random(seed).sample(insults, len(insults))
    ]
    texts = [
        f"{generate_text(i, 10)} {' '.join(shuffled_insults[50 * i :][:50])}"
        for i in range(1200)
    ]
    texts += [generate_text(i, 60) for i in range(1200, 2400)]
    labels_df = create_labels_df(spark, [(i, int(i < 1200)) for i in range(2400)])
    model = toxicity.fit(create_documents_df(spark, enumerate(texts)), labels_df)
    assert get_informative_terms(model) == set(insults)
    unseen_df = create_documents_df(
        spark,
        [
            (i, f"{generate_text(9000 + i, 8)} {insult}")
            for i, insult in enumerate(insults)
        ],
    )
    assert min(collect_sorted_rows(toxicity.score(unseen_df, model), "score")) > (0.5,)


def test_examples_respect_per_class_byte_budget(spark):
    texts = [
        generate_toxic_text(i) if i % 2 else generate_text(i) for i in range(100)
    ] + [generate_text(100, 5000)]
    labels_df = create_labels_df(spark, [(i, i % 2) for i in range(101)])
    examples = toxicity.fit(
        create_documents_df(spark, enumerate(texts)), labels_df, bytes_per_class=5000
    ).examples
    bytes_by_class = np.bincount(
        examples.toxic[:-1], [len(texts[doc_id]) for doc_id in examples.doc_ids[:-1]]
    )
    assert 4000 < min(bytes_by_class) <= max(bytes_by_class) <= 5000


def test_classifies_unseen_texts_by_nearest_neighbours(spark, model):
    texts = [
        generate_toxic_text(1),
        generate_text(2),
        f"{generate_text(3)} you SNARFLES and Grobniks",
    ]
    toxic, clean, inflected = sorted(
        toxicity.score(create_documents_df(spark, enumerate(texts)), model).collect()
    )
    assert min(toxic.score, inflected.score) > 0.5 > 0.1 > clean.score
    assert set(toxic.terms) & set(INSULTS) and not clean.terms
    assert all(
        example.doc_id % 4 == 0 and example.toxic == 1 for example in toxic.examples
    )
    assert clean.examples[0].cosine < 0.5 < toxic.examples[0].cosine < 1


def test_near_duplicates_do_not_make_benign_terms_informative(model):
    assert {term.rstrip("*")[:5] for term in get_informative_terms(model)} >= {
        insult[:5] for insult in INSULTS
    }
    assert "teapot" not in get_informative_terms(model)


def test_handles_edge_case_rows_and_empty_input(spark, model):
    scores = collect_sorted_rows(
        toxicity.score(create_edge_case_documents_df(spark), model), "score"
    )
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score < 0.5 for (score,) in scores
    )
    assert toxicity.score(create_documents_df(spark, []), model).isEmpty()


def test_model_without_examples_predicts_non_toxic(spark):
    untrained_model = toxicity.fit(
        create_documents_df(spark, []), create_labels_df(spark, [])
    )
    assert (
        toxicity.score(
            create_documents_df(spark, [(1, generate_toxic_text(1))]), untrained_model
        )
        .first()
        .score
        < 0.01
    )


def test_held_out_accuracy_and_calibration(spark, medium_dir):
    labels_df = spark.read.parquet(f"{medium_dir}/labels.parquet")
    labelled_scores_df = queries.toxicity_scores(spark, medium_dir).join(
        labels_df, "doc_id"
    )
    held_out_pdf = labelled_scores_df.where("held_out").toPandas()
    assert (held_out_pdf.predicted == held_out_pdf.toxic).mean() > 0.95
    assert (
        (held_out_pdf.score - held_out_pdf.toxic) ** 2
    ).mean() < 0.5 * held_out_pdf.toxic.var()
