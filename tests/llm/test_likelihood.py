import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyworks.llm import likelihood, queries
from tallyworks.llm.lattice import Lattice, Vocabulary
from tests.compare import collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    create_edge_case_documents_df,
    generate_text,
)

VOCABULARY = Vocabulary.of(
    {
        b" ka": -1.0,
        b"ka": -2.0,
        b"a": -2.5,
        b"lo": -3.0,
        b"alo": -4.0,
        "é".encode(): -9.0,
    }
)


def enumerate_segmentations(word_bytes):
    """Return every segmentation of the bytes as a list of vocabulary piece IDs."""
    if not word_bytes:
        return [[]]
    prefixes = [
        (piece_id, piece)
        for piece_id, piece in enumerate(VOCABULARY.pieces)
        if word_bytes.startswith(piece)
    ]
    return [
        [piece_id, *rest]
        for piece_id, piece in prefixes
        for rest in enumerate_segmentations(word_bytes[len(piece) :])
    ]


def plain_chance(word, log_chances=VOCABULARY.log_chances):
    return sum(
        math.exp(log_chances[path].sum())
        for path in enumerate_segmentations(b" " + word.encode())
    )


def reference_base_scores(rows, training_texts):
    def tokenize(text):
        return [*(text or "").encode().lower().split(), None]

    counts = Counter(token for text in training_texts for token in tokenize(text))
    total, expected = counts.total(), []
    for doc_id, text in rows:
        token_freqs = [counts[token] for token in tokenize(text)]
        base_score = sum(
            math.log10((count + 1) / (total + len(counts) + 1)) for count in token_freqs
        )
        expected.append(
            (doc_id, len(token_freqs), np.count_nonzero(token_freqs), total, base_score)
        )
    return [
        (*row[:-1], pytest.approx(row[-1], rel=1e-9)) for row in sort_rows(expected)
    ]


def test_lattice_sums_over_all_segmentations():
    words = ["kalo", "kakaalo", "é", "z"]
    counts = np.array([3, 1, 2, 5])
    lattice = Lattice.of(pa.array(words), VOCABULARY)
    np.testing.assert_allclose(
        np.exp(lattice.log_likelihoods(VOCABULARY.log_chances)),
        list(map(plain_chance, words)),
    )
    expected_counts = np.zeros(len(VOCABULARY.log_chances))
    for word, count in zip(words, counts):
        for path in enumerate_segmentations(b" " + word.encode()):
            np.add.at(
                expected_counts,
                path,
                count
                * math.exp(VOCABULARY.log_chances[path].sum())
                / plain_chance(word),
            )
    np.testing.assert_allclose(
        lattice.expected_uses(VOCABULARY.log_chances, counts), expected_counts
    )


def test_untrained_model_scores_with_vocabulary_prior(spark):
    model = likelihood.fit(create_documents_df(spark, []), VOCABULARY)
    prob = (
        plain_chance("kalo") ** 2
        * plain_chance("é")
        * math.exp(VOCABULARY.log_chances[-1])
    )
    scores_df = likelihood.score(
        create_documents_df(spark, [(1, " KAlo\té\n\nkalo")]), model
    )
    assert collect_sorted_rows(scores_df) == [
        (1, 4, 0, 0, 0.0, pytest.approx(math.log10(prob)))
    ]
    assert likelihood.score(create_documents_df(spark, []), model).isEmpty()


def test_adapted_scores_match_reference_expectation_maximisation(spark):
    training_texts, log_probs = [
        generate_text(1, 60),
        generate_text(2, 60),
    ], VOCABULARY.log_chances
    for _ in range(likelihood.EM_ITERATIONS):
        expected_counts = likelihood.PRIOR_PIECES * np.exp(VOCABULARY.log_chances)
        expected_counts[-1] += len(training_texts)
        for word in " ".join(training_texts).split():
            word_prob = plain_chance(word, log_probs)
            for path in enumerate_segmentations(b" " + word.encode()):
                np.add.at(
                    expected_counts, path, math.exp(log_probs[path].sum()) / word_prob
                )
        log_probs = np.log(expected_counts / expected_counts.sum())
    probs = [
        *(plain_chance(word, log_probs) for word in generate_text(3).split()),
        math.exp(log_probs[-1]),
    ]
    model = likelihood.fit(
        create_documents_df(spark, enumerate(training_texts)), VOCABULARY
    )
    actual = likelihood.score(
        create_documents_df(spark, [(3, generate_text(3))]), model
    ).first()
    assert actual.score == pytest.approx(sum(map(math.log10, probs)), rel=1e-9)


def test_adaptation_increases_held_out_likelihood(spark):
    training_df = create_documents_df(spark, [(1, generate_text(1, 5000))])
    held_out_df = create_documents_df(spark, [(2, generate_text(2))])
    before, after = (
        likelihood.score(held_out_df, likelihood.fit(training_df, VOCABULARY, n))
        .first()
        .score
        for n in (0, 2)
    )
    assert before < after < 0


@pytest.mark.usefixtures("as_if_large")
def test_edge_case_rows_with_join_lookup_for_most_words(spark, monkeypatch):
    monkeypatch.setattr(likelihood, "FREQUENT_WORD_BYTES", 300)
    docs_df = create_edge_case_documents_df(spark)
    model = likelihood.fit(docs_df.where("doc_id < 8"), VOCABULARY)
    assert 0 < len(model.frequent_words) < model.distinct_words
    actual = collect_sorted_rows(likelihood.score(docs_df, model))
    training_texts = [
        text for doc_id, text in EDGE_CASE_ROWS if doc_id is not None and doc_id < 8
    ]
    assert [row[:-1] for row in actual] == reference_base_scores(
        set(EDGE_CASE_ROWS), training_texts
    )
    assert all(-math.inf < row[-1] < 0 for row in actual)


def test_sample_data_scores_match_reference_and_reflect_quality(spark, medium_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{medium_dir}/documents.parquet").to_pylist()
    ]
    training_texts = [
        text for doc_id, text in rows if zlib.crc32(str(doc_id).encode()) % 7 != 2
    ]
    scores_pdf = (
        queries.document_likelihoods(spark, medium_dir).toPandas().sort_values("doc_id")
    )
    assert list(
        scores_pdf.drop(columns=["held_out", "score"]).itertuples(index=False)
    ) == reference_base_scores(rows, training_texts)
    labelled_pdf = scores_pdf[scores_pdf.held_out].merge(
        pq.read_table(f"{medium_dir}/labels.parquet").to_pandas()
    )
    low_quality_median, high_quality_median = (
        (labelled_pdf.score / labelled_pdf.n_tokens)
        .groupby(labelled_pdf.quality)
        .median()
    )
    assert low_quality_median < high_quality_median
