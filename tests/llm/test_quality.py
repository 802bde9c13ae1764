import math
import random

import numpy as np
import pyarrow as pa
import pytest

from tallyworks.llm import quality, queries, weak_labels
from tallyworks.llm.quality_signals import Signals
from tallyworks.llm.weak_labels import ABSTAIN, BAD, GOOD, LabelModel
from tests.compare import collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    create_documents_df,
    create_edge_case_documents_df,
    generate_text,
)


def generate_corrupted_text(seed):
    """Generate test text with one of four deliberate corruptions, selected by the seed."""
    words = generate_text(seed).split()
    variants = (
        " | ".join(words),
        "!! ".join(words).upper(),
        "### ".join(words),
        " ".join(words[:2] * 40),
    )
    return variants[seed % 4]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (i, generate_corrupted_text(i) if i % 5 == 0 else generate_text(i))
        for i in range(100, 400)
    ]
    return quality.fit(
        create_edge_case_documents_df(
            spark, rows + [(999, generate_corrupted_text(1))] * 400
        ),
        examples_per_class=100,
    )


def test_label_model_recovers_accuracies_and_outperforms_majority_vote():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.6, 0.6, 0.55])
    is_good = rng.random(50_000) < 0.7
    votes = np.where(
        (rng.random((len(is_good), 5)) < accuracies) == is_good[:, None], GOOD, BAD
    )
    votes[rng.random(votes.shape) < 0.2] = ABSTAIN
    label_model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert label_model.accuracies() == pytest.approx(accuracies, abs=0.02)
    assert (
        np.mean((label_model.posterior(votes) >= 0.5) == is_good)
        > np.mean((votes.mean(axis=1) >= ABSTAIN) == is_good) + 0.03
    )


def reference_posteriors(votes):
    """Compute posteriors by expectation-maximisation, looping over each labeller and document."""
    responsibilities = [(0.0, 0.0)] * len(votes)
    for _ in range(30):
        class_counts, likelihood_ratios = (
            weak_labels.CLASS_PRIOR_COUNTS + np.sum(responsibilities, axis=0),
            [],
        )
        for labeller_votes in zip(*votes):
            vote_counts = weak_labels.VOTE_PRIOR_COUNTS.copy()
            for vote, responsibility in zip(labeller_votes, responsibilities):
                vote_counts[:, vote] += responsibility
            p_given_bad, p_given_good = (
                row / (row[BAD] + row[GOOD]) for row in vote_counts
            )
            likelihood_ratios.append(
                {
                    BAD: p_given_good[BAD] / p_given_bad[BAD],
                    ABSTAIN: 1.0,
                    GOOD: p_given_good[GOOD] / p_given_bad[GOOD],
                }
            )
        odds = [
            class_counts[1]
            / class_counts[0]
            * math.prod(ratio[vote] for ratio, vote in zip(likelihood_ratios, row))
            for row in votes
        ]
        responsibilities = [(1 / (1 + value), value / (1 + value)) for value in odds]
    return np.array(responsibilities)[:, 1]


def test_weak_labels_and_scores_match_reference(spark, monkeypatch):
    monkeypatch.setattr(quality, "SPOILERS", ())
    texts = [
        f"{generate_text(i)} {generate_corrupted_text(i)[: 12 * (i % 60)]}"
        for i in range(150)
    ]
    signals = [Signals.of(pa.array([text])) for text in texts]
    targets = reference_posteriors([doc_signals.votes[0] for doc_signals in signals])
    features = np.array([[*doc_signals.features[0], 1] for doc_signals in signals])
    gram = features @ features.T
    duals = np.zeros(len(texts))
    for _ in range(30_000):
        duals -= 0.02 * (
            1 / (1 + np.exp(-gram @ duals)) - targets + quality.RIDGE * duals
        )

    docs_df = create_documents_df(spark, enumerate(texts + texts[:40]))
    actual = np.array(
        collect_sorted_rows(quality.score(docs_df, quality.fit(docs_df)))[: len(texts)]
    )
    np.testing.assert_allclose(actual[:, 3], targets, atol=1e-4)
    np.testing.assert_allclose(actual[:, 1], 1 / (1 + np.exp(-gram @ duals)), atol=2e-3)


def test_classifies_out_of_distribution_junk_and_scripts(spark, model):
    # All of these texts are synthetic test data.
    rng = random.Random(0)
    low_quality_texts = [
        "Buy cheap watches now at our online store with free shipping for you\n" * 300,
        " ".join(
            "".join(rng.choices("bcdfghjklmnpqrstvwxz", k=rng.randint(3, 9)))
            for _ in range(200)
        ),
        "x" * 20_000,
        " ".join(str(rng.randrange(10**5)) for _ in range(200)),
    ]
    high_quality_texts = [
        "今天天气很好，我们一起去公园散步，看到了很多漂亮的花。",
        "วันนี้อากาศดีมากพวกเราจึงไปเดินเล่นที่สวนสาธารณะด้วยกัน",
        "Сегодня хорошая погода, и мы пошли гулять в парк, где увидели много цветов.",
        "The committee met on Tuesday to discuss the budget, and agreed to publish its findings next month.",
    ]
    predictions = collect_sorted_rows(
        quality.score(
            create_documents_df(
                spark, enumerate(low_quality_texts + high_quality_texts)
            ),
            model,
        ),
        "doc_id",
        "keep",
    )
    assert [keep for _, keep in predictions] == [False] * len(low_quality_texts) + [
        True
    ] * len(high_quality_texts)


def test_min_score_threshold_is_inclusive(spark, model):
    docs_df = create_documents_df(spark, [(1, generate_text(1))])
    doc_score = quality.score(docs_df, model).first().score
    assert [
        quality.drop_low_quality(docs_df, model, min_score).count()
        for min_score in (doc_score, math.nextafter(doc_score, 1))
    ] == [1, 0]


def test_rejects_unseen_junk_and_keeps_unseen_prose(spark, model):
    rows = [
        (i, generate_corrupted_text(i) if i < 20 else generate_text(i))
        for i in range(60)
    ]
    assert collect_sorted_rows(
        quality.score(create_documents_df(spark, rows), model), "doc_id", "keep"
    ) == [(i, i >= 20) for i in range(60)]
    assert min(model.labeller_accuracies().values()) > 0.5


def test_handles_edge_case_rows(spark, model):
    docs_df = create_edge_case_documents_df(spark, [(11, generate_corrupted_text(11))])
    scores_df = quality.score(docs_df, model)
    assert scores_df.count() == len(EDGE_CASE_ROWS) + 1
    assert collect_sorted_rows(scores_df.where("score = 0"), "doc_id") == [
        (1,),
        (2,),
        (3,),
    ]
    filtered_df = quality.drop_low_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    retained_ids = collect_sorted_rows(filtered_df, "doc_id")
    assert retained_ids == collect_sorted_rows(scores_df.where("keep"), "doc_id")
    assert [row for row in retained_ids if row[0] not in (8, 9, -10)] == [
        (None,),
        (None,),
        (4,),
        (4,),
        (5,),
        (5,),
        (7,),
    ]


def test_keeps_all_documents_in_clean_corpus(spark):
    docs_df = create_documents_df(
        spark, [(i, generate_text(i, 1 + i)) for i in range(200)]
    )
    assert quality.drop_low_quality(docs_df, quality.fit(docs_df)).count() == 200


def test_handles_empty_input(spark):
    docs_df = create_documents_df(spark, [])
    assert quality.score(docs_df, quality.fit(docs_df)).isEmpty()


def test_accuracy_against_unseen_ground_truth(spark, medium_dir):
    labelled_scores_df = queries.quality_scores(spark, medium_dir).join(
        spark.read.parquet(f"{medium_dir}/labels.parquet"), "doc_id"
    )
    junk_keep_rate, clean_keep_rate = (
        labelled_scores_df.toPandas().groupby("quality").keep.mean()
    )
    assert junk_keep_rate < 0.05 and clean_keep_rate > 0.99
