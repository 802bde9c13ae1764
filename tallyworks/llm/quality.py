"""A weakly supervised quality classifier that needs no labeled data.

Heuristic labeling functions vote on every document. Spark counts the vote patterns across the corpus, and
expectation-maximization uses these counts to estimate each function's accuracy and each pattern's probability of
being good. These posterior labels train a linear classifier over hashed features, which also scores documents on
which the labeling functions abstain or disagree.

The training corpus may lack some kinds of low-quality text found in later corpora, so the training sample is
augmented with corrupted versions of a few of its texts. The label model labels them like any other text.
"""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.llm import corpus
from tallyworks.llm.arrays import (
    sizes_to_offsets,
    from_lists,
    offsets_to_segment_ids,
    to_lists,
)
from tallyworks.llm.logistic import fit_logistic, sigmoid
from tallyworks.llm.quality_signals import NUM_FEATURES, LABELING_FUNCTIONS, Signals
from tallyworks.llm.weak_labels import LabelModel
from tallyworks.sources.workspace import materialize

EXAMPLES_PER_CLASS = 8000
MIN_SCORE = 0.5
RIDGE = 0.05

# Corruption functions, which take a text's words and an arbitrary seed, and the sample fraction each is applied to.
SPOILERS = (
    lambda words, seed: "\n".join([" ".join(words[: 3 + seed % 40])] * (3 + seed % 29)),
    lambda words, seed: re.sub(
        "(?i)[aeiouy]|[^ -~]",
        lambda match: "kxzqw"[(ord(match[0]) + seed) % 5],
        " ".join(words),
    ),
    lambda words, seed: re.sub(
        r"\w", lambda match: "abc"[ord(match[0]) % (1 + seed % 3)], " ".join(words)
    ),
    lambda words, seed: "".join(words),
    lambda words, seed: " ".join(words).upper(),
    lambda words, seed: " ".join(
        str(seed % 10 ** min(len(word), 9) + index) for index, word in enumerate(words)
    ),
    lambda words, seed: " ".join(
        word + "#<>="[len(word) % 4] * (1 + seed % 3) for word in words
    ),
)
CORRUPTED_FRACTION = 0.02
MIN_CORRUPTED_TEXTS = 50

# Each row of votes is encoded as one integer, with a base-3 digit per labeling function.
_VOTE_PLACE_VALUES = 3 ** np.arange(len(LABELING_FUNCTIONS))


@dataclass(frozen=True)
class QualityModel:
    """A fitted label model and classifier. `coefficients` holds one weight per feature, followed by the intercept."""

    labels: LabelModel
    coefficients: np.ndarray

    def labeller_accuracies(self) -> dict[str, float]:
        return {
            lf.symptom: float(accuracy)
            for lf, accuracy in zip(LABELING_FUNCTIONS, self.labels.accuracies())
        }

    def scores(self, signals: Signals) -> np.ndarray:
        margins = signals.features @ self.coefficients[:-1] + self.coefficients[-1]
        return np.where(signals.word_counts > 0, sigmoid(margins), 0.0)


def fit(docs: DataFrame, examples_per_class: int = EXAMPLES_PER_CLASS) -> QualityModel:
    """Fit a quality model on the distinct non-blank texts, so that duplicates do not skew it.

    The label model uses all of them. The classifier is fitted on about `examples_per_class` likely good and as many
    likely bad texts, reweighted to the true class proportions. If there is no training text, every score is 0.5.
    """
    texts = docs.select(corpus.text()).withColumn("digest", F.xxhash64("text"))
    votes = materialize(
        corpus.map_texts(
            texts, _encode_vote_patterns, "digest long, pattern long"
        ).distinct()
    )
    # Safe to collect: the number of labeling functions limits the number of distinct patterns.
    pattern_counts = votes.groupBy("pattern").count().toArrow().sort_by("pattern")
    patterns = pattern_counts["pattern"].to_numpy()
    counts = pattern_counts["count"].to_numpy()
    label_model = LabelModel.fit(_decode_vote_patterns(patterns), counts)

    is_good = label_model.posterior(_decode_vote_patterns(patterns)) >= 0.5
    good_rate, bad_rate = (
        min(examples_per_class / max(int(counts[class_mask].sum()), 1), 1.0)
        for class_mask in (is_good, ~is_good)
    )
    sample_rate = F.when(
        F.col("pattern").isin(patterns[is_good].tolist()), good_rate
    ).otherwise(bad_rate)
    sample = _build_training_sample(
        texts, materialize(votes.filter(corpus.in_sample(sample_rate, "digest")))
    )

    feature_indices, offsets = from_lists(sample["places"])
    features = np.zeros((sample.num_rows, NUM_FEATURES + 1), np.float32)
    features[offsets_to_segment_ids(offsets), feature_indices] = from_lists(
        sample["values"]
    )[0]
    features[:, -1] = 1
    targets = label_model.posterior(_decode_vote_patterns(sample["pattern"].to_numpy()))
    weights = np.where(
        sample["version"].to_numpy() == 0,
        1 / np.where(targets >= 0.5, good_rate, bad_rate),
        1,
    )
    return QualityModel(label_model, fit_logistic(features, targets, weights, RIDGE))


def score(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return `doc_id, score, keep, weak_label` for every row, including duplicates and rows with a null id.

    `score` is the classifier's probability that the text is good, and `weak_label` is the label model's. `keep` is
    true when the score is at least `min_score`. Null or blank text gets 0 from both models. Texts are never
    truncated, other columns are ignored, and empty input returns no rows.
    """

    def score_batch(batch: pa.RecordBatch) -> corpus.Columns:
        signals = Signals.of(batch["text"])
        scores = model.scores(signals)
        weak_labels = np.where(
            signals.word_counts > 0, model.labels.posterior(signals.votes), 0.0
        )
        return {
            "doc_id": batch["doc_id"],
            "score": scores,
            "keep": scores >= min_score,
            "weak_label": weak_labels,
        }

    schema = "doc_id long, score double, keep boolean, weak_label double"
    return corpus.map_texts(
        docs.select(corpus.doc_id(), corpus.text()), score_batch, schema
    )


def score_column(model: QualityModel) -> Column:
    """Return a column expression that computes the quality score of each text."""
    return corpus.text_column(lambda texts: model.scores(Signals.of(texts)), "double")


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Filter out rows that score below `min_score`. Requires no shuffle."""
    return docs.filter(score_column(model) >= min_score)


def _encode_vote_patterns(batch: pa.RecordBatch) -> corpus.Columns:
    signals = Signals.of(batch["text"])
    has_words = signals.word_counts > 0
    return {
        "digest": batch["digest"].filter(has_words),
        "pattern": signals.votes[has_words] @ _VOTE_PLACE_VALUES,
    }


def _build_training_sample(texts: DataFrame, sampled_digests: DataFrame) -> pa.Table:
    """Collect votes and sparse features for the sampled texts (`version` 0) and corrupted versions of a subset."""

    def featurize_batch(batch: pa.RecordBatch) -> corpus.Columns:
        signals = Signals.of(
            pa.array([_apply_corruption(**row) for row in batch.to_pylist()])
        )
        is_nonzero = signals.features > 0
        offsets = sizes_to_offsets(is_nonzero.sum(axis=1))
        return {
            "digest": batch["digest"],
            "version": batch["version"],
            "pattern": signals.votes @ _VOTE_PLACE_VALUES,
            "places": to_lists(np.nonzero(is_nonzero)[1].astype(np.int16), offsets),
            "values": to_lists(signals.features[is_nonzero], offsets),
        }

    should_corrupt = corpus.in_sample(
        max(CORRUPTED_FRACTION, MIN_CORRUPTED_TEXTS / max(sampled_digests.count(), 1)),
        "digest",
        F.lit(1),
    )
    version = F.explode(
        F.sequence(F.lit(0), F.when(should_corrupt, len(SPOILERS)).otherwise(0))
    )
    sampled_texts = (
        texts.join(F.broadcast(sampled_digests), "digest", "semi")
        .distinct()
        .withColumn("version", version)
    )
    schema = "digest long, version int, pattern long, places array<short>, values array<float>"
    sample = corpus.map_texts(sampled_texts, featurize_batch, schema).toArrow()
    return sample.sort_by([("digest", "ascending"), ("version", "ascending")])


def _apply_corruption(text: str, digest: int, version: int) -> str:
    return SPOILERS[version - 1](text.split(), digest) if version else text


def _decode_vote_patterns(patterns: np.ndarray) -> np.ndarray:
    return patterns[:, None] // _VOTE_PLACE_VALUES % 3
