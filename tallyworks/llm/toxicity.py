"""k-nearest-neighbour toxicity scoring, with the nearest labelled examples returned as evidence.

A block-max inverted index finds the exact nearest examples by TF-IDF cosine similarity, and their votes are
weighted by inverse squared distance. A logistic regression fitted on leave-one-out votes converts each vote to
a calibrated probability. The index is bounded in size and broadcast to the executors, so scoring needs no
shuffle.
"""

import pickle
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.llm import corpus
from tallyworks.llm.arrays import (
    sizes_to_offsets,
    from_lists,
    offsets_to_segment_ids,
    to_lists,
)
from tallyworks.llm.block_max import BlockMaxIndex, Vectors
from tallyworks.llm.logistic import fit_logistic, sigmoid
from tallyworks.llm.toxicity_terms import TermSpace
from tallyworks.llm.words import Words
from tallyworks.operators.ordering import top_k, with_exclusive_prefix_sum
from tallyworks.operators.sizing import repartition_if_small
from tallyworks.sources.workspace import materialize

NUM_NEIGHBOURS = 10
EXAMPLES_PER_CLASS = 10_000
BYTES_PER_CLASS = 8_000_000

EVIDENCE_EXAMPLES = 3
EVIDENCE_TERMS = 5
SHINGLE_WORDS = 5
SKETCH_SIZE = 32
# Added to every cosine distance, so that an identical example has a large but finite weight.
MIN_DISTANCE = 0.05
VOTE_SMOOTHING = 0.001


@dataclass(frozen=True)
class LabelledExamples:
    """Indexed examples, sorted by id. `doc_ids` and `toxic` each end with a sentinel for a missing neighbour."""

    space: TermSpace
    index: BlockMaxIndex
    doc_ids: np.ndarray
    toxic: np.ndarray
    neighbours: int

    def votes(self, neighbour_indices: np.ndarray, cosines: np.ndarray) -> np.ndarray:
        """Return the distance-weighted log odds of toxicity for each row. Rows with no neighbours count as clean."""
        weights = (neighbour_indices >= 0) / (1 - cosines + MIN_DISTANCE) ** 2
        toxic_fractions = (weights * self.toxic[neighbour_indices]).sum(
            axis=1
        ) / np.where(neighbour_indices[:, 0] >= 0, weights.sum(axis=1), 1)
        return np.log(
            (toxic_fractions + VOTE_SMOOTHING) / (1 - toxic_fractions + VOTE_SMOOTHING)
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted scorer. `calibration` holds the slope and intercept that map a vote to the log odds of toxicity."""

    shared_examples: Broadcast[LabelledExamples]
    calibration: np.ndarray

    @property
    def examples(self) -> LabelledExamples:
        return self.shared_examples.value


def fit(
    docs: DataFrame,
    labels: DataFrame,
    num_neighbours: int = NUM_NEIGHBOURS,
    examples_per_class: int = EXAMPLES_PER_CLASS,
    bytes_per_class: int = BYTES_PER_CLASS,
) -> ToxicityModel:
    """Fit a model on labels `doc_id, toxic` (0 or 1), using document frequencies from all documents.

    The examples are a random sample of whole texts, with about `examples_per_class` texts and at most
    `bytes_per_class` bytes per class. This bounds the size of the model, which stores all of their terms.
    Duplicates and near-duplicates count once. Null labels, null ids and texts with no words are ignored, and an id
    with conflicting labels is treated as toxic.
    """
    sample, class_weights = _sample_examples(
        docs, labels, examples_per_class, bytes_per_class
    )
    space = TermSpace.fit(docs, sample)

    def vectorise_batch(batch: pa.RecordBatch) -> corpus.Columns:
        vectors = space.vectors(batch["text"])
        terms, weights = (
            to_lists(values, vectors.bounds)
            for values in (vectors.terms, vectors.weights)
        )
        return {
            "doc_id": batch["doc_id"],
            "toxic": batch["toxic"],
            "terms": terms,
            "weights": weights,
        }

    schema = "doc_id long, toxic boolean, terms array<int>, weights array<float>"
    vector_table = (
        corpus.map_texts(sample, vectorise_batch, schema).toArrow().sort_by("doc_id")
    )
    vectors = Vectors(
        from_lists(vector_table["terms"])[0], *from_lists(vector_table["weights"])
    )
    doc_ids, toxic = (
        np.append(vector_table[name].to_numpy(), False) for name in ("doc_id", "toxic")
    )
    examples = LabelledExamples(
        space,
        BlockMaxIndex.of(vectors, len(space.terms)),
        doc_ids,
        toxic,
        num_neighbours,
    )
    examples_broadcast = _broadcast_examples(docs.sparkSession, examples)
    return ToxicityModel(
        examples_broadcast,
        _fit_calibration(
            _compute_leave_one_out_votes(sample, examples_broadcast).toArrow(),
            class_weights,
        ),
    )


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id, score, terms, examples` for every row, including duplicates and rows with a null id.

    `score` is the probability that the text is toxic. As evidence, `terms` lists its highest-weighted
    discriminative terms, and `examples` lists its nearest neighbours with their `doc_id`, `cosine` and `toxic`
    label. Ties between neighbours are broken by id.

    A text that is null or has no words has no neighbours, which counts as a clean vote. A model with no toxic
    examples gives every text a low score. Texts are never truncated, other columns are ignored, and empty input
    produces empty output.
    """

    def score_batch(batch: pa.RecordBatch) -> corpus.Columns:
        examples = model.examples
        vectors = examples.space.vectors(batch["text"])
        neighbour_indices, cosines = examples.index.search(vectors, examples.neighbours)
        is_evidence = (neighbour_indices >= 0) & (
            np.arange(examples.neighbours) < EVIDENCE_EXAMPLES
        )
        evidence_arrays = [
            examples.doc_ids[neighbour_indices[is_evidence]],
            cosines[is_evidence].clip(max=1),
            examples.toxic[neighbour_indices[is_evidence]],
        ]
        return {
            "doc_id": batch["doc_id"],
            "score": sigmoid(
                model.calibration[0] * examples.votes(neighbour_indices, cosines)
                + model.calibration[1]
            ),
            "terms": _get_top_terms(vectors, examples.space),
            "examples": to_lists(
                pa.StructArray.from_arrays(evidence_arrays, _EXAMPLE_FIELDS),
                sizes_to_offsets(is_evidence.sum(axis=1)),
            ),
        }

    schema = """doc_id long, score double, terms array<string>,
        examples array<struct<doc_id: long, cosine: double, toxic: boolean>>"""
    return corpus.map_texts(
        docs.select(corpus.doc_id(), corpus.text()), score_batch, schema
    )


_EXAMPLE_FIELDS = ("doc_id", "cosine", "toxic")


def _broadcast_examples(
    spark: SparkSession, examples: LabelledExamples
) -> Broadcast[LabelledExamples]:
    """Broadcast the examples so that all jobs share one copy, deserialised once per worker.

    The class definitions are pickled too, so they do not need to be installed on the workers.
    """

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(examples),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def _sample_examples(
    docs: DataFrame, labels: DataFrame, examples_per_class: int, bytes_per_class: int
) -> tuple[DataFrame, np.ndarray]:
    """Return a materialized sample `doc_id, toxic, text` and the inverse sampling rates for clean and toxic texts."""

    def count_by_class(df: DataFrame) -> np.ndarray:
        return np.array(
            df.agg(F.count_if(~F.col("toxic")), F.count_if("toxic")).first()
        ).clip(min=1)

    labelled = labels.select(
        corpus.doc_id(), (F.col("toxic").cast("int") == 1).alias("toxic")
    ).dropna()
    labelled = labelled.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    lengths = docs.groupBy(corpus.doc_id()).agg(
        F.max(F.octet_length(corpus.text())).alias("bytes")
    )
    labelled = materialize(
        labelled.join(lengths, "doc_id").filter(F.col("bytes") <= bytes_per_class)
    )
    class_counts = count_by_class(labelled)
    clean_fraction, toxic_fraction = (examples_per_class / class_counts).tolist()
    sampled = labelled.filter(
        corpus.in_sample(
            F.when(F.col("toxic"), toxic_fraction).otherwise(clean_fraction), "doc_id"
        )
    )
    clean, toxic = (
        with_exclusive_prefix_sum(
            sampled.filter(class_filter), [F.xxhash64("doc_id")], "bytes", "before"
        )
        for class_filter in ("NOT toxic", "toxic")
    )
    within_budget = materialize(
        clean.union(toxic).filter(F.col("before") + F.col("bytes") <= bytes_per_class)
    )
    texts = docs.select(corpus.doc_id(), "text").join(
        F.broadcast(within_budget), "doc_id"
    )
    return repartition_if_small(
        materialize(_drop_near_duplicates(texts))
    ), class_counts / count_by_class(within_budget)


def _drop_near_duplicates(texts: DataFrame) -> DataFrame:
    """Keep a text only if it is the first in its class to contain most of the hashes in its bottom-k shingle sketch.

    Otherwise many near-duplicates of one toxic text would make all of its words look discriminative.
    """

    def compute_sketches(text_batch: pa.Array) -> list[np.ndarray]:
        shingles = Words.normalised(text_batch).shingles(SHINGLE_WORDS)
        hashes = shingles.hashes.view(np.int64)
        return [
            np.unique(np.sort(hashes[start:stop])[:SKETCH_SIZE])
            for start, stop in pairwise(shingles.bounds)
        ]

    sketch = corpus.text_column(compute_sketches, "array<long>").alias("sketch")
    sketched = texts.select("doc_id", corpus.row_key(), "toxic", corpus.text(), sketch)
    # Keep one text per id so that duplicate ids cannot push the sample over its size limit.
    sketched = materialize(top_k(sketched, ["doc_id"], ["key"], 1))
    sketch_hashes = sketched.select("key", "toxic", F.explode("sketch").alias("value"))
    first_seen_counts = (
        sketch_hashes.groupBy("value", "toxic")
        .agg(F.min("key").alias("key"))
        .groupBy("key")
        .count()
    )
    deduplicated = sketched.join(
        F.broadcast(materialize(first_seen_counts)), "key"
    ).filter(2 * F.col("count") > F.size("sketch"))
    return deduplicated.select("doc_id", "toxic", "text")


def _get_top_terms(vectors: Vectors, space: TermSpace) -> pa.Array:
    is_discriminative = space.is_telling[vectors.terms]
    text_ids = offsets_to_segment_ids(vectors.bounds)[is_discriminative]
    term_ids = vectors.terms[is_discriminative]
    term_ids = term_ids[
        np.lexsort((term_ids, -vectors.weights[is_discriminative], text_ids))
    ]
    is_top_term = (
        np.arange(len(text_ids)) - np.searchsorted(text_ids, text_ids) < EVIDENCE_TERMS
    )
    offsets = sizes_to_offsets(
        np.bincount(text_ids[is_top_term], minlength=len(vectors))
    )
    return to_lists(space.terms.take(term_ids[is_top_term]).cast(pa.string()), offsets)


def _compute_leave_one_out_votes(
    sample: DataFrame, examples_broadcast: Broadcast[LabelledExamples]
) -> DataFrame:
    """Return `doc_id, toxic, vote` for each example, excluding the example from its own neighbours."""

    def compute_votes(batch: pa.RecordBatch) -> corpus.Columns:
        examples = examples_broadcast.value
        neighbour_indices, cosines = examples.index.search(
            examples.space.vectors(batch["text"]), examples.neighbours + 1
        )
        is_self_match = (
            neighbour_indices
            == np.searchsorted(examples.doc_ids[:-1], batch["doc_id"].to_numpy())[
                :, None
            ]
        )
        other_positions = np.argsort(is_self_match, axis=1, kind="stable")[:, :-1]
        votes = examples.votes(
            *(
                np.take_along_axis(values, other_positions, axis=1)
                for values in (neighbour_indices, cosines)
            )
        )
        return {"doc_id": batch["doc_id"], "toxic": batch["toxic"], "vote": votes}

    return corpus.map_texts(
        sample, compute_votes, "doc_id long, toxic boolean, vote double"
    )


def _fit_calibration(votes: pa.Table, class_weights: np.ndarray) -> np.ndarray:
    """Fit Platt scaling, falling back to the identity if a class is missing or the slope is not positive."""
    toxic, vote = (
        votes.sort_by("doc_id")[name].to_numpy() for name in ("toxic", "vote")
    )
    identity = np.array([1.0, 0.0])
    if toxic.all() or not toxic.any():
        return identity
    targets = np.where(toxic, 1 - 1 / (toxic.sum() + 2), 1 / ((~toxic).sum() + 2))
    features = np.column_stack([vote, np.ones(len(vote))])
    coefficients = fit_logistic(
        features, targets, class_weights[toxic.astype(int)], ridge=0.01
    )
    return coefficients if coefficients[0] > 0 else identity
