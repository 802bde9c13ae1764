"""Topic modelling of comments, with daily topic shares.

Comments are short, so each is assumed to have a single topic: a mixture of unigrams, fitted by
expectation-maximisation. Word weights are stored in a DataFrame, and each iteration reads every token.

Documents are partitioned into large blocks once and cached. Each iteration sends a block the weights for its
vocabulary and gets updated counts back, so no per-document or per-token data is shuffled.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions import text
from tallyworks.operators import words
from tallyworks.operators.comments import with_comment_date
from tallyworks.operators.joins import repeated_lookup
from tallyworks.operators.ordering import top_k
from tallyworks.operators.sizing import get_task_count
from tallyworks.sources.workspace import IterationState, materialize

NUM_ITERATIONS = 10
# Weight of the corpus word distribution mixed into each topic, so no word has zero probability in a topic.
SMOOTHING = 0.3
# A document of n tokens counts as SHARPNESS * sqrt(n) independent ones. Otherwise long documents would never change topic.
SHARPNESS = 2.0
TOPIC_SHARE_SCHEMA = (
    "comment_date date, topic_no long, leading_words string, share double"
)
# Upper bound on the average text size per block. Larger blocks repeat more words, which reduces shuffle volume.
BLOCK_BYTES = 128 * 2**20
# An encoded batch: each document's day and token count, and each token's index (slot) in the block's vocabulary.
BATCH_SCHEMA = (
    "days binary, lengths binary, slots binary, first_slot int, new_words array<string>"
)


def extract_topics(
    comments: DataFrame,
    stop_words: DataFrame,
    topics: int = 10,
    leading: int = 10,
    passes: int = NUM_ITERATIONS,
) -> DataFrame:
    """Fit the topic model and return each topic's top words and its `share` of every day with a document.

    A daily share is the mean over that day's distinct non-empty documents, so each day's shares sum to 1. Days
    with no words fall back to the shares for the whole period. The result is empty if the corpus has no words.
    """
    batches = _encode_texts(with_comment_date(comments))
    vocab = batches.select(
        "block", "first_slot", F.posexplode("new_words").alias("place", "word")
    )
    vocab = vocab.select(
        "block", (F.col("first_slot") + F.col("place")).alias("slot"), "word"
    )
    vocab = materialize(words.drop_stop_words(vocab, stop_words))
    if vocab.isEmpty():
        return comments.sparkSession.createDataFrame([], TOPIC_SHARE_SCHEMA)

    names = [f"topic_{i}" for i in range(topics)]
    sum_aggs = [F.sum(name).alias(name) for name in ("n", *names)]
    topic_schema = ", ".join(f"{name} double" for name in names)
    initial_weights = {
        name: F.xxhash64("word", F.lit(name)) / 2.0**63 for name in names
    }
    weights = vocab.select("word").distinct().withColumns(initial_weights)
    state = IterationState()
    with repeated_lookup(vocab, ["word"]) as join_vocab, _make_block_runner(
        batches, names
    ) as apply_to_blocks:
        for _ in range(passes):
            counts = apply_to_blocks(
                join_vocab(weights),
                _count_words,
                f"word string, n long, {topic_schema}",
            )
            counts = state.advance(counts.groupBy("word").agg(*sum_aggs))
            totals = counts.agg(*sum_aggs).first()
            weights = counts.select(
                "word", *(_log_lift(name, totals[name] / totals.n) for name in names)
            )
        daily_counts = apply_to_blocks(
            join_vocab(weights), _count_texts_by_day, f"day int, n long, {topic_schema}"
        )
        daily_counts = daily_counts.groupBy(
            F.date_from_unix_date("day").alias("comment_date")
        ).agg(*sum_aggs)
        means = F.array(
            *(
                F.coalesce(F.try_divide(name, "n"), F.lit(totals[name] / totals.n))
                for name in names
            )
        )
        shares = materialize(daily_counts.select("comment_date", means.alias("shares")))

    return shares.select(
        "comment_date", F.posexplode("shares").alias("topic", "share")
    ).select(
        "comment_date",
        (F.col("topic") + 1).cast("long").alias("topic_no"),
        F.get(F.lit(_get_top_words(counts, names, leading)), "topic").alias(
            "leading_words"
        ),
        "share",
    )


def _encode_texts(comments: DataFrame) -> DataFrame:
    """Tokenise and encode each day's distinct documents as `BATCH_SCHEMA` rows with a `block` ID."""
    text_bytes = comments.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    num_blocks = max(
        math.ceil(text_bytes / BLOCK_BYTES),
        comments.sparkSession.sparkContext.defaultParallelism,
    )
    docs = words.count_bodies(comments, ["comment_date"]).repartition(
        num_blocks, "body", "comment_date"
    )
    docs = docs.select(
        F.unix_date("comment_date").alias("day"),
        text.words(F.col("body")).alias("words"),
    )
    return materialize(
        docs.mapInArrow(_encode_block, BATCH_SCHEMA).withColumn(
            "block", F.spark_partition_id()
        )
    )


def _encode_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    vocab = pa.array([], pa.string())
    for batch in batches:
        tokens = batch["words"].flatten().cast(pa.string())
        unique_words = tokens.unique()
        first_slot = len(vocab)
        new_words = unique_words.filter(pc.invert(pc.is_in(unique_words, vocab)))
        vocab = pa.concat_arrays([vocab, new_words])
        int_columns = {
            "days": batch["day"],
            "lengths": batch["words"].value_lengths(),
            "slots": pc.index_in(tokens, vocab),
        }
        yield pa.record_batch(
            {
                name: pa.array([values.to_numpy().astype("<i4").tobytes()])
                for name, values in int_columns.items()
            }
            | {"first_slot": pa.array([first_slot], pa.int32())}
            | {"new_words": pa.ListArray.from_arrays([0, len(new_words)], new_words)}
        )


@contextmanager
def _make_block_runner(
    batches: DataFrame, names: list[str]
) -> Iterator[Callable[[DataFrame, Callable, str], DataFrame]]:
    """Yield a runner that cogroups each block's cached documents with its weights and applies a function to them."""
    num_partitions = get_task_count(batches.sparkSession)
    partitioned = batches.select("block", "days", "lengths", "slots").repartition(
        num_partitions, "block"
    )
    partitioned = partitioned.sortWithinPartitions("block").persist()

    def apply_to_blocks(weights: DataFrame, func: Callable, schema: str) -> DataFrame:
        cogrouped = partitioned.groupBy("block").cogroup(
            weights.repartition(num_partitions, "block").groupBy("block")
        )
        return cogrouped.applyInArrow(
            lambda docs, block_weights: func(docs, block_weights, names), schema
        )

    try:
        yield apply_to_blocks
    finally:
        partitioned.unpersist()


def _compute_topic_memberships(
    block: pa.Table, weights: pa.Table, names: list[str]
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield per batch: document days, each token's document index and `weights` row, and document topic probabilities.

    Stop words have no weights and are skipped. A document with no other words has probability 0 for every topic.
    """
    log_lifts = [weights[name].to_numpy() for name in names]
    weighted_slots = weights["slot"].to_numpy()
    slot_to_row = np.full(weighted_slots.max(initial=-1) + 2, -1)
    slot_to_row[weighted_slots] = np.arange(len(weighted_slots))
    for batch in zip(block["days"], block["lengths"], block["slots"]):
        days, lengths, slots = (
            np.frombuffer(buffer.as_py(), "<i4") for buffer in batch
        )
        rows = slot_to_row.take(slots, mode="clip")
        doc_indices, rows = (
            np.repeat(np.arange(len(days)), lengths)[rows >= 0],
            rows[rows >= 0],
        )
        token_counts = np.bincount(doc_indices, minlength=len(days))
        log_scores = np.array(
            [
                np.bincount(doc_indices, log_lift[rows], len(days))
                for log_lift in log_lifts
            ]
        )
        scores = np.exp(
            (log_scores - log_scores.max(axis=0))
            * SHARPNESS
            / np.sqrt(np.maximum(token_counts, 1))
        )
        yield days, doc_indices, rows, scores / scores.sum(axis=0) * (token_counts > 0)


def _count_words(block: pa.Table, weights: pa.Table, names: list[str]) -> pa.Table:
    """Return each word's total count `n` in a block and its expected count per topic."""
    n = np.zeros(len(weights), np.int64)
    topic_counts = np.zeros((len(names), len(weights)))
    for _, doc_indices, rows, topic_probs in _compute_topic_memberships(
        block, weights, names
    ):
        np.add.at(n, rows, 1)
        for counts, probs in zip(topic_counts, topic_probs):
            np.add.at(counts, rows, probs[doc_indices])
    return pa.table({"word": weights["word"], "n": n, **dict(zip(names, topic_counts))})


def _count_texts_by_day(
    block: pa.Table, weights: pa.Table, names: list[str]
) -> pa.Table:
    """Count a block's non-empty documents by day: the total `n` and the expected count per topic."""
    batch_counts = []
    for days, doc_indices, _, topic_probs in _compute_topic_memberships(
        block, weights, names
    ):
        unique_days, day_indices = np.unique(days, return_inverse=True)
        n = np.bincount(day_indices[np.unique(doc_indices)], minlength=len(unique_days))
        topic_counts = {
            name: np.bincount(day_indices, probs)
            for name, probs in zip(names, topic_probs)
        }
        batch_counts.append(pa.table({"day": unique_days, "n": n, **topic_counts}))
    return pa.concat_tables(batch_counts)


def _log_lift(topic: str, topic_share: float) -> Column:
    """Return the smoothed log ratio of a word's probability in the topic to its probability in the corpus."""
    lift = F.zeroifnull(F.try_divide(topic, F.col("n") * topic_share))
    return F.log(SMOOTHING + (1 - SMOOTHING) * lift).alias(topic)


def _get_top_words(counts: DataFrame, names: list[str], leading: int) -> list[str]:
    """Return each topic's top words by count times the topic's share of the word, down-weighting words common to all topics."""
    word_topic_counts = counts.select(
        "word", "n", F.posexplode(F.array(*names)).alias("topic", "weight")
    )
    relevance = F.col("weight") ** 2 / F.col("n")
    top_words = (
        top_k(word_topic_counts, ["topic"], [relevance.desc(), "word"], leading)
        .orderBy("pos")
        .collect()
    )
    return [
        " ".join(row.word for row in top_words if row.topic == topic)
        for topic in range(len(names))
    ]
