"""Language-model scoring: text likelihood under a unigram subword model, marginalised over all segmentations.

Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end-of-text token. Pieces never cross
word boundaries, so a text's lattice factors into per-word lattices, and each distinct word is scored once per slice.

Pieces and their scores come from a pretrained vocabulary, which is never modified. Expectation-maximisation (EM) over
the corpus word counts can adapt the piece probabilities, using the pretrained scores as initial values and prior.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.llm import corpus
from tallyworks.llm.arrays import (
    chunk_by_weight,
    offsets_to_segment_ids,
    segment_value_counts,
    segment_sums,
)
from tallyworks.llm.lattice import Lattice, Vocabulary
from tallyworks.llm.words import Words
from tallyworks.sources.workspace import materialize

EM_ITERATIONS = 2
# Prior strength: the pretrained scores count as this many observed pieces.
PRIOR_PIECES = 10_000
# Size limit for the frequent-word table sent to each task. All other words are looked up with a join.
FREQUENT_WORD_BYTES = 8 * 2**20
BYTES_PER_COUNT = 12
LATTICE_BYTES = 2**16
MAX_BUFFERED_WORDS = 1_000_000


@dataclass(frozen=True)
class SubwordModel:
    """A vocabulary with fitted log probabilities, plus the training corpus's word counts (`word, n`) and totals."""

    vocabulary: Vocabulary
    log_chances: np.ndarray
    word_counts: DataFrame
    frequent_words: pa.Table
    texts: int
    words: int
    distinct_words: int


def fit(
    docs: DataFrame, vocabulary: Vocabulary, passes: int = EM_ITERATIONS
) -> SubwordModel:
    """Count words across all rows, including duplicates, and fit the piece probabilities with EM.

    With zero passes or an empty input, the model keeps the vocabulary's original scores.
    """
    partial_counts = corpus.map_batches(
        docs.select(corpus.text()), _word_counts, "word string, n long"
    )
    counts = materialize(partial_counts.groupBy("word").agg(F.sum("n").alias("n")))
    num_docs = docs.count()

    # The log-scale histogram has at most a few hundred buckets, so it is safe to collect.
    buckets = counts.groupBy(F.floor(4 * F.log2("n"))).agg(
        F.min("n").alias("least"),
        F.sum("n").alias("words"),
        F.count("*").alias("distinct"),
        F.sum(F.octet_length("word") + BYTES_PER_COUNT).alias("bytes"),
    )
    buckets = sorted(buckets.collect(), key=lambda bucket: -bucket.least)
    cutoff = int(
        np.searchsorted(
            np.cumsum([bucket.bytes for bucket in buckets]),
            FREQUENT_WORD_BYTES,
            "right",
        )
    )
    frequent = counts.filter(
        F.col("n") >= buckets[cutoff - 1].least if cutoff else F.lit(False)
    ).toArrow()

    log_probs = vocabulary.log_chances
    for _ in range(passes):
        piece_counts = _expected_piece_counts(
            counts, vocabulary, log_probs
        ) + PRIOR_PIECES * np.exp(vocabulary.log_chances)
        piece_counts[-1] += num_docs
        log_probs = np.log(piece_counts / piece_counts.sum())
    num_words = sum(bucket.words for bucket in buckets)
    num_distinct = sum(bucket.distinct for bucket in buckets)
    return SubwordModel(
        vocabulary,
        log_probs,
        counts,
        frequent.combine_chunks(),
        num_docs,
        num_words,
        num_distinct,
    )


def score(docs: DataFrame, model: SubwordModel) -> DataFrame:
    """Return `doc_id, n_tokens, n_known, train_tokens, base_score, score`, where `score` is the log10 likelihood.

    Tokens are the words plus an end-of-text token, so a null or blank text has one. `n_known` counts those seen in
    the training corpus, which has `train_tokens` tokens. `base_score` is a baseline: the log10 likelihood under a
    word-level model with add-one smoothing. Rows are deduplicated by id and text, and null ids are preserved.
    Texts are never truncated, other columns are ignored, and an empty input returns no rows.
    """
    partial_scores = _partial_scores(docs, model)
    # Summary rows have a null word. Salt their join key with a value that cannot match, to avoid skewing one task.
    join_key = F.coalesce("word", F.concat(F.lit(" "), F.xxhash64("key")))
    joined = partial_scores.withColumn("word", join_key).join(
        model.word_counts, "word", "left"
    )

    num_copies = F.count("n_tokens")
    known_rare_count = F.when(F.col("n").isNotNull(), F.col("uses"))
    totals = joined.groupBy("key").agg(
        F.max("n_tokens").alias("n_tokens"),
        (F.sum(F.coalesce("n_known", known_rare_count)) / num_copies)
        .cast("long")
        .alias("n_known"),
        (
            F.sum(F.coalesce("log_counts", F.col("uses") * F.log10(F.col("n") + 1)))
            / num_copies
        ).alias("log_counts"),
        F.max("score").alias("score"),
    )
    total_tokens = model.words + model.texts
    distinct_tokens = model.distinct_words + (model.texts > 0)
    base_score = F.col("log_counts") - F.col("n_tokens") * math.log10(
        total_tokens + distinct_tokens + 1
    )
    train_tokens = F.lit(total_tokens).cast("long").alias("train_tokens")
    return totals.select(
        "key.doc_id",
        "n_tokens",
        "n_known",
        train_tokens,
        base_score.alias("base_score"),
        "score",
    )


def _split_words(batch: pa.RecordBatch) -> Words:
    return Words.between_blanks(pc.ascii_lower(batch["text"]))


def _build_lattices(
    words: pa.Array, vocabulary: Vocabulary
) -> Iterator[tuple[slice, Lattice]]:
    for chunk in chunk_by_weight(pc.binary_length(words).to_numpy(), LATTICE_BYTES):
        yield chunk, Lattice.of(words[chunk], vocabulary)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[corpus.Columns]:
    def merge_counts(tables: list[pa.Table]) -> corpus.Columns:
        totals = (
            pa.concat_tables(tables)
            .group_by("word", use_threads=False)
            .aggregate([("n", "sum")])
        )
        return {
            "word": totals["word"].combine_chunks(),
            "n": totals["n_sum"].combine_chunks(),
        }

    buffer = []
    for words in map(_split_words, corpus.text_slices(batches)):
        buffer.append(
            pa.table({"word": words.vocabulary, "n": np.bincount(words.codes)})
        )
        if sum(map(len, buffer)) >= MAX_BUFFERED_WORDS:
            yield merge_counts(buffer)
            buffer = []
    if buffer:
        yield merge_counts(buffer)


def _expected_piece_counts(
    counts: DataFrame, vocabulary: Vocabulary, log_probs: np.ndarray
) -> np.ndarray:
    """Compute expected piece counts (the E-step). Each task emits at most one partial sum per piece."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[corpus.Columns]:
        piece_counts = np.zeros(len(log_probs))
        for batch in batches:
            for chunk, lattice in _build_lattices(batch["word"], vocabulary):
                piece_counts += lattice.expected_uses(
                    log_probs, batch["n"].to_numpy()[chunk]
                )
        yield {
            "piece": np.flatnonzero(piece_counts),
            "uses": piece_counts[piece_counts != 0],
        }

    partial_counts = corpus.map_batches(
        counts, aggregate_partition, "piece long, uses double"
    )
    totals = partial_counts.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
    piece_counts = np.zeros(len(log_probs))
    piece_counts[totals["piece"].to_numpy()] = totals["uses"].to_numpy()
    return piece_counts


def _partial_scores(docs: DataFrame, model: SubwordModel) -> DataFrame:
    """Return one summary row per document covering its frequent words, plus a `word, uses` row per rare word."""
    vocabulary = model.vocabulary
    log_probs = model.log_chances
    frequent = model.frequent_words
    num_docs = model.texts
    summary_columns = ("n_tokens", "n_known", "log_counts", "score")
    rare_columns = ("word", "uses")

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[corpus.Columns]:
        for batch in corpus.text_slices(batches, 2 * corpus.SLICE_BYTES):
            words = _split_words(batch)
            word_log_probs = np.zeros(len(words.vocabulary))
            for chunk, lattice in _build_lattices(words.vocabulary, vocabulary):
                word_log_probs[chunk] = lattice.log_likelihoods(log_probs)
            indices = pc.index_in(frequent["word"], words.vocabulary)
            counts = np.zeros(len(words.vocabulary), np.int64)
            counts[indices.drop_null().to_numpy()] = (
                frequent["n"].filter(indices.is_valid()).to_numpy()
            )
            is_frequent = (counts > 0)[words.codes]
            yield dict.fromkeys(rare_columns, pa.nulls(batch.num_rows)) | {
                "key": batch["key"],
                "n_tokens": words.sizes + 1,
                "n_known": segment_sums(is_frequent, words.bounds) + (num_docs > 0),
                "log_counts": segment_sums(
                    np.log10(counts + 1)[words.codes], words.bounds
                )
                + math.log10(num_docs + 1),
                "score": (
                    segment_sums(word_log_probs[words.codes], words.bounds)
                    + log_probs[-1]
                )
                / math.log(10),
            }
            rows, codes, rare_counts = segment_value_counts(
                words.codes[~is_frequent],
                offsets_to_segment_ids(words.bounds)[~is_frequent],
            )
            rare_words = {
                "key": batch["key"].take(rows),
                "word": words.vocabulary.take(codes),
                "uses": rare_counts,
            }
            yield dict.fromkeys(summary_columns, pa.nulls(len(rows))) | rare_words

    schema = f"""key {corpus.ROW_KEY_TYPE}, n_tokens long, n_known long, log_counts double, score double,
        word string, uses long"""
    return corpus.map_batches(
        docs.select(corpus.row_key(), corpus.text()), score_partition, schema
    )
