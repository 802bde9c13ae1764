"""Detect and collapse consecutively repeated word sequences, such as those from looping text generators.

A run is a maximal span of words in which words one period apart are identical.
Its period is the smallest such distance and has no upper limit. Runs never cross documents, so no shuffle is
needed: each task searches its own batches of the corpus using `synchronising` sets.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.llm import corpus, synchronising
from tallyworks.llm.arrays import (
    sizes_to_offsets,
    from_binary,
    segment_sums,
    to_binary,
    to_lists,
)
from tallyworks.llm.words import Words

_WHITE_SPACE = list(b" \t\n\v\f\r")


@dataclass(frozen=True)
class RunRule:
    """Thresholds for reporting a run: it must span at least `min_words` words and `min_periods` periods."""

    min_words: int = 24
    min_periods: int = 3

    def __post_init__(self) -> None:
        if self.min_periods < synchronising.MIN_PERIODS:
            raise ValueError(
                f"runs are found from {synchronising.MIN_PERIODS} periods on"
            )


def find(docs: DataFrame, rule: RunRule = RunRule()) -> DataFrame:
    """Return `doc_id, n_words, runs, collapsed` for every row, including duplicates and rows with a null id.

    Words are split on ASCII whitespace and not normalized. Each run has a zero-based `start`, a `length` and a `period`,
    all in words. Runs may overlap and are sorted by start, then period. `collapsed` drops the words after each run's
    first period and joins the rest with single spaces. Null or blank text has no words, no runs and an empty
    `collapsed`. Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """

    def search_batch(batch: pa.RecordBatch) -> corpus.Columns:
        runs = _Runs.of(batch["text"], rule)
        run_structs = pa.StructArray.from_arrays(
            [runs.starts, runs.lengths, runs.periods], ["start", "length", "period"]
        )
        return {
            "doc_id": batch["doc_id"],
            "n_words": runs.words.sizes,
            "runs": to_lists(run_structs, sizes_to_offsets(runs.counts)),
            "collapsed": runs.collapsed(),
        }

    schema = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return corpus.map_texts(
        docs.select(corpus.doc_id(), corpus.text()), search_batch, schema
    )


def collapse_repeats(docs: DataFrame, rule: RunRule = RunRule()) -> DataFrame:
    """Reduce each text to the words that `find` keeps in `collapsed`, preserving all rows and columns.

    Words are removed with their leading whitespace, preserving lines and paragraphs. Texts without runs are unchanged.
    """

    def collapse_texts(texts: pa.Array) -> pa.Array:
        runs = _Runs.of(texts, rule)
        return pc.if_else(runs.counts > 0, runs.cut_from(texts), None)

    return docs.withColumn(
        "text", F.coalesce(corpus.text_column(collapse_texts, "string"), "text")
    )


@dataclass(frozen=True)
class _Runs:
    """The runs found in a batch. `texts[i]` is the index of the text that contains run i."""

    words: Words
    texts: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    periods: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, rule: RunRule) -> "_Runs":
        words = Words.between_blanks(texts)
        # Search all texts as one sequence, separated by unique sentinel symbols.
        sentinel_ids = np.arange(len(words.bounds))
        symbols = np.insert(words.codes, words.bounds, -1 - sentinel_ids)
        text_starts = words.bounds + sentinel_ids + 1
        runs = synchronising.find_runs(
            symbols, words.sizes.max() // synchronising.MIN_PERIODS
        )
        is_long_enough = runs[:, 1] - runs[:, 0] >= np.maximum(
            rule.min_words, rule.min_periods * runs[:, 2]
        )
        starts, ends, periods = runs[is_long_enough].T
        text_indices = np.searchsorted(text_starts, starts, "right") - 1
        return cls(
            words,
            text_indices,
            starts - text_starts[text_indices],
            ends - starts,
            periods,
        )

    @property
    def counts(self) -> np.ndarray:
        return np.bincount(self.texts, minlength=len(self.words.sizes))

    def collapsed(self) -> pa.Array:
        keep_mask = self._kept_words()
        word_strings = self.words.vocabulary.take(self.words.codes[keep_mask]).cast(
            pa.string()
        )
        return pc.binary_join(
            to_lists(word_strings, sizes_to_offsets(keep_mask)[self.words.bounds]), " "
        )

    def cut_from(self, texts: pa.Array) -> pa.Array:
        """Remove each dropped word and its leading whitespace. `texts` must be the texts that were searched."""
        data, offsets = from_binary(texts)
        in_word = ~np.isin(data, _WHITE_SPACE)
        continues_word = np.append(in_word, False)
        continues_word[offsets] = False
        word_ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        keep_mask = np.repeat(
            np.append(self._kept_words(), True),
            np.diff(word_ends, prepend=0, append=len(data)),
        )
        return to_binary(
            data[keep_mask], sizes_to_offsets(segment_sums(keep_mask, offsets))
        ).cast(pa.string())

    def _kept_words(self) -> np.ndarray:
        starts = self.words.bounds[self.texts] + self.starts
        size = len(self.words.codes) + 1
        start_counts, end_counts = (
            np.bincount(starts + offset, minlength=size)
            for offset in (self.periods, self.lengths)
        )
        return np.cumsum(start_counts - end_counts)[:-1] == 0
