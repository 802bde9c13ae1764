"""Language identification with span-level labels for mixed-language text.

A word is a run of letters in one script, and its candidates are the languages written in that script. Each candidate
scores the word using hashed character unigram, trigram and whole-word features. Viterbi decoding then assigns a
language to every word, with a penalty for each switch, so an isolated foreign word takes the surrounding language
while a quoted sentence gets its own span.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.llm import corpus
from tallyworks.llm.arrays import (
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    segment_sums,
    scramble,
    to_lists,
)
from tallyworks.llm.scripts import MARK, NO_LETTER, SCRIPT_COUNT, script_of
from tallyworks.llm.viterbi import decode_spans
from tallyworks.llm.words import to_code_points, map_characters
from tallyworks.sources.workspace import materialize

UNDETERMINED = "und"
SWITCH_PENALTY = 12.0

FEATURE_BITS = 17
FEATURES = 2**FEATURE_BITS
# Each language has one weight per observed feature. Models above this limit (256 MB) are rejected.
MAX_WEIGHTS = 2**25
# Exceeds the number of ISO 639-3 codes, so a column with higher cardinality cannot be a language column.
MAX_LANGUAGES = 8192
# A task flushes its counts once it has buffered this many languages.
MAX_BUFFERED_LANGUAGES = 128
# A language is a candidate for a script that accounts for at least this fraction of its letters.
MIN_SCRIPT_SHARE = 0.01
# Smoothing weight of the all-language average in each language's probabilities; bounds any one feature's influence.
BORROWED_SHARE = 0.02
# Compensates for counting each letter about four times: as a unigram and in three trigrams.
FEATURE_WEIGHT = 0.25
# Limits the size of the word-by-language score matrix that a task holds in memory.
SCORES_PER_WINDOW = 2**21


@dataclass(frozen=True)
class LanguageModel:
    """Per-language `features` and their `gains`, plus a `candidates[script, language]` eligibility mask.

    A gain is the log ratio of a feature's probability to its probability in a language where it was never observed.
    """

    languages: list[str]
    features: list[np.ndarray]
    gains: list[np.ndarray]
    candidates: np.ndarray


@dataclass(frozen=True)
class _LetterRuns:
    """The words of a batch slice. Text i has words `bounds[i]:bounds[i + 1]`; `letter_bounds` holds letter offsets."""

    bounds: np.ndarray
    starts: np.ndarray
    scripts: np.ndarray
    word_features: np.ndarray
    letter_bounds: np.ndarray
    letter_features: tuple[np.ndarray, np.ndarray]

    @classmethod
    def of(cls, texts: pa.Array) -> "_LetterRuns":
        code_points, text_bounds = to_code_points(texts)
        scripts = map_characters(code_points, script_of, np.uint8)
        if (scripts == MARK).any():
            # Combining marks inherit the script of their base character. Index -1 is the space after the last text.
            scripts = scripts[
                np.maximum.accumulate(
                    np.where(scripts == MARK, -1, np.arange(len(code_points)))
                )
            ]
        is_letter = scripts != NO_LETTER
        same_as_prev = scripts == np.roll(scripts, 1)
        same_as_next = np.roll(same_as_prev, -1)
        starts = np.flatnonzero(is_letter & ~same_as_prev)
        letter_bounds = sizes_to_offsets(
            np.flatnonzero(is_letter & ~same_as_next) + 1 - starts
        )
        bounds = np.searchsorted(starts, text_bounds)

        unigrams = map_characters(code_points, _letter_hash, np.uint32)
        prev_unigrams = np.roll(unigrams, 1) * same_as_prev
        next_unigrams = np.roll(unigrams, -1) * same_as_next
        trigrams = (
            (prev_unigrams * 0x01000193 + unigrams) * 0x01000193 + next_unigrams
        )[is_letter]
        trigrams = (trigrams ^ trigrams >> 15) * 0x85EBCA6B
        word_hashes = segment_sums(trigrams, letter_bounds) * 0x9E3779B1
        word_features, *letter_features = (
            (hashes >> (32 - FEATURE_BITS)).astype(np.intp)
            for hashes in (word_hashes, unigrams[is_letter], trigrams)
        )
        offsets = starts - text_bounds[offsets_to_segment_ids(bounds)]
        return cls(
            bounds,
            offsets,
            scripts[starts],
            word_features,
            letter_bounds,
            tuple(letter_features),
        )


def fit(docs: DataFrame) -> LanguageModel:
    """Train on all rows with a non-null `lang` and at least one letter in `text`. Rows are not deduplicated."""
    labelled = docs.filter("lang IS NOT NULL").select(
        F.col("lang").cast("string"), corpus.text()
    )
    partial_counts = corpus.map_batches(
        labelled, _feature_counts, "lang string, feature int, n long"
    )
    totals = materialize(
        partial_counts.groupBy("lang", "feature").agg(F.sum("n").alias("n"))
    )
    language_count, weight_count = totals.agg(
        F.count_distinct("lang"), F.count("*")
    ).first()
    if language_count > MAX_LANGUAGES:
        raise ValueError(
            f"the column lang has more than {MAX_LANGUAGES} values, so it cannot hold language codes"
        )
    if weight_count > MAX_WEIGHTS:
        raise ValueError(
            f"a model of {weight_count} weights is too large to travel with the tasks"
        )

    rows = totals.groupBy("lang").agg(
        F.sort_array(F.collect_list(F.struct("feature", "n"))).alias("cells")
    )
    rows = rows.select("lang", "cells.feature", "cells.n").toArrow().sort_by("lang")
    features, probs = [], []
    candidates = np.zeros((SCRIPT_COUNT, len(rows)), bool)
    prob_sums = np.full(FEATURES, 1 / FEATURES)
    for language, cells in enumerate(zip(rows["feature"], rows["n"])):
        indices, counts = (cell.values.to_numpy() for cell in cells)
        (feature_ids, scripts), (feature_counts, letter_counts) = (
            np.split(array, [np.sum(indices < FEATURES)]) for array in (indices, counts)
        )
        candidates[scripts - FEATURES, language] = (
            letter_counts / letter_counts.sum() >= MIN_SCRIPT_SHARE
        )
        features.append(feature_ids)
        probs.append(feature_counts / feature_counts.sum())
        prob_sums[feature_ids] += probs[-1]
    smoothing = BORROWED_SHARE / (1 - BORROWED_SHARE) * prob_sums / (len(rows) + 1)
    gains = [
        np.float32(FEATURE_WEIGHT * np.log1p(prob / smoothing[feature_ids]))
        for feature_ids, prob in zip(features, probs)
    ]
    return LanguageModel(
        rows["lang"].to_pylist(),
        features,
        gains,
        candidates | ~candidates.any(axis=1, keepdims=True),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Return `doc_id, lang_pred, score, spans` for every row, including duplicates and rows with a null id.

    Each span has `lang`, `start` and `end`, as code point offsets with `end` exclusive. `lang_pred` is the language
    with the most letters, with ties broken alphabetically. `score` is its fraction of the letters, with each span
    weighted by its confidence. Null texts and texts without letters get `und`, a score of 0 and no spans, as do
    all texts if the model has no languages. Texts are never truncated and are decoded in windows of bounded size.
    Other columns are ignored, and empty input returns an empty result.
    """
    lang_codes = pa.array([*model.languages, UNDETERMINED])

    def predict_batch(batch: pa.RecordBatch) -> corpus.Columns:
        words = _LetterRuns.of(batch["text"])
        first_words, span_language, confidence = _segment_by_language(
            words, model, switch_penalty
        )
        span_bounds = np.append(first_words, len(words.starts))
        last_words = span_bounds[1:] - 1
        span_letters = np.diff(words.letter_bounds[span_bounds])
        ends = words.starts[last_words] + np.diff(words.letter_bounds)[last_words]
        spans = pa.StructArray.from_arrays(
            [lang_codes.take(span_language), words.starts[first_words], ends],
            _SPAN_FIELDS,
        )

        pairs, pair_ids = np.unique(
            offsets_to_segment_ids(words.bounds)[first_words] * len(lang_codes)
            + span_language,
            return_inverse=True,
        )
        (rows, languages), letter_counts = divmod(pairs, len(lang_codes)), np.bincount(
            pair_ids, span_letters
        )
        top_pairs = np.lexsort((-letter_counts, rows))[
            np.flatnonzero(np.diff(rows, prepend=-1))
        ]
        predictions = np.full(batch.num_rows, len(model.languages))
        weighted_counts = np.zeros(batch.num_rows)
        predictions[rows[top_pairs]] = languages[top_pairs]
        weighted_counts[rows[top_pairs]] = np.bincount(
            pair_ids, span_letters * confidence
        )[top_pairs]
        return {
            "doc_id": batch["doc_id"],
            "lang_pred": lang_codes.take(predictions),
            "score": (
                weighted_counts / np.diff(words.letter_bounds[words.bounds]).clip(min=1)
            ).clip(max=1),
            "spans": to_lists(spans, np.searchsorted(first_words, words.bounds)),
        }

    texts = docs.select(corpus.doc_id(), corpus.text())
    if not model.languages:
        defaults = {
            "lang_pred": F.lit(UNDETERMINED),
            "score": F.lit(0.0),
            "spans": F.array().cast(_SPANS_TYPE),
        }
        return texts.select("doc_id").withColumns(defaults)
    schema = f"doc_id long, lang_pred string, score double, spans {_SPANS_TYPE}"
    return corpus.map_texts(texts, predict_batch, schema)


_SPAN_FIELDS = ("lang", "start", "end")
_SPANS_TYPE = "array<struct<lang: string, start: long, end: long>>"


def _letter_hash(character: str) -> int:
    return int(scramble(np.array([ord(character.lower()[0])]))[0] >> 32)


def _segment_by_language(
    words: _LetterRuns, model: LanguageModel, penalty: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each span's first word index, language, and that language's probability assuming a monolingual span."""
    candidates = np.flatnonzero(model.candidates[np.unique(words.scripts)].any(axis=0))
    window_size = max(SCORES_PER_WINDOW // max(len(candidates), 1), 1)
    window_starts = range(0, len(words.starts), window_size)

    @lru_cache(maxsize=1)
    def score_window(start: int) -> np.ndarray:
        return _word_scores(
            words,
            np.arange(start, min(start + window_size, len(words.starts))),
            model,
            candidates,
        )

    first_words, labels = decode_spans(
        map(score_window, window_starts), words.bounds, penalty
    )
    confidence = np.empty(len(first_words))
    carryover = 0.0
    for start in window_starts:
        span_ids = np.arange(
            np.searchsorted(first_words, start, "right") - 1,
            np.searchsorted(first_words, start + window_size),
        )
        totals = np.add.reduceat(
            score_window(start), (first_words[span_ids] - start).clip(min=0)
        )
        totals[0] += carryover if first_words[span_ids[0]] < start else 0.0
        confidence[span_ids] = np.exp(
            totals[span_ids - span_ids[0], labels[span_ids]]
            - np.logaddexp.reduce(totals, axis=1)
        )
        carryover = totals[-1]
    return first_words, candidates[labels], confidence


def _word_scores(
    words: _LetterRuns,
    word_ids: np.ndarray,
    model: LanguageModel,
    candidates: np.ndarray,
) -> np.ndarray:
    """Return `[word, candidate]` scores for `word_ids`, with -inf for languages ineligible for a word's script."""
    scores = np.full((len(word_ids), len(candidates)), -np.inf)
    for script in np.unique(words.scripts[word_ids]):
        rows = np.flatnonzero(words.scripts[word_ids] == script)
        starts = words.letter_bounds[word_ids[rows]]
        ends = words.letter_bounds[word_ids[rows] + 1]
        letter_ids, bounds = concat_ranges(starts, ends - starts), sizes_to_offsets(
            ends - starts
        )
        word_features = words.word_features[word_ids[rows]]
        unigrams, trigrams = (
            features[letter_ids] for features in words.letter_features
        )
        for column in np.flatnonzero(model.candidates[script, candidates]):
            gains = np.zeros(FEATURES)
            gains[model.features[candidates[column]]] = model.gains[candidates[column]]
            scores[rows, column] = segment_sums(
                gains.take(unigrams) + gains.take(trigrams), bounds
            ) + gains.take(word_features)
    return scores


def _feature_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[corpus.Columns]:
    """Yield a task's partial counts per language: feature counts, followed by letter counts per script."""
    totals: dict[str, np.ndarray] = {}

    def flush_counts() -> Iterator[corpus.Columns]:
        while totals:
            language, counts = totals.popitem()
            nonzero = np.flatnonzero(counts)
            yield {
                "lang": pa.repeat(language, len(nonzero)),
                "feature": nonzero.astype(np.int32),
                "n": counts[nonzero],
            }

    for batch in corpus.text_slices(batches):
        languages = batch["lang"].dictionary_encode()
        for index, language in enumerate(languages.dictionary.to_pylist()):
            words = _LetterRuns.of(
                batch["text"].filter(languages.indices.to_numpy() == index)
            )
            counts = totals.setdefault(
                language, np.zeros(FEATURES + SCRIPT_COUNT, np.int64)
            )
            for features in (words.word_features, *words.letter_features):
                counts[:FEATURES] += np.bincount(features, minlength=FEATURES)
            np.add.at(counts[FEATURES:], words.scripts, np.diff(words.letter_bounds))
            if len(totals) >= MAX_BUFFERED_LANGUAGES:
                yield from flush_counts()
    yield from flush_counts()
