"""Inputs to the quality classifier: heuristic labeling function votes and hashed features.

Neither depends on a language-specific word list, and scripts written without spaces are split into two-character
words, so a single model works for a multilingual corpus.
"""

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyworks.llm.arrays import (
    from_binary,
    offsets_to_segment_ids,
    segment_value_counts,
    segment_sums,
    scramble,
)
from tallyworks.llm.scripts import UNSPACED_CHARACTER
from tallyworks.llm.weak_labels import ABSTAIN, BAD, GOOD
from tallyworks.llm.words import Words, to_code_points, map_characters, hash_strings

SHAPE_FEATURES = 1024
WORD_FEATURES = 256
# Word features are weighted below shape features because they also encode language and topic.
WORD_WEIGHT = 0.25

REPETITION_WINDOW = 8
PHRASE_WORDS = 5
MAX_WORD_LENGTH = 40
# Lower bounds for normal prose: entropy in bits per byte, and the fraction of Latin letters that are vowels.
BASELINE_ENTROPY = 3.5
BASELINE_VOWEL_RATIO = 0.3
MIN_SCORABLE_BYTES = 40

_END, _LOWER, _UPPER, _DIGIT, _PUNCTUATION, _SYMBOL = range(6)
_VOWELS, _CONSONANTS = (
    list(letters + letters.upper()) for letters in (b"aeiouy", b"bcdfghjklmnpqrstvwxz")
)
_PROSE_PUNCTUATION = ".,;:!?'\"()-"


@dataclass(frozen=True)
class LabelingFunction:
    """Votes good when the signal named by `symptom` is low and bad when it is high. Abstains in between and on short texts."""

    symptom: str
    good_up_to: float
    bad_from: float
    min_words: int = 3

    def votes(self, ratios: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
        conditions = [
            word_counts < self.min_words,
            ratios <= self.good_up_to,
            ratios >= self.bad_from,
        ]
        return np.select(conditions, [ABSTAIN, GOOD, BAD], ABSTAIN)


# Text-level labeling functions. If any of them votes bad, every word in the text counts as irregular.
TEXT_LABELING_FUNCTIONS = (
    LabelingFunction("repeated_phrases", good_up_to=-1, bad_from=0.6, min_words=20),
    LabelingFunction("overlong_words", good_up_to=-1, bad_from=0.8, min_words=1),
    LabelingFunction("low_entropy", good_up_to=-1, bad_from=0.4, min_words=1),
    LabelingFunction("few_vowels", good_up_to=-1, bad_from=0.7, min_words=1),
)
# The absence of one specific defect is weak evidence, so narrow functions never vote good. The broad ones overlap them.
LABELING_FUNCTIONS = (
    *TEXT_LABELING_FUNCTIONS,
    LabelingFunction("without_letters", good_up_to=-1, bad_from=0.35),
    LabelingFunction("with_symbols", good_up_to=-1, bad_from=0.25),
    LabelingFunction("heaped_punctuation", good_up_to=-1, bad_from=0.35),
    LabelingFunction("shouted", good_up_to=-1, bad_from=0.4),
    LabelingFunction("stuttered", good_up_to=-1, bad_from=0.3, min_words=5),
    LabelingFunction("echoed_pair", good_up_to=-1, bad_from=0.3, min_words=5),
    LabelingFunction("irregular", good_up_to=0.2, bad_from=0.35),
    LabelingFunction("in_irregular_run", good_up_to=0.4, bad_from=0.6),
    LabelingFunction("unlike_prose", good_up_to=0.25, bad_from=0.4),
)
NUM_FEATURES = SHAPE_FEATURES + WORD_FEATURES + len(TEXT_LABELING_FUNCTIONS)


@dataclass(frozen=True)
class Signals:
    """The word count, votes and `NUM_FEATURES` feature values of each text in a batch."""

    word_counts: np.ndarray
    votes: np.ndarray
    features: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Signals":
        words = Words.between_blanks(
            pc.replace_substring_regex(texts, f"{UNSPACED_CHARACTER}{{1,2}}", r" \0")
        )
        text_indices = offsets_to_segment_ids(words.bounds)
        word_counts = words.sizes
        code_points, offsets = to_code_points(words.vocabulary)
        char_classes = map_characters(code_points, _classify_character, np.uint8)
        char_class_counts = [
            segment_sums(char_classes == char_class, offsets)
            for char_class in (_LOWER, _UPPER, _DIGIT, _PUNCTUATION, _SYMBOL)
        ]

        ratios = _compute_text_signals(texts, words, np.diff(offsets) - 1)
        is_bad_text = np.any(
            [
                lf.votes(ratios[lf.symptom], word_counts) == BAD
                for lf in TEXT_LABELING_FUNCTIONS
            ],
            axis=0,
        )
        severities = [
            (2 * ratios[lf.symptom] / lf.bad_from - 1).clip(0, 1)
            for lf in TEXT_LABELING_FUNCTIONS
        ]
        word_flags = _compute_word_signals(
            words, text_indices, is_bad_text, *char_class_counts
        )
        ratios |= {
            name: segment_sums(flags, words.bounds) / word_counts.clip(min=1)
            for name, flags in word_flags.items()
        }
        votes = np.column_stack(
            [lf.votes(ratios[lf.symptom], word_counts) for lf in LABELING_FUNCTIONS]
        )

        # A word's shape encodes its count per character class (0, 1 or 2+) and whether it repeats earlier words.
        shapes = sum(
            count.clip(max=2) * 3**index
            for index, count in enumerate(char_class_counts)
        )[words.codes]
        shapes = shapes * 4 + word_flags["stuttered"] * 2 + word_flags["echoed_pair"]
        previous_shapes = np.roll(shapes, 1)
        previous_shapes[words.bounds[:-1][word_counts > 0]] = 0
        shape_features = _hash_features(
            words,
            SHAPE_FEATURES,
            scramble(shapes),
            scramble(shapes << 16 | previous_shapes),
        )
        word_features = _hash_features(
            words,
            WORD_FEATURES,
            hash_strings(pc.utf8_lower(words.vocabulary))[words.codes],
        )
        return cls(
            word_counts,
            votes,
            np.column_stack(
                [shape_features, WORD_WEIGHT * word_features, *np.float32(severities)]
            ),
        )


def _hash_features(
    words: Words, num_buckets: int, *hash_arrays: np.ndarray
) -> np.ndarray:
    """Build a unit vector per text from per-word hashes, using the square root of each bucket's relative frequency."""
    row_offsets = offsets_to_segment_ids(words.bounds) * num_buckets
    word_counts = words.sizes
    counts = sum(
        np.bincount(
            row_offsets + (hashes % num_buckets).view(np.int64),
            minlength=len(word_counts) * num_buckets,
        )
        for hashes in hash_arrays
    )
    return np.sqrt(
        counts.reshape(-1, num_buckets)
        / (len(hash_arrays) * word_counts.clip(min=1))[:, None],
        dtype=np.float32,
    )


def _compute_text_signals(
    texts: pa.Array, words: Words, word_lengths: np.ndarray
) -> dict[str, np.ndarray]:
    """Score every text from 0 to 1 on each signal used by `TEXT_LABELING_FUNCTIONS`."""
    shingles = words.shingles(PHRASE_WORDS)
    text_indices, _, shingle_counts = segment_value_counts(
        (shingles.hashes >> 32).view(np.int64), offsets_to_segment_ids(shingles.bounds)
    )
    lengths = word_lengths[words.codes]
    overlong_chars, total_chars = (
        segment_sums(values, words.bounds)
        for values in (lengths * (lengths > MAX_WORD_LENGTH), lengths)
    )

    data, offsets = from_binary(texts)
    sizes = np.diff(offsets)
    byte_counts = np.bincount(
        offsets_to_segment_ids(offsets) << 8 | data, minlength=len(sizes) << 8
    ).reshape(-1, 256)
    entropy = np.log2(sizes.clip(min=1)) - (
        byte_counts * np.log2(byte_counts.clip(min=1))
    ).sum(axis=1) / sizes.clip(min=1)
    # Any non-ASCII letter may be a vowel. Each has exactly one UTF-8 lead byte (0xC0 or above).
    vowels = byte_counts[:, _VOWELS].sum(axis=1) + byte_counts[:, 0xC0:].sum(axis=1)
    letters = vowels + byte_counts[:, _CONSONANTS].sum(axis=1)
    vowel_ratio = vowels / letters.clip(min=1)
    return {
        "repeated_phrases": np.bincount(text_indices, shingle_counts - 1, len(sizes))
        / np.diff(shingles.bounds).clip(min=1),
        "overlong_words": overlong_chars / total_chars.clip(min=1),
        "low_entropy": (sizes >= MIN_SCORABLE_BYTES)
        * (1 - entropy / BASELINE_ENTROPY).clip(min=0),
        "few_vowels": (letters >= MIN_SCORABLE_BYTES)
        * (1 - vowel_ratio / BASELINE_VOWEL_RATIO).clip(min=0),
    }


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if category == "Lu":
        return _UPPER
    if category[0] == "P":
        return (
            _PUNCTUATION
            if character in _PROSE_PUNCTUATION or not character.isascii()
            else _SYMBOL
        )
    return {"Z": _END, "L": _LOWER, "M": _LOWER, "N": _DIGIT}.get(category[0], _SYMBOL)


def _compute_word_signals(
    words: Words,
    text_indices: np.ndarray,
    is_bad_text: np.ndarray,
    *char_class_counts: np.ndarray,
) -> dict[str, np.ndarray]:
    """Return a boolean mask over all words in the texts for each word-level signal."""
    lower, upper, digits, punctuation, symbols = char_class_counts
    vocabulary_flags = {
        "without_letters": lower + upper == 0,
        "with_symbols": symbols > 0,
        "heaped_punctuation": (punctuation + symbols > 1)
        & (6 * (punctuation + symbols) > lower + upper),
        "shouted": (upper > 1) & (lower == 0),
    }
    word_flags = {name: flags[words.codes] for name, flags in vocabulary_flags.items()}
    text_word_keys = text_indices << 32 | words.codes
    word_flags["stuttered"] = _equals_lagged(text_word_keys, 1)
    word_flags["echoed_pair"] = np.zeros(len(text_word_keys), bool)
    for lag in range(1, REPETITION_WINDOW + 1):
        is_repeat = _equals_lagged(text_word_keys, lag)
        word_flags["echoed_pair"][1:] |= is_repeat[1:] & is_repeat[:-1]
    is_irregular = np.logical_or.reduce(
        [*word_flags.values(), is_bad_text[text_indices]]
    )
    follows_irregular = np.roll(is_irregular, 1) & _equals_lagged(text_indices, 1)
    return word_flags | {
        "irregular": is_irregular,
        "in_irregular_run": is_irregular | follows_irregular,
        "unlike_prose": is_irregular | ((digits > 0) | (upper > 1))[words.codes],
    }


def _equals_lagged(values: np.ndarray, lag: int) -> np.ndarray:
    is_equal = np.zeros(len(values), bool)
    is_equal[lag:] = values[lag:] == values[:-lag]
    return is_equal
