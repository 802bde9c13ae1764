"""Multi-pattern matching: find every mention of any number of arbitrary string literals in a corpus.

Texts and patterns are split into tokens: alphanumeric runs and individual other characters. Patterns are hashed
incrementally by token, and a Bloom filter of all prefix hashes tells a task when to stop extending a candidate. The
remaining candidates are joined to the full pattern hashes. Matching ignores case and the amount of whitespace, and a
match never starts or ends inside a word.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.arrays import (
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    segment_sums,
    scramble,
    to_lists,
)
from tallyworks.llm.bloom import BloomFilter
from tallyworks.llm.scripts import MARK, is_unspaced, script_of
from tallyworks.llm.words import to_code_points, map_characters

_BLANK, _IN_WORD, _ALONE = range(3)
_ODD_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class _Tokens:
    """Tokenised texts. Text i has tokens `bounds[i]:bounds[i + 1]`; `starts` and `ends` are code point offsets."""

    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Tokens":
        code_points, text_bounds = to_code_points(texts)
        kinds = map_characters(code_points, _classify_character, np.uint8)
        mid_word = (kinds == _IN_WORD) & (np.roll(kinds, 1) == _IN_WORD)
        starts, lasts = (
            np.flatnonzero((kinds != _BLANK) & ~mask)
            for mask in (mid_word, np.roll(mid_word, -1))
        )
        sizes = lasts + 1 - starts
        bounds = np.searchsorted(starts, text_bounds)
        casefolded = map_characters(
            code_points, lambda character: ord(character.casefold()[0]), np.int64
        )[kinds != _BLANK]
        hashes = segment_sums(
            scramble(concat_ranges(0, sizes) << 21 | casefolded),
            sizes_to_offsets(sizes),
        )
        offsets = starts - text_bounds[offsets_to_segment_ids(bounds)]
        return cls(bounds, offsets, offsets + sizes, hashes)

    def extended(
        self, prefix_hashes: np.ndarray, token_indices: np.ndarray, is_first: bool
    ) -> np.ndarray:
        """Return each prefix hash extended by one token."""
        follows_whitespace = (
            False
            if is_first
            else self.starts[token_indices] > self.ends[token_indices - 1]
        )
        return scramble(
            prefix_hashes * _ODD_MULTIPLIER
            + self.hashes[token_indices]
            + follows_whitespace
            + 1
        )


def compute_prefix_hashes(patterns: pa.Array) -> pa.Array:
    """Return the hash of every token prefix of each pattern, followed by its finalised hash."""
    tokens = _Tokens.of(patterns)
    sizes = np.diff(tokens.bounds)
    offsets = tokens.bounds + np.arange(len(tokens.bounds))
    hashes = np.zeros(offsets[-1], np.uint64)
    current = np.zeros(len(sizes), np.uint64)
    active = np.arange(len(sizes))
    for step in range(sizes.max(initial=0)):
        active = active[sizes[active] > step]
        current[active] = tokens.extended(
            current[active], tokens.bounds[active] + step, step == 0
        )
        hashes[offsets[active] + step] = current[active]
    hashes[offsets[1:] - 1] = _finalize_hashes(current)
    return to_lists(hashes.view(np.int64), offsets)


def build_prefix_filter(patterns: DataFrame) -> BloomFilter:
    """Build a Bloom filter from the prefix hashes in the `stages` column of a materialised DataFrame."""
    return BloomFilter.of(patterns.select(F.explode("stages").alias("hash")))


def find_candidate_mentions(
    texts: pa.Array, prefix_filter: BloomFilter, max_tokens: int
) -> np.ndarray:
    """Return sorted `text, start, end, hash` rows for all mentions.

    May include false positives, whose hash does not equal any pattern's finalised hash.
    """
    tokens = _Tokens.of(texts)
    text_ids = offsets_to_segment_ids(tokens.bounds)
    starts = np.arange(len(tokens.hashes))
    prefix_hashes = np.zeros(len(starts), np.uint64)
    step = 0
    candidates = [np.zeros((0, 4), np.int64)]
    while len(starts) and step < max_tokens:
        prefix_hashes = tokens.extended(prefix_hashes, starts + step, step == 0)
        mask = prefix_filter.may_hold(prefix_hashes)
        starts, prefix_hashes, final_hashes = (
            starts[mask],
            prefix_hashes[mask],
            _finalize_hashes(prefix_hashes[mask]),
        )
        columns = [
            text_ids[starts],
            tokens.starts[starts],
            tokens.ends[starts + step],
            final_hashes.view(np.int64),
        ]
        candidates.append(
            np.column_stack(columns)[prefix_filter.may_hold(final_hashes)]
        )
        step += 1
        has_next_token = starts + step < tokens.bounds[text_ids[starts] + 1]
        starts = starts[has_next_token]
        prefix_hashes = prefix_hashes[has_next_token]
    return np.unique(np.concatenate(candidates), axis=0)


def _finalize_hashes(prefix_hashes: np.ndarray) -> np.ndarray:
    return scramble(~prefix_hashes)


def _classify_character(character: str) -> int:
    if character.isspace():
        return _BLANK
    return (
        _IN_WORD
        if (character.isalnum() or script_of(character) == MARK)
        and not is_unspaced(character)
        else _ALONE
    )
