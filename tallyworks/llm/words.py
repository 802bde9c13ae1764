"""Tokenize a batch of texts into words, shingles and characters, stored as flat arrays."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyworks.llm.arrays import (
    sizes_to_offsets,
    from_binary,
    offsets_to_segment_ids,
    concat_ranges,
    scramble,
    to_binary,
)
from tallyworks.llm.scripts import UNSPACED_CHARACTER

# A `bytes.translate` table that lowercases A-Z and replaces non-alphanumeric ASCII with spaces.
ASCII_FOLDING = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()
_OTHER_SEPARATORS = r"[^\x00-\x7F\pL\pN\pM]"
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded tokens. Text i consists of the words `vocabulary[codes[bounds[i]:bounds[i + 1]]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def between_blanks(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace, leaving the tokens unchanged."""
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten()
        is_nonempty = pc.binary_length(words).to_numpy() > 0
        encoded = words.filter(is_nonempty).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            sizes_to_offsets(is_nonempty)[word_lists.offsets.to_numpy()],
        )

    @classmethod
    def ascii_folded(cls, texts: pa.Array) -> "Words":
        """Tokenize into runs of ASCII alphanumerics and non-ASCII characters, lowercasing A-Z."""
        data, offsets = from_binary(texts)
        folded = np.frombuffer(data.tobytes().translate(ASCII_FOLDING), np.uint8)
        return cls.between_blanks(to_binary(folded, offsets).view(pa.large_string()))

    @classmethod
    def normalised(cls, texts: pa.Array) -> "Words":
        """Tokenize into lowercase runs of letters, marks and digits. In unspaced scripts, each character is a word."""
        separated = pc.replace_substring_regex(
            pc.utf8_lower(texts), _OTHER_SEPARATORS, " "
        )
        return cls.ascii_folded(
            pc.replace_substring_regex(separated, UNSPACED_CHARACTER, r" \0 ")
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def shingles(self, width: int) -> "Shingles":
        """Hash every window of `width` consecutive words. A shorter text yields one shingle, an empty text none."""
        counts = np.maximum(self.sizes - width + 1, self.sizes > 0)
        # Zero-pad each text so shingles cannot cross into the next one. Padding does not affect a short shingle's hash.
        padded_starts = self.bounds + np.arange(len(self.bounds)) * width
        padded = np.zeros(padded_starts[-1] + width, np.uint64)
        padded[concat_ranges(padded_starts[:-1], self.sizes)] = hash_strings(
            self.vocabulary
        )[self.codes]
        rolling_hashes = np.zeros(padded_starts[-1], np.uint64)
        for offset in reversed(range(width)):
            rolling_hashes = (
                rolling_hashes * _HASH_MULTIPLIER
                + padded[offset : offset + len(rolling_hashes)]
            )
        return Shingles(
            self,
            width,
            scramble(rolling_hashes[concat_ranges(padded_starts[:-1], counts)]),
            sizes_to_offsets(counts),
        )


@dataclass(frozen=True)
class Shingles:
    """Hashed word n-grams. Text i has the shingles `hashes[bounds[i]:bounds[i + 1]]`, in order and with duplicates."""

    words: Words
    width: int
    hashes: np.ndarray
    bounds: np.ndarray

    def spelled(self, indices: np.ndarray) -> pa.Array:
        """Return the shingles at `indices` as strings of space-separated words."""
        text_ids = offsets_to_segment_ids(self.bounds)[indices]
        sizes = np.minimum(self.words.sizes[text_ids], self.width)
        positions = concat_ranges(
            self.words.bounds[text_ids] + indices - self.bounds[text_ids], sizes
        )
        words = self.words.vocabulary.take(self.words.codes[positions]).cast(
            pa.string()
        )
        return pc.binary_join(
            pa.LargeListArray.from_arrays(sizes_to_offsets(sizes), words), " "
        )


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def to_code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points and offsets of the strings, with a space appended to each string."""
    joined = " ".join([*strings.to_numpy(zero_copy_only=False), ""])
    return np.frombuffer(joined.encode("utf-32-le"), np.int32), sizes_to_offsets(
        pc.utf8_length(strings).to_numpy() + 1
    )


def map_characters(
    code_points: np.ndarray, func: Callable[[str], int], dtype: type
) -> np.ndarray:
    """Map `func` over the characters, calling it once per distinct character."""
    counts = np.bincount(code_points)
    lookup = np.zeros(len(counts), dtype)
    distinct_code_points = np.flatnonzero(counts)
    lookup[distinct_code_points] = [
        func(chr(code_point)) for code_point in distinct_code_points
    ]
    return lookup[code_points]
