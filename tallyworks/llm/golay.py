"""Fuzzy hashing with the perfect binary Golay code.

Each 23-bit word is within Hamming distance 3 of exactly one of 4096 codewords, and decodes to it. Decoding a word
and its 23 single-bit neighbours gives either one or six codeword indices, called its fuzzy indices. Two words
within Hamming distance 2 are both within distance 1 of a common word, so they share an index.
"""

from itertools import combinations

import numpy as np

WORD_BITS = 23
INDEX_BITS = 12
CHECK_BITS = WORD_BITS - INDEX_BITS
MAX_INDICES = 6
# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b110001110101


def syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial, which is 0 for a codeword."""
    for shift in reversed(range(INDEX_BITS)):
        words = words ^ (words >> (shift + CHECK_BITS) & 1) * (GENERATOR << shift)
    return words


def correction_table() -> np.ndarray:
    """Map each syndrome to the six XOR masks that give nearby codewords. A single mask is repeated six times."""
    bit_masks = [1 << bit for bit in range(WORD_BITS)]
    error_patterns = np.array(
        [sum(bits) for weight in range(4) for bits in combinations(bit_masks, weight)]
    )
    coset_leaders = error_patterns[np.argsort(syndromes(error_patterns))]
    neighbour_masks = np.array([0, *bit_masks])
    corrections = (
        neighbour_masks
        ^ coset_leaders[
            np.arange(len(coset_leaders))[:, None] ^ syndromes(neighbour_masks)
        ]
    )
    return np.array(
        [np.resize(np.unique(patterns), MAX_INDICES) for patterns in corrections]
    )


def fuzzy_indices(
    words: np.ndarray, corrections: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of word positions and codeword indices, with one or six entries per word."""
    indices = (words[:, None] ^ corrections[syndromes(words)]) >> CHECK_BITS
    is_distinct = indices != indices[:, :1]
    is_distinct[:, 0] = True
    return np.nonzero(is_distinct)[0], indices[is_distinct]
