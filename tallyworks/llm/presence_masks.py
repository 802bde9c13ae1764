"""Top-k search within one inverted index shard, grouping documents by the query terms they contain.

Each term has a bitmap over the shard's documents. Transposing the bitmaps of a query's terms gives each document's
presence mask. A document's score is bounded by the sum of its terms' maximum impacts, so distinct masks are
evaluated in descending order of upper bound until no remaining mask can reach the k-th best score.
"""

from dataclasses import dataclass

import numpy as np

from tallyworks.llm.arrays import offsets_to_segment_ids

WORD_BITS = 64
INITIAL_DOCUMENT_COUNT = 32
# Limits the number of (document, term) pairs looked up at once.
PAIRS_PER_STEP = 2**20

_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.int64)


@dataclass(frozen=True)
class MaskGroups:
    """Document groups by descending score upper bound (`ceilings`). Group i is `members[bounds[i]:bounds[i + 1]]`."""

    members: np.ndarray
    bounds: np.ndarray
    ceilings: np.ndarray


@dataclass(frozen=True)
class TermBitmaps:
    """`words[term]` is a document bitmap. `impacts[ranks[term, i]]` is the impact of the first document in its word i."""

    words: np.ndarray
    ranks: np.ndarray
    impacts: np.ndarray
    greatest_impacts: np.ndarray

    @classmethod
    def of(
        cls, places: np.ndarray, impacts: np.ndarray, offsets: np.ndarray, num_docs: int
    ) -> "TermBitmaps":
        """Build bitmaps from posting lists. Term t's list, `places[offsets[t]:offsets[t + 1]]`, is ascending and non-empty."""
        words = np.zeros((len(offsets) - 1, -(-num_docs // WORD_BITS)), "<u8")
        np.bitwise_or.at(
            words,
            (offsets_to_segment_ids(offsets), places // WORD_BITS),
            _bit_mask(places),
        )
        popcounts = np.bitwise_count(words)
        ranks = np.cumsum(popcounts, dtype=np.int32).reshape(words.shape) - popcounts
        return cls(words, ranks, impacts, np.maximum.reduceat(impacts, offsets[:-1]))

    def groups(self, terms: np.ndarray, weights: np.ndarray) -> MaskGroups:
        """Group the documents that contain any of the terms by presence mask."""
        masks = np.empty(
            (-(-len(terms) // 8), self.words.shape[1] * WORD_BITS), np.uint8
        )
        upper_bounds = np.zeros(masks.shape[1], np.int64)
        for byte_index, term_slice in enumerate(
            slice(start, start + 8) for start in range(0, len(terms), 8)
        ):
            present = np.unpackbits(
                self.words[terms[term_slice]].view(np.uint8), axis=1, bitorder="little"
            )
            masks[byte_index] = np.bitwise_or.reduce(
                present << np.arange(len(present), dtype=np.uint8)[:, None]
            )
            max_scores = weights[term_slice] * self.greatest_impacts[terms[term_slice]]
            upper_bounds += (_BYTE_TO_BITS[:, : len(max_scores)] @ max_scores)[
                masks[byte_index]
            ]
        members = np.lexsort((*masks, -upper_bounds))[: np.count_nonzero(upper_bounds)]
        starts = np.flatnonzero(
            np.diff(masks[:, members], prepend=np.uint8(0)).any(axis=0)
        )
        return MaskGroups(
            members, np.append(starts, len(members)), upper_bounds[members[starts]]
        )

    def scores(
        self, terms: np.ndarray, weights: np.ndarray, doc_indices: np.ndarray
    ) -> np.ndarray:
        """Score each document as the sum of weight times impact over the terms it contains."""
        word_indices = np.ix_(terms, doc_indices // WORD_BITS)
        doc_bits = _bit_mask(doc_indices)
        words = self.words[word_indices]
        posting_indices = self.ranks[word_indices] + np.bitwise_count(
            words & (doc_bits - 1)
        )
        return weights @ np.where(
            words & doc_bits, self.impacts.take(posting_indices, mode="clip"), 0
        )

    def contenders(
        self, terms: np.ndarray, weights: np.ndarray, k: int, other_scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the documents and positive scores that rank in the top `k` alongside `other_scores`, including ties."""
        groups = self.groups(terms, weights)
        scores = np.zeros(0, np.int64)
        threshold = _top_k_threshold(other_scores, k)
        target_count = INITIAL_DOCUMENT_COUNT
        while len(scores) < (
            num_candidates := groups.bounds[
                np.count_nonzero(groups.ceilings >= threshold)
            ]
        ):
            group_end = groups.bounds[
                np.searchsorted(groups.bounds, min(target_count, num_candidates))
            ]
            stop = min(group_end, len(scores) + 1 + PAIRS_PER_STEP // len(terms))
            scores = np.append(
                scores, self.scores(terms, weights, groups.members[len(scores) : stop])
            )
            threshold = _top_k_threshold(np.append(other_scores, scores), k)
            target_count = 2 * len(scores)
        top_indices = np.flatnonzero(scores >= threshold)
        return groups.members[top_indices], scores[top_indices]


def _bit_mask(places: np.ndarray) -> np.ndarray:
    return np.uint64(1) << (places % WORD_BITS).astype(np.uint64)


def _top_k_threshold(scores: np.ndarray, k: int) -> int:
    """Return the lowest positive score that can still rank in the top `k`."""
    return max(int(np.partition(scores, -k)[-k]), 1) if len(scores) >= k else 1
