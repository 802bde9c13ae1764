"""Batched exact top-k dot product search over a block-max inverted index (Ding and Suel, 2011).

Entries are split into blocks. Short posting lists are scanned in full, since computing upper bounds would cost as
much. Long lists are stored per block, with each block's maximum weight. These maxima give an upper bound on a
block's scores, so a query scores the block with the highest bound first, then prunes blocks that cannot affect its top k.
"""

from dataclasses import dataclass

import numpy as np

from tallyworks.llm.arrays import (
    chunk_by_weight,
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    segment_sums,
)

BLOCK_SIZE = 128
# A posting list is long if it covers more than this fraction of the entries.
LONG_LIST_SHARE = 1 / 16
CELLS_PER_STEP = 2**21
# At this scale, dot products of quantized unit vectors have no rounding error, so scores do not depend on batching.
QUANTIZATION_SCALE = 2.0**24


@dataclass(frozen=True)
class Vectors:
    """Sparse vectors with norm at most 1: vector i has `terms[bounds[i]:bounds[i + 1]]`, with positive `weights`."""

    terms: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, rows: slice) -> "Vectors":
        offsets = self.bounds[rows.start : rows.stop + 1]
        return Vectors(
            self.terms[offsets[0] : offsets[-1]],
            self.weights[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )


@dataclass(frozen=True)
class BlockMaxIndex:
    """A block-max inverted index in which slot s maps to entry `entries[s]`.

    A short posting list for term t is the range `bounds[t]:bounds[t + 1]` of `slots` and `weights`. A long one is
    stored per block b as the row `blocks[b, long_lists[t]]`, whose maximum is `maxima[long_lists[t], b]`.
    """

    entries: np.ndarray
    bounds: np.ndarray
    slots: np.ndarray
    weights: np.ndarray
    long_lists: np.ndarray
    blocks: np.ndarray
    maxima: np.ndarray

    @classmethod
    def of(cls, vectors: Vectors, term_count: int) -> "BlockMaxIndex":
        terms = vectors.terms
        vector_ids = offsets_to_segment_ids(vectors.bounds)
        weights = _quantize(vectors.weights).astype(np.float32)
        doc_freqs = np.bincount(terms, minlength=term_count)
        is_long = doc_freqs > LONG_LIST_SHARE * max(len(vectors), BLOCK_SIZE)
        long_lists = np.where(is_long, np.cumsum(is_long) - 1, -1).astype(np.int32)
        in_long = is_long[terms]

        # Similar entries give tighter block maxima, so sort by highest document frequency, then by long-list weight.
        max_doc_freqs = np.zeros(len(vectors), np.int64)
        np.maximum.at(max_doc_freqs, vector_ids, doc_freqs[terms])
        entries = np.lexsort(
            (segment_sums(weights**2 * in_long, vectors.bounds), max_doc_freqs)
        )
        slots = np.argsort(entries).astype(np.int32)[vector_ids]

        blocks = np.zeros(
            (len(vectors) // BLOCK_SIZE + 1, is_long.sum(), BLOCK_SIZE), np.float32
        )
        blocks[
            slots[in_long] // BLOCK_SIZE,
            long_lists[terms[in_long]],
            slots[in_long] % BLOCK_SIZE,
        ] = weights[in_long]
        short_postings = np.flatnonzero(~in_long)[
            np.argsort(terms[~in_long], kind="stable")
        ]
        short_lists = (
            sizes_to_offsets(doc_freqs * ~is_long),
            slots[short_postings],
            weights[short_postings],
        )
        return cls(entries, *short_lists, long_lists, blocks, blocks.max(axis=2).T)

    def search(self, queries: Vectors, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the top `k` entries by positive dot product and their scores, with one row per query.

        Ties go to the lower entry id. If fewer than `k` entries share a term with a query, its entries are padded
        with -1 and its scores with 0.
        """
        top_entries = np.full((len(queries), k), -1)
        top_scores = np.zeros((len(queries), k))
        posting_counts = segment_sums(
            np.diff(self.bounds)[queries.terms], queries.bounds
        )
        for chunk in chunk_by_weight(
            posting_counts + len(self.blocks) * BLOCK_SIZE + len(self.maxima),
            CELLS_PER_STEP,
        ):
            scores = self._sums(queries[chunk], k)
            rows, slots = np.nonzero(scores >= _top_k_thresholds(scores, k))
            order = np.lexsort((self.entries[slots], -scores[rows, slots], rows))
            ranks = np.arange(len(rows)) - np.searchsorted(rows, rows)
            rows = rows[ranks < k]
            slots = slots[order][ranks < k]
            ranks = ranks[ranks < k]
            top_entries[chunk][rows, ranks], top_scores[chunk][rows, ranks] = (
                self.entries[slots],
                scores[rows, slots],
            )
        return top_entries, top_scores

    def _sums(self, queries: Vectors, k: int) -> np.ndarray:
        """Return a query-by-slot matrix of dot products. Scores in pruned blocks are only lower bounds."""
        rows = offsets_to_segment_ids(queries.bounds)
        weights = _quantize(queries.weights)
        width = len(self.blocks) * BLOCK_SIZE
        sizes = self.bounds[queries.terms + 1] - self.bounds[queries.terms]
        postings = concat_ranges(self.bounds[queries.terms], sizes)
        flat_indices = np.repeat(rows * width, sizes)
        contributions = np.repeat(weights, sizes)
        flat_indices += self.slots[postings]
        contributions *= self.weights[postings]
        scores = (
            np.bincount(flat_indices, contributions, len(queries) * width)
            .astype(np.float64, copy=False)
            .reshape(-1, width)
        )

        query_weights = np.zeros((len(queries), len(self.maxima)))
        list_ids = self.long_lists[queries.terms]
        query_weights[rows[list_ids >= 0], list_ids[list_ids >= 0]] = weights[
            list_ids >= 0
        ]
        block_scores = scores.reshape(len(queries), -1, BLOCK_SIZE)
        max_long_scores = query_weights @ self.maxima
        upper_bounds = block_scores.max(axis=2) + max_long_scores
        is_top_block = (
            np.arange(len(self.blocks)) == upper_bounds.argmax(axis=1)[:, None]
        )
        self._read(is_top_block, query_weights, block_scores)
        self._read(
            ~is_top_block
            & (max_long_scores > 0)
            & (upper_bounds >= _top_k_thresholds(scores, k)),
            query_weights,
            block_scores,
        )
        return scores

    def _read(
        self, mask: np.ndarray, query_weights: np.ndarray, scores: np.ndarray
    ) -> None:
        """Add the long posting lists' contributions to `scores[query, block]` wherever `mask` is true."""
        for block in np.flatnonzero(mask.any(axis=0)):
            query_ids = np.flatnonzero(mask[:, block])
            scores[query_ids, block] += query_weights[query_ids] @ self.blocks[block]


def _quantize(weights: np.ndarray) -> np.ndarray:
    return np.rint(weights * QUANTIZATION_SCALE) / QUANTIZATION_SCALE


def _top_k_thresholds(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the minimum positive score needed to reach the top `k` of each row."""
    kth = max(scores.shape[1] - k, 0)
    return np.partition(scores, kth, axis=1)[:, kth, None].clip(
        min=QUANTIZATION_SCALE**-2
    )
