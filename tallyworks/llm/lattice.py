"""Segmentation lattices over a fixed subword vocabulary, with forward-backward computed in log space."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece

from tallyworks.llm.arrays import sizes_to_offsets, from_binary, offsets_to_segment_ids

WORD_START = "▁"
# Sentinel byte that never occurs in UTF-8. It terminates every word, so no piece can cross a word boundary.
_BARRIER = 0xFF


@dataclass(frozen=True)
class Vocabulary:
    """Subword pieces in a byte trie. `branches[n]` is the edge into node n + 1, encoded as `parent * 256 + byte`.

    `piece_at[node]` is an index into `pieces`, or -1. `log_chances` holds the log probability of each piece, plus
    a final entry for the end-of-text token.
    """

    pieces: list[bytes]
    log_chances: np.ndarray
    branches: pd.Index
    piece_at: np.ndarray

    @classmethod
    def load(cls, model_file: str) -> "Vocabulary":
        """Load the vocabulary from a SentencePiece model.

        Unigram model scores are log probabilities. BPE model scores are integers that only rank the pieces,
        so they are converted to probabilities using Zipf's law.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        ids = [
            i
            for i in ids
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
        ]
        scores = np.array([model.get_score(i) for i in ids])
        if (scores == np.rint(scores)).all():
            scores = -np.log1p(np.argsort(np.argsort(-scores, kind="stable")))
        return cls.of(
            {
                model.id_to_piece(i).replace(WORD_START, " ").encode(): score
                for i, score in zip(ids, scores)
            }
        )

    @classmethod
    def of(cls, scores: dict[bytes, float]) -> "Vocabulary":
        """Build a vocabulary from log weights, where a space marks the start of a word.

        Missing single bytes and the end-of-text token get the minimum weight.
        """
        min_score = min(scores.values())
        scores = {bytes([byte]): min_score for byte in range(_BARRIER)} | scores
        transitions: dict[int, int] = {}
        terminal_nodes = []
        for piece in scores:
            node = 0
            for byte in piece:
                node = transitions.setdefault(node * 256 + byte, len(transitions) + 1)
            terminal_nodes.append(node)
        piece_at = np.full(len(transitions) + 1, -1)
        piece_at[terminal_nodes] = np.arange(len(terminal_nodes))
        weights = np.array([*scores.values(), min_score])
        return cls(
            list(scores),
            weights - np.logaddexp.reduce(weights),
            pd.Index(list(transitions)),
            piece_at,
        )


@dataclass(frozen=True)
class Lattice:
    """A DAG over a batch of words, with a node at every byte boundary and an edge for every matching piece.

    Word i spans nodes `firsts[i]` to `lasts[i]`. `depths` holds each node's offset within its word.
    """

    firsts: np.ndarray
    lasts: np.ndarray
    depths: np.ndarray
    sources: np.ndarray
    targets: np.ndarray
    pieces: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, vocabulary: Vocabulary) -> "Lattice":
        word_bytes, byte_offsets = from_binary(words)
        node_offsets = byte_offsets + 2 * np.arange(len(byte_offsets))
        data = np.full(node_offsets[-1], _BARRIER, np.uint8)
        data[node_offsets[:-1]] = ord(" ")
        data[
            np.arange(len(word_bytes)) + 2 * offsets_to_segment_ids(byte_offsets) + 1
        ] = word_bytes

        edges = [(np.zeros(0, np.int64),) * 3]
        sources = np.flatnonzero(data != _BARRIER)
        trie_nodes = np.zeros(len(sources), np.int64)
        length = 0
        while len(sources):
            trie_nodes = (
                vocabulary.branches.get_indexer(
                    trie_nodes * 256 + data[sources + length]
                )
                + 1
            )
            active = np.flatnonzero(trie_nodes)
            sources = sources[active]
            trie_nodes = trie_nodes[active]
            length = length + 1
            piece_ids = vocabulary.piece_at[trie_nodes]
            matched = np.flatnonzero(piece_ids >= 0)
            edges.append(
                (sources[matched], sources[matched] + length, piece_ids[matched])
            )
        depths = np.arange(len(data)) - np.repeat(
            node_offsets[:-1], np.diff(node_offsets)
        )
        depths = depths.astype(np.min_scalar_type(depths.max(initial=0)))
        return cls(
            node_offsets[:-1],
            node_offsets[1:] - 1,
            depths,
            *map(np.concatenate, zip(*edges))
        )

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return each word's log likelihood, marginalised over all its segmentations."""
        return self._sweep(log_probs, forward=True)[self.lasts]

    def expected_uses(
        self, log_probs: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count under the posterior over segmentations, weighted by `word_counts`."""
        log_alpha = self._sweep(log_probs, forward=True)
        log_beta = self._sweep(log_probs, forward=False)
        log_scale = np.repeat(
            np.log(word_counts) - log_alpha[self.lasts], self.lasts - self.firsts + 1
        )
        edge_counts = np.exp(
            (log_alpha + log_scale)[self.sources]
            + log_probs[self.pieces]
            + log_beta[self.targets]
        )
        return np.bincount(self.pieces, edge_counts, len(log_probs))

    def _sweep(self, log_probs: np.ndarray, forward: bool) -> np.ndarray:
        """Return each node's forward (from the word start) or backward (to the word end) log probability."""
        sources, targets = (
            (self.sources, self.targets) if forward else (self.targets, self.sources)
        )
        depths = self.depths[sources]
        order = np.argsort(depths, kind="stable")
        sources = sources[order]
        targets = targets[order]
        weights = log_probs[self.pieces[order]]
        layers = [
            slice(*pair)
            for pair in pairwise(sizes_to_offsets(np.bincount(depths)).tolist())
        ]
        totals = np.full(len(self.depths), -np.inf)
        totals[self.firsts if forward else self.lasts] = 0
        # Edges leaving the same depth have distinct targets, so each layer is a single vectorised update.
        for layer in layers if forward else reversed(layers):
            totals[targets[layer]] = np.logaddexp(
                totals[targets[layer]], totals[sources[layer]] + weights[layer]
            )
        return totals
