"""Batched Viterbi decoding with a constant label-switch penalty, for texts of any length.

Scores are streamed in windows of words, with constant state per label carried between windows. No backpointer
table is needed, because a path that switches label always extends the best overall path at the previous word. It is
enough to record, for each word, the final label of that best path and the word at which its final span starts.
"""

from collections.abc import Iterable

import numpy as np

from tallyworks.llm.arrays import sizes_to_offsets


def decode_spans(
    windows: Iterable[np.ndarray], offsets: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starting word index and label of each span on each text's best path, in order.

    `windows` are consecutive slices of `scores[word, label]`, and text i covers words `offsets[i]:offsets[i + 1]`.
    Ties favour keeping the current label, and the lowest label wins among equally good paths.
    """
    best_labels, best_span_starts = np.empty((2, offsets[-1]), np.int64)
    window_start, prev_gaps, last_switch = 0, 0.0, 0
    for scores in windows:
        word_indices = np.arange(window_start, window_start + len(scores))
        local_offsets = (
            np.unique(offsets.clip(window_start, window_start + len(scores)))
            - window_start
        )
        gaps = _compute_score_gaps(
            scores,
            local_offsets,
            0.0 if window_start in offsets else prev_gaps,
            penalty,
        )
        # A label that trails the best path by more than the penalty starts a new span at the next word.
        switches = np.maximum.accumulate(
            np.where(gaps < -penalty, word_indices + 1, last_switch), axis=1
        )
        best_labels[word_indices] = gaps.argmax(axis=0)
        best_span_starts[word_indices] = switches[
            best_labels[word_indices], word_indices - window_start
        ]
        window_start = window_start + len(scores)
        prev_gaps = gaps[:, -1].clip(min=-penalty)
        last_switch = switches[:, -1:]

    starts = offsets[:-1]
    ends = offsets[1:]
    span_starts = [offsets[:0]]
    while (unfinished := starts < ends).any():
        starts = starts[unfinished]
        ends = ends[unfinished]
        ends = np.maximum(best_span_starts[ends - 1], starts)
        span_starts.append(ends)
    span_starts = np.sort(np.concatenate(span_starts))
    return span_starts, best_labels[np.append(span_starts, offsets[-1])[1:] - 1]


def _compute_score_gaps(
    scores: np.ndarray,
    offsets: np.ndarray,
    initial_gaps: np.ndarray | float,
    penalty: float,
) -> np.ndarray:
    """Return the score of the best path ending at each `[label, word]`, relative to the best path at that word.

    The first text starts from `initial_gaps`, as it may continue from the previous window.
    """
    lengths = np.diff(offsets)
    # Order words by position within their text, longest text first, so each step works on a contiguous slice.
    positions = np.arange(len(scores)) - np.repeat(offsets[:-1], lengths)
    step_offsets = sizes_to_offsets(np.bincount(positions))
    packed_indices = step_offsets[positions] + np.repeat(
        np.argsort(np.argsort(-lengths)), lengths
    )

    gaps = np.empty(scores.shape[::-1])
    gaps[:, packed_indices] = scores.T
    prev_gaps = np.zeros((scores.shape[1], len(lengths)))
    prev_gaps[:, packed_indices[0]] = initial_gaps
    for start, stop in zip(step_offsets[:-1].tolist(), step_offsets[1:].tolist()):
        current = gaps[:, start:stop]
        current += prev_gaps[:, : stop - start]
        current -= np.maximum.reduce(current)
        prev_gaps = np.maximum(current, -penalty)
    return gaps.take(packed_indices, axis=1)
