"""Find the periodic runs in a sequence using string synchronising sets (Kempa and Kociumaka, 2019).

At scale t, every window of t symbols is hashed. A position is selected if, of the t + 1 windows from it onwards,
the first or the last has the smallest hash; windows with a period of at most t / 3 are excluded. Selection thus
depends only on the next 2t symbols (the context), and any t consecutive positions include a selected one unless the
region is highly periodic (period at most t / 3). About 2 in t positions are selected.

A run of three or more periods q, with 1.5t <= q < 3t, is not highly periodic throughout and is long enough to have
two selected positions q apart with equal contexts. Such pairs give candidate periods, which are verified by comparing
the surrounding symbols, so hash collisions cause neither false positives nor false negatives. The scale doubles on
each iteration. Periods too short for the initial scale are found by comparing the sequence with shifted copies of
itself, and the runs found so far identify the highly periodic windows at the next scale. The expected time is
O(n log n), even for a sequence that is one long run.
"""

import numpy as np

from tallyworks.llm.arrays import (
    chunk_by_weight,
    sizes_to_offsets,
    concat_ranges,
    scramble,
)

INITIAL_SCALE = 4
MIN_PERIODS = 3
COMPARISONS_PER_STEP = 2**21

_UINT64_MAX = np.iinfo(np.uint64).max


def find_runs(symbols: np.ndarray, max_period: int) -> np.ndarray:
    """Return sorted `start, end, period` rows for all maximal runs at least three times as long as their smallest period.

    The first and last symbols must be unique sentinels, and no run may have a period above `max_period`.
    """
    runs = highly_periodic_regions(symbols, 3 * INITIAL_SCALE // 2 - 1)
    scale = 1
    window_hashes = scramble(symbols)
    while 3 * scale // 2 <= max_period:
        context_hashes = scramble(
            3 * window_hashes[:-scale] + window_hashes[scale:] + 1
        )
        if scale >= INITIAL_SCALE:
            sync_positions = synchronising_positions(window_hashes, scale, runs)
            verified_runs = _verify_run_candidates(
                symbols,
                *_find_run_candidates(
                    sync_positions, context_hashes[sync_positions], scale
                ),
                scale
            )
            runs = _deduplicate_runs(np.concatenate([runs, *verified_runs]))
        window_hashes, scale = context_hashes, 2 * scale
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def highly_periodic_regions(symbols: np.ndarray, max_period: int) -> np.ndarray:
    """Find the short-period runs, which contain no synchronising position at the larger scales."""
    runs = []
    for period in range(1, max_period + 1):
        starts, stops = _true_intervals(symbols[period:] == symbols[:-period])
        candidates = np.column_stack(
            [starts, stops + period, np.full(len(starts), period)]
        )
        runs.append(candidates[stops - starts >= (MIN_PERIODS - 1) * period])
    return _deduplicate_runs(np.concatenate(runs))


def synchronising_positions(
    window_hashes: np.ndarray, scale: int, runs: np.ndarray
) -> np.ndarray:
    """Select the synchronising positions. `runs` must include every run with a period of up to `scale` / 3."""
    starts, ends, _ = runs[
        (3 * runs[:, 2] <= scale) & (runs[:, 1] - runs[:, 0] >= scale)
    ].T
    ranks = window_hashes >> 1
    ranks[concat_ranges(starts, ends - starts - scale + 1)] = _UINT64_MAX
    endpoint_minima = np.minimum(ranks[:-scale], ranks[scale:])
    return np.flatnonzero(
        (endpoint_minima <= _sliding_minima(ranks, scale)[:-1])
        & (endpoint_minima != _UINT64_MAX)
    )


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window, treating it as a suffix of one block plus a prefix of the next."""
    blocks = np.pad(
        values, (0, -len(values) % width), constant_values=_UINT64_MAX
    ).reshape(-1, width)
    prefix_minima = np.minimum.accumulate(blocks, axis=1).ravel()
    suffix_minima = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(
        suffix_minima[: len(values) - width + 1], prefix_minima[width - 1 : len(values)]
    )


def _find_run_candidates(
    sync_positions: np.ndarray, context_hashes: np.ndarray, scale: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions whose context recurs at a distance in this scale's period range, and those distances.

    A selected context cannot recur within a third of the scale, so the loop ends after about nine iterations.
    """
    order = np.argsort(context_hashes, kind="stable")
    sync_positions = sync_positions[order]
    context_hashes = context_hashes[order]
    active = np.arange(len(sync_positions))
    step = 0
    positions = [sync_positions[:0]]
    periods = [sync_positions[:0]]
    while len(active):
        step += 1
        active = active[active + step < len(sync_positions)]
        active = active[context_hashes[active + step] == context_hashes[active]]
        distances = sync_positions[active + step] - sync_positions[active]
        active = active[distances < 3 * scale]
        distances = distances[distances < 3 * scale]
        positions.append(sync_positions[active[2 * distances >= 3 * scale]])
        periods.append(distances[2 * distances >= 3 * scale])
    return np.concatenate(positions), np.concatenate(periods)


def _verify_run_candidates(
    symbols: np.ndarray, positions: np.ndarray, periods: np.ndarray, scale: int
) -> list[np.ndarray]:
    """Find the runs around the candidates. Candidates recur every period in a run, so their search ranges cover it."""
    if not len(positions):
        return []
    order = np.lexsort((positions, periods))
    positions = positions[order]
    periods = periods[order]
    lows = (positions - periods).clip(min=0)
    highs = np.minimum(positions + periods + 2 * scale, len(symbols) - periods)
    is_range_start = np.append(
        True, (periods[1:] != periods[:-1]) | (lows[1:] > highs[:-1])
    )
    lows, periods, sizes = (
        lows[is_range_start],
        periods[is_range_start],
        highs[np.roll(is_range_start, -1)] - lows[is_range_start],
    )

    runs = []
    for chunk in chunk_by_weight(sizes, COMPARISONS_PER_STEP):
        indices = concat_ranges(lows[chunk], sizes[chunk])
        period = np.repeat(periods[chunk], sizes[chunk])
        starts, stops = _true_intervals(symbols[indices] == symbols[indices + period])
        # An interval touching its search range's boundary may extend past it, so it is not a run of a candidate period.
        range_offsets = sizes_to_offsets(sizes[chunk])
        is_interior = np.searchsorted(range_offsets, starts) == np.searchsorted(
            range_offsets, stops, "right"
        )
        is_run = is_interior & (stops - starts >= (MIN_PERIODS - 1) * period[starts])
        runs.append(
            np.column_stack(
                [
                    indices[starts],
                    indices[stops - 1] + 1 + period[starts],
                    period[starts],
                ]
            )[is_run]
        )
    return runs


def _true_intervals(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def _deduplicate_runs(runs: np.ndarray) -> np.ndarray:
    """Keep the smallest period for each `start, end`, since a run can also be detected at multiples of its period."""
    runs = runs[np.lexsort(runs.T[::-1])]
    return runs[np.diff(runs[:, :2], axis=0, prepend=-1).any(axis=1)]
