"""Euclidean locality-sensitive hashing with 2-stable projections (Datar, Immorlica, Indyk and Mirrokni, 2004)."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tallyworks.llm.arrays import chunk_by_weight, concat_ranges, scramble

# A cell width of four times the search radius is close to optimal for separating near pairs from far pairs.
CELL_WIDTHS_PER_RADIUS = 4.0
MIN_RADIUS = 1e-3
ORTHOGONAL_DISTANCE = math.sqrt(2)
EXPECTED_RANDOM_COLLISIONS = 0.1
# Quantizing at this scale makes dot products exact, so a vector gets the same keys in any batch and on any machine.
QUANTIZATION_SCALE = 2.0**20
CELLS_PER_STEP = 2**21


def collision_probability(distance: float, width: float) -> float:
    """Return the probability that a single projection maps two points at this distance to the same cell."""
    ratio = width / distance
    return math.erf(ratio / math.sqrt(2)) - math.sqrt(2 / math.pi) / ratio * (
        1 - math.exp(-(ratio**2) / 2)
    )


def random_collision_probability(min_cosine: float) -> float:
    """Return the per-projection collision probability of unrelated (orthogonal) vectors."""
    return collision_probability(
        ORTHOGONAL_DISTANCE, CELL_WIDTHS_PER_RADIUS * _radius(min_cosine)
    )


@dataclass(frozen=True)
class HashFamily:
    """An LSH family of `tables` hash tables, each keyed by the cells of `projections` random projections."""

    tables: int
    projections: int
    width: float
    seed: int = 0

    @classmethod
    def tuned(
        cls, min_cosine: float, group_size: int, false_negative_rate: float
    ) -> "HashFamily":
        """Build a family with enough projections to separate unrelated vectors in a group of this size, and enough
        tables to stay within `false_negative_rate` at the threshold. Closer pairs are missed far less often.
        """
        projections = math.ceil(
            math.log(
                EXPECTED_RANDOM_COLLISIONS / max(group_size, 1),
                random_collision_probability(min_cosine),
            )
        )
        return cls.with_projections(min_cosine, projections, false_negative_rate)

    @classmethod
    def with_projections(
        cls,
        min_cosine: float,
        projections: int,
        false_negative_rate: float,
        seed: int = 0,
    ) -> "HashFamily":
        """Use the fewest tables that meet `false_negative_rate`. Zero projections give one table with one bucket."""
        radius = _radius(min_cosine)
        width = CELL_WIDTHS_PER_RADIUS * radius
        table_recall = collision_probability(radius, width) ** projections
        return cls(
            (
                math.ceil(math.log(false_negative_rate) / math.log1p(-table_recall))
                if table_recall < 1
                else 1
            ),
            projections,
            width,
            seed,
        )

    def keys(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Hash unit vectors to bucket keys, one column per table. Trailing zeros do not change a vector's keys."""
        rng = np.random.default_rng(self.seed)
        total_projections = self.tables * self.projections
        offsets = rng.random(total_projections)
        multipliers = rng.integers(2**63, size=total_projections) | 1
        directions = np.rint(
            rng.standard_normal((unit_vectors.shape[1], total_projections))
            * QUANTIZATION_SCALE
        )
        keys = np.empty((len(unit_vectors), self.tables), np.int64)
        for chunk in chunk_by_weight(
            np.full(len(unit_vectors), total_projections), CELLS_PER_STEP
        ):
            cells = np.floor(
                np.rint(unit_vectors[chunk] * QUANTIZATION_SCALE)
                @ directions
                / (QUANTIZATION_SCALE * QUANTIZATION_SCALE * self.width)
                + offsets
            )
            keys[chunk] = (
                (cells.astype(np.int64) * multipliers)
                .reshape(len(cells), self.tables, self.projections)
                .sum(2)
            )
        return scramble(keys + np.arange(self.tables)).view(np.int64)


def colliding_pairs(
    keys: np.ndarray, groups: np.ndarray, split: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the distinct pairs of rows that share a key and belong to different groups, in bounded batches.

    If `split` is above 0, only pair rows before that index with rows at or after it.
    """
    n_rows, n_tables = keys.shape
    # Replace each key's low bits with the group index, so sorting orders the rows by bucket and then by group.
    group_mask = (1 << n_rows.bit_length()) - 1
    codes = keys & ~group_mask | np.unique(groups, return_inverse=True)[1][:, None]
    order = np.argsort(codes[split:], axis=None)
    sorted_codes = codes[split:].ravel()[order]
    sorted_rows = split + order // n_tables
    probe_codes = codes[: split or n_rows]
    starts, stops = (
        np.searchsorted(sorted_codes, code, "right")
        for code in (probe_codes, probe_codes | group_mask)
    )
    if split:
        earlier_starts, earlier_stops = (
            np.searchsorted(sorted_codes, code)
            for code in (probe_codes & ~group_mask, probe_codes)
        )
        starts = np.hstack([starts, earlier_starts])
        stops = np.hstack([stops, earlier_stops])
    sizes = stops - starts
    for chunk in chunk_by_weight(sizes.sum(axis=1) + n_rows, CELLS_PER_STEP):
        collision_mask = np.zeros((chunk.stop - chunk.start, n_rows), bool)
        matched_rows = sorted_rows[
            concat_ranges(starts[chunk].ravel(), sizes[chunk].ravel())
        ]
        collision_mask[
            np.repeat(np.arange(len(collision_mask)), sizes[chunk].sum(axis=1)),
            matched_rows,
        ] = True
        left_rows, right_rows = np.nonzero(collision_mask)
        yield left_rows + chunk.start, right_rows


def _radius(min_cosine: float) -> float:
    return max(math.sqrt(2 - 2 * min_cosine), MIN_RADIUS)
