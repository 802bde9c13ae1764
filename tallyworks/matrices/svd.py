"""Truncated singular value decomposition of dense matrices using tiled LOBPCG.

Treat each matrix A as tall (transposing it if wide) and let G = A'A. A thin basis B is stored in row blocks aligned
with A's tiles. Each iteration computes GB with two joins against the tiles, then sums the small Gram matrix of [B, GB]
over the blocks. This yields the Ritz vectors, their residuals, and the linear combination of [B, GB] that forms the
next basis. Regardless of matrix size, a task holds at most one tile, one block and one Gram matrix at a time.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.matrices.store import SHAPE_COLUMNS, DenseMatrices
from tallyworks.matrices.tiles import (
    TILE_SIZE,
    tile_extent,
    pack_tiles,
    rows_to_strips,
    unpack_tile,
)
from tallyworks.operators.joins import Salting, lookup_join, repeated_lookup
from tallyworks.operators.user_code import Reducer, reduce_by_key
from tallyworks.sources.workspace import IterationState, materialize

TOLERANCE = 0.005
SUBSPACE_SIZE = 16
MAX_ITERATIONS = 200
TILES_PER_CHUNK = 64
# Basis directions with Gram eigenvalues below this fraction of the largest are treated as rounding noise.
RANK_CUTOFF = 1e-8

LONG = ["matrix_id", "long_block"]
SHORT = ["matrix_id", "short_block"]


@dataclass(frozen=True)
class Decomposition:
    """Matrices approximated as left * diag(values) * right transposed."""

    values: DataFrame
    left: DenseMatrices
    right: DenseMatrices


def truncated_svd(dense: DenseMatrices, rank: int = 3) -> Decomposition:
    """Compute each matrix's top `rank` components, with singular value errors within 1% of the largest value."""
    row_max_abs = F.array_max(F.transform("vals", lambda value: F.abs(value)))
    scales = dense.rows.groupBy("matrix_id").agg(F.max(row_max_abs).alias("scale"))
    shapes = materialize(
        dense.shapes.join(scales, "matrix_id").withColumn(
            "is_wide", F.col("ncol") > F.col("nrow")
        )
    )
    tiles = materialize(_build_tall_tiles(dense.rows, shapes))
    short_vectors = _run_subspace_iteration(tiles, shapes, rank)

    scaled_values = materialize(
        short_vectors.filter("short_block = 0")
        .select("matrix_id", "values")
        .join(shapes, "matrix_id")
    )
    values = scaled_values.select("matrix_id", "scale", F.posexplode("values"))
    values = values.selectExpr(
        "matrix_id", "pos + 1L AS component", "col * scale AS singular_value"
    )

    def divide_by_singular_value(cell: Column, index: Column) -> Column:
        return F.zeroifnull(
            F.try_divide(cell, F.get("values", index % F.size("values")))
        )

    scaled_vectors = short_vectors.select(
        *SHORT, F.transform("cells", divide_by_singular_value).alias("cells")
    )
    long_vectors = materialize(
        _multiply_blocks(
            lookup_join(tiles, scaled_vectors, SHORT, piece=TILES_PER_CHUNK), LONG
        )
    )
    tall_shapes = shapes.filter(~F.col("is_wide"))
    wide_shapes = shapes.filter("is_wide")

    def build_factor(
        height_column: str, long_side_shapes: DataFrame, short_side_shapes: DataFrame
    ) -> DenseMatrices:
        rows = _rows(long_vectors, "long_block", long_side_shapes).union(
            _rows(short_vectors, "short_block", short_side_shapes)
        )
        width = F.least("nrow", "ncol", F.lit(rank))
        return DenseMatrices(
            shapes.select("matrix_id", height_column, width).toDF(*SHAPE_COLUMNS), rows
        )

    return Decomposition(
        values,
        build_factor("nrow", tall_shapes, wide_shapes),
        build_factor("ncol", wide_shapes, tall_shapes),
    )


def _build_tall_tiles(rows: DataFrame, shapes: DataFrame) -> DataFrame:
    """Build tiles keyed by their block indices along the matrix's longer and shorter dimensions."""
    row_block = F.col("down")
    col_block = F.col("across")
    is_wide = F.col("is_wide")
    tile_counts = shapes.withColumn(
        "tiles", F.ceil(F.col("nrow") / TILE_SIZE) * F.ceil(F.col("ncol") / TILE_SIZE)
    )
    salting = Salting.for_counted(tile_counts, ["matrix_id"], "tiles", TILES_PER_CHUNK)
    return salting.join(pack_tiles(rows_to_strips(rows)), shapes).select(
        "matrix_id",
        F.when(is_wide, col_block).otherwise(row_block).alias("long_block"),
        F.when(is_wide, row_block).otherwise(col_block).alias("short_block"),
        tile_extent("nrow", "down").alias("height"),
        tile_extent("ncol", "across").alias("width"),
        "is_wide",
        "scale",
        "tile",
    )


def _run_subspace_iteration(
    tiles: DataFrame, shapes: DataFrame, rank: int
) -> DataFrame:
    """Return singular vector blocks along each matrix's shorter dimension, with the scaled singular `values`."""
    subspace_size = max(SUBSPACE_SIZE, 2 * rank)
    iteration_state = IterationState()
    state = iteration_state.advance(_init_random_bases(shapes, 3 * subspace_size))
    salting = Salting.for_lookups(state, ["matrix_id"], TILES_PER_CHUNK)
    updated_cells = F.arrow_udf(_apply_basis_update, "array<double>")(
        "lines", "cells", "image", "mixture"
    )
    with (
        repeated_lookup(tiles, SHORT, TILES_PER_CHUNK) as join_by_short_block,
        repeated_lookup(tiles, LONG, TILES_PER_CHUNK) as join_by_long_block,
    ):
        for iteration in range(MAX_ITERATIONS):
            bases = state.filter("values IS NULL").drop("values")
            if bases.isEmpty():
                return state
            ab_blocks = _multiply_blocks(
                join_by_short_block(bases.drop("lines")), LONG
            ).drop("lines")
            gb_blocks = _multiply_blocks(join_by_long_block(ab_blocks), SHORT).select(
                *SHORT, F.col("cells").alias("image")
            )
            blocks = bases.join(gb_blocks, SHORT).persist()
            update_reducer = Reducer(
                lambda: (0, 0.0),
                _accumulate_gram,
                partial(
                    _compute_basis_update,
                    rank=rank,
                    searched=subspace_size,
                    passes_done=iteration,
                ),
                lambda left, right: (left[0] + right[0], left[1] + right[1]),
            )
            updates = reduce_by_key(
                blocks,
                ["matrix_id"],
                update_reducer,
                "mixture array<double>, values array<double>",
            )
            updated_bases = (
                salting.join(blocks, updates)
                .withColumn("cells", updated_cells)
                .select(*state.columns)
            )
            state = iteration_state.advance(
                state.filter("values IS NOT NULL").union(updated_bases)
            )
            blocks.unpersist()
    raise ArithmeticError(
        f"the singular values did not settle in {MAX_ITERATIONS} passes"
    )


def _init_random_bases(shapes: DataFrame, width: int) -> DataFrame:
    """Create random basis blocks of `lines` rows, flattened into `cells`. `values` is null until convergence."""

    def random_value(index: Column) -> Column:
        return F.xxhash64(*SHORT, index) / 2.0**63

    n_columns = F.least(F.lit(width), 3 * F.col("side"))
    return (
        shapes.withColumn("side", F.least("nrow", "ncol"))
        .withColumn(
            "short_block",
            F.explode(F.sequence(F.lit(0), F.ceil(F.col("side") / TILE_SIZE) - 1)),
        )
        .withColumn("lines", tile_extent("side", "short_block"))
        .withColumn(
            "cells",
            F.transform(F.sequence(F.lit(1), F.col("lines") * n_columns), random_value),
        )
        .select(
            *SHORT, "lines", "cells", F.lit(None).cast("array<double>").alias("values")
        )
    )


def _multiply_blocks(tiles_with_blocks: DataFrame, output_keys: list[str]) -> DataFrame:
    """Compute the blocks of AX (`output_keys` is `LONG`) or A'X (`SHORT`) for a thin matrix X."""

    def add_products(total: np.ndarray | float, batch: pa.RecordBatch) -> np.ndarray:
        tile_metadata = batch.select(
            ["height", "width", "is_wide", "scale"]
        ).to_pylist()
        for metadata, tile, cells in zip(tile_metadata, batch["tile"], batch["cells"]):
            tile = unpack_tile(tile, metadata["height"], metadata["width"]) / (
                metadata["scale"] or 1
            )
            tile = tile.T if metadata["is_wide"] == (output_keys == LONG) else tile
            total = total + tile @ cells.values.to_numpy().reshape(tile.shape[1], -1)
        return total

    sum_reducer = Reducer(
        lambda: 0.0, add_products, lambda total: (len(total), total.ravel()), np.add
    )
    return reduce_by_key(
        tiles_with_blocks, output_keys, sum_reducer, "lines long, cells array<double>"
    )


def _hstack_blocks(
    lines: pa.Array, bases: pa.Array, images: pa.Array
) -> Iterator[np.ndarray]:
    for height, *blocks in zip(lines.to_pylist(), bases, images):
        yield np.hstack(
            [block.values.to_numpy().reshape(height, -1) for block in blocks]
        )


def _accumulate_gram(state: tuple, batch: pa.RecordBatch) -> tuple[int, np.ndarray]:
    n_rows, gram = state
    for block in _hstack_blocks(batch["lines"], batch["cells"], batch["image"]):
        n_rows = n_rows + len(block)
        gram = gram + block.T @ block
    return n_rows, gram


def _compute_basis_update(
    state: tuple, rank: int, searched: int, passes_done: int
) -> tuple[np.ndarray, np.ndarray | None]:
    """Compute the coefficients of the next basis from the Gram matrix of [B, GB].

    On convergence, return the coefficients of the singular vectors instead, along with the singular values.
    """
    n_rows, gram = state
    width = len(gram) // 2
    eigenvalues, eigenvectors = np.linalg.eigh(gram[:width, :width])
    is_significant = eigenvalues > RANK_CUTOFF * eigenvalues[-1]
    orthonormal = eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    ritz_values, rotation = np.linalg.eigh(
        orthonormal.T @ gram[:width, width:] @ orthonormal
    )
    ritz_values = ritz_values[::-1][:searched]
    ritz_coeffs = (orthonormal @ rotation)[:, ::-1][:, :searched]
    vectors = np.vstack([ritz_coeffs, 0 * ritz_coeffs])
    residuals = np.vstack([-ritz_coeffs * ritz_values, ritz_coeffs])

    def compute_norms(coeffs: np.ndarray) -> np.ndarray:
        return np.sqrt(np.vecdot(coeffs, gram @ coeffs, axis=0).clip(min=0))

    values = np.sqrt(ritz_values[:rank].clip(min=0))
    abs_tolerance = TOLERANCE * values[0]
    has_converged = (
        compute_norms(residuals[:, :rank])
        <= abs_tolerance * np.maximum(values, abs_tolerance)
    ).all()
    # A small residual does not rule out a dominant direction that was underrepresented in the random initial basis.
    reached_min_iterations = passes_done >= math.log(n_rows / width) / (
        4 * math.sqrt(2 * TOLERANCE)
    )
    if has_converged and reached_min_iterations:
        return vectors[:, :rank].ravel(), values
    previous_vectors = np.eye(2 * width, len(ritz_values))
    coeffs = np.hstack(
        [
            vectors,
            previous_vectors - vectors @ (vectors.T @ gram @ previous_vectors),
            residuals / (ritz_values[0] or 1),
        ]
    )
    return (
        coeffs / compute_norms(coeffs).clip(min=math.sqrt(RANK_CUTOFF))
    ).ravel(), None


def _apply_basis_update(
    lines: pa.Array, bases: pa.Array, images: pa.Array, mixtures: pa.Array
) -> pa.Array:
    blocks = zip(_hstack_blocks(lines, bases, images), mixtures)
    updated_blocks = [
        (block @ coeffs.values.to_numpy().reshape(block.shape[1], -1)).ravel()
        for block, coeffs in blocks
    ]
    return pa.array(updated_blocks, pa.list_(pa.float64()))


def _rows(blocks: DataFrame, block_column: str, shapes: DataFrame) -> DataFrame:
    """Convert the blocks of the matrices in `shapes` to dense rows."""
    row_offset = F.col("line")
    width = (F.size("cells") / F.col("lines")).cast("int")
    return (
        lookup_join(blocks, shapes.select("matrix_id"), ["matrix_id"], "semi")
        .withColumn(
            "line", F.explode(F.sequence(F.lit(0), F.col("lines").cast("int") - 1))
        )
        .withColumns(
            {
                "row_no": F.col(block_column) * TILE_SIZE + row_offset + 1,
                "vals": F.slice("cells", row_offset * width + 1, width),
            }
        )
        .select("matrix_id", "row_no", "vals")
    )
