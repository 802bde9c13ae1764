"""Block matrix multiplication: Spark joins square tiles of the operands, and BLAS multiplies each pair."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.matrices import digit_planes
from tallyworks.operators.joins import product_join
from tallyworks.operators.user_code import Reducer, reduce_by_key

TILE_SIZE = 256
TILE_PAIRS_PER_CHUNK = 256


def rows_to_strips(rows: DataFrame) -> DataFrame:
    """Split dense rows into strips at tile boundaries."""
    starts = F.explode(F.sequence(F.lit(1), F.size("vals"), F.lit(TILE_SIZE)))
    return rows.withColumn("start", starts).select(
        "matrix_id",
        "row_no",
        F.col("start").cast("long").alias("col_no"),
        F.slice("vals", "start", TILE_SIZE).alias("vals"),
    )


def pack_tiles(strips: DataFrame) -> DataFrame:
    """Group strips into one `tile` per matrix and position (`down`, `across`). A tile's strips must be equal in length."""
    strip = F.struct(
        _block_offset("row_no").alias("rows"),
        _block_offset("col_no").alias("cols"),
        "vals",
    )
    tile = F.expr(
        "struct(strips.rows AS rows, strips.cols AS cols, flatten(strips.vals) AS vals)"
    )
    return (
        strips.groupBy(
            "matrix_id",
            _block_index("row_no").alias("down"),
            _block_index("col_no").alias("across"),
        )
        .agg(F.collect_list(strip).alias("strips"))
        .select("matrix_id", "down", "across", tile.alias("tile"))
    )


def multiply_tiles(
    products: DataFrame, left: DataFrame, right: DataFrame, exact: bool = False
) -> DataFrame:
    """Multiply the operands' tiles and return each product as strips. Result tiles are pre-aggregated per task.

    If `exact` is set, each cell is computed exactly using `digit_planes` and rounded only once.
    """
    left = product_join(
        left.toDF("left_id", "down", "step", "left"),
        products,
        ["left_id"],
        TILE_PAIRS_PER_CHUNK,
    )
    right = right.toDF("right_id", "step", "across", "right")
    pairs = product_join(
        left, right, ["right_id", "step"], TILE_PAIRS_PER_CHUNK
    ).select(
        "matrix_id",
        "down",
        "across",
        tile_extent("nrow", "down").alias("height"),
        tile_extent("inner", "step").alias("depth"),
        tile_extent("ncol", "across").alias("width"),
        "left",
        "right",
    )
    if exact:
        sum_reducer = Reducer(
            dict,
            _add_exact_products,
            lambda total: _flatten_tile(digit_planes.round_to_float(total)),
            digit_planes.add,
        )
    else:
        sum_reducer = Reducer(lambda: 0.0, _add_products, _flatten_tile, np.add)
    result_tiles = reduce_by_key(
        pairs,
        ["matrix_id", "down", "across"],
        sum_reducer,
        "height int, width int, cells array<double>",
    )
    return result_tiles.withColumn(
        "line", F.explode(F.sequence(F.lit(0), F.col("height") - 1))
    ).select(
        "matrix_id",
        (F.col("down") * TILE_SIZE + F.col("line") + 1).alias("row_no"),
        (F.col("across") * TILE_SIZE + 1).alias("col_no"),
        F.slice("cells", F.col("line") * F.col("width") + 1, "width").alias("vals"),
    )


def _block_index(index_column: str) -> Column:
    return F.expr(f"({index_column} - 1) DIV {TILE_SIZE}")


def _block_offset(index_column: str) -> Column:
    return ((F.col(index_column) - 1) % TILE_SIZE).cast("short")


def tile_extent(size_column: str, block_column: str) -> Column:
    """Return a tile's size along one dimension. The last tile may be smaller than `TILE_SIZE`."""
    return F.least(
        F.col(size_column) - F.col(block_column) * TILE_SIZE, F.lit(TILE_SIZE)
    )


def _add_products(total: np.ndarray | float, pairs: pa.RecordBatch) -> np.ndarray:
    return sum((left @ right for left, right in _unpack_pairs(pairs)), total)


def _add_exact_products(
    total: digit_planes.DigitPlanes, pairs: pa.RecordBatch
) -> digit_planes.DigitPlanes:
    for left, right in _unpack_pairs(pairs):
        digit_planes.add_product(total, left, right)
    return total


def _unpack_pairs(pairs: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    sizes = (pairs[name].to_pylist() for name in ("height", "depth", "width"))
    for left, right, height, depth, width in zip(pairs["left"], pairs["right"], *sizes):
        yield unpack_tile(left, height, depth), unpack_tile(right, depth, width)


def _flatten_tile(cells: np.ndarray) -> tuple[int, int, np.ndarray]:
    return *cells.shape, cells.ravel()


def unpack_tile(tile: pa.StructScalar, height: int, width: int) -> np.ndarray:
    rows, cols, vals = (
        tile[name].values.to_numpy() for name in ("rows", "cols", "vals")
    )
    strips = vals.reshape(len(rows), -1)
    cells = np.zeros((height, width))
    cells[rows[:, None], cols[:, None] + np.arange(strips.shape[1])] = strips
    return cells
