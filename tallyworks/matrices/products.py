"""Matrix products.

Each requested product is a table row with the result's matrix_id, nrow and ncol, the operands' left_id and
right_id, and `inner`, the size of the inner dimension.

Sparse products use exact summation, so cell values and cancellations do not depend on partitioning.
Cells that overflow a double become infinite. Dense products use ordinary BLAS floating-point arithmetic
unless `exact` is set.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.matrices import tiles
from tallyworks.matrices.buckets import JOIN_KEYS, RowBuckets, to_right_operands
from tallyworks.matrices.convert import (
    entries_to_strips,
    from_strips,
    to_sparse,
    transpose_if_wide,
)
from tallyworks.matrices.store import (
    CELL_KEYS,
    ENTRY_COLUMNS,
    SHAPE_COLUMNS,
    DenseMatrices,
    SparseMatrices,
    filter_by_matrix_ids,
)
from tallyworks.operators.exact_sums import split, sum_products
from tallyworks.operators.joins import product_join
from tallyworks.sources.workspace import materialize

OPERAND_ID_COLUMNS = ("left_id", "right_id")
# Below one value per tile row, multiplying a tile's zeros costs more than joining its entries.
MIN_TILE_DENSITY = 1 / tiles.TILE_SIZE


def multiply_sparse(
    products: DataFrame, entries: DataFrame, buckets: RowBuckets | None = None
) -> SparseMatrices:
    """Multiply by joining entries on the inner index, so the cost depends on the stored entries, not the shape.

    If `buckets` is given, the right operands are read from it without a shuffle.
    """
    left = _split_values(
        filter_by_matrix_ids(
            entries.select(*ENTRY_COLUMNS), get_operand_ids(products, "left_id")
        )
    )
    operand_pairs = products.select("matrix_id", "left_id", "right_id")
    left = product_join(
        left.toDF("left_id", "row_no", "step", "left"), operand_pairs, ["left_id"]
    ).drop("left_id")
    if buckets:
        joined = buckets.join(materialize(left))
    else:
        right = filter_by_matrix_ids(
            entries.select(*ENTRY_COLUMNS), get_operand_ids(products, "right_id")
        )
        joined = product_join(left, to_right_operands(right), JOIN_KEYS)
    return SparseMatrices(products.select(*SHAPE_COLUMNS), _sum_terms(joined))


def multiply_dense(
    products: DataFrame,
    dense: DenseMatrices,
    sparse: SparseMatrices | None = None,
    exact: bool = False,
) -> DenseMatrices:
    """Compute products that have a dense operand. `dense` and `sparse` should contain only the operands.

    `products` must also include the `density` of the sparser operand. With `exact`, all products use tiled
    multiplication, since the join would round each term.
    """
    use_tiles = F.col("density") >= (0 if exact else MIN_TILE_DENSITY)
    tile_products = products.filter(use_tiles)
    join_products = products.filter(~use_tiles)
    needs_join = sparse is not None and not join_products.isEmpty()
    operands = tiles.rows_to_strips(dense.rows)
    if sparse:
        operands = operands.unionByName(entries_to_strips(sparse.entries))
    if needs_join:
        operands = filter_by_matrix_ids(
            operands, get_operand_ids(tile_products, *OPERAND_ID_COLUMNS)
        )
    packed = materialize(tiles.pack_tiles(operands))
    strips = tiles.multiply_tiles(
        tile_products,
        packed,
        filter_by_matrix_ids(packed, get_operand_ids(tile_products, "right_id")),
        exact,
    )
    if needs_join:
        entries = filter_by_matrix_ids(
            sparse.entries.unionByName(to_sparse(dense).entries),
            get_operand_ids(join_products, *OPERAND_ID_COLUMNS),
        )
        strips = strips.unionByName(
            entries_to_strips(
                multiply_sparse(join_products, materialize(entries)).entries
            )
        )
    return from_strips(products.select(*SHAPE_COLUMNS), strips)


def get_operand_ids(products: DataFrame, *id_cols: str) -> DataFrame:
    return products.select(F.explode(F.array(*id_cols)).alias("matrix_id"))


def terms(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join entries on matrix ID and inner index, returning each product term's factors as `left` and `right`."""
    return product_join(
        left.select(*ENTRY_COLUMNS).toDF("matrix_id", "row_no", "step", "left"),
        right.select(*ENTRY_COLUMNS).toDF("matrix_id", "step", "col_no", "right"),
        ["matrix_id", "step"],
    )


def power(matrices: SparseMatrices, exponent: int) -> SparseMatrices:
    """Raise each square matrix to a positive power by repeated squaring."""
    if exponent < 1:
        raise ValueError("the exponent must be at least 1")
    if exponent == 1:
        return matrices
    half_power = power(matrices, exponent // 2).entries
    if exponent > 3:
        half_power = materialize(half_power)
    result = _sum_terms(terms(_split_values(half_power), _split_values(half_power)))
    if exponent % 2:
        result = _sum_terms(
            terms(_split_values(materialize(result)), _split_values(matrices.entries))
        )
    return SparseMatrices(matrices.shapes.select(*SHAPE_COLUMNS), result)


def compute_gram_matrices(sparse: SparseMatrices) -> SparseMatrices:
    """Compute the smaller of `A.T @ A` and `A @ A.T` for each matrix. The upper triangle is summed, then mirrored."""
    tall = transpose_if_wide(sparse)
    entries = _split_values(materialize(tall.entries))
    row, col = F.col("row_no"), F.col("col_no")
    upper = _sum_terms(
        terms(entries.withColumns({"row_no": col, "col_no": row}), entries).filter(
            row <= col
        )
    )
    symmetric = upper.withColumn(
        "one_end", F.explode(F.array_distinct(F.array(row, col)))
    ).select(
        "matrix_id",
        F.col("one_end").alias("row_no"),
        F.when(F.col("one_end") == row, col).otherwise(row).alias("col_no"),
        "val",
    )
    return SparseMatrices(
        tall.shapes.select("matrix_id", F.col("ncol").alias("nrow"), "ncol"), symmetric
    )


def _split_values(entries: DataFrame) -> DataFrame:
    return entries.withColumn("val", split(F.col("val")))


def _sum_terms(product_terms: DataFrame) -> DataFrame:
    """Sum each cell's terms and drop cells that cancel to exactly zero. The factors must already be split."""
    return sum_products(
        product_terms, CELL_KEYS, F.col("left"), F.col("right"), "val"
    ).filter(F.col("val") != 0)
