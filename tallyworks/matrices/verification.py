"""Verify stored products using Freivalds' algorithm: if C = AB, then Cx = A(Bx) for a random vector x.

This takes three matrix-vector products, so each cell is read once regardless of the cost of the original product.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.matrices.convert import to_sparse
from tallyworks.matrices.products import get_operand_ids
from tallyworks.matrices.store import (
    DENSE,
    ENTRY_COLUMNS,
    SPARSE,
    DenseMatrices,
    MatrixStore,
    filter_by_matrix_ids,
)
from tallyworks.operators.joins import lookup_join, product_join
from tallyworks.sources.workspace import materialize

# A row is a mismatch if Cx and A(Bx) differ by more than this fraction of the sum of their absolute terms.
TOLERANCE = 1e-9


def count_mismatched_rows(
    products: DataFrame, operands: MatrixStore, results: MatrixStore
) -> DataFrame:
    """For each product, count the rows in `results` that do not match the product of its `operands`."""
    products = products.select("matrix_id", "left_id", "right_id")
    right = _multiply_by_random_vector(
        _get_nonzero_entries(operands, get_operand_ids(products, "right_id"))
    )
    left = _get_nonzero_entries(operands, get_operand_ids(products, "left_id")).toDF(
        "left_id", "row_no", "step", "val"
    )
    terms = lookup_join(
        product_join(left, products, ["left_id"]),
        materialize(right.toDF("right_id", "step", "total", "scale")),
        ["right_id", "step"],
    )
    expected = terms.selectExpr(
        "matrix_id", "row_no", "-val * total AS total", "abs(val) * scale AS scale"
    )
    mismatch_counts = (
        _multiply_by_random_vector(_get_nonzero_entries(results, products))
        .unionByName(expected)
        .groupBy("matrix_id", "row_no")
        .agg(
            (F.abs(F.try_divide(F.sum("total"), F.sum("scale"))) > TOLERANCE).alias(
                "is_wrong"
            )
        )
        .groupBy("matrix_id")
        .agg(F.count_if("is_wrong").alias("n_wrong_rows"))
    )
    return (
        products.select("matrix_id")
        .join(mismatch_counts, "matrix_id", "left")
        .fillna(0)
    )


def _get_nonzero_entries(store: MatrixStore, matrix_ids: DataFrame) -> DataFrame:
    """Return the non-zero entries of the given matrices, whether sparse or dense."""
    shapes = store.shapes.join(matrix_ids, "matrix_id", "semi")
    sparse_shapes, dense_shapes = (
        shapes.filter(F.col("layout") == layout) for layout in (SPARSE, DENSE)
    )
    dense_entries = to_sparse(
        DenseMatrices(dense_shapes, filter_by_matrix_ids(store.rows, dense_shapes))
    ).entries
    return filter_by_matrix_ids(
        store.entries.select(*ENTRY_COLUMNS), sparse_shapes
    ).unionByName(dense_entries)


def _multiply_by_random_vector(entries: DataFrame) -> DataFrame:
    """Multiply each matrix by a pseudorandom vector with elements between 1 and 3.

    Return each row's dot product (`total`) and the sum of its absolute terms (`scale`).
    """
    term = F.col("val") * (2 + F.xxhash64("col_no") / 2.0**63)
    return entries.groupBy("matrix_id", "row_no").agg(
        F.sum(term).alias("total"), F.sum(F.abs(term)).alias("scale")
    )
