"""Intermediate steps of the matrix operations: entry numbering, cell grids and the multiplication join."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.matrices import convert, products
from tallyworks.matrices.requests import get_matrices_to_densify
from tallyworks.matrices.store import (
    MatrixStore,
    SparseMatrices,
    with_row_major_position,
)
from tallyworks.matrices.validation import get_valid_sparse
from tallyworks.plans import inputs


def entry_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the entries of each valid sparse matrix in row-major order, starting at 1."""
    return with_row_major_position(
        get_valid_sparse(MatrixStore(spark, data_dir)).entries
    )


def grid_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate every (row, column) index pair for the matrices with a `to_dense` request."""
    return convert.enumerate_cells(_load_matrices_to_densify(spark, data_dir).shapes)


def grid_with_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cell grid with its stored values, leaving missing cells null."""
    return convert.to_nullable_grid(_load_matrices_to_densify(spark, data_dir))


def grid_with_zeros(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cell grid with its stored values, filling missing cells with zero."""
    return convert.to_zero_filled_grid(_load_matrices_to_densify(spark, data_dir)).drop(
        "is_stored"
    )


def shared_index_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Self-join each square sparse matrix on the inner index `step` to list the entry pairs that form its square."""
    entries = get_valid_sparse(MatrixStore(spark, data_dir), square=True).entries
    return products.terms(entries, entries).select(
        "matrix_id", "row_no", "step", "col_no", "left", "right"
    )


def _load_matrices_to_densify(spark: SparkSession, data_dir: str) -> SparseMatrices:
    return get_matrices_to_densify(
        inputs.matrix_requests(spark, data_dir), MatrixStore(spark, data_dir)
    )
