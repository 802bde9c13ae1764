"""Helpers for converting between NumPy arrays and stored matrices."""

import numpy as np

from tallyworks.matrices.store import MatrixStore
from tallyworks.sources import schemas
from tests.awkward_tables import write_rows


def create_matrix_store(
    spark, directory, sparse: dict | None = None, dense: dict | None = None
) -> MatrixStore:
    """Create a store from arrays keyed by matrix ID, in sparse or dense layout."""
    layouts = {"sparse": sparse or {}, "dense": dense or {}}
    shapes = [
        (matrix_id, layout, *matrix.shape)
        for layout, arrays in layouts.items()
        for matrix_id, matrix in arrays.items()
    ]
    sparse_entries = [
        (matrix_id, pos, row + 1, col + 1, matrix[row, col])
        for matrix_id, matrix in layouts["sparse"].items()
        for pos, (row, col) in enumerate(np.argwhere(matrix), 1)
    ]
    dense_rows = [
        (matrix_id, *row)
        for matrix_id, matrix in layouts["dense"].items()
        for row in enumerate(matrix.tolist(), 1)
    ]
    tables = {
        "matrix_shapes": (shapes, schemas.MATRIX_SHAPE_FIELDS),
        "sparse_entries": (sparse_entries, schemas.SPARSE_ENTRY_FIELDS),
        "dense_rows": (dense_rows, schemas.DENSE_ROW_FIELDS),
    }
    for name, (rows, fields) in tables.items():
        write_rows(directory / f"{name}.parquet", rows, fields)
    return MatrixStore(spark, str(directory))


def collect_arrays(matrices) -> dict[int, np.ndarray]:
    """Collect a store, or a sparse or dense matrix collection, into arrays keyed by matrix ID."""
    arrays = {
        shape.matrix_id: np.zeros((shape.nrow, shape.ncol))
        for shape in matrices.shapes.collect()
    }
    for entry in matrices.entries.collect() if hasattr(matrices, "entries") else []:
        arrays[entry.matrix_id][entry.row_no - 1, entry.col_no - 1] += entry.val
    for row in matrices.rows.collect() if hasattr(matrices, "rows") else []:
        arrays[row.matrix_id][row.row_no - 1] += row.vals
    return arrays


def generate_random_matrix(
    seed: int, nrow: int, ncol: int, density: float = 1.0
) -> np.ndarray:
    """Generate a random matrix of multiples of 1/8, so sums of products are exact in any order."""
    rng = np.random.default_rng(seed)
    return (
        rng.integers(-16, 17, (nrow, ncol)) / 8 * (rng.random((nrow, ncol)) < density)
    )
