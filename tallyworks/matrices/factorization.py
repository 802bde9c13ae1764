"""Low-rank factorization of sparse matrices by alternating least squares, treating missing cells as unobserved.

Spark ML's ALS handles a single matrix with 32-bit indices and keeps all entries for an index in one block. Here each
index's normal equations are sum aggregations, so a row or column of any length is distributed across tasks.
"""

from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.matrices.iteration import deterministic_noise, scale_by_max_abs
from tallyworks.matrices.store import SparseMatrices
from tallyworks.operators.joins import lookup_join, repeated_lookup
from tallyworks.sources.workspace import IterationState, materialize

# L2 regularization strength, relative to the Gram matrix's mean diagonal so that it is scale-invariant.
RIDGE_PENALTY = 1e-3


def factorize(sparse: SparseMatrices, rank: int = 3, sweeps: int = 10) -> DataFrame:
    """Return `factors` for each non-empty row and column. The dot product of a row's and a column's predicts their cell."""

    @F.arrow_udf("array<double>")
    def solve(sums: pa.Array) -> pa.Array:
        factors = _solve_factors(sums.flatten().to_numpy().reshape(len(sums), -1), rank)
        return pa.FixedSizeListArray.from_arrays(factors.ravel(), rank).cast(
            pa.list_(pa.float64())
        )

    variables = [*(F.col("vector")[dim] for dim in range(rank)), F.col("val")]
    fitted_vector = solve(
        F.array(*(F.sum(variables[i] * variables[j]) for i, j in _moment_pairs(rank)))
    ).alias("vector")
    row_keys = ["matrix_id", "row_no"]
    col_keys = ["matrix_id", "col_no"]
    entries, scales = scale_by_max_abs(sparse.entries)
    initial_vector = F.array(
        *(deterministic_noise("col_no", dim) for dim in range(rank))
    )
    state = IterationState()
    col_factors = (
        entries.select(*col_keys).distinct().withColumn("vector", initial_vector)
    )
    with repeated_lookup(entries, row_keys) as join_by_row, repeated_lookup(
        entries, col_keys
    ) as join_by_col:
        for _ in range(sweeps):
            row_factors = state.advance(
                join_by_col(col_factors).groupBy(*row_keys).agg(fitted_vector)
            )
            col_factors = join_by_row(row_factors).groupBy(*col_keys).agg(fitted_vector)
        all_factors = materialize(
            row_factors.withColumn("side", F.lit("row")).union(
                col_factors.withColumn("side", F.lit("col"))
            )
        )
    factors = F.transform("vector", lambda value: value * F.sqrt("scale")).alias(
        "factors"
    )
    factors_with_scale = lookup_join(all_factors, scales, ["matrix_id"])
    return factors_with_scale.select(
        "matrix_id", "side", F.col("row_no").alias("index_no"), factors
    )


def _moment_pairs(rank: int) -> list[tuple[int, int]]:
    """Return the upper-triangle indices of the moment matrix over the fixed side's factors, followed by the value."""
    return list(combinations_with_replacement(range(rank + 1), 2))


def _solve_factors(sums: np.ndarray, rank: int) -> np.ndarray:
    """Solve the regularized normal equations for each index, given its row of moment sums."""
    moments = np.empty((len(sums), rank + 1, rank + 1))
    row_indices, col_indices = np.transpose(_moment_pairs(rank))
    moments[:, row_indices, col_indices] = moments[:, col_indices, row_indices] = sums
    gram = moments[:, :rank, :rank]
    rhs = moments[:, :rank, rank:]
    trace = np.trace(gram, axis1=1, axis2=2)
    penalty = np.where(trace > 0, RIDGE_PENALTY * trace / rank, 1)[
        :, None, None
    ] * np.eye(rank)
    return np.linalg.solve(gram + penalty, rhs)[:, :, 0]
