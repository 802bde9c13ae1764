"""Estimate the largest singular value of sparse matrices using power iteration with Chebyshev acceleration.

Let G = A'A. Each iteration maps a vector x to 2(2Gx/b - x) minus the previous vector, where b is slightly
below the current best estimate of G's largest eigenvalue. Components with eigenvalues below b stay bounded,
while those above it grow exponentially. Every estimate is a lower bound.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.matrices.iteration import (
    make_matrix_aggregator,
    deterministic_noise,
    scale_by_max_abs,
)
from tallyworks.matrices.store import SparseMatrices
from tallyworks.operators.joins import repeated_lookup
from tallyworks.sources.workspace import IterationState

TOLERANCE = 0.05
BOUND_SHARE = 0.9
# Probability that a poor initial vector causes at least one matrix to miss the tolerance.
FAILURE_PROBABILITY = 1e-3


def estimate_spectral_norms(sparse: SparseMatrices) -> DataFrame:
    """Estimate each matrix's largest singular value to within 5%. Empty rows and columns add no cost."""
    entries, scales = scale_by_max_abs(sparse.entries)
    estimates = _estimate_largest_eigenvalues(
        entries, _get_iteration_count(sparse.shapes)
    ).join(scales, "matrix_id")
    norm = F.zeroifnull(F.col("scale") * F.sqrt("estimate"))
    return sparse.shapes.join(estimates, "matrix_id", "left").select(
        "matrix_id", F.col("n_values").alias("n_entries"), norm.alias("spectral_norm")
    )


def _get_iteration_count(shapes: DataFrame) -> int:
    """Return the number of iterations needed for an undetected leading component to dominate in every matrix."""
    size_factor = shapes.agg(F.sum(F.sqrt(F.least("ncol", "n_values")))).first()[0] or 1
    growth_rate = math.acosh(2 / (BOUND_SHARE * (1 - TOLERANCE) ** 2) - 1)
    return 2 + math.ceil(math.log(size_factor / FAILURE_PROBABILITY) / growth_rate)


def _estimate_largest_eigenvalues(entries: DataFrame, n_iterations: int) -> DataFrame:
    row_keys = ["matrix_id", "row_no"]
    column_keys = ["matrix_id", "col_no"]
    x = F.col("x")
    gx = F.col("gx")
    best_estimate = F.col("best")
    scale_factor = F.col("shrink")
    product = F.col("val") * x
    new_estimate = F.greatest(
        F.max("estimate"), F.try_divide(F.sum(gx * gx), F.sum(x * gx))
    )
    matrix_aggs = [
        new_estimate.alias("best"),
        F.try_divide(new_estimate, F.sqrt(F.sum(gx * gx))).alias("shrink"),
    ]
    updates = {
        "x": scale_factor
        * (4 * gx / (BOUND_SHARE * best_estimate) - 2 * x - F.col("before")),
        "before": scale_factor * x,
        "estimate": best_estimate,
    }
    element_aggs = [F.sum(name).alias(name) for name in (*updates, "gx")]

    initial_values = {
        "x": deterministic_noise("col_no"),
        "before": F.lit(0.0),
        "estimate": F.lit(0.0),
    }
    state = IterationState()
    vector = state.advance(
        entries.select(*column_keys).distinct().withColumns(initial_values)
    )
    with_matrix_aggs = make_matrix_aggregator(vector)
    with repeated_lookup(entries, column_keys) as join_by_column, repeated_lookup(
        entries, row_keys
    ) as join_by_row:
        for _ in range(n_iterations):
            ax = (
                join_by_column(vector.select(*column_keys, x))
                .groupBy(*row_keys)
                .agg(F.sum(product).alias("x"))
            )
            terms = (
                join_by_row(ax)
                .select(*column_keys, product.alias("gx"))
                .unionByName(vector, allowMissingColumns=True)
            )
            aggregated = state.advance(terms.groupBy(*column_keys).agg(*element_aggs))
            vector = (
                with_matrix_aggs(aggregated, *matrix_aggs)
                .withColumns(updates)
                .select(*column_keys, *updates)
            )
    return aggregated.groupBy("matrix_id").agg(new_estimate.alias("estimate"))
