"""Shared helpers for iterative methods, which process all matrices together, keyed by `matrix_id`."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.matrices.store import ENTRY_COLUMNS
from tallyworks.operators.joins import Salting, lookup_join
from tallyworks.sources.workspace import materialize


def deterministic_noise(index_col: str, seed: int = 0) -> Column:
    """Hash the matrix ID, index and seed to an initial value between -1 and 1, independent of partitioning."""
    return F.xxhash64("matrix_id", index_col, F.lit(seed)) / 2.0**63


def scale_by_max_abs(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the entries divided by their matrix's maximum absolute value, and that `scale` for each matrix.

    This prevents overflow and underflow in powers of very large or very small values.
    """
    scales = materialize(
        entries.groupBy("matrix_id").agg(F.max(F.abs("val")).alias("scale"))
    )
    scaled = lookup_join(entries, scales, ["matrix_id"]).withColumn(
        "val", F.col("val") / F.col("scale")
    )
    return scaled.select(*ENTRY_COLUMNS), scales


def make_matrix_aggregator(indices: DataFrame) -> Callable[..., DataFrame]:
    """Return a function, for use in loops, that joins per-matrix aggregates onto each row of a materialized table.

    Each table has one row per row of `indices`, so skew only needs to be measured once.
    """
    salting = Salting.for_lookups(indices, ["matrix_id"])
    return lambda df, *agg_exprs: salting.join(
        df, df.groupBy("matrix_id").agg(*agg_exprs)
    )
