"""Repair invalid sparse matrices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.units import is_finite
from tallyworks.matrices.store import (
    CELL_KEYS,
    ENTRY_COLUMNS,
    SHAPE_COLUMNS,
    SPARSE,
    MatrixStore,
    SparseMatrices,
)
from tallyworks.operators.joins import lookup_join
from tallyworks.sources.workspace import materialize

SOURCE_POSITION_KEYS = ["matrix_id", "source_pos"]


def repair_sparse(store: MatrixStore) -> tuple[SparseMatrices, DataFrame]:
    """Repair the sparse matrices that have a valid shape, and return them along with the removed entries.

    Each cell is deduplicated to its last valid entry, whose original position is kept as `source_pos`.
    Removed entries include a `reason` and the number of `copies` removed.
    """
    shapes = store.shapes.filter(
        (F.col("layout") == SPARSE) & (F.col("nrow") > 0) & (F.col("ncol") > 0)
    ).select(*SHAPE_COLUMNS)
    is_in_bounds = F.col("row_no").between(1, F.col("nrow")) & F.col("col_no").between(
        1, F.col("ncol")
    )
    invalid_reason = F.when(
        is_in_bounds, F.when(~is_finite(F.col("val")), "not_finite")
    ).otherwise("outside_shape")
    entries = materialize(
        lookup_join(store.entries, shapes, ["matrix_id"])
        .groupBy(
            *ENTRY_COLUMNS,
            F.col("pos").alias("source_pos"),
            invalid_reason.alias("reason")
        )
        .agg(F.count("*").alias("copies"))
    )
    valid_entries = materialize(
        entries.filter(F.col("reason").isNull())
        .groupBy(*CELL_KEYS)
        .agg(
            F.max_by("val", "source_pos").alias("val"),
            F.max("source_pos").alias("source_pos"),
        )
        .filter(F.col("val") != 0)
    )
    return SparseMatrices(shapes, valid_entries), _get_removed_entries(
        entries, valid_entries
    )


def _get_removed_entries(entries: DataFrame, valid_entries: DataFrame) -> DataFrame:
    is_kept = F.col("is_kept").isNotNull()
    reason = (
        F.when(is_kept, "copy").when(F.col("val") == 0, "zero").otherwise("superseded")
    )
    return (
        entries.join(
            valid_entries.select(*SOURCE_POSITION_KEYS, F.lit(True).alias("is_kept")),
            SOURCE_POSITION_KEYS,
            "left",
        )
        .withColumns(
            {
                "reason": F.coalesce("reason", reason),
                "copies": F.col("copies") - is_kept.cast("long"),
            }
        )
        .filter(F.col("copies") > 0)
        .select(*entries.columns)
    )
