"""Layout conversion and transposition for valid matrices."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.matrices.store import (
    CELL_KEYS,
    ENTRY_COLUMNS,
    SHAPE_COLUMNS,
    DenseMatrices,
    SparseMatrices,
)
from tallyworks.operators.joins import lookup_join
from tallyworks.operators.sizing import explode_range
from tallyworks.sources.workspace import materialize

ROWS_PER_BLOCK = 8192


def to_sparse(dense: DenseMatrices) -> SparseMatrices:
    cells = dense.rows.select(
        "matrix_id", "row_no", F.posexplode("vals").alias("col_no", "val")
    )
    entries = cells.filter(F.col("val") != 0).withColumn(
        "col_no", F.col("col_no").cast("long") + 1
    )
    return SparseMatrices(dense.shapes, entries)


def to_ordered_sparse(dense: DenseMatrices) -> SparseMatrices:
    """Like `to_sparse`, but add each entry's `pos`. Cells are already ordered, so only per-row counts are sorted."""
    row_keys = ["matrix_id", "row_no"]
    block_keys = ["matrix_id", "block"]
    counts = dense.rows.select(
        *row_keys, F.size(F.array_remove("vals", 0.0)).alias("n")
    )
    counts = materialize(counts).withColumn(
        "block", F.floor(F.col("row_no") / ROWS_PER_BLOCK)
    )

    def exclusive_prefix_sum(partition_cols: list[str], order_col: str) -> Column:
        return F.sum("n").over(
            Window.partitionBy(*partition_cols).orderBy(order_col)
        ) - F.col("n")

    blocks = counts.groupBy(*block_keys).agg(F.sum("n").alias("n"))
    blocks = blocks.select(
        *block_keys,
        exclusive_prefix_sum(["matrix_id"], "block").alias("in_earlier_blocks")
    )
    start = F.col("in_earlier_blocks") + exclusive_prefix_sum(block_keys, "row_no") + 1
    row_starts = counts.join(blocks, block_keys).select(*row_keys, start.alias("start"))

    col_nos = F.sequence(F.lit(1), F.size("vals").cast("long"))
    cells = F.arrays_zip(col_nos.alias("col_no"), F.col("vals").alias("val"))
    nonzero_cells = F.posexplode(F.filter(cells, lambda cell: cell["val"] != 0)).alias(
        "place", "cell"
    )
    entries = dense.rows.join(row_starts, row_keys).select(
        *row_keys, "start", nonzero_cells
    )
    return SparseMatrices(
        dense.shapes, entries.selectExpr(*row_keys, "cell.*", "start + place AS pos")
    )


def to_dense(sparse: SparseMatrices) -> DenseMatrices:
    return from_strips(sparse.shapes, entries_to_strips(sparse.entries))


def entries_to_strips(entries: DataFrame) -> DataFrame:
    """Convert entries to strips. A strip is a contiguous row segment `vals` starting at `col_no`."""
    return entries.select(*CELL_KEYS, F.array("val").alias("vals"))


def from_strips(shapes: DataFrame, strips: DataFrame) -> DenseMatrices:
    """Build dense matrices from non-overlapping strips, filling the gaps with zeros."""
    # An empty sentinel strip after the last column pads each row to full width and ensures empty rows are included.
    sentinels = explode_range(
        shapes.select(*SHAPE_COLUMNS), F.col("nrow"), "row_no"
    ).select(
        "matrix_id",
        "row_no",
        (F.col("ncol") + 1).alias("col_no"),
        F.array().cast("array<double>").alias("vals"),
    )

    def left_pad_strip(strip: Column, index: Column) -> Column:
        previous = F.get("strips", index - 1)
        gap_start = F.when(index == 0, 1).otherwise(
            previous["col_no"] + F.size(previous["vals"])
        )
        return F.concat(
            F.array_repeat(F.lit(0.0), (strip["col_no"] - gap_start).cast("int")),
            strip["vals"],
        )

    rows = (
        strips.unionByName(sentinels)
        .groupBy("matrix_id", "row_no")
        .agg(F.sort_array(F.collect_list(F.struct("col_no", "vals"))).alias("strips"))
        .select(
            "matrix_id",
            "row_no",
            F.flatten(F.transform("strips", left_pad_strip)).alias("vals"),
        )
    )
    return DenseMatrices(shapes, rows)


def enumerate_cells(shapes: DataFrame) -> DataFrame:
    """Return the row and column numbers of every cell in each shape."""
    numbered = explode_range(
        shapes.select(*SHAPE_COLUMNS), F.col("nrow") * F.col("ncol"), "cell"
    )
    return numbered.selectExpr(
        "matrix_id",
        "(cell - 1) DIV ncol + 1 AS row_no",
        "(cell - 1) % ncol + 1 AS col_no",
    )


def to_nullable_grid(sparse: SparseMatrices) -> DataFrame:
    """Return all cells, with a null `val` where no entry is stored."""
    return enumerate_cells(sparse.shapes).join(sparse.entries, CELL_KEYS, "left")


def to_zero_filled_grid(sparse: SparseMatrices) -> DataFrame:
    """Return all cells with an `is_stored` flag, filling missing values with 0."""
    return to_nullable_grid(sparse).select(
        *CELL_KEYS,
        F.zeroifnull("val").alias("val"),
        F.col("val").isNotNull().alias("is_stored")
    )


def transpose(sparse: SparseMatrices) -> SparseMatrices:
    return SparseMatrices(
        _swap_columns(sparse.shapes, "nrow", "ncol"),
        _swap_columns(sparse.entries, "row_no", "col_no"),
    )


def transpose_if_wide(sparse: SparseMatrices) -> SparseMatrices:
    """Transpose the matrices that have more columns than rows."""
    is_wide = F.col("ncol") > F.col("nrow")
    entries_with_shape = lookup_join(
        sparse.entries, sparse.shapes.select(*SHAPE_COLUMNS), ["matrix_id"]
    )
    entries = _swap_columns(entries_with_shape, "row_no", "col_no", is_wide).select(
        *ENTRY_COLUMNS
    )
    return SparseMatrices(
        _swap_columns(sparse.shapes, "nrow", "ncol", is_wide), entries
    )


def _swap_columns(
    rows: DataFrame, column: str, other: str, condition: Column | bool = True
) -> DataFrame:
    swaps = ((column, other), (other, column))
    return rows.withColumns(
        {
            target: F.when(F.lit(condition), F.col(source)).otherwise(F.col(target))
            for target, source in swaps
        }
    )
