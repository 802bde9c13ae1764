"""Matrix density, norms and trace."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.matrices.convert import to_sparse
from tallyworks.matrices.store import DenseMatrices, SparseMatrices


def compute_norms(sparse: SparseMatrices, dense: DenseMatrices) -> DataFrame:
    """Return one row of statistics per sparse or dense matrix. Row and column totals are computed in a single pass."""
    val = F.col("val")
    is_row = F.col("row_no").isNotNull()
    axis_totals = (
        sparse.entries.unionByName(to_sparse(dense).entries)
        .withColumn("diagonal", F.when(F.col("row_no") == F.col("col_no"), val))
        .groupingSets(
            [["matrix_id", "row_no"], ["matrix_id", "col_no"]],
            "matrix_id",
            "row_no",
            "col_no",
        )
        .agg(
            F.count("*").alias("cells"),
            F.sum(F.abs(val)).alias("total"),
            F.sum(val * val).alias("squares"),
            F.sum("diagonal").alias("diagonal"),
        )
    )
    matrix_totals = axis_totals.groupBy("matrix_id").agg(
        F.sum(F.when(is_row, F.col("cells"))).alias("n_nonzero"),
        F.sqrt(F.sum(F.when(is_row, F.col("squares")))).alias("frobenius"),
        F.max(F.when(is_row, F.col("total"))).alias("max_row_sum"),
        F.max(F.when(~is_row, F.col("total"))).alias("max_col_sum"),
        F.sum(F.when(is_row, F.col("diagonal"))).alias("trace"),
    )
    return (
        sparse.shapes.unionByName(dense.shapes)
        .join(matrix_totals, "matrix_id", "left")
        .fillna(0)
        .select(
            "matrix_id",
            "n_nonzero",
            (F.col("n_nonzero") / (F.col("nrow").cast("double") * F.col("ncol"))).alias(
                "density"
            ),
            "frobenius",
            "max_row_sum",
            "max_col_sum",
            F.when(F.col("nrow") == F.col("ncol"), F.col("trace")).alias("trace"),
        )
    )
