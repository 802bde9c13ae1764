"""Jobs on stored matrices. Each job writes a matrix store in which results are keyed by request id."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.units import is_finite
from tallyworks.matrices import convert, products, svd, verification
from tallyworks.matrices.buckets import RowBuckets
from tallyworks.matrices.repair import repair_sparse
from tallyworks.matrices.requests import (
    validate_conversion_requests,
    validate_product_requests,
    mark_overflows,
)
from tallyworks.matrices.store import (
    DENSE,
    SHAPE_COLUMNS,
    SPARSE,
    DenseMatrices,
    MatrixStore,
    SparseMatrices,
    filter_by_matrix_ids,
    with_row_major_position,
    write_matrices,
)
from tallyworks.matrices.validation import get_valid_dense
from tallyworks.operators.joins import lookup_join, product_join
from tallyworks.operators.ordering import number_rows
from tallyworks.operators.sizing import fits_broadcast
from tallyworks.operators.words import count_community_words
from tallyworks.sources import schemas
from tallyworks.sources.tables import write_table
from tallyworks.sources.workspace import materialize


@dataclass(frozen=True)
class MatrixJobResult:
    """The stored `outcomes` of all requests, including rejected ones, and the `results` of the accepted ones."""

    outcomes: DataFrame
    results: MatrixStore


def multiply(
    store: MatrixStore,
    requests: DataFrame,
    output: str,
    layouts: tuple[str, str] | None = None,
    buckets: RowBuckets | None = None,
    exact: bool = False,
) -> MatrixJobResult:
    """Process the multiply requests, optionally filtered by left and right operand layout.

    A product is sparse if both operands are sparse, and dense otherwise. Duplicate requests are computed once.
    A sparse product with a cell that overflows a double is not a valid matrix, so it is not written and gets the
    status overflow. Passing the store's `buckets` avoids shuffling the right operands of sparse products. With
    `exact`, dense product cells are correctly rounded regardless of partitioning, at about 16 times the cost.
    """
    outcomes = write_table(
        validate_product_requests(requests, store, layouts), output, "outcomes"
    )
    sparse_results = dense_results = None
    if not layouts or DENSE not in layouts:
        accepted = _AcceptedRequests(outcomes.filter(F.col("layout") == SPARSE))
        entries = with_row_major_position(
            products.multiply_sparse(accepted.distinct, store.entries, buckets).entries
        )
        if not (overflow_entries := entries.filter(~is_finite(F.col("val")))).isEmpty():
            overflow_ids = materialize(overflow_entries.select("matrix_id").distinct())
            outcomes = write_table(
                mark_overflows(outcomes, overflow_ids), output, "outcomes"
            )
            accepted = _AcceptedRequests(outcomes.filter(F.col("layout") == SPARSE))
        sparse_results = SparseMatrices(accepted.shapes, accepted.with_repeats(entries))
    if not layouts or DENSE in layouts:
        accepted = _AcceptedRequests(outcomes.filter(F.col("layout") == DENSE))
        dense = DenseMatrices(
            store.shapes, filter_by_matrix_ids(store.rows, accepted.operands(DENSE))
        )
        sparse = None
        if not layouts or SPARSE in layouts:
            sparse = SparseMatrices(
                store.shapes,
                filter_by_matrix_ids(
                    store.entries.drop("pos"), accepted.operands(SPARSE)
                ),
            )
        rows = products.multiply_dense(accepted.distinct, dense, sparse, exact).rows
        dense_results = DenseMatrices(accepted.shapes, accepted.with_repeats(rows))
    return MatrixJobResult(
        outcomes, write_matrices(output, sparse_results, dense_results)
    )


def multiply_pair(
    store: MatrixStore, left_id: int, right_id: int, output: str
) -> MatrixStore:
    """Write the product of two matrices with id 1, or raise ValueError with the rejection reason."""
    request = [(1, "multiply", left_id, right_id)]
    job_result = multiply(
        store,
        store.spark.createDataFrame(
            request, schemas.to_struct_type(schemas.MATRIX_REQUEST_FIELDS)
        ),
        output,
    )
    if (status := job_result.outcomes.first().status) != "ok":
        raise ValueError(
            f"cannot multiply matrix {left_id} by matrix {right_id}: {status}"
        )
    return job_result.results


class _AcceptedRequests:
    """The result `shapes` of accepted requests and the `distinct` products to compute for them."""

    def __init__(self, accepted: DataFrame) -> None:
        self.shapes = accepted.withColumnRenamed("request_id", "matrix_id")
        is_first = F.col("matrix_id") == F.col("first_request")
        self.distinct = self.shapes.filter(is_first).select(
            *SHAPE_COLUMNS, *products.OPERAND_ID_COLUMNS, "inner", "density"
        )
        self._copies = self.shapes.select("first_request", "matrix_id").toDF(
            "matrix_id", "copy_id"
        )

    def operands(self, layout: str) -> DataFrame:
        """Return the ids of the operands with the given layout."""
        ids = (
            F.when(F.col(f"{side}_layout") == layout, F.col(f"{side}_id"))
            for side in ("left", "right")
        )
        return self.shapes.select(F.explode(F.array(*ids)).alias("matrix_id"))

    def with_repeats(self, results: DataFrame) -> DataFrame:
        """Fan out the rows of each distinct product to every request for that product."""
        # Without a broadcast, the join reads the results twice.
        results = results if fits_broadcast(self._copies) else materialize(results)
        copies = product_join(results, self._copies, ["matrix_id"])
        return copies.withColumn("matrix_id", F.col("copy_id")).drop("copy_id")


def summarize_products(job_result: MatrixJobResult) -> DataFrame:
    """Return each request's status with the non-zero count and sum of absolute values of its stored product."""
    cells = job_result.results.rows.select("matrix_id", F.explode("vals").alias("val"))
    totals = (
        cells.unionByName(job_result.results.entries.select("matrix_id", "val"))
        .groupBy(F.col("matrix_id").alias("request_id"))
        .agg(
            F.count_if(F.col("val") != 0).alias("n_nonzero"),
            F.sum(F.abs("val")).alias("abs_sum"),
        )
    )
    metrics = (
        F.when(F.col("status") == "ok", F.zeroifnull(name)).alias(name)
        for name in ("n_nonzero", "abs_sum")
    )
    joined = job_result.outcomes.join(totals, "request_id", "left")
    return joined.select("request_id", "status", "layout", "nrow", "ncol", *metrics)


def verify_products(store: MatrixStore, job_result: MatrixJobResult) -> DataFrame:
    """Verify each stored product against its stored operands without repeating the multiplication."""
    accepted = job_result.outcomes.filter(F.col("status") == "ok").withColumnRenamed(
        "request_id", "matrix_id"
    )
    return verification.count_mismatched_rows(
        accepted, store, job_result.results
    ).withColumnRenamed("matrix_id", "request_id")


def densify(store: MatrixStore, requests: DataFrame, output: str) -> MatrixJobResult:
    """Process the to_dense requests."""
    outcomes = write_table(
        validate_conversion_requests(requests, store), output, "outcomes"
    )
    accepted = outcomes.filter(F.col("status") == "ok").withColumnRenamed(
        "request_id", "matrix_id"
    )
    operands = filter_by_matrix_ids(
        store.entries.drop("pos"), products.get_operand_ids(accepted, "left_id")
    )
    entries = product_join(
        operands.withColumnRenamed("matrix_id", "left_id"), accepted, ["left_id"]
    )
    return MatrixJobResult(
        outcomes,
        write_matrices(
            output, dense=convert.to_dense(SparseMatrices(accepted, entries))
        ),
    )


def sparsify(store: MatrixStore, output: str) -> MatrixStore:
    """Write every valid dense matrix in sparse format."""
    return write_matrices(output, convert.to_ordered_sparse(get_valid_dense(store)))


def repair(store: MatrixStore, output: str) -> DataFrame:
    """Write the repaired sparse matrices, quarantine the removed records and return the retained entries."""
    repaired, removed = repair_sparse(store)
    entries = with_row_major_position(repaired.entries)
    write_table(removed, output, "quarantine")
    write_matrices(output, SparseMatrices(repaired.shapes, entries))
    return entries


def compress(store: MatrixStore, output: str, rank: int = 3) -> DataFrame:
    """Write the truncated SVD factors of each valid dense matrix, then write and return its singular values."""
    decomposition = svd.truncated_svd(get_valid_dense(store), rank)
    write_matrices(f"{output}/left", dense=decomposition.left)
    write_matrices(f"{output}/right", dense=decomposition.right)
    return write_table(decomposition.values, output, "singular_values")


def build_term_matrix(
    comments: DataFrame, stop_words: DataFrame, output: str, matrix_id: int = 1
) -> DataFrame:
    """Write the community-by-word counts as a sparse matrix with label tables, and return the labelled entries."""
    counts = materialize(count_community_words(comments, stop_words))
    cells = counts.withColumns(
        {"matrix_id": F.lit(matrix_id).cast("long"), "val": F.col("n").cast("double")}
    ).drop("n")
    dimensions = []
    for label, axis in (("community", "row"), ("word", "col")):
        numbered = number_rows(
            counts.select(label).distinct(), [], [label], f"{axis}_no"
        )
        labels = write_table(numbered, output, f"{axis}_labels")
        cells = lookup_join(cells, labels, [label])
        dimensions.append(F.lit(labels.count()).cast("long"))
    shape = (
        comments.sparkSession.range(matrix_id, matrix_id + 1)
        .select("id", *dimensions)
        .toDF(*SHAPE_COLUMNS)
    )
    entries = with_row_major_position(cells)
    write_matrices(output, SparseMatrices(shape.filter(F.col("nrow") > 0), entries))
    return entries
