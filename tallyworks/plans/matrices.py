"""Queries that validate, convert, multiply and analyse the stored matrices."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.jobs import matrices as jobs
from tallyworks.matrices import (
    convert,
    factorization,
    graphs,
    norms,
    products,
    spectral_norm,
)
from tallyworks.matrices.buckets import RowBuckets
from tallyworks.matrices.requests import get_matrices_to_densify
from tallyworks.matrices.store import (
    DENSE,
    ENTRY_COLUMNS,
    SHAPE_COLUMNS,
    SPARSE,
    MatrixStore,
    with_row_major_position,
)
from tallyworks.matrices.validation import (
    validate_dense,
    validate_sparse,
    get_valid_dense,
    get_valid_sparse,
)
from tallyworks.operators.joins import lookup_join
from tallyworks.plans import inputs
from tallyworks.sources.workspace import new_temp_path


def sparse_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which format validation rules each sparse matrix passes."""
    return validate_sparse(MatrixStore(spark, data_dir))


def dense_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each dense matrix is complete, rectangular and has only finite values."""
    return validate_dense(MatrixStore(spark, data_dir))


def sparse_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair sparse matrices by dropping invalid entries, deduplicating cells and restoring row-major order."""
    return jobs.repair(
        MatrixStore(spark, data_dir), new_temp_path(spark, "repaired")
    ).select(*ENTRY_COLUMNS, "pos", "source_pos")


def sparse_to_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each sparse matrix with a `to_dense` request to dense rows."""
    requests = inputs.matrix_requests(spark, data_dir)
    job_result = jobs.densify(
        MatrixStore(spark, data_dir), requests, new_temp_path(spark, "dense")
    )
    return _key_by_request_id(job_result.results.rows)


def dense_to_sparse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each valid dense matrix to sparse entries numbered in row-major order."""
    return jobs.sparsify(
        MatrixStore(spark, data_dir), new_temp_path(spark, "sparse")
    ).entries.select(*ENTRY_COLUMNS, "pos")


def matrix_cell_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every cell of the sparse matrices with a `to_dense` request, filling missing cells with zero."""
    return convert.to_zero_filled_grid(
        get_matrices_to_densify(
            inputs.matrix_requests(spark, data_dir), MatrixStore(spark, data_dir)
        )
    )


def matrix_transpose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transpose each valid sparse matrix and return its entries with row-major positions and the new shape."""
    transposed = convert.transpose(get_valid_sparse(MatrixStore(spark, data_dir)))
    return lookup_join(
        with_row_major_position(transposed.entries),
        transposed.shapes.select(*SHAPE_COLUMNS),
        ["matrix_id"],
    )


def matmul_sparse_sparse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the requested sparse-sparse products as entries numbered in row-major order."""
    return _key_by_request_id(
        _run_multiply_job(spark, data_dir, (SPARSE, SPARSE)).results.entries.select(
            *ENTRY_COLUMNS, "pos"
        )
    )


def matmul_bucketed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the requested sparse-sparse products with right operands bucketed by row to avoid shuffling them."""
    store = MatrixStore(spark, data_dir)
    requests = inputs.matrix_requests(spark, data_dir)
    buckets = RowBuckets.write(store, new_temp_path(spark, "buckets"))
    job_result = jobs.multiply(
        store, requests, new_temp_path(spark, "products"), (SPARSE, SPARSE), buckets
    )
    return _key_by_request_id(job_result.results.entries.select(*ENTRY_COLUMNS, "pos"))


def matmul_dense_sparse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the requested dense-sparse products as dense rows."""
    return _key_by_request_id(
        _run_multiply_job(spark, data_dir, (DENSE, SPARSE)).results.rows
    )


def matmul_sparse_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the requested sparse-dense products as dense rows."""
    return _key_by_request_id(
        _run_multiply_job(spark, data_dir, (SPARSE, DENSE)).results.rows
    )


def matmul_dense_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the requested dense-dense products as dense rows."""
    return _key_by_request_id(
        _run_multiply_job(spark, data_dir, (DENSE, DENSE)).results.rows
    )


def matmul_dense_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the requested dense-dense products with exact arithmetic, rounding each cell only once."""
    store = MatrixStore(spark, data_dir)
    requests = inputs.matrix_requests(spark, data_dir)
    job_result = jobs.multiply(
        store, requests, new_temp_path(spark, "products"), (DENSE, DENSE), exact=True
    )
    return _key_by_request_id(job_result.results.rows)


def matmul_dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run multiply requests for all layouts and return each status with a summary of the stored product."""
    return jobs.summarize_products(_run_multiply_job(spark, data_dir))


def matmul_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of each stored product that fail an independent check against the operands."""
    return jobs.verify_products(
        MatrixStore(spark, data_dir), _run_multiply_job(spark, data_dir)
    )


def matrix_gram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Gram matrix of each sparse matrix, using the smaller of A^T A and A A^T."""
    return products.compute_gram_matrices(
        get_valid_sparse(MatrixStore(spark, data_dir))
    ).entries


def matrix_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cube of each square sparse matrix."""
    return products.power(
        get_valid_sparse(MatrixStore(spark, data_dir), square=True), 3
    ).entries


def matrix_norms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the density, norms and trace of each valid matrix."""
    store = MatrixStore(spark, data_dir)
    return norms.compute_norms(get_valid_sparse(store), get_valid_dense(store))


def matrix_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank scores, treating each square sparse matrix as a weighted adjacency matrix."""
    return graphs.pagerank(get_valid_sparse(MatrixStore(spark, data_dir), square=True))


def matrix_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the independent diagonal blocks of each square sparse matrix."""
    return graphs.find_diagonal_blocks(
        get_valid_sparse(MatrixStore(spark, data_dir), square=True)
    )


def matrix_spectral_norm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the spectral norm (largest singular value) of each sparse matrix."""
    return spectral_norm.estimate_spectral_norms(
        get_valid_sparse(MatrixStore(spark, data_dir))
    )


def dense_truncated_svd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the truncated SVD factors of each dense matrix and return its three largest singular values."""
    return jobs.compress(MatrixStore(spark, data_dir), new_temp_path(spark, "factors"))


def sparse_factorization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit rank-3 row and column factors to the entries of each sparse matrix."""
    return factorization.factorize(get_valid_sparse(MatrixStore(spark, data_dir)))


def _run_multiply_job(
    spark: SparkSession, data_dir: str, layouts: tuple[str, str] | None = None
) -> jobs.MatrixJobResult:
    requests = inputs.matrix_requests(spark, data_dir)
    return jobs.multiply(
        MatrixStore(spark, data_dir),
        requests,
        new_temp_path(spark, "products"),
        layouts,
    )


def _key_by_request_id(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("matrix_id", "request_id")
