"""DataFrame representations and on-disk storage for matrices. Row and column indices are 1-based."""

from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators.joins import lookup_join
from tallyworks.operators.ordering import number_rows
from tallyworks.operators.sizing import fits_broadcast
from tallyworks.sources import schemas
from tallyworks.sources.tables import read_table, write_table
from tallyworks.sources.versioned import VersionedTable

SPARSE, DENSE = "sparse", "dense"
SHAPE_COLUMNS = ["matrix_id", "nrow", "ncol"]
CELL_KEYS = ["matrix_id", "row_no", "col_no"]
ENTRY_COLUMNS = [*CELL_KEYS, "val"]


@dataclass(frozen=True)
class SparseMatrices:
    """`shapes` has matrix_id, nrow and ncol; `entries` has matrix_id, row_no, col_no and a non-zero val."""

    shapes: DataFrame
    entries: DataFrame


@dataclass(frozen=True)
class DenseMatrices:
    """`shapes` has matrix_id, nrow and ncol; `rows` has matrix_id, row_no and the row's cells as vals."""

    shapes: DataFrame
    rows: DataFrame


@dataclass(frozen=True)
class MatrixStore:
    """A directory containing the matrix_shapes, sparse_entries and dense_rows tables.

    Reading a table validates its schema but not its data. Jobs write their results in the same
    format, so one job's output can be the next job's input.
    """

    spark: SparkSession
    folder: str

    @cached_property
    def shapes(self) -> DataFrame:
        return self._open("matrix_shapes", schemas.MATRIX_SHAPE_FIELDS)

    @cached_property
    def entries(self) -> DataFrame:
        return self._open("sparse_entries", schemas.SPARSE_ENTRY_FIELDS)

    @cached_property
    def rows(self) -> DataFrame:
        return self._open("dense_rows", schemas.DENSE_ROW_FIELDS)

    def _open(self, name: str, fields: schemas.Fields) -> DataFrame:
        return schemas.conform_to_schema(
            read_table(self.spark, self.folder, name), fields, name
        )


@dataclass(frozen=True)
class FilteredMatrixStore:
    """A view of a store restricted to the matrices in `ids`. Other matrices are filtered out on read."""

    store: MatrixStore
    ids: DataFrame

    @cached_property
    def shapes(self) -> DataFrame:
        return filter_by_matrix_ids(self.store.shapes, self.ids)

    @cached_property
    def entries(self) -> DataFrame:
        return filter_by_matrix_ids(self.store.entries, self.ids)

    @cached_property
    def rows(self) -> DataFrame:
        return filter_by_matrix_ids(self.store.rows, self.ids)


MatrixTables = MatrixStore | FilteredMatrixStore


def write_matrices(
    folder: str,
    sparse: SparseMatrices | None = None,
    dense: DenseMatrices | None = None,
) -> MatrixStore:
    """Write sparse matrices, dense matrices or both, adding `pos` to sparse entries if it is missing."""
    spark = (sparse or dense).shapes.sparkSession
    entries = sparse and (
        sparse.entries
        if "pos" in sparse.entries.columns
        else with_row_major_position(sparse.entries)
    )
    for name, fields, df in (
        ("sparse_entries", schemas.SPARSE_ENTRY_FIELDS, entries),
        ("dense_rows", schemas.DENSE_ROW_FIELDS, dense and dense.rows),
    ):
        if df:
            VersionedTable(spark, f"{folder}/{name}").replace(df.select(*fields))
        else:
            VersionedTable(spark, f"{folder}/{name}").clear(
                schemas.to_struct_type(fields)
            )
    by_layout = {SPARSE: sparse, DENSE: dense}
    shape_dfs = (
        matrices.shapes.withColumn("layout", F.lit(layout))
        for layout, matrices in by_layout.items()
        if matrices
    )
    shapes = reduce(
        DataFrame.union,
        (shape_df.select(*schemas.MATRIX_SHAPE_FIELDS) for shape_df in shape_dfs),
    )
    # Write the shapes last: a shape without its entries would be read as an all-zero matrix.
    write_table(shapes, folder, "matrix_shapes")
    return MatrixStore(spark, folder)


def with_row_major_position(entries: DataFrame) -> DataFrame:
    """Add `pos`, each entry's position within its matrix in row-major order."""
    return number_rows(entries, ["matrix_id"], ["row_no", "col_no"])


def filter_by_matrix_ids(df: DataFrame, matrix_ids: DataFrame) -> DataFrame:
    """Filter `df` to the matrices in `matrix_ids`, which may contain duplicates."""
    ids = matrix_ids.select("matrix_id")
    if fits_broadcast(ids):
        return df.join(F.broadcast(ids), "matrix_id", "semi")
    return lookup_join(df, ids.distinct(), ["matrix_id"], "semi")
