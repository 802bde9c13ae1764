"""Validation rules for sparse and dense matrices, expressed as SQL predicates on a per-matrix profile."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.matrices.store import (
    CELL_KEYS,
    DENSE,
    ENTRY_COLUMNS,
    SHAPE_COLUMNS,
    SPARSE,
    DenseMatrices,
    MatrixTables,
    SparseMatrices,
    filter_by_matrix_ids,
)
from tallyworks.sources.workspace import materialize

# Entry order is checked in blocks of 2^13 positions, then in blocks of 2^38, then over the whole
# matrix. Regardless of gaps in `pos`, no step compares more than 2^26 adjacent rows in one task.
ORDER_BLOCK_BITS = (13, 38)

# A rule that evaluates to null counts as failed.
SPARSE_RULES = {
    "shape_ok": "nrow > 0 AND ncol > 0",
    "index_ok": "n_entries IS NULL OR from_one AND max_row <= nrow AND max_col <= ncol",
    "values_ok": "usable IS NOT FALSE",
    "cells_ok": "most_copies IS NULL OR most_copies = 1",
    "order_ok": "never_falls IS NOT FALSE",
}
DENSE_RULES = {
    "shape_ok": "nrow > 0 AND ncol > 0",
    "rows_ok": "n_rows = nrow AND distinct_rows = nrow AND min_row = 1 AND max_row = nrow",
    "width_ok": "n_rows IS NULL OR is_rectangular AND width = ncol",
    "values_ok": "usable IS NOT FALSE",
}


def validate_sparse(store: MatrixTables) -> DataFrame:
    """Return one row per sparse matrix with a flag for each rule, including matrices with entries but no shape."""
    profile = materialize(_profile_sparse(store))
    # Strictly increasing indices rule out duplicates, so only the remaining matrices are grouped by cell.
    duplicate_candidates = filter_by_matrix_ids(
        store.entries.dropna(subset=["row_no", "col_no"]), profile.filter("NOT rises")
    )
    max_cell_counts = (
        duplicate_candidates.groupBy(*CELL_KEYS)
        .count()
        .groupBy("matrix_id")
        .agg(F.max("count").alias("most_copies"))
    )
    return _build_report(
        profile.join(max_cell_counts, "matrix_id", "left"), "n_entries", SPARSE_RULES
    )


def validate_dense(store: MatrixTables) -> DataFrame:
    """Return one row per dense matrix with a flag for each rule, including matrices with rows but no shape."""
    return _build_report(_profile_dense(store), "n_rows", DENSE_RULES)


def get_valid_sparse(store: MatrixTables, square: bool = False) -> SparseMatrices:
    """Return the valid sparse matrices, optionally only square ones. `n_values` is the entry count."""
    shapes = get_valid_shapes(store, SPARSE)
    shapes = materialize(shapes.filter("nrow = ncol") if square else shapes)
    return SparseMatrices(
        shapes, filter_by_matrix_ids(store.entries.select(*ENTRY_COLUMNS), shapes)
    )


def get_valid_dense(store: MatrixTables) -> DenseMatrices:
    """Return the valid dense matrices. Their shapes include `n_values`, the cell count."""
    shapes = materialize(get_valid_shapes(store, DENSE))
    return DenseMatrices(shapes, filter_by_matrix_ids(store.rows, shapes))


def get_valid_shapes(store: MatrixTables, layout: str) -> DataFrame:
    """Return the shape and `n_values` of every valid matrix with the given layout."""
    if layout == DENSE:
        profile, rules, n_values = _profile_dense(store), DENSE_RULES, "nrow * ncol"
    else:
        # Duplicate cells are adjacent in sorted entries, so there is no need to group by cell.
        rules = SPARSE_RULES | {"cells_ok": "rises IS NOT FALSE"}
        profile = _profile_sparse(store)
        n_values = "zeroifnull(n_entries)"
    valid_profiles = profile.filter(
        " AND ".join(f"({rule})" for rule in rules.values())
    )
    return valid_profiles.selectExpr(*SHAPE_COLUMNS, f"{n_values} AS n_values")


def _build_report(
    profile: DataFrame, count_column: str, rules: dict[str, str]
) -> DataFrame:
    flags = (f"({rule}) IS TRUE AS {name}" for name, rule in rules.items())
    flagged = profile.selectExpr(
        "matrix_id", f"zeroifnull({count_column}) AS {count_column}", *flags
    )
    return flagged.selectExpr("*", f"{' AND '.join(rules)} AS is_valid")


def _with_shapes(profile: DataFrame, store: MatrixTables, layout: str) -> DataFrame:
    return store.shapes.join(profile, "matrix_id", "full").filter(
        f"layout IS NULL OR layout = '{layout}'"
    )


def _is_finite(value: str) -> str:
    """Build a SQL predicate that is false for null, NaN and infinite values. Spark sorts NaN above infinity."""
    return f"(abs({value}) < double('infinity')) IS TRUE"


def _profile_sparse(store: MatrixTables) -> DataFrame:
    """Profile each matrix by hierarchically merging runs of consecutive entries.

    Each run tracks its first and last cell, whether its indices are non-decreasing (`never_falls`), strictly
    increasing (`rises`) and at least 1 (`from_one`), and whether its values are finite and non-zero (`usable`).
    The entries are shuffled once.
    """
    runs = store.entries.selectExpr(
        "matrix_id",
        "pos",
        "1L AS n_entries",
        "row_no IS NOT NULL AND col_no IS NOT NULL AS has_cell",
        "(row_no >= 1 AND col_no >= 1) IS TRUE AS from_one",
        f"{_is_finite('val')} AND val != 0 AS usable",
        "true AS never_falls",
        "true AS rises",
        *(
            f"{axis}_no AS {stat}_{axis}"
            for axis in ("row", "col")
            for stat in ("first", "last", "max")
        ),
    )
    for bits in ORDER_BLOCK_BITS:
        runs = _merge_runs(
            runs.withColumn("block", F.shiftright("pos", bits)),
            "matrix_id, block, has_cell",
        )
    return _with_shapes(_merge_runs(runs, "matrix_id"), store, SPARSE)


def _merge_runs(runs: DataFrame, keys: str) -> DataFrame:
    """Merge runs by key. Runs of entries with a null index sort last and are excluded from the order check.

    For the first run, `lag` returns nulls, which sort before any cell in a struct comparison.
    """
    return runs.sparkSession.sql(
        f"""
        SELECT {keys}, sum(n_entries) AS n_entries, min(pos) AS pos,
            every(from_one) AS from_one, every(usable) AS usable, max(max_row) AS max_row, max(max_col) AS max_col,
            min_by(first_row, pos) AS first_row, min_by(first_col, pos) AS first_col,
            max_by(last_row, pos) AS last_row, max_by(last_col, pos) AS last_col,
            every(never_falls AND (NOT has_cell OR (row_before, col_before) <= (first_row, first_col))) AS never_falls,
            every(rises AND (NOT has_cell OR (row_before, col_before) < (first_row, first_col))) AS rises
        FROM (
            SELECT *, lag(last_row) OVER stored_order AS row_before, lag(last_col) OVER stored_order AS col_before
            FROM {{runs}}
            WINDOW stored_order AS (PARTITION BY {keys} ORDER BY has_cell DESC, pos)
        )
        GROUP BY {keys}
        """,
        runs=runs,
    )


def _profile_dense(store: MatrixTables) -> DataFrame:
    profile = store.rows.sparkSession.sql(
        f"""
        SELECT matrix_id, count(*) AS n_rows, count(DISTINCT row_no) AS distinct_rows,
            min(row_no) AS min_row, max(row_no) AS max_row, every(usable) AS usable,
            every(width IS NOT NULL) AND min(width) = max(width) AS is_rectangular, max(width) AS width
        FROM (SELECT *, array_size(vals) AS width, forall(vals, val -> {_is_finite("val")}) AS usable FROM {{rows}})
        GROUP BY matrix_id
        """,
        rows=store.rows,
    )
    return _with_shapes(profile, store, DENSE)
