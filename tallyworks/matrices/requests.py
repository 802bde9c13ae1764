"""Validate requests against stored matrices. A rejected request does not affect the others.

Only the matrices referenced by the requests are validated.
"""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.matrices.products import OPERAND_ID_COLUMNS, get_operand_ids
from tallyworks.matrices.store import (
    DENSE,
    SPARSE,
    MatrixStore,
    FilteredMatrixStore,
    SparseMatrices,
)
from tallyworks.matrices.validation import get_valid_shapes, get_valid_sparse
from tallyworks.operators.joins import lookup_join
from tallyworks.operators.sizing import materialize_for_join
from tallyworks.sources import schemas
from tallyworks.sources.workspace import materialize


def validate_product_requests(
    requests: DataFrame, store: MatrixStore, layouts: tuple[str, str] | None = None
) -> DataFrame:
    """Return each multiply request's `status`, plus the product's `layout` and dimensions if the status is ok.

    `first_request` is the earliest request for the same pair of operands. If `layouts` is given, requests whose
    left and right operands do not match those layouts are rejected.
    """
    product_requests = _filter_by_task(requests, "multiply")
    catalog = _build_operand_catalog(
        FilteredMatrixStore(
            store, get_operand_ids(product_requests, *OPERAND_ID_COLUMNS)
        ),
        layouts or (SPARSE, DENSE),
    )
    first_requests = product_requests.groupBy(*OPERAND_ID_COLUMNS).agg(
        F.min("request_id").alias("first_request")
    )
    enriched = lookup_join(
        product_requests,
        materialize_for_join(first_requests),
        OPERAND_ID_COLUMNS,
        "left",
    )
    enriched = _with_operand(_with_operand(enriched, catalog, "left"), catalog, "right")
    left, right = F.col("left"), F.col("right")
    is_layout_mismatch = (
        (left["layout"] != layouts[0]) | (right["layout"] != layouts[1])
        if layouts
        else F.lit(False)
    )
    status = (
        F.when(left.isNull() | right.isNull(), "unknown_operand")
        .when(is_layout_mismatch, "other_layout")
        .when(left["density"].isNull() | right["density"].isNull(), "invalid_operand")
        .when(left["ncol"] != right["nrow"], "shape_mismatch")
        .otherwise("ok")
    )
    product_metadata = {
        "layout": F.when(
            (left["layout"] == SPARSE) & (right["layout"] == SPARSE), SPARSE
        ).otherwise(DENSE),
        "left_layout": left["layout"],
        "right_layout": right["layout"],
        "nrow": left["nrow"],
        "inner": left["ncol"],
        "ncol": right["ncol"],
        "density": F.least(left["density"], right["density"]),
    }
    metadata_columns = (
        F.when(F.col("status") == "ok", value).alias(name)
        for name, value in product_metadata.items()
    )
    return enriched.withColumn("status", status).select(
        "request_id", *OPERAND_ID_COLUMNS, "first_request", "status", *metadata_columns
    )


def mark_overflows(outcomes: DataFrame, overflowed_products: DataFrame) -> DataFrame:
    """Set the status to overflow for all requests of the given products in `validate_product_requests` output."""
    overflows = overflowed_products.select(
        F.col("matrix_id").alias("first_request"), F.lit("overflow").alias("refusal")
    )
    has_no_overflow = F.col("refusal").isNull()
    metadata_columns = outcomes.columns[outcomes.columns.index("status") + 1 :]
    updates = {
        name: F.when(has_no_overflow, F.col(name)) for name in metadata_columns
    } | {"status": F.coalesce("refusal", "status")}
    return (
        lookup_join(outcomes, overflows, ["first_request"], "left")
        .withColumns(updates)
        .select(*outcomes.columns)
    )


def validate_conversion_requests(requests: DataFrame, store: MatrixStore) -> DataFrame:
    """Return each to_dense request's `status` and the shape of its operand."""
    left = F.col("left")
    status = (
        F.when(left.isNull(), "unknown_operand")
        .when(left["layout"] != SPARSE, "other_layout")
        .when(left["density"].isNull(), "invalid_operand")
        .otherwise("ok")
    )
    conversion_requests = _filter_by_task(requests, "to_dense")
    enriched = _with_operand(
        conversion_requests,
        _build_operand_catalog(
            FilteredMatrixStore(store, get_operand_ids(conversion_requests, "left_id")),
            [SPARSE],
        ),
        "left",
    )
    return enriched.select(
        "request_id", "left_id", status.alias("status"), "left.nrow", "left.ncol"
    )


def get_matrices_to_densify(requests: DataFrame, store: MatrixStore) -> SparseMatrices:
    """Return the valid sparse matrices referenced by to_dense requests."""
    return get_valid_sparse(
        FilteredMatrixStore(
            store, get_operand_ids(_filter_by_task(requests, "to_dense"), "left_id")
        )
    )


def _filter_by_task(requests: DataFrame, task: str) -> DataFrame:
    return schemas.conform_to_schema(
        requests, schemas.MATRIX_REQUEST_FIELDS, "matrix_requests"
    ).filter(F.col("task") == task)


def _build_operand_catalog(
    store: FilteredMatrixStore, layouts: Iterable[str]
) -> DataFrame:
    """Build an `operand` struct per matrix. `density` is null unless the matrix is valid and has one of `layouts`."""
    valid_shapes = reduce(
        DataFrame.union,
        (get_valid_shapes(store, layout) for layout in sorted(set(layouts))),
    )
    valid_shapes = valid_shapes.select("matrix_id", "n_values")
    density = F.try_divide(
        "n_values", F.col("nrow").cast("double") * F.col("ncol")
    ).alias("density")
    operand = F.struct("layout", "nrow", "ncol", density).alias("operand")
    return materialize(
        store.shapes.join(valid_shapes, "matrix_id", "left").select(
            "matrix_id", operand
        )
    )


def _with_operand(requests: DataFrame, catalog: DataFrame, side: str) -> DataFrame:
    return lookup_join(
        requests, catalog.toDF(f"{side}_id", side), [f"{side}_id"], "left"
    )
