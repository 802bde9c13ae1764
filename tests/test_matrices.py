"""Test matrix validation, conversion and multiplication against NumPy."""

import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays
from pyspark.sql import functions as F

from tallyworks.jobs import matrices as jobs
from tallyworks.matrices import convert, products, requests, verification
from tallyworks.matrices.store import MatrixStore
from tallyworks.matrices.validation import (
    validate_dense,
    validate_sparse,
    get_valid_dense,
    get_valid_sparse,
)
from tallyworks.plans import inputs, matrices, matrices_sql
from tallyworks.sources.schemas import (
    MATRIX_SHAPE_FIELDS,
    SPARSE_ENTRY_FIELDS,
    SchemaError,
)
from tallyworks.sources.tables import read_table, write_table
from tests.awkward_tables import write_rows
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.matrix_cases import (
    collect_arrays,
    generate_random_matrix,
    create_matrix_store,
)
from tests.stops import Stopped, stop_before_publishing

SMALL_ARRAYS = st.lists(
    arrays(
        float,
        array_shapes(min_dims=2, max_dims=2),
        elements=st.sampled_from([0, 0, -1.25, 3e-200, 7]),
    ),
    min_size=8,
    max_size=20,
)


def create_multiply_requests_df(spark, pairs):
    rows = [(request_id, "multiply", *pair) for request_id, pair in enumerate(pairs)]
    return spark.createDataFrame(
        rows, "request_id long, task string, left_id long, right_id long"
    )


def assert_all_valid(store):
    assert validate_sparse(store).filter("NOT is_valid").isEmpty()
    assert validate_dense(store).filter("NOT is_valid").isEmpty()


@pytest.mark.parametrize(
    ("table", "damage", "complaint"),
    [
        (
            "matrix_shapes",
            lambda df: df.withColumn("ncol", F.lit(3.0)),
            "ncol is double",
        ),
        (
            "matrix_shapes",
            lambda df: df.withColumnRenamed("nrow", "height"),
            "nrow is missing",
        ),
        (
            "sparse_entries",
            lambda df: df.withColumn("row_no", F.lit(1.0)),
            "row_no is double",
        ),
        (
            "sparse_entries",
            lambda df: df.withColumn("val", F.lit("1")),
            "val is string",
        ),
        (
            "sparse_entries",
            lambda df: df.withColumnRenamed("val", "value"),
            "val is missing",
        ),
    ],
)
def test_rejects_wrong_column_names_and_types(
    spark, tmp_path, table, damage, complaint
):
    store = create_matrix_store(spark, tmp_path, sparse={1: np.eye(3)})
    write_table(damage(read_table(spark, store.folder, table)), store.folder, table)
    with pytest.raises(SchemaError, match=complaint):
        validate_sparse(store)


def test_accepts_reordered_columns_and_narrower_numeric_types(spark, tmp_path):
    store = create_matrix_store(spark, tmp_path, sparse={1: np.eye(3)})
    shapes_df = spark.sql(
        "SELECT 3 AS ncol, 3 AS nrow, 'sparse' AS layout, 1 AS matrix_id"
    )
    write_table(shapes_df, store.folder, "matrix_shapes")
    assert collect_sorted_rows(validate_sparse(store), "n_entries", "is_valid") == [
        (3, True)
    ]


@given(SMALL_ARRAYS)
def test_conversion_and_double_transpose_round_trip(spark, tmp_path_factory, originals):
    originals = dict(enumerate(originals))
    sparse = convert.to_sparse(
        get_valid_dense(
            create_matrix_store(
                spark, tmp_path_factory.mktemp("store"), dense=originals
            )
        )
    )
    np.testing.assert_equal(
        collect_arrays(convert.to_dense(convert.transpose(convert.transpose(sparse)))),
        originals,
    )


def test_entries_are_numbered_across_row_blocks(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(convert, "ROWS_PER_BLOCK", 2)
    assert_matches_sql(
        matrices.dense_to_sparse(spark, awkward_dir),
        awkward_dir,
        matrices_sql.DENSE_TO_SPARSE,
    )


@pytest.mark.parametrize("large", [False, True], ids=["broadcast", "salted"])
def test_multiply_matches_numpy_for_all_layouts(spark, tmp_path, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    # Cases: spans tile boundaries, too sparse for tiling, cancels to zero, and has trailing empty rows.
    cases = [
        (
            generate_random_matrix(1, 260, 515, 0.02),
            generate_random_matrix(2, 515, 257, 0.02),
        ),
        (
            generate_random_matrix(3, 300, 400, 0.001),
            generate_random_matrix(4, 400, 300, 0.001),
        ),
        (np.array([[1.0, 1.0]]), np.array([[1.0], [-1.0]])),
        (np.array([[0, 2.0, 0], [0, 0, 0]]), generate_random_matrix(5, 3, 4)),
    ]
    operands = dict(enumerate(matrix for case in cases for matrix in case))
    store = create_matrix_store(
        spark,
        tmp_path,
        operands,
        {key + 100: matrix for key, matrix in operands.items()},
    )
    pairs = [
        (left + key, right + key + 1)
        for key, left, right in product(list(operands)[::2], (0, 100), (0, 100))
    ]
    pairs += pairs[-4:]

    results = jobs.multiply(
        store, create_multiply_requests_df(spark, pairs), f"{tmp_path}/out"
    ).results
    expected = {
        index: operands[left % 100] @ operands[right % 100]
        for index, (left, right) in enumerate(pairs)
    }
    np.testing.assert_equal(collect_arrays(results), expected)
    assert collect_sorted_rows(
        results.shapes.filter("layout = 'sparse'"), "matrix_id"
    ) == [(0,), (4,), (8,), (12,), (16,)]
    assert_all_valid(results)


def test_multiply_restart_is_idempotent_and_tolerates_rejected_requests(
    spark, tmp_path
):
    tall = generate_random_matrix(1, 5, 4, 0.5)
    store = create_matrix_store(spark, tmp_path, {1: tall, 2: tall.T})
    job_args = (
        store,
        create_multiply_requests_df(spark, [(1, 2), (1, 1), (1, None)]),
        f"{tmp_path}/out",
        ("sparse", "sparse"),
    )
    with stop_before_publishing("matrix_shapes"), pytest.raises(Stopped):
        jobs.multiply(*job_args)
    output = jobs.multiply(*job_args)
    statuses = dict(collect_sorted_rows(output.outcomes, "request_id", "status"))
    assert statuses == {0: "ok", 1: "shape_mismatch", 2: "unknown_operand"}
    np.testing.assert_equal(collect_arrays(output.results), {0: tall @ tall.T})


def test_multiply_pair_returns_product_or_raises_on_shape_mismatch(spark, tmp_path):
    left = generate_random_matrix(1, 2, 3)
    right = generate_random_matrix(2, 3, 4)
    store = create_matrix_store(spark, tmp_path, sparse={1: left}, dense={2: right})
    np.testing.assert_equal(
        collect_arrays(jobs.multiply_pair(store, 1, 2, f"{tmp_path}/fits")),
        {1: left @ right},
    )
    with pytest.raises(ValueError, match="shape_mismatch"):
        jobs.multiply_pair(store, 2, 1, f"{tmp_path}/refused")


def test_verification_detects_altered_missing_and_swapped_cells(
    spark, tmp_path_factory
):
    left, right = np.random.default_rng(0).normal(size=(2, 6, 6))
    candidates = {key: left @ right for key in range(5)}
    candidates[1][2, 3] += 1e-4
    candidates[2][4:] = 0
    candidates[3][0, :2] = candidates[3][0, 1::-1]
    candidates[4][5, 5] = np.nan
    operands = create_matrix_store(
        spark, tmp_path_factory.mktemp("operands"), sparse={1: left}, dense={2: right}
    )
    results = create_matrix_store(
        spark, tmp_path_factory.mktemp("results"), dense=candidates
    )
    requests_df = create_multiply_requests_df(spark, [(1, 2)] * 5).withColumnRenamed(
        "request_id", "matrix_id"
    )
    assert collect_sorted_rows(
        verification.count_mismatched_rows(requests_df, operands, results)
    ) == [(0, 0), (1, 1), (2, 2), (3, 1), (4, 1)]


def test_all_products_pass_verification(spark, awkward_dir):
    assert set(
        collect_sorted_rows(
            matrices.matmul_verification(spark, awkward_dir), "n_wrong_rows"
        )
    ) == {(0,)}


@pytest.mark.parametrize("exponent", [1, 2, 5])
def test_matrix_power_matches_numpy(spark, tmp_path, exponent):
    matrix = generate_random_matrix(1, 12, 12, 0.2)
    result = products.power(
        get_valid_sparse(
            create_matrix_store(spark, tmp_path, {1: matrix}), square=True
        ),
        exponent,
    )
    np.testing.assert_equal(
        collect_arrays(result), {1: np.linalg.matrix_power(matrix, exponent)}
    )


def test_repair_reconciles_entry_counts_and_is_idempotent(spark, awkward_dir, tmp_path):
    store = MatrixStore(spark, awkward_dir)
    valid_df = jobs.repair(store, f"{tmp_path}/once")
    quarantined = dict(
        read_table(spark, f"{tmp_path}/once", "quarantine")
        .groupBy("reason")
        .sum("copies")
        .collect()
    )
    repairable_df = store.shapes.filter("layout = 'sparse' AND nrow > 0 AND ncol > 0")
    assert quarantined.keys() == {
        "outside_shape",
        "not_finite",
        "zero",
        "superseded",
        "copy",
    }
    assert (
        valid_df.count() + sum(quarantined.values())
        == store.entries.join(repairable_df, "matrix_id").count()
    )

    repaired_store = MatrixStore(spark, f"{tmp_path}/once")
    assert_all_valid(repaired_store)
    assert collect_sorted_rows(
        jobs.repair(repaired_store, f"{tmp_path}/twice").drop("source_pos")
    ) == collect_sorted_rows(valid_df.drop("source_pos"))


def test_conversions_record_rejections_and_preserve_zero_matrix_shapes(
    spark, awkward_dir, tmp_path
):
    store = MatrixStore(spark, awkward_dir)
    output = jobs.densify(
        store, inputs.matrix_requests(spark, awkward_dir), f"{tmp_path}/dense"
    )
    statuses = {status for (status,) in collect_sorted_rows(output.outcomes, "status")}
    assert statuses == {"ok", "unknown_operand", "other_layout", "invalid_operand"}
    restored = jobs.sparsify(output.results, f"{tmp_path}/sparse")
    np.testing.assert_equal(collect_arrays(restored), collect_arrays(output.results))


def test_term_matrix_is_valid_input_for_matrix_jobs(spark, awkward_dir, tmp_path):
    jobs.build_term_matrix(
        inputs.comments(spark, awkward_dir),
        inputs.stop_words(spark, awkward_dir),
        str(tmp_path),
    )
    expected_shape = tuple(
        read_table(spark, str(tmp_path), name).count()
        for name in ("row_labels", "col_labels")
    )
    assert collect_sorted_rows(
        get_valid_sparse(MatrixStore(spark, str(tmp_path))).shapes, "nrow", "ncol"
    ) == [expected_shape]


@pytest.mark.usefixtures("as_if_large")
def test_gram_matrices_without_broadcasts(spark, awkward_dir):
    assert_matches_sql(
        matrices.matrix_gram(spark, awkward_dir),
        awkward_dir,
        matrices_sql.GRAM_MATRICES,
    )


def test_each_invalid_matrix_fails_only_the_expected_check(spark, tmp_path):
    rows = (1, 2, 3, 4)
    cols = (1, 1, 2, 3)
    vals = (0.5, -1.0, 2.0, 1.0)
    cases = [
        ((4, 3), rows, cols, vals, []),
        ((4, 3), rows, (2, 3, 4, 5), vals, ["index_ok"]),
        ((3, 3), rows, cols, vals, ["index_ok"]),
        ((4, 3), (2, 1, 3, 4), (1, 2, 1, 3), vals, ["order_ok"]),
        ((4, 3), rows, cols, (0.0, 0.0, 0.0, 1.0), ["values_ok"]),
        ((4, 3), (1, 1, 3, 4), cols, vals, ["cells_ok"]),
    ]
    shapes = [(key, "sparse", *case[0]) for key, case in enumerate(cases)]
    entries = [
        (key, pos, *entry)
        for key, case in enumerate(cases)
        for pos, entry in enumerate(zip(*case[1:4]))
    ]
    write_rows(tmp_path / "matrix_shapes.parquet", shapes, MATRIX_SHAPE_FIELDS)
    write_rows(tmp_path / "sparse_entries.parquet", entries, SPARSE_ENTRY_FIELDS)
    actual = sorted(
        validate_sparse(MatrixStore(spark, str(tmp_path))).drop("is_valid").collect()
    )
    assert [
        [rule for rule, passed in row.asDict().items() if passed is False]
        for row in actual
    ] == [c[4] for c in cases]


def test_conversion_matches_known_example(spark, tmp_path):
    entries = [
        (1, 2, -1.2144736),
        (1, 4, 2.1060456),
        (2, 1, 0.9140117),
        (3, 3, 0.7074838),
        (3, 4, -0.8678475),
    ]
    entries += [(4, 1, -1.5930475), (4, 2, -0.7063034), (5, 2, 1.6195045)]
    matrix = np.zeros((5, 4))
    for row, col, val in entries:
        matrix[row - 1, col - 1] = val
    sparse = jobs.sparsify(
        create_matrix_store(spark, tmp_path, dense={1: matrix}), f"{tmp_path}/sparse"
    )
    assert collect_sorted_rows(sparse.entries, "pos", "row_no", "col_no", "val") == [
        (n, *e) for n, e in enumerate(entries, 1)
    ]
    np.testing.assert_array_equal(
        collect_arrays(convert.to_dense(get_valid_sparse(sparse)))[1], matrix
    )


def test_multiply_matches_known_example_for_all_layouts(spark, tmp_path):
    left = np.array(
        [[0, 1, 0, 2], [3, 0, 0, 0], [0, 0, 4, 5], [6, 7, 0, 0], [0, 8, 0, 0]], float
    )
    right = np.array(
        [[0, 3, 0, 6, 0], [1, 0, 0, 7, 8], [0, 0, 4, 0, 0], [2, 0, 5, 0, 0]], float
    )
    expected = [
        [5, 0, 10, 7, 8],
        [0, 9, 0, 18, 0],
        [10, 0, 41, 0, 0],
        [7, 18, 0, 85, 56],
        [8, 0, 0, 56, 64],
    ]
    store = create_matrix_store(
        spark, tmp_path, {1: left, 2: right}, {3: left, 4: right}
    )
    requests_df = create_multiply_requests_df(
        spark, [*product((1, 3), (2, 4)), (1, 1), (3, 3)]
    )
    output = jobs.multiply(store, requests_df, f"{tmp_path}/out")
    assert collect_sorted_rows(output.outcomes, "request_id", "status") == list(
        enumerate(4 * ["ok"] + 2 * ["shape_mismatch"])
    )
    assert [
        matrix.tolist() for matrix in collect_arrays(output.results).values()
    ] == 4 * [expected]


def test_unrequested_matrices_are_filtered_before_validation_shuffle(
    spark, tmp_path, monkeypatch
):
    store = create_matrix_store(spark, tmp_path, {1: np.eye(2), 2: np.ones((40, 40))})
    materialized = []
    monkeypatch.setattr(
        requests, "materialize", lambda df: materialized.append(df) or df
    )
    requests.validate_product_requests(
        create_multiply_requests_df(spark, [(1, 1)]).limit(1),
        store,
        ("sparse", "sparse"),
    )
    (catalog_df,) = materialized
    assert collect_sorted_rows(catalog_df, "matrix_id") == [(1,)]
    plan = catalog_df._jdf.queryExecution().executedPlan().toString()
    plan_above_scan = plan[
        : re.search(r"FileScan parquet \[matrix_id#\w+,pos#", plan).start()
    ]
    assert (
        "LeftSemi"
        in plan_above_scan[plan_above_scan.rindex("Exchange hashpartitioning") :]
    )
