"""Test iterative matrix algorithms against brute-force reference results."""

import numpy as np
import pytest

from tallyworks.matrices import factorization, graphs, spectral_norm, svd
from tallyworks.matrices.store import MatrixStore
from tallyworks.matrices.validation import get_valid_dense, get_valid_sparse
from tallyworks.plans import matrices, matrices_sql
from tests import measures
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.matrix_cases import (
    collect_arrays,
    generate_random_matrix,
    create_matrix_store,
)


def compute_expected_blocks(data_dir):
    expected = []
    for matrix_id, cells in (
        measures.load_valid_cells(data_dir, "sparse")
        .query("nrow == ncol")
        .groupby("matrix_id")
    ):
        blocks = measures.find_connected_components(zip(cells.row_no, cells.col_no))
        block_sizes = dict(zip(*np.unique(list(blocks.values()), return_counts=True)))
        expected += [
            (matrix_id, node, block, block_sizes[block])
            for node, block in sorted(blocks.items())
        ]
    return expected


@pytest.mark.usefixtures("as_if_large")
def test_pagerank_without_broadcasts(spark, awkward_dir):
    ranks_df = graphs.pagerank(
        get_valid_sparse(MatrixStore(spark, awkward_dir), square=True)
    )
    assert_matches_sql(ranks_df, awkward_dir, matrices_sql.PAGERANK)


@pytest.mark.usefixtures("as_if_large")
def test_diagonal_blocks_for_long_chain_star_and_isolated_node(spark, tmp_path):
    adjacency = np.zeros((140, 140))
    chain = np.random.default_rng(0).permutation(100)
    adjacency[chain[:-1], chain[1:]] = -1
    adjacency[101:130, 115] = adjacency[135, 135] = 2
    store = create_matrix_store(
        spark,
        tmp_path,
        {1: adjacency, 2: adjacency.T, 3: np.eye(2), 4: np.ones((2, 3))},
    )
    assert collect_sorted_rows(
        graphs.find_diagonal_blocks(get_valid_sparse(store, square=True))
    ) == compute_expected_blocks(store.folder)


def test_diagonal_blocks_on_sample_data(spark, medium_dir):
    assert collect_sorted_rows(
        matrices.matrix_blocks(spark, medium_dir)
    ) == compute_expected_blocks(medium_dir)


def test_spectral_norms(spark, tmp_path):
    cases = {
        1: generate_random_matrix(1, 200, 150, 0.05),
        2: np.diag([*np.linspace(0.01, 1, 499), 1.07]),
        3: np.kron(np.eye(10), [[1.0, -1.0], [-1.0, 1.0]]),
        4: np.ones((1, 40)) * 1e9,
        5: np.ones((40, 1)) * 1e-9,
        6: np.zeros((2, 2)),
        7: np.diag([3, 2, 1]) * 1e80,
        8: np.diag([3, 2, 1]) * 1e-90,
    }
    norms_df = spectral_norm.estimate_spectral_norms(
        get_valid_sparse(create_matrix_store(spark, tmp_path, cases))
    )
    assert collect_sorted_rows(norms_df) == [
        (
            key,
            np.count_nonzero(matrix),
            pytest.approx(np.linalg.norm(matrix, 2), rel=0.05, abs=0),
        )
        for key, matrix in cases.items()
    ]


def test_spectral_norms_on_sample_data(spark, medium_dir):
    norms = dict(
        collect_sorted_rows(
            matrices.matrix_spectral_norm(spark, medium_dir),
            "matrix_id",
            "spectral_norm",
        )
    )
    for matrix_id, cells in measures.load_valid_cells(medium_dir, "sparse").groupby(
        "matrix_id"
    ):
        assert norms.pop(matrix_id) == pytest.approx(
            measures.compute_singular_values(cells)[0], rel=0.05
        )
    assert not any(norms.values())


def test_truncated_svd(spark, tmp_path):
    cases = {
        1: generate_random_matrix(1, 300, 7),
        2: generate_random_matrix(2, 2, 300),
        3: generate_random_matrix(3, 300, 303),
        4: np.outer(np.arange(70.0), np.ones(60)),
        5: np.zeros((30, 4)),
        6: np.eye(3) * 2,
        7: generate_random_matrix(7, 4, 5) * 1e80,
        8: generate_random_matrix(8, 5, 4) * 1e-90,
        9: np.diag([1.0] * 259 + [1.03]),
    }
    result = svd.truncated_svd(
        get_valid_dense(create_matrix_store(spark, tmp_path, dense=cases))
    )
    left = collect_arrays(result.left)
    right = collect_arrays(result.right)
    values = collect_sorted_rows(result.values)
    for key, matrix in cases.items():
        expected = np.linalg.svd(matrix, compute_uv=False)
        estimated = np.array(
            [value for matrix_id, _, value in values if matrix_id == key]
        )
        np.testing.assert_allclose(estimated, expected[:3], atol=0.01 * expected[0])
        error = np.linalg.norm(matrix - left[key] * estimated @ right[key].T)
        assert error <= 1.001 * np.linalg.norm(expected[3:]) + 1e-6 * expected[0]


def test_singular_values_on_sample_data(spark, medium_dir):
    actual = (
        matrices.dense_truncated_svd(spark, medium_dir)
        .toPandas()
        .sort_values("component")
        .groupby("matrix_id")
    )
    for matrix_id, cells in measures.load_valid_cells(medium_dir, "dense").groupby(
        "matrix_id"
    ):
        expected = np.append(measures.compute_singular_values(cells), [0, 0])[
            : min(3, cells.nrow.iloc[0], cells.ncol.iloc[0])
        ]
        np.testing.assert_allclose(
            actual.get_group(matrix_id).singular_value,
            expected,
            atol=0.01 * expected[0],
        )


def test_factorization_predicts_held_out_cells(spark, tmp_path):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(80, 3)) @ rng.normal(size=(3, 40))
    is_observed = rng.random((80, 40)) < 0.5
    store = create_matrix_store(
        spark, tmp_path, {1: matrix * is_observed, 2: np.eye(2)}
    )
    result = collect_sorted_rows(
        factorization.factorize(get_valid_sparse(store)).where("matrix_id = 1")
    )
    rows, cols = (
        np.array([factors for _, side, _, factors in result if side == axis])
        for axis in ("row", "col")
    )
    assert np.linalg.norm(
        (rows @ cols.T - matrix)[~is_observed]
    ) < 0.05 * np.linalg.norm(matrix[~is_observed])


def test_predictions_are_stable_across_partition_counts_and_scales(
    spark, tmp_path, configure
):
    matrix = generate_random_matrix(1, 30, 20, 0.2)
    scales = {1: 1.0, 2: 1e80, 3: 1e-90}
    sparse = get_valid_sparse(
        create_matrix_store(
            spark, tmp_path, {key: matrix * scale for key, scale in scales.items()}
        )
    )

    def compute_predictions(num_partitions):
        configure("spark.sql.shuffle.partitions", num_partitions)
        result = factorization.factorize(sparse, sweeps=3).toPandas()
        result = result.sort_values("index_no").groupby(["matrix_id", "side"])
        factors = {key: np.stack(group.factors) for key, group in result}
        return np.array(
            [
                factors[key, "row"] @ factors[key, "col"].T / scale
                for key, scale in scales.items()
            ]
        )

    baseline = compute_predictions("4")
    assert np.isfinite(baseline).all() and (np.abs(baseline).max(axis=(1, 2)) > 1).all()
    np.testing.assert_allclose(compute_predictions("13"), baseline, atol=1e-6)


def test_factorization_fits_sample_data(spark, medium_dir):
    factors = matrices.sparse_factorization(spark, medium_dir).toPandas()
    assert (
        measures.compute_factor_error_ratio(
            factors, measures.load_valid_cells(medium_dir, "sparse")
        )
        <= 0.25
    )
