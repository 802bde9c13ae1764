"""Tests for products with extreme values and bucketed operands, checked against exact rational arithmetic."""

import math
import random
import re
import sys
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyworks.jobs import matrices as jobs
from tallyworks.matrices import digit_planes, products, tiles
from tallyworks.matrices.buckets import RowBuckets
from tallyworks.matrices.store import MatrixStore
from tallyworks.matrices.validation import get_valid_sparse
from tallyworks.operators.exact_sums import split, sum_products
from tests.compare import get_physical_plan, collect_sorted_rows
from tests.matrix_cases import (
    collect_arrays,
    generate_random_matrix,
    create_matrix_store,
)
from tests.test_matrices import assert_all_valid, create_multiply_requests_df

LARGEST = sys.float_info.max
SMALLEST = math.ulp(0.0)


def plain_sum(pairs):
    total = Fraction()
    for (left, left_exponent), (right, right_exponent) in (
        map(math.frexp, pair) for pair in pairs
    ):
        total += Fraction(left * right) * Fraction(2) ** (
            left_exponent + right_exponent
        )
    try:
        return float(total)
    except OverflowError:
        return math.inf if total > 0 else -math.inf


def collect_sums(spark, cases, num_partitions=3):
    terms = [
        (key, float(left), float(right))
        for key, pairs in enumerate(cases)
        for left, right in pairs
    ]
    random.Random(num_partitions).shuffle(terms)
    terms_df = spark.createDataFrame(
        pa.table(list(map(list, zip(*terms))), ["key", "a", "b"])
    ).repartition(num_partitions)
    sums_df = sum_products(
        terms_df, ["key"], split(F.col("a")), split(F.col("b")), "total"
    )
    return [total for _, total in collect_sorted_rows(sums_df)]


@pytest.mark.parametrize("partitions", [1, 7])
def test_random_sums_are_rounded_correctly_in_any_order(spark, partitions):
    rng, cases = random.Random(0), []

    def generate_float(max_exponent):
        return math.ldexp(
            rng.choice([rng.uniform(-1, 1), 1, -1, 1 - 2**-53]),
            rng.randint(-max_exponent, max_exponent),
        )

    for max_exponent in [2, 30, 60, 500] * 400:
        pairs = [
            (generate_float(max_exponent), generate_float(max_exponent))
            for _ in range(rng.randint(1, 12))
        ]
        cases.append(
            pairs + [(-left, right) for left, right in pairs if rng.random() < 0.6]
        )
    assert collect_sums(spark, cases, partitions) == list(map(plain_sum, cases))


def test_sum_products_handles_floating_point_edge_cases(spark):
    def pair_with_one(*values):
        return [(value, 1) for value in values]

    cases = [
        (pair_with_one(1e16, 1, -1e16), 1.0),
        (pair_with_one(0.1, 0.2, -0.1, -0.2), 0.0),
        (pair_with_one(*[0.1] * 5000), 500.0),
        (pair_with_one(1, 2**-53), 1.0),
        (pair_with_one(1, 2**-53, 1e-300), 1 + 2**-52),
        (pair_with_one(-1, -3 * 2**-53, 1e-300), -1 - 2**-52),
        (pair_with_one(LARGEST, LARGEST, -LARGEST), LARGEST),
        (pair_with_one(LARGEST, 2.0**970), math.inf),
        (pair_with_one(SMALLEST, 1e300, -1e300, 0), SMALLEST),
        ([(1e200, 1e200), (-1e200, 1e200), (3, 1)], 3.0),
        ([(-LARGEST, LARGEST)], -math.inf),
        ([(LARGEST, LARGEST), (-LARGEST, LARGEST)], 0.0),
        ([(SMALLEST, SMALLEST)], 0.0),
        ([(SMALLEST, 2.0**1000)], 2.0**-74),
        ([(math.inf, -2), (1, 1)], -math.inf),
        ([(math.inf, 1), (-math.inf, 1)], math.nan),
        ([(math.nan, 1)], math.nan),
    ]
    np.testing.assert_equal(
        collect_sums(spark, [pairs for pairs, _ in cases]),
        [total for _, total in cases],
    )


@pytest.mark.parametrize("large", [False, True], ids=["broadcast", "salted"])
def test_multiply_is_exact_under_cancellation_and_rejects_overflow(
    spark, tmp_path, request, large
):
    if large:
        request.getfixturevalue("as_if_large")
    cancellation_matrix = np.array([[1e16, 1, -1e16], [1, 1e16, -1e16], [0.1, 0, -0.1]])
    store = create_matrix_store(
        spark,
        tmp_path,
        {
            1: cancellation_matrix,
            2: np.ones((3, 1)),
            3: np.diag([1e200, 1]),
            4: np.eye(1) / 1e200,
        },
    )
    job_output = jobs.multiply(
        store,
        create_multiply_requests_df(spark, [(1, 2), (3, 3), (4, 4), (3, 3)]),
        f"{tmp_path}/out",
    )
    expected_outcomes = [("ok", 3), ("overflow", None), ("ok", 1), ("overflow", None)]
    assert [
        row[1:]
        for row in collect_sorted_rows(
            job_output.outcomes, "request_id", "status", "nrow"
        )
    ] == expected_outcomes
    np.testing.assert_equal(
        collect_arrays(job_output.results),
        {0: np.array([[1.0], [1.0], [0.0]]), 2: np.zeros((1, 1))},
    )
    assert_all_valid(job_output.results)


def test_gram_matrices_and_squares_of_real_values_are_exact(spark, tmp_path):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(12, 12)) * 10.0 ** rng.integers(-9, 9, (12, 12))
    sparse = get_valid_sparse(create_matrix_store(spark, tmp_path, {1: matrix}))
    for result, left in (
        (products.compute_gram_matrices(sparse), matrix.T),
        (products.power(sparse, 2), matrix),
    ):
        assert collect_arrays(result)[1].tolist() == [
            [plain_sum(zip(row, col)) for col in matrix.T] for row in left
        ]


def reference_matrix_product(left, right):
    def round_to_float(total):
        try:
            return float(total)
        except OverflowError:
            return math.inf if total > 0 else -math.inf

    return [
        [
            round_to_float(sum(Fraction(a) * Fraction(b) for a, b in zip(row, col)))
            for col in right.T
        ]
        for row in left
    ]


class TestExactDenseProducts:
    @staticmethod
    def by_planes(left, right):
        return digit_planes.round_to_float(
            digit_planes.add_product({}, left, right)
        ).tolist()

    @pytest.mark.parametrize("spread", [1, 30, 400])
    def test_tile_product_is_correctly_rounded(self, spread):
        rng = np.random.default_rng(spread)
        left, right = np.ldexp(
            rng.uniform(-1, 1, (2, 12, 12)), rng.integers(-spread, spread, (2, 12, 12))
        )
        left = np.hstack([left, -left[:, :9]])
        right = np.vstack([right, right[:9]])
        assert self.by_planes(left, right) == reference_matrix_product(left, right)

    @pytest.mark.parametrize(
        "left, right",
        [
            ([1e16, 1, -1e16], [1, 1, 1]),
            ([1, 2**-53], [1, 1]),
            ([1, 2**-53, 1e-300], [1, 1, 1]),
            ([-1, -3 * 2**-53, 1e-300], [1, 1, 1]),
            ([1e200, -1e200, 3], [1e200, 1e200, 1]),
            ([SMALLEST, LARGEST, -LARGEST], [1, LARGEST, LARGEST]),
            ([-LARGEST], [2]),
            ([0, 0], [1, 2]),
            (
                [2**digit_planes.DIGIT_BITS - 1] * tiles.TILE_SIZE,
                [1 - 2**digit_planes.DIGIT_BITS] * tiles.TILE_SIZE,
            ),
        ],
    )
    def test_handles_rounding_ties_cancellation_and_extreme_values(self, left, right):
        left = np.array([left], float)
        right = np.array([right], float).T
        assert self.by_planes(left, right) == reference_matrix_product(left, right)

    def test_every_layout_is_exact_across_tiles_and_tasks(
        self, spark, tmp_path, as_if_large
    ):
        rng = np.random.default_rng(0)
        inner_dim = 2 * tiles.TILE_SIZE + 9
        wide = rng.normal(size=(3, inner_dim)) * 10.0 ** rng.integers(
            -9, 9, (3, inner_dim)
        )
        wide[:, 0], wide[:, -1] = 1e200, -1e200
        tall = rng.normal(size=(inner_dim, 2))
        tall_sparse = np.zeros((inner_dim, 2))
        tall[[0, -1]], tall_sparse[[0, 300, -1], 0] = 1e200, (1e200, 0.1, 1e200)
        operands = {1: wide, 2: tall, 3: tall_sparse, 4: wide}
        store = create_matrix_store(
            spark, tmp_path, {3: tall_sparse, 4: wide}, {1: wide, 2: tall}
        )
        pairs = [(1, 2), (1, 3), (4, 2)]
        job_output = jobs.multiply(
            store,
            create_multiply_requests_df(spark, pairs),
            f"{tmp_path}/out",
            exact=True,
        )
        expected = [
            reference_matrix_product(operands[left], operands[right])
            for left, right in pairs
        ]
        np.testing.assert_equal(
            collect_arrays(job_output.results), dict(enumerate(expected))
        )


class TestBuckets:
    @pytest.fixture
    def operands(self):
        """Return three sparse matrices, skewed by a dense row in matrix 2 and dense columns in matrix 3."""
        matrices = {
            matrix_id: generate_random_matrix(matrix_id, 60, 60, 0.05)
            for matrix_id in (1, 2, 3)
        }
        matrices[2][7], matrices[3][:, 7], matrices[3][:, 9] = 1.5, -2.0, 0.25
        return matrices

    def test_products_match_numpy_with_skewed_keys_on_both_sides(
        self, spark, tmp_path, as_if_large, operands
    ):
        store = create_matrix_store(spark, tmp_path, operands)
        pairs = [(1, 2), (3, 2), (2, 3), (1, 2)]
        buckets = RowBuckets.write(store, f"{tmp_path}/buckets", count=5, piece=20)
        assert (
            buckets.rows.filter("right_id = 2 AND step = 8")
            .select(F.input_file_name())
            .distinct()
            .count()
            > 1
        )
        job_output = jobs.multiply(
            store,
            create_multiply_requests_df(spark, pairs),
            f"{tmp_path}/out",
            buckets=buckets,
        )
        expected = [operands[left] @ operands[right] for left, right in pairs]
        np.testing.assert_equal(
            collect_arrays(job_output.results), dict(enumerate(expected))
        )

    @pytest.mark.parametrize("piece", [20, 1000], ids=["cut_rows", "whole_rows"])
    def test_multiply_does_not_shuffle_bucketed_operand(
        self, spark, tmp_path, as_if_large, operands, piece
    ):
        store = create_matrix_store(spark, tmp_path, operands)
        buckets_dir = f"{tmp_path}/it's 100% ready"
        RowBuckets.write(store, buckets_dir, count=3, piece=piece)
        assert not spark.catalog.listTables(pattern="rows_*")
        requests_df = spark.sql(
            "SELECT 0L AS matrix_id, 60L AS nrow, 60L AS ncol, 1L AS left_id, 2L AS right_id"
        )
        product = products.multiply_sparse(
            requests_df, store.entries, RowBuckets.open(store, buckets_dir)
        )
        plan = get_physical_plan(product.entries)
        plan_above_scan = plan[
            : re.search(r"FileScan parquet \S*rows_.*Bucketed: true", plan).start()
        ]
        assert (
            "Exchange" not in plan_above_scan[plan_above_scan.rindex("SortMergeJoin") :]
        )
        np.testing.assert_equal(collect_arrays(product), {0: operands[1] @ operands[2]})

    def test_open_rejects_stale_buckets(self, spark, tmp_path, operands):
        RowBuckets.write(
            create_matrix_store(spark, tmp_path, operands), f"{tmp_path}/buckets"
        )
        create_matrix_store(spark, tmp_path, {1: np.eye(2)})
        with pytest.raises(ValueError, match="not made from"):
            RowBuckets.open(MatrixStore(spark, str(tmp_path)), f"{tmp_path}/buckets")
