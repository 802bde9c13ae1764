import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tallyworks.operators.user_code import Reducer, flat_map, reduce_by_key
from tests.compare import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


def test_flat_map_emits_zero_or_more_records_per_row(spark):
    def expand_row(row):
        return [(str(row["id"]), n) for n in range(row["id"])]

    expanded = flat_map(spark.range(4), expand_row, "text string, n int")
    assert collect_sorted_rows(expanded) == [
        ("1", 0),
        ("2", 0),
        ("2", 1),
        ("3", 0),
        ("3", 1),
        ("3", 2),
    ]


def test_flat_map_fails_on_schema_mismatch(spark):
    with pytest.raises(PythonException):
        flat_map(spark.range(1), lambda row: [(1, 2)], "n int").collect()


@pytest.mark.parametrize(
    "merge", [None, lambda left, right: left + right], ids=["sequential", "mergeable"]
)
def test_reduce_by_key_processes_each_value_once_in_bounded_batches(spark, merge):
    df = spark.range(200).select(
        F.nullif(F.col("id") % 3, F.lit(2)).alias("key"), F.lit("a").alias("tag"), "id"
    )
    reducer = Reducer(
        start=list,
        step=lambda batches, batch: [*batches, batch["id"].to_pylist()],
        finish=lambda batches: (sorted(sum(batches, [])), max(map(len, batches)) <= 7),
        merge=merge,
    )
    reduced = reduce_by_key(
        df, ["key", "tag"], reducer, "seen array<long>, within_batch_limit boolean"
    )
    first_ids = {None: 2, 0: 0, 1: 1}
    assert collect_sorted_rows(reduced) == [
        (key, "a", list(range(first_id, 200, 3)), True)
        for key, first_id in first_ids.items()
    ]
