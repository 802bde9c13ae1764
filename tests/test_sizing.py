"""Test that a table is broadcast only if its in-memory size is small, regardless of its size on disk."""

import pytest
from pyspark.sql import functions as F

from tallyworks.operators import sizing
from tallyworks.operators.joins import lookup_join, product_join
from tallyworks.sources.workspace import IterationState, materialize

THRESHOLD = 100_000


def create_notes_table(spark, path, note_length):
    """Create a table of 1,000 keys sharing one note, which Parquet's dictionary encoding stores only once."""
    spark.range(1000, numPartitions=1).withColumn(
        "note", F.repeat(F.lit("x"), note_length)
    ).write.parquet(str(path))
    return spark.read.parquet(str(path))


@pytest.mark.parametrize("join", [lookup_join, product_join])
@pytest.mark.parametrize("length, is_broadcast", [(50, True), (5000, False)])
def test_broadcast_depends_on_uncompressed_size(
    spark, tmp_path, configure, join, length, is_broadcast
):
    configure("spark.sql.autoBroadcastJoinThreshold", str(THRESHOLD))
    notes_df = create_notes_table(spark, tmp_path / "notes", length)
    assert sizing.estimate_size_bytes(notes_df) < THRESHOLD
    totals_df = join(spark.range(100_000), notes_df, ["id"]).agg(
        F.count("*"), F.sum(F.length("note"))
    )
    assert list(map(tuple, totals_df.collect())) == [(1000, 1000 * length)]
    assert (
        "Broadcast" in totals_df._jdf.queryExecution().executedPlan().toString()
    ) == is_broadcast


def test_intermediate_tables_skip_size_scan(spark, monkeypatch):
    monkeypatch.delattr(sizing, "unpacked_bytes")
    assert sizing.fits_broadcast(
        materialize(spark.range(10)).union(IterationState().advance(spark.range(10)))
    )


@pytest.mark.parametrize("count, fits", [(1000, True), (1_000_000, False)])
def test_numeric_tables_skip_size_scan_unless_row_count_is_high(
    spark, tmp_path, configure, monkeypatch, count, fits
):
    configure("spark.sql.autoBroadcastJoinThreshold", str(THRESHOLD))
    path = str(tmp_path / "100% sevens")
    spark.range(count, numPartitions=2).select(F.lit(7).alias("n")).write.parquet(path)
    if fits:
        monkeypatch.delattr(sizing, "unpacked_bytes")
    constant_df = spark.read.parquet(path)
    assert (
        sizing.estimate_size_bytes(constant_df) < THRESHOLD
        and sizing.fits_broadcast(constant_df) == fits
    )


def test_uncompressed_size_includes_nested_and_null_values(spark):
    schema = "`a.b` string, items array<struct<n: int, data: binary>>, names map<string, string>"
    df = spark.createDataFrame(
        [("ü", [(1, b"abc"), None], {"k": "vw"}), (None, None, None)], schema
    )
    populated_row_bytes = (8 + 2) + (8 + 27 + 24) + (17 + 18)
    null_row_bytes = 8 + 8 + 16
    assert sizing.unpacked_bytes(df) == populated_row_bytes + null_row_bytes
    assert sizing.unpacked_bytes(df.limit(0)) == 0
