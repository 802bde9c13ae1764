"""Helpers for applying vectorized functions to a table's text column in size-bounded chunks."""

from collections.abc import Callable, Iterator, Mapping
from typing import Any
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from tallyworks.llm.arrays import chunk_by_weight

SLICE_BYTES = 2 * 2**20
# Spark's Arrow batches are copied several times off-heap, and hold up to 64 MB by default.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4_000_000
# Minimum size counted for each row, which also caps the number of rows per chunk.
BYTES_PER_ROW = 512

ROW_KEY_TYPE = "struct<doc_id: long, digest: long>"

Columns = Mapping[str, Any]


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def text() -> Column:
    """Return the text column as non-null, valid UTF-8, as the vectorized functions require."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias(
        "text"
    )


def row_key() -> Column:
    """Return a composite key that identifies documents even with null or reused ids. Only duplicate rows share it."""
    return F.struct(
        doc_id(), F.xxhash64(F.coalesce("text", F.lit(""))).alias("digest")
    ).alias("key")


def unique_column_name() -> str:
    """Generate a column name that will not collide with the caller's columns."""
    return f"_{uuid4().hex}"


def exclude_by_row_key(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join documents on `row_key` against the `key` column of a materialized table."""
    join_key = unique_column_name()
    return docs.join(
        excluded_keys.select(F.col("key").alias(join_key)),
        row_key() == F.col(join_key),
        "anti",
    )


def in_sample(fraction: Column | float, *key_columns: Column | str) -> Column:
    """Return a hash-based predicate that samples `fraction` of the rows, regardless of order and partitioning."""
    return F.pmod(F.xxhash64(*key_columns), F.lit(2**53)) / 2**53 < fraction


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `mapInArrow` with a function that yields mappings of column names to lists or arrays."""
    spark_schema = DataType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    def run_and_release(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        # Python workers are reused across tasks and would otherwise retain every allocator's peak memory.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(run_and_release, spark_schema)


def text_slices(
    batches: Iterator[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with up to `max_bytes` of `text`. A longer text gets its own chunk."""
    for batch in batches:
        for chunk in _chunk_by_bytes(batch["text"], max_bytes):
            yield batch[chunk]


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply a function to each chunk of a DataFrame that includes the `text()` column."""
    return map_batches(
        df, lambda batches: map(func, text_slices(batches, max_bytes)), schema
    )


def text_column(
    func: Callable[..., Any], data_type: str, *extra_columns: Column
) -> Column:
    """Build an Arrow UDF column that applies `func` to each chunk of texts and the same rows of `extra_columns`."""
    spark_type = DataType.fromDDL(data_type)
    arrow_type = to_arrow_type(spark_type)

    def run(*columns: pa.Array) -> pa.Array:
        results = (
            func(*(column[chunk] for column in columns))
            for chunk in _chunk_by_bytes(columns[0], SLICE_BYTES)
        )
        return pa.chunked_array(
            [pa.array(result, arrow_type) for result in results], arrow_type
        ).combine_chunks()

    _limit_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(run, spark_type)(text(), *extra_columns)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batch size unless the session already sets a limit. This does not affect results."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def _chunk_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    return chunk_by_weight(
        pc.binary_length(texts).to_numpy().clip(min=BYTES_PER_ROW), max_bytes
    )
