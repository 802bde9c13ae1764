"""Size estimation for choosing partition counts and join strategies."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from tallyworks.sources import files
from tallyworks.sources.workspace import is_intermediate, materialize

SEQUENCE_CHUNK_SIZE = 4096
MIN_SPLIT_BYTES = 4 * 2**20
# Roughly Snappy's maximum compression ratio. An uncompressed broadcast may reach this multiple of the threshold.
MAX_EXPANSION = 20
BYTES_PER_VALUE = 8
# Above this file count, measuring a table with a Spark job is faster than reading its Parquet footers sequentially.
MAX_FOOTERS = 16


def get_task_count(spark: SparkSession) -> int:
    """Return the task count for a stage that is much more expensive than its input size suggests."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def split_bytes(spark: SparkSession) -> int:
    """Return the maximum input partition size in bytes for splittable files."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate: the file size for a stored table, usually an overestimate after joins."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def unpacked_bytes(rows: DataFrame) -> int:
    """Estimate the in-memory size: `BYTES_PER_VALUE` per value, including nested ones, plus string and binary bytes."""
    renamed = rows.toDF(*(f"_{i}" for i in range(len(rows.columns))))
    row_bytes = sum(
        (
            _estimate_value_bytes(F.col(field.name), field.dataType)
            for field in renamed.schema
        ),
        F.lit(0),
    )
    return renamed.agg(F.sum(row_bytes)).collect()[0][0] or 0


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether a table fits the broadcast threshold on disk, and `MAX_EXPANSION` times that uncompressed.

    A small dictionary-encoded file can expand to any size. Intermediate tables do not use dictionary encoding, and
    numeric tables can be sized from their files' row counts. Any other table that appears small is measured by a scan.
    """
    if not _is_estimate_within_threshold(rows):
        return False
    paths = rows.inputFiles()
    limit = MAX_EXPANSION * _get_broadcast_threshold(rows)
    return (
        all(map(is_intermediate, paths))
        or _is_small_numeric_table(rows, paths, limit)
        or unpacked_bytes(rows) <= limit
    )


def prevent_broadcast(rows: DataFrame) -> DataFrame:
    """Add a sort-merge join hint if Spark would otherwise auto-broadcast a table that failed `fits_broadcast`."""
    return rows.hint("merge") if _is_estimate_within_threshold(rows) else rows


def materialize_for_join(table: DataFrame) -> DataFrame:
    """Materialize a derived table unless it is known to be small, so its actual size determines the join strategy."""
    return table if fits_broadcast(table) else materialize(table)


def repartition_if_small(table: DataFrame) -> DataFrame:
    """Repartition a table that is too small for Spark to scan on all cores. Use before expensive per-row work."""
    cores = table.sparkSession.sparkContext.defaultParallelism
    return (
        table.repartition(cores)
        if estimate_size_bytes(table) < cores * MIN_SPLIT_BYTES
        else table
    )


def explode_range(rows: DataFrame, end: Column, name: str) -> DataFrame:
    """Repeat each row for the integers 1 through `end`, which must be positive. Long ranges are split across tasks."""
    chunk_starts = rows.withColumn(
        name,
        F.explode(F.sequence(F.lit(1).cast("long"), end, F.lit(SEQUENCE_CHUNK_SIZE))),
    )
    chunk = F.sequence(
        F.col(name), F.least(F.col(name) + (SEQUENCE_CHUNK_SIZE - 1), end)
    )
    return chunk_starts.repartition(get_task_count(rows.sparkSession)).withColumn(
        name, F.explode(chunk)
    )


def _get_broadcast_threshold(rows: DataFrame) -> int:
    return (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _is_estimate_within_threshold(rows: DataFrame) -> bool:
    return estimate_size_bytes(rows) <= _get_broadcast_threshold(rows)


def _is_small_numeric_table(rows: DataFrame, paths: list[str], limit: int) -> bool:
    """Return whether all columns are numeric and fit in `limit` bytes, based on unfiltered Parquet row counts."""
    can_use_footers = len(paths) <= MAX_FOOTERS and all(
        path.endswith(".parquet") for path in paths
    )
    if not can_use_footers or not all(
        isinstance(field.dataType, NumericType) for field in rows.schema
    ):
        return False
    return (
        files.count_parquet_rows(rows.sparkSession, paths)
        * len(rows.columns)
        * BYTES_PER_VALUE
        <= limit
    )


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    base_bytes = F.lit(BYTES_PER_VALUE).cast("long")
    match kind:
        case StringType() | BinaryType():
            return base_bytes + F.zeroifnull(F.octet_length(value))
        case StructType():
            return sum(
                (
                    _estimate_value_bytes(value[field.name], field.dataType)
                    for field in kind
                ),
                base_bytes,
            )
        case ArrayType():
            return F.coalesce(
                F.aggregate(
                    value,
                    base_bytes,
                    lambda acc, x: acc + _estimate_value_bytes(x, kind.elementType),
                ),
                base_bytes,
            )
        case MapType():
            keys_type = ArrayType(kind.keyType)
            values_type = ArrayType(kind.valueType)
            return _estimate_value_bytes(
                F.map_keys(value), keys_type
            ) + _estimate_value_bytes(F.map_values(value), values_type)
    return base_bytes
