"""Ranking, row numbering and forward filling without sorting an entire group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.operators.sizing import materialize_for_join
from tallyworks.sources.workspace import materialize

SortOrder = Sequence[Column | str]


def top_k(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    k: int,
    output_col: str = "pos",
) -> DataFrame:
    """Return the first `k` rows of each group, numbered from 1.

    Spark limits each group to `k` rows before the shuffle, but only below the window group limit threshold.
    For larger `k`, all rows are numbered and then filtered.
    """
    if k >= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        return number_rows(df, group_cols, order_by, output_col).filter(
            F.col(output_col) <= k
        )
    ranked = df.withColumn(
        output_col,
        F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by)),
    )
    return ranked.filter(F.col(output_col) <= k).withColumn(
        output_col, F.col(output_col).cast("long")
    )


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest `order_by` values for each key."""
    return top_k(df, keys, [F.desc(name) for name in order_by], 1, "_place").drop(
        "_place"
    )


def number_rows(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    output_col: str = "pos",
) -> DataFrame:
    """Assign consecutive row numbers, starting at 1, within groups of any size.

    Rows are numbered locally within range partitions. Only one count per group and partition is then
    shuffled to compute each partition's offset.
    """
    partitioned = _range_partition_and_sort(df, group_cols, order_by)
    counts = partitioned.groupBy(*group_cols, "_slice").agg(
        F.count("*").alias("_rows"), F.max("_serial").alias("_last")
    )
    cumulative_count = F.sum("_rows").over(
        Window.partitionBy(*group_cols).orderBy("_slice")
    )
    offsets = counts.select(
        _partition_group_key(group_cols),
        (cumulative_count - F.col("_last")).alias("_shift"),
    )
    numbered = partitioned.select("*", _partition_group_key(group_cols)).join(
        materialize_for_join(offsets), "_run", "left"
    )
    return numbered.select(
        *df.columns, (F.col("_serial") + F.col("_shift")).alias(output_col)
    )


def with_exclusive_prefix_sum(
    df: DataFrame, order_by: SortOrder, column: str, output_col: str
) -> DataFrame:
    """Add the sum of `column` over all preceding rows. Only one subtotal per partition goes through a global window."""
    partitioned = _range_partition_and_sort(df, [], order_by)
    preceding_sum = F.sum("_sum").over(Window.orderBy("_slice")) - F.col("_sum")
    partition_sums = partitioned.groupBy("_slice").agg(F.sum(column).alias("_sum"))
    offsets = partition_sums.select("_slice", preceding_sum.alias("_shift"))
    running_window = (
        Window.partitionBy("_slice")
        .orderBy("_serial")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sum = F.col("_shift") + F.sum(column).over(running_window) - F.col(column)
    return partitioned.join(materialize_for_join(offsets), "_slice").select(
        *df.columns, prefix_sum.alias(output_col)
    )


def forward_fill(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, column: str
) -> DataFrame:
    """Fill nulls in `column` with the last preceding non-null value, within groups of any size."""
    partitioned = _range_partition_and_sort(df, group_cols, order_by)
    last_non_null = F.max_by(
        column, F.when(F.col(column).isNotNull(), F.col("_serial"))
    )
    preceding_partitions = (
        Window.partitionBy(*group_cols)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_rows = (
        partitioned.groupBy(*group_cols, "_slice")
        .agg(last_non_null.alias(column))
        .withColumn(column, F.last(column, ignorenulls=True).over(preceding_partitions))
    )
    # Seed rows carry the last value from earlier partitions. Their `_serial` is null, so they sort first in each partition.
    running_window = (
        Window.partitionBy(*group_cols, "_slice")
        .orderBy("_serial")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.unionByName(seed_rows, allowMissingColumns=True)
        .withColumn(column, F.last(column, ignorenulls=True).over(running_window))
        .filter(F.col("_serial").isNotNull())
        .select(*df.columns)
    )


def with_sort_key(df: DataFrame, order_by: SortOrder, output_col: str) -> DataFrame:
    """Materialize rows with an ID that increases monotonically in the given order. Unlike `number_rows`, it has gaps."""
    return _range_partition_and_sort(df, [], order_by).select(
        *df.columns, F.col("_serial").alias(output_col)
    )


def _range_partition_and_sort(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Split rows into balanced, sorted range partitions, materialized so that every consumer sees the same boundaries."""
    keys = [*group_cols, *order_by]
    partitioned = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    position_cols = {
        "_slice": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    return materialize(partitioned.withColumns(position_cols))


def _partition_group_key(group_cols: Sequence[str]) -> Column:
    """Build a join key for a group's rows within one partition. Using a struct makes the comparison null-safe."""
    return F.struct(*group_cols, "_slice").alias("_run")
