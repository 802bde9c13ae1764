"""Read and write tables by name."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession

from tallyworks.sources.versioned import VersionedTable


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the versioned table `name` from the folder, falling back to `name.parquet`."""
    table = VersionedTable(spark, f"{folder}/{name}")
    return (
        table.read()
        if table.version
        else spark.read.parquet(f"{folder}/{name}.parquet")
    )


def write_table(
    df: DataFrame,
    folder: str,
    name: str,
    split_by: str | None = None,
    metrics: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Overwrite a table with `df`, optionally partitioned by a date column, and read it back.

    The write also counts the rows and computes the aggregates in `metrics`, for `read_table_metrics` to report.
    """
    table = VersionedTable(df.sparkSession, f"{folder}/{name}", split_by)
    table.replace(df, metrics=metrics)
    return table.read()


def read_table_metrics(spark: SparkSession, folder: str, name: str) -> dict:
    """Return `n_rows` and the other metrics of a table's last write, without scanning its data."""
    return VersionedTable(spark, f"{folder}/{name}").metrics
