"""Load the tables in a data directory in the formats the jobs expect."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators.sizing import repartition_if_small
from tallyworks.sources.documents import save_documents
from tallyworks.sources.dumps import DumpFiles
from tallyworks.sources.tables import read_table
from tallyworks.sources.workspace import new_temp_path


def comments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "comment_log")


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "comment_lines"))


def restore_dumps(
    spark: SparkSession,
    data_dir: str,
    numbered: bool = False,
    only: str | None = None,
    compression: str = "none",
) -> DumpFiles:
    """Restore archived lines to their original monthly dump files. If `only` is set, restore just that file."""
    archived_df = read_table(spark, data_dir, "comment_lines")
    selected_df = (
        archived_df if only is None else archived_df.filter(F.col("file_name") == only)
    )
    return DumpFiles.restore(
        selected_df, new_temp_path(spark, "dumps"), numbered, compression
    )


def restore_documents(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Restore a table of archived responses to a directory of JSON documents and return its path."""
    output_dir = new_temp_path(spark, table_name)
    save_documents(read_table(spark, data_dir, table_name), output_dir)
    return output_dir


def stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stop_words")


def matrix_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "matrix_requests")


def read_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "geocode_responses")


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "forecast_responses"))
