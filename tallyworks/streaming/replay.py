"""Streaming file sources, and replay of a static table as a file stream."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyworks.operators.sizing import estimate_size_bytes

MAX_FILE_MEGABYTES = 128


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType | str,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Read existing and newly arriving Parquet files in a directory as a stream."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(input_dir)
    )


def replay_table(
    df: DataFrame, arrival_col: str, staging_dir: str, num_batches: int = 3
) -> DataFrame:
    """Copy a stored table to a new directory and stream it in about `num_batches` batches, as in a backfill."""
    batch_megabytes = estimate_size_bytes(df) / num_batches / 2**20
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    files_per_batch = math.ceil(
        max(1, min(batch_megabytes, parallelism), batch_megabytes / MAX_FILE_MEGABYTES)
    )
    salted_df = df.withColumn("_tiebreak", F.hash(F.spark_partition_id(), *df.columns))
    salted_df.repartitionByRange(
        num_batches * files_per_batch, arrival_col, "_tiebreak"
    ).drop("_tiebreak").write.parquet(staging_dir)
    return read_parquet_stream(df.sparkSession, staging_dir, df.schema, files_per_batch)
