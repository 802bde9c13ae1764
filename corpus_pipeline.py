"""Pipeline that turns raw documents into packed training sequences.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the data directory, and processes the full output of
the previous stage. All stages but the last preserve the input columns, including arbitrary extra ones. Every stage
processes texts of any length without truncation, and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.llm import decontamination, packing, personal_data, quality, simhash
from tallyworks.llm.queries import PACKING_TOKENIZER
from tallyworks.llm.tokens import vocabulary_path
from tallyworks.operators.sizing import repartition_if_small
from tallyworks.sources.tables import read_table
from tallyworks.sources.workspace import IterationState


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier trained on these documents. Keeps duplicates; drops null and blank texts."""
    return quality.drop_low_quality(docs, quality.fit(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash group, and deduplicate identical rows."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop all rows containing an item from the `benchmark` table, duplicates included. Keeps null and blank texts."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags, keeping every row. `n_chars` is the new length, or null for null text."""
    return personal_data.redact(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return all rows' packed chunks with token ids and positions. Null or empty text yields only the end token."""
    return packing.with_checksums(
        packing.pack_documents(docs, vocabulary_path(PACKING_TOKENIZER))
    )


STAGES = [
    ("quality", drop_low_quality),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    Each stage's output is materialized as Parquet, and deleted once the next stage's output is written.
    """
    docs = repartition_if_small(read_table(spark, sf_dir, "documents"))
    state = IterationState()
    for _, stage in STAGES:
        docs = state.advance(stage(spark, docs, sf_dir))
    return docs
