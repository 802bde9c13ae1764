"""Individual text cleaning, tokenization and word count steps for comments."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions import text
from tallyworks.operators import words
from tallyworks.operators.comments import with_comment_date
from tallyworks.plans import inputs
from tallyworks.plans.steps.comments import FETCH_KEY_COLUMNS


def lower_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each comment body to lowercase."""
    return _transform_body(spark, data_dir, F.lower)


def dashes_to_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace hyphens and em dashes in each comment body with spaces."""
    return _transform_body(spark, data_dir, text.dashes_to_space)


def keep_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep only letters, whitespace and apostrophes in each comment body."""
    return _transform_body(spark, data_dir, text.keep_letters)


def blank_nonprinting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace Unicode separators and control characters in each comment body with spaces."""
    return _transform_body(spark, data_dir, text.blank_nonprinting)


def strip_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove digits from each comment body."""
    return _transform_body(spark, data_dir, text.strip_digits)


def strip_punctuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove punctuation from each comment body."""
    return _transform_body(spark, data_dir, text.strip_punctuation)


def squeeze_blanks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse consecutive spaces and tabs in each comment body into a single space."""
    return _transform_body(spark, data_dir, text.squeeze_blanks)


def trim_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing whitespace from each comment body."""
    return _transform_body(spark, data_dir, text.trim_whitespace)


def split_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each comment body into an array of tokens."""
    return _transform_body(spark, data_dir, text.tokens, "tokens")


def filter_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each comment body and keep the words that meet the minimum length."""
    return _transform_body(spark, data_dir, text.words, "words")


def explode_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode comments into one row per word occurrence."""
    return words.explode_words(inputs.comments(spark, data_dir), *FETCH_KEY_COLUMNS)


def flatten_key_struct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count comments by (date, body), returning the key fields as top-level columns."""
    return words.count_bodies(
        with_comment_date(inputs.comments(spark, data_dir)), ["comment_date"]
    )


def stopword_anti_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily word counts, excluding stop words."""
    return words.count_daily_words(
        inputs.comments(spark, data_dir), inputs.stop_words(spark, data_dir)
    )


def filter_min_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the words that occur at least five times in a day."""
    return words.cloud_words(stopword_anti_join(spark, data_dir), min_count=5)


def _transform_body(
    spark: SparkSession,
    data_dir: str,
    step: Callable[[Column], Column],
    name: str = "cleaned",
) -> DataFrame:
    return inputs.comments(spark, data_dir).select(
        *FETCH_KEY_COLUMNS, step(F.col("body")).alias(name)
    )
