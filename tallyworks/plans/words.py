"""Text analytics on comment bodies."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.jobs import reports
from tallyworks.jobs.matrices import build_term_matrix
from tallyworks.operators import phrases, similarity, words
from tallyworks.plans import inputs
from tallyworks.sources.workspace import new_temp_path


def daily_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank words in the dumps by frequency for Valentine's Day 2015 and two baseline days."""
    dumps = inputs.restore_dumps(spark, data_dir)
    stop_words = inputs.stop_words(spark, data_dir)
    return reports.build_word_report(dumps, stop_words, new_temp_path(spark, "words"))


def count_by_day_body(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count comments in the dumps by exact body text for each of the three study days."""
    return reports.build_duplicate_body_report(
        inputs.restore_dumps(spark, data_dir), new_temp_path(spark, "bodies")
    )


def count_by_day_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count comments in the dumps by token sequence for each of the three study days."""
    return reports.build_wording_report(
        inputs.restore_dumps(spark, data_dir), new_temp_path(spark, "wordings")
    )


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each word per day, over all comments and over distinct comment bodies."""
    return words.count_all_words(inputs.comments(spark, data_dir))


def day_word_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare word frequencies on the holiday with those on the baseline days."""
    return words.compute_day_word_contrast(
        inputs.comments(spark, data_dir), inputs.stop_words(spark, data_dir)
    )


def day_vocabulary_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cosine similarity of word counts for each pair of days."""
    return similarity.compute_day_vocabulary_similarity(
        inputs.comments(spark, data_dir), inputs.stop_words(spark, data_dir)
    )


def word_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect words whose daily frequency spiked relative to the previous seven days."""
    return words.detect_word_bursts(
        inputs.comments(spark, data_dir), inputs.stop_words(spark, data_dir)
    )


def community_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each community's top ten keywords by TF-IDF."""
    return words.extract_community_keywords(
        inputs.comments(spark, data_dir), inputs.stop_words(spark, data_dir)
    )


def frequent_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent bigrams with their lift (observed over expected frequency)."""
    return phrases.find_frequent_bigrams(
        inputs.comments(spark, data_dir), inputs.stop_words(spark, data_dir)
    )


def word_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct comment bodies in which each pair of words co-occurs."""
    return phrases.count_word_cooccurrences(
        inputs.comments(spark, data_dir), inputs.stop_words(spark, data_dir)
    )


def community_term_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write community-by-word counts as a sparse matrix and return its entries with row and column labels."""
    comments = inputs.comments(spark, data_dir)
    stop_words = inputs.stop_words(spark, data_dir)
    entries = build_term_matrix(comments, stop_words, new_temp_path(spark, "terms"))
    return entries.select("row_no", "col_no", "val", "pos", "community", "word")
