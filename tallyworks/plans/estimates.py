"""Approximate and ML model queries. These have no reference SQL and are tested against error bounds."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.jobs import reports
from tallyworks.models import felt_temperature, gilding, origins, rhythms, topics
from tallyworks.operators import similarity, sketches
from tallyworks.plans import inputs
from tallyworks.sources.workspace import new_temp_path


def approx_distinct_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct authors per community and month."""
    return sketches.estimate_distinct_authors(inputs.comments(spark, data_dir))


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct words per day, per month and overall."""
    return reports.build_vocabulary_report(
        inputs.comments(spark, data_dir), new_temp_path(spark, "vocabulary")
    )


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the frequent words for each month's word cloud without counting the full vocabulary."""
    return sketches.frequent_words(
        inputs.comments(spark, data_dir), inputs.stop_words(spark, data_dir)
    )


def approx_gilded_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly length and score quantiles for gilded and non-gilded comments."""
    return sketches.estimate_gilded_quantiles(inputs.comments(spark, data_dir))


def approx_similar_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each community's five approximate nearest neighbors by vocabulary similarity."""
    return similarity.find_similar_communities(
        inputs.comments(spark, data_dir), inputs.stop_words(spark, data_dir)
    )


def gilded_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the gilding probability of each comment from May 2015 onward, training on earlier months."""
    return gilding.train_and_score(
        inputs.comments(spark, data_dir), new_temp_path(spark, "gilding")
    )


def activity_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual hourly comment counts for May 2015."""
    return rhythms.forecast_activity(inputs.comments(spark, data_dir))


def community_rhythm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group communities into four clusters by their hourly activity profile."""
    return rhythms.cluster_by_hourly_activity(inputs.comments(spark, data_dir))


def community_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each comment from May 2015 onward into one of the top 25 communities based on its text."""
    return origins.predict_communities(inputs.comments(spark, data_dir))


def comment_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract topics from the comments, with each topic's top words and daily share."""
    return topics.extract_topics(
        inputs.comments(spark, data_dir), inputs.stop_words(spark, data_dir)
    )


def apparent_temperature_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing apparent temperatures in the forecast responses."""
    return felt_temperature.impute_apparent_temperature(
        inputs.read_responses(spark, data_dir)
    )
