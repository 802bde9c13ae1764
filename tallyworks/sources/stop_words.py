"""Stop words that the word jobs filter out."""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession

# Common filler words in forum comments, in their normalized form.
FILLER_WORDS = """
    also back better cant didnt doesnt dont even first going isnt just know like make much need never people
    probably really right something still sure take thats thing things think though well will youre
""".split()


def default_stop_words(spark: SparkSession) -> DataFrame:
    """Return Spark's English stop words plus the filler words, for callers without a custom list."""
    words = [*StopWordsRemover.loadDefaultStopWords("english"), *FILLER_WORDS]
    return spark.createDataFrame([(word,) for word in words], "word string")
