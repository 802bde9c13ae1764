"""Test the topic model's shuffle size per pass and compare blockwise training with a single-matrix reference."""

from itertools import product

import numpy as np
from pyspark.sql import functions as F

from tallyworks.models import topics
from tests.awkward_tables import epoch

VOCABULARY = ["".join(letters) for letters in product("ab", repeat=4)]
COMMENT_SCHEMA = "created_utc string, body string"


def test_training_pass_does_not_shuffle_per_document_data(
    spark, configure, shuffled_bytes
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    rng = np.random.default_rng(0)
    created_utc = str(epoch("2015-02-14"))
    rows = [
        (created_utc, " ".join(words)) for words in rng.choice(VOCABULARY, (20_000, 8))
    ]
    comments = spark.createDataFrame(rows, COMMENT_SCHEMA)
    stop_words = spark.sql("SELECT 'about' AS word")
    topics.extract_topics(comments, stop_words, topics=3, passes=1)
    one_pass_bytes = shuffled_bytes()
    topics.extract_topics(comments, stop_words, topics=3, passes=2)
    two_pass_bytes = shuffled_bytes() - one_pass_bytes
    assert two_pass_bytes - one_pass_bytes < 4 * len(rows)


def test_blockwise_training_matches_single_matrix_reference(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(topics, "BLOCK_BYTES", 600)
    counts = np.unique(
        np.random.default_rng(0).poisson(0.4, (200, len(VOCABULARY))), axis=0
    )
    counts = counts[counts.any(axis=1)]
    days = np.resize(["2015-02-01", "2015-02-02"], len(counts))
    rows = [
        (str(epoch(day)), " ".join(["about", *np.repeat(VOCABULARY, row)]))
        for day, row in zip(days, counts)
    ]
    rows_without_terms = [
        (str(epoch(day)), body)
        for day in ("2015-02-01", "2015-02-03")
        for body in ("about", "", None)
    ]
    comments = spark.createDataFrame(
        rows + rows[:5] + rows_without_terms, COMMENT_SCHEMA
    )
    actual = topics.extract_topics(
        comments, spark.sql("SELECT 'about' AS word"), topics=2, passes=2
    ).toPandas()

    initial_weights = [
        F.xxhash64(F.lit(word), F.lit(f"topic_{topic}")) / 2.0**63
        for word in VOCABULARY
        for topic in range(2)
    ]
    log_lifts = np.reshape(
        spark.range(1).select(F.array(*initial_weights)).first()[0], (-1, 2)
    )

    def compute_topic_probabilities():
        scores = np.exp(
            counts
            @ log_lifts
            * topics.SHARPNESS
            / np.sqrt(counts.sum(axis=1, keepdims=True))
        )
        return scores / scores.sum(axis=1, keepdims=True)

    for _ in range(2):
        word_topic_counts = counts.T @ compute_topic_probabilities()
        topic_shares = word_topic_counts.sum(axis=0) / counts.sum()
        log_lifts = np.log(
            topics.SMOOTHING
            + (1 - topics.SMOOTHING)
            * word_topic_counts
            / np.outer(counts.sum(axis=0), topic_shares)
        )
    expected = [
        *(
            compute_topic_probabilities()[days == day].mean(axis=0)
            for day in np.unique(days)
        ),
        topic_shares,
    ]
    np.testing.assert_allclose(
        actual.pivot(index="comment_date", columns="topic_no", values="share"), expected
    )


def test_handles_block_with_only_stop_words(spark):
    rows = [
        (str(epoch("2015-02-01")), "roses"),
        *((str(epoch("2015-02-02")), f"about {n}") for n in range(20)),
    ]
    comments = spark.createDataFrame(rows, COMMENT_SCHEMA)
    stop_words = spark.sql("SELECT 'about' AS word")
    actual = topics.extract_topics(comments, stop_words, topics=2, passes=1).toPandas()
    np.testing.assert_allclose(actual.groupby("comment_date").share.sum(), [1, 1])
    assert set(actual.leading_words) == {"roses"}
