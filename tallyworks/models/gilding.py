"""Predict which comments get gilded using logistic regression on votes, length and controversiality."""

import math
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.models.periods import CUTOFF, split_by_cutoff
from tallyworks.operators.comments import (
    is_gilded,
    get_latest_comments,
    with_valid_epoch,
)
from tallyworks.sources.tables import write_table
from tallyworks.sources.workspace import materialize

# Clip log odds to this magnitude so that probabilities never round to 0 or 1.
MAX_LOG_ODDS = 30


def features() -> dict[str, Column]:
    score = F.zeroifnull("score").cast("double")
    votes = F.signum(score) * F.log1p(F.abs(score))
    return {
        "votes": votes,
        # Hinge feature: top-scoring comments tend to get multiple awards, which does not count as gilded.
        "many_votes": F.greatest(votes - math.log(100), F.lit(0.0)),
        "length": F.log1p(F.zeroifnull(F.length("body"))),
        "controversial": (F.zeroifnull("controversiality") > 0).cast("double"),
    }


def fit(train_df: DataFrame) -> DataFrame:
    """Fit the model on the `features` columns and `is_gilded` label, and return a single row of weights."""
    feature_names = list(features())
    n_train, n_gilded = train_df.agg(F.count("*"), F.count_if("is_gilded")).first()
    if 0 < n_gilded < n_train:
        labelled = train_df.withColumn("label", F.col("is_gilded").cast("double"))
        assembled = VectorAssembler(
            inputCols=feature_names, outputCol="features"
        ).transform(labelled)
        model = LogisticRegression(regParam=1e-4, tol=1e-4).fit(assembled)
        weights = [model.intercept, *model.coefficients.toArray().tolist()]
    else:
        weights = [
            math.log((n_gilded + 1) / (n_train - n_gilded + 1)),
            *[0.0] * len(feature_names),
        ]
    return (
        train_df.sparkSession.range(1)
        .select(*map(F.lit, weights))
        .toDF("intercept", *feature_names)
    )


def probability(model: DataFrame) -> Column:
    """Return the gilding probability under a fitted or stored model. Requires the `features` columns."""
    weights = model.first()
    log_odds = (
        sum(F.col(name) * weights[name] for name in features()) + weights["intercept"]
    )
    return 1 / (
        1
        + F.exp(
            -F.greatest(F.least(log_odds, F.lit(MAX_LOG_ODDS)), F.lit(-MAX_LOG_ODDS))
        )
    )


def score_comments(comments: DataFrame, model: DataFrame) -> DataFrame:
    """Score a new batch of comments with an existing model."""
    return (
        get_latest_comments(comments)
        .withColumns(features())
        .select("id", probability(model).alias("probability"))
    )


def train_and_score(
    comments: DataFrame, output_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Train on comments before the cutoff, save the model, and score comments on or after the cutoff."""
    features_df = with_valid_epoch(
        get_latest_comments(comments.withColumns(features()))
    )
    examples = materialize(
        features_df.select("id", "epoch", is_gilded().alias("is_gilded"), *features())
    )
    train_df, test_df = split_by_cutoff(examples, cutoff)
    model = write_table(fit(train_df), output_dir, "gilding_model")
    return test_df.select("id", "is_gilded", probability(model).alias("probability"))
