"""Impute apparent temperature using linear regression on temperature, humidity and wind speed."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.sources.responses import parse_forecasts
from tallyworks.sources.workspace import materialize

FEATURE_COLUMNS = ["temperature", "humidity", "windSpeed"]
TARGET_COLUMN = "apparentTemperature"


def impute_apparent_temperature(responses: DataFrame) -> DataFrame:
    """Return `predicted_f` for records with no apparent temperature, using a least-squares fit on the rest.

    A single aggregation computes the means and covariances, reducing the fit to a 3x3 system. If the features are
    collinear, the minimum-norm solution is used. The result is empty if there is no training data.
    """
    records = parse_forecasts(responses, [*FEATURE_COLUMNS, TARGET_COLUMN]).select(
        "response_id", F.posexplode("records")
    )
    records = materialize(
        records.selectExpr("response_id", "pos + 1L AS pos", "col.*").dropna(
            subset=FEATURE_COLUMNS
        )
    )
    columns = [*FEATURE_COLUMNS, TARGET_COLUMN]
    means = F.array(*(F.zeroifnull(F.avg(name)) for name in columns))
    covariances = F.array(
        *(
            F.zeroifnull(F.covar_pop(feature, column))
            for feature in FEATURE_COLUMNS
            for column in columns
        )
    )
    n_train, means, covariances = (
        records.filter(F.col(TARGET_COLUMN).isNotNull())
        .agg(F.count("*"), means, covariances)
        .first()
    )

    system = np.reshape(covariances, (len(FEATURE_COLUMNS), len(columns)))
    weights = np.linalg.lstsq(system[:, :-1], system[:, -1], rcond=1e-12)[0].tolist()
    predicted = means[-1] + sum(
        weight * (F.col(name) - mean)
        for name, weight, mean in zip(FEATURE_COLUMNS, weights, means)
    )
    return records.filter(F.col(TARGET_COLUMN).isNull() & F.lit(n_train > 0)).select(
        "response_id",
        "pos",
        predicted.alias("predicted_f"),
        F.lit(n_train).cast("long").alias("n_train"),
    )
