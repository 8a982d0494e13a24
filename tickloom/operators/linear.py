"""Linear models fitted with Spark ML and stored as a small DataFrame of ``feature`` and ``weight``."""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, count_if, lit

from tickloom.functions.numbers import varies
from tickloom.runtime import materialize

WEIGHT_COLUMNS = {"feature": "string", "weight": "double"}
INTERCEPT = "intercept"
LOGISTIC_ITERATIONS = 25


def fit_ridge(
    train_df: DataFrame, features: Sequence[str], label: str, reg_param: float
) -> DataFrame:
    """Fit a ridge regression. Return an intercept-only model if the label is constant."""
    assembled = _assemble_features(train_df, features, label)
    label_varies, label_mean = assembled.agg(varies("label"), avg("label")).first()
    if not label_varies:
        return _create_weights_df(train_df, {INTERCEPT: label_mean or 0.0})
    model = LinearRegression(solver="normal", regParam=reg_param).fit(assembled)
    return _create_weights_df(
        train_df,
        {
            INTERCEPT: model.intercept,
            **dict(zip(features, model.coefficients.toArray())),
        },
    )


def fit_logistic(
    train_df: DataFrame, features: Sequence[str], label: str, reg_param: float
) -> DataFrame:
    """Fit a logistic regression on a boolean label. Fall back to the smoothed base rate if either class is absent."""
    assembled = _assemble_features(train_df, features, label)
    positives, negatives = assembled.agg(
        count_if(col("label") == 1), count_if(col("label") == 0)
    ).first()
    if not positives or not negatives:
        return _create_weights_df(
            train_df, {INTERCEPT: math.log((positives + 1) / (negatives + 1))}
        )
    model = LogisticRegression(
        regParam=reg_param, maxIter=LOGISTIC_ITERATIONS, tol=1e-4
    ).fit(assembled)
    return _create_weights_df(
        train_df,
        {
            INTERCEPT: model.intercept,
            **dict(zip(features, model.coefficients.toArray())),
        },
    )


def linear_score(model: DataFrame) -> Column:
    """Build the linear predictor as an expression over the feature columns. ``model`` has one row per feature."""
    weights = dict(sorted(model.select(*WEIGHT_COLUMNS).collect()))
    if INTERCEPT not in weights:
        raise ValueError("The model has not been trained yet")
    intercept = lit(weights.pop(INTERCEPT))
    return sum(
        (col(feature) * weight for feature, weight in weights.items()), intercept
    )


def _assemble_features(
    train_df: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    feature_array = array(*[col(name).cast("double") for name in features])
    labelled = train_df.select(
        feature_array.alias("features"), col(label).cast("double").alias("label")
    )
    return materialize(labelled).withColumn(
        "features", array_to_vector(col("features"))
    )


def _create_weights_df(train_df: DataFrame, weights: dict[str, float]) -> DataFrame:
    table = pa.table(
        {
            "feature": list(weights),
            "weight": [float(weight) for weight in weights.values()],
        }
    )
    return train_df.sparkSession.createDataFrame(table)
