"""Logistic regression that returns the fitted model as a column expression."""

import logging
from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, exp, expr, lit

from zonetrail.sinks.scratch import materialize_with_metrics

# Distributed floating-point sums vary slightly between runs. Rounding the weights keeps scores reproducible.
_WEIGHT_DIGITS = 4

log = logging.getLogger(__name__)


def fit_probability(
    examples: DataFrame,
    features: Mapping[str, str],
    label: Column,
    reg_param: float = 0.01,
) -> Column:
    """Fit a model for the probability of a boolean ``label``. ``features`` maps names to non-null SQL expressions.

    The returned expression can score any DataFrame with the features' input columns. If the examples do not contain
    both classes, it is their Laplace-smoothed base rate.
    """
    feature_columns = [expr(feature).cast("double") for feature in features.values()]
    training_data, metrics = materialize_with_metrics(
        examples.select(
            array(*feature_columns).alias("features"),
            label.cast("double").alias("label"),
        ),
        "training",
        examples=count("*"),
        positives=count_if(col("label") > 0),
    )
    if metrics["positives"] in (0, metrics["examples"]):
        return lit((metrics["positives"] + 1) / (metrics["examples"] + 2))
    estimator = LogisticRegression(regParam=reg_param, maxIter=30, tol=1e-4)
    model = estimator.fit(
        training_data.withColumn("features", array_to_vector("features"))
    )
    intercept, *weights = (
        round(float(weight), _WEIGHT_DIGITS)
        for weight in [model.intercept, *model.coefficients]
    )
    log.info("Learned from %s: %s", metrics, dict(zip(features, weights)))
    log_odds = sum(
        (weight * column for weight, column in zip(weights, feature_columns)),
        lit(intercept),
    )
    return 1 / (1 + exp(-log_odds))
