"""Regularized linear models, fitted with MLlib on features defined as SQL expressions.

Fitted models are also returned as SQL expressions, so scoring stays within whole-stage codegen.
"""

from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywave.sources.workspace import cached


def _fit(
    estimator: Estimator,
    train_df: DataFrame,
    features: Sequence[str],
    inverse_link: str,
) -> Column:
    """Fit the model and return its linear predictor wrapped in the ``inverse_link`` SQL template.

    If all labels are equal, return that label as a constant (0.0 if there are none).
    """
    vector = array_to_vector(
        F.expr(f"array({', '.join(f'double({feature})' for feature in features)})")
    )
    with cached(
        train_df.select(vector.alias("features"), F.col("label").cast("double"))
    ) as assembled_df:
        min_label, max_label = assembled_df.agg(F.min("label"), F.max("label")).first()
        if min_label == max_label:
            return F.lit(min_label or 0.0)
        model = estimator.fit(assembled_df)
    terms = [
        f"{weight}D * ({feature})"
        for weight, feature in zip(model.coefficients.toArray(), features)
    ]
    return F.expr(inverse_link.format(" + ".join([f"{model.intercept}D", *terms])))


def fit_probability(
    train_df: DataFrame, features: Sequence[str], reg_param: float = 0.005
) -> Column:
    """Fit a logistic regression and return an expression for the probability that ``label`` is true."""
    return _fit(
        LogisticRegression(regParam=reg_param, tol=1e-4),
        train_df,
        features,
        "1 / (1 + exp(-({})))",
    )


def fit_estimate(
    train_df: DataFrame, features: Sequence[str], reg_param: float = 0.01
) -> Column:
    """Fit a ridge regression and return an expression that predicts the numeric ``label``."""
    return _fit(
        LinearRegression(regParam=reg_param, solver="normal"), train_df, features, "{}"
    )
