"""Convert DataFrame columns to MLlib features, and fitted models to column expressions."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourloom.functions.numbers import add_up
from hourloom.schema import MINUTE_METRICS


def feature_vector(feature_cols: Sequence[str]) -> Column:
    """Assemble numeric columns into an estimator's `features` vector."""
    return array_to_vector(F.array(*feature_cols).cast("array<double>")).alias(
        "features"
    )


def linear_score(
    model: LinearRegressionModel | LogisticRegressionModel, feature_cols: Sequence[str]
) -> Column:
    """Convert a fitted linear model to a column expression, so scoring needs no vectors."""
    weights = model.coefficients.toArray().tolist()
    terms = (F.col(name) * weight for name, weight in zip(feature_cols, weights))
    return add_up(terms) + model.intercept


def add_time_profile(totals: DataFrame) -> DataFrame:
    """Replace the 12 summed minute metrics with `total_minutes` and a `profile` of their shares.

    Negative sums are clamped to 0. Undefined shares default to 0.
    """
    minutes = F.expr(
        f"transform(array({', '.join(MINUTE_METRICS)}), sum -> greatest(sum, 0D))"
    )
    shares = "transform(minutes, part -> nanvl(coalesce(try_divide(part, total_minutes), 0D), 0D))"
    return (
        totals.withColumn("minutes", minutes)
        .withColumn(
            "total_minutes", F.expr("aggregate(minutes, 0D, (sum, part) -> sum + part)")
        )
        .withColumn("profile", F.expr(shares))
        .drop("minutes", *MINUTE_METRICS)
    )
