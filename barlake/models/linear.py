"""Linear models fitted by MLlib and applied as plain column expressions."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

logger = logging.getLogger(__name__)

# Ridge penalty strength in pseudo-examples, so its effect shrinks as the training set grows.
_PRIOR_EXAMPLES = 5


@dataclass(frozen=True)
class LinearModel:
    """A linear model's intercept and its weights, keyed by column name."""

    intercept: float
    weights: Mapping[str, float]

    def value(self) -> Column:
        terms = (col(name) * weight for name, weight in self.weights.items())
        return sum(terms, lit(self.intercept))


def fit_linear(
    estimator: LinearRegression | LogisticRegression,
    examples: DataFrame,
    feature_cols: Sequence[str],
    label: Column,
    default: LinearModel,
) -> LinearModel:
    """Fit a regression on all ``examples``, or warn and return ``default`` if there are none."""
    count = examples.count()
    if not count:
        logger.warning("there is no example to learn from, so %s stands in", default)
        return default
    estimator = estimator.copy().setRegParam(
        estimator.getRegParam() + _PRIOR_EXAMPLES / count
    )
    assembled = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(examples)
    fitted = estimator.fit(assembled.select("features", label.alias("label")))
    weights = dict(
        zip(feature_cols, fitted.coefficients.toArray().tolist(), strict=True)
    )
    return LinearModel(fitted.intercept, weights)
