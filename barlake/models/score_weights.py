"""Estimate the weights of the score's three terms by regressing forward returns on them.

Least squares needs only means and covariances, which can be merged across months. A single
aggregation therefore gives an expanding-window fit for every month, without a scan per refit.
"""

import operator
from collections.abc import Sequence
from functools import reduce
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    lead,
    trunc,
    try_divide,
    when,
)

from barlake.functions.scoring import trend_signal
from barlake.operators.bars import symbol_date_window, forward_return
from barlake.operators.features import feature_history
from barlake.sources.tables import Tables

# Fits on fewer examples get null weights, since they would be mostly noise.
MIN_EXAMPLES = 100

_PREDICTORS = ["return", "volatility", "trend"]
_VARIABLES = [*_PREDICTORS, "target"]
_VARIABLE_PAIRS = list(combinations_with_replacement(sorted(_VARIABLES), 2))

# Variances below these tolerances are treated as floating-point noise.
_RELATIVE_TOLERANCE = 1e-12
_ABSOLUTE_TOLERANCE = 1e-24


def fit_score_weights(features: DataFrame, horizon: int = 7) -> DataFrame:
    """Regress forward returns on the score's terms for each month, over an expanding window.

    An example is included once its forward return is known, and excluded if any absolute value
    exceeds 1. The fit is null for too few examples, a singular system or a constant target.
    """
    moments = _cumulative_moments(
        _monthly_moments(_build_training_examples(features, horizon))
    )
    weights = {term: col(f"weight_{term}") for term in _PREDICTORS}
    intercept = col("mean_target") - sum(
        weights[t] * col(f"mean_{t}") for t in _PREDICTORS
    )
    explained_variance = sum(
        weights[term] * _covariance(term, "target") for term in _PREDICTORS
    )
    return _solve_weights(moments).select(
        "fit_month",
        "examples",
        intercept.alias("intercept"),
        *weights.values(),
        try_divide(explained_variance, _covariance("target", "target")).alias(
            "r_squared"
        ),
    )


def score_weight_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score weights refitted monthly on the bronze table's history.

    The score uses weights of 1, -1 and 1 by convention; this estimates them from the data.
    """
    return fit_score_weights(feature_history(Tables(spark, data_dir).bronze))


def _build_training_examples(features: DataFrame, horizon: int) -> DataFrame:
    examples = features.select(
        trunc(lead("trade_date", horizon).over(symbol_date_window()), "month").alias(
            "fit_month"
        ),
        col("return_30d").alias("return"),
        col("volatility_7d").alias("volatility"),
        trend_signal().alias("trend"),
        forward_return(horizon).alias("target"),
    )
    return examples.filter(
        reduce(operator.and_, (F.abs(name) <= 1 for name in _VARIABLES))
    )


def _monthly_moments(examples: DataFrame) -> DataFrame:
    return examples.groupBy("fit_month").agg(
        count("*").alias("count"),
        *(avg(name).alias(name) for name in _VARIABLES),
        *(
            (covar_pop(a, b) + avg(a) * avg(b)).alias(f"{a}_{b}")
            for a, b in _VARIABLE_PAIRS
        ),
    )


def _cumulative_moments(monthly_moments: DataFrame) -> DataFrame:
    """Compute cumulative means and covariances. The unpartitioned window has one row per month."""
    expanding_window = Window.orderBy("fit_month")
    example_count = F.sum("count").over(expanding_window)

    def mean(name: str) -> Column:
        return F.sum(col(name) * col("count")).over(expanding_window) / example_count

    return monthly_moments.select(
        "fit_month",
        example_count.alias("examples"),
        *(mean(name).alias(f"mean_{name}") for name in _VARIABLES),
        *(
            (mean(f"{a}_{b}") - mean(a) * mean(b)).alias(f"cov_{a}_{b}")
            for a, b in _VARIABLE_PAIRS
        ),
    )


def _solve_weights(moments: DataFrame) -> DataFrame:
    """Solve the normal equations by Cramer's rule."""
    determinant = col("determinant")
    variance_product = reduce(
        operator.mul, (_covariance(term, term) for term in _PREDICTORS)
    )
    is_valid_fit = (
        (col("examples") >= MIN_EXAMPLES)
        & reduce(operator.and_, map(_has_variance, _VARIABLES))
        & (determinant > _RELATIVE_TOLERANCE * variance_product)
    )

    def solve_weight(term: str) -> Column:
        replaced = ["target" if other == term else other for other in _PREDICTORS]
        return when(col("is_sound"), try_divide(_determinant(replaced), determinant))

    return (
        moments.withColumn("determinant", _determinant(_PREDICTORS))
        .withColumn("is_sound", is_valid_fit)
        .withColumns({f"weight_{term}": solve_weight(term) for term in _PREDICTORS})
    )


def _determinant(columns: Sequence[str]) -> Column:
    """Compute the determinant of the cross-covariance matrix of the predictors and ``columns``."""
    (a, b, c), (d, e, f), (g, h, i) = (
        [_covariance(t, name) for name in columns] for t in _PREDICTORS
    )
    return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)


def _has_variance(name: str) -> Column:
    tolerance = _ABSOLUTE_TOLERANCE + _RELATIVE_TOLERANCE * col(f"mean_{name}") ** 2
    return _covariance(name, name) > tolerance


def _covariance(*pair: str) -> Column:
    return col("_".join(["cov", *sorted(pair)]))
