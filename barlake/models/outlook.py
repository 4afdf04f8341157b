"""Short-horizon forecasts of each asset's volatility and probability of a new alert.

Both models train only on features and labels dated before a cutoff, and score the bars on or after
it. All features are backward-looking, so the scored rows are a true holdout set.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    greatest,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    log,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from barlake.functions.alert_rules import STANDARD_RULES, AlertRules
from barlake.functions.arithmetic import clamp
from barlake.models.linear import LinearModel, fit_linear
from barlake.operators.bars import symbol_date_window, close_return
from barlake.operators.features import LONG_WINDOW, SHORT_WINDOW, feature_history
from barlake.operators.ordered_groups import cumulative_window
from barlake.schemas import BAR_KEY
from barlake.sources.tables import Tables
from barlake.sources.workspace import pin

# The first day of the input tables' last quarter.
HOLD_OUT_FROM = date(2026, 4, 1)

# Added before taking the logarithm to avoid log(0) when the price is constant.
_VOLATILITY_FLOOR = 0.001

# A larger daily move is nearly always a bad tick or a split, and has no predictive value.
MAX_PLAUSIBLE_MOVE = 0.25

# Default absolute return for an asset with no returns yet.
_TYPICAL_MOVE = 0.01

_SPANS = [3, 7, 15, 30]
_LEVEL_COLUMNS = [*(f"level_{span}" for span in _SPANS), "level_ever"]

# Fallbacks for an empty training set: the 30-bar mean absolute return, and a probability of 0.5.
_DEFAULT_VOLATILITY_MODEL = LinearModel(0.0, {"level_30": 1.0})
_DEFAULT_ALERT_MODEL = LinearModel(0.0, {})


def forecast_volatility(
    features: DataFrame,
    cutoff: date,
    largest_move: float = MAX_PLAUSIBLE_MOVE,
    target_range: tuple[float, float] = (-1.0, 1.3),
) -> DataFrame:
    """Return the volatility ``forecast`` for the next seven bars, and the ``actual`` if known.

    The model regresses log volatility on log mean absolute returns over several windows, following
    Corsi's heterogeneous autoregression (HAR). There is no minimum training set size; if the set
    is empty, the forecast is the mean absolute return of the last 30 bars.

    Two bounds limit the influence of bad ticks; pass infinite values to disable them. Absolute
    returns above ``largest_move`` are excluded from the features. The log training target is
    clipped to ``target_range`` around the 30-bar level. Neither drops rows or changes ``actual``.
    """
    bars = pin(
        _with_move_levels(features, largest_move)
        .withColumn(
            "actual", lead("volatility_7d", SHORT_WINDOW).over(symbol_date_window())
        )
        .withColumn(
            "known_on", lead("trade_date", SHORT_WINDOW).over(symbol_date_window())
        )
        .filter(isnotnull("volatility_7d"))
        .select(*BAR_KEY, "volatility_7d", "actual", "known_on", *_LEVEL_COLUMNS)
    )
    examples = bars.filter((col("known_on") < cutoff) & isnotnull("actual"))
    lower_bound, upper_bound = (col("level_30") + offset for offset in target_range)
    target = clamp(log(_VOLATILITY_FLOOR + col("actual")), lower_bound, upper_bound)
    regression = LinearRegression(solver="normal", regParam=1e-4)
    model = fit_linear(
        regression, examples, _LEVEL_COLUMNS, target, _DEFAULT_VOLATILITY_MODEL
    )

    forecast = greatest(exp(model.value()) - _VOLATILITY_FLOOR, lit(0.0)).alias(
        "forecast"
    )
    holdout = bars.filter(col("trade_date") >= cutoff)
    return holdout.select(*BAR_KEY, "volatility_7d", "actual", forecast)


def predict_alerts(
    features: DataFrame,
    cutoff: date,
    horizon: int = 5,
    rules: AlertRules = STANDARD_RULES,
    largest_move: float = MAX_PLAUSIBLE_MOVE,
) -> DataFrame:
    """Predict the ``probability`` of an alert within ``horizon`` bars, for bars without one.

    ``label`` is the observed outcome, or null until that many bars have followed. There is no
    minimum training set size; if the set is empty, the probability is 0.5. Absolute returns above
    ``largest_move`` are excluded from the mean absolute return features.
    """
    has_alert = rules.any_raised().eqNullSafe(True)
    label_date = lead("trade_date", horizon).over(symbol_date_window())
    alert_in_horizon = F.max(has_alert.cast("int")).over(
        symbol_date_window().rowsBetween(1, horizon)
    )
    feature_cols = [*_LEVEL_COLUMNS, "volatility_used", "headroom", "urgency"]
    candidates = pin(
        _with_move_levels(features, largest_move)
        .withColumns(
            {
                "known_on": label_date,
                "label": when(label_date.isNotNull(), alert_in_horizon),
                "volatility_used": col("volatility_7d") / rules.volatility,
                "headroom": _distance_to_return_alert(horizon, rules),
            }
        )
        .withColumn("urgency", exp(-greatest("headroom", lit(-1.0))))
        .filter(isnotnull("volatility_7d") & ~has_alert)
        .select(*BAR_KEY, "known_on", "label", *feature_cols)
    )
    examples = candidates.filter(col("known_on") < cutoff)
    regression = LogisticRegression(regParam=1e-3, tol=1e-4)
    model = fit_linear(
        regression, examples, feature_cols, col("label"), _DEFAULT_ALERT_MODEL
    )

    probability = (1 / (1 + exp(-model.value()))).alias("probability")
    return candidates.filter(col("trade_date") >= cutoff).select(
        *BAR_KEY, "label", probability
    )


def volatility_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = HOLD_OUT_FROM
) -> DataFrame:
    """Return volatility forecasts for bronze bars on or after ``cutoff``.

    The volatility feature is backward-looking, but position sizing and limits need a forecast.
    """
    return forecast_volatility(feature_history(Tables(spark, data_dir).bronze), cutoff)


def alert_prediction(
    spark: SparkSession, data_dir: str, cutoff: date = HOLD_OUT_FROM
) -> DataFrame:
    """Return alert probabilities for bronze bars on or after ``cutoff`` that have no alert.

    Use the result as a watchlist of assets that are about to cross a threshold.
    """
    return predict_alerts(feature_history(Tables(spark, data_dir).bronze), cutoff)


def _with_move_levels(features: DataFrame, largest_move: float) -> DataFrame:
    """Add the log mean absolute return per window; an empty window uses the next longer one.

    Returns are bounded, so it is numerically safe to compute a rolling sum as the difference of
    two running totals.
    """
    abs_return = F.abs("return_1d")
    valid_move = when(abs_return <= largest_move, abs_return)
    running_totals = struct(
        F.sum(valid_move).over(cumulative_window(symbol_date_window())).alias("size"),
        count(valid_move).over(cumulative_window(symbol_date_window())).alias("moves"),
    )
    totals = features.withColumn("total", running_totals).withColumns(
        {
            f"total_{span}": lag("total", span).over(symbol_date_window())
            for span in _SPANS
        }
    )

    def rolling_sum(span: int, field: str) -> Column:
        return col(f"total.{field}") - zeroifnull(f"total_{span}.{field}")

    means = [
        try_divide(rolling_sum(span, "size"), rolling_sum(span, "moves"))
        for span in _SPANS
    ]
    means += [try_divide("total.size", "total.moves"), lit(_TYPICAL_MOVE)]
    return totals.withColumns(
        {
            name: log(_VOLATILITY_FLOOR + coalesce(*means[index:]))
            for index, name in enumerate(_LEVEL_COLUMNS)
        }
    )


def _distance_to_return_alert(horizon: int, rules: AlertRules) -> Column:
    """Compute the minimum distance to a return alert over the horizon, in typical moves.

    The base closes of the upcoming 30-bar returns are already known, so there is no look-ahead.
    """
    typical_move = (exp("level_30") + exp("level_ever")) / 2
    distances = (
        (rules.strong_return - F.abs(close_return(LONG_WINDOW - step))) / step**0.5
        for step in range(1, horizon + 1)
    )
    return clamp(least(*distances, lit(rules.strong_return)) / typical_move, -4.0, 6.0)
