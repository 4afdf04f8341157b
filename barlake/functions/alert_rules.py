"""Alert conditions, severity levels and descriptions for feature rows."""

from dataclasses import dataclass
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, concat_ws, lit, struct, when

from barlake.functions.arithmetic import format_percent

HIGH_VOLATILITY = "HIGH_VOLATILITY"
STRONG_NEGATIVE_RETURN = "STRONG_NEGATIVE_RETURN"
STRONG_POSITIVE_RETURN = "STRONG_POSITIVE_RETURN"
ALERT_TYPES = [HIGH_VOLATILITY, STRONG_NEGATIVE_RETURN, STRONG_POSITIVE_RETURN]

# Severity levels in ascending order.
SEVERITIES = ["LOW", "MEDIUM", "HIGH"]

# Templates for the published alert descriptions, in Portuguese; placeholders take percentages.
DESCRIPTIONS = {
    HIGH_VOLATILITY: (
        "Volatilidade de 7 dias em {volatility_7d}%, com retorno de 30 dias de {return_30d}%"
    ),
    STRONG_NEGATIVE_RETURN: "Retorno de 30 dias de {return_30d}%, indicando queda relevante",
    STRONG_POSITIVE_RETURN: "Retorno de 30 dias de {return_30d}%, indicando alta relevante",
}


@dataclass(frozen=True)
class AlertRules:
    """Thresholds on ``volatility_7d`` and ``return_30d``, as fractions. Nulls trigger no alert."""

    volatility: float = 0.03
    medium_volatility: float = 0.07
    high_volatility: float = 0.10
    strong_return: float = 0.10
    high_return: float = 0.20

    def any_raised(self) -> Column:
        """Return whether a row triggers any alert. Supports Parquet predicate pushdown."""
        return_30d = col("return_30d")
        return (
            (col("volatility_7d") > self.volatility)
            | (return_30d < -self.strong_return)
            | (return_30d > self.strong_return)
        )

    def verdicts(self) -> Column:
        """Return an array of the volatility and return alerts, each null if not triggered."""
        return array(self._volatility_alert(), self._return_alert())

    def _volatility_alert(self) -> Column:
        volatility = col("volatility_7d")
        severity = (
            when(volatility > self.high_volatility, "HIGH")
            .when(volatility > self.medium_volatility, "MEDIUM")
            .otherwise("LOW")
        )
        return when(
            volatility > self.volatility, _alert_struct(lit(HIGH_VOLATILITY), severity)
        )

    def _return_alert(self) -> Column:
        return_30d = col("return_30d")
        alert_type = when(return_30d < 0, STRONG_NEGATIVE_RETURN).otherwise(
            STRONG_POSITIVE_RETURN
        )
        severity = when(F.abs(return_30d) >= self.high_return, "HIGH").otherwise(
            "MEDIUM"
        )
        return when(
            F.abs(return_30d) > self.strong_return, _alert_struct(alert_type, severity)
        )


STANDARD_RULES = AlertRules()


def alert_description() -> Column:
    """Render the description for a row's ``alert_type``; null metrics become empty strings."""
    metrics = {
        name: format_percent(col(name)) for name in ("volatility_7d", "return_30d")
    }
    return coalesce(
        *(
            when(col("alert_type") == alert_type, _render_template(template, metrics))
            for alert_type, template in DESCRIPTIONS.items()
        )
    )


def _alert_struct(alert_type: Column, severity: Column) -> Column:
    return struct(alert_type.alias("alert_type"), severity.alias("severity"))


def _render_template(template: str, values: dict[str, Column]) -> Column:
    parts = []
    for text, field, _, _ in Formatter().parse(template):
        parts.append(lit(text))
        if field:
            parts.append(values[field])
    return concat_ws("", *parts)
