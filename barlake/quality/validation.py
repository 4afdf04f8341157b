"""What each stage measures on its own output, and the status that follows.

A stage's status is FAILED if an expected column is absent, WARNING if any check finds
something, and SUCCESS otherwise. Findings never block data.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from barlake.functions.alert_rules import ALERT_TYPES, SEVERITIES
from barlake.functions.arithmetic import total
from barlake.operators.bars import with_trade_date
from barlake.operators.joins import stack
from barlake.schemas import (
    ALERT_COLUMNS,
    BAR_KEY,
    RANKING_COLUMNS,
    REQUIRED_BRONZE_COLUMNS,
    SILVER_COLUMNS,
)

SUCCESS = "SUCCESS"
WARNING = "WARNING"
FAILED = "FAILED"

BAR_DEFECTS = [
    "null_symbol",
    "null_trade_date",
    "null_close",
    "null_volume",
    "duplicated_trade_records",
]

DATE_RANGE = ["min_trade_date", "max_trade_date"]

# A figure whose name starts like this counts defects: anything but none is a warning.
_DEFECT_PREFIXES = ("null_", "duplicated_", "invalid_", "missing_")


@dataclass(frozen=True)
class ValidationResult:
    """A status and the report sections that explain it."""

    status: str
    sections: Mapping[str, Any]


def count_defects_by_symbol(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count rows, nulls and repeats per symbol and ``by`` group; null is a symbol and a date.

    Counting per bar first spreads a hot symbol over many tasks.
    """
    copies = col("copies")
    bars = rows.groupBy(*by, *BAR_KEY).agg(
        count("*").alias("copies"),
        _count_nulls("close").alias("null_close"),
        _count_nulls("volume").alias("null_volume"),
    )
    return bars.groupBy(*by, "symbol").agg(
        F.sum(copies).alias("row_count"),
        total(when(isnull("trade_date"), copies)).alias("null_trade_date"),
        F.sum("null_close").alias("null_close"),
        F.sum("null_volume").alias("null_volume"),
        F.sum(copies - 1).alias("extra_rows"),
        count_if(copies > 1).alias("duplicate_groups"),
        *_date_range("trade_date", "trade_date"),
    )


def defect_totals(rows_name: str, duplicates: str) -> list[Column]:
    """Aggregates that add up ``tally_symbols``.

    ``duplicates`` is ``extra_rows`` (n - 1 for n copies) or ``duplicate_groups`` (1 for any n).
    """
    return [
        total("row_count").alias(rows_name),
        count_if(isnotnull("symbol") & (col("row_count") > 0)).alias(
            "assets_processed"
        ),
        total(when(isnull("symbol"), col("row_count"))).alias("null_symbol"),
        *(
            total(name).alias(name)
            for name in ("null_trade_date", "null_close", "null_volume")
        ),
        total(duplicates).alias("duplicated_trade_records"),
        *_date_range(*DATE_RANGE),
    ]


def validate_bronze(landed: DataFrame, watchlist: DataFrame) -> ValidationResult:
    """Check one run's bronze rows: every listed symbol delivered, no nulls, no repeats."""
    if absent := _find_missing_columns(REQUIRED_BRONZE_COLUMNS, landed):
        return ValidationResult(FAILED, {"missing_columns": absent})
    tally = count_defects_by_symbol(with_trade_date(landed))
    figures = _collect_metrics(
        _coverage_metrics(
            watchlist, tally, defect_totals("rows_ingested", "extra_rows")
        )
    )
    schema = {"columns": landed.columns, "dtypes": dict(landed.dtypes)}
    return _build_validation_result(schema, {**figures, "missing_columns": []})


def validate_silver(
    bronze: DataFrame, history_tally: DataFrame, snapshot: DataFrame
) -> ValidationResult:
    """Check a silver run: no symbol lost, no nulls or repeats, one snapshot row per asset.

    Of ``bronze`` only the symbols count. ``history_tally`` is ``tally_symbols`` of the bars behind
    the snapshot.
    """
    if absent := _find_missing_columns(SILVER_COLUMNS, snapshot):
        return ValidationResult(FAILED, {"missing_columns": absent})
    figures = _collect_metrics(
        _coverage_metrics(
            bronze, history_tally, defect_totals("rows_processed", "duplicate_groups")
        ),
        snapshot.agg(count("*").alias("snapshot_rows")),
    )
    consistent = figures["snapshot_rows"] == figures["assets_processed"]
    return _build_validation_result({"columns": snapshot.columns}, figures, consistent)


def validate_gold(ranking: DataFrame, alerts: DataFrame) -> ValidationResult:
    """Check a gold run: places complete and unique, alerts well-formed and not repeated."""
    absent = {
        "asset_ranking": _find_missing_columns(RANKING_COLUMNS, ranking),
        "market_alerts": _find_missing_columns(ALERT_COLUMNS, alerts),
    }
    if any(absent.values()):
        return ValidationResult(FAILED, {"missing_columns": absent})
    schema = {
        "asset_ranking": {"columns": ranking.columns},
        "market_alerts": {"columns": alerts.columns},
    }
    figures = _collect_metrics(
        _ranking_metrics(ranking),
        _count_duplicate_keys(ranking, ["rank_position"], "duplicated_ranks"),
        _alert_metrics(alerts),
        _count_duplicate_keys(alerts, [*BAR_KEY, "alert_type"], "duplicated_alerts"),
    )
    return _build_validation_result(schema, figures)


def _ranking_metrics(ranking: DataFrame) -> DataFrame:
    return ranking.agg(
        count("*").alias("ranking_rows"),
        count_distinct("symbol").alias("ranking_assets"),
        _count_nulls("symbol").alias("null_ranking_symbol"),
        _count_nulls("trade_date").alias("null_ranking_trade_date"),
        _count_nulls("score_final").alias("null_ranking_score"),
        _count_nulls("rank_position").alias("null_ranking_position"),
        count_if(col("rank_position") < 1).alias("invalid_rank_positions"),
        *_date_range("trade_date", "trade_date"),
    )


def _alert_metrics(alerts: DataFrame) -> DataFrame:
    unnamed_asset = (_count_nulls("symbol") > 0).cast("bigint")
    return alerts.agg(
        count("*").alias("alert_rows"),
        (count_distinct("symbol") + unnamed_asset).alias("assets_with_alert"),
        _count_nulls("symbol").alias("null_alert_symbol"),
        _count_nulls("trade_date").alias("null_alert_trade_date"),
        _count_nulls("alert_type").alias("null_alert_type"),
        _count_nulls("severity").alias("null_alert_severity"),
        count_if(~col("alert_type").isin(ALERT_TYPES)).alias("invalid_alert_types"),
        count_if(~col("severity").isin(SEVERITIES)).alias("invalid_severity"),
    )


def _count_duplicate_keys(rows: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    return rows.groupBy(*keys).count().agg(count_if(col("count") > 1).alias(name))


def _coverage_metrics(
    expected: DataFrame, tally: DataFrame, totals: Sequence[Column]
) -> DataFrame:
    """The tally's totals, and which of the symbols in ``expected`` it lacks."""
    symbols = expected.filter(isnotnull("symbol")).select("symbol").distinct()
    both = tally.join(symbols.withColumn("expected", lit(True)), "symbol", "full")
    undelivered = when(isnull("row_count"), col("symbol"))
    return both.agg(
        *totals,
        count("expected").alias("expected_assets"),
        sort_array(collect_list(undelivered)).alias("missing_assets"),
    )


def _collect_metrics(*summaries: DataFrame) -> dict[str, Any]:
    """The columns of several one-row summaries, computed side by side in one action."""
    parts = (
        part.select(struct("*").alias(f"part_{n}")) for n, part in enumerate(summaries)
    )
    found = [
        part.asDict()
        for row in stack(parts).collect()
        for part in row
        if part is not None
    ]
    return {name: value for part in found for name, value in part.items()}


def _build_validation_result(
    schema: Mapping[str, Any], figures: Mapping[str, Any], consistent: bool = True
) -> ValidationResult:
    metrics = {name: value for name, value in figures.items() if name not in DATE_RANGE}
    dates = {name: figures[name] and figures[name].isoformat() for name in DATE_RANGE}
    flawed = any(
        value for name, value in metrics.items() if name.startswith(_DEFECT_PREFIXES)
    )
    status = SUCCESS if consistent and not flawed else WARNING
    return ValidationResult(
        status, {"schema": schema, "metrics": metrics, "date_range": dates}
    )


def _find_missing_columns(expected: Sequence[str], rows: DataFrame) -> list[str]:
    return [name for name in expected if name not in rows.columns]


def _count_nulls(name: str) -> Column:
    return count_if(isnull(name))


def _date_range(earliest: str, latest: str) -> list[Column]:
    return [
        F.min(earliest).alias("min_trade_date"),
        F.max(latest).alias("max_trade_date"),
    ]
