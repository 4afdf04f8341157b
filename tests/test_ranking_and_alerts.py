"""Tests for asset scoring, ranking order and alert threshold boundaries."""

from barlake.functions.alert_rules import AlertRules
from barlake.operators.alerts import build_gold_alerts
from barlake.operators.ranking import rank_assets, rank_top_assets
from barlake.sources.tables import Tables
from tests.builders import make_df, snapshot_row, values
from tests.comparison import assert_same_rows


def snapshots(spark, *rows):
    return make_df(spark, "snapshot_archive", rows)


def test_score_is_return_plus_trend_minus_volatility(spark):
    snapshots_df = snapshots(
        spark,
        snapshot_row(
            "RISING", return_30d=0.5, volatility_7d=0.25, sma_7=2.0, sma_30=1.0
        ),
        snapshot_row("LEVEL", return_30d=0.5, sma_7=1.0, sma_30=1.0),
        snapshot_row("UNKNOWN"),
    )
    assert values(
        rank_assets(snapshots_df),
        "rank_position",
        "symbol",
        "trend_signal",
        "score_final",
    ) == [
        (1, "RISING", 1, 1.25),
        (2, "LEVEL", 0, 0.5),
        (3, "UNKNOWN", 0, 0.0),
    ]


def test_ties_are_broken_by_return_volatility_and_symbol_with_nulls_last(spark):
    ordered_rows = [
        snapshot_row("E", return_30d=0.5, volatility_7d=0.5),
        snapshot_row("D", return_30d=0.0, volatility_7d=0.0),
        snapshot_row("C", return_30d=0.0),
        snapshot_row("B"),
        snapshot_row("a"),
        snapshot_row(None),
    ]
    ranking = rank_assets(snapshots(spark, *reversed(ordered_rows)))
    assert values(ranking, "symbol", by=["rank_position"]) == [
        row["symbol"] for row in ordered_rows
    ]


def test_top_assets_match_top_of_full_ranking(spark, awkward_dir):
    snapshots_df = Tables(spark, awkward_dir).snapshots
    top_df = rank_top_assets(snapshots_df, 50)
    assert_same_rows(
        top_df,
        rank_assets(snapshots_df).filter("rank_position <= 50").select(top_df.columns),
    )


def test_volatility_thresholds_are_exclusive(spark):
    rows = (
        snapshot_row(volatility_7d=value)
        for value in (None, 0.03, 0.031, 0.07, 0.1, 0.11)
    )
    alerts = values(
        build_gold_alerts(snapshots(spark, *rows)), "volatility_7d", "severity"
    )
    assert alerts == [(0.031, "LOW"), (0.07, "LOW"), (0.1, "MEDIUM"), (0.11, "HIGH")]


def test_absolute_return_alerts_above_ten_percent_with_high_severity_from_twenty(spark):
    rows = (
        snapshot_row(return_30d=value)
        for value in (None, -0.2, -0.15, -0.1, 0.1, 0.15, 0.2)
    )
    alerts = build_gold_alerts(snapshots(spark, *rows))
    assert values(alerts, "return_30d", "alert_type", "severity") == [
        (-0.2, "STRONG_NEGATIVE_RETURN", "HIGH"),
        (-0.15, "STRONG_NEGATIVE_RETURN", "MEDIUM"),
        (0.15, "STRONG_POSITIVE_RETURN", "MEDIUM"),
        (0.2, "STRONG_POSITIVE_RETURN", "HIGH"),
    ]


def test_alert_descriptions_format_percentages_as_plain_decimals(spark):
    snapshots_df = snapshots(
        spark,
        snapshot_row("A", volatility_7d=0.05),
        snapshot_row("B", volatility_7d=0.05, return_30d=-0.00001),
        snapshot_row("C", return_30d=-0.123456),
        snapshot_row("D", return_30d=123456.0),
    )
    assert values(
        build_gold_alerts(snapshots_df), "alert_description", by=["symbol"]
    ) == [
        "Volatilidade de 7 dias em 5.0%, com retorno de 30 dias de %",
        "Volatilidade de 7 dias em 5.0%, com retorno de 30 dias de 0.0%",
        "Retorno de 30 dias de -12.35%, indicando queda relevante",
        "Retorno de 30 dias de 12345600.0%, indicando alta relevante",
    ]


def test_alert_thresholds_are_configurable(spark):
    snapshots_df = snapshots(spark, snapshot_row(volatility_7d=0.02, return_30d=0.15))
    rules = AlertRules(volatility=0.01, strong_return=0.18)
    assert values(build_gold_alerts(snapshots_df, rules), "alert_type") == [
        "HIGH_VOLATILITY"
    ]
