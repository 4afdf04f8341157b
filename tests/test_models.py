"""Tests for models against held-out data, synthetic ground truth or brute-force solutions."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col
from pytest import approx

from barlake.models.bad_ticks import bad_tick_scores, score_bad_ticks
from barlake.models.factor import extract_market_factor
from barlake.models.outlook import (
    HOLD_OUT_FROM,
    alert_prediction,
    forecast_volatility,
    predict_alerts,
    volatility_forecast,
)
from barlake.models.regimes import fit_regimes, market_regimes
from barlake.models.score_weights import score_weight_fit
from barlake.models.segments import asset_risk_segments
from barlake.operators.bars import daily_returns
from barlake.operators.features import feature_history
from barlake.sources.tables import Tables
from tests.builders import (
    day,
    bronze_row,
    make_df,
    history,
    make_returns_df,
    values,
    write_tables,
)
from tests.comparison import assert_same_rows, run_sql


@pytest.fixture(params=["market_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (1 - labels).sum()
    return (scores.rank()[labels == 1].mean() - (positives + 1) / 2) / negatives


def test_every_held_out_bar_gets_a_valid_forecast(spark, data_dir):
    forecasts = volatility_forecast(spark, data_dir).toArrow()
    assert_same_rows(
        forecasts.drop("forecast"), run_sql("{{held_out_volatility}}", data_dir)
    )
    assert forecasts["forecast"].to_pandas().between(0, 1).all()


def test_forecast_beats_persistence_and_constant_baselines(spark, market_dir):
    results = (
        volatility_forecast(spark, market_dir)
        .toArrow()
        .to_pandas()
        .dropna(subset="actual")
    )

    def log_mae(predicted):
        return np.abs(np.log(0.001 + predicted) - np.log(0.001 + results.actual)).mean()

    assert log_mae(results.forecast) <= 0.95 * log_mae(results.volatility_7d)
    assert log_mae(results.forecast) <= 0.95 * log_mae(results.actual.median())


def test_every_non_alerting_held_out_bar_gets_a_probability(spark, data_dir):
    predictions = alert_prediction(spark, data_dir).toArrow()
    expected = run_sql("{{held_out_alerts}}", data_dir).drop("volatility_7d")
    assert_same_rows(predictions.drop("probability"), expected)
    assert predictions["probability"].to_pandas().between(0, 1).all()


def test_alert_probabilities_are_calibrated_and_beat_volatility_baseline(
    spark, market_dir
):
    predictions = (
        alert_prediction(spark, market_dir).drop("label").toArrow().to_pandas()
    )
    results = (
        run_sql("{{held_out_alerts}}", market_dir)
        .to_pandas()
        .dropna()
        .merge(predictions)
    )

    baseline_auc = area_under_curve(results.volatility_7d, results.label)
    assert area_under_curve(results.probability, results.label) >= baseline_auc + 0.02
    assert results.probability.mean() == approx(results.label.mean(), abs=0.1)


@pytest.mark.parametrize(
    ("model", "output"),
    [(forecast_volatility, "forecast"), (predict_alerts, "probability")],
)
def test_training_and_scoring_have_no_lookahead_bias(spark, sample_dir, model, output):
    bronze = Tables(spark, sample_dir).bronze
    as_of = date(2026, 4, 2)
    as_of_scores, full_history_scores = (
        model(feature_history(df), HOLD_OUT_FROM).select("symbol", "trade_date", output)
        for df in (bronze.where(col("date") <= as_of), bronze)
    )
    assert as_of_scores.count() > 0
    assert_same_rows(
        as_of_scores, full_history_scores.where(col("trade_date") <= as_of)
    )


@pytest.mark.parametrize(
    ("model", "output"),
    [(forecast_volatility, "forecast"), (predict_alerts, "probability")],
)
def test_models_train_on_short_histories(spark, caplog, model, output):
    def fit_and_score(other_seed, cutoff=day(40)):
        def make_bars(symbol, seed, scale):
            log_returns = np.random.default_rng(seed).normal(0, scale, 60)
            return history(symbol, np.exp(log_returns.cumsum()).tolist())

        bronze = make_df(
            spark,
            "market_data_raw",
            make_bars("A", 0, 0.005) + make_bars("B", other_seed, 0.028),
        )
        scored = model(feature_history(bronze), cutoff).where("symbol = 'A'")
        return values(scored, output, by=["trade_date"])

    # A change in B's history can only affect A's scores through the fitted weights.
    assert fit_and_score(1) != approx(fit_and_score(2))
    assert all(0 <= score <= 1 for score in fit_and_score(1, cutoff=day(10)))
    assert "no example" not in caplog.text
    assert fit_and_score(1, cutoff=day(0))
    assert "no example" in caplog.text


def test_market_factor_raises_on_non_convergence(spark):
    noise = make_returns_df(spark, np.random.default_rng(0).normal(size=(40, 40)))
    with pytest.raises(ArithmeticError, match="after 2 passes"):
        extract_market_factor(noise, block_cells=1, max_passes=2)


def test_monthly_weights_match_expanding_window_least_squares(spark, data_dir):
    examples = run_sql("{{score_examples}}", data_dir).to_pandas().assign(constant=1.0)
    fits = score_weight_fit(spark, data_dir).collect()

    assert {fit.fit_month for fit in fits} == set(examples.known_in)
    for month, count, *fitted in fits:
        train = examples[examples.known_in <= month]
        design_matrix = train[
            ["constant", "return_30d", "volatility_7d", "trend_signal"]
        ]
        weights, residual, rank, _ = np.linalg.lstsq(design_matrix, train.target)
        assert count == len(train)
        if count < 100 or rank < 4:
            assert fitted == [None] * 5
        else:
            assert fitted == approx(
                [*weights, 1 - residual[0] / count / train.target.var(ddof=0)]
            )


@pytest.mark.parametrize("block_cells", [10**6, 1], ids=["in one pass", "iterated"])
def test_market_factor_matches_first_singular_vector(spark, data_dir, block_cells):
    returns = run_sql("{{daily_returns}}", data_dir).to_pandas()
    wide = returns.pivot(index="symbol", columns="trade_date", values="daily_return")
    wide = wide[wide.abs().sum(axis=1) > 0]
    vectors = wide.fillna(0).to_numpy()
    u, singular_values, _ = np.linalg.svd(
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    )
    loadings = u[:, 0] * singular_values[0] * np.sign(u[:, 0].sum())

    actual = extract_market_factor(
        daily_returns(Tables(spark, data_dir).bronze), block_cells
    )
    actual = actual.toArrow().to_pandas().set_index("symbol").sort_index()
    assert actual.return_days.to_dict() == wide.count(axis=1).to_dict()
    assert actual.loading.to_numpy() == approx(loadings, abs=1e-8)
    assert actual.explained_share.to_numpy() == approx((loadings**2).mean())


def test_segments_converge_with_lower_inertia_than_volatility_quartiles(
    spark, market_dir
):
    segments = asset_risk_segments(spark, market_dir).toArrow()
    assert_same_rows(
        segments.drop("segment"), run_sql("{{typical_trading}}", market_dir)
    )

    assets = segments.to_pandas().sort_values(["median_volatility", "symbol"])
    log_features = [
        np.log(0.001 + assets.median_volatility),
        np.log1p(assets.median_volume),
    ]
    points = np.column_stack([*log_features, assets.median_return])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[assets.segment == segment].mean(axis=0) for segment in range(4)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    quartile_inertia = sum(
        len(part) * part.var(axis=0).sum() for part in np.array_split(points, 4)
    )

    assert set(assets.segment) == {0, 1, 2, 3}
    assert (squared_distances.argmin(axis=1) == assets.segment).mean() >= 0.98
    assert (
        squared_distances[np.arange(len(assets)), assets.segment].sum()
        < quartile_inertia
    )


@pytest.mark.parametrize("symbols", ["A", "ABC"])
def test_segmentation_handles_fewer_distinct_assets_than_segments(
    spark, tmp_path, symbols
):
    rows = [row for symbol in symbols for row in history(symbol, [5.0] * 35)]
    segments = asset_risk_segments(spark, write_tables(tmp_path, market_data_raw=rows))
    assert values(segments, "segment") == [0] * len(symbols)


def test_asset_with_overflowing_returns_gets_a_separate_segment(spark, tmp_path):
    rows = [
        *history("A", [5.0] * 40),
        *history("B", [1e-300, 1e-300, 1e300, 1e300] * 10),
    ]
    segments = asset_risk_segments(spark, write_tables(tmp_path, market_data_raw=rows))
    assert values(segments, "segment") == [0, 1]


def test_recovers_synthetic_regimes_and_per_asset_volatility(spark):
    is_turbulent = np.arange(400) // 50 % 3 == 1
    scales = np.array([[0.002], [0.02]])
    returns = (
        np.random.default_rng(0).normal(size=(2, 400))
        * scales
        * np.where(is_turbulent, 4, 1)
    )
    regimes = fit_regimes(make_returns_df(spark, returns)).toArrow().to_pandas()

    for (_, asset), (scale,) in zip(regimes.groupby("symbol"), scales, strict=True):
        daily_regimes = asset.sort_values("trade_date")
        assert ((daily_regimes.regime == "TURBULENT") == is_turbulent).mean() > 0.9
        assert daily_regimes.calm_volatility.iloc[0] == approx(scale, rel=0.2)
        assert daily_regimes.turbulent_volatility.iloc[0] == approx(4 * scale, rel=0.2)


def test_constant_and_short_histories_are_assigned_regimes(spark, awkward_dir):
    regimes = market_regimes(spark, awkward_dir)
    returns = run_sql("{{daily_returns}}", awkward_dir)
    valid = regimes.where(col("turbulent_probability").between(0, 1))
    assert_same_rows(valid.select(returns.column_names), returns)


def test_flags_injected_bad_ticks_but_not_splits_or_crashes(spark):
    prices = 50 * np.exp(np.random.default_rng(0).normal(0, 0.02, 300).cumsum())
    prices[100:] /= 10
    prices[200:] /= 2
    error_factors = {0: 100.0, 40: 0.01, 41: 0.0, 150: 100.0, 299: 100.0}
    rows = [
        bronze_row(
            "A",
            day(n),
            price * error_factors.get(n, 1.0),
            open=price,
            high=price,
            low=price,
        )
        for n, price in enumerate(prices.tolist())
    ]
    tables = make_df(spark, "market_data_raw", rows), make_df(
        spark, "market_data_legacy", []
    )
    flagged = score_bad_ticks(*tables).where("is_suspect")
    assert values(flagged, "trade_date") == list(map(day, error_factors))


def test_every_edge_case_close_gets_an_error_probability(spark, awkward_dir):
    scores = bad_tick_scores(spark, awkward_dir).toArrow().to_pandas()
    assert scores.error_probability.between(0, 1).all()
    assert not scores.duplicated(["symbol", "trade_date"]).any()
    assert (
        scores.is_suspect[scores.close == 0].mean()
        > 0.9
        > 10 * scores.is_suspect.mean()
    )
