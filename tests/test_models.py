"""Test fitted models for optimality, where verifiable, and for out-of-sample accuracy."""

import math
import random
import statistics
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, when

from tests.support import brute_force
from tests.support.building import at, bar, create_df
from tests.support.comparing import (
    assert_same_rows,
    collect_records,
    run_named_sql,
    collect_tuples,
)
from tickloom import schemas
from tickloom.models import (
    anomalies,
    clustering,
    direction,
    factor,
    volatility_forecast,
)
from tickloom.operators.canonical import minute_returns
from tickloom.plans import learning
from tickloom.plans.inputs import Inputs

TRAIN_UNTIL = at("2026-03-12T00:00")
MINUTE = timedelta(minutes=1)
MOVES_SCHEMA = "symbol string, period long, move double"


def assert_top_eigenvector(loadings_df, matrix):
    rows = collect_records(loadings_df, "symbol")
    loadings = np.array([row["loading"] for row in rows])
    eigenvalue = np.linalg.eigvalsh(matrix)[-1]
    assert np.linalg.norm(loadings) == pytest.approx(1, abs=1e-9)
    assert loadings.sum() >= -1e-12
    assert (
        np.linalg.norm(matrix @ loadings - eigenvalue * loadings) <= 1e-6 * eigenvalue
    )
    assert [row["explained_share"] for row in rows] == pytest.approx(
        [eigenvalue / len(rows)] * len(rows)
    )


def perturb_future_prices(prices_df, cutoff):
    perturbed_price = col("price_usd") * (
        1 + F.hash("symbol", "event_timestamp") % 100 / 1000
    )
    is_future = col("event_timestamp") >= cutoff
    return prices_df.withColumn(
        "price_usd", when(is_future, perturbed_price).otherwise(col("price_usd"))
    )


def test_factor_loadings_match_top_eigenvector(spark, dataset):
    correlations_pdf = run_named_sql(dataset, "correlations").to_pandas()
    matrix = correlations_pdf.pivot(
        index="symbol", columns="peer", values="correlation"
    ).to_numpy()
    assert_top_eigenvector(learning.market_factor_loadings(spark, dataset), matrix)


@pytest.mark.parametrize(
    "moves",
    [
        [[1, 2]],
        [[1, 2], [-1, -2]],
        np.eye(3),
        np.random.default_rng(2).normal(size=(12, 40)),
    ],
    ids=["one coin", "opposite coins", "unrelated coins", "no real factor"],
)
def test_factor_loadings_without_clear_market_factor(spark, moves):
    moves = np.array(moves) / np.linalg.norm(moves, axis=1, keepdims=True)
    rows = [
        (f"C{coin:02}", period, move) for (coin, period), move in np.ndenumerate(moves)
    ]
    assert_top_eigenvector(
        factor.market_factor_loadings(create_df(spark, MOVES_SCHEMA, rows)),
        moves @ moves.T,
    )


def test_garch_fit_is_no_worse_than_coarse_grid_search(spark, dataset):
    rows_by_symbol = brute_force.group_rows(
        collect_records(run_named_sql(dataset, "minute_returns"), "event_timestamp"),
        "symbol",
    )
    returns_by_symbol = {
        symbol: [row["log_return"] for row in rows]
        for symbol, rows in rows_by_symbol.items()
    }
    param_grid = [
        (alpha / 20, beta / 20) for alpha in range(20) for beta in range(20 - alpha)
    ]

    fits = collect_records(learning.garch_volatility(spark, dataset), "symbol")
    eligible_symbols = sorted(
        symbol
        for symbol, values in returns_by_symbol.items()
        if len(values) >= 50 and any(values)
    )
    assert [fit["symbol"] for fit in fits] == eligible_symbols
    for fit in fits:
        returns = returns_by_symbol[fit["symbol"]]
        assert fit["return_count"] == len(returns)
        assert fit["mean_square"] == pytest.approx(
            np.mean(np.square(returns)) * 1e4, rel=1e-9
        )
        assert (
            min(fit["alpha"], fit["beta"]) >= 0 and fit["alpha"] + fit["beta"] <= 0.999
        )
        expected = brute_force.garch(returns, fit["alpha"], fit["beta"])
        assert (fit["log_likelihood"], fit["next_vol_pct"]) == pytest.approx(
            expected, rel=1e-9
        )
        assert (
            expected[0]
            >= max(brute_force.garch(returns, *params)[0] for params in param_grid)
            - 1e-6
        )


def test_volatility_forecast_covers_all_eligible_holdout_hours(spark, dataset):
    returns = collect_records(run_named_sql(dataset, "minute_returns"))
    for row in returns:
        row["hour"] = row["event_timestamp"].replace(minute=0, second=0, microsecond=0)
    realized_vols = {
        key: 100 * math.sqrt(statistics.fmean(row["log_return"] ** 2 for row in rows))
        for key, rows in brute_force.group_rows(returns, "symbol", "hour").items()
        if len(rows) >= 3
    }
    baseline = statistics.median(
        vol for (_, hour), vol in realized_vols.items() if hour < TRAIN_UNTIL
    )
    expected = [
        {
            "symbol": symbol,
            "window_hour": hour,
            "actual_vol_pct": vol,
            "baseline_vol_pct": baseline,
        }
        for (symbol, hour), vol in realized_vols.items()
        if hour >= TRAIN_UNTIL
    ]

    result = collect_records(learning.forecast_hourly_volatility(spark, dataset))
    assert all(0 <= row.pop("predicted_vol_pct") < math.inf for row in result)
    assert_same_rows(result, expected)


def test_volatility_forecast_beats_median_baseline_on_holdout(spark, sample):
    forecast_pdf = (
        learning.forecast_hourly_volatility(spark, sample).toArrow().to_pandas()
    )
    errors = forecast_pdf[["predicted_vol_pct", "baseline_vol_pct"]].sub(
        forecast_pdf["actual_vol_pct"], axis=0
    )
    model_mae, baseline_mae = errors.abs().mean()
    assert model_mae <= 0.9 * baseline_mae


def test_volatility_forecast_is_robust_to_training_outliers(spark, sample):
    prices_df = Inputs(spark, sample).prices()
    (first_minute,) = collect_records(
        prices_df.agg(F.min("event_timestamp").alias("time"))
    )
    outlier_multiplier = when(
        col("event_timestamp") == first_minute["time"], 1000
    ).otherwise(1)
    corrupted_df = prices_df.withColumn(
        "price_usd", col("price_usd") * outlier_multiplier
    )

    def compute_mean_forecast(df):
        forecast_df = volatility_forecast.forecast_hourly_volatility(
            minute_returns(df), TRAIN_UNTIL
        )
        return forecast_df.agg(avg("predicted_vol_pct")).first()[0]

    assert compute_mean_forecast(corrupted_df) == pytest.approx(
        compute_mean_forecast(prices_df), rel=0.1
    )


def test_volatility_forecast_has_no_lookahead_bias(spark, awkward):
    prices_df = Inputs(spark, awkward).prices()

    def forecast_first_hour(df):
        forecast_df = volatility_forecast.forecast_hourly_volatility(
            minute_returns(df), TRAIN_UNTIL
        )
        return collect_records(
            forecast_df.where(col("window_hour") == TRAIN_UNTIL).drop("actual_vol_pct")
        )

    forecasts = forecast_first_hour(prices_df)
    assert forecasts
    assert_same_rows(
        forecast_first_hour(perturb_future_prices(prices_df, TRAIN_UNTIL)), forecasts
    )


def test_direction_model_covers_all_eligible_holdout_bars(spark, dataset):
    bars = collect_records(run_named_sql(dataset, "bars"))
    prices = {(row["symbol"], row["event_timestamp"]): row["price_usd"] for row in bars}
    expected = [
        {
            "symbol": symbol,
            "event_timestamp": time,
            "went_up": prices[symbol, time + MINUTE] > price,
        }
        for (symbol, time), price in prices.items()
        if time >= TRAIN_UNTIL
        and {
            (symbol, time - MINUTE),
            (symbol, time + MINUTE),
        }
        <= prices.keys()
    ]
    result = collect_records(learning.predict_bar_direction(spark, dataset))
    assert all(0 <= row.pop("up_probability") <= 1 for row in result)
    assert_same_rows(result, expected)


def test_direction_model_auc_beats_chance_on_holdout(spark, sample):
    predictions_pdf = (
        learning.predict_bar_direction(spark, sample).toArrow().to_pandas()
    )
    ranks = predictions_pdf["up_probability"].rank()
    n_pos = predictions_pdf["went_up"].sum()
    auc = (ranks[predictions_pdf["went_up"]].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * (len(predictions_pdf) - n_pos)
    )
    assert auc >= 0.52


def test_direction_model_has_no_lookahead_bias(spark, awkward):
    prices_df = Inputs(spark, awkward).prices()
    cutoff = TRAIN_UNTIL + MINUTE

    def predict_before_cutoff(df):
        predictions_df = direction.predict_bar_direction(df, TRAIN_UNTIL)
        return collect_records(
            predictions_df.where(col("event_timestamp") < cutoff).drop("went_up")
        )

    predictions = predict_before_cutoff(prices_df)
    assert predictions
    assert_same_rows(
        predict_before_cutoff(perturb_future_prices(prices_df, cutoff)), predictions
    )


def test_models_fall_back_to_defaults_without_training_data(spark):
    rows = [bar(TRAIN_UNTIL + step * MINUTE, 100.0 + step % 2) for step in range(6)]
    prices_df = create_df(spark, schemas.BARS, rows)
    predictions_df = direction.predict_bar_direction(prices_df, TRAIN_UNTIL)
    assert collect_tuples(predictions_df, "up_probability") == [(0.5,)] * 4
    forecast_df = volatility_forecast.forecast_hourly_volatility(
        minute_returns(prices_df), TRAIN_UNTIL
    )
    assert collect_tuples(forecast_df, "baseline_vol_pct") == [(0.0,)]


def test_clustering_converges_with_low_inertia(spark, dataset):
    bars_pdf = run_named_sql(dataset, "bars").to_pandas()
    returns_by_symbol = (
        run_named_sql(dataset, "minute_returns")
        .to_pandas()
        .groupby("symbol")["log_return"]
    )
    log_ticks = np.log1p(bars_pdf["record_count"].fillna(0).clip(0))
    expected_pdf = pd.DataFrame(
        {
            "vol_pct": returns_by_symbol.agg(
                lambda values: 100 * np.sqrt(np.mean(values**2))
            ),
            "coverage": bars_pdf.groupby("symbol").size()
            / bars_pdf["event_timestamp"].nunique(),
            "log_ticks": log_ticks.groupby(bars_pdf["symbol"]).mean(),
        }
    ).loc[returns_by_symbol.size().loc[lambda size: size >= 30].index]

    result_pdf = learning.cluster_coins(spark, dataset).toArrow().to_pandas()
    labels = result_pdf.pop("cluster")
    assert_same_rows(
        result_pdf.to_dict("records"), expected_pdf.reset_index().to_dict("records")
    )

    features = result_pdf[clustering.FEATURE_COLUMNS]
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(labels).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert centroids["vol_pct"].is_monotonic_increasing
    assert (squared_distances.argmin(axis=1) == labels).all()
    assert (
        squared_distances.min(axis=1).sum()
        <= 0.6 * (scaled_features**2).to_numpy().sum()
    )


@pytest.mark.parametrize("kinds", [1, 2, 4])
def test_cluster_count_matches_distinct_feature_vectors(spark, kinds):
    rows = [
        bar(
            at("10:00") + step * MINUTE,
            100.0 + step % 2 * min(coin, kinds - 1),
            f"C{coin}",
        )
        for coin in range(20)
        for step in range(33)
    ]
    clusters_df = clustering.cluster_coins(create_df(spark, schemas.BARS, rows))
    assert set(collect_tuples(clusters_df, "cluster")) == {
        (cluster,) for cluster in range(kinds)
    }


def test_clustering_raises_when_seeds_are_exhausted(spark, sample, monkeypatch):
    monkeypatch.setattr(clustering, "_MAX_SEEDS", 0)
    with pytest.raises(RuntimeError, match="clusters empty"):
        learning.cluster_coins(spark, sample)


def test_only_injected_anomalies_are_flagged(spark):
    rng, rows = random.Random(8), []
    for symbol, volatility, base_tick_count in [
        ("calm", 0.0005, 400),
        ("wild", 0.02, 20),
    ]:
        price = 100.0
        for step in range(400):
            log_return = rng.gauss(0, volatility)
            price *= math.exp(log_return)
            price_range = price * (abs(log_return) + volatility * rng.uniform(0.3, 1))
            tick_count = round(
                base_tick_count
                * math.exp(rng.gauss(0, 0.2) + 0.3 * abs(log_return) / volatility)
            )
            rows.append(
                bar(
                    at("10:00") + step * MINUTE,
                    price,
                    symbol,
                    max_price=price + price_range,
                    record_count=tick_count,
                )
            )
    # Each anomaly would look normal for the high-volatility coin, or pass a single-column check.
    rows[50]["max_price"] *= 1.02
    rows[150]["record_count"] = 20
    rows[250]["min_price"], rows[250]["max_price"] = (
        rows[250]["max_price"],
        rows[250]["min_price"],
    )
    rows[399]["price_usd"] *= 1.02
    rows[300] |= {"max_price": None, "record_count": None}
    rows.append(bar("10:00", 1.0, "new"))

    scores_df = anomalies.bar_anomaly_scores(create_df(spark, schemas.BARS, rows))
    assert scores_df.count() == len(rows)
    flagged_rows = collect_tuples(
        scores_df.where("is_anomaly"), "symbol", "event_timestamp", "main_signal"
    )
    expected_signals = {50: "range", 150: "ticks", 250: "range", 399: "return"}
    assert flagged_rows == [
        ("calm", rows[i]["event_timestamp"], signal)
        for i, signal in expected_signals.items()
    ]
    assert collect_tuples(scores_df.where("anomaly_score IS NULL"), "symbol") == [
        ("new",)
    ]


def test_anomaly_scoring_covers_all_bars_with_low_flag_rate(spark, dataset):
    result = collect_records(learning.bar_anomaly_scores(spark, dataset))
    assert len(result) == run_named_sql(dataset, "bars").num_rows
    assert all(0 <= (row["anomaly_score"] or 0) < math.inf for row in result)
    assert 0 < sum(row["is_anomaly"] for row in result) < 0.03 * len(result)
