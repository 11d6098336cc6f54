"""Compare stateful time series computations with row-by-row reference implementations."""

import random
from datetime import timedelta
from itertools import accumulate
from operator import mul

import pytest

from tests.support import brute_force
from tests.support.building import at, create_df
from tests.support.comparing import assert_same_rows, collect_records, run_named_sql
from tickloom.analytics import backtests, indicators, swings
from tickloom.plans import coin_analytics

PRICES_SCHEMA = "symbol string, event_timestamp timestamp, price_usd double"


def apply_per_coin(rows, key, func):
    return [
        row
        for history in brute_force.group_rows(rows, key).values()
        for row in func(history)
    ]


def make_price_history(symbol, values, interval):
    return [
        {
            "symbol": symbol,
            "event_timestamp": at("00:00") + index * interval,
            "price_usd": value,
        }
        for index, value in enumerate(values)
    ]


def test_macd(spark, dataset):
    prices = collect_records(run_named_sql(dataset, "bars"), "event_timestamp")
    result_df = coin_analytics.macd_trend(spark, dataset)
    assert_same_rows(
        collect_records(result_df), apply_per_coin(prices, "symbol", brute_force.macd)
    )


def test_macd_with_sub_minute_prices(spark):
    rng = random.Random(3)
    prices = make_price_history(
        "A", [rng.uniform(90, 110) for _ in range(9000)], timedelta(seconds=11)
    )
    result_df = indicators.macd_trend(create_df(spark, PRICES_SCHEMA, prices))
    assert_same_rows(collect_records(result_df), brute_force.macd(prices))


def test_macd_with_history_longer_than_ema_decay_horizon(spark):
    rng = random.Random(4)
    prices = make_price_history(
        "A", [rng.uniform(90, 110) for _ in range(30_000)], timedelta(minutes=7)
    )
    result_df = indicators.macd_trend(create_df(spark, PRICES_SCHEMA, prices))
    assert_same_rows(collect_records(result_df), brute_force.macd(prices))


def test_macd_decays_initial_outlier(spark):
    prices = make_price_history(
        "A", [1e12] + [1 + index % 7 / 100 for index in range(900)], timedelta(hours=1)
    )
    result_df = indicators.macd_trend(create_df(spark, PRICES_SCHEMA, prices))
    assert_same_rows(collect_records(result_df), brute_force.macd(prices))


def test_macd_matches_recurrence_after_extreme_outlier(spark):
    values = [1e200 if index == 1300 else 100.0 for index in range(3000)]
    prices = make_price_history("A", values, timedelta(minutes=1))
    result_df = indicators.macd_trend(create_df(spark, PRICES_SCHEMA, prices))
    assert_same_rows(collect_records(result_df), brute_force.macd(prices))


def test_macd_rejects_signal_span_equal_to_fast_span(spark):
    with pytest.raises(ValueError, match="signal"):
        indicators.macd_trend(create_df(spark, PRICES_SCHEMA, []), fast=9)


def test_rsi_and_atr(spark, dataset):
    candles = collect_records(run_named_sql(dataset, "candles"), "candle_time")
    result_df = coin_analytics.candle_rsi_atr(spark, dataset)
    assert_same_rows(
        collect_records(result_df),
        apply_per_coin(candles, "ticker", brute_force.rsi_atr),
    )


def test_swings(spark, dataset):
    prices = collect_records(run_named_sql(dataset, "bars"), "event_timestamp")
    result_df = coin_analytics.price_swings(spark, dataset)
    assert_same_rows(
        collect_records(result_df), apply_per_coin(prices, "symbol", brute_force.swings)
    )


def test_swings_with_prices_near_reversal_threshold_across_days(spark):
    rng = random.Random(5)
    levels = [
        98.0,
        99.0,
        99.005,
        99.5,
        99.99,
        99.995,
        100.0,
        100.5,
        101.0,
        101.005,
        101.02,
        102.0,
    ]
    prices = []
    for coin in range(300):
        sampled_levels = rng.sample(levels, rng.randint(1, 6))
        interval = timedelta(hours=rng.choice([1, 4, 9, 30]))
        prices += make_price_history(
            f"C{coin}", rng.choices(sampled_levels, k=60), interval
        )
    result_df = swings.detect_price_swings(create_df(spark, PRICES_SCHEMA, prices))
    assert_same_rows(
        collect_records(result_df), apply_per_coin(prices, "symbol", brute_force.swings)
    )


def test_swings_with_random_walk_steps_near_reversal_threshold(spark):
    rng = random.Random(6)
    multipliers = [
        0.9899,
        0.99,
        0.99003,
        0.99007,
        0.99996,
        1,
        1.00004,
        1.01,
        1.01003,
        1.01008,
        1.0102,
    ]
    prices = []
    for coin in range(1500):
        moves = rng.choices(rng.sample(multipliers, rng.randint(2, 5)), k=30)
        interval = timedelta(hours=rng.choice([2, 4, 7]))
        prices += make_price_history(
            f"C{coin}", list(accumulate(moves, mul, initial=100.0)), interval
        )
    result_df = swings.detect_price_swings(create_df(spark, PRICES_SCHEMA, prices))
    assert_same_rows(
        collect_records(result_df), apply_per_coin(prices, "symbol", brute_force.swings)
    )


def test_swing_group_size_stays_bounded_during_thirty_day_decline(spark):
    values = [100 * 0.999999**minute for minute in range(30 * 1440)]
    prices_df = create_df(
        spark, PRICES_SCHEMA, make_price_history("A", values, timedelta(minutes=1))
    )
    daily_df = swings.summarize_daily_prices(prices_df, 0.01)
    assert daily_df.selectExpr("max(size(prices))", "sum(size(outline))").first() == (
        1440,
        60,
    )
    (peak,) = collect_records(swings.detect_price_swings(prices_df))
    confirmed_at = at("00:00") + timedelta(
        minutes=next(n for n, v in enumerate(values) if v <= 99)
    )
    assert (peak["turned_at"], peak["confirmed_at"]) == (at("00:00"), confirmed_at)


def test_trend_rules(spark, dataset):
    prices = collect_records(run_named_sql(dataset, "bars"), "event_timestamp")
    result_df = coin_analytics.backtest_trend_rules(spark, dataset)
    assert_same_rows(
        collect_records(result_df),
        apply_per_coin(prices, "symbol", brute_force.trend_rules),
    )


def test_trend_rules_with_moving_averages_spanning_many_blocks(spark):
    rng = random.Random(7)
    values = list(accumulate((rng.uniform(0.97, 1.03) for _ in range(700)), mul))
    prices = make_price_history("A", values, timedelta(hours=7))
    result_df = backtests.backtest_trend_rules(create_df(spark, PRICES_SCHEMA, prices))
    assert_same_rows(collect_records(result_df), brute_force.trend_rules(prices))


def test_trend_rules_with_null_symbol_long_gap_and_single_price(spark):
    rng = random.Random(8)
    values = list(accumulate((rng.uniform(0.97, 1.03) for _ in range(400)), mul))
    null_symbol_history = make_price_history(None, values, timedelta(hours=5))
    history_with_gap = make_price_history("A", values, timedelta(hours=9))
    del history_with_gap[150:220]
    histories = [
        null_symbol_history,
        history_with_gap,
        make_price_history("B", [3.0], timedelta(minutes=1)),
    ]
    result_df = backtests.backtest_trend_rules(
        create_df(spark, PRICES_SCHEMA, sum(histories, []))
    )
    assert_same_rows(
        collect_records(result_df), sum(map(brute_force.trend_rules, histories), [])
    )


def test_trend_rules_with_null_timestamps(spark):
    prices = [
        ("A", None, 9.0),
        ("A", at("10:00"), 2.0),
        ("A", at("10:01"), 3.0),
        ("B", None, 1.0),
    ]
    result_df = backtests.backtest_trend_rules(
        create_df(spark, PRICES_SCHEMA, prices), [1], [2]
    )
    assert sorted(result_df.collect()) == [
        ("A", 1, 2, 0, 1, 1, 1.5),
        ("B", 1, 2, 0, 1, 1, None),
    ]
