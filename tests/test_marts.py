"""Test bar aggregation, staging and both marts on inputs small enough to verify by hand."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.support.building import DAY, at, create_df, tick_message
from tests.support.comparing import collect_records, collect_tuples
from tickloom import schemas
from tickloom.operators import marts, staging
from tickloom.operators.bars import price_bars
from tickloom.operators.ticks import parse_valid_ticks
from tickloom.sources.landing import read_coins

TICKS = [
    ("10:00:20", 100),
    ("10:00:05", 102),
    ("10:00:59.999", 98),
    ("10:01:00", 104),
    ("10:00:30", 104),
    ("10:01:10", 106),
]
CANDLES = [
    ("10:00", 100.0, 110.0, 95.0, 105.0),
    ("10:30", 105.0, 106.0, 94.0, 94.5),
    ("11:00", 100.0, 101.0, 99.0, 100.0),
    ("11:30", 0.0, 5.0, 0.0, 5.0),
]
SNAPSHOTS = [
    ("2026-04-14", "btc", 99.0, 1e10 - 1, 2),
    (DAY, "btc", 100.0, 1e10, 1),
    (DAY, "eth", 20.0, 1e9, 2),
    (DAY, "sol", 5.0, 1e8, 3),
    (DAY, "ada", 0.25, None, 0),
    (DAY, "bnb", 0.0, 5e8, 4),
]


def create_ticks_df(spark, ticks):
    messages = [tick_message(seq, *tick) for seq, tick in enumerate(ticks)]
    return parse_valid_ticks(create_df(spark, schemas.TICK_MESSAGES, messages))


@pytest.fixture
def bars(spark):
    return staging.stage_bars(price_bars(create_ticks_df(spark, TICKS)))


@pytest.fixture
def candles(spark):
    rows = [("BTC", f"{DAY}T{time}:00", *prices, DAY) for time, *prices in CANDLES]
    return staging.stage_candles(create_df(spark, schemas.CANDLES, rows))


@pytest.fixture
def markets(spark):
    columns = ("snapshot_date", "symbol", "price_usd", "market_cap", "rank")
    rows = [dict(zip(columns, snapshot)) for snapshot in SNAPSHOTS]
    return staging.stage_markets(create_df(spark, schemas.MARKETS, rows))


@pytest.mark.parametrize(
    ("order", "first"), [("arrival", (100, 104)), ("event_time", (102, 98))]
)
def test_open_and_close_use_configured_ordering(spark, order, first):
    bars_df = price_bars(create_ticks_df(spark, TICKS), order=order)
    metric_columns = ("open_price", "close_price", "avg_price", "price_stddev")
    assert collect_tuples(bars_df, "window_end", *metric_columns) == [
        (at("10:01"), *first, 101, 2.236068),
        (at("10:02"), 104, 106, 105, 1),
    ]


def test_bar_ending_at_midnight_gets_next_event_date(spark):
    staged_df = staging.stage_bars(
        price_bars(create_ticks_df(spark, [("23:59:30", 1.23456789)]))
    )
    assert collect_tuples(
        staged_df, "event_date", "price_usd", "close_price", "price_stddev"
    ) == [(at("2026-04-16T00:00").date(), 1.23456789, 1.234568, 0)]


@given(
    st.lists(
        st.tuples(st.integers(0, 179), st.integers(-100, 10**9)),
        min_size=1,
        max_size=40,
    )
)
def test_bars_count_all_ticks_and_keep_prices_within_min_max(spark, ticks):
    timestamped_ticks = [
        (f"10:0{second // 60}:{second % 60:02}", cents / 100) for second, cents in ticks
    ]
    result = collect_records(price_bars(create_ticks_df(spark, timestamped_ticks)))
    assert sum(row["record_count"] for row in result) == len(ticks)
    for row in result:
        prices = [row["open_price"], row["close_price"], row["avg_price"]]
        assert row["min_price"] <= min(prices) and max(prices) <= row["max_price"]


def test_staging_derives_candle_range_change_and_direction(candles):
    derived_columns = (
        "candle_range",
        "candle_change",
        "candle_change_pct",
        "candle_direction",
    )
    assert [
        row[1:] for row in collect_tuples(candles, "candle_time", *derived_columns)
    ] == [
        (15, 5, 5, "bullish"),
        (12, -10.5, -10, "bearish"),
        (2, 0, 0, "bullish"),
        (5, 5, None, "bullish"),
    ]


def test_market_cap_at_threshold_gets_higher_category(markets):
    assert collect_tuples(markets, "price_usd", "market_cap_category") == [
        (0.25, "micro_cap"),
        (5, "small_cap"),
        (20, "mid_cap"),
        (99, "mid_cap"),
        (100, "large_cap"),
    ]


@pytest.mark.parametrize(
    ("match", "context"), [("ticker", (1, "large_cap")), ("literal", (None, None))]
)
def test_price_mart(spark, bars, markets, match, context):
    mart_df = marts.price_mart(bars, markets, read_coins(spark), match)
    enriched_rows = collect_tuples(
        mart_df, "symbol", "market_cap_rank", "market_cap_category"
    )
    assert enriched_rows == [("BITCOIN", *context)] * 2


@pytest.mark.parametrize(
    ("match", "from_candles"),
    [("ticker", [8.5, -5 / 3, 3, 1, 4, 9.4337]), ("literal", [None] * 5 + [7.767])],
)
def test_volatility_mart(spark, bars, candles, match, from_candles):
    (row,) = collect_records(
        marts.volatility_mart(bars, candles, read_coins(spark), match)
    )
    symbol, hour, *metrics = row.values()
    assert (symbol, hour) == ("BITCOIN", at("10:00"))
    assert metrics == pytest.approx(
        [1.618034, 8, 7.767, 2, 103, 98, 106, *from_candles]
    )
