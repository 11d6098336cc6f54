"""Test dashboard panels and rankings on small inputs against hand-calculated results."""

from datetime import date

import pytest

from tests.support.building import DAY, at, bar, create_df, response
from tests.support.comparing import collect_tuples
from tickloom import schemas
from tickloom.jobs.dashboard import Dashboard
from tickloom.operators import symbols
from tickloom.sources.landing import read_coins

COINS = [("bitcoin", "btc"), ("ethereum", "ETH"), ("solana", "SOL")]
PREVIOUS_DAY = "2026-04-14"

BARS = [
    bar("2020-01-01T00:00", 5.0, "old"),
    bar("10:00", 10.0),
    bar("10:01", 12.0, record_count=None),
    bar("10:01", 10.0, "BITCOIN"),
    bar("12:00", 8.0, record_count=3),
    bar("12:00", 9.0, record_count=3),
    bar("12:00", 99.0, record_count=2),
    bar("12:01", 0.0),
    bar("10:00", 1.0, " bitcoin"),
    bar("10:01", 2.0, " bitcoin", avg_price=None),
]


def snapshot(symbol, cap, change, day=DAY, loaded="06:00", price=1.0):
    values = {"market_cap": cap, "price_change": change, "price_usd": price}
    return {"symbol": symbol, "snapshot_date": day, "ingested_at": loaded, **values}


SNAPSHOTS = [
    snapshot("BTC", 5e10, 9.0, PREVIOUS_DAY, "23:00"),
    snapshot("btc", 2e10, 7.0),
    snapshot("bitcoin", 1e10, -1.0, loaded="07:00"),
    snapshot("ETH", 1e10, -1.0, PREVIOUS_DAY),
    snapshot("ETH", 9e10, 50.0, price=0.0),
    snapshot("SOL", 3e9, 2.0, PREVIOUS_DAY),
    snapshot("SOL", None, 0.0),
    snapshot("", 1e8, None),
]


def test_price_direction_uses_previous_bar_regardless_of_time_gap(worked):
    assert worked("bar_price_direction", minute_bars=BARS) == [
        (" BITCOIN", at("10:00"), 1, None, None),
        (" BITCOIN", at("10:01"), 2, 1, "up"),
        ("BITCOIN", at("10:00"), 10, None, None),
        ("BITCOIN", at("10:01"), 10, 10, "flat"),
        ("BITCOIN", at("12:00"), 9, 10, "down"),
        ("OLD", at("2020-01-01T00:00"), 5, None, None),
    ]


def test_live_prices_deduplicate_bars_before_comparing(worked):
    assert worked("live_prices", minute_bars=BARS) == [
        (" BITCOIN", at("10:01"), 2, 1, "up"),
        ("BITCOIN", at("12:00"), 9, 10, "down"),
        ("OLD", at("2020-01-01T00:00"), 5, None, None),
    ]


def test_price_trend_includes_start_and_excludes_end(worked):
    assert worked("price_trend", at("10:01"), at("12:00"), minute_bars=BARS) == [
        (" BITCOIN", at("10:01"), None),
        ("BITCOIN", at("10:01"), 10),
    ]


def test_volatility_ranking_uses_latest_hour_per_coin(worked):
    bars = [
        bar("09:30", min_price=50.0),
        bar("10:00", min_price=99.0),
        bar("10:59", max_price=102.0),
        bar(f"{PREVIOUS_DAY}T10:00", symbol="solana", max_price=105.0),
        bar("11:00", symbol="ethereum", avg_price=None),
    ]
    candles = [
        ("BTC", f"{DAY}T0{n}:00:00", 100.0, 0.0, 0.0, 94.0 + 8 * n, DAY) for n in (0, 1)
    ]
    assert worked(
        "volatility_ranking", minute_bars=bars, ohlc_candles=candles, coins=COINS
    ) == [
        ("BITCOIN", at("10:00"), 3, 5, 1),
        ("ETHEREUM", at("11:00"), None, 0, 3),
        ("SOLANA", at(f"{PREVIOUS_DAY}T10:00"), 5, 5, 2),
    ]


def test_market_cap_ranking_breaks_ties_by_ticker_and_does_not_forward_fill(worked):
    assert worked("market_cap_ranking", market_snapshots=SNAPSHOTS, coins=COINS) == [
        (1, "BTC", None, date(2026, 4, 15), 1, 1e10, "large_cap"),
        (2, "ETH", None, date(2026, 4, 14), 1, 1e10, "large_cap"),
        (3, "", None, date(2026, 4, 15), 1, 1e8, "small_cap"),
        (4, "SOL", None, date(2026, 4, 15), 1, None, "micro_cap"),
    ]


def test_price_change_ranking_breaks_ties_by_ticker_and_sorts_nulls_last(worked):
    rows = worked("price_change_ranking", market_snapshots=SNAPSHOTS * 2, coins=COINS)
    assert [(row[0], *row[-2:]) for row in rows] == [
        ("", None, 4),
        ("BTC", -1, 2),
        ("ETH", -1, 3),
        ("SOL", 0, 1),
    ]


def test_candle_table_limit_counts_distinct_timestamps(worked):
    older_candles = [
        ("BTC", f"{PREVIOUS_DAY}T00:{minute:02}:00", 3.0, 4.0, 1.0, 2.0, PREVIOUS_DAY)
        for minute in range(50)
    ]
    recent_candles = [
        ("BTC", f"{DAY}T10:00:00", 1.0, 9.0, 1.0, 9.0, PREVIOUS_DAY),
        ("bitcoin", f"{DAY} 12:00:00+02:00", 4.0, 4.0, 4.0, 4.0, DAY),
        ("BTC", f"{DAY}T09:30:00", None, 2.0, 1.0, 2.0, DAY),
        ("BTC", "soon", 1.0, 1.0, 1.0, 1.0, DAY),
    ]
    rows = worked(
        "candle_table", ohlc_candles=(older_candles + recent_candles) * 2, coins=COINS
    )
    assert [*rows[:2], rows[-1]] == [
        ("BTC", 1, at("10:00"), 4, 4, 4, 4, 0, "bullish"),
        ("BTC", 2, at("09:30"), None, 2, 1, 2, None, "bearish"),
        ("BTC", 48, at(f"{PREVIOUS_DAY}T00:04"), 3, 4, 1, 2, -33.3333, "bearish"),
    ]


def test_top_markets_use_latest_listing_of_tracked_coins(worked):
    pages = [
        response(
            1,
            [{"id": "bitcoin", "market_cap": 99}, {"id": "other", "market_cap": 1e12}],
        ),
        response(
            2,
            [
                {"id": "solana", "market_cap": "7"},
                {"id": "ethereum", "current_price": 2},
            ],
        ),
        response(
            3, [{"id": "bitcoin", "market_cap": 1}, {"id": "bitcoin", "market_cap": 7}]
        ),
        response(4, [{"id": "ethereum", "market_cap": 50}], status=500),
    ]
    assert worked("top_markets_per_day", market_responses=pages, coins=COINS) == [
        (DAY, 1, "bitcoin", 7, 0),
        (DAY, 2, "solana", 7, 0),
        (DAY, 3, "ethereum", 0, 2),
    ]


@pytest.mark.parametrize("listed", [1000, 1])
def test_coin_filter_matches_ids_and_tickers_case_insensitively(
    spark, warehouse, monkeypatch, listed
):
    monkeypatch.setattr(symbols, "MAX_LISTED_SYMBOLS", listed)
    raw_symbols = ["Bitcoin", "btc", " btc", "solana", "unlisted"]
    warehouse.bars.append(
        create_df(spark, schemas.BARS, [bar("10:00", symbol=s) for s in raw_symbols])
    )
    dashboard = Dashboard(warehouse, read_coins(spark), ["BITCOIN", "Unlisted"])
    assert collect_tuples(dashboard.live_prices(), "symbol") == [
        ("BITCOIN",),
        ("BTC",),
        ("UNLISTED",),
    ]
