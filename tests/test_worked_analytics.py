"""Test analytics and audits on small inputs against hand-calculated results.

The malformed message bodies and lines are synthetic test data.
"""

import json
import math
from datetime import timedelta
from itertools import accumulate

import pytest
from pytest import approx

from tests.support.building import DAY, at, bar, response, tick_message, trade_message

PAIRS = [("BTCUSDT", "bitcoin"), ("BTCUSDC", "bitcoin")]


def trades(*amounts):
    return [
        trade_message(seq, "10:00", p, q=q, t=seq)
        for seq, (p, q) in enumerate(amounts, 1)
    ]


def bars_from_prices(symbol, prices):
    start = at("10:00")
    return [
        bar(start + timedelta(minutes=n), price, symbol)
        for n, price in enumerate(prices)
    ]


def bars_from_returns(symbol, returns):
    return bars_from_prices(symbol, map(math.exp, accumulate(returns, initial=0)))


@pytest.mark.parametrize(
    ("amounts", "expected"),
    [
        ([("0.1", "10000")] * 10 + [("1", "1")], [(0, 10, 10_000), (1, 1, 1)]),
        ([("99.99999999", "100.00000001"), ("2", "0"), ("1", "1")], [(0, 2, 10_001)]),
        (
            [("1", "1"), ("0.00000001", "2e19"), ("1", "1")],
            [(0, 2, 200_000_000_001), (20_000_000, 1, 1)],
        ),
        (
            [("6e10", "1e11"), ("6e10", "1e11"), ("1e-9", "1e300")],
            [(0, 1, 6e21), (6 * 10**17, 1, 6e21), (12 * 10**17, 1, 0)],
        ),
    ],
    ids=["on the limit", "1e-16 short of it", "a huge quantity", "huge turnovers"],
)
def test_turnover_is_summed_exactly(worked, amounts, expected):
    rows = worked("turnover_bars", trade_messages=trades(*amounts), coin_pairs=PAIRS)
    assert [(row[1], *row[-2:]) for row in rows] == expected


@pytest.mark.parametrize(
    ("quantity", "fault"),
    [("1e40", "turnover of trade seq 1"), ("1e24", "number of trade seq 2")],
)
def test_turnover_overflow_error_identifies_trade(worked, quantity, fault):
    with pytest.raises(Exception, match=fault):
        worked(
            "turnover_bars",
            trade_messages=trades((1, quantity), (1, 1)),
            coin_pairs=PAIRS,
        )


def test_turnover_deduplication_keeps_first_delivery_even_if_incomplete(worked):
    messages = [
        # A first delivery with no quantity is invalid, but its complete redelivery is still a duplicate.
        trade_message(1, "10:00", 1, t=1),
        trade_message(2, "10:01", 2, q=1, t=1),
        trade_message(4, "09:00", 9, q=9, t=2),
        trade_message(None, "09:01", 8, q=8, t=2),
        trade_message(3, "10:03", 3, q=1, t=2),
        trade_message(5, "10:05", 5, "BTCUSDC", q=1, t=2),
        *[trade_message(6, "10:06", 6, q=1)] * 2,
        trade_message(7, "10:06", 7, q=1),
        trade_message(None, "10:08", 8, q=1, t=3),
        trade_message(None, "10:09", 9, q=1),
    ]
    assert worked(
        "turnover_bars", trade_messages=messages, coin_pairs=[*PAIRS, ("BTCUSDC", None)]
    ) == [
        ("bitcoin", 0, at("10:03"), at("10:06"), 3, 7, 3, 7, 4, 21),
        (None, 0, at("10:05"), at("10:05"), 5, 5, 5, 5, 1, 5),
    ]


def test_pair_divergence_compares_only_minutes_where_both_pairs_traded(worked):
    trade_log = [
        trade_message(1, "10:00:00", 98, q=1, t=1),
        trade_message(2, "10:00:59.999", 102, q=3, t=2),
        trade_message(3, "10:00:30", 99, "BTCUSDC", q=2, t=1),
        trade_message(4, "10:00:31", 500, "BTCUSDC", q=2, t=1),
        trade_message(5, "10:01:00", 200, q=1),
        trade_message(6, "10:02:00", 100.4, q=1),
        trade_message(7, "10:02:00", 100, "BTCUSDC", q=1),
    ]
    assert worked("pair_price_divergence", trade_log=trade_log, coin_pairs=PAIRS) == [
        ("bitcoin", at("10:00"), "BTCUSDC", "BTCUSDT", 1, 2, 2, 4, 99, 101, 2)
    ]


def test_max_drawdown_spans_last_peak_to_first_trough(worked):
    bars = bars_from_prices("a", [100, 100, 80, 90, 80, 100]) + bars_from_prices(
        "b", [1, 1, 2]
    )
    bars += bars_from_prices("c", [4, 3])
    assert worked("max_drawdown", minute_bars=bars) == [
        ("A", 20, at("10:01"), 100, at("10:02"), 80, at("10:05")),
        ("B", 0, None, None, None, None, None),
        ("C", 25, at("10:00"), 4, at("10:01"), 3, None),
    ]


def test_bar_gaps_count_minutes_missing_for_all_coins(worked):
    bars = [
        bar("09:58"),
        bar("09:58:30"),
        bar("10:02"),
        bar("10:03"),
        bar("10:01", -1.0),
    ]
    assert worked("bar_gaps", minute_bars=[*bars, bar("10:00", symbol="other")]) == [
        ("BITCOIN", at("09:59"), at("10:01"), 3, 2)
    ]


def test_resampled_bars_are_tick_weighted_and_right_closed(worked):
    bars = [
        bar("09:57", 5.0, record_count=0, open_price=None),
        bar("09:59", 10.0, record_count=4),
        bar("10:00", 20.0),
        bar("10:01", 7.0, record_count=None),
    ]
    assert worked("multi_width_bars", minute_bars=bars)[:2] == [
        (5, "BITCOIN", at("10:00"), None, 20, 5, 20, 3, 5, approx(12), approx(4)),
        (5, "BITCOIN", at("10:05"), 7, 7, 7, 7, 1, None, None, None),
    ]


def test_beta_is_regression_slope_against_mean_market_return(worked):
    returns = [0.01, -0.02, 0.03] * 10
    scales = {"double": 4, "flat": 0, "inverse": -1}
    bars = [
        row
        for name, k in scales.items()
        for row in bars_from_returns(name, [k * r for r in returns])
    ]
    assert [row[:4] for row in worked("market_beta", minute_bars=bars)] == [
        ("DOUBLE", 30, approx(4), approx(1)),
        ("FLAT", 30, approx(0), None),
        ("INVERSE", 30, approx(-1), approx(-1)),
    ]


def test_lagging_coin_correlation_peaks_at_positive_lag(worked):
    returns = [0.01 * (n * n % 11 - 5) for n in range(32)]
    bars = bars_from_returns("a", returns) + bars_from_returns(
        "b", [0, 0, *returns[:30]]
    )
    lagging_rows = [
        row[1:] for row in worked("lead_lag", minute_bars=bars) if row[0] == "B"
    ]
    assert [pair_count for _, _, pair_count, _ in lagging_rows] == [30, 31, 32, 31, 30]
    assert lagging_rows[-1] == (2, "A", 30, approx(1))


def test_index_is_weighted_by_market_caps_from_prior_days(worked):
    caps = [("A", 300.0, "2026-04-13"), ("B", 100.0, "2026-04-14"), ("B", 1e9, DAY)]
    caps += [("C", 1e9, DAY)]
    snapshots = [
        {"symbol": symbol, "price_usd": 1.0, "market_cap": cap, "snapshot_date": day}
        for symbol, cap, day in caps
    ]
    bars = (
        bars_from_prices("a", [10, 12, 6])
        + bars_from_prices("b", [10, 8])
        + bars_from_prices("c", [1, 9, 1])
    )
    assert worked(
        "cap_weighted_index", minute_bars=bars, market_snapshots=snapshots
    ) == [
        (at("10:01"), 2, 400, approx(1.1), approx(1100)),
        (at("10:02"), 1, 300, approx(0.5), approx(550)),
    ]


def test_outliers_deviate_more_than_three_percent_from_median(worked):
    prices = [100, 103, 100, 103.5, 0, 100]
    ticks = [tick_message(seq, "10:00", price) for seq, price in enumerate(prices)]
    ticks += [
        tick_message(10, "10:00", 10, "pair"),
        tick_message(11, "10:01", 20, "pair"),
    ]
    assert [
        (row[0], *row[-2:]) for row in worked("outlier_ticks", tick_messages=ticks)
    ] == [
        (3, 100, "far_from_median"),
        (4, 100, "not_positive"),
        (10, 15, "far_from_median"),
        (11, 15, "far_from_median"),
    ]


def test_tick_is_late_once_global_watermark_reaches_window_end(worked):
    events = [
        ("10:01:09.999", "b"),
        ("10:00:30", "a"),
        ("10:01:10", "b"),
        ("10:00:30", "a"),
    ]
    ticks = [
        tick_message(seq, timestamp, 1, symbol)
        for seq, (timestamp, symbol) in enumerate(events)
    ]
    assert worked("late_tick_audit", tick_messages=ticks) == [
        ("a", 2, 2, 1, 0, 0, 40_000),
        ("b", 2, 0, 0, 0, 0, 0),
    ]


def test_tick_messages_are_counted_by_first_validation_error(worked):
    ticks = [
        tick_message(1, "10:00", "n/a", None),
        tick_message(2, "10:10", "n/a"),
        tick_message(4, "10:20", -1),
        tick_message(3, "10:59:59", "2"),
        tick_message(5, "11:00", 1) | {"body": None},
    ]
    assert worked("tick_rejects", tick_messages=ticks) == [
        (at("10:00"), "accepted", 2, 3),
        (at("10:00"), "bad_price_usd", 1, 2),
        (at("10:00"), "bad_symbol", 1, 1),
        (at("11:00"), "bad_json", 1, 5),
    ]


def test_bar_file_audit_counts_lines_and_files_per_status(worked):
    line = json.dumps(bar("10:00"), default=lambda timestamp: timestamp.isoformat())
    contents = {
        "b": f"{line}\r\n\n{line}",
        "a": f"{line}\n{line[:9]}",
        "c": "{}",
        "d": "",
    }
    files = [(path, at("10:00"), content) for path, content in contents.items()]
    assert worked("bar_file_audit", bar_files=files) == [
        ("bad_json", 1, 1, "a"),
        ("bad_symbol", 1, 1, "c"),
        ("loaded", 3, 2, "a"),
    ]


def test_failed_pages_and_unlisted_coins_are_counted_per_day(worked):
    pages = [
        response(
            1, [{"id": "a", "current_price": 1}, {"id": "b"}, {"id": "untracked"}]
        ),
        response(2, []),
        response(3, {"error": "busy"}),
        response(4, None, "2026-04-16", status=None),
    ]
    coins = [(coin, coin) for coin in "abc"]
    assert worked("market_response_audit", market_responses=pages, coins=coins) == [
        (DAY, 3, 0, 1, 1, 2, 1, 1),
        ("2026-04-16", 1, 1, 0, 0, 0, 0, 3),
    ]
