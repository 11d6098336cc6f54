"""Test that approximate results match exact results within their error bounds."""

from datetime import timedelta

from tests.support.brute_force import group_rows, is_near_quantile
from tests.support.building import to_epoch_millis
from tests.support.comparing import collect_records, run_named_sql
from tickloom.plans import coin_analytics, feed_analytics


def test_approx_return_quantiles_within_error_bounds(spark, dataset):
    returns = collect_records(run_named_sql(dataset, "minute_returns"))
    returns_by_scope = {
        ("symbol", symbol): rows
        for symbol, rows in group_rows(returns, "symbol").items()
    }
    returns_by_scope["market", None] = returns

    result = collect_records(coin_analytics.approx_return_quantiles(spark, dataset))
    assert len(result) == len(returns_by_scope)
    for row in result:
        log_returns = [
            record["log_return"]
            for record in returns_by_scope[row["scope"], row["symbol"]]
        ]
        assert row["return_count"] == len(log_returns)
        for percentile in (1, 5, 50, 95, 99):
            assert is_near_quantile(
                row[f"q{percentile:02}"], log_returns, percentile / 100, 0.002
            )


def test_approx_feed_latency_within_error_bounds(spark, dataset):
    trades = [
        row
        for row in collect_records(run_named_sql(dataset, "trades"))
        if row["outcome"] == "accepted"
    ]
    for trade in trades:
        received_at = trade["received_at"]
        trade["delay"] = (
            to_epoch_millis(
                received_at - timedelta(microseconds=received_at.microsecond % 1000)
            )
            - trade["trade_ms"]
        )
        trade["period"] = received_at.replace(
            minute=received_at.minute // 10 * 10, second=0, microsecond=0
        )
    trades_by_period = group_rows(trades, "period")

    result = collect_records(feed_analytics.approx_feed_latency(spark, dataset))
    assert len(result) == len(trades_by_period)
    for row in result:
        latencies_ms = [
            trade["delay"] for trade in trades_by_period[row["period_start"]]
        ]
        expected = (
            len(latencies_ms),
            sum(latency > 10_000 for latency in latencies_ms),
            max(latencies_ms),
        )
        assert (row["trades"], row["over_10s"], row["max_ms"]) == expected
        for percentile in (50, 95, 99):
            assert is_near_quantile(
                row[f"p{percentile}_ms"], latencies_ms, percentile / 100, 0.001
            )


def test_approx_distinct_trades_within_error_bounds(spark, dataset):
    trades = [
        row
        for row in collect_records(run_named_sql(dataset, "trades"))
        if row["trade_id"] is not None
    ]
    for trade in trades:
        trade["hour"] = trade["received_at"].replace(minute=0, second=0, microsecond=0)
    trades_by_scope = {
        ("hour", *key): rows
        for key, rows in group_rows(trades, "symbol", "hour").items()
    }
    trades_by_scope |= {
        ("total", symbol, None): rows
        for symbol, rows in group_rows(trades, "symbol").items()
    }

    result = collect_records(feed_analytics.approx_distinct_trades(spark, dataset))
    assert len(result) == len(trades_by_scope)
    for row in result:
        rows = trades_by_scope[row["scope"], row["symbol"], row["received_hour"]]
        assert row["messages"] == len(rows)
        exact_counts = {
            "distinct_trades": len(group_rows(rows, "pair", "trade_id")),
            "price_levels": len(group_rows(rows, "price_usd")),
        }
        for column, count in exact_counts.items():
            assert abs(row[column] - count) <= max(2, 0.05 * count)
