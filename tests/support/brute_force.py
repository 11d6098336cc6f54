"""Pure-Python reference implementations of the computations that have no SQL statement."""

import math
from collections import defaultdict
from itertools import accumulate, pairwise, product
from statistics import fmean


def group_rows(rows: list[dict], *keys: str) -> dict:
    """Group rows by key, preserving input order."""
    groups = defaultdict(list)
    for row in rows:
        groups[
            row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys)
        ].append(row)
    return groups


def exponential_average(values: list[float], span: int) -> list[float]:
    return list(
        accumulate(values, lambda mean, value: mean + 2 / (span + 1) * (value - mean))
    )


def macd(prices: list[dict]) -> list[dict]:
    values = [row["price_usd"] for row in prices]
    fast = exponential_average(values, 12)
    slow = exponential_average(values, 26)
    macd_line = [a - b for a, b in zip(fast, slow)]
    indicator_rows = zip(fast, slow, macd_line, exponential_average(macd_line, 9))
    return [
        {name: row[name] for name in ("symbol", "event_timestamp", "price_usd")}
        | dict(zip(("ema_fast", "ema_slow", "macd", "macd_signal"), indicators))
        for row, indicators in zip(prices, indicator_rows)
    ]


def rsi_atr(candles: list[dict]) -> list[dict]:
    candles = [
        row for row in candles if row["high"] is not None and row["low"] is not None
    ]

    def apply_wilder_smoothing(metric_fn) -> list[float | None]:
        values = [
            metric_fn(row, prev_row["close"]) for prev_row, row in pairwise(candles)
        ]
        means = accumulate(
            values[14:],
            lambda mean, x: (13 * mean + x) / 14,
            initial=sum(values[:14]) / 14,
        )
        return [None] * 14 + list(means)

    gains = apply_wilder_smoothing(
        lambda row, prev_close: max(row["close"] - prev_close, 0.0)
    )
    losses = apply_wilder_smoothing(
        lambda row, prev_close: max(prev_close - row["close"], 0.0)
    )
    atr_values = apply_wilder_smoothing(
        lambda row, prev_close: max(
            row["high"] - row["low"],
            abs(row["high"] - prev_close),
            abs(row["low"] - prev_close),
        )
    )

    def compute_rsi(gain: float | None, loss: float | None) -> float | None:
        if gain is None:
            return None
        return 100 * gain / (gain + loss) if gain + loss else 50.0

    return [
        {name: row[name] for name in ("ticker", "candle_time", "close")}
        | {"rsi": compute_rsi(gain, loss), "atr": atr}
        for row, gain, loss, atr in zip(candles, gains, losses, atr_values)
    ]


def swings(prices: list[dict]) -> list[dict]:
    """Find swing points by rescanning all prices since the last confirmation at each step."""
    swing_points = []
    start = 0
    allowed_kinds = {"peak", "trough"}
    for index, current in enumerate(prices):
        high = max(prices[start : index + 1], key=lambda row: row["price_usd"])
        low = min(prices[start : index + 1], key=lambda row: row["price_usd"])
        if "peak" in allowed_kinds and current["price_usd"] <= 0.99 * high["price_usd"]:
            kind, point = "peak", high
        elif (
            "trough" in allowed_kinds
            and current["price_usd"] >= 1.01 * low["price_usd"]
        ):
            kind, point = "trough", low
        else:
            continue
        start = index
        allowed_kinds = {"peak", "trough"} - {kind}
        swing_points.append(
            {
                "symbol": current["symbol"],
                "swing_no": len(swing_points) + 1,
                "kind": kind,
                "turned_at": point["event_timestamp"],
                "price_usd": point["price_usd"],
                "confirmed_at": current["event_timestamp"],
            }
        )
    return swing_points


def trend_rules(prices: list[dict]) -> list[dict]:
    values = [row["price_usd"] for row in prices]
    results = []
    for fast, slow in product((5, 10, 20), (30, 60, 120)):
        in_position = long_signal = False
        equity_curve, trades = [1.0], 0
        for end, (prev_price, price) in enumerate(pairwise(values), 2):
            equity_curve.append(
                equity_curve[-1] * (price / prev_price if in_position else 1)
            )
            if long_signal != in_position:
                in_position, trades = long_signal, trades + 1
                equity_curve[-1] *= 0.999
            means = [
                fmean(values[max(end - length, 0) : end]) for length in (fast, slow)
            ]
            long_signal = end >= slow and means[0] > 1.000000001 * means[1]
        results.append(
            {
                "symbol": prices[0]["symbol"],
                "fast_bars": fast,
                "slow_bars": slow,
                "trades": trades,
            }
            | {"final_equity": equity_curve[-1], "least_equity": min(equity_curve)}
            | {"hold_equity": values[-1] / values[0]}
        )
    return results


def garch(returns: list[float], alpha: float, beta: float) -> tuple[float, float]:
    """Return the GARCH(1,1) log-likelihood and one-step-ahead volatility forecast."""
    squared_returns = [(100 * value) ** 2 for value in returns]
    long_run_variance = variance = sum(squared_returns) / len(squared_returns)
    log_likelihood = 0.0
    for squared_return in squared_returns:
        log_likelihood -= 0.5 * (math.log(variance) + squared_return / variance)
        variance = (
            long_run_variance * (1 - alpha - beta)
            + alpha * squared_return
            + beta * variance
        )
    return log_likelihood, math.sqrt(variance)


def is_near_quantile(
    estimate: float, values: list[float], quantile: float, rank_error: float
) -> bool:
    values, count = sorted(values), len(values)
    min_rank = max(math.floor((quantile - rank_error) * count), 1)
    max_rank = min(math.ceil((quantile + rank_error) * count) + 1, count)
    return values[min_rank - 1] - 1e-12 <= estimate <= values[max_rank - 1] + 1e-12
