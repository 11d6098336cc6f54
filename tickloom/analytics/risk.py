"""Per-coin risk metrics: realized volatility, drawdowns, tail quantiles and market exposure."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    explode,
    grouping,
    lit,
    log,
    min_by,
    percentile_approx,
    sequence,
    sqrt,
    struct,
    to_date,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from tickloom.functions.numbers import percent_change
from tickloom.functions.statistics import correlation, is_non_constant
from tickloom.functions.times import MINUTE
from tickloom.operators.canonical import minute_returns, with_returns
from tickloom.operators.lookup import lookup_join
from tickloom.operators.series import RunningAggregate, Series

# Relative tolerance for rounding error in a perfect fit's residual variance, which sqrt amplifies.
_ROUNDING_TOLERANCE = 1e-14


def realized_volatility(bars: DataFrame) -> DataFrame:
    """Compute daily realized, downside and Parkinson volatility in percent from minute bars."""
    log_return = col("log_return")
    low = col("min_price")
    high = col("max_price")
    squared_return = log_return * log_return
    squared_downside = squared_return * (log_return < 0).cast("int")
    log_range = when((low > 0) & (low <= high), log(try_divide(high, low)))
    variances = {
        "realized_vol_pct": squared_return,
        "downside_vol_pct": squared_downside,
        "range_vol_pct": log_range * log_range / (4 * math.log(2)),
    }
    per_day = with_returns(bars).groupBy(
        "symbol", to_date("event_timestamp").alias("event_date")
    )
    return per_day.agg(
        count(log_return).alias("return_count"),
        *(
            (100 * sqrt(F.sum(variance))).alias(name)
            for name, variance in variances.items()
        ),
    )


def max_drawdown(prices: DataFrame) -> DataFrame:
    """Compute each coin's maximum drawdown and when the price first recovered to that peak."""
    time = col("event_timestamp")
    price = col("price_usd")
    peak_candidate = struct(price.alias("peak_price"), time.alias("peak_at"))
    running_peaks = Series.by_time(prices, ["symbol"], "event_timestamp").with_running(
        peak=RunningAggregate(F.max, peak_candidate, inclusive=False)
    )

    # Each peak's group holds the subsequent prices below it, followed by the recovery price if any.
    peak_price = col("peak.peak_price")
    drawdown = struct(percent_change(price, peak_price).alias("change"), time, price)
    episodes = running_peaks.groupBy("symbol", "peak").agg(
        F.min(when(price < peak_price, drawdown)).alias("trough"),
        F.min(when(price >= peak_price, time)).alias("recovered_at"),
    )
    episode = struct("peak", "trough", "recovered_at")
    return (
        episodes.groupBy("symbol")
        .agg(min_by(episode, "trough").alias("worst"))
        .select(
            "symbol",
            zeroifnull(-col("worst.trough.change")).alias("max_drawdown_pct"),
            "worst.peak.peak_at",
            "worst.peak.peak_price",
            col("worst.trough.event_timestamp").alias("trough_at"),
            col("worst.trough.price_usd").alias("trough_price"),
            "worst.recovered_at",
        )
    )


def return_quantiles(
    returns: DataFrame,
    percentiles: Sequence[int] = (1, 5, 50, 95, 99),
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate minute return quantiles per coin and market-wide, with rank error <= 1/accuracy."""
    estimates = percentile_approx(
        "log_return", [pct / 100 for pct in percentiles], accuracy
    )
    scope_stats = returns.rollup("symbol").agg(
        when(grouping("symbol") == 1, "market").otherwise("symbol").alias("scope"),
        count("*").alias("return_count"),
        estimates.alias("estimates"),
    )
    quantiles = [
        col("estimates")[i].alias(f"q{pct:02}") for i, pct in enumerate(percentiles)
    ]
    return scope_stats.select("scope", "symbol", "return_count", *quantiles)


def market_beta(returns: DataFrame, min_returns: int = 30) -> DataFrame:
    """Regress each coin's returns on the equal-weighted market return using least squares."""
    coin_col = "log_return"
    market_col = "market_return"
    market_returns = returns.groupBy("event_timestamp").agg(
        avg(coin_col).alias(market_col)
    )
    beta = when(
        is_non_constant(market_col),
        try_divide(covar_pop(coin_col, market_col), var_pop(market_col)),
    )
    residual_var = var_pop(coin_col) - beta * covar_pop(coin_col, market_col)
    clamped_var = when(
        residual_var > _ROUNDING_TOLERANCE * var_pop(coin_col), residual_var
    ).otherwise(0.0)
    per_coin = lookup_join(returns, market_returns, ["event_timestamp"]).groupBy(
        "symbol"
    )
    regression_stats = per_coin.agg(
        count("*").alias("return_count"),
        beta.alias("beta"),
        correlation(coin_col, market_col).alias("correlation"),
        when(beta.isNotNull(), 100 * sqrt(clamped_var)).alias("residual_vol_pct"),
    )
    return regression_stats.filter(col("return_count") >= min_returns)


def lead_lag(prices: DataFrame, max_lag: int = 5, min_pairs: int = 30) -> DataFrame:
    """Cross-correlate each coin's returns with the leader's at each lag in minutes.

    The leader is the coin with the most ticks. A positive lag means the coin follows the leader.
    """
    tick_count = F.sum(zeroifnull("record_count").cast("decimal(20, 0)")).alias("ticks")
    activity = prices.groupBy("symbol").agg(tick_count)
    leader = activity.agg(min_by("symbol", struct(-col("ticks"), "symbol"))).scalar()

    returns = minute_returns(prices)
    lags = explode(sequence(lit(-max_lag), lit(max_lag)))
    lagged_leader = (
        returns.filter(col("symbol") == leader)
        .withColumn("lag_minutes", lags)
        .select(
            (col("event_timestamp") + col("lag_minutes") * MINUTE).alias(
                "event_timestamp"
            ),
            "lag_minutes",
            col("symbol").alias("leader"),
            col("log_return").alias("leader_return"),
        )
    )
    pairs = returns.join(lagged_leader, "event_timestamp").groupBy(
        "symbol", "lag_minutes", "leader"
    )
    correlations = pairs.agg(
        count("*").alias("pairs"),
        correlation("log_return", "leader_return").alias("correlation"),
    )
    return correlations.filter(col("pairs") >= min_pairs)
