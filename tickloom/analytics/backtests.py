"""Backtest trading rules over each coin's full price history."""

import math
from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    exp,
    inline,
    lag,
    lit,
    log,
    max_by,
    min_by,
    struct,
    when,
    zeroifnull,
)

from tickloom.functions.times import DAY
from tickloom.operators.bars import BAR_KEY
from tickloom.operators.series import BLOCK_COLUMN, RunningAggregate, Series
from tickloom.session import materialize

# Moving averages within this factor are treated as equal to allow for rounding error.
_CROSSOVER_MARGIN = 1.000000001
# Long blocks keep the overlap between them (one slow moving-average window) relatively small.
_BLOCK_DURATION = 10 * DAY


def backtest_trend_rules(
    prices: DataFrame,
    fast_bars: Sequence[int] = (5, 10, 20),
    slow_bars: Sequence[int] = (30, 60, 120),
    cost: float = 0.001,
) -> DataFrame:
    """Backtest holding each coin only while its fast moving average is above its slow one.

    Equity starts at 1 in cash. Each signal change executes at the next price and incurs `cost` as
    a fraction of equity. `hold_equity` is the buy-and-hold benchmark. All rules run in one pass.
    """
    rules = {
        f"{fast}_{slow}": (fast, slow) for fast, slow in product(fast_bars, slow_bars)
    }
    price = col("price_usd")

    def build_position_columns(window: WindowSpec) -> dict[str, Column]:
        def moving_average(length: int) -> Column:
            has_full_window = lag(price, length - 1).over(window).isNotNull()
            return when(
                has_full_window, avg(price).over(window.rowsBetween(1 - length, 0))
            )

        columns = {"log_return": log(price) - log(lag(price).over(window))}
        for name, (fast, slow) in rules.items():
            signal = coalesce(
                moving_average(fast) > _CROSSOVER_MARGIN * moving_average(slow),
                lit(False),
            )
            was_long, is_long = (
                lag(signal, offset, False).over(window) for offset in (2, 1)
            )
            columns |= {f"held_{name}": was_long, f"traded_{name}": was_long != is_long}
        return columns

    def build_rule_metrics(name: str) -> Column:
        min_log_equity = zeroifnull(f"opening_{name}") + col(f"least_{name}")
        return struct(
            lit(rules[name][0]).alias("fast_bars"),
            lit(rules[name][1]).alias("slow_bars"),
            zeroifnull(F.sum(f"trades_{name}")).alias("trades"),
            exp(F.sum(f"growth_{name}")).alias("final_equity"),
            exp(F.min(min_log_equity)).alias("least_equity"),
        )

    history = _price_series(prices.select(*BAR_KEY, price))
    lookback = max(*fast_bars, *slow_bars) + 1
    positions_df = history.with_neighbours(
        build_position_columns, before=lookback, keep_block=True
    )
    # Running totals scan their input twice; materialize to avoid recomputing the moving averages.
    block_summary_df = materialize(_summarize_blocks(positions_df, list(rules), cost))
    equity_df = _price_series(block_summary_df).with_running(
        **{
            f"opening_{name}": RunningAggregate(
                F.sum, f"growth_{name}", inclusive=False
            )
            for name in rules
        }
    )
    first_price = min_by("first_price", "event_timestamp")
    hold_equity = max_by("last_price", "event_timestamp") / first_price
    rule_metrics = array(*map(build_rule_metrics, rules)).alias("outcomes")
    results_df = equity_df.groupBy("symbol").agg(
        rule_metrics, hold_equity.alias("hold_equity")
    )
    return results_df.select("symbol", inline("outcomes"), "hold_equity")


def _summarize_blocks(
    positions_df: DataFrame, rules: Sequence[str], cost: float
) -> DataFrame:
    """Compute each rule's trade count and final and minimum cumulative log return per coin and block.

    The input is already partitioned and sorted by block, so no shuffle or sort is needed.
    """
    window = Window.partitionBy("symbol", BLOCK_COLUMN).orderBy("event_timestamp")
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, 0)
    cumulative_columns, aggregations = {}, []
    for name in rules:
        gross_return = when(col(f"held_{name}"), col("log_return")).otherwise(0.0)
        net_return = gross_return + when(
            col(f"traded_{name}"), math.log1p(-cost)
        ).otherwise(0.0)
        cumulative_columns[f"grown_{name}"] = F.sum(net_return).over(cumulative_window)
        aggregations += [
            count_if(f"traded_{name}").alias(f"trades_{name}"),
            F.sum(net_return).alias(f"growth_{name}"),
            F.min(f"grown_{name}").alias(f"least_{name}"),
        ]
    blocks = positions_df.withColumns(cumulative_columns).groupBy(
        "symbol", BLOCK_COLUMN
    )
    return blocks.agg(
        F.min("event_timestamp").alias("event_timestamp"),
        min_by("price_usd", "event_timestamp").alias("first_price"),
        max_by("price_usd", "event_timestamp").alias("last_price"),
        *aggregations,
    )


def _price_series(df: DataFrame) -> Series:
    return Series.by_time(df, ["symbol"], "event_timestamp", _BLOCK_DURATION)
