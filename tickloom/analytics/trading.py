"""Analytics on raw trades: volume, order flow, feed latency and distinct counts."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    floor,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    max_by,
    min_by,
    percentile_approx,
    raise_error,
    try_add,
    try_divide,
    try_multiply,
    unix_millis,
    when,
    xxhash64,
    zeroifnull,
)

from tickloom.functions.numbers import percent_of
from tickloom.functions.times import HOUR, MINUTE, floor_time
from tickloom.operators.series import RunningAggregate, Series
from tickloom.operators.trades import deduplicate_trades, was_executed

# Exact turnover uses 8 decimal places for price and quantity, so one dollar is 1e16 units.
_AMOUNT_SCALE = 8
_AMOUNT_SCALE_FACTOR = 10**_AMOUNT_SCALE
_UNITS_PER_DOLLAR = _AMOUNT_SCALE_FACTOR**2

# Each HyperLogLog sketch has 2**14 registers: at most 16 KiB, with a standard error of 0.8%.
_SKETCH_BITS = 14


def trade_flow_bars(
    trades: DataFrame, window_duration: timedelta = MINUTE
) -> DataFrame:
    """Aggregate volume, turnover, VWAP and buy/sell volume per coin and time window."""
    quantity = col("quantity")
    is_sell = col("seller_initiated")
    turnover = F.sum(col("price_usd") * quantity)
    window_start = floor_time("event_timestamp", window_duration).alias("window_start")
    per_window = _select_valid_trades(trades, "quantity", "seller_initiated").groupBy(
        "symbol", window_start
    )
    return per_window.agg(
        count("*").alias("trades"),
        F.sum(quantity).alias("volume"),
        turnover.alias("turnover_usd"),
        (turnover / F.sum(quantity)).alias("vwap"),
        F.sum(when(~is_sell, quantity).otherwise(0.0)).alias("buy_volume"),
        F.sum(when(is_sell, quantity).otherwise(0.0)).alias("sell_volume"),
    )


def turnover_bars(trades: DataFrame, bar_dollars: int = 10_000) -> DataFrame:
    """Group each coin's trades into dollar bars of size `bar_dollars`, without splitting a trade.

    Turnover is summed exactly, as whole dollars and fractional units, because with doubles the
    bar assignment would depend on summation order. A trade of 1e28 dollars or more, or one whose
    bar number overflows 64 bits, fails the query with an error that reports its `seq`.
    """
    valid_trades = _select_valid_trades(
        _with_exact_turnover(trades), "dollars", "units"
    )
    sort_cols = ["event_timestamp", "seq"]
    dollars = _raise_if_null(col("dollars"), "turnover").alias("dollars")
    projected = valid_trades.select("symbol", *sort_cols, "price_usd", dollars, "units")
    running_totals = Series.by_sort(projected, ["symbol"], sort_cols).with_running(
        earlier_dollars=RunningAggregate(F.sum, "dollars", inclusive=False),
        earlier_units=RunningAggregate(F.sum, "units", inclusive=False),
        trade_no=RunningAggregate(F.sum, lit(1)),
    )
    prior_turnover = col("earlier_dollars") + _decimal_quotient(
        col("earlier_units"), _UNITS_PER_DOLLAR
    )
    bar_no = _raise_if_null(
        _decimal_quotient(zeroifnull(prior_turnover), bar_dollars).try_cast("long"),
        "bar number",
    )
    turnover = (
        F.sum("dollars").cast("double")
        + F.sum("units").cast("double") / _UNITS_PER_DOLLAR
    )
    return running_totals.groupBy("symbol", bar_no.alias("bar_no")).agg(
        F.min("event_timestamp").alias("first_at"),
        F.max("event_timestamp").alias("last_at"),
        min_by("price_usd", "trade_no").alias("open_price"),
        max_by("price_usd", "trade_no").alias("close_price"),
        F.min("price_usd").alias("min_price"),
        F.max("price_usd").alias("max_price"),
        count("*").alias("trades"),
        turnover.alias("turnover_usd"),
    )


def pair_price_divergence(trades: DataFrame, threshold_pct: float = 0.5) -> DataFrame:
    """Find minutes where the VWAPs of two of a coin's pairs diverge by more than `threshold_pct`.

    Bars combine all of a coin's pairs, so in these minutes their range reflects no single market.
    """
    minute = floor_time("event_timestamp", MINUTE).alias("window_start")
    volume = F.sum("quantity")
    vwap = F.sum(col("price_usd") * col("quantity")) / volume
    per_pair = _select_valid_trades(trades, "quantity").groupBy(
        "symbol", minute, "pair"
    )
    pair_stats = per_pair.agg(
        count("*").alias("trades"), volume.alias("volume"), vwap.alias("vwap")
    )
    join_keys = pair_stats.columns[:2]
    pair_cols = pair_stats.columns[2:]
    left, right = (
        pair_stats.toDF(*join_keys, *(f"{name}_{side}" for name in pair_cols))
        for side in "ab"
    )
    joined = left.join(right, join_keys).filter(col("pair_a") < col("pair_b"))
    vwap_a, vwap_b = col("vwap_a"), col("vwap_b")
    divergence = percent_of(vwap_b - vwap_a, (vwap_a + vwap_b) / 2)
    suffixed_cols = (f"{name}_{side}" for name in pair_cols for side in "ab")
    divergent = joined.filter(F.abs(divergence) > threshold_pct)
    return divergent.select(
        *join_keys, *suffixed_cols, divergence.alias("divergence_pct")
    )


def feed_latency(
    trades: DataFrame,
    window_duration: timedelta = 10 * MINUTE,
    percentiles: Sequence[int] = (50, 95, 99),
    accuracy: int = 4000,
) -> DataFrame:
    """Summarize feed latency in milliseconds; percentiles have rank error <= 1/accuracy."""
    latency_ms = unix_millis("received_at") - col("trade_ms")
    fractions = [pct / 100 for pct in percentiles]
    estimates = percentile_approx(latency_ms.cast("double"), fractions, accuracy)
    timestamped = trades.filter(col("trade_ms") > 0)
    return timestamped.groupBy(
        floor_time("received_at", window_duration).alias("period_start")
    ).agg(
        count("*").alias("trades"),
        count_if(latency_ms > 10_000).alias("over_10s"),
        F.max(latency_ms).alias("max_ms"),
        *(estimates[i].alias(f"p{pct}_ms") for i, pct in enumerate(percentiles)),
    )


def hourly_trade_sketches(trades: DataFrame) -> DataFrame:
    """Build mergeable HLL sketches of distinct trades and prices per coin and hour received."""
    # Adding zero normalizes -0.0 to 0.0, so equal prices have the same hash.
    trade_hash = xxhash64("pair", "trade_id")
    price_hash = xxhash64(col("price_usd") + 0.0)
    hour = floor_time("received_at", HOUR).alias("received_hour")
    per_hour = trades.filter(col("trade_id").isNotNull()).groupBy("symbol", hour)
    return per_hour.agg(
        count("*").alias("messages"),
        hll_sketch_agg(trade_hash, _SKETCH_BITS).alias("trade_sketch"),
        hll_sketch_agg(price_hash, _SKETCH_BITS).alias("price_sketch"),
    )


def estimate_distinct_trades(sketches: DataFrame) -> DataFrame:
    """Estimate each coin's hourly and total distinct trade and price counts from HLL sketches."""
    totals = sketches.groupBy("symbol").agg(
        F.sum("messages").alias("messages"),
        hll_union_agg("trade_sketch").alias("trade_sketch"),
        hll_union_agg("price_sketch").alias("price_sketch"),
    )
    scoped_sketches = sketches.withColumn("scope", lit("hour")).unionByName(
        totals.withColumn("scope", lit("total")), allowMissingColumns=True
    )
    return scoped_sketches.select(
        "scope",
        "symbol",
        "received_hour",
        "messages",
        hll_sketch_estimate("trade_sketch").alias("distinct_trades"),
        hll_sketch_estimate("price_sketch").alias("price_levels"),
    )


def _select_valid_trades(trades: DataFrame, *extra_cols: str) -> DataFrame:
    """Deduplicate trades by first delivery, then keep those with a positive price and quantity.

    The result includes the event timestamp, the price and `extra_cols`.
    """
    flagged = trades.withColumn("executed", was_executed())
    deduplicated = deduplicate_trades(
        flagged, ["event_timestamp", "price_usd", *extra_cols, "executed"]
    )
    return deduplicated.filter("executed").drop("executed")


def _with_exact_turnover(trades: DataFrame) -> DataFrame:
    """Add the exact price * quantity as whole `dollars` and fractional `units`.

    Uses long multiplication because the product may exceed 38 digits. Decimal modulo is slow, and
    Spark re-evaluates an expression for each use inside a conditional, so reused intermediate
    results are also stored as columns.
    """
    price, quantity = (
        col(name).try_cast(f"decimal(38, {_AMOUNT_SCALE})")
        for name in ("price_text", "quantity_text")
    )
    fraction_cols = {
        "price_parts": (price % 1 * _AMOUNT_SCALE_FACTOR).cast("long"),
        "quantity_parts": (quantity % 1 * _AMOUNT_SCALE_FACTOR).cast("long"),
    }
    price_frac, quantity_frac, cross_terms = map(col, [*fraction_cols, "parts"])
    integer_product = try_multiply(floor(price), floor(quantity))
    cross_terms_expr = try_add(
        try_multiply(floor(price), quantity_frac),
        try_multiply(floor(quantity), price_frac),
    )
    dollars = try_add(
        integer_product, _decimal_quotient(cross_terms, _AMOUNT_SCALE_FACTOR)
    )
    units = (cross_terms % _AMOUNT_SCALE_FACTOR).cast(
        "long"
    ) * _AMOUNT_SCALE_FACTOR + price_frac * quantity_frac
    zero_case = when((price == 0) | (quantity == 0), 0)
    turnover_cols = {
        "dollars": zero_case.otherwise(dollars).try_cast("decimal(28, 0)"),
        "units": zero_case.otherwise(units).cast("decimal(18, 0)"),
    }
    return (
        trades.withColumns(fraction_cols)
        .withColumn("parts", cross_terms_expr)
        .withColumns(turnover_cols)
    )


def _decimal_quotient(dividend: Column, divisor: int) -> Column:
    """Return the integer quotient as a decimal; Spark's `div` would truncate it to 64 bits."""
    return try_divide(dividend - dividend % divisor, lit(divisor)).cast(
        "decimal(38, 0)"
    )


def _raise_if_null(value: Column, label: str) -> Column:
    message = format_string(
        f"The {label} of trade seq %s of %s is too large", "seq", "symbol"
    )
    return coalesce(value, raise_error(message))
