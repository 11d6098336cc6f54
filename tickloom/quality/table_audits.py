"""Audits of the stored tables: duplicates, gaps, freshness and batch/streaming reconciliation."""

from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    lit,
    struct,
    timestamp_micros,
    to_date,
    unix_micros,
    upper,
    when,
)

from tickloom import schemas
from tickloom.functions.numbers import floor_divide, percent_of
from tickloom.functions.times import MINUTE, SECOND, to_micros, period_number
from tickloom.operators.asof import asof_join
from tickloom.operators.bars import BAR_KEY
from tickloom.operators.canonical import minute_prices
from tickloom.operators.lookup import lookup_join
from tickloom.operators.series import Series
from tickloom.operators.symbols import with_ticker
from tickloom.session import materialize


def symbol_match_audit(
    staged_bars: DataFrame,
    staged_markets: DataFrame,
    staged_candles: DataFrame,
    coins: DataFrame,
) -> DataFrame:
    """Count the market and candle rows that match each bar symbol, exactly and by ticker."""

    def count_by_symbol(df: DataFrame, count_column: str) -> DataFrame:
        return df.groupBy("symbol").agg(count("*").alias(count_column))

    def count_by_ticker(df: DataFrame, count_column: str) -> DataFrame:
        symbol_counts = with_ticker(count_by_symbol(df, count_column), coins)
        return symbol_counts.groupBy("ticker").agg(
            F.sum(count_column).alias(count_column)
        )

    coins_by_ticker = coins.groupBy(upper("ticker").alias("ticker"))
    audit = with_ticker(count_by_symbol(staged_bars, "bars"), coins).select(
        "symbol", "ticker", "bars"
    )
    for counts in (
        count_by_symbol(staged_markets, "literal_snapshots"),
        count_by_symbol(staged_candles, "literal_candles"),
        count_by_ticker(staged_markets, "ticker_snapshots"),
        count_by_ticker(staged_candles, "ticker_candles"),
        coins_by_ticker.agg(count("*").alias("coins_with_ticker")),
    ):
        join_key, count_column = counts.columns
        audit = lookup_join(audit, counts, [join_key], "left").select(
            *audit.columns, count_column
        )
    return audit.fillna(0)


def bar_consistency_audit(staged_bars: DataFrame) -> DataFrame:
    """Count duplicates, conflicts, out-of-range prices and invalid windows per symbol and day."""
    event_time = col("event_timestamp")
    copies = col("copies")
    range_violations = [
        ~col(price).between(col("min_price"), col("max_price"))
        for price in ("open_price", "close_price", "avg_price")
    ]
    invalid_window = (col("window_end") != event_time) | (
        col("window_start") != event_time - MINUTE
    )

    versions = staged_bars.groupBy(*schemas.BARS.names).agg(count("*").alias("copies"))
    metrics = {
        "bars": F.sum(copies),
        "exact_repeats": F.sum(copies - 1),
        "conflicting_minutes": (count("*") > 1).cast("long"),
        "out_of_range": F.sum(when(reduce(or_, range_violations), copies).otherwise(0)),
        "bad_windows": F.sum(when(invalid_window, copies).otherwise(0)),
    }
    minute_metrics = versions.groupBy(*BAR_KEY).agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )
    grouped_by_day = minute_metrics.groupBy(
        "symbol", to_date(event_time).alias("event_date")
    )
    return grouped_by_day.agg(*(F.sum(name).alias(name) for name in metrics))


def bar_gaps(staged_bars: DataFrame) -> DataFrame:
    """Find ranges of missing minutes between each coin's consecutive bars.

    `outage_minutes` counts the minutes in which no coin has a bar. Minutes with at least one bar
    are numbered, so it takes two subtractions and no gap is exploded into one row per minute.
    """
    bar_minutes = staged_bars.select(
        "symbol", period_number("event_timestamp", MINUTE).alias("minute")
    )
    active_minutes = Series.by_time(
        _with_start_timestamp(bar_minutes.select("minute").distinct()), [], "start"
    )
    numbered = bar_minutes.distinct().join(
        active_minutes.with_position("active_no"), "minute"
    )

    candidate_gaps = Series.by_time(numbered, ["symbol"], "start").with_neighbours(
        lambda window: {
            "missing_minutes": col("minute") - F.lag("minute").over(window) - 1,
            "active_minutes": col("active_no") - F.lag("active_no").over(window) - 1,
            "first_missing": F.lag("start").over(window) + MINUTE,
        },
        before=1,
    )
    return candidate_gaps.filter(col("missing_minutes") > 0).select(
        "symbol",
        "first_missing",
        (col("start") - MINUTE).alias("last_missing"),
        "missing_minutes",
        (col("missing_minutes") - col("active_minutes")).alias("outage_minutes"),
    )


def source_freshness(
    staged_bars: DataFrame,
    staged_markets: DataFrame,
    staged_candles: DataFrame,
    coins: DataFrame,
) -> DataFrame:
    """Report each ticker's latest bar, snapshot and candle, and their lag from the global max."""
    sources = {
        "last_bar_at": (staged_bars, "event_timestamp"),
        "last_snapshot_date": (staged_markets, "snapshot_date"),
        "last_candle_at": (staged_candles, "candle_time"),
    }
    last_seen = coins.select(upper("ticker").alias("ticker"), lit(True).alias("listed"))
    for name, (df, time_column) in sources.items():
        latest = with_ticker(
            df.groupBy("symbol").agg(F.max(time_column).alias(name)), coins
        )
        last_seen = last_seen.unionByName(
            latest.drop("symbol"), allowMissingColumns=True
        )
    tickers = materialize(
        last_seen.groupBy("ticker").agg(
            (count("listed") > 0).alias("listed"),
            *(F.max(name).alias(name) for name in sources),
        )
    )
    global_latest = tickers.agg(
        struct(*(F.max(name).alias(name) for name in sources))
    ).scalar()

    def compute_lag_seconds(name: str) -> Column:
        lag = unix_micros(col("newest")[name]) - unix_micros(name)
        return floor_divide(lag, to_micros(SECOND))

    return tickers.withColumn("newest", global_latest).select(
        *tickers.columns,
        compute_lag_seconds("last_bar_at").alias("bar_lag_seconds"),
        datediff("newest.last_snapshot_date", "last_snapshot_date").alias(
            "snapshot_lag_days"
        ),
        compute_lag_seconds("last_candle_at").alias("candle_lag_seconds"),
    )


def candle_bar_reconciliation(
    candles: DataFrame,
    staged_bars: DataFrame,
    coins: DataFrame,
    max_age: timedelta = 5 * MINUTE,
    tolerance_pct: float = 0.5,
) -> DataFrame:
    """Compare deduplicated candle closes with the as-of streaming price, per ticker and day."""
    stream_prices = minute_prices(with_ticker(staged_bars, coins), "ticker").drop(
        "record_count"
    )
    closes = candles.select("ticker", "candle_time", "close")
    matched = asof_join(
        closes, stream_prices, ["ticker"], "candle_time", "event_timestamp", max_age
    )
    diff_pct = percent_of(F.abs(col("close") - col("price_usd")), col("price_usd"))
    return matched.groupBy("ticker", to_date("candle_time").alias("candle_date")).agg(
        count("*").alias("candles"),
        count(diff_pct).alias("compared"),
        count_if(diff_pct > tolerance_pct).alias("mismatches"),
        avg(diff_pct).alias("mean_diff_pct"),
        F.max(diff_pct).alias("max_diff_pct"),
    )


def _with_start_timestamp(minutes: DataFrame) -> DataFrame:
    return minutes.withColumn(
        "start", timestamp_micros(col("minute") * to_micros(MINUTE))
    )
