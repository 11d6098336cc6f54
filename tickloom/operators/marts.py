"""The price and volatility marts, which join streaming bars with daily batch data."""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, to_date

from tickloom import schemas
from tickloom.functions.market import BEARISH, BULLISH, volatility_score
from tickloom.functions.numbers import PERCENT_DECIMALS, percent_of
from tickloom.functions.times import HOUR, floor_time
from tickloom.operators.canonical import latest_snapshots
from tickloom.operators.lookup import broadcast_if_small, lookup_join
from tickloom.operators.picking import latest_rows_per_key
from tickloom.operators.symbols import SymbolMatch, select_coin_dictionary, with_ticker


def market_context(staged_markets: DataFrame, coins: DataFrame) -> DataFrame:
    """Return each ticker's latest market data, with columns renamed for joining to bars."""
    context = latest_snapshots(staged_markets, coins).select(
        "ticker",
        "name",
        "market_cap",
        "volume_24h",
        col("price_change").alias("daily_price_change_pct"),
        col("rank").alias("market_cap_rank"),
        "fdv",
        "market_cap_category",
    )
    return broadcast_if_small(context)


def with_market_context(
    df: DataFrame, context: DataFrame, coins: DataFrame
) -> DataFrame:
    """Left join the `market_context` for each row's symbol. `df` may be a streaming DataFrame."""
    return lookup_join(with_ticker(df, coins), context, ["ticker"], "left").drop(
        "ticker"
    )


def price_mart(
    staged_bars: DataFrame,
    staged_markets: DataFrame,
    coins: DataFrame,
    match: SymbolMatch = "ticker",
) -> DataFrame:
    """Enrich every staged bar with its coin's latest market data, regardless of the bar's age."""
    coins = select_coin_dictionary(coins, match)
    enriched = with_market_context(
        staged_bars, market_context(staged_markets, coins), coins
    )
    return enriched.select(schemas.PRICE_MART.names)


def summarize_hours(hourly_groups: GroupedData) -> DataFrame:
    """Compute unrounded statistics for bars grouped by hour. Means weight all bars equally."""
    hourly_stats = hourly_groups.agg(
        count("*").alias("window_count"),
        avg("price_stddev").alias("avg_price_stddev"),
        avg("avg_price").alias("hourly_avg_price"),
        F.min("min_price").alias("hourly_low"),
        F.max("max_price").alias("hourly_high"),
    )
    price_range = col("hourly_high") - col("hourly_low")
    return hourly_stats.withColumns(
        {
            "hourly_range": price_range,
            "hourly_range_pct": percent_of(price_range, col("hourly_avg_price")),
        }
    )


def hourly_volatility(staged_bars: DataFrame) -> DataFrame:
    """Compute price range and mean stddev per symbol and `window_hour` (the hour a bar ends in)."""
    hourly_groups = staged_bars.groupBy(
        "symbol", floor_time("event_timestamp", HOUR).alias("window_hour")
    )
    return summarize_hours(hourly_groups).withColumn(
        "hourly_range_pct", F.round("hourly_range_pct", PERCENT_DECIMALS)
    )


def daily_candle_metrics(staged_candles: DataFrame, coins: DataFrame) -> DataFrame:
    """Compute mean range, mean change and direction counts per ticker and candle_date."""
    direction = col("candle_direction")
    daily_groups = with_ticker(staged_candles, coins).groupBy("ticker", "candle_date")
    return daily_groups.agg(
        avg("candle_range").alias("avg_candle_range"),
        avg("candle_change_pct").alias("avg_candle_change_pct"),
        count_if(direction == BULLISH).alias("bullish_candles"),
        count_if(direction == BEARISH).alias("bearish_candles"),
        count("*").alias("total_candles"),
    )


def volatility_mart(
    staged_bars: DataFrame,
    staged_candles: DataFrame,
    coins: DataFrame,
    match: SymbolMatch = "ticker",
) -> DataFrame:
    """Join each coin's hourly volatility to that day's candle metrics and add a composite score.

    Both sides are aggregated first, so the join sees at most 24 rows per symbol and day.
    """
    return _with_volatility_score(
        hourly_volatility(staged_bars),
        staged_candles,
        select_coin_dictionary(coins, match),
    )


def latest_volatility(
    staged_bars: DataFrame, staged_candles: DataFrame, coins: DataFrame
) -> DataFrame:
    """Return each coin's latest `volatility_mart` row, filtering before the join to candles."""
    latest_stats = latest_rows_per_key(
        hourly_volatility(staged_bars), "symbol", "window_hour", 1
    )
    return _with_volatility_score(latest_stats, staged_candles, coins)


def _with_volatility_score(
    hourly_stats: DataFrame, staged_candles: DataFrame, coins: DataFrame
) -> DataFrame:
    keyed_stats = with_ticker(hourly_stats, coins).withColumn(
        "candle_date", to_date("window_hour")
    )
    daily_metrics = daily_candle_metrics(staged_candles, coins)
    joined = lookup_join(keyed_stats, daily_metrics, ["ticker", "candle_date"], "left")
    score = volatility_score(col("hourly_range_pct"), col("avg_candle_change_pct"))
    return joined.withColumn("composite_volatility_score", score).select(
        schemas.VOLATILITY_MART.names
    )
