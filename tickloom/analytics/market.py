"""Market-wide analytics: breadth, a cap-weighted index, market cap tiers and rankings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    desc,
    explode,
    lag,
    lead,
    lit,
    min_by,
    product,
    row_number,
    struct,
    to_date,
    when,
    zeroifnull,
)

from tickloom.functions.numbers import percent_change, percent_of
from tickloom.functions.times import DAY, HOUR, floor_time, parse_iso_time
from tickloom.operators.asof import asof_join
from tickloom.operators.bars import BAR_KEY
from tickloom.operators.canonical import minute_prices, minute_returns
from tickloom.operators.marts import summarize_hours
from tickloom.operators.medians import exact_median
from tickloom.operators.picking import keep_max_by_key, top_n_per_key
from tickloom.operators.series import RunningAggregate, Series
from tickloom.operators.symbols import with_ticker
from tickloom.session import materialize

TIER_COLUMN = "market_cap_category"
ALL_TIERS = "all"
ALL_HOURS = -1


def market_breadth(returns: DataFrame) -> DataFrame:
    """Compute advancers, decliners, the median change and the advance-decline line per minute."""
    time_col = "event_timestamp"
    change = col("change")
    price_changes = materialize(
        returns.select(
            time_col,
            percent_change(col("price_usd"), col("earlier_price")).alias("change"),
        )
    )
    counts = price_changes.groupBy(time_col).agg(
        count_if(change > 0).alias("advancers"),
        count_if(change < 0).alias("decliners"),
        count_if(change == 0).alias("unchanged"),
    )
    breadth = Series.by_time(counts, [], time_col).with_running(
        advance_decline_line=RunningAggregate(
            F.sum, col("advancers") - col("decliners")
        )
    )
    medians = exact_median(price_changes, [time_col], "change", "median_change_pct")
    return breadth.join(medians, time_col).select(
        *counts.columns, "median_change_pct", "advance_decline_line"
    )


def cap_weighted_index(
    staged_bars: DataFrame,
    snapshots: DataFrame,
    coins: DataFrame,
    base_level: float = 1000.0,
) -> DataFrame:
    """Chain-link minute returns, weighted by each coin's latest market cap before that day."""
    day = to_date("event_timestamp").alias("day")
    bars = with_ticker(staged_bars, coins)
    caps = snapshots.select(
        "ticker", date_add("snapshot_date", 1).alias("usable_from"), "market_cap"
    )
    trading_days = bars.select("ticker", day).distinct()
    weights = asof_join(trading_days, caps, ["ticker"], "day", "usable_from")

    cap = col("market_cap")
    returns = minute_returns(minute_prices(bars, "ticker"), "ticker").select("*", day)
    constituents = returns.join(weights.filter(cap > 0), ["ticker", "day"])
    minute_growth = constituents.groupBy("event_timestamp").agg(
        count("*").alias("members"),
        F.sum(cap).alias("total_cap"),
        (F.sum(cap * (col("price_usd") / col("earlier_price"))) / F.sum(cap)).alias(
            "growth"
        ),
    )
    cumulative_growth = Series.by_time(
        materialize(minute_growth), [], "event_timestamp"
    ).with_running(index_level=RunningAggregate(product, col("growth")))
    return cumulative_growth.withColumn("index_level", base_level * col("index_level"))


def asof_enriched_bars(
    prices: DataFrame, staged_markets: DataFrame, coins: DataFrame
) -> DataFrame:
    """As-of join prices to market data on ingestion time to avoid look-ahead bias."""
    market_data = with_ticker(staged_markets, coins).withColumns(
        {"known_at": parse_iso_time(col("ingested_at")), "market_cap_rank": col("rank")}
    )
    market_cols = ["snapshot_date", "market_cap", "market_cap_rank", TIER_COLUMN]
    deduplicated = keep_max_by_key(market_data, ["ticker", "known_at"], market_cols)
    bars = with_ticker(prices.select(*BAR_KEY, "price_usd"), coins)
    enriched = asof_join(
        bars, deduplicated, ["ticker"], "event_timestamp", "known_at", block=DAY
    )
    return enriched.select(*BAR_KEY, "price_usd", "known_at", *market_cols)


def cap_tier_history(snapshots: DataFrame) -> DataFrame:
    """Build each ticker's SCD Type 2 tier history, with [valid_from, valid_to) intervals.

    Daily snapshots have one row per ticker and day, so per-ticker window partitions stay small.
    """
    ticker_window = Window.partitionBy("ticker").orderBy("snapshot_date")
    numbered = snapshots.withColumns(
        {
            "previous_category": lag(TIER_COLUMN).over(ticker_window),
            "earlier": row_number().over(ticker_window) - 1,
            "total": count("*").over(Window.partitionBy("ticker")),
        }
    )
    tier_changes = numbered.filter(
        ~col(TIER_COLUMN).eqNullSafe(col("previous_category"))
    )
    run_end = coalesce(lead("earlier").over(ticker_window), col("total"))
    return tier_changes.select(
        "ticker",
        col("snapshot_date").alias("valid_from"),
        lead("snapshot_date").over(ticker_window).alias("valid_to"),
        TIER_COLUMN,
        "previous_category",
        (run_end - col("earlier")).alias("snapshots"),
    )


def tier_dominance(snapshots: DataFrame) -> DataFrame:
    """Compute each tier's daily market cap share and largest coin, plus an all-tiers total row."""
    cap = zeroifnull("market_cap")
    tiers = snapshots.withColumn(
        TIER_COLUMN, explode(array(TIER_COLUMN, lit(ALL_TIERS)))
    )
    totals = tiers.groupBy("snapshot_date", TIER_COLUMN).agg(
        count("*").alias("coin_count"),
        F.sum(cap).alias("total_cap"),
        F.sum(zeroifnull("volume_24h")).alias("total_volume"),
        min_by("ticker", struct(-cap, "ticker")).alias("top_ticker"),
        F.max(cap).alias("top_cap"),
    )
    tier_total = col("total_cap")
    day_window = Window.partitionBy("snapshot_date")
    day_total = F.max(when(col(TIER_COLUMN) == ALL_TIERS, tier_total)).over(day_window)
    return totals.select(
        "snapshot_date",
        TIER_COLUMN,
        "coin_count",
        "total_cap",
        "total_volume",
        percent_of(tier_total, day_total).alias("cap_share_pct"),
        "top_ticker",
        percent_of(col("top_cap"), tier_total).alias("top_share_pct"),
    )


def volatility_by_tier(price_mart: DataFrame) -> DataFrame:
    """Aggregate hourly percent price ranges by tier and hour of day, with subtotals for both."""
    hour = floor_time("event_timestamp", HOUR).alias("window_hour")
    coin_hours = summarize_hours(price_mart.groupBy("symbol", TIER_COLUMN, hour))
    ranges = materialize(
        coin_hours.select(
            coalesce(TIER_COLUMN, lit("unknown")).alias(TIER_COLUMN),
            F.hour("window_hour").alias("hour_of_day"),
            col("hourly_range_pct").alias("range_pct"),
        ).dropna()
    )
    keys = [TIER_COLUMN, "hour_of_day"]
    for key, subtotal_label in zip(keys, (ALL_TIERS, ALL_HOURS)):
        ranges = ranges.withColumn(key, explode(array(key, lit(subtotal_label))))
    range_stats = ranges.groupBy(*keys).agg(
        count("*").alias("coin_hours"),
        avg("range_pct").alias("mean_range_pct"),
        F.max("range_pct").alias("max_range_pct"),
    )
    medians = exact_median(ranges, keys, "range_pct", "median_range_pct")
    return range_stats.join(medians, keys).select(
        *keys, "coin_hours", "mean_range_pct", "median_range_pct", "max_range_pct"
    )


def rank_movers(
    snapshots: DataFrame, lookback_days: int = 7, limit: int = 10
) -> DataFrame:
    """Return each day's largest gains and drops in market cap rank over `lookback_days`."""
    caps = snapshots.filter(col("market_cap") > 0).select(
        "snapshot_date", "ticker", "market_cap"
    )
    ranking = Series.by_sort(caps, ["snapshot_date"], [desc("market_cap"), "ticker"])
    ranks = ranking.with_position("cap_rank").drop("market_cap")
    prior_ranks = ranks.select(
        date_add("snapshot_date", lookback_days).alias("snapshot_date"),
        "ticker",
        col("cap_rank").alias("earlier_rank"),
    )
    rank_change = col("earlier_rank") - col("cap_rank")
    movers = ranks.join(prior_ranks, ["snapshot_date", "ticker"]).filter(
        rank_change != 0
    )
    classified = movers.withColumns(
        {
            "places": rank_change,
            "side": when(rank_change > 0, "climber").otherwise("faller"),
        }
    )
    top_movers = top_n_per_key(
        classified, ["snapshot_date", "side"], [F.abs("places").desc(), "ticker"], limit
    )
    return top_movers.select(
        "snapshot_date",
        "side",
        "position",
        "ticker",
        "cap_rank",
        "earlier_rank",
        "places",
    )
