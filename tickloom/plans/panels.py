"""Queries for the dashboard panels."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickloom.jobs.dashboard import refresh_dashboard
from tickloom.jobs.refresh import refresh_volatility_mart
from tickloom.operators import dashboard, marts
from tickloom.plans.inputs import Inputs, create_warehouse
from tickloom.session import make_scratch_path

TREND_START = datetime(2026, 3, 11, 15)
TREND_END = datetime(2026, 3, 12, 7)


def bar_price_direction(spark: SparkSession, folder: str) -> DataFrame:
    """Label each price as up, down or flat relative to the coin's previous price."""
    return dashboard.bar_price_direction(Inputs(spark, folder).prices())


def live_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Return each coin's latest price and its direction."""
    return dashboard.live_prices(Inputs(spark, folder).staged_bars())


def price_trend(
    spark: SparkSession,
    folder: str,
    start: datetime = TREND_START,
    end: datetime = TREND_END,
    symbols: Sequence[str] | None = None,
) -> DataFrame:
    """Return average prices per minute over a UTC time range."""
    return dashboard.price_trend(
        Inputs(spark, folder).staged_bars(), start, end, symbols
    )


def volatility_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all coins by the volatility score of their latest hour."""
    inputs = Inputs(spark, folder)
    latest_df = marts.latest_volatility(
        inputs.staged_bars(), inputs.staged_candles(), inputs.coins()
    )
    return dashboard.volatility_ranking(latest_df)


def market_cap_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 100 coins by market cap, using each coin's latest snapshot."""
    return dashboard.market_cap_ranking(Inputs(spark, folder).latest_snapshots())


def candle_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest 48 candles for each coin."""
    inputs = Inputs(spark, folder)
    return dashboard.candle_table(inputs.staged_candles(), inputs.coins())


def price_change_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all coins by 24-hour price change, using each coin's latest snapshot."""
    return dashboard.price_change_ranking(Inputs(spark, folder).latest_snapshots())


def dashboard_refresh_run(
    spark: SparkSession,
    folder: str,
    start: datetime = TREND_START,
    end: datetime = TREND_END,
) -> DataFrame:
    """Load a warehouse, and refresh all six panels from it for the large-cap coins."""
    inputs = Inputs(spark, folder)
    warehouse = create_warehouse(spark)
    warehouse.append_raw(inputs.raw_tables())
    refresh_volatility_mart(warehouse, warehouse.raw_tables(inputs.coins()))
    large_cap_df = inputs.latest_snapshots().filter(
        col("market_cap_category") == "large_cap"
    )
    output_path = make_scratch_path(spark, "dashboard")
    return refresh_dashboard(
        warehouse,
        inputs.coins(),
        output_path,
        large_cap_df.select("ticker"),
        start,
        end,
    )
