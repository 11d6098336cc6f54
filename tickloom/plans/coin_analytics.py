"""Per-coin time series analytics on bars and candles."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.analytics import backtests, indicators, resampling, risk, swings
from tickloom.plans.inputs import Inputs


def multi_width_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Resample to five-minute, hourly and daily bars with tick-weighted means and deviations."""
    return resampling.multi_width_bars(Inputs(spark, folder).distinct_bars())


def filled_minute_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Return prices on a one-minute grid, forward-filling gaps of up to 15 minutes."""
    return resampling.filled_minute_prices(Inputs(spark, folder).prices())


def rolling_price_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Compute Bollinger Bands at two standard deviations around a 20-bar moving average."""
    return indicators.rolling_price_bands(Inputs(spark, folder).prices())


def price_momentum(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each price's change over 5 minutes, 1 hour and 24 hours."""
    return indicators.price_momentum(Inputs(spark, folder).prices())


def macd_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute MACD: EMAs of spans 12 and 26, their difference and its signal line of span 9."""
    return indicators.macd_trend(Inputs(spark, folder).prices())


def candle_rsi_atr(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the 14-candle relative strength index and average true range."""
    return indicators.rsi_atr(Inputs(spark, folder).distinct_candles())


def candle_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find streaks of three or more bullish or bearish candles."""
    return indicators.candle_streaks(Inputs(spark, folder).distinct_candles())


def price_swings(spark: SparkSession, folder: str) -> DataFrame:
    """Detect peaks and troughs confirmed by a 1% reversal."""
    return swings.detect_price_swings(Inputs(spark, folder).prices())


def realized_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily realized volatility from minute returns and from minute ranges."""
    return risk.realized_volatility(Inputs(spark, folder).distinct_bars())


def max_drawdown(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each coin's maximum drawdown and its recovery."""
    return risk.max_drawdown(Inputs(spark, folder).prices())


def approx_return_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate tail quantiles of one-minute returns, per coin and for the market."""
    return risk.return_quantiles(Inputs(spark, folder).returns())


def backtest_trend_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest nine moving-average rules per coin, with trading costs, against buy-and-hold."""
    return backtests.backtest_trend_rules(Inputs(spark, folder).prices())
