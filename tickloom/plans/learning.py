"""Models fitted to the dataset's bars."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tickloom.analytics.comovement import normalize_period_returns
from tickloom.models import (
    anomalies,
    clustering,
    direction,
    factor,
    garch,
    volatility_forecast,
)
from tickloom.plans.inputs import Inputs

DEFAULT_TRAIN_UNTIL = datetime(2026, 3, 12)


def market_factor_loadings(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each coin's loading on the dominant common factor in five-minute returns."""
    return factor.market_factor_loadings(
        normalize_period_returns(Inputs(spark, folder).returns())
    )


def forecast_hourly_volatility(
    spark: SparkSession, folder: str, train_until: datetime = DEFAULT_TRAIN_UNTIL
) -> DataFrame:
    """Return forecast and actual volatility for every coin and hour after the training period."""
    return volatility_forecast.forecast_hourly_volatility(
        Inputs(spark, folder).returns(), train_until
    )


def predict_bar_direction(
    spark: SparkSession, folder: str, train_until: datetime = DEFAULT_TRAIN_UNTIL
) -> DataFrame:
    """Return the probability of a higher next close, and the outcome, per out-of-sample bar."""
    return direction.predict_bar_direction(Inputs(spark, folder).prices(), train_until)


def cluster_coins(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster coins into four groups by volatility and trading activity."""
    return clustering.cluster_coins(Inputs(spark, folder).prices())


def garch_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a GARCH model per coin and forecast the next minute's volatility."""
    return garch.garch_volatility(Inputs(spark, folder).returns())


def bar_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each bar's anomaly score from return, range and tick count, relative to its coin."""
    return anomalies.bar_anomaly_scores(Inputs(spark, folder).distinct_bars())
