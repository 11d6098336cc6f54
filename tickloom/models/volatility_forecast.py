"""Next-hour volatility forecasts for each coin."""

import math
from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    percentile_approx,
    struct,
    timestamp_diff,
    when,
    zeroifnull,
)

from tickloom.functions.statistics import root_mean_square
from tickloom.functions.times import DAY, HOUR, as_utc, floor_time
from tickloom.operators.medians import exact_median
from tickloom.operators.series import RunningAggregate, Series
from tickloom.session import materialize

# Added to volatility (in percent) to avoid log(0) for hours with no price movement.
_VOLATILITY_EPSILON = 0.001
# One bad tick can inflate an hour's volatility a thousandfold. The volatility the model learns
# from is capped at this multiple of the upper quartile of the hour's absolute returns.
_MAX_QUARTILES = 2
# Time constant, in hours, for decaying the last observed deviation across a gap in the data.
_DECAY_HOURS = 4
_HISTORY_BLOCK = 60 * DAY


def forecast_hourly_volatility(
    returns: DataFrame, train_until: datetime, min_returns: int = 3
) -> DataFrame:
    """Train on the hours before `train_until` and return forecasts and actuals for the rest.

    The model is linear in log volatility. It starts from the coin's historical mean, or the
    market's for a new coin, and learns how much of the latest coin and market deviations from
    their means persists. The baseline forecast is the median volatility of the training hours.
    """
    samples = materialize(_build_samples(returns, min_returns))
    is_training = col("window_hour") < lit(as_utc(train_until))
    (median,) = exact_median(
        samples.filter(is_training), [], "actual_vol_pct", "median"
    ).first()
    baseline = median or 0.0

    features = materialize(
        _with_features(samples, first_level=math.log(baseline + _VOLATILITY_EPSILON))
    )
    holdout = features.filter(~is_training)
    if median is None:
        scored = holdout.withColumn("prediction", lit(0.0))
    else:
        assembler = VectorAssembler(
            inputCols=["coin_surprise", "market_surprise"], outputCol="x"
        )
        regression = LinearRegression(
            featuresCol="x", labelCol="deviation", regParam=0.01
        )
        model = Pipeline(stages=[assembler, regression]).fit(
            features.filter(is_training)
        )
        scored = model.transform(holdout)

    predicted = greatest(
        exp(col("usual") + col("prediction")) - _VOLATILITY_EPSILON, lit(0.0)
    )
    return scored.select(
        "symbol",
        "window_hour",
        "actual_vol_pct",
        predicted.alias("predicted_vol_pct"),
        lit(baseline).alias("baseline_vol_pct"),
    )


def _build_samples(returns: DataFrame, min_returns: int) -> DataFrame:
    """Compute the actual volatility and the capped log volatility (`level`) per coin and hour."""
    volatility = 100 * root_mean_square("log_return")
    upper_quartile = 100 * percentile_approx(F.abs("log_return"), 0.75)
    capped_volatility = least(volatility, _MAX_QUARTILES * upper_quartile)
    hourly_groups = returns.groupBy(
        "symbol", floor_time("event_timestamp", HOUR).alias("window_hour")
    )
    return hourly_groups.agg(
        when(count("*") >= min_returns, volatility).alias("actual_vol_pct"),
        log(capped_volatility + _VOLATILITY_EPSILON).alias("level"),
    ).dropna()


def _with_features(samples: DataFrame, first_level: float) -> DataFrame:
    market_levels = samples.groupBy("window_hour").agg(avg("level").alias("level"))
    joined = _with_history_features(samples, ["symbol"], "coin").join(
        _with_history_features(market_levels, [], "market").drop("level"), "window_hour"
    )
    historical_mean = coalesce("coin_usual", "market_usual", lit(first_level))
    return joined.withColumns(
        {"usual": historical_mean, "deviation": col("level") - historical_mean}
    )


def _with_history_features(
    levels: DataFrame, keys: list[str], prefix: str
) -> DataFrame:
    """Add the mean of all prior levels and the previous level's decayed deviation from it."""
    history = Series.by_time(levels, keys, "window_hour", _HISTORY_BLOCK).with_running(
        total=RunningAggregate(F.sum, col("level"), inclusive=False),
        hours=RunningAggregate(F.sum, lit(1), inclusive=False),
        last=RunningAggregate(F.max, struct("window_hour", "level"), inclusive=False),
    )
    historical_mean = col("total") / col("hours")
    gap_hours = timestamp_diff("HOUR", "last.window_hour", "window_hour") - 1
    decayed_deviation = (col("last.level") - historical_mean) * exp(
        -gap_hours / _DECAY_HOURS
    )
    return history.select(
        *levels.columns,
        historical_mean.alias(f"{prefix}_usual"),
        zeroifnull(decayed_deviation).alias(f"{prefix}_surprise"),
    )
