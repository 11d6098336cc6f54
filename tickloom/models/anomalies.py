"""Per-coin anomaly detection on bar returns, price ranges and tick counts."""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    hypot,
    least,
    lit,
    log1p,
    percentile_approx,
    signum,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tickloom.operators.bars import BAR_KEY
from tickloom.operators.canonical import with_returns
from tickloom.operators.lookup import lookup_join
from tickloom.session import materialize

# Standard deviations between the 10th and 90th percentiles of a normal distribution.
_INTERDECILE_RANGE_STDDEVS = 2.563
# Lower bound on each signal's spread, for coins whose metrics are constant.
_MIN_SPREAD = 0.01
# Correlations are estimated from clipped z-scores, then shrunk to keep the matrix invertible.
_SCORE_CAP = 3.0
_SHRINKAGE = 0.9

_SIGNALS = ("return", "range", "ticks")


def bar_anomaly_scores(
    bars: DataFrame, threshold: float = 5.0, min_bars: int = 30
) -> DataFrame:
    """Score every distinct bar by its robust Mahalanobis distance from its coin's typical bar.

    Each signal is standardized by its median and interdecile range, so outliers do not inflate
    the baseline. Correlations also expose unusual combinations, such as a large return on very
    few ticks. A missing signal gets a z-score of 0, and coins with fewer than `min_bars` bars
    get a null score. `main_signal` names the signal with the largest absolute z-score.
    """
    metrics = {
        "return_pct": 100 * col("log_return"),
        "range_pct": 100 * (col("max_price") - col("min_price")) / col("price_usd"),
        "record_count": col("record_count"),
    }
    metrics_df = materialize(
        with_returns(bars).withColumns(metrics).select(*BAR_KEY, *metrics)
    )
    # Sqrt and log transforms make the signals roughly normal. An inverted range stays negative.
    signals = metrics_df.withColumns(
        {
            "return": sqrt(F.abs("return_pct")),
            "range": signum("range_pct") * sqrt(F.abs("range_pct")),
            "ticks": log1p(
                when(col("record_count") < 0, 0).otherwise(col("record_count"))
            ),
        }
    )
    z_scores = lookup_join(
        signals, materialize(_compute_deciles(signals, min_bars)), ["symbol"]
    ).withColumns(
        {name: _robust_z_score(col(name), col(f"{name}_deciles")) for name in _SIGNALS}
    )

    main_signal = greatest(
        *(
            struct(F.abs(name).alias("size"), lit(name).alias("name"))
            for name in _SIGNALS
        )
    )
    scored_df = lookup_join(
        z_scores, _compute_correlations(z_scores), ["symbol"]
    ).select(
        *metrics_df.columns,
        when(col("profiled"), _mahalanobis_distance()).alias("anomaly_score"),
        when(col("profiled"), main_signal["name"]).alias("main_signal"),
    )
    return scored_df.withColumn("is_anomaly", zeroifnull("anomaly_score") > threshold)


def _compute_deciles(signals: DataFrame, min_bars: int) -> DataFrame:
    return signals.groupBy("symbol").agg(
        (count("*") >= min_bars).alias("profiled"),
        *(
            percentile_approx(name, [0.1, 0.5, 0.9]).alias(f"{name}_deciles")
            for name in _SIGNALS
        ),
    )


def _robust_z_score(value: Column, deciles: Column) -> Column:
    spread = (deciles[2] - deciles[0]) / _INTERDECILE_RANGE_STDDEVS
    return zeroifnull((value - deciles[1]) / greatest(spread, lit(_MIN_SPREAD)))


def _compute_correlations(z_scores: DataFrame) -> DataFrame:
    clipped_df = z_scores.withColumns(
        {
            name: greatest(least(name, lit(_SCORE_CAP)), lit(-_SCORE_CAP))
            for name in _SIGNALS
        }
    )

    def correlation(x: Column, y: Column) -> Column:
        norm_product = sqrt(F.sum(x * x) * F.sum(y * y))
        return _SHRINKAGE * zeroifnull(try_divide(F.sum(x * y), norm_product))

    return clipped_df.groupBy("symbol").agg(
        *(
            correlation(col(a), col(b)).alias(f"{a}_{b}")
            for a, b in combinations(_SIGNALS, 2)
        )
    )


def _mahalanobis_distance() -> Column:
    """Return the Euclidean norm of the three z-scores after Cholesky whitening."""
    whitened_return = col("return")
    range_residual_std = sqrt(1 - col("return_range") ** 2)
    whitened_range = (
        col("range") - col("return_range") * whitened_return
    ) / range_residual_std
    range_coef = (
        col("range_ticks") - col("return_range") * col("return_ticks")
    ) / range_residual_std
    ticks_residual_std = sqrt(1 - col("return_ticks") ** 2 - range_coef**2)
    whitened_ticks = (
        col("ticks")
        - col("return_ticks") * whitened_return
        - range_coef * whitened_range
    ) / ticks_residual_std
    return hypot(hypot(whitened_return, whitened_range), whitened_ticks)
