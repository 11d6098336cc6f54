"""A GARCH(1, 1) model per coin, fitted by a grid search parallelized over coins and days.

With v the mean squared return, the conditional variance of return i is v + alpha * s(i), where s
is the sum of (squared return - v) over earlier returns, exponentially decayed by beta. Given its
initial s, each day's contribution to the likelihood can be computed independently.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    greatest,
    lit,
    max_by,
    min_by,
    sequence,
    sort_array,
    sqrt,
    struct,
    to_date,
    transform,
)

from tickloom.operators.lookup import broadcast_if_small
from tickloom.operators.smoothing import initial_block_sums
from tickloom.session import materialize, repartition_for_parallelism

MAX_PERSISTENCE = 0.999

# Grid steps in hundredths: a coarse search of the full range, then a fine search around each
# coin's best parameters.
_COARSE_STEP = 5
_FINE_STEP = 1

_DAY_FIT_SCHEMA = "symbol string, day date, alpha double, beta double, log_likelihood double, variance double"


def garch_volatility(returns: DataFrame, min_returns: int = 50) -> DataFrame:
    """Fit alpha and beta for each coin and forecast its next-minute volatility in percent."""
    return_pct = 100 * col("log_return")
    timestamped_square = struct(
        "event_timestamp", (return_pct * return_pct).alias("square")
    )
    dated_returns = repartition_for_parallelism(
        returns.withColumn("day", to_date("event_timestamp")), "symbol", "day"
    )
    daily_squares = materialize(
        dated_returns.groupBy("symbol", "day").agg(
            sort_array(collect_list(timestamped_square))["square"].alias("squares"),
            count("*").alias("length"),
            F.sum(return_pct * return_pct).alias("total"),
        )
    )
    coin_stats = daily_squares.groupBy("symbol").agg(
        F.sum("length").alias("return_count"),
        (F.sum("total") / F.sum("length")).alias("mean_square"),
    )
    eligible_coins = coin_stats.where(
        (col("return_count") >= min_returns) & (col("mean_square") > 0)
    )

    coarse_grid = _parameter_grid(lit(0), lit(99), _COARSE_STEP)
    coarse_fits = _run_grid_search(
        daily_squares, eligible_coins, coarse_grid, coarse_grid
    )
    return _run_grid_search(
        daily_squares,
        coarse_fits,
        _fine_grid_around("alpha"),
        _fine_grid_around("beta"),
    )


def _parameter_grid(start: Column, stop: Column, step: int) -> Column:
    return transform(
        sequence(start, stop, lit(step)), lambda hundredths: hundredths / 100
    )


def _fine_grid_around(param_col: str) -> Column:
    centre = F.round(100 * col(param_col)).cast("int")
    radius = _COARSE_STEP - _FINE_STEP
    return _parameter_grid(
        greatest(centre - radius, lit(0)), centre + radius, _FINE_STEP
    )


def _run_grid_search(
    daily_squares: DataFrame, coins: DataFrame, alphas: Column, betas: Column
) -> DataFrame:
    """Return each coin's maximum-likelihood fit among the valid pairs of `alphas` and `betas`."""

    def decayed_sum_from_zero(beta: Column) -> Column:
        return aggregate(
            "squares",
            lit(0.0),
            lambda acc, square: beta * acc + square - col("mean_square"),
        )

    coins = broadcast_if_small(coins)
    candidates = daily_squares.join(coins, "symbol").withColumns(
        {"alphas": alphas, "betas": betas}
    )
    blocks = candidates.withColumns(
        {
            "seed": lit(0.0),
            "decays": col("betas"),
            "endings": transform("betas", decayed_sum_from_zero),
        }
    )
    initial_sums = initial_block_sums(
        blocks, ["symbol"], ["day"], slowest_decay=MAX_PERSISTENCE
    )
    fit_inputs = repartition_for_parallelism(candidates, "symbol", "day").join(
        initial_sums, ["symbol", "day"], "left"
    )
    daily_fits = fit_inputs.mapInPandas(_fit_days, _DAY_FIT_SCHEMA)

    fits = daily_fits.groupBy("symbol", "alpha", "beta").agg(
        F.sum("log_likelihood").alias("log_likelihood"),
        sqrt(max_by("variance", "day")).alias("next_vol_pct"),
    )
    fit = struct("alpha", "beta", "log_likelihood", "next_vol_pct")
    best_fit_expr = min_by(fit, struct(-col("log_likelihood"), "alpha", "beta"))
    best_fits = fits.groupBy("symbol").agg(best_fit_expr.alias("fit"))
    return coins.join(best_fits, "symbol").select(
        "symbol", "return_count", "mean_square", "fit.*"
    )


def _fit_days(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        fits = [_fit_day(day) for day in frame.itertuples()]
        keys = frame.loc[
            frame.index.repeat([len(fit["alpha"]) for fit in fits]), ["symbol", "day"]
        ]
        columns = {
            name: np.concatenate([fit[name] for fit in fits]) for name in fits[0]
        }
        yield keys.assign(**columns)


def _fit_day(day) -> dict[str, np.ndarray]:
    """Compute one day's log-likelihood and final variance for each valid (alpha, beta) pair."""
    excess_squares = np.tile(day.squares - day.mean_square, (len(day.betas), 1))
    decayed_sums = np.column_stack([day.openings, excess_squares])
    # Prefix scan: doubling the stride computes all decayed sums in O(log n) vectorized steps.
    stride = 1
    while stride < decayed_sums.shape[1]:
        decayed_sums[:, stride:] += (
            day.betas[:, None] ** stride * decayed_sums[:, :-stride]
        )
        stride *= 2

    alpha_idx, beta_idx = np.nonzero(
        np.add.outer(day.alphas, day.betas) <= MAX_PERSISTENCE
    )
    variances = day.mean_square + day.alphas[alpha_idx, None] * decayed_sums[beta_idx]
    conditional_variances = variances[:, :-1]
    return {
        "alpha": day.alphas[alpha_idx],
        "beta": day.betas[beta_idx],
        "log_likelihood": -0.5
        * (np.log(conditional_variances) + day.squares / conditional_variances).sum(
            axis=1
        ),
        "variance": variances[:, -1].copy(),
    }
