"""The dominant common factor in coin returns: the top eigenvector of their correlation matrix.

The matrix is never materialized. A matrix-vector product takes two joins with the returns, so each
iteration is linear in the input size. The vectors stay in a DataFrame with one row per coin; only
their inner products are collected to the driver. The solver is LOBPCG (Knyazev, 2001), which finds
the optimal linear combination of the current estimate, its residual and the previous direction.
"""

from collections.abc import Sequence
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_append, col, count, lit, sqrt

from tickloom.session import materialize


def market_factor_loadings(
    returns: DataFrame, tolerance: float = 5e-7, max_iter: int = 500
) -> DataFrame:
    """Compute each coin's factor loading and the factor's explained variance ratio.

    `returns` comes from `analytics.comovement.normalize_period_returns`. The loadings have unit
    norm and a non-negative sum; their residual norm is at most `tolerance` times the eigenvalue.
    """
    by_symbol, by_period = (
        returns.repartition(key).persist() for key in ("symbol", "period")
    )
    try:
        return _top_eigenvector(by_symbol, by_period, tolerance, max_iter)
    finally:
        by_symbol.unpersist()
        by_period.unpersist()


def _top_eigenvector(
    by_symbol: DataFrame, by_period: DataFrame, tolerance: float, max_iter: int
) -> DataFrame:
    # Near-equal weights are a good initial guess; jitter avoids starting on another eigenvector.
    initial_guess = 1 + F.hash("symbol") / 2**32
    empty_array = array().cast("array<double>")
    coins = by_symbol.select("symbol").distinct()
    state = coins.withColumns(
        {"probe": initial_guess, "vectors": empty_array, "images": empty_array}
    )
    if coins.isEmpty():
        return coins.withColumns({"loading": lit(0.0), "explained_share": lit(0.0)})

    for iteration in range(max_iter):
        state = materialize(_extend_subspace(state, by_symbol, by_period))
        products = _inner_products(state, size=min(iteration + 1, 3))
        eigenvalue, weights = _maximize_rayleigh_quotient(
            products["vectors"], products["mixed"]
        )
        residual = _linear_combination(
            "images", weights
        ) - eigenvalue * _linear_combination("vectors", weights)
        (residual_norm,) = state.agg(sqrt(F.sum(residual**2))).first()
        if residual_norm <= tolerance * eigenvalue:
            sign = 1 if weights @ products["sums"] >= 0 else -1
            return state.select(
                "symbol",
                _linear_combination("vectors", sign * weights).alias("loading"),
                lit(eigenvalue / int(products["coins"])).alias("explained_share"),
            )
        basis_weights = [weights, [0.0, *weights[1:]]] if iteration else [weights]
        state = state.select(
            "symbol",
            residual.alias("probe"),
            array(
                *(_linear_combination("vectors", coefs) for coefs in basis_weights)
            ).alias("vectors"),
            array(
                *(_linear_combination("images", coefs) for coefs in basis_weights)
            ).alias("images"),
        )
    raise RuntimeError(f"The market factor did not settle within {max_iter} steps")


def _extend_subspace(
    state: DataFrame, by_symbol: DataFrame, by_period: DataFrame
) -> DataFrame:
    """Append `probe` to `vectors`, and its product with the correlation matrix to `images`."""
    normalized_return = col("move")
    period_groups = by_symbol.join(state, "symbol").groupBy("period")
    portfolio_returns = period_groups.agg(
        F.sum(normalized_return * col("probe")).alias("portfolio_move")
    )
    symbol_groups = by_period.join(portfolio_returns, "period").groupBy("symbol")
    matvec_df = symbol_groups.agg(
        F.sum(normalized_return * col("portfolio_move")).alias("image")
    )
    return state.join(matvec_df, "symbol").select(
        "symbol",
        array_append("vectors", col("probe")).alias("vectors"),
        array_append("images", col("image")).alias("images"),
    )


def _inner_products(state: DataFrame, size: int) -> dict[str, np.ndarray]:
    def dot_products(vector: Column, array_col: str) -> Column:
        return array(*(F.sum(vector * col(array_col)[j]) for j in range(size)))

    def gram_matrix(left: str, right: str) -> Column:
        return array(*(dot_products(col(left)[i], right) for i in range(size)))

    totals = state.agg(
        gram_matrix("vectors", "vectors").alias("vectors"),
        gram_matrix("vectors", "images").alias("mixed"),
        dot_products(lit(1.0), "vectors").alias("sums"),
        count("*").alias("coins"),
    )
    return {name: np.array(value) for name, value in totals.first().asDict().items()}


def _maximize_rayleigh_quotient(
    gram: np.ndarray, projected_matrix: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the subspace's maximum Rayleigh quotient and the weights of its unit-norm maximizer."""
    norms = np.sqrt(np.maximum(np.diag(gram), np.finfo(float).tiny))
    gram_eigvals, gram_eigvecs = np.linalg.eigh(gram / np.outer(norms, norms))
    is_independent = gram_eigvals > 1e-8
    basis = (
        gram_eigvecs[:, is_independent]
        / np.sqrt(gram_eigvals[is_independent])
        / norms[:, None]
    )
    eigvals, eigvecs = np.linalg.eigh(basis.T @ projected_matrix @ basis)
    return float(eigvals[-1]), basis @ eigvecs[:, -1]


def _linear_combination(array_col: str, weights: Sequence[float]) -> Column:
    return reduce(
        add, (float(weight) * col(array_col)[i] for i, weight in enumerate(weights))
    )
