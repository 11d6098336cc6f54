"""Statistical aggregates that handle constant input without rounding errors or exceptions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    covar_pop,
    sqrt,
    stddev_pop,
    try_divide,
    when,
)


def is_non_constant(column: str) -> Column:
    """Check whether a group has multiple distinct values; near-zero variance is inconclusive."""
    return F.min(column) < F.max(column)


def population_stddev(column: str) -> Column:
    """Return the population standard deviation, which is exactly 0 for constant input."""
    return when(is_non_constant(column), stddev_pop(column)).otherwise(0.0)


def correlation(left: str, right: str) -> Column:
    """Return the Pearson correlation, or null if either column is constant."""
    stddev_product = stddev_pop(left) * stddev_pop(right)
    return when(
        is_non_constant(left) & is_non_constant(right),
        try_divide(covar_pop(left, right), stddev_product),
    )


def root_mean_square(column: str) -> Column:
    """Return the root mean square, ignoring nulls."""
    return sqrt(avg(col(column) * col(column)))
