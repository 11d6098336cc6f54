"""Discovery of the built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickloom.plans import (
    coin_analytics,
    daily_lane,
    data_quality,
    feed_analytics,
    learning,
    market_analytics,
    panels,
    stream_lane,
    transformation,
    upkeep,
)

_QUERY_MODULES = (
    stream_lane,
    daily_lane,
    transformation,
    upkeep,
    panels,
    data_quality,
    coin_analytics,
    market_analytics,
    feed_analytics,
    learning,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in inspect.getmembers(module, inspect.isfunction)
        if member.__module__ == module.__name__ and not name.startswith("_")
    }
