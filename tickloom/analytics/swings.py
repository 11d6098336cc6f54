"""Detect each coin's swing highs and lows (ZigZag pivots), confirmed by a price reversal.

Detection is a sequential, stateful scan. To parallelize it, each day is summarized by a small
subset of its prices (the `outline` column) that produces the same end state as the full day.
Scanning only the summaries gives each day's initial state, so all days can then run in parallel.
"""

from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    inline,
    sort_array,
    struct,
    timestamp_micros,
    to_date,
    transform,
    unix_micros,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tickloom.operators.series import Series
from tickloom.session import materialize, repartition_for_parallelism

_STATE_SCHEMA = (
    "last_kind: string, high: double, high_at: long, low: double, low_at: long"
)
_SWINGS_SCHEMA = "array<struct<kind: string, turned_at: long, price_usd: double, confirmed_at: long>>"


@dataclass
class _SwingState:
    """Scan state: the last pivot's kind and the candidate high and low for the next pivot."""

    last_kind: str | None = None
    high: float = 0.0
    high_at: int = 0
    low: float = inf
    low_at: int = 0

    def advance(
        self, times: Iterable[int], prices: Iterable[float], threshold: float
    ) -> list:
        """Update the state; return confirmed pivots as (kind, turned_at, price, confirmed_at)."""
        down_factor = 1 - threshold
        up_factor = 1 + threshold
        pivots = []
        for timestamp, price in zip(times, prices):
            if self.last_kind != "peak" and price <= down_factor * self.high:
                pivots.append(("peak", self.high_at, self.high, timestamp))
                self.last_kind, self.low = "peak", inf
            elif self.last_kind != "trough" and price >= up_factor * self.low:
                pivots.append(("trough", self.low_at, self.low, timestamp))
                self.last_kind, self.high = "trough", 0.0
            if price > self.high:
                self.high, self.high_at = price, timestamp
            if price < self.low:
                self.low, self.low_at = price, timestamp
        return pivots


def detect_price_swings(prices: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Return each coin's alternating peaks and troughs, numbered from 1.

    A pivot is confirmed once the price reverses from it by at least the fraction `threshold`.
    """
    daily_prices = summarize_daily_prices(prices, threshold)
    swings_type = to_arrow_type(DataType.fromDDL(_SWINGS_SCHEMA))

    @arrow_udf(_SWINGS_SCHEMA)
    def find_pivots(
        states: pa.Array, time_lists: pa.Array, price_lists: pa.Array
    ) -> pa.Array:
        daily_inputs = zip(
            states.to_pylist(), _iter_lists(time_lists), _iter_lists(price_lists)
        )
        daily_pivots = [
            _SwingState(**state).advance(*series, threshold)
            for state, *series in daily_inputs
        ]
        return pa.array(daily_pivots, swings_type)

    with_start_state = daily_prices.join(
        _compute_day_start_states(daily_prices, threshold), ["symbol", "day"]
    )
    pivots = with_start_state.select(
        "symbol", inline(find_pivots("state", "times", "prices"))
    )
    timestamp_cols = {
        name: timestamp_micros(name) for name in ("turned_at", "confirmed_at")
    }
    swings = materialize(pivots.withColumns(timestamp_cols))
    numbered = Series.by_time(swings, ["symbol"], "confirmed_at").with_position(
        "swing_no"
    )
    return numbered.select(
        "symbol", "swing_no", "kind", "turned_at", "price_usd", "confirmed_at"
    )


def summarize_daily_prices(prices: DataFrame, threshold: float) -> DataFrame:
    """Collect time-ordered `times`, `prices` and summary indices (`outline`) per symbol and day."""

    @arrow_udf("array<int>")
    def compute_summary_indices(price_lists: pa.Array) -> pa.Array:
        indices = [
            _find_summary_indices(day_prices.values.to_numpy(), threshold)
            for day_prices in price_lists
        ]
        return pa.array(indices, pa.list_(pa.int32()))

    time = unix_micros("event_timestamp")
    point = struct(time.alias("times"), col("price_usd").alias("prices"))
    points = prices.select(
        "symbol", to_date("event_timestamp").alias("day"), point.alias("point")
    )
    per_day = repartition_for_parallelism(points, "symbol", "day").groupBy(
        "symbol", "day"
    )
    daily_prices = per_day.agg(sort_array(collect_list("point")).alias("path"))
    daily_prices = daily_prices.select("symbol", "day", "path.times", "path.prices")
    return materialize(
        daily_prices.withColumn("outline", compute_summary_indices("prices"))
    )


def _find_summary_indices(prices: np.ndarray, threshold: float) -> Sequence[int]:
    """Return indices of a subset of `prices` giving an equivalent end state for any start state."""
    running_lows = np.minimum.accumulate(prices)
    low_indices = np.searchsorted(-running_lows, -running_lows)
    # The anchor is the first price with the running low at least `threshold` below it. Regardless
    # of the start state, that price becomes the high, so a fresh scan from there behaves the same.
    if len(anchors := np.flatnonzero(running_lows <= (1 - threshold) * prices)):
        anchor, state = anchors[0], _SwingState("trough")
        pivots = state.advance(
            range(anchor, len(prices)), prices[anchor:].tolist(), threshold
        )
        candidate_index = state.high_at if state.last_kind == "trough" else state.low_at
        pivot_indices = [
            low_indices[anchor],
            *(index for _, index, _, _ in pivots),
            candidate_index,
        ]
        rebounds = np.flatnonzero(
            prices[pivot_indices[:-1]] <= (1 - threshold) * prices[pivot_indices[1:]]
        )
        return pivot_indices[rebounds[-1] :]
    # Without an anchor, only the extremes and the rare rises that barely confirm a trough matter.
    rise_indices = np.flatnonzero(prices >= (1 + threshold) * running_lows)
    _, first_occurrences = np.unique(
        [prices[rise_indices], running_lows[rise_indices]], axis=1, return_index=True
    )
    return sorted(
        {
            prices.argmin(),
            prices.argmax(),
            *rise_indices[first_occurrences],
            *low_indices[rise_indices],
        }
    )


def _compute_day_start_states(daily_prices: DataFrame, threshold: float) -> DataFrame:
    """Compute each coin's scan `state` at the start of each day."""
    schema = DataType.fromDDL(f"symbol string, day date, state struct<{_STATE_SCHEMA}>")
    state_type = to_arrow_type(schema["state"].dataType)

    def propagate_state(history: pa.Table) -> pa.Table:
        history = history.sort_by("day")
        state = _SwingState()
        start_states = []
        for series in zip(
            _iter_lists(history["times"]), _iter_lists(history["prices"])
        ):
            start_states.append(asdict(state))
            state.advance(*series, threshold)
        state_array = pa.array(start_states, state_type)
        return history.select(["symbol", "day"]).append_column("state", state_array)

    summaries = daily_prices.select(
        "symbol",
        "day",
        transform("outline", lambda index: col("times")[index]).alias("times"),
        transform("outline", lambda index: col("prices")[index]).alias("prices"),
    )
    return summaries.groupBy("symbol").applyInArrow(propagate_state, schema)


def _iter_lists(column: pa.Array | pa.ChunkedArray) -> Iterable[list]:
    return (values.tolist() for values in column.to_numpy(zero_copy_only=False))
