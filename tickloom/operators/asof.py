"""As-of joins, implemented as one time-ordered pass over both sides instead of a range join."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, last, struct, unix_micros, when

from tickloom.functions.times import period_number
from tickloom.operators.series import (
    BLOCK_COLUMN,
    RunningAggregate,
    Series,
    with_lookback_window,
)


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time_col: str,
    right_time_col: str,
    max_age: timedelta | None = None,
    block: timedelta | None = None,
) -> DataFrame:
    """Join each left row to the latest right row with the same key at or before its timestamp.

    The right columns are null if there is no match or the match is more than `max_age` older.
    `right` must have at most one row per key and timestamp, and share no column names with `left`
    other than the join keys. The work is linear in both sides because each row is paired only with
    its match. If every key has a manageable number of rows per time interval, pass that interval
    as `block` to avoid a sort of both sides.
    """
    right_cols = [
        right_time_col,
        *(name for name in right.columns if name not in (*keys, right_time_col)),
    ]
    left_events = left.select(
        *keys, col(left_time_col).alias("_at"), struct("*").alias("_left")
    )
    right_events = right.filter(col(right_time_col).isNotNull()).select(
        *keys, col(right_time_col).alias("_at"), struct(*right_cols).alias("_right")
    )
    events = left_events.unionByName(right_events, allowMissingColumns=True)

    def match_within_max_age(window: WindowSpec) -> dict[str, Column]:
        running_window = window.rangeBetween(Window.unboundedPreceding, 0)
        latest = last("_right", ignorenulls=True).over(running_window)
        return {"_right": when(latest[right_time_col] >= col("_at") - max_age, latest)}

    latest_right = RunningAggregate(F.max, col("_right"))
    if max_age is not None:
        matched = with_lookback_window(
            events, keys, "_at", max_age, match_within_max_age
        )
    elif block is not None:
        # Sort right rows before left rows with the same timestamp.
        sort_key = 2 * unix_micros("_at") + isnotnull("_left").cast("int")
        blocks = events.withColumns(
            {BLOCK_COLUMN: period_number("_at", block), "_turn": sort_key}
        )
        matched = Series(blocks, keys, "_turn").with_running(_right=latest_right)
    else:
        # Nulls sort first, so right rows (null `_left`) come first on ties here too.
        matched = Series.by_sort(events, keys, ["_at", "_left"]).with_running(
            _right=latest_right
        )
    return matched.filter(col("_left").isNotNull()).select("_left.*", "_right.*")
