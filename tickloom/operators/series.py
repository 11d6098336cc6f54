"""Exact window computations over series that are too large for one task.

`Window.partitionBy("symbol")` sends a coin's whole history to one task, and the data is skewed: the
busiest coin can hold a third of all rows. A `Series` is split into consecutive blocks instead.
Windows run per block, after each block is padded with a few overlap rows: either the boundary rows
of neighbouring blocks, or one row that aggregates all preceding blocks. Only those few rows per
block are ever shuffled to a single partition per key.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    asc,
    col,
    collect_set,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    unix_micros,
)

from tickloom.functions.numbers import floor_divide
from tickloom.functions.times import DAY, HOUR, period_number
from tickloom.session import materialize

BLOCK_ROWS_SETTING = "spark.tickloom.series.blockRows"
DEFAULT_BLOCK_ROWS = 100_000

BLOCK_COLUMN = "_block"
_POSITION_COLUMN = "_place"
_OVERLAP_COLUMN = "_lent"

WindowColumns = Callable[[WindowSpec], Mapping[str, Column]]


def get_max_block_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows of one key to process together in one task."""
    return int(spark.conf.get(BLOCK_ROWS_SETTING, str(DEFAULT_BLOCK_ROWS)))


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over all preceding rows of a series and, if `inclusive`, the current row.

    `aggregate` must be able to merge its own partial results, as sum, product, min and max can.
    `value` is shuffled as an extra column, unless it is the name of an existing column.
    Aggregates that are computed together must not name the same existing column.
    """

    aggregate: Callable[[str], Column]
    value: Column | str
    inclusive: bool = True


@dataclass(frozen=True)
class Series:
    """Rows in ascending `order` per key, split into blocks. Build with `by_time` or `by_sort`."""

    rows: DataFrame
    keys: Sequence[str]
    order: str

    @classmethod
    def by_time(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        time_col: str,
        block_width: timedelta = DAY,
    ) -> "Series":
        """Split by time, without a shuffle. For one row per key and time step, such as bars."""
        return cls(
            df.withColumn(BLOCK_COLUMN, period_number(time_col, block_width)),
            keys,
            time_col,
        )

    @classmethod
    def by_sort(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
    ) -> "Series":
        """Split a distributed sort into blocks of bounded size, regardless of skew.

        Range partitioning samples `df` before the shuffle, so materialize it first if its last step
        is expensive. The result is materialized, because re-sorting could move block boundaries.
        """
        sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
            *keys, *order_by
        )
        indexed_df = materialize(
            sorted_df.withColumn(_POSITION_COLUMN, monotonically_increasing_id())
        )
        block_id = floor_divide(
            col(_POSITION_COLUMN), get_max_block_rows(df.sparkSession)
        )
        return cls(
            indexed_df.withColumn(BLOCK_COLUMN, block_id), keys, _POSITION_COLUMN
        )

    def with_neighbours(
        self,
        window_columns: WindowColumns,
        before: int = 0,
        after: int = 0,
        keep_block: bool = False,
    ) -> DataFrame:
        """Add `window_columns` that read at most `before` preceding and `after` following rows.

        `keep_block` retains `BLOCK_COLUMN`, so later steps per key and block need no shuffle.
        """
        ascending = asc(self.order)
        descending = desc(self.order)
        overlap_dfs = []
        if before:
            overlap_dfs.append(self._edge_rows(before, ascending, descending))
        if after:
            overlap_dfs.append(self._edge_rows(after, descending, ascending))
        result_df = self._evaluate(self.rows, overlap_dfs, window_columns)
        return result_df if keep_block else result_df.drop(BLOCK_COLUMN)

    def with_running(self, **specs: RunningAggregate) -> DataFrame:
        """Add running aggregates over each key's whole series."""
        values = {name: spec.value for name, spec in specs.items()}
        derived_cols = {
            name: value for name, value in values.items() if isinstance(value, Column)
        }
        input_cols = {
            name: name if name in derived_cols else value
            for name, value in values.items()
        }
        aggregates = {
            name: spec.aggregate(input_cols[name]) for name, spec in specs.items()
        }
        df = self.rows.withColumns(derived_cols)
        block_totals_df = df.groupBy(*self.keys, BLOCK_COLUMN).agg(
            *(aggregates[name].alias(input_cols[name]) for name in specs)
        )
        preceding_window = _cumulative_window(
            Window.partitionBy(*self.keys).orderBy(BLOCK_COLUMN), inclusive=False
        )
        # These rows get a null in the order column, so they sort first in their blocks.
        block_offsets_df = block_totals_df.withColumns(
            {
                input_cols[name]: aggregates[name].over(preceding_window)
                for name in specs
            }
        )

        def build_running_columns(window: WindowSpec) -> dict[str, Column]:
            return {
                name: aggregates[name].over(_cumulative_window(window, spec.inclusive))
                for name, spec in specs.items()
            }

        return self._evaluate(df, [block_offsets_df], build_running_columns).drop(
            BLOCK_COLUMN
        )

    def with_position(self, name: str = "position") -> DataFrame:
        """Add a 1-based row number per key."""
        return self.with_running(**{name: RunningAggregate(F.sum, lit(1))})

    def _edge_rows(
        self, overlap_size: int, sort_order: Column, reverse_order: Column
    ) -> DataFrame:
        """Replicate each row to every other block that starts within `overlap_size` rows of it."""
        boundary_rank = row_number().over(
            Window.partitionBy(*self.keys, BLOCK_COLUMN).orderBy(reverse_order)
        )
        boundary_df = self.rows.withColumn("_depth", boundary_rank).filter(
            col("_depth") <= overlap_size
        )
        # A block shorter than the overlap is kept whole, so counting boundary rows gives exact offsets.
        lookahead_window = (
            Window.partitionBy(*self.keys)
            .orderBy(sort_order)
            .rowsBetween(1, overlap_size)
        )
        target_blocks = array_remove(
            collect_set(BLOCK_COLUMN).over(lookahead_window), col(BLOCK_COLUMN)
        )
        replicated_df = boundary_df.withColumn("_reached", target_blocks).withColumn(
            BLOCK_COLUMN, explode("_reached")
        )
        return replicated_df.drop("_depth", "_reached")

    def _evaluate(
        self, df: DataFrame, overlap_dfs: list[DataFrame], window_columns: WindowColumns
    ) -> DataFrame:
        df = df.withColumn(_OVERLAP_COLUMN, lit(False))
        for overlap_df in overlap_dfs:
            df = df.unionByName(
                overlap_df.withColumn(_OVERLAP_COLUMN, lit(True)),
                allowMissingColumns=True,
            )
        return _apply_window_per_block(df, self.keys, col(self.order), window_columns)


def with_lookback_window(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    lookback: timedelta,
    window_columns: WindowColumns,
) -> DataFrame:
    """Add `window_columns` over a trailing time range of at most `lookback`, in a single shuffle.

    The window is ordered by `time_col` in microseconds, for use with `rangeBetween`. Rows near the
    end of a block are replicated to the next one; blocks are wide enough to limit this overlap to a
    quarter of the rows.
    """
    block_width = max(HOUR, 4 * lookback)
    source_block = period_number(time_col, block_width)
    target_blocks = sequence(
        source_block, period_number(col(time_col) + lookback, block_width)
    )
    replicated_df = df.withColumn(BLOCK_COLUMN, explode(target_blocks)).withColumn(
        _OVERLAP_COLUMN, col(BLOCK_COLUMN) != source_block
    )
    return _apply_window_per_block(
        replicated_df, keys, unix_micros(time_col), window_columns
    ).drop(BLOCK_COLUMN)


def _apply_window_per_block(
    df: DataFrame, keys: Sequence[str], order_by: Column, window_columns: WindowColumns
) -> DataFrame:
    window = Window.partitionBy(*keys, BLOCK_COLUMN).orderBy(order_by)
    return (
        df.withColumns(dict(window_columns(window)))
        .filter(~col(_OVERLAP_COLUMN))
        .drop(_POSITION_COLUMN, _OVERLAP_COLUMN)
    )


def _cumulative_window(window: WindowSpec, inclusive: bool) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
