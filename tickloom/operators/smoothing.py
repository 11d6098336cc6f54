"""Exponentially decaying sums over a series, computed per block.

The recurrence `sum = decay * previous sum + value` is linear. Each block can therefore be summed
from zero, then corrected by adding the carry-over from preceding blocks, decayed once per row.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    first,
    lag,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    transform,
    when,
    zeroifnull,
)

from tickloom.functions.numbers import floor_divide
from tickloom.operators.series import BLOCK_COLUMN, Series

# Within a chunk, values are scaled by decay ** -step; this caps that factor's base-10 exponent.
_MAX_SCALE_DIGITS = 150
# Values that would overflow when scaled are divided by an exact power of two and summed separately.
_RESCALE_THRESHOLD = 1e140
_RESCALE_FACTOR = 2.0**560
# A weight below 10 ** -_UNDERFLOW_DIGITS underflows to exactly zero as a double.
_UNDERFLOW_DIGITS = 324


def decaying_sums(
    series: Series, decays: Mapping[str, float], seed: Column | float = 0.0
) -> DataFrame:
    """Replace each column named in `decays` with its exponentially decaying sum over the series.

    Each key's sum is initialized to the `seed` of its first row. Every decay must be strictly
    between 0 and 1, and the keys and summed columns must not be null.
    """
    chunk_size = _rows_to_decay(min(decays.values()), _MAX_SCALE_DIGITS)
    chunk_keys = [*series.keys, BLOCK_COLUMN, "_chunk"]
    row_index = (
        row_number().over(
            Window.partitionBy(*series.keys, BLOCK_COLUMN).orderBy(series.order)
        )
        - 1
    )
    chunked_df = series.rows.withColumn("_index", row_index).withColumns(
        {
            "_chunk": floor_divide(col("_index"), chunk_size),
            "_step": col("_index") % chunk_size + 1,
        }
    )

    step = col("_step")
    running_window = (
        Window.partitionBy(*chunk_keys)
        .orderBy(step)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    def sum_within_chunk(value: Column, decay: float) -> Column:
        def sum_with_decay(term: Column) -> Column:
            scaled_sum = F.sum(term * F.pow(decay, 1 - step)).over(running_window)
            return zeroifnull(scaled_sum * F.pow(decay, step - 1))

        needs_rescaling = F.abs(value) > _RESCALE_THRESHOLD
        large_value_sum = (
            sum_with_decay(when(needs_rescaling, value / _RESCALE_FACTOR))
            * _RESCALE_FACTOR
        )
        return sum_with_decay(when(~needs_rescaling, value)) + large_value_sum

    partial_sums_df = chunked_df.withColumns(
        {name: sum_within_chunk(col(name), decay) for name, decay in decays.items()}
    )

    chunk_summary_df = partial_sums_df.groupBy(*chunk_keys).agg(
        F.max(step).alias("length"),
        min_by(lit(seed), step).alias("seed"),
        lit(list(decays.values())).alias("decays"),
        array(*(max_by(name, step) for name in decays)).alias("endings"),
    )
    initial_sums_df = initial_block_sums(
        chunk_summary_df, series.keys, [BLOCK_COLUMN, "_chunk"], max(decays.values())
    )

    corrected_sums = {
        name: col(name) + col("openings")[i] * F.pow(decay, step)
        for i, (name, decay) in enumerate(decays.items())
    }
    temp_cols = [BLOCK_COLUMN, "_index", "_chunk", "_step", "openings"]
    return (
        partial_sums_df.join(initial_sums_df, chunk_keys, "left")
        .withColumns(corrected_sums)
        .drop(*temp_cols)
    )


def initial_block_sums(
    blocks: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    slowest_decay: float,
) -> DataFrame:
    """Return the initial decaying sums for each block of a series, in the array column `openings`.

    `blocks` has one row per block, with its `length`, an array of `decays`, the `endings` (its
    final sums when started from zero), and the `seed` (the initial value for a key's first block).
    """
    key_window = Window.partitionBy(*keys).orderBy(*order_by)
    end, length = col("end"), col("length")
    offsets_df = blocks.withColumns(
        {"end": F.sum(length).over(key_window), "seed": first("seed").over(key_window)}
    )
    lookback_rows = _rows_to_decay(slowest_decay, _UNDERFLOW_DIGITS)
    lookback_window = (
        Window.partitionBy(*keys).orderBy(end).rangeBetween(-lookback_rows, 0)
    )
    lookback_df = offsets_df.withColumn(
        "recent", collect_list(struct(end, "endings")).over(lookback_window)
    ).withColumn("earlier", coalesce(lag("recent").over(key_window), array()))

    def compute_initial_sum(decay: Column, index: Column) -> Column:
        def add_block(acc: Column, block: Column) -> Column:
            return acc + block["endings"][index] * F.pow(
                decay, end - length - block["end"]
            )

        return aggregate("earlier", col("seed") * F.pow(decay, end - length), add_block)

    return lookback_df.select(
        *keys, *order_by, transform("decays", compute_initial_sum).alias("openings")
    )


def _rows_to_decay(decay: float, digits: int) -> int:
    return math.ceil(digits / -math.log10(decay))
