"""Compare block-partitioned series operations with the equivalent standard window functions."""

from datetime import timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, median, unix_micros

from tests.support.building import at, create_df
from tests.support.comparing import assert_same_rows, collect_records
from tickloom.functions.times import HOUR
from tickloom.operators.asof import asof_join
from tickloom.operators.medians import exact_median
from tickloom.operators.series import (
    BLOCK_COLUMN,
    RunningAggregate,
    Series,
    with_lookback_window,
)

POINTS_SCHEMA = "key string, time timestamp, value double"


@st.composite
def scattered_points(draw):
    """Generate points at whole hours around the epoch to cover negative and positive block IDs."""
    key_hour_pairs = st.tuples(st.sampled_from("ab"), st.integers(-150, 150))
    values = st.none() | st.integers(-5, 5).map(float)
    values_by_key_hour = draw(
        st.dictionaries(key_hour_pairs, values, min_size=25, max_size=60)
    )
    epoch = at("1970-01-01T00:00")
    return [
        (key, epoch + hours * HOUR, value)
        for (key, hours), value in values_by_key_hour.items()
    ]


points = scattered_points()

parametrize_partitioning = pytest.mark.parametrize(
    "cut",
    [
        lambda df: Series.by_time(df, ["key"], "time"),
        lambda df: Series.by_sort(df, ["key"], ["time"]),
    ],
    ids=["by time", "by sort"],
)


@parametrize_partitioning
@given(points)
def test_neighbours_are_found_across_blocks(spark, cut, rows):
    def build_columns(window):
        return {"nearby": collect_list("time").over(window.rowsBetween(-9, 2))}

    df = create_df(spark, POINTS_SCHEMA, rows)
    result_df = cut(df).with_neighbours(build_columns, before=9, after=2)
    key_window = Window.partitionBy("key").orderBy("time")
    assert_same_rows(
        collect_records(result_df),
        collect_records(df.withColumns(build_columns(key_window))),
    )


@parametrize_partitioning
@given(points)
def test_running_aggregates_accumulate_across_blocks(spark, cut, rows):
    df = create_df(spark, POINTS_SCHEMA, rows)
    result_df = cut(df).with_running(
        total=RunningAggregate(F.sum, col("value")),
        peak=RunningAggregate(F.max, col("value"), inclusive=False),
    )
    key_window = Window.partitionBy("key").orderBy("time")
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = df.withColumns(
        {
            "total": F.sum("value").over(key_window),
            "peak": F.max("value").over(preceding_window),
        }
    )
    assert_same_rows(collect_records(result_df), collect_records(expected_df))


@given(points)
def test_running_sum_by_column_name_preserves_source_column(spark, rows):
    df = create_df(spark, POINTS_SCHEMA, rows)
    result_df = Series.by_time(df, ["key"], "time").with_running(
        total=RunningAggregate(F.sum, "value", inclusive=False),
        peak=RunningAggregate(F.max, col("value")),
    )
    key_window = Window.partitionBy("key").orderBy("time")
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = df.withColumns(
        {
            "total": F.sum("value").over(preceding_window),
            "peak": F.max("value").over(key_window),
        }
    )
    assert_same_rows(collect_records(result_df), collect_records(expected_df))


@given(points)
def test_lookback_window_spans_block_boundaries(spark, rows):
    def build_columns(window):
        return {"total": F.sum("value").over(window.rangeBetween(-6 * 3600 * 10**6, 0))}

    df = create_df(spark, POINTS_SCHEMA, rows)
    expected_df = df.withColumns(
        build_columns(Window.partitionBy("key").orderBy(unix_micros("time")))
    )
    result_df = with_lookback_window(df, ["key"], "time", 6 * HOUR, build_columns)
    assert_same_rows(collect_records(result_df), collect_records(expected_df))


@pytest.mark.parametrize(
    ("max_age", "block"), [(None, None), (None, 3 * HOUR), (5 * HOUR, None)]
)
@given(points, points)
def test_asof_join_finds_latest_match(spark, max_age, block, left_rows, right_rows):
    def find_latest_match(key, time):
        min_time = time - (max_age or timedelta(days=999))
        candidates = [
            (ts, value)
            for right_key, ts, value in right_rows
            if right_key == key and min_time <= ts <= time
        ]
        return max(candidates, default=(None, None))

    left_df = create_df(spark, POINTS_SCHEMA, left_rows * 2)
    right_df = create_df(spark, POINTS_SCHEMA, right_rows)
    right_df = right_df.toDF("key", "known", "fact")
    result_df = asof_join(left_df, right_df, ["key"], "time", "known", max_age, block)
    expected = [
        dict(zip(result_df.columns, (*row, *find_latest_match(*row[:2]))))
        for row in left_rows * 2
    ]
    assert_same_rows(collect_records(result_df), expected)


@given(points)
def test_exact_median_matches_builtin_median(spark, rows):
    df = create_df(spark, POINTS_SCHEMA, rows)
    expected_df = df.dropna().groupBy("key").agg(median("value").alias("median"))
    assert_same_rows(
        collect_records(exact_median(df, ["key"], "value", "median")),
        collect_records(expected_df),
    )


def test_sorted_blocks_stay_small_when_all_rows_share_key_and_timestamp(spark):
    df = spark.range(500).withColumns({"key": lit("hot"), "time": lit(at("10:00"))})
    series = Series.by_sort(df, ["key"], ["time", "id"])
    assert series.rows.groupBy(BLOCK_COLUMN).count().agg(F.max("count")).first()[0] <= 7
    assert series.with_position().filter("position <> id + 1").isEmpty()
