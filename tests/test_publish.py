"""Tests for publishing warehouse tables and views to the SQL catalog."""

import os

import pytest

from tests.support.building import bar, get_data_file_mtimes, create_df
from tests.support.comparing import assert_same_table, collect_tuples
from tickloom import schemas
from tickloom.jobs.publish import Databases, publish_catalog, summarize_catalog
from tickloom.plans.inputs import Inputs
from tickloom.sources.warehouse import Warehouse


def test_persistent_views_match_staging_models_in_any_time_zone(
    spark, warehouse, awkward
):
    inputs = Inputs(spark, awkward)
    warehouse.append_raw(inputs.raw_tables())
    publish_catalog(warehouse, Databases("odd_raw", "odd_clean", "odd_mart"))
    reader_session = spark.newSession()
    reader_session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    for name in ("bars", "markets", "candles"):
        expected = getattr(inputs, f"staged_{name}")().toArrow()
        assert_same_table(
            reader_session.table(f"odd_clean.{name}").drop("part_hour"), expected
        )


def test_views_reflect_raw_table_appends_and_republishing_changes_no_data(
    spark, tmp_path
):
    warehouse = Warehouse(spark, os.path.relpath(tmp_path))
    databases = Databases.prefixed("relative")
    publish_catalog(warehouse, databases)
    new_bars = [bar("10:00"), bar("11:00", symbol="Bitcoin")]
    warehouse.bars.append(create_df(spark, schemas.BARS, new_bars))
    summary_df = summarize_catalog(spark.newSession(), databases)
    assert summary_df.count() == 8
    assert collect_tuples(summary_df.filter("row_count > 0"), *summary_df.columns) == [
        ("raw", "bars", "table", 2, 2),
        ("staging", "bars", "view", 2, 1),
    ]
    mtimes_before = get_data_file_mtimes(warehouse.root)
    publish_catalog(warehouse, databases)
    assert get_data_file_mtimes(warehouse.root) == mtimes_before
    assert spark.table("relative_staging.bars").count() == 2


def test_rejects_invalid_database_names():
    with pytest.raises(ValueError, match="plain names"):
        Databases.prefixed("x; DROP")
