"""Tests for warehouse tables, data lake storage and the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from tests.support.building import at, bar, get_data_file_mtimes, create_df
from tests.support.comparing import collect_tuples
from tickloom import schemas
from tickloom.session import run_concurrently, make_scratch_path, get_checkpoint_dir


def test_missing_table_reads_as_empty(warehouse):
    assert warehouse.bars.is_empty()
    assert warehouse.bars.newest_hour() is None
    assert warehouse.bars.read().columns == schemas.STORED_BARS.names
    assert warehouse.bars.read().isEmpty()


def test_rows_are_partitioned_by_hour_and_clustered_by_symbol(spark, warehouse):
    rows = [
        bar("10:30", symbol="c"),
        bar("10:59", symbol="a"),
        bar("10:00", symbol="b"),
        bar("11:00"),
    ]
    warehouse.bars.append(create_df(spark, schemas.BARS, rows))
    assert warehouse.bars.partitions() == ["2026-04-15-10", "2026-04-15-11"]
    assert warehouse.bars.newest_hour() == at("11:00")
    first_file = Path(
        warehouse.bars.path, min(get_data_file_mtimes(warehouse.bars.path))
    )
    assert pq.ParquetFile(first_file).read()["symbol"].to_pylist() == ["a", "b", "c"]


@pytest.mark.parametrize("column", ["symbol", "price_usd", "event_timestamp"])
def test_null_in_required_column_fails_entire_write(spark, warehouse, column):
    df = create_df(spark, schemas.BARS, [bar("10:00"), bar("11:00") | {column: None}])
    with pytest.raises(Exception, match=f"Required column {column}"):
        warehouse.bars.append(df)
    assert warehouse.bars.read().isEmpty()


def test_append_missing_completes_partial_load_and_preserves_duplicates(
    spark, warehouse
):
    rows = [bar("10:00"), bar("10:00"), bar("11:00", avg_price=None)]
    warehouse.bars.append(create_df(spark, schemas.BARS, rows[:1]))
    for _ in range(2):
        warehouse.bars.append_missing(create_df(spark, schemas.BARS, rows))
    assert collect_tuples(warehouse.bars.read(), "event_timestamp") == [
        (at("10:00"),)
    ] * 2 + [(at("11:00"),)]


def test_reads_only_existing_partitions_by_exact_name(spark, warehouse):
    rows = [
        {"symbol": "A", "snapshot_date": day} for day in ("2026-04-14", "2026-04-15")
    ]
    lake = warehouse.market_lake
    lake.replace_days(create_df(spark, schemas.MARKETS, rows))
    unknown_partitions = [
        "2026-04-16",
        "2026",
        "2026-04",
        "2026-04-*",
        "2026-04-15/..",
        "",
    ]
    assert lake.read(unknown_partitions).isEmpty()
    assert collect_tuples(
        lake.read(["2026-04-15"] * 2 + unknown_partitions), "snapshot_date"
    ) == [("2026-04-15",)]


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = make_scratch_path(spark, "job")
    second_path = make_scratch_path(spark, "job")
    assert first_path != second_path
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert first_path.startswith(checkpoint_dir)


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_failed_step_does_not_cancel_concurrent_steps(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
