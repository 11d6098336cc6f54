"""Helpers for collecting and comparing query results."""

import math
from collections.abc import Mapping

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tickloom.plans.sql import load_statement
from tickloom.sources.dataset import TABLE_SCHEMAS

# Ties may round either way, so rounded columns can differ by one in the last decimal place.
_PRICE_COLUMNS = (
    "avg_price",
    "min_price",
    "max_price",
    "price_stddev",
    "open_price",
    "close_price",
)
BAR_TOLERANCES = dict.fromkeys(_PRICE_COLUMNS, 1.01e-6)
CANDLE_TOLERANCES = {
    **dict.fromkeys(("candle_range", "candle_change", "avg_candle_range"), 1.01e-6),
    **dict.fromkeys(("candle_change_pct", "avg_candle_change_pct"), 1.01e-4),
}
MART_TOLERANCES = {
    **CANDLE_TOLERANCES,
    "hourly_range_pct": 1.01e-4,
    "composite_volatility_score": 2.01e-4,
}


def collect_records(result: DataFrame | pa.Table, *order_by: str) -> list[dict]:
    """Collect rows as dictionaries with UTC timestamps, sorted by the `order_by` columns."""
    table = _to_arrow(result)
    if order_by:
        table = table.sort_by([(name, "ascending") for name in order_by])
    return table.to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the selected columns as tuples in ascending order."""
    return [
        tuple(row.values()) for row in collect_records(df.select(*columns), *columns)
    ]


def run_sql(dataset_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in a dataset directory."""
    connection = duckdb.connect()
    connection.execute("SET timezone = 'UTC'")
    for table in TABLE_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{dataset_dir}/{table}.parquet'"
        )
    return connection.sql(sql).to_arrow_table()


def run_named_sql(dataset_dir: str, name: str) -> pa.Table:
    """Run one of the library's named SQL statements in DuckDB."""
    return run_sql(dataset_dir, load_statement(name))


def assert_same_table(
    actual: DataFrame | pa.Table,
    expected: pa.Table,
    tolerances: Mapping[str, float] = {},
) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    table = _to_arrow(actual)
    assert table.schema.names == expected.schema.names
    assert table.schema.types == expected.schema.types
    assert_same_rows(table.to_pylist(), expected.to_pylist(), tolerances)


def assert_same_rows(
    actual: list[dict], expected: list[dict], tolerances: Mapping[str, float] = {}
) -> None:
    """Assert that rows match, ignoring order.

    Doubles must agree to nine significant digits or within the column's absolute tolerance.
    """
    assert len(actual) == len(expected)

    def sort_key(row: dict) -> list:
        values = sorted(
            row.items(),
            key=lambda item: (isinstance(item[1], float), item[0] in tolerances),
        )
        return [
            f"{value + 0:.8e}" if isinstance(value, float) else str(value)
            for _, value in values
        ]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert actual_row.keys() == expected_row.keys()
        mismatched_columns = [
            name
            for name in actual_row
            if not _is_close(
                actual_row[name], expected_row[name], tolerances.get(name, 1e-9)
            )
        ]
        assert (
            not mismatched_columns
        ), f"{mismatched_columns} differ:\n{actual_row}\n{expected_row}"


def _to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _is_close(actual, expected, tolerance: float) -> bool:
    if not (isinstance(actual, float) and isinstance(expected, float)):
        return actual == expected
    both_nan = math.isnan(actual) and math.isnan(expected)
    return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=tolerance)
