"""Publish a warehouse to the Spark SQL catalog as raw, staging and mart databases.

The databases share the lifetime of the session catalog, so configure a metastore to use them across
applications. Persistent views must be defined in SQL, so `operators.staging` is duplicated here.
"""

from dataclasses import astuple, dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickloom import schemas
from tickloom.functions.market import (
    BEARISH,
    BULLISH,
    CAP_TIER_THRESHOLDS,
    LOWEST_CAP_TIER,
)
from tickloom.functions.numbers import PERCENT_DECIMALS, PRICE_DECIMALS
from tickloom.functions.times import DATE_PATTERN, TIMESTAMP_PATTERN
from tickloom.session import configure
from tickloom.sources.folders import qualify_path
from tickloom.sources.storage import HOUR_PARTITION, Table
from tickloom.sources.warehouse import Warehouse

RELATIONS = {
    "raw": ("bars", "markets", "candles"),
    "staging": ("bars", "markets", "candles"),
    "mart": ("prices", "volatility"),
}


@dataclass(frozen=True)
class Databases:
    """The names of a warehouse's three databases."""

    raw: str
    staging: str
    mart: str

    def __post_init__(self):
        names = set(astuple(self))
        if len(names) < 3 or not all(
            name.isascii() and name.isidentifier() for name in names
        ):
            raise ValueError(
                f"Databases need three different plain names, not {astuple(self)}"
            )

    @classmethod
    def prefixed(cls, prefix: str) -> "Databases":
        """Build the names `<prefix>_raw`, `<prefix>_staging` and `<prefix>_mart`."""
        return cls(*(f"{prefix}_{layer}" for layer in RELATIONS))


def publish_catalog(warehouse: Warehouse, databases: Databases) -> None:
    """Register the raw tables, staging views and marts in the catalog without modifying any data.

    Partitions are discovered from each table's directory, so new rows are visible without
    republishing. A session that has already read the table needs `REFRESH TABLE` to see them.
    """
    spark = configure(warehouse.spark.newSession())
    spark.conf.set("spark.sql.hive.manageFilesourcePartitions", "false")
    for layer, name in zip(RELATIONS, astuple(databases)):
        location = qualify_path(spark, f"{warehouse.root}/catalog/{layer}")
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {name} LOCATION :path", {"path": location}
        )
    tables = {
        f"{databases.raw}.bars": warehouse.bars,
        f"{databases.raw}.markets": warehouse.markets,
        f"{databases.raw}.candles": warehouse.candles,
        f"{databases.mart}.prices": warehouse.price_mart,
        f"{databases.mart}.volatility": warehouse.volatility_mart,
    }
    for name, table in tables.items():
        _register_table(spark, name, table)
        warehouse.spark.catalog.refreshTable(name)
    for name, query in _build_staging_view_sql(databases.raw).items():
        spark.sql(f"CREATE OR REPLACE VIEW {databases.staging}.{name} AS {query}")


def summarize_catalog(spark: SparkSession, databases: Databases) -> DataFrame:
    """Query each published relation by name for its type, row count and distinct symbol count."""

    def summarize_relation(layer: str, relation: str) -> DataFrame:
        name = f"{getattr(databases, layer)}.{relation}"
        kind = "view" if spark.catalog.getTable(name).tableType == "VIEW" else "table"
        return spark.sql(
            f"SELECT '{layer}' AS layer, '{relation}' AS relation, '{kind}' AS kind, "
            f"count(*) AS row_count, count(DISTINCT symbol) AS symbols FROM {name}"
        )

    summaries = (
        summarize_relation(layer, relation)
        for layer, names in RELATIONS.items()
        for relation in names
    )
    return reduce(DataFrame.unionByName, summaries)


def _register_table(spark: SparkSession, name: str, table: Table) -> None:
    table.create()
    partition_clause = (
        f"PARTITIONED BY ({', '.join(table.partition_by)})"
        if table.partition_by
        else ""
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({table.stored_schema().toDDL()}) "
        f"USING parquet {partition_clause} LOCATION :path",
        {"path": qualify_path(spark, table.path)},
    )


def _build_staging_view_sql(raw_db: str) -> dict[str, str]:
    tier_cases = (
        f"WHEN market_cap >= {cap}D THEN '{tier}'"
        for tier, cap in CAP_TIER_THRESHOLDS.items()
    )
    return {
        "bars": f"""
            SELECT *, to_date(event_timestamp) AS event_date
            FROM ({_build_cleaning_sql(f"{raw_db}.bars", schemas.BARS, "price_usd", HOUR_PARTITION)})""",
        "markets": f"""
            SELECT *, CASE {" ".join(tier_cases)} ELSE '{LOWEST_CAP_TIER}' END AS market_cap_category
            FROM ({_build_cleaning_sql(f"{raw_db}.markets", schemas.MARKETS, "price_usd")})""",
        "candles": f"""
            SELECT symbol, candle_time, to_date(candle_time) AS candle_date, open, high, low, close,
                round(high - low, {PRICE_DECIMALS}) AS candle_range,
                round(close - open, {PRICE_DECIMALS}) AS candle_change,
                round(try_divide(100 * (close - open), open), {PERCENT_DECIMALS})
                    AS candle_change_pct,
                if(close >= open, '{BULLISH}', '{BEARISH}') AS candle_direction,
                snapshot_date, ingested_at
            FROM ({_build_cleaning_sql(f"{raw_db}.candles", schemas.CANDLES, "close")})""",
    }


def _build_cleaning_sql(
    table: str, schema: StructType, price_col: str, *extra_cols: str
) -> str:
    """Build a query for rows with a non-null symbol and a positive, finite price.

    The query uppercases symbols, replaces non-finite doubles with null and parses dates and times.
    """
    column_exprs = {
        "symbol": "upper(symbol)",
        "snapshot_date": _build_safe_cast_sql("snapshot_date", "DATE", DATE_PATTERN),
        "candle_time": _build_safe_cast_sql(
            "candle_time", "TIMESTAMP", TIMESTAMP_PATTERN
        ),
    }
    for name in schemas.double_columns(schema):
        column_exprs[name] = f"if(abs({name}) < double('inf'), {name}, NULL)"
    names = (*schema.names, *extra_cols)
    select_list = ", ".join(
        f"{column_exprs.get(name, name)} AS {name}" for name in names
    )
    predicate = (
        f"symbol IS NOT NULL AND {price_col} > 0 AND {price_col} < double('inf')"
    )
    return f"SELECT {select_list} FROM {table} WHERE {predicate}"


def _build_safe_cast_sql(column: str, data_type: str, pattern: str) -> str:
    return f"if({column} RLIKE r'{pattern}', try_cast({column} AS {data_type}), NULL)"
