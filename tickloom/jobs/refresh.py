"""Transformation job that creates the staging views, refreshes both marts and runs assertions."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import cache, partial, reduce
from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, count_if, date_trunc, lit

from tickloom.functions.times import HOUR, as_utc_or_now
from tickloom.operators import marts, staging
from tickloom.operators.symbols import SymbolMatch
from tickloom.quality.rules import evaluate_rules
from tickloom.quality.suites import MODEL_RULES
from tickloom.session import materialize, run_concurrently
from tickloom.sources.storage import (
    DAY_PARTITION,
    HourlyTable,
    format_day_partition,
    filter_by_time_range,
)
from tickloom.sources.warehouse import RawTables, Warehouse

# How far back an incremental refresh of each mart looks for new bars.
PRICE_LOOKBACK = 2 * HOUR
VOLATILITY_LOOKBACK = 6 * HOUR

STEPS = ("staging", "price_mart", "volatility_mart", "assertions")
MODELS = tuple(MODEL_RULES)

# Temp views are session-scoped, so a concurrent job could replace one just before it is read.
_VIEW_LOCK = Lock()


@dataclass(frozen=True)
class Refresh:
    """Mart refresh options. Hours with no remaining raw bars (e.g. after expiry) are preserved.

    now: reference time for the lookback window. Defaults to the current time.
    full: rebuild every hour. A missing or empty mart always gets a full refresh.
    catch_up: start no later than the mart's latest hour, to backfill gaps after a long outage.
    whole_hours: truncate the start to the hour. Otherwise the first hour loses its earlier bars.
    match: symbol matching strategy for joining bars to markets and candles.
    """

    now: datetime | None = None
    full: bool = False
    catch_up: bool = True
    whole_hours: bool = True
    match: SymbolMatch = "ticker"

    def start(self, mart: HourlyTable, lookback: timedelta) -> datetime | None:
        """Return the start time of an incremental refresh, or None for a full refresh."""
        latest_hour = None if self.full else mart.newest_hour()
        if latest_hour is None:
            return None
        start = as_utc_or_now(self.now) - lookback
        if self.whole_hours:
            start = start.replace(minute=0, second=0, microsecond=0)
        return min(start, latest_hour) if self.catch_up else start


def staged_bars(bars: DataFrame) -> DataFrame:
    """Register and return the cleaned bars as the temp view `staged_bars`."""
    return _register_temp_view("staged_bars", staging.stage_bars(bars))


def staged_markets(markets: DataFrame) -> DataFrame:
    """Register and return the cleaned market snapshots as the temp view `staged_markets`."""
    return _register_temp_view("staged_markets", staging.stage_markets(markets))


def staged_candles(candles: DataFrame) -> DataFrame:
    """Register and return the cleaned candles as the temp view `staged_candles`."""
    return _register_temp_view("staged_candles", staging.stage_candles(candles))


def refresh_price_mart(
    warehouse: Warehouse, raw: RawTables, refresh: Refresh = Refresh()
) -> datetime | None:
    """Refresh the enriched price mart and return the start time, or None for a full refresh."""
    start = refresh.start(warehouse.price_mart, PRICE_LOOKBACK)
    bars = filter_by_time_range(staging.stage_bars(raw.bars), "event_timestamp", start)
    mart_df = marts.price_mart(
        bars, staging.stage_markets(raw.markets), raw.coins, refresh.match
    )
    warehouse.price_mart.replace_partitions(mart_df)
    return start


def refresh_volatility_mart(
    warehouse: Warehouse, raw: RawTables, refresh: Refresh = Refresh()
) -> datetime | None:
    """Refresh the volatility mart and return the start time, or None for a full refresh."""
    start = refresh.start(warehouse.volatility_mart, VOLATILITY_LOOKBACK)
    bars = filter_by_time_range(staging.stage_bars(raw.bars), "event_timestamp", start)
    mart_df = marts.volatility_mart(
        bars, _filter_candles_since(raw.candles, start), raw.coins, refresh.match
    )
    warehouse.volatility_mart.replace_partitions(mart_df)
    return start


def refresh_marts(
    warehouse: Warehouse, raw: RawTables, refresh: Refresh = Refresh()
) -> DataFrame:
    """Refresh both marts concurrently.

    Returns the row count, bar count and a `rewritten` flag for each mart and stored hour.
    """
    price_start, volatility_start = _refresh_marts_concurrently(warehouse, raw, refresh)

    def summarize_hours(
        name: str, mart: HourlyTable, bar_count: Column, start: datetime | None
    ) -> DataFrame:
        hour = date_trunc("hour", mart.time).alias("mart_hour")
        grouped = mart.read().groupBy(lit(name).alias("mart"), hour)
        rewritten = lit(True) if start is None else col("mart_hour") > start - HOUR
        counts = grouped.agg(
            count("*").alias("row_count"), bar_count.alias("bar_count")
        )
        return counts.withColumn("rewritten", rewritten)

    return summarize_hours(
        "price_mart", warehouse.price_mart, count("*"), price_start
    ).unionByName(
        summarize_hours(
            "volatility_mart",
            warehouse.volatility_mart,
            F.sum("window_count"),
            volatility_start,
        )
    )


def run_steps(
    warehouse: Warehouse,
    raw: RawTables,
    steps: Collection[str] = STEPS,
    refresh: Refresh = Refresh(),
    models: Collection[str] = MODELS,
) -> DataFrame | None:
    """Run the selected steps in `STEPS` order. No step implicitly runs another.

    `staging` registers the three views, and each mart step refreshes only its own mart.
    `assertions` validates the current state of `models`, writes the report to
    `warehouse.assertion_reports` and returns it. Failed assertions do not abort or drop rows.
    """
    if unknown := {*steps} - {*STEPS} | {*models} - {*MODELS}:
        raise ValueError(f"There is no step or model {', '.join(sorted(unknown))}")
    warehouse.create()
    readers = {
        "staged_bars": partial(staging.stage_bars, raw.bars),
        "staged_markets": partial(staging.stage_markets, raw.markets),
        "staged_candles": partial(staging.stage_candles, raw.candles),
        "price_mart": warehouse.price_mart.scan,
        "volatility_mart": warehouse.volatility_mart.scan,
    }
    builders = {
        "price_mart": refresh_price_mart,
        "volatility_mart": refresh_volatility_mart,
    }
    # Loading a mart triggers a file listing, so load each model only once.
    load_model = cache(lambda name: readers[name]())

    def build_mart(name: str) -> None:
        builders[name](warehouse, raw, refresh)
        _register_temp_view(name, load_model(name))

    if "staging" in steps:
        for name in readers.keys() - builders.keys():
            _register_temp_view(name, load_model(name))
    if build_tasks := [partial(build_mart, name) for name in builders if name in steps]:
        run_concurrently(warehouse.spark, *build_tasks)
    if "assertions" not in steps:
        return None
    return _check_models(
        warehouse, {name: load_model(name) for name in models}, raw.coins, refresh.now
    )


def refresh_warehouse(
    warehouse: Warehouse, raw: RawTables, refresh: Refresh = Refresh()
) -> DataFrame:
    """Run all steps, register all five models as views and return one summary row per model."""
    return summarize_assertions(run_steps(warehouse, raw, STEPS, refresh))


def summarize_assertions(report: DataFrame) -> DataFrame:
    """Return each model's row, assertion and failure counts, and whether all assertions passed."""
    return report.groupBy("model", "row_count").agg(
        count("*").alias("assertions"),
        count_if(~col("passed")).alias("failed_assertions"),
        F.sum("failures").alias("failures"),
        bool_and("passed").alias("passed"),
    )


def _check_models(
    warehouse: Warehouse,
    models: Mapping[str, DataFrame],
    coins: DataFrame,
    now: datetime | None,
) -> DataFrame:
    reports = [
        evaluate_rules(df, MODEL_RULES[name](coins)).select(
            lit(name).alias("model"), "*"
        )
        for name, df in models.items()
    ]
    report = reduce(DataFrame.unionByName, reports).withColumn(
        "refreshed_at", lit(as_utc_or_now(now))
    )
    report = materialize(report)
    warehouse.assertion_reports.replace_partitions(report)
    return report


def _filter_candles_since(candles: DataFrame, start: datetime | None) -> DataFrame:
    """Return staged candles from the date of `start` onward, since each hour needs its full day."""
    if start is None:
        return staging.stage_candles(candles)
    if DAY_PARTITION in candles.columns:
        candles = candles.filter(col(DAY_PARTITION) >= format_day_partition(lit(start)))
    return staging.stage_candles(candles).filter(col("candle_date") >= start.date())


def _refresh_marts_concurrently(
    warehouse: Warehouse, raw: RawTables, refresh: Refresh
) -> list[datetime | None]:
    return run_concurrently(
        warehouse.spark,
        partial(refresh_price_mart, warehouse, raw, refresh),
        partial(refresh_volatility_mart, warehouse, raw, refresh),
    )


def _register_temp_view(name: str, df: DataFrame) -> DataFrame:
    with _VIEW_LOCK:
        df.createOrReplaceTempView(name)
        return df.sparkSession.table(name)
