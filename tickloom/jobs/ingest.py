"""Daily batch ingestion: landed responses -> daily lake partitions -> raw market/candle tables."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial, reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
)

from tickloom.functions.times import as_utc_or_now
from tickloom.operators.lookup import lookup_join
from tickloom.operators.responses import (
    explode_candle_elements,
    build_candle_rows,
    build_market_rows,
)
from tickloom.session import materialize, run_concurrently
from tickloom.sources.lakes import DailyLake, parse_snapshot_date
from tickloom.sources.storage import Table
from tickloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

LOAD_KEY = ["symbol", "snapshot_date"]

# Single placeholder for all invalid snapshot_date values in a list of days.
_UNDATED = "(undated)"


class NoCandlesError(RuntimeError):
    """No candle passed validation, which suggests a provider issue rather than one bad coin."""


@dataclass(frozen=True)
class LoadResult:
    """The candidate rows, appended rows and final table row count of a load."""

    candidates: DataFrame
    appended: DataFrame
    table_rows: int


def ingest_markets(
    warehouse: Warehouse,
    responses: DataFrame,
    coins: DataFrame,
    now: datetime | None = None,
    skip_loaded: bool = True,
) -> LoadResult:
    """Write market listings for any number of days to the lake and load the raw table."""
    markets = materialize(build_market_rows(responses, coins, as_utc_or_now(now)))
    return write_and_load(
        markets, warehouse.market_lake, warehouse.markets, skip_loaded
    )


def ingest_candles(
    warehouse: Warehouse,
    responses: DataFrame,
    coins: DataFrame,
    now: datetime | None = None,
    skip_loaded: bool = True,
) -> LoadResult:
    """Load candles for any number of days into the lake and raw table, quarantining rejects."""
    elements = materialize(explode_candle_elements(responses))
    candles = build_candle_rows(elements, coins, as_utc_or_now(now))

    def load_valid_candles() -> LoadResult:
        if elements.filter(col("reason").isNull()).isEmpty():
            raise NoCandlesError("No candle survived in any response")
        return write_and_load(
            candles, warehouse.candle_lake, warehouse.candles, skip_loaded
        )

    def quarantine_rejected_candles() -> None:
        warehouse.rejected_candles.append_missing(
            elements.filter(col("reason").isNotNull())
        )

    return run_concurrently(
        warehouse.spark, load_valid_candles, quarantine_rejected_candles
    )[0]


def write_and_load(
    df: DataFrame, lake: DailyLake, table: Table, skip_loaded: bool
) -> LoadResult:
    """Overwrite the lake partitions for the days in `df`, then append them to the table.

    With `skip_loaded`, (symbol, snapshot_date) keys already in the table are skipped. Rows with an
    invalid snapshot_date have no lake partition and are written directly to the table.
    """
    days = _collect_snapshot_days(df)
    check_existing = skip_loaded and not table.is_empty()
    if check_existing and table.partition_by:
        _resume_partial_load(lake.read(days), table)
    lake.replace_days(df)
    new_rows = lake.read(days).unionByName(df.filter(parse_snapshot_date().isNull()))
    if check_existing:
        loaded_keys = _filter_by_days(table.read(), days).select(LOAD_KEY).distinct()
        new_rows = materialize(
            lookup_join(new_rows, loaded_keys, LOAD_KEY, "left_anti")
        )
    if not (check_existing and new_rows.isEmpty()):
        table.append(new_rows, keep_together=LOAD_KEY)
    row_count = table.read().count()
    log.info("%s now holds %d rows", table.path, row_count)
    return LoadResult(df, new_rows, row_count)


def overwrite_day_partitions(lake: DailyLake, df: DataFrame) -> DataFrame:
    """Overwrite the lake partitions for the days in `df`, without loading them into a table.

    Returns row and symbol counts for every day in the lake, with a `state` of `replaced`, `added`
    or `kept`.
    """
    df = materialize(df)
    existing_days = lake.partitions()
    incoming_days = lake.partitions_of(df)
    lake.replace_days(df)
    day = col("snapshot_date")
    write_state = when(day.isin(existing_days), "replaced").otherwise("added")
    state = when(day.isin(incoming_days), write_state).otherwise("kept")
    by_day = lake.read().groupBy(day)
    counts = by_day.agg(
        count("*").alias("row_count"), count_distinct("symbol").alias("symbols")
    )
    return counts.withColumns({"state": state, "snapshot_date": parse_snapshot_date()})


def run_daily_ingest(
    warehouse: Warehouse,
    market_responses: DataFrame,
    candle_responses: DataFrame,
    coins: DataFrame,
    days: Sequence[str] | None = None,
    now: datetime | None = None,
    skip_loaded: bool = True,
) -> DataFrame:
    """Ingest markets and candles concurrently for the given snapshot days (default: all landed).

    Returns one row per branch and day with candidate, appended and table row counts, and a status
    that is `failed` if the day produced no rows. A failed branch or day does not stop the others.
    """

    def run_branch(
        name: str,
        ingest_fn: Callable[..., LoadResult],
        responses: DataFrame,
        table: Table,
    ):
        load_fn = partial(
            ingest_fn, warehouse, coins=coins, now=now, skip_loaded=skip_loaded
        )
        target_days = _collect_snapshot_days(responses) if days is None else list(days)
        results = _load_with_bisection(load_fn, responses, target_days)
        days_df = warehouse.spark.tvf.explode(lit(target_days).cast("array<string>"))
        requested = responses if days is None else days_df.toDF("snapshot_date")
        return _build_load_report(
            name, requested, results, _filter_by_days(table.read(), target_days)
        )

    market_report, candle_report = run_concurrently(
        warehouse.spark,
        partial(
            run_branch, "markets", ingest_markets, market_responses, warehouse.markets
        ),
        partial(
            run_branch, "candles", ingest_candles, candle_responses, warehouse.candles
        ),
    )
    return market_report.unionByName(candle_report)


def _resume_partial_load(lake_df: DataFrame, table: Table) -> None:
    """Append the missing rows for each symbol and day left incomplete by an interrupted load.

    These keys would otherwise be skipped as already loaded. The lake still has that load's rows,
    with the same `ingested_at` timestamp.
    """
    if partitions := table.partitions_of(lake_df):
        join_keys = [*LOAD_KEY, "ingested_at"]
        loaded_keys = table.read(partitions).select(join_keys).distinct()
        table.append_missing(
            materialize(lookup_join(lake_df, loaded_keys, join_keys)), join_keys
        )


def _collect_snapshot_days(df: DataFrame) -> list[str]:
    """Collect distinct snapshot days. Invalid dates map to `_UNDATED` to bound the result size."""
    day = coalesce(parse_snapshot_date().cast("string"), lit(_UNDATED))
    return sorted(value for (value,) in df.select(day).distinct().collect())


def _filter_by_days(df: DataFrame, days: list[str]) -> DataFrame:
    is_selected = col("snapshot_date").isin(days)
    return df.filter(
        is_selected | parse_snapshot_date().isNull()
        if _UNDATED in days
        else is_selected
    )


def _load_with_bisection(
    load_fn: Callable[[DataFrame], LoadResult], responses: DataFrame, days: list[str]
) -> list[LoadResult]:
    """Load all days in one batch. On a Spark error, bisect and retry to isolate failing days."""
    if not days:
        return []
    try:
        return [load_fn(_filter_by_days(responses, days))]
    except NoCandlesError:
        log.error("No candle survived for %s", ", ".join(days))
        return []
    except (PySparkException, Py4JJavaError):
        log.exception("Could not ingest %s", ", ".join(days))
    if len(days) == 1:
        return []
    mid = len(days) // 2
    halves = (days[:mid], days[mid:])
    return [
        result
        for half in halves
        for result in _load_with_bisection(load_fn, responses, half)
    ]


def _build_load_report(
    branch: str, requested: DataFrame, results: list[LoadResult], table_df: DataFrame
) -> DataFrame:
    """Return row counts and load status for each snapshot_date in `requested`."""
    dfs_by_metric = {
        "asked": [requested],
        "candidate_rows": [result.candidates for result in results],
        "appended_rows": [result.appended for result in results],
        "table_rows": [table_df],
    }
    tagged_dfs = [
        df.select("snapshot_date", lit(metric).alias("kind"))
        for metric, dfs in dfs_by_metric.items()
        for df in dfs
    ]
    by_day = reduce(DataFrame.unionByName, tagged_dfs).groupBy("snapshot_date")
    counts = by_day.agg(
        *(count_if(col("kind") == metric).alias(metric) for metric in dfs_by_metric)
    )
    counts = counts.filter(col("asked") > 0).drop("asked")
    status = when(col("candidate_rows") > 0, "ok").otherwise("failed")
    return materialize(
        counts.select(lit(branch).alias("branch"), "*", status.alias("status"))
    )
