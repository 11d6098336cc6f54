"""Compare query results with their equivalent plain SQL statements."""

from datetime import datetime, timedelta, timezone

import pytest

from tests.support.building import at
from tests.support.comparing import (
    BAR_TOLERANCES,
    CANDLE_TOLERANCES,
    MART_TOLERANCES,
    assert_same_table,
    run_named_sql,
)
from tickloom.plans.sql import list_statement_names

TOLERANCES = {
    "stream_minute_bars": BAR_TOLERANCES,
    "trades_to_bar_table": BAR_TOLERANCES,
    "event_time_bars": BAR_TOLERANCES,
    "merge_replayed_bars": BAR_TOLERANCES,
    "stage_candles": CANDLE_TOLERANCES,
    "candle_table": CANDLE_TOLERANCES,
    "daily_candle_metrics": CANDLE_TOLERANCES,
    "build_volatility_mart": MART_TOLERANCES,
    "volatility_mart_by_spelling": MART_TOLERANCES,
    "volatility_ranking": MART_TOLERANCES,
    "dashboard_refresh_run": {"value": MART_TOLERANCES["composite_volatility_score"]},
    "raw_feeds_to_volatility": {
        **MART_TOLERANCES,
        **dict.fromkeys(
            ["avg_price_stddev", "hourly_avg_price", "hourly_low", "hourly_high"],
            1.01e-6,
        ),
        "hourly_range": 2.01e-6,
    },
}
FETCHED_ROWS = {
    "ingest_markets": "fetched_markets",
    "ingest_candles": "fetched_candles",
}

pytestmark = pytest.mark.parametrize("source", ["sample", "awkward"])


@pytest.mark.parametrize("name", FETCHED_ROWS)
def test_ingest_stores_fetched_rows_with_ingestion_timestamp(
    request, result_of, source, name
):
    table = result_of(name, source)
    expected = run_named_sql(request.getfixturevalue(source), FETCHED_ROWS[name])
    assert_same_table(table.drop_columns("ingested_at"), expected)
    (ingested_at,) = set(table["ingested_at"].to_pylist())
    assert (
        timedelta(0)
        <= datetime.now(timezone.utc) - at(ingested_at)
        < timedelta(hours=1)
    )
