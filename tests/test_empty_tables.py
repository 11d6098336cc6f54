"""Test every query against an empty dataset."""

import pytest

from tickloom.jobs.ingest import NoCandlesError
from tickloom.plans.catalog import discover_queries

REQUIRES_CANDLES = ("ingest_candles", "raw_feeds_to_volatility")
FIXED_ROW_COUNTS = {
    "check_staged_bars": 14,
    "check_staged_markets": 11,
    "check_staged_candles": 14,
    "check_price_mart": 9,
    "check_volatility_mart": 14,
    "warehouse_refresh_run": 5,
}

pytestmark = pytest.mark.parametrize("source", ["empty"])


@pytest.mark.parametrize("name", sorted(discover_queries().keys() - REQUIRES_CANDLES))
def test_empty_input_returns_expected_row_count(result_of, source, name):
    assert result_of(name, source).num_rows == FIXED_ROW_COUNTS.get(name, 0)


@pytest.mark.parametrize("name", REQUIRES_CANDLES)
def test_candle_ingestion_raises_on_empty_input(result_of, source, name):
    with pytest.raises(NoCandlesError):
        result_of(name, source)
