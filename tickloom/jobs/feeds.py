"""Run the streaming and batch pipelines together, from the raw feeds to the volatility mart."""

from pyspark.sql import DataFrame

from tickloom.jobs.ingest import ingest_candles
from tickloom.jobs.refresh import Refresh, refresh_volatility_mart
from tickloom.session import run_concurrently
from tickloom.sources.warehouse import Warehouse
from tickloom.streaming.lane import StreamLane


def run_volatility_pipeline(
    warehouse: Warehouse,
    streaming_pipeline: StreamLane,
    candle_responses: DataFrame,
    coins: DataFrame,
    refresh_options: Refresh = Refresh(),
) -> None:
    """Ingest pending data from both feeds, then refresh the mart from the raw tables."""
    run_concurrently(
        warehouse.spark,
        streaming_pipeline.drain,
        lambda: ingest_candles(warehouse, candle_responses, coins, refresh_options.now),
    )
    refresh_volatility_mart(warehouse, warehouse.raw_tables(coins), refresh_options)
