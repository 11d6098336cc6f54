"""Shared inputs for the built-in queries."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import canonical, marts, staging
from tickloom.operators.ticks import parse_valid_ticks
from tickloom.operators.trades import parse_valid_trades
from tickloom.session import make_scratch_path
from tickloom.sources.dataset import Dataset
from tickloom.sources.warehouse import RawTables, Warehouse


class Inputs(Dataset):
    """Accessors for a dataset's raw, staged, canonical and mart tables."""

    def coins(self) -> DataFrame:
        return self.read("coins")

    def raw_tables(self) -> RawTables:
        table_names = ("minute_bars", "market_snapshots", "ohlc_candles", "coins")
        return RawTables(*map(self.read, table_names))

    def trades(self, table_name: str = "trade_messages") -> DataFrame:
        return parse_valid_trades(self.read(table_name), self.read("coin_pairs"))

    def ticks(self) -> DataFrame:
        return parse_valid_ticks(self.read("tick_messages"))

    def tick_stream(self) -> DataFrame:
        return parse_valid_ticks(self.stream("tick_messages"))

    def staged_bars(self) -> DataFrame:
        return staging.stage_bars(self.read("minute_bars"))

    def staged_markets(self) -> DataFrame:
        return staging.stage_markets(self.read("market_snapshots"))

    def staged_candles(self) -> DataFrame:
        return staging.stage_candles(self.read("ohlc_candles"))

    def distinct_bars(self) -> DataFrame:
        return canonical.distinct_bars(self.staged_bars())

    def prices(self) -> DataFrame:
        return canonical.minute_prices(self.staged_bars())

    def returns(self) -> DataFrame:
        return canonical.minute_returns(self.prices())

    def distinct_candles(self) -> DataFrame:
        return canonical.distinct_candles(self.staged_candles(), self.coins())

    def daily_snapshots(self) -> DataFrame:
        return canonical.daily_snapshots(self.staged_markets(), self.coins())

    def latest_snapshots(self) -> DataFrame:
        return canonical.latest_snapshots(self.staged_markets(), self.coins())

    def market_context(self) -> DataFrame:
        return marts.market_context(self.staged_markets(), self.coins())

    def price_mart(self) -> DataFrame:
        return marts.price_mart(self.staged_bars(), self.staged_markets(), self.coins())

    def volatility_mart(self) -> DataFrame:
        return marts.volatility_mart(
            self.staged_bars(), self.staged_candles(), self.coins()
        )


def create_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse at a scratch path under the shared folder."""
    return Warehouse(spark, make_scratch_path(spark, "warehouse"))
