"""Paths, schemas and partitioning for the warehouse's tables and lakes."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, date_format, lit, pmod, substring_index, xxhash64

from tickloom import schemas
from tickloom.functions.times import parse_iso_time
from tickloom.session import configure, run_concurrently
from tickloom.sources.lakes import BarLake, DailyLake
from tickloom.sources.storage import (
    DAY_PARTITION,
    SYMBOL_KEY,
    HourlyTable,
    Table,
    format_day_partition,
)
from tickloom.sources.topics import FolderTopic

_NUM_BUCKETS = 4


@dataclass(frozen=True)
class RawTables:
    """Source DataFrames for the staging views and marts."""

    bars: DataFrame
    markets: DataFrame
    candles: DataFrame
    coins: DataFrame


class Warehouse:
    """The tables under a root directory, with one subdirectory per layer."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure(spark)
        self.root = root = str(root).rstrip("/")

        self.progress = f"{root}/progress"
        self.tick_topic = FolderTopic(spark, f"{root}/topics/ticks")

        self.bar_lake = BarLake(spark, f"{root}/lake/bars")
        self.market_lake = DailyLake(spark, f"{root}/lake/markets", schemas.MARKETS)
        self.candle_lake = DailyLake(spark, f"{root}/lake/candles", schemas.CANDLES)

        self.bars = HourlyTable(
            spark, f"{root}/raw/bars", schemas.STORED_BARS, cluster_by=SYMBOL_KEY
        )
        self.markets = Table(
            spark, f"{root}/raw/markets", schemas.MARKETS, cluster_by=[SYMBOL_KEY]
        )
        self.candles = Table(
            spark,
            f"{root}/raw/candles",
            schemas.CANDLES,
            partition_by={
                DAY_PARTITION: format_day_partition(parse_iso_time(col("candle_time")))
            },
            cluster_by=[SYMBOL_KEY],
        )

        self.price_mart = HourlyTable(spark, f"{root}/mart/prices", schemas.PRICE_MART)
        self.volatility_mart = HourlyTable(
            spark,
            f"{root}/mart/volatility",
            schemas.VOLATILITY_MART,
            time="window_hour",
        )

        self.compact_bars = HourlyTable(
            spark, f"{root}/curated/bars", schemas.COMPACT_BARS
        )
        self.candle_history = Table(
            spark,
            f"{root}/curated/candles",
            schemas.CANDLE_HISTORY,
            partition_by={DAY_PARTITION: format_day_partition(col("candle_time"))},
            cluster_by=["ticker", "candle_time"],
        )
        self.trade_sketches = HourlyTable(
            spark,
            f"{root}/curated/trade_sketches",
            schemas.TRADE_SKETCHES,
            time="received_hour",
        )
        self.trading_hours = HourlyTable(
            spark,
            f"{root}/curated/trading_hours",
            schemas.HOURLY_TRADE_METRICS,
            time="trade_hour",
        )
        self.trading_days = Table(
            spark,
            f"{root}/curated/trading_days",
            schemas.DAILY_TRADE_METRICS,
            partition_by={DAY_PARTITION: format_day_partition(col("trade_date"))},
        )

        self.live_prices = Table(
            spark,
            f"{root}/live/prices",
            schemas.LIVE_PRICES,
            _build_hash_partition_spec("symbol"),
        )
        self.alerts = HourlyTable(
            spark, f"{root}/live/alerts", schemas.BREAKOUT_ALERTS, time="window_start"
        )

        self.trades = HourlyTable(
            spark, f"{root}/archive/trades", schemas.ARCHIVED_TRADES, cluster_by="pair"
        )
        self.trade_id_ranges = Table(
            spark,
            f"{root}/archive/id_ranges",
            schemas.TRADE_ID_RANGES,
            partition_by={DAY_PARTITION: substring_index("hour", "-", 3)},
            cluster_by=["pair"],
        )
        self.highest_trade_ids = Table(
            spark,
            f"{root}/archive/highest_ids",
            schemas.HIGHEST_TRADE_IDS,
            partition_by=_build_hash_partition_spec("pair"),
            cluster_by=["pair"],
        )

        self.rejected_trades = HourlyTable(
            spark,
            f"{root}/rejects/trades",
            schemas.REJECTED_TRADES,
            "received_at",
            "outcome",
        )
        self.rejected_ticks = HourlyTable(
            spark,
            f"{root}/rejects/ticks",
            schemas.REJECTED_TICKS,
            "received_at",
            "reason",
        )
        self.rejected_bar_lines = Table(
            spark,
            f"{root}/rejects/bar_lines",
            schemas.REJECTED_BAR_LINES,
            cluster_by=["reason"],
        )
        self.rejected_candles = Table(
            spark,
            f"{root}/rejects/candles",
            schemas.REJECTED_CANDLES,
            cluster_by=["coin_id"],
        )
        self.set_aside_bars = HourlyTable(
            spark, f"{root}/rejects/bars", schemas.QUARANTINED_BARS
        )

        self.assertion_reports = Table(
            spark,
            f"{root}/quality/assertions",
            schemas.ASSERTION_REPORT,
            partition_by={
                "part_refresh": date_format("refreshed_at", "yyyy-MM-dd-HHmmss")
            },
            cluster_by=["model"],
        )

    def create(self) -> None:
        """Create the raw tables and marts if they do not exist."""
        for table in (
            self.bars,
            self.markets,
            self.candles,
            self.price_mart,
            self.volatility_mart,
        ):
            table.create()

    def append_raw(self, raw: RawTables) -> None:
        """Append externally collected bars, market snapshots and candles unchanged."""
        run_concurrently(
            self.spark,
            lambda: self.bars.append(raw.bars),
            lambda: self.markets.append(raw.markets),
            lambda: self.candles.append(raw.candles),
        )

    def raw_tables(self, coins: DataFrame) -> RawTables:
        """Return the current raw tables along with the coin lookup table."""
        bars = self.bars.scan().drop("source_file")
        return RawTables(bars, self.markets.scan(), self.candles.scan(), coins)


def _build_hash_partition_spec(key: str) -> dict[str, Column]:
    """Build a hash partition spec on `key`, so updates rewrite only the affected buckets."""
    return {"bucket": pmod(xxhash64(key), lit(_NUM_BUCKETS)).cast("string")}
