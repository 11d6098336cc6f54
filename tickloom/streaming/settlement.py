"""Daily price and volume rollups, recomputed whenever a day's trades arrive, however late."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, min_by, struct, to_date

from tickloom.functions.times import HOUR, floor_time
from tickloom.operators.trades import was_executed
from tickloom.sources.warehouse import Warehouse
from tickloom.streaming.archive import TradeArchive


class SettlingArchive(TradeArchive):
    """A trade archive that also maintains the warehouse's hourly and daily rollups.

    Hours affected by a batch are recomputed from the archive, and days from the hourly rollups.
    This reads only the affected trade partitions and is idempotent when retried after a failure.
    """

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.hours = warehouse.trading_hours
        self.days = warehouse.trading_days

    def add(self, batch: DataFrame) -> None:
        """Archive a batch, then recompute the affected hourly and daily rollups."""
        super().add(batch)
        affected_hours = self.trades.partitions_of(batch.filter(was_executed()))
        self.hours.replace_partitions(
            _aggregate_hourly_trades(
                self.trades.read(affected_hours).filter(was_executed())
            )
        )
        affected_days = sorted({hour.rpartition("-")[0] for hour in affected_hours})
        hourly_metrics = self.hours.read(
            [f"{day}-{hour:02}" for day in affected_days for hour in range(24)]
        )
        trade_date = to_date("trade_hour").alias("trade_date")
        self.days.replace_partitions(
            _roll_up_metrics(hourly_metrics, trade_date, col("trade_hour"))
        )


def _aggregate_hourly_trades(trades: DataFrame) -> DataFrame:
    price = col("price_usd")
    quantity = col("quantity")
    per_trade_metrics = {
        **dict.fromkeys(["open_price", "close_price", "min_price", "max_price"], price),
        "trades": lit(1),
        "volume": quantity,
        "turnover_usd": price * quantity,
        "late_trades": (to_date("received_at") > to_date("event_timestamp")).cast(
            "int"
        ),
    }
    hour = floor_time("event_timestamp", HOUR).alias("trade_hour")
    return _roll_up_metrics(
        trades.withColumns(per_trade_metrics), hour, struct("event_timestamp", "seq")
    )


def _roll_up_metrics(metrics: DataFrame, period: Column, sort_key: Column) -> DataFrame:
    """Aggregate finer-grained metrics to one row per coin and period."""
    return metrics.groupBy("symbol", period).agg(
        min_by("open_price", sort_key).alias("open_price"),
        max_by("close_price", sort_key).alias("close_price"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
        *(
            F.sum(name).alias(name)
            for name in ("trades", "volume", "turnover_usd", "late_trades")
        ),
    )
