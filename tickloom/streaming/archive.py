"""A trade archive that deduplicates trades no matter how often or how late they are redelivered."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when
from pyspark.sql.streaming import DataStreamWriter

from tickloom import schemas
from tickloom.operators.lookup import broadcast_if_small
from tickloom.operators.trades import deduplicate_trades
from tickloom.session import materialize, run_concurrently
from tickloom.sources.storage import Table, format_hour_partition
from tickloom.sources.warehouse import Warehouse
from tickloom.streaming.runner import for_each_batch

# Each pair has two increasing sequences: trade ids, and seq values for trades without an id.
_ID_SEQUENCE_KEY = ["pair", "has_id"]


class TradeArchive:
    """Trades partitioned by hour, with an index of id ranges per pair and hour.

    Streaming state cannot retain every trade, so batches are deduplicated against the archive.
    Trade ids increase within a pair, so an id above the pair's high-water mark needs no lookup.
    For other ids, the index limits the lookup to the few partitions that could hold a duplicate.
    """

    def __init__(self, warehouse: Warehouse):
        self.trades = warehouse.trades
        self.id_ranges = warehouse.trade_id_ranges
        self.highest_ids = warehouse.highest_trade_ids

    def writer(self, trades: DataFrame) -> DataStreamWriter:
        """Build a writer that archives a stream of valid trades."""
        projected_trades = trades.select(schemas.ARCHIVED_TRADES.names)
        return for_each_batch(projected_trades, lambda batch, _: self.add(batch))

    def add(self, batch: DataFrame) -> None:
        """Append the first occurrence of each trade that is not already archived."""
        keyed_trades = batch.withColumns(_build_dedup_key_columns())
        value_cols = ["price_usd", "event_timestamp", "quantity", "received_at"]
        new_trades = deduplicate_trades(batch, value_cols)
        if self.highest_ids.is_empty():
            ranges = materialize(_compute_id_ranges(keyed_trades))
        else:
            # In one pass, compute each range and its highest id that may already be archived.
            with_max_ids = keyed_trades.join(
                self.highest_ids.read(), _ID_SEQUENCE_KEY, "left"
            )
            candidate_id = when(col("number") <= col("highest"), col("number"))
            ranges = broadcast_if_small(
                _compute_id_ranges(with_max_ids, F.max(candidate_id).alias("doubt_end"))
            )
            lookup_ranges = ranges.dropna(subset="doubt_end").withColumn(
                "greatest", col("doubt_end")
            )
            if hours := self.hours_to_search(lookup_ranges):
                archived_trades = self.trades.read(hours).withColumns(
                    _build_dedup_key_columns()
                )
                archived_in_range = _filter_overlapping_ranges(
                    archived_trades, "number", "number", lookup_ranges
                )
                new_trades = new_trades.withColumns(_build_dedup_key_columns())
                new_trades = new_trades.join(
                    archived_in_range, [*_ID_SEQUENCE_KEY, "number"], "left_anti"
                )
        # Write ranges first: a range without trades only costs a lookup; the reverse allows duplicates.
        self._widen_ranges(ranges.select(self.id_ranges.schema.names))
        self.trades.append(new_trades)

    def hours_to_search(self, ranges: DataFrame) -> list[str]:
        """Return the hourly partitions whose id ranges overlap `ranges` for the same pair."""
        if ranges.isEmpty():
            return []
        hours = _filter_overlapping_ranges(
            self.id_ranges.read(), "least", "greatest", ranges
        ).select("hour")
        return sorted(hour for (hour,) in hours.distinct().collect())

    def _widen_ranges(self, ranges: DataFrame) -> None:
        """Merge a batch's id ranges into each pair's hourly ranges and high-water marks."""

        def merge(
            table: Table, updates: DataFrame, keys: list[str], *aggs: Column
        ) -> None:
            combined = table.read(table.partitions_of(updates)).unionByName(updates)
            table.replace_partitions(combined.groupBy(*keys).agg(*aggs))

        max_ids = ranges.select(*_ID_SEQUENCE_KEY, col("greatest").alias("highest"))
        range_aggs = F.min("least").alias("least"), F.max("greatest").alias("greatest")
        run_concurrently(
            ranges.sparkSession,
            lambda: merge(
                self.id_ranges, ranges, [*_ID_SEQUENCE_KEY, "hour"], *range_aggs
            ),
            lambda: merge(
                self.highest_ids,
                max_ids,
                _ID_SEQUENCE_KEY,
                F.max("highest").alias("highest"),
            ),
        )


def _build_dedup_key_columns() -> dict[str, Column]:
    """Build the deduplication key within a pair: the trade id, falling back to the message seq."""
    return {
        "has_id": col("trade_id").isNotNull(),
        "number": coalesce("trade_id", "seq"),
    }


def _compute_id_ranges(trades: DataFrame, *extra_aggs: Column) -> DataFrame:
    hour = format_hour_partition(col("event_timestamp")).alias("hour")
    groups = trades.groupBy(*_ID_SEQUENCE_KEY, hour)
    return groups.agg(
        F.min("number").alias("least"), F.max("number").alias("greatest"), *extra_aggs
    )


def _filter_overlapping_ranges(
    df: DataFrame, start_col: str, end_col: str, ranges: DataFrame
) -> DataFrame:
    join_conditions = [
        df["pair"] == ranges["pair"],
        df["has_id"] == ranges["has_id"],
        df[start_col] <= ranges["greatest"],
        df[end_col] >= ranges["least"],
    ]
    return df.join(ranges, join_conditions, "left_semi")
