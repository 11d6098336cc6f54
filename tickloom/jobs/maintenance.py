"""Maintenance jobs: tick replay, bar compaction, candle upserts and message quarantine."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from tickloom import schemas
from tickloom.functions.numbers import is_valid_price
from tickloom.functions.times import HOUR, as_utc, as_utc_or_now
from tickloom.operators.bars import BAR_KEY, TickOrder, price_bars
from tickloom.operators.canonical import BAR_RANKING, distinct_candles
from tickloom.operators.lookup import broadcast_if_small, lookup_join
from tickloom.operators.picking import keep_max_by_key
from tickloom.operators.responses import (
    CANDLE_PRICE_FIELDS,
    explode_candle_elements,
    build_candle_rows,
)
from tickloom.operators.staging import stage_bars, stage_candles
from tickloom.operators.trades import REJECTION_REASONS, with_outcome
from tickloom.quality.feed_audits import outcomes_by_hour
from tickloom.session import materialize
from tickloom.sources.storage import HOUR_PARTITION, Table, filter_by_time_range
from tickloom.sources.warehouse import Warehouse

CANDLE_KEY = ["ticker", "candle_time"]


def filter_ticks_in_closed_windows(warehouse: Warehouse, ticks: DataFrame) -> DataFrame:
    """Return ticks before the latest stored bar timestamp. The stream will append later windows."""
    latest_partition = warehouse.bars.read(warehouse.bars.partitions()[-1:])
    high_watermark = latest_partition.agg(F.max("event_timestamp")).scalar()
    return ticks.filter(col("event_timestamp") < high_watermark)


def replay_ticks(
    warehouse: Warehouse, ticks: DataFrame, order: TickOrder = "arrival"
) -> DataFrame:
    """Rebuild minute bars from archived ticks, including late arrivals, and upsert them.

    Only the affected hourly partitions are rewritten. Returns the updated bar table, with an
    `origin` of `replaced`, `inserted` or `kept`.
    """
    table = warehouse.bars
    rebuilt_bars = materialize(price_bars(ticks, order=order))
    existing_keys = (
        table.read(table.partitions_of(rebuilt_bars)).select(BAR_KEY).distinct()
    )
    joined = rebuilt_bars.select(BAR_KEY).join(
        existing_keys.withColumn("origin", lit("replaced")), BAR_KEY, "left"
    )
    changes = materialize(joined.fillna({"origin": "inserted"}))
    table.upsert(rebuilt_bars, BAR_KEY)
    merged = table.read().join(changes, BAR_KEY, "left").fillna({"origin": "kept"})
    return merged.select(*schemas.BARS.names, "origin")


@dataclass(frozen=True)
class CompactionResult:
    """Rows written by a compaction run.

    The row count of `bars` plus the sum of `copies` in `set_aside` equals the input row count.
    """

    bars: DataFrame
    set_aside: DataFrame


def compact_bars(
    warehouse: Warehouse,
    bars: DataFrame,
    start: datetime | None = None,
    end: datetime | None = None,
) -> CompactionResult:
    """Deduplicate bars in [start, end) by coin and minute and write them to the curated table.

    All other input rows go to `warehouse.set_aside_bars` as `unusable_price`, `exact_repeat` (of
    the retained bar) or `conflicting_bar`. Identical rows are stored once, with a `copies` count.
    In either table, an hourly partition that receives no rows keeps its existing data, so every
    row is tagged with its compaction timestamp.
    """
    if any(
        bound and as_utc(bound).timestamp() % HOUR.total_seconds()
        for bound in (start, end)
    ):
        raise ValueError(
            "Hours are replaced whole, so start and end must be on the hour"
        )
    bar_cols = schemas.BARS.names
    copies = col("copies")
    bars = filter_by_time_range(bars, "event_timestamp", start, end).select(bar_cols)
    valid_bars = stage_bars(bars).select(bar_cols)

    # Most minutes have a single bar, so shuffle only the keys to find duplicates.
    duplicate_counts = (
        valid_bars.groupBy(BAR_KEY).agg(count("*").alias("copies")).filter(copies > 1)
    )
    duplicate_keys = broadcast_if_small(duplicate_counts.select(BAR_KEY))
    versions = materialize(
        _count_duplicates(valid_bars.join(duplicate_keys, BAR_KEY, "left_semi"))
    )
    deduped_bars = keep_max_by_key(versions, BAR_KEY, BAR_RANKING, copies=F.sum(copies))
    unique_bars = valid_bars.join(duplicate_keys, BAR_KEY, "left_anti").withColumn(
        "copies", lit(1)
    )

    sort_key = struct(*BAR_RANKING)
    is_retained = sort_key == col("winner")
    duplicates = lookup_join(
        versions, deduped_bars.select(*BAR_KEY, sort_key.alias("winner")), BAR_KEY
    ).select(
        *bar_cols,
        (copies - is_retained.cast("int")).alias("copies"),
        when(is_retained, "exact_repeat").otherwise("conflicting_bar").alias("reason"),
    )
    invalid_bars = _count_duplicates(bars.filter(~is_valid_price(col("price_usd"))))
    invalid_bars = invalid_bars.withColumn("reason", lit("unusable_price"))

    compacted_at = lit(as_utc_or_now(None))

    def overwrite_partitions(table: Table, df: DataFrame) -> DataFrame:
        table.replace_partitions(df.withColumn("compacted_at", compacted_at))
        table_df = filter_by_time_range(table.scan(), "event_timestamp", start, end)
        return table_df.filter(col("compacted_at") == compacted_at).drop(
            "compacted_at", HOUR_PARTITION
        )

    # Write the curated table last, because it may also be the input.
    rejected_bars = overwrite_partitions(
        warehouse.set_aside_bars,
        duplicates.filter(copies > 0).unionByName(invalid_bars),
    )
    return CompactionResult(
        overwrite_partitions(
            warehouse.compact_bars, unique_bars.unionByName(deduped_bars)
        ),
        rejected_bars,
    )


def upsert_candles(
    warehouse: Warehouse, responses: DataFrame, coins: DataFrame
) -> DataFrame:
    """Upsert candles from `responses` into the candle history, always overwriting on a key match.

    Only the affected daily partitions are rewritten. Returns the updated history, with an
    `action` of `inserted`, `updated`, `unchanged` or `kept`.
    """
    history = warehouse.candle_history
    raw_candles = build_candle_rows(
        explode_candle_elements(responses), coins, as_utc_or_now(None)
    )
    incoming = materialize(distinct_candles(stage_candles(raw_candles), coins))
    prices = struct(*CANDLE_PRICE_FIELDS)
    existing = history.read(history.partitions_of(incoming)).select(
        *CANDLE_KEY, prices.alias("old")
    )
    action = (
        when(col("old").isNull(), "inserted")
        .when(col("old") == prices, "unchanged")
        .otherwise("updated")
    )
    joined = incoming.join(existing, CANDLE_KEY, "left")
    changes = materialize(joined.select(*CANDLE_KEY, action.alias("action")))
    history.upsert(incoming, CANDLE_KEY)
    return history.read().join(changes, CANDLE_KEY, "left").fillna({"action": "kept"})


def quarantine_trades(
    warehouse: Warehouse, messages: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Quarantine rejected messages unchanged and return hourly outcome counts for all messages."""
    is_rejected = col("outcome").isin(*REJECTION_REASONS)
    payload_cols = {name: when(is_rejected, col(name)) for name in ("channel", "body")}
    classified = materialize(with_outcome(messages, pairs).withColumns(payload_cols))
    warehouse.rejected_trades.append_missing(classified.filter(is_rejected))
    return outcomes_by_hour(classified)


def _count_duplicates(bars: DataFrame) -> DataFrame:
    return bars.groupBy(schemas.BARS.names).agg(count("*").alias("copies"))
