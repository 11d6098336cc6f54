"""The streaming pipeline: trade messages -> tick topic -> minute bars in the lake -> bar table.

Stages communicate only through the topic and the lake and have separate checkpoints, so each can be
stopped, resumed or run independently.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import DataStreamWriter

from tickloom.operators.bars import BAR_WIDTH, TickOrder, parse_bar_lines, price_bars
from tickloom.operators.ticks import (
    TICK_FIELDS,
    encode_ticks,
    parse_valid_ticks,
    with_future_timestamp_check,
)
from tickloom.operators.trades import parse_valid_trades
from tickloom.session import run_concurrently
from tickloom.sources.lakes import BarLake
from tickloom.sources.storage import Table
from tickloom.sources.topics import Topic
from tickloom.sources.warehouse import Warehouse
from tickloom.streaming import clock
from tickloom.streaming.runner import StreamReport, drain, for_each_batch, set_aside


def build_tick_publisher(
    trade_messages: DataFrame, pairs: DataFrame, topic: Topic
) -> DataStreamWriter:
    """Build a writer that publishes one tick per valid trade, keyed by coin, and skips the rest."""
    return topic.writer(encode_ticks(parse_valid_trades(trade_messages, pairs)))


def build_bar_writer(
    tick_messages: DataFrame,
    lake: BarLake,
    window_duration: str = BAR_WIDTH,
    watermark_delay: str = clock.DEFAULT_WATERMARK_DELAY,
    order: TickOrder = "arrival",
    max_lead: timedelta | None = None,
) -> DataStreamWriter:
    """Build a writer that emits each bar to the lake once, on window close. Late ticks are dropped.

    All coins share one watermark, so a single tick dated years ahead would permanently close every
    window. If `max_lead` is set, ticks dated more than that after their arrival are excluded; run
    `build_future_tick_writer` alongside this stream to quarantine them.
    """
    clock.validate_window_alignment(tick_messages.sparkSession, window_duration)
    if max_lead is None:
        ticks = parse_valid_ticks(tick_messages)
    else:
        flagged_ticks = with_future_timestamp_check(tick_messages, max_lead).select(
            "seq", *TICK_FIELDS, "too_early"
        )
        ticks = set_aside(flagged_ticks, col("too_early"))
    bars = price_bars(
        clock.shift_and_watermark(ticks, watermark_delay), window_duration, order
    )
    return lake.writer(clock.restore_event_time(bars))


def build_future_tick_writer(
    tick_messages: DataFrame, quarantine_table: Table, max_lead: timedelta
) -> DataStreamWriter:
    """Build a writer that quarantines the messages `build_bar_writer` excludes under `max_lead`.

    Each message is stored unchanged, exactly once.
    """
    future_ticks = with_future_timestamp_check(tick_messages, max_lead).filter(
        "too_early"
    )
    messages = future_ticks.select(
        *tick_messages.columns, lit("dated_after_arrival").alias("reason")
    )
    return for_each_batch(messages, quarantine_table.append_batch)


def build_bar_loader(lines: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Build a writer that loads (source_file, line) into the bar table and quarantines bad lines.

    The bar table is plain Parquet so that repairs can overwrite its hourly partitions. Only a batch
    replayed after a failure is deduplicated against existing rows from the same source files.
    """
    warehouse.bars.create()

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        def append(table: Table, condition: Column) -> None:
            table.append_batch(batch.filter(condition), batch_id, ["source_file"])

        run_concurrently(
            batch.sparkSession,
            lambda: append(warehouse.bars, col("reason").isNull()),
            lambda: append(warehouse.rejected_bar_lines, col("reason").isNotNull()),
        )

    rejected_line = when(col("reason").isNotNull(), col("line"))
    return for_each_batch(
        parse_bar_lines(lines).withColumn("line", rejected_line), write_batch
    )


class StreamLane:
    """A single entry point for all three streaming stages.

    The topic, lake and checkpoint directory default to locations in the warehouse.
    `stages` maps each checkpoint path to its writer, in pipeline order, for `start_stream`. If
    `max_lead` is set, ticks that exceed it are excluded from bars and written to `rejected_ticks`.
    """

    def __init__(
        self,
        trade_messages: DataFrame,
        pairs: DataFrame,
        warehouse: Warehouse,
        topic: Topic | None = None,
        lake: BarLake | None = None,
        checkpoint_root: str | None = None,
        order: TickOrder = "arrival",
        max_lead: timedelta | None = None,
    ):
        topic = topic or warehouse.tick_topic
        lake = lake or warehouse.bar_lake
        checkpoint_root = checkpoint_root or warehouse.progress
        messages = topic.stream()
        self.stages = {
            f"{checkpoint_root}/publish_ticks": build_tick_publisher(
                trade_messages, pairs, topic
            ),
            f"{checkpoint_root}/write_bars": build_bar_writer(
                messages, lake, order=order, max_lead=max_lead
            ),
            f"{checkpoint_root}/load_bars": build_bar_loader(
                lake.stream_lines(), warehouse
            ),
        }
        if max_lead is not None:
            quarantine_writer = build_future_tick_writer(
                messages, warehouse.rejected_ticks, max_lead
            )
            self.stages[f"{checkpoint_root}/keep_early_ticks"] = quarantine_writer

    def drain(self) -> list[StreamReport]:
        """Process all available input through each stage in order, then stop."""
        return [drain(writer, checkpoint) for checkpoint, writer in self.stages.items()]
