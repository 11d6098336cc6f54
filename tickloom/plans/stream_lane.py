"""The streaming pipeline and its stages, each run until all available messages are processed."""

from pyspark.sql import DataFrame, SparkSession

from tickloom import schemas
from tickloom.operators.bars import price_bars
from tickloom.operators.ticks import decode_ticks
from tickloom.plans.inputs import Inputs, create_warehouse
from tickloom.session import make_scratch_path
from tickloom.sources.lakes import BarLake, explode_archived_lines
from tickloom.sources.topics import FolderTopic
from tickloom.streaming import alerts, lane, windows
from tickloom.streaming.runner import drain
from tickloom.streaming.sinks import StreamTable


def publish_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a tick for every well-formed trade, and read the topic back."""
    inputs = Inputs(spark, folder)
    scratch_dir = make_scratch_path(spark, "ticks")
    topic = FolderTopic(spark, f"{scratch_dir}/topic")
    publisher = lane.build_tick_publisher(
        inputs.stream("trade_messages"), inputs.read("coin_pairs"), topic
    )
    drain(publisher, f"{scratch_dir}/progress")
    return decode_ticks(topic.read()).drop("received_at")


def stream_minute_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the ticks into finalized one-minute bars in a lake, and read the lake back."""
    scratch_dir = make_scratch_path(spark, "bars")
    lake = BarLake(spark, f"{scratch_dir}/lake")
    drain(
        lane.build_bar_writer(Inputs(spark, folder).stream("tick_messages"), lake),
        f"{scratch_dir}/progress",
    )
    return lake.read()


def load_bar_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load the archived bar files into an empty bar table, and read the table back."""
    warehouse = create_warehouse(spark)
    lines = explode_archived_lines(Inputs(spark, folder).stream("bar_files"))
    drain(lane.build_bar_loader(lines, warehouse), warehouse.progress)
    return warehouse.bars.read().select(schemas.BARS.names)


def trades_to_bar_table(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full pipeline from trade messages to an empty bar table, and read the table back."""
    inputs = Inputs(spark, folder)
    warehouse = create_warehouse(spark)
    lane.StreamLane(
        inputs.stream("trade_messages"), inputs.read("coin_pairs"), warehouse
    ).drain()
    return warehouse.bars.read().select(schemas.BARS.names)


def event_time_bars(
    spark: SparkSession, folder: str, width: str = "5 minutes"
) -> DataFrame:
    """Aggregate all ticks into bars of the given width, with open and close set by event time."""
    return price_bars(Inputs(spark, folder).ticks(), width, order="event_time")


def stream_sliding_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each coin's volatility over a five-minute window that slides every minute."""
    return _materialize_stream(
        windows.compute_sliding_volatility(Inputs(spark, folder).tick_stream()),
        "window_end",
    )


def stream_activity_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each coin's ticks and return the closed sessions."""
    return _materialize_stream(
        windows.sessionize_ticks(Inputs(spark, folder).tick_stream()), "last_at"
    )


def stream_enriched_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each minute bar with market context as its window closes."""
    inputs = Inputs(spark, folder)
    bars = windows.build_enriched_bars(
        inputs.tick_stream(), inputs.market_context(), inputs.coins()
    )
    return _materialize_stream(bars, "event_timestamp")


def stream_hourly_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Compute volatility directly from the ticks for every closed hourly window."""
    return _materialize_stream(
        windows.compute_hourly_volatility(Inputs(spark, folder).tick_stream()),
        "window_hour",
    )


def stream_breakout_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alert on each minute's first tick above or below the previous minute's price range."""
    ticks = Inputs(spark, folder).tick_stream()
    warehouse = create_warehouse(spark)
    drain(alerts.build_alert_writer(ticks, warehouse.alerts), warehouse.progress)
    return warehouse.alerts.read()


def _materialize_stream(stream: DataFrame, time: str) -> DataFrame:
    scratch_dir = make_scratch_path(stream.sparkSession, "stream")
    table = StreamTable(stream, f"{scratch_dir}/table", time)
    drain(table.writer(), f"{scratch_dir}/progress")
    return table.read()
