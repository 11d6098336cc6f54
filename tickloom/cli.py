"""Run the coin-market jobs against a warehouse, or a ready-made query against a dataset."""

import csv
import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from tickloom.jobs import maintenance
from tickloom.jobs.dashboard import Dashboard, refresh_dashboard
from tickloom.jobs.ingest import run_daily_ingest
from tickloom.jobs.publish import Databases, publish_catalog
from tickloom.jobs.refresh import (
    MODELS,
    STEPS,
    Refresh,
    run_steps,
    summarize_assertions,
)
from tickloom.operators.bars import TickOrder
from tickloom.operators.ticks import parse_valid_ticks
from tickloom.operators.trades import parse_valid_trades
from tickloom.plans.catalog import discover_queries
from tickloom.session import build_session
from tickloom.sources import landing
from tickloom.sources.topics import KafkaTopic, Topic
from tickloom.sources.warehouse import Warehouse
from tickloom.streaming.alerts import build_alert_writer
from tickloom.streaming.archive import TradeArchive
from tickloom.streaming.lane import StreamLane
from tickloom.streaming.live_prices import build_live_price_updater
from tickloom.streaming.runner import drain, start_stream
from tickloom.streaming.settlement import SettlingArchive

_SHARED_ARGUMENTS = {
    "landing": {"help": "folder that the collectors write to"},
    "warehouse": {"help": "root folder of the warehouse"},
    "--coins": {
        "help": "Parquet table of coin_id and ticker (default: five large coins)"
    },
    "--pairs": {
        "help": "Parquet table of pair and coin_id (default: five large coins)"
    },
    "--bare": {
        "help": "trade logs hold only message bodies, without seq",
        "action": "store_true",
    },
    "--every": {
        "help": 'keep running at an interval such as "10 seconds" (default: drain once)'
    },
    "--kafka": {"help": "bootstrap servers, if the tick topic is on Kafka"},
    "--topic": {"help": "name of the Kafka topic", "default": "ticks"},
    "--day": {
        "help": "snapshot day as YYYY-MM-DD; repeatable (default: all)",
        "action": "append",
    },
    "--output": {
        "help": "new folder to write the result to, as Parquet (default: print it)"
    },
    "--symbols": {"help": "coins to show (default: all)", "nargs": "+"},
    "--start": {"help": "first time of a range", "type": datetime.fromisoformat},
    "--end": {"help": "first time after a range", "type": datetime.fromisoformat},
    "--width": {"help": 'width of a bar, such as "15 minutes"'},
    "--train-until": {
        "help": "end of a model's training period",
        "type": datetime.fromisoformat,
    },
}

_RANGE_OPTIONS = ("start", "end")
_QUERY_OPTIONS = (*_RANGE_OPTIONS, "symbols", "width", "train_until")


def stream(spark: SparkSession, args: Namespace) -> bool:
    """Carry landed trade messages through ticks and lake files into the bar table."""
    messages, order = _read_feed(spark, args, streaming=True)
    pairs = landing.read_pairs(spark, args.pairs)
    warehouse = Warehouse(spark, args.warehouse)
    max_lead = None if args.max_lead is None else timedelta(seconds=args.max_lead)
    topic = _get_topic(warehouse, args)
    lane = StreamLane(messages, pairs, warehouse, topic, order=order, max_lead=max_lead)
    return _run_streams(spark, lane.stages, args.every)


def watch(spark: SparkSession, args: Namespace) -> bool:
    """Keep the live price table and the breakout alerts up to date from the tick topic."""
    warehouse = Warehouse(spark, args.warehouse)
    ticks = parse_valid_ticks(_get_topic(warehouse, args).stream())
    writers = {
        f"{warehouse.progress}/live_prices": build_live_price_updater(
            ticks, warehouse.live_prices
        ),
        f"{warehouse.progress}/alerts": build_alert_writer(ticks, warehouse.alerts),
    }
    return _run_streams(spark, writers, args.every)


def archive(spark: SparkSession, args: Namespace) -> bool:
    """Archive each landed trade once, however often it was delivered."""
    warehouse = Warehouse(spark, args.warehouse)
    messages = landing.read_trade_messages(spark, args.landing, streaming=True)
    trades = parse_valid_trades(messages, landing.read_pairs(spark, args.pairs))
    name, kind = (
        ("settle", SettlingArchive) if args.settle else ("archive", TradeArchive)
    )
    writers = {f"{warehouse.progress}/{name}": kind(warehouse).writer(trades)}
    return _run_streams(spark, writers, args.every)


def ingest(spark: SparkSession, args: Namespace) -> bool:
    """Load landed market and candle responses into the lakes and raw tables."""
    report = run_daily_ingest(
        Warehouse(spark, args.warehouse),
        landing.read_market_responses(spark, args.landing),
        landing.read_candle_responses(spark, args.landing),
        landing.read_coins(spark, args.coins),
        days=args.day,
    )
    _print_rows(report.orderBy("branch", "snapshot_date"))
    return report.filter(col("status") == "failed").isEmpty()


def refresh(spark: SparkSession, args: Namespace) -> bool:
    """Bring both marts up to date and run the data assertions, or do only some of that."""
    warehouse = Warehouse(spark, args.warehouse)
    raw = warehouse.raw_tables(landing.read_coins(spark, args.coins))
    report = run_steps(
        warehouse, raw, args.steps, Refresh(args.now, args.full), args.models
    )
    if args.catalog:
        publish_catalog(warehouse, Databases.prefixed(args.catalog))
    if report is None:
        return True
    _print_rows(summarize_assertions(report).orderBy("model"))
    return report.filter(~col("passed")).isEmpty()


def panel(spark: SparkSession, args: Namespace) -> bool:
    """Show or write one of the dashboard's panels from the warehouse's tables."""
    warehouse = Warehouse(spark, args.warehouse)
    coins = landing.read_coins(spark, args.coins)
    compute = getattr(Dashboard(warehouse, coins, args.symbols), args.name)
    _write_output(
        compute(**_extract_options(compute, args, _RANGE_OPTIONS)), args.output
    )
    return True


def dashboard(spark: SparkSession, args: Namespace) -> bool:
    """Write all six panels from the warehouse's tables."""
    warehouse = Warehouse(spark, args.warehouse)
    coins = landing.read_coins(spark, args.coins)
    written = refresh_dashboard(
        warehouse, coins, args.output, args.symbols, args.start, args.end
    )
    _print_rows(written.groupBy("panel").count().orderBy("panel"))
    return True


def quarantine(spark: SparkSession, args: Namespace) -> bool:
    """Set aside the landed trade messages that give no tick, and count all by outcome."""
    messages, _ = _read_feed(spark, args, streaming=False)
    pairs = landing.read_pairs(spark, args.pairs)
    warehouse = Warehouse(spark, args.warehouse)
    outcomes = maintenance.quarantine_trades(warehouse, messages, pairs)
    _print_rows(outcomes.groupBy("outcome").agg(F.sum("messages").alias("messages")))
    return True


def restate(spark: SparkSession, args: Namespace) -> bool:
    """Upsert the landed candles into the candle history, replacing restated ones."""
    responses = landing.read_candle_responses(spark, args.landing)
    if args.day:
        responses = responses.filter(col("snapshot_date").isin(args.day))
    coins = landing.read_coins(spark, args.coins)
    warehouse = Warehouse(spark, args.warehouse)
    _print_rows(
        maintenance.upsert_candles(warehouse, responses, coins)
        .groupBy("action")
        .count()
    )
    return True


def replay(spark: SparkSession, args: Namespace) -> bool:
    """Rebuild the closed minutes from all landed trades, late ones included, and upsert them."""
    messages, order = _read_feed(spark, args, streaming=False)
    trades = parse_valid_trades(messages, landing.read_pairs(spark, args.pairs))
    warehouse = Warehouse(spark, args.warehouse)
    merged = maintenance.replay_ticks(
        warehouse, maintenance.filter_ticks_in_closed_windows(warehouse, trades), order
    )
    _print_rows(merged.groupBy("origin").count())
    return True


def compact(spark: SparkSession, args: Namespace) -> bool:
    """Rewrite the curated bar table with one bar per coin and minute."""
    warehouse = Warehouse(spark, args.warehouse)
    done = maintenance.compact_bars(
        warehouse, warehouse.bars.scan(), args.start, args.end
    )
    _print_rows(done.set_aside.groupBy("reason").agg(F.sum("copies").alias("bars")))
    return True


def query(spark: SparkSession, args: Namespace) -> bool:
    """Run a ready-made query on a dataset folder."""
    function = discover_queries()[args.name]
    options = _extract_options(function, args, _QUERY_OPTIONS)
    # No fixed time suits every dataset, and a wrong one would silently give no rows.
    for name, parameter in inspect.signature(function).parameters.items():
        if isinstance(parameter.default, datetime) and name not in options:
            raise SystemExit(f"{args.name} needs --{name.replace('_', '-')}")
    _write_output(function(spark, args.dataset, **options), args.output)
    return True


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if a day or an assertion failed."""
    args = _build_parser().parse_args(argv)
    if args.run is None:
        for name, function in discover_queries().items():
            print(f"{name:<28} {inspect.getdoc(function)}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tickloom").setLevel(logging.INFO)
    return 0 if args.run(build_session(), args) else 1


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tickloom", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def command(
        run: Callable[[SparkSession, Namespace], bool], *wanted: str
    ) -> ArgumentParser:
        arguments = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        arguments.set_defaults(run=run)
        for name in wanted:
            arguments.add_argument(name, **_SHARED_ARGUMENTS[name])
        return arguments

    on_topic = ("--every", "--kafka", "--topic")
    command(
        stream, "landing", "warehouse", "--pairs", "--bare", *on_topic
    ).add_argument(
        "--max-lead",
        type=float,
        help="set aside ticks dated over so many seconds after arrival",
    )
    command(watch, "warehouse", *on_topic)
    command(archive, "landing", "warehouse", "--pairs", "--every").add_argument(
        "--settle",
        action="store_true",
        help="also keep each coin's daily prices and volume",
    )
    command(ingest, "landing", "warehouse", "--coins", "--day")

    option = command(refresh, "warehouse", "--coins").add_argument
    option("--now", type=datetime.fromisoformat, help="ISO time to look back from")
    option("--full", action="store_true", help="rebuild the marts whole")
    option(
        "--steps",
        nargs="+",
        choices=STEPS,
        default=STEPS,
        help="what to run (default: all)",
    )
    option(
        "--models",
        nargs="+",
        choices=MODELS,
        default=MODELS,
        help="what the assertions test",
    )
    option(
        "--catalog",
        help="publish the databases CATALOG_raw, CATALOG_staging and CATALOG_mart",
    )

    command(replay, "landing", "warehouse", "--pairs", "--bare")
    command(compact, "warehouse", "--start", "--end")
    command(restate, "landing", "warehouse", "--coins", "--day")
    command(quarantine, "landing", "warehouse", "--pairs", "--bare")

    choice = ("--symbols", "--start", "--end")
    panels = command(panel, "warehouse", "--coins", "--output", *choice)
    panels.add_argument("name", choices=Dashboard.PANELS)
    board = command(dashboard, "warehouse", "--coins", *choice)
    board.add_argument("output", help="new folder to write the panels to, as Parquet")
    queries = command(query, "--output", *choice, "--width", "--train-until")
    queries.add_argument("name", choices=discover_queries(), metavar="name")
    queries.add_argument("dataset", help="folder with one <table>.parquet per table")

    commands.add_parser("list", help="List the ready-made queries.").set_defaults(
        run=None
    )
    return parser


def _read_feed(
    spark: SparkSession, args: Namespace, streaming: bool
) -> tuple[DataFrame, TickOrder]:
    if args.bare:
        return (
            landing.read_raw_trade_messages(spark, args.landing, streaming),
            "event_time",
        )
    return landing.read_trade_messages(spark, args.landing, streaming), "arrival"


def _get_topic(warehouse: Warehouse, args: Namespace) -> Topic:
    if args.kafka:
        return KafkaTopic(
            warehouse.spark, args.kafka, args.topic, starting_offsets="earliest"
        )
    return warehouse.tick_topic


def _run_streams(
    spark: SparkSession, writers: dict[str, DataStreamWriter], every: str | None
) -> bool:
    """Drain the writers in turn, or keep them all running until one of them fails."""
    for checkpoint, writer in writers.items():
        if every:
            start_stream(writer, checkpoint, every)
        else:
            drain(writer, checkpoint)
    if every:
        spark.streams.awaitAnyTermination()
    return True


def _extract_options(function: Callable, args: Namespace, names: Sequence[str]) -> dict:
    options = {name: value for name in names if (value := getattr(args, name))}
    if unknown := options.keys() - inspect.signature(function).parameters.keys():
        raise SystemExit(f"{args.name} does not take: {', '.join(sorted(unknown))}")
    return options


def _write_output(rows: DataFrame, output: str | None) -> None:
    if output:
        rows.write.parquet(output)
    else:
        _print_rows(rows)


def _print_rows(rows: DataFrame) -> None:
    """Print every row as tab-separated values, fetching one partition at a time."""
    lines = csv.writer(sys.stdout, delimiter="\t", lineterminator="\n")
    lines.writerow(rows.columns)
    texts = rows.select([col(name).cast("string") for name in rows.columns])
    lines.writerows(texts.toLocalIterator())
