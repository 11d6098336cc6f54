"""End-to-end CLI tests for the daily pipeline, from the landing zone to validated marts."""

import json
import re

import pytest

from tests.support.building import (
    DAY,
    at,
    bar,
    create_df,
    to_epoch_millis,
    trade_message,
)
from tests.support.comparing import collect_tuples
from tickloom import schemas
from tickloom.cli import main
from tickloom.jobs.dashboard import Dashboard


def write_landing_file(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text)


def write_trade_log(path, *trades):
    lines = [
        json.dumps(trade_message(*trade), default=lambda ts: ts.isoformat())
        for trade in trades
    ]
    write_landing_file(path, "\n".join(lines))


def test_daily_pipeline_end_to_end(spark, tmp_path, warehouse, capsys):
    landing = tmp_path / "landing"
    listing = {
        "id": "bitcoin",
        "symbol": "btc",
        "current_price": 100,
        "market_cap_rank": 1,
    }
    write_landing_file(
        landing / f"markets/snapshot_date={DAY}/page.json",
        json.dumps([listing], indent=2),
    )
    candle = [to_epoch_millis(at("10:00")), 100, 110, 95, 105]
    write_landing_file(
        landing / f"candles/snapshot_date={DAY}/coin_id=bitcoin/day.json",
        json.dumps([candle]),
    )
    path_args = [str(landing), warehouse.root]

    write_trade_log(
        landing / "trades/first.jsonl", (1, "10:00:10", 99), (2, "10:01:10", 100)
    )
    assert main(["stream", *path_args]) == 0
    write_trade_log(landing / "trades/late.jsonl", (3, "10:00:20", 101))
    assert main(["stream", *path_args]) == 0
    assert collect_tuples(warehouse.bars.read(), "record_count") == [(1,)]

    assert main(["replay", *path_args]) == 0
    write_trade_log(landing / "trades/next.jsonl", (4, "10:02:10", 100))
    assert main(["stream", *path_args]) == 0
    assert main(["compact", warehouse.root]) == 0
    compacted = collect_tuples(
        warehouse.compact_bars.read(), "event_timestamp", "record_count", "copies"
    )
    assert compacted == [(at("10:01"), 2, 1), (at("10:02"), 1, 1)]

    assert main(["ingest", *path_args]) == 0
    assert main(["ingest", *path_args, "--day", "2026-04-16"]) == 1
    assert (
        main(["refresh", warehouse.root, "--now", f"{DAY}T11:00", "--catalog", "day"])
        == 0
    )
    mart = spark.table("day_mart.volatility")
    assert collect_tuples(mart, "symbol", "composite_volatility_score") == [
        ("BITCOIN", 7.0)
    ]
    assert collect_tuples(spark.table("day_raw.markets"), "symbol") == [("BTC",)]
    assert collect_tuples(spark.table("day_staging.candles"), "candle_direction") == [
        ("bullish",)
    ]
    assert (
        main(
            [
                "refresh",
                warehouse.root,
                "--steps",
                "assertions",
                "--models",
                "price_mart",
            ]
        )
        == 0
    )

    assert main(["restate", *path_args, "--day", DAY]) == 0
    assert collect_tuples(warehouse.candle_history.read(), "ticker", "close") == [
        ("BTC", 105)
    ]
    for name in Dashboard.PANELS:
        capsys.readouterr()
        options = ["--end", f"{DAY}T11:00"] if name == "price_trend" else []
        assert main(["panel", warehouse.root, name, *options, "--symbols", "btc"]) == 0
        assert re.search("BITCOIN|BTC", capsys.readouterr().out)


def test_large_panel_output_is_not_truncated(spark, tmp_path, warehouse, capsys):
    bars = [bar("10:00", symbol=f"coin{i}") for i in range(150)]
    warehouse.bars.append(create_df(spark, schemas.BARS, bars))
    assert main(["panel", warehouse.root, "live_prices"]) == 0
    assert capsys.readouterr().out.count("COIN") == 150
    assert (
        main(
            ["panel", warehouse.root, "live_prices", "--output", str(tmp_path / "one")]
        )
        == 0
    )
    assert main(["dashboard", warehouse.root, str(tmp_path / "all")]) == 0
    for output_dir in ("one", "all/live_prices"):
        assert spark.read.parquet(str(tmp_path / output_dir)).count() == 150


def test_stream_quarantines_future_dated_trades(tmp_path, warehouse):
    messages = [trade_message(seq, f"10:0{seq}:10", seq) for seq in (1, 2)]
    messages.append(
        trade_message(3, "10:02:20", 3, T=to_epoch_millis(at("2036-01-01T00:00")))
    )
    write_landing_file(
        tmp_path / "trades/feed.jsonl",
        "\n".join(json.dumps(m, default=str) for m in messages),
    )
    assert main(["stream", str(tmp_path), warehouse.root, "--max-lead", "10"]) == 0
    assert collect_tuples(warehouse.bars.read(), "price_usd") == [(1,)]
    assert collect_tuples(warehouse.rejected_ticks.read(), "seq") == [(3,)]


def test_archive_quarantine_and_watch_commands_process_feed(tmp_path, warehouse):
    trades = [
        (1, "10:00:10", 100),
        (2, "10:01:10", 110),
        (3, "10:02:10", 111),
        (4, "10:03", "n/a"),
    ]
    write_trade_log(tmp_path / "trades/feed.jsonl", *trades)
    for command in ("archive", "quarantine", "stream"):
        assert main([command, str(tmp_path), warehouse.root]) == 0
    assert main(["watch", warehouse.root]) == 0

    assert collect_tuples(warehouse.trades.read(), "seq") == [(1,), (2,), (3,)]
    assert collect_tuples(warehouse.rejected_trades.read(), "seq", "outcome") == [
        (4, "bad_price")
    ]
    assert collect_tuples(warehouse.live_prices.read(), "symbol", "price_usd") == [
        ("bitcoin", 111)
    ]
    assert collect_tuples(warehouse.alerts.read(), "seq", "direction") == [(2, "up")]


def test_stream_aggregates_bare_trade_logs_by_event_time(tmp_path, warehouse):
    trades = [(1, "10:00:30", 1), (2, "10:00:10", 2), (3, "10:01:10", 3)]
    write_landing_file(
        tmp_path / "trades/feed.txt",
        "\n".join(trade_message(*trade)["body"] for trade in trades),
    )
    assert main(["stream", str(tmp_path), warehouse.root, "--bare"]) == 0
    assert collect_tuples(warehouse.bars.read(), "open_price", "close_price") == [
        (2, 1)
    ]


def test_queries_can_be_listed_and_run(spark, sample, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "market_cap_ranking" in capsys.readouterr().out
    assert (
        main(["query", "market_cap_ranking", sample, "--output", str(tmp_path / "out")])
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 100


def test_query_forwards_and_validates_options(spark, sample, tmp_path):
    output = str(tmp_path / "out")
    assert (
        main(
            ["query", "event_time_bars", sample, "--width", "1 day", "--output", output]
        )
        == 0
    )
    assert set(collect_tuples(spark.read.parquet(output), "window_end")) == {
        (at("2026-03-13T00:00"),)
    }
    with pytest.raises(SystemExit, match="does not take: width"):
        main(["query", "live_prices", sample, "--width", "1 day"])
    with pytest.raises(SystemExit, match="needs --start"):
        main(["query", "price_trend", sample])
