"""Test parsing of numbers, timestamps and messages. The malformed inputs are synthetic."""

import json
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, current_timestamp

from tests.support.building import at, create_df, response, tick_message, trade_message
from tests.support.comparing import collect_records, collect_tuples
from tickloom import schemas
from tickloom.functions.numbers import parse_number, parse_whole_number
from tickloom.functions.payloads import with_parsed_json
from tickloom.functions.times import parse_iso_date, parse_iso_time
from tickloom.operators import responses, ticks, trades
from tickloom.operators.bars import parse_bar_lines
from tickloom.sources.landing import read_coins, read_pairs

INVALID_NUMBERS = [
    "",
    " 1",
    "1\n",
    "1,250.5",
    "NaN",
    "inf",
    "Infinity",
    "1e999",
    "1d",
    "0x1p3",
    ".",
]
INVALID_TIMESTAMPS = [
    "",
    "2026",
    "10:30:00",
    "2026-04-15",
    "2026-04-15T10:30",
    "2026-02-30T10:30:00",
]
INVALID_TIMESTAMPS += [
    "2026-04-15T24:00:00",
    "2026-04-15T10:30:00 UTC",
    " 2026-04-15T10:30:00",
]


@pytest.mark.parametrize(
    ("parse", "expected"),
    [
        (
            parse_number,
            {"1.50": 1.5, "-2": -2.0, "1e-3": 0.001, ".5": 0.5}
            | dict.fromkeys(INVALID_NUMBERS),
        ),
        (
            parse_whole_number,
            {"7": 7, "7.0": 7, "0.7e1": 7, str(2**63 - 1): 2**63 - 1}
            | dict.fromkeys([*INVALID_NUMBERS, "7.5", str(2**63), "1e30"]),
        ),
        (
            parse_iso_time,
            {
                "2026-04-15T10:30:00": at("10:30"),
                "2026-04-15 10:30:00Z": at("10:30"),
                "2026-04-15T07:30:00.1234569-03:00": at("10:30:00.123456"),
            }
            | dict.fromkeys(INVALID_TIMESTAMPS),
        ),
        (
            parse_iso_date,
            {"2026-04-15": at("00:00").date()}
            | dict.fromkeys(
                ["2026-4-15", "2026-02-30", "2026-04-15T00:00:00", "0000-01-01"]
            ),
        ),
    ],
    ids=["number", "whole number", "time", "date"],
)
def test_parsers_accept_only_strict_formats(spark, parse, expected):
    input_df = create_df(spark, "text string", [(text,) for text in expected])
    assert (
        dict(
            collect_tuples(
                input_df.withColumn("value", parse(col("text"))), "text", "value"
            )
        )
        == expected
    )


def test_json_parser_requires_single_complete_value(spark):
    valid_payloads = ['{"a": 1}', ' {"a": 1, "b": NaN}\r', '{"a": 0, "a": 1}']
    invalid_payloads = [
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1}{"a": 1}',
        '{"a": 1}, {}',
        '{"a": 1}]}',
        "{'a': 1}",
    ]
    invalid_payloads += ['[{"a": 1}]', '{"a": 1,}', '{"a": 1, "b": [}', "null", ""]
    input_df = create_df(
        spark, "text string", [(text,) for text in valid_payloads + invalid_payloads]
    )
    parsed_df = with_parsed_json(input_df, "value", col("text"), "struct<a:long>")
    assert dict(collect_tuples(parsed_df.select("text", "value.a"), "text", "a")) == (
        dict.fromkeys(valid_payloads, 1) | dict.fromkeys(invalid_payloads)
    )


@pytest.mark.parametrize(
    ("shape", "kind"), [("struct<a:string>", dict), ("array<variant>", list)]
)
@given(seed=st.integers())
def test_json_parser_accepts_same_payloads_as_json_loads(spark, shape, kind, seed):
    def parses_as_expected_type(text: str) -> bool:
        try:
            return isinstance(json.loads(text), kind)
        except ValueError:
            return False

    rng = random.Random(seed)
    fragments = [
        '{"a":1}',
        "[1]",
        "{}",
        "[]",
        "null",
        '"x":',
        '"value":',
        "true",
        *'{}[],,:" \n',
    ]
    payloads = {
        "".join(rng.choices(fragments, k=rng.randint(1, 7))) for _ in range(3000)
    }
    parsed_df = with_parsed_json(
        create_df(spark, "text string", list(zip(payloads))), "v", col("text"), shape
    )
    accepted_payloads = {
        text for (text,) in collect_tuples(parsed_df.filter("v IS NOT NULL"), "text")
    }
    assert accepted_payloads == set(filter(parses_as_expected_type, payloads))


@pytest.mark.parametrize(
    "form",
    [
        "%s",
        '%s,"x":1',
        '%s,"closed":true} junk',
        'null,"value":%s',
        '%s],"x":[1',
        "%s]}",
    ],
)
def test_parsers_reject_bodies_that_escape_json_wrapper(spark, form):
    def create_templated_df(schema, row):
        return create_df(spark, schema, [row | {"body": form % row["body"]}])

    tick_df = create_templated_df(schemas.TICK_MESSAGES, tick_message(1, "10:00", 1))
    trade_df = create_templated_df(schemas.TRADE_MESSAGES, trade_message(1, "10:00", 1))
    listing_df = create_templated_df(
        schemas.MARKET_RESPONSES, response(1, [{"id": "bitcoin"}])
    )
    candle_df = create_templated_df(
        schemas.CANDLE_RESPONSES, response(1, [[0, 1, 1, 1, 1]], coin_id="bitcoin")
    )
    accepted_dfs = [
        ticks.parse_valid_ticks(tick_df),
        trades.parse_valid_trades(trade_df, read_pairs(spark)),
        parse_bar_lines(tick_df.select(col("body").alias("line"))).filter(
            "reason IS NULL"
        ),
        responses.tracked_listings(listing_df, read_coins(spark)),
        responses.explode_candle_elements(candle_df),
    ]
    assert [df.count() for df in accepted_dfs] == [form == "%s"] * 5


def test_trade_messages_get_first_matching_outcome(spark):
    expected_outcomes = {
        '{"data":{"s":"BTCUSDT","p":"100.5","t":7,"T":1776247220000}}': "accepted",
        '{"data":{"s":"ETHUSDT","p":"20"}}': "time_defaulted",
        '{"data":{"s":"ADAUSDT","p":"0","T":0}}': "time_defaulted",
        '{"data":{"s":"XRPUSDT","p":"abc","T":1776247220000}}': "unknown_pair",
        '{"data":{"s":"BTCUSDT","p":"abc"}}': "bad_price",
        '{"data":{"s":"BTCUSDT","p":"1","T":1776247220000000}}': "bad_time",
        '{"data":{"s":"BTCUSDT","p":""}}': "missing_field",
        '{"data":"BTCUSDT"}': "missing_field",
        "{oops": "bad_json",
    }
    rows = [
        (seq, None, at("12:00"), body) for seq, body in enumerate(expected_outcomes)
    ]
    messages_df = create_df(spark, schemas.TRADE_MESSAGES, rows)
    pairs_df = read_pairs(spark)

    assert (
        dict(
            collect_tuples(
                trades.with_outcome(messages_df, pairs_df), "body", "outcome"
            )
        )
        == expected_outcomes
    )
    valid_df = trades.parse_valid_trades(messages_df, pairs_df)
    assert collect_tuples(valid_df, "seq", *ticks.TICK_FIELDS, "trade_id") == [
        (0, "bitcoin", 100.5, at("10:00:20"), 7),
        (1, "ethereum", 20.0, at("12:00"), None),
        (2, "cardano", 0.0, at("12:00"), None),
    ]


def test_symbol_must_be_json_string_regardless_of_content(spark):
    non_string_symbols = [7, -1.5e30, True, [], {"a": 1}, float("nan")]
    string_symbols = ["1inch", '"quoted"', *map(json.dumps, non_string_symbols)]
    messages = [
        tick_message(seq, "10:00", 1, symbol)
        for seq, symbol in enumerate(string_symbols + non_string_symbols)
    ]
    decoded_df = ticks.parse_valid_ticks(
        create_df(spark, schemas.TICK_MESSAGES, messages)
    )
    assert collect_tuples(decoded_df, "seq", "symbol") == list(
        enumerate(string_symbols)
    )


def test_tick_serialization_round_trip_is_lossless(spark):
    rows = [
        (1, 'é"\n🪙', 0.1 + 0.2, at("10:00:00.000001")),
        (2, "", -1e-300, at("9999-12-31T23:59:59")),
    ]
    original_df = create_df(
        spark,
        "seq long, symbol string, price_usd double, event_timestamp timestamp",
        rows,
    )
    encoded_df = ticks.encode_ticks(
        original_df.withColumn("received_at", current_timestamp())
    )

    first_message = collect_records(encoded_df, "seq")[0]
    assert first_message["key"].decode() == rows[0][1]
    assert json.loads(first_message["value"]) == {
        "symbol": rows[0][1],
        "price_usd": 0.1 + 0.2,
        "event_timestamp": "2026-04-15T10:00:00.000001+00:00",
    }
    messages_df = encoded_df.select("seq", col("value").cast("string").alias("body"))
    assert collect_tuples(ticks.decode_ticks(messages_df), *original_df.columns) == rows


def test_tick_with_invalid_timestamp_is_dropped_or_defaults_to_epoch(spark):
    valid_message = tick_message(1, "10:00:00.123999", "1.5")
    invalid_time_message = valid_message | {
        "seq": 2,
        "body": '{"symbol": "a", "price_usd": 1, "event_timestamp": "soon"}',
    }
    messages_df = create_df(
        spark, schemas.TICK_MESSAGES, [valid_message, invalid_time_message]
    )
    valid_row = (1, 1.5, at("10:00:00.123"))
    columns = ("seq", "price_usd", "event_timestamp")
    assert collect_tuples(ticks.parse_valid_ticks(messages_df), *columns) == [valid_row]
    assert collect_tuples(
        ticks.parse_valid_ticks(messages_df, untimed_at_epoch=True), *columns
    ) == [
        valid_row,
        (2, 1.0, at("1970-01-01T00:00")),
    ]


def test_invalid_bar_lines_report_rejection_reason(spark):
    required_fields = {
        "symbol": "a",
        "price_usd": "-1",
        "event_timestamp": "2026-04-15T10:00:00Z",
    }
    expected_reasons = {
        json.dumps(required_fields | {"avg_price": None, "unknown": []}): None,
        json.dumps(required_fields | {"symbol": 7}): "bad_symbol",
        json.dumps(required_fields | {"price_usd": None}): "bad_price_usd",
        json.dumps(required_fields | {"record_count": 2.5}): "bad_record_count",
        json.dumps(required_fields | {"window_end": "10:00"}): "bad_window_end",
        json.dumps(required_fields)[:-1]: "bad_json",
    }
    lines_df = create_df(
        spark, "line string", [(line,) for line in [*expected_reasons, "", " \t\r"]]
    )
    assert (
        dict(collect_tuples(parse_bar_lines(lines_df), "line", "reason"))
        == expected_reasons
    )


def test_first_invalid_candle_truncates_only_its_own_response(spark):
    first_candle = [1776247200000, 1, 2, 0.5, 1.5]
    invalid_candle = [1776249000000, None, 2, 1, 1]
    last_candle = [
        1776250800007,
        1,
        2,
        1,
        2,
    ]
    rows = [
        response(1, [first_candle, invalid_candle, last_candle], coin_id="bitcoin"),
        response(2, [last_candle], coin_id="other"),
    ]
    elements_df = responses.explode_candle_elements(
        create_df(spark, schemas.CANDLE_RESPONSES, rows)
    )

    candles_df = responses.build_candle_rows(
        elements_df, read_coins(spark), at("12:00")
    )
    assert collect_tuples(
        candles_df, "symbol", "candle_time", "close", "ingested_at"
    ) == [
        ("BTC", "2026-04-15T10:00:00", 1.5, "2026-04-15T12:00:00"),
        ("OTHER", "2026-04-15T11:00:00.007000", 2.0, "2026-04-15T12:00:00"),
    ]
    rejected_rows = collect_tuples(
        elements_df.filter("reason IS NOT NULL"), "position", "reason", "candle"
    )
    assert [
        (reason, json.loads(candle_json)) for _, reason, candle_json in rejected_rows
    ] == [
        ("bad_candle", invalid_candle),
        ("after_bad_candle", last_candle),
    ]


def test_missing_listing_values_default_to_zero_or_empty_string(spark):
    body = '[{"id": "cardano", "current_price": 1, "current_price": "0.25", "market_cap": NaN}]'
    responses_df = create_df(spark, schemas.MARKET_RESPONSES, [response(1, body)])
    markets_df = responses.build_market_rows(
        responses_df, read_coins(spark), at("12:00")
    )
    assert collect_tuples(
        markets_df, "symbol", "name", "price_usd", "market_cap", "rank"
    ) == [("", "", 0.25, 0.0, 0)]
