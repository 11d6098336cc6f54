"""Edge-case dataset generators. All data, including the corrupted text, is synthetic."""

import json
import math
import random
from datetime import timedelta

from tests.support.building import at, bar, to_epoch_millis, response, tick_message

COINS = {
    "alpha": "AAA",
    "beta": "BBB",
    "twin": "BBB",
    "gamma": "ggg",
    "flat": "FLT",
    "idle": "IDL",
}
PAIRS = {
    "AAAUSD": "alpha",
    "AAAUSDC": "alpha",
    "BBBUSD": "beta",
    "FLTUSD": "flat",
    "7": "idle",
}
SYMBOL_VARIANTS = [
    "alpha",
    "Alpha",
    "AAA",
    "beta",
    "twin",
    "bbb",
    "GGG",
    " alpha",
    "émile",
    "",
]

EDGE_CASE_DOUBLES = [None, math.nan, math.inf, -math.inf, 0.0, -1.0, 2e7]
EDGE_CASE_NUMBERS = [
    None,
    "",
    "n/a",
    "1,250.5",
    " 1",
    "1d",
    "0x10",
    "NaN",
    math.nan,
    "1e999",
    True,
    [1],
]
EDGE_CASE_NUMBERS += ["0", "-1", "+2.5", ".5", "1E2", 3, 1e-9]
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "2026",
    "08:15:00",
    "2026-02-30T08:00:00",
    "2026-03-12",
    1773302400000,
]
EDGE_CASE_TIMESTAMPS += [
    "2026-03-12T24:00:00",
    "2026-03-12T08:00:00\n",
    "2026-03-12T08:00",
    "2026-3-12 8:00:00",
]
EDGE_CASE_TIMESTAMPS += [
    "2026-03-12 08:00:00Z",
    "2026-03-12T05:00:00.9999999-03:00",
    "2026-03-12T08:00:01.5",
]
EDGE_CASE_DATES = ["yesterday", "2026-02-30", "2026-3-9", "", "2026-03-09T00:00:00"]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    bars = _bars(rng)
    return {
        "coins": [
            {"coin_id": coin, "ticker": ticker} for coin, ticker in COINS.items()
        ],
        "coin_pairs": [{"pair": pair, "coin_id": coin} for pair, coin in PAIRS.items()],
        "trade_messages": _generate_trade_messages(rng),
        "tick_messages": _generate_tick_messages(rng),
        "minute_bars": bars,
        "bar_files": _generate_bar_files(rng, bars),
        "market_snapshots": _snapshots(rng),
        "ohlc_candles": _candles(rng),
        "market_responses": _generate_market_responses(rng),
        "candle_responses": _generate_candle_responses(rng),
        "trade_log": _generate_trade_messages(rng),
        "tick_log": _generate_tick_log(rng),
    }


def _corrupt_fields(
    rng: random.Random, row: dict, rate: float, **choices: list
) -> dict:
    overrides = {
        name: rng.choice(values)
        for name, values in choices.items()
        if rng.random() < rate
    }
    return row | overrides


def _generate_json_body(rng: random.Random, value) -> str | None:
    text = json.dumps(value)
    if rng.random() > 0.12:
        return text
    malformed = [
        None,
        "",
        "null",
        "7",
        "{}",
        "[]",
        text[:-1],
        text[: len(text) // 2],
        text + text,
    ]
    malformed += [
        text + " x",
        text + "}",
        f"[{text}]",
        text.replace('"', "'"),
        json.dumps(text),
    ]
    return rng.choice([*malformed, f" {text}\r"])


def _generate_trade_messages(rng: random.Random) -> list[dict]:
    rows, now = [], at("2026-03-12T23:50:00.000250")
    for i in range(900):
        now += timedelta(seconds=rng.choice([0, 0, 0.5, 1, 5]))
        data = {
            "s": rng.choice(["AAAUSD", *PAIRS]),
            "p": f"{rng.uniform(99, 101):.8f}",
            "q": rng.choice(["25", "0.123456789", "100", "400"]),
            "t": 2**53 + i // 4 - rng.choice([0, 0, 0, 1, 100]),
            "T": to_epoch_millis(now)
            - rng.choice([0, 0, 40, -300, 10_000, 10_001, 400_000]),
            "m": rng.random() < 0.5,
        }
        data = _corrupt_fields(
            rng,
            data,
            0.05,
            s=[None, "", "aaausd", "AAAUSD ", 7],
            p=EDGE_CASE_NUMBERS,
            q=EDGE_CASE_NUMBERS,
            t=[None, "x", 1.5, "12", 13.0, -4, 2**64],
            T=[
                None,
                0,
                "0",
                "",
                "soon",
                -1,
                1.5,
                data["T"] * 1000,
                str(data["T"]),
                float(data["T"]),
            ],
            m=[None, "true", 1],
        )
        envelope = _corrupt_fields(
            rng, {"stream": "s", "data": data}, 0.03, data=[None, "", [data], 5]
        )
        rows.append(
            {
                "seq": i**3 - 50,
                "received_at": now,
                "body": _generate_json_body(rng, envelope),
            }
        )
    return rows


def _generate_tick_messages(rng: random.Random) -> list[dict]:
    rows, now = [], at("2026-03-12T07:15:00")
    while now < at("2026-03-12T08:59:20"):
        now += timedelta(seconds=rng.choice([0, 0, 5, 10, 15]))
        event_time = now - timedelta(seconds=rng.choice([0, 0, 0, 0.001, 10, 70, 700]))
        symbol = rng.choice(["alpha", "alpha", "ALPHA", "beta", "flat", "émile"])
        price = 0.1 if symbol == "flat" else round(rng.gauss(100, 0.7), 1)
        tick = {
            "symbol": symbol,
            "price_usd": price,
            "event_timestamp": event_time.isoformat(),
        }
        tick = _corrupt_fields(
            rng,
            tick,
            0.04,
            symbol=[None, "", 7],
            price_usd=EDGE_CASE_NUMBERS,
            event_timestamp=EDGE_CASE_TIMESTAMPS,
        )
        body = _generate_json_body(rng, tick)
        for _ in range(400 if len(rows) == 0 else 1):
            rows.append(
                {"seq": 3 * len(rows), "shard": 0, "received_at": now, "body": body}
            )
    for event_time, price in {
        "23:50:10": 100,
        "23:51:10": 110,
        "23:59:59.999": 90,
    }.items():
        rows.append(
            tick_message(3 * len(rows), f"1969-12-31T{event_time}", price, "alpha")
        )
    return rows


def _generate_tick_log(rng: random.Random) -> list[dict]:
    """Generate a multi-day tick log with some event times near the epoch or long after arrival."""
    rows = []
    for start in ("2026-03-09T23:55:00", "2026-03-11T11:55:00"):
        for step in range(120):
            now = at(start) + timedelta(seconds=5 * step)
            lead_seconds = rng.choice(
                [0, 0, 0, -70, -700, 10, 10.001, 420, 3e8, -now.timestamp() - 5]
            )
            event_time = f"{now + timedelta(seconds=lead_seconds):%Y-%m-%dT%H:%M:%S.%f}"
            price = rng.randint(-1, 9)
            symbol = rng.choice(SYMBOL_VARIANTS[:3])
            rows.append(
                tick_message(len(rows), event_time, price, symbol)
                | {"received_at": now}
            )
    return rows


def _bars(rng: random.Random) -> list[dict]:
    sessions = {
        "03-02T09:00": 3,
        "03-09T23:20": 80,
        "03-11T14:30": 50,
        "03-11T23:30": 130,
    }
    sessions |= {"03-12T04:50": 20, "03-12T07:10": 10, "03-13T00:00": 2}
    minutes = [
        at(f"2026-{start}") + timedelta(minutes=step)
        for start, length in sessions.items()
        for step in range(length)
    ]
    market_returns = [rng.gauss(0, 0.004) for _ in minutes]
    rows = []
    for symbol, beta in {
        "alpha": 1,
        "beta": 1,
        "twin": -1,
        "gamma": 0.3,
        "émile": 0,
    }.items():
        price = 100.0
        for minute, market_return in zip(minutes, market_returns):
            price = round(
                price * math.exp(beta * market_return + rng.gauss(0, 0.002)), 2
            )
            price_stats = {
                "min_price": price - 0.25,
                "max_price": price + 0.5,
                "price_stddev": 0.125,
            }
            if rng.random() < 0.9:
                rows.append(
                    bar(
                        minute,
                        price,
                        symbol,
                        record_count=rng.randint(1, 9),
                        **price_stats,
                    )
                )
    for row in rng.sample(rows, 250):
        end = row["event_timestamp"]
        rows.append(
            _corrupt_fields(
                rng,
                row,
                0.15,
                symbol=SYMBOL_VARIANTS,
                price_usd=[*EDGE_CASE_DOUBLES[1:-1], 101.5],
                **dict.fromkeys(
                    ["avg_price", "min_price", "max_price", "open_price"],
                    EDGE_CASE_DOUBLES,
                ),
                price_stddev=EDGE_CASE_DOUBLES,
                record_count=[None, 0, -3, 25_000],
                window_start=[None, end],
                window_end=[None, end + timedelta(minutes=1)],
                event_timestamp=[
                    end + timedelta(seconds=30),
                    end - timedelta(microseconds=1),
                ],
            )
        )
    rows += [bar(minute, 0.1, "flat") for minute in minutes]
    return rows + [rows[40]] * 600 + [bar(minutes[50], 5.0, "once", record_count=None)]


def _generate_bar_files(rng: random.Random, bars: list[dict]) -> list[dict]:
    def generate_line() -> str:
        row = json.loads(
            json.dumps(rng.choice(bars), default=lambda ts: ts.isoformat())
        )
        row = _corrupt_fields(
            rng,
            row,
            0.08,
            symbol=[None, 7, ""],
            **dict.fromkeys(
                ["price_usd", "max_price", "record_count"], EDGE_CASE_NUMBERS
            ),
            **dict.fromkeys(["window_start", "event_timestamp"], EDGE_CASE_TIMESTAMPS),
            writer=["v2"],
        )
        return _generate_json_body(rng, row) or " "

    contents = [
        rng.choice(["\n", "\r\n", "\n\n"]).join(
            generate_line() for _ in range(rng.randint(0, 6))
        )
        for _ in range(100)
    ]
    return [
        {
            "object_path": f"bars/{i}.jsonl",
            "written_at": at("07:00"),
            "content": content,
        }
        for i, content in enumerate(contents + contents[:5])
    ]


def _snapshots(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(500):
        day = at("2026-02-28") + timedelta(days=rng.randrange(13))
        ingested_at = day + timedelta(hours=rng.choice([24, 30, 39]))
        row = {
            "symbol": rng.choice([*SYMBOL_VARIANTS, *(f"C{i}" for i in range(25))]),
            "name": rng.choice(["One", "Two", "Über"]),
            "price_usd": rng.choice([1.0, 2.0]),
            "market_cap": rng.choice([1e10, 1e9, 1e9 - 1, 1e8, rng.uniform(1, 2e9)]),
            "volume_24h": 1000.0,
            "price_change": float(rng.randint(-3, 3)),
            "rank": rng.randint(0, 120),
            "fdv": 5e9,
            "snapshot_date": day.date().isoformat(),
            "ingested_at": ingested_at.isoformat(),
        }
        edge_cases = dict.fromkeys(
            ["price_usd", "market_cap", "volume_24h", "price_change"], EDGE_CASE_DOUBLES
        )
        edge_cases |= {
            "name": [None, ""],
            "rank": [None],
            "ingested_at": [None, "later"],
        }
        rows.append(
            _corrupt_fields(rng, row, 0.08, snapshot_date=EDGE_CASE_DATES, **edge_cases)
        )
    return rows + rows[:40] + [rows[0] | {"symbol": "UNDATED", "snapshot_date": "?"}]


def _candles(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(900):
        start = rng.choice(
            ["2026-03-11T10:00"] * 4 + ["2026-03-07T12:00", "2025-12-01T00:00"]
        )
        candle_time = at(start) + timedelta(minutes=30 * rng.randrange(44))
        open_price = float(rng.randint(98, 102))
        close_price = float(rng.randint(98, 102))
        row = {
            "symbol": rng.choice(["AAA", "AAA", *SYMBOL_VARIANTS]),
            "candle_time": rng.choice(
                [candle_time.isoformat(), f"{candle_time:%Y-%m-%d %H:%M:%S}"]
            ),
            **{"open": open_price, "high": 103.25, "low": 97.5, "close": close_price},
            "snapshot_date": rng.choice(["2026-03-10", "2026-03-11"]),
            "ingested_at": rng.choice(
                ["2026-03-12T06:00:00", "2026-03-12T07:00:00", None]
            ),
        }
        edge_cases = dict.fromkeys(["open", "high", "low", "close"], EDGE_CASE_DOUBLES)
        timestamps = [ts for ts in EDGE_CASE_TIMESTAMPS if isinstance(ts, str)]
        rows.append(
            _corrupt_fields(
                rng,
                row,
                0.05,
                candle_time=timestamps,
                snapshot_date=EDGE_CASE_DATES,
                **edge_cases,
            )
        )
    flat_prices = dict.fromkeys(["open", "high", "low", "close"], 0.1)
    return rows + [row | flat_prices | {"symbol": "FLT"} for row in rows[:40]]


def _generate_responses(
    rng: random.Random, bodies: list, coins: list[str]
) -> list[dict]:
    days = ["2026-03-11", "2026-03-12"] * 3 + ["2026-02-30"]
    rows = [
        response(
            response_id,
            _generate_json_body(rng, body),
            rng.choice(days),
            rng.choice([200] * 8 + [429, None]),
            coin_id=rng.choice(coins),
            fetched_at=at(rng.choice(["06:00", "07:00"])),
        )
        for response_id, body in enumerate(bodies)
    ]
    return rows + [response(len(rows), bodies[0], "2026-03-13", 503, coin_id=coins[0])]


def _generate_market_responses(rng: random.Random) -> list[dict]:
    def generate_listing():
        coin = rng.choice(list(COINS))
        row = {
            "id": coin,
            "symbol": COINS[coin].lower(),
            "name": coin.title(),
            "roi": {"id": "x"},
        }
        row |= {
            "current_price": 1.25,
            "market_cap": rng.choice([5, 10**12]),
            "total_volume": 9,
        }
        row |= {
            "market_cap_rank": rng.choice([3, 4.9]),
            "price_change_percentage_24h": -1.5,
        }
        edge_cases = dict.fromkeys(
            ["current_price", "market_cap", "market_cap_rank"], EDGE_CASE_NUMBERS
        )
        row = _corrupt_fields(
            rng,
            row,
            0.25,
            id=[None, "Alpha", "other"],
            symbol=[None],
            name=[None],
            **edge_cases,
        )
        return rng.choice([row] * 9 + [None, json.dumps(row), [row]])

    return _generate_responses(
        rng, [[generate_listing() for _ in range(5)] for _ in range(40)], ["unused"]
    )


def _generate_candle_responses(rng: random.Random) -> list[dict]:
    def generate_candle(step: int):
        epoch_ms = to_epoch_millis(at("2026-03-12T05:00") + timedelta(hours=2 * step))
        valid = [epoch_ms, rng.randint(98, 102), 103.25, 97.5, rng.randint(98, 102)]
        edge_cases = [
            None,
            valid[:4],
            [*valid, 0],
            json.dumps(valid),
            {"t": epoch_ms},
            [str(x) for x in valid],
        ]
        edge_cases += [
            [epoch_ms * 1000, *valid[1:]],
            [epoch_ms + 7, *valid[1:]],
            [epoch_ms + 0.5, *valid[1:]],
        ]
        edge_cases += [[*valid[:4], rng.choice(EDGE_CASE_NUMBERS)]] * 3
        return rng.choice(edge_cases) if rng.random() < 0.1 else valid

    bodies = [
        [generate_candle(step) for step in range(rng.choice([0, 12, 12, 12]))]
        for _ in range(70)
    ]
    return _generate_responses(rng, bodies, [*COINS, "unlisted", "Alpha"])
