"""Explicit schemas for all inputs and stored tables. Schemas are never inferred from files.

Parquet does not enforce nullability, so `sources.storage.Table` checks required columns on write.
"""

from collections.abc import Sequence

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
DOUBLE = DoubleType()
LONG = LongType()
INT = IntegerType()
TIMESTAMP = TimestampType()
DATE = DateType()
BOOLEAN = BooleanType()
BINARY = BinaryType()


def build_schema(
    *bases: StructType, required: Sequence[str] = (), **columns: DataType
) -> StructType:
    """Build a schema from the fields of `bases` plus `columns`, nullable unless `required`."""
    new_fields = [
        StructField(name, dtype, name not in required)
        for name, dtype in columns.items()
    ]
    return StructType([field for base in bases for field in base] + new_fields)


def double_columns(schema: StructType) -> list[str]:
    """Return the names of the double columns, which can hold NaN or infinity."""
    return [field.name for field in schema if field.dataType == DOUBLE]


# Lookup tables

COINS = build_schema(coin_id=STRING, ticker=STRING, required=["coin_id", "ticker"])

COIN_PAIRS = build_schema(pair=STRING, coin_id=STRING, required=["pair", "coin_id"])

# Unparsed input messages, files and responses

TRADE_MESSAGES = build_schema(
    seq=LONG,
    channel=STRING,
    received_at=TIMESTAMP,
    body=STRING,
    required=["seq", "received_at"],
)

TICK_MESSAGES = build_schema(
    seq=LONG,
    shard=INT,
    message_key=STRING,
    received_at=TIMESTAMP,
    body=STRING,
    required=["seq", "shard", "received_at"],
)

TOPIC_RECORDS = build_schema(key=BINARY, value=BINARY, seq=LONG, received_at=TIMESTAMP)

BAR_FILES = build_schema(
    object_path=STRING,
    written_at=TIMESTAMP,
    content=STRING,
    required=["object_path", "written_at", "content"],
)

MARKET_RESPONSES = build_schema(
    response_id=LONG,
    snapshot_date=STRING,
    fetched_at=TIMESTAMP,
    http_status=INT,
    body=STRING,
    required=["response_id", "snapshot_date", "fetched_at"],
)

CANDLE_RESPONSES = build_schema(
    response_id=LONG,
    snapshot_date=STRING,
    coin_id=STRING,
    fetched_at=TIMESTAMP,
    http_status=INT,
    body=STRING,
    required=["response_id", "snapshot_date", "coin_id", "fetched_at"],
)

# Raw tables

BARS = build_schema(
    symbol=STRING,
    price_usd=DOUBLE,
    avg_price=DOUBLE,
    min_price=DOUBLE,
    max_price=DOUBLE,
    price_stddev=DOUBLE,
    open_price=DOUBLE,
    close_price=DOUBLE,
    record_count=LONG,
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    event_timestamp=TIMESTAMP,
    required=["symbol", "price_usd", "event_timestamp"],
)

# Each stored bar records its source file in the lake, which makes loads idempotent.
STORED_BARS = build_schema(BARS, source_file=STRING)

MARKETS = build_schema(
    symbol=STRING,
    name=STRING,
    price_usd=DOUBLE,
    market_cap=DOUBLE,
    volume_24h=DOUBLE,
    price_change=DOUBLE,
    rank=LONG,
    fdv=DOUBLE,
    snapshot_date=STRING,
    ingested_at=STRING,
    required=["symbol", "snapshot_date"],
)

CANDLES = build_schema(
    symbol=STRING,
    candle_time=STRING,
    open=DOUBLE,
    high=DOUBLE,
    low=DOUBLE,
    close=DOUBLE,
    snapshot_date=STRING,
    ingested_at=STRING,
    required=["symbol", "candle_time", "snapshot_date"],
)

# Marts

PRICE_MART = build_schema(
    BARS,
    event_date=DATE,
    name=STRING,
    market_cap=DOUBLE,
    volume_24h=DOUBLE,
    daily_price_change_pct=DOUBLE,
    market_cap_rank=LONG,
    fdv=DOUBLE,
    market_cap_category=STRING,
)

VOLATILITY_MART = build_schema(
    symbol=STRING,
    window_hour=TIMESTAMP,
    avg_price_stddev=DOUBLE,
    hourly_range=DOUBLE,
    hourly_range_pct=DOUBLE,
    window_count=LONG,
    hourly_avg_price=DOUBLE,
    hourly_low=DOUBLE,
    hourly_high=DOUBLE,
    avg_candle_range=DOUBLE,
    avg_candle_change_pct=DOUBLE,
    bullish_candles=LONG,
    bearish_candles=LONG,
    total_candles=LONG,
    composite_volatility_score=DOUBLE,
    required=["symbol", "window_hour"],
)

# Curated tables, with one row per key

COMPACT_BARS = build_schema(BARS, copies=LONG, compacted_at=TIMESTAMP)

CANDLE_HISTORY = build_schema(
    ticker=STRING,
    candle_time=TIMESTAMP,
    open=DOUBLE,
    high=DOUBLE,
    low=DOUBLE,
    close=DOUBLE,
    snapshot_date=DATE,
    required=["ticker", "candle_time"],
)

TRADE_SKETCHES = build_schema(
    symbol=STRING,
    received_hour=TIMESTAMP,
    messages=LONG,
    trade_sketch=BINARY,
    price_sketch=BINARY,
    required=["symbol", "received_hour"],
)

# Tables maintained by streaming queries

LIVE_PRICES = build_schema(
    symbol=STRING,
    price_usd=DOUBLE,
    event_timestamp=TIMESTAMP,
    min_price=DOUBLE,
    max_price=DOUBLE,
    ticks=LONG,
    required=["symbol"],
)

ARCHIVED_TRADES = build_schema(
    seq=LONG,
    pair=STRING,
    trade_id=LONG,
    symbol=STRING,
    price_usd=DOUBLE,
    event_timestamp=TIMESTAMP,
    quantity=DOUBLE,
    received_at=TIMESTAMP,
    required=["seq", "pair", "event_timestamp"],
)

TRADE_ID_RANGES = build_schema(
    pair=STRING, has_id=BOOLEAN, hour=STRING, least=LONG, greatest=LONG
)

HIGHEST_TRADE_IDS = build_schema(pair=STRING, has_id=BOOLEAN, highest=LONG)

TRADE_METRICS = build_schema(
    open_price=DOUBLE,
    close_price=DOUBLE,
    min_price=DOUBLE,
    max_price=DOUBLE,
    trades=LONG,
    volume=DOUBLE,
    turnover_usd=DOUBLE,
    late_trades=LONG,
)

HOURLY_TRADE_METRICS = build_schema(
    build_schema(symbol=STRING, trade_hour=TIMESTAMP), TRADE_METRICS
)

DAILY_TRADE_METRICS = build_schema(
    build_schema(symbol=STRING, trade_date=DATE), TRADE_METRICS
)

BREAKOUT_ALERTS = build_schema(
    symbol=STRING,
    window_start=TIMESTAMP,
    direction=STRING,
    seq=LONG,
    event_timestamp=TIMESTAMP,
    price_usd=DOUBLE,
    prior_low=DOUBLE,
    prior_high=DOUBLE,
    required=["symbol", "window_start", "direction"],
)

# Rejected and quarantined rows, and reports

REJECTED_TRADES = build_schema(TRADE_MESSAGES, outcome=STRING)

REJECTED_TICKS = build_schema(
    seq=LONG,
    shard=INT,
    message_key=STRING,
    received_at=TIMESTAMP,
    body=STRING,
    reason=STRING,
)

REJECTED_BAR_LINES = build_schema(source_file=STRING, line=STRING, reason=STRING)

REJECTED_CANDLES = build_schema(
    response_id=LONG,
    coin_id=STRING,
    snapshot_date=STRING,
    position=INT,
    candle=STRING,
    reason=STRING,
)

QUARANTINED_BARS = build_schema(COMPACT_BARS, reason=STRING)

ASSERTION_REPORT = build_schema(
    model=STRING,
    column_name=STRING,
    rule=STRING,
    failures=LONG,
    passed=BOOLEAN,
    row_count=LONG,
    refreshed_at=TIMESTAMP,
)
