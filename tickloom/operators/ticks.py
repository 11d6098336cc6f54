"""Encoding and decoding of tick messages: JSON with symbol, price_usd and an ISO event_timestamp."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    struct,
    timestamp_millis,
    to_json,
    when,
)

from tickloom.functions.numbers import parse_number
from tickloom.functions.payloads import (
    with_columns_no_pushdown,
    json_text,
    with_parsed_json,
)
from tickloom.functions.times import (
    ISO_TIME_FORMAT,
    MILLISECOND,
    floor_time,
    parse_iso_time,
)

TICK_FIELDS = ("symbol", "price_usd", "event_timestamp")

# Read the price as a string because quoted numbers are also valid.
_TICK_SCHEMA = "struct<symbol:variant, price_usd:string, event_timestamp:string>"


def encode_ticks(ticks: DataFrame) -> DataFrame:
    """Serialize ticks to UTF-8 JSON topic records keyed by symbol, keeping seq and received_at."""
    value = to_json(struct(*TICK_FIELDS), {"timestampFormat": ISO_TIME_FORMAT})
    key = col("symbol").cast("binary").alias("key")
    return ticks.select(key, value.cast("binary").alias("value"), "seq", "received_at")


def decode_ticks(messages: DataFrame) -> DataFrame:
    """Replace each message's body with the three tick fields. Unparseable fields are null."""
    return _decode(messages).drop("body", "tick")


def with_tick_outcome(messages: DataFrame) -> DataFrame:
    """Add an `outcome`: `bad_json`, `bad_<field>` for the first invalid field, or `accepted`."""
    outcome = when(col("tick").isNull(), "bad_json")
    for field in TICK_FIELDS:
        outcome = outcome.when(col(field).isNull(), f"bad_{field}")
    classified_df = _decode(messages).withColumn(
        "outcome", outcome.otherwise("accepted")
    )
    return classified_df.select(*messages.columns, "outcome")


def parse_valid_ticks(messages: DataFrame, untimed_at_epoch: bool = False) -> DataFrame:
    """Return (seq, symbol, price_usd, event_timestamp) for every parseable tick.

    Timestamps are truncated to milliseconds. Symbols are not normalized, and duplicates and
    non-positive prices are kept. A tick without a parseable timestamp is dropped, or dated
    1970-01-01 if `untimed_at_epoch` is set.
    """
    return _decode_valid_messages(messages, untimed_at_epoch).select(
        "seq", *TICK_FIELDS
    )


def with_future_timestamp_check(
    messages: DataFrame, max_clock_skew: timedelta
) -> DataFrame:
    """Return the messages `parse_valid_ticks` accepts, with tick fields and a `too_early` flag.

    The flag is true when event_timestamp is more than `max_clock_skew` after received_at. Messages
    with a null received_at are never flagged.
    """
    is_future_dated = col("event_timestamp") > col("received_at") + max_clock_skew
    return _decode_valid_messages(messages).withColumn(
        "too_early", coalesce(is_future_dated, lit(False))
    )


def _decode_valid_messages(
    messages: DataFrame, untimed_at_epoch: bool = False
) -> DataFrame:
    event_time = floor_time("event_timestamp", MILLISECOND)
    if untimed_at_epoch:
        event_time = coalesce(event_time, timestamp_millis(lit(0)))
    ticks = _decode(messages).drop("tick").withColumn("event_timestamp", event_time)
    return ticks.dropna(subset=TICK_FIELDS)


def _decode(messages: DataFrame) -> DataFrame:
    return with_columns_no_pushdown(
        with_parsed_json(messages, "tick", col("body"), _TICK_SCHEMA),
        symbol=json_text(col("tick.symbol")),
        price_usd=parse_number(col("tick.price_usd")),
        event_timestamp=parse_iso_time(col("tick.event_timestamp")),
    )
