"""Parsing, validation and deduplication of trades from raw exchange messages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, min_by, struct, when

from tickloom.functions.numbers import parse_number, parse_whole_number
from tickloom.functions.payloads import (
    with_columns_no_pushdown,
    json_boolean,
    json_text,
    with_parsed_json,
)
from tickloom.functions.times import from_epoch_millis

# Maps each field of a message's `data` object, as `name:type`, to its output column.
_WIRE_FIELDS = {
    "s:variant": "pair_value",
    "p:string": "price_text",
    "q:string": "quantity_text",
    "t:string": "id_text",
    "T:string": "time_text",
    "m:variant": "seller_value",
}

REJECTION_REASONS = (
    "bad_json",
    "missing_field",
    "unknown_pair",
    "bad_price",
    "bad_time",
)


def parse_valid_trades(messages: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return one trade per message that has a known pair, a numeric price and a valid timestamp.

    Non-positive prices and duplicate deliveries are kept. `trade_ms` is the exchange timestamp;
    when it is missing or 0, event_timestamp falls back to received_at.
    """
    trades = _decode(messages).filter(
        col("price_usd").isNotNull() & col("event_timestamp").isNotNull()
    )
    return trades.join(pairs, "pair").select(
        "seq",
        "received_at",
        "pair",
        parse_whole_number(col("id_text")).alias("trade_id"),
        col("coin_id").alias("symbol"),
        "price_usd",
        "event_timestamp",
        "trade_ms",
        "price_text",
        "quantity_text",
        parse_number(col("quantity_text")).alias("quantity"),
        json_boolean(col("seller_value")).alias("seller_initiated"),
    )


def with_outcome(messages: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add an `outcome`: the first match in `REJECTION_REASONS`, `time_defaulted` or `accepted`."""
    # A message whose `data` is not an object fails the typed parse but may still be valid JSON.
    unparsed_body = when(col("envelope").isNull(), col("body"))
    decoded_df = with_parsed_json(
        _decode(messages), "any_object", unparsed_body, "struct<data:string>"
    )
    pair_text = col("pair_value").cast("string")
    price_text = col("price_text")
    has_required_fields = coalesce((pair_text != "") & (price_text != ""), lit(False))
    outcome = (
        when(col("envelope").isNull() & col("any_object").isNull(), "bad_json")
        .when(~has_required_fields, "missing_field")
        .when(col("coin_id").isNull(), "unknown_pair")
        .when(col("price_usd").isNull(), "bad_price")
        .when(col("event_timestamp").isNull(), "bad_time")
        .when(col("trade_ms") > 0, "accepted")
        .otherwise("time_defaulted")
    )
    return decoded_df.join(pairs, "pair", "left").select(
        *messages.columns, outcome.alias("outcome")
    )


def was_executed() -> Column:
    """Return a predicate that is true when a trade's price and quantity are both positive."""
    return (col("price_usd") > 0) & (col("quantity") > 0)


def deduplicate_trades(trades: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate by pair and trade id, keeping the row with the lowest seq.

    Trades without an id are all kept. Returns pair, symbol, trade_id, seq and `columns`.
    """
    fallback_key = when(col("trade_id").isNull(), col("seq")).alias("own_seq")
    # Each min_by shuffles its own copy of seq, so use a single one over a struct of all columns.
    first_record = min_by(struct("seq", *columns), "seq").alias("first")
    grouped_trades = trades.groupBy("pair", "symbol", "trade_id", fallback_key)
    return grouped_trades.agg(first_record).select(
        "pair", "symbol", "trade_id", "first.*"
    )


def _decode(messages: DataFrame) -> DataFrame:
    schema = f"struct<data:struct<{', '.join(_WIRE_FIELDS)}>>"
    parsed_df = with_parsed_json(messages, "envelope", col("body"), schema)
    # Spark resolves column names case-insensitively, so rename `t` and `T` by position.
    flattened_df = parsed_df.select("*", "envelope.data.*").toDF(
        *parsed_df.columns, *_WIRE_FIELDS.values()
    )
    typed_df = with_columns_no_pushdown(
        flattened_df,
        pair=json_text(col("pair_value")),
        price_usd=parse_number(col("price_text")),
        trade_ms=parse_whole_number(col("time_text")),
    )
    is_time_missing = col("time_text").isNull() | (col("trade_ms") == 0)
    event_time = when(is_time_missing, col("received_at")).otherwise(
        from_epoch_millis(col("trade_ms"))
    )
    return typed_df.withColumn("event_timestamp", event_time)
