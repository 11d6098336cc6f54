"""Aggregate ticks into price bars and parse bars from JSON lines."""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lit,
    max_by,
    min_by,
    struct,
    when,
    window,
)

from tickloom import schemas
from tickloom.functions.numbers import PRICE_DECIMALS, parse_number, parse_whole_number
from tickloom.functions.payloads import (
    with_columns_no_pushdown,
    json_text,
    with_parsed_json,
)
from tickloom.functions.statistics import population_stddev
from tickloom.functions.times import parse_iso_time

BAR_WIDTH = "1 minute"
BAR_KEY = ["symbol", "event_timestamp"]

TickOrder = Literal["arrival", "event_time"]

_ROUNDED_COLUMNS = (
    "avg_price",
    "min_price",
    "max_price",
    "price_stddev",
    "open_price",
    "close_price",
)

_FIELD_PARSERS = {
    schemas.STRING: json_text,
    schemas.DOUBLE: parse_number,
    schemas.LONG: parse_whole_number,
    schemas.TIMESTAMP: parse_iso_time,
}


def window_statistics(
    ticks: DataFrame, width: str = BAR_WIDTH, order: TickOrder = "arrival"
) -> DataFrame:
    """Compute unrounded price statistics per symbol and non-empty, epoch-aligned `window`.

    Open and close are the first and last ticks by arrival or, with `event_time`, by timestamp with
    price as the tiebreaker. Every statistic has a fixed-size partial aggregate, so shuffle size
    and streaming state do not grow with a coin's tick volume.
    """
    sort_keys = {
        "arrival": col("seq"),
        "event_time": struct("event_timestamp", "price_usd"),
    }
    return ticks.groupBy(window("event_timestamp", width), "symbol").agg(
        avg("price_usd").alias("avg_price"),
        F.min("price_usd").alias("min_price"),
        F.max("price_usd").alias("max_price"),
        population_stddev("price_usd").alias("price_stddev"),
        min_by("price_usd", sort_keys[order]).alias("open_price"),
        max_by("price_usd", sort_keys[order]).alias("close_price"),
        count("*").alias("record_count"),
    )


def price_bars(
    ticks: DataFrame, width: str = BAR_WIDTH, order: TickOrder = "arrival"
) -> DataFrame:
    """Build bars for storage, with statistics to six decimals and the exact close as price_usd.

    A bar's timestamp is the end of its window, so the 23:59 bar belongs to the next day.
    """
    return window_statistics(ticks, width, order).select(
        "symbol",
        col("close_price").alias("price_usd"),
        *(F.round(name, PRICE_DECIMALS).alias(name) for name in _ROUNDED_COLUMNS),
        "record_count",
        col("window.start").alias("window_start"),
        col("window.end").alias("window_end"),
        col("window.end").alias("event_timestamp"),
    )


def parse_bar_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-blank `line`, adding the twelve bar columns and a rejection `reason`.

    `reason` is null for a valid line. Otherwise it is `bad_json`, or names the first field that
    has the wrong type or is required but missing, such as `bad_max_price`.
    """
    fields_ddl = ", ".join(
        f"{field.name}:{'variant' if field.dataType == schemas.STRING else 'string'}"
        for field in schemas.BARS
    )
    non_blank_lines = lines.filter(col("line").rlike(r"(?U)\S"))
    parsed = with_parsed_json(
        non_blank_lines, "bar", col("line"), f"struct<{fields_ddl}>"
    )
    bar = col("bar")
    typed_cols = {
        field.name: _FIELD_PARSERS[field.dataType](bar[field.name])
        for field in schemas.BARS
    }

    reason = when(bar.isNull(), "bad_json")
    for field in schemas.BARS:
        expects_value = bar[field.name].isNotNull() if field.nullable else lit(True)
        reason = reason.when(
            expects_value & col(field.name).isNull(), f"bad_{field.name}"
        )
    return (
        with_columns_no_pushdown(parsed, **typed_cols)
        .withColumn("reason", reason)
        .drop("bar")
    )
