"""Parse the market-data provider's responses into raw market and candle rows."""

from datetime import datetime
from http import HTTPStatus

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    coalesce,
    col,
    desc,
    get,
    lit,
    nullifzero,
    posexplode,
    struct,
    to_json,
    transform,
    try_variant_get,
    upper,
    when,
    zeroifnull,
)

from tickloom import schemas
from tickloom.functions.numbers import parse_number, parse_whole_number
from tickloom.functions.payloads import (
    with_columns_no_pushdown,
    json_text,
    with_parsed_json,
)
from tickloom.functions.times import as_utc, from_epoch_millis, format_iso_timestamp
from tickloom.operators.picking import keep_max_by_key, top_n_per_key

# Maps each numeric column of the market table to its source field in a listing.
LISTING_NUMERIC_FIELDS = {
    "price_usd": "current_price",
    "market_cap": "market_cap",
    "volume_24h": "total_volume",
    "price_change": "price_change_percentage_24h",
    "rank": "market_cap_rank",
    "fdv": "fully_diluted_valuation",
}

# A candle is an array containing a timestamp in epoch milliseconds, followed by these prices.
CANDLE_PRICE_FIELDS = ("open", "high", "low", "close")

_FETCH_ORDER = ["fetched_at", "response_id"]


def is_successful_response() -> Column:
    """Return whether the response is HTTP 200; false for a timeout (null status)."""
    return col("http_status").eqNullSafe(HTTPStatus.OK.value)


def with_elements(responses: DataFrame) -> DataFrame:
    """Parse the body into `elements`; null unless the request succeeded with a valid JSON array."""
    return with_parsed_json(
        responses,
        "elements",
        when(is_successful_response(), col("body")),
        "array<variant>",
    )


def tracked_listings(responses: DataFrame, coins: DataFrame) -> DataFrame:
    """Return the most recently fetched listing per tracked coin and snapshot date.

    Missing strings default to empty, and missing or unparseable numbers default to 0.
    """

    def get_field(name: str, data_type: str = "string") -> Column:
        return try_variant_get("listing", f"$.{name}", data_type)

    pages = with_elements(responses)
    listings = pages.select(
        "snapshot_date", *_FETCH_ORDER, posexplode("elements").alias("place", "listing")
    )
    value_cols = {
        "symbol": upper(coalesce(get_field("symbol"), lit(""))),
        "name": coalesce(get_field("name"), lit("")),
    }
    for column, source_field in LISTING_NUMERIC_FIELDS.items():
        data_type = schemas.MARKETS[column].dataType
        value_cols[column] = zeroifnull(
            parse_number(get_field(source_field)).try_cast(data_type)
        )
    typed_listings = with_columns_no_pushdown(
        listings, coin_id=json_text(get_field("id", "variant")), **value_cols
    )
    latest = keep_max_by_key(
        typed_listings,
        ["coin_id", "snapshot_date"],
        [*_FETCH_ORDER, "place"],
        carry=list(value_cols),
    )
    return latest.join(coins, "coin_id", "left_semi").select(
        "snapshot_date", "coin_id", *value_cols
    )


def build_market_rows(
    responses: DataFrame, coins: DataFrame, loaded_at: datetime
) -> DataFrame:
    """Build rows for the raw market table. Coins that share a symbol remain separate rows."""
    listings = tracked_listings(responses, coins).withColumn(
        "ingested_at", _format_load_timestamp(loaded_at)
    )
    return listings.select(schemas.MARKETS.names)


def top_markets(responses: DataFrame, coins: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top `limit` tracked coins by market cap for each snapshot date."""
    order_by = [desc("market_cap"), "coin_id"]
    top_coins = top_n_per_key(
        tracked_listings(responses, coins), ["snapshot_date"], order_by, limit
    )
    return top_coins.select(
        "snapshot_date", "position", "coin_id", "market_cap", "price_usd"
    )


def parse_candle_responses(responses: DataFrame) -> DataFrame:
    """Add `elements`, the parsed `candles` and `kept`, the number of leading valid candles."""
    raw_candles = transform(
        "elements", lambda element: element.try_cast("array<string>")
    )
    candles = transform(transform(raw_candles, _parse_candle), _validate_candle)
    first_invalid_position = nullifzero(array_position(col("candles.good"), False))
    accepted_count = coalesce(
        (first_invalid_position - 1).cast("int"), array_size("candles")
    )
    return with_columns_no_pushdown(
        with_elements(responses), candles=candles
    ).withColumn("kept", accepted_count)


def explode_candle_elements(responses: DataFrame) -> DataFrame:
    """Explode the latest valid response per coin and snapshot date into one row per element.

    The first invalid element and everything after it are rejected. `reason` is null for accepted
    candles, `bad_candle` for invalid elements and `after_bad_candle` for valid ones that follow an
    invalid one. Rejected elements keep their JSON text in `candle`.
    """
    accepted_count = col("kept")
    position = col("position")
    valid_responses = parse_candle_responses(responses).filter(
        col("elements").isNotNull()
    )
    with_rejects = valid_responses.withColumn(
        "rejects", F.slice("elements", accepted_count + 1, array_size("elements"))
    )
    latest = keep_max_by_key(
        with_rejects,
        ["coin_id", "snapshot_date"],
        _FETCH_ORDER,
        carry=["candles", "kept", "rejects"],
    )
    rejection_reason = when(col("parsed.good"), "after_bad_candle").otherwise(
        "bad_candle"
    )
    return latest.select("*", posexplode("candles").alias("position", "parsed")).select(
        "response_id",
        "coin_id",
        "snapshot_date",
        "position",
        *(col(f"parsed.{name}") for name in ("time", *CANDLE_PRICE_FIELDS)),
        to_json(get("rejects", position - accepted_count)).alias("candle"),
        when(position >= accepted_count, rejection_reason).alias("reason"),
    )


def build_candle_rows(
    elements: DataFrame, coins: DataFrame, loaded_at: datetime
) -> DataFrame:
    """Build raw candle table rows from the elements accepted by `explode_candle_elements`."""
    accepted = elements.filter(col("reason").isNull()).join(coins, "coin_id", "left")
    derived_cols = {
        "symbol": coalesce("ticker", upper("coin_id")),
        "candle_time": format_iso_timestamp(col("time")),
        "ingested_at": _format_load_timestamp(loaded_at),
    }
    return accepted.withColumns(derived_cols).select(schemas.CANDLES.names)


def _parse_candle(texts: Column) -> Column:
    timestamp = from_epoch_millis(parse_whole_number(get(texts, 0)))
    prices = [
        parse_number(get(texts, i)).alias(name)
        for i, name in enumerate(CANDLE_PRICE_FIELDS, 1)
    ]
    return struct(timestamp.alias("time"), *prices, array_size(texts).alias("length"))


def _validate_candle(candle: Column) -> Column:
    is_valid = candle["time"].isNotNull() & (
        candle["length"] == 1 + len(CANDLE_PRICE_FIELDS)
    )
    for name in CANDLE_PRICE_FIELDS:
        is_valid &= candle[name].isNotNull()
    return candle.withField("good", is_valid)


def _format_load_timestamp(loaded_at: datetime) -> Column:
    return format_iso_timestamp(lit(as_utc(loaded_at)))
