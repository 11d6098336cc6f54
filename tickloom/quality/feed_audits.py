"""Input feed audits: rejected messages, truncated responses, late ticks and missing trades."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    array_size,
    arrays_zip,
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    count_distinct,
    count_if,
    getbit,
    greatest,
    inline,
    lag,
    lit,
    shiftleft,
    shiftrightunsigned,
    transform,
    try_subtract,
    unix_millis,
    when,
    zeroifnull,
)

from tickloom.functions.times import HOUR, MINUTE, SECOND, floor_time
from tickloom.operators.bars import parse_bar_lines
from tickloom.operators.responses import (
    parse_candle_responses,
    tracked_listings,
    is_successful_response,
    with_elements,
)
from tickloom.operators.series import RunningAggregate, Series
from tickloom.session import materialize

_MASK_BITS = 64


def outcomes_by_hour(messages: DataFrame) -> DataFrame:
    """Return the message count and first sequence number per arrival hour and `outcome`."""
    grouped = messages.groupBy(
        floor_time("received_at", HOUR).alias("received_hour"), "outcome"
    )
    return grouped.agg(F.count("*").alias("messages"), F.min("seq").alias("first_seq"))


def candle_response_audit(responses: DataFrame) -> DataFrame:
    """Report each response's outcome and how many valid candles were dropped after a bad one."""
    total_count = array_size("candles")
    kept_count = col("kept")
    valid_count = array_size(array_remove(col("candles.good"), False))
    outcome = (
        when(~is_successful_response(), "http_error")
        .when(total_count.isNull(), "bad_body")
        .when(total_count == 0, "empty")
        .when(kept_count < total_count, "cut_short")
        .otherwise("complete")
    )
    counts = {
        "kept": kept_count,
        "rejected": total_count - kept_count,
        "good_lost": valid_count - kept_count,
    }
    return parse_candle_responses(responses).select(
        "response_id",
        "coin_id",
        "snapshot_date",
        outcome.alias("outcome"),
        *(zeroifnull(count).cast("long").alias(name) for name, count in counts.items()),
    )


def market_response_audit(responses: DataFrame, coins: DataFrame) -> DataFrame:
    """Count failed pages and missing tracked coins per snapshot date.

    A retry can recover a failed page, so use `missing_coins` to decide whether to refetch.
    """
    page_size = array_size("elements")
    pages_by_date = with_elements(responses).groupBy("snapshot_date")
    outcome_counts = pages_by_date.agg(
        F.count("*").alias("responses"),
        count_if(~is_successful_response()).alias("http_errors"),
        count_if(is_successful_response() & page_size.isNull()).alias("bad_bodies"),
        count_if(page_size == 0).alias("empty_pages"),
    )
    listings_by_date = tracked_listings(responses, coins).groupBy("snapshot_date")
    listing_counts = listings_by_date.agg(
        F.count("*").alias("listed_coins"),
        count_if(col("price_usd") <= 0).alias("unpriced_coins"),
    )
    tracked_count = coins.agg(F.count("*")).scalar()
    audit = outcome_counts.join(listing_counts, "snapshot_date", "left").fillna(0)
    return audit.withColumn("missing_coins", tracked_count - col("listed_coins"))


def bar_file_audit(lines: DataFrame) -> DataFrame:
    """Count lake lines and their source files by outcome: `loaded` or the rejection reason."""
    outcomes = parse_bar_lines(lines).select(
        "source_file", coalesce("reason", lit("loaded")).alias("outcome")
    )
    return outcomes.groupBy("outcome").agg(
        F.count("*").alias("lines"),
        count_distinct("source_file").alias("files"),
        F.min("source_file").alias("first_file"),
    )


def late_tick_audit(
    ticks: DataFrame, watermark_delays: Sequence[int] = (10, 60, 600)
) -> DataFrame:
    """Count the ticks per coin that a stream would drop at each watermark delay, in seconds.

    Lateness is measured against the maximum event time of all earlier arrivals, across all coins.
    """
    event_time = col("event_timestamp")
    max_event_time = col("clock")
    arrivals = materialize(ticks.select("seq", "symbol", "event_timestamp"))
    with_max_event_time = Series.by_sort(arrivals, [], ["seq"]).with_running(
        clock=RunningAggregate(F.max, event_time, inclusive=False)
    )
    minute_end = floor_time(event_time, MINUTE) + MINUTE
    dropped_counts = [
        count_if(minute_end + seconds * SECOND <= max_event_time).alias(
            f"dropped_{seconds}s"
        )
        for seconds in watermark_delays
    ]
    lateness_ms = greatest(
        unix_millis(max_event_time) - unix_millis(event_time), lit(0)
    )
    return with_max_event_time.groupBy("symbol").agg(
        F.count("*").alias("ticks"),
        count_if(event_time < max_event_time).alias("out_of_order"),
        *dropped_counts,
        F.max(lateness_ms).alias("max_behind_ms"),
    )


def trade_id_gaps(trades: DataFrame) -> DataFrame:
    """Find ranges of missing trade ids between each pair's minimum and maximum id.

    Ids are nearly dense, so they are packed into 64-bit masks before the shuffle, and only the
    contiguous runs in those masks are sorted.
    """
    trade_id = col("trade_id")
    seen_mask = col("seen")
    bit_index = trade_id.bitwiseAND(_MASK_BITS - 1)
    bit_flag = call_function("shiftleft", lit(1).cast("long"), bit_index.cast("int"))
    trades_with_id = trades.filter(trade_id.isNotNull())
    masks = trades_with_id.groupBy(
        "pair", "symbol", (trade_id - bit_index).alias("base")
    ).agg(bit_or(bit_flag).alias("seen"))

    def get_boundary_ids(shifted_mask: Column) -> Column:
        edges = seen_mask.bitwiseAND(bitwise_not(shifted_mask))
        bits = F.filter(
            lit(list(range(_MASK_BITS))), lambda bit: getbit(edges, bit) == 1
        )
        return transform(bits, lambda bit: col("base") + bit)

    bounds = arrays_zip(
        get_boundary_ids(shiftleft(seen_mask, 1)),
        get_boundary_ids(shiftrightunsigned(seen_mask, 1)),
    )
    runs = masks.select("pair", "symbol", inline(bounds).alias("first_id", "last_id"))
    candidate_gaps = Series.by_sort(runs, ["pair"], ["first_id"]).with_neighbours(
        lambda window: {"first_missing": lag("last_id").over(window) + 1}, before=1
    )
    return candidate_gaps.filter(col("first_missing") < col("first_id")).select(
        "pair",
        "symbol",
        "first_missing",
        (col("first_id") - 1).alias("last_missing"),
        try_subtract("first_id", "first_missing").alias("missing_trades"),
    )
