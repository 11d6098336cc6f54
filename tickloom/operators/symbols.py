"""Symbol matching across pipelines: the stream uses coin ids (bitcoin), listings use tickers (BTC)."""

from collections.abc import Callable, Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, lower, upper

from tickloom.sources.storage import filter_by_symbols

SymbolMatch = Literal["ticker", "literal"]

# Maximum number of symbols to inline in a pushdown filter; larger sets use a semi join.
MAX_LISTED_SYMBOLS = 1000


def with_ticker(df: DataFrame, coins: DataFrame) -> DataFrame:
    """Add an uppercase `ticker` by looking up the symbol as a coin id, defaulting to the symbol.

    Coin ids are unique, so the row count is unchanged. The join has no hint: Spark broadcasts the
    lookup table when it is small enough and otherwise shuffles, splitting skewed partitions.
    """
    lookup_df = coins.select(col("coin_id").alias("listed_id"), "ticker")
    joined_df = df.join(lookup_df, lower("symbol") == col("listed_id"), "left")
    return joined_df.withColumn("ticker", upper(coalesce("ticker", "symbol"))).drop(
        "listed_id"
    )


def select_coin_dictionary(coins: DataFrame, match: SymbolMatch) -> DataFrame:
    """Return the lookup table for `match`. It is empty for `literal`, so symbols are not mapped."""
    return {"ticker": coins, "literal": coins.limit(0)}[match]


def resolve_tickers(symbols: Sequence[str], coins: DataFrame) -> DataFrame:
    """Resolve each coin id or ticker in `symbols` to its `ticker`, ignoring case."""
    symbols_df = coins.sparkSession.tvf.explode(
        lit(list(symbols)).cast("array<string>")
    )
    return with_ticker(symbols_df.toDF("symbol"), coins).select("ticker")


def make_coin_filter(
    tickers: DataFrame, coins: DataFrame
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that keeps the rows whose symbol resolves to one of the `tickers`."""
    candidates_df = coins.select(upper("coin_id").alias("symbol")).union(
        tickers.select("ticker")
    )
    matched_df = with_ticker(candidates_df, coins).join(tickers, "ticker", "left_semi")
    aliases_df = matched_df.select(col("symbol").alias("spelling"))
    aliases = [alias for (alias,) in aliases_df.take(MAX_LISTED_SYMBOLS + 1)]
    if len(aliases) <= MAX_LISTED_SYMBOLS:
        return lambda df: filter_by_symbols(df, sorted(set(aliases)))
    return lambda df: df.join(
        aliases_df, upper("symbol") == col("spelling"), "left_semi"
    )
