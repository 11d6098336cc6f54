"""Data quality checks for each model, and audits of the feeds and stored tables."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs.maintenance import quarantine_trades
from tickloom.operators.ticks import with_tick_outcome
from tickloom.plans.inputs import Inputs, create_warehouse
from tickloom.quality import feed_audits, suites, table_audits
from tickloom.quality.rules import Rule, evaluate_rules
from tickloom.sources.lakes import explode_archived_lines


def check_staged_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Run the 14 data quality checks on the staged bars."""
    inputs = Inputs(spark, folder)
    return _run_checks(inputs.staged_bars(), suites.staged_bar_rules(inputs.coins()))


def check_staged_markets(spark: SparkSession, folder: str) -> DataFrame:
    """Run the 11 data quality checks on the staged market snapshots."""
    inputs = Inputs(spark, folder)
    return _run_checks(
        inputs.staged_markets(), suites.staged_market_rules(inputs.coins())
    )


def check_staged_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Run the 14 data quality checks on the staged candles."""
    inputs = Inputs(spark, folder)
    return _run_checks(
        inputs.staged_candles(), suites.staged_candle_rules(inputs.coins())
    )


def check_price_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Run the 9 data quality checks on the enriched-price mart."""
    inputs = Inputs(spark, folder)
    return _run_checks(inputs.price_mart(), suites.price_mart_rules(inputs.coins()))


def check_volatility_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Run the 14 data quality checks on the volatility mart."""
    inputs = Inputs(spark, folder)
    return _run_checks(
        inputs.volatility_mart(), suites.volatility_mart_rules(inputs.coins())
    )


def trade_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine rejected trade messages, and count all messages by hour and outcome."""
    inputs = Inputs(spark, folder)
    messages = inputs.read("trade_messages")
    pairs = inputs.read("coin_pairs")
    return quarantine_trades(create_warehouse(spark), messages, pairs)


def tick_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Count tick messages by hour and outcome, to show what the bar stream drops."""
    return feed_audits.outcomes_by_hour(
        with_tick_outcome(Inputs(spark, folder).read("tick_messages"))
    )


def bar_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize bar file lines by outcome, to show what a load would reject and why."""
    return feed_audits.bar_file_audit(
        explode_archived_lines(Inputs(spark, folder).read("bar_files"))
    )


def market_response_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report failed listing pages and missing tracked coins per day."""
    inputs = Inputs(spark, folder)
    return feed_audits.market_response_audit(
        inputs.read("market_responses"), inputs.coins()
    )


def candle_response_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report failed or truncated candle responses and their impact."""
    return feed_audits.candle_response_audit(
        Inputs(spark, folder).read("candle_responses")
    )


def late_tick_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report late ticks per coin for an allowed lateness of 10, 60 and 600 seconds."""
    return feed_audits.late_tick_audit(Inputs(spark, folder).ticks())


def trade_id_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find ranges of missing trade ids."""
    return feed_audits.trade_id_gaps(Inputs(spark, folder).trades())


def symbol_match_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each bar symbol matches market and candle rows, literally and by ticker."""
    inputs = Inputs(spark, folder)
    return table_audits.symbol_match_audit(
        inputs.staged_bars(),
        inputs.staged_markets(),
        inputs.staged_candles(),
        inputs.coins(),
    )


def bar_consistency_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report duplicates, conflicts, inconsistent prices and invalid windows per coin and day."""
    return table_audits.bar_consistency_audit(Inputs(spark, folder).staged_bars())


def bar_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find the gaps in each coin's minute bars, and how much of each gap was an outage."""
    return table_audits.bar_gaps(Inputs(spark, folder).staged_bars())


def source_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Report the freshness of each coin's bars, snapshots and candles."""
    inputs = Inputs(spark, folder)
    return table_audits.source_freshness(
        inputs.staged_bars(),
        inputs.staged_markets(),
        inputs.staged_candles(),
        inputs.coins(),
    )


def candle_bar_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the provider's candle closes with the stream's prices, per coin and day."""
    inputs = Inputs(spark, folder)
    return table_audits.candle_bar_reconciliation(
        inputs.distinct_candles(), inputs.staged_bars(), inputs.coins()
    )


def _run_checks(model: DataFrame, rules: list[Rule]) -> DataFrame:
    return evaluate_rules(model, rules).drop("row_count")
