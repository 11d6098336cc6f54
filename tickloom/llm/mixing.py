"""Sample a corpus to target token shares with iterative proportional fitting, using only built-ins.

Documents are aggregated into cells, one per combination of the target columns (source, language,
topic, etc.). Raking (Deming and Stephan, 1940) then rescales the cell weights to match each
marginal in turn until convergence. A cell's weight is the sampling probability of its documents.
Only the aggregated cells are shuffled, so a dominant source does not cause data skew.
"""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_repeat,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    regexp_count,
    regexp_extract_all,
    shiftrightunsigned,
    struct,
    to_json,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tickloom.llm.columns import WORD_PATTERN, literal_table
from tickloom.operators.lookup import broadcast_if_small
from tickloom.session import materialize_as_table

_log = logging.getLogger(__name__)

_DRAW_BITS = 53
# A sweep that reallocates about as many tokens as the previous one indicates conflicting targets.
_STALL_RATIO = 0.995


@dataclass(frozen=True)
class Temperature:
    """Target shares proportional to `tokens ** exponent`: 1 preserves the mix, 0 is uniform."""

    exponent: float


Target = Mapping[str, float] | Temperature


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace as a fallback token count. Null text returns 0."""
    return zeroifnull(regexp_count(text, lit(WORD_PATTERN))).cast("long")


def vocabulary_topic(text: Column | str, n_topics: int = 8) -> Column:
    """Return a MinHash bucket of the text's long words as a fallback topic for unlabelled corpora.

    Two texts share a topic with probability at least the Jaccard similarity of their sets of words
    with six or more letters. Null texts and texts without such words get topic 0.
    """
    long_words = regexp_extract_all(text, lit(r"\p{L}{6,}+"), 0)
    min_hash = array_min(transform(long_words, lambda word: xxhash64(word)))
    return zeroifnull(pmod(min_hash, lit(n_topics))).cast("int")


def calibrate_sampling_rates(
    docs: DataFrame,
    targets: Mapping[str, Target],
    budget_share: float,
    tokens: str = "n_tokens",
    max_epochs: float = 1.0,
    tolerance: float = 1e-3,
    max_sweeps: int = 50,
) -> DataFrame:
    """Return (cell, tokens, rate), where `rate` is the expected number of copies per document.

    `targets` maps each column to a `Temperature` or to per-value weights; unlisted values get zero
    weight. `cell` holds those columns' values as strings, with nulls as empty strings. The token
    budget is `budget_share` of all tokens; null and negative token counts are treated as 0. Rates
    are capped at `max_epochs`, and a value's shortfall is redistributed within its column.

    Raking converges when a sweep reallocates less than `tolerance` of the budget. If the targets
    conflict, a warning is logged and the result fits the last column's marginal most closely.
    """
    if not targets or not 0 < budget_share <= max_epochs:
        raise ValueError(
            "Give at least one target, and a budget_share in (0, max_epochs]"
        )
    token_sum = F.sum(greatest(col(tokens), lit(0))).alias("tokens")
    cells = materialize_as_table(
        docs.groupBy(_cell_key(list(targets)).alias("cell")).agg(token_sum), "cells"
    )
    budget = budget_share * cells.agg(zeroifnull(F.sum("tokens"))).first()[0]
    target_marginals = _target_marginals(
        cells, list(targets.values()), budget, max_epochs
    )
    for axis in range(len(targets)):
        axis_targets = target_marginals.filter(col("axis") == axis).select(
            "value", "goal"
        )
        cells = cells.withColumn(f"value_{axis}", col("cell")[axis])
        cells = cells.join(
            axis_targets.toDF(f"value_{axis}", f"goal_{axis}"), f"value_{axis}"
        )

    cells = cells.withColumn("weight", lit(float(budget_share)))
    delta = math.inf
    for _ in range(max_sweeps):
        cells = cells.withColumn("moved", lit(0.0))
        for axis in range(len(targets)):
            cells = _rake_weights(cells, axis, max_epochs)
        cells = materialize_as_table(cells, "raked")
        prev_delta = delta
        delta = cells.agg(zeroifnull(F.sum("moved"))).first()[0]
        if (
            delta <= tolerance * budget
            or _STALL_RATIO * prev_delta <= delta <= prev_delta / _STALL_RATIO
        ):
            break
    if delta > tolerance * budget:
        _log.warning(
            "The targets conflict over %.2f%% of the budget", 100 * delta / budget
        )
    return cells.select(
        "cell", "tokens", least("weight", lit(max_epochs)).alias("rate")
    )


def plan_mix(
    docs: DataFrame,
    targets: Mapping[str, Target],
    budget_share: float,
    seed: int = 0,
    **options,
) -> DataFrame:
    """Add each document's `rate` from `calibrate_sampling_rates` and its sampled `copies` count.

    Sampling depends only on `seed` and doc_id, so it is deterministic across partitionings and
    retries. With the default of one epoch, `rate` is a probability and `copies` is 0 or 1.
    Duplicate texts are sampled independently, but rows with the same or a null doc_id share a
    random number. An empty corpus returns no rows.
    """
    cells = calibrate_sampling_rates(docs, targets, budget_share, **options)
    rates = broadcast_if_small(cells.select(to_json("cell").alias("cell"), "rate"))
    join_key = to_json(_cell_key(list(targets))).alias("cell")
    keyed_docs = docs.drop("rate", "copies").select(struct("*").alias("row"), join_key)
    docs_with_rates = keyed_docs.join(rates, "cell", "left")
    doc_hash = xxhash64(lit("mix"), lit(seed), "row.doc_id")
    uniform_draw = shiftrightunsigned(doc_hash, 64 - _DRAW_BITS) / 2.0**_DRAW_BITS
    return docs_with_rates.select(
        "row.*", "rate", ceil(col("rate") - uniform_draw).cast("int").alias("copies")
    )


def sample_mix(mix_plan: DataFrame) -> DataFrame:
    """Repeat each row from `plan_mix` `copies` times and drop the `rate` and `copies` columns."""
    exploded = mix_plan.withColumn(
        "copies", explode(array_repeat(lit(1), col("copies")))
    )
    return exploded.drop("rate", "copies")


def _cell_key(columns: Sequence[str]) -> Column:
    return array(*(coalesce(col(name).cast("string"), lit("")) for name in columns))


def _target_marginals(
    cells: DataFrame, targets: Sequence[Target], budget: float, max_epochs: float
) -> DataFrame:
    """Return (axis, value, goal): each value's target token count, capped at its capacity."""
    axis_values = cells.select(posexplode("cell").alias("axis", "value"), "tokens")
    marginals = axis_values.groupBy("axis", "value").agg(
        F.sum("tokens").alias("tokens")
    )
    weighted_marginals = (
        _with_target_shares(marginals.filter(col("axis") == axis), target)
        for axis, target in enumerate(targets)
    )
    marginals = materialize_as_table(
        reduce(DataFrame.unionByName, weighted_marginals), "margins"
    )

    # Water-filling: raise each column's tokens per unit share until no more values reach capacity.
    capacity = col("tokens") * max_epochs
    scales, n_capped = [0.0] * len(targets), None
    while True:
        requested_tokens = lit(scales)[col("axis")] * col("share")
        is_capped = requested_tokens >= capacity
        remaining_budget = budget - F.sum(when(is_capped, capacity).otherwise(0))
        scale = try_divide(remaining_budget, F.sum(when(~is_capped, col("share"))))
        axis_stats = marginals.groupBy("axis").agg(scale, count_if(is_capped)).collect()
        prev_n_capped = n_capped
        n_capped = sum(count for _, _, count in axis_stats)
        if n_capped == prev_n_capped:
            return marginals.select(
                "axis", "value", least(requested_tokens, capacity).alias("goal")
            )
        for axis, new_scale, _ in axis_stats:
            scales[axis] = max(scales[axis], new_scale or 0.0)


def _with_target_shares(marginals: DataFrame, target: Target) -> DataFrame:
    if isinstance(target, Temperature):
        share = when(col("tokens") > 0, F.pow("tokens", target.exponent))
        return marginals.withColumn("share", zeroifnull(share))
    if min(target.values(), default=0) < 0 or not any(target.values()):
        raise ValueError("Target weights must not be negative, and not all be zero")
    share_rows = [
        {"value": str(value), "share": float(share)} for value, share in target.items()
    ]
    shares = literal_table(
        marginals.sparkSession, share_rows, "value: string, share: double"
    )
    return marginals.join(shares, "value", "left").fillna(0.0, "share")


def _rake_weights(cells: DataFrame, axis: int, max_epochs: float) -> DataFrame:
    """Rescale the cell weights to match the target marginal of one column."""

    def expected_tokens(weight: Column) -> Column:
        return col("tokens") * least(weight, lit(max_epochs))

    weight = col("weight")
    target = col(f"goal_{axis}")
    window = Window.partitionBy(f"value_{axis}")
    total = F.sum(expected_tokens(weight)).over(window)
    # Capped cells cannot grow, so uncapped cells must cover the entire shortfall.
    uncapped_total = F.sum(when(weight < max_epochs, expected_tokens(weight))).over(
        window
    )
    adjustment = try_divide(
        target - total, when(target > total, uncapped_total).otherwise(total)
    )
    factor = when(target > 0, 1 + zeroifnull(adjustment)).otherwise(0.0)
    new_weight = col("raked")
    delta = col("moved") + F.abs(expected_tokens(new_weight) - expected_tokens(weight))
    rescaled = cells.withColumn("raked", weight * factor)
    return rescaled.withColumns({"weight": new_weight, "moved": delta}).drop("raked")
