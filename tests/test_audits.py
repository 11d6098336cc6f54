"""Boundary-value tests for feed audits."""

from itertools import pairwise

from hypothesis import given
from hypothesis import strategies as st

from tests.support.building import create_df
from tests.support.comparing import collect_tuples
from tickloom.quality.feed_audits import trade_id_gaps


@given(st.sets(st.integers(0, 199), min_size=5, max_size=60))
def test_detects_id_gaps_near_zero_and_int64_limits(spark, missing_offsets):
    start_ids = {"high": 2**63 - 200, "low": -(2**63), "zero": -100}
    ids = {
        pair: [
            start_id + offset for offset in range(200) if offset not in missing_offsets
        ]
        for pair, start_id in start_ids.items()
    }
    rows = [
        (pair, "coin", trade_id)
        for pair in ids
        for trade_id in [*ids[pair], *ids[pair], None]
    ]
    gaps = trade_id_gaps(
        create_df(spark, "pair string, symbol string, trade_id long", rows)
    )
    assert collect_tuples(
        gaps, "pair", "first_missing", "last_missing", "missing_trades"
    ) == [
        (pair, lower + 1, upper - 1, upper - lower - 1)
        for pair in ids
        for lower, upper in pairwise(ids[pair])
        if upper - lower > 1
    ]
