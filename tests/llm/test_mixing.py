"""Test raking against a dense reference implementation, and sampling against target marginals."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.llm.corpora import index_by_id, read_texts, split_words
from tests.support.building import create_df
from tickloom.llm import reports
from tickloom.llm.mixing import (
    Temperature,
    calibrate_sampling_rates,
    sample_mix,
    plan_mix,
)

PROFILES_SCHEMA = "doc_id long, source string, lang string, topic int, n_tokens long"
TARGETS = {
    "source": {"0": 0.5, "1": 0.3, "2": 0.2},
    "lang": {"0": 0.6, "1": 0.4},
    "topic": {0: 1, 1: 1, 2: 1, 3: 1},
}


@pytest.fixture(scope="module")
def profiles() -> list[tuple]:
    """Generate profiles skewed toward one source, with language and topic dependent on source."""
    rng = np.random.default_rng(0)
    sources = rng.choice(3, 30_000, p=[0.7, 0.2, 0.1])
    langs = rng.random(len(sources)) < 0.2 + 0.2 * sources
    topics = rng.binomial(3, 0.4 + 0.1 * sources)
    tokens = rng.integers(10, 200, len(sources))
    rows = zip(
        sources.tolist(), langs.astype(int).tolist(), topics.tolist(), tokens.tolist()
    )
    return [
        (i, str(source), str(lang), *rest)
        for i, (source, lang, *rest) in enumerate(rows)
    ]


def collect_rates(rates_df) -> dict[tuple, float]:
    return {tuple(row.cell): row.rate for row in rates_df.collect()}


def test_sampling_rates_match_dense_raking(spark, profiles):
    tokens = np.zeros((3, 2, 4))
    for _, source, lang, topic, n_tokens in profiles:
        tokens[int(source), int(lang), topic] += n_tokens
    fitted = tokens.copy()
    for _ in range(200):
        for axis, target in enumerate(TARGETS.values()):
            marginal = fitted.sum(tuple({0, 1, 2} - {axis}), keepdims=True)
            shares = np.reshape(list(target.values()), marginal.shape) / sum(
                target.values()
            )
            fitted *= 0.05 * tokens.sum() * shares / marginal
    actual = collect_rates(
        calibrate_sampling_rates(
            create_df(spark, PROFILES_SCHEMA, profiles), TARGETS, 0.05, tolerance=1e-5
        )
    )
    expected = {
        tuple(map(str, cell)): rate for cell, rate in np.ndenumerate(fitted / tokens)
    }
    assert actual == pytest.approx(expected, rel=1e-4)


def test_sample_matches_target_marginals_when_some_rates_are_capped(spark, profiles):
    docs_df = create_df(spark, PROFILES_SCHEMA, profiles)
    plan_df = plan_mix(docs_df, TARGETS, 0.3)
    assert plan_df.agg(F.max("rate"), F.max("copies")).first() == (1, 1)
    sampled_pdf = sample_mix(plan_df).toPandas()
    budget = 0.3 * sum(row[-1] for row in profiles)
    assert list(sampled_pdf.columns) == docs_df.columns
    for column, target in TARGETS.items():
        shares = {
            value: weight / sum(target.values()) for value, weight in target.items()
        }
        actual = sampled_pdf.groupby(column)["n_tokens"].sum() / budget
        assert actual.to_dict() == pytest.approx(shares, abs=0.015)


def test_token_shortfall_is_redistributed_to_other_sources(spark):
    source_tokens = {
        "big": 800,
        "mid": 150,
        None: 10,
        "unlisted": 40,
        "bare": None,
        "odd": -5,
    }
    rows = [
        (i, source, "en", 0, n) for i, (source, n) in enumerate(source_tokens.items())
    ]
    weights = dict.fromkeys(["big", "mid", "", "bare", "odd", "absent"], 1)
    actual = collect_rates(
        calibrate_sampling_rates(
            create_df(spark, PROFILES_SCHEMA, rows), {"source": weights}, 0.5
        )
    )
    expected = {"big": 340 / 800, "mid": 1, "": 1, "unlisted": 0, "bare": 0, "odd": 0}
    assert actual == pytest.approx(
        {(source,): rate for source, rate in expected.items()}
    )


def test_multiple_epochs_upsample_documents_and_preserve_colliding_columns(spark):
    docs_df = create_df(
        spark, PROFILES_SCHEMA, [(1, "big", "en", 0, 500), (2, "small", "en", 0, 100)]
    )
    docs_df = docs_df.withColumns(
        {name: lit(name) for name in ("cell", "row", "weight")}
    )
    sampled_df = sample_mix(
        plan_mix(docs_df, {"source": Temperature(0)}, 1.0, max_epochs=4)
    )
    assert (
        sampled_df.where("doc_id = 2").collect()
        == docs_df.where("doc_id = 2").collect() * 3
    )


def test_conflicting_targets_log_warning(spark, caplog):
    docs_df = create_df(
        spark, PROFILES_SCHEMA, [(1, "a", "en", 0, 100), (2, "b", "de", 0, 100)]
    )
    actual = collect_rates(
        calibrate_sampling_rates(
            docs_df, {"source": {"a": 3, "b": 1}, "lang": {"en": 1, "de": 3}}, 0.5
        )
    )
    assert actual == pytest.approx({("a", "en"): 0.25, ("b", "de"): 0.75})
    assert "conflict" in caplog.text


def test_sampling_is_independent_of_partitioning(spark, profiles):
    docs_df = create_df(spark, PROFILES_SCHEMA, profiles[:2000])
    targets = {"source": Temperature(0.5)}
    first_df, second_df = (
        sample_mix(plan_mix(df, targets, 0.5))
        for df in (docs_df, docs_df.repartition(5))
    )
    assert index_by_id(first_df) == index_by_id(second_df)


def test_report_covers_all_documents_and_meets_token_budget(spark, corpus):
    rows = index_by_id(reports.source_mix(spark, corpus))
    counts = {
        doc_id: len(split_words(text)) for doc_id, text in read_texts(corpus).items()
    }
    assert {doc_id: row["n_tokens"] for doc_id, row in rows.items()} == counts
    assert all(0 <= row["probability"] <= 1 for row in rows.values())
    expected_tokens = sum(row["probability"] * row["n_tokens"] for row in rows.values())
    assert expected_tokens == pytest.approx(0.6 * sum(counts.values()), rel=0.01)
