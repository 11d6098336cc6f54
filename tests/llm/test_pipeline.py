"""End-to-end pipeline tests, plus query plan checks that limit Python execution in stages."""

import random
import re

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    document_table,
    create_documents_df,
    generate_text,
    read_texts,
    write_corpus,
)
from tickloom.llm import reports, stages
from tickloom.llm.vocabularies import vocabulary_path
from tickloom.session import materialize_as_table


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    # The token is synthetic, not a real credential.
    secret = f' token = "{random.Random(0).randbytes(20).hex()}"'
    valid_texts = [generate_text(seed, 400) + secret * (seed % 2) for seed in range(60)]
    texts = [
        *valid_texts,
        valid_texts[0],
        valid_texts[1].replace(" ", "\n"),
        "buy now " * 100,
        *EDGE_CASE_TEXTS,
    ]
    sources = [("web", "web", "web", "books", None)[i % 5] for i in range(len(texts))]
    colliding_names = (
        "kept",
        "row",
        "document",
        "topic",
        "n_tokens",
        "rate",
        "copies",
        "redacted",
        "coded",
    )
    docs_df = create_documents_df(spark, texts, source=sources).withColumns(
        {n: lit(n) for n in colliding_names}
    )
    input_dtypes, stage_outputs = docs_df.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize_as_table(stage(spark, docs_df, str(tmp_path)), name)
        stage_outputs.append(index_by_id(docs_df))

    filtered, deduplicated, redacted, mixed, tokenized = stage_outputs
    assert filtered.keys() == set(range(62))
    assert deduplicated == {doc_id: filtered[doc_id] for doc_id in range(60)}
    for doc_id, row in deduplicated.items():
        text = row["text"].replace(secret, ' token = "[SECRET]"')
        assert redacted[doc_id] == row | {"text": text, "n_chars": len(text)}
    assert 24 <= len(mixed) <= 48
    assert mixed == {doc_id: redacted[doc_id] for doc_id in tokenized}
    reference = Tokenizer.from_file(vocabulary_path(stages.TOKENIZER_FILE))
    for doc_id, row in mixed.items():
        assert tokenized[doc_id]["token_ids"] == reference.encode(row["text"]).ids


def test_triaged_corpus_findings_suppress_false_positives(spark, tmp_path):
    # All tokens are synthetic. Those with 12 leading zeros are placeholders in this corpus.
    rng = random.Random(0)
    placeholder, *triaged = ("0" * 12 + rng.randbytes(26).hex() for _ in range(301))
    lines = [f'token = "{value}"' for value in (placeholder, rng.randbytes(20).hex())]
    context = {
        "before": 'token = "',
        "after": '"',
        "path": None,
        "is_secret": False,
        "note": "?",
    }
    findings = pa.Table.from_pylist([context | {"value": value} for value in triaged])
    findings = findings.set_column(2, "path", findings["path"].cast(pa.string()))

    def redact_lines(corpus_dir: str) -> list[str]:
        rows = index_by_id(
            stages.remove_secrets(spark, create_documents_df(spark, lines), corpus_dir)
        )
        return [rows[doc_id]["text"] for doc_id in (0, 1)]

    assert redact_lines(str(tmp_path)) == ['token = "[SECRET]"'] * 2
    corpus_dir = write_corpus(tmp_path, secret_findings=findings)
    assert redact_lines(corpus_dir) == [lines[0], 'token = "[SECRET]"']


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[1:])
def test_downstream_stages_handle_edge_case_rows(spark, odd_corpus, name, stage):
    result = index_by_id(
        stage(spark, reports.read_table(spark, odd_corpus, "documents"), odd_corpus)
    )
    assert set() < result.keys() <= read_texts(odd_corpus).keys()


def test_pipeline_returns_tokens_for_deduplicated_texts(spark, corpus):
    rows = index_by_id(corpus_pipeline.run(spark, corpus))
    texts = read_texts(corpus)
    assert bool(rows) == bool(texts)
    assert len({texts[doc_id] for doc_id in rows}) == len(rows)
    assert all(row["n_tokens"] == len(row["token_ids"]) >= 50 for row in rows.values())


@pytest.mark.parametrize(
    "query, python_steps",
    [
        (reports.secret_findings, 0),
        (reports.quality_verdicts, 1),
        (reports.personal_data_findings, 1),
        (reports.token_digests, 1),
    ],
)
def test_query_plan_has_single_scan_no_joins_and_expected_python_steps(
    spark, sample, query, python_steps
):
    plan = query(spark, sample)._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"EvalPython|InArrow|InPandas", plan)) == python_steps
    assert plan.count("FileScan") == 1
    assert "Join" not in plan


@pytest.mark.parametrize(
    "query, column, expected",
    [
        (reports.quality_verdicts, "n_words", [0, 1, 3, 3, 3]),
        (reports.secret_findings, "n_secrets", [0] * 5),
        (reports.personal_data_findings, "n_email", [0, 0, 0, 0, 1]),
        (reports.source_mix, "n_tokens", [0, 1, 3, 3, 3]),
        (reports.license_findings, "labels", ["", "", *["proprietary"] * 3]),
        (reports.language_model_scores, "n_trigram", [0, 0, 1, 1, 1]),
        (reports.token_digests, "n_tokens", [0, 3, 3, 3, 5]),
    ],
)
def test_returns_one_result_per_row_with_duplicate_or_null_ids(
    spark, tmp_path, query, column, expected
):
    texts = [*["All rights reserved"] * 3, "a@b.example", None]
    null_columns = dict.fromkeys(["lang", "source", "n_chars"], [None] * 5)
    table = document_table(texts, doc_id=[1, 1, None, 1, None], **null_columns)
    for colliding_name in ("row", "words", "spans", "topic", "score", column):
        table = table.append_column(colliding_name, pa.array(["?"] * 5))
    result = query(spark, write_corpus(tmp_path, documents=table)).toArrow()
    assert sorted(result[column].to_pylist()) == expected
