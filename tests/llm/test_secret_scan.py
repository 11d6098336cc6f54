"""Tests for secret scanning. All credentials are synthetic and come from a seeded generator."""

import base64
import random
import re
import string
import time

import pytest
from pyspark.sql.functions import avg, col, lit, regexp_count

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    create_documents_df,
    read_texts,
)
from tests.support.building import create_df
from tickloom.llm import reports
from tickloom.llm.secret_examples import generate_synthetic_findings
from tickloom.llm.secret_scan import (
    CANDIDATE_PATTERN,
    redact_secrets,
    scan_secrets,
    score_findings,
    train_secret_forest,
)

RNG = random.Random(8)
FINDINGS_SCHEMA = (
    "value string, before string, after string, path string, is_secret boolean"
)


def random_hex(length: int) -> str:
    return RNG.randbytes(length // 2).hex()


def random_alphanumeric(length: int) -> str:
    return "".join(RNG.choices(string.ascii_letters + string.digits, k=length))


def key_file(
    n_bytes: int = 600, label: str = "RSA PRIVATE KEY", headers: str = ""
) -> str:
    body = base64.encodebytes(RNG.randbytes(n_bytes)).decode()
    return f"-----BEGIN {label}-----\n{headers}{body}-----END {label}-----"


# (line template, value factory) pairs that differ from the synthetic training data.
SECRET_CASES = [
    ('Été 😀 token = "{}" plus tard', lambda: random_hex(40)),
    ('A!! TOKEN = "{}"!! B', lambda: random_hex(40).upper()),
    ("S3_SECRET_ACCESS_KEY_2={}\nREGION=north", lambda: random_alphanumeric(40)),
    ("headers = {{'X-Api-Key': '{}'}}", lambda: random_alphanumeric(28)),
    ("curl -H 'Authorization: Bearer {}' host", lambda: random_alphanumeric(44)),
    ("mysql://root:{}@db.example:3306/shop", lambda: random_alphanumeric(12)),
    ("I pasted {} by mistake", lambda: "ghp_" + random_alphanumeric(36)),
    ("here it is\n{}\nthanks", key_file),
]
NON_SECRET_CASES = [
    ("fixed in commit {} last week", lambda: random_hex(40)),
    ("md5: {}", lambda: random_hex(32)),
    ('"trace_id": "{}"', lambda: random_hex(32)),
    ("see https://video.example/watch?v={}&t=1", lambda: random_alphanumeric(11)),
    ('api_key = "{}"', lambda: "your_api_key_goes_here"),
    ("password = {}", lambda: "settings.database.password"),
    ("class {} extends Base", lambda: "AbstractRequestHandlerFactory2"),
    ("Note: {} is a long word", lambda: "incomprehensibilities"),
]


@pytest.fixture(scope="module")
def forest(spark):
    return train_secret_forest(generate_synthetic_findings(spark))


def test_classifies_held_out_findings(spark, forest):
    scored_df = score_findings(
        generate_synthetic_findings(spark, per_recipe=100, seed=1), forest
    )
    positive_rate = avg((col("score") >= 0.5).cast("int"))
    rates = dict(scored_df.groupBy("is_secret").agg(positive_rate).collect())
    assert rates[True] >= 0.95
    assert rates[False] <= 0.05


@pytest.mark.parametrize(
    "cases, is_secret", [(SECRET_CASES, True), (NON_SECRET_CASES, False)]
)
def test_generalizes_to_unseen_templates(spark, forest, cases, is_secret):
    samples = [
        (template, template.format(make_value()))
        for template, make_value in cases
        for _ in range(25)
    ]
    rows = index_by_id(
        scan_secrets(create_documents_df(spark, [text for _, text in samples]), forest)
    )
    misclassified = [
        text
        for doc_id, (template, text) in enumerate(samples)
        if rows[doc_id]["redacted"]
        != (template.format("[SECRET]") if is_secret else text)
    ]
    assert all(row["findings"] for row in rows.values())
    assert len(misclassified) <= 0.02 * len(samples), misclassified


def test_fully_redacts_named_credentials_regardless_of_length_or_padding(spark, forest):
    # These passwords are synthetic test data.
    cases = [
        ("DB_PASSWORD={}", "P@ssw0rd2024!"),
        ('password = "{}"', "hunter2"),
        ("password =          {}\nport = 80", "kT9xw2LmQ7vb"),
        ("password" + " " * 70 + "=" + "\t " * 70 + "{}  \r\nnext", "kT9xw2LmQ7vb"),
        ("password={}", "Summer2024&Co99"),
        ("\ufeff😀 pwd: {}\n\ufeff", "a(9;Z<q>,7)x"),
        ('{{"key":1,"password":"{}","port":80}}', r"Blue 7 \"Otters\" swim!"),
        ("password: {}\nport: 80", "Tilo4 mara Kesu92!"),
        (
            "token: see the note on {} for all of the details",
            "ghp_" + "a1B2c3D4e5F6" * 3,
        ),
    ]
    docs = create_documents_df(
        spark, [template.format(value) for template, value in cases]
    )
    rows = index_by_id(scan_secrets(docs, forest))
    assert [row["redacted"] for row in rows.values()] == [
        template.format("[SECRET]") for template, _ in cases
    ]
    for row, (_, value) in zip(rows.values(), cases):
        secrets = [
            row["text"][f["start"] : f["end"]]
            for f in row["findings"]
            if f["is_secret"]
        ]
        assert secrets == [value]


def test_benign_values_of_credential_keys_are_candidates_but_not_redacted(
    spark, forest
):
    cases = [
        ("token = {}", "None"),
        ("max_tokens: {}", "4096"),
        ("password = {}", 'os.environ["DB_PASSWORD"]'),
        ("Author: {}", "Mara Lindqvist"),
        ("Here is the key: {}", "nobody knew where the ferry had gone."),
    ]
    docs = create_documents_df(
        spark, [template.format(value) for template, value in cases]
    )
    for row, (_, value) in zip(index_by_id(scan_secrets(docs, forest)).values(), cases):
        assert value in [row["text"][f["start"] : f["end"]] for f in row["findings"]]
        assert row["redacted"] == row["text"]


def test_classifies_ambiguous_password_by_file_path(spark, forest):
    docs = create_documents_df(
        spark, ['password = "Lomira482!"'] * 2, source=["app/.env", "tests/login.py"]
    )
    rows = index_by_id(scan_secrets(docs, forest, path="source"))
    assert [rows[doc_id]["findings"][0]["is_secret"] for doc_id in (0, 1)] == [
        True,
        False,
    ]


def test_spans_match_redactions_in_large_key_dump(spark, forest):
    values = [random_hex(40) for _ in range(3000)]
    text = "".join(
        f'é😀 commit {random_hex(40)} token: "{value}"\n' for value in values
    )
    (row,) = index_by_id(
        scan_secrets(create_documents_df(spark, [text]), forest)
    ).values()
    assert [
        text[f["start"] : f["end"]] for f in row["findings"] if f["is_secret"]
    ] == values
    assert row["redacted"] == re.sub('"[0-9a-f]+"', '"[SECRET]"', text)


def test_fully_redacts_private_keys_regardless_of_size_or_formatting(spark, forest):
    keys = [
        key_file(30_000),
        key_file(
            label="PGP PRIVATE KEY BLOCK", headers="Version: Made-up 2.0 (test)\n\n"
        ),
        key_file(headers="Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00FF\n\n"),
    ]
    complete = [
        *keys,
        *(key.replace("\n", "\n    ") for key in keys),
        keys[0].replace("\n", r"\n"),
    ]
    truncated = [key[: key.index("-----END")].rstrip() for key in complete]
    texts = [f'It reads "{key}". Keep this.' for key in complete + truncated]
    redacted = (
        redact_secrets(create_documents_df(spark, texts), forest)
        .select("text")
        .collect()
    )
    assert [text[:80] for (text,) in redacted] == [
        'It reads "[SECRET]". Keep this.'
    ] * len(texts)


def test_unterminated_keys_do_not_cause_excessive_backtracking(spark):
    docs = create_documents_df(
        spark, ["-----BEGIN PRIVATE KEY----- " * 50_000 + "a-" * 200_000]
    )
    start_time = time.monotonic()
    assert docs.select(regexp_count("text", lit(CANDIDATE_PATTERN))).first() == (
        50_000,
    )
    assert time.monotonic() - start_time < 10


def test_preserves_secret_free_edge_cases_with_colliding_column_names(spark, forest):
    names = ("findings", "redacted", "path", "row", "document", "values", "f")
    docs = create_documents_df(spark, EDGE_CASE_TEXTS * 2).withColumns(
        {name: lit(name) for name in names}
    )
    assert index_by_id(redact_secrets(docs, forest, path="source")) == index_by_id(docs)


def test_report_spans_match_token_assignments(spark, corpus):
    expected = {
        doc_id: ",".join(
            f"{match.start(1)}:{match.end(1)}"
            for match in re.finditer(r'(?i)token = "(\w{40})"', text or "")
        )
        for doc_id, text in read_texts(corpus).items()
    }
    rows = index_by_id(reports.secret_findings(spark, corpus))
    assert {doc_id: row["spans"] for doc_id, row in rows.items()} == expected


def test_trains_forest_on_custom_findings(spark):
    rows = [
        (random_alphanumeric(30), "x = ", None, path, path == "tests/a")
        for path in ["tests/a", ".env"] * 40
    ]
    findings = create_df(
        spark,
        FINDINGS_SCHEMA,
        [*rows, (None, "", "", "", True), ("x", "", "", "", None)],
    )
    custom_forest = train_secret_forest(findings, max_findings=60, n_trees=15)
    assert custom_forest == train_secret_forest(
        findings.repartition(3), max_findings=60, n_trees=15
    )
    scored_df = score_findings(create_df(spark, FINDINGS_SCHEMA, rows), custom_forest)
    assert scored_df.filter((col("score") >= 0.5) != col("is_secret")).isEmpty()
    with pytest.raises(ValueError, match="both"):
        train_secret_forest(findings.filter("is_secret"))
