"""Test anchor-based PII detection against full-text regexes. All personal data is synthetic."""

import hashlib
import random
import re

import pytest

from tests.llm.corpora import (
    index_by_id,
    document_table,
    create_documents_df,
    read_texts,
    write_corpus,
)
from tickloom.llm import reports
from tickloom.llm.personal_data import find_personal_data_spans, redact_personal_data


def extract_digits(value: str) -> list[int]:
    return [int(char) for char in value if char.isdigit()]


def is_luhn_valid(digits: list[int]) -> bool:
    weighted = (
        n * 2 - 9 * (n > 4) if i % 2 else n for i, n in enumerate(reversed(digits))
    )
    return sum(weighted) % 10 == 0


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(float, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda v: 12 <= len(extract_digits(v)) <= 19
        and is_luhn_valid(extract_digits(v)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def assert_base_spans(spark, corpus_dir: str) -> dict:
    rows = index_by_id(reports.personal_data_findings(spark, corpus_dir))
    texts = read_texts(corpus_dir)
    assert rows.keys() == texts.keys()
    for doc_id, row in rows.items():
        spans = sorted(
            (match.start(), rank, kind, match.end())
            for rank, (kind, (pattern, is_valid)) in enumerate(PATTERNS.items())
            for match in re.finditer(pattern, texts[doc_id] or "")
            if is_valid(match[0])
        )
        expected = [f"{kind}:{start}:{end}" for start, _, kind, end in spans]
        actual = row["spans"].split(",")
        assert [span for span in actual if span.split(":")[0] in PATTERNS] == expected
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        for kind in PATTERNS:
            assert row[f"n_{kind}"] == sum(span[2] == kind for span in spans)
    return rows


def test_base_spans_match_reference_regexes(spark, corpus):
    assert_base_spans(spark, corpus)


def test_base_spans_match_reference_regexes_on_random_text(spark, tmp_path):
    rng = random.Random(5)
    fragments = [*"@@..++- ()a_é😀\n0159", "1.2", "255.", "256", "a@b.c"]
    fragments += ["4111 1111 ", "+49 30", "000"]
    texts = ["".join(rng.choices(fragments, k=80)) for _ in range(4000)]
    texts += [
        "0" * 5000 + "1.2.3.4",
        "9" * 5000 + ".1.1.1",
        "a@b.c@d.e",
        "1.2.3.4.5.6.7.8.9",
    ]
    rows = assert_base_spans(
        spark, write_corpus(tmp_path, documents=document_table(texts))
    )
    assert all(sum(row[f"n_{kind}"] for row in rows.values()) > 10 for kind in PATTERNS)


@pytest.mark.parametrize(
    "text, expected",
    [
        ("IBAN: DE89 3704 0044 0532 0130 00.", "IBAN: [IBAN]."),
        ("IBAN: DE88 3704 0044 0532 0130 00.", None),
        (
            "My account number is 00123456, thanks",
            "My account number is [ACCOUNT], thanks",
        ),
        ("on account of 12 delays", None),
        ("SSN 219-09-9999 or ssn 000-12-3456", "SSN [SSN] or ssn 000-12-3456"),
        ("Passport no. X1234567", "Passport no. [PASSPORT]"),
        ("tel:555-0100-22, hotel 555-0100-22", "tel:[LOCAL_PHONE], hotel 555-0100-22"),
        ("ftp://kim:open@host/x", "ftp://[URL_LOGIN]@host/x"),
        ("http://host/@kim", None),
        ("ftp://kim:open@files.example/x", "ftp://[URL_LOGIN]/x"),
        ("😀 kim.lee [at] mail [dot] example!", "😀 [MASKED_EMAIL]!"),
        ("from 2001:db8::8a2e:370:7334, at 10:30:15", "from [IPV6], at 10:30:15"),
        ("std::add a[1::2]", None),
        ("lives at 12b Old Mill Road, by the road", "lives at [ADDRESS], by the road"),
    ],
)
def test_contextual_pii_is_validated_and_redacted(spark, text, expected):
    redacted = (
        create_documents_df(spark, [text])
        .select(redact_personal_data("text"))
        .first()[0]
    )
    assert redacted == (expected or text)


def test_anchor_heavy_texts_are_scanned_in_linear_time(spark):
    texts = [unit * 100_000 for unit in ("a@", "a", "1.", "1 ", "+1", "://", "iban ")]
    rows = (
        create_documents_df(spark, texts)
        .select(find_personal_data_spans("text"))
        .collect()
    )
    assert [len(spans) for (spans,) in rows] == [0, 0, 25_000, 0, 0, 0, 0]
