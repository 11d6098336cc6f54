"""Test the filtered similarity join against a brute-force comparison of windows and templates."""

import random
import re

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import (
    ascii_lower,
    index_by_id,
    create_documents_df,
    generate_text,
    read_texts,
)
from tickloom.llm import reports
from tickloom.llm.license_texts import PHRASES, TEMPLATES
from tickloom.llm.licenses import find_license_matches, scan_licenses


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def brute_force_matches(words: list[str], templates, threshold: float) -> list[tuple]:
    matches = []
    for template_id, (label, text) in enumerate(templates):
        template_words = set(words_of(text))
        half_window = next(
            2**power for power in range(20) if 2**power >= len(words_of(text))
        )
        for start in (i for i, word in enumerate(words) if word in template_words):
            containment = len(
                template_words.intersection(words[start : start + 2 * half_window])
            ) / len(template_words)
            if containment >= threshold:
                matches.append((template_id, label, start, containment))
    return matches


def test_report_matches_brute_force(spark, corpus):
    expected = {}
    for doc_id, text in read_texts(corpus).items():
        words = words_of(text)
        mentions = [
            (start, label)
            for phrase, label in PHRASES.items()
            for start, word in enumerate(words)
            if phrase.startswith(word)
            and words[start:][: phrase.count(" ") + 1] == phrase.split()
        ]
        matches = brute_force_matches(words, TEMPLATES, 0.9)
        base_labels = {label for _, label in mentions}
        expected[doc_id] = {
            "doc_id": doc_id,
            "n_words": len(words),
            "n_base": len(mentions),
            "first_word": min((start for start, _ in mentions), default=None),
            "last_word": max((start for start, _ in mentions), default=None),
            "base_labels": ",".join(sorted(base_labels)),
            "labels": ",".join(sorted(base_labels | {match[1] for match in matches})),
            "score": max((match[3] for match in matches), default=0),
        }
    assert index_by_id(reports.license_findings(spark, corpus)) == expected


@pytest.mark.parametrize("threshold", [0.3, 0.7, 1.0])
def test_filters_do_not_drop_or_duplicate_matches(spark, threshold):
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(30)]
    weights = range(30, 0, -1)

    def random_text(max_words: int) -> str:
        return " ".join(rng.choices(vocabulary, weights, k=rng.randint(1, max_words)))

    templates = [(f"label{i % 5}", random_text(14)) for i in range(12)]
    texts = [random_text(70) for _ in range(60)]
    matches = find_license_matches(
        create_documents_df(spark, texts), templates, threshold
    ).collect()
    expected = [
        (doc_id, *match)
        for doc_id, doc_text in enumerate(texts)
        for match in brute_force_matches(doc_text.split(), templates, threshold)
    ]
    assert expected
    assert sorted(map(tuple, matches)) == sorted(expected)


def test_detects_notice_at_every_offset(spark):
    notices = [
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Creative Commons Attribution a b c d License",
        "Creative Commons Attribution a b c d e License",
    ]
    texts = ["word " * offset + notice for notice in notices for offset in range(16)]
    template_words = {"creative", "commons", "attribution", "license"}
    match_flags = [
        any(
            template_words <= set(words[start : start + 8])
            for start in range(len(words))
        )
        for words in map(words_of, texts)
    ]
    assert match_flags == [True] * 32 + [False] * 16
    rows = index_by_id(scan_licenses(create_documents_df(spark, texts)))
    actual = [(rows[i]["labels"], rows[i]["score"]) for i in range(len(texts))]
    assert actual[:16].count((["cc-by"], 1)) == 16
    assert actual == [
        (["cc-by"], 1) if is_match else ([], 0) for is_match in match_flags
    ]


def test_detects_notices_despite_line_wraps_comment_markers_and_small_edits(spark):
    header = (
        " * Redistribution and use in source\n * and binary forms, with or without changes,\n"
        " * are PERMITTED provided that the following conditions are met:"
    )
    scattered_words = f" {generate_text(2, 30)} ".join(["all", "rights", "reserved"])
    texts = [
        f"{generate_text(1, 50_000)}\n{header}",
        "MIT-License, mit license; Apache\nLicense. GNU Lesser General Public License",
        scattered_words,
        "mİt license, submit license, mit licenses",
    ]
    docs_df = create_documents_df(spark, texts).withColumns(
        {"words": lit(1), "blocks": lit(2)}
    )
    rows = index_by_id(scan_licenses(docs_df))
    labels = [rows[i]["labels"] for i in range(4)]
    assert labels == [["bsd"], ["apache", "gpl", "lgpl", "mit"], [], []]
    assert 0.9 <= rows[0]["score"] < 1
    assert [mention["start"] for mention in rows[1]["mentions"]] == [0, 2, 4, 8]
