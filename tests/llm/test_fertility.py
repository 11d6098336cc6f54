"""Test quality rules against per-document reference implementations."""

import math
import random
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql.functions import avg, col, lit, unhex

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    create_documents_df,
    generate_text,
    read_texts,
    split_words,
)
from tickloom.llm import reports
from tickloom.llm.fertility import (
    FertilityThresholds,
    drop_low_quality,
    evaluate_quality,
    compute_text_metrics,
)
from tickloom.llm.vocabularies import vocabulary_path

# Synthetic samples of ordinary prose.
ENGLISH = (
    "The ferry left the harbour shortly after dawn, carrying a few tourists, two farmers and a "
    "crate of chickens. By noon the wind had turned, so the captain followed the coast instead of "
    "crossing the open bay. Nobody complained, because the cliffs were covered in flowers and a "
    "seal kept them company for most of an hour."
)
RUSSIAN = (
    "Паром вышел из гавани вскоре после рассвета, и на борту было всего несколько туристов, два "
    "фермера и ящик с курами. К полудню ветер переменился, поэтому капитан повёл судно вдоль "
    "берега, а не через открытый залив. Никто не жаловался, ведь скалы были покрыты цветами, и "
    "почти целый час рядом с ними плыл любопытный тюлень."
)


def expected_base_counts(text: str | None) -> dict:
    words = split_words(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "base_failed": len(words) < 50 or 100 * len(repeated) > 50 * len(words),
    }


def test_base_counts_match_reference(spark, corpus):
    rows = index_by_id(reports.quality_verdicts(spark, corpus))
    texts = read_texts(corpus)
    assert rows.keys() == texts.keys()
    for doc_id, row in rows.items():
        assert expected_base_counts(texts[doc_id]).items() <= row.items()
        assert row["kept"] is (not row["base_failed"] and row["rejected_by"] is None)


def test_fertility_metrics_match_full_text_tokenization(spark):
    path = vocabulary_path("piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = [ENGLISH, RUSSIAN, *EDGE_CASE_TEXTS]
    for doc_id, row in index_by_id(
        compute_text_metrics(create_documents_df(spark, texts), [path])
    ).items():
        if not (ids := model.encode(" ".join(split_words(texts[doc_id])))):
            assert row["chars_per_token"] is row["token_entropy"] is None
            continue
        probs = [count / len(ids) for count in Counter(ids).values()]
        assert row["chars_per_token"] == pytest.approx(row["word_chars"] / len(ids))
        assert row["byte_fallback_share"] == pytest.approx(
            sum(model.is_byte(ids)) / len(ids)
        )
        assert row["token_entropy"] == pytest.approx(
            -sum(p * math.log2(p) for p in probs)
        )


def test_keeps_prose_and_rejects_low_quality_text_by_expected_metric(spark):
    rng = random.Random(1)
    # Synthetic low-quality text: a hex dump, encoding errors and a separator-heavy menu.
    hex_dump = " ".join(rng.randbytes(6).hex() for _ in range(80))
    garbled = ENGLISH.replace("the", "th")
    menu = " | ".join(ENGLISH.split()).replace("|", "| | |")
    rows = index_by_id(
        evaluate_quality(
            create_documents_df(spark, [ENGLISH, RUSSIAN, hex_dump, garbled, menu])
        )
    )
    assert [
        (row["script"], row["rejected_by"], row["kept"]) for row in rows.values()
    ] == [
        ("Latin", None, True),
        ("Cyrillic", None, True),
        ("Latin", "chars_per_token", False),
        ("Latin", "byte_fallback_share", False),
        ("Latin", "relative_entropy", False),
    ]


def random_words(alphabet: str) -> str:
    rng = random.Random(2)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 6))) for _ in range(200)
    )


def test_texts_without_letters_are_rejected_in_any_language(spark):
    # Synthetic low-quality text: digits, symbols, box and dingbat glyphs, and Arabic-Indic digits.
    alphabets = ["0123456789", "#*$%&|<>+=~^!?", "─│┌┐└┘├┤✂✈✓✦❤", "٠١٢٣٤٥٦٧٨٩"]
    texts = [random_words(alphabet) for alphabet in alphabets for _ in range(3)]
    rows = index_by_id(
        evaluate_quality(create_documents_df(spark, texts, lang=["en", "xx", None] * 4))
    ).values()
    assert sum(row["kept"] for row in rows) == 0
    actual = {(row["base_failed"], row["script"], row["rejected_by"]) for row in rows}
    assert actual == {(False, None, "no_letters")}


def test_recognizes_letters_in_unlisted_scripts_and_supplementary_planes(spark):
    # Synthetic words built from Georgian, Adlam and rare Han characters.
    texts = [
        random_words(alphabet) for alphabet in ("აბგდევზთიკლმ", "𞤢𞤣𞤤𞤥𞤦𞤧𞤨𞤩", "𠀀𠀁𠀂𰀀")
    ]
    rows = index_by_id(evaluate_quality(create_documents_df(spark, texts))).values()
    assert [row["script"] for row in rows] == ["Other", "Other", "Han"]
    assert all(row["rejected_by"] != "no_letters" for row in rows)


def test_language_thresholds_override_script_thresholds(spark):
    thresholds = {
        ("Latin", "en"): FertilityThresholds(9, 10, 1, 0),
        ("Latin", None): FertilityThresholds(1, 10, 1, 0),
    }
    docs_df = create_documents_df(
        spark, [ENGLISH] * 3 + [RUSSIAN], lang=["en", "xx", None, "en"]
    )
    keep_flags = [
        row["kept"]
        for row in index_by_id(evaluate_quality(docs_df, bands=thresholds)).values()
    ]
    assert keep_flags == [False, True, True, True]


def test_thresholds_keep_high_quality_and_reject_most_low_quality_documents(
    spark, sample
):
    labels_df = spark.read.parquet(f"{sample}/labels.parquet")
    evaluated_df = (
        reports.quality_verdicts(spark, sample)
        .filter("NOT base_failed")
        .join(labels_df, "doc_id")
    )
    pass_rates = dict(
        evaluated_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] >= 0.99
    assert pass_rates[0] <= 0.25


def test_filtering_preserves_columns_with_colliding_names(spark):
    docs_df = create_documents_df(spark, [ENGLISH, None, generate_text(1, 10)])
    docs_df = docs_df.withColumns(
        {name: lit(name) for name in ("kept", "n_words", "row", "script")}
    )
    assert drop_low_quality(docs_df).collect() == docs_df.filter("doc_id = 0").collect()


def test_invalid_utf8_bytes_count_as_one_character_each(spark):
    malformed_df = spark.range(1).select(
        "id", unhex(lit("61FF2062")).cast("string").alias("text")
    )
    assert compute_text_metrics(malformed_df).select(
        "n_words", "word_chars"
    ).first() == (2, 3)
