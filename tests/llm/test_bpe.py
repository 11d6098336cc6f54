"""Test forced-boundary BPE encoding against the reference `tokenizers` library."""

import hashlib
import json
import random
import time
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    create_documents_df,
    generate_text,
    read_texts,
)
from tickloom.llm import batches, bpe, reports
from tickloom.llm.bpe import BytePairCodec, Decoder, Encoder
from tickloom.llm.vocabularies import vocabulary_path

WORD_FILE = "word_bpe_49k.json"
BYTE_FILE = "byte_bpe_50k.json"
TEXT_FRAGMENTS = [
    *"aaeinst'AZ09.,!<>|/ \n\t\r ́ \x85\x1céßİΣ中😀",
    "'s",
    "'ll",
    "</w>",
    "  ",
]
TEXT_FRAGMENTS += ["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"]


@pytest.fixture(scope="module", params=[WORD_FILE, BYTE_FILE])
def coders(request) -> tuple[Tokenizer, Encoder, Decoder]:
    path = vocabulary_path(request.param)
    config = json.loads(Path(path).read_bytes())
    return Tokenizer.from_file(path), Encoder(config), Decoder(config)


def assert_matches_reference_tokenizer(coders, texts: list[str]) -> None:
    reference, encoder, decoder = coders
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    ids = encoder.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == expected
    decoded = [
        reference.decode(token_ids, skip_special_tokens=False) for token_ids in expected
    ]
    assert decoder.decode(ids).to_pylist() == decoded


def test_token_digests_match_reference(spark, corpus):
    reference = Tokenizer.from_file(vocabulary_path(WORD_FILE))
    expected = {}
    for doc_id, text in read_texts(corpus).items():
        ids = reference.encode(text or "", add_special_tokens=False).ids
        decoded = reference.decode(ids, skip_special_tokens=False)
        expected[doc_id] = {
            "doc_id": doc_id,
            "n_tokens": len(ids),
            "ids_sha256": hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
            "decoded_sha256": hashlib.sha256(decoded.encode()).hexdigest(),
        }
    assert index_by_id(reports.token_digests(spark, corpus)) == expected


@settings(max_examples=200)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), max_size=6
    )
)
def test_arbitrary_text_matches_reference(coders, texts):
    assert_matches_reference_tokenizer(coders, texts)


def test_random_repeated_and_long_strings_match_reference(coders):
    rng = random.Random(0)
    random_texts = ["".join(rng.choices(TEXT_FRAGMENTS, k=30)) for _ in range(3000)]
    repeats = [
        unit * count
        for unit in ("a", "!", "ha", " ", "\n", "0")
        for count in range(1, 40)
    ]
    assert_matches_reference_tokenizer(
        coders,
        [
            *random_texts,
            *repeats,
            generate_text(1, 5000).replace(" ", ""),
            "a" * 200_001,
        ],
    )


@pytest.mark.parametrize("passes", [0, 1, 3])
def test_per_fragment_fallback_matches_reference(coders, monkeypatch, passes):
    monkeypatch.setattr(bpe, "_PASSES_IN_STEP", passes)
    monkeypatch.setattr(batches, "MEMO_BYTES", 0)
    rng = random.Random(passes)
    random_texts = ["".join(rng.choices(TEXT_FRAGMENTS, k=30)) for _ in range(500)]
    repeats = [unit * count for unit in ("a", "!", "ha") for count in range(40)]
    assert_matches_reference_tokenizer(
        coders, [*random_texts, *repeats, generate_text(passes, 500)]
    )


def test_long_text_without_forced_boundaries_encodes_within_time_limit(coders):
    reference, encoder, _ = coders
    tokens = sorted(
        token for token in reference.get_vocab() if token.isascii() and token.isalpha()
    )
    # Every letter is adjacent to `a` in some token, so this text has no forced boundaries.
    text = "a".join(random.Random(0).choices(tokens, k=80_000)).lower()
    start_time = time.process_time()
    ids = encoder.encode(pa.array([text]))
    assert time.process_time() - start_time < 10
    assert ids.to_pylist() == [reference.encode(text, add_special_tokens=False).ids]


def test_chunk_cache_eviction_does_not_change_output(coders, monkeypatch):
    monkeypatch.setattr(batches, "MEMO_BYTES", 3000)
    for seed in range(6):
        assert_matches_reference_tokenizer(coders, [generate_text(seed, 100)])


def test_forced_boundaries_split_words_but_not_tokens(coders):
    _, encoder, _ = coders
    assert encoder.forced[ord("q"), ord("z")] or encoder.forced[ord("z"), ord("q")]
    assert not encoder.forced[ord("t"), ord("h")]


def test_byte_level_columns_round_trip_exactly(spark):
    codec = BytePairCodec(spark, vocabulary_path(BYTE_FILE))
    encoded_df = create_documents_df(spark, EDGE_CASE_TEXTS).select(
        codec.encode("text").alias("ids")
    )
    decoded = encoded_df.select(codec.decode("ids")).collect()
    assert [text for (text,) in decoded] == [text or "" for text in EDGE_CASE_TEXTS]


def test_null_and_unknown_ids_are_skipped(coders):
    reference, _, decoder = coders
    ids = pa.array([None, [], [320, None, -1, 10**6, 160]], pa.list_(pa.int32()))
    assert decoder.decode(ids).to_pylist() == ["", "", reference.decode([320, 160])]


def test_rejects_unsupported_normalizer(spark, tmp_path):
    config = json.loads(Path(vocabulary_path(BYTE_FILE)).read_bytes())
    config["normalizer"] = {"type": "Strip", "strip_left": True, "strip_right": True}
    (path := tmp_path / "stripping.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="local normalizers"):
        BytePairCodec(spark, str(path))
