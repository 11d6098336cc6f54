"""Corpus directory fixtures for the text operator tests."""

import pytest

from tests.llm.corpora import (
    EMBEDDINGS,
    EDGE_CASE_TEXTS,
    document_table,
    generate_text,
    write_corpus,
)


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    """Write a corpus with duplicated edge cases, a very long text and nulls wherever allowed."""
    texts = [
        *EDGE_CASE_TEXTS * 2,
        generate_text(0, 150_000),
        *(generate_text(seed % 25, 120) for seed in range(1, 41)),
    ]
    table = document_table(
        texts,
        doc_id=[7 * i - 30 for i in range(len(texts))],
        lang=[("en", "de", None)[i % 3] for i in range(len(texts))],
        source=[("web", "web", "books", None)[i % 4] for i in range(len(texts))],
    )
    return write_corpus(tmp_path_factory.mktemp("odd_corpus"), documents=table)


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("empty_corpus")
    return write_corpus(
        corpus_dir, documents=document_table([]), embeddings=EMBEDDINGS.empty_table()
    )


@pytest.fixture(params=["sample", "odd_corpus", "empty_corpus"])
def corpus(request) -> str:
    return request.getfixturevalue(request.param)
