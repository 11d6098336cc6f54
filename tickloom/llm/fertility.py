"""Quality filtering based on tokenizer fertility.

A public vocabulary is a compact summary of typical text. Low-quality text needs many tokens per
character, falls back to raw bytes, or repeats a few tokens. These three metrics are computed per
vocabulary, and a document is rejected if their means fall outside the thresholds for its language
or script. This runs in a single pass with no shuffle; each task tokenizes each distinct word once.
"""

import base64
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, isnull, struct, when

from tickloom.llm.batches import WordCache, Words, lengths_to_offsets, count_occurrences
from tickloom.llm.columns import sanitize_text
from tickloom.llm.vocabularies import broadcast_vocabulary, vocabulary_path

VOCABULARY_FILES = ("piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken")
# Pre-tokenization pattern used by the public byte-level BPE rank files.
RANK_FILE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

REPEAT_WINDOW = 3
# Sufficiently long prose has roughly the entropy of this many equally likely tokens.
PROSE_VARIETY = 256

NO_LETTERS = "no_letters"
OTHER_SCRIPT = "Other"
SCRIPT_LETTERS = {
    OTHER_SCRIPT: r"\p{L}",
    "Latin": r"\p{Latin}",
    "Cyrillic": r"\p{Cyrillic}",
    "Greek": r"\p{Greek}",
    "Arabic": r"\p{Arabic}",
    "Hebrew": r"\p{Hebrew}",
    "Devanagari": r"\p{Devanagari}",
    "Thai": r"\p{Thai}",
    "Hangul": r"\p{Hangul}",
    "Han": r"\p{Han}\p{Hiragana}\p{Katakana}",
}

_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "script string, chars_per_token double, byte_fallback_share double, token_entropy double, "
    "relative_entropy double"
)
_FERTILITY_METRICS = (
    "chars_per_token",
    "byte_fallback_share",
    "token_entropy",
    "relative_entropy",
)


@dataclass(frozen=True)
class FertilityThresholds:
    """Accepted metric ranges for one language or script. All bounds are inclusive."""

    min_chars_per_token: float
    max_chars_per_token: float
    max_byte_fallback_share: float
    min_relative_entropy: float


# Keyed by (script, language); a language of None is the default for that script. The ranges are
# deliberately wide: out-of-vocabulary names, jargon and dialects are still valid text.
FERTILITY_THRESHOLDS = {
    ("Latin", "en"): FertilityThresholds(1.6, 7.0, 0.10, 0.80),
    ("Latin", "de"): FertilityThresholds(1.6, 7.0, 0.10, 0.80),
    ("Latin", "es"): FertilityThresholds(1.5, 7.0, 0.10, 0.80),
    ("Latin", "fr"): FertilityThresholds(1.5, 7.0, 0.10, 0.80),
    ("Latin", "vi"): FertilityThresholds(0.9, 5.0, 0.35, 0.66),
    ("Latin", None): FertilityThresholds(1.3, 7.0, 0.20, 0.76),
    ("Cyrillic", None): FertilityThresholds(1.1, 6.0, 0.20, 0.68),
    ("Greek", None): FertilityThresholds(0.7, 4.0, 0.40, 0.60),
    ("Arabic", None): FertilityThresholds(0.7, 4.0, 0.40, 0.60),
    ("Hebrew", None): FertilityThresholds(0.7, 4.0, 0.40, 0.58),
    ("Devanagari", None): FertilityThresholds(0.4, 3.0, 0.70, 0.48),
    ("Thai", None): FertilityThresholds(0.6, 4.0, 0.40, 0.58),
    ("Hangul", None): FertilityThresholds(0.5, 3.0, 0.60, 0.62),
    ("Han", None): FertilityThresholds(0.4, 3.0, 0.70, 0.68),
    (OTHER_SCRIPT, None): FertilityThresholds(0.2, 7.0, 1.00, 0.35),
}


def evaluate_quality(
    docs: DataFrame,
    vocabularies: Sequence[str] | None = None,
    bands: Mapping[tuple[str, str | None], FertilityThresholds] = FERTILITY_THRESHOLDS,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add the `compute_text_metrics` columns, plus `base_failed`, `rejected_by` and `kept`.

    `base_failed` flags too few words or too many repeated words. `rejected_by` is the first metric
    outside the document's thresholds in `bands`, `NO_LETTERS` if it has words but no letters, or
    null. A document is `kept` if it passes both checks. A null or unlisted `lang` falls back to the
    script's thresholds, and a script without thresholds passes. Null and empty texts fail because
    they have no words. Rows are evaluated independently, so duplicates get the same result.
    """
    with_metrics = compute_text_metrics(docs, vocabularies)
    rejection_reason = when(isnull("script") & (col("n_words") > 0), NO_LETTERS)
    for script, language in sorted(bands, key=lambda key: key[1] is not None):
        is_applicable = col("script") == script
        if language is not None:
            is_applicable &= col("lang") == language
        rejection_reason = when(
            is_applicable, _first_failed_metric(bands[script, language])
        ).otherwise(rejection_reason)
    is_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    base_failed = (col("n_words") < min_words) | is_repetitive
    passes_checks = ~base_failed & rejection_reason.isNull()
    return with_metrics.withColumns(
        {
            "base_failed": base_failed,
            "rejected_by": rejection_reason,
            "kept": passes_checks,
        }
    )


def drop_low_quality(docs: DataFrame, **options) -> DataFrame:
    """Return the rows that pass `evaluate_quality` with `options`, with their columns unchanged."""
    packed = docs.select("text", "lang", struct("*").alias("row"))
    return evaluate_quality(packed, **options).filter("kept").select("row.*")


def compute_text_metrics(
    docs: DataFrame, vocabularies: Sequence[str] | None = None
) -> DataFrame:
    """Add counts and fertility metrics for each full `text`, splitting words on ASCII whitespace.

    - `n_words`, `word_chars` (code points in words) and `n_symbols` (characters in `#*$%&|<>`)
    - `n_dup_lines`: non-blank lines that duplicate an earlier line
    - `n_repeat_words`: words covered by any word trigram that occurs more than once
    - `script`: the dominant script, weighted by word length; null if there are no letters
    - `chars_per_token`, `byte_fallback_share`, `token_entropy` (bits), and `relative_entropy`, the
      entropy as a fraction of that expected for a text of this length

    `vocabularies` are paths to SentencePiece `.model` or `.tiktoken` rank files. The last four
    metrics are averaged over them, and are null for texts with no words, including null texts.
    """
    paths = vocabularies or [vocabulary_path(name) for name in VOCABULARY_FILES]
    broadcasts = [
        (str(path), broadcast_vocabulary(docs.sparkSession, path)) for path in paths
    ]

    @arrow_udf(_METRICS_SCHEMA)
    def metrics_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizers = [
            _load_word_tokenizer(path, content.value) for path, content in broadcasts
        ]
        script_cache = WordCache(_build_script_detector())
        for texts in batches:
            yield _compute_batch_metrics(texts, tokenizers, script_cache)

    metrics = metrics_udf(sanitize_text("text"))
    return docs.withColumns(
        {name: metrics[name] for name in metrics_udf.returnType.names}
    )


def _first_failed_metric(thresholds: FertilityThresholds) -> Column:
    limits = {
        "chars_per_token": (
            thresholds.min_chars_per_token,
            thresholds.max_chars_per_token,
        ),
        "byte_fallback_share": (0.0, thresholds.max_byte_fallback_share),
        "relative_entropy": (thresholds.min_relative_entropy, np.inf),
    }
    return coalesce(
        *(when(~col(name).between(*bounds), name) for name, bounds in limits.items())
    )


@dataclass(frozen=True)
class _WordTokenizer:
    """A cached encoder for space-prefixed words, with a mask of the byte-fallback token ids."""

    encode: WordCache
    is_fallback: np.ndarray


def _load_word_tokenizer(path: str, content: bytes) -> _WordTokenizer:
    load = _load_rank_file if path.endswith(".tiktoken") else _load_sentencepiece
    encode, is_fallback = load(content)
    cache = WordCache(
        lambda words: pa.array(encode(words.to_pylist()), pa.list_(pa.int32()))
    )
    return _WordTokenizer(cache, np.asarray(is_fallback))


def _load_sentencepiece(content: bytes) -> tuple[Callable, Sequence[bool]]:
    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    is_fallback = model.is_byte(list(range(len(model))))
    is_fallback[model.unk_id()] = True
    return lambda words: model.encode(words, num_threads=1), is_fallback


def _load_rank_file(content: bytes) -> tuple[Callable, Sequence[bool]]:
    lines = map(bytes.split, content.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    model = tiktoken.Encoding(
        "ranks", pat_str=RANK_FILE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    is_fallback = np.zeros(max(ranks.values()) + 1, bool)
    for token, rank in ranks.items():
        is_fallback[rank] = token.decode(errors="ignore").encode() != token
    return (
        lambda words: [model.encode_ordinary(" " + word) for word in words],
        is_fallback,
    )


def _build_script_detector() -> Callable[[pa.Array], pa.Array]:
    """Return a function mapping each word to a one-based script id, or 0 if it has no letters."""
    # Unicode has letters in its first four planes only.
    characters = (
        np.arange(0x40000, dtype="<u4").tobytes().decode("utf-32-le", "surrogatepass")
    )
    script_lookup = np.zeros(len(characters), np.int8)
    for script_id, letters in enumerate(SCRIPT_LETTERS.values(), 1):
        for match in regex.finditer(f"[{letters}]+", characters):
            script_lookup[match.start() : match.end()] = script_id
    # Scripts also include their own digits and symbols, so clear all non-letters.
    for match in regex.finditer(r"\P{L}+", characters):
        script_lookup[match.start() : match.end()] = 0

    def detect_scripts(words: pa.Array) -> pa.Array:
        code_points = np.frombuffer(
            "".join(words.to_pylist()).encode("utf-32-le"), np.uint32
        )
        starts = lengths_to_offsets(pc.utf8_length(words).to_numpy())[:-1]
        return pa.array(
            np.maximum.reduceat(script_lookup.take(code_points, mode="clip"), starts)
        )

    return detect_scripts


def _compute_batch_metrics(
    texts: pa.Array, tokenizers: Sequence[_WordTokenizer], script_cache: WordCache
) -> pa.StructArray:
    words = Words.of(texts)
    lengths = pc.utf8_length(words.distinct).to_numpy()[words.numbers]
    word_chars = words.per_text(lengths)
    fertility = np.mean(
        [_compute_fertility(words, word_chars, tokenizer) for tokenizer in tokenizers],
        axis=0,
    )
    columns = {
        "n_words": words.per_text(),
        "word_chars": word_chars,
        "n_symbols": pc.count_substring_regex(texts, "[#*$%&|<>]").cast(pa.int64()),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": _count_repeated_words(words),
        "script": _detect_dominant_script(
            words, script_cache(words.distinct).to_numpy()[words.numbers], lengths
        ),
    }
    for name, values in zip(_FERTILITY_METRICS, fertility):
        columns[name] = pa.array(values, mask=word_chars == 0)
    return pa.record_batch(columns).to_struct_array()


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    raw_lines = pc.split_pattern(texts, "\n")
    lines = Words.among(
        raw_lines, pc.not_equal(pc.ascii_trim_whitespace(raw_lines.flatten()), "")
    )
    _, first_indices = np.unique(
        lines.owners * len(lines.distinct) + lines.numbers, return_index=True
    )
    return lines.per_text() - np.bincount(
        lines.owners[first_indices], minlength=len(texts)
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    starts = words.window_starts(REPEAT_WINDOW)
    base = len(words.distinct)
    ngram_keys = words.owners[starts] * base + words.numbers[starts]
    for offset in range(1, REPEAT_WINDOW):
        if (
            len(ngram_keys)
            and int(ngram_keys.max() + 1) * base > np.iinfo(np.int64).max
        ):
            _, ngram_keys = np.unique(ngram_keys, return_inverse=True)
        ngram_keys = ngram_keys * base + words.numbers[starts + offset]
    repeated_starts = starts[count_occurrences(ngram_keys) > 1]
    is_repeated = np.zeros(len(words.numbers), bool)
    is_repeated[repeated_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return words.per_text(is_repeated)


def _detect_dominant_script(
    words: Words, script_ids: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    n_script_ids = len(SCRIPT_LETTERS) + 1
    totals = np.bincount(
        words.owners * n_script_ids + script_ids, lengths, words.n_texts * n_script_ids
    )
    chars_per_script = totals.reshape(-1, n_script_ids)[:, 1:]
    dominant_indices = pa.array(
        chars_per_script.argmax(axis=1), mask=~chars_per_script.any(axis=1)
    )
    return pa.array(list(SCRIPT_LETTERS)).take(dominant_indices)


def _compute_fertility(
    words: Words, word_chars: np.ndarray, tokenizer: _WordTokenizer
) -> np.ndarray:
    """Return an array with one row per metric in `_FERTILITY_METRICS` and one column per text."""
    tokens = tokenizer.encode(words.distinct).take(words.numbers)
    vocab_size = len(tokenizer.is_fallback)
    text_token_keys = (
        np.repeat(words.owners * vocab_size, tokens.value_lengths())
        + tokens.flatten().to_numpy()
    )
    unique_keys, counts = np.unique(text_token_keys, return_counts=True)
    text_indices, token_ids = np.divmod(unique_keys, vocab_size)

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, values, words.n_texts)

    n_tokens = np.maximum(sum_per_text(counts), 1)
    entropy = sum_per_text(counts * np.log2(n_tokens[text_indices] / counts)) / n_tokens
    fallback_share = sum_per_text(counts * tokenizer.is_fallback[token_ids]) / n_tokens
    expected_entropy = np.maximum(-np.log2(1 / n_tokens + 1 / PROSE_VARIETY), 1)
    return np.array(
        [word_chars / n_tokens, fallback_share, entropy, entropy / expected_entropy]
    )
