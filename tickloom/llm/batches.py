"""NumPy and Arrow helpers for processing batches of text within a task."""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Matches the seed of Spark's xxhash64, so these hashes can be reproduced in SQL.
HASH_SEED = 42
MEMO_BYTES = 32 * 1024 * 1024


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a batch, in order.

    For each word, `numbers` holds its index in `distinct` and `owners` holds the index of its text.
    """

    distinct: pa.Array
    numbers: np.ndarray
    owners: np.ndarray
    n_texts: int

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize texts on ASCII whitespace. Texts must not be null."""
        word_lists = pc.ascii_split_whitespace(texts)
        return cls.among(word_lists, pc.not_equal(word_lists.flatten(), ""))

    @classmethod
    def among(cls, word_lists: pa.ListArray, mask: pa.Array) -> "Words":
        """Dictionary-encode the words selected by `mask` from pre-tokenized texts."""
        encoded = word_lists.flatten().filter(mask).dictionary_encode()
        text_indices = pc.list_parent_indices(word_lists).filter(mask).to_numpy()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            text_indices,
            len(word_lists),
        )

    def per_text(self, values: np.ndarray | None = None) -> np.ndarray:
        """Sum per-word integer `values` by text, or count the words in each text if omitted."""
        return np.bincount(self.owners, values, self.n_texts).astype(np.int64)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start indices of all `width`-word windows that fit within a single text."""
        end_text_indices = self.owners[width - 1 :]
        return np.flatnonzero(self.owners[: len(end_text_indices)] == end_text_indices)


class WordCache:
    """Memoizes an expensive function of distinct words across batches, in bounded memory."""

    def __init__(self, compute: Callable[[pa.Array], pa.Array]):
        self._compute = compute
        self._words = self._results = None

    def __call__(self, distinct_words: pa.Array) -> pa.Array:
        if (
            self._words is None
            or self._words.nbytes + self._results.nbytes > MEMO_BYTES
        ):
            self._words, self._results = distinct_words, self._compute(distinct_words)
            return self._results
        cache_indices = (
            pc.index_in(distinct_words, self._words).fill_null(-1).to_numpy().copy()
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = distinct_words.take(misses)
        self._words = pa.concat_arrays([self._words, new_words])
        self._results = pa.concat_arrays([self._results, self._compute(new_words)])
        return self._results.take(cache_indices)


def hash_texts(texts: pa.Array) -> np.ndarray:
    """Return the unsigned XXH64 hash of each text's UTF-8 bytes."""
    encoded = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh64_intdigest, encoded, repeat(HASH_SEED)), np.uint64
    )


def count_occurrences(keys: np.ndarray) -> np.ndarray:
    """Return the frequency of each element of `keys`, in input order."""
    sort_indices = np.argsort(keys)
    sorted_keys = keys[sort_indices]
    run_ends = np.flatnonzero(sorted_keys[1:] != sorted_keys[:-1])
    run_lengths = np.diff(run_ends, prepend=-1, append=len(keys) - 1)
    counts = np.empty(len(keys), np.int64)
    counts[sort_indices] = np.repeat(run_lengths, run_lengths)
    return counts


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous byte buffer and value offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    offsets = np.frombuffer(
        values.buffers()[1], np.int64, len(values) + 1, 8 * values.offset
    )
    data = np.frombuffer(values.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_bytes_and_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array by slicing `data` at the given element offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
