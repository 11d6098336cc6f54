"""Byte-pair encoding (BPE) with forced-boundary splitting, and the matching decoder.

If two bytes are never adjacent within any token, no merge can join them. Text can safely be split
at these forced boundaries: each fragment is encoded independently and the token IDs are
concatenated. Short fragments repeat often, so each task deduplicates them and merges them together
in vectorized passes. The few fragments still unfinished after those passes are merged individually.

The tokenizer file's normalizer and pre-tokenizer run through the tokenizers library, so Unicode
handling matches it exactly. Splitting, merging and decoding are implemented here.
"""

import heapq
import json
import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from tickloom.llm.batches import (
    WordCache,
    lengths_to_offsets,
    from_bytes_and_offsets,
    to_bytes_and_offsets,
)
from tickloom.llm.columns import sanitize_text
from tickloom.llm.vocabularies import broadcast_vocabulary

_TOMBSTONE = np.iinfo(np.int32).max
_MERGED_AWAY = -1
# Cap the vectorized passes: each scans the whole fragment, and long unsplit text needs thousands.
_PASSES_IN_STEP = 64
_ASCII_SPACES = list(b" \t\n\v\f\r")
_LAST_BYTES_OF_SPACES = sorted(
    {
        chr(codepoint).encode()[-1]
        for codepoint in range(0x3001)
        if chr(codepoint).isspace()
    }
)
# Normalizers that can be applied independently to each side of a split before whitespace.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)


class BytePairCodec:
    """Encodes and decodes columns using a byte-level BPE file from the tokenizers library.

    Output matches that library with `add_special_tokens=False`, `skip_special_tokens=False` and no
    truncation or padding. Raises ValueError if the file uses unsupported features.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._file = broadcast_vocabulary(spark, path)
        _check_supported(json.loads(self._file.value))

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as token IDs. Null or empty text returns an empty array.

        Special token strings in the text are encoded as the corresponding special tokens.
        """
        config_broadcast = self._file

        @arrow_udf("array<int>")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from map(Encoder(json.loads(config_broadcast.value)).encode, batches)

        return encode(sanitize_text(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode token IDs, skipping null and unknown IDs. A null array returns an empty string."""
        config_broadcast = self._file

        @arrow_udf("string")
        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from map(Decoder(json.loads(config_broadcast.value)).decode, batches)

        return decode(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode in one Python worker, returning a struct of `ids` and `decoded`."""
        config_broadcast = self._file

        @arrow_udf("ids array<int>, decoded string")
        def round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            config = json.loads(config_broadcast.value)
            encoder = Encoder(config)
            decoder = Decoder(config)
            for ids in map(encoder.encode, batches):
                yield pa.StructArray.from_arrays(
                    [ids, decoder.decode(ids)], ["ids", "decoded"]
                )

        return round_trip(sanitize_text(text))


class Encoder:
    """Encodes batches of text as token IDs."""

    def __init__(self, config: dict):
        model = config["model"]
        vocab = model["vocab"]
        word_suffix = model["end_of_word_suffix"] or ""
        merges = np.array(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in _parse_merges(model)],
            np.int64,
        )
        self._pairs = pd.Index(merges[:, 0] << 32 | merges[:, 1])
        self._products = merges[:, 2].astype(np.int32)
        alphabet = _build_byte_alphabet()
        self._inner_ids = np.array([vocab[char] for char in alphabet], np.int32)
        self._final_ids = np.array(
            [vocab[char + word_suffix] for char in alphabet], np.int32
        )

        self._specials = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._specials, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        tokenizer = Tokenizer.from_str(
            json.dumps({**config, "model": {**model, "merges": []}})
        )
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str

        self.forced = ~_build_byte_pair_table(
            [token.removesuffix(word_suffix) for token in vocab]
        )
        # Split raw text only at the start of a whitespace run, which normalization cannot move.
        self._forced_in_raw_text = np.zeros_like(self.forced)
        self._forced_in_raw_text[:, _ASCII_SPACES] = self.forced[:, _ASCII_SPACES]
        self._forced_in_raw_text[_LAST_BYTES_OF_SPACES] = False
        self._known_chunks = WordCache(self._encode_chunks)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs of each text."""
        data, offsets = to_bytes_and_offsets(texts)
        split_offsets = _find_split_offsets(data, offsets, self._forced_in_raw_text)
        chunks = from_bytes_and_offsets(data, split_offsets).dictionary_encode()
        ids = self._known_chunks(chunks.dictionary).take(chunks.indices)
        return _concat_lists(ids, np.searchsorted(split_offsets, offsets))

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        """Split raw chunks into special tokens and normalized words, then encode them."""
        words, offsets, special_ids = [], [0], {}
        for chunk in chunks.cast(pa.large_string()).to_pylist():
            for part in self._special.split(chunk):
                if part in self._specials:
                    special_ids[len(words)] = [self._specials[part]]
                    words.append("")
                else:
                    words += [word for word, _ in self._split(self._normalize(part))]
            offsets.append(len(words))
        ids = self._encode_words(words)
        indices = np.arange(len(words))
        indices[list(special_ids)] = len(words) + np.arange(len(special_ids))
        ids = pa.concat_arrays(
            [ids, pa.array(list(special_ids.values()), ids.type)]
        ).take(indices)
        return _concat_lists(ids, np.array(offsets))

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        data, offsets = _decode_byte_alphabet(words)
        symbols = self._inner_ids[data]
        word_ends = offsets[offsets > 0] - 1
        symbols[word_ends] = self._final_ids[data[word_ends]]
        split_offsets = _find_split_offsets(data, offsets, self.forced)
        fragments = from_bytes_and_offsets(symbols, split_offsets).dictionary_encode()
        distinct_bytes, distinct_offsets = to_bytes_and_offsets(fragments.dictionary)
        ids = self._merge(
            distinct_bytes.view(np.int32).copy(),
            np.diff(distinct_offsets) // symbols.itemsize,
        )
        return _concat_lists(
            ids.take(fragments.indices), np.searchsorted(split_offsets, offsets)
        )

    def _merge(self, symbols: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
        """Run vectorized passes that merge all occurrences of each fragment's lowest-rank pair."""
        fragment_ids = np.repeat(np.arange(len(lengths)), lengths)
        active = np.arange(len(symbols))
        ranks = self._ranks(symbols, fragment_ids, active, np.roll(active, -1))
        for _ in range(_PASSES_IN_STEP):
            if not len(active):
                break
            starts = np.flatnonzero(np.diff(fragment_ids[active], prepend=-1))
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(active))
            )
            is_active = min_ranks != _TOMBSTONE
            positions = _drop_overlapping_merges(
                np.flatnonzero(is_active & (ranks == min_ranks))
            )
            symbols[active[positions]] = self._products[ranks[positions]]
            symbols[active[positions + 1]], is_active[positions + 1] = (
                _MERGED_AWAY,
                False,
            )
            ranks[positions] = -1
            active = active[is_active]
            ranks = ranks[is_active]
            merged = np.flatnonzero(ranks < 0)
            stale = np.concatenate([merged - 1, merged])
            next_positions = (
                active.take(stale + 1, mode="wrap") if len(active) else active
            )
            ranks[stale] = self._ranks(
                symbols, fragment_ids, active[stale], next_positions
            )
        for unfinished in np.split(
            active, np.flatnonzero(np.diff(fragment_ids[active], prepend=-1))
        )[1:]:
            symbols[unfinished] = self._merge_alone(symbols[unfinished])
        keep_mask = symbols != _MERGED_AWAY
        offsets = lengths_to_offsets(
            np.bincount(fragment_ids[keep_mask], minlength=len(lengths))
        )
        return pa.ListArray.from_arrays(offsets, symbols[keep_mask])

    def _merge_alone(self, fragment: np.ndarray) -> memoryview:
        """Merge a single fragment using a min-heap of pairs ordered by rank, then position.

        Symbols form a circular doubly linked list with a sentinel node that never merges.
        """
        symbols = np.append(fragment, _MERGED_AWAY).data
        prev_pos, next_pos = (
            np.roll(np.arange(len(symbols)), shift).data for shift in (1, -1)
        )
        pair_ranks = self._rank_of
        merged_ids = self._products.data
        heap = []

        def push_pair(pos: int) -> None:
            if (
                rank := pair_ranks.get((symbols[pos], symbols[next_pos[pos]]))
            ) is not None:
                heapq.heappush(heap, rank * len(symbols) + pos)

        for pos in range(len(fragment)):
            push_pair(pos)
        while heap:
            rank, left = divmod(heapq.heappop(heap), len(symbols))
            right = next_pos[left]
            if pair_ranks.get((symbols[left], symbols[right])) == rank:
                symbols[left], symbols[right] = merged_ids[rank], _MERGED_AWAY
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                push_pair(prev_pos[left])
                push_pair(left)
        return symbols[:-1]

    @cached_property
    def _rank_of(self) -> dict[tuple[int, int], int]:
        return {divmod(pair, 1 << 32): rank for rank, pair in enumerate(self._pairs)}

    def _ranks(
        self,
        symbols: np.ndarray,
        fragment_ids: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
    ) -> np.ndarray:
        ranks = self._pairs.get_indexer(
            symbols[left].astype(np.int64) << 32 | symbols[right]
        )
        mergeable = (
            (ranks >= 0) & (left < right) & (fragment_ids[left] == fragment_ids[right])
        )
        return np.where(mergeable, ranks, _TOMBSTONE)


class Decoder:
    """Decodes batches of token IDs to text."""

    def __init__(self, config: dict):
        added_vocab = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        id_to_token = {
            token_id: token
            for token, token_id in (config["model"]["vocab"] | added_vocab).items()
        }
        self._numbers = pa.array(id_to_token, pa.int32())
        self._restores_bytes = config["decoder"] is not None
        if self._restores_bytes:
            self._tokens = from_bytes_and_offsets(
                *_decode_byte_alphabet(list(id_to_token.values()))
            ).cast(pa.binary())
        else:
            self._tokens = pa.array(id_to_token.values())

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of IDs. If no decoder is configured, tokens are joined with spaces."""
        vocab_indices = pc.index_in(ids.flatten(), self._numbers)
        valid_offsets = lengths_to_offsets(
            vocab_indices.is_valid().to_numpy(zero_copy_only=False)
        )
        offsets = valid_offsets[
            lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        ]
        tokens = pa.ListArray.from_arrays(
            offsets, self._tokens.take(vocab_indices.drop_null())
        )
        if not self._restores_bytes:
            return pc.binary_join(tokens, " ")
        joined = pc.binary_join(tokens, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())


def _build_byte_alphabet() -> list[str]:
    """Map printable, non-space bytes to themselves and the rest to characters from U+0100 up."""
    substitutes = map(chr, range(256, 512))
    chars = map(chr, range(256))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in chars
    ]


def _decode_byte_alphabet(strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Decode strings in the byte-level alphabet to a byte buffer and per-string offsets."""
    char_to_byte = np.zeros(512, np.uint8)
    char_to_byte[list(map(ord, _build_byte_alphabet()))] = np.arange(256)
    codepoints = np.frombuffer("".join(strings).encode("utf-16-le"), np.uint16)
    return char_to_byte[codepoints], lengths_to_offsets(
        np.fromiter(map(len, strings), np.int64)
    )


def _build_byte_pair_table(tokens: list[str]) -> np.ndarray:
    """Build a 256x256 lookup table marking the byte pairs that occur within any token."""
    data, offsets = _decode_byte_alphabet(tokens)
    pair_ends = np.setdiff1d(np.arange(len(data)), offsets)
    table = np.zeros((256, 256), bool)
    table[data[pair_ends - 1], data[pair_ends]] = True
    return table


def _find_split_offsets(
    data: np.ndarray, offsets: np.ndarray, boundary_table: np.ndarray
) -> np.ndarray:
    """Return the sorted union of `offsets` and the forced boundaries in `data`."""
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = boundary_table.ravel()[data[:-1].astype(np.uint16) << 8 | data[1:]]
    is_split[offsets] = True
    return np.flatnonzero(is_split)


def _drop_overlapping_merges(places: np.ndarray) -> np.ndarray:
    """Keep every other position in each consecutive run, so that `aaaa` merges to `aa aa`."""
    is_run_start = np.diff(places, prepend=-2) > 1
    run_starts = np.maximum.accumulate(np.where(is_run_start, places, 0))
    return places[(places - run_starts) % 2 == 0]


def _concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between consecutive offsets."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)


def _parse_merges(model: dict) -> list[list[str]]:
    return [
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    ]


def _get_component_steps(component: dict | None, steps_key: str) -> list[dict]:
    return [] if component is None else component.get(steps_key, [component])


def _check_supported(config: dict) -> None:
    model = config["model"]
    if model["type"] != "BPE":
        raise ValueError(f"Expected a BPE tokenizer, not {model['type']}")
    pre_tokenizers = _get_component_steps(config["pre_tokenizer"], "pretokenizers")
    normalizers = _get_component_steps(config["normalizer"], "normalizers")
    merges = list(enumerate(_parse_merges(model)))
    token_ranks = {left + right: rank for rank, (left, right) in merges}
    requirements = {
        "byte-level words without an added space": (
            [step["type"] for step in pre_tokenizers]
            in (["ByteLevel"], ["Split", "ByteLevel"])
            and not pre_tokenizers[-1]["add_prefix_space"]
        ),
        "local normalizers": all(step in _LOCAL_NORMALIZERS for step in normalizers),
        "plain merging": not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        ),
        "merges that follow those of their parts": all(
            token_ranks.get(part, -1) < rank for rank, pair in merges for part in pair
        ),
        "special tokens of visible ASCII that are matched literally": all(
            re.fullmatch("[!-~]+", token["content"])
            and not any(
                map(token.get, ("single_word", "lstrip", "rstrip", "normalized"))
            )
            for token in config["added_tokens"]
        ),
        "a byte-level decoder or none": all(
            step["type"] == "ByteLevel"
            for step in _get_component_steps(config["decoder"], "decoders")
        ),
    }
    if missing := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise ValueError(f"The tokenizer must have {', '.join(missing)}")
