"""Leave-one-out document scoring with Stupid Backoff (Brants et al., 2007).

Documents are hash-partitioned into chunks, identified by the `slab` column. For each n-gram order:

1. Each chunk is exploded into n-grams, which are counted locally.
2. The partial counts are shuffled by n-gram hash. Each shard aggregates them into its partition of
   the global count table, and joins that table to the n-grams received from the chunks.
3. The joined counts are shuffled back to their chunks, which finally sum log scores per document.

Pre-aggregation emits each n-gram once per chunk, so frequent n-grams do not cause skew. An n-gram
is pruned if its (n-1)-gram prefix or suffix occurs in no other document, since the full n-gram then
cannot either. All data for a (chunk, shard) pair is packed into a single row, because one Spark row
per n-gram would make the shuffles many times larger than the input text.

Rows with the same ID and normalized text are exploded and scored once, and weighted by their number
of copies.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    log10,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    try_divide,
    xxhash64,
    zeroifnull,
)

from tickloom.llm.batches import (
    lengths_to_offsets,
    from_bytes_and_offsets,
    to_bytes_and_offsets,
)
from tickloom.llm.columns import sanitize_text
from tickloom.llm.packing import pack_counts, pack_hashes, unpack_counts, unpack_hashes
from tickloom.session import materialize_as_table

# Characters stripped from both ends of each word.
PUNCTUATION = "!\"'(),.:;?[]"

_CHUNKS_PER_TASK = 16
_ROW_BYTES = 64
_EXPLODE_BATCH_SIZE = 1024
_TEXTS_SCHEMA = "doc_id long, text binary, copies long"
_PARTIAL_COUNTS_SCHEMA = "slab int, shard int, high binary, low binary, counts binary"
_JOINED_COUNTS_SCHEMA = "slab int, shard int, counts binary"
_SUMS_SCHEMA = "doc_id long, log10_sum double, n_by_order array<long>, copies long"


def backoff_scores(
    docs: DataFrame,
    order: int = 3,
    discount: float = 0.4,
    chunk_bytes: int = 4 * 1024 * 1024,
) -> DataFrame:
    """Return (doc_id, n_words, log10_score, perplexity, n_by_order) for each document.

    Text is split on ASCII whitespace, and words are ASCII-lowercased and stripped of `PUNCTUATION`.
    Counts exclude the document being scored but include its duplicates. A word's score is the count
    of the longest known n-gram ending at that word, divided by the count of its context (or by the
    total word count for a unigram). The score is multiplied by `discount` for each available
    context word dropped during backoff. An out-of-vocabulary (OOV) word gets a count of 1 and one
    extra discount. `n_by_order[n]` is the number of words matched at order n, with index 0 for OOV.

    A null text or one without words has score 0 and null perplexity. An empty corpus returns no
    rows. N-grams are identified by 64-bit hashes. A task holds about `chunk_bytes` of text at once.
    """
    if order < 1 or not 0 < discount <= 1:
        raise ValueError("order must be at least 1, and discount above 0 and at most 1")
    texts = docs.select(col("doc_id").cast("long"), sanitize_text("text").alias("text"))
    texts = texts.mapInArrow(_deduplicate_and_compress, _TEXTS_SCHEMA)
    (total_bytes,) = docs.agg(
        F.sum(zeroifnull(octet_length("text")) + _ROW_BYTES)
    ).first()
    n_chunks = (total_bytes or 0) // chunk_bytes + 1
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_partitions = max(n_partitions, n_chunks // _CHUNKS_PER_TASK)
    # Assign chunks deterministically by ID and text, so a retried task explodes the same n-grams.
    chunk_id = pmod(xxhash64("doc_id", "text"), lit(n_chunks)).cast("int")
    chunks = texts.withColumn("slab", chunk_id).repartition(n_partitions, "slab")
    chunks = chunks.groupBy("slab", "doc_id", "text").agg(
        F.sum("copies").alias("copies")
    )

    def apply_per_chunk(
        func: Callable, global_counts: DataFrame | None, schema: str
    ) -> DataFrame:
        if global_counts is None:
            return chunks.groupBy("slab").applyInArrow(
                lambda chunk: func(_DocumentChunk(chunk, [])), schema
            )
        cogrouped = chunks.groupBy("slab").cogroup(global_counts.groupBy("slab"))
        return cogrouped.applyInArrow(
            lambda chunk, totals: func(_DocumentChunk(chunk, totals.columns[1:])),
            schema,
        )

    global_counts = None
    for ngram_order in range(1, order + 1):
        partial_counts = apply_per_chunk(
            partial(_compute_partial_counts, n_shards=n_chunks),
            global_counts,
            _PARTIAL_COUNTS_SCHEMA,
        )
        by_shard = partial_counts.repartition(n_partitions, "shard").groupBy("shard")
        joined = by_shard.applyInArrow(_join_count_table, _JOINED_COUNTS_SCHEMA)
        sorted_counts = sort_array(collect_list(struct("shard", "counts")))["counts"]
        by_chunk = joined.repartition(n_partitions, "slab").groupBy("slab")
        counts = by_chunk.agg(sorted_counts.alias(f"counts_{ngram_order}"))
        global_counts = (
            counts
            if global_counts is None
            else global_counts.join(counts.hint("merge"), "slab")
        )
    sums = apply_per_chunk(
        partial(_compute_document_sums, discount=discount), global_counts, _SUMS_SCHEMA
    )
    return _normalize_unigram_scores(
        materialize_as_table(_explode_duplicates(sums), "backoff")
    )


def _deduplicate_and_compress(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Normalize and compress the texts, then deduplicate each batch and count copies per row.

    Texts are fetched on every pass, and the fast shuffle codec compresses prose poorly.
    """
    compress = zstandard.ZstdCompressor().compress
    for batch in batches:
        texts = pa.array(
            map(compress, _normalize_texts(batch["text"]).to_pylist()), pa.binary()
        )
        table = pa.table({"doc_id": batch["doc_id"], "text": texts})
        deduplicated = table.group_by(table.column_names, use_threads=False).aggregate(
            [([], "count_all")]
        )
        yield from deduplicated.rename_columns({"count_all": "copies"}).to_batches()


def _normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase each word, strip its surrounding punctuation and follow it with a single space."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.cast(pa.string())))
    words = word_lists.flatten()
    delimiters = pc.if_else(pc.equal(words, ""), "", " ")
    delimited_words = pc.binary_join_element_wise(
        pc.ascii_trim(words, PUNCTUATION), delimiters, ""
    )
    data, offsets = to_bytes_and_offsets(delimited_words)
    return from_bytes_and_offsets(data, offsets[word_lists.offsets.to_numpy()])


def _explode_duplicates(sums: DataFrame) -> DataFrame:
    """Repeat each row `copies` times, exploding in two stages to keep the arrays small."""
    remaining = explode(sequence("copies", lit(1), lit(-_EXPLODE_BATCH_SIZE)))
    copy_index = explode(sequence(lit(1), least("left", lit(_EXPLODE_BATCH_SIZE))))
    return (
        sums.withColumn("left", remaining)
        .withColumn("copy", copy_index)
        .drop("copies", "left", "copy")
    )


def _normalize_unigram_scores(sums: DataFrame) -> DataFrame:
    """Normalize unigram and OOV counts by the other documents' word count, and add perplexity."""
    by_order = col("n_by_order")
    n_words = aggregate(by_order, lit(0).cast("long"), lambda acc, x: acc + x)
    sums = sums.withColumn("n_words", n_words)
    (total_words,) = sums.agg(zeroifnull(F.sum("n_words"))).first()
    n_other_words = greatest(total_words - col("n_words"), lit(1))
    score = col("log10_sum") - (by_order[0] + by_order[1]) * log10(n_other_words)
    perplexity = F.pow(10, -try_divide(score, "n_words"))
    return sums.select(
        "doc_id",
        "n_words",
        score.alias("log10_score"),
        perplexity.alias("perplexity"),
        by_order,
    )


class _DocumentChunk:
    """A chunk of tokenized documents and the leave-one-out n-gram counts computed so far.

    `elsewhere[n - 1][i]` is how often the n-gram ending at word i occurs in other documents.
    """

    def __init__(self, docs: pa.Table, global_counts: Sequence[pa.ChunkedArray]):
        self.number = docs["slab"][0]
        self.doc_ids = docs["doc_id"]
        self.copies = docs["copies"].to_numpy()
        texts = map(zstandard.ZstdDecompressor().decompress, docs["text"].to_pylist())
        data, offsets = to_bytes_and_offsets(pa.array(texts, pa.large_binary()))
        space_positions = np.flatnonzero(data == ord(" "))
        self.first_words = np.searchsorted(space_positions, offsets)
        self.owners = np.repeat(np.arange(len(docs)), np.diff(self.first_words))
        self._word_hashes = self._gram_hashes = _word_hashes(data, space_positions + 1)
        self._ends = np.arange(len(self._word_hashes))
        self.elsewhere = []
        for packed_counts in global_counts:
            self._receive(unpack_counts(packed_counts[0].values)[0])

    def next_grams(self) -> np.ndarray:
        """Return the hashes of the next-order n-grams that may occur in other documents."""
        return self._gram_hashes[self._ends]

    def count_next_grams(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct `next_grams` and their counts, weighted by document copies."""
        ngrams, counts = np.unique(self.next_grams(), return_counts=True)
        if (has_duplicates := self.copies > 1).any():
            ends = self._ends[has_duplicates[self.owners[self._ends]]]
            indices = np.searchsorted(ngrams, self._gram_hashes[ends])
            np.add.at(counts, indices, self.copies[self.owners[ends]] - 1)
        return ngrams, counts

    def _receive(self, totals: np.ndarray) -> None:
        doc_indices = self.owners
        ends = self._ends[_stable_argsort(self.next_grams())]
        # After the stable sort, each n-gram's occurrences are contiguous and grouped by document.
        is_new_ngram = _differs_from_previous(self._gram_hashes[ends])
        run_starts = np.flatnonzero(
            is_new_ngram | _differs_from_previous(doc_indices[ends])
        )
        in_doc_counts = np.diff(run_starts, append=len(ends))
        other_doc_counts = np.zeros(len(doc_indices), np.int64)
        other_doc_counts[ends] = np.repeat(
            totals[np.cumsum(is_new_ngram[run_starts]) - 1] - in_doc_counts,
            in_doc_counts,
        )
        self.elsewhere.append(other_doc_counts)
        is_shared = other_doc_counts > 0
        self._ends = 1 + np.flatnonzero(
            is_shared[:-1] & is_shared[1:] & (doc_indices[:-1] == doc_indices[1:])
        )
        self._gram_hashes = (
            _splitmix64_finalize(np.roll(self._gram_hashes, 1)) + self._word_hashes
        )


def _word_hashes(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each word of a contiguous buffer in 8-byte blocks, mixing in the remaining length."""
    lengths = np.diff(ends, prepend=0)
    n_blocks = (lengths + 7) >> 3
    offsets = lengths_to_offsets(n_blocks)
    remaining = np.repeat(lengths + 8 * offsets[:-1], n_blocks) - np.arange(
        0, 8 * offsets[-1], 8
    )
    uint64_windows = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))
    excess_bits = (8 * np.maximum(8 - remaining, 0)).view(np.uint64)
    blocks = uint64_windows[np.repeat(ends, n_blocks) - remaining] << excess_bits
    return np.add.reduceat(
        _splitmix64_finalize(_splitmix64_finalize(blocks) + remaining.view(np.uint64)),
        offsets[:-1],
    )


def _stable_argsort(values: np.ndarray) -> np.ndarray:
    """Return a stable argsort of hashes, presorting with indices in the low bits for speed."""
    index_mask = np.uint64((1 << len(values).bit_length()) - 1)
    sort_keys = values & ~index_mask | np.arange(len(values), dtype=np.uint64)
    presorted_indices = (np.sort(sort_keys) & index_mask).view(np.int64)
    return presorted_indices[np.argsort(values[presorted_indices], kind="stable")]


def _differs_from_previous(values: np.ndarray) -> np.ndarray:
    differs = np.ones(len(values), bool)
    differs[1:] = values[1:] != values[:-1]
    return differs


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, which makes n-gram hashes sensitive to word order."""
    values = values ^ values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def _compute_partial_counts(slab: _DocumentChunk, n_shards: int) -> pa.Table:
    """Pack a chunk's n-gram counts into one row per hash-range shard, always including shard 0."""
    ngrams, counts = slab.count_next_grams()
    shard_ids = ((ngrams >> 32) * n_shards >> 32).astype(np.int32)
    shards = np.union1d(shard_ids, np.int32(0))
    offsets = np.append(np.searchsorted(shard_ids, shards), len(ngrams))
    high, low = pack_hashes(ngrams, offsets)
    columns = [
        pa.repeat(slab.number, len(shards)),
        shards,
        high,
        low,
        pack_counts(counts, offsets),
    ]
    return pa.table(columns, ["slab", "shard", "high", "low", "counts"])


def _join_count_table(shard: pa.Table) -> pa.Table:
    """Sum a shard's partial counts by n-gram and replace each partial count with the total."""
    high, low, packed_counts = (
        shard[name].combine_chunks() for name in ("high", "low", "counts")
    )
    counts, offsets = unpack_counts(packed_counts)
    unique_hashes, inverse_indices = np.unique(
        unpack_hashes(high, low), return_inverse=True
    )
    totals = np.zeros(len(unique_hashes), np.int64)
    np.add.at(totals, inverse_indices, counts)
    packed_totals = pack_counts(totals[inverse_indices], offsets)
    return shard.select(["slab", "shard"]).append_column("counts", packed_totals)


def _compute_document_sums(slab: _DocumentChunk, discount: float) -> pa.Table:
    doc_indices = slab.owners
    n_docs = len(slab.doc_ids)
    order = len(slab.elsewhere)
    matched_order = np.minimum(slab.elsewhere[0], 1)
    ratios = np.maximum(slab.elsewhere[0], 1.0)
    for context_counts, ngram_counts in zip(slab.elsewhere, slab.elsewhere[1:]):
        match_indices = np.flatnonzero(ngram_counts)
        matched_order[match_indices] += 1
        ratios[match_indices] = (
            ngram_counts[match_indices] / context_counts[match_indices - 1]
        )
    positions = np.arange(len(matched_order)) - slab.first_words[doc_indices]
    log_scores = np.log10(ratios) + (
        np.minimum(positions + 1, order) - matched_order
    ) * math.log10(discount)
    n_bins = order + 1
    by_order = np.bincount(
        doc_indices * n_bins + matched_order, minlength=n_docs * n_bins
    )
    return pa.table(
        {
            "doc_id": slab.doc_ids,
            "log10_sum": np.bincount(doc_indices, log_scores, n_docs).astype(
                np.float64
            ),
            "n_by_order": pa.ListArray.from_arrays(
                np.arange(n_docs + 1) * n_bins, by_order
            ),
            "copies": slab.copies,
        }
    )
