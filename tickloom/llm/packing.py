"""Encode arrays of counts and hashes as binary columns to reduce shuffle size.

`offsets` split an array into segments, and each segment is encoded as one binary value.
"""

import numpy as np
import pyarrow as pa

from tickloom.llm.batches import (
    lengths_to_offsets,
    from_bytes_and_offsets,
    to_bytes_and_offsets,
)

_CONTINUATION_BIT = 0x80


def pack_counts(counts: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode non-negative integers as LEB128 varints, so typical counts (< 128) take one byte."""
    byte_lengths = np.ones(len(counts), np.int64)
    for shift in range(7, int(counts.max(initial=0)).bit_length(), 7):
        byte_lengths += counts >> shift > 0
    byte_offsets = lengths_to_offsets(byte_lengths)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(counts):
        has_more = counts >= _CONTINUATION_BIT
        data[positions] = counts & 0x7F | has_more * _CONTINUATION_BIT
        counts = counts[has_more] >> 7
        positions = positions[has_more] + 1
    return from_bytes_and_offsets(data, byte_offsets[offsets]).cast(pa.binary())


def unpack_counts(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `pack_counts` into the original counts and offsets."""
    data, byte_offsets = to_bytes_and_offsets(packed)
    end_positions = np.flatnonzero(data < _CONTINUATION_BIT)
    byte_lengths = np.diff(end_positions, prepend=-1)
    counts = data[end_positions].astype(np.int64)
    for i in range(1, byte_lengths.max(initial=0)):
        pending = np.flatnonzero(byte_lengths > i)
        counts[pending] = counts[pending] << 7 | data[end_positions[pending] - i] & 0x7F
    return counts, np.searchsorted(end_positions, byte_offsets)


def pack_hashes(hashes: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Split ascending 64-bit hashes into delta-encoded high 32 bits and raw low 32 bits."""
    high_bits = (hashes >> 32).astype(np.int64)
    deltas = np.diff(high_bits, prepend=0)
    segment_starts = offsets[offsets < len(high_bits)]
    deltas[segment_starts] = high_bits[segment_starts]
    return pack_counts(deltas, offsets), from_bytes_and_offsets(
        hashes.astype(np.uint32), offsets
    ).cast(pa.binary())


def unpack_hashes(packed_high: pa.Array, packed_low: pa.Array) -> np.ndarray:
    """Decode any segments produced by `pack_hashes` into one concatenated array of hashes."""
    deltas, offsets = unpack_counts(packed_high)
    prefix_sums = lengths_to_offsets(deltas)
    high_bits = prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets))
    return high_bits.astype(np.uint64) << 32 | to_bytes_and_offsets(packed_low)[0].view(
        np.uint32
    )
