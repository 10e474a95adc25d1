"""Hashing and indexing helpers for ragged data stored in flat NumPy arrays."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to uint64 values."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def generate_odd_multipliers(count: int) -> np.ndarray:
    """Generate deterministic pseudo-random odd uint64 values, seeded by `count`."""
    return (
        mix64(
            (np.arange(count, dtype=np.uint64) + np.uint64(count << 32)) * _GOLDEN_GAMMA
        )
        | 1
    )


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def changes(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted unique values."""
    values = np.sort(values)
    return values[changes(values)]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each `data[start:end]` span, reading it in 8-byte blocks."""
    starts = starts * data.itemsize
    ends = ends * data.itemsize
    padded = np.concatenate([data.view(np.uint8), np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))

    def hash_blocks(
        offsets: np.ndarray, bytes_left: np.ndarray, salt: np.ndarray
    ) -> np.ndarray:
        blocks = uint64_view[offsets] & _LOW_BYTE_MASKS.take(bytes_left, mode="clip")
        return mix64(blocks + salt.view(np.uint64) * _GOLDEN_GAMMA)

    lengths = ends - starts
    hashes = hash_blocks(starts, lengths, lengths)
    if len(long_spans := np.flatnonzero(lengths > 8)):
        n_tail_blocks = (lengths[long_spans] - 1) // 8
        block_idx = concat_ranges(1, n_tail_blocks)
        offsets = np.repeat(starts[long_spans], n_tail_blocks) + 8 * block_idx
        tail_hashes = hash_blocks(
            offsets, np.repeat(ends[long_spans], n_tail_blocks) - offsets, -block_idx
        )
        hashes[long_spans] += np.add.reduceat(
            tail_hashes, lengths_to_offsets(n_tail_blocks)[:-1]
        )
    return hashes


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of each sliding window of `width` hashes."""
    if len(hashes) < width:
        return np.empty(0, np.uint64)
    return mix64(sliding_window_view(hashes, width) @ generate_odd_multipliers(width))
