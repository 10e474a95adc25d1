"""Shingling, MinHash half keys, and exact Jaccard comparison within a bounded tile of sets."""

from dataclasses import dataclass
from fractions import Fraction
from itertools import count, pairwise

import numpy as np
import pyarrow as pa

from stafftally.llm.arrays import (
    lengths_to_offsets,
    distinct,
    hash_windows,
    mix64,
    generate_odd_multipliers,
    concat_ranges,
)
from stafftally.llm.words import split_words


@dataclass(frozen=True)
class LSHConfig:
    """Similarity threshold and LSH recall settings for near-duplicate detection.

    A half key combines `half_rows` minhashes, and each pair of half keys forms one table key. So
    `m` half keys give `m (m - 1) / 2` tables: at a threshold of 0.85, 96 minhashes cover 276
    tables of eight rows, whereas standard banding would need 2,208.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    half_rows: int = 4
    miss_chance: float = 1e-6

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.miss_chance < 1):
            raise ValueError("threshold must lie in (0, 1] and miss_chance in (0, 1)")

    @property
    def halves(self) -> int:
        """The minimum number of half keys that keeps the false negative rate within `miss_chance`.

        A false negative is a pair at the threshold that shares fewer than two half keys.
        """
        p_match = self.threshold**self.half_rows
        return next(
            m
            for m in count(2)
            if (1 - p_match) ** (m - 1) * (1 - p_match + m * p_match)
            <= self.miss_chance
        )

    def similar(self, intersection, union):
        """Check whether `intersection / union` meets the threshold, using integer arithmetic."""
        threshold = Fraction(self.threshold).limit_denominator(1_000_000)
        return intersection * threshold.denominator >= union * threshold.numerator


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes.

    A non-blank text with fewer than `width` words produces a single shingle.
    """
    words = split_words(texts)
    hashes = words.hashes()
    shingles = hash_windows(hashes, width)
    return [
        (
            distinct(shingles[start : end - width + 1])
            if end - start >= width
            else hash_windows(hashes[start:end], max(end - start, 1))
        )
        for start, end in pairwise(words.bounds.tolist())
    ]


def compute_half_keys(sets: list[np.ndarray], config: LSHConfig) -> np.ndarray:
    """Return one row of half keys per set. Sets must be non-empty. Keys encode their column index."""
    n_keys, n_rows = config.halves, config.half_rows
    if not sets:
        return np.empty((0, n_keys), np.int64)
    shingles = np.concatenate(sets).astype(np.uint32)
    starts = lengths_to_offsets([len(members) for members in sets])[:-1]
    permutations = generate_odd_multipliers(n_keys * n_rows).astype(np.uint32)
    minhashes = np.stack(
        [np.minimum.reduceat(shingles * perm, starts) for perm in permutations], 1
    )
    combined = minhashes.reshape(-1, n_keys, n_rows) @ generate_odd_multipliers(n_rows)
    return mix64(combined + generate_odd_multipliers(n_keys)).view(np.int64)


def find_spanning_edges(
    sets: list[np.ndarray],
    half_keys: np.ndarray,
    labels: np.ndarray,
    pair_mask: np.ndarray,
    config: LSHConfig,
) -> list[tuple[int, int]]:
    """Return pairs of `labels` that form a spanning forest of the similar candidate pairs.

    A candidate is a pair of rows allowed by `pair_mask` that shares a table key. Its full shingle
    sets are compared, unless the two rows are already in the same connected component.
    """
    sizes = np.array([len(members) for members in sets])
    candidates = pair_mask & (labels[:, None] != labels)
    candidates &= sum(column[:, None] == column for column in half_keys.T) >= 2
    candidates &= config.similar(
        np.minimum.outer(sizes, sizes), np.maximum.outer(sizes, sizes)
    )
    if not candidates.any():
        return []
    shingles, shingle_ids = np.unique(np.concatenate(sets), return_inverse=True)
    offsets = lengths_to_offsets(sizes)
    in_row = np.zeros(len(shingles), bool)
    labels, edges = labels.copy(), []
    for row in np.flatnonzero(candidates.any(axis=1)):
        other_rows = np.flatnonzero(candidates[row] & (labels != labels[row]))
        if not len(other_rows):
            continue
        row_shingle_ids = shingle_ids[offsets[row] : offsets[row + 1]]
        in_row[row_shingle_ids] = True
        hits = in_row[
            shingle_ids[concat_ranges(offsets[other_rows], sizes[other_rows])]
        ]
        in_row[row_shingle_ids] = False
        n_shared = np.add.reduceat(
            hits, lengths_to_offsets(sizes[other_rows])[:-1], dtype=np.int64
        )
        similar_rows = other_rows[
            config.similar(n_shared, sizes[row] + sizes[other_rows] - n_shared)
        ]
        for label in set(labels[similar_rows].tolist()):
            edges.append((int(labels[row]), label))
            labels[labels == label] = labels[row]
    return edges
