"""MinHash LSH banding (Broder, 1997) and exact Jaccard similarity for sets of 64-bit shingles."""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallyhouse.llm.arrays import GOLDEN_GAMMA, group_offsets, group_indices, mix64

MAX_HASHES = 64

# Shared shingles are counted in chunks of this size to bound memory use per tile.
SHINGLES_PER_PASS = 4096


class LshBanding(NamedTuple):
    """LSH parameters. Two sets collide if all ``rows`` MinHash values match in at least one of the ``bands``."""

    bands: int
    rows: int

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity collide."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def keys(self, shingles: np.ndarray, set_sizes: np.ndarray) -> np.ndarray:
        """Return the LSH bucket keys, indexed by (set, band). All sets must be non-empty."""
        seeds = mix64(
            np.arange(1, self.bands * self.rows + 1, dtype=np.uint64)
        ).reshape(self.bands, self.rows)
        keys = np.tile(seeds[:, 0], (len(set_sizes), 1))
        starts = group_offsets(set_sizes)[:-1]
        for (band, _), seed in np.ndenumerate(seeds):
            min_hashes = np.minimum.reduceat(shingles * (seed | np.uint64(1)), starts)
            keys[:, band] = mix64(keys[:, band] * np.uint64(GOLDEN_GAMMA) + min_hashes)
        return keys


def tune_banding(
    similarity: float, recall: float, max_hashes: int = MAX_HASHES
) -> LshBanding:
    """Return the most selective banding within ``max_hashes`` that reaches ``recall`` at the given ``similarity``."""
    for rows in range(max_hashes, 0, -1):
        band_miss_log_prob = (
            math.log1p(-(similarity**rows)) if similarity < 1 else -math.inf
        )
        bands = max(1, math.ceil(math.log1p(-recall) / band_miss_log_prob))
        if bands * rows <= max_hashes:
            return LshBanding(bands, rows)
    raise ValueError(
        f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {similarity}"
    )


def find_similar_sets(sets: pa.ListArray, threshold: float) -> np.ndarray:
    """Return a boolean matrix of the pairs whose exact Jaccard similarity is at least ``threshold``.

    Each list must be free of duplicates.
    """
    sizes = sets.value_lengths().to_numpy()
    _, shingle_ids, frequencies = np.unique(
        sets.flatten().to_numpy(), return_inverse=True, return_counts=True
    )
    is_shared = frequencies[shingle_ids] > 1
    set_indices = group_indices(sizes)[is_shared]
    columns = (np.cumsum(frequencies > 1) - 1)[shingle_ids[is_shared]]
    intersections = np.zeros((len(sizes), len(sizes)))
    num_shared = int((frequencies > 1).sum())
    for start in range(0, num_shared, SHINGLES_PER_PASS):
        membership = np.zeros(
            (len(sizes), min(SHINGLES_PER_PASS, num_shared - start)), np.float32
        )
        in_chunk = (start <= columns) & (columns < start + SHINGLES_PER_PASS)
        membership[set_indices[in_chunk], columns[in_chunk] - start] = 1
        intersections += membership @ membership.T
    return intersections / (sizes[:, None] + sizes - intersections) >= threshold
