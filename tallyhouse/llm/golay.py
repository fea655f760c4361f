"""Fuzzy keys based on the perfect binary Golay code. Any two 64-bit values within Hamming distance 3 share a key.

Every 23-bit segment lies within three bits of exactly one of 4,096 codewords. Decoding a segment and its 23
neighbours gives one or six codeword indices, and two segments at most two bits apart share an index, since they share
a neighbour.

Each key combines one of a value's four 16-bit quarters, unchanged, with a codeword index of the following segment,
wrapping around at 64 bits. Three bit errors leave at least one quarter error-free. If the following segment contains
at most two errors, that key is shared. If it contains all three, they fall in one or two quarters, and the quarter
after those gives a shared key.
"""

from itertools import combinations

import numpy as np

MAX_DISTANCE = 3

SEGMENT_BITS = 23
CHECK_BITS = 11
QUARTER_BITS = 16

# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR_POLYNOMIAL = 0b1100_0111_0101


def compute_syndromes(segments: np.ndarray) -> np.ndarray:
    """Return each segment's remainder modulo the generator polynomial, which is zero for codewords."""
    for bit in reversed(range(CHECK_BITS, SEGMENT_BITS)):
        segments = segments ^ (
            (segments >> bit & 1) * (GENERATOR_POLYNOMIAL << (bit - CHECK_BITS))
        )
    return segments


def _build_error_patterns() -> np.ndarray:
    """Build a lookup table from each syndrome to its unique error pattern of at most three bits."""
    bits = [1 << bit for bit in range(SEGMENT_BITS)]
    patterns = np.array(
        [sum(flips) for weight in range(4) for flips in combinations(bits, weight)],
        np.uint32,
    )
    return patterns[np.argsort(compute_syndromes(patterns))]


ERROR_PATTERNS = _build_error_patterns()
SINGLE_FLIPS = np.array([0, *(1 << bit for bit in range(SEGMENT_BITS))], np.uint32)


def decode(segments: np.ndarray) -> np.ndarray:
    """Return the index (0 to 4095) of each segment's nearest codeword."""
    return (segments ^ ERROR_PATTERNS[compute_syndromes(segments)]) >> CHECK_BITS


def compute_fuzzy_keys(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct 30-bit keys of each unsigned 64-bit value, and the key count per value (21 on average)."""
    keys = []
    for quarter in range(4):
        quarter_values = (values & (1 << QUARTER_BITS) - 1).astype(np.uint32)
        values = (values >> QUARTER_BITS) | (values << (64 - QUARTER_BITS))
        segments = (values & (1 << SEGMENT_BITS) - 1).astype(np.uint32)
        indices = decode(segments[:, None] ^ SINGLE_FLIPS)
        keys.append((indices << QUARTER_BITS | quarter_values[:, None]) << 2 | quarter)
    keys = np.sort(np.hstack(keys).astype(np.int32), axis=1)
    is_first_occurrence = np.diff(keys, axis=1, prepend=-1) > 0
    return keys[is_first_occurrence], is_first_occurrence.sum(axis=1)
