"""Split texts into paragraph spans for comparison.

A line of at least ``min_words`` words is a paragraph. Shorter lines are merged into runs, which end at a long line and
on both sides of any block delimited by blank lines that has at least ``min_words`` words. Long runs are split at line
boundaries using content-defined chunking, so an insertion does not shift distant split points. Each chunk is a
paragraph unless it is very long, and each of its subspans of about ``min_words`` words is a paragraph as well.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from tallyhouse.llm.arrays import group_offsets, mix64
from tallyhouse.llm.words import Words

# In multiples of min_words: the minimum distance between split points, and the longest chunk emitted as one paragraph.
CUT_DISTANCE = 2
MAX_PIECE_LENGTH = 12


def find_paragraph_spans(
    words: Words, word_hashes: np.ndarray, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each paragraph's first word index and word count, in order. ``word_hashes`` has one hash per word."""
    line_breaks = np.searchsorted(words.starts, np.flatnonzero(words.data == ord("\n")))
    line_offsets, newline_counts = np.unique(
        np.append(0, line_breaks), return_counts=True
    )
    is_run_boundary = np.isin(
        line_offsets, group_offsets(words.counts)
    ) | _borders_long_span(line_offsets, min_words)
    is_block_boundary = is_run_boundary | (newline_counts > 1)
    is_run_boundary[is_block_boundary] |= _borders_long_span(
        line_offsets[is_block_boundary], min_words
    )

    runs = np.stack(
        [line_offsets[is_run_boundary][:-1], line_offsets[is_run_boundary][1:]], axis=1
    )
    run_lengths = runs[:, 1] - runs[:, 0]
    needs_split = (run_lengths >= 2 * min_words) & (
        np.diff(np.flatnonzero(is_run_boundary)) > 1
    )
    spans = runs[(run_lengths >= min_words) & ~needs_split].tolist()
    if needs_split.any():
        boundary_hashes = mix64(
            mix64(word_hashes.take(line_offsets - 1, mode="clip"))
            + word_hashes.take(line_offsets, mode="clip")
        ).tolist()
        line_ends = line_offsets.tolist()
        for start, end in runs[needs_split].tolist():
            for chunk in pairwise(
                [
                    start,
                    *_find_split_points(
                        line_ends, boundary_hashes, start, end, CUT_DISTANCE * min_words
                    ),
                    end,
                ]
            ):
                spans += _split_into_subspans(line_ends, *chunk, min_words)
    starts, ends = np.array(sorted(map(tuple, spans)), np.int64).reshape(-1, 2).T
    return starts, ends - starts


def _borders_long_span(boundaries: np.ndarray, min_words: int) -> np.ndarray:
    """Return whether each boundary starts or ends a span of at least ``min_words`` words."""
    is_long = np.diff(boundaries) >= min_words
    return np.append(is_long, False) | np.append(False, is_long)


def _find_split_points(
    line_ends: list[int],
    boundary_hashes: list[int],
    start: int,
    end: int,
    distance: int,
) -> Iterator[int]:
    """Yield the line ends in a run whose hash is the local minimum within ``distance`` words."""
    for line_index in range(
        bisect_right(line_ends, start + distance),
        bisect_left(line_ends, end - distance),
    ):
        window = range(
            bisect_left(line_ends, line_ends[line_index] - distance),
            bisect_right(line_ends, line_ends[line_index] + distance),
        )
        if min(window, key=boundary_hashes.__getitem__) == line_index:
            yield line_ends[line_index]


def _split_into_subspans(
    line_ends: list[int], start: int, end: int, min_words: int
) -> set[tuple[int, int]]:
    """Greedily split a chunk at line ends into subspans of at least ``min_words`` words.

    The result also includes the whole chunk unless it exceeds the maximum length.
    """
    split_points = [start]
    while (
        split_point := line_ends[bisect_left(line_ends, split_points[-1] + min_words)]
    ) <= end - min_words:
        split_points.append(split_point)
    subspans = set(pairwise([*split_points, end]))
    return (
        subspans | {(start, end)}
        if end - start <= MAX_PIECE_LENGTH * min_words
        else subspans
    )
