"""Tokenization of text batches into dictionary-encoded numpy arrays, so each distinct word is processed once."""

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyhouse.llm.arrays import GOLDEN_GAMMA, group_offsets, concat_ranges, mix64

PUNCTUATION = string.punctuation + "¡¿«»‘’“”„…、。"


class Words:
    """The whitespace-delimited words of a batch of texts, in order. A null text has no words.

    ``counts`` holds the word count of each text. Word ``i`` is ``data[starts[i]:ends[i]]`` and also
    ``vocabulary[codes[i]]``. Text ``j`` starts at byte ``text_starts[j]`` of ``data`` and is followed by a line feed.
    """

    def __init__(self, texts: pa.Array) -> None:
        self.data, self.text_starts = utf8_bytes(
            _wrap_strings(texts.fill_null(""), "", "\n")
        )
        in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.counts = np.diff(np.searchsorted(self.starts, self.text_starts))
        self.codes, self.vocabulary = encode(
            strings_from_bytes(
                self.data[in_word], group_offsets(self.ends - self.starts)
            )
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        word_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )[self.codes]

    def folded(self) -> tuple[np.ndarray, pa.Array]:
        """Return the codes and vocabulary after lowercasing words and stripping surrounding punctuation."""
        codes, vocabulary = encode(
            pc.utf8_trim(pc.utf8_lower(self.vocabulary), PUNCTUATION)
        )
        return codes[self.codes], vocabulary


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 byte buffer and offsets of ``texts``, which must not contain nulls."""
    texts = texts.cast(pa.large_string())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def strings_from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from a UTF-8 byte buffer and its offsets."""
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def encode(strings: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode the strings and return the indices and the dictionary."""
    encoded = strings.dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary


def hash_character_ngrams(
    vocabulary: pa.Array, lengths: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the character n-gram hashes and n-gram count of each word, padded with a space on both sides."""
    padded = _wrap_strings(vocabulary, " ", " ")
    sizes = pc.utf8_length(padded).to_numpy()
    text = utf8_bytes(padded)[0].tobytes().decode() + " " * max(lengths)
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
    remaining_chars = np.repeat(sizes, sizes) - concat_ranges(0, sizes)
    rolling_hash = np.ones(len(remaining_chars), np.uint64)
    ngram_hashes = []
    for length in range(1, max(lengths) + 1):
        rolling_hash = (
            rolling_hash * np.uint64(GOLDEN_GAMMA)
            + code_points[length - 1 :][: len(remaining_chars)]
        )
        if length in lengths:
            ngram_hashes.append(rolling_hash)
    in_word = remaining_chars[:, None] >= np.sort(lengths)
    return mix64(np.stack(ngram_hashes, axis=1)[in_word]), sum(
        np.maximum(sizes - length + 1, 0) for length in lengths
    )


def word_buckets(vocabulary: pa.Array, num_buckets: int) -> np.ndarray:
    """Return a deterministic hash bucket for each word."""
    word_bytes = vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return (
        np.fromiter(map(xxhash.xxh32_intdigest, word_bytes), np.int64, len(word_bytes))
        % num_buckets
    )


def _wrap_strings(strings: pa.Array, prefix: str, suffix: str) -> pa.Array:
    return pc.binary_join_element_wise(prefix, strings.cast(pa.string()), suffix, "")
