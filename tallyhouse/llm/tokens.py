"""Encode texts as token ids using a ``tokenizers`` vocabulary."""

import json
import os
import string
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallyhouse.llm.arrays import to_list_array, group_offsets
from tallyhouse.llm.words import strings_from_bytes, encode, utf8_bytes

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Token ids are stored as little-endian unsigned 32-bit integers.
TOKEN = np.dtype("<u4")

# Each task clears its cache of encoded words once it reaches about this size.
MEMORY_BYTES = 24 << 20

# The tokenizer is fastest on short phrases, and its results use a lot of memory.
WORDS_PER_PHRASE = 12
PHRASES_PER_CALL = 32

# UTF-8 lead bytes of all non-ASCII whitespace characters.
WHITESPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)

# Punctuation that is split from the end of a word.
PUNCTUATION_MARKS = ".,;:!?"

# Lookup tables for byte classes.
IS_SPACE, IS_MARK, IS_ALPHANUMERIC = (
    np.isin(np.arange(256), list(characters.encode()))
    for characters in (
        string.whitespace,
        PUNCTUATION_MARKS,
        string.ascii_letters + string.digits,
    )
)


def read_vocabulary(path: str | None = None) -> str:
    """Read a ``tokenizers`` file. Defaults to ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``."""
    return Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    ).read_text("utf-8")


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, but caches encoded words.

    A byte-level vocabulary always starts a new token at certain boundaries, so texts can be split there without
    changing their ids. With any other kind of vocabulary, texts are tokenized whole.
    """

    def __init__(self, vocabulary: str) -> None:
        # Disable tokenizer parallelism, since each task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(vocabulary)
        self._token_bytes = _token_bytes(config)
        self._is_visible = _visible_lead_byte_mask(config)
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as one flat array, and the token count of each text."""
        if self._token_bytes is None:
            id_lists = list(self._tokenize(texts))
            return np.fromiter(chain.from_iterable(id_lists), TOKEN), np.fromiter(
                map(len, id_lists), np.int64
            )

        data, text_offsets = utf8_bytes(texts)
        boundaries = _find_safe_token_boundaries(data, text_offsets, self._is_visible)
        word_indices, words = encode(strings_from_bytes(data, boundaries))
        id_lists = self._ids_of(words).take(word_indices)
        return id_lists.flatten().to_numpy(), np.diff(
            id_lists.offsets.to_numpy()[np.searchsorted(boundaries, text_offsets)]
        )

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.uint32())
        )

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct ``words``, encoding only cache misses."""
        if self._words.nbytes + self._ids.nbytes > MEMORY_BYTES:
            self._forget()
        # Looking up the cached words in this small batch is faster than the reverse.
        batch_indices = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[batch_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            batch_indices.is_valid()
        ).to_numpy()
        if len(misses := np.flatnonzero(cache_indices < 0)):
            cache_indices[misses], new_words = len(self._words) + np.arange(
                len(misses)
            ), words.take(misses)
            self._words = pa.concat_arrays([self._words, new_words])
            self._ids = pa.concat_arrays([self._ids, self._encode_new(new_words)])
        return self._ids.take(cache_indices)

    def _encode_new(self, words: pa.Array) -> pa.ListArray:
        """Encode words joined into phrases. A word starting with a space and a visible character can follow any other."""
        data, offsets = utf8_bytes(words)
        starts = offsets[:-1]
        second_bytes = data[np.minimum(offsets[:-1] + 1, offsets[1:] - 1)]
        continues_phrase = (data[starts] == 0x20) & self._is_visible[second_bytes]
        continues_phrase[::WORDS_PER_PHRASE] = False
        phrases = strings_from_bytes(
            data, np.append(starts[~continues_phrase], len(data))
        )
        ids = np.fromiter(chain.from_iterable(self._tokenize(phrases)), TOKEN)
        return to_list_array(
            ids,
            np.diff(np.searchsorted(group_offsets(self._token_bytes[ids]), offsets)),
        )

    def _tokenize(self, texts: pa.Array) -> Iterator[list[int]]:
        strings = texts.to_numpy(zero_copy_only=False).tolist()
        for start in range(0, len(strings), PHRASES_PER_CALL):
            batch = strings[start : start + PHRASES_PER_CALL]
            yield from (
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            )


def _find_safe_token_boundaries(
    data: np.ndarray, text_offsets: np.ndarray, is_visible: np.ndarray
) -> np.ndarray:
    """Return the text offsets, plus offsets within texts where any byte-level vocabulary starts a new token.

    The last whitespace before a visible character starts a token, which includes that character only if the whitespace
    is a space. A punctuation mark that follows a letter or digit also starts a token.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[: len(data[1:])] = IS_SPACE.take(data[:-1]) & is_visible.take(data[1:])
    # Ignore the lookahead from a text's last byte, since the next byte belongs to another text.
    is_boundary[text_offsets - 1] = False
    is_boundary[1:] |= is_boundary[:-1] & (data != 0x20)
    punctuation_offsets = np.flatnonzero(IS_MARK.take(data))
    is_boundary[punctuation_offsets] |= IS_ALPHANUMERIC.take(
        data[punctuation_offsets - 1]
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _visible_lead_byte_mask(config: dict) -> np.ndarray:
    """Flag bytes guaranteed to start a visible character. Added tokens are excluded, as they end the preceding text."""
    added_lead_bytes = [
        token["content"].encode()[0] for token in config["added_tokens"]
    ]
    return (np.arange(256) > 0x20) & ~np.isin(
        np.arange(256), [*WHITESPACE_LEAD_BYTES, *added_lead_bytes]
    )


def _token_bytes(config: dict) -> np.ndarray | None:
    """Return each token's length in bytes, indexed by id, or None if texts cannot safely be split into words."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config["added_tokens"]
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    alters_text = config.get("normalizer") or pre_tokenizer.get("add_prefix_space")
    spans_boundaries = any(
        set(token["content"]) & set(string.whitespace + PUNCTUATION_MARKS)
        for token in added_tokens
    )
    needs_context = any(
        token["lstrip"] or token["rstrip"] or token["single_word"]
        for token in added_tokens
    )
    if not is_byte_level or alters_text or spans_boundaries or needs_context:
        return None
    byte_lengths = {
        token_id: len(token) for token, token_id in config["model"]["vocab"].items()
    }
    byte_lengths |= {
        token["id"]: len(token["content"].encode()) for token in added_tokens
    }
    return np.bincount(list(byte_lengths), list(byte_lengths.values())).astype(np.int64)
