import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import batches
from tallyhouse.llm.arrays import rolling_hashes, rolling_min
from tallyhouse.llm.rows import WORD_PATTERN
from tallyhouse.llm.words import Words, hash_character_ngrams

TEXT_LISTS = st.lists(
    st.none() | st.text("ab é한\t\n\r\x0b\x0c\x1f  ", max_size=12), max_size=6
)


@settings(deadline=None)
@given(TEXT_LISTS)
def test_tokenization_matches_word_regex(texts):
    tokenized = Words(pa.array(["left out", *texts], pa.string()).slice(1))
    expected = [re.findall(WORD_PATTERN, text or "") for text in texts]
    assert tokenized.counts.tolist() == list(map(len, expected))
    assert tokenized.vocabulary.take(tokenized.codes).to_pylist() == sum(expected, [])


@settings(deadline=None)
@given(st.lists(st.integers(1, 2), max_size=40), st.integers(1, 9))
def test_rolling_hashes_match_iff_windows_are_equal(values, window_size):
    windows = [
        tuple(values[start : start + window_size])
        for start in range(len(values) - window_size + 1)
    ]
    hashes = rolling_hashes(np.array(values, np.uint64), window_size).tolist()
    assert len(hashes) == len(windows)
    assert len(set(zip(windows, hashes))) == len(set(windows)) == len(set(hashes))
    assert rolling_min(np.array(values), window_size).tolist() == list(
        map(min, windows)
    )


def test_character_ngrams_do_not_cross_word_boundaries():
    hashes, counts = hash_character_ngrams(pa.array(["né", "", "ané"]), (2, 3))
    ngrams = [
        " n",
        " né",
        "né",
        "né ",
        "é ",
        "  ",
        " a",
        " an",
        "an",
        "ané",
        "né",
        "né ",
        "é ",
    ]
    assert counts.tolist() == [5, 1, 7]
    assert (
        len(set(zip(ngrams, hashes, strict=True)))
        == len(set(ngrams))
        == len(set(hashes))
    )


def test_slice_batches_preserves_rows_and_limits_text_size(monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 10)
    texts = ["abc", None, "d" * 50, "", *["efg"] * 9]
    parts = [
        part["text"].to_pylist()
        for part in batches.slice_batches([pa.record_batch({"text": texts})])
    ]
    assert sum(parts, []) == texts
    assert all(len("".join(filter(None, part[:-1]))) <= 10 for part in parts)
