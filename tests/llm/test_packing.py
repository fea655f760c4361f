import math
import os
import zlib
from collections import defaultdict
from itertools import chain, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm import tokens
from tallyhouse.llm.packing import (
    SequenceCapacity,
    assemble_sequences,
    pack_best_fit,
    tokenize_and_split,
    pack_pieces,
)
from tallyhouse.llm.queries import packed_documents
from tallyhouse.llm.tokens import Encoder, read_vocabulary
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    TEXT_SCHEMA,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import get_feed_dir, get_executed_plan, collect_sorted_rows, run_sql

TOKENIZER = Tokenizer.from_str(read_vocabulary())
ENCODER = Encoder(read_vocabulary())
FRAGMENTS = [
    "a",
    "The",
    " ",
    "  ",
    "\n",
    "\t",
    "'s",
    "'",
    "7",
    "!",
    "é",
    "한",
    " ",
    "　",
    "\x1f",
    "<|endoftext|>",
]
FRAGMENTS += [".", ",", "...", "\r\n", "\n\n", "\x0b", "\x85", "\x7f", "'ll", "×", "😀"]


def ids_of(text: str | None) -> list[int]:
    return TOKENIZER.encode(text or "", add_special_tokens=False).ids


def expected_pieces(rows, max_length):
    for doc_id, text in rows:
        ids = np.array([*ids_of(text), 0], "<u4")
        ends = range((len(ids) - 1) % max_length + 1, len(ids) + 1, max_length)
        for piece, end in enumerate(ends):
            start = max(0, end - max_length)
            yield doc_id, piece, start, end - start, ids[start:end].tobytes()


def lengths_by_sequence(packed_df):
    sequences = defaultdict(list)
    for sequence_id, offset, length in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sum(sequences[sequence_id])
        sequences[sequence_id].append(length)
    return list(sequences.values())


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=10).map("".join), max_size=5)
)
def test_per_word_encoding_matches_tokenizer(texts):
    ids, counts = ENCODER.encode(pa.array(texts, pa.string()))
    assert counts.tolist() == [len(ids_of(text)) for text in texts]
    assert ids.tolist() == sum(map(ids_of, texts), [])


def test_encoding_matches_tokenizer_for_all_fragment_triples():
    texts = list(map("".join, product(FRAGMENTS, repeat=3)))
    assert ENCODER.encode(pa.array(texts))[0].tolist() == list(
        chain.from_iterable(map(ids_of, texts))
    )


@pytest.mark.parametrize("memory", [0, 20_000, 1 << 20])
def test_token_ids_are_independent_of_cache_size(monkeypatch, memory):
    monkeypatch.setattr(tokens, "MEMORY_BYTES", memory)
    for batch in range(6):
        texts = [f"{prose((batch, n), 90)}.\n\n{prose(n, 30)}, " for n in range(5)]
        assert ENCODER.encode(pa.array(texts))[0].tolist() == sum(
            map(ids_of, texts), []
        )


def test_other_tokenizer_type_falls_back_to_full_text_encoding():
    vocabulary = read_vocabulary(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    ids, _ = Encoder(vocabulary).encode(pa.array(["Two  Words", ""]))
    assert (
        ids.tolist()
        == Tokenizer.from_str(vocabulary)
        .encode("Two  Words", add_special_tokens=False)
        .ids
    )


def test_edge_case_rows_are_split_packed_and_assembled_losslessly(frame):
    rows = (
        [(n, prose(n, n)) for n in range(120)]
        + [(200, "a" + " a" * 62), (201, "a" + " a" * 63)]
        + make_edge_case_rows(300)
    )
    pieces_df = tokenize_and_split(
        with_conflicting_columns(frame(TEXT_SCHEMA, *rows)), 64
    )
    packed_df = pack_pieces(
        with_conflicting_columns(pieces_df),
        SequenceCapacity(tokens=64, tile=1),
        pool_pieces=500,
    ).cache()
    assert sorted(
        collect_sorted_rows(packed_df, *pieces_df.columns), key=str
    ) == sorted(expected_pieces(rows, 64), key=str)
    assert packed_df.columns == [
        *pieces_df.columns,
        *CONFLICTING_COLUMNS,
        "sequence_id",
        "offset",
    ]
    assert max(map(sum, lengths_by_sequence(packed_df))) == 64

    sequences = dict(
        collect_sorted_rows(assemble_sequences(packed_df), "sequence_id", "token_ids")
    )
    for sequence_id, offset, token_ids in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "token_ids"
    ):
        assert sequences[sequence_id][4 * offset :].startswith(token_ids)
    packed_df.unpersist()


def test_packing_udf_does_not_receive_passthrough_columns(frame):
    pieces_df = frame(
        "doc_id long, piece int, length long, token_ids binary", (1, 0, 1, b"ids!")
    )
    plan_lines = get_executed_plan(pack_pieces(pieces_df)).splitlines()
    (pack_node,) = (line for line in plan_lines if "pack(" in line)
    assert (
        "length#" in pack_node
        and "row#" not in pack_node
        and "token_ids" not in pack_node
    )


def test_empty_input_returns_no_pieces(frame):
    assert pack_pieces(tokenize_and_split(frame(TEXT_SCHEMA))).count() == 0


def test_null_length_counts_as_zero_and_existing_offsets_are_overwritten(frame):
    pieces_df = frame(
        "doc_id long, piece int, length long, offset string",
        (1, 0, 5, "old"),
        (2, None, None, "old"),
    )
    assert collect_sorted_rows(
        pack_pieces(pieces_df), "doc_id", "sequence_id", "offset"
    ) == [(1, 0, 0), (2, 0, 5)]


@settings(deadline=None)
@given(st.lists(st.integers(1, 100), max_size=60), st.sampled_from(["norm", "dot"]))
def test_packing_respects_all_capacity_limits(lengths, rule):
    capacity = SequenceCapacity(
        100, documents=3, attention_share=0.6, tile=4, weights=(1, 0.5, 0.5), rule=rule
    )
    lengths = np.array(sorted(lengths, reverse=True), np.int64)
    sequence_ids, _ = pack_best_fit(lengths, capacity)
    for piece_lengths in (
        lengths[sequence_ids == sequence_id] for sequence_id in set(sequence_ids)
    ):
        usage = [
            piece_lengths.sum(),
            len(piece_lengths),
            capacity.attention_cost(piece_lengths).sum(),
        ]
        assert len(piece_lengths) == 1 or (usage <= capacity.limits()).all()


@pytest.mark.parametrize("rule", ["norm", "dot"])
@pytest.mark.parametrize(("weights", "chosen"), [((1, 0, 0), 1), ((0, 0, 1), 0)])
def test_weights_determine_sequence_assignment(rule, weights, chosen):
    # The first sequence has more token capacity remaining, but less attention budget.
    sequence_ids, _ = pack_best_fit(
        np.array([70, 45, 45, 5]),
        SequenceCapacity(100, tile=1, weights=weights, rule=rule),
    )
    assert sequence_ids.tolist() == [0, 1, 1, chosen]


def test_corpus_packing_is_near_optimal(spark):
    feed_dir = get_feed_dir("sf0.01")
    documents = zip(
        *run_sql("SELECT doc_id, text FROM documents", feed_dir).to_pydict().values()
    )
    expected = sorted(
        (*piece, zlib.crc32(ids)) for *piece, ids in expected_pieces(documents, 2048)
    )
    packed_df = packed_documents(spark, feed_dir)
    assert (
        collect_sorted_rows(
            packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
        )
        == expected
    )
    sequence_lengths = list(map(sum, lengths_by_sequence(packed_df)))
    assert (
        max(sequence_lengths) <= 2048
        and len(sequence_lengths) <= math.ceil(sum(sequence_lengths) / 2048) + 1
    )


@given(st.lists(st.integers(1, 64), max_size=60), st.sampled_from(["norm", "dot"]))
def test_assigns_each_piece_to_best_fit_sequence(lengths, rule):
    weights = (1.0, 0.5, 0.7)
    limits = (64, 4, 27)
    free_capacities = []
    capacity = SequenceCapacity(
        tokens=64, documents=4, attention_share=0.75, tile=8, weights=weights, rule=rule
    )
    for length, assigned_id, offset in zip(
        lengths, *pack_best_fit(np.array(lengths, np.int64), capacity)
    ):
        demand, costs = (length, 1, sum(range(math.ceil(length / 8) + 1))), {}
        for sequence_id, free_capacity in enumerate(free_capacities):
            residual = [
                available - required
                for available, required in zip(free_capacity, demand)
            ]
            if min(residual) >= 0:
                terms = zip(
                    weights, residual, residual if rule == "norm" else demand, limits
                )
                costs[sequence_id] = sum(
                    weight * a * b / limit**2 for weight, a, b, limit in terms
                )
        if costs:
            assert costs[assigned_id] == pytest.approx(min(costs.values()))
        else:
            assert assigned_id == len(free_capacities)
            free_capacities.append(limits)
        assert offset == 64 - free_capacities[assigned_id][0]
        free_capacities[assigned_id] = [
            available - required
            for available, required in zip(free_capacities[assigned_id], demand)
        ]
