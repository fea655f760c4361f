"""The prefix trie of conversations. All chat turns are made up for the tests."""

import hashlib
import random
import tracemalloc
from collections import defaultdict

import pytest

from tallyhouse.llm import skeleton
from tallyhouse.llm.conversations import (
    build_conversation_trie,
    order_turns,
    build_trie_from_turns,
    with_ending_digests,
)
from tallyhouse.llm.queries import CONVERSATIONS
from tallyhouse.sources.files import read_table
from tests.llm.support import prose, with_conflicting_columns
from tests.support import get_feed_dir, collect_sorted_rows


def brute_force_trie(conversations):
    """Compute the expected trie rows for {conv_id: [(role, text), ...]} by brute force."""
    ids_by_prefix = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
            children[tuple(turns[:depth])].update(turns[depth : depth + 1])
    leaf_counts = defaultdict(int)
    saved_bytes = defaultdict(int)
    for prefix, conv_ids in ids_by_prefix.items():
        for depth in range(len(prefix) + 1):
            leaf_counts[prefix[:depth]] += not children[prefix]
            saved_bytes[prefix[:depth]] += (
                (len(conv_ids) - 1) * len(prefix[-1][1].encode()) if prefix else 0
            )
    rows = []
    for prefix, conv_ids in ids_by_prefix.items():
        ending_ids = ",".join(
            str(conv_id)
            for conv_id in conv_ids
            if len(conversations[conv_id]) == len(prefix)
        )
        stats = (
            len(conv_ids),
            len(children[prefix]),
            leaf_counts[prefix],
            saved_bytes[prefix],
            hashlib.sha256(ending_ids.encode()).hexdigest(),
        )
        rows.append(
            (
                conv_ids[0],
                len(prefix),
                ids_by_prefix[prefix[:-1]][0] if prefix else None,
                *stats,
            )
        )
    return sorted(rows)


def collect_trie_stats(trie):
    return collect_sorted_rows(with_ending_digests(trie).drop("node"))


def to_turn_rows(conversations):
    return [
        (conv_id, 10 * n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]


def make_branching_conversations(seed, count):
    """Generate conversations that extend prefixes of earlier ones. A third are duplicates, and some have no turns."""
    rng = random.Random(seed)
    paths = [[("user", "hello"), ("bot", "안녕")] * 2]
    for _ in range(count):
        prefix = rng.choice(paths)[: rng.randint(0, 12)]
        paths.append(
            prefix
            + [
                (rng.choice("ub"), rng.choice(["a", "bé", ""]))
                for _ in range(rng.randint(0, 3))
            ]
        )
    paths += [paths[0]] * (count // 2) + [[], []]
    return dict(zip(rng.sample(range(-50, 2000), len(paths)), paths))


@pytest.mark.parametrize(("shards", "layer_turns"), [(1, 128), (12, 128), (7, 2)])
def test_trie_matches_brute_force_regardless_of_partitioning(
    frame, as_if_large, monkeypatch, shards, layer_turns
):
    monkeypatch.setattr(skeleton, "IDS_PER_RUN", 5)
    conversations = make_branching_conversations(shards, 300)
    turns_df = order_turns(frame(CONVERSATIONS.ddl, *to_turn_rows(conversations)))
    trie = build_trie_from_turns(
        turns_df, frame("conv_id long", *conversations), shards, layer_turns
    )
    assert collect_trie_stats(trie) == brute_force_trie(conversations)

    nodes_by_id = {row.node: row for row in trie.nodes.collect()}
    ending_depths = [
        (conv_id, nodes_by_id[row.node].depth)
        for row in trie.endings.collect()
        for conv_id in row.conv_ids
    ]
    assert sorted(ending_depths) == sorted(
        (conv_id, len(turns)) for conv_id, turns in conversations.items()
    )


def test_duplicate_conversations_spread_across_shards_and_skeleton_stays_small(frame):
    conversations = {
        n: [("user", "hi"), ("bot", str(n if n % 3 else 0))] for n in range(900)
    }
    trie = build_conversation_trie(
        frame(CONVERSATIONS.ddl, *to_turn_rows(conversations)), shards=12
    )
    assert max(len(row.conv_ids) for row in trie.endings.collect()) < 2 * 900 / 12
    assert (
        trie.nodes.filter(trie.nodes.node < skeleton.NODE_IDS_PER_SHARD).count()
        <= 2 + 11
    )
    assert collect_trie_stats(trie) == brute_force_trie(conversations)


@pytest.mark.parametrize(("shards", "layer_turns"), [(1, 128), (5, 2)])
def test_parents_are_resolved_when_child_buffer_overflows(
    frame, as_if_large, monkeypatch, shards, layer_turns
):
    monkeypatch.setattr(skeleton, "MAX_WAITING", 1)
    conversations = make_branching_conversations(shards, 300)
    turns_df = order_turns(frame(CONVERSATIONS.ddl, *to_turn_rows(conversations)))
    trie = build_trie_from_turns(
        turns_df, frame("conv_id long", *conversations), shards, layer_turns
    )
    assert collect_trie_stats(trie) == brute_force_trie(conversations)


def test_shard_memory_does_not_grow_with_node_fanout():
    def measure_peak_bytes(num_children):
        rows = (
            (0, n, [b"", n.to_bytes(4, "big")], [0, 1], 0, None)
            for n in range(num_children)
        )
        tracemalloc.start()
        try:
            assert (
                sum("depth" in row for row in skeleton.traverse_shard(rows, {}))
                == num_children + 1
            )
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_bytes(20 * skeleton.MAX_WAITING) < 2 * measure_peak_bytes(
        2 * skeleton.MAX_WAITING
    )


def test_handles_edge_case_rows(frame):
    long_text = prose("long", 60_000)
    long_conversation = [("u", str(n % 7)) for n in range(300)]
    rows = [
        *[
            (1, 5, "u", "z"),
            (1, None, None, None),
            (1, 5, "u", "é"),
            (1, 5, "b", "z"),
            (1, 5, "u", "z"),
        ],
        *[(2, -1, "", ""), (2, 0, "b", "z"), (None, 0, "u", "nobody's")],
        *[
            (3, 0, "a:", "b"),
            (4, 0, "a", ":b"),
            (5, 0, "u", long_text),
            (6, 0, "u", f"{long_text}."),
        ],
        *[(7, None, "u", "b"), (7, None, "u", "a")],
    ]
    long_conversations = {
        2**62: long_conversation,
        8: long_conversation[:256],
        9: long_conversation[:128],
        10: [*long_conversation[:200], ("b", "other")],
    }
    expected = {
        1: [("", ""), ("b", "z"), ("u", "z"), ("u", "z"), ("u", "é")],
        2: [("", ""), ("b", "z")],
        **{conv_id: [(role, text)] for conv_id, _, role, text in rows[8:12]},
        7: [("u", "a"), ("u", "b")],
    }
    trie = build_conversation_trie(
        with_conflicting_columns(
            frame(CONVERSATIONS.ddl, *rows, *to_turn_rows(long_conversations))
        )
    )
    assert collect_trie_stats(trie) == brute_force_trie(expected | long_conversations)


def test_empty_input_yields_no_nodes_and_empty_conversations_yield_only_root(frame):
    turns_df = order_turns(frame(CONVERSATIONS.ddl))
    assert collect_trie_stats(build_trie_from_turns(turns_df)) == []
    assert collect_trie_stats(
        build_trie_from_turns(turns_df, frame("conv_id long", 10, 9, 9, None))
    ) == brute_force_trie({9: [], 10: []})


def test_trie_matches_brute_force_on_corpus(spark):
    conversations_df = read_table(spark, get_feed_dir("sf0.01"), CONVERSATIONS)
    conversations = defaultdict(list)
    for conv_id, _, role, text in collect_sorted_rows(conversations_df):
        conversations[conv_id].append((role, text))
    assert collect_trie_stats(
        build_conversation_trie(conversations_df)
    ) == brute_force_trie(conversations)
