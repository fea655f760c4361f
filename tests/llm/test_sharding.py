"""Sharding. All documents are made up for the tests."""

import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import expr, lit

from tallyhouse.llm import sharding
from tallyhouse.llm.queries import shard_manifest
from tallyhouse.llm.sharding import assign_shards, schedule_groups, write_shards
from tallyhouse.operators import lookup
from tests.llm.support import (
    TEXT_SCHEMA,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import (
    get_feed_dir,
    find_plan_ancestors,
    get_executed_plan,
    collect_sorted_rows,
    run_sql,
)


def brute_force_shard_assignment(sizes, num_shards):
    """Assign each size, largest first, to the least-loaded shard and return the sizes per shard."""
    sizes_by_shard = [[] for _ in range(num_shards)]
    loads = [0] * num_shards
    for size in sorted(sizes, reverse=True):
        least_loaded = loads.index(min(loads))
        sizes_by_shard[least_loaded].append(size)
        loads[least_loaded] += size
    return sizes_by_shard


def assert_valid_shard_assignment(assignments, num_shards):
    """Assert that (group, size, shard, slot) rows have contiguous groups, no slot gaps and greedily balanced shards."""
    sizes = Counter()
    positions = defaultdict(list)
    slots = defaultdict(list)
    for group, size, shard, slot in assignments:
        sizes[group] += size
        positions[group].append((shard, slot))
        slots[shard].append(slot)
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    sizes_by_shard = [[] for _ in range(num_shards)]
    for group, size in sizes.most_common():
        shard, first_slot = min(positions[group])
        assert sorted(positions[group]) == [
            (shard, first_slot + n) for n in range(len(positions[group]))
        ]
        sizes_by_shard[shard].append(size)
    assert sizes_by_shard == brute_force_shard_assignment(sizes.values(), num_shards)


def collect_assignments_by_text(sharded):
    return [
        (row.text or "", len((row.text or "").encode()) + 1, row.shard, row.slot)
        for row in sharded.collect()
    ]


@given(
    st.dictionaries(st.integers(1, 500), st.integers(1, 60), max_size=12),
    st.integers(1, 9),
)
def test_batched_schedule_matches_brute_force_assignment(counts, num_shards):
    sizes = sorted(Counter(counts).elements(), reverse=True)
    sizes_by_shard = [[] for _ in range(num_shards)]
    shard_ids = [
        shard
        for shard, num_groups in schedule_groups(
            sorted(counts.items(), reverse=True), num_shards
        )
        for _ in range(num_groups)
    ]
    for shard, size in zip(shard_ids, sizes, strict=True):
        sizes_by_shard[shard].append(size)
    assert sizes_by_shard == brute_force_shard_assignment(sizes, num_shards)


def test_schedule_size_does_not_grow_with_group_count():
    assert dict(schedule_groups([(7, 16 * 10**12)], 16)) == dict.fromkeys(
        range(16), 10**12
    )


def test_assignment_with_skewed_groups_and_sizes_is_independent_of_partitioning(
    frame, as_if_large, monkeypatch
):
    monkeypatch.setattr(sharding, "STRETCH_GROUPS", 7)
    monkeypatch.setattr(lookup, "SAMPLE_FRACTION", 1.0)
    rng = random.Random(0)
    texts = (
        ["hot"] * 200
        + [f"{n:03}" for n in range(200)]
        + [prose(n, n % 9) for n in rng.choices(range(90), k=200)]
    )
    documents = frame(TEXT_SCHEMA, *enumerate(texts))
    sharded = assign_shards(documents, 5)
    assert_valid_shard_assignment(collect_assignments_by_text(sharded), 5)
    assert collect_sorted_rows(sharded) == collect_sorted_rows(
        assign_shards(documents.repartition(7, "text"), 5)
    )


def test_groups_by_custom_column_and_breaks_ties_by_lowest_shard(frame):
    rows = [
        (4, "aaaa", "x"),
        (3, "b", "x"),
        (2, "ccc", None),
        (1, "", None),
        (0, "dd", "y"),
    ]
    sharded = assign_shards(
        frame(f"{TEXT_SCHEMA}, source string", *rows), 9, together="source"
    )
    assert collect_sorted_rows(sharded, "doc_id", "shard", "slot") == [
        (0, 2, 0),
        (1, 1, 0),
        (2, 1, 1),
        (3, 0, 0),
        (4, 0, 1),
    ]


def test_preserves_columns_of_edge_case_rows(frame):
    rows = [(*row, "a") for row in make_edge_case_rows(1)] + [
        (1, None, "b"),
        (1, "null", "a"),
    ]
    documents = with_conflicting_columns(frame(f"{TEXT_SCHEMA}, group string", *rows))
    sharded = assign_shards(
        documents.withColumns({"slot": lit("old"), "tags": expr("map('k', 1)")}), 3
    )
    assert_valid_shard_assignment(collect_assignments_by_text(sharded), 3)
    assert collect_sorted_rows(
        sharded.drop("shard", "slot", "tags")
    ) == collect_sorted_rows(documents)


def test_distinct_rows_with_same_string_form_are_not_treated_as_duplicates(frame):
    extras = [
        (None, "x", ["a"]),
        ("null", "x", ["a"]),
        ("a, b", "c", []),
        ("a", "b, c", []),
        ("a", "b, c", [""]),
    ]
    documents = frame(
        f"{TEXT_SCHEMA}, lang string, source string, tags array<string>",
        *((1, "t", *extra) for extra in extras),
    )
    assert collect_sorted_rows(
        assign_shards(documents, 2).drop("shard", "slot")
    ) == collect_sorted_rows(documents)


def test_text_column_is_shuffled_once(spark, as_if_large):
    documents = spark.read.parquet(f"{get_feed_dir('sf0.001')}/documents.parquet")
    scan_ancestors = find_plan_ancestors(
        get_executed_plan(assign_shards(documents, 4)),
        r"FileScan parquet \[doc_id#\d+L,text",
    )
    assert sum("Exchange" in node for node in scan_ancestors) == 1


def test_empty_input_returns_no_rows_and_zero_shards_raises(frame):
    assert assign_shards(frame(TEXT_SCHEMA), 4).count() == 0
    with pytest.raises(ValueError, match="at least one shard"):
        assign_shards(frame(TEXT_SCHEMA), 0)


def test_shard_files_contain_documents_in_slot_order(frame, as_if_large, tmp_path):
    sharded = assign_shards(
        frame(TEXT_SCHEMA, *((n, prose(n % 40, n % 40)) for n in range(60))), 3
    )
    write_shards(sharded, str(tmp_path / "shards"))
    written_rows = [
        (shard, row["slot"], row["doc_id"], row["text"])
        for shard in range(3)
        for path in sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        for row in pq.read_table(path).to_pylist()
    ]
    assert written_rows == collect_sorted_rows(
        sharded, "shard", "slot", "doc_id", "text"
    )


def test_shard_manifest_covers_entire_corpus(spark):
    feed_dir = get_feed_dir("sf0.01")
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in run_sql("SELECT * FROM documents", feed_dir).to_pylist()
    }
    manifest = collect_sorted_rows(shard_manifest(spark, feed_dir))
    assert [row[:4] for row in manifest] == [
        (n, len(t) + 1, zlib.crc32(t), "bytes") for n, t in sorted(texts.items())
    ]
    assert_valid_shard_assignment(
        [
            (texts[doc_id], size, shard, slot)
            for doc_id, size, _, _, shard, slot, _ in manifest
        ],
        16,
    )
