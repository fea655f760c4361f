import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tallyhouse.llm import golay
from tallyhouse.llm.arrays import group_sums
from tallyhouse.llm.batches import ARROW_BATCH_SETTING
from tallyhouse.llm.hamming import generate_candidate_pairs, find_spanning_edges
from tallyhouse.llm.queries import near_duplicates
from tallyhouse.llm.rows import WORD_PATTERN
from tallyhouse.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    find_near_duplicate_groups,
)
from tests.llm.support import (
    TEXT_SCHEMA,
    make_edge_case_rows,
    prose,
    brute_force_components,
    with_conflicting_columns,
    words,
)
from tests.support import (
    get_feed_dir,
    find_plan_ancestors,
    get_executed_plan,
    collect_sorted_rows,
    run_sql,
)


def reference_simhash(text):
    tokens = re.findall(
        WORD_PATTERN, re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(tokens[start : start + 3])
        for start in range(max(len(tokens) - 2, min(len(tokens), 1)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_clusters(fingerprints, max_distance=3):
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return brute_force_components(fingerprints, edges)


@pytest.mark.parametrize(
    "text",
    ["", " ", "One", "one\x0bTWO", "a b c", "a b c d", "É x Ä b b b b", prose(1, 300)],
)
def test_fingerprint_matches_reference_simhash(text):
    assert fingerprint(text.encode()) == reference_simhash(text)


def test_golay_code_is_perfect():
    assert golay.compute_syndromes(golay.ERROR_PATTERNS).tolist() == list(range(2048))
    assert set(
        golay.decode(golay.ERROR_PATTERNS ^ np.uint32(golay.GENERATOR_POLYNOMIAL << 5))
    ) == {golay.GENERATOR_POLYNOMIAL >> 6}


@pytest.mark.parametrize(
    "value", [0, *(random.Random(seed).getrandbits(64) for seed in range(4))]
)
def test_values_within_hamming_distance_three_share_a_key(value):
    flip_masks = [
        sum(1 << bit for bit in bits)
        for count in range(4)
        for bits in combinations(range(64), count)
    ]
    keys, counts = golay.compute_fuzzy_keys(
        np.array(flip_masks, np.uint64) ^ np.uint64(value)
    )
    assert group_sums(np.isin(keys, keys[: counts[0]]).astype(int), counts).all()


@pytest.mark.parametrize(("distance", "bucket_members"), [(3, 16), (1, 512)])
def test_groups_match_brute_force_clusters(
    frame, as_if_large, distance, bucket_members
):
    rows = [(n, " ".join([*words(n % 3, 400), *words(n, n % 41)])) for n in range(240)]
    rows += [(n, prose(n, 50)) for n in range(240, 300)]
    expected = brute_force_clusters(
        {doc_id: fingerprint(text.encode()) for doc_id, text in rows}, distance
    )
    groups = find_near_duplicate_groups(
        frame(TEXT_SCHEMA, *rows), max_distance=distance, bucket_members=bucket_members
    )
    assert dict(collect_sorted_rows(groups, "doc_id", "component_id")) == expected
    assert 63 < len(set(expected.values())) < 280


def make_skewed_bucket(count):
    """Return unrelated fingerprints that share one key, and a near-duplicate of every tenth one.

    Simulates the key collisions in a corpus of billions of documents.
    """
    rng, values = random.Random(0), []
    for _ in range(count):
        segment = sum(
            1 << bit
            for bit in rng.sample(
                range(23), rng.choices([2, 3, 4], [253, 1771, 8855])[0]
            )
        )
        values.append(
            rng.getrandbits(25) << 39
            | (segment ^ golay.GENERATOR_POLYNOMIAL) << 16
            | 0xBEEF
        )
    neighbors = [
        value ^ sum(1 << bit for bit in rng.sample(range(16, 64), 3))
        for value in values[::10]
    ]
    return np.array(values, np.uint64), np.array(neighbors, np.uint64)


def test_skewed_bucket_compares_under_one_percent_of_pairs_with_full_recall():
    unrelated, neighbors = make_skewed_bucket(1000)
    assert (
        np.unique(golay.compute_fuzzy_keys(unrelated)[0], return_counts=True)[1].max()
        == 1000
    )
    values = np.concatenate([unrelated, neighbors])
    candidate_pairs = np.sort(
        np.hstack(
            list(generate_candidate_pairs(np.zeros(len(values), np.int64), values))
        ),
        axis=0,
    )
    assert candidate_pairs.shape[1] < 0.01 * len(values) * (len(values) - 1) / 2
    edges = np.argwhere(np.triu(np.bitwise_count(values[:, None] ^ values) <= 3, 1))
    assert len(edges) >= 100 and set(map(tuple, edges)) <= set(
        map(tuple, candidate_pairs.T)
    )


def test_splitting_skewed_buckets_across_tasks_preserves_components(frame, as_if_large):
    values = np.concatenate(make_skewed_bucket(1000))
    fingerprints = dict(zip(values.view(np.int64).tolist(), values.tolist()))
    edges = collect_sorted_rows(
        find_spanning_edges(frame("node long", *fingerprints), 3, bucket_members=256)
    )
    assert brute_force_components(fingerprints, edges) == brute_force_clusters(
        fingerprints
    )


def test_arrow_batch_size_is_restored_after_operator_runs(spark, frame):
    find_near_duplicate_groups(frame(TEXT_SCHEMA, (1, "a")))
    assert spark.conf.get(ARROW_BATCH_SETTING, None) is None


def test_groups_and_deduplicates_edge_case_rows(frame):
    rows = [
        *make_edge_case_rows(1),
        (None, prose("repeated", 70)),
        (9, prose("repeated", 70).upper()),
    ]
    documents = with_conflicting_columns(frame(TEXT_SCHEMA, *rows))
    expected = [
        (None, None),
        (None, 7),
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 4),
        (5, 5),
        (6, 6),
        (7, 7),
        (7, 7),
        (9, 7),
    ]
    assert (
        collect_sorted_rows(
            find_near_duplicate_groups(documents), "doc_id", "component_id"
        )
        == expected
    )
    retained_df = frame(TEXT_SCHEMA, *(rows[index] for index in (0, 3, 4, 5, 6, 8)))
    assert collect_sorted_rows(drop_near_duplicates(documents)) == collect_sorted_rows(
        with_conflicting_columns(retained_df)
    )


def test_deduplication_shuffles_text_column_once(spark, as_if_large):
    documents = spark.read.parquet(f"{get_feed_dir('sf0.001')}/documents.parquet")
    scan_ancestors = find_plan_ancestors(
        get_executed_plan(drop_near_duplicates(documents)),
        r"FileScan parquet \[doc_id#\d+L,text",
    )
    assert sum("Exchange" in node for node in scan_ancestors) == 1


def test_empty_input_returns_no_rows(frame):
    assert drop_near_duplicates(frame(TEXT_SCHEMA)).count() == 0


def test_unsupported_max_distance_raises(frame):
    with pytest.raises(ValueError, match="distance"):
        find_near_duplicate_groups(frame(TEXT_SCHEMA), max_distance=4)


def test_corpus_groups_match_brute_force_clusters(spark):
    feed_dir = get_feed_dir("sf0.01")
    rows = run_sql("SELECT doc_id, text FROM documents", feed_dir).to_pylist()
    fingerprints = {row["doc_id"]: reference_simhash(row["text"]) for row in rows}
    expected = sorted(
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in brute_force_clusters(fingerprints).items()
    )
    assert collect_sorted_rows(near_duplicates(spark, feed_dir)) == expected
