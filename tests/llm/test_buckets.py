from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse import session
from tallyhouse.llm.batches import rebatch_by_group
from tallyhouse.llm.buckets import cluster_collisions, find_tile_roots
from tests.llm.support import brute_force_components
from tests.support import collect_sorted_rows


def adjacent(payloads):
    values = payloads.to_numpy()
    return abs(values[:, None] - values) <= 1


@settings(deadline=None)
@given(
    st.lists(st.integers(-3, 3), max_size=30).map(sorted),
    st.lists(st.integers(0, 30), max_size=20).map(sorted),
)
def test_rebatch_emits_whole_groups_as_soon_as_they_are_complete(keys, split_points):
    input_batch = pa.record_batch(
        {"key": np.array(keys, np.int64), "place": np.arange(len(keys))}
    )
    batches = [
        input_batch[start:end] for start, end in pairwise([0, *split_points, 30])
    ]
    output_batches = [batch.to_pydict() for batch in rebatch_by_group(batches, "key")]
    assert [
        position for batch in output_batches for position in batch["place"]
    ] == list(range(len(keys)))
    assert all(
        previous["key"][-1] < current["key"][0]
        for previous, current in pairwise(output_batches)
    )
    counts_after_first_group = (
        sum(key != batch["key"][0] for key in batch["key"]) for batch in output_batches
    )
    assert max(counts_after_first_group, default=0) <= max(map(len, batches))


@settings(deadline=None, max_examples=30)
@given(st.lists(st.sampled_from([1, 2, 3, 63, 64, 65, 130]), max_size=8))
def test_members_are_connected_only_within_their_tile(tile_sizes):
    tile_ids = np.repeat(np.arange(len(tile_sizes)), tile_sizes)
    values = np.random.default_rng(0).integers(60, size=len(tile_ids))
    pairs = (
        pair
        for tile_id in range(len(tile_sizes))
        for pair in combinations(np.flatnonzero(tile_ids == tile_id), 2)
    )
    expected = brute_force_components(
        range(len(tile_ids)),
        ((a, b) for a, b in pairs if abs(values[a] - values[b]) <= 1),
    )
    assert (
        dict(enumerate(find_tile_roots(tile_ids, pa.array(values), adjacent)))
        == expected
    )


def test_connectivity_is_preserved_when_tiles_span_batches(spark, frame):
    items_df = frame(
        "node long, buckets array<int>, payload long",
        *((n, [n // 10], n) for n in range(200))
    )
    with session.settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        components = collect_sorted_rows(
            cluster_collisions(items_df, adjacent), "node", "component"
        )
    assert brute_force_components(range(200), components) == {
        n: n // 10 * 10 for n in range(200)
    }
