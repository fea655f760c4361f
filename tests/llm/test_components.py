import random

import pytest

from tallyhouse.llm.buckets import cluster_collisions
from tallyhouse.llm.components import connected_components
from tests.llm.support import brute_force_components
from tests.support import collect_sorted_rows


def group_by_component(assignments):
    nodes_by_component = {}
    for node, component in assignments:
        nodes_by_component.setdefault(component, set()).add(node)
    return sorted(map(sorted, nodes_by_component.values()))


@pytest.mark.parametrize("remainder_edges", [0, 1000])
def test_components_match_brute_force_on_path_star_and_random_graphs(
    frame, remainder_edges
):
    rng = random.Random(0)
    edges = (
        [(n, n + 1) for n in range(150)]
        + [(-1, -n) for n in range(2, 300)]
        + [(500, 500), (0, 1)]
    )
    edges += [
        (rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(170)
    ]
    actual = collect_sorted_rows(
        connected_components(frame("a long, b long", *edges), remainder_edges)
    )
    expected = brute_force_components(
        {endpoint for edge in edges for endpoint in edge}, edges
    )
    assert group_by_component(actual) == group_by_component(expected.items())
    assert all(expected[node] == expected[component] for node, component in actual)


@pytest.mark.parametrize("tile_members", [8, 512])
def test_splitting_buckets_into_tiles_preserves_connectivity(
    frame, as_if_large, tile_members
):
    rng = random.Random(1)
    values = [rng.randrange(3) for _ in range(60)] + [
        rng.randrange(10, 400) for _ in range(90)
    ]
    buckets = [[0, 1 + node % 2] if node % 10 else [9] for node in range(150)]
    items_df = frame(
        "node long, buckets array<int>, payload long", *zip(range(150), buckets, values)
    )
    similar_pairs = [
        (a, b) for a in range(150) for b in range(a) if abs(values[a] - values[b]) <= 2
    ]
    edges = [(a, b) for a, b in similar_pairs if set(buckets[a]) & set(buckets[b])]

    result_df = cluster_collisions(
        items_df,
        lambda payloads: abs(payloads.to_numpy()[:, None] - payloads.to_numpy()) <= 2,
        tile_members,
    )
    assert group_by_component(collect_sorted_rows(result_df)) == group_by_component(
        brute_force_components(set(sum(edges, ())), edges).items()
    )
