import numpy as np
import pytest

from tallyhouse.llm import search
from tallyhouse.llm.cover_tree import (
    BASE,
    NO_LOWER_BOUND,
    CoverTree,
    DualTreeSearch,
    euclidean_distances,
)
from tallyhouse.llm.queries import nearest_vectors
from tallyhouse.llm.search import quantise, top_k
from tests.llm.support import STATEMENTS, with_conflicting_columns
from tests.support import assert_matches_sql, get_feed_dir, collect_sorted_rows

VECTOR_SCHEMA = "vec_id long, vector array<long>"
EMBEDDING_SCHEMA = "vec_id long, embedding array<float>"


def make_clustered_vectors(count, scale=1):
    rng = np.random.default_rng(0)
    centres = rng.standard_normal((12, 6))
    centres *= 500 / euclidean_distances(centres, 0)[:, None]
    return (
        centres[rng.integers(12, size=count)].astype(np.int64)
        + rng.integers(-5, 6, (count, 6))
    ) * scale + 1


def brute_force_knn(points, query_ids, k):
    rows = []
    for query_id in query_ids:
        scores = (points @ points[query_id]).tolist()
        neighbours = sorted(
            (-score, vec_id)
            for vec_id, score in enumerate(scores)
            if vec_id != query_id
        )[:k]
        rows += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(neighbours, 1)
        ]
    return rows


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    tree = CoverTree(make_clustered_vectors(3000))
    assert sorted(tree.order) == list(range(3000)) and (tree.child_counts > 0).sum() > 5
    for node, (centre, radius) in enumerate(zip(tree.centres, tree.radii)):
        assert euclidean_distances(
            tree.vectors[tree.points([node])], centre
        ).max() == pytest.approx(radius)
        if len(children := tree.children([node])):
            centres = tree.centres[children]
            assert (centres[0] == centre).all() and (
                tree.points(children) == tree.points([node])
            ).all()
            assert (
                euclidean_distances(centres[:, None], centres)[
                    ~np.eye(len(centres), dtype=bool)
                ].min()
                > radius / BASE
            )


@pytest.mark.parametrize(
    ("points", "most_scanned"),
    [
        (make_clustered_vectors(6000), 0.2),
        (make_clustered_vectors(6000, scale=3_000_001), 0.2),
        (np.random.default_rng(1).integers(-2, 3, (3000, 4)), 1),
        (np.random.default_rng(2).integers(-20, 20, (3000, 64)), 1),
        (np.zeros((700, 3), np.int64), 1),
    ],
)
def test_search_is_exact_and_prunes_clustered_data(points, most_scanned):
    ids = np.arange(len(points))
    query_ids = ids[::10]
    tree_search = DualTreeSearch(
        query_ids,
        points[query_ids],
        np.full(len(query_ids), NO_LOWER_BOUND),
        ids,
        points,
        5,
    )
    expected = [
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force_knn(points, query_ids, 5)
    ]
    assert sorted(map(tuple, tree_search.run().T.tolist())) == sorted(expected)
    assert tree_search.scanned <= most_scanned * len(query_ids) * len(points)


@pytest.mark.parametrize("max_cells", [512, 1])
def test_top_k_is_exact_and_prunes_most_blocks_on_skewed_data(
    frame, monkeypatch, max_cells
):
    points = make_clustered_vectors(1500)
    routes = []
    original_routes_fn = search._routes
    points[::3] = points[0]

    def record_routes(*args):
        routes.extend(collect_sorted_rows(routes_df := original_routes_fn(*args)))
        return routes_df

    for name, value in {
        "_routes": record_routes,
        "MAX_CELLS": max_cells,
        "BLOCKS_PER_TILE": 8,
    }.items():
        monkeypatch.setattr(search, name, value)
    vectors_df = frame(VECTOR_SCHEMA, *enumerate(points.tolist()))
    neighbours_df = top_k(
        vectors_df.filter("vec_id % 4 = 0"), vectors_df, 15, block_rows=80
    )
    assert collect_sorted_rows(neighbours_df) == brute_force_knn(
        points, range(0, 1500, 4), 15
    )
    num_blocks, num_targets = (len(set(block_ids)) for block_ids in zip(*routes))
    assert num_targets >= 12 and len(routes) < 0.4 * num_blocks * num_targets


def test_searches_other_blocks_when_k_exceeds_block_size(frame):
    points = make_clustered_vectors(300)
    vectors_df = frame(VECTOR_SCHEMA, *enumerate(points.tolist()))
    neighbours_df = top_k(
        vectors_df.filter("vec_id % 4 = 0"), vectors_df, 90, block_rows=25
    )
    assert collect_sorted_rows(neighbours_df) == brute_force_knn(
        points, range(0, 300, 4), 90
    )


def test_large_norm_vectors_rank_exactly_and_raise_only_on_result_overflow(frame):
    rows = [
        [1.0, 0.0],
        [4e7, 0.0],
        [2.0, 0.0],
        [2.0**40, 2.0**40],
        [2.0**40, -(2.0**40)],
        [-(2.0**56), 0.0],
    ]
    vectors_df = quantise(frame(EMBEDDING_SCHEMA, *enumerate(rows)))
    points = np.array([[int(64 * x) for x in row] for row in rows], object)
    assert collect_sorted_rows(
        top_k(vectors_df.filter("vec_id = 0"), vectors_df, 4)
    ) == brute_force_knn(points, [0], 4)
    assert collect_sorted_rows(
        top_k(vectors_df.filter("vec_id = 3"), vectors_df.filter("vec_id > 3"), 1)
    ) == [(3, 1, 4, 0)]
    with pytest.raises(Exception, match="a score does not fit 64 bits, at vec_id 5"):
        top_k(vectors_df.filter("vec_id = 0"), vectors_df, 5)
    with pytest.raises(
        Exception, match="a component does not fit 64 bits, at vec_id 7"
    ):
        quantise(frame(EMBEDDING_SCHEMA, (7, [3e38]))).collect()


def test_handles_edge_case_rows(frame):
    invalid_embeddings = [None, [1.0, None], [float("nan")], [float("-inf")]]
    rows = [
        (0, [1.0, -0.01]),
        (1, [0.5]),
        (1, [0.5]),
        (2, []),
        (3, [0.5, 0.0, 9.0]),
        (None, [1.0]),
    ]
    vectors_df = quantise(
        with_conflicting_columns(
            frame(EMBEDDING_SCHEMA, *rows, *enumerate(invalid_embeddings, 4))
        )
    )
    assert collect_sorted_rows(vectors_df)[0] == (0, [64, -1])
    neighbours_df = top_k(vectors_df.filter("vec_id % 4 = 0"), vectors_df, 20)
    assert collect_sorted_rows(neighbours_df) == [
        (0, 1, 1, 2048),
        (0, 2, 3, 2048),
        (0, 3, 2, 0),
    ]


def test_returns_no_rows_when_either_input_is_empty(frame):
    vectors_df = frame(VECTOR_SCHEMA, (1, [1]))
    empty_df = frame(VECTOR_SCHEMA)
    assert (
        top_k(vectors_df, empty_df, 3).count()
        == top_k(empty_df, vectors_df, 3).count()
        == 0
    )


def test_corpus_neighbours_match_sql(spark):
    feed_dir = get_feed_dir("sf0.1")
    assert_matches_sql(
        nearest_vectors(spark, feed_dir).toArrow(),
        STATEMENTS["nearest_vectors"],
        feed_dir,
    )
