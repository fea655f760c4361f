from tallyhouse.operators.hierarchy import (
    get_ancestors,
    subtree_totals,
    with_hierarchy_levels,
)
from tests.support import collect_sorted_rows

# Covers a 21-node chain, a missing parent, a self-referencing node, and a three-node cycle with an attached child.
PARENTS = (
    {0: None}
    | {n + 1: n for n in range(20)}
    | {30: 99, 31: 30, 40: 40, 50: 51, 51: 52, 52: 50, 53: 50}
)


def get_ancestor_path(node):
    path = []
    while node in PARENTS and node not in path:
        path.append(node)
        node = PARENTS[node]
    return path


def test_ancestors_match_reference_traversal(frame):
    ancestors_df = get_ancestors(frame("id int, up int", *PARENTS.items()), "id", "up")
    expected = [
        (node, ancestor, distance, PARENTS[ancestor] is None)
        for node in PARENTS
        for distance, ancestor in enumerate(get_ancestor_path(node))
    ]
    assert collect_sorted_rows(ancestors_df) == sorted(expected)


def test_subtree_totals_count_each_node_once_in_cycles(frame):
    tree_df = frame("id int, up int", (1, 2), (2, 1), (3, 1), (4, None))
    values_df = frame("id int, v bigint", (1, 1), (2, 10), (3, 100), (9, 1000))
    totals_df = subtree_totals(tree_df, "id", "up", values_df, ["v"])
    assert collect_sorted_rows(totals_df, "id", "v", "own_v") == [
        (1, 111, 1),
        (2, 111, 10),
        (3, 100, 100),
        (4, 0, 0),
    ]


def test_hierarchy_levels_stop_at_missing_nodes(frame):
    tree_df = frame(
        "id int, up int, name string", (1, None, "a"), (2, 1, "b"), (3, 99, "c")
    )
    df = frame("id int", 1, 2, 3, 4)

    def collect_levels(how):
        levels_df = with_hierarchy_levels(
            df, tree_df, "id", "up", ["leaf", "top"], ["name"], how, spread_by="id"
        )
        return collect_sorted_rows(
            levels_df, "leaf_id", "leaf_name", "top_id", "top_name"
        )

    assert collect_levels("left") == [
        (1, "a", None, None),
        (2, "b", 1, "a"),
        (3, "c", 99, None),
        (4, None, None, None),
    ]
    assert collect_levels("inner") == [(2, "b", 1, "a")]
