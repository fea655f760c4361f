"""Distributed trie statistics: most nodes are finalized within sorted shards, and the rest in a reduce step.

Paths are range-partitioned by (path, conv_id) at sampled boundaries. A node's members are contiguous in that order, so
if they span two shards, the boundary between them is also a member. The trie of the boundaries, called the skeleton,
therefore contains every node that a single shard cannot finalize. The skeleton is broadcast. Each shard scans its
sorted paths once, finalizes all other nodes, and emits partial aggregates for skeleton nodes. Since conv_id is part of
the sort key, even duplicates of one path are spread across shards.
"""

from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    isnull,
    pmod,
    row_number,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.llm.batches import map_partition_rows
from tallyhouse.sources.scratch import materialize

SAMPLES_PER_SHARD = 32

# Skeleton node ids are below this value, and each shard allocates local node ids from its own range of this size.
NODE_IDS_PER_SHARD = 1 << 40

IDS_PER_RUN = 1024

# Maximum children buffered in memory until their parent's minimum conv_id is known. The rest get it from a join.
MAX_WAITING = 1024

SUM_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
NODE_COLUMNS = ("node", "parent", "depth", "size")
TRAVERSAL_SCHEMA = ", ".join(
    [
        *(
            f"{name} long"
            for name in (*NODE_COLUMNS, "conv_id", "parent_conv_id", *SUM_COLUMNS)
        ),
        "conv_ids array<long>",
    ]
)

# Maps (parent id, last step) to the id of each skeleton node.
Skeleton = dict[tuple[int | None, bytes], int]


@dataclass
class Node:
    """A trie node's running totals, the ids of conversations ending at it, and finalized children awaiting its conv_id."""

    node: int
    parent: int | None
    depth: int
    size: int
    conv_id: int
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0
    ended: list[int] = field(default_factory=list)
    waiting: list["Node"] = field(default_factory=list)

    def add(
        self,
        conv_id: int,
        n_convs: int,
        n_children: int = 0,
        n_leaves: int = 0,
        saved_tokens: int = 0,
    ) -> None:
        self.conv_id = min(self.conv_id, conv_id)
        self.n_convs += n_convs
        self.n_children += n_children
        self.n_leaves += n_leaves
        self.saved_tokens += saved_tokens

    def finish(self, parent: "Node | None") -> None:
        """Add this node's own contribution and roll its totals up to its parent. Call after adding all descendants."""
        self.n_leaves += self.n_children == 0
        self.saved_tokens += (self.n_convs - 1) * self.size
        if parent:
            parent.add(self.conv_id, self.n_convs, 1, self.n_leaves, self.saved_tokens)


def build_trie(paths: DataFrame, shards: int) -> DataFrame:
    """Return one row per trie node, plus rows listing the ``conv_ids`` that end at each ``node``, in ascending runs.

    Each row of ``paths`` has a conv_id, its ``path`` of steps with their ``sizes``, and the ``depth`` of the first step,
    whose node has no parent. If the conversation continues past the path, ``below`` holds the child, leaf and
    saved-token counts that it contributes to its last node.
    """
    boundaries = _sample_shard_boundaries(paths, shards)
    broadcast_state = paths.sparkSession.sparkContext.broadcast(
        (boundaries, build_skeleton(path for path, _ in boundaries))
    )

    def find_shards(steps: pa.Array, conv_ids: pa.Array) -> pa.Array:
        keys = zip(steps.to_pylist(), conv_ids.to_pylist())
        return pa.array(
            [bisect_right(broadcast_state.value[0], key) for key in keys], pa.int32()
        )

    shard = arrow_udf(find_shards, "int")("path", "conv_id").alias("shard")
    sharded = paths.select(shard, "conv_id", "path", "sizes", "depth", "below")
    sorted_paths = sharded.repartitionById(
        len(boundaries) + 1, "shard"
    ).sortWithinPartitions("path", "conv_id")
    traversed = materialize(
        map_partition_rows(
            sorted_paths,
            lambda rows: traverse_shard(rows, broadcast_state.value[1]),
            TRAVERSAL_SCHEMA,
        )
    )

    is_partial = (col("node") < NODE_IDS_PER_SHARD) & isnull("conv_ids")
    skeleton_nodes = _aggregate_skeleton(traversed.where(is_partial))
    is_overflow = (col("parent") >= NODE_IDS_PER_SHARD).eqNullSafe(True) & isnull(
        "parent_conv_id"
    )
    overflow_nodes = _fill_parent_conv_ids(
        traversed.where(is_overflow), traversed.where(col("n_children") > MAX_WAITING)
    )
    return skeleton_nodes.union(overflow_nodes).union(
        _fill_parent_conv_ids(
            traversed.where(~is_partial & ~is_overflow), broadcast(skeleton_nodes)
        )
    )


def build_skeleton(paths: Iterable[list[bytes]]) -> Skeleton:
    """Build a trie from ``paths``. Every node has a higher id than its parent."""
    skeleton = {}
    for path in paths:
        node_id = None
        for step in path:
            node_id = skeleton.setdefault((node_id, step), len(skeleton))
    return skeleton


def traverse_shard(rows: Iterable[tuple], skeleton: Skeleton) -> Iterator[dict]:
    """Traverse a shard's sorted paths, keeping only the current branch in memory."""
    branch, previous_path, id_counter = [], [], count()
    for shard, conv_id, path, sizes, depth, subtree_stats in rows:
        step_matches = [
            step == previous_step for step, previous_step in zip(path, previous_path)
        ]
        yield from _pop_completed_nodes(branch, [*step_matches, False].index(False))
        for level in range(len(branch), len(path)):
            parent_id = branch[-1].node if branch else None
            node_id = skeleton.get(
                (parent_id, path[level]),
                (shard + 1) * NODE_IDS_PER_SHARD + next(id_counter),
            )
            branch.append(
                Node(node_id, parent_id, depth + level, sizes[level], conv_id)
            )
        last_node, previous_path = branch[-1], path
        last_node.add(conv_id, 1, *(subtree_stats or ()))
        if subtree_stats is None:
            last_node.ended.append(conv_id)
        if len(last_node.ended) == IDS_PER_RUN:
            yield _flush_conv_ids(last_node)
    yield from _pop_completed_nodes(branch, 0)


def _pop_completed_nodes(branch: list[Node], length: int) -> Iterator[dict]:
    """Pop the nodes that have no more members in this shard."""
    while len(branch) > length:
        node = branch.pop()
        parent = branch[-1] if branch else None
        if node.ended:
            yield _flush_conv_ids(node)
        if node.node >= NODE_IDS_PER_SHARD:
            node.finish(parent)
        while node.waiting:
            yield vars(node.waiting.pop()) | {"parent_conv_id": node.conv_id}
        if (
            parent
            and parent.node >= NODE_IDS_PER_SHARD
            and len(parent.waiting) < MAX_WAITING
        ):
            parent.waiting.append(node)
        else:
            yield vars(node)


def _flush_conv_ids(node: Node) -> dict:
    conv_ids, node.ended = node.ended, []
    return {"node": node.node, "conv_ids": conv_ids}


def _fill_parent_conv_ids(children: DataFrame, parents: DataFrame) -> DataFrame:
    parent_conv_ids = parents.select(
        col("node").alias("parent"), col("conv_id").alias("first")
    )
    joined = children.join(parent_conv_ids, "parent", "left")
    return joined.withColumn("parent_conv_id", coalesce("parent_conv_id", "first"))[
        children.columns
    ]


def _sample_shard_boundaries(
    paths: DataFrame, shards: int
) -> list[tuple[list[bytes], int]]:
    """Return fewer than ``shards`` evenly spaced keys from a bounded sample. Sampling only affects shard balance."""
    sample_size = shards * SAMPLES_PER_SHARD
    sample = paths.where(
        pmod(xxhash64("conv_id", "depth"), max(paths.count(), 1)) < sample_size
    )
    rank = row_number().over(
        Window.partitionBy(isnull("path")).orderBy("path", "conv_id")
    )
    boundaries = sample.withColumn("place", rank).where(
        f"place % {SAMPLES_PER_SHARD} = 0 AND place < {sample_size}"
    )
    return sorted(
        (row["path"], row["conv_id"])
        for row in boundaries.select("path", "conv_id").toArrow().to_pylist()
    )


def _aggregate_skeleton(partials: DataFrame) -> DataFrame:
    """Merge the shards' partial aggregates into one row per skeleton node, then finalize the nodes bottom-up."""
    totals = partials.groupBy(*NODE_COLUMNS).agg(
        F.min("conv_id").alias("conv_id"),
        *(F.sum(name).alias(name) for name in SUM_COLUMNS),
    )
    nodes = {row["node"]: Node(**row) for row in totals.toArrow().to_pylist()}
    for node_id in sorted(nodes, reverse=True):
        nodes[node_id].finish(nodes.get(nodes[node_id].parent))
    min_conv_ids = {node_id: node.conv_id for node_id, node in nodes.items()}
    rows = [
        vars(node) | {"parent_conv_id": min_conv_ids.get(node.parent)}
        for node in nodes.values()
    ]
    return partials.sparkSession.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(partials.schema))
    )
