"""Cluster items that share a hash bucket and pass an exact check, without materializing all candidate pairs.

Each task compares a tile (a bounded subset of one bucket's members) and returns only a spanning forest. A bucket that
fits in one tile takes a single pass. Larger buckets are partitioned, and each partition is first compared internally
and with the bucket's pivot. For a large group of near-duplicates this connects almost everything; only members left
outside the bucket's largest component are then compared with the other partitions. No connectivity is lost, since
members of the same component do not need to be compared.
"""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyhouse.llm.batches import rebatch_by_group
from tallyhouse.llm.components import connected_components, local_connected_components
from tallyhouse.operators.lookup import skew_join
from tallyhouse.sources.scratch import materialize

MAX_TILE_MEMBERS = 512

# In a large corpus most buckets are chance collisions of two members, so small tiles are compared in batches of this
# many members.
MEMBERS_PER_PASS = 64

# Maps the payloads of a tile's members to an adjacency matrix of the matching pairs.
Matcher = Callable[[pa.Array], np.ndarray]


def cluster_collisions(
    items: DataFrame, matcher: Matcher, tile_size: int = MAX_TILE_MEMBERS
) -> DataFrame:
    """Return ``node`` and ``component`` for every item that matches another item in a shared bucket.

    ``items`` must be materialized, with a unique long ``node``, an array of distinct ``buckets``, and a ``payload``.
    """
    members = materialize(_get_bucket_members(items, tile_size))
    payloads = items.select("node", "payload")
    partition_id = _hash_partition_id("parts")
    tile_ids = when(col("node") == col("pivot"), _all_partition_ids("parts")).otherwise(
        array(partition_id)
    )
    tiles = members.select("node", "bucket", explode(tile_ids).alias("tile"))
    components = connected_components(_find_spanning_edges(tiles, payloads, matcher))

    split_members = members.filter(col("parts") > 1)
    if split_members.isEmpty():
        return components
    extra_edges = materialize(
        _find_spanning_edges(
            _build_unmerged_tiles(split_members, components, tile_size),
            payloads,
            matcher,
        )
    )
    return (
        components
        if extra_edges.isEmpty()
        else connected_components(extra_edges.union(components))
    )


def _get_bucket_members(items: DataFrame, tile_size: int) -> DataFrame:
    """Return the members of non-singleton buckets. Buckets with identical members share an id and are deduplicated."""
    keys = items.select("node", explode("buckets").alias("key"))
    bucket_stats = keys.groupBy("key").agg(
        count("*").alias("size"),
        bit_xor(xxhash64("node")).alias("content"),
        F.min("node").alias("pivot"),
    )
    buckets = bucket_stats.filter(col("size") > 1).select(
        "key",
        "pivot",
        xxhash64("content", "size", "pivot").alias("bucket"),
        ceil(col("size") / tile_size).alias("parts"),
    )
    return (
        skew_join(keys, materialize(buckets), "key", spread_by="node")
        .drop("key")
        .distinct()
    )


def _build_unmerged_tiles(
    members: DataFrame, components: DataFrame, tile_size: int
) -> DataFrame:
    """Build tiles pairing each partition of a bucket with each partition of its unmerged members.

    Unmerged members are those outside the bucket's largest component.
    """
    labeled = members.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    labeled = materialize(labeled)
    component_sizes = labeled.groupBy("bucket", "component").agg(
        count("*").alias("size")
    )
    summaries = component_sizes.groupBy("bucket").agg(
        F.max(struct("size", "component"))["component"].alias("main"),
        ceil((F.sum("size") - F.max("size")) / tile_size).alias("stray_parts"),
    )
    candidates = skew_join(
        labeled,
        materialize(summaries.filter(col("stray_parts") > 0)),
        "bucket",
        spread_by="node",
    )

    def get_tile_id(partition_id: Column, unmerged_partition_id: Column) -> Column:
        return partition_id * col("stray_parts") + unmerged_partition_id

    member_tiles = transform(
        _all_partition_ids("stray_parts"),
        lambda i: get_tile_id(_hash_partition_id("parts"), i),
    )
    unmerged_tiles = transform(
        _all_partition_ids("parts"),
        lambda i: get_tile_id(i, _hash_partition_id("stray_parts")),
    )
    tile_ids = when(col("component") == col("main"), member_tiles).otherwise(
        array_union(member_tiles, unmerged_tiles)
    )
    return candidates.select("node", "bucket", explode(tile_ids).alias("tile"))


def _find_spanning_edges(
    tiles: DataFrame, payloads: DataFrame, matcher: Matcher
) -> DataFrame:
    def build_edges(batch: pa.RecordBatch) -> pa.RecordBatch:
        nodes = batch["node"].to_numpy()
        roots = nodes[
            find_tile_roots(batch["tile"].to_numpy(), batch["payload"], matcher)
        ]
        return pa.record_batch({"a": nodes[nodes != roots], "b": roots[nodes != roots]})

    members = tiles.select("node", xxhash64("bucket", "tile").alias("tile")).join(
        payloads, "node"
    )
    sorted_members = members.repartition("tile").sortWithinPartitions("tile")
    return sorted_members.mapInArrow(
        lambda batches: map(build_edges, rebatch_by_group(batches, "tile")),
        "a long, b long",
    )


def find_tile_roots(
    tile_ids: np.ndarray, payloads: pa.Array, matcher: Matcher
) -> np.ndarray:
    """Return the lowest index each member is connected to within its tile. Members must be sorted by tile."""
    roots = np.arange(len(tile_ids))
    starts = np.unique(np.searchsorted(tile_ids, tile_ids[::MEMBERS_PER_PASS]))
    for start, end in pairwise([*starts, len(tile_ids)]):
        adjacency = matcher(payloads[start:end]) & (
            tile_ids[start:end, None] == tile_ids[start:end]
        )
        roots[start:end] = start + local_connected_components(
            *np.nonzero(adjacency), end - start
        )
    return roots


def _hash_partition_id(num_partitions_col: str) -> Column:
    return pmod(xxhash64("node", "bucket"), num_partitions_col)


def _all_partition_ids(num_partitions_col: str) -> Column:
    return sequence(lit(0), col(num_partitions_col) - 1)
