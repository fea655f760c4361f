"""Link 64-bit values within Hamming distance 3 without comparing every pair that shares a fuzzy key.

Keys have only 30 bits, so with billions of values every bucket contains many unrelated ones. The pigeonhole principle
is therefore applied again: given four disjoint sets of bits, two matching values agree on at least one. The bits that
vary within a bucket are split round-robin into four quarters, and only members that agree on a quarter are compared.
Buckets too large for one task, such as those caused by large groups of near-duplicates, are first split recursively by
the same rule. No matches are lost.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_and, bit_or, col, pmod, xxhash64

from tallyhouse.llm.arrays import group_indices, mix64
from tallyhouse.llm.batches import rebatch_by_group
from tallyhouse.llm.components import local_connected_components
from tallyhouse.llm.golay import MAX_DISTANCE, compute_fuzzy_keys
from tallyhouse.operators.lookup import skew_join
from tallyhouse.operators.merge import union_all
from tallyhouse.sources.scratch import materialize

NUM_QUARTERS = MAX_DISTANCE + 1

# Approximate size above which a bucket is split. Sizes are estimated from a sample, but every value is still processed.
MAX_BUCKET_MEMBERS = 4096
SAMPLES_PER_BUCKET = 64

MEMBER_SCHEMA = "node long, bucket long"


def find_spanning_edges(
    nodes_df: DataFrame, max_distance: int, bucket_members: int = MAX_BUCKET_MEMBERS
) -> DataFrame:
    """Return spanning edges (``a``, ``b``) that connect all nodes within Hamming distance ``max_distance``.

    ``nodes_df`` must be materialized and contain distinct ``node`` values.
    """
    if bucket_members < 2**MAX_DISTANCE:
        raise ValueError(
            f"a bucket of {2**MAX_DISTANCE} members may be impossible to split"
        )

    def find_edges(batch: pa.RecordBatch) -> pa.RecordBatch:
        nodes = batch["node"].to_numpy()
        roots = np.arange(len(batch))
        bits = nodes.view(np.uint64)
        for a, b in generate_candidate_pairs(batch["bucket"].to_numpy(), bits):
            should_merge = (np.bitwise_count(bits[a] ^ bits[b]) <= max_distance) & (
                roots[a] != roots[b]
            )
            if should_merge.any():
                roots = local_connected_components(
                    roots[a[should_merge]], roots[b[should_merge]], len(roots)
                )[roots]
        is_linked = nodes != nodes[roots]
        return pa.record_batch({"a": nodes[is_linked], "b": nodes[roots[is_linked]]})

    sorted_df = (
        _build_bounded_buckets(nodes_df, bucket_members)
        .repartition("bucket")
        .sortWithinPartitions("bucket")
    )
    return sorted_df.mapInArrow(
        lambda batches: map(find_edges, rebatch_by_group(batches, "bucket")),
        "a long, b long",
    )


def generate_candidate_pairs(
    buckets: np.ndarray, values: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of values that share a bucket and agree on a quarter.

    The input must be sorted by bucket. Each yielded batch has at most as many pairs as there are values.
    """
    sizes = np.unique(buckets, return_counts=True)[1]
    indices = np.flatnonzero(np.repeat(sizes > 1, sizes))
    sizes = sizes[sizes > 1]
    values = values[indices]
    starts = np.cumsum(sizes) - sizes
    bucket_indices = group_indices(sizes)
    varying_bits = np.bitwise_or.reduceat(values, starts) ^ np.bitwise_and.reduceat(
        values, starts
    )
    for keys in _compute_quarter_keys(
        buckets[indices],
        values,
        split_into_quarter_masks(varying_bits)[:, bucket_indices],
    ):
        order = np.argsort(keys)
        left = np.arange(len(keys))
        keys, sorted_indices = keys[order], indices[order]
        for offset in count(1):
            left = left[left + offset < len(keys)]
            left = left[keys[left] == keys[left + offset]]
            if not len(left):
                break
            yield sorted_indices[left], sorted_indices[left + offset]


def split_into_quarter_masks(bits: np.ndarray) -> np.ndarray:
    """Distribute each unsigned value's set bits round-robin across four masks, indexed by (quarter, value)."""
    masks = np.zeros((NUM_QUARTERS, len(bits)), np.uint64)
    for i in range(np.bitwise_count(bits).max(initial=0)):
        masks[i % NUM_QUARTERS] |= bits & -bits
        bits = bits & (bits - 1)
    return masks


def _compute_quarter_keys(
    buckets: np.ndarray, values: np.ndarray, masks: np.ndarray
) -> np.ndarray:
    return mix64(mix64(mix64(buckets.view(np.uint64)) + masks) + (values & masks))


def _build_bounded_buckets(nodes_df: DataFrame, bucket_members: int) -> DataFrame:
    sampling_factor = max(1, bucket_members // SAMPLES_PER_BUCKET)
    is_sampled = pmod(xxhash64("node"), sampling_factor) == 0
    agg_exprs = F.count("*").alias("sampled"), bit_or("node").bitwiseXOR(
        bit_and("node")
    ).alias("varying")
    members_df = _bucket_by_fuzzy_keys(nodes_df)
    sample_df = _bucket_by_fuzzy_keys(nodes_df.filter(is_sampled))
    bounded_dfs = []
    while True:
        stats_df = sample_df.groupBy("bucket").agg(*agg_exprs)
        oversized_df = materialize(
            stats_df.filter(col("sampled") * sampling_factor > bucket_members).drop(
                "sampled"
            )
        )
        if oversized_df.isEmpty():
            return union_all([*bounded_dfs, members_df])
        bounded_dfs.append(
            skew_join(members_df, oversized_df, "bucket", "left_anti", spread_by="node")
        )
        to_split_df = skew_join(members_df, oversized_df, "bucket", spread_by="node")
        members_df = materialize(
            to_split_df.mapInArrow(
                lambda batches: map(_bucket_by_quarters, batches), MEMBER_SCHEMA
            )
        )
        sample_df = members_df.filter(is_sampled)


def _bucket_by_fuzzy_keys(nodes_df: DataFrame) -> DataFrame:
    def assign_buckets(batch: pa.RecordBatch) -> pa.RecordBatch:
        nodes = batch["node"].to_numpy()
        keys, counts = compute_fuzzy_keys(nodes.view(np.uint64))
        return pa.record_batch(
            {"node": np.repeat(nodes, counts), "bucket": keys.astype(np.int64)}
        )

    return nodes_df.select("node").mapInArrow(
        lambda batches: map(assign_buckets, batches), MEMBER_SCHEMA
    )


def _bucket_by_quarters(batch: pa.RecordBatch) -> pa.RecordBatch:
    nodes, buckets, varying_bits = (
        batch[name].to_numpy() for name in ("node", "bucket", "varying")
    )
    keys = _compute_quarter_keys(
        buckets,
        nodes.view(np.uint64),
        split_into_quarter_masks(varying_bits.view(np.uint64)),
    )
    return pa.record_batch(
        {"node": np.tile(nodes, NUM_QUARTERS), "bucket": keys.ravel().view(np.int64)}
    )
