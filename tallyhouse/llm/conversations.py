"""Build a prefix trie of conversations to find shared prefixes and estimate prefix cache savings.

Each turn is hashed to a 128-bit digest to avoid shuffling text, and ``skeleton`` builds the trie from the digest paths.
Long conversations are split into layers so that row, splitter and task sizes stay bounded. Each layer's path starts
with an anchor (a digest of all preceding turns) and is annotated with the subtree totals from the deeper layers.
"""

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_prepend,
    bit_xor,
    col,
    collect_list,
    concat_ws,
    desc,
    isnotnull,
    isnull,
    lag,
    lead,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from tallyhouse.llm.batches import map_partition_rows
from tallyhouse.llm.rows import row_number_by_key, text_or_empty
from tallyhouse.llm.skeleton import SUM_COLUMNS, build_trie
from tallyhouse.operators.lookup import skew_join, salt_for_duplicates
from tallyhouse.operators.merge import union_all
from tallyhouse.sources.scratch import materialize, materialize_steps

TURN_DIGEST_BYTES = 16

# Together these limit the broadcast trie skeleton to 530,000 nodes.
TURNS_PER_LAYER = 128
MAX_SHARDS = 4096

LAYER_KEY = ["conv_id", "depth"]


class PrefixTrie(NamedTuple):
    """A trie with one node per distinct prefix of ``depth`` turns. A node's members are the conversations sharing it.

    ``nodes`` contains the ``node`` id (valid only within this trie), the smallest member id of the node (``conv_id``)
    and of its parent (``parent_conv_id``), the member count ``n_convs``, ``n_children``, and the subtree totals
    ``n_leaves`` and ``saved_tokens``. The latter counts the UTF-8 bytes of each node's last text once for every member
    except the first.

    ``endings`` contains the ``conv_ids`` that end at each ``node``, in ascending chunks of bounded size.
    """

    nodes: DataFrame
    endings: DataFrame


def build_conversation_trie(
    conversations_df: DataFrame, shards: int | None = None
) -> PrefixTrie:
    """Build a prefix trie from rows of conv_id, turn, role and text. See ``order_turns`` for edge case handling."""
    return build_trie_from_turns(order_turns(conversations_df), shards=shards)


def order_turns(conversations_df: DataFrame) -> DataFrame:
    """Return each turn's conv_id, zero-based position (``place``), role and text digest (``step``) and text ``size``.

    Null turns sort first, and ties are broken by role and text. A null role or text is treated as an empty string, and
    texts are compared in full regardless of length. Duplicate rows count as separate turns. Rows with a null conv_id
    are dropped, and other columns are ignored.
    """
    turns_df = conversations_df.filter(isnotnull("conv_id")).select(
        struct(col("conv_id").cast("long").alias("conv_id"), "turn").alias("moment"),
        text_or_empty("role"),
        text_or_empty(),
    )
    digest = sha2(concat_ws(":", length("role"), "role", "text"), 256)

    def hash_and_number_turns() -> DataFrame:
        # Include the text in the sort only where it is needed as a tiebreaker.
        ties_df = materialize(
            turns_df.groupBy("moment").count().filter(col("count") > 1)
        )
        hashed_df = skew_join(
            turns_df, ties_df, "moment", "left", spread_by=salt_for_duplicates("text")
        ).select(
            "moment.*",
            when(isnotnull("count"), struct("role", "text")).alias("tie"),
            unhex(substring(digest, 1, 2 * TURN_DIGEST_BYTES)).alias("step"),
            octet_length("text").alias("size"),
        )
        return row_number_by_key(
            materialize(hashed_df), "conv_id", ["turn", "tie"], "place"
        ).drop("turn", "tie")

    return materialize_steps(hash_and_number_turns, conversations_df.sparkSession)


def build_trie_from_turns(
    turns_df: DataFrame,
    ids_df: DataFrame | None = None,
    shards: int | None = None,
    layer_size: int = TURNS_PER_LAYER,
) -> PrefixTrie:
    """Build a prefix trie from ``order_turns`` output. Conversations in ``ids_df`` with no turns end at the root.

    The root has depth 0 and no parent, and is omitted if there are no conversations. The statistics are independent of
    both ``shards`` (which defaults to the number of shuffle partitions) and ``layer_size``.
    """
    spark = turns_df.sparkSession
    shards = min(
        shards or int(spark.conf.get("spark.sql.shuffle.partitions")), MAX_SHARDS
    )

    def build_layered_trie() -> DataFrame:
        layers_df = materialize(_split_into_layers(turns_df, ids_df, layer_size))
        is_short = (col("depth") == 0) & (size("steps") < layer_size)
        paths_df = _resolve_layer_anchors(
            layers_df.filter(is_short).withColumn("anchor", lit(b""))
        )
        paths_df = paths_df.withColumn("below", lit(None).cast("array<long>"))
        if not layers_df.filter(~is_short).isEmpty():
            paths_df = paths_df.unionByName(
                materialize(
                    _link_layers(layers_df.filter(~is_short), shards, layer_size)
                )
            )
        return build_trie(paths_df, shards)

    trie_df = materialize_steps(build_layered_trie, spark)
    nodes_df = trie_df.filter((col("depth") == 0) | isnotnull("parent"))
    return PrefixTrie(
        nodes_df.select("node", "conv_id", "depth", "parent_conv_id", *SUM_COLUMNS),
        trie_df.filter(isnotnull("conv_ids")).select("node", "conv_ids"),
    )


def with_ending_digests(trie: PrefixTrie) -> DataFrame:
    """Return the nodes with ``ends_sha256``, the SHA-256 of the ascending, comma-separated ids ending at each node.

    Partial SHA-256 digests cannot be merged, so each node's chunks are hashed sequentially.
    """

    def hash_partition(rows: Iterator[tuple]) -> Iterator[dict]:
        for node, chunks in groupby(rows, itemgetter(0)):
            digest = hashlib.sha256()
            for i, (_, ids) in enumerate(chunks):
                digest.update(b"," + ids if i else ids)
            yield {"node": node, "ends_sha256": digest.hexdigest()}

    sorted_df = trie.endings.repartition("node").sortWithinPartitions(
        "node", "conv_ids"
    )
    chunks_df = sorted_df.select(
        "node", array_join(col("conv_ids").cast("array<string>"), ",").cast("binary")
    )
    digests_df = map_partition_rows(
        chunks_df, hash_partition, "node long, ends_sha256 string"
    )
    return trie.nodes.join(digests_df, "node", "left").fillna(
        {"ends_sha256": hashlib.sha256().hexdigest()}
    )


def _split_into_layers(
    turns_df: DataFrame, ids_df: DataFrame | None, layer_size: int
) -> DataFrame:
    """Collect each conversation's ``steps`` and ``sizes`` in layers of up to ``layer_size`` turns from ``depth`` on."""
    depth = (col("place") - col("place") % layer_size).alias("depth")
    entries_df = turns_df.select(
        "conv_id", depth, struct("place", "step", "size").alias("turn")
    )
    if ids_df is not None:
        entries_df = union_all(
            [entries_df, ids_df.select("conv_id", lit(0).alias("depth")).dropna()]
        )
    grouped_df = entries_df.groupBy(*LAYER_KEY).agg(
        sort_array(collect_list("turn")).alias("turns")
    )
    return grouped_df.select(
        *LAYER_KEY, col("turns.step").alias("steps"), col("turns.size").alias("sizes")
    )


def _resolve_layer_anchors(layers_df: DataFrame) -> DataFrame:
    anchored_cols = {
        "path": array_prepend("steps", col("anchor")),
        "sizes": array_prepend("sizes", 0),
    }
    return layers_df.withColumns(anchored_cols).drop("steps", "anchor")


def _link_layers(layers_df: DataFrame, shards: int, layer_size: int) -> DataFrame:
    """Build linked layer paths for long conversations. The windows process one narrow row per layer, not per turn.

    Deeper layers are first aggregated separately. Each anchor's totals are then assigned to its smallest member and
    propagated to that conversation's earlier layers, so every subtree counts them exactly once.
    """
    asc_window = Window.partitionBy("conv_id").orderBy("depth")
    prefix_hashes = (
        bit_xor(xxhash64(lit(seed), "depth", "steps")).over(asc_window)
        for seed in range(2)
    )
    links_df = layers_df.select(
        *LAYER_KEY, concat_ws(":", *prefix_hashes).cast("binary").alias("end")
    ).withColumns(
        {
            "anchor": lag("end", 1, b"").over(asc_window),
            "goes_on": isnotnull(lead("end").over(asc_window)),
        }
    )
    paths_df = materialize(_resolve_layer_anchors(layers_df.join(links_df, LAYER_KEY)))

    non_leaf_marker = when(col("goes_on"), lit([1, 0, 0]))
    subtries_df = build_trie(
        paths_df.filter(col("depth") > 0).withColumn("below", non_leaf_marker), shards
    )
    anchors_df = subtries_df.filter(isnull("parent")).withColumn(
        "depth", col("depth") - layer_size
    )
    desc_window = Window.partitionBy("conv_id").orderBy(desc("depth"))
    totals = array(
        "n_children",
        F.sum("n_leaves").over(desc_window),
        F.sum("saved_tokens").over(desc_window),
    )
    stats_df = (
        paths_df.filter("goes_on")
        .select(*LAYER_KEY)
        .join(anchors_df, LAYER_KEY, "left")
        .fillna(0)
    )
    linked_df = paths_df.drop("end", "goes_on").join(
        stats_df.select(*LAYER_KEY, totals.alias("below")), LAYER_KEY, "left"
    )

    # A conversation that exactly fills its last layer may still be the smallest member of the next layer's anchor.
    next_anchor_cols = {
        "depth": col("depth") + layer_size,
        "path": array("end"),
        "below": lit([0, 0, 0]),
    }
    boundary_df = paths_df.filter(
        ~col("goes_on") & (size("path") > layer_size)
    ).withColumns(next_anchor_cols)
    return linked_df.unionByName(boundary_df.drop("end", "goes_on"))
