"""Balance shards by byte size using longest-processing-time scheduling (Graham, 1969).

Groups of co-located rows are assigned, largest first, to the least-loaded shard. This is sequential, but equal-sized
groups are interchangeable, so the heap only needs a histogram of group sizes. A corpus of B bytes has fewer than
sqrt(2B) distinct sizes, which a single task streams through. Sorting and numbering of groups and documents is
distributed, and the texts are shuffled once.
"""

import heapq
from collections import Counter
from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    desc,
    explode,
    expr,
    isnull,
    last,
    lit,
    octet_length,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from tallyhouse.functions.columns import ColumnOrName, coalesce_zero
from tallyhouse.llm.batches import map_partition_rows
from tallyhouse.llm.rows import (
    deduplicate_by_key,
    row_number_by_key,
    text_or_empty,
    unpack_row,
    pack_row,
)
from tallyhouse.operators.lookup import skew_join, salt_for_duplicates
from tallyhouse.operators.merge import union_all
from tallyhouse.operators.numbering import assign_dense_ids
from tallyhouse.sources.scratch import materialize, materialize_steps

# Number of groups per window partition when matching the sorted groups to the schedule.
STRETCH_GROUPS = 256


def document_bytes() -> Column:
    """Return a document's size in a shard: the UTF-8 byte length of its text plus one separator byte."""
    return coalesce_zero(octet_length("text")).cast("long") + 1


def assign_shards(
    documents: DataFrame, shards: int, together: ColumnOrName | None = None
) -> DataFrame:
    """Add a zero-based ``shard`` to every row, and a ``slot`` numbered consecutively from 0 within that shard.

    Rows with equal values of ``together`` (default: the text) form a group, which gets one shard and consecutive slots
    ordered by id. Null is a valid group key, and null text is treated as empty. The largest shard exceeds the smallest
    by at most the size of its own smallest group, so a very long text or a huge group may occupy a whole shard.

    Load ties go to the lowest shard number, and equal-sized groups are ordered by hash, so the result is independent
    of input partitioning. Duplicate rows and rows with a null id each get a slot, and empty input gives an empty
    result. Existing columns named shard or slot are replaced.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    group_key = xxhash64(text_or_empty() if together is None else together).alias(
        "group"
    )
    members = documents.select(
        _row_fingerprint(documents), "doc_id", group_key, document_bytes().alias("size")
    )
    slots = materialize_steps(
        lambda: _assign_slots(materialize(members), shards), documents.sparkSession
    )
    unique_rows = deduplicate_by_key(
        documents.select(_row_fingerprint(documents), pack_row()), "identity"
    )
    return unpack_row(
        skew_join(slots, unique_rows, "identity", spread_by="slot"), "shard", "slot"
    )


def write_shards(sharded: DataFrame, target: str) -> None:
    """Write the result of ``assign_shards`` to ``<target>/shard=<n>``, in slot order. ``target`` must not exist."""
    sharded.orderBy("shard", "slot").write.parquet(target, partitionBy="shard")


def schedule_groups(
    sizes: Iterable[tuple[int, int]], shards: int
) -> Iterator[tuple[int, int]]:
    """Given (size, group count) pairs by descending size, yield (shard, number of consecutive groups assigned to it)."""
    load_heap = [(0, shard) for shard in range(shards)]
    for size, remaining in sizes:
        assigned_counts = Counter()
        while remaining:
            # Assigning one at a time would give no shard more groups than the least loaded, so batch its share.
            (load, shard), batch_size = load_heap[0], -(-remaining // shards)
            heapq.heapreplace(load_heap, (load + batch_size * size, shard))
            assigned_counts[shard] += batch_size
            remaining -= batch_size
        yield from assigned_counts.items()


def _row_fingerprint(documents: DataFrame) -> Column:
    """Return a 128-bit hash that identifies duplicate rows. Other columns than text are serialized to make them hashable.

    Both serializations are needed: a string cast confuses null with "null", and JSON truncates times to milliseconds.
    """
    other_columns = struct(documents.colRegex(r"`(?s)(?!text\z).*`"))
    hash_inputs = (
        "text",
        isnull("text"),
        other_columns.cast("string"),
        to_json(other_columns),
    )
    hashes = struct(*(xxhash64(lit(seed), *hash_inputs) for seed in range(2)))
    # Match the type of a materialized struct so that the join needs no cast, which would add a shuffle.
    return hashes.cast("struct<high: long, low: long>").alias("identity")


def _assign_slots(members: DataFrame, shards: int) -> DataFrame:
    groups = members.groupBy("group").agg(F.sum("size").alias("size"))
    group_shards = materialize(
        _assign_group_shards(
            assign_dense_ids(groups, [desc("size"), "group"], "place"), shards
        )
    )
    sharded = skew_join(
        members.drop("size"),
        group_shards,
        "group",
        spread_by=salt_for_duplicates("doc_id"),
    )
    return row_number_by_key(
        sharded, "shard", ["group", "doc_id", "identity"], "slot"
    ).select("identity", "shard", "slot")


def _assign_group_shards(groups: DataFrame, shards: int) -> DataFrame:
    """Assign each group a shard based on ``place``, its rank by descending size."""

    def generate_shard_ranges(sizes: Iterator[tuple]) -> Iterator[dict]:
        last_rank = 0
        for shard, count in schedule_groups(sizes, shards):
            yield {
                "place": last_rank + 1,
                "last": (last_rank := last_rank + count),
                "shard": shard,
            }

    def rank_bucket(rank_col: str) -> Column:
        return expr(f"{rank_col} div {STRETCH_GROUPS}")

    size_histogram = (
        groups.groupBy("size").count().repartition(1).sortWithinPartitions(desc("size"))
    )
    shard_ranges = map_partition_rows(
        size_histogram, generate_shard_ranges, "place long, last long, shard int"
    ).repartition("place")
    bucketed_ranges = shard_ranges.withColumn(
        "stretch", explode(sequence(rank_bucket("place"), rank_bucket("last")))
    )
    merged = union_all(
        [bucketed_ranges, groups.withColumn("stretch", rank_bucket("place"))]
    )
    fill_window = Window.partitionBy("stretch").orderBy("place", isnull("shard"))
    return merged.select(
        "group", last("shard", ignorenulls=True).over(fill_window).alias("shard")
    ).dropna()
