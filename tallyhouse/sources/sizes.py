"""Size estimates from Spark's query plan statistics, available without executing a DataFrame."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.scratch import materialize

# A join whose inputs total up to this multiple of the broadcast threshold may fit under it after column pruning.
MATERIALIZE_THRESHOLD_FACTOR = 8

# Per-row overhead in a broadcast hash table, excluding the row's values.
HASH_ENTRY_BYTES = 80


def estimate_size_bytes(rows: DataFrame) -> int:
    return _plan_size_bytes(_optimized_plan(rows))


def get_max_partition_bytes(spark: SparkSession) -> int:
    """Return the maximum number of bytes that Spark packs into one partition when reading files."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def is_small(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate is within the session's broadcast threshold."""
    return estimate_size_bytes(rows) <= _broadcast_threshold(rows)


def materialize_for_size_stats(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` if accurate size statistics might make it eligible for a broadcast join.

    Spark estimates a join's size as the product of its input sizes, so even a join of small tables looks too large
    to broadcast, which would force a shuffle in downstream joins.
    """
    plan = _optimized_plan(rows)
    threshold = _broadcast_threshold(rows)
    if _plan_size_bytes(plan) <= threshold:
        return rows
    leaves = plan.collectLeaves()
    input_bytes = sum(
        _plan_size_bytes(leaves.apply(index)) for index in range(leaves.size())
    )
    return (
        materialize(rows)
        if input_bytes
        < min(_plan_size_bytes(plan), threshold * MATERIALIZE_THRESHOLD_FACTOR)
        else rows
    )


def shuffled_if_many(rows: DataFrame, count: int) -> DataFrame:
    """Add a sort-merge join hint unless ``count`` rows (an upper bound) would fit within the broadcast threshold.

    Spark scales the compressed file size by the fraction of columns read. Millions of keys from a wide table can
    therefore be estimated at a few megabytes, even though their hash table takes hundreds.
    """
    row_bytes = HASH_ENTRY_BYTES + rows._jdf.schema().defaultSize()
    return (
        rows if count * row_bytes <= _broadcast_threshold(rows) else rows.hint("merge")
    )


def _optimized_plan(rows: DataFrame) -> Any:
    return rows._jdf.queryExecution().optimizedPlan()


def _plan_size_bytes(plan: Any) -> int:
    return int(str(plan.stats().sizeInBytes()))


def _broadcast_threshold(rows: DataFrame) -> int:
    return (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
