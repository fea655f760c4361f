"""Skew-aware joins between fact and parent tables, using salting for hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from tallyhouse.functions.columns import ColumnOrName, as_names
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.sizes import is_small, materialize_for_size_stats

JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")

# Sampling only determines which keys are salted; the join still processes every row.
SAMPLE_FRACTION = 0.01
MIN_SAMPLED_ROWS = 10

# Salt buckets are sized so that about this many fit in an average shuffle partition.
SPLITS_PER_PARTITION = 16


def skew_join(
    facts: DataFrame,
    parent: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    spread_by: ColumnOrName,
    origin: DataFrame | None = None,
) -> DataFrame:
    """Compute ``facts.join(parent, on, how)``, salting hot keys to avoid skewed tasks.

    If either side is small enough for Spark to broadcast, this is a plain join. Otherwise, fact rows with
    a hot key are salted with a hash of ``spread_by``, normally their row id, and only the parent rows for
    those keys are replicated.

    Detecting hot keys requires an extra scan of the join key. When ``facts`` is itself a join result, pass
    the source table of its keys as ``origin`` to avoid evaluating that join for the scan.
    """
    if how not in JOIN_TYPES:
        raise ValueError(f"how must be one of {JOIN_TYPES}")
    join_keys = as_names(on)
    origin = facts if origin is None else origin
    if is_small(origin):
        return facts.join(parent, join_keys, how)
    parent = materialize_for_size_stats(parent)
    hot_keys = None if is_small(parent) else find_hot_keys(origin, join_keys)
    if hot_keys is None:
        return facts.join(parent, join_keys, how)

    salted_df = _with_salt_counts(facts, hot_keys, join_keys).withColumn(
        "_salt", pmod(xxhash64(spread_by), "_pieces")
    )
    salt_values = explode(sequence(lit(0), col("_pieces") - 1))
    replicated_df = _with_salt_counts(parent, hot_keys, join_keys).withColumn(
        "_salt", salt_values
    )
    return (
        salted_df.drop("_pieces")
        .join(replicated_df.drop("_pieces"), [*join_keys, "_salt"], how)
        .drop("_salt")
    )


def salt_for_duplicates(*columns: ColumnOrName) -> Column:
    """Build a ``spread_by`` expression that uses the input partition id to distribute exact duplicates.

    The salt is stable across retries because a retried task reads the same rows.
    """
    return xxhash64(spark_partition_id(), *columns)


def find_hot_keys(facts: DataFrame, join_keys: Sequence[str]) -> DataFrame | None:
    """Return skewed keys, including null, with their salt bucket count (``_pieces``), or None if there are none.

    Each hot key fills at least two salt buckets, so the result size is bounded by the shuffle partition count
    regardless of data volume. The result is materialized so that every task and retry sees the same keys.
    """
    spark = facts.sparkSession
    num_buckets = (
        int(spark.conf.get("spark.sql.shuffle.partitions")) * SPLITS_PER_PARTITION
    )
    key_counts = (
        facts.select(*join_keys)
        .sample(fraction=SAMPLE_FRACTION, seed=0)
        .groupBy(*join_keys)
        .count()
    )
    share = col("count") / key_counts.agg(F.sum("count")).scalar()
    salt_counts = key_counts.filter(col("count") >= MIN_SAMPLED_ROWS).select(
        *join_keys, floor(share * num_buckets).alias("_pieces")
    )
    hot_keys = materialize(salt_counts.filter(col("_pieces") >= 2))
    return hot_keys if hot_keys.count() else None


def _with_salt_counts(
    df: DataFrame, hot_keys: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    aliases = {key: f"_hot_{key}" for key in join_keys}
    join_condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    joined_df = df.join(
        broadcast(hot_keys.withColumnsRenamed(aliases)), join_condition, "left"
    )
    return joined_df.drop(*aliases.values()).fillna({"_pieces": 1})
