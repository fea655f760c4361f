"""Diff two tables as multisets of rows, shuffling rows only from the hash buckets that differ.

Rows are bucketed by hash. A bucket's checksum is its row count and the sum of its 63-bit row hashes, which is
independent of order and partitioning and, unlike XOR, accounts for duplicates. Tasks shuffle only those sums.
Rows in buckets with mismatched checksums are then compared exactly. The probability of missing a difference is
about 2 ** -63.

Scattered differences quickly affect every bucket, regardless of table size. In that case only 128-bit row fingerprints
are shuffled, and the hashes with unequal counts select the rows to compare, if they are few enough to broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    count_if,
    expr,
    greatest,
    inline_outer,
    lit,
    pmod,
    shiftright,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType

from tallyhouse.functions.columns import first_match
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.sizes import is_small

BUCKETS = 1 << 14

# Fingerprinting costs an extra scan, which is worthwhile once more than this fraction of the buckets differ.
MAX_DIFFERING_BUCKET_FRACTION = 0.1

# Hashes are summed in three chunks of this many bits to avoid overflow, even over trillions of rows.
HASH_CHUNK_BITS = 21

COLUMN_CHANGE_SCHEMA = (
    "struct<column_name: string, old_value: string, new_value: string>"
)


def table_diff(old: DataFrame, new: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """Return the rows whose occurrence counts differ between two tables, with ``old_count`` and ``new_count``.

    Columns are matched by name and comparisons are null-safe. Equal tables are scanned once and produce no rows;
    otherwise the tables are scanned again to build the result.
    """
    combined = old.withColumn("_sign", lit(1)).unionByName(
        new.withColumn("_sign", lit(-1))
    )
    columns = [_quoted_column(name) for name in old.columns]
    hashed = combined.withColumn("_hash", _row_hash(combined.drop("_sign")))
    hashed = hashed.withColumn("_bucket", pmod(F.hash("_hash"), buckets))
    candidates = hashed.filter(
        _in_buckets(differing_buckets := _find_differing_buckets(hashed))
    )
    if len(
        differing_buckets
    ) > MAX_DIFFERING_BUCKET_FRACTION * buckets and not is_small(combined):
        candidates = _filter_unbalanced_hashes(
            candidates, _row_hash(combined.drop("_sign"), seed=1)
        )
    counts = (
        count_if(col("_sign") == sign).alias(name)
        for name, sign in (("old_count", 1), ("new_count", -1))
    )
    return (
        candidates.groupBy(*columns)
        .agg(*counts)
        .filter(col("old_count") != col("new_count"))
    )


def changes_by_key(old: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the changes for each key that differs, as ``change``, ``column_name``, ``old_value`` and ``new_value``.

    A key with one removed and one added row is "changed", with a row per differing column and its values as strings.
    Any other key gets one row with a null column name: "added" if rows were only added, "removed" if only removed,
    and otherwise "ambiguous", since multiple rows cannot be paired. Null is a valid key. Beyond ``table_diff``, this
    shuffles only the differences, after partial aggregation by key.
    """
    value_cols = [name for name in old.columns if name not in key]
    count_delta = col("new_count") - col("old_count")
    row_struct = struct(*map(_quoted_column, old.columns))
    grouped = table_diff(old, new).groupBy(*map(_quoted_column, key))
    key_diffs = grouped.agg(
        F.sum(greatest(-count_delta, lit(0))).alias("_lost"),
        F.sum(greatest(count_delta, lit(0))).alias("_gained"),
        F.max(when(count_delta < 0, row_struct)).alias("_old"),
        F.max(when(count_delta > 0, row_struct)).alias("_new"),
    )
    is_update = (col("_lost") == 1) & (col("_gained") == 1)
    change_types = [
        (is_update, "changed"),
        (col("_lost") == 0, "added"),
        (col("_gained") == 0, "removed"),
    ]
    column_changes = array(*map(_column_change, value_cols)).cast(
        f"array<{COLUMN_CHANGE_SCHEMA}>"
    )
    exploded = inline_outer(when(is_update, array_compact(column_changes)))
    return key_diffs.select(
        *map(_quoted_column, key),
        first_match(change_types, "ambiguous").alias("change"),
        exploded,
    )


def _column_change(name: str) -> Column:
    before = col("_old")[name]
    after = col("_new")[name]
    return when(
        ~before.eqNullSafe(after),
        struct(lit(name), before, after).cast(COLUMN_CHANGE_SCHEMA),
    )


def _filter_unbalanced_hashes(candidates: DataFrame, second_hash: Column) -> DataFrame:
    """Narrow the candidates to hashes whose counts differ between the tables, if those can be broadcast.

    A second hash is needed because, in a very large diff, a removed and an added row could collide and cancel out.
    """
    net_counts = candidates.groupBy("_hash", second_hash).agg(
        F.sum("_sign").alias("balance")
    )
    unbalanced = materialize(net_counts.filter(col("balance") != 0).select("_hash"))
    return (
        candidates.join(broadcast(unbalanced), "_hash", "left_semi")
        if is_small(unbalanced)
        else candidates
    )


def _find_differing_buckets(hashed: DataFrame) -> list[int]:
    chunks = (
        shiftright("_hash", i * HASH_CHUNK_BITS).bitwiseAND((1 << HASH_CHUNK_BITS) - 1)
        for i in range(3)
    )
    deltas = (F.abs(F.sum(col("_sign") * term)) for term in (1, *chunks))
    checksum_diffs = hashed.groupBy("_bucket").agg(greatest(*deltas).alias("imbalance"))
    return [
        bucket
        for (bucket,) in checksum_diffs.filter(col("imbalance") > 0)
        .select("_bucket")
        .collect()
    ]


def _in_buckets(buckets: list[int]) -> Column:
    return (
        expr(f"_bucket IN ({', '.join(map(str, buckets))})") if buckets else lit(False)
    )


def _row_hash(df: DataFrame, seed: int = 0) -> Column:
    """Hash each row, flagging nulls and serializing nested values, as Spark's hash ignores nulls and array boundaries."""
    hash_inputs = [lit(seed)]
    for field in df.schema:
        value = _quoted_column(field.name)
        is_atomic = isinstance(field.dataType, AtomicType)
        hash_inputs += (
            [value, value.isNull()]
            if is_atomic
            else [value.cast("string"), to_json(array(value))]
        )
    return xxhash64(*hash_inputs)


def _quoted_column(name: str) -> Column:
    return col("`" + name.replace("`", "``") + "`")
