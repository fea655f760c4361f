"""Unions, updates and upserts for immutable tables. Each returns a new DataFrame for the caller to write."""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct, when


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def update_where(
    df: DataFrame, condition: Column, assignments: Mapping[str, Column | int]
) -> DataFrame:
    """Apply a SQL-style ``UPDATE ... WHERE`` and return all rows. Assignments use the pre-update values."""
    return df.withColumns(
        {
            name: when(condition, value).otherwise(col(name))
            for name, value in assignments.items()
        }
    )


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, comparing ``version_cols`` in order.

    Uses an aggregate so that keys with many rows are partially aggregated before the shuffle.
    """
    other_cols = [name for name in df.columns if name not in (*key_cols, *version_cols)]
    latest_df = df.groupBy(*key_cols).agg(
        F.max(struct(*version_cols, *other_cols)).alias("_latest")
    )
    return latest_df.select(*key_cols, "_latest.*").select(*df.columns)


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return rows whose key is in ``keys_df`` (null-safe). ``df`` is not shuffled if ``keys_df`` is small."""
    return _join_keys(df, keys_df, key_cols, "left_semi")


def exclude_keys(
    df: DataFrame, keys_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return rows whose key is not in ``keys_df``; the complement of ``filter_by_keys``."""
    return _join_keys(df, keys_df, key_cols, "left_anti")


def filter_new_or_updated(
    batch_df: DataFrame,
    existing_df: DataFrame,
    key_cols: Sequence[str],
    version_cols: Sequence[str],
) -> DataFrame:
    """Return batch rows with a new key or a higher version than the existing row. Expects one batch row per key."""
    joined_df = batch_df.join(
        existing_df.select(*key_cols, struct(*version_cols).alias("_held")),
        list(key_cols),
        "left",
    )
    return joined_df.filter(
        isnull("_held") | (struct(*version_cols) > col("_held"))
    ).select(*batch_df.columns)


def merge_increments(
    existing_df: DataFrame, increments: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Add the non-key columns of ``increments`` to the existing totals per key. Null keys are grouped too."""
    sum_exprs = (
        F.sum(name).alias(name) for name in increments.columns if name not in key_cols
    )
    return (
        increments.unionByName(existing_df.select(*increments.columns))
        .groupBy(*key_cols)
        .agg(*sum_exprs)
    )


def _join_keys(
    df: DataFrame, keys_df: DataFrame, key_cols: Sequence[str], how: str
) -> DataFrame:
    aliased_keys = keys_df.select(
        *(col(name).alias(f"_wanted_{name}") for name in key_cols)
    )
    return df.join(
        aliased_keys,
        [col(name).eqNullSafe(col(f"_wanted_{name}")) for name in key_cols],
        how,
    )
