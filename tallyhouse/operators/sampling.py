"""Deterministic sampling and masking based on each row's key.

Unlike ``DataFrame.sample``, these select the same rows regardless of file layout or the other rows present,
so samples are reproducible and consistent across related tables.
"""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from tallyhouse.functions.columns import map_label
from tallyhouse.functions.draws import KeyedRandom

PER_MILLE = 1000


def keyed_sample(
    df: DataFrame, key_col: str, salt: str, rate: int | Column, num_buckets: int = 100
) -> DataFrame:
    """Sample a ``rate / num_buckets`` fraction of rows by key, adding each row's assigned ``bucket``."""
    bucketed_df = df.withColumn(
        "bucket", KeyedRandom(key_col).bucket(salt, num_buckets).cast("int")
    )
    return bucketed_df.filter(col("bucket") < rate)


def stratified_sample(
    df: DataFrame,
    key_col: str,
    salt: str,
    stratum_col: str,
    rates: Mapping[Any, int],
    default_rate: int,
    keep: Column | None = None,
) -> DataFrame:
    """Keep all rows matching ``keep`` and sample the rest by stratum, adding ``bucket`` and ``rate`` columns.

    ``rates`` maps each stratum to its sampling rate per thousand. Unlisted and null strata use ``default_rate``.
    """
    rate = map_label(stratum_col, rates, default_rate)
    if keep is not None:
        rate = when(keep, PER_MILLE).otherwise(rate)
    return keyed_sample(df, key_col, salt, rate, PER_MILLE).withColumn("rate", rate)


def mask_fraction(
    df: DataFrame, column: str, key_col: str, salt: str, percent: int
) -> DataFrame:
    """Set ``column`` to null on ``percent`` of the rows, and flag those as ``masked``."""
    flagged_df = df.withColumn("masked", KeyedRandom(key_col).chance(salt, percent))
    return flagged_df.withColumn(column, when(~col("masked"), col(column)))
