"""Approximate aggregations that use fixed-size sketches to avoid shuffling the whole table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    map_from_arrays,
    percentile_approx,
    struct,
    trunc,
    when,
)

from tallyhouse.functions.columns import map_label
from tallyhouse.functions.periods import month_of

# 2^14 HyperLogLog registers give a standard error of 0.8%.
REGISTER_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def approx_distinct_per_period(
    df: DataFrame, timestamp_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Estimate distinct counts per ``grain`` ("month", "year" or "all") and ``period_start``.

    The input is scanned once to build monthly HyperLogLog sketches, which are merged for the coarser grains.
    """
    monthly_sketches = (
        df.dropna(subset=[timestamp_col, value_col])
        .groupBy(month_of(timestamp_col).alias("month"))
        .agg(hll_sketch_agg(value_col, REGISTER_BITS).alias("sketch"))
    )
    period_sketches = (
        monthly_sketches.withColumn("year", trunc("month", "year"))
        .rollup("year", "month")
        .agg(hll_union_agg("sketch").alias("sketch"), grouping_id().alias("rolled_up"))
    )
    # Union each sketch with itself: an unmerged sketch's estimate depends on input order, a merged one's does not.
    estimate = hll_sketch_estimate(hll_union("sketch", "sketch"))
    return period_sketches.select(
        map_label("rolled_up", {0: "month", 1: "year"}, "all").alias("grain"),
        coalesce("month", "year").alias("period_start"),
        estimate.alias(output_col),
    )


def approx_percentiles_per_group(
    df: DataFrame, group_col: str, value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return one row per group and ``percentile``, with its approximate value and the exact ``row_count``."""
    fractions = [percentile / 100 for percentile in percentiles]
    group_stats = df.groupBy(group_col).agg(
        count("*").alias("row_count"),
        percentile_approx(value_col, fractions, QUANTILE_ACCURACY).alias("_found"),
    )
    percentile_map = map_from_arrays(lit(list(percentiles)), "_found")
    return group_stats.select(
        group_col, "row_count", explode(percentile_map).alias("percentile", value_col)
    )


def find_heavy_hitters(
    df: DataFrame, id_cols: Mapping[str, str], inverse_support: int
) -> DataFrame:
    """Find ids that occur in at least ``1 / inverse_support`` of the rows, for each {kind: id column} entry.

    Returns ``kind``, ``entity_id``, ``row_count`` and ``total_rows``. The first pass finds candidates with a fixed
    number of counters per column and has no false negatives; the second counts only those candidates exactly.
    """
    frequent_items = df.stat.freqItems(
        list(id_cols.values()), support=0.5 / inverse_support
    ).first()
    entries = [
        struct(
            lit(kind).alias("kind"),
            when(col(column).isin(candidates), col(column)).alias("entity_id"),
        )
        for (kind, column), candidates in zip(id_cols.items(), frequent_items)
    ]
    counts = df.select(inline(array(*entries))).groupBy("kind", "entity_id")
    counts = counts.agg(count("*").alias("row_count"))
    counts_with_total = counts.withColumn(
        "total_rows", F.sum("row_count").over(Window.partitionBy("kind"))
    )
    return counts_with_total.filter(
        isnotnull("entity_id")
        & (col("row_count") * inverse_support >= col("total_rows"))
    )
