"""Global row numbers, running totals and forward fills without a single-partition window.

Rows are range-partitioned, sorted and materialized. Spark samples the full sort key to choose partition
boundaries, so sparse ids or a skewed leading column do not unbalance the partitions. A row's global number
is its position within its partition plus the row count of all preceding partitions. Only one summary row
per partition is collected to the driver.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    get,
    isnotnull,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from tallyhouse.functions.columns import ColumnOrName, coalesce_zero
from tallyhouse.sources.scratch import materialize

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
MAX_ROWS_PER_TASK = 1 << 33


def assign_dense_ids(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Assign consecutive ids starting at 1. ``order_by`` must uniquely identify each row."""
    sorted_df = _range_partition_and_sort(df, order_by)
    partition_counts = sorted_df.groupBy("_slice").count().collect()
    return sorted_df.select(
        *df.columns,
        (_partition_offset(partition_counts, "count") + col("_position")).alias(
            output_col
        ),
    )


def with_running_total(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    value_col: str,
    *,
    place_as: str,
    total_as: str
) -> DataFrame:
    """Add a 1-based row number and a running total of ``value_col``. ``order_by`` must uniquely identify each row."""
    sorted_df = _range_partition_and_sort(df, order_by)
    total = F.sum(coalesce_zero(value_col))
    partition_stats = (
        sorted_df.groupBy("_slice")
        .agg(count("*").alias("count"), total.alias("total"))
        .collect()
    )
    window = (
        Window.partitionBy("_slice")
        .orderBy("_position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return sorted_df.select(
        *df.columns,
        (_partition_offset(partition_stats, "count") + col("_position")).alias(
            place_as
        ),
        (_partition_offset(partition_stats, "total") + total.over(window)).alias(
            total_as
        ),
    )


def forward_fill(
    df: DataFrame, order_by: Sequence[ColumnOrName], value_col: str
) -> DataFrame:
    """Fill nulls in ``value_col`` with the last preceding non-null value. Ties are ordered arbitrarily."""
    sorted_df = _range_partition_and_sort(df, order_by)
    last_non_null = max_by(
        value_col, when(isnotnull(value_col), col("_position"))
    ).alias("_inherited")
    last_values = materialize(
        sorted_df.groupBy(col("_slice").alias("_giver")).agg(last_non_null)
    )
    has_value = dict(last_values.select("_giver", isnotnull("_inherited")).collect())
    num_partitions = max(has_value, default=0) + 1
    source_partitions = list(
        accumulate(
            (i if has_value.get(i) else -1 for i in range(num_partitions)),
            max,
            initial=-1,
        )
    )

    window = (
        Window.partitionBy("_slice")
        .orderBy("_position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    filled_df = sorted_df.repartitionById(num_partitions, "_slice").withColumn(
        value_col, last(value_col, ignorenulls=True).over(window)
    )
    joined_df = filled_df.withColumn(
        "_giver", get(lit(source_partitions), "_slice")
    ).join(broadcast(last_values), "_giver", "left")
    return joined_df.withColumn(value_col, coalesce(value_col, "_inherited")).select(
        *df.columns
    )


def with_positions(df: DataFrame, key_col: str) -> tuple[DataFrame, int]:
    """Add a 0-based ``position`` ordered by a unique integer key, and return the result with its row count.

    If the keys are contiguous, positions are derived from them directly to avoid a sort.
    """
    row_count, min_key, max_key = df.agg(
        count("*"), F.min(key_col), F.max(key_col)
    ).first()
    if row_count == 0 or max_key - min_key + 1 == row_count:
        return df.withColumn("position", col(key_col) - (min_key or 0)), row_count
    return (
        assign_dense_ids(df, [key_col], "position").withColumn(
            "position", col("position") - 1
        ),
        row_count,
    )


def _range_partition_and_sort(
    df: DataFrame, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    # Materialize to pin the partition boundaries, which could otherwise change between evaluations.
    position = monotonically_increasing_id() % MAX_ROWS_PER_TASK + 1
    sorted_df = df.orderBy(*order_by)
    return materialize(
        sorted_df.withColumns({"_slice": spark_partition_id(), "_position": position})
    )


def _partition_offset(partition_stats: list[Row], stat_col: str) -> Column:
    """Return the sum of ``stat_col`` over all partitions preceding the current row's partition."""
    partition_totals = {row["_slice"]: row[stat_col] for row in partition_stats}
    preceding_totals = (
        partition_totals.get(i, 0) for i in range(max(partition_totals, default=0))
    )
    return get(lit(list(accumulate(preceding_totals, initial=0))), "_slice")
