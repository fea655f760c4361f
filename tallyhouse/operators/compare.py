"""Compare rows and groups with a mean. Comparisons are strict; means are unrounded and ignore nulls.

Global aggregates use a scalar subquery and group aggregates use a join. Window functions are avoided because
they would shuffle an entire table or group into a single task.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, unix_date
from pyspark.sql.types import DataType, DateType, IntegerType

from tallyhouse.functions.arithmetic import (
    mean_ceiling,
    mean_exceeds,
    mean_floor,
    ratio,
)
from tallyhouse.functions.columns import as_names, coalesce_zero
from tallyhouse.operators.lookup import skew_join
from tallyhouse.sources.scratch import materialize


def exceeds_mean_of(population: DataFrame, value_col: str) -> Column:
    """Return whether ``value_col`` is above that column's mean in ``population``, or null if the mean is undefined."""
    value, value_type = _to_numeric(population, value_col)
    return (
        value
        > population.agg(mean_floor(F.sum(value), F.count(value), value_type)).scalar()
    )


def above_average(df: DataFrame, value_col: str) -> DataFrame:
    """Return the rows whose ``value_col`` is above the mean of all rows."""
    return df.filter(exceeds_mean_of(df, value_col))


def aggregate_with_zero_fill(
    dimension: DataFrame, facts: DataFrame, on: str | Sequence[str], **measures: Column
) -> DataFrame:
    """Left join aggregated facts to ``dimension``, filling missing measures with 0. Unmatched facts are ignored."""
    keys = as_names(on)
    totals = facts.groupBy(*keys).agg(
        *(measure.alias(name) for name, measure in measures.items())
    )
    return dimension.join(totals, keys, "left").withColumns(
        {name: coalesce_zero(name) for name in measures}
    )


def groups_above_average(groups: DataFrame, total_col: str, mean_as: str) -> DataFrame:
    """Given one row per group, return those whose ``total_col`` is above the mean across groups, with that mean."""
    groups = materialize(groups)
    mean = groups.agg(ratio(F.sum(total_col), F.count(total_col))).scalar()
    return above_average(groups, total_col).withColumn(mean_as, mean)


def groups_above_overall_mean(
    groups: DataFrame, total: str, count: str, population: DataFrame
) -> DataFrame:
    """Return the groups whose mean, ``total / count``, is above the mean of all underlying rows (``overall_mean``).

    ``population`` must have the same two columns and count every underlying row once. Pass ``groups`` itself
    unless a row can belong to several groups or to none.
    """
    overall = population.agg(
        struct(F.sum(total).alias("total"), F.sum(count).alias("count"))
    ).scalar()
    is_above_mean = mean_exceeds(
        col(total), col(count), overall["total"], overall["count"]
    )
    return groups.filter(is_above_mean).withColumn(
        "overall_mean", ratio(overall["total"], overall["count"])
    )


def filter_by_group_mean(
    df: DataFrame,
    group_col: str,
    value_col: str,
    direction: str,
    *,
    mean_as: str,
    spread_by: str
) -> DataFrame:
    """Return the rows "above" or "below" their group's mean, according to ``direction``, with that mean.

    ``value_col`` is a numeric or date column; the mean of dates is in fractional days since the Unix epoch. Rows with
    a null group key are excluded.
    """
    if direction not in ("above", "below"):
        raise ValueError('side must be "above" or "below"')
    value, value_type = _to_numeric(df, value_col)
    total, count = F.sum(value), F.count(value)
    bound_fn = mean_floor if direction == "above" else mean_ceiling
    means = df.groupBy(group_col).agg(
        bound_fn(total, count, value_type).alias("_bound"),
        ratio(total, count).alias(mean_as),
    )
    joined = skew_join(df, materialize(means), group_col, spread_by=spread_by)
    condition = value > col("_bound") if direction == "above" else value < col("_bound")
    return joined.filter(condition).select(*df.columns, mean_as)


def with_shares(groups: DataFrame, shares: Mapping[str, str]) -> DataFrame:
    """Add each row's share of the column total for every {output column: input column}; null if the total is 0."""
    totals = groups.agg(
        struct(*(F.sum(column).alias(name) for name, column in shares.items()))
    ).scalar()
    return groups.withColumns(
        {name: ratio(column, totals[name]) for name, column in shares.items()}
    )


def _to_numeric(df: DataFrame, column: str) -> tuple[Column, DataType]:
    column_type = df.schema[column].dataType
    if isinstance(column_type, DateType):
        return unix_date(column), IntegerType()
    return col(column), column_type
