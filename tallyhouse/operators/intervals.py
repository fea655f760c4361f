"""Aggregate totals over date ranges using cumulative sums instead of a range join."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, isnotnull, lit, struct, when

from tallyhouse.functions.columns import coalesce_zero
from tallyhouse.operators.merge import union_all


def range_totals(
    entities: DataFrame,
    daily_totals: DataFrame,
    on: Sequence[str],
    day_col: str,
    ranges: Mapping[str, tuple[Column, Column]],
) -> DataFrame:
    """Return the distinct rows of ``entities`` with their group's total over each range as ``<measure>_<range>``.

    ``daily_totals`` has one row per group and day number (``day_col``); its other columns are the measures. Each
    range gives an entity's start and end day numbers, both inclusive. Its total is the group's cumulative sum on the
    end day minus that on the day before the start, so ranges may overlap or be open-ended at no extra cost.
    """
    measure_cols = [name for name in daily_totals.columns if name not in (*on, day_col)]
    boundaries = [
        struct(
            lit(name).alias("_range"),
            lit(sign).alias("_sign"),
            boundary_day.alias(day_col),
        )
        for name, (start, end) in ranges.items()
        for sign, boundary_day in ((1, end), (-1, start - 1))
    ]
    timeline_df = union_all(
        [entities.select("*", inline(array(*boundaries))), daily_totals]
    )
    window = Window.partitionBy(*on).orderBy(day_col)
    signed_df = timeline_df.withColumns(
        {name: F.sum(name).over(window) * col("_sign") for name in measure_cols}
    )
    total_exprs = (
        coalesce_zero(F.sum(when(col("_range") == name, col(measure)))).alias(
            f"{measure}_{name}"
        )
        for name in ranges
        for measure in measure_cols
    )
    return (
        signed_df.filter(isnotnull("_range"))
        .groupBy(*entities.columns)
        .agg(*total_exprs)
    )
