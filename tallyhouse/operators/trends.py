"""Seasonality, mix shift and Pareto analysis of totals over time, categories and entities."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    inline_outer,
    lag,
    map_from_entries,
    struct,
    try_element_at,
    when,
    year,
)

from tallyhouse.functions.arithmetic import ratio
from tallyhouse.functions.columns import coalesce_zero
from tallyhouse.functions.periods import month_of
from tallyhouse.operators.numbering import with_running_total
from tallyhouse.sources.scratch import materialize


def seasonality(
    facts: DataFrame, timestamp_col: str, index_measure: str, **measures: Column
) -> DataFrame:
    """Aggregate ``measures`` by ``month_start`` and add a ``season_index`` for ``index_measure``.

    The index is the monthly value divided by that year's monthly mean, excluding months with no facts.
    """
    by_month = facts.groupBy(month_of(timestamp_col).alias("month_start"))
    monthly_totals = by_month.agg(
        *(measure.alias(name) for name, measure in measures.items())
    )
    year_window = Window.partitionBy(year("month_start"))
    monthly_mean = ratio(
        F.sum(index_measure).over(year_window), count("*").over(year_window)
    )
    return monthly_totals.withColumn("season_index", ratio(index_measure, monthly_mean))


def mix_shift(
    df: DataFrame,
    period_col: str,
    category_col: str,
    measure_col: str,
    previous: Column,
) -> DataFrame:
    """Compute each category's ``share`` of ``measure_col`` per period and its period-over-period ``share_change``.

    ``df`` has one row per observed period and category pair; its other columns are totals. Categories missing
    from a period are zero-filled, since dropping to zero is also a shift. ``previous`` derives the preceding
    period from ``period_col``; the change is null if that period is not in the input.
    """
    total_cols = [name for name in df.columns if name not in (period_col, category_col)]
    df = materialize(df)
    # The number of calendar periods is bounded, so they fit in one array and a category's history fits in one task.
    period_totals = df.groupBy(period_col).agg(F.sum(measure_col).alias("_whole"))
    all_periods = period_totals.agg(collect_list(struct(period_col, "_whole"))).scalar()
    history_map = map_from_entries(
        collect_list(struct(period_col, struct(*total_cols)))
    )
    history_df = (
        df.groupBy(category_col)
        .agg(history_map.alias("_history"))
        .withColumn("_calendar", all_periods)
    )
    period_values = try_element_at("_history", col(period_col))
    dense_df = history_df.select(
        category_col, "_history", inline_outer("_calendar")
    ).select(
        period_col,
        category_col,
        *(coalesce_zero(period_values[name]).alias(name) for name in total_cols),
        ratio(coalesce_zero(period_values[measure_col]), "_whole").alias("share"),
    )
    window = Window.partitionBy(category_col).orderBy(period_col)
    previous_share = when(
        lag(period_col).over(window) == previous, lag("share").over(window)
    )
    return dense_df.withColumn("share_change", col("share") - previous_share)


def pareto_curve(totals: DataFrame, entity_col: str, measure_col: str) -> DataFrame:
    """Compute the Pareto curve from one row per entity, ordered by ``measure_col`` descending, then by id.

    Adds ``place``, ``cumulative_<measure_col>``, its ``cumulative_share`` of the grand total, and
    ``entity_share``, the cumulative fraction of entities.
    """
    cumulative_col = f"cumulative_{measure_col}"
    curve_df = with_running_total(
        totals,
        [desc(measure_col), entity_col],
        measure_col,
        place_as="place",
        total_as=cumulative_col,
    )
    grand_totals = curve_df.agg(
        struct(F.sum(measure_col).alias("total"), count("*").alias("entities"))
    ).scalar()
    return curve_df.withColumns(
        {
            "cumulative_share": ratio(cumulative_col, grand_totals["total"]),
            "entity_share": ratio("place", grand_totals["entities"]),
        }
    )
