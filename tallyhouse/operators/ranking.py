"""Top-k selections that keep ties."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    count,
    desc,
    sort_array,
)

from tallyhouse.functions.columns import ColumnOrName, as_column
from tallyhouse.operators.lookup import skew_join
from tallyhouse.sources.scratch import materialize


def top_groups(groups: DataFrame, measure: ColumnOrName, k: int = 1) -> DataFrame:
    """Return the top ``k`` groups by ``measure``, keeping ties and excluding nulls. Expects one row per group."""
    groups = materialize(groups)
    measure = as_column(measure)
    top_k_df = groups.select(measure.alias("measure")).orderBy(desc("measure")).limit(k)
    return groups.filter(measure >= top_k_df.agg(F.min("measure")).scalar())


def most_frequent(
    entities: DataFrame, facts: DataFrame, on: str, count_as: str
) -> DataFrame:
    """Return the entities with the highest nonzero fact count, along with that count. Orphan facts are ignored."""
    counts = (
        facts.groupBy(on)
        .agg(count("*").alias(count_as))
        .join(entities, on, "left_semi")
    )
    return entities.join(top_groups(counts, count_as), on)


def first_per_group(
    df: DataFrame, group_col: str, order_by: ColumnOrName, k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group.

    Spark also applies the limit per partition before the shuffle, so large groups are not shuffled in full.
    """
    row_number = F.row_number().over(Window.partitionBy(group_col).orderBy(order_by))
    return (
        df.withColumn("_position", row_number)
        .filter(col("_position") <= k)
        .drop("_position")
    )


def top_per_group(
    df: DataFrame, group_col: str, measure_col: str, k: int, *, spread_by: str
) -> DataFrame:
    """Return the top ``k`` rows of each group, keeping ties, with their 1-based rank as ``place``.

    The number of ties is unbounded, so this avoids a rank window. It collects each group's top ``k`` values
    first, then ranks each row by the first position of its value in that array.
    """
    df = materialize(df)
    top_k_df = first_per_group(
        df.select(group_col, measure_col), group_col, desc(measure_col), k
    )
    top_values = top_k_df.groupBy(group_col).agg(
        sort_array(collect_list(measure_col), asc=False).alias("_podium")
    )
    joined_df = skew_join(df, top_values, group_col, spread_by=spread_by)
    rank = array_position("_podium", col(measure_col)).cast("int")
    return joined_df.select(*df.columns, rank.alias("place")).filter(col("place") > 0)
