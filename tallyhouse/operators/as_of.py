"""As-of (point-in-time) join that avoids a Cartesian product within each join key."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, isnotnull, struct, when

from tallyhouse.operators.lookup import salt_for_duplicates
from tallyhouse.operators.merge import union_all
from tallyhouse.operators.numbering import forward_fill


def as_of_join(
    df: DataFrame, history: DataFrame, on: str, time_col: str, history_time_col: str
) -> DataFrame:
    """Add the non-key columns of the key's latest history row at or before each row's time, or nulls if none exists.

    Timestamp ties resolve to the greatest history row in column order. A null key or time never matches. Both tables
    are unioned, sorted and split into even partitions, so even a single key and timestamp can span many tasks.
    """
    history_struct = struct(
        on, history_time_col, *history.drop(on, history_time_col).columns
    ).alias("_latest")
    right_df = history.dropna(subset=[on, history_time_col]).select(
        on, col(history_time_col).alias("_at"), history_struct
    )
    left_df = df.select(on, col(time_col).alias("_at"), struct("*").alias("_row"))
    # Cast to string to support column types that Spark cannot hash.
    timeline = union_all([right_df, left_df]).withColumn(
        "_spread", salt_for_duplicates(col("_row").cast("string"))
    )
    filled = forward_fill(
        timeline, [on, "_at", asc_nulls_last("_latest"), "_spread"], "_latest"
    )
    latest_for_key = when(col("_latest")[on] == col(on), col("_latest").dropFields(on))
    return (
        filled.filter(isnotnull("_row"))
        .withColumn("_latest", latest_for_key)
        .select("_row.*", "_latest.*")
    )
