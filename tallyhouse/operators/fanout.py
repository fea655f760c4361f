"""Explode each row into child rows without a shuffle or join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit, sequence, when

from tallyhouse.functions.columns import ColumnOrName, as_column
from tallyhouse.functions.draws import KeyedRandom


def fan_out(df: DataFrame, count: ColumnOrName) -> DataFrame:
    """Repeat each row ``count`` times with a 0-based ``slot``. Rows whose count is null or below 1 are dropped."""
    count = as_column(count).cast("int")
    return df.withColumn("slot", explode(when(count > 0, sequence(lit(0), count - 1))))


def fan_out_slots(
    df: DataFrame, key: str, salt: str, percentages: Sequence[int]
) -> DataFrame:
    """Repeat each row once for every 1-based ``slot`` sampled for its key.

    The n-th value of ``percentages`` is the percentage of keys that get slot n. Each slot is sampled independently
    with the salt ``<salt><n>``, so a row's slots may have gaps.
    """
    rng = KeyedRandom(key)
    slots = [
        (
            lit(slot)
            if percent >= 100
            else when(rng.chance(f"{salt}{slot}", percent), slot)
        )
        for slot, percent in enumerate(percentages, 1)
    ]
    return df.withColumn("slot", explode(array(*slots))).filter(col("slot").isNotNull())
