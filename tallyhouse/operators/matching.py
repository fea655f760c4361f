"""Semi joins and anti joins for filtering rows against another table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, isnotnull, lit

from tallyhouse.functions.columns import ColumnOrName, as_names
from tallyhouse.operators.lookup import skew_join


def semi_join(
    entities: DataFrame, facts: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Return each entity that has a matching fact once. Fact keys are deduplicated before the shuffle."""
    join_keys = as_names(on)
    return entities.join(facts.select(*join_keys).distinct(), join_keys, "left_semi")


def without_match(
    entities: DataFrame, facts: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Return entities with no matching fact, using SQL ``NOT EXISTS`` semantics: null keys never match."""
    join_keys = as_names(on)
    return entities.join(facts.select(*join_keys).distinct(), join_keys, "left_anti")


def not_in(
    df: DataFrame, column: str, values: DataFrame, *, spread_by: ColumnOrName
) -> DataFrame:
    """Return rows whose ``column`` is not in ``values``, using SQL ``NOT IN`` null semantics.

    ``values`` must have one column. If it is empty, all rows are kept; if it contains a null, none are;
    otherwise rows with a null ``column`` are dropped. Spark's native ``NOT IN`` broadcasts the values
    regardless of size, so this handles nulls with a single-row aggregate and then uses a regular anti join.
    """
    values = values.toDF(column)
    total_count, non_null_count = values.agg(count("*"), count(column)).first()
    if total_count == 0:
        return df
    if non_null_count < total_count:
        return df.filter(lit(False))
    unmatched_df = skew_join(
        df.filter(isnotnull(column)),
        values.distinct(),
        column,
        "left_anti",
        spread_by=spread_by,
    )
    return unmatched_df.select(*df.columns)
