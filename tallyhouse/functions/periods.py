"""Calendar periods of local timestamps. Computed from dates, so results do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, make_date, month, trunc, when, year

from tallyhouse.functions.columns import ColumnOrName, as_column


def truncate_to_day(timestamp: ColumnOrName) -> Column:
    return as_column(timestamp).cast("date")


def month_of(timestamp: ColumnOrName) -> Column:
    """Return the first day of the month."""
    return trunc(truncate_to_day(timestamp), "month")


def truncate_to_half_year(timestamp: ColumnOrName) -> Column:
    """Return the first day of the half-year: January 1 or July 1."""
    return make_date(
        year(timestamp), when(month(timestamp) <= 6, 1).otherwise(7), lit(1)
    )


def calendar_months_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring days."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)
