"""Exact arithmetic on money and means. Floating point is used only to report ratios, never for comparisons."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, nullif, pmod, try_divide
from pyspark.sql.types import DataType, DecimalType, DoubleType, FloatType

from tallyhouse.functions.columns import ColumnOrName, as_column


def percent_of(amount: ColumnOrName, percent: Column | int) -> Column:
    """Return an integer percentage of an amount, rounded to the nearest won with ties away from zero."""
    return F.round(as_column(amount) * (lit(percent).cast("int") * Decimal("0.01")))


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is 0."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def mean_floor(total: Column, count: Column, value_type: DataType) -> Column:
    """Return the largest value of ``value_type`` that does not exceed ``total / count``.

    A value exceeds the unrounded mean if and only if it exceeds this floor. High-precision arithmetic therefore
    runs once per mean, and rows are compared in their native type, which allows Parquet data skipping.
    """
    if isinstance(value_type, (DoubleType, FloatType)):
        return try_divide(total, count)
    step = Decimal(1).scaleb(
        -value_type.scale if isinstance(value_type, DecimalType) else 0
    )
    count = nullif(count, lit(0))
    return ((total - pmod(total, count * step)) / count).cast(value_type)


def mean_ceiling(total: Column, count: Column, value_type: DataType) -> Column:
    """Return the smallest value of ``value_type`` that is at least ``total / count``."""
    return -mean_floor(-total, count, value_type)


def mean_exceeds(
    total: Column, count: Column, other_total: Column, other_count: Column
) -> Column:
    """Check whether ``total / count`` is strictly greater than ``other_total / other_count``, without dividing."""
    return total * other_count.cast("decimal(19,0)") > other_total * count.cast(
        "decimal(19,0)"
    )


def precise_mean(total: ColumnOrName, count: ColumnOrName) -> Column:
    """Return the mean of integers to 19 decimal places, for ranking means that a double cannot distinguish."""
    return as_column(total).cast("decimal(19,0)") / as_column(count).cast(
        "decimal(19,0)"
    )
