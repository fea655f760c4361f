"""Approximate reports that accept a small, bounded error to avoid shuffling the fact tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.functions.periods import month_of
from tallyhouse.operators.sketches import (
    approx_distinct_per_period,
    find_heavy_hitters,
    approx_percentiles_per_group,
)
from tallyhouse.plans.reports.facts import non_cancelled_orders
from tallyhouse.sources.files import read_table
from tallyhouse.sources.schemas import feed

PERCENTILES = (50, 90, 99)

# A seller or product is a heavy hitter if it appears on at least one in this many order lines.
HEAVY_HITTER_ONE_IN = 200


def approx_monthly_visitors(spark: SparkSession, source: str) -> DataFrame:
    """Estimate distinct signed-in visitors per month, per year and overall."""
    return approx_distinct_per_period(
        read_table(spark, source, feed.WEB_SESSIONS),
        "started_at",
        "customer_id",
        "visitors",
    )


def approx_order_value_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value for each month."""
    orders = non_cancelled_orders(read_table(spark, source, feed.WEB_ORDERS))
    amounts = orders.select(
        month_of("ordered_at").alias("month_start"), col("total_amount").alias("amount")
    )
    quantiles = approx_percentiles_per_group(
        amounts, "month_start", "amount", PERCENTILES
    )
    return quantiles.select(
        "month_start", "percentile", col("row_count").alias("order_count"), "amount"
    )


def approx_dominant_sellers_products(spark: SparkSession, source: str) -> DataFrame:
    """Find the sellers and products that account for at least 0.5% of all order lines."""
    lines = read_table(spark, source, feed.ORDER_ITEMS)
    heavy_hitters = find_heavy_hitters(
        lines, {"seller": "seller_id", "product": "product_id"}, HEAVY_HITTER_ONE_IN
    )
    return heavy_hitters.withColumnsRenamed(
        {"row_count": "line_count", "total_rows": "total_lines"}
    )
