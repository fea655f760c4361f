"""Seller reports: revenue concentration and service quality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, when

from tallyhouse import labels
from tallyhouse.functions.arithmetic import ratio
from tallyhouse.operators.compare import exceeds_mean_of
from tallyhouse.operators.ranking import top_per_group
from tallyhouse.operators.trends import pareto_curve
from tallyhouse.plans.marketplace.fulfilment import SLOW_DELIVERY_DAYS
from tallyhouse.plans.reports.facts import sold_order_lines
from tallyhouse.plans.reports.service import with_accepted_returns
from tallyhouse.sources.files import read_table, read_tables
from tallyhouse.sources.schemas import feed
from tallyhouse.sources.scratch import materialize

TOP_PRODUCTS = 3


def pareto_of_sellers(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Rank sellers by descending revenue, with the cumulative share of revenue and of sellers at each rank."""
    revenues = (
        sold_order_lines(lines, orders)
        .groupBy("seller_id")
        .agg(F.sum("revenue").alias("revenue"))
    )
    return pareto_curve(revenues, "seller_id", "revenue").withColumnRenamed(
        "entity_share", "seller_share"
    )


def build_scorecards(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate sold lines per seller: distinct customers, revenue, return rate, mean rating and slow delivery share.

    ``lines`` must have ``returned`` and ``rating``; ``orders`` must have ``delivery_days``, null until delivered.
    """
    is_slow = (col("delivery_days") >= SLOW_DELIVERY_DAYS).alias("slow")
    scorecards = materialize(
        sold_order_lines(lines, orders, "customer_id", is_slow)
        .groupBy("seller_id")
        .agg(
            count("*").alias("line_count"),
            count_distinct("customer_id").alias("customers"),
            F.sum("revenue").alias("revenue"),
            ratio(count_if("returned"), count("*")).alias("return_rate"),
            ratio(F.sum("rating"), count("rating")).alias("mean_rating"),
            ratio(count_if("slow"), count("slow")).alias("slow_share"),
        )
    )
    return scorecards.withColumn(
        "above_average", exceeds_mean_of(scorecards, "revenue")
    )


def seller_concentration(spark: SparkSession, source: str) -> DataFrame:
    """Report revenue concentration across marketplace sellers as a Pareto curve."""
    return pareto_of_sellers(
        *read_tables(spark, source, feed.ORDER_ITEMS, feed.WEB_ORDERS)
    )


def seller_scorecard(spark: SparkSession, source: str) -> DataFrame:
    """Build one scorecard per seller: revenue, distinct customers, returns, ratings and slow deliveries."""
    lines, orders = read_tables(spark, source, feed.ORDER_ITEMS, feed.WEB_ORDERS)
    delivery_days = when(
        col("shipment.status") == labels.DELIVERED, col("shipment.delay_days")
    )
    enriched_lines = with_accepted_returns(lines).withColumn(
        "rating", col("review.rating")
    )
    return build_scorecards(
        enriched_lines, orders.withColumn("delivery_days", delivery_days)
    )


def top_products_per_seller(spark: SparkSession, source: str) -> DataFrame:
    """Report each seller's top three products by non-cancelled line count, including ties."""
    lines = read_table(spark, source, feed.ORDER_ITEMS).filter(
        col("item_status") != labels.CANCELLED
    )
    counts = lines.groupBy("seller_id", "product_id").agg(
        count("*").alias("line_count")
    )
    return top_per_group(
        counts, "seller_id", "line_count", TOP_PRODUCTS, spread_by="product_id"
    )
