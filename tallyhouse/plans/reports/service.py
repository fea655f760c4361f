"""Post-order service reports: delivery times, their effect on ratings, and returns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_overlap,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    when,
    zip_with,
)

from tallyhouse import labels
from tallyhouse.functions.arithmetic import ratio
from tallyhouse.functions.columns import coalesce_zero
from tallyhouse.plans.marketplace.catalog import product_roots
from tallyhouse.plans.marketplace.fulfilment import LOW_RATING, SLOW_DELIVERY_DAYS
from tallyhouse.sources.files import read_table, read_tables
from tallyhouse.sources.schemas import feed

ACCEPTED_RETURN_STATUSES = (labels.COMPLETED, labels.RECEIVED)


def with_accepted_returns(lines: DataFrame) -> DataFrame:
    """Add a ``returned`` flag and the total ``refund``, based on each feed line's accepted ``return_requests``."""
    statuses = col("return_requests.status")
    amounts = col("return_requests.refund_amount")
    is_returned = coalesce(
        arrays_overlap(statuses, lit(list(ACCEPTED_RETURN_STATUSES))), lit(False)
    )
    refunds = zip_with(
        statuses,
        amounts,
        lambda status, amount: when(status.isin(*ACCEPTED_RETURN_STATUSES), amount),
    )
    total_refund = aggregate(
        refunds, lit(0).cast("bigint"), lambda acc, amount: acc + coalesce_zero(amount)
    )
    return lines.withColumns(
        {
            "returned": is_returned,
            "refund": when(is_returned, total_refund).otherwise(0),
        }
    )


def delay_by_route(shipments: DataFrame) -> DataFrame:
    """Compute the mean delay and share of slow deliveries by carrier and region, for delivered shipments only."""
    delivered = shipments.filter(
        (col("status") == labels.DELIVERED) & isnotnull("delay_days")
    )
    shipment_count = count("*")
    return delivered.groupBy("carrier", "region").agg(
        shipment_count.alias("shipments"),
        ratio(F.sum("delay_days"), shipment_count).alias("mean_delay"),
        ratio(count_if(col("delay_days") >= SLOW_DELIVERY_DAYS), shipment_count).alias(
            "slow_share"
        ),
    )


def rating_by_delay(reviews: DataFrame, shipments: DataFrame) -> DataFrame:
    """Compute the mean rating and low-rating share per delay, including null delays, joining on ``order_id``."""
    by_order = (
        reviews.filter(isnotnull("rating"))
        .groupBy("order_id")
        .agg(
            count("*").alias("reviews"),
            F.sum("rating").alias("stars"),
            count_if(col("rating") <= LOW_RATING).alias("low"),
        )
    )
    with_delay = by_order.join(
        shipments.select("order_id", "delay_days"), "order_id", "left"
    )
    review_count = F.sum("reviews")
    return with_delay.groupBy("delay_days").agg(
        review_count.alias("reviews"),
        ratio(F.sum("stars"), review_count).alias("mean_rating"),
        ratio(F.sum("low"), review_count).alias("low_share"),
    )


def returns_by_root_category(
    lines: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Compute the share of ``returned`` lines and the total ``refund`` per root category."""
    by_product = lines.groupBy("product_id").agg(
        count("*").alias("lines"),
        count_if("returned").alias("returned"),
        F.sum("refund").alias("refunds"),
    )
    with_root_category = by_product.join(
        product_roots(products, categories), "product_id", "left"
    )
    return with_root_category.groupBy("root_id").agg(
        F.sum("lines").alias("line_count"),
        F.sum("returned").alias("returned_lines"),
        ratio(F.sum("returned"), F.sum("lines")).alias("return_rate"),
        F.sum("refunds").alias("refund_amount"),
    )


def delivery_delay(spark: SparkSession, source: str) -> DataFrame:
    """Report the mean delivery time and share of slow deliveries by carrier and region."""
    return delay_by_route(
        read_table(spark, source, feed.WEB_ORDERS).select("shipment.*")
    )


def delay_versus_rating(spark: SparkSession, source: str) -> DataFrame:
    """Report review ratings by delivery delay."""
    lines, orders = read_tables(spark, source, feed.ORDER_ITEMS, feed.WEB_ORDERS)
    return rating_by_delay(
        lines.select("order_id", "review.rating"),
        orders.select("order_id", "shipment.delay_days"),
    )


def return_rate_by_category(spark: SparkSession, source: str) -> DataFrame:
    """Report the order line return rate and total refunds by root category."""
    lines, products, categories = read_tables(
        spark, source, feed.ORDER_ITEMS, feed.PRODUCTS, feed.CATEGORIES
    )
    return returns_by_root_category(with_accepted_returns(lines), products, categories)
