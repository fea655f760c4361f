"""Market basket analysis: products that are frequently bought together."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct

from tallyhouse.operators.baskets import count_frequent_pairs
from tallyhouse.plans.reports.facts import sold_order_lines
from tallyhouse.sources.files import read_tables
from tallyhouse.sources.schemas import feed
from tallyhouse.sources.scratch import materialize, materialize_steps


def product_affinities(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute support, confidence and lift for each product pair sold together in at least two orders.

    A basket is the set of distinct products on an order's non-cancelled lines; quantities are ignored.
    """

    def compute_affinities() -> DataFrame:
        sold_lines = sold_order_lines(lines, orders).select("order_id", "product_id")
        basket_items = materialize(sold_lines.distinct().toDF("basket", "item"))
        basket_count = basket_items.agg(count_distinct("basket")).scalar()
        pair_count = col("pair_orders")
        pairs = count_frequent_pairs(basket_items).toDF(
            "product_a", "product_b", "pair_orders", "orders_a", "orders_b"
        )
        return pairs.withColumns(
            {
                "support": pair_count / basket_count,
                "confidence_a_to_b": pair_count / col("orders_a"),
                "confidence_b_to_a": pair_count / col("orders_b"),
                "lift": pair_count.cast("double")
                * basket_count
                / (col("orders_a").cast("double") * col("orders_b")),
            }
        )

    return materialize_steps(compute_affinities, lines.sparkSession)


def products_bought_together(spark: SparkSession, source: str) -> DataFrame:
    """Report product pairs that are repeatedly ordered together, with support, confidence and lift."""
    return product_affinities(
        *read_tables(spark, source, feed.ORDER_ITEMS, feed.WEB_ORDERS)
    )
