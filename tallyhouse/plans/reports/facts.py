"""Shared filters for order, sale and line facts. Only cancellations are excluded; returns are still included."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse import labels
from tallyhouse.functions.columns import ColumnOrName
from tallyhouse.operators.lookup import skew_join
from tallyhouse.plans.marketplace.settlement import line_revenue
from tallyhouse.plans.retail.settlement import line_net_amount


def non_cancelled_orders(orders: DataFrame) -> DataFrame:
    return orders.filter(col("order_status") != labels.CANCELLED)


def non_cancelled_sales(sales: DataFrame) -> DataFrame:
    return sales.filter(col("sale_status") != labels.CANCELLED)


def sold_order_lines(
    lines: DataFrame, orders: DataFrame, *order_columns: ColumnOrName
) -> DataFrame:
    """Return the non-cancelled lines of non-cancelled orders, with ``revenue`` and the given order columns."""
    valid_lines = lines.filter(col("item_status") != labels.CANCELLED).withColumn(
        "revenue", line_revenue()
    )
    headers = non_cancelled_orders(orders).select("order_id", *order_columns)
    return skew_join(valid_lines, headers, "order_id", spread_by="order_item_id")


def sold_receipt_lines(
    lines: DataFrame, sales: DataFrame, *sale_columns: ColumnOrName
) -> DataFrame:
    """Return the lines of non-cancelled store sales, with ``revenue`` and the given sale columns."""
    headers = non_cancelled_sales(sales).select("sale_id", *sale_columns)
    return skew_join(
        lines.withColumn("revenue", line_net_amount()),
        headers,
        "sale_id",
        spread_by="sale_item_id",
    )
