"""The order line mart: lines denormalized with order, customer, product and root category, partitioned by month."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tallyhouse import labels
from tallyhouse.functions.periods import month_of
from tallyhouse.operators.audit import AuditError
from tallyhouse.operators.compare import above_average
from tallyhouse.operators.lookup import skew_join
from tallyhouse.plans.marketplace.catalog import with_category_path
from tallyhouse.plans.marketplace.settlement import line_revenue
from tallyhouse.plans.reports.facts import non_cancelled_orders
from tallyhouse.plans.reports.service import with_accepted_returns
from tallyhouse.session import run_concurrently
from tallyhouse.sources.files import read_table, read_tables
from tallyhouse.sources.schemas import feed
from tallyhouse.sources.scratch import materialize, scratch_scope
from tallyhouse.sources.table import Table, optional, required
from tallyhouse.sources.warehouse import Warehouse

ORDER_LINE_MART = Table(
    "order_line_mart",
    required("order_item_id", "bigint"),
    required("order_month", "date"),
    required("order_id", "bigint"),
    required("order_status", "string"),
    required("customer_id", "bigint"),
    optional("grade", "string"),
    optional("acq_source", "string"),
    required("product_id", "bigint"),
    required("seller_id", "bigint"),
    optional("category_id", "bigint"),
    optional("root_id", "bigint"),
    required("item_status", "string"),
    required("quantity", "int"),
    required("line_amount", "bigint"),
    optional("goods_cost", "bigint"),
    required("refund_amount", "bigint"),
    optional("rating", "int"),
    optional("delay_days", "int"),
    partition_by=["order_month"],
)

LINES_WITHOUT_ORDER = feed.ORDER_ITEMS.extended(name="lines_without_order")

SOURCES = (
    feed.ORDER_ITEMS,
    feed.WEB_ORDERS,
    feed.SHOPPERS,
    feed.PRODUCTS,
    feed.CATEGORIES,
)


def build_mart_rows(
    lines: DataFrame,
    orders: DataFrame,
    shoppers: DataFrame,
    products: DataFrame,
    categories: DataFrame,
) -> DataFrame:
    """Denormalize the lines of ``orders``, of any status. An unmatched dimension leaves only its own columns null."""
    headers = orders.select(
        "order_id",
        month_of("ordered_at").alias("order_month"),
        "order_status",
        "customer_id",
        "shipment.delay_days",
    )
    customers = shoppers.select("customer_id", "grade", "acq_source")
    headers = skew_join(headers, customers, "customer_id", "left", spread_by="order_id")
    catalog = with_category_path(products, categories).select(
        "product_id", "category_id", "root_id", "cost"
    )
    measures = {
        "line_amount": line_revenue(),
        "refund_amount": col("refund"),
        "rating": col("review.rating"),
    }
    with_headers = skew_join(
        with_accepted_returns(lines).withColumns(measures),
        headers,
        "order_id",
        spread_by="order_item_id",
    )
    enriched = skew_join(
        with_headers,
        catalog,
        "product_id",
        "left",
        spread_by="order_item_id",
        origin=lines,
    )
    return ORDER_LINE_MART.project(
        enriched.withColumn("goods_cost", col("quantity").cast("bigint") * col("cost"))
    )


def build_mart(
    warehouse: Warehouse, source: str, months: Collection[date] | None = None
) -> None:
    """Write the mart, and write orphan lines (those with no matching order) to a separate table.

    If ``months`` is given (any date within each month), only those partitions of the existing mart are overwritten.
    Nothing is published unless the two tables' combined row count would match the source, so a partial rebuild
    that omits a month with new lines raises ``AuditError``.
    """
    lines, orders, *dimensions = read_tables(warehouse.spark, source, *SOURCES)
    with scratch_scope(), warehouse.run() as run:
        orphan_lines = skew_join(
            lines,
            orders.select("order_id"),
            "order_id",
            "left_anti",
            spread_by="order_item_id",
        )
        written_orphans = run.replace(LINES_WITHOUT_ORDER, orphan_lines)
        if months is None:
            _validate_line_counts(
                lines,
                written_orphans,
                run.replace(
                    ORDER_LINE_MART, build_mart_rows(lines, orders, *dimensions)
                ),
            )
            return
        month_starts = sorted({day.replace(day=1) for day in months})
        rebuilt = materialize(
            build_mart_rows(
                lines,
                orders.filter(month_of("ordered_at").isin(month_starts)),
                *dimensions,
            )
        )
        _validate_line_counts(
            lines,
            written_orphans,
            rebuilt,
            warehouse.read(ORDER_LINE_MART).filter(
                ~col("order_month").isin(month_starts)
            ),
        )
        warehouse.replace_partitions(ORDER_LINE_MART, rebuilt, month_starts)


def sales_in_peak_months(warehouse: Warehouse, orders: DataFrame) -> DataFrame:
    """Aggregate sales by root category for months with above-average order counts, reading only those partitions."""
    monthly_counts = materialize(
        non_cancelled_orders(orders)
        .groupBy(month_of("ordered_at").alias("month"))
        .count()
    )
    lines = warehouse.read_months(
        ORDER_LINE_MART, above_average(monthly_counts, "count").select("month")
    )
    sales = non_cancelled_orders(lines).filter(col("item_status") != labels.CANCELLED)
    return sales.groupBy("order_month", "root_id").agg(
        count("*").alias("line_count"),
        F.sum("line_amount").alias("revenue"),
        F.sum(col("line_amount") - col("goods_cost")).alias("margin"),
        F.sum("refund_amount").alias("refund_amount"),
    )


def _validate_line_counts(lines: DataFrame, *outputs: DataFrame) -> None:
    source_count, *output_counts = run_concurrently(
        lines.sparkSession, *(df.count for df in (lines, *outputs))
    )
    if sum(output_counts) != source_count:
        raise AuditError(
            f"the mart and the lines set aside would hold {sum(output_counts)} of {source_count} lines"
        )


def order_line_mart(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    months: Collection[date] | None = None,
) -> DataFrame:
    """Build the order line mart, or rebuild only the partitions for ``months``, and return the full table."""
    warehouse = Warehouse(spark, target)
    build_mart(warehouse, source, months)
    return warehouse.read(ORDER_LINE_MART)


def peak_month_sales(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Return revenue, margin and refunds by root category for peak months, building the mart if it is missing."""
    warehouse = Warehouse(spark, target)
    if not warehouse.exists(ORDER_LINE_MART):
        build_mart(warehouse, source)
    return sales_in_peak_months(warehouse, read_table(spark, source, feed.WEB_ORDERS))
