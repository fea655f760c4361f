"""Revenue reports by month and by category."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when, year

from tallyhouse.functions.arithmetic import ratio
from tallyhouse.operators.hierarchy import subtree_totals
from tallyhouse.operators.trends import mix_shift, seasonality
from tallyhouse.plans.marketplace.catalog import product_roots
from tallyhouse.plans.reports.facts import (
    sold_order_lines,
    sold_receipt_lines,
    non_cancelled_orders,
    non_cancelled_sales,
)
from tallyhouse.plans.retail.settlement import MONEY_TOTAL_TYPE
from tallyhouse.sources.files import read_tables
from tallyhouse.sources.schemas import feed

CATEGORY_INPUTS = (feed.ORDER_ITEMS, feed.WEB_ORDERS, feed.PRODUCTS, feed.CATEGORIES)


def _units_and_revenue(df: DataFrame, units_column: str, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.sum(units_column).alias("units"), F.sum("revenue").alias("revenue")
    )


def revenue_mix_by_year(
    lines: DataFrame, orders: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Compute yearly units, revenue, share and share change per root category. A null root forms its own group."""
    sold_lines = sold_order_lines(lines, orders, year("ordered_at").alias("order_year"))
    by_product = _units_and_revenue(sold_lines, "quantity", "product_id", "order_year")
    with_root = by_product.join(
        product_roots(products, categories), "product_id", "left"
    )
    by_year_and_root = _units_and_revenue(with_root, "units", "order_year", "root_id")
    return mix_shift(
        by_year_and_root,
        "order_year",
        "root_id",
        "revenue",
        previous=col("order_year") - 1,
    )


def revenue_by_subtree(
    lines: DataFrame, orders: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Roll up units and revenue over each category's subtree. ``own_revenue`` excludes descendant categories."""
    by_product = _units_and_revenue(
        sold_order_lines(lines, orders), "quantity", "product_id"
    )
    with_category = by_product.join(
        products.select("product_id", "category_id"), "product_id"
    )
    by_category = _units_and_revenue(with_category, "units", "category_id")
    totals = subtree_totals(
        categories, "category_id", "parent_id", by_category, ["units", "revenue"]
    )
    return totals.select("category_id", "name", "units", "revenue", "own_revenue")


def margin_by(
    sold_lines: DataFrame, products: DataFrame, group_column: str
) -> DataFrame:
    """Compute gross margin by the products' ``group_column``, from lines with ``quantity`` and ``revenue``.

    A cost of 0 means the cost is missing, which overstates the margin; ``uncosted_lines`` counts the affected lines.
    """
    by_product = sold_lines.groupBy("product_id").agg(
        F.sum("revenue").alias("revenue"),
        F.sum("quantity").alias("units"),
        count("*").alias("lines"),
    )
    with_cost = by_product.join(
        products.select("product_id", group_column, "cost"), "product_id"
    )
    by_group = with_cost.groupBy(group_column).agg(
        F.sum("revenue").alias("revenue"),
        F.sum(col("units") * col("cost")).alias("goods_cost"),
        F.sum(when(col("cost") == 0, col("lines")).otherwise(0)).alias(
            "uncosted_lines"
        ),
    )
    margin = col("revenue") - col("goods_cost")
    return by_group.withColumns(
        {"margin": margin, "margin_rate": ratio(margin, "revenue")}
    )


def margin_by_category(
    lines: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute marketplace margin by each product's directly assigned category."""
    return margin_by(sold_order_lines(lines, orders), products, "category_id")


def margin_by_department(
    lines: DataFrame, sales: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute store margin per department category."""
    margins = margin_by(sold_receipt_lines(lines, sales), products, "dept_category")
    return margins.withColumns(
        {
            name: col(name).cast(MONEY_TOTAL_TYPE)
            for name in ("revenue", "goods_cost", "margin")
        }
    )


def monthly_seasonality(spark: SparkSession, source: str) -> DataFrame:
    """Report monthly store and marketplace revenue relative to each year's monthly mean."""

    def compute_seasonality(
        label: str, facts: DataFrame, timestamp_column: str, amount_column: str
    ) -> DataFrame:
        revenue = F.sum(amount_column).cast(MONEY_TOTAL_TYPE)
        monthly = seasonality(
            facts, timestamp_column, "revenue", transactions=count("*"), revenue=revenue
        )
        return monthly.select(lit(label).alias("source"), "*")

    sales, orders = read_tables(spark, source, feed.STORE_SALES, feed.WEB_ORDERS)
    store = compute_seasonality(
        "store", non_cancelled_sales(sales), "sold_at", "net_amount"
    )
    return store.unionByName(
        compute_seasonality(
            "web", non_cancelled_orders(orders), "ordered_at", "total_amount"
        )
    )


def category_mix_shift(spark: SparkSession, source: str) -> DataFrame:
    """Report the year-over-year change in each root category's share of marketplace revenue."""
    return revenue_mix_by_year(*read_tables(spark, source, *CATEGORY_INPUTS))


def category_tree_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Report units and revenue at every node of the category tree, including all its descendants."""
    return revenue_by_subtree(*read_tables(spark, source, *CATEGORY_INPUTS))


def category_margin(spark: SparkSession, source: str) -> DataFrame:
    """Report revenue, cost of goods, margin and margin rate per marketplace category."""
    return margin_by_category(
        *read_tables(spark, source, feed.ORDER_ITEMS, feed.WEB_ORDERS, feed.PRODUCTS)
    )


def store_category_margin(spark: SparkSession, source: str) -> DataFrame:
    """Report revenue, cost of goods, margin and margin rate per store department category."""
    return margin_by_department(
        *read_tables(
            spark, source, feed.SALE_ITEMS, feed.STORE_SALES, feed.STORE_PRODUCTS
        )
    )
