"""Consistency checks across related records. A rule is not violated if the record it depends on is missing."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    size,
    when,
)

from tallyhouse import labels
from tallyhouse.functions.columns import coalesce_zero
from tallyhouse.operators.lookup import skew_join
from tallyhouse.operators.merge import union_all
from tallyhouse.plans.marketplace.settlement import line_revenue
from tallyhouse.sources.files import read_tables
from tallyhouse.sources.schemas import feed
from tallyhouse.sources.table import Table

LEAF_DEPTH = 3


def catalog_contradictions(categories: DataFrame, products: DataFrame) -> DataFrame:
    """Find categories whose depth is inconsistent with their parent's, and products in non-leaf categories."""
    depths = categories.select("category_id", "depth")
    nodes = skew_join(
        categories,
        depths.toDF("parent_id", "parent_depth"),
        "parent_id",
        "left",
        spread_by="category_id",
    )
    expected_depth = when(isnull("parent_id"), 1).otherwise(
        col("parent_depth").cast("int") + 1
    )
    products_with_depth = skew_join(
        products, depths, "category_id", spread_by="product_id"
    )
    product_violations = _find_violations(
        feed.PRODUCTS, products_with_depth, category_level=col("depth") != LEAF_DEPTH
    )
    return _find_violations(
        feed.CATEGORIES, nodes, depth=col("depth") != expected_depth
    ).union(product_violations)


def order_contradictions(orders: DataFrame) -> DataFrame:
    """Find orders that are both shipped and cancelled or neither, and coupons on cancelled or undiscounted orders."""
    is_cancelled = col("order_status") == labels.CANCELLED
    has_invalid_coupon = isnotnull("redemption") & (
        is_cancelled | (col("discount_amount") <= 0)
    )
    return _find_violations(
        feed.WEB_ORDERS,
        orders,
        shipment=isnotnull("shipment") == is_cancelled,
        coupon=has_invalid_coupon,
    )


def line_contradictions(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Find lines with the wrong seller, a status inconsistent with their review or requests, or an excess refund."""
    status = col("item_status")
    requests = col("return_requests")
    refunds = array_compact(
        F.filter(requests, lambda request: request["status"] == labels.COMPLETED)[
            "refund_amount"
        ]
    )
    total_refunded = aggregate(
        refunds, lit(0).cast("bigint"), lambda acc, amount: acc + amount
    )
    line_rules = {
        "review": isnotnull("review") & (status != labels.NORMAL),
        "request": status.isin(labels.CANCELLED, labels.RETURNED)
        & (coalesce_zero(size(array_compact(requests))) < 1),
        "refund": (size(refunds) > 0) & (total_refunded > line_revenue()),
    }
    sellers = products.select("product_id", col("seller_id").alias("listed_seller"))
    lines_with_seller = skew_join(
        lines.withColumns(line_rules),
        sellers,
        "product_id",
        "left",
        spread_by="order_item_id",
    )
    rules = {name: col(name) for name in line_rules}
    return _find_violations(
        feed.ORDER_ITEMS,
        lines_with_seller,
        seller=col("seller_id") != col("listed_seller"),
        **rules
    )


def receipt_contradictions(
    products: DataFrame, sales: DataFrame, lines: DataFrame
) -> DataFrame:
    """Find sales in stores where their tenant has no products, and receipt lines for another tenant's product."""
    tenant_stores = products.select("tenant_id", "store_id").distinct()
    unmatched_sales = skew_join(
        sales, tenant_stores, tenant_stores.columns, "left_anti", spread_by="sale_id"
    )
    wrong_store_sales = skew_join(
        unmatched_sales,
        tenant_stores,
        "tenant_id",
        "left_semi",
        spread_by="sale_id",
        origin=sales,
    )

    owners = products.select("product_id", col("tenant_id").alias("owner_id"))
    lines_with_tenant = skew_join(
        lines, sales.select("sale_id", "tenant_id"), "sale_id", spread_by="sale_item_id"
    )
    lines_with_owner = skew_join(
        lines_with_tenant, owners, "product_id", spread_by="sale_item_id", origin=lines
    )
    tenant_violations = _find_violations(
        feed.SALE_ITEMS, lines_with_owner, tenant=col("tenant_id") != col("owner_id")
    )
    return _find_violations(feed.STORE_SALES, wrong_store_sales, store=lit(True)).union(
        tenant_violations
    )


def _find_violations(table: Table, df: DataFrame, **rules: Column) -> DataFrame:
    violated_rules = array_compact(
        array(*(when(condition, name) for name, condition in rules.items()))
    )
    return df.select(lit(table.name), explode(violated_rules), *table.key).toDF(
        "table_name", "rule", "row_id"
    )


# Maps each audit to its input tables.
AUDITS = {
    catalog_contradictions: (feed.CATEGORIES, feed.PRODUCTS),
    order_contradictions: (feed.WEB_ORDERS,),
    line_contradictions: (feed.ORDER_ITEMS, feed.PRODUCTS),
    receipt_contradictions: (feed.STORE_PRODUCTS, feed.STORE_SALES, feed.SALE_ITEMS),
}


def audit_related_records(spark: SparkSession, source: str) -> DataFrame:
    """Run all consistency checks and return the table, rule and row id of each violation."""
    return union_all(
        audit(*read_tables(spark, source, *tables)) for audit, tables in AUDITS.items()
    )
