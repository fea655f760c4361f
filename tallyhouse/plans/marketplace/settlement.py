"""Order settlement: correct order lines, roll their totals up to the order headers and waive shipping fees."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, when

from tallyhouse import labels
from tallyhouse.functions.arithmetic import percent_of
from tallyhouse.functions.columns import first_match
from tallyhouse.functions.draws import KeyedRandom
from tallyhouse.operators.audit import find_header_mismatches, assert_no_findings
from tallyhouse.operators.compare import aggregate_with_zero_fill
from tallyhouse.operators.lookup import skew_join
from tallyhouse.operators.merge import update_where
from tallyhouse.plans.marketplace.catalog import (
    BOOKS_ROOT,
    ELECTRONICS_ROOT,
    with_category_path,
)
from tallyhouse.sources.files import read_table, read_tables
from tallyhouse.sources.filing import co_bucket_tables
from tallyhouse.sources.schemas import feed
from tallyhouse.sources.scratch import materialize, scratch_scope
from tallyhouse.sources.sizes import is_small, materialize_for_size_stats
from tallyhouse.sources.table import optional, required
from tallyhouse.sources.warehouse import Warehouse

FREE_SHIPPING_THRESHOLD = 50_000
MIX_SHIFT_YEAR = 2025
DISCOUNTED_PERCENT = 30

AMOUNT_COLUMNS = ("items_amount", "discount_amount", "shipping_fee", "total_amount")

# A mistyped quantity can overflow a 32-bit amount, so settled tables store amounts as bigint.
SETTLED_ORDERS = feed.WEB_ORDERS.widened("bigint", *AMOUNT_COLUMNS)
SETTLED_LINES = feed.ORDER_ITEMS.widened("bigint", "quantity", "item_discount")


def line_gross_amount() -> Column:
    """Return the line amount before discount."""
    return col("unit_price").cast("bigint") * col("quantity")


def line_revenue() -> Column:
    """Return the line amount after discount."""
    return line_gross_amount() - col("item_discount")


def line_aggregates() -> dict[str, Column]:
    """Return per-order line aggregates. The count covers all lines; the sums exclude cancellations but not returns."""
    is_charged = col("item_status") != labels.CANCELLED
    return {
        "line_count": count("*"),
        "line_gross": F.sum(when(is_charged, line_gross_amount()).otherwise(0)),
        "line_discount": F.sum(when(is_charged, col("item_discount")).otherwise(0)),
    }


def priced_catalog(
    products: DataFrame, categories: DataFrame, *columns: str
) -> DataFrame:
    """Build the product lookup for line corrections: ``list_price``, ``root_id`` and any extra ``columns``."""
    return with_category_path(products, categories).select(
        "product_id", "list_price", "root_id", *columns
    )


def order_years(orders: DataFrame) -> DataFrame:
    """Build the ``order_id`` to ``order_year`` lookup for line corrections."""
    return orders.select("order_id", F.year("ordered_at").alias("order_year"))


def enrich_lines(
    lines: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    year: int = MIX_SHIFT_YEAR,
) -> DataFrame:
    """Add ``list_price`` and ``root_id`` to all lines, and ``order_year`` to those eligible for adjustment in ``year``.

    The columns are null if the product or order is unmatched. Full rows are shuffled at most once: unless a lookup can
    be broadcast, only line keys are joined to products, and only electronics and book line keys are joined to orders.
    """
    start, end = (
        lit(date(bound_year, 1, 1)).cast("timestamp_ntz")
        for bound_year in (year, year + 1)
    )
    orders_in_year = order_years(
        orders.filter((col("ordered_at") >= start) & (col("ordered_at") < end))
    )
    catalog = materialize_for_size_stats(priced_catalog(products, categories))
    if is_small(catalog) or is_small(orders_in_year):
        enriched = skew_join(
            lines, catalog, "product_id", "left", spread_by="order_item_id"
        )
        return skew_join(
            enriched,
            orders_in_year,
            "order_id",
            "left",
            spread_by="order_item_id",
            origin=lines,
        )

    line_keys = lines.select("order_item_id", "order_id", "product_id")
    enriched = materialize(
        skew_join(line_keys, catalog, "product_id", spread_by="order_item_id").drop(
            "product_id"
        )
    )
    eligible = enriched.filter(
        col("root_id").isin(ELECTRONICS_ROOT, BOOKS_ROOT)
    ).select("order_item_id", "order_id")
    line_years = skew_join(
        eligible, orders_in_year, "order_id", spread_by="order_item_id"
    ).drop("order_id")
    return lines.join(enriched.drop("order_id"), "order_item_id", "left").join(
        line_years, "order_item_id", "left"
    )


def reprice_lines(lines: DataFrame) -> DataFrame:
    """Reprice lines at 70 to 100% of ``list_price``. If it is null, keep the price and set ``matched`` to false."""
    flagged = lines.withColumn("matched", isnotnull("list_price"))
    price = percent_of(
        "list_price", KeyedRandom("order_item_id").number("oirealp", 70, 31)
    ).cast("int")
    return update_where(flagged, col("matched"), {"unit_price": price})


def discount_lines(lines: DataFrame, percent: int = DISCOUNTED_PERCENT) -> DataFrame:
    """Apply a 5 to 20% discount to a deterministic ``percent`` sample of the lines, flagged as ``chosen``."""
    rng = KeyedRandom("order_item_id")
    flagged = lines.withColumn("chosen", rng.chance("oidiscflag", percent))
    discount = percent_of(line_gross_amount(), rng.number("oidisc", 5, 16)).cast(
        "bigint"
    )
    return update_where(flagged, col("chosen"), {"item_discount": discount})


def adjust_quantities(lines: DataFrame, year: int = MIX_SHIFT_YEAR) -> DataFrame:
    """For orders placed in ``year``, add 1 to 3 units to electronics lines and set 70% of book lines to one unit."""
    rng = KeyedRandom("order_item_id")
    root_id = col("root_id")
    quantity = col("quantity")
    rules = [
        (root_id == ELECTRONICS_ROOT, quantity + rng.number("rise", 1, 3)),
        ((root_id == BOOKS_ROOT) & rng.chance("fall", 70), 1),
    ]
    return update_where(
        lines, col("order_year") == year, {"quantity": first_match(rules, quantity)}
    )


def correct_lines(lines: DataFrame) -> DataFrame:
    """Reprice and discount enriched lines, then adjust their quantities. Discounts use the unadjusted quantity."""
    return adjust_quantities(discount_lines(reprice_lines(lines)))


def with_line_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Add the ``line_aggregates`` columns to every order, filled with 0 for orders without lines."""
    return aggregate_with_zero_fill(orders, lines, "order_id", **line_aggregates())


def total_from_lines() -> Column:
    """Return the expected order total, computed from the ``line_aggregates`` columns and the shipping fee."""
    return col("line_gross") - col("line_discount") + col("shipping_fee")


def update_order_totals(orders: DataFrame) -> DataFrame:
    """Overwrite order amounts from the ``line_aggregates`` columns. Orders without lines keep their amounts."""
    amounts = {
        "items_amount": col("line_gross"),
        "discount_amount": col("line_discount"),
        "total_amount": total_from_lines(),
    }
    return update_where(orders, col("line_count") > 0, amounts).drop(
        "line_gross", "line_discount"
    )


def waive_shipping(
    orders: DataFrame, threshold: int = FREE_SHIPPING_THRESHOLD
) -> DataFrame:
    """Waive the shipping fee on orders whose net subtotal is at least ``threshold``, and flag them as ``waived``."""
    subtotal = col("items_amount").cast("bigint") - col("discount_amount")
    flagged = orders.withColumn(
        "waived", (subtotal >= threshold) & (col("shipping_fee") > 0)
    )
    return update_where(
        flagged, col("waived"), {"shipping_fee": 0, "total_amount": subtotal}
    )


def reconcile_orders(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Recompute order totals from their lines, then waive shipping based on the new totals."""
    return waive_shipping(update_order_totals(with_line_totals(orders, lines)))


def order_mismatches(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return orders whose stored amounts differ from their line totals, which are 0 for orders without lines."""
    with_totals = with_line_totals(orders, lines).withColumn(
        "line_total", total_from_lines()
    )
    return find_header_mismatches(
        with_totals, "items_amount", "discount_amount", "total_amount"
    )


def reprice_order_items(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the order lines repriced from the catalog. Lines with no matching product keep their price."""
    lines, products = read_tables(spark, source, feed.ORDER_ITEMS, feed.PRODUCTS)
    prices = products.select("product_id", "list_price")
    repriced = reprice_lines(
        skew_join(lines, prices, "product_id", "left", spread_by="order_item_id")
    )
    written = Warehouse(spark, target).replace(
        SETTLED_LINES.extended(required("matched", "boolean")), repriced
    )
    return written.select("order_item_id", "product_id", "matched", "unit_price")


def discount_order_items(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the order lines with a new discount on a deterministic 30% sample."""
    discounted = discount_lines(read_table(spark, source, feed.ORDER_ITEMS))
    written = Warehouse(spark, target).replace(
        SETTLED_LINES.extended(required("chosen", "boolean")), discounted
    )
    return written.select("order_item_id", "chosen", "item_discount")


def adjust_quantity_by_category(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the order lines with 2025 quantities increased for electronics and reduced for books."""
    lines, *parents = read_tables(
        spark, source, feed.ORDER_ITEMS, feed.WEB_ORDERS, feed.PRODUCTS, feed.CATEGORIES
    )
    adjusted = adjust_quantities(
        enrich_lines(lines, *parents).withColumn("old_quantity", col("quantity"))
    )
    table = SETTLED_LINES.extended(
        optional("root_id", "bigint"), required("old_quantity", "int")
    )
    written = Warehouse(spark, target).replace(table, adjusted)
    return written.select("order_item_id", "root_id", "old_quantity", "quantity")


def reconcile_web_orders(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the orders with totals recomputed from their lines and free shipping applied."""
    reconciled = reconcile_orders(
        *read_tables(spark, source, feed.WEB_ORDERS, feed.ORDER_ITEMS)
    )
    written = Warehouse(spark, target).replace(
        SETTLED_ORDERS.extended(required("waived", "boolean")), reconciled
    )
    return written.select(
        "order_id", *(col(name).cast("bigint") for name in AMOUNT_COLUMNS), "waived"
    )


def marketplace_order_settlement(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Correct all order lines, settle the orders and publish both tables once the reconciliation audit passes.

    Corrections always start from the feed, so rerunning an interrupted job is idempotent. Both tables are
    bucketed by ``order_id``, so neither is shuffled by the line aggregation, this audit or later audits.
    """
    lines, orders, products, categories = read_tables(
        spark, source, feed.ORDER_ITEMS, feed.WEB_ORDERS, feed.PRODUCTS, feed.CATEGORIES
    )
    with scratch_scope(), Warehouse(spark, target).run() as run:
        order_table, line_table = co_bucket_tables(
            [SETTLED_ORDERS, SETTLED_LINES], "order_id", lines
        )
        corrected = run.replace(
            line_table, correct_lines(enrich_lines(lines, orders, products, categories))
        )
        settled = run.replace(order_table, reconcile_orders(orders, corrected))
        mismatches = order_mismatches(settled, corrected).filter(col("line_count") > 0)
        assert_no_findings(mismatches, "orders differ from their lines")
    return run.written[order_table].select("order_id", *AMOUNT_COLUMNS)
