"""Build the full marketplace dataset. The output is deterministic for a given size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tallyhouse import labels
from tallyhouse.operators.compare import aggregate_with_zero_fill
from tallyhouse.plans.audits.datasets import audited_run
from tallyhouse.plans.marketplace.catalog import write_catalog
from tallyhouse.plans.marketplace.customers import addresses, coupons, customers
from tallyhouse.plans.marketplace.fulfilment import write_fulfilment
from tallyhouse.plans.marketplace.orders import (
    generate_order_headers,
    generate_order_lines,
)
from tallyhouse.plans.marketplace.settlement import (
    AMOUNT_COLUMNS,
    correct_lines,
    order_years,
    priced_catalog,
    reconcile_orders,
)
from tallyhouse.plans.marketplace.size import MarketplaceSize
from tallyhouse.plans.marketplace.traffic import cart_lines, carts, sessions
from tallyhouse.session import run_concurrently
from tallyhouse.sources.files import count_rows
from tallyhouse.sources.schemas import feed, marketplace
from tallyhouse.sources.scratch import materialize, scratch_scope
from tallyhouse.sources.warehouse import Run, Warehouse


def build_marketplace(warehouse: Warehouse, size: MarketplaceSize) -> None:
    """Write all sixteen tables and audit their keys, rules and referential integrity before publishing."""
    if min(size.customers, size.products) < 1:
        raise ValueError("a marketplace needs at least one customer and one product")
    spark = warehouse.spark
    with scratch_scope(), audited_run(warehouse) as run:
        run_concurrently(
            spark,
            lambda: _write_catalog_and_dependents(run, size),
            lambda: run.replace(
                marketplace.SESSIONS, sessions(spark, size.sessions, size.customers)
            ),
            lambda: run.replace(
                marketplace.CUSTOMERS, customers(spark, size.customers)
            ),
            lambda: run.replace(
                marketplace.ADDRESSES, addresses(spark, size.customers)
            ),
            lambda: run.replace(marketplace.COUPONS, coupons(spark)),
        )


def _write_catalog_and_dependents(run: Run, size: MarketplaceSize) -> None:
    """Write the catalog and all of its downstream tables."""
    products, categories = write_catalog(run, size)

    def write_orders() -> None:
        # Headers are cheaper to recompute than to materialize, so write them only after reconciliation.
        headers = generate_order_headers(run.spark, size.orders, size.customers)
        catalog = materialize(priced_catalog(products, categories, "seller_id"))
        lines = run.replace(
            marketplace.ORDER_ITEMS,
            correct_lines(generate_order_lines(order_years(headers), catalog)),
        )
        orders = run.replace(marketplace.ORDERS, reconcile_orders(headers, lines))
        write_fulfilment(run, lines, orders, products, categories)

    def write_carts() -> None:
        carts_df = run.replace(marketplace.CARTS, carts(run.spark, size))
        run.replace(marketplace.CART_ITEMS, cart_lines(carts_df, products))

    run_concurrently(run.spark, write_orders, write_carts)


def marketplace_dataset_build(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build a marketplace sized to match the feed and return each order's amounts and child row counts."""
    order_count, shopper_count, product_count = count_rows(
        spark, source, feed.WEB_ORDERS, feed.SHOPPERS, feed.PRODUCTS
    )
    warehouse = Warehouse(spark, target)
    build_marketplace(
        warehouse,
        MarketplaceSize(order_count, max(1, shopper_count), max(1, product_count)),
    )

    child_tables = {
        "line_count": marketplace.ORDER_ITEMS,
        "payment_count": marketplace.PAYMENTS,
        "shipment_count": marketplace.SHIPMENTS,
    }
    summary = warehouse.read(marketplace.ORDERS)
    for name, table in child_tables.items():
        summary = aggregate_with_zero_fill(
            summary, warehouse.read(table), "order_id", **{name: count("*")}
        )
    is_cancelled = (col("order_status") == labels.CANCELLED).alias("cancelled")
    return summary.select(
        "order_id",
        is_cancelled,
        *child_tables,
        *(col(name).cast("bigint") for name in AMOUNT_COLUMNS)
    )
