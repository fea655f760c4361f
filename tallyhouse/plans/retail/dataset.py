"""Build the full store chain dataset. The output is deterministic for a given size."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.audits.datasets import audited_run
from tallyhouse.plans.retail import catalog, geography, people
from tallyhouse.plans.retail.sales import (
    AMOUNTS,
    generate_sale_headers,
    generate_sale_lines,
    visits,
)
from tallyhouse.plans.retail.settlement import reconcile_sales, with_line_totals
from tallyhouse.plans.retail.size import RetailSize, get_size_from_feed
from tallyhouse.plans.retail.stock import generate_stock_snapshots
from tallyhouse.session import run_concurrently
from tallyhouse.sources.schemas import retail
from tallyhouse.sources.scratch import scratch_scope
from tallyhouse.sources.table import Table
from tallyhouse.sources.warehouse import Run, Warehouse

# Generators for the tables that depend only on the dataset size.
INDEPENDENT_TABLE_GENERATORS = {
    retail.VISITS: visits,
    retail.MEMBERS: people.members,
    retail.EMPLOYEES: people.employees,
    retail.REGIONS: lambda spark, _: geography.regions(spark),
    retail.DISTRICTS: geography.districts,
    retail.STORES: geography.stores,
    retail.FLOORS: geography.floors,
    retail.DEPARTMENTS: catalog.departments,
    retail.TENANTS: catalog.tenants,
    retail.PROMOTIONS: catalog.promotions,
}


def build_retail(warehouse: Warehouse, size: RetailSize) -> None:
    """Write all fourteen tables and audit their keys, rules and referential integrity before publishing them."""
    if (
        min(
            size.members,
            size.districts,
            size.stores,
            size.departments,
            size.tenants,
            size.employees,
        )
        < 1
    ):
        raise ValueError("only sales, products and promotions may number 0")
    with scratch_scope(), audited_run(warehouse) as run:
        independent_writes = (
            partial(_write_independent_table, run, size, table)
            for table in INDEPENDENT_TABLE_GENERATORS
        )
        run_concurrently(
            run.spark,
            partial(_write_products_and_dependents, run, size),
            *independent_writes
        )


def _write_independent_table(run: Run, size: RetailSize, table: Table) -> None:
    run.replace(table, INDEPENDENT_TABLE_GENERATORS[table](run.spark, size))


def _write_products_and_dependents(run: Run, size: RetailSize) -> None:
    """Write the products table and its downstream tables."""
    products = run.replace(retail.PRODUCTS, catalog.products(run.spark, size))

    def write_sales() -> None:
        # Headers are cheaper to recompute than to materialize, so they are written only after reconciliation.
        headers = generate_sale_headers(run.spark, size)
        lines = run.replace(retail.SALE_ITEMS, generate_sale_lines(headers, products))
        run.replace(retail.SALES, reconcile_sales(headers, lines))

    run_concurrently(
        run.spark,
        write_sales,
        lambda: run.replace(
            retail.INVENTORY_SNAPSHOTS, generate_stock_snapshots(products)
        ),
    )


def retail_dataset_build(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build a retail dataset matching the feed's sale and member counts; return each sale with its amounts."""
    warehouse = Warehouse(spark, target)
    build_retail(warehouse, get_size_from_feed(spark, source))
    sales = with_line_totals(
        warehouse.read(retail.SALES), warehouse.read(retail.SALE_ITEMS)
    )
    return sales.select(
        "sale_id", "tenant_id", "store_id", "sale_status", "line_count", *AMOUNTS
    )
