"""Ledgers: co-bucketed header and line tables that can be reconciled without a shuffle.

Writing a ledger shuffles it once. In every later audit or settlement, each task aggregates one bucket of lines and
merge-joins it with the matching bucket of headers.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit

from tallyhouse.functions.periods import month_of
from tallyhouse.operators.diff import changes_by_key
from tallyhouse.operators.merge import union_all
from tallyhouse.plans.marketplace.settlement import (
    SETTLED_LINES,
    SETTLED_ORDERS,
    order_mismatches,
    reconcile_orders,
)
from tallyhouse.plans.retail.settlement import (
    MONEY_TOTAL_TYPE,
    SETTLED_SALES,
    reconcile_sales,
    sale_mismatches,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.files import read_tables
from tallyhouse.sources.filing import co_bucket_tables
from tallyhouse.sources.schemas import feed
from tallyhouse.sources.scratch import materialize, scratch_scope
from tallyhouse.sources.table import Table
from tallyhouse.sources.warehouse import Warehouse


class Ledger(NamedTuple):
    """Header and line tables, the header's ``time`` column, and the functions that compare and reconcile them."""

    headers: Table
    lines: Table
    time: str
    compare: Callable[[DataFrame, DataFrame], DataFrame]
    reconcile: Callable[[DataFrame, DataFrame], DataFrame]

    def file(self, warehouse: Warehouse, headers: DataFrame, lines: DataFrame) -> None:
        """Write both tables with their data unchanged, bucketed and sorted by the header key."""
        with scratch_scope(), warehouse.run() as run:
            tables = co_bucket_tables(
                [self.headers, self.lines], *self.headers.key, lines
            )
            run_concurrently(
                run.spark,
                *(
                    partial(run.replace, *entry)
                    for entry in zip(tables, (headers, lines))
                )
            )

    def mismatches(self, warehouse: Warehouse) -> DataFrame:
        """Return the stored headers whose amounts differ from their line totals."""
        return self.compare(warehouse.read(self.headers), warehouse.read(self.lines))

    def settle(self, warehouse: Warehouse) -> None:
        """Recompute the stored headers from the stored lines, for example after appending late-arriving lines."""
        header_table = warehouse.declared(self.headers.name)
        warehouse.replace(
            header_table,
            self.reconcile(warehouse.read(header_table), warehouse.read(self.lines)),
        )

    def preview(self, headers: DataFrame, lines: DataFrame) -> DataFrame:
        """Return each header value that settlement would change; see ``changes_by_key``."""
        reconciled_df = materialize(
            self.headers.project(self.reconcile(headers, lines))
        )
        return changes_by_key(
            self.headers.project(headers), reconciled_df, self.headers.key
        ).drop("change")

    def drift(self, warehouse: Warehouse) -> DataFrame:
        """Return the mismatch count and the overstated and understated amounts for each month with mismatches."""
        difference = col("stored_total") - col("line_total")
        by_month = self.mismatches(warehouse).groupBy(
            month_of(self.time).alias("month_start")
        )
        return by_month.agg(
            count("*").alias("headers"),
            F.sum(greatest(difference, lit(0)))
            .cast(MONEY_TOTAL_TYPE)
            .alias("overstated"),
            F.sum(greatest(-difference, lit(0)))
            .cast(MONEY_TOTAL_TYPE)
            .alias("understated"),
        )


LEDGERS = {
    "web": Ledger(
        SETTLED_ORDERS, SETTLED_LINES, "ordered_at", order_mismatches, reconcile_orders
    ),
    "store": Ledger(
        SETTLED_SALES, feed.SALE_ITEMS, "sold_at", sale_mismatches, reconcile_sales
    ),
}

FEED_TABLES = {
    "web": (feed.WEB_ORDERS, feed.ORDER_ITEMS),
    "store": (feed.STORE_SALES, feed.SALE_ITEMS),
}


def monthly_total_drift(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write orders and store sales as ledgers and return the monthly drift between header and line totals."""
    warehouse = Warehouse(spark, target)

    def write_and_compute_drift(name: str) -> DataFrame:
        LEDGERS[name].file(warehouse, *read_tables(spark, source, *FEED_TABLES[name]))
        return LEDGERS[name].drift(warehouse).select(lit(name).alias("source"), "*")

    return union_all(
        run_concurrently(
            spark, *(partial(write_and_compute_drift, name) for name in LEDGERS)
        )
    )


def settlement_preview(spark: SparkSession, source: str) -> DataFrame:
    """Return the old and new value of every order or store sale field that settlement would change."""

    def preview_ledger(name: str) -> DataFrame:
        ledger = LEDGERS[name]
        changes = ledger.preview(*read_tables(spark, source, *FEED_TABLES[name]))
        return changes.withColumnRenamed(*ledger.headers.key, "header_id").select(
            lit(name).alias("source"), "*"
        )

    return union_all(
        run_concurrently(spark, *(partial(preview_ledger, name) for name in LEDGERS))
    )
