"""Store sales settlement: update sale headers with their line totals and loyalty points."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tallyhouse import labels
from tallyhouse.functions.arithmetic import percent_of
from tallyhouse.operators.audit import find_header_mismatches, assert_no_findings
from tallyhouse.operators.compare import aggregate_with_zero_fill
from tallyhouse.plans.retail.sales import AMOUNTS, generate_sale_lines
from tallyhouse.sources.files import read_tables
from tallyhouse.sources.filing import co_bucket_tables
from tallyhouse.sources.schemas import feed, retail
from tallyhouse.sources.warehouse import Warehouse

POINTS_PERCENT = 1

# Enough precision to sum the retail chain's amounts without overflow.
MONEY_TOTAL_TYPE = "decimal(24,2)"
SETTLED_SALES = feed.STORE_SALES.widened(MONEY_TOTAL_TYPE, *AMOUNTS)


def line_gross_amount() -> Column:
    """Return the amount of a sale line before its discount."""
    return col("quantity") * col("unit_price")


def line_net_amount() -> Column:
    """Return the amount of a sale line after its discount."""
    return line_gross_amount() - col("line_discount")


def with_line_totals(sales: DataFrame, lines: DataFrame) -> DataFrame:
    """Add ``line_count``, ``line_gross``, ``line_discount`` and ``line_total`` to each sale (0 if it has no lines)."""
    aggs = {
        "line_count": count("*"),
        "line_gross": F.sum(line_gross_amount()),
        "line_discount": F.sum("line_discount"),
    }
    totals_df = aggregate_with_zero_fill(sales, lines, "sale_id", **aggs)
    return totals_df.withColumn("line_total", col("line_gross") - col("line_discount"))


def reconcile_sales(sales: DataFrame, lines: DataFrame) -> DataFrame:
    """Recompute each sale's amounts from its lines (0 if it has none). Only sales with normal status earn points."""
    earns_points = col("sale_status") == labels.NORMAL
    reconciled_df = with_line_totals(sales, lines).withColumns(
        {
            "gross_amount": col("line_gross"),
            "discount_amount": col("line_discount"),
            "net_amount": col("line_total"),
            "point_earned": when(
                earns_points, percent_of("line_total", POINTS_PERCENT)
            ).otherwise(0),
        }
    )
    return reconciled_df.select(*sales.columns, "line_count")


def sale_mismatches(sales: DataFrame, lines: DataFrame) -> DataFrame:
    """Return sales whose header amounts differ from their line totals, or from 0 if they have no lines."""
    return find_header_mismatches(
        with_line_totals(sales, lines), "gross_amount", "discount_amount", "net_amount"
    )


def reconcile_store_sales(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the store sales with amounts and points recomputed from the feed's sale lines."""
    reconciled_df = reconcile_sales(
        *read_tables(spark, source, feed.STORE_SALES, feed.SALE_ITEMS)
    )
    return (
        Warehouse(spark, target)
        .replace(SETTLED_SALES, reconciled_df)
        .select("sale_id", *AMOUNTS)
    )


def retail_sales_settlement(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Generate synthetic sale lines, reconcile the headers, and publish both tables if the audit passes.

    Both tables are bucketed by ``sale_id``, so aggregating the lines and running this or later audits needs no shuffle.
    """
    sales_df, products_df = read_tables(
        spark, source, feed.STORE_SALES, feed.STORE_PRODUCTS
    )
    sale_table, line_table = co_bucket_tables(
        [SETTLED_SALES, retail.SALE_ITEMS], "sale_id", sales_df
    )
    with Warehouse(spark, target).run() as run:
        lines_df = run.replace(line_table, generate_sale_lines(sales_df, products_df))
        settled_df = run.replace(sale_table, reconcile_sales(sales_df, lines_df))
        assert_no_findings(
            sale_mismatches(settled_df, lines_df), "sales differ from their lines"
        )
    return with_line_totals(run.written[sale_table], run.written[line_table]).select(
        "sale_id", "line_count", *AMOUNTS
    )
