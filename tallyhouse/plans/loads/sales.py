"""Load store sales into a table partitioned by month."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tallyhouse.functions.periods import month_of
from tallyhouse.operators.audit import assert_no_findings
from tallyhouse.operators.diff import table_diff
from tallyhouse.sources.files import read_table
from tallyhouse.sources.schemas import feed
from tallyhouse.sources.table import Table, required
from tallyhouse.sources.warehouse import Warehouse

SALES_BY_MONTH = Table(
    "sales_by_month",
    *feed.STORE_SALES.fields,
    required("sale_month", "date"),
    partition_by=["sale_month"]
)


def rebuild_sales(warehouse: Warehouse, sales: DataFrame) -> None:
    """Fully overwrite ``SALES_BY_MONTH`` regardless of its state, dropping partitions absent from ``sales``.

    The new table is published only after it has been read back and verified against ``sales`` row by row.
    """
    sales_with_month = sales.withColumn("sale_month", month_of("sold_at"))
    with warehouse.run() as run:
        written_df = run.replace(SALES_BY_MONTH, sales_with_month)
        assert_no_findings(
            table_diff(sales_with_month, written_df),
            "the rebuilt sales differ from their source",
        )


def summarize_stored_months(warehouse: Warehouse) -> DataFrame:
    """Return the sale count and total net amount for each monthly partition."""
    by_month = warehouse.read(SALES_BY_MONTH).groupBy("sale_month")
    return by_month.agg(
        count("*").alias("sale_count"), F.sum("net_amount").alias("net_amount")
    )


def file_sales_by_month(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild the month-partitioned sales table from the feed and return a summary of each partition."""
    warehouse = Warehouse(spark, target)
    rebuild_sales(warehouse, read_table(spark, source, feed.STORE_SALES))
    return summarize_stored_months(warehouse)
