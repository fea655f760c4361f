"""Monthly tenant settlement: net sales, the chain's commission and the tenant's payout."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tallyhouse import labels
from tallyhouse.functions.arithmetic import percent_of
from tallyhouse.functions.periods import month_of
from tallyhouse.operators.compare import aggregate_with_zero_fill
from tallyhouse.plans.retail.catalog import with_contract_terms
from tallyhouse.plans.retail.settlement import MONEY_TOTAL_TYPE, line_net_amount
from tallyhouse.sources.files import read_tables
from tallyhouse.sources.schemas import feed
from tallyhouse.sources.table import Table, required
from tallyhouse.sources.warehouse import Warehouse

TENANT_STATEMENTS = Table(
    "tenant_statements",
    required("tenant_id", "bigint"),
    required("month_start", "date"),
    required("contract_type", "string"),
    required("commission_rate", "decimal(5,2)"),
    required("sale_count", "bigint"),
    required("net_sales", MONEY_TOTAL_TYPE),
    required("commission", MONEY_TOTAL_TYPE),
    required("payout", MONEY_TOTAL_TYPE),
    key=["tenant_id", "month_start"],
)


def tenant_statements(sales: DataFrame, lines: DataFrame) -> DataFrame:
    """Build one statement per tenant and month with a normal sale. Amounts come from the lines, not the sale headers."""
    normal_sales = sales.filter(col("sale_status") == labels.NORMAL)
    sale_totals = aggregate_with_zero_fill(
        normal_sales, lines, "sale_id", charge=F.sum(line_net_amount())
    )
    monthly_totals = sale_totals.groupBy(
        "tenant_id", month_of("sold_at").alias("month_start")
    ).agg(
        count("*").alias("sale_count"),
        F.sum("charge").cast(MONEY_TOTAL_TYPE).alias("net_sales"),
    )
    with_commission = with_contract_terms(monthly_totals).withColumn(
        "commission", percent_of("net_sales", col("commission_rate"))
    )
    return with_commission.withColumn("payout", col("net_sales") - col("commission"))


def tenant_commission_settlement(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write every tenant's monthly statements, overwriting any existing ones."""
    statements = tenant_statements(
        *read_tables(spark, source, feed.STORE_SALES, feed.SALE_ITEMS)
    )
    return Warehouse(spark, target).replace(TENANT_STATEMENTS, statements)
