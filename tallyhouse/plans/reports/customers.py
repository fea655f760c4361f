"""Customer reports: lifetime value, cohort retention, acquisition sources and coupons."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull

from tallyhouse.functions.arithmetic import ratio
from tallyhouse.functions.columns import coalesce_zero
from tallyhouse.functions.periods import (
    truncate_to_day,
    month_of,
    calendar_months_between,
)
from tallyhouse.operators.compare import exceeds_mean_of, aggregate_with_zero_fill
from tallyhouse.operators.trends import pareto_curve
from tallyhouse.plans.reports.facts import non_cancelled_orders
from tallyhouse.sources.files import read_table, read_tables
from tallyhouse.sources.schemas import feed


def value_by_customer(orders: DataFrame) -> DataFrame:
    """Compute each buyer's order count, repeat flag, first and last order timestamps and revenue."""
    return (
        non_cancelled_orders(orders)
        .groupBy("customer_id")
        .agg(
            count("*").alias("order_count"),
            (count("*") > 1).alias("is_repeat"),
            F.min("ordered_at").alias("first_order_at"),
            F.max("ordered_at").alias("last_order_at"),
            F.sum("total_amount").alias("revenue"),
        )
    )


def pareto_of_customers(orders: DataFrame) -> DataFrame:
    """Rank buyers by descending lifetime revenue, with the cumulative share of revenue and of buyers at each rank."""
    curve = pareto_curve(
        value_by_customer(orders).select("customer_id", "revenue"),
        "customer_id",
        "revenue",
    )
    return curve.withColumnRenamed("entity_share", "customer_share")


def retention_by_cohort(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute the share of each signup-month cohort that orders in each month. Orders before signup are ignored."""
    # A customer is active in a month if and only if their last order that month is on or after their signup date.
    monthly = non_cancelled_orders(orders).groupBy(
        "customer_id", month_of("ordered_at").alias("order_month")
    )
    monthly = monthly.agg(F.max(truncate_to_day("ordered_at")).alias("last_order"))
    cohort_members = customers.select(
        "customer_id", "signup_at", month_of("signup_at").alias("cohort_month")
    )
    active_counts = (
        monthly.join(cohort_members, "customer_id")
        .filter(col("last_order") >= col("signup_at"))
        .groupBy(
            "cohort_month",
            calendar_months_between("cohort_month", "order_month").alias(
                "months_since"
            ),
        )
        .agg(count("*").alias("active_customers"))
    )
    cohort_sizes = cohort_members.groupBy("cohort_month").agg(
        count("*").alias("cohort_size")
    )
    retention = ratio("active_customers", "cohort_size").alias("retention")
    return active_counts.join(cohort_sizes, "cohort_month").select(
        "cohort_month", "months_since", "cohort_size", "active_customers", retention
    )


def quality_by_source(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute the buyer rate, repeat rate and revenue per customer for each acquisition source."""
    customer_totals = aggregate_with_zero_fill(
        customers,
        non_cancelled_orders(orders),
        "customer_id",
        orders=count("*"),
        spent=F.sum("total_amount"),
    )
    source_totals = customer_totals.groupBy("acq_source").agg(
        count("*").alias("customers"),
        count_if(col("orders") > 0).alias("buyers"),
        count_if(col("orders") > 1).alias("repeat_buyers"),
        F.sum("spent").alias("revenue"),
    )
    return source_totals.withColumns(
        {
            "buyer_rate": ratio("buyers", "customers"),
            "repeat_rate": ratio("repeat_buyers", "buyers"),
            "revenue_per_customer": ratio("revenue", "customers"),
        }
    )


def roi_by_coupon(orders: DataFrame) -> DataFrame:
    """Compute each coupon's revenue-to-cost ratio from orders with nullable ``coupon_id`` and ``discount_applied``.

    ``large_order_share`` is the share of the cost spent on orders above the mean non-coupon order value:
    purchases that would probably have been made anyway.
    """
    valid_orders = non_cancelled_orders(orders)
    is_large = exceeds_mean_of(valid_orders.filter(isnull("coupon_id")), "total_amount")
    coupon_orders = valid_orders.filter(isnotnull("coupon_id")).withColumn(
        "large", is_large.cast("int")
    )
    cost = coalesce_zero("discount_applied")
    revenue = F.sum("total_amount")
    total_cost = F.sum(cost)
    return coupon_orders.groupBy("coupon_id").agg(
        count("*").alias("redemptions"),
        revenue.alias("revenue"),
        total_cost.alias("coupon_cost"),
        ratio(revenue, total_cost).alias("revenue_per_cost"),
        ratio(F.sum(cost * col("large")), total_cost).alias("large_order_share"),
    )


def customer_lifetime_value(spark: SparkSession, source: str) -> DataFrame:
    """Report each customer's order count, repeat flag, first and last order timestamps and lifetime revenue."""
    return value_by_customer(read_table(spark, source, feed.WEB_ORDERS))


def customer_concentration(spark: SparkSession, source: str) -> DataFrame:
    """Report revenue concentration across marketplace buyers as a Pareto curve."""
    return pareto_of_customers(read_table(spark, source, feed.WEB_ORDERS))


def cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """Report the share of each signup-month cohort that orders in each month since signup."""
    return retention_by_cohort(
        *read_tables(spark, source, feed.SHOPPERS, feed.WEB_ORDERS)
    )


def acquisition_channel_quality(spark: SparkSession, source: str) -> DataFrame:
    """Compare acquisition sources by buyer rate, repeat rate and revenue per acquired customer."""
    return quality_by_source(
        *read_tables(spark, source, feed.SHOPPERS, feed.WEB_ORDERS)
    )


def coupon_return(spark: SparkSession, source: str) -> DataFrame:
    """Report each coupon's revenue-to-cost ratio and the share of its cost spent on large orders."""
    return roi_by_coupon(
        read_table(spark, source, feed.WEB_ORDERS).select("*", "redemption.*")
    )
