"""Reports on the store chain: geography, membership grades, category mix, promotions and stock-outs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bit_count,
    col,
    count,
    count_if,
    explode,
    grouping_id,
    isnotnull,
    isnull,
    lit,
    posexplode,
    struct,
    unix_date,
    when,
)

from tallyhouse.functions.arithmetic import ratio
from tallyhouse.functions.columns import first_match, coalesce_zero
from tallyhouse.functions.periods import (
    truncate_to_day,
    truncate_to_half_year,
    month_of,
)
from tallyhouse.operators.compare import aggregate_with_zero_fill, with_shares
from tallyhouse.operators.intervals import range_totals
from tallyhouse.operators.lookup import skew_join
from tallyhouse.operators.trends import mix_shift
from tallyhouse.plans.reports.facts import sold_receipt_lines, non_cancelled_sales
from tallyhouse.plans.retail.settlement import MONEY_TOTAL_TYPE, line_gross_amount
from tallyhouse.plans.retail.stock import get_latest_daily_snapshots
from tallyhouse.sources.files import read_table, read_tables
from tallyhouse.sources.schemas import feed

GEOGRAPHY_LEVELS = ("is_capital_area", "region_id", "district_id", "store_id")


def revenue_by_geography(stores: DataFrame, sales: DataFrame) -> DataFrame:
    """Roll up sales, revenue and revenue share over ``GEOGRAPHY_LEVELS``, from ``level`` 4 (store) to 0 (chain)."""
    per_store = aggregate_with_zero_fill(
        stores,
        non_cancelled_sales(sales),
        "store_id",
        sales=count("*"),
        net=F.sum("net_amount"),
    )
    totals = coalesce_zero(F.sum("sales")).alias("sale_count"), coalesce_zero(
        F.sum("net")
    ).cast(MONEY_TOTAL_TYPE).alias("revenue")
    level = (len(GEOGRAPHY_LEVELS) - bit_count(grouping_id())).alias("level")
    subtotals = (
        per_store.rollup(*GEOGRAPHY_LEVELS).agg(level, *totals).filter(col("level") > 0)
    )
    # Unlike a rollup, a global aggregate returns a grand total row even when there are no stores.
    grand_total = per_store.agg(struct(*totals).alias("totals"))
    all_levels = subtotals.unionByName(
        grand_total.select(lit(0).alias("level"), "totals.*"), allowMissingColumns=True
    )
    share = ratio("revenue", grand_total.scalar()["revenue"]).alias("share")
    return all_levels.select("level", *GEOGRAPHY_LEVELS, "sale_count", "revenue", share)


def contribution_by_grade(members: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute each grade's share of members and revenue. Guests and unknown members always get their own rows."""
    member_revenue = (
        non_cancelled_sales(sales)
        .groupBy("member_id")
        .agg(F.sum("net_amount").alias("revenue"))
    )
    customers = members.select("member_id", "grade", lit(1).alias("members")).join(
        member_revenue, "member_id", "full"
    )
    kind = first_match(
        [(isnotnull("members"), "member"), (isnull("member_id"), "guest")], "unknown"
    )
    placeholder_rows = members.sparkSession.range(1).select(
        explode(lit(["guest", "unknown"])).alias("kind")
    )
    by_grade = (
        customers.withColumn("kind", kind)
        .unionByName(placeholder_rows, allowMissingColumns=True)
        .groupBy("kind", "grade")
        .agg(
            count("members").alias("members"),
            coalesce_zero(F.sum("revenue")).cast(MONEY_TOTAL_TYPE).alias("revenue"),
        )
    )
    grade_shares = with_shares(
        by_grade, {"member_share": "members", "revenue_share": "revenue"}
    )
    return grade_shares.select(
        "kind", "grade", "members", "member_share", "revenue", "revenue_share"
    )


def unit_mix_by_half_year(
    lines: DataFrame, sales: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute each department category's share of units sold per half-year and its period-over-period change."""
    sold_lines = sold_receipt_lines(
        lines, sales, truncate_to_half_year("sold_at").alias("half_year")
    )
    by_product = sold_lines.groupBy("product_id", "half_year").agg(
        F.sum("quantity").alias("units")
    )
    with_category = by_product.join(
        products.select("product_id", "dept_category"), "product_id"
    )
    by_category = with_category.groupBy("half_year", "dept_category").agg(
        F.sum("units").alias("units")
    )
    return mix_shift(
        by_category,
        "half_year",
        "dept_category",
        "units",
        previous=add_months("half_year", -6),
    )


def before_and_during(
    promotions: DataFrame, lines: DataFrame, sales: DataFrame, products: DataFrame
) -> DataFrame:
    """Add the store's category revenue and discount rate for each promotion and the equal-length period before it.

    Promotions may overlap, and a line counts towards each one that covers it. Promotions without valid dates are dropped.
    The rows of ``promotions`` must be unique.
    """
    sold_lines = sold_receipt_lines(
        lines, sales, "store_id", unix_date(truncate_to_day("sold_at")).alias("day")
    )
    categories = products.select("product_id", "dept_category")
    daily_totals = (
        skew_join(
            sold_lines, categories, "product_id", spread_by="sale_item_id", origin=lines
        )
        .groupBy("store_id", "dept_category", "day")
        .agg(
            F.sum(line_gross_amount()).alias("gross"),
            F.sum("line_discount").alias("discount"),
        )
    )
    start_day = unix_date("start_date")
    end_day = unix_date("end_date")
    periods = {
        "during": (start_day, end_day),
        "before": (start_day - (end_day - start_day + 1), start_day - 1),
    }
    totals = range_totals(
        promotions.filter(end_day >= start_day),
        daily_totals,
        ["store_id", "dept_category"],
        "day",
        periods,
    )
    revenues = {
        f"revenue_{p}": (col(f"gross_{p}") - col(f"discount_{p}")).cast(
            MONEY_TOTAL_TYPE
        )
        for p in periods
    }
    rates = {
        f"discount_rate_{p}": ratio(f"discount_{p}", f"gross_{p}") for p in periods
    }
    return totals.withColumns(revenues | rates).select(
        *promotions.columns, *revenues, *rates
    )


def shortfall_by_month(snapshots: DataFrame) -> DataFrame:
    """Compute the share of snapshots below safety stock and the shortfall value, by category and month.

    ``snapshots`` has one row per product and date, with the product's ``dept_category`` and ``unit_price``.
    """
    shortfall = col("safety_qty").cast("bigint") - col("on_hand_qty")
    snapshot_count = count("*")
    short_count = count_if(shortfall > 0)
    return snapshots.groupBy(
        "dept_category", month_of("snapshot_date").alias("snapshot_month")
    ).agg(
        snapshot_count.alias("snapshots"),
        short_count.alias("short_count"),
        ratio(short_count, snapshot_count).alias("short_share"),
        coalesce_zero(F.sum(when(shortfall > 0, shortfall * col("unit_price"))))
        .cast(MONEY_TOTAL_TYPE)
        .alias("shortfall_value"),
    )


def geographic_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Report store revenue rolled up to districts, regions, the capital area and the chain, with shares."""
    return revenue_by_geography(
        *read_tables(spark, source, feed.STORES, feed.STORE_SALES)
    )


def grade_contribution(spark: SparkSession, source: str) -> DataFrame:
    """Report each membership grade's share of members and of store revenue."""
    shoppers, sales = read_tables(spark, source, feed.SHOPPERS, feed.STORE_SALES)
    return contribution_by_grade(
        shoppers.withColumnRenamed("customer_id", "member_id"), sales
    )


def store_mix_shift(spark: SparkSession, source: str) -> DataFrame:
    """Report the change in each department category's share of units sold between consecutive half-years."""
    return unit_mix_by_half_year(
        *read_tables(
            spark, source, feed.SALE_ITEMS, feed.STORE_SALES, feed.STORE_PRODUCTS
        )
    )


def promotion_effect(spark: SparkSession, source: str) -> DataFrame:
    """Report revenue and discount rate during each store promotion, compared with the preceding period."""
    stores, *sales_tables = read_tables(
        spark,
        source,
        feed.STORES,
        feed.SALE_ITEMS,
        feed.STORE_SALES,
        feed.STORE_PRODUCTS,
    )
    exploded = stores.select(
        "store_id", posexplode("promotions").alias("index", "promotion")
    )
    promotions = exploded.select(
        "store_id", (col("index") + 1).alias("entry_no"), "promotion.*"
    )
    comparison = before_and_during(
        promotions.drop("promo_type", "budget"), *sales_tables
    )
    return comparison.drop("dept_category", "start_date", "end_date")


def stockout_loss(spark: SparkSession, source: str) -> DataFrame:
    """Report the share of inventory snapshots below safety stock and the shortfall value, by category and month."""
    return shortfall_by_month(
        get_latest_daily_snapshots(read_table(spark, source, feed.STORE_PRODUCTS))
    )
