"""Web traffic reports: session funnel, cart abandonment, non-buying visitors and order attribution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, lit, posexplode_outer

from tallyhouse.functions.arithmetic import ratio
from tallyhouse.functions.columns import coalesce_zero
from tallyhouse.operators.as_of import as_of_join
from tallyhouse.operators.compare import with_shares
from tallyhouse.operators.lookup import salt_for_duplicates
from tallyhouse.operators.matching import not_in
from tallyhouse.operators.merge import union_all
from tallyhouse.operators.trends import seasonality
from tallyhouse.plans.reports.facts import non_cancelled_orders
from tallyhouse.sources.files import read_table, read_tables
from tallyhouse.sources.schemas import feed


def funnel_counts(sessions: DataFrame, *group_cols: str) -> DataFrame:
    """Count ``sessions``, ``bounces`` and ``conversions`` per group. A flag counts only if it equals 1."""
    return sessions.groupBy(*group_cols).agg(
        count("*").alias("sessions"),
        count_if(col("is_bounce") == 1).alias("bounces"),
        count_if(col("did_order") == 1).alias("conversions"),
    )


def funnel_rates(sessions: DataFrame, *group_cols: str) -> DataFrame:
    """Return the funnel counts with bounce and conversion rates. A session may both bounce and convert."""
    rates = {
        "bounce_rate": ratio("bounces", "sessions"),
        "conversion_rate": ratio("conversions", "sessions"),
    }
    return funnel_counts(sessions, *group_cols).withColumns(rates)


def value_by_cart_status(cart_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the count and list-price value of carts per ``cart_status``, with their shares of the total.

    Each row of ``cart_lines`` has a ``product_id`` and ``quantity``; ``new_cart`` is true on exactly one row per cart.
    """
    by_product = cart_lines.groupBy("cart_status", "product_id").agg(
        count_if("new_cart").alias("carts"), F.sum("quantity").alias("units")
    )
    with_price = by_product.join(
        products.select("product_id", "list_price"), "product_id", "left"
    )
    by_status = with_price.groupBy("cart_status").agg(
        F.sum("carts").alias("carts"),
        coalesce_zero(F.sum(col("units") * col("list_price"))).alias("cart_value"),
    )
    status_shares = with_shares(
        by_status, {"cart_share": "carts", "value_share": "cart_value"}
    )
    return status_shares.select(
        "cart_status", "carts", "cart_share", "cart_value", "value_share"
    )


def session_funnel(spark: SparkSession, source: str) -> DataFrame:
    """Report session count, bounce rate and conversion rate by channel and device, after deduplicating sessions."""
    sessions = read_table(spark, source, feed.WEB_SESSIONS)
    deduplicated = sessions.select(
        "session_id", "channel", "device", "is_bounce", "did_order"
    ).distinct()
    return funnel_rates(deduplicated, "channel", "device")


def traffic_seasonality(spark: SparkSession, source: str) -> DataFrame:
    """Report monthly sessions relative to that year's monthly mean, excluding duplicates and undated sessions."""
    sessions = (
        read_table(spark, source, feed.WEB_SESSIONS)
        .select("session_id", "started_at")
        .dropna()
        .distinct()
    )
    return seasonality(sessions, "started_at", "sessions", sessions=count("*"))


def cart_abandonment(spark: SparkSession, source: str) -> DataFrame:
    """Report the share and list-price value of converted, abandoned and open carts."""
    sessions, products = read_tables(spark, source, feed.WEB_SESSIONS, feed.PRODUCTS)
    carts = (
        sessions.filter(isnotnull("cart_status"))
        .select("session_id", "cart_status", "cart_lines")
        .distinct()
    )
    cart_lines = carts.select(
        "cart_status", posexplode_outer("cart_lines").alias("index", "entry")
    )
    # Count each cart once: on its first line, or on the null row that posexplode_outer emits for an empty cart.
    is_new_cart = (coalesce_zero("index") == 0).alias("new_cart")
    return value_by_cart_status(
        cart_lines.select("cart_status", "entry.*", is_new_cart), products
    )


def sessions_of_non_buyers(spark: SparkSession, source: str) -> DataFrame:
    """Return the sessions of customers with no web orders and, separately, of those with no store purchases.

    Uses SQL ``NOT IN`` semantics: a single guest sale empties the store result, since the guest could be any customer.
    """
    sessions, orders, sales = read_tables(
        spark, source, feed.WEB_SESSIONS, feed.WEB_ORDERS, feed.STORE_SALES
    )
    visitors = sessions.select("session_id", "customer_id")
    salt = salt_for_duplicates("session_id")
    buyer_lists = {
        "web": orders.select("customer_id"),
        "store": sales.select("member_id"),
    }
    non_buyer_sessions = union_all(
        not_in(visitors, "customer_id", buyers, spread_by=salt).select(
            lit(name).alias("buyer_list"), "*"
        )
        for name, buyers in buyer_lists.items()
    )
    # Duplicates of a session all pass or fail the filter together, so only the result needs deduplicating.
    return non_buyer_sessions.distinct()


def order_channel_attribution(spark: SparkSession, source: str) -> DataFrame:
    """Attribute non-cancelled order revenue to the customer's latest session as of the order, with no lookback limit."""
    orders, sessions = read_tables(spark, source, feed.WEB_ORDERS, feed.WEB_SESSIONS)
    orders = non_cancelled_orders(orders).select(
        "order_id", "customer_id", "ordered_at", "total_amount"
    )
    sessions = sessions.select(
        "customer_id", "started_at", "session_id", "channel", "device"
    )
    attributed_orders = as_of_join(
        orders, sessions, "customer_id", "ordered_at", "started_at"
    )
    revenue = col("total_amount").cast("bigint").alias("revenue")
    lag_seconds = (
        (col("ordered_at") - col("started_at")).cast("bigint").alias("lag_seconds")
    )
    return attributed_orders.select(
        "order_id", revenue, "session_id", "channel", "device", lag_seconds
    )
