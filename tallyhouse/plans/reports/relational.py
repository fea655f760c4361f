"""Adapters that run the business reports on the relational marketplace and retail datasets instead of the feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tallyhouse import labels
from tallyhouse.operators.compare import aggregate_with_zero_fill
from tallyhouse.operators.lookup import skew_join
from tallyhouse.operators.merge import latest_per_key
from tallyhouse.operators.trends import seasonality
from tallyhouse.plans.questions import Reader, make_question
from tallyhouse.plans.reports import (
    cross_selling,
    customers,
    revenue,
    sellers,
    service,
    stores,
    traffic,
)
from tallyhouse.plans.reports.facts import non_cancelled_orders, non_cancelled_sales
from tallyhouse.sources.schemas import marketplace, retail

ORDER_TABLES = (marketplace.ORDER_ITEMS, marketplace.ORDERS)
CATALOG_TABLES = (marketplace.PRODUCTS, marketplace.CATEGORY)
CUSTOMER_ORDER_TABLES = (marketplace.CUSTOMERS, marketplace.ORDERS)
RECEIPT_TABLES = (retail.SALE_ITEMS, retail.SALES, retail.PRODUCTS)


def _order_seasonality(read: Reader) -> DataFrame:
    orders = non_cancelled_orders(read(marketplace.ORDERS))
    return seasonality(
        orders,
        "ordered_at",
        "revenue",
        transactions=count("*"),
        revenue=F.sum("total_amount"),
    )


def _coupon_roi(read: Reader) -> DataFrame:
    redemptions = read(marketplace.COUPON_REDEMPTIONS).select(
        "order_id", "coupon_id", "discount_applied"
    )
    return customers.roi_by_coupon(
        read(marketplace.ORDERS).join(redemptions, "order_id", "left")
    )


def _cart_abandonment(read: Reader) -> DataFrame:
    carts = read(marketplace.CARTS).select(
        "cart_id", col("status").alias("cart_status")
    )
    lines = skew_join(
        read(marketplace.CART_ITEMS), carts, "cart_id", spread_by="cart_item_id"
    )
    entries = lines.unionByName(
        carts.withColumn("new_cart", lit(True)), allowMissingColumns=True
    )
    return traffic.value_by_cart_status(entries, read(marketplace.PRODUCTS))


def _delay_versus_rating(read: Reader) -> DataFrame:
    reviews = read(marketplace.REVIEWS).join(
        read(marketplace.ORDER_ITEMS), "order_item_id"
    )
    return service.rating_by_delay(reviews, read(marketplace.SHIPMENTS))


def _lines_with_returns(read: Reader) -> DataFrame:
    accepted_returns = read(marketplace.RETURNS).filter(
        col("status").isin(*service.ACCEPTED_RETURN_STATUSES)
    )
    aggregates = {"requests": count("*"), "refund": F.sum("refund_amount")}
    lines = aggregate_with_zero_fill(
        read(marketplace.ORDER_ITEMS), accepted_returns, "order_item_id", **aggregates
    )
    return lines.withColumn("returned", col("requests") > 0)


def _seller_scorecard(read: Reader) -> DataFrame:
    ratings = read(marketplace.REVIEWS).select("order_item_id", "rating")
    delivered = read(marketplace.SHIPMENTS).filter(col("status") == labels.DELIVERED)
    deliveries = delivered.select("order_id", col("delay_days").alias("delivery_days"))
    lines = _lines_with_returns(read).join(ratings, "order_item_id", "left")
    return sellers.build_scorecards(
        lines, read(marketplace.ORDERS).join(deliveries, "order_id", "left")
    )


MARKETPLACE_REPORTS = {
    "monthly_seasonality": _order_seasonality,
    "category_mix_shift": make_question(
        revenue.revenue_mix_by_year, *ORDER_TABLES, *CATALOG_TABLES
    ),
    "category_tree_rollup": make_question(
        revenue.revenue_by_subtree, *ORDER_TABLES, *CATALOG_TABLES
    ),
    "category_margin": make_question(
        revenue.margin_by_category, *ORDER_TABLES, marketplace.PRODUCTS
    ),
    "products_bought_together": make_question(
        cross_selling.product_affinities, *ORDER_TABLES
    ),
    "seller_concentration": make_question(sellers.pareto_of_sellers, *ORDER_TABLES),
    "seller_scorecard": _seller_scorecard,
    "customer_lifetime_value": make_question(
        customers.value_by_customer, marketplace.ORDERS
    ),
    "customer_concentration": make_question(
        customers.pareto_of_customers, marketplace.ORDERS
    ),
    "cohort_retention": make_question(
        customers.retention_by_cohort, *CUSTOMER_ORDER_TABLES
    ),
    "acquisition_channel_quality": make_question(
        customers.quality_by_source, *CUSTOMER_ORDER_TABLES
    ),
    "coupon_return": _coupon_roi,
    "session_funnel": lambda read: traffic.funnel_rates(
        read(marketplace.SESSIONS), "channel", "device"
    ),
    "cart_abandonment": _cart_abandonment,
    "delivery_delay": make_question(service.delay_by_route, marketplace.SHIPMENTS),
    "delay_versus_rating": _delay_versus_rating,
    "return_rate_by_category": lambda read: service.returns_by_root_category(
        _lines_with_returns(read), *map(read, CATALOG_TABLES)
    ),
}


def _sale_seasonality(read: Reader) -> DataFrame:
    sales = non_cancelled_sales(read(retail.SALES))
    return seasonality(
        sales,
        "sold_at",
        "revenue",
        transactions=count("*"),
        revenue=F.sum("net_amount"),
    )


def _geographic_rollup(read: Reader) -> DataFrame:
    locations = read(retail.STORES).join(read(retail.DISTRICTS), "district_id", "left")
    return stores.revenue_by_geography(
        locations.join(read(retail.REGIONS), "region_id", "left"), read(retail.SALES)
    )


def _stockout_loss(read: Reader) -> DataFrame:
    snapshots = latest_per_key(
        read(retail.INVENTORY_SNAPSHOTS),
        ["product_id", "snapshot_date"],
        ["snapshot_id"],
    )
    return stores.shortfall_by_month(
        snapshots.join(read(retail.PRODUCTS), "product_id")
    )


RETAIL_REPORTS = {
    "monthly_seasonality": _sale_seasonality,
    "visit_seasonality": lambda read: seasonality(
        read(retail.VISITS), "visited_at", "visits", visits=count("*")
    ),
    "geographic_rollup": _geographic_rollup,
    "grade_contribution": make_question(
        stores.contribution_by_grade, retail.MEMBERS, retail.SALES
    ),
    "store_mix_shift": make_question(stores.unit_mix_by_half_year, *RECEIPT_TABLES),
    "store_category_margin": make_question(
        revenue.margin_by_department, *RECEIPT_TABLES
    ),
    "promotion_effect": make_question(
        stores.before_and_during, retail.PROMOTIONS, *RECEIPT_TABLES
    ),
    "stockout_loss": _stockout_loss,
}
