"""Shop queries: high-value orders, high-revenue stores, top-rated categories, unsold products and early signups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull

from tallyhouse.functions.arithmetic import precise_mean, ratio
from tallyhouse.operators.compare import (
    above_average,
    groups_above_average,
    aggregate_with_zero_fill,
    filter_by_group_mean,
)
from tallyhouse.operators.matching import semi_join, without_match
from tallyhouse.operators.ranking import top_groups
from tallyhouse.plans.loads.datasets import copy_tables
from tallyhouse.plans.questions import combine_answers, make_question
from tallyhouse.plans.reports.facts import non_cancelled_sales
from tallyhouse.plans.retail.settlement import MONEY_TOTAL_TYPE
from tallyhouse.sources.files import read_table, read_tables
from tallyhouse.sources.schemas import feed, shop
from tallyhouse.sources.warehouse import Warehouse

FEED_TABLES = (
    feed.SHOPPERS,
    feed.WEB_ORDERS,
    feed.ORDER_ITEMS,
    feed.PRODUCTS,
    feed.CATEGORIES,
    feed.STORES,
    feed.STORE_SALES,
)


def members_with_big_orders(
    members: DataFrame, orders: DataFrame, key: str
) -> DataFrame:
    """Return members with at least one order whose ``total_amount`` is above the mean of all orders."""
    return semi_join(members, above_average(orders, "total_amount"), key)


def stores_above_mean(stores: DataFrame, sales: DataFrame, amount: str) -> DataFrame:
    """Return stores whose ``revenue`` exceeds ``mean_revenue``. The mean includes stores with no sales."""
    revenues = aggregate_with_zero_fill(
        stores, sales, "store_id", revenue=F.sum(amount).cast(MONEY_TOTAL_TYPE)
    )
    return groups_above_average(
        revenues.select("store_id", "store_name", "revenue"), "revenue", "mean_revenue"
    )


def top_rated_categories(
    categories: DataFrame, products: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return the categories whose product reviews have the highest ``mean_rating``, without subcategory rollup."""
    by_product = reviews.filter(isnotnull("rating")).groupBy("product_id")
    by_product = by_product.agg(
        F.sum("rating").alias("stars"), count("*").alias("review_count")
    )
    by_category = by_product.join(
        products.select("product_id", "category_id"), "product_id"
    ).groupBy("category_id")
    by_category = by_category.agg(
        F.sum("stars").alias("stars"), F.sum("review_count").alias("review_count")
    )
    top_categories = top_groups(
        categories.join(by_category, "category_id"),
        precise_mean("stars", "review_count"),
    )
    return top_categories.select(
        *categories.columns,
        "review_count",
        ratio("stars", "review_count").alias("mean_rating")
    )


def joined_early(members: DataFrame, key: str, grade: str, joined: str) -> DataFrame:
    """Return members who joined before their grade's mean signup date (``grade_mean_day``, in epoch days)."""
    return filter_by_group_mean(
        members, grade, joined, "below", mean_as="grade_mean_day", spread_by=key
    )


def _top_rated_in_feed(
    categories: DataFrame, products: DataFrame, lines: DataFrame
) -> DataFrame:
    reviews = lines.select("product_id", "review.rating")
    return top_rated_categories(
        categories.select("category_id", "name"), products, reviews
    )


def _stores_above_mean_in_feed(stores: DataFrame, sales: DataFrame) -> DataFrame:
    return stores_above_mean(stores, non_cancelled_sales(sales), "net_amount")


SHOP_QUESTIONS = {
    "big_order_members": make_question(
        members_with_big_orders, shop.MEMBERS, shop.ORDERS, key="member_id"
    ),
    "strong_stores": make_question(
        stores_above_mean, shop.STORES, shop.ORDERS, amount="total_amount"
    ),
    "best_rated_category": make_question(
        top_rated_categories, shop.CATEGORIES, shop.PRODUCTS, shop.REVIEWS
    ),
    "unsold_products": make_question(
        without_match, shop.PRODUCTS, shop.ORDER_ITEMS, on="product_id"
    ),
    "early_joiners": make_question(
        joined_early,
        shop.MEMBERS,
        key="member_id",
        grade="grade_id",
        joined="joined_date",
    ),
}

FEED_QUESTIONS = (
    make_question(
        members_with_big_orders, feed.SHOPPERS, feed.WEB_ORDERS, key="customer_id"
    ),
    make_question(_stores_above_mean_in_feed, feed.STORES, feed.STORE_SALES),
    make_question(_top_rated_in_feed, feed.CATEGORIES, feed.PRODUCTS, feed.ORDER_ITEMS),
    make_question(without_match, feed.PRODUCTS, feed.ORDER_ITEMS, on="product_id"),
    make_question(
        joined_early,
        feed.SHOPPERS,
        key="customer_id",
        grade="grade",
        joined="signup_at",
    ),
)


def big_order_members(spark: SparkSession, source: str) -> DataFrame:
    """Return shoppers with at least one order, of any status, above the mean order amount."""
    shoppers, orders = read_tables(spark, source, feed.SHOPPERS, feed.WEB_ORDERS)
    return members_with_big_orders(
        shoppers.select("customer_id", "customer_name"), orders, "customer_id"
    )


def strong_stores(spark: SparkSession, source: str) -> DataFrame:
    """Return stores with above-average revenue, excluding cancelled sales."""
    return _stores_above_mean_in_feed(
        *read_tables(spark, source, feed.STORES, feed.STORE_SALES)
    )


def best_rated_category(spark: SparkSession, source: str) -> DataFrame:
    """Return the category with the highest mean review rating, including ties."""
    return _top_rated_in_feed(
        *read_tables(spark, source, feed.CATEGORIES, feed.PRODUCTS, feed.ORDER_ITEMS)
    )


def unsold_products(spark: SparkSession, source: str) -> DataFrame:
    """Return products that were never ordered. Cancelled order items still count as ordered."""
    products, order_items = read_tables(spark, source, feed.PRODUCTS, feed.ORDER_ITEMS)
    return without_match(
        products.select("product_id", "product_name", "seller_id", "list_price"),
        order_items,
        "product_id",
    )


def early_joiners(spark: SparkSession, source: str) -> DataFrame:
    """Return shoppers who signed up before the mean signup date for their grade."""
    shoppers = read_table(spark, source, feed.SHOPPERS).select(
        "customer_id", "customer_name", "grade", "signup_at"
    )
    return joined_early(shoppers, "customer_id", "grade", "signup_at")


def store_dataset_exercises(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load the feed's shop tables into a warehouse and run the five shop queries against it."""
    warehouse = Warehouse(spark, target)
    copy_tables(warehouse, source, FEED_TABLES)
    return combine_answers(warehouse, FEED_QUESTIONS)
