"""Generators for web sessions, carts and cart lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when

from tallyhouse import labels
from tallyhouse.functions.columns import map_label
from tallyhouse.functions.draws import ValueRange, KeyedRandom
from tallyhouse.operators.fanout import fan_out_slots
from tallyhouse.operators.numbering import assign_dense_ids
from tallyhouse.plans.marketplace.orders import with_random_product
from tallyhouse.plans.marketplace.size import YEARS, MarketplaceSize, generate_rows
from tallyhouse.sources.files import count_rows, read_tables
from tallyhouse.sources.schemas import feed, marketplace
from tallyhouse.sources.scratch import scratch_scope
from tallyhouse.sources.table import required
from tallyhouse.sources.warehouse import Warehouse

# Conversion rate (per thousand sessions) and bounce rate (percent) by channel. Social ads perform worst on both.
CONVERSIONS_PER_MILLE = {
    labels.SEARCH: 90,
    labels.SOCIAL_ADS: 35,
    labels.REFERRAL: 110,
    labels.ORGANIC: 70,
    labels.DIRECT: 80,
}
BOUNCE_PERCENT = {labels.SOCIAL_ADS: 65}
DEFAULT_BOUNCE_PERCENT = 40

# Duration in seconds of bounced and engaged sessions.
BOUNCE_SECONDS = ValueRange(5, 40)
ENGAGED_SECONDS = ValueRange(60, 1800)

# Monthly session weights (per thousand), starting at the November peak.
SESSION_MONTHS = {
    11: 180,
    12: 120,
    1: 60,
    2: 60,
    3: 60,
    4: 60,
    5: 60,
    6: 60,
    7: 60,
    8: 70,
    9: 80,
    10: 130,
}

# Cart status distribution and the fill probability of each of the four line slots, in percent.
CART_OUTCOMES = {labels.CONVERTED: 30, labels.ABANDONED: 45, labels.OPEN: 25}
CART_SLOT_PERCENTS = (100, 70, 45, 25)


def sessions(spark: SparkSession, count: int, customer_count: int) -> DataFrame:
    """Generate sessions, 30% of them anonymous, with bounce and conversion rates that depend on the channel."""
    rows, rng = generate_rows(spark, "session_id", count)
    base_sessions = rows.withColumns(
        {
            "customer_id": when(
                rng.chance("scust_w", 70), rng.key("scust", customer_count)
            ),
            "device": rng.choice("sdev", labels.DEVICES),
            "channel": rng.choice("schan", labels.TRAFFIC_CHANNELS),
            "started_at": rng.calendar_hour(
                ("syear", "smonth", "sday", "shour"), YEARS, SESSION_MONTHS
            ),
        }
    )
    is_bounce = rng.chance(
        "sbnc", map_label("channel", BOUNCE_PERCENT, DEFAULT_BOUNCE_PERCENT)
    )
    did_order = rng.chance(
        "sord", map_label("channel", CONVERSIONS_PER_MILLE), per=1000
    )
    durations = {
        1: rng.number("sdur_b", *BOUNCE_SECONDS),
        0: rng.number("sdur", *ENGAGED_SECONDS),
    }
    flagged = base_sessions.withColumns(
        {"is_bounce": is_bounce.cast("tinyint"), "did_order": did_order.cast("tinyint")}
    )
    return flagged.withColumn("duration_sec", map_label("is_bounce", durations))


def carts(spark: SparkSession, size: MarketplaceSize) -> DataFrame:
    """Generate carts distributed uniformly over ``YEARS``. Only converted carts have an ``order_id``."""
    rows, rng = generate_rows(spark, "cart_id", size.carts)
    month_weights = dict.fromkeys(range(1, 13), 1)
    return rows.withColumn("status", rng.weighted("ctst", CART_OUTCOMES)).withColumns(
        {
            "customer_id": rng.key("ctcust", size.customers),
            "created_at": rng.calendar_hour(
                ("ctyr", "ctmo", "ctdy", "cthr"), YEARS, month_weights
            ),
            "order_id": when(
                col("status") == labels.CONVERTED, rng.key("ctord", size.orders)
            ),
        }
    )


def cart_lines(
    carts: DataFrame,
    products: DataFrame,
    slot_percents: Sequence[int] = CART_SLOT_PERCENTS,
) -> DataFrame:
    """Generate one line per filled cart ``slot``, with consecutive ids ordered by cart and slot."""
    headers = carts.select("cart_id", col("created_at").alias("added_at"))
    slots = assign_dense_ids(
        fan_out_slots(headers, "cart_id", "cislot", slot_percents),
        ["cart_id", "slot"],
        "cart_item_id",
    )
    rng = KeyedRandom("cart_id", "slot")
    lines = with_random_product(slots, products.select("product_id"), rng, "ciprod")
    return lines.withColumn("quantity", rng.number("ciqty", 1, 3))


def build_web_sessions(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Generate and write sessions, matching the feed's session row count."""
    session_count, shopper_count = count_rows(
        spark, source, feed.WEB_SESSIONS, feed.SHOPPERS
    )
    return Warehouse(spark, target).replace(
        marketplace.SESSIONS, sessions(spark, session_count, max(1, shopper_count))
    )


def build_carts(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Generate and write four carts for every five orders in the feed."""
    order_count, shopper_count = count_rows(
        spark, source, feed.WEB_ORDERS, feed.SHOPPERS
    )
    size = MarketplaceSize(orders=order_count, customers=max(1, shopper_count))
    return Warehouse(spark, target).replace(marketplace.CARTS, carts(spark, size))


def derive_cart_items(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Generate and write cart lines for every feed session that created a cart."""
    web_sessions, products = read_tables(
        spark, source, feed.WEB_SESSIONS, feed.PRODUCTS
    )
    cart_sessions = (
        web_sessions.filter(isnotnull("cart_status"))
        .select("session_id", "started_at")
        .distinct()
    )
    with scratch_scope():
        lines = cart_lines(cart_sessions.toDF("cart_id", "created_at"), products)
        written = Warehouse(spark, target).replace(
            marketplace.CART_ITEMS.extended(required("slot", "int")), lines
        )
    return written.select(
        "cart_item_id", "cart_id", "slot", "product_id", "quantity", "added_at"
    )
