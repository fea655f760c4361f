"""Derive payments, shipments and coupon redemptions from orders, and returns and reviews from order lines."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, timestamp_add, when

from tallyhouse import labels
from tallyhouse.functions.arithmetic import percent_of
from tallyhouse.functions.columns import map_label, label_position, coalesce_zero
from tallyhouse.functions.draws import KeyedRandom
from tallyhouse.operators.lookup import skew_join
from tallyhouse.operators.merge import union_all
from tallyhouse.operators.numbering import assign_dense_ids
from tallyhouse.operators.sampling import PER_MILLE, keyed_sample, stratified_sample
from tallyhouse.plans.marketplace.catalog import (
    BEAUTY_ROOT,
    FASHION_ROOT,
    REGIONS,
    product_roots,
)
from tallyhouse.plans.marketplace.settlement import line_revenue
from tallyhouse.plans.marketplace.size import COUPON_COUNT
from tallyhouse.session import run_concurrently
from tallyhouse.sources.files import read_table, read_tables
from tallyhouse.sources.schemas import feed, marketplace
from tallyhouse.sources.scratch import scratch_scope
from tallyhouse.sources.table import Table
from tallyhouse.sources.warehouse import Run, Warehouse

PAYMENT_PROVIDERS = ("TossPay", "KakaoPay", "NaverPay", "KCP", "NICE")

# The slow carrier and the remote regions each add 2 to 4 days to a delivery.
CARRIERS = ("A택배", "B택배", "C택배", "D택배")
SLOW_CARRIER = "C택배"
SLOW_REGIONS = ("부산", "광주", "대전")

# Inclusive thresholds: minimum days for a slow delivery and maximum stars for a low rating.
SLOW_DELIVERY_DAYS = 6
LOW_RATING = 3

# Return rates per thousand normal-status lines, by root category.
RETURNS_PER_MILLE = {FASHION_ROOT: 60, BEAUTY_ROOT: 25}
DEFAULT_RETURNS_PER_MILLE = 12

# Return reasons (change of mind, size, defect, wrong item, late delivery) and sampling weights for return outcomes.
RETURN_REASONS = ("단순변심", "사이즈", "불량", "오배송", "배송지연")
RETURN_OUTCOMES = {labels.COMPLETED: 8, labels.RECEIVED: 1, labels.REJECTED: 1}

REVIEWED_PERCENT = 35
COUPON_PERCENT = 40
MIN_COUPON_AMOUNT = 1000


def payments(orders: DataFrame) -> DataFrame:
    """Generate one full payment per order within ten minutes, approved unless fully or partially cancelled."""
    rng = KeyedRandom("order_id")
    passthrough_statuses = {
        status: status for status in (labels.CANCELLED, labels.PARTIALLY_CANCELLED)
    }
    return orders.select(
        col("order_id").alias("payment_id"),
        "order_id",
        col("payment_method").alias("method"),
        rng.choice("pg", PAYMENT_PROVIDERS).alias("pg_provider"),
        col("total_amount").alias("amount"),
        map_label("order_status", passthrough_statuses, labels.APPROVED).alias(
            "status"
        ),
        rng.after("paid", "ordered_at", 0, 600, "SECOND").alias("paid_at"),
    )


def shipments(orders: DataFrame) -> DataFrame:
    """Generate one shipment per non-cancelled order, shipped the next day. Slow carriers and regions add delay."""
    rng = KeyedRandom("order_id")
    passthrough_statuses = {
        status: status for status in (labels.DELIVERED, labels.IN_TRANSIT)
    }
    shipments_df = orders.filter(col("order_status") != labels.CANCELLED).select(
        col("order_id").alias("shipment_id"),
        "order_id",
        rng.choice("carr", CARRIERS).alias("carrier"),
        rng.choice("shipreg", REGIONS).alias("region"),
        map_label("order_status", passthrough_statuses, labels.PREPARING).alias(
            "status"
        ),
        timestamp_add("DAY", lit(1), "ordered_at").alias("shipped_at"),
    )
    delay_conditions = {
        "dlyreg": col("region").isin(*SLOW_REGIONS),
        "dlycarr": col("carrier") == SLOW_CARRIER,
    }
    extra_days = (
        coalesce_zero(when(cond, rng.number(salt, 2, 3)))
        for salt, cond in delay_conditions.items()
    )
    with_delays = shipments_df.withColumn(
        "delay_days", sum(extra_days, start=rng.number("dly", 1, 3))
    )
    delivered_at = timestamp_add("DAY", "delay_days", "shipped_at")
    return with_delays.withColumn(
        "delivered_at", when(col("status") == labels.DELIVERED, delivered_at)
    )


def returns(
    lines: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    rates: Mapping[int, int] = RETURNS_PER_MILLE,
    usual_rate: int = DEFAULT_RETURNS_PER_MILLE,
) -> DataFrame:
    """Generate return requests for all cancelled or returned lines and a stratified sample of normal lines.

    ``rates`` are per thousand lines, by root category, with ``usual_rate`` as the default. Lines with no matching
    order, product, category or parent category are dropped.
    """
    rng = KeyedRandom("order_item_id")
    status = col("item_status")
    requires_return = status.isin(labels.CANCELLED, labels.RETURNED)
    # Prefilter at the maximum sampling rate to drop most lines before the joins.
    max_rate = max([usual_rate, *rates.values()])
    candidates = lines.filter(
        requires_return
        | ((status == labels.NORMAL) & rng.chance("rflag", max_rate, PER_MILLE))
    )
    candidates = candidates.select(
        "order_item_id",
        "order_id",
        "product_id",
        "item_status",
        line_revenue().alias("refund_amount"),
    )
    roots = product_roots(products, categories, "inner")
    with_roots = skew_join(candidates, roots, "product_id", spread_by="order_item_id")
    sampled = stratified_sample(
        with_roots,
        "order_item_id",
        "rflag",
        "root_id",
        rates,
        usual_rate,
        keep=requires_return,
    )
    order_times = orders.select("order_id", "ordered_at")
    with_order_times = skew_join(
        sampled, order_times, "order_id", spread_by="order_item_id", origin=candidates
    )
    with_ids = assign_dense_ids(
        with_order_times.select("order_item_id", "ordered_at", "refund_amount"),
        ["order_item_id"],
        "return_id",
    )
    return with_ids.select(
        "return_id",
        "order_item_id",
        rng.choice("rret", RETURN_REASONS).alias("reason"),
        rng.after("rdt", "ordered_at", 2, 10, "DAY").alias("requested_at"),
        "refund_amount",
        rng.weighted("rstat", RETURN_OUTCOMES).alias("status"),
    )


def reviews(
    lines: DataFrame, orders: DataFrame, percent: int = REVIEWED_PERCENT
) -> DataFrame:
    """Generate reviews for ``percent`` of normal lines: 1 to 3 stars after a slow delivery, otherwise 4 or 5.

    ``orders`` must include ``delay_days``, which is null for orders without a shipment.
    """
    normal_lines = lines.filter(col("item_status") == labels.NORMAL).select(
        "order_item_id", "order_id", "product_id"
    )
    sampled = keyed_sample(normal_lines, "order_item_id", "rvflag", percent).drop(
        "bucket"
    )
    deliveries = orders.select("order_id", "customer_id", "ordered_at", "delay_days")
    with_deliveries = skew_join(
        sampled, deliveries, "order_id", spread_by="order_item_id"
    ).drop("order_id")
    rng = KeyedRandom("order_item_id")
    is_slow = col("delay_days") >= SLOW_DELIVERY_DAYS
    return assign_dense_ids(with_deliveries, ["order_item_id"], "review_id").select(
        "review_id",
        "order_item_id",
        "customer_id",
        "product_id",
        when(is_slow, rng.number("rvbad", 1, 3))
        .otherwise(rng.number("rvgood", 4, 2))
        .alias("rating"),
        rng.chance("rvphoto", 35).cast("tinyint").alias("has_photo"),
        rng.after("rvdt", "ordered_at", 5, 20, "DAY").alias("created_at"),
    )


def redemptions(orders: DataFrame, percent: int = COUPON_PERCENT) -> DataFrame:
    """Generate redemptions for ``percent`` of discounted, non-cancelled orders, covering 50 to 100% of the discount."""
    discounted = orders.filter(
        (col("discount_amount") > 0) & (col("order_status") != labels.CANCELLED)
    )
    discounted = discounted.select(
        "order_id", "customer_id", "ordered_at", "discount_amount"
    )
    sampled = keyed_sample(discounted, "order_id", "crflag", percent).drop("bucket")
    rng = KeyedRandom("order_id")
    coupon_amount = percent_of("discount_amount", rng.number("crval", 50, 51))
    return assign_dense_ids(sampled, ["order_id"], "redemption_id").select(
        "redemption_id",
        rng.key("crcp", COUPON_COUNT).alias("coupon_id"),
        "customer_id",
        "order_id",
        greatest(coupon_amount, lit(MIN_COUPON_AMOUNT)).alias("discount_applied"),
        rng.after("crdt", "ordered_at", 0, 120, "SECOND").alias("redeemed_at"),
    )


def write_fulfilment(
    run: Run,
    lines: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    categories: DataFrame,
) -> None:
    """Write the five fulfilment tables concurrently, except that reviews wait for shipments' ``delay_days``."""

    def write_shipments_and_reviews() -> None:
        delays = run.replace(marketplace.SHIPMENTS, shipments(orders)).select(
            "order_id", "delay_days"
        )
        run.replace(
            marketplace.REVIEWS, reviews(lines, orders.join(delays, "order_id", "left"))
        )

    run_concurrently(
        run.spark,
        write_shipments_and_reviews,
        lambda: run.replace(
            marketplace.RETURNS, returns(lines, orders, products, categories)
        ),
        lambda: run.replace(marketplace.COUPON_REDEMPTIONS, redemptions(orders)),
        lambda: run.replace(marketplace.PAYMENTS, payments(orders)),
    )


def fulfilment_by_order(
    tables: Mapping[Table, DataFrame], lines: DataFrame
) -> DataFrame:
    """Aggregate the five fulfilment tables per order in one shared shuffle, filling missing totals with 0."""
    return_events = tables[marketplace.RETURNS].selectExpr(
        "order_item_id", "1 AS return_count", "refund_amount"
    )
    review_events = tables[marketplace.REVIEWS].selectExpr(
        "order_item_id", "1 AS review_count"
    )
    line_orders = lines.select("order_item_id", "order_id")
    events = union_all(
        [
            tables[marketplace.PAYMENTS].selectExpr(
                "order_id", "amount AS paid_amount"
            ),
            tables[marketplace.SHIPMENTS].selectExpr("order_id", "1 AS shipment_count"),
            union_all([return_events, review_events])
            .join(line_orders, "order_item_id")
            .drop("order_item_id"),
            tables[marketplace.COUPON_REDEMPTIONS].selectExpr(
                "order_id", "discount_applied AS coupon_discount"
            ),
        ]
    )
    return events.groupBy("order_id").agg(
        *(coalesce_zero(F.sum(name)).alias(name) for name in events.columns[1:])
    )


def derive_payments(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write payments for the feed's orders and return them with providers encoded as numbers."""
    written = Warehouse(spark, target).replace(
        marketplace.PAYMENTS, payments(read_table(spark, source, feed.WEB_ORDERS))
    )
    provider_no = label_position("pg_provider", PAYMENT_PROVIDERS).alias("provider_no")
    amount = col("amount").cast("int")
    return written.select(
        "payment_id", "order_id", "method", provider_no, amount, "status", "paid_at"
    )


def derive_shipments(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write shipments for non-cancelled orders and return them with carriers and regions encoded as numbers."""
    shipments_df = shipments(read_table(spark, source, feed.WEB_ORDERS))
    written = Warehouse(spark, target).replace(marketplace.SHIPMENTS, shipments_df)
    carrier_no = label_position("carrier", CARRIERS).alias("carrier_no")
    region_no = label_position("region", REGIONS).alias("region_no")
    return written.select(
        "order_id",
        carrier_no,
        region_no,
        "status",
        "shipped_at",
        "delivered_at",
        "delay_days",
    )


def derive_returns(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write return requests for the feed's order lines."""
    tables = read_tables(
        spark, source, feed.ORDER_ITEMS, feed.WEB_ORDERS, feed.PRODUCTS, feed.CATEGORIES
    )
    with scratch_scope():
        return Warehouse(spark, target).replace(marketplace.RETURNS, returns(*tables))


def derive_reviews(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write reviews for the feed's order lines, with ratings based on the recorded shipment delay."""
    lines, orders = read_tables(spark, source, feed.ORDER_ITEMS, feed.WEB_ORDERS)
    with scratch_scope():
        reviews_df = reviews(
            lines, orders.withColumn("delay_days", col("shipment.delay_days"))
        )
        return Warehouse(spark, target).replace(marketplace.REVIEWS, reviews_df)


def derive_coupon_redemptions(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write coupon redemptions for the feed's discounted orders."""
    with scratch_scope():
        redemptions_df = redemptions(read_table(spark, source, feed.WEB_ORDERS))
        written = Warehouse(spark, target).replace(
            marketplace.COUPON_REDEMPTIONS, redemptions_df
        )
    return written.withColumn("discount_applied", col("discount_applied").cast("int"))


def marketplace_fulfilment_build(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write all five fulfilment tables in one run and return their totals per order."""
    lines, *parent_dfs = read_tables(
        spark, source, feed.ORDER_ITEMS, feed.WEB_ORDERS, feed.PRODUCTS, feed.CATEGORIES
    )
    with scratch_scope(), Warehouse(spark, target).run() as run:
        write_fulfilment(run, lines, *parent_dfs)
    return fulfilment_by_order(run.written, lines)
