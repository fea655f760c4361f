"""Generate order headers and lines, before prices are corrected and totals are reconciled."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse import labels
from tallyhouse.functions.draws import KeyedRandom
from tallyhouse.operators.fanout import fan_out_slots
from tallyhouse.operators.numbering import assign_dense_ids, with_positions
from tallyhouse.plans.marketplace.customers import STOREFRONT_WEIGHTS
from tallyhouse.plans.marketplace.size import YEARS, generate_rows, top_decile_count
from tallyhouse.sources.files import count_rows, read_table, read_tables
from tallyhouse.sources.schemas import feed, marketplace
from tallyhouse.sources.scratch import scratch_scope
from tallyhouse.sources.table import required
from tallyhouse.sources.warehouse import Warehouse

# Sampling weights for order status and shipping fee (percent) and order month (per thousand, November peak first).
STATUS_WEIGHTS = {
    labels.DELIVERED: 80,
    labels.IN_TRANSIT: 10,
    labels.PAID: 5,
    labels.PARTIALLY_CANCELLED: 3,
    labels.CANCELLED: 2,
}
SHIPPING_FEES = {0: 70, 3000: 30}
ORDER_MONTHS = {
    11: 190,
    12: 130,
    1: 60,
    2: 60,
    3: 60,
    4: 60,
    5: 60,
    6: 60,
    7: 60,
    8: 70,
    9: 70,
    10: 120,
}

# Card, one-click payment, bank transfer and points.
PAYMENT_METHODS = ("카드", "간편결제", "계좌이체", "포인트")

# Percentages of orders with a line in each of the five slots, and of lines by status.
SLOT_PERCENTS = (100, 60, 40, 22, 12)
LINE_STATUS_WEIGHTS = {labels.NORMAL: 90, labels.CANCELLED: 6, labels.RETURNED: 4}


def generate_order_headers(
    spark: SparkSession, count: int, customer_count: int
) -> DataFrame:
    """Generate headers with zero totals, assigning 50% to the top decile of customers and the rest to any customer."""
    df, rng = generate_rows(spark, "order_id", count)
    top_customer = rng.key("ocust_top", top_decile_count(customer_count))
    any_customer = rng.key("ocust_all", customer_count)
    return df.withColumns(
        {
            "customer_id": rng.skewed("ocust_w", 50, top_customer, any_customer),
            "ordered_at": rng.calendar_hour(
                ("oyear", "omonth", "oday", "ohour"), YEARS, ORDER_MONTHS
            ),
            "order_status": rng.weighted("ostat", STATUS_WEIGHTS),
            "payment_method": rng.choice("opay", PAYMENT_METHODS),
            "channel": rng.weighted("ochan", STOREFRONT_WEIGHTS),
            "shipping_fee": rng.weighted("oship", SHIPPING_FEES),
            **dict.fromkeys(
                ("items_amount", "discount_amount", "total_amount"), lit(0)
            ),
        }
    )


def with_random_product(
    lines: DataFrame, products: DataFrame, rng: KeyedRandom, salt: str
) -> DataFrame:
    """Join each line to a uniformly sampled product. The result is empty if ``products`` is empty."""
    catalog, product_count = with_positions(products, "product_id")
    lines_with_position = lines.withColumn(
        "position", rng.bucket(salt, max(1, product_count))
    )
    return lines_with_position.join(catalog, "position").drop("position")


def generate_order_lines(
    orders: DataFrame, products: DataFrame, slot_percents: Sequence[int] = SLOT_PERCENTS
) -> DataFrame:
    """Generate one line per sampled order ``slot``, with consecutive ids, a placeholder price and no discount.

    Lines retain all input order and product columns so that downstream steps need not join them again.
    """
    rng = KeyedRandom("order_id", "slot")
    slots = assign_dense_ids(
        fan_out_slots(orders, "order_id", "oislot", slot_percents),
        ["order_id", "slot"],
        "order_item_id",
    )
    return with_random_product(slots, products, rng, "oiprod").withColumns(
        {
            "quantity": rng.number("oiqty", 1, 3),
            "unit_price": rng.number("oiprice", 1000, 200, step=1000),
            "item_discount": lit(0),
            "item_status": rng.weighted("oistat", LINE_STATUS_WEIGHTS),
        }
    )


def build_order_headers(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Generate and write order headers matching the feed's order count."""
    order_count, shopper_count = count_rows(
        spark, source, feed.WEB_ORDERS, feed.SHOPPERS
    )
    written = Warehouse(spark, target).replace(
        marketplace.ORDERS,
        generate_order_headers(spark, order_count, max(1, shopper_count)),
    )
    return written.drop("items_amount", "discount_amount", "total_amount")


def derive_order_items(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Generate and write order lines for every order in the feed."""
    orders, products = read_tables(spark, source, feed.WEB_ORDERS, feed.PRODUCTS)
    with scratch_scope():
        lines = generate_order_lines(
            orders.select("order_id"), products.select("product_id", "seller_id")
        )
        written = Warehouse(spark, target).replace(
            marketplace.ORDER_ITEMS.extended(required("slot", "int")), lines
        )
    line_id_col, order_id_col, *detail_cols = marketplace.ORDER_ITEMS.columns
    return written.select(line_id_col, order_id_col, "slot", *detail_cols)


def dense_line_ids(spark: SparkSession, source: str) -> DataFrame:
    """Number the feed's order lines consecutively from 1, sorted by ``order_id`` and then ``order_item_id``."""
    lines = read_table(spark, source, feed.ORDER_ITEMS).select(
        "order_item_id", "order_id"
    )
    return assign_dense_ids(lines, ["order_id", "order_item_id"], "line_no")
