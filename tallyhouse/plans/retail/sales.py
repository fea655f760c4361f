"""Generate store visits, sale headers and sale lines."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    greatest,
    inline,
    lit,
    month,
    raise_error,
    sort_array,
    struct,
    try_add,
    try_multiply,
    when,
)

from tallyhouse import labels
from tallyhouse.functions.arithmetic import percent_of
from tallyhouse.functions.columns import map_label, coalesce_zero
from tallyhouse.functions.draws import ValueRange, KeyedRandom, WeightedPeriod
from tallyhouse.functions.periods import truncate_to_day
from tallyhouse.operators.fanout import fan_out
from tallyhouse.operators.lookup import skew_join
from tallyhouse.operators.ranking import first_per_group
from tallyhouse.operators.sampling import mask_fraction
from tallyhouse.plans.retail.catalog import with_tenant
from tallyhouse.plans.retail.size import (
    RetailSize,
    generate_base_rows,
    get_size_from_feed,
)
from tallyhouse.sources.files import read_tables
from tallyhouse.sources.schemas import feed, retail
from tallyhouse.sources.warehouse import Warehouse

AMOUNTS = ("gross_amount", "discount_amount", "net_amount", "point_earned")

# Percentages of visits and sales that fall in the 2024 peak seasons (year-end sales and the lunar new year);
# the rest are spread over three years.
VISIT_SEASONS = (
    WeightedPeriod("vs_dec", date(2024, 12, 1), days=31, weight=18),
    WeightedPeriod("vs_feb", date(2024, 2, 1), days=14, weight=10),
    WeightedPeriod("vs_d", date(2023, 1, 1), days=1095, weight=72),
)
SALE_SEASONS = (
    WeightedPeriod("sl_dec", date(2024, 12, 1), days=31, weight=20),
    WeightedPeriod("sl_nov", date(2024, 11, 1), days=30, weight=12),
    WeightedPeriod("sl_feb", date(2024, 2, 1), days=14, weight=10),
    WeightedPeriod("sl_d", date(2023, 1, 1), days=1095, weight=58),
)

# Channels (walk-in, app, valet, pick-up), payment methods (card, cash, gift voucher, one-click) and status weights per thousand.
VISIT_CHANNELS = ("오프라인", "앱", "발렛", "픽업")
PAYMENT_METHODS = ("카드", "현금", "상품권", "간편결제")
STATUS_WEIGHTS = {labels.RETURNED: 35, labels.CANCELLED: 25, labels.NORMAL: 940}
GUEST_PERCENT = 12

MAX_LINES = 4
LINE_IDS_PER_SALE = 10

# Sale lines are sampled from each tenant's first N products, ordered by id.
PRODUCT_SLOTS_PER_TENANT = 7

# Per-category adjustments to line quantities in the second half of 2024.
TREND_PERIOD = (date(2024, 7, 1), date(2024, 12, 31))
TREND_UNITS = {"FOOD": 2, "ELECTRONICS": -1}

# Discount percentages, applied to one unit per line, for the year-end sales and the rest of the year.
SALE_MONTHS = (11, 12)
SALE_DISCOUNT = ValueRange(15, 21)
DEFAULT_DISCOUNT = ValueRange(0, 13)


def visits(spark: SparkSession, size: RetailSize) -> DataFrame:
    """Generate member visits, assigning 60% to the busy stores and the rest uniformly across all stores."""
    df, rng = generate_base_rows(spark, "visit_id", size.visits)
    busy_store = rng.key("vs_st2", size.busy_stores)
    any_store = rng.key("vs_st3", size.stores)
    return df.withColumns(
        {
            "member_id": rng.key("vs_mb", size.members),
            "store_id": rng.skewed("vs_st", 60, busy_store, any_store),
            "visited_at": rng.seasonal_day("vs_seas", VISIT_SEASONS).cast(
                "timestamp_ntz"
            ),
            "dwell_min": rng.number("vs_dw", 10, 170),
            "channel": rng.choice("vs_ch", VISIT_CHANNELS),
        }
    )


def mask_members(sales: DataFrame, percent: int = GUEST_PERCENT) -> DataFrame:
    """Convert a deterministic ``percent`` sample of the sales to guest sales, flagged as ``masked``."""
    return mask_fraction(sales, "member_id", "sale_id", "sl_mb0", percent)


def generate_sale_headers(spark: SparkSession, size: RetailSize) -> DataFrame:
    """Generate sale headers with zero amounts, each assigned to its tenant's store and an employee from any store."""
    df, rng = generate_base_rows(spark, "sale_id", size.sales)
    headers = df.withColumns(
        {
            "tenant_id": rng.key("sl_tn", size.tenants),
            "member_id": rng.key("sl_mb", size.members),
            "employee_id": rng.key("sl_emp", size.employees),
            "sold_at": rng.seasonal_day("sl_seas", SALE_SEASONS).cast("timestamp_ntz"),
            "payment_method": rng.choice("sl_pm", PAYMENT_METHODS),
            "sale_status": rng.weighted("sl_st", STATUS_WEIGHTS),
            **dict.fromkeys(AMOUNTS, lit(0)),
        }
    )
    return retail.SALES.project(mask_members(with_tenant(headers, size)))


def generate_sale_lines(
    sales: DataFrame,
    products: DataFrame,
    trend_period: tuple[date, date] = TREND_PERIOD,
) -> DataFrame:
    """Generate up to four priced lines per sale, each sampled from the products of the sale's tenant.

    A line is dropped if its sampled index is past the end of the tenant's product list. The products are joined
    as one small array per tenant before the sales are exploded, so the lines themselves are never shuffled.
    """
    product_prices = products.select(
        "tenant_id", "product_id", "dept_category", "unit_price"
    )
    product_array = sort_array(
        collect_list(struct("product_id", "dept_category", "unit_price"))
    )
    by_tenant = first_per_group(
        product_prices, "tenant_id", "product_id", PRODUCT_SLOTS_PER_TENANT
    ).groupBy("tenant_id")
    headers = sales.select(
        "sale_id", "tenant_id", truncate_to_day("sold_at").alias("sold_on")
    )
    with_products = skew_join(
        headers,
        by_tenant.agg(product_array.alias("shelf")),
        "tenant_id",
        spread_by="sale_id",
    )

    line_slots = fan_out(
        with_products, KeyedRandom("sale_id").number("it_cnt", 1, MAX_LINES)
    ).withColumn("sale_item_id", _line_id())
    rng = KeyedRandom("sale_item_id")
    with_product_index = line_slots.withColumn(
        "place", rng.bucket("it_pidx", PRODUCT_SLOTS_PER_TENANT).cast("int")
    )
    lines = with_product_index.select(
        "sale_item_id",
        "sale_id",
        "sold_on",
        inline(F.slice("shelf", col("place") + 1, 1)),
    )

    quantity_delta = coalesce_zero(
        when(
            col("sold_on").between(*trend_period),
            map_label("dept_category", TREND_UNITS),
        )
    )
    is_sale_month = month("sold_on").isin(*SALE_MONTHS)
    discount_percent = rng.banded(
        "it_dc", is_sale_month, {True: SALE_DISCOUNT, False: DEFAULT_DISCOUNT}
    )
    return lines.select(
        "sale_item_id",
        "sale_id",
        "product_id",
        greatest(rng.number("it_qty", 1, 3) + quantity_delta, lit(1)).alias("quantity"),
        "unit_price",
        percent_of("unit_price", discount_percent).alias("line_discount"),
    )


def _line_id() -> Column:
    """Build a line id by appending the ``slot`` digit to ``sale_id``. Overflow raises an error even with ANSI mode off."""
    line_id = try_add(try_multiply("sale_id", lit(LINE_IDS_PER_SALE)), "slot")
    return coalesce(line_id, raise_error("a sale's line ids do not fit in 64 bits"))


def build_store_visits(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Generate and write three store visits for every five sales in the feed."""
    return Warehouse(spark, target).replace(
        retail.VISITS, visits(spark, get_size_from_feed(spark, source))
    )


def build_sale_headers(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Generate and write as many sale headers as the feed has sales."""
    headers = generate_sale_headers(spark, get_size_from_feed(spark, source))
    return Warehouse(spark, target).replace(retail.SALES, headers).drop(*AMOUNTS)


def derive_sale_items(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Generate and write sale lines for every store sale in the feed."""
    lines = generate_sale_lines(
        *read_tables(spark, source, feed.STORE_SALES, feed.STORE_PRODUCTS)
    )
    return Warehouse(spark, target).replace(retail.SALE_ITEMS, lines)
