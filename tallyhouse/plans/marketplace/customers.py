"""Generate customers, addresses and coupons."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, lpad, when

from tallyhouse import labels
from tallyhouse.functions.columns import label_position, format_serial_name
from tallyhouse.functions.draws import ValueRange
from tallyhouse.plans.marketplace.catalog import REGIONS
from tallyhouse.plans.marketplace.size import COUPON_COUNT, generate_rows
from tallyhouse.session import run_concurrently
from tallyhouse.sources.files import count_rows
from tallyhouse.sources.schemas import feed, marketplace
from tallyhouse.sources.warehouse import Warehouse

# Percentages of customers by acquisition source, storefront (also used for orders) and grade (highest first).
SOURCE_WEIGHTS = {
    labels.SOCIAL_ADS: 35,
    labels.SEARCH: 25,
    labels.ORGANIC: 20,
    labels.REFERRAL: 20,
}
STOREFRONT_WEIGHTS = {"app": 65, "web": 35}
GRADE_WEIGHTS = {"VIP": 5, "골드": 15, "실버": 30, "일반": 50}

CUSTOMERS_PER_EXTRA_ADDRESS = 8

# Coupon value ranges by discount type: a fixed amount in won, or a percentage.
COUPON_VALUES = {"정액": ValueRange(1000, 20, 1000), "정률": ValueRange(5, 26)}


def customers(spark: SparkSession, count: int) -> DataFrame:
    """Generate customers with uniform signup dates over three years and weighted sources, channels and grades."""
    df, rng = generate_rows(spark, "customer_id", count)
    return df.withColumns(
        {
            "email": concat(
                format_serial_name("user", "customer_id", 6), lit("@example.com")
            ),
            "gender": rng.choice("cgen", labels.GENDERS),
            "birth_year": rng.number("cby", 1960, 45),
            "signup_at": rng.day("csign", date(2023, 1, 1), 1095),
            "acq_source": rng.weighted("cacq", SOURCE_WEIGHTS),
            "signup_channel": rng.weighted("cch", STOREFRONT_WEIGHTS),
            "grade": rng.weighted("cgrade", GRADE_WEIGHTS),
            "region": rng.choice("creg", REGIONS),
        }
    )


def addresses(spark: SparkSession, customer_count: int) -> DataFrame:
    """Generate one default address per customer (``address_id == customer_id``), followed by extra addresses."""
    df, rng = generate_rows(
        spark,
        "address_id",
        customer_count + customer_count // CUSTOMERS_PER_EXTRA_ADDRESS,
    )
    is_default = col("address_id") <= customer_count
    return df.withColumns(
        {
            "customer_id": when(is_default, col("address_id")).otherwise(
                rng.key("addr2", customer_count)
            ),
            "region": rng.choice("areg", REGIONS),
            "city": format_serial_name("시군구", rng.key("acity", 30), 1),
            "zipcode": lpad(rng.bucket("azip", 100_000).cast("string"), 5, "0"),
            "is_default": is_default.cast("tinyint"),
        }
    )


def coupons(spark: SparkSession) -> DataFrame:
    """Generate fixed and percentage coupons. Dates are independent, so ``valid_to`` may precede ``valid_from``."""
    df, rng = generate_rows(spark, "coupon_id", COUPON_COUNT)
    return df.withColumn(
        "discount_type", rng.choice("cptype", list(COUPON_VALUES))
    ).withColumns(
        {
            "coupon_name": format_serial_name("쿠폰-", "coupon_id", 3),
            "value": rng.banded("cpval", "discount_type", COUPON_VALUES),
            "min_spend": rng.number("cpmin", 10_000, 10, step=10_000),
            "valid_from": rng.day("cpfrom", date(2023, 1, 1), 900),
            "valid_to": rng.day("cpto", date(2023, 3, 1), 1000),
        }
    )


def build_marketplace_customers(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Generate customers and addresses for the feed's shopper count and return customers with default zip codes."""
    (count,) = count_rows(spark, source, feed.SHOPPERS)
    with Warehouse(spark, target).run() as run:
        run_concurrently(
            spark,
            lambda: run.replace(marketplace.CUSTOMERS, customers(spark, count)),
            lambda: run.replace(marketplace.ADDRESSES, addresses(spark, count)),
        )
    customers_df = run.written[marketplace.CUSTOMERS]
    addresses_df = run.written[marketplace.ADDRESSES]
    default_zipcodes = addresses_df.filter(col("is_default") == 1).select(
        "customer_id", "zipcode"
    )
    return (
        customers_df.withColumn("region_no", label_position("region", REGIONS))
        .drop("region")
        .join(default_zipcodes, "customer_id")
    )
