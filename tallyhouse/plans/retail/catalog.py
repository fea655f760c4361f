"""Generate the retail catalog: departments, tenant brands, products and promotions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, date_add

from tallyhouse import labels
from tallyhouse.functions.arithmetic import percent_of
from tallyhouse.functions.columns import map_label, format_serial_name
from tallyhouse.functions.draws import ValueRange, KeyedRandom
from tallyhouse.operators.lookup import skew_join
from tallyhouse.plans.retail.size import FLOORS, RetailSize, generate_base_rows
from tallyhouse.session import run_concurrently
from tallyhouse.sources.files import count_rows
from tallyhouse.sources.schemas import feed, retail
from tallyhouse.sources.warehouse import Warehouse

# Department names (luxury, women's fashion, food, appliances, living, beauty) and finer-grained product categories.
DEPARTMENT_NAMES = ("명품관", "여성패션", "식품관", "가전", "리빙", "뷰티")
PRODUCT_CATEGORIES = ("의류", "잡화", "식품", "가전", "화장품", "리빙")

# Percentages of luxury, contemporary and national brands, in luxury departments and elsewhere.
LUXURY_BRAND_TIERS = {"명품": 70, "내셔널": 30}
BRAND_TIERS = {"명품": 35, "컨템포러리": 35, "내셔널": 30}

# Commission percentage by contract type: direct purchase, consignment and lease.
COMMISSION_BANDS = {
    "직매입": ValueRange(18, 8),
    "특정매입": ValueRange(28, 10),
    "임대": ValueRange(0, 1),
}

# Prices in won by department category.
PRICE_BANDS = {
    "LUXURY": ValueRange(800_000, 50, 120_000),
    "FASHION": ValueRange(90_000, 40, 12_000),
    "FOOD": ValueRange(8_000, 30, 2_000),
    "ELECTRONICS": ValueRange(300_000, 40, 50_000),
    "LIVING": ValueRange(50_000, 40, 8_000),
    "BEAUTY": ValueRange(40_000, 30, 5_000),
}

# Seasonal sale, gift event and members' day.
PROMOTION_TYPES = ("정기세일", "사은행사", "멤버십데이")


def with_department(df: DataFrame, size: RetailSize) -> DataFrame:
    """Add ``store_id`` and ``dept_category``. Both are derived from ``department_id``, so no join is needed."""
    category = KeyedRandom("department_id").choice(
        "dept_cat", labels.DEPARTMENT_CATEGORIES
    )
    return df.withColumns(
        {
            "store_id": size.in_stores.parent_of("department_id"),
            "dept_category": category,
        }
    )


def with_tenant(df: DataFrame, size: RetailSize) -> DataFrame:
    """Add ``department_id``, ``store_id`` and ``dept_category``, all derived from ``tenant_id``."""
    return with_department(
        df.withColumn("department_id", size.in_departments.parent_of("tenant_id")), size
    )


def departments(spark: SparkSession, size: RetailSize) -> DataFrame:
    """Generate departments, each on a floor of its store. Name and category are independent; reports use the category."""
    df, rng = generate_base_rows(spark, "department_id", size.departments)
    return with_department(df, size).withColumns(
        {
            "floor_id": FLOORS.child_of("store_id", rng.bucket("dept_fl", FLOORS.size)),
            "dept_name": concat(
                rng.choice("dept_nm", DEPARTMENT_NAMES),
                format_serial_name(" ", "department_id", 3),
            ),
        }
    )


def with_contract_terms(df: DataFrame) -> DataFrame:
    """Add ``contract_type`` and ``commission_rate`` (in percent), sampled deterministically per ``tenant_id``."""
    rng = KeyedRandom("tenant_id")
    with_contract_type = df.withColumn(
        "contract_type", rng.choice("tn_ctr", list(COMMISSION_BANDS))
    )
    return with_contract_type.withColumn(
        "commission_rate", rng.banded("tn_cm", "contract_type", COMMISSION_BANDS)
    )


def tenants(spark: SparkSession, size: RetailSize) -> DataFrame:
    """Generate tenant brands. Commission depends on contract type, and luxury departments skew towards luxury brands."""
    df, rng = generate_base_rows(spark, "tenant_id", size.tenants)
    luxury_tier = rng.weighted("tn_tier", LUXURY_BRAND_TIERS)
    default_tier = rng.weighted("tn_tier", BRAND_TIERS)
    return with_contract_terms(with_tenant(df, size)).withColumns(
        {
            "brand_name": format_serial_name("브랜드", "tenant_id", 3),
            "brand_tier": map_label(
                "dept_category", {"LUXURY": luxury_tier}, default_tier
            ),
        }
    )


def products(spark: SparkSession, size: RetailSize) -> DataFrame:
    """Generate products priced by department category, with a cost of 55 to 80% of the price."""
    df, rng = generate_base_rows(spark, "product_id", size.products)
    with_hierarchy = with_tenant(
        df.withColumn("tenant_id", size.in_tenants.parent_of("product_id")), size
    )
    return with_hierarchy.withColumn(
        "unit_price", rng.banded("pd_up", "dept_category", PRICE_BANDS)
    ).withColumns(
        {
            "product_name": format_serial_name("상품", "product_id", 4),
            "category": rng.choice("pd_cat", PRODUCT_CATEGORIES),
            "cost": percent_of("unit_price", rng.number("pd_cost", 55, 26)),
        }
    )


def promotions(spark: SparkSession, size: RetailSize) -> DataFrame:
    """Generate promotions, each for one category in one store and ending 3 to 20 days after it starts."""
    df, rng = generate_base_rows(spark, "promotion_id", size.promotions)
    return df.withColumn(
        "start_date", rng.day("pr_d", date(2023, 1, 1), 1080)
    ).withColumns(
        {
            "store_id": rng.key("pr_st", size.stores),
            "dept_category": rng.choice("pr_cat", labels.DEPARTMENT_CATEGORIES),
            "promo_type": rng.choice("pr_ty", PROMOTION_TYPES),
            "end_date": date_add("start_date", rng.number("pr_len", 3, 18).cast("int")),
            "budget": rng.number("pr_bg", 5_000_000, 60, step=1_000_000),
        }
    )


def build_retail_catalog(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write departments, tenants and products, matching the feed's store product count; return the product hierarchy."""
    (product_count,) = count_rows(spark, source, feed.STORE_PRODUCTS)
    size = RetailSize(products=product_count)
    with Warehouse(spark, target).run() as run:
        run_concurrently(
            spark,
            lambda: run.replace(retail.PRODUCTS, products(spark, size)),
            lambda: run.replace(retail.TENANTS, tenants(spark, size)),
            lambda: run.replace(retail.DEPARTMENTS, departments(spark, size)),
        )
    products_df, tenants_df, departments_df = map(
        run.written.get, (retail.PRODUCTS, retail.TENANTS, retail.DEPARTMENTS)
    )
    tenant_lookup = tenants_df.select("tenant_id", "department_id", "commission_rate")
    tenant_lookup = tenant_lookup.join(
        departments_df.select("department_id", "floor_id"), "department_id"
    )
    hierarchy_cols = (
        "product_id",
        "tenant_id",
        "department_id",
        "store_id",
        "floor_id",
    )
    with_hierarchy = skew_join(
        products_df, tenant_lookup, "tenant_id", spread_by="product_id"
    )
    return with_hierarchy.select(
        *hierarchy_cols, "dept_category", "unit_price", "cost", "commission_rate"
    )
