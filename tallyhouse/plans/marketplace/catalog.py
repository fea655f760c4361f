"""Generate the catalog: a three-level category tree, sellers and their products."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from tallyhouse.functions.arithmetic import percent_of
from tallyhouse.functions.columns import nth, format_serial_name
from tallyhouse.functions.draws import KeyedRandom
from tallyhouse.functions.layout import RoundRobinAssignment
from tallyhouse.operators.hierarchy import get_ancestors, with_hierarchy_levels
from tallyhouse.operators.lookup import skew_join
from tallyhouse.operators.merge import union_all
from tallyhouse.plans.marketplace.size import (
    MarketplaceSize,
    generate_rows,
    top_decile_count,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.files import count_rows, id_range, read_table, read_tables
from tallyhouse.sources.schemas import feed, marketplace
from tallyhouse.sources.warehouse import Run, Warehouse

# Root category names in id order, mapped to the name prefix of their middle categories.
ROOT_CATEGORIES = {
    "패션의류": "패션",
    "뷰티": "뷰티",
    "디지털가전": "가전",
    "식품": "식품",
    "리빙홈": "리빙",
    "스포츠레저": "스포츠",
    "유아동": "유아동",
    "도서문구": "도서",
    "반려동물": "반려",
    "헬스건강": "헬스",
}
FASHION_ROOT = 1
BEAUTY_ROOT = 2
ELECTRONICS_ROOT = 3
BOOKS_ROOT = 8
MIDDLE_CATEGORY_COUNT = 50
LEAF_CATEGORY_COUNT = 240
LAST_ROOT_ID = len(ROOT_CATEGORIES)
LAST_MIDDLE_ID = LAST_ROOT_ID + MIDDLE_CATEGORY_COUNT

# Regions shared by sellers, customers and shipments.
REGIONS = ("서울", "경기", "부산", "대구", "인천", "광주", "대전")

# Sampling weights for seller type (first-party, third-party), seller status (active, dormant, closed) and
# product status (on sale, sold out, discontinued).
SELLER_TYPES = {"자사": 8, "입점": 92}
SELLER_STATUSES = {"활성": 8, "휴면": 1, "계약종료": 1}
PRODUCT_STATUSES = {"판매중": 8, "품절": 1, "단종": 1}

LEVELS = ("leaf", "middle", "root")


def generate_category_tree(spark: SparkSession) -> DataFrame:
    """Generate root, middle and leaf categories, assigning ids level by level and parents round-robin."""
    number = col("number")
    root_id = RoundRobinAssignment(len(ROOT_CATEGORIES)).parent_of(number)
    roots = id_range(spark, "number", len(ROOT_CATEGORIES)).withColumns(
        {
            "category_id": number,
            "depth": lit(1),
            "name": nth(ROOT_CATEGORIES, number),
            "sort_order": number,
        }
    )
    middle_categories = id_range(spark, "number", MIDDLE_CATEGORY_COUNT).withColumns(
        {
            "category_id": number + LAST_ROOT_ID,
            "parent_id": root_id,
            "depth": lit(2),
            "name": concat(
                nth(ROOT_CATEGORIES.values(), root_id),
                format_serial_name("-중", number, 2),
            ),
            "sort_order": number - 1,
        }
    )
    leaves = id_range(spark, "number", LEAF_CATEGORY_COUNT).withColumns(
        {
            "category_id": number + LAST_MIDDLE_ID,
            "parent_id": RoundRobinAssignment(MIDDLE_CATEGORY_COUNT).parent_of(number)
            + LAST_ROOT_ID,
            "depth": lit(3),
            "name": format_serial_name("소분류-", number, 3),
            "sort_order": number - 1,
        }
    )
    return union_all([roots, middle_categories, leaves])


def sellers(spark: SparkSession, count: int) -> DataFrame:
    """Generate sellers, mostly active third parties, with ratings from 3.00 to 4.99."""
    df, rng = generate_rows(spark, "seller_id", count)
    return df.withColumns(
        {
            "seller_name": format_serial_name("셀러", "seller_id", 4),
            "seller_type": rng.weighted("stype", SELLER_TYPES),
            "region": rng.choice("sreg", REGIONS),
            "rating": rng.number("srate", 300, 200).cast("decimal(3,0)") / 100,
            "onboarded_at": rng.day("sonb", date(2022, 6, 1), 900),
            "status": rng.weighted("sstat", SELLER_STATUSES),
        }
    )


def products(spark: SparkSession, count: int, seller_count: int) -> DataFrame:
    """Generate products in leaf categories, assigning 60% to the top decile of sellers and the rest to any seller."""
    df, rng = generate_rows(spark, "product_id", count)
    top_seller = rng.key("pslr_top", top_decile_count(seller_count))
    any_seller = rng.key("pslr_all", seller_count)
    products_df = df.withColumns(
        {
            "seller_id": rng.skewed("pslr_w", 60, top_seller, any_seller),
            "category_id": rng.number("pcat", LAST_MIDDLE_ID + 1, LEAF_CATEGORY_COUNT),
            "product_name": format_serial_name("상품-", "product_id", 5),
            "brand": format_serial_name("BRAND", rng.key("pbrand", 300), 3),
            "list_price": rng.number("pprice", 1000, 200, step=1000),
            "status": rng.weighted("pstat", PRODUCT_STATUSES),
            "launched_at": rng.day("plaunch", date(2022, 1, 1), 1400),
        }
    )
    return with_cost(products_df)


def with_cost(products: DataFrame) -> DataFrame:
    """Set each product's ``cost`` to a deterministic 40 to 75% of its list price."""
    return products.withColumn(
        "cost",
        percent_of("list_price", KeyedRandom("product_id").number("pcost", 40, 36)),
    )


def write_catalog(run: Run, size: MarketplaceSize) -> tuple[DataFrame, DataFrame]:
    """Write the category, seller and product tables and return the written products and categories."""
    spark = run.spark
    written_products, written_categories, _ = run_concurrently(
        spark,
        lambda: run.replace(
            marketplace.PRODUCTS, products(spark, size.products, size.sellers)
        ),
        lambda: run.replace(marketplace.CATEGORY, generate_category_tree(spark)),
        lambda: run.replace(marketplace.SELLERS, sellers(spark, size.sellers)),
    )
    return written_products, written_categories


def with_category_path(
    products: DataFrame,
    categories: DataFrame,
    attributes: Sequence[str] = (),
    how: str = "left",
) -> DataFrame:
    """Add the parent (``middle_id``) and grandparent (``root_id``) of each product's category, or null if unmatched.

    Each of ``attributes`` is added for all three levels, e.g. ``leaf_name``, ``middle_name``, ``root_name``.
    """
    hierarchy_args = categories, "category_id", "parent_id"
    return with_hierarchy_levels(
        products, *hierarchy_args, LEVELS, attributes, how, spread_by="product_id"
    )


def product_roots(
    products: DataFrame, categories: DataFrame, how: str = "left"
) -> DataFrame:
    """Return each product's ``root_id``. ``how="inner"`` drops products whose category or its parent is missing."""
    product_paths = with_category_path(
        products.select("product_id", "category_id"), categories, how=how
    )
    return product_paths.select("product_id", "root_id")


def build_marketplace_catalog(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Generate a catalog matching the feed's product count and return the products with their category paths."""
    (count,) = count_rows(spark, source, feed.PRODUCTS)
    with Warehouse(spark, target).run() as run:
        write_catalog(run, MarketplaceSize(products=count))
    return with_category_path(
        run.written[marketplace.PRODUCTS], run.written[marketplace.CATEGORY]
    ).select(
        "product_id",
        "seller_id",
        "category_id",
        "middle_id",
        "root_id",
        "brand",
        "list_price",
        "status",
        "launched_at",
    )


def backfill_product_cost(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Backfill ``cost`` for every product, overwriting any existing value."""
    products_df = with_cost(read_table(spark, source, feed.PRODUCTS))
    return (
        Warehouse(spark, target)
        .replace(feed.PRODUCTS, products_df)
        .select("product_id", "list_price", "cost")
    )


def product_category_paths(spark: SparkSession, source: str) -> DataFrame:
    """Return each product with the ids and names of its leaf, middle and root categories."""
    products_df, categories = read_tables(spark, source, feed.PRODUCTS, feed.CATEGORIES)
    return with_category_path(
        products_df.select("product_id", "category_id"), categories, ["name"]
    ).select(
        "product_id",
        "category_id",
        "leaf_name",
        "middle_id",
        "middle_name",
        "root_id",
        "root_name",
    )


def product_category_ancestors(spark: SparkSession, source: str) -> DataFrame:
    """Return each product's category and all of its ancestors, at any depth, with their distances."""
    products_df, categories = read_tables(spark, source, feed.PRODUCTS, feed.CATEGORIES)
    ancestors = get_ancestors(categories, "category_id", "parent_id")
    pairs = skew_join(
        products_df.select("product_id", "category_id"),
        ancestors,
        "category_id",
        spread_by="product_id",
    )
    return pairs.select("product_id", "ancestor_id", "distance", "is_root")
