"""Generate the location dimensions: regions, districts, stores and floors."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.functions.columns import nth, format_serial_name
from tallyhouse.plans.retail.size import FLOORS, RetailSize, generate_base_rows
from tallyhouse.sources.files import id_range

# Korea's provinces and metropolitan cities in id order, each with its administrative type.
REGIONS = {
    "서울": "특별시",
    "부산": "광역시",
    "대구": "광역시",
    "인천": "광역시",
    "광주": "광역시",
    "대전": "광역시",
    "울산": "광역시",
    "세종": "특별자치시",
    "경기": "도",
    "강원": "특별자치도",
    "충북": "도",
    "충남": "도",
    "전북": "특별자치도",
    "전남": "도",
    "경북": "도",
    "경남": "도",
    "제주": "특별자치도",
}

# Region ids of Seoul, Gyeonggi and Incheon.
CAPITAL_AREA = (1, 9, 4)

# Population bands (high, middle, low) and store format weights in percent (main, flagship, outlet, local).
POPULATION_BANDS = ("상", "중", "하")
STORE_FORMATS = {"본점": 12, "플래그십": 15, "아울렛": 23, "지역점": 50}

# Every store's floors from the basement up: food, luxury, women's fashion and living.
FLOOR_THEMES = {"B1": "식품관", "1F": "명품", "2F": "여성패션", "3F": "리빙"}


def regions(spark: SparkSession) -> DataFrame:
    """Generate the regions, flagging those in the capital area."""
    return id_range(spark, "region_id", len(REGIONS)).withColumns(
        {
            "region_name": nth(REGIONS, "region_id"),
            "region_type": nth(REGIONS.values(), "region_id"),
            "is_capital_area": col("region_id").isin(*CAPITAL_AREA).cast("tinyint"),
        }
    )


def districts(spark: SparkSession, size: RetailSize) -> DataFrame:
    """Generate districts, assigning 55% to the capital area and the rest uniformly across all regions."""
    df, rng = generate_base_rows(spark, "district_id", size.districts)
    capital_region = rng.choice("dist_cap", CAPITAL_AREA)
    any_region = rng.key("dist_all", len(REGIONS))
    return df.withColumns(
        {
            "region_id": rng.skewed("dist_reg", 55, capital_region, any_region),
            "district_name": format_serial_name("자치구", "district_id", 2),
            "pop_band": rng.choice("dist_pop", POPULATION_BANDS),
        }
    )


def stores(spark: SparkSession, size: RetailSize) -> DataFrame:
    """Generate stores uniformly across districts, so they inherit the districts' skew towards the capital area."""
    df, rng = generate_base_rows(spark, "store_id", size.stores)
    return df.withColumns(
        {
            "district_id": rng.key("store_dist", size.districts),
            "store_name": format_serial_name("점포", "store_id", 2),
            "store_format": rng.weighted("store_fmt", STORE_FORMATS),
            "opened_at": rng.day("store_open", date(2005, 1, 1), 6500),
            "gross_area_m2": rng.number("store_area", 20_000, 90_000),
        }
    )


def floors(spark: SparkSession, size: RetailSize) -> DataFrame:
    """Generate the same four floors for every store."""
    level = FLOORS.index_of("floor_id") + 1
    return id_range(spark, "floor_id", size.stores * FLOORS.size).withColumns(
        {
            "store_id": FLOORS.parent_of("floor_id"),
            "floor_label": nth(FLOOR_THEMES, level),
            "floor_theme": nth(FLOOR_THEMES.values(), level),
        }
    )
