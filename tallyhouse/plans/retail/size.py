"""Size configuration for the synthetic retail dataset."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.draws import KeyedRandom
from tallyhouse.functions.layout import BlockAssignment, RoundRobinAssignment
from tallyhouse.sources.files import count_rows, id_range
from tallyhouse.sources.schemas import feed

FLOORS = BlockAssignment(4)
SNAPSHOTS_PER_PRODUCT = 40


@dataclass(frozen=True)
class RetailSize:
    """Row counts. Round-robin assignment maps departments to stores, tenants to departments and products to tenants."""

    sales: int = 250_000
    members: int = 50_000
    districts: int = 60
    stores: int = 30
    departments: int = 200
    tenants: int = 400
    products: int = 3_000
    employees: int = 3_000
    promotions: int = 300

    @property
    def visits(self) -> int:
        return self.sales * 3 // 5

    @property
    def busy_stores(self) -> int:
        return max(1, self.stores * 2 // 5)

    @property
    def in_stores(self) -> RoundRobinAssignment:
        return RoundRobinAssignment(self.stores)

    @property
    def in_departments(self) -> RoundRobinAssignment:
        return RoundRobinAssignment(self.departments)

    @property
    def in_tenants(self) -> RoundRobinAssignment:
        return RoundRobinAssignment(self.tenants)


def get_size_from_feed(spark: SparkSession, source: str) -> RetailSize:
    """Return a ``RetailSize`` whose sale and member counts match the feed's store sales and shoppers."""
    sale_count, shopper_count = count_rows(
        spark, source, feed.STORE_SALES, feed.SHOPPERS
    )
    return RetailSize(sales=sale_count, members=max(1, shopper_count))


def generate_base_rows(
    spark: SparkSession, key_column: str, count: int
) -> tuple[DataFrame, KeyedRandom]:
    """Return a DataFrame of IDs 1 to ``count`` and a deterministic random generator keyed on the ID."""
    return id_range(spark, key_column, count), KeyedRandom(key_column)
