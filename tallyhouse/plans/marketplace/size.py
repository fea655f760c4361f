"""Row counts for a generated marketplace dataset."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.functions.draws import KeyedRandom
from tallyhouse.sources.files import id_range

COUPON_COUNT = 150
YEARS = range(2023, 2026)


@dataclass(frozen=True)
class MarketplaceSize:
    """Order, customer and product row counts, from which the other table sizes are derived."""

    orders: int = 250_000
    customers: int = 80_000
    products: int = 20_000

    @property
    def sellers(self) -> int:
        return max(1, self.products // 10)

    @property
    def sessions(self) -> int:
        return self.orders * 8 // 5

    @property
    def carts(self) -> int:
        return self.orders * 4 // 5


def top_decile_count(count: int) -> int:
    """Return the number of hot keys in a table: the lowest 10% of its ids, and at least one."""
    return max(1, count // 10)


def generate_rows(
    spark: SparkSession, id_column: str, count: int
) -> tuple[DataFrame, KeyedRandom]:
    """Return rows with ids 1 to ``count`` and a random generator keyed by the zero-based row number."""
    return id_range(spark, id_column, count), KeyedRandom(col(id_column) - 1)
