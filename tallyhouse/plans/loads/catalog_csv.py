"""CSV export and import for the product catalog."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.csv_files import LINE_ENDING, read_csv, write_csv
from tallyhouse.sources.files import read_table
from tallyhouse.sources.schemas import feed
from tallyhouse.sources.scratch import create_scratch_folder


def csv_catalog_round_trip(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Export products to a new ``<target>/products.csv`` directory, then read them back and return the result."""
    path = f"{target or create_scratch_folder(spark)}/{feed.PRODUCTS.name}.csv"
    write_csv(read_table(spark, source, feed.PRODUCTS), path)
    return read_csv(spark, path, feed.PRODUCTS, LINE_ENDING)
