"""Read tables from files using their declared schemas, without schema inference."""

import math

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import run_concurrently
from tallyhouse.sources.csv_files import TIME_FORMAT, read_csv, write_csv
from tallyhouse.sources.table import Table

FILE_FORMATS = ("parquet", "orc", "json", "csv")

# A generated table gets one partition per core once it has enough rows, and more as it grows further.
MIN_ROWS_PER_TASK = 20_000
MAX_ROWS_PER_TASK = 4_000_000


def read_table(
    spark: SparkSession, source: str, table: Table, file_format: str = "parquet"
) -> DataFrame:
    """Read the file or directory ``<source>/<table>.<format>``, failing on malformed records."""
    path = f"{source}/{table.name}.{file_format}"
    if file_format == "csv":
        return read_csv(spark, path, table)
    return (
        spark.read.schema(table.ddl)
        .option("mode", "FAILFAST")
        .format(file_format)
        .load(path)
    )


def read_tables(spark: SparkSession, source: str, *tables: Table) -> list[DataFrame]:
    """Read multiple Parquet tables from the same directory."""
    return [read_table(spark, source, table) for table in tables]


def export(df: DataFrame, path: str, file_format: str = "parquet") -> None:
    """Write a new directory of files that round-trip through ``read_table``. Fail if ``path`` already exists."""
    if file_format == "csv":
        write_csv(df, path)
    else:
        df.write.option("timestampNTZFormat", TIME_FORMAT).save(path, file_format)


def count_rows(spark: SparkSession, source: str, *tables: Table) -> list[int]:
    """Return the row count of each Parquet table, which Spark reads from the file footers."""
    return run_concurrently(
        spark, *(df.count for df in read_tables(spark, source, *tables))
    )


def id_range(spark: SparkSession, id_column: str, count: int) -> DataFrame:
    """Return IDs 1 to ``count``, with the number of partitions scaled to the row count."""
    parallelism = min(spark.sparkContext.defaultParallelism, count // MIN_ROWS_PER_TASK)
    num_partitions = max(1, parallelism, math.ceil(count / MAX_ROWS_PER_TASK))
    return spark.range(1, count + 1, 1, num_partitions).toDF(id_column)
