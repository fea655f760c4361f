"""Translate a table's ``StorageLayout`` into Spark partitioning, bucketing and Parquet options."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import call_function, col, lit, pmod, xxhash64

from tallyhouse.functions.periods import month_of
from tallyhouse.operators.lookup import find_hot_keys
from tallyhouse.sources.sizes import estimate_size_bytes, is_small
from tallyhouse.sources.table import Table

MONTH, BLOCK = "month", "block"
DERIVED_PARTITION_TYPES = {MONTH: "date", BLOCK: "int"}

# Approximate number of contiguous ID ranges per block partition.
RUNS_PER_BLOCK = 16

BUCKET_BYTES = 128 << 20
MAX_BUCKETS = 100_000

# Each row group's Bloom filter on the key uses 4 bytes per row.
BLOOM_FILTER_FPP = 1e-5
ROW_GROUP_ROWS = 1_000_000
BLOOM_FILTER_BYTES = 4 << 20


def derived_partitions(table: Table) -> dict[str, Column]:
    """Return the expressions for partition columns derived from other columns, keyed by name."""
    layout, partition_exprs = table.filing, {}
    if layout.month_of:
        partition_exprs[MONTH] = month_of(layout.month_of)
    if layout.blocks:
        leading_key, *other_keys = (
            col(name).cast(table.field(name).type) for name in table.key
        )
        range_index = call_function(
            "div", leading_key, lit(max(1, layout.block_rows // RUNS_PER_BLOCK))
        )
        partition_exprs[BLOCK] = pmod(
            xxhash64(range_index, *other_keys), layout.blocks
        ).cast("int")
    return partition_exprs


def get_partition_columns(table: Table) -> list[str]:
    return [*table.partition_by, *derived_partitions(table)]


def repartition_for_write(table: Table, df: DataFrame) -> DataFrame:
    """Put partition columns last and repartition to avoid small files. Spark splits oversized partitions."""
    partition_columns = get_partition_columns(table)
    df = df.withColumns(derived_partitions(table)).select(
        *(c for c in table.columns if c not in partition_columns), *partition_columns
    )
    if table.filing.buckets:
        return df.repartition(table.filing.buckets, table.filing.bucket_by)
    return df.hint("rebalance", *partition_columns) if partition_columns else df


def write_options(table: Table) -> dict[str, str]:
    """Return the options stored in the catalog and applied to every write to the table."""
    options = {"partitionOverwriteMode": "dynamic"}
    if (
        table.filing.key_filter
        and not table.filing.blocks
        and table.field(table.key[0]).type.endswith("int")
    ):
        options |= {
            f"parquet.bloom.filter.enabled#{table.key[0]}": "true",
            f"parquet.bloom.filter.fpp#{table.key[0]}": str(BLOOM_FILTER_FPP),
            f"parquet.bloom.filter.candidates.number#{table.key[0]}": "10",
            "parquet.bloom.filter.adaptive.enabled": "true",
            "parquet.bloom.filter.max.bytes": str(BLOOM_FILTER_BYTES),
            "parquet.block.row.count.limit": str(ROW_GROUP_ROWS),
        }
    return options


def save_table(table: Table, df: DataFrame, table_name: str) -> None:
    """Write the output of ``repartition_for_write`` as a new managed table."""
    writer = df.write.options(**write_options(table))
    layout = table.filing
    if layout.buckets:
        writer = writer.bucketBy(layout.buckets, layout.bucket_by).sortBy(
            layout.bucket_by
        )
    writer.saveAsTable(
        table_name, "parquet", partitionBy=get_partition_columns(table) or None
    )


def build_table_ddl(table: Table) -> str:
    """Build the CREATE TABLE clauses that follow the table name, for files written by ``save_table``."""
    derived_ddl = "".join(
        f", {name} {DERIVED_PARTITION_TYPES[name]}"
        for name in derived_partitions(table)
    )
    options = ", ".join(
        f"{name!r} = {value!r}" for name, value in write_options(table).items()
    )
    clauses = [f"({table.ddl}{derived_ddl}) USING parquet OPTIONS ({options})"]
    bucket_column = table.filing.bucket_by
    if partition_columns := get_partition_columns(table):
        clauses.append(f"PARTITIONED BY (`{'`, `'.join(partition_columns)}`)")
    if table.filing.buckets:
        clauses.append(
            f"CLUSTERED BY (`{bucket_column}`) SORTED BY (`{bucket_column}`) INTO {table.filing.buckets} BUCKETS"
        )
    return " ".join(clauses)


def co_bucket_tables(
    tables: Sequence[Table], bucket_column: str, largest_df: DataFrame
) -> list[Table]:
    """Return table definitions bucketed identically on ``bucket_column``, for shuffle-free joins and aggregations.

    The bucket count is based on ``largest_df``, a scan roughly the size of the largest table. Each bucket is read by
    a single task, so the definitions are returned unchanged if ``largest_df`` has a hot key.
    """
    if (
        not is_small(largest_df)
        and find_hot_keys(largest_df, [bucket_column]) is not None
    ):
        return list(tables)
    parallelism = largest_df.sparkSession.sparkContext.defaultParallelism
    num_buckets = min(
        max(parallelism, math.ceil(estimate_size_bytes(largest_df) / BUCKET_BYTES)),
        MAX_BUCKETS,
    )
    return [
        table.filed(bucket_by=bucket_column, buckets=num_buckets) for table in tables
    ]
