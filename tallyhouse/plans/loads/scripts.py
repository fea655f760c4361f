"""Import and export flat tables as SQL scripts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, lit

from tallyhouse.operators.audit import find_duplicate_keys, assert_no_findings
from tallyhouse.operators.merge import union_all
from tallyhouse.session import run_concurrently
from tallyhouse.sources.files import read_table
from tallyhouse.sources.schemas import feed
from tallyhouse.sources.scratch import create_scratch_folder, scratch_scope
from tallyhouse.sources.script_reader import (
    WHOLE_FILE_BYTES,
    TableLifespan,
    ScriptCatalog,
)
from tallyhouse.sources.sql_scripts import write_scripts
from tallyhouse.sources.table import Table
from tallyhouse.sources.warehouse import Warehouse

EXPORTED_TABLES = (
    feed.CATEGORIES,
    feed.PRODUCTS,
    feed.SHOPPERS,
    feed.STORE_SALES,
    feed.SALE_ITEMS,
)


def import_scripts(
    warehouse: Warehouse, source_dir: str, whole_file_bytes: int = WHOLE_FILE_BYTES
) -> dict[Table, DataFrame]:
    """Load and return the tables created by a directory of SQL scripts; see ``ScriptCatalog``.

    Existing tables with the same names are overwritten, and tables dropped without being recreated are removed.
    Nothing changes if a statement is invalid or a primary key is duplicated.
    """

    def load_table(lifespan: TableLifespan) -> None:
        written_df = run.replace(lifespan.table, catalog.rows(lifespan))
        if lifespan.has_primary_key:
            assert_no_findings(
                find_duplicate_keys(written_df, lifespan.table.key),
                f"primary keys of {lifespan.table.name} repeat or are null",
            )

    with scratch_scope(), warehouse.run() as run:
        catalog = ScriptCatalog(run.spark, source_dir, whole_file_bytes)
        run_concurrently(
            run.spark,
            *(partial(load_table, lifespan) for lifespan in catalog.live.values()),
        )
    for name in catalog.dropped - catalog.live.keys():
        warehouse.drop(name)
    return run.written


def sql_script_export(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Export five tables as idempotent scripts of 200-row INSERTs; return each statement's key range and checksum."""
    dfs_by_table = {
        table: read_table(spark, source, table) for table in EXPORTED_TABLES
    }
    checksum = crc32("statement").alias("checksum")
    return union_all(
        statements.select(lit(table.name).alias("table_name"), "*", checksum).drop(
            "statement"
        )
        for table, statements in write_scripts(
            dfs_by_table, target or create_scratch_folder(spark)
        ).items()
    )
