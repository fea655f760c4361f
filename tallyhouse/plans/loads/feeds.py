"""Load a text feed, writing parsed records to the target table and quarantining corrupt records."""

from pyspark.sql.functions import col, isnotnull, isnull, when

from tallyhouse.session import run_concurrently
from tallyhouse.sources.feeds import read_feed
from tallyhouse.sources.scratch import materialize, scratch_scope
from tallyhouse.sources.table import Table, optional, required
from tallyhouse.sources.warehouse import Warehouse


def corrupt_records_table(table: Table) -> Table:
    """Define the table that stores a feed's unparseable lines verbatim, including duplicates."""
    fields = (
        required("raw_line", "string"),
        required("reason", "string"),
        optional("failed_column", "string"),
    )
    return Table(f"{table.name}_unreadable", *fields)


def load_feed(
    warehouse: Warehouse, source_dir: str, file_format: str, table: Table
) -> None:
    """Overwrite ``table`` and its ``corrupt_records_table`` from "csv" or "json" lines; see ``read_feed``."""
    with scratch_scope(), warehouse.run() as run:
        lines = read_feed(run.spark, source_dir, file_format, table)
        parsed_df = materialize(
            lines.withColumn("raw_line", when(isnotnull("reason"), col("raw_line")))
        )
        run_concurrently(
            run.spark,
            lambda: run.replace(
                table, parsed_df.filter(isnull("reason")).select("values.*")
            ),
            lambda: run.replace(
                corrupt_records_table(table), parsed_df.filter(isnotnull("reason"))
            ),
        )
