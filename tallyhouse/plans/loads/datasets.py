"""Load any set of declared tables in a single run, overwriting data from previous runs."""

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tallyhouse.functions.columns import coalesce_zero
from tallyhouse.operators.merge import union_all
from tallyhouse.operators.screening import ValidationResult, validate_and_deduplicate
from tallyhouse.plans.audits.datasets import require_unique_keys
from tallyhouse.session import run_concurrently
from tallyhouse.sources.files import read_table
from tallyhouse.sources.scratch import scratch_scope
from tallyhouse.sources.table import Table, required
from tallyhouse.sources.warehouse import Run, Warehouse


def quarantine_table(table: Table) -> Table:
    """Define the quarantine table, which stores each distinct rejected row with its reason and occurrence count."""
    rejection_fields = (
        required("failed_column", "string"),
        required("reason", "string"),
        required("copies", "bigint"),
    )
    return Table(
        f"{table.name}_rejected", *table.fields, *rejection_fields, key=table.key
    )


def write_with_quarantine(
    run: Run, table: Table, validation_result: ValidationResult
) -> DataFrame:
    """Write accepted rows to ``table`` and rejected rows to its quarantine table; return the loaded rows."""
    loaded_df, _ = run_concurrently(
        run.spark,
        lambda: run.replace(table, validation_result.accepted),
        lambda: run.replace(quarantine_table(table), validation_result.rejected),
    )
    return loaded_df


def build_load_report(run: Run, tables: Iterable[Table]) -> DataFrame:
    """Return ``table_name``, ``loaded_rows`` and ``rejected_rows`` for each table, counted from the run's output."""
    written_by_name = {table.name: df for table, df in run.written.items()}
    counts = []
    for table in tables:
        table_name_col = lit(table.name).alias("table_name")
        counts.append(
            written_by_name[table.name].agg(
                table_name_col, count("*").alias("loaded_rows")
            )
        )
        if (
            rejected_df := written_by_name.get(quarantine_table(table).name)
        ) is not None:
            counts.append(
                rejected_df.agg(table_name_col, F.sum("copies").alias("rejected_rows"))
            )
    totals = (
        coalesce_zero(F.sum(column)).alias(column)
        for column in ("loaded_rows", "rejected_rows")
    )
    return union_all(counts).groupBy("table_name").agg(*totals)


def load_dataset(warehouse: Warehouse, batches: Mapping[Table, DataFrame]) -> DataFrame:
    """Load each table from its batch, enforcing key and column constraints, and return the load report.

    Foreign keys are not enforced because parent rows may arrive in a later load; the audits detect orphaned rows.
    """

    def load_table(run: Run, table: Table) -> None:
        write_with_quarantine(
            run,
            table,
            validate_and_deduplicate(
                table.coerce(batches[table]), table.key, table.rules
            ),
        )

    with scratch_scope(), warehouse.run() as run:
        run_concurrently(
            run.spark, *(partial(load_table, run, table) for table in batches)
        )
    return build_load_report(run, batches)


def copy_tables(warehouse: Warehouse, source: str, tables: Iterable[Table]) -> None:
    """Load Parquet tables unchanged. Nothing is published if any table has duplicate keys."""
    with warehouse.run() as run:
        run_concurrently(
            run.spark,
            *(
                partial(run.replace, t, read_table(run.spark, source, t))
                for t in tables
            ),
        )
        require_unique_keys(run.written)
