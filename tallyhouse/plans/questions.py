"""Storage-independent queries over a relational dataset."""

from collections.abc import Callable, Collection, Iterable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallyhouse.operators.lookup import skew_join
from tallyhouse.operators.merge import union_all
from tallyhouse.session import run_concurrently
from tallyhouse.sources.table import Table
from tallyhouse.sources.warehouse import Warehouse

Reader = Callable[[Table], DataFrame]

# A query that loads its input tables through a reader, such as ``Warehouse.read``, and returns its result.
Question = Callable[[Reader], DataFrame]


def make_question(
    transformation: Callable[..., DataFrame], *tables: Table, **options: object
) -> Question:
    """Build a ``Question`` that reads ``tables`` and applies ``transformation`` to them."""
    return lambda read: transformation(*map(read, tables), **options)


def during(warehouse: Warehouse, months: Collection[date] | DataFrame) -> Reader:
    """Return a reader that restricts any query to ``months``, in a form accepted by ``Warehouse.read_months``.

    Month-partitioned tables are pruned to those months. The filter cascades through non-nullable foreign keys, for
    example from orders to their lines and on to reviews. All other tables are read in full.
    """
    stored_tables = warehouse.tables()

    def read_filtered(table: Table) -> DataFrame | None:
        if table.filing.month_of:
            return warehouse.read_months(table, months)
        foreign_keys = (
            f
            for f in table.fields
            if not f.nullable and f.parent in stored_tables and f.parent != table.name
        )
        for field in foreign_keys:
            if (parent_df := read_filtered(stored_tables[field.parent])) is not None:
                parent_keys = parent_df.select(*stored_tables[field.parent].key).toDF(
                    field.name
                )
                return skew_join(
                    warehouse.read(table),
                    parent_keys,
                    field.name,
                    "left_semi",
                    spread_by=table.key[0],
                )
        return None

    def read(table: Table) -> DataFrame:
        filtered_df = read_filtered(warehouse.declared(table.name))
        return (
            warehouse.read(table)
            if filtered_df is None
            else filtered_df.select(*table.columns)
        )

    return read


def combine_answers(warehouse: Warehouse, questions: Iterable[Question]) -> DataFrame:
    """Union the query results into ``exercise`` (the 1-based query number) and ``entity_id`` (its first column)."""
    results = run_concurrently(
        warehouse.spark, *(partial(question, warehouse.read) for question in questions)
    )
    return union_all(
        result.select(
            lit(number).alias("exercise"), col(result.columns[0]).alias("entity_id")
        )
        for number, result in enumerate(results, 1)
    )
