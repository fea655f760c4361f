"""Generic data quality audits driven by table definitions."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial, reduce
from operator import or_
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_if,
    crc32,
    expr,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from tallyhouse.functions.columns import coalesce_zero
from tallyhouse.functions.rules import ValidationRule
from tallyhouse.operators.audit import (
    find_duplicate_id_blocks,
    find_duplicate_keys,
    find_orphan_keys,
    assert_no_findings,
    count_rule_violations,
)
from tallyhouse.operators.merge import union_all
from tallyhouse.session import run_concurrently
from tallyhouse.sources.table import Field, Table
from tallyhouse.sources.warehouse import Run, Warehouse

Dataset = Mapping[Table, DataFrame]
Profiles = Mapping[Table, Mapping[str, Any]]


class Relation(NamedTuple):
    """A foreign key from ``column`` of ``child`` to the key of ``parent``."""

    child: Table
    column: str
    parent: Table


def find_key_violations(dataset: Dataset) -> DataFrame:
    """Return ``table_name``, ``key_value`` and ``row_count`` for every duplicate or null key.

    Keys must be single integer columns. A cheap pre-check limits per-key counting to the affected tables.
    """
    duplicate_blocks = union_all(
        find_duplicate_id_blocks(df, *table.key).select(lit(table.name).alias("name"))
        for table, df in dataset.items()
    )
    flagged_tables = {row.name for row in duplicate_blocks.distinct().collect()}
    return union_all(
        find_duplicate_keys(df.filter(lit(table.name in flagged_tables)), table.key)
        .select(lit(table.name), "*")
        .toDF("table_name", "key_value", "row_count")
        for table, df in dataset.items()
    )


def get_relations(dataset: Dataset) -> list[Relation]:
    """Return the declared foreign keys whose child and parent tables are both in the dataset."""
    by_name = {table.name: table for table in dataset}
    return [
        Relation(table, f.name, by_name[f.parent])
        for table in dataset
        for f in table.fields
        if f.parent in by_name
    ]


def find_orphan_references(
    dataset: Dataset, relations: Sequence[Relation]
) -> DataFrame:
    """Return ``child_table``, ``child_column``, ``missing_key`` and ``row_count`` for every orphaned foreign key."""
    return union_all(
        find_orphan_keys(dataset[child], column, dataset[parent], *parent.key).select(
            lit(child.name).alias("child_table"), lit(column).alias("child_column"), "*"
        )
        for child, column, parent in relations
    )


def summarize_rule_violations(
    dataset: Dataset, rules: Mapping[Table, Sequence[ValidationRule]]
) -> DataFrame:
    """Count ``violations`` per ``table_name``, ``column_name`` and ``rule``, including rules with none."""
    return union_all(
        count_rule_violations(dataset[table], rules[table]).select(
            lit(table.name).alias("table_name"), "*"
        )
        for table in rules
    )


def column_checksums(dataset: Dataset) -> DataFrame:
    """Return each column's position, type, row count, null count and ``checksum`` for cross-system comparison.

    The checksum is the sum, modulo 2 ** 32, of the CRC-32 of each ``key:value`` pair. The key is the row's first
    column, and timestamps are encoded as epoch microseconds. It ignores row order but ties each value to its row.
    """

    def build_column_stats(table: Table, position: int, field: Field) -> Column:
        value = col(field.name)
        if field.type == "timestamp_ntz":
            value = (
                (value - expr("TIMESTAMP_NTZ '1970-01-01'")).cast("decimal(20,6)")
                * 10**6
            ).cast("bigint")
        hash_input = concat(
            col(table.columns[0]).cast("string"), lit(":"), value.cast("string")
        )
        return struct(
            lit(table.name).alias("table_name"),
            lit(field.name).alias("column_name"),
            lit(position).alias("position"),
            lit(field.type).alias("data_type"),
            count("*").alias("row_count"),
            count_if(isnull(field.name)).alias("null_count"),
            (coalesce_zero(F.sum(crc32(hash_input).cast("decimal(10,0)"))) % 2**32)
            .cast("bigint")
            .alias("checksum"),
        )

    def summarize_table(table: Table, df: DataFrame) -> DataFrame:
        column_stats = (
            build_column_stats(table, *entry) for entry in enumerate(table.fields, 1)
        )
        return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))

    return union_all(summarize_table(*entry) for entry in dataset.items())


def require_unique_keys(dataset: Dataset) -> None:
    """Raise an ``AuditError`` if any table has a duplicate or null key."""
    assert_no_findings(find_key_violations(dataset), "keys repeat or are null")


@contextmanager
def audited_run(warehouse: Warehouse) -> Iterator[Run]:
    """Yield a run that profiles its tables on write and is published only if ``validate_dataset`` passes."""
    with warehouse.run(metrics=profile_figures) as run:
        yield run
        validate_dataset(run.written, run.observed)


def validate_dataset(dataset: Dataset, profiles: Profiles | None = None) -> None:
    """Raise an ``AuditError`` on any key uniqueness, column rule or referential integrity violation.

    A single-row profile of each table covers most checks; detailed audits run only where it cannot rule out a
    violation. If ``profiles`` is provided, only the key columns of valid tables are scanned.
    """
    spark = next(iter(dataset.values())).sparkSession
    profile_tasks = (
        ()
        if profiles
        else (df.agg(*profile_figures(table)).first for table, df in dataset.items())
    )
    _, *profile_rows = run_concurrently(
        spark, partial(require_unique_keys, dataset), *profile_tasks
    )
    profiles = profiles or dict(zip(dataset, profile_rows))

    rules_to_check = {
        table: table.rules
        for table in dataset
        if profiles[table]["rows_breaking_rules"]
    }
    if rules_to_check:
        assert_no_findings(
            summarize_rule_violations(dataset, rules_to_check).filter(
                col("violations") > 0
            ),
            "column rules are broken",
        )
    relations_to_check = [
        relation
        for relation in get_relations(dataset)
        if not _is_covered_by_parent_range(relation, profiles)
    ]
    if relations_to_check:
        assert_no_findings(
            find_orphan_references(dataset, relations_to_check), "parents are missing"
        )


def profile_figures(table: Table) -> list[Column]:
    """Build aggregates for ``rows_breaking_rules`` and each primary and foreign key's (min, max, non-null count)."""
    key_cols = [
        field.name for field in table.fields if field.parent or field.name in table.key
    ]
    key_stats = (
        struct(F.min(name), F.max(name), count(name)).alias(name) for name in key_cols
    )
    has_violation = reduce(or_, (rule.broken() for rule in table.rules), lit(False))
    return [count(when(has_violation, True)).alias("rows_breaking_rules"), *key_stats]


def _is_covered_by_parent_range(relation: Relation, profiles: Profiles) -> bool:
    """Check whether all foreign keys fall within a contiguous range of unique parent ids, making a join unnecessary."""
    child_min, child_max, child_count = profiles[relation.child][relation.column]
    parent_min, parent_max, parent_count = profiles[relation.parent][
        relation.parent.key[0]
    ]
    is_contiguous = parent_count > 0 and parent_max - parent_min + 1 == parent_count
    return child_count == 0 or (
        is_contiguous and parent_min <= child_min and child_max <= parent_max
    )
