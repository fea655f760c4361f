"""Data quality checks for constraints that files do not enforce: primary and foreign keys, column rules and totals."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bool_or,
    call_function,
    col,
    collect_set,
    count,
    count_if,
    inline,
    isnull,
    lit,
    shiftright,
    struct,
    when,
)

from tallyhouse.functions.columns import as_names, first_match, coalesce_zero
from tallyhouse.functions.rules import ValidationRule

MAX_ERROR_EXAMPLES = 5
DUPLICATE_KEY = "duplicate_key"

# Maps each stored header amount to the line-item total it should equal.
HEADER_TO_LINE_COLUMNS = {
    "stored_gross": "line_gross",
    "stored_discount": "line_discount",
    "stored_total": "line_total",
}


class AuditError(Exception):
    """Raised when a table fails an audit and must not be published."""


class BatchRejectedError(AuditError):
    """Raised when an entire batch is rejected because ``bad_rows`` of its rows are invalid."""

    def __init__(self, offered_rows: int, bad_rows: int, faults: Sequence[str]) -> None:
        super().__init__(
            f"the batch was refused; {bad_rows} of {offered_rows} rows are bad: {', '.join(faults)}"
        )
        self.offered_rows = offered_rows
        self.bad_rows = bad_rows
        self.faults = faults


def validate_batch(
    batch: DataFrame,
    key: Sequence[str],
    rules: Sequence[ValidationRule],
    existing_keys: DataFrame | None,
) -> int:
    """Return the batch's row count, or raise ``BatchRejectedError`` on a rule violation or a duplicate or existing key."""
    first_violation = first_match(
        (rule.broken(), index) for index, rule in enumerate(rules)
    ).cast("int")
    entries = batch.select(
        struct(*key).alias("key"),
        lit(True).alias("offered"),
        first_violation.alias("rule"),
    )
    if existing_keys is not None:
        entries = entries.union(
            existing_keys.select(struct(*key), lit(False), lit(None))
        )
    is_duplicate = count("*") > 1
    key_stats = entries.groupBy("key").agg(
        count_if("offered").alias("rows"),
        when(is_duplicate, count_if("offered")).otherwise(count("rule")).alias("bad"),
        F.min("rule").alias("rule"),
        is_duplicate.alias("is_shared"),
    )
    totals = (
        coalesce_zero(F.sum("rows")),
        F.sum("bad"),
        collect_set("rule"),
        bool_or("is_shared"),
    )
    row_count, invalid_count, violated_rules, has_duplicates = key_stats.agg(
        *totals
    ).first()
    if invalid_count:
        errors = [
            f"{rules[index].column} {rules[index].reason}"
            for index in sorted(violated_rules)
        ]
        raise BatchRejectedError(
            row_count,
            invalid_count,
            [*errors, DUPLICATE_KEY] if has_duplicates else errors,
        )
    return row_count


def assert_no_findings(findings: DataFrame, message: str) -> None:
    """Raise an ``AuditError`` with a few example rows if ``findings`` is not empty."""
    # An unsorted take scans a few partitions at a time; sorting makes it scan all of them in parallel.
    examples = findings.orderBy(findings[0]).take(MAX_ERROR_EXAMPLES)
    if examples:
        raise AuditError(f"{message}, for example {[row.asDict() for row in examples]}")


def find_duplicate_keys(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Return the keys that are duplicated or contain a null, with their ``row_count``."""
    key = as_names(key)
    key_counts = df.groupBy(*key).agg(count("*").alias("row_count"))
    return key_counts.filter(reduce(or_, map(isnull, key), col("row_count") > 1))


def find_duplicate_id_blocks(df: DataFrame, key: str) -> DataFrame:
    """Return the blocks of 64 consecutive ids that have more rows than distinct ids.

    The result is empty if and only if ``key`` is unique and non-null. Each block's ids form one bitmap. When the data
    is clustered by id, this shuffles 1/64 as much as ``find_duplicate_keys``, but it does not identify the duplicate id.
    """
    ids = col(key).cast("bigint")
    id_bit = call_function(
        "shiftleft", lit(1).cast("bigint"), ids.bitwiseAND(63).cast("int")
    )
    blocks = df.groupBy(shiftright(ids, 6).alias("block"))
    block_counts = blocks.agg(
        (count("*") - coalesce_zero(bit_count(bit_or(id_bit)))).alias("surplus_rows")
    )
    return block_counts.filter(col("surplus_rows") > 0)


def find_orphan_keys(
    child: DataFrame, foreign_key: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    """Return each non-null ``foreign_key`` value missing from the parent as ``missing_key``, with its ``row_count``."""
    child_keys = child.select(col(foreign_key).alias("missing_key")).dropna()
    key_counts = child_keys.groupBy("missing_key").agg(count("*").alias("row_count"))
    return key_counts.join(
        parent.select(col(parent_key).alias("missing_key")), "missing_key", "left_anti"
    )


def count_rule_violations(df: DataFrame, rules: Sequence[ValidationRule]) -> DataFrame:
    """Return one row per rule with ``column_name``, ``rule`` and the number of ``violations``, using a single scan."""
    counts = [
        struct(
            lit(rule.column).alias("column_name"),
            lit(rule.name).alias("rule"),
            count_if(rule.broken()).alias("violations"),
        )
        for rule in rules
    ]
    return df.agg(array(*counts).alias("counts")).select(inline("counts"))


def mismatches(df: DataFrame, column_pairs: Mapping[str, str]) -> DataFrame:
    """Return the rows where any {stored column: expected column} pair differs, using null-safe equality."""
    differences = (
        ~col(stored).eqNullSafe(col(expected))
        for stored, expected in column_pairs.items()
    )
    return df.filter(reduce(or_, differences))


def find_header_mismatches(
    headers: DataFrame, gross_col: str, discount_col: str, total_col: str
) -> DataFrame:
    """Return headers whose stored amounts differ from their line-total columns; see ``HEADER_TO_LINE_COLUMNS``."""
    return mismatches(
        headers.withColumnsRenamed(
            dict(zip((gross_col, discount_col, total_col), HEADER_TO_LINE_COLUMNS))
        ),
        HEADER_TO_LINE_COLUMNS,
    )
