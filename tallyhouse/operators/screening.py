"""Validate and deduplicate incoming data, accounting for every row as either accepted or rejected."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, struct

from tallyhouse.functions.columns import first_match
from tallyhouse.functions.rules import ValidationRule, not_null
from tallyhouse.operators.audit import DUPLICATE_KEY, find_duplicate_keys
from tallyhouse.operators.lookup import skew_join, salt_for_duplicates
from tallyhouse.sources.scratch import materialize


class ValidationResult(NamedTuple):
    """Accepted and rejected rows. ``rejected`` adds ``failed_column``, ``reason`` and ``copies`` (input row count)."""

    accepted: DataFrame
    rejected: DataFrame


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Return the distinct rows with their occurrence count as ``copies``."""
    return df.groupBy(*df.columns).agg(count("*").alias("copies"))


def with_first_failure(df: DataFrame, rules: Sequence[ValidationRule]) -> DataFrame:
    """Add the ``failed_column`` and ``reason`` of each row's first failed rule. Both are null for valid rows."""
    checks = [(rule.broken(), rule) for rule in rules]
    return df.withColumns(
        {
            "failed_column": first_match(
                (condition, rule.column) for condition, rule in checks
            ),
            "reason": first_match(
                (condition, rule.reason) for condition, rule in checks
            ),
        }
    )


def validate_and_deduplicate(
    df: DataFrame, key_cols: Sequence[str], rules: Sequence[ValidationRule]
) -> ValidationResult:
    """Accept one row per key among rows that have no null key columns and pass all rules; reject the rest.

    For duplicate keys, the row that sorts first in column order is accepted, so reruns are deterministic.
    Only the key columns are shuffled to detect duplicates, and only rows with duplicate keys are compared.
    """
    checked_df = with_first_failure(df, [*map(not_null, key_cols), *rules])
    valid_df = checked_df.filter(isnull("reason")).select(*df.columns)
    invalid_df = deduplicate_with_counts(checked_df.filter(isnotnull("reason")))
    duplicate_keys = materialize(
        find_duplicate_keys(valid_df, key_cols).select(*key_cols)
    )
    if duplicate_keys.isEmpty():
        return ValidationResult(valid_df, invalid_df)

    salt = salt_for_duplicates(*df.columns)
    unique_df = skew_join(
        valid_df, duplicate_keys, key_cols, "left_anti", spread_by=salt
    )
    duplicates = materialize(
        deduplicate_with_counts(
            skew_join(valid_df, duplicate_keys, key_cols, "left_semi", spread_by=salt)
        )
    )
    deduplicated_df = (
        duplicates.groupBy(*key_cols)
        .agg(F.min(struct(*df.columns)).alias("_row"))
        .select("_row.*")
    )
    rejected_duplicates = (
        duplicates.unionByName(deduplicated_df.withColumn("copies", lit(-1)))
        .groupBy(*df.columns)
        .agg(F.sum("copies").alias("copies"))
        .filter(col("copies") > 0)
        .withColumns(
            {"failed_column": lit(", ".join(key_cols)), "reason": lit(DUPLICATE_KEY)}
        )
    )
    return ValidationResult(
        deduplicated_df.unionByName(unique_df),
        invalid_df.unionByName(rejected_duplicates),
    )
