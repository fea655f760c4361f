"""Column validation rules: not-null, maximum length and allowed values."""

from collections.abc import Callable, Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import col, isnull, length


class ValidationRule(NamedTuple):
    """A validation rule for one column. ``name`` is reported in audits, and ``reason`` on rejected rows."""

    column: str
    name: str
    reason: str
    broken_by: Callable[[Column], Column]

    def broken(self) -> Column:
        """Return a predicate matching rows that violate the rule. Nulls violate only ``not_null``."""
        return self.broken_by(col(self.column))


def not_null(column: str) -> ValidationRule:
    return ValidationRule(column, "not_null", "missing", isnull)


def max_length(column: str, limit: int) -> ValidationRule:
    """Require at most ``limit`` Unicode code points, including whitespace."""
    return ValidationRule(
        column, "width", "too_long", lambda text: length(text) > limit
    )


def one_of(column: str, allowed_values: Sequence[Any]) -> ValidationRule:
    return ValidationRule(
        column, "values", "unlisted", lambda value: ~value.isin(*allowed_values)
    )
