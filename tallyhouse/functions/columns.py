"""General-purpose column helpers."""

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    element_at,
    greatest,
    length,
    lit,
    lpad,
    when,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def as_names(names: str | Iterable[str]) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def first_match(branches: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Build a CASE WHEN expression from ordered (condition, value) pairs, falling back to ``default``."""
    case_expr = None
    for condition, value in branches:
        case_expr = (
            when(condition, value)
            if case_expr is None
            else case_expr.when(condition, value)
        )
    return lit(default) if case_expr is None else case_expr.otherwise(default)


def map_label(
    label: ColumnOrName, mapping: Mapping[Any, Any], default: Any = None
) -> Column:
    """Look up ``label`` in ``mapping``, returning ``default`` for null or unmapped labels."""
    label = as_column(label)
    return first_match(
        ((label == key, value) for key, value in mapping.items()), default
    )


def label_position(label: ColumnOrName, labels: Iterable[str]) -> Column:
    """Return the 1-based position of ``label`` in ``labels``."""
    return map_label(label, {name: position for position, name in enumerate(labels, 1)})


def nth(values: Iterable[Any], position: ColumnOrName) -> Column:
    """Return the element of ``values`` at the 1-based ``position``."""
    return element_at(lit(list(values)), as_column(position).cast("int"))


def coalesce_zero(value: ColumnOrName) -> Column:
    return coalesce(value, lit(0))


def zero_pad(number: ColumnOrName, width: int) -> Column:
    """Left-pad a number with zeros to at least ``width`` digits. Unlike ``lpad``, this never truncates."""
    text = as_column(number).cast("string")
    return lpad(text, greatest(length(text), lit(width)), "0")


def format_serial_name(prefix: str, number: ColumnOrName, width: int) -> Column:
    """Concatenate a prefix and a zero-padded number, e.g. ``BRAND007``."""
    return concat(lit(prefix), zero_pad(number, width))
