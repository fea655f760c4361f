"""Strict string parsing. Spark's own casts would round, trim and ignore trailing characters."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import when

DATE_PATTERN = r"[+-]?\d{4,}-\d\d-\d\d"

# Regex for the accepted format of each SQL type. Decimal patterns are derived from the scale.
TYPE_PATTERNS = dict.fromkeys(("tinyint", "smallint", "int", "bigint"), r"[+-]?\d+") | {
    "boolean": "(?i:true|false)",
    "date": DATE_PATTERN,
    "timestamp_ntz": DATE_PATTERN + r"(?:[ T]\d\d:\d\d(?::\d\d(?:\.\d{1,6}0*)?)?)?",
}


def try_cast_exact(text: Column, sql_type: str) -> Column:
    """Cast ``text`` to ``sql_type``, returning null if it is null, malformed, out of range, or would need rounding."""
    pattern = TYPE_PATTERNS.get(sql_type)
    if decimal_match := re.fullmatch(r"decimal\(\d+, ?(\d+)\)", sql_type):
        pattern = rf"[+-]?\d+(?:\.(?=\d)\d{{0,{decimal_match[1]}}}0*)?"
    value = text.try_cast(sql_type)
    return when(text.rlike(rf"\A{pattern}\z"), value) if pattern else value
