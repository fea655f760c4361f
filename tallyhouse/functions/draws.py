"""Deterministic pseudo-random values derived from row keys.

Each value is a hash of the string ``salt:key``. It depends only on the row's key and the salt, so it is
reproducible across task retries, partitionings and engines. Use a separate salt for each generated
attribute.
"""

from collections.abc import Mapping, Sequence
from datetime import date
from itertools import accumulate
from typing import Any, NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    concat,
    conv,
    crc32,
    date_add,
    lit,
    make_timestamp_ntz,
    md5,
    substring,
    timestamp_add,
)

from tallyhouse.functions.columns import (
    ColumnOrName,
    as_column,
    map_label,
    first_match,
    nth,
)

# Both return an unsigned 32-bit integer. CRC-32 is fast and available in most databases, but its values for
# different salts are correlated over even-sized ranges; MD5 is slower but gives independent values.
HASH_FUNCTIONS = {
    "crc32": crc32,
    "md5": lambda text: conv(substring(md5(text), 1, 8), 16, 10).cast("bigint"),
}


class ValueRange(NamedTuple):
    """A range of ``count`` integers: ``low``, ``low + step``, ..."""

    low: int
    count: int
    step: int = 1


class WeightedPeriod(NamedTuple):
    """A period of ``days`` days from ``start``, sampled in proportion to ``weight``."""

    salt: str
    start: date
    days: int
    weight: int


class KeyedRandom:
    """Generates pseudo-random columns seeded by a single or composite row key. A null key hashes to null."""

    def __init__(self, *keys: ColumnOrName, digest: str = "crc32") -> None:
        self._digest = HASH_FUNCTIONS[digest]
        self._key = as_column(keys[0]).cast("string")
        for key in keys[1:]:
            self._key = concat(self._key, lit(":"), as_column(key).cast("string"))

    def bucket(self, salt: str, count: int | Column) -> Column:
        """Return a hash bucket from 0 to ``count - 1``. The result is always below 2^32."""
        return self._digest(concat(lit(f"{salt}:"), self._key)) % count

    def number(self, salt: str, low: int, count: int, step: int = 1) -> Column:
        """Sample one of the ``count`` integers ``low``, ``low + step``, ..."""
        return self.bucket(salt, count) * step + low

    def key(self, salt: str, count: int) -> Column:
        """Sample a foreign key to a table whose ids run from 1 to ``count``."""
        return self.bucket(salt, count) + 1

    def banded(
        self, salt: str, label: ColumnOrName, ranges: Mapping[Any, ValueRange]
    ) -> Column:
        """Sample from the range for the row's label, e.g. a price by category. Unmapped labels yield null."""
        return map_label(
            label,
            {
                name: self.number(salt, *value_range)
                for name, value_range in ranges.items()
            },
        )

    def chance(self, salt: str, rate: int | Column, per: int = 100) -> Column:
        """Return true with probability ``rate / per``. Pass a column to vary the rate by segment."""
        return self.bucket(salt, per) < rate

    def choice(self, salt: str, values: Sequence[Any]) -> Column:
        """Sample uniformly from ``values``."""
        return nth(values, self.key(salt, len(values)))

    def mixture(self, salt: str, components: Sequence[tuple[Any, int]]) -> Column:
        """Sample from (value or column, weight) pairs in proportion to their weights."""
        thresholds = list(accumulate(weight for _, weight in components))
        bucket = self.bucket(salt, thresholds[-1])
        return first_match(
            (bucket < threshold, value)
            for (value, _), threshold in zip(components, thresholds)
        )

    def weighted(self, salt: str, weights: Mapping[Any, int]) -> Column:
        """Sample a key of ``weights`` in proportion to its weight."""
        return self.mixture(salt, list(weights.items()))

    def skewed(
        self, salt: str, hot_percent: int, hot_value: Column, default_value: Column
    ) -> Column:
        """Return ``hot_value`` for ``hot_percent`` percent of keys and ``default_value`` for the rest."""
        return self.mixture(
            salt, [(hot_value, hot_percent), (default_value, 100 - hot_percent)]
        )

    def day(self, salt: str, start: date, days: int) -> Column:
        """Sample a date from the ``days`` days beginning at ``start``."""
        return date_add(lit(start), self.bucket(salt, days).cast("int"))

    def month(self, salt: str, start: date, months: int) -> Column:
        """Sample a date 0 to ``months - 1`` whole months after ``start``."""
        return add_months(lit(start), self.bucket(salt, months).cast("int"))

    def seasonal_day(self, salt: str, periods: Sequence[WeightedPeriod]) -> Column:
        """Sample a date from weighted periods, which may overlap to form peaks."""
        return self.mixture(
            salt, [(self.day(p.salt, p.start, p.days), p.weight) for p in periods]
        )

    def calendar_hour(
        self, salts: Sequence[str], years: range, month_weights: Mapping[int, int]
    ) -> Column:
        """Sample a whole hour on day 1 to 28 of a weighted month; ``salts`` are for year, month, day and hour."""
        year_salt, month_salt, day_salt, hour_salt = salts
        return make_timestamp_ntz(
            self.number(year_salt, years.start, len(years), years.step).cast("int"),
            self.weighted(month_salt, month_weights),
            self.key(day_salt, 28).cast("int"),
            self.bucket(hour_salt, 24).cast("int"),
            lit(0),
            lit(0),
        )

    def after(
        self, salt: str, timestamp: ColumnOrName, low: int, count: int, unit: str
    ) -> Column:
        """Sample a follow-up event time, ``low`` to ``low + count - 1`` units after ``timestamp``."""
        return timestamp_add(unit, self.number(salt, low, count), timestamp)
