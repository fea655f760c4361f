import math
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.types import LongType

from tallyhouse.functions.arithmetic import (
    mean_ceiling,
    mean_floor,
    percent_of,
    precise_mean,
)
from tallyhouse.operators.compare import (
    above_average,
    groups_above_average,
    groups_above_overall_mean,
    aggregate_with_zero_fill,
    filter_by_group_mean,
    with_shares,
)
from tallyhouse.operators.ranking import most_frequent, top_groups, top_per_group
from tests.support import get_executed_plan, collect_sorted_rows, collect_sorted_values

LONGS = strategies.integers(-(2**63) + 1, 2**63 - 1)
HYPOTHESIS_SETTINGS = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)


@HYPOTHESIS_SETTINGS
@given(
    strategies.lists(
        strategies.tuples(LONGS, strategies.integers(1, 2**62)), min_size=20
    )
)
def test_mean_bounds_are_exact(frame, pairs):
    mean_args = col("total"), col("n"), LongType()
    bounds = frame("total bigint, n bigint", *pairs).select(
        "*", mean_floor(*mean_args), mean_ceiling(*mean_args)
    )
    assert collect_sorted_rows(bounds) == sorted(
        (total, n, total // n, -(-total // n)) for total, n in pairs
    )


@HYPOTHESIS_SETTINGS
@given(
    strategies.lists(strategies.tuples(LONGS, strategies.integers(0, 100)), min_size=20)
)
def test_percent_of_is_exact_and_rounds_half_away_from_zero(frame, pairs):
    def compute_expected_row(amount, percent):
        magnitude = math.floor(Fraction(abs(amount) * percent, 100) + Fraction(1, 2))
        return amount, percent, magnitude if amount > 0 else -magnitude

    pairs = [*pairs, (1450, 35), (-1450, 35), (50, 1), (49, 1)]
    result_df = frame("amount bigint, percent bigint", *pairs).select(
        "*", percent_of("amount", col("percent"))
    )
    assert collect_sorted_rows(result_df) == sorted(
        compute_expected_row(*pair) for pair in pairs
    )


@pytest.mark.parametrize(
    ("column_type", "values", "expected"),
    [
        ("int", [10, 20, 30, None], [30]),
        ("int", [-3, -2], [-2]),
        ("int", [None], []),
        ("bigint", [2**60, 2**60, 2**60 + 1], [2**60 + 1]),
        (
            "decimal(14,2)",
            [Decimal("0.01"), Decimal("0.02"), Decimal("0.02")],
            [Decimal("0.02")] * 2,
        ),
        ("double", [0.25, 0.5, 0.75], [0.75]),
        ("date", [date(2024, 1, 1), date(2024, 1, 2)], [date(2024, 1, 2)]),
    ],
)
def test_above_average_is_strict_and_unrounded(frame, column_type, values, expected):
    assert (
        collect_sorted_values(
            above_average(frame(f"v {column_type}", *values), "v"), "v"
        )
        == expected
    )


def test_mean_of_group_totals_differs_from_row_level_mean(frame):
    df = frame("g string, v int", *[("a", 1)] * 4, ("b", 3), ("c", 7))
    groups = df.groupBy("g").agg(F.sum("v").alias("total"), count("v").alias("n"))
    assert collect_sorted_values(
        groups_above_average(groups, "total", "mean"), "g"
    ) == ["c"]
    assert collect_sorted_values(
        groups_above_overall_mean(groups, "total", "n", groups), "g"
    ) == ["b", "c"]


def test_mean_includes_zero_filled_groups_and_excludes_unmatched_keys(frame):
    facts = frame("g int, v int", (1, 4), (2, 5), (9, 100), (None, 100))
    totals = aggregate_with_zero_fill(
        frame("g int", 1, 2, 3), facts, "g", total=F.sum("v")
    )
    assert collect_sorted_rows(groups_above_average(totals, "total", "mean")) == [
        (1, 4, 3.0),
        (2, 5, 3.0),
    ]


def test_mean_date_preserves_fractional_days(frame):
    days = [date(2023, 12, 31), date(2024, 1, 1), date(2024, 1, 3)]
    df = frame(
        "id int, g string, day date",
        *((n, "a", day) for n, day in enumerate(days)),
        (3, "alone", days[0]),
    )

    def get_filtered_ids(side):
        return collect_sorted_values(
            filter_by_group_mean(df, "g", "day", side, mean_as="mean", spread_by="id"),
            "id",
        )

    assert (get_filtered_ids("below"), get_filtered_ids("above")) == ([0, 1], [2])
    with pytest.raises(ValueError):
        get_filtered_ids("beside")


def test_shares_are_null_when_total_is_zero(frame):
    shares_df = with_shares(
        frame("a int, b int", (1, 2), (3, -2)), {"of_a": "a", "of_b": "b"}
    )
    assert collect_sorted_rows(shares_df) == [(1, 2, 0.25, None), (3, -2, 0.75, None)]


@pytest.mark.parametrize(
    ("k", "expected"), [(1, "ab"), (2, "ab"), (3, "abcd"), (9, "abcde")]
)
def test_top_groups_keep_ties(frame, k, expected):
    groups = frame(
        "g string, n int", ("a", 5), ("b", 5), ("c", 2), ("d", 2), ("e", 1), ("f", None)
    )
    assert collect_sorted_values(top_groups(groups, "n", k), "g") == list(expected)


def test_ranking_distinguishes_means_equal_at_double_precision(frame):
    n = 10**9
    groups = frame(
        "g string, total bigint, n bigint", ("a", 5 * n - 1, n), ("b", 5 * n + 4, n + 1)
    )
    assert (5 * n - 1) / n == (5 * n + 4) / (n + 1)
    assert collect_sorted_values(
        top_groups(groups, precise_mean("total", "n")), "g"
    ) == ["b"]


def test_most_frequent_excludes_unmatched_keys(frame):
    assert collect_sorted_rows(
        most_frequent(
            frame("id int", 1, 2, 3), frame("id int", 1, 2, 9, 9, None), "id", "n"
        )
    ) == [
        (1, 1),
        (2, 1),
    ]


def test_top_per_group_skips_ranks_after_ties_and_limits_before_shuffle(frame):
    counts = [9, 7, 7, 7, 3]
    df = frame(
        "g int, id int, n int", *((1, i, n) for i, n in enumerate(counts)), (2, 5, 1)
    )
    top_df = top_per_group(df, "g", "n", 3, spread_by="id")
    assert "row_number(), 3, Partial" in get_executed_plan(top_df)
    assert collect_sorted_rows(top_df, "id", "place") == [
        (0, 1),
        (1, 2),
        (2, 2),
        (3, 2),
        (5, 1),
    ]
