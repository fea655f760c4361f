from datetime import date

from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse.operators.intervals import range_totals
from tallyhouse.operators.trends import pareto_curve, mix_shift, seasonality
from tests.support import collect_sorted_rows


def test_seasonality_excludes_missing_months_from_mean(frame):
    facts_df = frame(
        "day date, v int",
        (date(2023, 1, 9), 10),
        (date(2023, 12, 31), 30),
        (date(2024, 1, 1), 0),
    )
    assert collect_sorted_rows(
        seasonality(facts_df, "day", "total", total=F.sum("v"))
    ) == [
        (date(2023, 1, 1), 10, 0.5),
        (date(2023, 12, 1), 30, 1.5),
        (date(2024, 1, 1), 0, None),
    ]


def test_mix_shift_zero_fills_missing_categories_and_is_null_after_period_gap(frame):
    totals_df = frame(
        "year int, kind string, v int",
        (1, "a", 1),
        (1, None, 3),
        (2, "a", 5),
        (4, None, 2),
    )
    assert collect_sorted_rows(
        mix_shift(totals_df, "year", "kind", "v", previous=col("year") - 1)
    ) == [
        (1, None, 3, 0.75, None),
        (1, "a", 1, 0.25, None),
        (2, None, 0, 0.0, -0.75),
        (2, "a", 5, 1.0, 0.75),
        (4, None, 2, 1.0, None),
        (4, "a", 0, 0.0, None),
    ]


def test_pareto_curve_breaks_ties_by_id(frame):
    curve_df = pareto_curve(
        frame("id int, v int", (4, 0), (3, 2), (2, 2), (9, 4)), "id", "v"
    )
    assert collect_sorted_rows(
        curve_df, "place", "id", "cumulative_share", "entity_share"
    ) == [
        (1, 9, 0.5, 0.25),
        (2, 2, 0.75, 0.5),
        (3, 3, 1.0, 0.75),
        (4, 4, 1.0, 1.0),
    ]


def test_range_totals_match_sum_of_daily_values(frame):
    amounts = {-3: 1, 0: 10, 1: -100, 5: 1000}
    daily_df = frame(
        "shop int, day int, v int",
        *((1, day, v) for day, v in amounts.items()),
        (2, 0, 7),
    )
    intervals = [
        (start, end) for start in range(-4, 7) for end in (*range(start, 7), 3_000_000)
    ]
    intervals_df = frame(
        "shop int, first int, last int",
        *((shop, *interval) for shop in (1, 3) for interval in intervals),
    )
    totals_df = range_totals(
        intervals_df, daily_df, ["shop"], "day", {"inside": (col("first"), col("last"))}
    )
    expected = [
        (1, start, end, sum(v for day, v in amounts.items() if start <= day <= end))
        for start, end in intervals
    ]
    assert collect_sorted_rows(
        totals_df, "shop", "first", "last", "v_inside"
    ) == expected + [(3, *interval, 0) for interval in intervals]
