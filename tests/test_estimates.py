from collections import defaultdict
from datetime import date

import pytest
from pyspark.sql.functions import col, lit, when

from tallyhouse.labels import CANCELLED
from tallyhouse.operators.sketches import (
    approx_distinct_per_period,
    find_heavy_hitters,
    approx_percentiles_per_group,
)
from tallyhouse.plans.reports.estimates import (
    approx_monthly_visitors,
    approx_order_value_quantiles,
)
from tallyhouse.sources.files import read_table
from tallyhouse.sources.schemas import feed
from tests.support import get_feed_dir, collect_sorted_rows


@pytest.fixture(params=["usual", "awkward"])
def source(request, awkward_feed):
    return get_feed_dir("sf0.1") if request.param == "usual" else awkward_feed


def test_visitor_estimates_are_close_to_exact_distinct_counts(spark, source):
    visitors = defaultdict(set)
    for customer_id, started_at in (
        read_table(spark, source, feed.WEB_SESSIONS)
        .select("customer_id", "started_at")
        .collect()
    ):
        if customer_id is not None and started_at is not None:
            for period in (
                ("month", date(started_at.year, started_at.month, 1)),
                ("year", date(started_at.year, 1, 1)),
                ("all", None),
            ):
                visitors[period].add(customer_id)
    estimates = {
        (grain, start): count
        for grain, start, count in approx_monthly_visitors(spark, source).collect()
    }
    assert estimates == pytest.approx(
        {period: len(ids) for period, ids in visitors.items()}, rel=0.03, abs=1
    )


def test_distinct_estimates_ignore_duplicates_order_and_partitioning(spark):
    def estimate_distinct(df):
        return collect_sorted_rows(
            approx_distinct_per_period(
                df.withColumn("day", lit(date(2024, 5, 5))), "day", "id", "n"
            )
        )

    ids_df = spark.range(0, 50_000, 1, 1)
    assert (
        estimate_distinct(ids_df)
        == estimate_distinct(spark.range(49_999, -1, -1, 1))
        == estimate_distinct(ids_df.union(ids_df).repartition(5))
    )


def test_approx_percentiles_are_within_rank_tolerance(spark, source):
    amounts_by_month = defaultdict(list)
    orders_df = read_table(spark, source, feed.WEB_ORDERS).select(
        "ordered_at", "order_status", "total_amount"
    )
    for ordered_at, status, amount in orders_df.collect():
        if status != CANCELLED:
            amounts_by_month[date(ordered_at.year, ordered_at.month, 1)].append(amount)
    actual = collect_sorted_rows(approx_order_value_quantiles(spark, source))
    assert [row[:3] for row in actual] == [
        (m, p, len(amounts_by_month[m]))
        for m in sorted(amounts_by_month)
        for p in (50, 90, 99)
    ]
    for month, percentile, count, amount in actual:
        assert amount in amounts_by_month[month]
        assert (
            sum(value < amount for value in amounts_by_month[month])
            <= (percentile / 100 + 0.001) * count + 1
        )
        assert (
            sum(value <= amount for value in amounts_by_month[month])
            >= (percentile / 100 - 0.001) * count - 1
        )


def test_single_value_is_returned_for_every_percentile(frame):
    result_df = approx_percentiles_per_group(
        frame("g int, v int", (1, -7)), "g", "v", [50, 99]
    )
    assert collect_sorted_rows(result_df, "percentile", "v") == [(50, -7), (99, -7)]


def test_finds_heavy_hitters_at_threshold_in_high_cardinality_data(spark):
    position = col("id") % 100
    at_threshold = position == 0
    below_threshold = (position == 1) & (col("id") > 1)
    key_col = (
        when(at_threshold, -1)
        .when(below_threshold, -2)
        .when(position > 66, -3)
        .otherwise(col("id"))
    )
    df = spark.range(0, 100_000, 1, 7).select(key_col.alias("k"))
    result_df = find_heavy_hitters(df, {"key": "k"}, 100)
    assert collect_sorted_rows(result_df) == [
        ("key", -3, 33_000, 100_000),
        ("key", -1, 1_000, 100_000),
    ]
