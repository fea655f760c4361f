"""Tests for report metrics on small inputs with hand-calculated expected values."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tallyhouse.labels import CANCELLED, DELIVERED, IN_TRANSIT, NORMAL, PAID, RETURNED
from tallyhouse.operators.as_of import as_of_join
from tallyhouse.plans.reports.customers import (
    quality_by_source,
    retention_by_cohort,
    roi_by_coupon,
)
from tallyhouse.plans.reports.revenue import margin_by
from tallyhouse.plans.reports.service import delay_by_route
from tallyhouse.plans.reports.stores import (
    before_and_during,
    contribution_by_grade,
    shortfall_by_month,
)
from tallyhouse.plans.reports.traffic import traffic_seasonality
from tallyhouse.plans.retail.commissions import tenant_statements
from tallyhouse.plans.retail.stock import get_latest_daily_snapshots
from tallyhouse.sources.schemas import feed
from tests.support import draw, collect_sorted_rows


def make_datetime(month, day, hour=0, year=2024):
    return datetime(year, month, day, hour)


def test_retention_ignores_cancelled_and_pre_signup_orders(frame):
    customers = frame(
        "customer_id int, signup_at date",
        *((key, date(2024, 1, 20)) for key in (1, 2, 3, 4)),
    )
    orders = frame(
        "customer_id int, ordered_at timestamp_ntz, order_status string",
        *[
            (1, make_datetime(1, 19, 23), PAID),
            (2, make_datetime(1, 20), PAID),
            (2, make_datetime(1, 21), PAID),
            (9, make_datetime(1, 25), PAID),
        ],
        *[
            (1, make_datetime(2, 1), PAID),
            (2, make_datetime(2, 29), PAID),
            (3, make_datetime(2, 2), CANCELLED),
            (4, make_datetime(1, 1, year=2025), PAID),
        ],
    )
    actual = collect_sorted_rows(
        retention_by_cohort(customers, orders),
        "months_since",
        "active_customers",
        "retention",
    )
    assert actual == [(0, 1, 0.25), (1, 2, 0.5), (12, 1, 0.25)]


def test_repeat_rate_uses_buyers_as_denominator(frame):
    customers = frame(
        "customer_id int, acq_source string",
        (1, "a"),
        (2, "a"),
        (3, "a"),
        (4, "a"),
        (5, "b"),
    )
    rows = [(1, PAID, 10), (1, PAID, 20), (2, PAID, 10), (2, CANCELLED, 99)]
    orders = frame("customer_id int, order_status string, total_amount int", *rows)
    actual = collect_sorted_rows(
        quality_by_source(customers, orders),
        "buyer_rate",
        "repeat_rate",
        "revenue_per_customer",
    )
    assert actual == [(0, None, 0), (0.5, 0.5, 10)]


@pytest.mark.parametrize(("plain_amounts", "share"), [([100, 300], 0.75), ([], None)])
def test_large_order_threshold_is_mean_of_non_coupon_orders(
    frame, plain_amounts, share
):
    rows = [
        (PAID, 200, 7, 10),
        (PAID, 201, 7, 30),
        (PAID, 900, 7, None),
        (CANCELLED, 9000, None, None),
    ]
    rows += [(PAID, amount, None, None) for amount in plain_amounts]
    orders = frame(
        "order_status string, total_amount int, coupon_id int, discount_applied int",
        *rows,
    )
    assert collect_sorted_rows(roi_by_coupon(orders)) == [
        (7, 3, 1301, 40, 32.525, share)
    ]


def test_delay_metrics_exclude_undelivered_shipments_and_null_delays(frame):
    rows = [(DELIVERED, 5), (DELIVERED, 6), (DELIVERED, None), (IN_TRANSIT, 9)]
    shipments = frame(
        "status string, delay_days int, carrier string, region string",
        *((*r, None, "x") for r in rows),
    )
    assert collect_sorted_rows(delay_by_route(shipments)) == [(None, "x", 2, 5.5, 0.5)]


def test_guests_and_unknown_members_count_toward_revenue_share_only(frame):
    members = frame(
        "member_id int, grade string",
        (1, "VIP"),
        (2, "basic"),
        (3, "basic"),
        (4, "basic"),
    )
    rows = [(1, NORMAL, 50), (1, CANCELLED, 70), (None, NORMAL, 30), (9, RETURNED, 20)]
    shares = contribution_by_grade(
        members, frame("member_id int, sale_status string, net_amount int", *rows)
    )
    expected = [
        ("guest", 0, 0.3),
        ("member", 0.25, 0.5),
        ("member", 0.75, 0),
        ("unknown", 0, 0.2),
    ]
    assert (
        collect_sorted_rows(shares, "kind", "member_share", "revenue_share") == expected
    )


def test_snapshot_ties_are_broken_by_highest_id_then_latest_entry(frame):
    may, june = date(2024, 5, 1), date(2024, 6, 1)
    snapshots = [
        (8, may, 1, 10),
        (8, may, -2, 10),
        (7, may, 50, 10),
        (9, may, None, 10),
        (1, june, 10, 10),
    ]
    ddl = f"dept_category string, unit_price decimal(12,2), snapshots {feed.STORE_PRODUCTS.field('snapshots').type}"
    shortfalls = shortfall_by_month(
        get_latest_daily_snapshots(frame(ddl, ("FOOD", Decimal("2.50"), snapshots)))
    )
    assert collect_sorted_rows(shortfalls) == [
        ("FOOD", may, 1, 1, 1, 30),
        ("FOOD", june, 1, 0, 0, 0),
    ]


def test_margin_counts_uncosted_lines_rather_than_units(frame):
    lines = frame(
        "product_id int, quantity int, revenue int",
        (1, 2, 100),
        (2, 5, 60),
        (2, 1, 40),
        (9, 1, 7),
    )
    products = frame("product_id int, kind string, cost int", (1, "a", 25), (2, "a", 0))
    assert collect_sorted_rows(margin_by(lines, products, "kind")) == [
        ("a", 200, 50, 2, 150, 0.75)
    ]


def test_line_counts_toward_each_overlapping_promotion(frame):
    periods = [(1, 10, 11), (2, 11, 13), (3, 12, 11)]
    promotions = frame(
        "promotion_id int, store_id int, dept_category string, start_date date, end_date date",
        *(
            (key, 1, "FOOD", date(2024, 3, start_day), date(2024, 3, end_day))
            for key, start_day, end_day in periods
        ),
    )
    discounts = {7: 99, 8: 10, 10: 20, 11: 50, 14: 99}
    sales = frame(
        "sale_id int, store_id int, sold_at timestamp_ntz, sale_status string",
        *((day, 1, make_datetime(3, day, 23), NORMAL) for day in discounts),
    )
    lines = frame(
        "sale_item_id int, sale_id int, product_id int, quantity int, unit_price int, line_discount int",
        *((day, day, 1, 2, 50, discount) for day, discount in discounts.items()),
    )
    comparison = before_and_during(
        promotions,
        lines,
        sales,
        frame("product_id int, dept_category string", (1, "FOOD")),
    )
    columns = (
        "promotion_id",
        "revenue_before",
        "revenue_during",
        "discount_rate_before",
        "discount_rate_during",
    )
    assert collect_sorted_rows(comparison, *columns) == [
        (1, 90, 130, 0.1, 0.35),
        (2, 170, 50, 0.15, 0.5),
    ]


def test_traffic_seasonality_deduplicates_sessions_and_indexes_by_year(
    spark, frame, tmp_path
):
    rows = [
        (1, make_datetime(1, 1)),
        (1, make_datetime(1, 1)),
        (2, make_datetime(11, 1)),
        (3, make_datetime(11, 2)),
        (4, make_datetime(11, 30, 23)),
        (5, None),
    ]
    sessions = frame(
        "session_id long, started_at timestamp_ntz",
        *rows,
        (6, make_datetime(1, 1, year=2025)),
    )
    sessions.write.parquet(str(tmp_path / "web_sessions.parquet"))
    expected = [
        (date(2024, 1, 1), 1, 0.5),
        (date(2024, 11, 1), 3, 1.5),
        (date(2025, 1, 1), 1, 1),
    ]
    assert collect_sorted_rows(traffic_seasonality(spark, str(tmp_path))) == expected


def test_as_of_join_matches_latest_record_at_or_before_timestamp(frame):
    history = frame(
        "key int, since timestamp_ntz, version int, label string",
        *[
            (1, make_datetime(1, 1), 1, "old"),
            (1, make_datetime(3, 5, 9), 2, "tied"),
            (1, make_datetime(3, 5, 9), 3, None),
            (1, None, 4, "undated"),
        ],
        *[
            (2, make_datetime(6, 1), 5, "later"),
            (None, make_datetime(1, 1), 6, "nobody's"),
        ],
    )
    rows = [
        (1, make_datetime(3, 5, 8)),
        (1, make_datetime(3, 5, 9)),
        (1, make_datetime(12, 1)),
        (1, None),
        (2, make_datetime(5, 1)),
        (None, make_datetime(5, 1)),
    ]
    events = frame(
        "id int, key int, at timestamp_ntz",
        *((event_id, *row) for event_id, row in enumerate(rows)),
    )
    expected = [
        (0, 1, "old"),
        (1, 3, None),
        (2, 3, None),
        (3, None, None),
        (4, None, None),
        (5, None, None),
    ]
    assert (
        collect_sorted_rows(
            as_of_join(events, history, "key", "at", "since"), "id", "version", "label"
        )
        == expected
    )


def test_commission_is_rounded_after_summing_normal_sale_lines(frame):
    tenant_id = next(
        key
        for key in range(1000)
        if (draw("tn_ctr", key, 3), draw("tn_cm", key, 8)) == (0, 7)
    )
    rows = [
        (1, make_datetime(1, 1), NORMAL),
        (2, make_datetime(1, 2), NORMAL),
        (3, make_datetime(1, 3), RETURNED),
        (4, make_datetime(2, 1), NORMAL),
    ]
    ddl = "sale_id int, sold_at timestamp_ntz, sale_status string, tenant_id int"
    sales = frame(ddl, *((*row, tenant_id) for row in rows))
    rows = [(1, 1, 5, 0), (1, 1, 5, 0), (3, 1, 70, 0), (4, 1, 8, 10), (9, 1, 70, 0)]
    statements = tenant_statements(
        sales,
        frame("sale_id int, quantity int, unit_price int, line_discount int", *rows),
    )
    actual = collect_sorted_rows(
        statements, "commission_rate", "sale_count", "net_sales", "commission", "payout"
    )
    assert actual == [(25, 1, -2, -1, -1), (25, 2, 10, 3, 7)]
