"""Baskets, grade histories and contradictions, on rows that are made up for the tests."""

import random
from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from itertools import combinations

import pytest

from tallyhouse.labels import CANCELLED, COMPLETED, NORMAL, RECEIVED, RETURNED
from tallyhouse.operators import baskets
from tallyhouse.operators.baskets import count_frequent_pairs
from tallyhouse.plans.audits.contradictions import line_contradictions
from tallyhouse.plans.retail.grades import build_grade_history
from tallyhouse.sources.schemas import feed
from tests.support import collect_sorted_rows


@pytest.mark.parametrize("max_giants", [0, 3])
def test_frequent_pairs_match_brute_force_counts(frame, monkeypatch, max_giants):
    monkeypatch.setattr(baskets, "MAX_GIANTS", max_giants)
    rng = random.Random(0)
    sample_baskets = [
        sorted(rng.sample(range(60), size))
        for size in (50, 40, 30, 12, 9, *rng.choices(range(1, 5), k=80))
    ]
    item_counts = Counter(item for basket in sample_baskets for item in basket)
    pair_counts = Counter(
        pair for basket in sample_baskets for pair in combinations(basket, 2)
    )
    basket_items = frame(
        "basket long, item long",
        *((n, item) for n, basket in enumerate(sample_baskets) for item in basket),
    )
    expected = sorted(
        (a, b, count, item_counts[a], item_counts[b])
        for (a, b), count in pair_counts.items()
        if count > 1
    )
    assert (
        collect_sorted_rows(count_frequent_pairs(basket_items, tile_items=4))
        == expected
    )


def test_oversized_basket_is_counted_without_enumerating_its_pairs(spark):
    oversized_basket = spark.range(100_000).selectExpr("-1L AS basket", "id AS item")
    two_item_baskets = spark.range(200_000).selectExpr(
        "id div 2 AS basket", "id AS item"
    )
    pairs = count_frequent_pairs(oversized_basket.union(two_item_baskets)).selectExpr(
        "item_b - item_a AS gap", "both"
    )
    assert collect_sorted_rows(pairs.groupBy("gap", "both").count()) == [(1, 2, 50_000)]


def test_grade_history_handles_upgrades_downgrades_and_skipped_grades(frame):
    def make_date(day):
        return date(2024, 1, day)

    transactions = [
        (1, 1, 60),
        (1, 5, 40),
        (1, 6, 1),
        (1, 8, -2),
        (1, 9, 500),
        (1, 9, -500),
        (1, 10, 401),
        (9, 7, 900),
    ]
    rows = [
        (member_id, datetime(2024, 1, day, 23, 59), Decimal(net), NORMAL)
        for member_id, day, net in transactions
    ]
    rows += [
        (2, datetime(2024, 1, 7), Decimal(900), RETURNED),
        (None, datetime(2024, 1, 7), Decimal(900), NORMAL),
    ]
    sales = frame(
        "member_id long, sold_at timestamp_ntz, net_amount decimal(14,2), sale_status string",
        *rows,
    )
    members = frame(
        "customer_id long, signup_at date", (1, make_date(5)), (2, make_date(3))
    )
    assert collect_sorted_rows(
        build_grade_history(members, sales, {"top": 500, "basic": 0, "middle": 100})
    ) == [
        (1, make_date(5), make_date(7), "middle", 100),
        (1, make_date(8), make_date(9), "basic", 99),
        (1, make_date(10), None, "top", 500),
        (2, make_date(3), None, "basic", 0),
    ]
    with pytest.raises(ValueError, match="minimum of its own"):
        build_grade_history(members, sales, {"one": 5, "other": 5})


def test_line_contradictions_detects_each_rule_violation(frame):
    def make_line(
        line_id, status, requests, product_id=1, seller_id=7, review=None, discount=10
    ):
        return_requests = requests and [
            request and (None, None, *request) for request in requests
        ]
        return (
            line_id,
            1,
            product_id,
            seller_id,
            2,
            50,
            discount,
            status,
            review,
            return_requests,
        )

    lines = [
        make_line(1, NORMAL, None, review=(None, None, None)),
        make_line(2, NORMAL, None, seller_id=8),
        make_line(3, NORMAL, None, product_id=2, seller_id=8),
        make_line(4, f"{NORMAL} ", None, review=(5, 0, None)),
        make_line(5, CANCELLED, [None], seller_id=8),
        make_line(6, RETURNED, [(45, COMPLETED), (45, COMPLETED), (45, RECEIVED)]),
        make_line(
            7, RETURNED, [(45, COMPLETED), None, (46, COMPLETED), (None, COMPLETED)]
        ),
        make_line(8, RETURNED, [(None, COMPLETED)], discount=500),
    ]
    violations = line_contradictions(
        frame(feed.ORDER_ITEMS.ddl, *lines),
        frame("product_id long, seller_id long", (1, 7)),
    )
    expected = [
        (2, "seller"),
        (4, "review"),
        (5, "request"),
        (5, "seller"),
        (7, "refund"),
    ]
    assert collect_sorted_rows(violations, "row_id", "rule") == expected
