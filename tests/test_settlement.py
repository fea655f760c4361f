from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from tallyhouse.labels import CANCELLED, DELIVERED, IN_TRANSIT, NORMAL, RETURNED
from tallyhouse.operators.audit import AuditError
from tallyhouse.operators.diff import table_diff
from tallyhouse.plans.marketplace import settlement
from tallyhouse.plans.marketplace.catalog import backfill_product_cost
from tallyhouse.plans.marketplace.fulfilment import returns, reviews, shipments
from tallyhouse.plans.retail.sales import AMOUNTS, generate_sale_lines
from tallyhouse.plans.retail.settlement import (
    SETTLED_SALES,
    reconcile_sales,
    reconcile_store_sales,
)
from tallyhouse.session import settings
from tallyhouse.sources.files import read_table
from tallyhouse.sources.schemas import feed
from tests.support import collect_sorted_rows, collect_sorted_values

ORDERS_SCHEMA = "order_id int, items_amount int, discount_amount int, shipping_fee int, total_amount int"
ORDER_LINES_SCHEMA = (
    "order_id int, quantity int, unit_price int, item_discount int, item_status string"
)


def test_order_totals_exclude_cancelled_lines_before_waiving_shipping_fees(frame):
    orders_df = frame(
        ORDERS_SCHEMA,
        *((key, 1, 0, 3000, 1) for key in (1, 2, 3, 4)),
        (5, 60_000, 0, 3000, 7),
    )
    lines_df = frame(
        ORDER_LINES_SCHEMA,
        (1, 2, 25_000, 0, NORMAL),
        (1, 1, 9_000, 500, CANCELLED),
        (2, 1, 50_000, 1, RETURNED),
        (3, 1, 90_000, 0, CANCELLED),
        (9, 1, 1, 0, NORMAL),
    )
    assert collect_sorted_rows(
        settlement.reconcile_orders(orders_df, lines_df), *orders_df.columns, "waived"
    ) == [
        (1, 50_000, 0, 0, 50_000, True),
        (2, 50_000, 1, 3000, 52_999, False),
        (3, 0, 0, 3000, 3000, False),
        (4, 1, 0, 3000, 1, False),
        (5, 60_000, 0, 0, 60_000, True),
    ]


def test_only_normal_sales_earn_points_and_sales_without_lines_are_zeroed(frame):
    sales_df = frame(
        "sale_id int, sale_status string", (1, NORMAL), (2, CANCELLED), (3, NORMAL)
    )
    line_items = [(2, Decimal(1000), Decimal(100)), (1, Decimal(550), Decimal(0))]
    ddl = "sale_id int, quantity int, unit_price decimal(12,2), line_discount decimal(12,2)"
    lines_df = frame(
        ddl, *((sale_id, *line) for sale_id in (1, 2) for line in line_items)
    )
    reconciled_df = reconcile_sales(
        sales_df.withColumns(dict.fromkeys(AMOUNTS, lit(9))), lines_df
    )
    assert collect_sorted_rows(reconciled_df, "sale_id", *AMOUNTS) == [
        (1, 2550, 100, 2450, 25),
        (2, 2550, 100, 2450, 0),
        (3, 0, 0, 0, 0),
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_line_id_bigint_overflow_raises(spark, frame, ansi):
    sales_df = frame(
        "sale_id bigint, tenant_id int, sold_at timestamp_ntz",
        (2**62, 1, datetime(2024, 1, 1)),
    )
    ddl = (
        "product_id int, tenant_id int, dept_category string, unit_price decimal(12,2)"
    )
    products_df = frame(ddl, *((key, 1, "FOOD", Decimal(1)) for key in range(7)))
    with settings(spark, {"spark.sql.ansi.enabled": ansi}), pytest.raises(
        Exception, match="64 bits"
    ):
        generate_sale_lines(sales_df, products_df).collect()


def test_orders_ship_next_day_and_only_delivered_orders_have_delivery_timestamp(frame):
    ordered_at = datetime(2024, 3, 9, 2, 30)
    statuses = enumerate((DELIVERED, IN_TRANSIT, CANCELLED))
    orders_df = frame(
        "order_id int, order_status string, ordered_at timestamp_ntz",
        *((*row, ordered_at) for row in statuses),
    )
    delivered, in_transit = sorted(shipments(orders_df).collect())
    assert delivered.shipped_at == in_transit.shipped_at == datetime(2024, 3, 10, 2, 30)
    assert (delivered.delivered_at - delivered.shipped_at).days == delivered.delay_days
    assert in_transit.delivered_at is None


def test_only_slow_deliveries_are_rated_low(frame):
    ddl = "order_id int, customer_id int, delay_days int, ordered_at timestamp_ntz"
    orders_df = frame(
        ddl,
        *(
            (key, key, delay, datetime(2024, 1, 1))
            for key, delay in enumerate((None, 5, 6))
        ),
    )
    ddl = "order_item_id int, order_id int, product_id int, item_status string"
    reviews_df = reviews(
        frame(ddl, *((key, key % 3, 1, NORMAL) for key in range(300))), orders_df
    )
    assert set(collect_sorted_rows(reviews_df, "customer_id", "rating")) == {
        (0, 4),
        (0, 5),
        (1, 4),
        (1, 5),
        (2, 1),
        (2, 2),
        (2, 3),
    }


def test_returns_use_configured_rates_and_exclude_orphaned_lines(frame):
    categories_df = frame(
        "category_id int, parent_id int", (1, None), (2, 1), (3, 2), (4, 99)
    )
    products_df = frame("product_id int, category_id int", (2, 2), (3, 3), (4, 4))
    orders_df = frame(
        "order_id int, ordered_at timestamp_ntz", (1, datetime(2024, 1, 1))
    )
    cases = [
        (1, 3, NORMAL),
        (1, 2, NORMAL),
        (1, 2, RETURNED),
        (1, 4, RETURNED),
        (9, 3, RETURNED),
        (1, 3, "other"),
    ]
    rows = (
        (order_id, 2, 100, 10, status, key, product_id)
        for key, (order_id, product_id, status) in enumerate(cases)
    )
    lines_df = frame(f"{ORDER_LINES_SCHEMA}, order_item_id int, product_id int", *rows)
    returns_df = returns(
        lines_df, orders_df, products_df, categories_df, rates={1: 1000}, usual_rate=0
    )
    assert collect_sorted_rows(
        returns_df, "return_id", "order_item_id", "refund_amount"
    ) == [(1, 0, 190), (2, 2, 190)]


@pytest.mark.parametrize(
    ("job", "source", "stored", "changed"),
    [
        (backfill_product_cost, feed.PRODUCTS, feed.PRODUCTS, ["cost"]),
        (
            settlement.reprice_order_items,
            feed.ORDER_ITEMS,
            settlement.SETTLED_LINES,
            ["unit_price"],
        ),
        (
            settlement.discount_order_items,
            feed.ORDER_ITEMS,
            settlement.SETTLED_LINES,
            ["item_discount"],
        ),
        (
            settlement.adjust_quantity_by_category,
            feed.ORDER_ITEMS,
            settlement.SETTLED_LINES,
            ["quantity"],
        ),
        (
            settlement.reconcile_web_orders,
            feed.WEB_ORDERS,
            settlement.SETTLED_ORDERS,
            settlement.AMOUNT_COLUMNS,
        ),
        (reconcile_store_sales, feed.STORE_SALES, SETTLED_SALES, AMOUNTS),
    ],
)
def test_update_preserves_all_rows_and_unrelated_columns(
    spark, awkward_feed, warehouse, job, source, stored, changed
):
    job(spark, awkward_feed, warehouse.root)
    before_df = read_table(spark, awkward_feed, source)
    after_df = warehouse.read(stored)
    assert table_diff(before_df.drop(*changed), after_df.drop(*changed)).count() == 0


def test_failed_audit_preserves_previous_settlement(
    spark, awkward_feed, warehouse, monkeypatch
):
    def run_settlement():
        settlement.marketplace_order_settlement(spark, awkward_feed, warehouse.root)

    def read_totals():
        return collect_sorted_values(
            warehouse.read(settlement.SETTLED_ORDERS), "total_amount"
        )

    run_settlement()
    initial_totals = read_totals()
    with monkeypatch.context() as patch, pytest.raises(
        AuditError, match="differ from their lines"
    ):
        patch.setattr(settlement, "reconcile_orders", lambda orders, lines: orders)
        run_settlement()
    assert read_totals() == initial_totals
    run_settlement()
    assert read_totals() == initial_totals
