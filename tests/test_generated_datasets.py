"""Test that the generated datasets are reproducible and that the reports detect the patterns built into them."""

import zlib
from datetime import date, timedelta
from decimal import Decimal
from functools import partial

import pytest

from tallyhouse import labels
from tallyhouse.operators.audit import AuditError
from tallyhouse.plans.marketplace.catalog import (
    BOOKS_ROOT,
    ELECTRONICS_ROOT,
    FASHION_ROOT,
    REGIONS,
)
from tallyhouse.plans.marketplace.dataset import build_marketplace
from tallyhouse.plans.marketplace.fulfilment import SLOW_CARRIER, SLOW_REGIONS
from tallyhouse.plans.marketplace.settlement import order_mismatches
from tallyhouse.plans.marketplace.size import MarketplaceSize
from tallyhouse.plans.reports.relational import MARKETPLACE_REPORTS, RETAIL_REPORTS
from tallyhouse.plans.retail.dataset import INDEPENDENT_TABLE_GENERATORS, build_retail
from tallyhouse.plans.retail.geography import CAPITAL_AREA
from tallyhouse.plans.retail.people import SALARY_BANDS
from tallyhouse.plans.retail.settlement import sale_mismatches
from tallyhouse.plans.retail.size import RetailSize
from tallyhouse.session import run_concurrently
from tallyhouse.session import settings
from tallyhouse.sources.schemas import marketplace, retail
from tallyhouse.sources.warehouse import Warehouse
from tests.support import LARGE_DATA_CONF, draw

MARKETPLACE_SIZE = MarketplaceSize(orders=12_000, customers=2_000, products=1_000)
RETAIL_SIZE = RetailSize(sales=12_000, members=2_000)


def collect_all(warehouse, tables, reports):
    """Collect every table and report into a dict keyed by name, with table rows in key order."""

    def collect_table(table):
        return sorted(warehouse.read(table).collect())

    tasks = {table.name: partial(collect_table, table) for table in tables}
    tasks |= {
        name: partial(lambda report_fn: report_fn(warehouse.read).collect(), report_fn)
        for name, report_fn in reports.items()
    }
    return dict(zip(tasks, run_concurrently(warehouse.spark, *tasks.values())))


@pytest.fixture(scope="module")
def market_warehouse(spark):
    warehouse = Warehouse(spark)
    build_marketplace(warehouse, MARKETPLACE_SIZE)
    return warehouse


@pytest.fixture(scope="module")
def chain_warehouse(spark):
    warehouse = Warehouse(spark)
    build_retail(warehouse, RETAIL_SIZE)
    return warehouse


@pytest.fixture(scope="module")
def market(market_warehouse):
    return collect_all(market_warehouse, marketplace.TABLES, MARKETPLACE_REPORTS)


@pytest.fixture(scope="module")
def chain(chain_warehouse):
    return collect_all(chain_warehouse, retail.TABLES, RETAIL_REPORTS)


def test_marketplace_dataset_is_deterministic_across_query_plans(
    spark, market_warehouse, market
):
    with settings(spark, LARGE_DATA_CONF | {"spark.sql.shuffle.partitions": "3"}):
        build_marketplace(market_warehouse, MARKETPLACE_SIZE)
    rebuilt = collect_all(market_warehouse, marketplace.TABLES, {})
    assert [name for name, rows in rebuilt.items() if rows != market[name]] == []


def test_retail_dataset_is_deterministic_across_query_plans(
    spark, chain_warehouse, chain
):
    with settings(spark, LARGE_DATA_CONF | {"spark.sql.shuffle.partitions": "3"}):
        build_retail(chain_warehouse, RETAIL_SIZE)
    rebuilt = collect_all(chain_warehouse, retail.TABLES, {})
    assert [name for name, rows in rebuilt.items() if rows != chain[name]] == []


def test_dataset_checksums_are_stable_across_releases(market, chain):
    def compute_checksum(rows_by_table, tables):
        return zlib.crc32(
            repr(
                [
                    [tuple(map(str, row)) for row in rows_by_table[table.name]]
                    for table in tables
                ]
            ).encode()
        )

    assert (
        compute_checksum(market, marketplace.TABLES),
        compute_checksum(chain, retail.TABLES),
    ) == (1216842549, 1349133689)


def test_rebuild_is_not_published_when_audit_fails(chain_warehouse, monkeypatch):
    monkeypatch.setitem(
        INDEPENDENT_TABLE_GENERATORS,
        retail.MEMBERS,
        lambda spark, _: retail.MEMBERS.empty(spark),
    )
    with pytest.raises(AuditError, match="parents are missing"):
        build_retail(chain_warehouse, RetailSize(sales=10, products=10))
    assert chain_warehouse.read(retail.SALES).count() == RETAIL_SIZE.sales


def test_rejects_sizes_that_create_orphan_rows(warehouse):
    with pytest.raises(ValueError):
        build_marketplace(warehouse, MarketplaceSize(products=0))
    with pytest.raises(ValueError):
        build_retail(warehouse, RetailSize(stores=0))


def test_header_totals_reconcile_with_line_items(market_warehouse, chain_warehouse):
    assert (
        order_mismatches(
            *map(market_warehouse.read, (marketplace.ORDERS, marketplace.ORDER_ITEMS))
        ).count()
        == 0
    )
    assert (
        sale_mismatches(
            *map(chain_warehouse.read, (retail.SALES, retail.SALE_ITEMS))
        ).count()
        == 0
    )


def test_row_counts_match_requested_size(market, chain):
    expected = {
        "category": 300,
        "sellers": 100,
        "addresses": 2_250,
        "sessions": 19_200,
        "carts": 9_600,
        "coupons": 150,
    }
    assert {name: len(market[name]) for name in expected} == expected
    expected = {
        "regions": 17,
        "floors": 120,
        "visits": 7_200,
        "inventory_snapshots": 120_000,
        "employees": 3_000,
    }
    assert {name: len(chain[name]) for name in expected} == expected


@pytest.mark.parametrize(
    "name", ["order_items", "returns", "reviews", "cart_items", "coupon_redemptions"]
)
def test_derived_ids_have_no_gaps(market, name):
    assert [row[0] for row in market[name]] == list(range(1, len(market[name]) + 1))


def test_category_tree_has_three_levels(market):
    nodes = {row.category_id: tuple(row)[1:] for row in market["category"]}
    assert nodes[3] == (None, 1, "디지털가전", 3)
    assert nodes[23] == (3, 2, "가전-중13", 12)
    assert nodes[300] == (50, 3, "소분류-240", 239)


def test_sellers_coupons_and_addresses_match_reference_values(market):
    for n, seller in enumerate(market["sellers"]):
        assert seller.rating == 3 + Decimal(draw("srate", n, 200)) / 100
        assert (seller.seller_type == "자사") == (draw("stype", n, 100) < 8)
        assert seller.region == REGIONS[draw("sreg", n, 7)]
    for n, coupon in enumerate(market["coupons"]):
        fixed = ("정액", 1000 * (1 + draw("cpval", n, 20)))
        percentage = ("정률", 5 + draw("cpval", n, 26))
        assert (coupon.discount_type, coupon.value) == (
            percentage if draw("cptype", n, 2) else fixed
        )
    default_address_customer_ids = [
        address.customer_id for address in market["addresses"] if address.is_default
    ]
    assert default_address_customer_ids == list(
        range(1, MARKETPLACE_SIZE.customers + 1)
    )


def test_retail_hierarchy_is_consistent_from_floors_to_line_items(chain):
    floors, departments, tenants, products, sales = (
        {row[0]: row for row in chain[name]}
        for name in ("floors", "departments", "tenants", "products", "sales")
    )
    assert tuple(floors[6]) == (6, 2, "1F", "명품")
    assert [row.region_name for row in chain["regions"] if row.is_capital_area] == [
        "서울",
        "인천",
        "경기",
    ]
    assert all(
        floors[row.floor_id].store_id == row.store_id for row in departments.values()
    )
    assert all(
        departments[row.department_id].store_id == row.store_id
        for row in chain["tenants"] + chain["employees"]
    )
    for product in products.values():
        department = departments[tenants[product.tenant_id].department_id]
        assert (product.store_id, product.dept_category) == (
            department.store_id,
            department.dept_category,
        )
    assert all(
        products[item.product_id].tenant_id == sales[item.sale_id].tenant_id
        for item in chain["sale_items"]
    )


def test_districts_stores_and_tenants_match_reference_values(chain):
    for district_id, region_id, _, _ in chain["districts"]:
        in_capital = draw("dist_reg", district_id, 100) < 55
        assert region_id == (
            CAPITAL_AREA[draw("dist_cap", district_id, 3)]
            if in_capital
            else 1 + draw("dist_all", district_id, 17)
        )
    for store in chain["stores"]:
        assert store.district_id == 1 + draw("store_dist", store.store_id, 60)
        assert (store.store_format == "지역점") == (
            draw("store_fmt", store.store_id, 100) >= 50
        )
    luxury_department_ids = {
        row.department_id
        for row in chain["departments"]
        if row.dept_category == "LUXURY"
    }
    for tenant in chain["tenants"]:
        threshold = 70 if tenant.department_id in luxury_department_ids else 35
        assert (tenant.brand_tier == "명품") == (
            draw("tn_tier", tenant.tenant_id, 100) < threshold
        )


def test_employees_and_promotions_match_reference_values(chain):
    for employee in chain["employees"]:
        low, count, step = SALARY_BANDS[employee.role]
        assert employee.monthly_salary == low + step * draw(
            "emp_sal", employee.employee_id, count
        )
    for promotion in chain["promotions"]:
        assert promotion.end_date - promotion.start_date == timedelta(
            3 + draw("pr_len", promotion.promotion_id, 18)
        )


def test_seasonality_peaks_in_expected_months(market, chain):
    def get_peak_months(monthly_rows, count):
        return sorted(
            row.month_start
            for row in sorted(monthly_rows, key=lambda row: row.season_index)[-count:]
        )

    assert get_peak_months(market["monthly_seasonality"], 3) == [
        date(year, 11, 1) for year in (2023, 2024, 2025)
    ]
    assert get_peak_months(chain["monthly_seasonality"], 3) == [
        date(2024, month, 1) for month in (2, 11, 12)
    ]
    assert get_peak_months(chain["visit_seasonality"], 2) == [
        date(2024, 2, 1),
        date(2024, 12, 1),
    ]


def test_category_mix_shifts_as_expected(market, chain):
    online_changes = {
        row.root_id: row.share_change
        for row in market["category_mix_shift"]
        if row.order_year == 2025
    }
    assert (
        max(online_changes, key=online_changes.get),
        min(online_changes, key=online_changes.get),
    ) == (ELECTRONICS_ROOT, BOOKS_ROOT)
    h2_2024_rows = [
        row for row in chain["store_mix_shift"] if row.half_year == date(2024, 7, 1)
    ]
    store_changes = {row.dept_category: row.share_change for row in h2_2024_rows}
    assert (
        max(store_changes, key=store_changes.get),
        min(store_changes, key=store_changes.get),
    ) == ("FOOD", "ELECTRONICS")


def test_social_ads_have_highest_bounce_and_lowest_conversion_rates(market):
    social_rows = [
        row for row in market["session_funnel"] if row.channel == labels.SOCIAL_ADS
    ]
    other_rows = [
        row for row in market["session_funnel"] if row.channel != labels.SOCIAL_ADS
    ]
    assert min(row.bounce_rate for row in social_rows) > max(
        row.bounce_rate for row in other_rows
    )
    assert max(row.conversion_rate for row in social_rows) < min(
        row.conversion_rate for row in other_rows
    )


def test_slow_routes_cause_delays_and_low_ratings(market):
    for route in market["delivery_delay"]:
        delay_factor_count = (route.carrier == SLOW_CARRIER) + (
            route.region in SLOW_REGIONS
        )
        assert route.mean_delay == pytest.approx(2 + 3 * delay_factor_count, abs=0.3)
    assert all(
        row.low_share == ((row.delay_days or 0) >= 6)
        for row in market["delay_versus_rating"]
    )
    assert sum(row.reviews for row in market["delay_versus_rating"]) == len(
        market["reviews"]
    )


def test_fashion_has_highest_return_rate_and_food_highest_stockout_rate(market, chain):
    assert (
        max(market["return_rate_by_category"], key=lambda row: row.return_rate).root_id
        == FASHION_ROOT
    )
    top_stockout_rows = sorted(chain["stockout_loss"], key=lambda row: row.short_share)[
        -12:
    ]
    assert {row.dept_category for row in top_stockout_rows} == {"FOOD"}


def test_top_decile_of_sellers_and_customers_generates_over_half_of_revenue(market):
    assert (
        max(
            row.cumulative_share
            for row in market["seller_concentration"]
            if row.place <= 10
        )
        > 0.5
    )
    assert (
        max(
            row.cumulative_share
            for row in market["customer_concentration"]
            if row.place <= 200
        )
        > 0.5
    )


def test_revenue_reconciles_across_reports(market, chain):
    def sum_column(rows, column="revenue"):
        return sum(row[column] for row in rows)

    orders = [
        order for order in market["orders"] if order.order_status != labels.CANCELLED
    ]
    merchandise_revenue = sum_column(orders, "items_amount") - sum_column(
        orders, "discount_amount"
    )
    assert (
        sum_column(market["seller_scorecard"])
        == sum_column(market["category_margin"])
        == merchandise_revenue
    )
    assert sum_column(market["category_tree_rollup"]) == 3 * merchandise_revenue
    total_paid = sum_column(orders, "total_amount")
    assert (
        sum_column(market["customer_lifetime_value"])
        == sum_column(market["acquisition_channel_quality"])
        == total_paid
    )
    assert sum_column(market["coupon_return"], "coupon_cost") == sum_column(
        market["coupon_redemptions"], "discount_applied"
    )

    net_sales = sum(
        sale.net_amount
        for sale in chain["sales"]
        if sale.sale_status != labels.CANCELLED
    )
    assert (
        sum_column(chain["grade_contribution"])
        == sum_column(chain["store_category_margin"])
        == net_sales
    )
    assert sum_column(chain["geographic_rollup"]) == 5 * net_sales
    assert len(chain["promotion_effect"]) == RETAIL_SIZE.promotions


def test_cart_abandonment_reports_expected_value_and_status_shares(market):
    prices = {product.product_id: product.list_price for product in market["products"]}
    total_cart_value = sum(
        item.quantity * prices[item.product_id] for item in market["cart_items"]
    )
    assert sum(row.cart_value for row in market["cart_abandonment"]) == total_cart_value
    shares = {row.cart_status: row.cart_share for row in market["cart_abandonment"]}
    assert shares == pytest.approx(
        {labels.CONVERTED: 0.30, labels.ABANDONED: 0.45, labels.OPEN: 0.25}, abs=0.02
    )
