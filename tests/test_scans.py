"""Tests for column pruning, predicate pushdown and shuffle counts in report query plans."""

import re

import pytest

from tallyhouse.plans.registry import discover_feed_jobs
from tallyhouse.session import settings
from tests.support import (
    get_feed_dir,
    find_plan_ancestors,
    get_executed_plan,
    list_scratch_dirs,
)


@pytest.fixture
def plan(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield lambda job: get_executed_plan(
            discover_feed_jobs()[job](spark, get_feed_dir("sf0.001"))
        )


@pytest.mark.parametrize(
    ("job", "scanned"),
    [
        ("delay_versus_rating", "order_id:bigint,review:struct<rating:tinyint>"),
        ("delay_versus_rating", "order_id:bigint,shipment:struct<delay_days:int>"),
        (
            "delivery_delay",
            "shipment:struct<carrier:string,region:string,status:string,delay_days:int>",
        ),
        (
            "return_rate_by_category",
            "product_id:bigint,return_requests:array<struct<refund_amount:int,status:string>>",
        ),
        ("unsold_products", "product_id:bigint"),
    ],
)
def test_scans_prune_columns_and_nested_fields(plan, job, scanned):
    assert f"ReadSchema: struct<{scanned}>" in plan(job)


@pytest.mark.parametrize(
    ("job", "pushed"),
    [
        ("customer_lifetime_value", "Not(EqualTo(order_status,취소))"),
        ("delivery_delay", "EqualTo(shipment.status,배송완료)"),
        ("cart_abandonment", "IsNotNull(cart_status)"),
    ],
)
def test_filters_are_pushed_down_to_scan(plan, job, pushed):
    assert any(
        pushed in filters
        for filters in re.findall(r"PushedFilters: \[(.*?)\]", plan(job))
    )


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        ("keyed_order_sample", 0),
        ("mask_member_ids", 0),
        ("product_category_paths", 0),
        ("stockout_loss", 1),
    ],
)
def test_number_of_shuffles(plan, job, shuffles):
    assert plan(job).count("Exchange hashpartitioning") == shuffles


@pytest.mark.parametrize(
    ("job", "facts"),
    [
        ("geographic_rollup", "store_sales"),
        ("grade_contribution", "store_sales"),
        ("cart_abandonment", "web_sessions"),
    ],
)
def test_share_of_total_scans_fact_table_once(spark, job, facts):
    with settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.maxMetadataStringLength": "1000",
        },
    ):
        assert (
            get_executed_plan(
                discover_feed_jobs()[job](spark, get_feed_dir("sf0.001"))
            ).count(f"{facts}.parquet")
            == 1
        )


def test_quantity_adjustment_shuffles_full_rows_once_and_scans_one_year_of_orders(
    spark, as_if_large, written_plans
):
    discover_feed_jobs()["adjust_quantity_by_category"](spark, get_feed_dir("sf0.001"))
    *intermediate_plans, final_plan = written_plans
    assert (
        "GreaterThanOrEqual(ordered_at,2025-01-01T00:00), LessThan(ordered_at,2026-01-01T00:00)"
        in final_plan
    )
    assert not any("return_requests" in plan for plan in intermediate_plans)
    assert (
        sum(
            "Exchange" in node
            for node in find_plan_ancestors(
                final_plan, r"FileScan parquet \[[^\]]*return_requests"
            )
        )
        == 1
    )


@pytest.mark.parametrize(
    "job", [name for name in discover_feed_jobs() if name.startswith("derive_")]
)
def test_writers_clean_up_scratch_dirs(spark, warehouse, job):
    dirs_before = list_scratch_dirs(spark)
    assert (
        discover_feed_jobs()[job](
            spark, get_feed_dir("sf0.001"), warehouse.root
        ).count()
        > 0
    )
    assert list_scratch_dirs(spark) == dirs_before
