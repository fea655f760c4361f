"""Tests for partition pruning, partition overwrites and shuffle-free bucketed joins."""

import shutil
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tallyhouse.cli import main
from tallyhouse.functions.periods import month_of
from tallyhouse.operators import lookup
from tallyhouse.operators.audit import AuditError
from tallyhouse.operators.diff import table_diff
from tallyhouse.plans.audits.ledgers import FEED_TABLES, LEDGERS
from tallyhouse.plans.marketplace.dataset import build_marketplace
from tallyhouse.plans.marketplace.mart import (
    LINES_WITHOUT_ORDER,
    ORDER_LINE_MART,
    build_mart,
    peak_month_sales,
)
from tallyhouse.plans.marketplace.settlement import marketplace_order_settlement
from tallyhouse.plans.marketplace.size import MarketplaceSize
from tallyhouse.plans.questions import during
from tallyhouse.plans.reports.relational import MARKETPLACE_REPORTS
from tallyhouse.plans.retail.settlement import retail_sales_settlement
from tallyhouse.sources.files import read_table, read_tables
from tallyhouse.sources.filing import co_bucket_tables
from tallyhouse.sources.schemas import feed, marketplace, retail
from tallyhouse.sources.warehouse import Warehouse
from tests.support import (
    get_feed_dir,
    list_parquet_files,
    get_executed_plan,
    collect_sorted_rows,
    rows_on_disk,
    scanned,
    collect_sorted_values,
)

PEAK_MONTHS = [date(2024, 11, 1), date(2024, 12, 1)]


@pytest.fixture(scope="module")
def market(spark, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("market")))
    build_marketplace(warehouse, MarketplaceSize(1500, 200, 100))
    return warehouse


def test_fact_tables_are_partitioned_by_month(market):
    assert all(
        len(list(Path(market.root, name).glob("month=*"))) > 30
        for name in ("orders", "sessions", "carts")
    )
    assert (retail.SALES.filing.month_of, retail.VISITS.filing.month_of) == (
        "sold_at",
        "visited_at",
    )


@pytest.mark.parametrize("is_dynamic", [False, True])
def test_period_report_prunes_month_partitions(spark, market, fixed_plans, is_dynamic):
    months = (
        spark.range(11, 13).selectExpr("make_date(2024, id, 1)")
        if is_dynamic
        else PEAK_MONTHS
    )
    report = MARKETPLACE_REPORTS["customer_lifetime_value"]
    unpruned = report(
        lambda table: market.read(table).filter(
            month_of("ordered_at").isin(PEAK_MONTHS)
        )
    )
    pruned = report(during(market, months))
    assert (
        scanned(pruned, "orders", "numPartitions"),
        scanned(unpruned, "orders", "numPartitions"),
    ) == (2, 36)
    assert (
        collect_sorted_rows(pruned) == collect_sorted_rows(unpruned)
        and ("dynamicpruning" in get_executed_plan(pruned)) == is_dynamic
    )


def test_child_tables_are_filtered_by_order_month(market, capsys):
    read = during(market, PEAK_MONTHS)
    orders = market.read(marketplace.ORDERS).filter(
        month_of("ordered_at").isin(PEAK_MONTHS)
    )
    lines = market.read(marketplace.ORDER_ITEMS).join(orders, "order_id", "left_semi")
    reviews = market.read(marketplace.REVIEWS).join(lines, "order_item_id", "left_semi")
    assert (
        collect_sorted_values(read(marketplace.REVIEWS), "review_id")
        == collect_sorted_values(reviews, "review_id")
        != []
    )
    assert read(marketplace.CUSTOMERS).count() == 200
    main(
        [
            "report",
            "marketplace",
            "monthly_seasonality",
            "--months",
            "2024-11",
            "--warehouse",
            market.root,
        ]
    )
    assert capsys.readouterr().out.count("2024") == 1


def test_peak_report_scans_only_peak_month_partitions(spark, warehouse, fixed_plans):
    report = peak_month_sales(spark, get_feed_dir("sf0.001"), warehouse.root)
    assert (
        0
        < scanned(report, ORDER_LINE_MART.name, "numPartitions")
        == len(set(collect_sorted_values(report, "order_month")))
        < 18
    )


def test_mart_rebuild_overwrites_only_requested_partition(
    spark, warehouse, reopened, tmp_path
):
    source = str(
        shutil.copytree(
            get_feed_dir("sf0.001"), tmp_path / "feed", copy_function=shutil.copyfile
        )
    )
    build_mart(warehouse, source)
    assert (
        rows_on_disk(warehouse.root)
        == read_table(spark, source, feed.ORDER_ITEMS).count()
    )
    assert warehouse.read(LINES_WITHOUT_ORDER).count() > 0
    files_before = list_parquet_files(f"{warehouse.root}/order_line_mart")
    deleted_row = warehouse.read_months(ORDER_LINE_MART, PEAK_MONTHS[:1]).first()

    path = f"{source}/order_items.parquet"
    pq.write_table(
        pq.read_table(
            path, filters=[("order_item_id", "!=", deleted_row.order_item_id)]
        ),
        path,
    )
    with pytest.raises(AuditError, match="would hold"):
        build_mart(warehouse, source, [date(2024, 12, 24)])
    main(
        [
            "run",
            "order_line_mart",
            "--source",
            source,
            "--months",
            "2024-11",
            "--warehouse",
            warehouse.root,
        ]
    )
    changed_files = files_before ^ list_parquet_files(
        f"{warehouse.root}/order_line_mart"
    )
    assert {path.parent.name for path in changed_files} == {"order_month=2024-11-01"}
    build_mart(fresh_warehouse := Warehouse(spark), source)
    assert (
        table_diff(
            reopened(warehouse).read(ORDER_LINE_MART),
            fresh_warehouse.read(ORDER_LINE_MART),
        ).count()
        == 0
    )


@pytest.mark.parametrize(
    ("name", "job"),
    [("web", marketplace_order_settlement), ("store", retail_sales_settlement)],
)
def test_settled_tables_are_compared_without_a_shuffle(
    spark, warehouse, reopened, as_if_large, name, job
):
    job(spark, get_feed_dir("sf0.001"), warehouse.root)
    for reader in (warehouse, reopened(warehouse)):
        mismatches = LEDGERS[name].mismatches(reader).filter("line_count > 0")
        assert "Join" in get_executed_plan(
            mismatches
        ) and "Exchange" not in get_executed_plan(mismatches)
        assert mismatches.count() == 0


@pytest.mark.parametrize("name", LEDGERS)
def test_ledger_settles_late_arriving_lines_without_a_shuffle(
    spark, warehouse, as_if_large, written_plans, name
):
    ledger, (headers, lines) = LEDGERS[name], read_tables(
        spark, get_feed_dir("sf0.001"), *FEED_TABLES[name]
    )
    is_late = col(lines.columns[0]) % 9 == 0
    ledger.file(warehouse, headers, lines.filter(~is_late))
    warehouse.append(ledger.lines, lines.filter(is_late))
    main(["settle", name, "--warehouse", warehouse.root])
    assert "Join" in written_plans[-1] and "Exchange" not in written_plans[-1]
    expected = ledger.headers.project(ledger.reconcile(headers, lines))
    assert table_diff(warehouse.read(ledger.headers), expected).count() == 0


def test_tables_with_a_hot_key_are_not_bucketed(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(lookup, "SAMPLE_FRACTION", 1.0)
    for key_expr, is_bucketed in (("id div 3", True), ("if(id % 3 = 0, 0, id)", False)):
        (table,) = co_bucket_tables(
            [feed.ORDER_ITEMS],
            "order_id",
            spark.range(3000).selectExpr(f"{key_expr} AS order_id"),
        )
        assert bool(table.filing.buckets) == is_bucketed
