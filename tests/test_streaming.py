import os
import shutil
import time
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import explode, lit, sequence

from tallyhouse.labels import CANCELLED, NORMAL
from tallyhouse.session import settings
from tallyhouse.sources.schemas import feed
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming import batches, tables
from tests.support import collect_sorted_rows, rows_on_disk

ORDER_LINES_SCHEMA = "order_id bigint, quantity int, unit_price int, item_discount int, item_status string"
VIEWINGS_SCHEMA = (
    "watch_id bigint, user_id bigint, content_id bigint, watch_date date, score int"
)
OLD = datetime(2020, 1, 1, 23, 59)
NEW = datetime(2025, 1, 1)
ENTERED_ORDER = (1, OLD, "", "", "", 7, 0, 3000, 3007, None, None)


class LandingZone:
    """A streaming source directory that receives one Parquet file at a time."""

    def __init__(self, spark, path):
        self.spark, self.path = spark, str(path)

    def deliver(self, df):
        df.coalesce(1).write.mode("append").parquet(self.path)

    def backdate(self):
        """Set all file timestamps to the epoch to simulate old files copied with their timestamps preserved."""
        for path in Path(self.path).iterdir():
            os.utime(path, (0, 0))

    def stream(self, table):
        return batches.stream_table(self.spark, self.path, table, files_per_batch=1)


@pytest.fixture
def landing(spark, tmp_path):
    return LandingZone(spark, tmp_path / "landing")


@pytest.fixture
def crash_after_commit(monkeypatch):
    """Return a context manager that fails the stream after it publishes a micro-batch.

    If ``skipped_table`` is given, that table is left unpublished to simulate a partial commit.
    """

    @contextmanager
    def inject_crash(skipped_table=None):
        original_run = Warehouse.run

        @contextmanager
        def partial_run(warehouse):
            with original_run(warehouse) as run:
                yield run
                run.publications.pop(skipped_table, None)

        @contextmanager
        def run_then_crash():
            patch.setattr(Warehouse, "run", partial_run)
            yield
            raise OSError("made-up crash")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made-up crash"
        ):
            patch.setattr(batches, "scratch_scope", run_then_crash)
            yield

    return inject_crash


@pytest.mark.parametrize("unpublished", [None, "order_totals", "order_line_sums"])
def test_order_totals_apply_each_batch_exactly_once(
    frame, landing, warehouse, crash_after_commit, unpublished
):
    orders_df = frame(
        feed.WEB_ORDERS.ddl, *((key, *ENTERED_ORDER) for key in (1, 2, 3))
    )

    def run_stream():
        tables.keep_order_totals(
            landing.stream(feed.ORDER_ITEMS), orders_df, warehouse
        ).awaitTermination()
        return read_order_totals(warehouse)

    landing.deliver(
        frame(ORDER_LINES_SCHEMA, (1, 2, 100, 10, NORMAL), (9, 1, 1, 0, NORMAL))
    )
    assert run_stream() == [(1, 1, 200, 3190), (2, 0, 7, 3007), (3, 0, 7, 3007)]
    landing.deliver(
        frame(
            ORDER_LINES_SCHEMA, (1, 10**6, 10**6, 0, NORMAL), (2, 1, 500, 0, CANCELLED)
        )
    )
    landing.backdate()
    with crash_after_commit(unpublished):
        run_stream()
    assert run_stream() == [
        (1, 2, 10**12 + 200, 10**12 + 3190),
        (2, 1, 0, 3000),
        (3, 0, 7, 3007),
    ]


def read_order_totals(warehouse):
    return collect_sorted_rows(
        warehouse.read(tables.ORDER_TOTALS),
        "order_id",
        "line_count",
        "items_amount",
        "total_amount",
    )


def test_orders_added_between_restarts_include_earlier_lines(
    frame, landing, warehouse, crash_after_commit
):
    def run_stream(*order_ids):
        orders_df = frame(
            feed.WEB_ORDERS.ddl, *((key, *ENTERED_ORDER) for key in order_ids)
        )
        tables.keep_order_totals(
            landing.stream(feed.ORDER_ITEMS), orders_df, warehouse
        ).awaitTermination()
        return read_order_totals(warehouse)

    landing.deliver(
        frame(ORDER_LINES_SCHEMA, (1, 1, 100, 0, NORMAL), (2**40, 2, 200, 50, NORMAL))
    )
    assert run_stream(1) == [(1, 1, 100, 3100)]
    assert run_stream(1, 2**40) == [(1, 1, 100, 3100), (2**40, 1, 400, 3350)]
    landing.deliver(
        frame(ORDER_LINES_SCHEMA, (2**40, 1, 5, 0, NORMAL), (3, 1, 30, 0, NORMAL))
    )
    with crash_after_commit():
        run_stream(1, 2**40)
    assert run_stream(1, 3, 4, 2**40) == [
        (1, 1, 100, 3100),
        (3, 1, 30, 3030),
        (4, 0, 7, 3007),
        (2**40, 2, 405, 3355),
    ]


def test_running_stream_processes_new_orders(
    spark, frame, landing, warehouse, tmp_path
):
    orders_landing = LandingZone(spark, tmp_path / "orders")
    orders_landing.deliver(frame(feed.WEB_ORDERS.ddl, (1, *ENTERED_ORDER)))
    landing.deliver(
        frame(ORDER_LINES_SCHEMA, (1, 1, 100, 0, NORMAL), (2, 2, 200, 50, NORMAL))
    )
    input_streams = landing.stream(feed.ORDER_ITEMS), orders_landing.stream(
        feed.WEB_ORDERS
    )
    query = tables.keep_order_totals(*input_streams, warehouse, interval="1 second")
    try:
        query.processAllAvailable()
        assert read_order_totals(warehouse) == [(1, 1, 100, 3100)]
        orders_landing.deliver(
            frame(feed.WEB_ORDERS.ddl, *((key, *ENTERED_ORDER) for key in (1, 2, 2, 3)))
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert read_order_totals(warehouse) == [
        (1, 1, 100, 3100),
        (2, 1, 400, 3350),
        (3, 0, 7, 3007),
    ]


@pytest.mark.parametrize("orders_are_streamed", [True, False])
def test_many_orders_in_small_files_are_not_broadcast(
    spark, frame, landing, warehouse, written_plans, tmp_path, orders_are_streamed
):
    def explode_order_ids(df, first_id, last_id):
        return df.withColumn(
            "order_id", explode(sequence(lit(first_id).cast("bigint"), lit(last_id)))
        )

    orders_landing = LandingZone(spark, tmp_path / "orders")
    base_order_df = frame(feed.WEB_ORDERS.ddl, (0, *ENTERED_ORDER))
    base_line_df = frame(ORDER_LINES_SCHEMA, (0, 1, 100, 0, NORMAL))
    for first_id in (1, 15_001):
        orders_landing.deliver(
            explode_order_ids(base_order_df, first_id, first_id + 14_999)
        )
        landing.deliver(explode_order_ids(base_line_df, 1, 29_000))
        orders_df = (
            orders_landing.stream(feed.WEB_ORDERS)
            if orders_are_streamed
            else spark.read.parquet(orders_landing.path)
        )
        written_plans.clear()
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
            tables.keep_order_totals(
                landing.stream(feed.ORDER_ITEMS), orders_df, warehouse
            ).awaitTermination()
    totals_df = (
        warehouse.read(tables.ORDER_TOTALS)
        .groupBy("line_count", "items_amount", "total_amount")
        .count()
    )
    assert collect_sorted_rows(totals_df) == [
        (0, 7, 3007, 1000),
        (2, 200, 3200, 29_000),
    ]
    assert not any("BroadcastExchange" in plan for plan in written_plans)
    assert any("SortMergeJoin" in plan for plan in written_plans)


def test_shuffle_files_are_cleaned_up_after_batch_merge(
    spark, frame, landing, warehouse
):
    def list_shuffle_files():
        local_dirs = (
            spark.sparkContext._jsc.sc()
            .env()
            .blockManager()
            .diskBlockManager()
            .localDirsString()
        )
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).rglob("shuffle_*.data")
        }

    landing.deliver(frame(VIEWINGS_SCHEMA, (5, 1, 1, NEW.date(), 5)))
    warehouse.create(tables.LATEST_RATINGS)
    files_before = list_shuffle_files()
    tables.keep_latest_ratings(
        landing.stream(feed.WATCH_HISTORY), warehouse
    ).awaitTermination()
    # Poll because Spark removes shuffle files asynchronously.
    deadline = time.monotonic() + 5
    while list_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - files_before


def test_order_totals_prune_unused_line_columns(frame, landing, warehouse):
    landing.deliver(frame(ORDER_LINES_SCHEMA, (1, 1, 100, 0, NORMAL)))
    query = tables.keep_order_totals(
        landing.stream(feed.ORDER_ITEMS), frame(feed.WEB_ORDERS.ddl), warehouse
    )
    query.awaitTermination()
    read_schema = "order_id:bigint,quantity:int,unit_price:int,item_discount:int,item_status:string"
    assert f"ReadSchema: struct<{read_schema}>" in query._jsq.explainInternal(False)


def test_order_totals_are_rebuilt_when_restored_without_checkpoint(
    spark, frame, landing, warehouse, tmp_path
):
    orders_df = frame(feed.WEB_ORDERS.ddl, (1, *ENTERED_ORDER))

    def ingest_line(target_warehouse):
        landing.deliver(frame(ORDER_LINES_SCHEMA, (1, 1, 100, 0, NORMAL)))
        tables.keep_order_totals(
            landing.stream(feed.ORDER_ITEMS), orders_df, target_warehouse
        ).awaitTermination()
        return collect_sorted_rows(
            target_warehouse.read(tables.ORDER_TOTALS), "line_count", "items_amount"
        )

    assert ingest_line(warehouse) == [(1, 100)]
    restored_root = shutil.copytree(
        warehouse.root, tmp_path / "restored", ignore=shutil.ignore_patterns("_streams")
    )
    assert ingest_line(Warehouse(spark, str(restored_root))) == [(2, 200)]


@pytest.mark.parametrize("unpublished", [None, "daily_funnel", "counted_sessions"])
def test_sessions_are_counted_once_despite_duplicates_and_replay(
    frame, landing, warehouse, crash_after_commit, unpublished
):
    def run_stream():
        tables.keep_daily_funnel(
            landing.stream(feed.WEB_SESSIONS), warehouse
        ).awaitTermination()
        return collect_sorted_rows(
            warehouse.read(tables.DAILY_FUNNEL).drop("last_batch")
        )

    ddl = "session_id bigint, started_at timestamp_ntz, channel string, is_bounce tinyint, did_order tinyint"
    duplicate_session = (1, OLD, None, 1, 1)
    landing.deliver(frame(ddl, (3, None, "a", 1, 1)))
    assert run_stream() == []
    landing.deliver(frame(ddl, *[duplicate_session] * 50, (2, NEW, "a", 2, None)))
    with crash_after_commit(unpublished):
        run_stream()
    landing.deliver(frame(ddl, duplicate_session, (4, OLD, None, 0, 1)))
    assert run_stream() == [(OLD.date(), None, 2, 1, 2), (NEW.date(), "a", 1, 0, 0)]


def test_running_stream_updates_daily_revenue_for_late_arriving_sales(
    frame, landing, warehouse
):
    ddl = "store_id bigint, sold_at timestamp_ntz, member_id bigint, sale_status string, net_amount decimal(14,2)"
    amount = Decimal("0.50")
    stores_df = frame("store_id bigint, region_id bigint", (1, 7))
    landing.deliver(
        frame(ddl, (1, OLD, 5, NORMAL, amount), (9, NEW, 5, NORMAL, amount))
    )
    query = tables.keep_store_revenue(
        landing.stream(feed.STORE_SALES), stores_df, warehouse, interval="1 second"
    )
    try:
        query.processAllAvailable()
        landing.deliver(
            frame(ddl, (1, OLD, None, NORMAL, amount), (1, NEW, 5, CANCELLED, amount))
        )
        query.processAllAvailable()
    finally:
        query.stop()
    expected = [
        (1, OLD.date(), 7, 2, 1, 2 * amount),
        (9, NEW.date(), None, 1, 0, amount),
    ]
    assert collect_sorted_rows(warehouse.read(tables.DAILY_STORE_REVENUE)) == expected


def test_stale_ratings_are_ignored_and_replaced_ratings_are_deleted(
    frame, landing, warehouse
):
    old_date, new_date = OLD.date(), NEW.date()
    landing.deliver(
        frame(
            VIEWINGS_SCHEMA,
            (5, 1, 1, new_date, 5),
            (6, 2, 1, new_date, 2),
            (7, None, 1, new_date, 1),
        )
    )
    landing.deliver(
        frame(
            VIEWINGS_SCHEMA,
            (8, 1, 1, old_date, 1),
            (9, 2, 1, new_date, 1),
            (10, 1, 1, new_date, None),
        )
    )
    tables.keep_latest_ratings(
        landing.stream(feed.WATCH_HISTORY), warehouse
    ).awaitTermination()
    assert collect_sorted_rows(warehouse.read(tables.LATEST_RATINGS)) == [
        (1, 1, 5, 5, new_date),
        (2, 1, 9, 1, new_date),
    ]
    assert rows_on_disk(warehouse.root) == 2


def test_new_application_resumes_from_checkpoint_unless_table_was_dropped(
    frame, landing, warehouse, reopened
):
    for i, writer in enumerate([warehouse, reopened(warehouse)]):
        landing.deliver(frame(VIEWINGS_SCHEMA, (i, i, 1, NEW.date(), 5)))
        tables.keep_latest_ratings(
            landing.stream(feed.WATCH_HISTORY), writer
        ).awaitTermination()
    assert collect_sorted_rows(writer.read(tables.LATEST_RATINGS), "user_id") == [
        (0,),
        (1,),
    ]
    writer.drop(tables.LATEST_RATINGS)
    with pytest.raises(FileNotFoundError, match="has a checkpoint"):
        tables.keep_latest_ratings(landing.stream(feed.WATCH_HISTORY), writer)
