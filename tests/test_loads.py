import shutil
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from tallyhouse.operators.audit import AuditError
from tallyhouse.operators.diff import table_diff
from tallyhouse.plans.audits.datasets import validate_dataset
from tallyhouse.plans.exercises.shop import store_dataset_exercises
from tallyhouse.plans.loads.datasets import load_dataset, quarantine_table
from tallyhouse.plans.loads.sales import (
    SALES_BY_MONTH,
    rebuild_sales,
    summarize_stored_months,
)
from tallyhouse.plans.loads.sessions import (
    LOADED_SESSIONS,
    QUARANTINED_SESSIONS,
    load_sessions,
)
from tallyhouse.plans.loads.video import (
    CAST_ENTRIES,
    GENRE_ENTRIES,
    LOADED_TABLES,
    load_video,
)
from tallyhouse.plans.retail.stock import CURRENT_STOCK, merge_stock
from tallyhouse.sources.files import read_table
from tallyhouse.sources.schemas import clinic, feed, video
from tests.awkward_feed import write_table
from tests.support import collect_sorted_rows, rows_on_disk, collect_sorted_values


def test_load_overwrites_previous_data_and_quarantines_rejected_rows(frame, warehouse):
    def load_departments(*rows):
        return collect_sorted_rows(
            load_dataset(
                warehouse,
                {clinic.DEPARTMENTS: frame("dept_name string, dept_id int", *rows)},
            )
        )

    assert load_departments(("old", 9)) == [("departments", 1, 0)]
    assert load_departments(("내과", 1), ("내과", 1), ("x" * 21, 2), (None, 3)) == [
        ("departments", 2, 2)
    ]
    assert collect_sorted_rows(warehouse.read(clinic.DEPARTMENTS)) == [
        (1, "내과", None),
        (3, None, None),
    ]
    rejected = warehouse.read(quarantine_table(clinic.DEPARTMENTS))
    assert collect_sorted_rows(rejected, "dept_id", "reason") == [
        (1, "duplicate_key"),
        (2, "too_long"),
    ]


def test_each_session_is_stored_once_and_unchanged(spark, awkward_feed, warehouse):
    sessions = read_table(spark, awkward_feed, feed.WEB_SESSIONS)
    load_sessions(warehouse, sessions.limit(5))
    load_sessions(warehouse, sessions)
    loaded, quarantined = (
        warehouse.read(t).select(*sessions.columns)
        for t in (LOADED_SESSIONS, QUARANTINED_SESSIONS)
    )
    assert loaded.count() > 0 and quarantined.count() > 0
    assert table_diff(loaded.union(quarantined), sessions.distinct()).count() == 0


def test_video_arrays_are_normalized_into_valid_bridge_tables(frame, warehouse):
    # The titles and names are synthetic.
    cast = [
        (7, "Kim", "lead"),
        (7, "Kim", "lead"),
        (7, "Kim", None),
        (None, "Nobody", "lead"),
        None,
    ]
    cast += [(9, "y" * 21, "lead"), (None, "Park", "z" * 11)]
    titles = frame(
        feed.TITLES.ddl,
        (
            1,
            "Kept",
            "film",
            2000,
            "07",
            1,
            ["noir", "Noir", "noir", None, "g" * 21, "g" * 21],
            cast,
        ),
        (2, "x" * 61, "film", 2000, "07", 1, ["lost"], [(8, "Lee", "lead")]),
    )
    watch_event = (1, 5, 1, 1, date(2024, 1, 1), 30, 50, 4)
    load_video(
        warehouse,
        titles,
        frame(feed.WATCH_HISTORY.ddl, watch_event, watch_event, (2, *[None] * 7)),
    )

    assert collect_sorted_rows(warehouse.read(video.GENRES)) == [
        (1, "Noir"),
        (2, "noir"),
    ]
    assert collect_sorted_rows(warehouse.read(video.CONTENT_GENRES)) == [
        (1, 1, 1),
        (2, 1, 2),
    ]
    assert collect_sorted_rows(warehouse.read(video.CONTENT_ACTORS)) == [
        (1, 1, 7, None),
        (2, 1, 7, "lead"),
    ]
    assert collect_sorted_rows(warehouse.read(video.RATINGS)) == [
        (1, 5, 1, 4, date(2024, 1, 1))
    ]
    assert collect_sorted_rows(
        warehouse.read(quarantine_table(video.CONTENTS)), "content_id", "failed_column"
    ) == [(2, "title")]
    assert collect_sorted_rows(
        warehouse.read(quarantine_table(GENRE_ENTRIES)), "reason", "copies"
    ) == [("too_long", 2)]
    assert collect_sorted_values(
        warehouse.read(quarantine_table(CAST_ENTRIES)), "failed_column"
    ) == ["actor_name", "role_type"]
    validate_dataset({table: warehouse.read(table) for table in LOADED_TABLES})


def test_duplicate_key_prevents_publishing_shop_load(
    spark, awkward_feed, tmp_path, warehouse
):
    source = Path(shutil.copytree(awkward_feed, tmp_path / "feed"))
    write_table(source, feed.CATEGORIES, [(1, None, 1, "a", 0), (1, None, 1, "b", 0)])
    with pytest.raises(AuditError, match="categories"):
        store_dataset_exercises(spark, str(source), warehouse.root)
    assert not warehouse.exists(feed.SHOPPERS)


def test_rebuild_removes_data_from_interrupted_and_previous_runs(
    spark, awkward_feed, warehouse
):
    sales = read_table(spark, awkward_feed, feed.STORE_SALES)
    stale_month = date(1900, 1, 1)
    stale_sales = sales.withColumn("sale_month", lit(stale_month))
    warehouse.append(SALES_BY_MONTH, stale_sales)
    with pytest.raises(InterruptedError), warehouse.run() as run:
        run.replace(SALES_BY_MONTH, stale_sales)
        raise InterruptedError
    assert collect_sorted_values(summarize_stored_months(warehouse), "sale_month") == [
        stale_month
    ]
    for _ in range(2):
        rebuild_sales(warehouse, sales)
        stored_sales = spark.read.parquet(f"{warehouse.root}/sales_by_month")
        assert table_diff(stored_sales.drop("sale_month"), sales).count() == 0
        assert rows_on_disk(warehouse.root) == sales.count() and not list(
            Path(warehouse.root).rglob("*1900-01*")
        )


@pytest.mark.parametrize("order", [(0, 1, 0), (1, 0, 1)])
def test_stock_merge_is_order_independent_and_replay_is_a_noop(frame, warehouse, order):
    ddl = "product_id bigint, entry_no int, snapshot_id bigint, snapshot_date date, on_hand_qty int, safety_qty int"
    may, june = date(2024, 5, 1), date(2024, 6, 1)
    batches = [
        frame(
            ddl, (1, 0, 9, may, 50, 10), (2, 0, 4, may, 10, 10), (3, 1, 5, may, 7, 10)
        ),
        frame(
            ddl, (1, 1, 2, june, 5, 10), (2, 1, 3, may, 0, 10), (3, 0, 5, may, 70, 10)
        ),
    ]
    for batch_index in order:
        paths_before = set(Path(warehouse.root).rglob("*"))
        merge_stock(warehouse, batches[batch_index])
    current_stock = warehouse.read(CURRENT_STOCK)
    assert collect_sorted_rows(
        current_stock, "product_id", "on_hand_qty", "at_risk"
    ) == [(1, 5, True), (2, 10, False), (3, 7, True)]
    assert set(Path(warehouse.root).rglob("*")) == paths_before
