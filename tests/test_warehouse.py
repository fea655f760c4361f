import re
from datetime import date, datetime
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit

from tallyhouse.operators.audit import BatchRejectedError
from tallyhouse.session import run_concurrently, settings
from tallyhouse.sources.scratch import materialize, create_scratch_folder, scratch_scope
from tallyhouse.sources.table import StorageLayout, Table, optional, required
from tallyhouse.sources.warehouse import Run, Warehouse
from tests.support import (
    LARGE_DATA_CONF,
    list_parquet_files,
    get_executed_plan,
    collect_sorted_rows,
    rows_on_disk,
    scanned,
    collect_sorted_values,
)

PRICES = Table("prices", optional("id", "bigint"), required("won", "int", default=0))
NOTES = Table(
    "notes",
    required("id", "bigint"),
    optional("at", "timestamp_ntz"),
    required("stars", "int", default=3),
)
CODES = Table(
    "codes",
    required("id", "bigint"),
    optional("code", "string", width=2),
    required("stars", "int"),
)
PARTITIONED_PRICES = Table("by_price", *PRICES.fields, partition_by=["won"])


def test_replace_can_read_from_target_table(frame, warehouse):
    warehouse.replace(PRICES, frame("id int, won int", (1, 10)))
    warehouse.replace(PRICES, warehouse.read(PRICES).withColumn("won", col("won") + 1))
    assert collect_sorted_rows(warehouse.read(PRICES)) == [(1, 11)]


def test_interrupted_run_publishes_no_tables(spark, frame, warehouse):
    warehouse.replace(PRICES, frame("id int, won int", (1, 10)))
    with pytest.raises(InterruptedError), warehouse.run() as run:
        run.replace(PRICES, frame("id int, won int", (2, 20)))
        run.append(NOTES, frame("id int", 1))
        raise InterruptedError

    reopened_warehouse = Warehouse(spark, warehouse.root)
    assert collect_sorted_rows(reopened_warehouse.read(PRICES)) == [(1, 10)]
    with pytest.raises(FileNotFoundError):
        reopened_warehouse.read(NOTES)
    reopened_warehouse.append(PRICES, frame("id int", 3))
    assert collect_sorted_rows(reopened_warehouse.read(PRICES)) == [(1, 10), (3, 0)]


def test_table_is_plain_parquet_and_replaced_data_is_deleted(spark, frame, warehouse):
    warehouse.replace(PRICES, frame("id int, won int", (1, 10)))
    unmanaged_file = Path(warehouse.root, "prices", "_how.to.replace")
    unmanaged_file.write_text("made up for the test")
    warehouse.replace(PRICES, frame("id int, won int", (2, 20), (3, 30)))
    warehouse.append(PRICES, frame("id int", 4))
    warehouse.upsert(PRICES, frame("id int, won int", (2, 21)))
    assert collect_sorted_rows(spark.read.parquet(f"{warehouse.root}/prices")) == [
        (2, 21),
        (3, 30),
        (4, 0),
    ]
    assert (
        rows_on_disk(warehouse.root) == 3
        and unmanaged_file.exists()
        and warehouse.superseded() == []
    )


def test_warehouse_registers_managed_tables_in_catalog(spark, frame, warehouse):
    warehouse.replace(PARTITIONED_PRICES, frame("id int, won int", (1, 10)))
    (catalog_table,) = (
        table
        for table in spark.catalog.listTables(warehouse.database)
        if not table.isTemporary
    )
    assert (catalog_table.name, catalog_table.tableType) == ("by_price", "MANAGED")
    assert collect_sorted_rows(spark.table(f"{warehouse.database}.by_price")) == [
        (1, 10)
    ]


def test_replace_archives_data_from_previous_application(frame, warehouse, reopened):
    warehouse.replace(PARTITIONED_PRICES, frame("id int, won int", (1, 10), (2, 20)))
    Run(warehouse).replace(PARTITIONED_PRICES, frame("id int, won int", (9, 90)))
    reopened_warehouse = reopened(warehouse)
    assert collect_sorted_rows(reopened_warehouse.read(PARTITIONED_PRICES)) == [
        (1, 10),
        (2, 20),
    ]
    assert collect_sorted_rows(
        reopened_warehouse.replace(
            PARTITIONED_PRICES, frame("id int, won int", (3, 30))
        )
    ) == [(3, 30)]
    assert [path.name for path in Path(warehouse.root, "by_price").glob("won=*")] == [
        "won=30"
    ]
    assert (
        rows_on_disk(f"{warehouse.root}/by_price") == 1
        and sum(map(rows_on_disk, reopened_warehouse.superseded())) == 3
    )


@pytest.mark.parametrize("action", ["truncate", "drop", "compact"])
def test_table_modified_by_another_application_is_archived_not_deleted(
    frame, warehouse, reopened, action
):
    warehouse.replace(PARTITIONED_PRICES, frame("id int, won int", (1, 10)))
    reopened(warehouse).append(PARTITIONED_PRICES, frame("id int, won int", (2, 20)))
    assert collect_sorted_rows(warehouse.read(PARTITIONED_PRICES)) == [(1, 10), (2, 20)]
    getattr(warehouse, action)(PARTITIONED_PRICES)
    assert sum(map(rows_on_disk, warehouse.superseded())) == 2
    assert rows_on_disk(warehouse.root) == (4 if action == "compact" else 2)


@pytest.mark.parametrize("is_inherited", [False, True])
def test_partition_overwrite_archives_only_data_from_previous_application(
    frame, warehouse, reopened, is_inherited
):
    warehouse.replace(
        PARTITIONED_PRICES, frame("id int, won int", (1, 10), (2, 20), (3, 30))
    )
    untouched_files = list_parquet_files(f"{warehouse.root}/by_price/won=30")
    writer = reopened(warehouse) if is_inherited else warehouse
    for rows in ([(4, 10), (5, 40)], [(6, 40)]):
        assert writer.replace_partitions(
            PARTITIONED_PRICES, frame("id int, won int", *rows), [10, 20, 40]
        ) == len(rows)
        assert collect_sorted_rows(writer.read(PARTITIONED_PRICES)) == [(3, 30), *rows]
    with pytest.raises(PySparkException, match="a row has another won"):
        writer.replace_partitions(
            PARTITIONED_PRICES, frame("id int, won int", (7, 30)), [10]
        )
    assert (
        untouched_files < list_parquet_files(warehouse.root)
        and rows_on_disk(f"{warehouse.root}/by_price") == 2
    )
    assert sum(map(rows_on_disk, writer.superseded())) == 3 * is_inherited


def test_partial_commit_leaves_each_table_intact_and_rerun_recovers(frame, warehouse):
    def write_tables(key):
        with warehouse.run() as run:
            for table in (PRICES, NOTES):
                run.replace(table, table.coerce(frame("id int", key)))
            if key == 2:
                run.publications["notes"] = Mock(side_effect=InterruptedError)

    def read_ids():
        return [
            collect_sorted_values(warehouse.read(table), "id")
            for table in (PRICES, NOTES)
        ]

    write_tables(1)
    with pytest.raises(InterruptedError):
        write_tables(2)
    assert read_ids() == [[2], [1]]
    write_tables(3)
    assert read_ids() == [[3], [3]]


def test_truncate_and_drop_delete_data_and_preserve_unmanaged_files(
    spark, frame, warehouse
):
    for table in (PRICES, NOTES, PARTITIONED_PRICES):
        warehouse.append(table, frame("id int", 1, 2))
    unmanaged_file = Path(warehouse.root, "notes", "README")
    unmanaged_file.write_text("made up for the test")
    warehouse.truncate(PRICES)
    for table in (NOTES, PARTITIONED_PRICES) * 2:
        warehouse.drop(table)
    assert list(warehouse.tables()) == ["prices"] and rows_on_disk(warehouse.root) == 0
    assert spark.read.parquet(f"{warehouse.root}/prices").columns == PRICES.columns
    assert unmanaged_file.exists() and not Path(warehouse.root, "by_price").exists()


def test_rejects_path_traversal_in_table_name(warehouse):
    with pytest.raises(ValueError, match="cannot name"):
        warehouse.create(Table("../elsewhere", *PRICES.fields))


def test_warehouse_persists_definitions_of_committed_tables(spark, warehouse):
    graded_notes = NOTES.extended(
        optional("grade", "string", width=2, values=["상", "하"], parent="grades")
    )
    warehouse.create(graded_notes)
    Path(warehouse.root, "README").write_text("made up for the test")
    with pytest.raises(InterruptedError), warehouse.run() as run:
        run.replace(PRICES, PRICES.empty(spark))
        raise InterruptedError
    (loaded_table,) = Warehouse(spark, warehouse.root).tables().values()
    assert vars(loaded_table) == vars(graded_notes)


def test_append_matches_columns_by_name_casts_strings_and_fills_defaults(
    frame, warehouse
):
    warehouse.create(NOTES)
    assert collect_sorted_rows(warehouse.read(NOTES)) == []
    warehouse.append(NOTES, frame("stars bigint, id int", (5, 1)))
    warehouse.append(
        NOTES,
        frame("at string, id string", ("2024-03-10 02:30:00.000001", str(2**62 + 1))),
    )
    warehouse.create(NOTES)
    assert collect_sorted_rows(warehouse.read(NOTES)) == [
        (1, None, 5),
        (2**62 + 1, datetime(2024, 3, 10, 2, 30, 0, 1), 3),
    ]


@pytest.mark.parametrize(
    ("ddl", "row", "complaint"),
    [
        ("id int, typo int", (1, 1), "no column typo"),
        ("stars int", (1,), "required"),
        ("id string", ("seven",), "cannot hold seven"),
        ("id double", (2.5,), "cannot hold 2.5"),
        ("id int, stars bigint", (1, 2**31), "cannot hold 2147483648"),
    ],
)
@pytest.mark.parametrize("action", ["append", "upsert"])
def test_schema_mismatch_rejects_entire_batch(
    frame, warehouse, action, ddl, row, complaint
):
    with pytest.raises((ValueError, PySparkException), match=complaint):
        getattr(warehouse, action)(NOTES, frame(ddl, row))
    assert not warehouse.exists(NOTES)


@pytest.mark.parametrize("action", ["append", "upsert"])
@pytest.mark.parametrize(
    ("rows", "bad_rows", "fault"),
    [
        ([(None, "a", 1)], 1, "id missing"),
        ([(3, "a", None)], 1, "stars missing"),
        ([(3, "한글 ", 1)], 1, "code too_long"),
        ([(3, "a", 1), (3, "b", 2)], 2, "duplicate_key"),
    ],
)
def test_constraint_violation_rejects_entire_batch(
    frame, warehouse, action, rows, bad_rows, fault
):
    warehouse.append(CODES, frame(CODES.ddl, (1, "한글", 1)))
    with pytest.raises(BatchRejectedError) as exc_info:
        getattr(warehouse, action)(CODES, frame(CODES.ddl, (2, "ok", 1), *rows))
    assert (exc_info.value.bad_rows, exc_info.value.faults) == (bad_rows, [fault])
    assert (
        collect_sorted_rows(warehouse.read(CODES)) == [(1, "한글", 1)]
        and rows_on_disk(warehouse.root) == 1
    )


def test_append_rejects_existing_primary_key(frame, warehouse):
    warehouse.upsert(PRICES, frame("id int, won int", (1, 11)))
    with pytest.raises(BatchRejectedError, match="1 of 2 rows are bad: duplicate_key"):
        warehouse.append(PRICES, frame("id int, won int", (1, 12), (2, 12)))
    assert collect_sorted_rows(warehouse.read(PRICES)) == [(1, 11)]


def test_upsert_is_last_write_wins_and_compaction_preserves_rows(
    spark, frame, warehouse
):
    warehouse.replace(PRICES, frame("id int, won int", (1, 10), (2, 20), (None, 0)))
    with settings(spark, LARGE_DATA_CONF):
        warehouse.upsert(PRICES, frame("id int, won int", (2, 21), (3, 30), (None, 1)))
    warehouse.upsert(PRICES, frame("id int, won int", (3, 29)))
    expected = [(None, 1), (1, 10), (2, 21), (3, 29)]
    assert collect_sorted_rows(warehouse.read(PRICES)) == expected
    warehouse.compact(PRICES)
    assert len(list_parquet_files(warehouse.root)) == 1
    assert collect_sorted_rows(warehouse.read(PRICES)) == expected


def make_block_partitioned_table(block_rows):
    return Table(
        "blocks", *PRICES.fields, filing=StorageLayout(blocks=1, block_rows=block_rows)
    )


def test_small_upsert_with_late_key_does_not_shuffle_or_scan_other_blocks(
    spark, frame, warehouse, written_plans
):
    table = make_block_partitioned_table(16_000)
    batch_df = frame(PRICES.ddl, (7, 1), (49_999, 1))
    warehouse.create(table)
    warehouse.upsert(table, spark.range(50_000))
    untouched_files = {
        path
        for path in list_parquet_files(warehouse.root)
        if not {7, 49_999} & set(pq.read_table(path)[0].to_pylist())
    }
    for path in untouched_files:
        path.write_text(
            "deliberately corrupt, made up for the test, so that reading it fails"
        )

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        warehouse.upsert(table, batch_df)
        stored_df = warehouse.read_keys(table, batch_df)
        assert collect_sorted_rows(stored_df) == collect_sorted_rows(batch_df)
        assert "Exchange hashpartitioning" not in get_executed_plan(stored_df)
    assert re.findall(r"Exchange hashpartitioning\((\w+)", written_plans[-1]) == [
        "block"
    ]
    assert (
        "LeftAnti" in written_plans[-1]
        and untouched_files < list_parquet_files(warehouse.root)
        and len(untouched_files) >= 5
    )


def test_sparse_upsert_write_amplification_does_not_grow_with_table_size(
    spark, frame, warehouse
):
    table = make_block_partitioned_table(400)
    batch_df = frame(PRICES.ddl, (7, 1), (900, 1), (1999, 1))
    rewritten_counts = []
    warehouse.create(table)
    for row_count in (2000, 20_000):
        warehouse.upsert(table, spark.range(row_count))
        files_before = list_parquet_files(warehouse.root)
        warehouse.upsert(table, batch_df)
        rewritten_counts.append(
            sum(
                pq.read_metadata(path).num_rows
                for path in list_parquet_files(warehouse.root) - files_before
            )
        )
        assert tuple(
            warehouse.read(table).agg(count_distinct("id"), F.sum("won")).first()
        ) == (row_count, 3)
        assert rows_on_disk(warehouse.root) == row_count
    assert rewritten_counts[1] <= rewritten_counts[0] <= 3 * 400


def test_repeated_upserts_do_not_accumulate_small_files(frame, warehouse):
    for key in range(8):
        warehouse.upsert(make_block_partitioned_table(100), frame("id int", key))
        assert len(list_parquet_files(warehouse.root)) == 1
    assert collect_sorted_values(
        warehouse.read(make_block_partitioned_table(100)), "id"
    ) == list(range(8))
    assert sum(path.is_dir() for path in Path(warehouse.root).rglob("*")) == 2


def test_block_lost_during_overwrite_is_not_treated_as_empty(
    frame, warehouse, reopened, tmp_path
):
    table = PRICES.filed(blocks=4)
    batch_df = frame(PRICES.ddl, (1, 10))
    warehouse.replace(table, batch_df)
    (block_dir,) = {path.parent for path in list_parquet_files(warehouse.root)}
    block_dir.rename(tmp_path / "staged")
    for reader in (warehouse, reopened(warehouse)):
        with pytest.raises(FileNotFoundError, match=f"has lost {block_dir.name}"):
            reader.upsert(table, batch_df)
    (tmp_path / "staged").rename(block_dir)
    assert collect_sorted_rows(reopened(warehouse).read(table)) == [(1, 10)]

    warehouse.replace_partitions(
        table, batch_df.filter("won < 0"), [int(block_dir.name[-1])]
    )
    assert collect_sorted_rows(warehouse.read(table)) == []
    warehouse.upsert(table, batch_df)
    warehouse.truncate(table)
    assert collect_sorted_rows(warehouse.read(table)) == []


@pytest.mark.parametrize("key_filter", [True, False])
def test_key_filter_skips_row_groups_for_sparse_batch(
    spark, frame, warehouse, fixed_plans, key_filter
):
    table = PRICES.filed(key_filter=key_filter)
    even_ids_df = spark.range(0, 50_000, 1, 10).selectExpr(
        "id * 7919 % 50000 * 2 AS id"
    )
    warehouse.create(table)
    warehouse.append(table, even_ids_df)
    batch_df = frame("id long", 50_000, *range(1, 100_000, 500))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        rows_read = scanned(
            warehouse.read_keys(table, batch_df), table.name, "numOutputRows"
        )
        with pytest.raises(BatchRejectedError, match="1 of 201 rows"):
            warehouse.append(table, batch_df)
    ids_per_file = [
        pq.read_table(path)["id"].to_pylist()
        for path in list_parquet_files(warehouse.root)
    ]
    assert (
        rows_read
        == sum(len(ids) for ids in ids_per_file if 50_000 in ids or not key_filter)
        and len(ids_per_file) > 2
    )


def test_partition_values_support_special_characters(frame, warehouse):
    table = Table(
        "by_code",
        required("code", "string"),
        required("n", "int"),
        partition_by=["code"],
    )
    codes = ["a b", "50%", "x/y=[*]", "한+글"]
    for n in (1, 2):
        warehouse.upsert(table, frame(table.ddl, *((code, n) for code in codes)))
    assert collect_sorted_rows(warehouse.read(table)) == [
        (code, 2) for code in sorted(codes)
    ]


def test_sql_query_prunes_partitions(spark, frame, warehouse):
    table = Table(
        "daily", required("day", "date"), required("n", "int"), partition_by=["day"]
    )
    warehouse.replace(
        table, frame("day date, n int", (date(2024, 1, 1), 1), (date(2024, 1, 2), 2))
    )
    warehouse.register_views()
    filtered_df = spark.sql("SELECT * FROM daily WHERE day = DATE '2024-01-02'")
    assert "PartitionFilters: [isnotnull(day" in get_executed_plan(filtered_df)
    assert collect_sorted_rows(filtered_df) == [(date(2024, 1, 2), 2)]


def test_partitioned_table_supports_append_and_upsert(frame, warehouse):
    for key in (1, 2, 3):
        warehouse.append(PARTITIONED_PRICES, frame("id int, won int", (key, 10)))
    for price in (30, 20):
        warehouse.upsert(PARTITIONED_PRICES, frame("id int, won int", (2, price)))
    assert collect_sorted_rows(warehouse.read(PARTITIONED_PRICES)) == [
        (1, 10),
        (2, 20),
        (3, 10),
    ]


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )
    assert collect_sorted_rows(materialized_df) == [(0,), (1,), (2,)]


def test_scratch_scope_cleans_up_only_its_own_intermediate_results(spark):
    def exists_on_disk(df):
        return Path(urlparse(df.inputFiles()[0]).path).exists()

    outer_df = materialize(spark.range(1))
    with scratch_scope():
        (inner_df,) = run_concurrently(spark, lambda: materialize(outer_df))
        published_df = Warehouse(spark).replace(
            PRICES, inner_df.withColumn("won", lit(1))
        )
    assert (
        exists_on_disk(outer_df),
        exists_on_disk(inner_df),
        exists_on_disk(published_df),
    ) == (True, False, True)


def test_scratch_folder_requires_shared_checkpoint_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(mock_spark)
