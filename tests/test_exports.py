import zlib
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from tallyhouse.plans.loads.flat_facts import FLAT_TABLES, marketplace_dataset_publish
from tallyhouse.plans.loads.scripts import EXPORTED_TABLES, sql_script_export
from tallyhouse.sources.schemas import feed
from tallyhouse.sources.sql_scripts import build_create_statements, write_scripts
from tallyhouse.sources.table import Table, optional, required
from tests.support import get_feed_dir, collect_sorted_rows, rows_on_disk

THINGS = Table(
    "things",
    required("id", "bigint"),
    optional("name", "string", width=20),
    optional("price", "decimal(12,2)"),
    optional("day", "date"),
    optional("at", "timestamp_ntz"),
)


def read_sql_script(script_dir: Path) -> str:
    return b"".join(
        path.read_bytes() for path in sorted(script_dir.glob("*.sql"))
    ).decode()


def plain_literal(value):
    if value is None or isinstance(value, (int, Decimal)):
        return "NULL" if value is None else str(value)
    return (
        "'"
        + str(value).translate({92: "\\\\", 39: "''", 10: "\\n", 13: "\\r", 0: "\\0"})
        + "'"
    )


def test_write_scripts_overwrites_previous_script_with_expected_sql(frame, tmp_path):
    edge_case_row = (
        1,
        "it's \\n\r\n\0 한",
        Decimal("-0.5"),
        date(2024, 1, 31),
        datetime(2024, 1, 31, 9, 5, 0, 120_000),
    )
    for rows in (
        [(7, None, None, None, None)],
        [(2, "NULL", None, None, datetime(2024, 3, 10, 2, 30)), edge_case_row],
    ):
        write_scripts({THINGS: frame(THINGS.ddl, *rows)}, str(tmp_path))
    assert read_sql_script(tmp_path / "things").splitlines() == [
        "DROP TABLE IF EXISTS things;",
        "CREATE TABLE things (",
        "  id BIGINT NOT NULL,",
        "  name VARCHAR(20),",
        "  price DECIMAL(12,2),",
        "  day DATE,",
        "  at DATETIME(6),",
        "  PRIMARY KEY (id)",
        ");",
        "INSERT INTO things VALUES",
        r"(1,'it''s \\n\r\n\0 한',-0.50,'2024-01-31','2024-01-31 09:05:00.120000'),",
        "(2,'NULL',NULL,NULL,'2024-03-10 02:30:00');",
    ]


def test_write_scripts_rejects_nested_schema(frame, tmp_path):
    with pytest.raises(ValueError, match="cannot hold genres"):
        write_scripts({feed.TITLES: frame(feed.TITLES.ddl)}, str(tmp_path))


def test_exported_scripts_and_checksums_match_python_reference(
    spark, as_if_large, tmp_path
):
    feed_dir, expected = get_feed_dir("sf0.01"), []
    manifest_df = sql_script_export(spark, feed_dir, str(tmp_path))
    for table in EXPORTED_TABLES:
        rows = (
            pq.read_table(f"{feed_dir}/{table.name}.parquet")
            .sort_by(table.key[0])
            .to_pylist()
        )
        statements = [build_create_statements(table)]
        for batch_number, offset in enumerate(range(0, len(rows), 200), 1):
            batch = [list(row.values()) for row in rows[offset : offset + 200]]
            values_sql = ",\n".join(
                f"({','.join(map(plain_literal, row))})" for row in batch
            )
            statements.append(f"INSERT INTO {table.name} VALUES\n{values_sql};")
            expected.append(
                (
                    table.name,
                    batch_number,
                    len(batch),
                    batch[0][0],
                    batch[-1][0],
                    zlib.crc32(statements[-1].encode()),
                )
            )
        assert read_sql_script(tmp_path / table.name) == "\n".join([*statements, ""])
    assert collect_sorted_rows(manifest_df) == sorted(expected)


def test_republished_flat_tables_are_readable_by_duckdb_without_duplicates(
    spark, awkward_feed, warehouse
):
    marketplace_dataset_publish(spark, get_feed_dir("sf0.001"), warehouse.root)
    totals_df = marketplace_dataset_publish(spark, awkward_feed, warehouse.root)
    row_counts = dict(totals_df.groupBy("table_name").sum("row_count").collect())
    for table, _, _ in FLAT_TABLES:
        distinct_keys = duckdb.sql(
            f"SELECT DISTINCT {', '.join(table.key)} FROM '{warehouse.root}/{table.name}/**/*.parquet'"
        )
        assert len(distinct_keys) == row_counts[table.name]
    assert rows_on_disk(warehouse.root) == sum(row_counts.values())
