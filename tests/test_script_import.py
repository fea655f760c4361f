"""Importing SQL scripts. All scripts are made up for the tests, the faulty ones deliberately so."""

import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from tallyhouse.cli import main
from tallyhouse.operators.audit import AuditError
from tallyhouse.plans.audits.datasets import column_checksums
from tallyhouse.plans.loads.scripts import import_scripts
from tallyhouse.session import settings
from tallyhouse.sources.files import read_table
from tallyhouse.sources.schemas import feed
from tallyhouse.sources.script_reader import ScriptError
from tallyhouse.sources.sql_scripts import write_scripts
from tallyhouse.sources.table import Table, optional, required
from tests.awkward_feed import EDGE_CASE_STRINGS
from tests.support import compute_expected_checksums, collect_sorted_rows

THINGS = Table(
    "things",
    required("id", "bigint"),
    optional("name", "string", width=20),
    optional("price", "decimal(12,2)"),
    optional("day", "date"),
    optional("at", "timestamp_ntz"),
)


def test_export_round_trips_when_files_are_split(
    spark, frame, warehouse, tmp_path, written_plans
):
    strings = [*EDGE_CASE_STRINGS, "it's \\n\r\n\0\\", "a;\n-- b'', (c)", "\\'", None]
    values = Decimal("-0.50"), date(2024, 2, 29), datetime(2024, 3, 10, 2, 30, 0, 1)
    rows = [(2**62 + n, strings[n % len(strings)], *values) for n in range(900)] + [
        (-1, None, None, None, None)
    ]
    write_scripts({THINGS: frame(THINGS.ddl, *rows)}, str(tmp_path / "scripts"))
    written_plans.clear()
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "9000"}):
        ((table, imported_df),) = import_scripts(
            warehouse, str(tmp_path / "scripts"), whole_file_bytes=0
        ).items()
    assert vars(table) == vars(THINGS) and collect_sorted_rows(imported_df) == sorted(
        rows
    )
    assert not any("Exchange" in plan for plan in written_plans)


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_split_script_handles_semicolons_and_newlines_in_strings_and_comments(
    spark, warehouse, tmp_path, ending
):
    sql_escapes = {
        ";\n": ";\n",
        "\r\n": "\r\n",
        "'": "''",
        "');\n": "\\');\n",
        "\\": "\\\\",
        "-- ": "-- ",
        "한": "한",
    }
    comments = ["", "", " -- it's", " -- done;", " -- 'so' \\"]
    rng = random.Random(0)
    row_tokens = [rng.choices(list(sql_escapes), k=n % 7) for n in range(600)] + [
        [";\n", "한"] * 2000
    ]
    script = [f"CREATE TABLE notes (id INT PRIMARY KEY, note TEXT);{ending}"]
    for n, tokens in enumerate(row_tokens):
        prefix = "INSERT INTO notes VALUES " * (n % 3 == 0)
        suffix = ";" if n % 3 == 2 or n == 600 else ","
        script.append(
            f"{prefix}({n},'{''.join(map(sql_escapes.get, tokens))}'){suffix}{rng.choice(comments)}{ending}"
        )
    (script_dir := tmp_path / "scripts").mkdir()
    (script_dir / "notes.sql").write_bytes("".join(script).encode())
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        (imported_df,) = import_scripts(
            warehouse, str(script_dir), whole_file_bytes=0
        ).values()
    assert collect_sorted_rows(imported_df) == list(enumerate(map("".join, row_tokens)))


def test_handwritten_scripts_run_in_filename_order_and_replace_existing_tables(
    warehouse, tmp_path
):
    (script_dir := tmp_path / "scripts").mkdir()
    first_script = """\ufeff-- it's a comment; really
        SET NAMES utf8mb4; SET sql_mode = 'a;b';

        CREATE TABLE a (id INT PRIMARY KEY, old TEXT); INSERT INTO a VALUES (9,'dropped');
        DROP TABLE IF EXISTS a; drop table if exists things;
        create table `A` ( -- the second one;
          x SMALLINT NOT NULL, y CHAR(3) DEFAULT 'n', z DECIMAL(5, 1), PRIMARY KEY (x, y)
        ) ENGINE=InnoDB;
        CREATE TABLE empty (d DATETIME);
        INSERT INTO a VALUES (1,'007', -1.5) , -- 'a note
        (1, 'NULL', null);"""
    (script_dir / "1.sql").write_text(first_script, "utf-8", newline="\r\n")
    (script_dir / "2.sql").write_text(
        "INSERT INTO a (z, y, x) VALUES (2,'\\'''\\t;\n--',2),('3',5,3)"
    )
    warehouse.create(THINGS)
    for _ in range(2):
        main(["restore", "--source", str(script_dir), "--warehouse", warehouse.root])
    tables = warehouse.tables()
    assert list(tables) == ["a", "empty"] and warehouse.read(
        tables["empty"]
    ).dtypes == [("d", "timestamp_ntz")]
    expected = [(1, "007", -1.5), (1, "NULL", None), (2, "''\t;\n--", 2), (3, "5", 3)]
    assert collect_sorted_rows(warehouse.read(tables["a"])) == expected


@pytest.mark.parametrize(
    ("statement", "complaint"),
    [
        ("UPDATE t SET id = 1;", "faulty.sql.*not supported"),
        ("INSERT INTO t VALUES (2,'open);", "faulty.sql.*malformed"),
        ("INSERT INTO t VALUES (2,'a') (3,'b');", "faulty.sql.*malformed"),
        (
            "INSERT INTO u VALUES (2); CREATE TABLE u (id INT);",
            "faulty.sql.*does not exist",
        ),
        ("CREATE TABLE t (id INT);", "faulty.sql.*exists already"),
        ("CREATE TABLE u (id BLOB);", "faulty.sql.*not supported"),
        ("INSERT INTO t VALUES (2);", "faulty.sql.*each column once"),
        ("INSERT INTO t VALUES (2.5,'a');", "faulty.sql.*id cannot hold"),
        ("INSERT INTO t VALUES (2,word);", "faulty.sql.*name cannot hold"),
        ("INSERT INTO t VALUES (1,'again');", "primary keys of t repeat"),
    ],
)
def test_invalid_statement_is_reported_and_aborts_import(
    warehouse, tmp_path, statement, complaint
):
    (script_dir := tmp_path / "scripts").mkdir()
    (script_dir / "begin.sql").write_text(
        "CREATE TABLE t (id INT PRIMARY KEY, name TEXT); INSERT INTO t VALUES (1,'a');"
    )
    (script_dir / "faulty.sql").write_text(statement)
    with pytest.raises((ScriptError, AuditError, PySparkException), match=complaint):
        import_scripts(warehouse, str(script_dir))
    assert warehouse.tables() == {}


def test_column_checksums_match_python_reference(spark, awkward_feed):
    tables = (feed.CATEGORIES, feed.PRODUCTS, feed.STORE_SALES)
    checksums_df = column_checksums(
        {table: read_table(spark, awkward_feed, table) for table in tables}
    )
    assert collect_sorted_rows(checksums_df) == compute_expected_checksums(
        awkward_feed, tables
    )
