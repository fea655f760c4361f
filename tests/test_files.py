import csv
import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import spark_partition_id

from tallyhouse.session import settings
from tallyhouse.sources.csv_files import read_csv, write_csv
from tallyhouse.sources.files import FILE_FORMATS, export, read_table
from tallyhouse.sources.table import Table, optional, required
from tests.awkward_feed import EDGE_CASE_STRINGS
from tests.support import collect_sorted_rows

THINGS = Table(
    "things",
    optional("first_text", "string"),
    required("id", "bigint"),
    optional("price", "decimal(12,2)"),
    optional("day", "date"),
    optional("at", "timestamp_ntz"),
    optional("last_text", "string"),
)
CODES = Table("codes", required("id", "int"), optional("code", "string"))

# Synthetic test files that are deliberately corrupt.
UNCLOSED_QUOTE_CSVS = ['id,code\n1,"open\n2,b\n', 'id,code\n1,5" disk\n2,3" disk\n']


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_every_file_format_round_trips(spark, frame, tmp_path, file_format):
    values = Decimal("-0.50"), date(2024, 2, 29), datetime(2024, 3, 10, 2, 30, 0, 1)
    rows = [
        (text, 2**62 + n, *values, text) for n, text in enumerate(EDGE_CASE_STRINGS)
    ] + [(None, 0, None, None, None, None)]
    df = frame(THINGS.ddl, *rows)
    export(df, str(tmp_path / f"things.{file_format}"), file_format)
    assert collect_sorted_rows(
        read_table(spark, str(tmp_path), THINGS, file_format)
    ) == collect_sorted_rows(df)


def test_written_csv_is_readable_by_python_csv_module(frame, tmp_path):
    write_csv(
        frame(CODES.ddl, *enumerate(EDGE_CASE_STRINGS)).coalesce(1),
        str(tmp_path / "out"),
    )
    (path,) = (tmp_path / "out").glob("*.csv")
    with path.open(encoding="utf-8", newline="") as csv_file:
        assert [row["code"] for row in csv.DictReader(csv_file)] == list(
            EDGE_CASE_STRINGS
        )


def test_reads_spreadsheet_csv_with_bom_and_crlf(spark, tmp_path):
    path = tmp_path / "codes.csv"
    path.write_bytes('﻿id,code\r\n1,001\r\n2,"서울, 중구"\r\n3,\r\n'.encode())
    assert collect_sorted_rows(read_table(spark, str(tmp_path), CODES, "csv")) == [
        (1, "001"),
        (2, "서울, 중구"),
        (3, None),
    ]


def test_files_with_different_line_endings_load_together(spark, tmp_path):
    (tmp_path / "unix 1.csv").write_bytes(b'id,code\n1,"a\r\nb"\n2,c\n')
    (tmp_path / "windows 2.csv").write_bytes(b'id,code\r\n3,"d\r\ne\nf"\r\n4,g\r\n')
    assert collect_sorted_rows(read_csv(spark, str(tmp_path), CODES)) == [
        (1, "a\r\nb"),
        (2, "c"),
        (3, "d\r\ne\nf"),
        (4, "g"),
    ]


@pytest.mark.parametrize(("ending", "declared"), [("\n", "\n"), ("\r\n", None)])
def test_large_multiline_csv_is_split_across_partitions(
    spark, as_if_large, tmp_path, ending, declared
):
    rng = random.Random(0)
    path = tmp_path / "codes.csv"
    fragments = ["\n", "\r\n", '"', ",", "한", "x", '\n7,"not a record"\n']
    rows = [(n, "".join(rng.choices(fragments, k=1 + n % 9))) for n in range(1500)]
    rows += [
        (1500, "a field that spans several splits\n" * 300),
        *((n, "plain") for n in range(1501, 2500)),
    ]
    with path.open("w", encoding="utf-8", newline="") as csv_file:
        csv.writer(csv_file, lineterminator=ending).writerows([CODES.columns, *rows])
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        loaded_df = read_csv(spark, str(path), CODES, declared)
        partition_counts = loaded_df.groupBy(spark_partition_id()).count().collect()
    assert collect_sorted_rows(loaded_df) == rows
    assert (
        len(partition_counts) >= 4
        and max(count for _, count in partition_counts) < len(rows) / 2
    )


# These synthetic test files are deliberately corrupt.
@pytest.mark.parametrize(
    "text",
    [
        "id,code\nx,1\n",
        "id,code\n1,a,b\n",
        "id,code\n1\n",
        "code,id\n1,2\n",
        *UNCLOSED_QUOTE_CSVS,
    ],
)
def test_malformed_record_or_header_raises(spark, tmp_path, text):
    path = tmp_path / "codes.csv"
    path.write_text(text)
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED"):
        read_csv(spark, str(path), CODES).collect()


def test_export_raises_if_path_exists(frame, tmp_path):
    with pytest.raises(Exception, match="already exists"):
        export(frame("id int", 1), str(tmp_path))
