"""Loading damaged feeds. All lines are made up for the tests, many of them deliberately corrupt."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from tallyhouse.cli import main
from tallyhouse.functions.texts import try_cast_exact
from tallyhouse.plans.loads.feeds import load_feed, corrupt_records_table
from tallyhouse.sources.schemas import video
from tallyhouse.sources.table import Table, optional, required
from tests.support import collect_sorted_rows

SALES = Table(
    "sales",
    required("id", "int"),
    optional("note", "string"),
    optional("net", "decimal(4,2)"),
)

VALID_ROWS = [
    (1, 'a,"한"', Decimal("-0.50")),
    (2, None, None),
    (2, None, None),
    (3, "", Decimal("99.99")),
]
LINES_BY_FORMAT = {
    "csv": {
        None: ['1,"a,""한""",-0.50', "2,,", "2,,", '3,"",99.990'],
        "malformed": [
            "",
            "4,a",
            "4,a,1,",
            "4,a,14,a,1",
            '4,"open,1',
            '4,a"b,1',
            "4,a",
            "4,\udcff,1",
        ],
        "id": [",a,1", "x,a,x", "2147483648,a,1", "4.0,a,1", " 4,a,1"],
        "net": ["4,a,100", "4,a,1.005", "4,a,1e1", '4,a,""'],
    },
    "json": {
        None: [
            r'{"id":1,"note":"a,\"한\"","net":-0.50}',
            ' {"id":2,"other":[1]} ',
            '{"id":2,"note":null}',
            '{"net":"99.99","note":"","id":3}',
        ],
        "malformed": [
            "",
            "4",
            '[{"id":4}]',
            '{"id":4',
            '{"id":4}{"id":4}',
            '{"id":4},{}',
            '{"id":4}] x',
            "{'id':4}",
        ],
        "id": ["{}", '{"id":null}', '{"id":"x","net":"x"}', '{"id":4.5}', '{"id":[4]}'],
        "net": ['{"id":4,"net":100}', '{"id":4,"net":1.005}', '{"id":4,"net":true}'],
    },
}


@pytest.mark.parametrize("file_format", LINES_BY_FORMAT)
def test_lines_are_loaded_or_quarantined_with_reason_and_rerun_overwrites_both(
    warehouse, tmp_path, file_format
):
    lines_by_error = LINES_BY_FORMAT[file_format]
    path = tmp_path / "feed.txt"
    expected = [
        (
            line.encode(errors="surrogateescape"),
            *((error, None) if error == "malformed" else ("bad_value", error)),
        )
        for error in filter(None, lines_by_error)
        for line in lines_by_error[error]
    ]
    path.write_text(
        "".join(f"{line}\r\n" for lines in lines_by_error.values() for line in lines),
        "utf-8",
        "surrogateescape",
    )
    load_feed(warehouse, str(path), file_format, SALES)
    assert collect_sorted_rows(warehouse.read(SALES)) == VALID_ROWS
    quarantined_df = warehouse.read(corrupt_records_table(SALES)).withColumn(
        "raw_line", col("raw_line").cast("binary")
    )
    assert collect_sorted_rows(quarantined_df) == sorted(expected)

    path.write_text("")
    load_feed(warehouse, str(path), file_format, SALES)
    assert (
        warehouse.read(SALES).count()
        == warehouse.read(corrupt_records_table(SALES)).count()
        == 0
    )


@pytest.mark.parametrize(
    ("sql_type", "good", "value", "bad"),
    [
        (
            "date",
            "2024-02-29",
            date(2024, 2, 29),
            ["2024-02-30", "2024-2-1", "2024", "2024-02-01 junk"],
        ),
        (
            "timestamp_ntz",
            "2024-03-10 02:30:00.5",
            datetime(2024, 3, 10, 2, 30, 0, 500_000),
            ["2024-03-10 02:30:00Z"],
        ),
        ("tinyint", "-128", -128, ["128", "1.0", "1\n"]),
        ("decimal(3,0)", "12.00", 12, ["12.5", "12.", "1000"]),
    ],
)
def test_try_cast_exact_accepts_only_strictly_valid_values(
    frame, sql_type, good, value, bad
):
    parsed_df = frame("text string", good, *bad).select(
        "text", try_cast_exact(col("text"), sql_type)
    )
    assert dict(collect_sorted_rows(parsed_df)) == {good: value} | dict.fromkeys(bad)


def test_ingest_command_reports_quarantined_record_counts(warehouse, tmp_path, capsys):
    (path := tmp_path / "genres.txt").write_text("1,noir\n2\n")
    main(
        [
            "ingest",
            "video",
            "genres",
            "--source",
            str(path),
            "--warehouse",
            warehouse.root,
        ]
    )
    assert "|malformed|NULL|1|" in capsys.readouterr().out.replace(" ", "")
    assert collect_sorted_rows(warehouse.read(video.GENRES)) == [(1, "noir")]
