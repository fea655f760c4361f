"""Cutting files at record bounds. All texts are made up for the tests, some of them deliberately corrupt."""

import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import spark_partition_id

from tallyhouse.session import settings
from tallyhouse.sources.csv_files import csv_line_transitions
from tallyhouse.sources.records import assemble_records
from tallyhouse.sources.script_reader import script_line_transitions
from tests.support import collect_sorted_rows


def parse_expected_script_records(script):
    """Parse a script character by character, ending a record at each line whose last token is an unquoted semicolon."""
    records = []
    start = 0
    state = "code"
    last_code_char = ""
    for offset, char in enumerate(script):
        if state == "escape":
            state = "text"
        elif state == "text":
            state = {"\\": "escape", "'": "code"}.get(char, state)
        elif char == "\n":
            if last_code_char == ";":
                records.append(script[start:offset])
                start = offset + 1
            state, last_code_char = "code", ""
        elif state == "code" and script.startswith("--", offset):
            state = "comment"
        elif state == "code" and not char.isspace():
            state = "text" if char == "'" else state
            last_code_char = char
    remainder = [script[start:].removesuffix("\n")] if start < len(script) else []
    return [record.removesuffix("\r") for record in records + remainder]


def override_split_size(spark, split_bytes):
    return settings(spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)})


def test_random_script_records_match_reference_parser(spark, as_if_large, tmp_path):
    rng, expected = random.Random(0), []
    for name, quote_weight in (("a", 3), ("b", 0.3), ("c", 0.03), ("d", 0)):
        weights = {
            "'": quote_weight,
            ";\n": 6,
            "\n": 2 * (name != "d"),
            ";": 1,
            "-": 2,
            "\\": 1,
            " ": 1,
            "\r": 1,
            "한": 2,
        }
        script = "".join(rng.choices(list(weights), list(weights.values()), k=1500))
        (tmp_path / name).write_bytes(script.encode())
        expected += [
            (name, n == 0, record)
            for n, record in enumerate(parse_expected_script_records(script))
        ]
    with override_split_size(spark, 120):
        records = assemble_records(
            spark.read.text(str(tmp_path), lineSep="\n"), *script_line_transitions()
        )
    actual = collect_sorted_rows(records, "file", "split", "line", "is_first", "record")
    assert [
        (file[-1], is_first, record) for file, _, _, is_first, record in actual
    ] == expected


def test_crlf_script_is_distributed_across_partitions(spark, as_if_large, tmp_path):
    statements = [f"INSERT INTO t VALUES\r\n({n:04},'a');" for n in range(1000)]
    (tmp_path / "t.sql").write_bytes("\r\n".join(statements).encode())
    with override_split_size(spark, 1500):
        records = assemble_records(
            spark.read.text(str(tmp_path), lineSep="\n"), *script_line_transitions()
        )
    texts, partition_ids = zip(
        *collect_sorted_rows(records.select("record", spark_partition_id()))
    )
    assert (
        list(texts) == statements
        and max(map(partition_ids.count, set(partition_ids))) < len(statements) / 2
    )


@pytest.mark.parametrize("split_bytes", [1500, 1 << 20])
def test_unclosed_quote_raises_before_assembling_rest_of_file(
    spark, tmp_path, split_bytes
):
    (tmp_path / "stray.csv").write_text('1,5" disk\n' + "2,plain\n" * 2000)
    planned_dfs = []
    with override_split_size(spark, split_bytes), pytest.raises(
        PySparkException, match="stray.csv has a record of over 4000"
    ):
        planned_dfs.append(
            assemble_records(
                spark.read.text(str(tmp_path), lineSep="\n"),
                *csv_line_transitions(),
                max_bytes=4000,
            )
        )
        planned_dfs[0].collect()
    assert bool(planned_dfs) == (split_bytes > 4000)


def test_record_at_size_limit_is_read_intact(spark, tmp_path):
    record = '"' + "long\n" * 1000 + '"'
    (tmp_path / "long.csv").write_text(f"first\n{record}\nlast")
    with override_split_size(spark, 1000):
        records = assemble_records(
            spark.read.text(str(tmp_path), lineSep="\n"),
            *csv_line_transitions(),
            len(record) - 1,
        )
    assert collect_sorted_rows(records, "record") == [(record,), ("first",), ("last",)]
