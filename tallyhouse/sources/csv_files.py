"""Lossless CSV I/O that preserves commas, quotes, line breaks, whitespace, leading zeros and Korean text.

Files are UTF-8 with a header row. Quotes inside a quoted field are escaped by doubling, and backslashes are
literal. An unquoted empty field is null, whereas ``""`` is the empty string.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    format_string,
    from_csv,
    inline,
    lit,
    lower,
    raise_error,
    regexp_count,
    translate,
    when,
)

from tallyhouse.sources.records import LineTransition, assemble_records
from tallyhouse.sources.sizes import get_max_partition_bytes
from tallyhouse.sources.table import Table

CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

LINE_ENDING = "\n"

# Spark's default format truncates timestamps to milliseconds.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# Most readers cannot split a multiline CSV file across tasks, so keep files small.
ROWS_PER_FILE = 1_000_000

# Regex for a single CSV field. Quotes are allowed only in quoted fields.
FIELD_PATTERN = '(?:"(?:[^"]++|"")*+"|[^",]*+)'

BYTE_ORDER_MARK = "\ufeff"


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files to a new directory. Fail if ``path`` already exists."""
    writer = df.write.options(
        **CSV_OPTIONS, lineSep=LINE_ENDING, maxRecordsPerFile=ROWS_PER_FILE
    )
    writer.option("timestampNTZFormat", TIME_FORMAT).csv(path)


def read_csv(
    spark: SparkSession, path: str, table: Table, line_ending: str | None = None
) -> DataFrame:
    """Read CSV files, failing on a malformed record or a header that does not match the table schema.

    Records may end in LF or CRLF (as in spreadsheet exports), and line breaks inside quotes are preserved. Large files
    are split across tasks. Detecting multiline fields requires an extra scan, and if any exist, splitting at record
    boundaries requires a copy of the lines. Both steps are skipped if ``line_ending`` is given and each file fits in
    one partition.
    """
    reader = spark.read.schema(table.ddl).options(
        **_parser_options(), enforceSchema=False
    )
    if line_ending is not None and _get_max_file_bytes(
        spark, path
    ) <= get_max_partition_bytes(spark):
        return reader.csv(path, multiLine=True, lineSep=line_ending)
    lines_df = spark.read.text(path, lineSep=LINE_ENDING)
    outside_quotes, inside_quotes = csv_line_transitions()
    if lines_df.filter(
        outside_quotes.is_open | col("value").rlike(r"\r(?!\z)")
    ).isEmpty():
        return reader.csv(path)

    records_df = assemble_records(lines_df, outside_quotes, inside_quotes)
    header = lower(translate("record", f'"{BYTE_ORDER_MARK}', ""))
    is_blank = col("record") == ""
    is_valid = when(
        col("is_first"), header == ",".join(table.columns).lower()
    ).otherwise(is_valid_record(table))
    error_message = format_string(
        "[MALFORMED_CSV] %s has a header or record that does not fit: %.200s",
        "file",
        "record",
    )
    is_data_row = (
        when(is_blank, False)
        .when(is_valid, ~col("is_first"))
        .otherwise(raise_error(error_message))
    )
    return records_df.filter(is_data_row).select(inline(array(parse_record(table.ddl))))


def csv_line_transitions() -> tuple[LineTransition, LineTransition]:
    """Return the transitions for a line starting outside and inside quotes. An odd quote count toggles the state."""
    has_odd_quotes = regexp_count("value", lit('"')) % 2 == 1
    return LineTransition(is_open=has_odd_quotes, ends=~has_odd_quotes), LineTransition(
        is_open=~has_odd_quotes, ends=has_odd_quotes
    )


def is_valid_record(table: Table) -> Column:
    """Check that the ``record`` column is well-formed CSV with one field per table column."""
    return col("record").rlike(
        rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN}){{{len(table.fields) - 1}}}\z"
    )


def parse_record(ddl: str) -> Column:
    """Parse the ``record`` column into a struct."""
    return from_csv("record", ddl, _parser_options() | {"lineSep": LINE_ENDING})


def _parser_options() -> dict[str, object]:
    # Spark reads any field equal to nullValue as null, even if quoted. Unquoted empty fields are always null,
    # so a random sentinel that appears in no file preserves every string value.
    return CSV_OPTIONS | {"nullValue": uuid.uuid4().hex, "mode": "FAILFAST"}


def _get_max_file_bytes(spark: SparkSession, path: str) -> int:
    return spark.read.load(path, "binaryFile").agg(F.max("length")).first()[0] or 0
