"""Read line-delimited CSV and JSON feeds. Corrupt records are flagged, never repaired or dropped."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    is_valid_utf8,
    isnotnull,
    isnull,
    lit,
    struct,
    try_parse_json,
    try_variant_get,
    when,
)

from tallyhouse.functions.columns import first_match
from tallyhouse.functions.texts import try_cast_exact
from tallyhouse.sources.csv_files import is_valid_record, parse_record
from tallyhouse.sources.table import Table

MALFORMED, BAD_VALUE = "malformed", "bad_value"


def read_feed(
    spark: SparkSession, path: str, file_format: str, table: Table
) -> DataFrame:
    """Return one row per line, with the ``raw_line`` and either its typed ``values`` or a rejection ``reason``.

    A line is "malformed" unless it is valid UTF-8 with exactly one JSON object or exactly one CSV field per column.
    The reason is "bad_value" if a field cannot be cast losslessly or a required field is null; ``failed_column`` names
    the first such field. Extra JSON fields are ignored. CSV feeds have no header. Files are splittable as plain text.
    """
    if file_format not in FIELD_PARSERS:
        raise ValueError(
            f"the format of a feed must be one of {', '.join(FIELD_PARSERS)}"
        )
    parsed_df = FIELD_PARSERS[file_format](
        spark.read.text(path).select(col("value").alias("record")), table
    )
    raw_values = when(is_valid_utf8("record"), col("texts")).alias("texts")
    typed_values = struct(
        *(
            try_cast_exact(col("texts")[f.name], f.type).alias(f.name)
            for f in table.fields
        )
    )
    typed_df = parsed_df.select("record", raw_values).withColumn("values", typed_values)

    failed_column = first_match(
        (
            col("values")[f.name].isNull()
            & (col("texts")[f.name].isNotNull() | lit(not f.nullable)),
            f.name,
        )
        for f in table.fields
    )
    validated_df = typed_df.withColumn(
        "failed_column", when(isnotnull("texts"), failed_column)
    )
    reason = when(isnull("texts"), MALFORMED).when(
        isnotnull("failed_column"), BAD_VALUE
    )
    valid_values = when(reason.isNull(), col("values")).alias("values")
    return validated_df.select(
        col("record").alias("raw_line"),
        valid_values,
        reason.alias("reason"),
        "failed_column",
    )


def _parse_csv_fields(lines: DataFrame, table: Table) -> DataFrame:
    string_schema = ", ".join(f"`{name}` string" for name in table.columns)
    return lines.withColumn(
        "texts", when(is_valid_record(table), parse_record(string_schema))
    )


def _parse_json_fields(lines: DataFrame, table: Table) -> DataFrame:
    # Spark's parsers stop after the first value. Wrap the line in an array ending in a sentinel to force a full parse.
    sentinel = uuid.uuid4().hex
    wrapped_df = lines.withColumn(
        "list", try_parse_json(concat(lit("["), "record", lit(f',"{sentinel}"]')))
    )

    def extract_string(json_path: str) -> Column:
        return try_variant_get("list", json_path, "string")

    is_single_object = col("record").rlike(r"\A\s*\{") & (
        extract_string("$[1]") == sentinel
    )
    raw_values = struct(
        *(extract_string(f'$[0]["{name}"]').alias(name) for name in table.columns)
    )
    return wrapped_df.withColumn("texts", when(is_single_object, raw_values))


# Each parser adds ``texts``: a struct of the fields in ``record`` as strings, or null if the record is malformed.
FIELD_PARSERS = {"csv": _parse_csv_fields, "json": _parse_json_fields}
