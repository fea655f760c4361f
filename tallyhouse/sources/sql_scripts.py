"""Export flat tables as DROP, CREATE and INSERT scripts for databases that support backslash escapes."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    expr,
    lit,
    replace,
    rpad,
    sort_array,
    struct,
    when,
)

from tallyhouse.operators.numbering import assign_dense_ids
from tallyhouse.session import run_concurrently
from tallyhouse.sources.ownership import StorageRoot, validate_table_name
from tallyhouse.sources.scratch import materialize_steps
from tallyhouse.sources.table import Field, Table

ROWS_PER_STATEMENT = 200

# Escape sequences for string literals. The backslash must come first, because other escapes introduce backslashes.
ESCAPES = {"\\": "\\\\", "'": "''", "\n": "\\n", "\r": "\\r", "\0": "\\0"}

NUMBER_TYPES = ("tinyint", "smallint", "int", "bigint", "decimal")


def write_scripts(
    tables: Mapping[Table, DataFrame], output_dir: str
) -> dict[Table, DataFrame]:
    """Overwrite ``<output_dir>/<table>/*.sql``, to be run in filename order, and return the INSERT statements."""
    spark = next(iter(tables.values())).sparkSession
    root = StorageRoot(spark, output_dir.rstrip("/"))
    return dict(
        zip(
            tables,
            run_concurrently(
                spark,
                *(partial(_write_script, root, *entry) for entry in tables.items()),
            ),
        )
    )


def build_create_statements(table: Table) -> str:
    """Return the table's DROP TABLE IF EXISTS and CREATE TABLE statements."""
    column_defs = "".join(
        f"  {f.name} {_column_type(f)}{'' if f.nullable else ' NOT NULL'},\n"
        for f in table.fields
    )
    primary_key = ", ".join(table.key)
    return f"DROP TABLE IF EXISTS {table.name};\nCREATE TABLE {table.name} (\n{column_defs}  PRIMARY KEY ({primary_key})\n);"


def build_insert_statements(table: Table, rows: DataFrame) -> DataFrame:
    """Build INSERT statements of up to 200 rows each, in key order.

    The result has the columns statement_no (starting at 1), row_count, first_key, last_key and statement.
    """
    values_sql = concat(
        lit("("), concat_ws(",", *map(_to_sql_literal, table.fields)), lit(")")
    )
    numbered_df = assign_dense_ids(rows, table.key, "_place").select(
        expr(f"(_place - 1) div {ROWS_PER_STATEMENT} + 1").alias("statement_no"),
        col(table.key[0]).alias("key"),
        struct("_place", values_sql.alias("text")).alias("row"),
    )
    values_clause = array_join(sort_array(collect_list("row"))["text"], ",\n")
    return numbered_df.groupBy("statement_no").agg(
        count("*").alias("row_count"),
        F.min("key").alias("first_key"),
        F.max("key").alias("last_key"),
        concat(
            lit(f"INSERT INTO {table.name} VALUES\n"), values_clause, lit(";")
        ).alias("statement"),
    )


def _write_script(root: StorageRoot, table: Table, rows: DataFrame) -> DataFrame:
    spark = rows.sparkSession
    staging_name = root.staging_name()
    if root.declaration(validate_table_name(table.name)):
        raise ValueError(f"{root.path}/{table.name} holds a stored table")
    ddl_df = (
        spark.range(1)
        .toDF("statement_no")
        .withColumn("statement", lit(build_create_statements(table)))
    )
    inserts_df = materialize_steps(lambda: build_insert_statements(table, rows), spark)
    script_df = ddl_df.unionByName(inserts_df.select(*ddl_df.columns)).orderBy(
        "statement_no"
    )
    script_df.select("statement").write.text(f"{root.path}/{staging_name}")
    for filename in root.matching(staging_name, "part-*"):
        root.move(
            f"{staging_name}/{filename}",
            f"{staging_name}/part-{int(filename.split('-')[1]):07d}.sql",
        )
    root.sign(staging_name, "")
    root.replace(table.name, staging_name)
    return inserts_df


def _column_type(field: Field) -> str:
    if field.type == "string":
        return "TEXT" if field.width is None else f"VARCHAR({field.width})"
    if field.type == "timestamp_ntz":
        return "DATETIME(6)"
    if field.type == "date" or field.type.startswith(NUMBER_TYPES):
        return field.type.upper()
    raise ValueError(
        f"a script cannot hold {field.name}, which is of type {field.type}"
    )


def _to_sql_literal(field: Field) -> Column:
    literal = col(field.name).cast("string")
    if field.type == "timestamp_ntz":
        literal = when(
            literal.contains("."), rpad(literal, len("2024-01-31 09:05:00.000000"), "0")
        ).otherwise(literal)
    elif field.type == "string":
        for char, escaped in ESCAPES.items():
            literal = replace(literal, lit(char), lit(escaped))
    if not field.type.startswith(NUMBER_TYPES):
        literal = concat(lit("'"), literal, lit("'"))
    return coalesce(literal, lit("NULL"))
