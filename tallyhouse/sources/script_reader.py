"""Read tables from SQL scripts of DROP TABLE, CREATE TABLE and multi-row INSERT statements, without a database.

Scripts are parsed into statements, rows and values in parallel using Spark's built-in regex functions. A shuffle is
only needed for large files whose string literals or comments make statement boundaries ambiguous, and only DDL
statements are collected to the driver.
"""

import re
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    transform,
    upper,
    when,
)

from tallyhouse.functions.columns import first_match
from tallyhouse.functions.texts import try_cast_exact
from tallyhouse.sources.records import LineTransition, assemble_records
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.table import Field, Table

# Files above this size are split across tasks; the parsed statements are the same either way.
WHOLE_FILE_BYTES = 4 << 20

MAX_DDL_STATEMENTS = 2000

# Regular expressions evaluated by Spark. Possessive quantifiers avoid stack overflows on long statements.
QUOTED_STRING_PATTERN = r"'(?:[^'\\]++|\\[\s\S]|'')*+'"
COMMENT_PATTERN = r"--[^\n]*+"
STATEMENT_PATTERN = rf"(?:[^';]++|{QUOTED_STRING_PATTERN}|'[\s\S]*+)++"
VALUE_PATTERN = rf"{QUOTED_STRING_PATTERN}|[\w.+-]++"
ROW_PATTERN = rf"\(\s*+(?:{VALUE_PATTERN})(?:\s*+,\s*+(?:{VALUE_PATTERN}))*+\s*+\)"
INSERT = r"(?i)\AINSERT\s+INTO\s+`?(\w+)`?\s*(?:\(([\w\s,`]*)\)\s*)?VALUES\s*"

# Maps the character after a backslash to the control character it represents.
CONTROL_ESCAPES = {"0": "\0", "b": "\b", "t": "\t", "n": "\n", "r": "\r", "Z": "\x1a"}

DROP = re.compile(r"drop\s+table\s+if\s+exists\s+(\w+)")
CREATE = re.compile(r"create\s+table\s+(\w+)\s*\((.*)\)[\w\s=]*", re.DOTALL)
COLUMN_PATTERN = re.compile(
    r"(\w+) (\w+) ?(?:\((\d+)(?:, ?(\d+))?\))?((?: (?:not null|null|primary key|default [\w.'-]+))*)"
)
PRIMARY_KEY_PATTERN = re.compile(r"primary key ?\(([\w, ]+)\)")

# The Spark type of each SQL type other than DECIMAL.
SQL_TO_SPARK_TYPES = {
    name: name for name in ("tinyint", "smallint", "int", "bigint", "date")
}
SQL_TO_SPARK_TYPES |= {
    "integer": "int",
    "char": "string",
    "varchar": "string",
    "text": "string",
    "datetime": "timestamp_ntz",
}


class ScriptError(ValueError):
    """Raised when a statement is malformed or not supported."""

    def __init__(self, statement: Row, message: str) -> None:
        super().__init__(f"{statement.place.file}: {message}: {statement.text[:200]}")


@dataclass
class TableLifespan:
    """A table definition with the positions (``place``) of its CREATE statement and its DROP statement, if any."""

    table: Table
    has_primary_key: bool
    created: Row
    dropped: Row | None = None

    def covers(self) -> Column:
        is_after_create = (col("table_name") == self.table.name) & (
            col("place") > _place(*self.created)
        )
        return (
            is_after_create & (col("place") < _place(*self.dropped))
            if self.dropped
            else is_after_create
        )


class ScriptCatalog:
    """Catalog of the tables that would result from running all ``.sql`` files under a folder in path order.

    ``live`` holds the tables that exist at the end, and ``dropped`` the names of dropped tables. Names are
    lowercased. Blank lines, ``--`` comments and SET statements are skipped; unsupported statements raise ``ScriptError``.
    """

    def __init__(
        self, spark: SparkSession, folder: str, whole_file_bytes: int = WHOLE_FILE_BYTES
    ) -> None:
        self._statements = materialize(_statements(spark, folder, whole_file_bytes))
        self.live: dict[str, TableLifespan] = {}
        self.dropped: set[str] = set()
        ddl_statements = (
            self._statements.filter(isnull("table_name"))
            .orderBy("place")
            .take(MAX_DDL_STATEMENTS + 1)
        )
        lifespans = list(filter(None, map(self._define, ddl_statements)))
        if len(ddl_statements) > MAX_DDL_STATEMENTS:
            raise ScriptError(
                ddl_statements[-1],
                f"more than {MAX_DDL_STATEMENTS} statements define tables",
            )
        is_orphan_insert = isnotnull("table_name") & first_match(
            ((lifespan.covers(), False) for lifespan in lifespans), True
        )
        for statement in (
            self._statements.filter(is_orphan_insert).orderBy("place").take(1)
        ):
            raise ScriptError(statement, "the table does not exist here")

    def rows(self, lifespan: TableLifespan) -> DataFrame:
        """Return a table's typed rows. Reading a row that does not match the schema raises an error naming its file."""
        table, text = lifespan.table, col("text")
        insert_columns = regexp_extract_all(
            lower(regexp_extract(text, INSERT, 2)), lit(r"\w+"), 0
        )
        inserts = self._statements.filter(lifespan.covers()).select(
            "place.file",
            when(F.size(insert_columns) > 0, insert_columns)
            .otherwise(lit(table.columns))
            .alias("names"),
            regexp_extract_all(
                regexp_replace(text, INSERT, ""), lit(ROW_PATTERN), 0
            ).alias("rows"),
        )
        literals = transform(
            "rows", lambda row: regexp_extract_all(row, lit(VALUE_PATTERN), 0)
        )
        df = inserts.select("file", "names", explode(literals).alias("literals"))
        has_expected_columns = (F.size("literals") == len(table.fields)) & (
            sort_array("names") == lit(sorted(table.columns))
        )
        df = df.filter(
            when(has_expected_columns, True).otherwise(
                _raise_parse_error("a row must give each column once", "literals")
            )
        )
        return df.select(
            *(_parse_literal(field).alias(field.name) for field in table.fields)
        )

    def _define(self, statement: Row) -> TableLifespan | None:
        text = statement.text.replace("`", "").lower()
        if drop_match := DROP.fullmatch(text):
            self.dropped.add(drop_match[1])
            if lifespan := self.live.pop(drop_match[1], None):
                lifespan.dropped = statement.place
            return None
        if not (create_match := CREATE.fullmatch(text)):
            raise ScriptError(statement, "the statement is malformed or not supported")
        if create_match[1] in self.live:
            raise ScriptError(statement, "the table exists already")
        return self.live.setdefault(
            create_match[1], _parse_create_table(statement, *create_match.groups())
        )


def script_line_transitions() -> tuple[LineTransition, LineTransition]:
    """Return the line transitions from outside and inside quotes. A line ends a record if it terminates its last statement."""

    def build_transition(line: Column) -> LineTransition:
        quotes_closed = line.rlike(
            rf"\A(?:[^'-]++|{QUOTED_STRING_PATTERN}|{COMMENT_PATTERN}|-)*+\z"
        )
        return LineTransition(
            ~quotes_closed,
            line.rlike(
                rf"\A(?:(?:[^';-]++|{QUOTED_STRING_PATTERN}|-(?!-))*+;)++\s*+(?:{COMMENT_PATTERN})?\z"
            ),
        )

    return build_transition(col("value")), build_transition(concat(lit("'"), "value"))


def _read_script_chunks(
    spark: SparkSession, folder: str, whole_file_bytes: int
) -> DataFrame:
    """Read the scripts as chunks of complete statements, one per ``record``, with file, split and line as the sort key."""

    def scan(file_filter: Column, **read_options: object) -> DataFrame:
        return spark.read.text(
            folder, pathGlobFilter="*.sql", recursiveFileLookup=True, **read_options
        ).filter(file_filter)

    def as_records(text_df: DataFrame) -> DataFrame:
        position_columns = (
            "_metadata.file_path",
            "_metadata.file_block_start",
            monotonically_increasing_id(),
        )
        return text_df.select(*position_columns, "value").toDF(
            "file", "split", "line", "record"
        )

    is_small, (outside, inside) = (
        col("_metadata.file_size") <= whole_file_bytes,
        script_line_transitions(),
    )
    small_files = as_records(scan(is_small, wholetext=True))
    lines = scan(~is_small, lineSep="\n")
    if lines.filter(
        outside.is_open | (outside.ends != col("value").endswith(";"))
    ).isEmpty():
        return small_files.union(as_records(scan(~is_small, lineSep=";\n")))
    return small_files.union(
        assemble_records(lines, outside, inside).select(*small_files.columns)
    )


def _statements(spark: SparkSession, folder: str, whole_file_bytes: int) -> DataFrame:
    """Return each statement's position (``place``) and ``text``, plus the ``table_name`` for well-formed inserts."""
    stripped_sql = regexp_replace(
        "record", rf"({QUOTED_STRING_PATTERN})|{COMMENT_PATTERN}|\A\uFEFF", "$1"
    )
    df = _read_script_chunks(spark, folder, whole_file_bytes)
    df = df.select(
        "*",
        posexplode(regexp_extract_all(stripped_sql, lit(STATEMENT_PATTERN), 0)).alias(
            "number", "text"
        ),
    )
    position = _place(*map(col, ("file", "split", "line", "number"))).alias("place")
    statements = df.select(position, btrim("text", lit(" \t\r\n")).alias("text"))
    statements = statements.filter(
        ~col("text").rlike(
            r"(?i)\A(?:SET\s[^']*+(?:" + QUOTED_STRING_PATTERN + r"[^']*+)*+)?\z"
        )
    )
    is_insert = col("text").rlike(
        rf"{INSERT}{ROW_PATTERN}(?:\s*+,\s*+{ROW_PATTERN})*+\z"
    )
    return statements.withColumn(
        "table_name", when(is_insert, lower(regexp_extract("text", INSERT, 1)))
    )


def _place(*parts: object) -> Column:
    return struct(*map(lit, parts)).cast(
        "struct<file: string, split: long, passage: long, number: int>"
    )


def _parse_create_table(statement: Row, table_name: str, body: str) -> TableLifespan:
    fields, primary_key = {}, []
    for definition in re.split(r",(?![^(]*\))", body):
        definition = " ".join(definition.split())
        if key_match := PRIMARY_KEY_PATTERN.fullmatch(definition):
            primary_key += re.findall(r"\w+", key_match[1])
        elif (
            (column_match := COLUMN_PATTERN.fullmatch(definition))
            and column_match[2] in (*SQL_TO_SPARK_TYPES, "decimal")
            and column_match[1] not in fields
        ):
            column_name, sql_type, size, scale, constraints = column_match.groups()
            spark_type = (
                SQL_TO_SPARK_TYPES.get(sql_type)
                or f"decimal({size or 10},{scale or 0})"
            )
            width = int(size) if size and spark_type == "string" else None
            fields[column_name] = Field(
                column_name,
                spark_type,
                nullable="not null" not in constraints,
                width=width,
            )
            primary_key += [column_name] if "primary key" in constraints else []
        else:
            raise ScriptError(statement, f"{definition!r} is not supported")
    if not fields.keys() >= set(primary_key):
        raise ScriptError(statement, "the primary key names an unknown column")
    table_fields = (
        replace(field, nullable=False) if field.name in primary_key else field
        for field in fields.values()
    )
    return TableLifespan(
        Table(table_name, *table_fields, key=primary_key),
        bool(primary_key),
        statement.place,
    )


def _parse_literal(field: Field) -> Column:
    literal = get("literals", array_position("names", field.name).cast("int") - 1)
    unquoted = substr(literal, lit(2), length(literal) - 2)
    is_number = literal.rlike(r"\A[+-]?[\d.]+\z")
    text = when(
        literal.startswith("'"),
        _unescape(unquoted) if field.type == "string" else unquoted,
    )
    value = try_cast_exact(text.when(is_number, literal), field.type)
    return when(
        upper(literal) != "NULL",
        coalesce(value, _raise_parse_error(f"{field.name} cannot hold this", literal)),
    )


def _unescape(text: Column) -> Column:
    """Unescape a SQL string, splitting on doubled backslashes first so that each remaining one starts an escape."""

    def unescape_segment(segment: Column) -> Column:
        for escape_code, control_char in CONTROL_ESCAPES.items():
            segment = F.replace(segment, lit(f"\\{escape_code}"), lit(control_char))
        return regexp_replace(segment, r"\\([^%_])|'(')", "$1$2")

    unescaped = array_join(transform(split(text, r"\\\\"), unescape_segment), "\\")
    return when(text.contains("\\") | text.contains("'"), unescaped).otherwise(text)


def _raise_parse_error(message: str, invalid_value: Column | str) -> Column:
    return raise_error(
        concat_ws(": ", "file", lit(message), concat_ws(",", invalid_value))
    )
