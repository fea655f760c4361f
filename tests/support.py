"""Helpers shared by the tests."""

import os
import re
import zlib
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.sources.table import Table

# Force the query plans used for large tables on small ones: shuffle joins over multiple partitions.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def get_feed_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def draw(salt: str, key: object, count: int) -> int:
    """Hash a salted key to a deterministic integer in ``[0, count)``, in pure Python."""
    return zlib.crc32(f"{salt}:{key}".encode()) % count


def make_arrow_table(ddl: str, rows: Iterable[Sequence]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame as sorted tuples, nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_sorted_values(df: DataFrame, column: str) -> list:
    return [value for (value,) in collect_sorted_rows(df, column)]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def capture_write_plans(monkeypatch: pytest.MonkeyPatch) -> list[str]:
    """Return a list that captures the physical plan of each subsequent Parquet or table write, in order."""
    plans = []

    def with_plan_capture(write):
        def wrapper(writer, *args, **kwargs):
            plans.append(get_executed_plan(writer._df))
            write(writer, *args, **kwargs)

        return wrapper

    for name in ("parquet", "saveAsTable", "insertInto"):
        monkeypatch.setattr(
            DataFrameWriter, name, with_plan_capture(getattr(DataFrameWriter, name))
        )
    return plans


def scanned(df: DataFrame, table: str, metric: str) -> int:
    """Run a query and sum a metric over its scans of ``table``. The query must be planned with AQE disabled."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(index) for index in range(leaves.size()))
    return sum(
        scan.metrics().apply(metric).value()
        for scan in scans
        if f".{table}" in scan.nodeName()
    )


def compute_expected_checksums(folder: str, tables: Iterable[Table]) -> list[tuple]:
    """Compute the expected ``column_checksums`` rows for Parquet tables in pure Python."""

    def normalize_value(value):
        return (
            (value - datetime(1970, 1, 1)) // timedelta(microseconds=1)
            if isinstance(value, datetime)
            else value
        )

    rows = []
    for table in tables:
        columns = pq.read_table(f"{folder}/{table.name}.parquet").to_pydict()
        for position, field in enumerate(table.fields, 1):
            keys, values = columns[table.columns[0]], columns[field.name]
            entries = (
                f"{key}:{normalize_value(value)}".encode()
                for key, value in zip(keys, values)
                if value is not None
            )
            stats = (
                len(values),
                values.count(None),
                sum(map(zlib.crc32, entries)) % 2**32,
            )
            rows.append((table.name, field.name, position, field.type, *stats))
    return sorted(rows)


def find_plan_ancestors(plan: str, pattern: str) -> list[str]:
    """Return the ancestors of the node matching ``pattern`` in a plan string. Exactly one node must match."""
    lines = plan.splitlines()
    depths = [re.search(r"\w", line).start() for line in lines]
    (match_index,) = (
        index for index, line in enumerate(lines) if re.search(pattern, line)
    )
    return [
        line
        for index, line in enumerate(lines[:match_index])
        if depths[index] < min(depths[index + 1 : match_index + 1])
    ]


def list_parquet_files(folder: str) -> set[Path]:
    """List all Parquet files under ``folder``, including those in hidden directories."""
    return set(Path(folder).rglob("*.parquet"))


def rows_on_disk(folder: str) -> int:
    return sum(pq.read_metadata(path).num_rows for path in list_parquet_files(folder))


def list_scratch_dirs(spark: SparkSession) -> set[Path]:
    """List the existing scratch directories for intermediate results."""
    return set(Path(spark.conf.get("spark.checkpoint.dir")).glob("tallyhouse-*"))


def run_sql(statement: str, folder: str) -> pa.Table:
    """Run a DuckDB statement against the Parquet tables in ``folder``."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(actual: pa.Table, statement: str, folder: str) -> None:
    """Assert that columns, types and rows match the SQL result, ignoring row order and floating-point rounding."""
    expected = run_sql(statement, folder)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in expected.schema
        if not pa.types.is_floating(field.type)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in expected.column_names:
        if pa.types.is_floating(expected[name].type):
            assert (
                actual[name].is_null().to_pylist()
                == expected[name].is_null().to_pylist()
            ), name
            np.testing.assert_allclose(
                actual[name].to_numpy(),
                expected[name].to_numpy(),
                1e-12,
                1e-12,
                err_msg=name,
            )
        elif not actual[name].equals(expected[name]):
            for row, expected_row in zip(actual.to_pylist(), expected.to_pylist()):
                assert (
                    row[name] == expected_row[name]
                ), f"{name} differs: {row} is not {expected_row}"
