"""A directory of tables, registered as a database in Spark's session catalog.

Each table is a plain Parquet directory, ``<root>/<table>``, containing only its current rows, so any tool can read it.
All writes use native Spark operations: staging and renaming a new version, inserting a batch, or overwriting
partitions. Data written by another application is registered as an external table; see ``ownership`` for how its
files are protected from deletion. A warehouse supports only one writer at a time.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_set, raise_error, when

from tallyhouse.operators.audit import validate_batch
from tallyhouse.operators.merge import exclude_keys
from tallyhouse.session import run_concurrently
from tallyhouse.sources import filing
from tallyhouse.sources.key_search import filter_tables_by_keys
from tallyhouse.sources.ownership import (
    TABLE_NAME_PATTERN,
    StorageRoot,
    validate_table_name,
    short_digest,
)
from tallyhouse.sources.scratch import create_scratch_folder
from tallyhouse.sources.sizes import shuffled_if_many
from tallyhouse.sources.table import StorageLayout, Table

# Returns the aggregate expressions to observe while a table is written.
Metrics = Callable[[Table], Sequence[Column]]


class Warehouse:
    """Manages the tables under ``root``. Without a root, tables last only as long as the Spark application.

    A DataFrame caches its file listing, so read a table again after modifying it.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = (root or create_scratch_folder(spark)).rstrip("/")
        self._folder = StorageRoot(spark, self.root)
        self.database = f"tallyhouse_{short_digest(self._folder.uri)}"
        # Partitions this instance has rewritten since another application wrote to the table, keyed by table name
        # and ownership markers.
        self._renewed: dict[tuple[str, ...], set] = {}

    @contextmanager
    def run(self, metrics: Metrics | None = None) -> Iterator[Run]:
        """Stage and validate any number of tables, publishing them only if the block exits without an error.

        Publishing is not atomic across tables. If the job fails partway through, rerun it to finish.
        """
        self._create_database()
        run = Run(self, metrics)
        try:
            yield run
        except BaseException:
            self._drop_staged(run)
            raise
        run_concurrently(self.spark, *run.publications.values())
        self._drop_staged(run)
        run.written = {table: self.read(table) for table in run.written}

    def create(self, table: Table) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists(table):
            self.replace(table, table.empty(self.spark))

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return its new contents. ``df`` may be derived from the table itself."""
        with self.run() as run:
            run.replace(table, df)
        return run.written[table]

    def replace_partitions(
        self, table: Table, df: DataFrame, partition_values: Collection[int | date]
    ) -> int:
        """Overwrite the given partitions with ``df`` and return its row count. Every row must belong to one of them."""
        table_def = self.declared(table.name)
        (column,) = filing.get_partition_columns(table_def)
        partition_check = when(col(column).isin(*partition_values), True).otherwise(
            raise_error(f"a row has another {column}")
        )
        name = self._attached(table_def)
        df = filing.repartition_for_write(table_def, table_def.project(df)).filter(
            partition_check
        )
        self._folder.sign(table.name, table_def.to_json())
        observation = Observation()
        df = df.observe(
            observation, F.count("*").alias("rows"), collect_set(column).alias("values")
        )
        rewritten_partitions = self._renewed.setdefault(
            (table.name, *self._folder.signatures(table.name)), set()
        )
        if name == table.name or rewritten_partitions.issuperset(partition_values):
            df.write.insertInto(f"{self.database}.{name}", overwrite=True)
            for empty_partition in set(partition_values).difference(
                observation.get["values"]
            ):
                self._execute(
                    f"ALTER TABLE {{}} DROP IF EXISTS PARTITION (`{column}` = '{empty_partition}')",
                    name,
                )
                self._folder.set_aside(f"{table.name}/{column}={empty_partition}")
        else:
            self._exchange_partitions(
                table_def, df, {f"{column}={value}" for value in partition_values}
            )
            rewritten_partitions.update(partition_values)
        if table_def.filing.blocks:
            for empty_partition in set(partition_values).difference(
                observation.get["values"]
            ):
                self._folder.add_folder(f"{table.name}/{column}={empty_partition}")
        return observation.get["rows"]

    def append(self, table: Table, batch: DataFrame) -> int:
        """Append a batch, matching columns by name; see ``Run.append``."""
        with self.run() as run:
            return run.append(table, batch)

    def upsert(self, table: Table, batch: DataFrame) -> int:
        """Insert or overwrite rows by key; see ``Run.upsert``."""
        with self.run() as run:
            return run.upsert(table, batch)

    def compact(self, table: Table) -> None:
        """Compact the table into fewer files, clustered by partition or, if it is unpartitioned, sorted by key."""
        table_def = self.declared(table.name)
        df = self._scan(table.name)
        self.replace(
            table_def,
            (
                df
                if filing.get_partition_columns(table_def)
                else df.orderBy(*table_def.key)
            ),
        )

    def truncate(self, table: Table) -> None:
        """Delete all rows, keeping the schema."""
        if not self._folder.is_own(validate_table_name(table.name)):
            self.replace(table, table.empty(self.spark))
            return
        table_def = self.declared(table.name)
        with self._folder.vacating(table.name):
            self._execute("TRUNCATE TABLE {}", table.name)
        # Write an empty file so that other tools can still infer the schema.
        self._insert(table_def, table_def.empty(self.spark))

    def drop(self, table: Table | str) -> None:
        """Drop the table if it exists, preserving unrelated files in its directory."""
        name = validate_table_name(table if isinstance(table, str) else table.name)
        if self._folder.declaration(name):
            self._create_database()
            with self._folder.vacating(name):
                self._execute("DROP TABLE IF EXISTS {}", name)

    def exists(self, table: Table) -> bool:
        return bool(self._folder.declaration(table.name))

    def read(self, table: Table) -> DataFrame:
        return self._scan(table.name).select(*table.columns)

    def read_months(
        self, table: Table, months: Collection[date] | DataFrame
    ) -> DataFrame:
        """Read the given months, each identified by its first day, from a table partitioned by month.

        If ``months`` is a single-column DataFrame, dynamic partition pruning skips the other months at runtime.
        """
        (column,) = filing.get_partition_columns(self.declared(table.name))
        if not isinstance(months, DataFrame):
            return (
                self._scan(table.name)
                .filter(col(column).isin(*months))
                .select(*table.columns)
            )
        # Distinct months are few enough to broadcast. Dynamic partition pruning requires a filter on this side.
        months_df = months.toDF(column).filter(col(column) >= "0001-01-01").distinct()
        return (
            self._scan(table.name)
            .join(broadcast(months_df), column, "left_semi")
            .select(*table.columns)
        )

    def read_keys(self, table: Table, keys_df: DataFrame) -> DataFrame:
        """Read the rows whose key is in ``keys_df``, pruning unrelated blocks; see ``filter_tables_by_keys``."""
        return self.read_keys_of_each([table], keys_df)[0]

    def read_keys_of_each(
        self, tables: Sequence[Table], keys_df: DataFrame
    ) -> list[DataFrame]:
        """Like ``read_keys`` for several tables that share a key, analyzing the lookup keys only once."""
        return filter_tables_by_keys(
            [self._scan_blocks(table, keys_df) for table in tables],
            keys_df,
            tables[0].key,
        )

    def tables(self) -> dict[str, Table]:
        """Return the definitions of the published tables by name, as of each table's last full overwrite."""
        definitions = (
            self._folder.declaration(name)
            for name in self._folder.names()
            if TABLE_NAME_PATTERN.fullmatch(name)
        )
        return {
            table.name: table
            for table in map(Table.from_json, filter(None, definitions))
        }

    def register_views(self) -> None:
        """Register each table, including its partition columns, as a temporary view of the same name."""
        for name in self.tables():
            self._scan(name).createOrReplaceTempView(name)

    def superseded(self) -> list[str]:
        """List the directories holding superseded or incomplete output of other applications. No table needs them."""
        return [f"{self.root}/{name}" for name in self._folder.leftovers()]

    def declared(self, name: str) -> Table:
        """Load a published table's definition, including its actual storage layout."""
        if definition := self._folder.declaration(validate_table_name(name)):
            return Table.from_json(definition)
        raise FileNotFoundError(f"no committed table {name} in {self.root}")

    def _create_database(self) -> None:
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {_quote_sql_string(self._folder.uri)}"
        )

    def _scan(self, name: str) -> DataFrame:
        table_def = self.declared(name)
        if missing_blocks := self._absent_blocks(table_def, name):
            raise FileNotFoundError(
                f"{name} in {self.root} has lost {missing_blocks[0]}; restore it or replace the table"
            )
        df = self.spark.table(f"{self.database}.{self._attached(table_def)}")
        return df.select(*table_def.columns, *filing.derived_partitions(table_def))

    def _scan_blocks(self, table: Table, keys_df: DataFrame) -> DataFrame:
        table_def = self.declared(table.name)
        df = self._scan(table.name)
        if table_def.filing.blocks:
            df = df.filter(
                col(filing.BLOCK).isin(_collect_block_ids(table_def, keys_df))
            )
        return df.select(*table.columns)

    def _absent_blocks(self, table: Table, folder: str) -> list[str]:
        """List missing block directories. Empty blocks have one too, so a loss in a failed overwrite is detectable."""
        num_blocks = table.filing.blocks
        pattern = f"{filing.BLOCK}=*"
        if (
            filing.get_partition_columns(table) != [filing.BLOCK]
            or self._folder.count(folder, pattern) == num_blocks
        ):
            return []
        return sorted(
            {f"{filing.BLOCK}={n}" for n in range(num_blocks)}.difference(
                self._folder.matching(folder, pattern)
            )
        )

    def _attached(self, table_def: Table) -> str:
        """Sync the catalog with the table's directory and return the name that the table is registered under."""
        name = table_def.name
        if not self._folder.is_own(name):
            self._create_database()
            location = _quote_sql_string(f"{self._folder.uri}/{name}")
            name = f"{name}_{short_digest(table_def.to_json())}"
            create_sql = f"CREATE TABLE IF NOT EXISTS {self.database}.{name} {filing.build_table_ddl(table_def)}"
            self.spark.sql(f"{create_sql} LOCATION {location}")
            self._find_partitions(table_def, name)
        self.spark.catalog.refreshTable(f"{self.database}.{name}")
        return name

    def _find_partitions(self, table_def: Table, name: str) -> None:
        if filing.get_partition_columns(table_def):
            self._execute("REPAIR TABLE {} SYNC PARTITIONS", name)

    def _rename_into_place(self, staging_name: str, table: Table) -> None:
        with self._folder.vacating(table.name):
            self._execute("DROP TABLE IF EXISTS {}", table.name)
            self._execute("ALTER TABLE {} RENAME TO {}", staging_name, table.name)
        self._find_partitions(table, table.name)

    def _drop_staged(self, run: Run) -> None:
        for name in run.staged:
            self._execute("DROP TABLE IF EXISTS {}", name)

    def _insert(self, table_def: Table, batch: DataFrame) -> None:
        self._folder.sign(table_def.name, table_def.to_json())
        filing.repartition_for_write(table_def, batch).write.insertInto(
            f"{self.database}.{self._attached(table_def)}"
        )

    def _overwrite_keys(self, table_def: Table, batch: DataFrame, count: int) -> None:
        def merge_batch(existing_df: DataFrame) -> DataFrame:
            keys_df = shuffled_if_many(batch.select(*table_def.key), count)
            return exclude_keys(
                existing_df.select(*table_def.columns), keys_df, table_def.key
            ).union(batch)

        if not table_def.filing.blocks:
            self.replace(table_def, merge_batch(self._scan(table_def.name)))
            return
        block_ids = _collect_block_ids(table_def, batch)
        block_rows = table_def.filing.block_rows
        affected_df = self._scan(table_def.name).filter(
            col(filing.BLOCK).isin(block_ids)
        )
        if (
            self.replace_partitions(table_def, merge_batch(affected_df), block_ids)
            > len(block_ids) * block_rows
        ):
            df = self.read(table_def)
            target_blocks = math.ceil(2 * df.count() / block_rows)
            if target_blocks > 1.5 * table_def.filing.blocks:
                self.replace(table_def.filed(blocks=target_blocks), df)

    def _exchange_partitions(
        self, table_def: Table, df: DataFrame, partition_dirs: set[str]
    ) -> None:
        """Overwrite partitions, archiving their old directories instead of deleting them."""
        staging_name = self._folder.staging_name()
        filing.save_table(table_def, df, f"{self.database}.{staging_name}")
        for partition_dir in partition_dirs:
            self._folder.set_aside(f"{table_def.name}/{partition_dir}")
            self._folder.move(
                f"{staging_name}/{partition_dir}", f"{table_def.name}/{partition_dir}"
            )
        self._execute("DROP TABLE {}", staging_name)

    def _execute(self, sql_template: str, *table_names: str) -> None:
        self.spark.sql(
            sql_template.format(*(f"{self.database}.{name}" for name in table_names))
        )


class Run:
    """The staged writes of one job, at most one per table. Tables may be written concurrently.

    ``written`` maps each replaced table to a DataFrame that reads the staged version during the run and the published
    table afterwards. ``observed`` holds the metrics collected while each of those tables was written.
    """

    def __init__(self, warehouse: Warehouse, metrics: Metrics | None = None) -> None:
        self.spark = warehouse.spark
        self.written: dict[Table, DataFrame] = {}
        self.observed: dict[Table, dict[str, Any]] = {}
        self.staged: list[str] = []
        self.publications: dict[str, Callable[[], object]] = {}
        self._warehouse = warehouse
        self._metrics = metrics

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Stage a full overwrite of the table and return the staged data for later steps and checks in this run."""
        df = filing.repartition_for_write(table, table.project(df))
        observation = Observation()
        staging_name = self._stage(
            table,
            df.observe(observation, *self._metrics(table)) if self._metrics else df,
        )
        if self._metrics:
            self.observed[table] = observation.get
        for block in self._warehouse._absent_blocks(table, staging_name):
            self._warehouse._folder.add_folder(f"{staging_name}/{block}")
        self._warehouse._folder.sign(staging_name, table.to_json())
        self.publications[table.name] = partial(
            self._warehouse._rename_into_place, staging_name, table
        )
        self.written[table] = self.spark.table(
            f"{self._warehouse.database}.{staging_name}"
        ).select(*table.columns)
        return self.written[table]

    def append(self, table: Table, batch: DataFrame) -> int:
        """Append a batch, applying the declared types and defaults (see ``Table.coerce``), and return its row count.

        The whole batch is rejected with ``BatchRejectedError`` if any row is missing a required value, exceeds a
        maximum length, or duplicates a key in the batch or the table.
        """
        return self._admit(table, batch, overwrites=False)

    def upsert(self, table: Table, batch: DataFrame) -> int:
        """Like ``append``, but replace existing rows that have a matching key.

        For a block-partitioned table, only the blocks containing the batch's keys are rewritten; other tables are
        rewritten in full. An empty batch is a no-op.
        """
        return self._admit(table, batch, overwrites=True)

    def _admit(self, table: Table, batch: DataFrame, overwrites: bool) -> int:
        warehouse = self._warehouse
        exists = self._warehouse.exists(table)
        table_def = warehouse.declared(table.name) if exists else table
        staging_name = self._stage(
            Table(
                table.name, *table_def.fields, filing=StorageLayout(key_filter=False)
            ),
            table_def.coerce(batch),
        )
        batch = self.spark.table(f"{warehouse.database}.{staging_name}")
        conflicts_df = (
            warehouse.read_keys(table_def, batch) if exists and not overwrites else None
        )
        row_count = validate_batch(
            batch, table_def.key, table_def.enforced_rules, conflicts_df
        )
        if row_count or not exists:
            write_fn = (
                partial(warehouse._overwrite_keys, count=row_count)
                if overwrites
                else warehouse._insert
            )
            self.publications[table.name] = partial(
                write_fn if exists else warehouse.replace, table_def, batch
            )
        return row_count

    def _stage(self, table: Table, df: DataFrame) -> str:
        if validate_table_name(table.name) in self.publications:
            raise ValueError(f"this run has already written {table.name}")
        self.staged.append(staging_name := self._warehouse._folder.staging_name())
        filing.save_table(table, df, f"{self._warehouse.database}.{staging_name}")
        return staging_name


def _collect_block_ids(table_def: Table, keys_df: DataFrame) -> list[int]:
    if table_def.filing.blocks == 1:
        return [0]
    return keys_df.agg(
        collect_set(filing.derived_partitions(table_def)[filing.BLOCK])
    ).first()[0]


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
