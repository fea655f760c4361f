"""Read a table as a file stream and merge a stream into a warehouse in micro-batches."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.session import settings
from tallyhouse.sources.folders import Folder
from tallyhouse.sources.scratch import SHUFFLE_CLEANUP_CONF, scratch_scope
from tallyhouse.sources.table import Table
from tallyhouse.sources.warehouse import Run, Warehouse

FILES_PER_BATCH = 1000

# By default, Spark ignores files last modified more than a week before the newest file it has seen.
MAX_FILE_AGE = "36500d"


def stream_table(
    spark: SparkSession,
    folder: str,
    table: Table,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read the Parquet files that land in ``folder`` as a stream, using the table's schema."""
    reader = spark.readStream.schema(table.ddl).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=MAX_FILE_AGE
    )
    return reader.parquet(folder)


def start_merge_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    tables: Sequence[Table],
    merge_fn: Callable[[Run, DataFrame, int], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Call ``merge_fn(run, batch, batch_id)`` for each micro-batch and publish its writes to ``tables``.

    After a crash, Spark replays the last batch with the same ID. That batch may have been partially published, so
    ``merge_fn`` must be idempotent: it has to complete the batch without double-counting rows.

    With a trigger ``interval`` such as "1 minute", the query runs until stopped. Without one, it processes all
    available data and exits, which suits scheduled jobs. The checkpoint is stored in the warehouse under the first
    table's name.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # The batch uses the streaming query's cloned session, so configure both sessions.
        with settings(batch.sparkSession, SHUFFLE_CLEANUP_CONF), settings(
            warehouse.spark, SHUFFLE_CLEANUP_CONF
        ):
            with scratch_scope(), warehouse.run() as run:
                merge_fn(run, batch, batch_id)

    create_tables(warehouse, tables)
    writer = stream_df.writeStream.outputMode("update").foreachBatch(write_batch)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return writer.start(
        checkpointLocation=_checkpoint_folder(warehouse, tables[0]).path
    )


def has_checkpoint(warehouse: Warehouse, table: Table) -> bool:
    """Whether the table's stream has a checkpoint. Without one it reads its source from the beginning."""
    return bool(_checkpoint_folder(warehouse, table).names())


def create_tables(warehouse: Warehouse, tables: Sequence[Table]) -> None:
    """Create a stream's missing tables. If it already has a checkpoint, raise instead to avoid silent data loss."""
    missing_tables = [table for table in tables if not warehouse.exists(table)]
    if missing_tables and has_checkpoint(warehouse, tables[0]):
        raise FileNotFoundError(
            f"{missing_tables[0].name} is gone from {warehouse.root}, but its stream has a checkpoint"
        )
    for table in missing_tables:
        warehouse.create(table)


def reset_tables_if_no_checkpoint(
    warehouse: Warehouse, tables: Sequence[Table]
) -> None:
    """Truncate tables that track batch IDs if the first table's stream has no checkpoint, as IDs will restart at 0."""
    if not has_checkpoint(warehouse, tables[0]):
        for table in filter(warehouse.exists, tables):
            warehouse.truncate(table)


def _checkpoint_folder(warehouse: Warehouse, table: Table) -> Folder:
    return Folder(warehouse.spark, f"{warehouse.root}/_streams/{table.name}")
