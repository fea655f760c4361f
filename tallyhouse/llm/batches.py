"""Helpers for running NumPy code over documents inside Spark tasks, in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.arrays import group_offsets
from tallyhouse.llm.rows import text_or_empty
from tallyhouse.session import settings

# Target bytes of text per slice. A longer text is never split; its slice grows to fit.
SLICE_BYTES = 2 << 20

ROWS_PER_BATCH = 1024

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Sequence[np.ndarray | pa.Array | list]


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager:
    """Temporarily limit Arrow batches to about ``SLICE_BYTES``, unless the session already sets a limit.

    Spark's default is 64 MB, and every task holds several off-heap copies of a batch.
    """
    return settings(
        spark,
        {ARROW_BATCH_SETTING: spark.conf.get(ARROW_BATCH_SETTING, str(SLICE_BYTES))},
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices that each hold about ``SLICE_BYTES`` in ``column``."""
    for batch in batches:
        slice_ids = (
            group_offsets(pc.binary_length(batch[column]).fill_null(0).to_numpy())[:-1]
            // SLICE_BYTES
        )
        slice_starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
        for start, end in pairwise([*slice_starts, len(batch)]):
            yield batch.slice(start, end - start)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by an integer ``key`` so that no group spans batches. Group size must be bounded."""
    pending = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = np.searchsorted(keys, keys[-1])
        if last_group_start or (pending and pending[0][key][0].as_py() != keys[0]):
            yield pa.concat_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str | StructType,
    column: str = "text",
) -> DataFrame:
    """Apply ``func`` to each slice of ``df`` and build a DataFrame from the columns it returns."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, column):
            yield pa.record_batch(list(func(batch)), schema=arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def map_partition_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterator[dict]], schema: str
) -> DataFrame:
    """Pass each partition's rows to ``func`` in order and return the rows it yields. Omitted columns are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = func(
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        while chunk := list(islice(results, ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_texts(
    documents: DataFrame,
    keep: Column,
    func: Callable[[pa.Array], Columns],
    added_schema: str,
) -> DataFrame:
    """Return one row per document: ``keep``, then the ``added_schema`` columns that ``func`` derives from the text."""
    texts_df = documents.select(keep, text_or_empty())
    schema = StructType([texts_df.schema[0], *StructType.fromDDL(added_schema)])
    return map_slices(
        texts_df, lambda batch: [batch.column(0), *func(batch["text"])], schema
    )


def text_score(score_func: Callable[[pa.Array], np.ndarray]) -> Column:
    """Apply ``score_func`` as an Arrow UDF. Only the text is sent to Python; other columns stay in the JVM."""

    def score_batch(texts: pa.Array) -> pa.Array:
        chunks = slice_batches([pa.record_batch({"text": texts})])
        return pa.array(
            np.concatenate(
                [np.empty(0), *(score_func(chunk["text"]) for chunk in chunks)]
            )
        )

    return arrow_udf(score_batch, "double")(text_or_empty())
