"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import settings
from tallyhouse.sources.folders import TemporaryFolder

# Spark otherwise keeps the shuffle files of a finished query until its garbage collector happens to run.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scope: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"file:{tempfile.gettempdir()}"


def create_scratch_folder(spark: SparkSession) -> str:
    """A new, empty folder under ``spark.checkpoint.dir`` that lasts until the application ends."""
    return TemporaryFolder(spark, _shared_root(spark)).path


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to scratch storage and return a scan of the result.

    Use this to avoid recomputing an expensive plan for each of its consumers. The result is stored as Parquet, which
    allows column pruning and lets Spark plan joins from its actual size. It is kept until the enclosing
    ``scratch_scope`` exits or, without one, until the application ends.
    """
    return _write_to_scratch(df, _scope.get())


def materialize_steps(
    build_df: Callable[[], DataFrame], spark: SparkSession
) -> DataFrame:
    """Materialize the result of a multi-step computation and clean up its intermediate scratch and shuffle files."""
    outer_scope = _scope.get()
    with scratch_scope(), settings(spark, SHUFFLE_CLEANUP_CONF):
        return _write_to_scratch(build_df(), outer_scope)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete all data materialized in the block on exit. Use for jobs whose only outputs are the tables they write."""
    folders: list[TemporaryFolder] = []
    token = _scope.set(folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in folders:
            folder.remove()


def _write_to_scratch(df: DataFrame, scope: list[TemporaryFolder] | None) -> DataFrame:
    spark = df.sparkSession
    folder = TemporaryFolder(spark, _shared_root(spark))
    if scope is not None:
        scope.append(folder)
    path = f"{folder.path}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
