"""Load the raw session feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from tallyhouse.operators.merge import union_all
from tallyhouse.operators.screening import deduplicate_with_counts, with_first_failure
from tallyhouse.plans.loads.datasets import quarantine_table
from tallyhouse.session import run_concurrently
from tallyhouse.sources.files import read_table
from tallyhouse.sources.schemas import feed, marketplace
from tallyhouse.sources.table import required
from tallyhouse.sources.warehouse import Warehouse

LOADED_SESSIONS = feed.WEB_SESSIONS.extended(required("copies", "bigint"))
QUARANTINED_SESSIONS = quarantine_table(feed.WEB_SESSIONS)


def load_sessions(warehouse: Warehouse, sessions: DataFrame) -> None:
    """Load valid sessions and quarantine the rest, deduplicating both and recording occurrence counts in ``copies``."""
    validated_df = with_first_failure(sessions, marketplace.SESSIONS.enforced_rules)
    is_valid = isnull("reason")
    with warehouse.run() as run:
        run_concurrently(
            run.spark,
            lambda: run.replace(
                LOADED_SESSIONS,
                deduplicate_with_counts(
                    validated_df.filter(is_valid).select(*sessions.columns)
                ),
            ),
            lambda: run.replace(
                QUARANTINED_SESSIONS,
                deduplicate_with_counts(validated_df.filter(~is_valid)),
            ),
        )


def session_load_quarantine(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load sessions that pass required-column and column-width checks; return each session's validation result."""
    warehouse = Warehouse(spark, target)
    load_sessions(warehouse, read_table(spark, source, feed.WEB_SESSIONS))
    all_sessions = union_all(
        map(warehouse.read, (LOADED_SESSIONS, QUARANTINED_SESSIONS))
    )
    return all_sessions.select(
        "session_id",
        "copies",
        isnull("reason").alias("loaded"),
        "failed_column",
        "reason",
    )
