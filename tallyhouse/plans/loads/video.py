"""Normalize the video catalog and the watch history feed into relational tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, explode, inline, isnotnull, isnull

from tallyhouse.operators.lookup import skew_join
from tallyhouse.operators.numbering import assign_dense_ids
from tallyhouse.operators.screening import (
    deduplicate_with_counts,
    validate_and_deduplicate,
    with_first_failure,
)
from tallyhouse.plans.loads.datasets import (
    build_load_report,
    quarantine_table,
    write_with_quarantine,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.files import read_tables
from tallyhouse.sources.schemas import feed, video
from tallyhouse.sources.scratch import scratch_scope
from tallyhouse.sources.table import Table, optional
from tallyhouse.sources.warehouse import Run, Warehouse

# Include the score so that a rejected watch record is quarantined with all of its fields.
SCORED_VIEWINGS = video.WATCH_HISTORY.extended(optional("score", "int"))

# Schemas of the exploded genre and actor arrays, before they are converted to bridge tables.
GENRE_ENTRIES = Table(
    "content_genres",
    video.CONTENTS.field("content_id"),
    video.GENRES.field("genre_name"),
)
CAST_ENTRIES = Table(
    "content_actors",
    video.CONTENTS.field("content_id"),
    video.CONTENT_ACTORS.field("actor_id"),
    video.ACTORS.field("actor_name"),
    video.CONTENT_ACTORS.field("role_type"),
)

LOADED_TABLES = (
    video.CONTENTS,
    video.CONTENT_GENRES,
    video.GENRES,
    video.CONTENT_ACTORS,
    video.ACTORS,
    video.WATCH_HISTORY,
    video.RATINGS,
)


def title_genres(titles: DataFrame) -> DataFrame:
    """Explode each title's genres into distinct, non-null (``content_id``, ``genre``) pairs."""
    return titles.select(
        "content_id", explode(array_distinct("genres")).alias("genre")
    ).dropna()


def load_video(
    warehouse: Warehouse, titles: DataFrame, history: DataFrame
) -> DataFrame:
    """Write the seven video tables and their quarantine tables in one run and return the load report."""
    with scratch_scope(), warehouse.run() as run:
        run_concurrently(
            run.spark,
            lambda: _load_titles(run, titles),
            lambda: _load_viewings(run, history),
        )
    return build_load_report(run, LOADED_TABLES)


def _load_titles(run: Run, titles: DataFrame) -> None:
    validated = validate_and_deduplicate(
        titles, video.CONTENTS.key, video.CONTENTS.rules
    )
    run_concurrently(
        run.spark,
        lambda: write_with_quarantine(run, video.CONTENTS, validated),
        lambda: _load_genres(run, validated.accepted),
        lambda: _load_cast(run, validated.accepted),
    )


def _load_genres(run: Run, titles: DataFrame) -> None:
    entries = titles.select("content_id", explode("genres").alias("genre_name"))
    pairs = _validate_entries(run, GENRE_ENTRIES, entries).dropna()
    genres = run.replace(
        video.GENRES,
        assign_dense_ids(
            pairs.select("genre_name").distinct(), ["genre_name"], "genre_id"
        ),
    )
    content_genres = (
        skew_join(pairs, genres, "genre_name", spread_by="content_id")
        .select("content_id", "genre_id")
        .distinct()
    )
    run.replace(
        video.CONTENT_GENRES,
        assign_dense_ids(content_genres, content_genres.columns, "id"),
    )


def _load_cast(run: Run, titles: DataFrame) -> None:
    """Write the actors and their bridge table. An actor with several names gets the alphabetically first one."""
    entries = titles.select("content_id", inline("actors"))
    valid_entries = _validate_entries(run, CAST_ENTRIES, entries).filter(
        isnotnull("actor_id")
    )
    roles = valid_entries.select("content_id", "actor_id", "role_type").distinct()
    run.replace(video.CONTENT_ACTORS, assign_dense_ids(roles, roles.columns, "id"))
    run.replace(
        video.ACTORS,
        valid_entries.groupBy("actor_id").agg(F.min("actor_name").alias("actor_name")),
    )


def _validate_entries(run: Run, table: Table, entries: DataFrame) -> DataFrame:
    """Return entries within the column length limits and quarantine the rest, without rejecting their titles."""
    validated = with_first_failure(entries, table.rules)
    run.replace(
        quarantine_table(table),
        deduplicate_with_counts(validated.filter(isnotnull("reason"))),
    )
    return validated.filter(isnull("reason")).select(*table.columns)


def _load_viewings(run: Run, history: DataFrame) -> None:
    viewings = write_with_quarantine(
        run,
        SCORED_VIEWINGS,
        validate_and_deduplicate(history, SCORED_VIEWINGS.key, SCORED_VIEWINGS.rules),
    )
    ratings = viewings.filter(isnotnull("score"))
    run.replace(
        video.RATINGS,
        ratings.withColumnsRenamed(
            {"watch_id": "rating_id", "watch_date": "rated_date"}
        ),
    )


def video_dataset_load(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load titles and watch history into seven tables and return loaded and rejected row counts per table."""
    return load_video(
        Warehouse(spark, target),
        *read_tables(spark, source, feed.TITLES, feed.WATCH_HISTORY)
    )
