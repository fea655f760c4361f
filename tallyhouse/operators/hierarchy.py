"""Traverse a hierarchy stored as a (node, parent) adjacency list, which may have missing parents and cycles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when

from tallyhouse.functions.columns import coalesce_zero
from tallyhouse.operators.lookup import skew_join
from tallyhouse.sources.scratch import materialize


def with_hierarchy_levels(
    df: DataFrame,
    tree: DataFrame,
    node_col: str,
    parent_col: str,
    levels: Sequence[str],
    attributes: Sequence[str] = (),
    how: str = "left",
    *,
    spread_by: str,
) -> DataFrame:
    """Enrich each row with a fixed number of hierarchy ``levels``, starting from its own node in ``node_col``.

    Each level adds the columns ``<level>_id`` and ``<level>_<attribute>``. A node that is not in the tree keeps
    its id, but its attributes and all levels above it are null; with ``how="inner"`` its rows are dropped.
    """
    enriched = df.withColumn(f"{levels[0]}_id", col(node_col))
    for level, parent_level in zip(levels, [*levels[1:], None]):
        level_cols = [
            col(attribute).alias(f"{level}_{attribute}") for attribute in attributes
        ]
        if parent_level:
            level_cols.append(col(parent_col).alias(f"{parent_level}_id"))
        if level_cols:
            nodes = tree.select(col(node_col).alias(f"{level}_id"), *level_cols)
            enriched = skew_join(
                enriched, nodes, f"{level}_id", how, spread_by=spread_by
            )
    return enriched.select(
        *df.columns,
        *(f"{level}_{name}" for level in levels for name in ("id", *attributes)),
    )


def get_ancestors(tree: DataFrame, node_col: str, parent_col: str) -> DataFrame:
    """Return one row per node and ancestor, including itself, with ``ancestor_id``, ``distance`` and ``is_root``.

    Traversal stops at a null or unknown parent, or before revisiting a node. Each iteration self-joins the known
    paths, doubling their maximum length, so a tree of depth d takes log d iterations.
    """
    paths = tree.select(
        col(node_col).alias("_start"),
        col(node_col).alias("ancestor_id"),
        col(parent_col).alias("_next"),
        lit(0).alias("distance"),
    )
    max_length = 1
    while True:
        frontier = paths.filter(
            (col("distance") == max_length - 1) & col("_next").isNotNull()
        )
        if frontier.isEmpty():
            break
        endpoints = frontier.select("_start", col("_next").alias("_via"))
        suffix_paths = paths.withColumnRenamed("_start", "_via").withColumn(
            "distance", col("distance") + max_length
        )
        extended_paths = skew_join(
            endpoints, suffix_paths, "_via", spread_by="_start"
        ).drop("_via")
        grouped_paths = paths.unionByName(extended_paths).groupBy(
            "_start", "ancestor_id", "_next"
        )
        paths = materialize(grouped_paths.agg(F.min("distance").alias("distance")))
        max_length *= 2
    return paths.select(
        col("_start").alias(node_col),
        "ancestor_id",
        "distance",
        isnull("_next").alias("is_root"),
    )


def subtree_totals(
    tree: DataFrame,
    node_col: str,
    parent_col: str,
    node_measures: DataFrame,
    measures: Sequence[str],
) -> DataFrame:
    """Return every node of the tree with ``measures`` summed over itself and all its descendants.

    ``node_measures`` must have at most one row per node; its values are also returned as ``own_<measure>``.
    """
    contributions = get_ancestors(tree, node_col, parent_col).join(
        node_measures, node_col
    )
    totals = contributions.groupBy(col("ancestor_id").alias(node_col)).agg(
        *(F.sum(name).alias(name) for name in measures),
        *(
            F.sum(when(col("distance") == 0, col(name))).alias(f"own_{name}")
            for name in measures
        ),
    )
    return tree.join(totals, node_col, "left").withColumns(
        {name: coalesce_zero(name) for name in totals.columns[1:]}
    )
