"""Connected components by local contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from tallyhouse.operators.lookup import skew_join
from tallyhouse.sources.scratch import materialize

# Once contraction leaves at most this many edges (8 MB), a single task processes the rest.
MAX_LOCAL_EDGES = 500_000


def connected_components(
    edges: DataFrame, max_local_edges: int = MAX_LOCAL_EDGES
) -> DataFrame:
    """Return ``node`` and ``component`` for every edge endpoint (``a`` and ``b``); a component id is one of its nodes.

    Each iteration relabels every node with its lowest-hashing neighbour, itself included. This shrinks any graph by a
    constant factor, and because it is an aggregation, a high-degree node's edges are combined before the shuffle.
    """
    edges = materialize(edges.select("a", "b"))
    mappings = []
    for seed in count():
        incident_edges = edges.select(explode(array("a", "b")).alias("node"), "a", "b")
        min_hash = least(*(xxhash64(endpoint, lit(seed)) for endpoint in "ab"))
        neighbour = when(xxhash64("a", lit(seed)) == min_hash, col("a")).otherwise(
            col("b")
        )
        mapping = materialize(
            incident_edges.groupBy("node").agg(
                min_by(neighbour, min_hash).alias("component")
            )
        )
        mappings.append(mapping)
        relabeled = _relabel_nodes(
            _relabel_nodes(edges, "a", mapping, "b", edges), "b", mapping, "a", edges
        ).filter("a != b")
        edges = materialize(
            relabeled.select(
                least("a", "b").alias("a"), greatest("a", "b").alias("b")
            ).distinct()
        )
        if edges.count() <= max_local_edges:
            break

    components = edges.groupBy().applyInArrow(
        _resolve_remaining_components, "node long, component long"
    )
    for mapping in reversed(mappings):
        components = _relabel_nodes(
            mapping, "component", materialize(components), "node", mapping
        )
    return materialize(components)


def local_connected_components(
    a: np.ndarray, b: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the lowest node connected to each of the nodes 0 to ``num_nodes - 1``, given in-memory edges."""
    roots = np.arange(num_nodes)
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        unmerged = roots[a] != roots[b]
        a, b = roots[a[unmerged]], roots[b[unmerged]]
    return roots


def _relabel_nodes(
    df: DataFrame, column: str, mapping: DataFrame, spread_by: str, origin: DataFrame
) -> DataFrame:
    joined = skew_join(
        df,
        mapping.toDF(column, "target"),
        column,
        "left",
        spread_by=spread_by,
        origin=origin,
    )
    return joined.withColumn(column, coalesce("target", column)).select(*df.columns)


def _resolve_remaining_components(edges: pa.Table) -> pa.Table:
    nodes, endpoints = np.unique(
        np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()]),
        return_inverse=True,
    )
    return pa.table(
        {
            "node": nodes,
            "component": nodes[
                local_connected_components(*endpoints.reshape(2, -1), len(nodes))
            ],
        }
    )
