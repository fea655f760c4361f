"""Exact top-k inner product search, using a dual-tree algorithm whose upper levels are distributed by Spark.

Queries and data are indexed together: each vector is assigned to the block of the nearest shared centre, and oversized
blocks are split recursively around new centres. Each query first searches its own block to get a lower bound on its
k-th score. (Query block, data block) pairs are then pruned level by level: a pair is kept only if the upper bound from
its two covering radii reaches the queries' smallest lower bound. Within a task, cover trees prune in the same way.

Pruning effectiveness depends on the data. Uniformly distributed high-dimensional vectors allow no pruning, in which
case every query block is compared with every data block.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    ceil,
    coalesce,
    col,
    concat,
    count_if,
    desc,
    element_at,
    explode,
    floor,
    forall,
    isnotnull,
    least,
    lit,
    min_by,
    pmod,
    raise_error,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from tallyhouse.llm.arrays import group_indices, concat_ranges
from tallyhouse.llm.cover_tree import (
    MAX_SCORE,
    NO_LOWER_BOUND,
    DualTreeSearch,
    euclidean_distances,
    inner_product_upper_bounds,
    net,
)
from tallyhouse.operators.lookup import skew_join
from tallyhouse.sources.scratch import materialize, materialize_steps

# Each task holds about this many queries and this many data vectors.
ROWS_PER_BLOCK = 8192

# Limits on top-level blocks, children per block, and tree depth. A block that is still oversized, such as one made of
# identical vectors, is hash-partitioned across several tasks by id.
MAX_CELLS = 512
MAX_PARTS = 512
MAX_LEVELS = 4

# Centres are selected from a sample, which only affects performance. Every row is still indexed.
SAMPLE_ROWS_PER_CENTRE = 32

# Each task prunes the pairs formed by this many query blocks and this many data blocks.
BLOCKS_PER_TILE = 1024

ROOT = 0
INDEXED_SCHEMA = "vec_id long, vector array<long>, is_query boolean, path array<long>, part long, distance double"


def quantise(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """Return vec_id and the integer ``vector`` floor(scale * x) for each ``embedding``; other columns are ignored.

    Drops rows with a null id, a null vector, or a null or non-finite component. A component that overflows 64 bits
    raises an error, since products with it would overflow too.
    """

    def quantise_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return when(F.abs(scaled) < 2.0**63, floor(scaled)).otherwise(
            _raise_overflow("a component")
        )

    is_finite = forall("embedding", lambda x: F.abs(x.cast("double")) < math.inf)
    valid_embeddings = embeddings.filter(isnotnull("vec_id") & is_finite)
    return valid_embeddings.select(
        col("vec_id").cast("long"),
        transform("embedding", quantise_component).alias("vector"),
    )


def top_k(
    queries: DataFrame, vectors: DataFrame, k: int, block_rows: int = ROWS_PER_BLOCK
) -> DataFrame:
    """Return query_id, rank (from 1), vec_id and score for up to ``k`` highest inner products per query.

    Both inputs must be in the format returned by ``quantise``. Ties go to the smaller vec_id, and a query never matches
    its own id. Duplicate ids are resolved by keeping the greatest vector. Shorter vectors are zero-padded. Vectors of
    any length are ranked exactly, and an error is raised only if a returned score overflows 64 bits. If either input is
    empty, so is the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    combined = _deduplicate_vectors(queries, is_query=True).union(
        _deduplicate_vectors(vectors, is_query=False)
    )
    return materialize_steps(
        lambda: _search_top_k(materialize(combined), k, block_rows),
        vectors.sparkSession,
    )


def _search_top_k(combined: DataFrame, k: int, block_rows: int) -> DataFrame:
    indexed, levels = _build_index(combined, block_rows)
    queries = indexed.filter("is_query").select(
        "vec_id", "vector", "path", _leaf_block()
    )
    data_vectors = indexed.filter(~col("is_query")).select(
        "vec_id", "vector", _leaf_block().alias("target")
    )

    def search_tile(query_table: pa.Table, data_table: pa.Table) -> pa.Table:
        query_matrix, data_matrix = _to_padded_matrices(query_table, data_table)
        query_ids = query_table["vec_id"].to_numpy()
        lower_bounds = query_table["floor"].to_numpy()
        data_ids = data_table["vec_id"].to_numpy()
        matches = DualTreeSearch(
            query_ids, query_matrix, lower_bounds, data_ids, data_matrix, k
        ).run()
        return pa.table(list(matches), names=["query_id", "vec_id", "score"])

    def search_routes(routes: DataFrame, query_vectors: DataFrame) -> DataFrame:
        schema = "query_id long, vec_id long, score long"
        return _map_tiles(
            query_vectors.drop("path"),
            routes,
            data_vectors,
            (block_rows, block_rows),
            search_tile,
            schema,
        )

    local_matches = materialize(
        _rank_top_k(
            search_routes(
                _build_self_routes(levels[-1]),
                queries.withColumn("floor", lit(NO_LOWER_BOUND)),
            ),
            k,
        )
    )
    if levels[-1].count() == 1:
        return _check_score_overflow(local_matches)
    lower_bounds = local_matches.filter(col("rank") == k).select(
        col("query_id").alias("vec_id"), col("score").alias("floor")
    )
    bounded_queries = queries.join(lower_bounds, "vec_id", "left").withColumn(
        "floor", coalesce("floor", lit(NO_LOWER_BOUND))
    )
    bounded_queries = materialize(bounded_queries)
    cross_block_matches = search_routes(
        _routes(levels, bounded_queries).filter("block != target"), bounded_queries
    )
    return _check_score_overflow(
        _rank_top_k(local_matches.drop("rank").union(cross_block_matches), k)
    )


def _check_score_overflow(matches: DataFrame) -> DataFrame:
    return matches.withColumn(
        "score",
        when(F.abs("score") < MAX_SCORE, col("score")).otherwise(
            _raise_overflow("a score")
        ),
    )


def _build_index(
    combined: DataFrame, block_rows: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return every row with its root-to-leaf ``path`` of blocks, and the bounding balls of each level."""
    broadcast_centres = combined.sparkSession.sparkContext.broadcast(
        _select_root_centres(combined.filter(~col("is_query")), block_rows)
    )
    with_root_path = combined.withColumn("path", array(lit(ROOT).cast("long")))
    assigned = with_root_path.mapInArrow(
        lambda batches: (
            _assign_nearest_centre(batch, broadcast_centres.value) for batch in batches
        ),
        INDEXED_SCHEMA,
    )
    levels = []
    while True:
        indexed = materialize(
            assigned.withColumn(
                "path", array_append("path", xxhash64(_leaf_block(), "part"))
            )
        )
        levels.append(materialize(_compute_bounding_balls(indexed)))
        large_blocks = levels[-1].filter(
            (col("rows") > 2 * block_rows) & (col("radius") > 0)
        )
        if len(levels) == MAX_LEVELS or large_blocks.isEmpty():
            return indexed, levels
        assigned = _split_large_blocks(
            indexed.select("*", _leaf_block()),
            large_blocks.select("block", "rows"),
            block_rows,
        )


def _select_root_centres(vectors: DataFrame, block_rows: int) -> pa.Table:
    num_rows = max(vectors.count(), 1)
    num_cells = min(MAX_CELLS, math.ceil(num_rows / block_rows))
    sample = vectors.filter(
        pmod(xxhash64("vec_id"), num_rows) < num_cells * SAMPLE_ROWS_PER_CENTRE
    ).toArrow()
    return (
        _select_distant_centres(sample, num_cells)
        if len(sample)
        else pa.table({"vector": [[0]]})
    )


def _split_large_blocks(
    indexed: DataFrame, large_blocks: DataFrame, block_rows: int
) -> DataFrame:
    """Assign a new ``part`` and ``distance`` to the rows of each large block. Other blocks remain a single part."""

    def select_block_centres(sample: pa.Table) -> pa.Table:
        return _select_distant_centres(sample, sample["parts"][0].as_py()).select(
            ["block", "vec_id", "vector"]
        )

    part_counts = large_blocks.withColumn(
        "parts", least(ceil(col("rows") / block_rows), lit(MAX_PARTS))
    )
    is_sampled = (
        pmod(xxhash64("vec_id", "block"), "rows")
        < col("parts") * SAMPLE_ROWS_PER_CENTRE
    )
    sample = skew_join(
        indexed.filter(~col("is_query")), part_counts, "block", spread_by="vec_id"
    ).filter(is_sampled)
    centres = sample.groupBy("block").applyInArrow(
        select_block_centres, "block long, vec_id long, vector array<long>"
    )
    centres = materialize(centres)

    target_centres = centres.withColumnRenamed("block", "target")
    sizes = (block_rows, MAX_PARTS)
    reassigned = _map_tiles(
        indexed,
        _build_self_routes(centres).distinct(),
        target_centres,
        sizes,
        _assign_nearest_centre,
        INDEXED_SCHEMA,
    )
    return reassigned.union(
        skew_join(indexed, centres, "block", "left_anti", spread_by="vec_id")[
            reassigned.columns
        ]
    )


def _compute_bounding_balls(indexed: DataFrame) -> DataFrame:
    """Return each block's ``parent``, its most central ``vector``, and the data and query radii around that vector."""
    is_data = ~col("is_query")
    centre_offset = F.min("distance")
    return indexed.groupBy(element_at("path", -2).alias("parent"), _leaf_block()).agg(
        min_by("vector", "distance").alias("vector"),
        count_if(is_data).alias("rows"),
        (F.max(when(is_data, col("distance"))) + centre_offset).alias("radius"),
        (F.max(when(~is_data, col("distance"))) + centre_offset).alias("query_radius"),
    )


def _routes(levels: list[DataFrame], queries: DataFrame) -> DataFrame:
    """Return the pairs of query ``block`` and ``target`` data block that remain after pruning at every level."""
    lower_bounds = (
        queries.withColumn("block", explode("path"))
        .groupBy("block")
        .agg(F.min("floor").alias("floor"))
    )
    routes = _build_self_routes(
        queries.sparkSession.range(ROOT, ROOT + 1).toDF("block")
    )
    for balls in levels:
        query_balls = (
            balls.join(lower_bounds, "block")
            .withColumnRenamed("block", "vec_id")
            .withColumnRenamed("parent", "block")
        )
        data_balls = balls.filter(col("rows") > 0).withColumnsRenamed(
            {"block": "vec_id", "parent": "target"}
        )
        sizes = BLOCKS_PER_TILE, BLOCKS_PER_TILE
        routes = materialize(
            _map_tiles(
                query_balls,
                routes,
                data_balls,
                sizes,
                _surviving,
                "block long, target long",
            )
        )
    return routes


def _surviving(groups: pa.Table, balls: pa.Table) -> pa.Table:
    query_centres, data_centres = (
        matrix.astype(np.float64) for matrix in _to_padded_matrices(groups, balls)
    )
    query_balls = zip(
        query_centres, groups["query_radius"].to_numpy(), groups["floor"].to_numpy()
    )
    data_radii = balls["radius"].to_numpy()
    rows, columns = np.nonzero(
        [
            inner_product_upper_bounds(centre, radius, data_centres, data_radii)
            >= lower_bound
            for centre, radius, lower_bound in query_balls
        ]
    )
    return pa.table(
        {"block": groups["vec_id"].take(rows), "target": balls["vec_id"].take(columns)}
    )


def _map_tiles(
    source_df: DataFrame,
    routes: DataFrame,
    target_df: DataFrame,
    sizes: tuple[int, int],
    tile_func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``tile_func`` to tiles of about ``sizes`` rows, covering every (block, target) pair in ``routes``."""
    counts_by_target = routes.join(source_df.groupBy("block").count(), "block").groupBy(
        "target"
    )
    heights = counts_by_target.agg(ceil(F.sum("count") / sizes[0]).alias("height"))
    widths = target_df.groupBy("target").agg(
        ceil(F.count("*") / sizes[1]).alias("width")
    )
    grids = materialize(heights.join(widths, "target"))

    def hash_bucket(dimension: str) -> Column:
        return pmod(xxhash64("vec_id"), dimension)

    def explode_buckets(dimension: str) -> Column:
        return explode(sequence(lit(0), col(dimension) - 1))

    def process_tile(left: pa.Table, right: pa.Table) -> pa.Table:
        return tile_func(left, right) if len(left) and len(right) else pa.table({})

    source_tiles = skew_join(
        source_df, routes.join(grids, "target"), "block", spread_by="vec_id"
    )
    source_tiles = source_tiles.select(
        "target",
        hash_bucket("height").alias("row"),
        explode_buckets("width").alias("column"),
        *source_df.columns,
    )
    target_tiles = skew_join(target_df, grids, "target", spread_by="vec_id")
    target_tiles = target_tiles.select(
        explode_buckets("height").alias("row"),
        hash_bucket("width").alias("column"),
        *target_df.columns,
    )
    # Both sides may derive from the same DataFrame, so re-alias their columns to avoid ambiguous references.
    left, right = (
        side.toDF(*side.columns).groupBy("target", "row", "column")
        for side in (source_tiles, target_tiles)
    )
    return left.cogroup(right).applyInArrow(process_tile, schema)


def _select_distant_centres(sample: pa.Table, count: int) -> pa.Table:
    (points,) = _to_padded_matrices(sample := sample.sort_by("vec_id"))
    return sample.take(net(points.astype(np.float64), 0, count)[0])


def _assign_nearest_centre(
    rows: pa.Table | pa.RecordBatch, centres: pa.Table
) -> pa.Table | pa.RecordBatch:
    points, centre_points = (
        matrix.astype(np.float64) for matrix in _to_padded_matrices(rows, centres)
    )
    nearest = (
        euclidean_distances(centre_points, 0) ** 2 - 2 * points @ centre_points.T
    ).argmin(axis=1)
    rows = rows.select(["vec_id", "vector", "is_query", "path"]).append_column(
        "part", pa.array(nearest)
    )
    return rows.append_column(
        "distance", pa.array(euclidean_distances(points, centre_points[nearest]))
    )


def _deduplicate_vectors(vectors: DataFrame, is_query: bool) -> DataFrame:
    deduplicated = (
        vectors.select("vec_id", "vector")
        .dropna()
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
    )
    return deduplicated.withColumn("is_query", lit(is_query))


def _leaf_block() -> Column:
    return element_at("path", -1).alias("block")


def _build_self_routes(blocks: DataFrame) -> DataFrame:
    return blocks.select("block", col("block").alias("target"))


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _raise_overflow(description: str) -> Column:
    return raise_error(
        concat(lit(f"{description} does not fit 64 bits, at vec_id "), "vec_id")
    )


def _to_padded_matrices(*tables: pa.Table | pa.RecordBatch) -> list[np.ndarray]:
    """Convert each table's ``vector`` column to a matrix, zero-padding all matrices to the same width."""
    lengths_per_table = [
        pc.list_value_length(table["vector"]).to_numpy() for table in tables
    ]
    matrices = [
        np.zeros(
            (len(lengths), max(other.max(initial=0) for other in lengths_per_table)),
            np.int64,
        )
        for lengths in lengths_per_table
    ]
    for table, lengths, matrix in zip(tables, lengths_per_table, matrices):
        matrix[group_indices(lengths), concat_ranges(0, lengths)] = pc.list_flatten(
            table["vector"]
        ).to_numpy()
    return matrices
