"""Pack documents into training sequences using best-fit vector bin packing (Panigrahy et al., 2011).

``tokenize_and_split`` tokenizes documents into pieces, ``pack_pieces`` assigns each piece a sequence and offset, and
``assemble_sequences`` concatenates their token ids.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
)

from tallyhouse.llm.arrays import group_offsets, group_indices, concat_ranges
from tallyhouse.llm.batches import slice_batches
from tallyhouse.llm.rows import text_or_empty, pack_row
from tallyhouse.llm.tokens import TOKEN, Encoder, read_vocabulary
from tallyhouse.sources.scratch import materialize

SEQUENCE_TOKENS = 2048

# Pieces are packed in random pools of about this size. Packing each independently wastes less than one sequence per pool.
PIECES_PER_POOL = 10_000


@dataclass(frozen=True)
class SequenceCapacity:
    """Per-sequence capacity limits, and the heuristic for choosing among the sequences that can fit a piece.

    Attention is computed within each document, in tiles of ``tile`` by ``tile`` tokens. ``attention_share`` limits
    a sequence's tiles to that fraction of what one full-length document needs.

    ``weights`` apply to tokens, documents and attention, each normalized by its capacity. The "norm" rule picks the
    sequence with the smallest weighted squared residual capacity; "dot" picks the one whose residual capacity has the
    smallest weighted dot product with the piece's demand.
    """

    tokens: int = SEQUENCE_TOKENS
    documents: int = 256
    attention_share: float = 1.0
    tile: int = 16
    weights: tuple[float, float, float] = (1.0, 0.05, 0.05)
    rule: Literal["norm", "dot"] = "norm"

    def __post_init__(self) -> None:
        if min(
            self.tokens, self.documents, self.attention_share, self.tile
        ) <= 0 or self.rule not in ("norm", "dot"):
            raise ValueError(
                "capacities must be positive, and the rule 'norm' or 'dot'"
            )

    def attention_cost(self, lengths: np.ndarray | int) -> np.ndarray | int:
        """Count the tiles on and below the diagonal of a piece's attention matrix."""
        tiles_per_side = -(-lengths // self.tile)
        return tiles_per_side * (tiles_per_side + 1) // 2

    def limits(self) -> np.ndarray:
        return np.array(
            [
                self.tokens,
                self.documents,
                self.attention_share * self.attention_cost(self.tokens),
            ]
        )


def tokenize_and_split(
    documents: DataFrame,
    max_tokens: int = SEQUENCE_TOKENS,
    *,
    vocabulary_path: str | None = None,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split into pieces of ``max_tokens``; only the first may be shorter.

    Returns doc_id, piece (zero-based), start (token offset in the document), length and token_ids (little-endian
    uint32). A null or empty text gives one piece containing ``end_id``. Duplicate rows and rows with a null id are
    processed too; other columns are ignored. Executors do not need access to ``vocabulary_path``.
    """
    broadcast_vocabulary = documents.sparkSession.sparkContext.broadcast(
        read_vocabulary(vocabulary_path)
    )

    def tokenize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in slice_batches(batches):
            encoder = encoder or Encoder(broadcast_vocabulary.value)
            token_ids, token_counts = encoder.encode(batch["text"])
            yield _pieces(
                batch["doc_id"],
                np.insert(token_ids, np.cumsum(token_counts), end_id),
                token_counts + 1,
                max_tokens,
            )

    texts_df = documents.select(col("doc_id").cast("long"), text_or_empty())
    return texts_df.mapInArrow(
        tokenize_partition,
        "doc_id long, piece int, start long, length long, token_ids binary",
    )


def pack_pieces(
    pieces_df: DataFrame,
    capacity: SequenceCapacity = SequenceCapacity(),
    pool_pieces: int = PIECES_PER_POOL,
) -> DataFrame:
    """Assign a ``sequence_id`` and a contiguous ``offset`` within it to rows that have doc_id, piece and length.

    Every row, including duplicates, is assigned exactly once. Other columns are preserved, and existing columns with
    those two names are overwritten. Ties in length are broken by id. A piece that exceeds a capacity by itself gets
    its own sequence, and a null length counts as zero tokens. Empty input gives empty output.
    """
    rows_df = pieces_df.drop("sequence_id", "offset").select(
        "doc_id",
        "piece",
        coalesce("length", lit(0)).cast("long").alias("length"),
        pack_row(),
    )
    # The materialized row id spreads duplicate rows across pools and keeps pool assignment stable on task retries.
    rows_df = materialize(rows_df.withColumn("number", monotonically_increasing_id()))
    num_pools = max(1, math.ceil(rows_df.count() / pool_pieces))

    def pack_pool(pool: pa.Table) -> pa.Table:
        tiebreakers = [(name, "ascending") for name in ("doc_id", "piece", "number")]
        pool = pool.sort_by([("length", "descending"), *tiebreakers])
        sequence_indices, offsets = pack_best_fit(pool["length"].to_numpy(), capacity)
        sequence_ids = sequence_indices * num_pools + pool["pool"].to_numpy()
        return pa.table(
            {"number": pool["number"], "sequence_id": sequence_ids, "offset": offsets}
        )

    num_partitions = min(
        num_pools, int(pieces_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    # Each pool is loaded fully into memory, so drop the token ids here and join them back after packing.
    pooled_df = (
        rows_df.drop("row")
        .withColumn("pool", pmod(F.hash("number"), lit(num_pools)))
        .repartitionById(num_partitions, "pool")
    )
    assignments_df = pooled_df.groupBy("pool").applyInArrow(
        pack_pool, "number long, sequence_id long, offset long"
    )
    return rows_df.join(assignments_df, "number").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its token_ids, and its pieces' doc_ids and lengths for the attention mask."""
    sorted_pieces = array_sort(
        collect_list(struct("offset", "doc_id", "length", "token_ids"))
    )
    token_ids = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    sequences_df = packed_df.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences_df.select(
        "sequence_id",
        token_ids.alias("token_ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
    )


def pack_best_fit(
    lengths: np.ndarray, capacity: SequenceCapacity
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces by best fit in the given order and return each piece's sequence index and offset."""
    limits = capacity.limits()
    weights = np.array(capacity.weights) / limits**2
    demands = np.stack(
        [lengths, np.ones_like(lengths), capacity.attention_cost(lengths)], axis=1
    )
    free_capacity = np.repeat(limits[:, None], len(lengths), axis=1)
    sequence_indices = np.zeros_like(lengths)
    offsets = np.zeros_like(lengths)
    num_sequences = 0
    for piece_index, demand in enumerate(demands):
        candidates = np.flatnonzero(free_capacity[0, :num_sequences] >= demand[0])
        residual = free_capacity.take(candidates, axis=1) - demand[:, None]
        costs = (
            weights @ residual**2
            if capacity.rule == "norm"
            else (weights * demand) @ residual
        )
        feasible = np.flatnonzero((residual >= 0).all(axis=0))
        best_index = (
            candidates[feasible[costs[feasible].argmin()]]
            if len(feasible)
            else num_sequences
        )
        sequence_indices[piece_index], offsets[piece_index] = (
            best_index,
            capacity.tokens - free_capacity[0, best_index],
        )
        free_capacity[:, best_index] -= demand
        num_sequences = max(num_sequences, best_index + 1)
    return sequence_indices, offsets


def _pieces(
    doc_ids: pa.Array,
    flat_token_ids: np.ndarray,
    token_counts: np.ndarray,
    max_tokens: int,
) -> pa.RecordBatch:
    piece_counts = -(-token_counts // max_tokens)
    doc_indices = group_indices(piece_counts)
    piece_indices = concat_ranges(0, piece_counts)
    ends = (
        token_counts[doc_indices]
        - (piece_counts[doc_indices] - 1 - piece_indices) * max_tokens
    )
    lengths = np.minimum(ends, max_tokens)
    byte_offsets = (group_offsets(lengths) * TOKEN.itemsize).astype(np.int32)
    token_ids = pa.Array.from_buffers(
        pa.binary(),
        len(lengths),
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(flat_token_ids)],
    )
    columns = [
        doc_ids.take(doc_indices),
        piece_indices.astype(np.int32),
        ends - lengths,
        lengths,
        token_ids,
    ]
    return pa.record_batch(
        columns, names=["doc_id", "piece", "start", "length", "token_ids"]
    )
