"""Near-duplicate detection with SimHash (Charikar, 2002), matched through Golay-code fuzzy keys.

Each text is read once and reduced to an 8-byte fingerprint. Fingerprints are deduplicated before comparison, so a group
of exact duplicates costs the same as one document.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, struct, xxhash64

from tallyhouse.llm.batches import Columns, map_texts, limit_arrow_batch_size
from tallyhouse.llm.components import connected_components
from tallyhouse.llm.golay import MAX_DISTANCE
from tallyhouse.llm.hamming import MAX_BUCKET_MEMBERS, find_spanning_edges
from tallyhouse.llm.rows import deduplicate_by_key, pack_row
from tallyhouse.operators.lookup import skew_join, salt_for_duplicates
from tallyhouse.sources.scratch import materialize, materialize_steps

SHINGLE_WORDS = 3
HASH_SEED = 42


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a text's SimHash: the bits set in over half of its shingles' XXH64 hashes, after ASCII lowercasing.

    A text shorter than ``shingle_words`` words forms a single shingle, and a text with no words has fingerprint zero.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "little"
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_members: int = MAX_BUCKET_MEMBERS,
) -> DataFrame:
    """Return doc_id, ``fingerprint`` (as a signed long) and ``component_id`` for every row; other columns are ignored.

    Fingerprints within Hamming distance ``max_distance`` are linked, and a component's id is its smallest doc_id. Null
    and empty texts have fingerprint zero. All shingles contribute regardless of text length, and a tied bit is 0.
    Duplicate rows are preserved, and empty input gives an empty result. Rows with a null id are linked like any other,
    and a component containing only such rows has a null id.
    """
    groups = _cluster_fingerprints(
        documents, shingle_words, max_distance, bucket_members
    )
    return groups.select(
        "doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest doc_id in each ``find_near_duplicate_groups`` group, with all its columns.

    Identical rows are deduplicated, and a row with a null id is kept only if its group has no non-null id.
    """
    groups = _cluster_fingerprints(
        documents, shingle_words, max_distance, MAX_BUCKET_MEMBERS
    )
    representatives = groups.select(
        struct("first.doc_id", "first.digest").alias("identity")
    ).distinct()
    unique_rows = deduplicate_by_key(
        documents.select(_row_identity(), pack_row()), "identity"
    )
    # Avoid a semi join: Spark would push it below the deduplication, where a heavily duplicated row would cause skew.
    return unique_rows.join(representatives, "identity").select("row.*")


def _row_identity() -> Column:
    return (
        struct("doc_id", xxhash64("text"))
        .cast("struct<doc_id: long, digest: long>")
        .alias("identity")
    )


def _cluster_fingerprints(
    documents: DataFrame, shingle_words: int, max_distance: int, bucket_members: int
) -> DataFrame:
    """Return each row's doc_id and fingerprint, with the identity of its component's representative row as ``first``."""
    if shingle_words < 1 or not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"a shingle needs a word, and the distance must be from 0 to {MAX_DISTANCE}"
        )

    def compute_fingerprints(texts: pa.Array) -> Columns:
        values = (
            fingerprint(text, shingle_words)
            for text in texts.cast(pa.binary()).to_pylist()
        )
        return [np.fromiter(values, np.uint64).view(np.int64)]

    def build_clusters() -> DataFrame:
        fingerprinted = map_texts(
            documents, _row_identity(), compute_fingerprints, "fingerprint long"
        )
        fingerprinted = materialize(fingerprinted.select("identity.*", "fingerprint"))
        min_identity = F.min(struct(isnull("doc_id"), "doc_id", "digest")).alias(
            "first"
        )
        unique_fingerprints = materialize(
            fingerprinted.groupBy("fingerprint").agg(min_identity)
        )
        edges = find_spanning_edges(
            unique_fingerprints.select(col("fingerprint").alias("node")),
            max_distance,
            bucket_members,
        )
        components = connected_components(edges).toDF("fingerprint", "component")

        representatives = (
            components.join(unique_fingerprints, "fingerprint")
            .groupBy("component")
            .agg(F.min("first").alias("joint_first"))
        )
        joined = skew_join(
            components, representatives, "component", spread_by="fingerprint"
        )
        resolved = unique_fingerprints.join(joined, "fingerprint", "left")
        resolved = resolved.select(
            "fingerprint", coalesce("joint_first", "first").alias("first")
        )
        return skew_join(
            fingerprinted.drop("digest"),
            resolved,
            "fingerprint",
            spread_by=salt_for_duplicates("doc_id"),
        )

    with limit_arrow_batch_size(documents.sparkSession):
        return materialize_steps(build_clusters, documents.sparkSession)
