"""Passage-level deduplication across documents, using MinHash LSH on paragraphs.

A paragraph is a long line, or consecutive short lines merged up to a bounded size. Paragraphs whose band keys collide
are compared by the exact Jaccard similarity of their shingles, and near-duplicates are clustered into components. Only
the earliest document in a component keeps its paragraphs intact. Later documents keep only the content they add.

Paragraph matching misses passages that are embedded in a paragraph or that cross a paragraph boundary. To catch these,
every sliding window of ``min_words`` words also gets a single-row band: its minimum shingle hash, which adjacent
windows usually share. Colliding windows are compared in full and removed if they occur in an earlier document.

The corpus is first reduced to band keys. Exact duplicates are resolved by digest, and only documents that share a key
with a different text are compared. Shingles, windows and digests are 64-bit hashes of their words.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    make_valid_utf8,
    row_number,
    struct,
)
from pyspark.sql.types import StructType

from tallyhouse.llm.arrays import (
    to_list_array,
    group_offsets,
    distinct,
    group_indices,
    concat_ranges,
    rolling_hashes,
    rolling_min,
)
from tallyhouse.llm.batches import Columns, map_slices, limit_arrow_batch_size
from tallyhouse.llm.buckets import MAX_TILE_MEMBERS, cluster_collisions
from tallyhouse.llm.minhash import find_similar_sets, tune_banding
from tallyhouse.llm.paragraphs import find_paragraph_spans
from tallyhouse.llm.rows import join_with_bloom_filter
from tallyhouse.llm.words import Words
from tallyhouse.operators.lookup import skew_join, salt_for_duplicates
from tallyhouse.operators.merge import union_all
from tallyhouse.sources.scratch import materialize, materialize_steps

TRIMMED_SCHEMA = "text string, removed_words long, removed_spans array<struct<start: long, end: long>>"
PARAGRAPH_SCHEMA = "struct<node: long, buckets: array<long>, payload: array<long>>"
COLLISION_SCHEMA = (
    f"doc_id long, windows array<long>, paragraphs array<{PARAGRAPH_SCHEMA}>"
)


@dataclass(frozen=True)
class PassageDedupConfig:
    """Thresholds for passage deduplication. Words are compared after ASCII lowercasing.

    Passages shorter than ``min_words`` are never removed. Paragraphs are near-duplicates if the Jaccard similarity of
    their ``shingle_words``-word shingles is at least ``similarity``; the bands are tuned so that a pair at that
    threshold collides with probability ``recall``. A near-duplicate paragraph is removed along with any minor edits,
    but runs of at least ``new_words`` new words are preserved.
    """

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    recall: float = 0.999
    new_words: int = 8
    tile_members: int = MAX_TILE_MEMBERS

    def __post_init__(self) -> None:
        if not (
            1 <= self.shingle_words <= self.min_words
            and 0 < self.similarity <= 1
            and 0 < self.recall < 1
        ):
            raise ValueError(
                "a passage must hold a shingle, and similarity and recall must be shares"
            )


class Passages:
    """The texts, paragraphs and windows of at least ``min_words`` words in a batch. Starts are batch-wide word offsets."""

    def __init__(self, texts: pa.Array, repeats: PassageDedupConfig) -> None:
        self.repeats = repeats
        self.words = Words(pc.ascii_lower(texts))
        self.hashes, self.owners = self.words.hashes(), group_indices(self.words.counts)
        self.paragraph_starts, self.paragraph_sizes = find_paragraph_spans(
            self.words, self.hashes, repeats.min_words
        )
        is_long = self.words.counts >= repeats.min_words
        self.whole_starts, self.whole_sizes = (
            group_offsets(self.words.counts)[:-1][is_long],
            self.words.counts[is_long],
        )
        self.window_starts = concat_ranges(
            self.whole_starts, self.whole_sizes - repeats.min_words + 1
        )

    def paragraph_shingles(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the shingle hashes of all paragraphs and the shingle count per paragraph."""
        counts = self.paragraph_sizes - self.repeats.shingle_words + 1
        return (
            rolling_hashes(self.hashes, self.repeats.shingle_words)[
                concat_ranges(self.paragraph_starts, counts)
            ],
            counts,
        )

    def paragraph_keys(self) -> np.ndarray:
        banding = tune_banding(self.repeats.similarity, self.repeats.recall)
        return banding.keys(*self.paragraph_shingles()).view(np.int64)

    def paragraph_digests(self) -> np.ndarray:
        return self._digests(self.paragraph_starts, self.paragraph_sizes, seed=0)

    def whole_digests(self) -> np.ndarray:
        return self._digests(self.whole_starts, self.whole_sizes, seed=1)

    def window_keys(self) -> np.ndarray:
        # Shingles spanning two thirds of a window rarely match by chance, yet most adjacent windows still share a key.
        shingle_size = max(1, self.repeats.min_words * 2 // 3)
        min_hashes = rolling_min(
            rolling_hashes(self.hashes, shingle_size),
            self.repeats.min_words - shingle_size + 1,
        )
        return min_hashes[self.window_starts].view(np.int64)

    def window_digests(self) -> np.ndarray:
        return rolling_hashes(self.hashes, self.repeats.min_words)[
            self.window_starts
        ].view(np.int64)

    def repeated_words(self, digests: pa.ListArray) -> np.ndarray:
        """Return a mask of words to remove, given each text's duplicate digests and bitwise-inverted new shingles."""
        # Offset each digest by its text's index so that it only matches within that text.
        scoped_digests = pa.array(
            digests.flatten().to_numpy()
            + group_indices(digests.value_lengths().to_numpy())
        )

        def is_flagged(starts: np.ndarray, span_digests: np.ndarray) -> np.ndarray:
            return pc.is_in(
                span_digests + self.owners[starts], scoped_digests
            ).to_numpy(zero_copy_only=False)

        is_near_duplicate = is_flagged(self.paragraph_starts, self.paragraph_digests())
        shingle_size = self.repeats.shingle_words
        starts = self.paragraph_starts[is_near_duplicate]
        sizes = self.paragraph_sizes[is_near_duplicate]
        shingle_starts = concat_ranges(starts, sizes - shingle_size + 1)
        is_new = is_flagged(
            shingle_starts,
            ~rolling_hashes(self.hashes, shingle_size)[shingle_starts].view(np.int64),
        )
        remove_mask = self._covered(shingle_starts[~is_new], shingle_size)
        new_word_indices = np.flatnonzero(self._covered(starts, sizes) & ~remove_mask)
        run_ids = np.cumsum(
            np.diff(new_word_indices + self.owners[new_word_indices], prepend=0) > 1
        )
        remove_mask[new_word_indices] = (
            np.bincount(run_ids)[run_ids] < self.repeats.new_words
        )

        is_exact_duplicate = is_flagged(self.whole_starts, self.whole_digests())
        remove_mask |= self._covered(
            self.whole_starts[is_exact_duplicate], self.whole_sizes[is_exact_duplicate]
        )
        duplicate_window_starts = self.window_starts[
            is_flagged(self.window_starts, self.window_digests())
        ]
        return remove_mask | self._covered(
            duplicate_window_starts, self.repeats.min_words
        )

    def _covered(self, starts: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        num_offsets = len(self.owners) + 1
        return (
            np.cumsum(
                np.bincount(starts, minlength=num_offsets)
                - np.bincount(starts + sizes, minlength=num_offsets)
            )[:-1]
            > 0
        )

    def _digests(self, starts: np.ndarray, sizes: np.ndarray, seed: int) -> np.ndarray:
        digests = (
            xxhash.xxh3_64_intdigest(self.hashes[start : start + size], seed)
            for start, size in zip(starts, sizes)
        )
        return np.fromiter(digests, np.uint64).view(np.int64)


def trim_repeated_passages(
    documents: DataFrame, repeats: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Remove duplicate passages and return doc_id, the remaining text, removed_words and removed_spans for each row.

    Spans are code point offsets into the original text. The document with the smallest doc_id keeps every occurrence
    of a passage: a document is never deduplicated against itself, and duplicate rows get the same result. Texts are
    never truncated. Null and empty texts pass through unchanged, as do rows with a null id, which are excluded from
    matching. Empty input gives empty output, and other columns are ignored.
    """
    return _trim_documents(documents.select("doc_id", "text"), repeats).drop("row")


def drop_repeated_passages(
    documents: DataFrame, repeats: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Trim text as in ``trim_repeated_passages``, preserving all columns and dropping rows that lose every word."""
    remaining = _trim_documents(documents, repeats).filter(
        (col("text") != "") | (col("removed_words") == 0)
    )
    return remaining.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def _trim_documents(documents: DataFrame, repeats: PassageDedupConfig) -> DataFrame:
    row_without_text = (
        struct("*").withField("text", lit(None).cast("string")).alias("row")
    )
    rows = documents.select(
        col("doc_id").cast("long"),
        row_without_text,
        make_valid_utf8("text").alias("text"),
    )
    texts = rows.select("doc_id", "text").dropna()
    with limit_arrow_batch_size(documents.sparkSession):
        with_digests = join_with_bloom_filter(
            rows,
            materialize_steps(
                lambda: _find_digests_to_remove(texts, repeats), documents.sparkSession
            ),
            "left",
        )
    schema = StructType(
        [rows.schema["doc_id"], rows.schema["row"], *StructType.fromDDL(TRIMMED_SCHEMA)]
    )
    return map_slices(
        with_digests,
        lambda batch: [batch["doc_id"], batch["row"], *_trim_batch(batch, repeats)],
        schema,
    )


def _find_digests_to_remove(texts: DataFrame, repeats: PassageDedupConfig) -> DataFrame:
    """Return the ``digests`` to pass to ``Passages.repeated_words`` for each document."""
    spark = texts.sparkSession
    candidates = materialize_steps(
        lambda: _find_duplicate_candidates(texts, repeats), spark
    )
    candidate_texts = join_with_bloom_filter(
        texts, candidates.select("doc_id", "keys").dropna(), "inner"
    )
    collisions = materialize(
        map_slices(
            candidate_texts,
            lambda batch: _extract_colliding_passages(batch, repeats),
            COLLISION_SCHEMA,
        )
    )
    paragraphs = collisions.select("doc_id", explode("paragraphs").alias("own")).select(
        "doc_id", "own.*"
    )
    duplicate_paragraphs = materialize_steps(
        lambda: _find_duplicate_paragraphs(paragraphs, repeats), spark
    )

    duplicate_windows = _find_previously_seen_digests(
        collisions.select("doc_id", explode("windows").alias("digest"))
    )
    all_digests = (
        candidates.select("doc_id", "digest")
        .dropna()
        .union(duplicate_paragraphs)
        .union(duplicate_windows)
    )
    return all_digests.groupBy("doc_id").agg(collect_set("digest").alias("digests"))


def _find_duplicate_candidates(
    texts: DataFrame, repeats: PassageDedupConfig
) -> DataFrame:
    """Return the ``digest`` of each exact duplicate of an earlier document, and each document's shared band ``keys``."""
    schema = "doc_id long, digest long, keys array<long>"
    signatures = materialize(
        map_slices(texts, lambda batch: _compute_band_keys(batch, repeats), schema)
    )
    keys = signatures.select("doc_id", "digest", explode("keys").alias("key"))
    shared_keys = (
        keys.groupBy("key")
        .agg((F.min("digest") < F.max("digest")).alias("is_shared"))
        .filter("is_shared")
    )
    collisions = skew_join(
        keys,
        materialize(shared_keys.select("key")),
        "key",
        "left_semi",
        spread_by=salt_for_duplicates("doc_id"),
    )
    return union_all(
        [
            _find_previously_seen_digests(signatures),
            collisions.groupBy("doc_id").agg(collect_set("key").alias("keys")),
        ]
    )


def _find_duplicate_paragraphs(
    paragraphs: DataFrame, repeats: PassageDedupConfig
) -> DataFrame:
    """Return doc_id and digest for paragraphs clustered with an earlier document, and for their new shingles."""
    occurrence_rank = row_number().over(Window.partitionBy("node").orderBy("doc_id"))
    unique_paragraphs = materialize(
        paragraphs.withColumn("holder", occurrence_rank).filter(col("holder") == 1)
    )
    components = cluster_collisions(
        unique_paragraphs,
        lambda sets: find_similar_sets(sets, repeats.similarity),
        repeats.tile_members,
    )

    members = skew_join(
        paragraphs.select("doc_id", "node"),
        components,
        "node",
        "left",
        spread_by="doc_id",
    )
    members = materialize(
        members.withColumn("component", coalesce("component", "node"))
    )
    first_docs = materialize(
        members.groupBy("component").agg(F.min("doc_id").alias("first"))
    )
    shingles = unique_paragraphs.join(components, "node").select(
        "doc_id", "component", explode("payload").alias("shingle")
    )
    new_shingles = shingles.groupBy(
        "component", bitwise_not("shingle").alias("node")
    ).agg(F.min("doc_id").alias("doc_id"))
    with_first_doc = skew_join(
        members.unionByName(new_shingles),
        first_docs,
        "component",
        spread_by="doc_id",
        origin=members,
    )
    return with_first_doc.filter(col("doc_id") > col("first")).select(
        "doc_id", col("node").alias("digest")
    )


def _find_previously_seen_digests(df: DataFrame) -> DataFrame:
    """Return doc_id and digest for rows whose digest occurs in an earlier document. Expects materialized input."""
    doc_id_ranges = df.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    shared_digests = materialize(
        doc_id_ranges.filter(col("first") < col("last")).drop("last")
    )
    matched = skew_join(
        df, shared_digests, "digest", spread_by=salt_for_duplicates("doc_id")
    )
    return matched.filter(col("doc_id") > col("first")).select("doc_id", "digest")


def _compute_band_keys(batch: pa.RecordBatch, repeats: PassageDedupConfig) -> Columns:
    passages = Passages(batch["text"], repeats)
    paragraph_keys = passages.paragraph_keys()
    window_keys = passages.window_keys()
    is_run_start = (window_keys != np.roll(window_keys, 1)) | (
        np.diff(passages.owners[passages.window_starts], prepend=-1) > 0
    )
    starts = np.concatenate(
        [
            np.repeat(passages.paragraph_starts, paragraph_keys.shape[1]),
            passages.window_starts[is_run_start],
        ]
    )
    keys = np.concatenate([paragraph_keys.ravel(), window_keys[is_run_start]])
    row_indices = passages.owners[passages.whole_starts]
    keys_per_text = to_list_array(
        keys[np.argsort(starts)], np.bincount(passages.owners[starts])[row_indices]
    )
    return batch["doc_id"].take(row_indices), passages.whole_digests(), keys_per_text


def _extract_colliding_passages(
    batch: pa.RecordBatch, repeats: PassageDedupConfig
) -> Columns:
    """Return each text's windows and paragraphs that match one of the shared band ``keys``."""
    passages = Passages(batch["text"], repeats)

    def group_by_text(
        values: np.ndarray | pa.Array, starts: np.ndarray
    ) -> pa.ListArray:
        return to_list_array(
            values, np.bincount(passages.owners[starts], minlength=len(batch))
        )

    is_shared = _is_in_lists(passages.window_keys(), batch["keys"])
    windows = group_by_text(
        passages.window_digests()[is_shared], passages.window_starts[is_shared]
    )

    keys, (shingles, counts) = passages.paragraph_keys(), passages.paragraph_shingles()
    collision_mask = _is_in_lists(keys.ravel(), batch["keys"]).reshape(keys.shape)
    candidate_indices = np.flatnonzero(collision_mask.any(axis=1))
    offsets = group_offsets(counts)
    shingle_sets = [
        distinct(shingles[offsets[index] : offsets[index + 1]]).view(np.int64)
        for index in candidate_indices
    ]
    fields = {
        "node": passages.paragraph_digests()[candidate_indices],
        "buckets": to_list_array(
            keys[collision_mask], collision_mask.sum(axis=1)[candidate_indices]
        ),
        "payload": pa.array(shingle_sets, pa.list_(pa.int64())),
    }
    paragraphs = group_by_text(
        pa.record_batch(fields).to_struct_array(),
        passages.paragraph_starts[candidate_indices],
    )
    return batch["doc_id"], windows, paragraphs


def _is_in_lists(values: np.ndarray, lists: pa.ListArray) -> np.ndarray:
    return pc.is_in(values, lists.flatten()).to_numpy(zero_copy_only=False)


def _trim_batch(batch: pa.RecordBatch, repeats: PassageDedupConfig) -> Columns:
    has_digests = batch["digests"].is_valid()
    flagged_rows = batch.filter(has_digests)
    passages = Passages(flagged_rows["text"], repeats)
    texts = flagged_rows["text"].cast(pa.binary()).to_pylist()
    remove_mask = passages.repeated_words(flagged_rows["digests"])
    words = passages.words
    offsets = group_offsets(words.counts)
    removed_counts = np.zeros(len(batch), np.int64)
    removed_spans = [[]] * len(batch)
    for text_index, row_index in enumerate(pc.indices_nonzero(has_digests).to_pylist()):
        word_slice = slice(offsets[text_index], offsets[text_index + 1])
        edges = np.flatnonzero(
            np.diff(remove_mask[word_slice], prepend=False, append=False)
        )
        byte_spans = np.stack(
            [
                words.starts[word_slice][edges[0::2]],
                words.ends[word_slice][edges[1::2] - 1],
            ],
            axis=1,
        )
        texts[text_index], removed_spans[row_index] = _remove_spans(
            texts[text_index], byte_spans - words.text_starts[text_index]
        )
        removed_counts[row_index] = remove_mask[word_slice].sum()
    return (
        pc.replace_with_mask(
            batch["text"], has_digests, pa.array(texts, batch["text"].type)
        ),
        removed_counts,
        removed_spans,
    )


def _remove_spans(
    text: bytes, byte_spans: np.ndarray
) -> tuple[bytes, list[tuple[int, int]]]:
    """Return the text with the byte spans removed, and those spans as code point offsets.

    The whitespace on the side of a span with more line breaks is kept. At either end of the text, neither side is kept.
    """
    byte_offsets = [0, *byte_spans.ravel(), len(text)]
    parts = [text[start:end] for start, end in zip(byte_offsets, byte_offsets[1:])]
    char_offsets = np.cumsum([len(part.decode()) for part in parts]).tolist()
    output_parts = [parts[0]]
    for part in parts[2::2]:
        previous = output_parts.pop()
        before, after = previous.rstrip(), part.lstrip()
        separator = max(
            previous[len(before) :],
            part[: len(part) - len(after)],
            key=lambda whitespace: whitespace.count(b"\n"),
        )
        output_parts += [before, separator if before and after else b"", after]
    return b"".join(output_parts), list(zip(char_offsets[0::2], char_offsets[1::2]))
