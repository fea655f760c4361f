"""Language identification using bit-sliced Bloom filters of character n-grams.

There is one Bloom filter per language, and all use the same hash functions. Each slot is stored as a bitmask with one
bit per language, so ANDing an n-gram's slots gives every language that may contain it. A text's hits are counted per
language and corrected for each filter's false positive rate, and the highest-scoring language is predicted.
"""

from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    count,
    explode,
    expr,
    isnotnull,
    shiftright,
)

from tallyhouse.llm.arrays import group_sums, group_indices
from tallyhouse.llm.batches import (
    Columns,
    map_slices,
    map_texts,
    limit_arrow_batch_size,
)
from tallyhouse.llm.rows import text_or_empty
from tallyhouse.llm.words import Words, hash_character_ngrams
from tallyhouse.operators.lookup import skew_join
from tallyhouse.sources.scratch import materialize, scratch_scope

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"

NGRAM_LENGTHS = (2, 3, 4)

NUM_PROBES = 3

Grams = TypeVar("Grams", np.ndarray, Column)


@dataclass(frozen=True)
class LanguageFilterConfig:
    """N-gram frequency thresholds and size limits for the Bloom filters.

    An n-gram's relative frequency in a language must reach ``min_relative_share`` of its maximum across languages;
    otherwise quotations and mislabeled rows would eventually put every n-gram in every filter. It must also reach
    ``min_share``, which keeps filters sparse and is disabled by default. With both at 0, every observed n-gram is kept.

    Filters get ``slots_per_gram`` slots per distinct n-gram of the language that has the most, up to a combined size
    of ``max_bytes``, which limits the data sent to executors. At that limit no language or n-gram is dropped; the false
    positive rate rises instead, and scores are corrected for it.
    """

    min_relative_share: float = 0.3
    min_share: float = 0.0
    slots_per_gram: int = 16
    min_slots: int = 1 << 22
    max_bytes: int = 64 << 20

    def slots(self, num_languages: int, num_ngrams: int) -> int:
        """Return the number of slots per filter, aligned to whole 64-bit words."""
        max_slots = self.max_bytes // max(1, -(-num_languages // 8))
        return 64 * max(
            1,
            min(max(self.min_slots, self.slots_per_gram * num_ngrams), max_slots) // 64,
        )


@dataclass
class LanguageFilters:
    """Bit-sliced Bloom filters. ``masks[slot]`` has one bit per language, in descending order of training data size."""

    languages: list[str]
    masks: np.ndarray
    false_positive_rates: np.ndarray

    def containing(self, ngrams: np.ndarray) -> np.ndarray:
        """Return, for each n-gram, a bitmask of the languages that may contain it."""
        return np.bitwise_and.reduce(
            [
                self.masks.take(slots, axis=0)
                for slots in compute_probe_slots(ngrams, len(self.masks))
            ]
        )

    def identify(self, texts: pa.Array) -> Columns:
        """Return each text's predicted language and the estimated fraction of its n-grams found in that language."""
        words = Words(texts)
        word_ids, ngrams, ngram_counts = _extract_word_ngrams(words)
        masks = self.containing(ngrams)
        totals = np.maximum(group_sums(ngram_counts[word_ids], words.counts), 1)
        best_indices = np.zeros(len(texts), np.int64)
        best_scores = np.zeros(len(texts))
        for bit, fp_rate in enumerate(self.false_positive_rates):
            hits = group_sums(
                (masks[:, bit // 8] >> bit % 8 & 1).astype(np.int64), ngram_counts
            )
            scores = (
                group_sums(hits[word_ids], words.counts) / totals - fp_rate
            ) / max(1 - fp_rate, 1e-9)
            best_indices[scores > best_scores] = bit
            best_scores = np.maximum(best_scores, scores)
        best_indices[~_has_letter(texts)] = len(self.languages)
        return pa.array([*self.languages, UNDETERMINED]).take(best_indices), np.minimum(
            best_scores, 1
        )


def fit_language_filters(
    documents: DataFrame, config: LanguageFilterConfig = LanguageFilterConfig()
) -> LanguageFilters:
    """Build a Bloom filter per ``lang`` from the full ``text`` of all its rows. Only the filters are collected."""
    labeled_df = documents.filter(isnotnull("lang")).select("lang", text_or_empty())
    partial_counts_df = map_slices(
        labeled_df, _count_ngrams, "lang string, gram long, count long"
    )
    with scratch_scope(), limit_arrow_batch_size(documents.sparkSession):
        counts_df = materialize(
            partial_counts_df.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
        )
        totals_df = materialize(
            counts_df.groupBy("lang").agg(
                F.sum("count").alias("total"), count("*").alias("grams")
            )
        )
        language_stats = sorted(
            totals_df.collect(), key=lambda row: (-row.total, row.lang)
        )
        num_slots = config.slots(
            len(language_stats), max((row.grams for row in language_stats), default=0)
        )
        filter_words_df = _build_bloom_filter_words(
            skew_join(counts_df, totals_df, "lang", spread_by="gram"), config, num_slots
        )
        return _build_bit_sliced_filters(
            [row.lang for row in language_stats], filter_words_df.toArrow(), num_slots
        )


def identify_languages(documents: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Return doc_id, ``lang_pred`` and a ``score`` from 0 to 1 for every row, including duplicates.

    A text that is null or has no letters gets "und" with score 0, as does every text if no language was fitted.
    Long texts are not truncated. Ties go to the language with the most training text. Other columns are ignored, and
    empty input gives empty output.
    """
    return map_texts(
        documents, col("doc_id"), filters.identify, "lang_pred string, score double"
    )


def compute_probe_slots(ngrams: Grams, num_slots: int) -> list[Grams]:
    """Map non-negative n-gram hashes to filter slots, using arithmetic that is identical in Spark and NumPy."""
    return [ngrams % (num_slots - 2 * probe - 1) for probe in range(NUM_PROBES)]


def _has_letter(strings: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(strings, LETTER_PATTERN).to_numpy(
        zero_copy_only=False
    )


def _extract_word_ngrams(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's vocabulary id, and the n-gram hashes and n-gram count of each distinct word.

    Words without letters produce no n-grams.
    """
    word_ids, vocabulary = words.folded()
    has_letter = _has_letter(vocabulary)
    ngram_counts = np.zeros(len(vocabulary), np.int64)
    ngrams, ngram_counts[has_letter] = hash_character_ngrams(
        vocabulary.filter(has_letter), NGRAM_LENGTHS
    )
    return word_ids, (ngrams >> 1).astype(np.int64), ngram_counts


def _count_ngrams(batch: pa.RecordBatch) -> Columns:
    chunks = []
    for language in batch["lang"].unique():
        word_ids, ngrams, ngram_counts = _extract_word_ngrams(
            Words(batch["text"].filter(pc.equal(batch["lang"], language)))
        )
        encoded = pa.array(ngrams).dictionary_encode()
        frequencies = np.bincount(
            encoded.indices.to_numpy(),
            np.bincount(word_ids)[group_indices(ngram_counts)],
        )
        chunks.append(
            [
                pa.repeat(language, len(frequencies)),
                encoded.dictionary,
                pa.array(frequencies.astype(np.int64)),
            ]
        )
    return [pa.concat_arrays(column) for column in zip(*chunks)]


def _build_bloom_filter_words(
    counts_df: DataFrame, config: LanguageFilterConfig, num_slots: int
) -> DataFrame:
    """Build each language's Bloom filter in sparse form, with one row of ``bits`` per non-zero 64-bit word."""
    shares_df = counts_df.withColumn("share", col("count") / col("total")).filter(
        col("share") >= config.min_share
    )
    with_max_df = shares_df.withColumn(
        "highest", F.max("share").over(Window.partitionBy("gram"))
    )
    frequent_df = with_max_df.filter(
        col("share") >= config.min_relative_share * col("highest")
    )
    slots_df = frequent_df.select(
        "lang",
        explode(array(*compute_probe_slots(col("gram"), num_slots))).alias("slot"),
    )
    bit = expr("shiftleft(1L, int(slot % 64))")
    return slots_df.groupBy(
        "lang", shiftright("slot", 6).cast("int").alias("word")
    ).agg(bit_or(bit).alias("bits"))


def _build_bit_sliced_filters(
    languages: list[str], filter_words: pa.Table, num_slots: int
) -> LanguageFilters:
    masks = np.zeros((num_slots, -(-len(languages) // 8)), np.uint8)
    fp_rates = []
    for bit, language in enumerate(languages):
        language_rows = filter_words.filter(pc.field("lang") == language)
        bitset = np.zeros(num_slots // 64, "<i8")
        bitset[language_rows["word"].to_numpy()] = language_rows["bits"].to_numpy()
        is_set = np.unpackbits(bitset.view(np.uint8), bitorder="little")
        masks[:, bit // 8] |= is_set << bit % 8
        fp_rates.append(is_set.mean() ** NUM_PROBES)
    return LanguageFilters(languages, masks, np.array(fp_rates))
