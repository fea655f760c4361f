"""Native Spark expressions and DataFrame helpers shared by the operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    crc32,
    expr,
    lit,
    make_valid_utf8,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)

from tallyhouse.operators.lookup import skew_join, salt_for_duplicates
from tallyhouse.operators.merge import union_all
from tallyhouse.operators.numbering import assign_dense_ids
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.sizes import is_small

# Matches a word: a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Bloom filter sizing: ids per 64-bit word, and the maximum number of words to broadcast (16 MB).
IDS_PER_WORD = 8
MAX_FILTER_WORDS = 1 << 20


def pack_row() -> Column:
    """Pack all columns into a struct named ``row`` to avoid name collisions with an operator's columns."""
    return struct("*").alias("row")


def unpack_row(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Expand the ``pack_row`` struct and add ``extra_columns``, which replace any fields of the same name."""
    row = col("row")
    for name in extra_columns:
        row = row.withField(name, col(name))
    return df.select(row.alias("row")).select("row.*")


def text_or_empty(column: str = "text") -> Column:
    """Return a text column with nulls converted to empty strings and malformed UTF-8 replaced."""
    return coalesce(make_valid_utf8(column), lit("")).alias(column)


def held_out() -> Column:
    """Return whether a document is in the third held out from all training. False for a null doc_id."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def deduplicate_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return one row per doc_id, with the maximum of ``column`` as ``label``. Values other than 0 and 1 are ignored."""
    valid_labels = labels.select(
        "doc_id", col(column).cast("int").alias("label")
    ).filter(col("label").isin(0, 1))
    return valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))


def deduplicate_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Keep one arbitrary row for each distinct value of ``keys``.

    Spark applies the limit in every task before the shuffle, so a heavily duplicated row does not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*keys))
    return df.withColumn("_copy", row_number).filter(col("_copy") == 1).drop("_copy")


def row_number_by_key(
    df: DataFrame, key: str, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Number the rows of each non-null ``key`` consecutively from 0. Ties are broken arbitrarily.

    Unlike a window function, this sorts a hot key across many tasks, even if all its rows are duplicates.
    """
    numbered = assign_dense_ids(
        df.withColumn("_task", spark_partition_id()),
        [key, *order_by, "_task"],
        output_col,
    )
    offsets = materialize(numbered.groupBy(key).agg(F.min(output_col).alias("_first")))
    return skew_join(numbered, offsets, key, spread_by=output_col).select(
        *df.columns, (col(output_col) - col("_first")).alias(output_col)
    )


def join_with_bloom_filter(texts: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
    """Join ``texts`` to a materialized ``lookup`` table on doc_id. ``how`` must be "inner" or "left".

    If the lookup table is too large to broadcast but a Bloom filter of its ids is not, the filter keeps nearly all
    unmatched texts out of the shuffle.
    """
    if (
        is_small(lookup)
        or (num_words := 1 + lookup.count() // IDS_PER_WORD) > MAX_FILTER_WORDS
    ):
        return skew_join(
            texts, lookup, "doc_id", how, spread_by=salt_for_duplicates("text")
        )
    word_index = pmod(xxhash64("doc_id"), num_words).alias("_word")
    bit_mask = expr("shiftleft(1L, hash(doc_id)) | shiftleft(1L, hash(doc_id, 1))")
    bloom_filter = materialize(
        lookup.groupBy(word_index).agg(bit_or(bit_mask).alias("_bits"))
    )
    probed = texts.select("*", word_index).join(
        broadcast(bloom_filter), "_word", "left"
    )
    might_match = col("_bits").bitwiseAND(bit_mask).eqNullSafe(bit_mask)
    joined = skew_join(
        probed.filter(might_match)[texts.columns],
        lookup,
        "doc_id",
        how,
        spread_by=salt_for_duplicates("text"),
    )
    return (
        joined
        if how == "inner"
        else union_all([joined, probed.filter(~might_match)[texts.columns]])
    )
