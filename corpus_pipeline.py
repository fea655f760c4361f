"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the corpus directory. All but the last return documents
and preserve any extra columns, regardless of their names. Every stage processes texts of any length without
truncation, and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tallyhouse.llm.mixing import mix_documents
from tallyhouse.llm.packing import pack_pieces
from tallyhouse.llm.passages import drop_repeated_passages
from tallyhouse.llm.queries import (
    DOCUMENTS,
    TRAINING_MIX,
    pieces_with_checksums,
    toxicity_model,
)
from tallyhouse.llm.simhash import drop_near_duplicates
from tallyhouse.llm.toxicity import drop_toxic
from tallyhouse.sources.files import read_table
from tallyhouse.sources.scratch import materialize_steps


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a model trained on the labels in ``sf_dir``.

    A score of exactly 0.7 is rejected. Null and empty texts are kept, and duplicate rows are kept or dropped together.
    """
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each SimHash cluster (3-word shingles, Hamming distance of at most 3).

    Null and empty texts form one cluster. Duplicate rows are reduced to one, and rows with a null id sort last.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long passages from all but the first document containing them, dropping documents that become empty.

    Null and empty texts and rows with a null id are unchanged. Rows sharing an id are not deduplicated against each
    other.
    """
    return drop_repeated_passages(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source reaches its target. Copies keep their doc_id.

    Null is treated as its own source. Null and empty texts have zero weight, and duplicate rows are sampled together.
    """
    return mix_documents(docs, TRAINING_MIX)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every document copy and pack the pieces, with their token ids, into 2,048-token sequences.

    A null or empty text yields one piece containing the end token. Pieces of equal length are packed in id order.
    """
    return pack_pieces(pieces_with_checksums(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's result is written as Parquet under ``spark.checkpoint.dir``, and removed once the next is written.
    """

    def run_stages(num_stages: int) -> DataFrame:
        if not num_stages:
            return read_table(spark, sf_dir, DOCUMENTS)
        _, stage = STAGES[num_stages - 1]
        return materialize_steps(
            lambda: stage(spark, run_stages(num_stages - 1), sf_dir), spark
        )

    return run_stages(len(STAGES))
