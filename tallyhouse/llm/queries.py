"""Queries that run each operator with production settings on the full tables of a corpus directory.

Each table declared here is stored in the directory as ``<table>.parquet``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, length, lit, lower, lpad, sha2

from tallyhouse.llm.extraction import extract_main_text
from tallyhouse.llm.infilling import fill_in_middle, restore_text
from tallyhouse.llm.language import fit_language_filters, identify_languages
from tallyhouse.llm.mixing import MixConfig, cycling_weights, plan_mix
from tallyhouse.llm.packing import tokenize_and_split, pack_pieces
from tallyhouse.llm.passages import trim_repeated_passages
from tallyhouse.llm.quality_classifier import fit_quality_model, score_quality
from tallyhouse.llm.quality_rules import apply_quality_rules
from tallyhouse.llm.rows import held_out
from tallyhouse.llm.search import quantise, top_k
from tallyhouse.llm.sharding import assign_shards, document_bytes
from tallyhouse.llm.simhash import find_near_duplicate_groups
from tallyhouse.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    fit_toxicity,
    score_toxicity,
)
from tallyhouse.sources.files import read_table
from tallyhouse.sources.table import Table, optional, required

DOCUMENTS = Table(
    "documents",
    required("doc_id", "bigint"),
    optional("text", "string"),
    optional("lang", "string"),
    optional("source", "string"),
    optional("n_chars", "bigint"),
)
LABELS = Table(
    "labels",
    required("doc_id", "bigint"),
    optional("quality", "int"),
    optional("toxic", "int"),
)
PAGES = Table(
    "pages",
    required("page_id", "bigint"),
    optional("url", "string"),
    optional("html", "string"),
)
EMBEDDINGS = Table(
    "embeddings", required("vec_id", "bigint"), optional("embedding", "array<double>")
)
CONVERSATIONS = Table(
    "conversations",
    required("conv_id", "bigint"),
    optional("turn", "bigint"),
    optional("role", "string"),
    optional("text", "string"),
    key=["conv_id", "turn"],
)

TRAINING_MIX = MixConfig(cycling_weights(5, 2, 1), max_epochs=3)

NUM_NEIGHBOURS = 20
QUERY_STRIDE = 20

NUM_SHARDS = 16


def packed_documents(spark: SparkSession, source: str) -> DataFrame:
    """Return the position of each document piece in the packed 2,048-token training sequences."""
    return pack_pieces(
        pieces_with_checksums(read_table(spark, source, DOCUMENTS)).drop("token_ids")
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's probability of being high quality, using a model trained without the held-out third."""
    documents = read_table(spark, source, DOCUMENTS)
    return _to_predictions(
        score_quality(
            documents,
            fit_quality_model(documents, _read_training_labels(spark, source)),
        ),
        0.5,
    )


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's probability of being toxic, using a model trained without the held-out third."""
    return _to_predictions(
        score_toxicity(
            read_table(spark, source, DOCUMENTS), toxicity_model(spark, source)
        ),
        THRESHOLD,
    )


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language, using filters fitted without the held-out third."""
    documents = read_table(spark, source, DOCUMENTS)
    predictions = identify_languages(
        documents, fit_language_filters(documents.filter(~held_out()))
    )
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the first document in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, source, DOCUMENTS))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def trimmed_documents(spark: SparkSession, source: str) -> DataFrame:
    """Remove long passages that occur in an earlier document, and report what was removed from each document."""
    return trim_repeated_passages(read_table(spark, source, DOCUMENTS))


def quality_rule_results(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's text metrics and whether it passes the rules at the cutoffs certified for its language."""
    results = apply_quality_rules(
        read_table(spark, source, DOCUMENTS), read_table(spark, source, LABELS)
    )
    trailing_cols = ["n_lines", "n_capitals", "failed_rules"]
    return results.select(*results.drop(*trailing_cols).columns, *trailing_cols)


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main text of each page."""
    texts = extract_main_text(read_table(spark, source, PAGES))
    return texts.select(
        "page_id",
        "url",
        "text",
        length("text").cast("long").alias("n_chars"),
        "by_template",
    )


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return plan_mix(read_table(spark, source, DOCUMENTS), TRAINING_MIX)


def nearest_vectors(spark: SparkSession, source: str) -> DataFrame:
    """Return the top 20 other vectors by inner product for each vector whose id is divisible by 20."""
    vectors = quantise(read_table(spark, source, EMBEDDINGS))
    return top_k(
        vectors.filter(col("vec_id") % QUERY_STRIDE == 0), vectors, NUM_NEIGHBOURS
    )


def shard_manifest(spark: SparkSession, source: str) -> DataFrame:
    """Assign each document a slot in one of 16 shards balanced by byte size, co-locating identical texts."""
    return assign_shards(
        read_table(spark, source, DOCUMENTS).select("doc_id", "text"), NUM_SHARDS
    ).select(
        "doc_id",
        document_bytes().alias("size"),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def infilled_documents(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's fill-in-the-middle split, with digests of the transformed and restored text."""
    return fill_in_middle(read_table(spark, source, DOCUMENTS)).select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        sha2("text", 256).alias("output_sha256"),
        sha2(restore_text(), 256).alias("restored_sha256"),
    )


def toxicity_model(spark: SparkSession, source: str) -> ToxicityModel:
    """Train a toxicity model on the corpus's labelled documents, excluding the held-out third."""
    return fit_toxicity(
        read_table(spark, source, DOCUMENTS), _read_training_labels(spark, source)
    )


def pieces_with_checksums(documents: DataFrame) -> DataFrame:
    """Tokenize and split documents into pieces, adding a CRC32 checksum of each piece's token ids."""
    return tokenize_and_split(documents).withColumn("ids_crc32", crc32("token_ids"))


def _read_training_labels(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, LABELS).filter(~held_out())


def _to_predictions(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scores.select(
        "doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted")
    )
