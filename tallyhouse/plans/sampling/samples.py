"""Deterministic, key-based sampling jobs. Adding or removing rows never changes the result for another row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse import labels
from tallyhouse.functions.draws import KeyedRandom
from tallyhouse.operators.sampling import keyed_sample, stratified_sample
from tallyhouse.plans.retail.sales import mask_members
from tallyhouse.sources.files import read_table
from tallyhouse.sources.schemas import feed

ORDER_SAMPLE_PERCENT = 30

# Sampling rate (per thousand) by channel for sessions without an order.
SESSIONS_PER_MILLE = {labels.REFERRAL: 60, labels.SEARCH: 25}
DEFAULT_SESSIONS_PER_MILLE = 12

GROUP_WEIGHTS = {1: 5, 2: 15, 3: 30, 4: 50}
VARIANTS = ("A", "B", "C")


def keyed_order_sample(spark: SparkSession, source: str) -> DataFrame:
    """Return a deterministic 30% sample of the orders."""
    sample_df = keyed_sample(
        read_table(spark, source, feed.WEB_ORDERS),
        "order_id",
        "sample",
        ORDER_SAMPLE_PERCENT,
    )
    return sample_df.select(
        "order_id", "bucket", "customer_id", "ordered_at", "total_amount"
    )


def stratified_session_sample(spark: SparkSession, source: str) -> DataFrame:
    """Return all sessions with an order, plus a deterministic sample of the rest, stratified by channel."""
    sessions_df = read_table(spark, source, feed.WEB_SESSIONS).select(
        "session_id", "channel", "did_order"
    )
    has_order = col("did_order") == 1
    sample_df = stratified_sample(
        sessions_df,
        "session_id",
        "strata",
        "channel",
        SESSIONS_PER_MILLE,
        DEFAULT_SESSIONS_PER_MILLE,
        keep=has_order,
    )
    # Duplicate sessions get the same sampling decision, so only the sample needs deduplicating.
    return sample_df.distinct()


def assign_weighted_groups(spark: SparkSession, source: str) -> DataFrame:
    """Assign each shopper a weighted experiment group and a uniformly distributed variant."""
    rng = KeyedRandom("customer_id")
    return read_table(spark, source, feed.SHOPPERS).select(
        "customer_id",
        rng.bucket("group", sum(GROUP_WEIGHTS.values())).cast("int").alias("bucket"),
        rng.weighted("group", GROUP_WEIGHTS).alias("group_no"),
        rng.choice("variant", VARIANTS).alias("variant"),
    )


def mask_member_ids(spark: SparkSession, source: str) -> DataFrame:
    """Return the store sales with the member ID masked in a deterministic 12% of rows."""
    masked_df = mask_members(read_table(spark, source, feed.STORE_SALES))
    return masked_df.select("sale_id", "masked", "member_id", "store_id", "net_amount")
