"""Conversion, low-rating and return models. Each job trains on 80% of its rows and scores all of them.

The output has the row ID, ``held_out``, ``label`` and ``probability``, so accuracy can be measured on the holdout
set. Items from the same order are assigned to the same split because they share a buyer and a shipment.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    floor,
    greatest,
    isnotnull,
    isnull,
    lit,
    log2,
    month,
    weekday,
)

from tallyhouse import labels
from tallyhouse.functions.columns import coalesce_zero
from tallyhouse.operators.lookup import skew_join
from tallyhouse.plans.learning.risk_model import fit_risk_model
from tallyhouse.plans.marketplace.catalog import product_roots
from tallyhouse.plans.marketplace.fulfilment import LOW_RATING, SLOW_DELIVERY_DAYS
from tallyhouse.sources.files import read_table, read_tables
from tallyhouse.sources.schemas import feed
from tallyhouse.sources.scratch import materialize

FOLDS = 5


def _log2_bucket(column: str) -> Column:
    """Bucket a numeric column on a log2 scale to reduce cardinality and limit the impact of mistyped values."""
    return floor(log2(greatest(col(column), lit(1))))


def _fit_and_score(
    df: DataFrame,
    row_id: str,
    split_by: str,
    event: Column,
    segment: Column,
    **features: Column
) -> DataFrame:
    examples = df.select(
        row_id,
        (col(split_by) % FOLDS == 0).alias("held_out"),
        event.cast("int").alias("label"),
        segment.alias("segment"),
        *(
            coalesce_zero(feature.cast("int")).alias(name)
            for name, feature in features.items()
        ),
    )
    examples = materialize(examples)
    model = fit_risk_model(
        examples.filter(~col("held_out")), "label", "segment", list(features)
    )
    return model.predict(examples, row_id).select(
        row_id, "held_out", "label", "probability"
    )


def predict_conversion(sessions: DataFrame) -> DataFrame:
    """Predict each session's conversion probability using only features available at session start."""
    session_start_cols = (
        "session_id",
        "channel",
        "device",
        "started_at",
        isnull("customer_id").alias("anonymous"),
    )
    labeled_sessions = (
        sessions.filter(col("did_order").isin(0, 1))
        .select(*session_start_cols, "did_order")
        .distinct()
    )
    return _fit_and_score(
        labeled_sessions,
        row_id="session_id",
        split_by="session_id",
        event=col("did_order") == 1,
        segment=col("channel"),
        anonymous=col("anonymous"),
        on_desktop=col("device") == "desktop",
        on_tablet=col("device") == "tablet",
        at_weekend=weekday("started_at") >= 5,
        at_year_end=month("started_at") >= 11,
    )


def low_rating_chances(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Predict the probability of a low rating for each reviewed order item from its shipment and price."""
    rated_items = lines.select(
        "order_item_id", "order_id", "unit_price", "review.rating"
    ).filter(isnotnull("rating"))
    shipments = orders.select("order_id", "shipment.delay_days", "shipment.status")
    return _fit_and_score(
        skew_join(rated_items, shipments, "order_id", spread_by="order_item_id"),
        row_id="order_item_id",
        split_by="order_id",
        event=col("rating") <= LOW_RATING,
        segment=col("delay_days") >= SLOW_DELIVERY_DAYS,
        delay=_log2_bucket("delay_days"),
        undelivered=col("status") != labels.DELIVERED,
        price=_log2_bucket("unit_price"),
    )


def return_chances(
    lines: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Predict each normal or returned item's return probability from root category, price, quantity and discount."""
    labeled_items = lines.filter(
        col("item_status").isin(labels.NORMAL, labels.RETURNED)
    )
    return _fit_and_score(
        skew_join(
            labeled_items,
            product_roots(products, categories),
            "product_id",
            "left",
            spread_by="order_item_id",
        ),
        row_id="order_item_id",
        split_by="order_id",
        event=col("item_status") == labels.RETURNED,
        segment=col("root_id"),
        price=_log2_bucket("unit_price"),
        several_units=col("quantity") > 1,
        discounted=col("item_discount") > 0,
    )


def learn_session_conversion(spark: SparkSession, source: str) -> DataFrame:
    """Train the conversion model and score the feed's sessions."""
    return predict_conversion(read_table(spark, source, feed.WEB_SESSIONS))


def learn_low_rating_risk(spark: SparkSession, source: str) -> DataFrame:
    """Train the low-rating model and score the feed's reviewed order items."""
    return low_rating_chances(
        *read_tables(spark, source, feed.ORDER_ITEMS, feed.WEB_ORDERS)
    )


def learn_return_risk(spark: SparkSession, source: str) -> DataFrame:
    """Train the return risk model and score the feed's normal and returned order items."""
    return return_chances(
        *read_tables(spark, source, feed.ORDER_ITEMS, feed.PRODUCTS, feed.CATEGORIES)
    )
