import math

import numpy as np
import pytest
from pyspark.sql.functions import col, exp, expr, lit, struct

from tallyhouse.functions.draws import KeyedRandom
from tallyhouse.plans.learning import risks
from tallyhouse.plans.learning.risk_model import fit_risk_model
from tallyhouse.sources.files import read_table, read_tables
from tallyhouse.sources.schemas import feed
from tests.support import (
    get_feed_dir,
    collect_sorted_rows,
    run_sql,
    collect_sorted_values,
)

# Expected rows for each job, with the segment whose smoothed rate is the baseline the model must match or beat.
EXAMPLE_SQL_BY_JOB = {
    risks.learn_session_conversion: """
        SELECT DISTINCT session_id, session_id % 5 = 0 AS held_out, did_order::INT AS label, channel AS segment
        FROM web_sessions WHERE did_order IN (0, 1)""",
    risks.learn_low_rating_risk: """
        SELECT order_item_id, order_id % 5 = 0 AS held_out, (review.rating <= 3)::INT AS label,
               (shipment.delay_days >= 6)::INT AS segment
        FROM order_items JOIN web_orders USING (order_id) WHERE review.rating IS NOT NULL""",
    risks.learn_return_risk: """
        SELECT order_item_id, order_id % 5 = 0 AS held_out, (item_status = '반품')::INT AS label,
               middle.parent_id AS segment
        FROM order_items LEFT JOIN products USING (product_id) LEFT JOIN categories leaf USING (category_id)
        LEFT JOIN categories middle ON middle.category_id = leaf.parent_id
        WHERE item_status IN ('정상', '반품')""",
}


def get_validated_predictions(spark, job, source):
    """Return the job's predictions with their segments, asserting the expected rows and probabilities in (0, 1)."""
    expected = run_sql(EXAMPLE_SQL_BY_JOB[job], source).to_pandas()
    predictions = job(spark, source).toArrow().to_pandas()
    merged = predictions.merge(expected)
    assert len(merged) == len(predictions) == len(expected)
    assert merged.probability.between(0, 1, inclusive="neither").all()
    return merged


def log_loss(labels, probabilities):
    return -np.log(np.where(labels == 1, probabilities, 1 - probabilities)).mean()


@pytest.mark.parametrize(
    ("job", "worst_ratio"),
    [
        (risks.learn_session_conversion, 0.98),
        (risks.learn_low_rating_risk, 1.001),
        (risks.learn_return_risk, 1.001),
    ],
)
def test_holdout_log_loss_against_segment_rate_baseline(spark, job, worst_ratio):
    predictions = get_validated_predictions(spark, job, get_feed_dir("sf0.1"))
    train_labels = predictions.label.where(~predictions.held_out).groupby(
        predictions.segment, dropna=False
    )
    predictions["rate"] = (train_labels.transform("sum") + 1) / (
        train_labels.transform("count") + 2
    )
    holdout = predictions[predictions.held_out]
    assert log_loss(holdout.label, holdout.probability) <= worst_ratio * log_loss(
        holdout.label, holdout.rate
    )


@pytest.mark.parametrize("job", EXAMPLE_SQL_BY_JOB)
def test_edge_case_rows_get_valid_probabilities(spark, awkward_feed, job):
    get_validated_predictions(spark, job, awkward_feed)


def test_holdout_session_labels_do_not_leak_into_training(spark):
    sessions = read_table(spark, get_feed_dir("sf0.01"), feed.WEB_SESSIONS).where(
        "did_order IN (0, 1)"
    )
    flipped = sessions.withColumn(
        "did_order", expr("IF(session_id % 5 = 0, 1 - did_order, did_order)")
    )
    original, relabeled = (
        collect_sorted_rows(risks.predict_conversion(df), "session_id", "probability")
        for df in (sessions, flipped)
    )
    assert original == relabeled


@pytest.mark.parametrize(
    ("chances", "parents", "column", "flipped"),
    [
        (
            risks.low_rating_chances,
            [feed.WEB_ORDERS],
            "review",
            "IF(held_out, 6 - review.rating, review.rating)",
        ),
        (
            risks.return_chances,
            [feed.PRODUCTS, feed.CATEGORIES],
            "item_status",
            "IF(held_out, '반품', item_status)",
        ),
    ],
)
def test_holdout_line_labels_do_not_leak_into_training(
    spark, chances, parents, column, flipped
):
    lines, *parents = read_tables(
        spark, get_feed_dir("sf0.01"), feed.ORDER_ITEMS, *parents
    )
    lines = lines.where("item_status IN ('정상', '반품')").withColumn(
        "held_out", col("order_id") % 5 == 0
    )
    label = (
        struct(expr(flipped).alias("rating")) if column == "review" else expr(flipped)
    )
    original, relabeled = (
        chances(df, *parents) for df in (lines, lines.withColumn(column, label))
    )
    assert collect_sorted_rows(
        original, "order_item_id", "probability"
    ) == collect_sorted_rows(relabeled, "order_item_id", "probability")
    assert collect_sorted_rows(
        original, "order_item_id", "label"
    ) != collect_sorted_rows(relabeled, "order_item_id", "label")


def test_model_recovers_known_effect_and_drops_noise_features(spark):
    rng = KeyedRandom("id", digest="md5")
    df = spark.range(40_000).withColumns(
        {name: rng.bucket(name, 2) for name in ("segment", "signal", "noise")}
    )
    probability = 1 / (1 + exp(2 - col("segment") - 0.8 * col("signal")))
    df = df.withColumns(
        {
            "label": rng.chance("y", probability * 1000, 1000).cast("int"),
            "constant": lit(1),
        }
    )
    model = fit_risk_model(df, "label", "segment", ["signal", "noise", "constant"])
    assert model.effects == pytest.approx({"signal": 0.8}, abs=0.08)


@pytest.mark.parametrize(
    "examples",
    [
        [],
        [("a", 0, 0, 1)],
        [("a", x, x, 0) for x in (0, 1)] * 50,
        [(None, x, x, x) for x in (0, 1)] * 200,
    ],
    ids=["no rows", "one row", "no events", "twin features that separate the labels"],
)
def test_degenerate_training_data_still_gives_probabilities(frame, examples):
    ddl = "segment string, x int, twin int, label int"
    model = fit_risk_model(frame(ddl, *examples), "label", "segment", ["x", "twin"])
    test_df = frame(
        ddl, ("a", 0, 0, 0), ("unseen", 10**6, 10**6, 0), (None, -(10**6), 0, 0)
    )
    probabilities = collect_sorted_values(model.predict(test_df, "x"), "probability")
    assert len(probabilities) == 3
    assert all(0 < p < 1 and math.isfinite(p) for p in probabilities)
