"""The quality rules. The junk texts are made up for the tests."""

import random
from fractions import Fraction
from itertools import accumulate
from math import comb
from statistics import median_low

import pytest
from pyspark.sql.functions import col, expr, lit

from tallyhouse.llm.quality_rules import (
    RiskTolerance,
    apply_quality_rules,
    compute_text_metrics,
    max_allowed_failures,
)
from tallyhouse.llm.queries import quality_rule_results
from tests.llm.support import (
    PYTHON_NODE_PATTERN,
    STATEMENTS,
    TEXT_SCHEMA,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
    words,
)
from tests.support import (
    assert_matches_sql,
    get_feed_dir,
    get_executed_plan,
    collect_sorted_rows,
    collect_sorted_values,
)

DOCUMENT_SCHEMA = f"{TEXT_SCHEMA}, lang string"
LABEL_SCHEMA = "doc_id long, quality int"
METRIC_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def make_text_with_symbols(seed, count):
    return " ".join(
        word + "#" * (pos < count) for pos, word in enumerate(words(seed, 60))
    )


def test_metrics_match_hand_computed_values(frame):
    eight_gram = "a b c d e f g h"
    texts = [None, "é😀 #x|\n \n \nx\nx\nx \nx", "a " * 8, "a " * 9]
    texts += [
        f"{eight_gram} 1 2 {eight_gram} 3",
        f"{eight_gram[2:]} 1 {eight_gram[2:]}",
    ]
    assert collect_sorted_rows(
        compute_text_metrics(frame(TEXT_SCHEMA, *enumerate(texts)), "doc_id"),
        *METRIC_COLUMNS[:-1],
    ) == [
        (0, 0, 0, 0, 0, 0),
        (1, 6, 9, 2, 2, 0),
        (2, 8, 8, 0, 0, 0),
        (3, 9, 9, 0, 0, 9),
        (4, 19, 19, 0, 0, 16),
        (5, 15, 15, 0, 0, 0),
    ]


def test_binomial_bound_is_exact(frame):
    def compute_exact_bound(trials):
        pmf = (
            comb(trials, k) * Fraction(1, 4) ** k * Fraction(3, 4) ** (trials - k)
            for k in range(trials // 4 + 1)
        )
        return sum(cdf <= Fraction(1, 100) for cdf in accumulate(pmf)) - 1

    trial_counts = [0, 1, 16, 17, 100, 4000]
    bounds_df = frame("n long", *trial_counts).select(
        "n", max_allowed_failures(col("n"), 0.25, lit(0.01))
    )
    assert collect_sorted_rows(bounds_df) == [
        (n, compute_exact_bound(n)) for n in trial_counts
    ]


def test_false_rejection_bound_holds_per_stratum_on_unlabelled_documents(
    frame, as_if_large
):
    rng, rows, ground_truth = random.Random(0), [], {}
    for lang, count, max_symbols in (
        ("plain", 3000, 8),
        (None, 1200, 45),
        ("rare", 30, 8),
    ):
        for doc_id in range(len(rows), len(rows) + count):
            ground_truth[doc_id] = is_good = int(rng.random() < 0.7)
            rows.append(
                (
                    doc_id,
                    make_text_with_symbols(
                        doc_id,
                        rng.randint(*((0, max_symbols) if is_good else (20, 60))),
                    ),
                    lang,
                )
            )
    documents_df = frame(DOCUMENT_SCHEMA, *rows)
    labels_df = frame(LABEL_SCHEMA, *ground_truth.items())
    results_df = apply_quality_rules(
        documents_df, labels_df.filter("doc_id % 2 = 0"), risk=RiskTolerance(0.05, 0.9)
    )
    holdout_df = (
        results_df.filter("doc_id % 2 = 1")
        .join(labels_df, "doc_id")
        .join(documents_df, "doc_id")
    )
    rejection_rates = {
        (lang, quality): rate
        for lang, quality, rate in holdout_df.groupBy("lang", "quality")
        .agg(expr("avg(int(!kept))"))
        .collect()
    }
    assert rejection_rates["plain", 1] == 0 and rejection_rates["plain", 0] > 0.9
    assert rejection_rates[None, 1] <= 0.05 and 0.2 < rejection_rates[None, 0] < 0.8
    assert rejection_rates["rare", 1] == rejection_rates["rare", 0] == 0


def test_thresholds_match_brute_force_with_bonferroni_correction(frame):
    def make_text(num_symbols):
        """Build 20 distinct words totalling 100 characters, so that only the symbol percentage varies."""
        filler = ("#" * num_symbols).ljust(80, "x")
        return " ".join(
            chr(ord("a") + n) + filler[4 * n : 4 * n + 4] for n in range(20)
        )

    def calibrate_threshold(values, initial_threshold, alpha):
        def binomial_cdf(rejections):
            return sum(
                comb(len(values), k) * 0.2**k * 0.8 ** (len(values) - k)
                for k in range(rejections + 1)
            )

        return next(
            (
                threshold
                for threshold in range(initial_threshold, 100)
                if binomial_cdf(sum(value > threshold for value in values)) <= alpha
            ),
            100,
        )

    rng, rows = random.Random(0), []
    for lang, count, max_symbols in (
        ("a", 500, 20),
        ("b", 300, 60),
        ("c", 200, 70),
        ("rare", 12, 20),
    ):
        for is_good in rng.choices((0, 1), k=count):
            rows.append(
                (
                    len(rows),
                    lang,
                    is_good,
                    rng.randint(*((0, max_symbols) if is_good else (25, 80))),
                )
            )
    labels_df = frame(
        LABEL_SCHEMA, *((doc_id, is_good) for doc_id, _, is_good, _ in rows)
    )
    train_ids = set(
        collect_sorted_values(
            labels_df.filter("pmod(xxhash64(doc_id), 3) = 0"), "doc_id"
        )
    )
    gains = [
        sum(
            1 - 2 * is_good
            for doc_id, _, is_good, value in rows
            if doc_id in train_ids and value > threshold
        )
        for threshold in range(100)
    ]
    initial_threshold = median_low(
        threshold for threshold, gain in enumerate(gains) if gain == max(gains)
    )
    holdouts = {
        stratum: [
            value
            for doc_id, lang, is_good, value in rows
            if lang == stratum and is_good and doc_id not in train_ids
        ]
        for stratum in "abc"
    }
    thresholds = {
        lang: calibrate_threshold(values, initial_threshold, 0.1 / 4)
        for lang, values in holdouts.items()
    }
    assert thresholds != {
        lang: calibrate_threshold(values, initial_threshold, 0.1)
        for lang, values in holdouts.items()
    }
    assert any(value == thresholds.get(lang) for _, lang, _, value in rows)

    documents_df = frame(
        DOCUMENT_SCHEMA,
        *((doc_id, make_text(value), lang) for doc_id, lang, _, value in rows),
    )
    results_df = apply_quality_rules(
        documents_df, labels_df, risk=RiskTolerance(0.2, 0.9)
    )
    assert collect_sorted_rows(results_df, "doc_id", "kept") == [
        (doc_id, value <= thresholds.get(lang, 100)) for doc_id, lang, _, value in rows
    ]


def test_edge_case_rows_match_sql(frame, tmp_path):
    rows = [
        (*row, None)
        for row in [
            *make_edge_case_rows(1)[:-2],
            (8, "la " * 30_000),
            (9, f"{prose(9, 12)}\n" * 3),
        ]
    ]
    frame(DOCUMENT_SCHEMA, *rows).write.parquet(str(tmp_path / "documents.parquet"))
    labels_df = frame(LABEL_SCHEMA, (5, 1), (5, 0), (7, None), (None, 1), (99, 1))
    results_df = apply_quality_rules(
        with_conflicting_columns(frame(DOCUMENT_SCHEMA, *rows)), labels_df
    )
    assert_matches_sql(
        results_df.select(*METRIC_COLUMNS).toArrow(),
        STATEMENTS["text_measures"],
        str(tmp_path),
    )
    assert collect_sorted_rows(results_df.filter("kept"), "doc_id") == [(5,), (7,)]


def test_handles_duplicate_rows_null_ids_and_empty_tables(frame):
    rows = [(*row, "en") for row in make_edge_case_rows(1)[-3:]]
    results_df = apply_quality_rules(frame(DOCUMENT_SCHEMA, *rows), frame(LABEL_SCHEMA))
    assert collect_sorted_rows(results_df, "doc_id", "kept") == [
        (None, True),
        (7, True),
        (7, True),
    ]
    assert (
        apply_quality_rules(frame(DOCUMENT_SCHEMA), frame(LABEL_SCHEMA, (1, 1))).count()
        == 0
    )


def test_rejects_invalid_risk_tolerance():
    with pytest.raises(ValueError, match="false_rejection"):
        RiskTolerance(false_rejection=0)


def test_corpus_metrics_match_sql_without_python_udfs(spark, written_plans):
    results_df = quality_rule_results(spark, get_feed_dir("sf0.01"))
    assert_matches_sql(
        results_df.select(*METRIC_COLUMNS).toArrow(),
        STATEMENTS["text_measures"],
        get_feed_dir("sf0.01"),
    )
    assert len(written_plans) > 3 and not any(
        map(PYTHON_NODE_PATTERN.search, [*written_plans, get_executed_plan(results_df)])
    )


def test_corpus_filtering_drops_low_quality_and_retains_high_quality_documents(spark):
    feed_dir = get_feed_dir("sf0.1")
    labelled_df = quality_rule_results(spark, feed_dir).join(
        spark.read.parquet(f"{feed_dir}/labels.parquet"), "doc_id"
    )
    retention_rates = dict(
        labelled_df.filter("NOT base_failed")
        .groupBy("quality")
        .agg(expr("avg(int(kept))"))
        .collect()
    )
    assert retention_rates[1] > 0.99 and retention_rates[0] < 0.05
