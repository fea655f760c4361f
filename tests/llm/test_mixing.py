from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, xxhash64

from tallyhouse.llm.mixing import (
    MixConfig,
    cycling_weights,
    mix_documents,
    named_weights,
    plan_mix,
)
from tallyhouse.llm.queries import source_mix
from tests.llm.support import (
    PYTHON_NODE_PATTERN,
    STATEMENTS,
    TEXT_SCHEMA,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import (
    assert_matches_sql,
    get_feed_dir,
    get_executed_plan,
    collect_sorted_rows,
)

DOCUMENT_SCHEMA = f"{TEXT_SCHEMA}, source string"


def make_documents(frame, **counts):
    sources = [source for source, count in counts.items() for _ in range(count)]
    return frame(
        DOCUMENT_SCHEMA,
        *((doc_id, "w " * 10, source) for doc_id, source in enumerate(sources)),
    )


def assert_near_targets(plan_df):
    source_stats_df = plan_df.groupBy("source", "target").agg(
        F.sum("taken"), F.max("size"), F.min("copies"), F.max("copies")
    )
    for (
        _,
        target,
        sampled_size,
        max_size,
        min_copies,
        max_copies,
    ) in source_stats_df.collect():
        assert (
            abs(sampled_size - target) <= max_size / 2
            and max_copies - min_copies <= 1
            and max_copies <= 3
        )


@pytest.mark.parametrize(
    ("weights", "budget_share", "targets"),
    [
        ({"a": 6, "b": 1, "c": 3}, 1.0, [30, 150, 820]),
        ({"a": 0, "b": 1, "c": 9}, 0.5, [0, 50, 450]),
        ({"a": 1, "b": 1}, 1.0, [30, 150, 0]),
        ({"a": 1, "b": 1, "c": 1}, 9.0, [30, 150, 2820]),
    ],
)
def test_targets_match_hand_computed_values(frame, weights, budget_share, targets):
    plan_df = plan_mix(
        make_documents(frame, a=1, b=5, c=94),
        MixConfig(named_weights(weights), budget_share=budget_share),
    )
    actual = collect_sorted_rows(
        plan_df.groupBy("source", "target").agg(F.sum("taken"))
    )
    assert actual == [
        (source, pytest.approx(target), target)
        for source, target in zip("abc", targets)
    ]


def test_skewed_source_sampling_depends_on_seed_not_partitioning(frame, as_if_large):
    documents_df = frame(
        DOCUMENT_SCHEMA,
        *((n, "w " * (n % 17), "hot" if n % 9 else f"s{n % 5}") for n in range(9000)),
    )
    plan_df = plan_mix(documents_df, MixConfig(cycling_weights(5, 2, 1)))
    assert_near_targets(plan_df)
    assert collect_sorted_rows(
        plan_mix(documents_df.repartition(5), MixConfig(cycling_weights(5, 2, 1)))
    ) == collect_sorted_rows(plan_df)
    assert collect_sorted_rows(
        plan_mix(documents_df, MixConfig(cycling_weights(5, 2, 1), seed=1))
    ) != collect_sorted_rows(plan_df)


def test_sampling_matches_greedy_reference_in_seeded_hash_order(frame):
    rows = [(n, "w " * (3 + n % 7 * 6), f"s{n % 11 % 6}") for n in range(900)]
    documents_df = frame(DOCUMENT_SCHEMA, *rows)
    plan_df = plan_mix(documents_df, MixConfig(cycling_weights(5, 2, 1), seed=4))
    hashes = dict(
        collect_sorted_rows(
            documents_df.select("doc_id", xxhash64(lit(4), "doc_id", "text"))
        )
    )
    sizes = {doc_id: len(text.split()) for doc_id, text, _ in rows}
    expected = {}
    tie_count = 0
    for source, target in set(collect_sorted_rows(plan_df, "source", "target")):
        candidates = sorted(
            (doc_id for doc_id, _, doc_source in rows if doc_source == source),
            key=lambda doc_id: hashes[doc_id] % 2**64,
        )
        full_epochs, remainder = divmod(target, sum(map(sizes.get, candidates)))
        expected |= dict.fromkeys(candidates, full_epochs)
        while sizes[candidates[0]] <= remainder:
            remainder -= sizes[candidates[0]]
            expected[candidates.pop(0)] += 1
        errors = [abs(sizes[doc_id] - remainder) for doc_id in candidates]
        if min(errors) < remainder:
            expected[candidates[errors.index(min(errors))]] += 1
            tie_count += errors.count(min(errors)) > 1
    assert (
        dict(collect_sorted_rows(plan_df, "doc_id", "copies")) == expected and tie_count
    )


def test_edge_case_rows_are_replicated_according_to_plan(frame, tmp_path):
    sources = ["empty", "empty", "Z", "😀", "￿", None, "a", "a", None]
    documents_df = frame(
        DOCUMENT_SCHEMA,
        *(
            (*row, source)
            for row, source in zip(make_edge_case_rows(1), sources, strict=True)
        ),
    )
    documents_df.write.parquet(str(tmp_path / "documents.parquet"))
    documents_df, config = with_conflicting_columns(documents_df), MixConfig(
        cycling_weights(5, 2, 1)
    )
    plan_df = plan_mix(documents_df, config)
    assert_matches_sql(
        plan_df.select(plan_df.columns[:4]).toArrow(),
        STATEMENTS["source_targets"],
        str(tmp_path),
    )
    copies = dict(collect_sorted_rows(plan_df, "doc_id", "copies"))
    assert copies == {1: 0, 2: 0, 3: 0, 4: 3, 5: 1, 6: 3, 7: 3, None: 3}
    expected = Counter(
        row for row in collect_sorted_rows(documents_df) for _ in range(copies[row[0]])
    )
    assert Counter(collect_sorted_rows(mix_documents(documents_df, config))) == expected


def test_empty_input_returns_empty_mix(frame):
    assert (
        mix_documents(frame(DOCUMENT_SCHEMA), MixConfig(cycling_weights(1))).count()
        == 0
    )


def test_corpus_targets_match_sql_without_python_udfs(spark, written_plans):
    plan_df = source_mix(spark, get_feed_dir("sf0.01"))
    assert_matches_sql(
        plan_df.select(plan_df.columns[:4]).toArrow(),
        STATEMENTS["source_targets"],
        get_feed_dir("sf0.01"),
    )
    assert_near_targets(plan_df)
    relative_errors_df = plan_df.groupBy("source", "target").agg(
        F.abs(F.sum("taken") / col("target") - 1).alias("miss")
    )
    assert relative_errors_df.agg(avg("miss")).first()[0] < 0.005
    assert len(written_plans) > 3 and not any(
        map(PYTHON_NODE_PATTERN.search, [*written_plans, get_executed_plan(plan_df)])
    )
