import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, when

from tallyhouse.functions.rules import max_length, not_null, one_of
from tallyhouse.operators.audit import (
    AuditError,
    find_duplicate_id_blocks,
    find_duplicate_keys,
    find_orphan_keys,
    count_rule_violations,
)
from tallyhouse.operators.diff import changes_by_key, table_diff
from tallyhouse.operators.screening import validate_and_deduplicate
from tallyhouse.plans.audits.datasets import audited_run, validate_dataset
from tallyhouse.session import settings
from tallyhouse.sources.table import Table, optional, required
from tests.support import get_executed_plan, collect_sorted_rows

PARENT = Table("parent", required("id", "bigint"), optional("name", "string", width=2))
CHILD = Table(
    "child", required("id", "bigint"), optional("parent_id", "bigint", parent="parent")
)


def test_null_key_is_reported_even_when_not_duplicated(frame):
    assert collect_sorted_rows(
        find_duplicate_keys(frame("id int", 1, 2, 2, None), "id")
    ) == [(None, 1), (2, 2)]


@pytest.mark.parametrize(
    ("extra", "sound"), [([], True), ([-1], False), ([63], False), ([None], False)]
)
def test_id_blocks_detect_duplicate_and_null_keys(frame, extra, sound):
    ids = [-(2**63), 2**63 - 1, *range(-70, 140), *extra]
    assert (
        find_duplicate_id_blocks(frame("id bigint", *ids), "id").count() == 0
    ) is sound


def test_null_foreign_key_is_not_an_orphan(frame):
    assert collect_sorted_rows(
        find_orphan_keys(
            frame("up int", 1, 9, 9, None), "up", frame("id int", 1, None), "id"
        )
    ) == [(9, 2)]


def test_null_violates_only_not_null_and_max_length_counts_code_points(frame):
    df = frame("t string", None, "😀😀", "ab ", "ab", "AB")
    violations = count_rule_violations(
        df, [not_null("t"), max_length("t", 2), one_of("t", ["ab"])]
    )
    assert collect_sorted_rows(violations) == [
        ("t", "not_null", 1),
        ("t", "values", 3),
        ("t", "width", 1),
    ]


def test_diff_counts_duplicates_and_is_null_safe(frame):
    old = frame("a int", 1, 1, 2, None)
    new = frame("a int", None, 1, 3)
    assert collect_sorted_rows(table_diff(old, new)) == [
        (1, 2, 1),
        (2, 1, 0),
        (3, 0, 1),
    ]
    assert collect_sorted_rows(table_diff(old, old.repartition(3))) == []


@pytest.mark.parametrize("buckets", [1, 64])
def test_diff_matches_python_counter_diff(frame, buckets):
    rng = random.Random(buckets)
    old = [(rng.randrange(300), rng.choice(["a", "", None])) for _ in range(2000)]
    new = [*old[5:], *[old[9]] * 2, (None, "new"), (None, "new")]
    before, after = Counter(old), Counter(new)
    expected = {
        (*row, before[row], after[row])
        for row in before | after
        if before[row] != after[row]
    }
    diff_df = table_diff(
        frame("a int, `b.c` string", *old), frame("a int, `b.c` string", *new), buckets
    )
    assert set(collect_sorted_rows(diff_df)) == expected


@pytest.mark.parametrize(
    ("ddl", "old", "new"),
    [
        ("a int, b int", (1, None), (None, 1)),
        ("a array<int>, b array<int>", ([1, 2], []), ([1], [2])),
        ("a array<int>, b int", ([1, None], 1), ([None, 1], 1)),
        ("a struct<x: int, y: int>, b int", ((1, None), 1), ((None, 1), 1)),
    ],
)
def test_diff_detects_values_that_only_changed_position(frame, ddl, old, new):
    assert table_diff(frame(ddl, old), frame(ddl, new)).count() == 2


def test_diff_shuffles_only_rows_in_mismatched_buckets(spark, fixed_plans):
    old = spark.range(100_000)
    assert "Exchange" not in get_executed_plan(
        table_diff(old, old.selectExpr("int(99999 - id) AS id"))
    )
    diff_df = table_diff(old, old.filter("id != 7"))
    assert collect_sorted_rows(diff_df) == [(7, 1, 0)]
    assert count_shuffled_rows(diff_df) < 100


def count_shuffled_rows(executed_df):
    node = executed_df._jdf.queryExecution().executedPlan()
    while node.nodeName() != "Exchange":
        node = node.children().head()
    return node.metrics().apply("shuffleRecordsWritten").value()


@pytest.mark.parametrize(("threshold", "shuffled"), [("100k", 200), ("-1", 199_800)])
def test_diff_filters_by_row_hash_when_all_buckets_differ(
    spark, fixed_plans, threshold, shuffled
):
    old = spark.range(100_000)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        diff_df = table_diff(old, old.filter("id % 500 != 0"), buckets=8)
        assert collect_sorted_rows(diff_df) == [
            (key, 1, 0) for key in range(0, 100_000, 500)
        ]
    assert count_shuffled_rows(diff_df) == shuffled


def test_changes_by_key_reports_changed_columns_and_flags_ambiguous_keys(frame):
    ddl = "id int, `b.c` string, n array<int>"
    unchanged = [(1, "same", [1])] * 2
    old = [
        (None, "a", None),
        (2, None, [1]),
        (3, "gone", []),
        (5, "one", []),
        (5, "two", []),
        (6, "copied", []),
    ]
    new = [
        (None, "b", None),
        (2, "", [1, 2]),
        (4, "new", []),
        (5, "three", []),
        *[(6, "copied", [])] * 2,
    ]
    assert collect_sorted_rows(
        changes_by_key(
            frame(ddl, *unchanged, *old), frame(ddl, *new, *unchanged), ["id"]
        )
    ) == [
        (None, "changed", "b.c", "a", "b"),
        (2, "changed", "b.c", None, ""),
        (2, "changed", "n", "[1]", "[1, 2]"),
        (3, "removed", None, None, None),
        (4, "added", None, None, None),
        (5, "ambiguous", None, None, None),
        (6, "added", None, None, None),
    ]
    assert collect_sorted_rows(
        changes_by_key(frame("id int"), frame("id int", 1), ["id"])
    ) == [(1, "added", None, None, None)]


@pytest.mark.parametrize(
    ("parents", "used", "problem"),
    [
        ([(1, "a"), (2, None)], 2, None),
        ([(1, "a"), (3, "b")], 3, None),
        ([], None, None),
        ([], 1, "parents are missing"),
        ([(1, "a"), (2, "b")], 3, "parents are missing"),
        ([(1, "a"), (3, "b")], 2, "parents are missing"),
        ([(1, "a"), (1, "b"), (3, "c")], 2, "keys repeat"),
        ([(1, "long")], 1, "column rules"),
    ],
)
def test_validate_dataset_passes_only_without_constraint_violations(
    frame, parents, used, problem
):
    dataset = {
        PARENT: frame(PARENT.ddl, *parents),
        CHILD: frame(CHILD.ddl, (1, used), (2, None)),
    }
    if problem is None:
        validate_dataset(dataset)
    else:
        with pytest.raises(AuditError, match=problem):
            validate_dataset(dataset)


def test_audited_run_reads_back_only_key_columns(frame, warehouse, monkeypatch):
    plans = []
    parent_df = frame(PARENT.ddl, (1, "a"), (2, "b"))
    collect = type(parent_df).collect
    monkeypatch.setattr(
        type(parent_df),
        "collect",
        lambda df: plans.append(get_executed_plan(df)) or collect(df),
    )
    with audited_run(warehouse) as run:
        run.replace(PARENT, parent_df)
        run.replace(CHILD, frame(CHILD.ddl, (1, 2)))
    assert set(re.findall("ReadSchema: (\\S*)", " ".join(plans))) == {
        "struct<id:bigint>"
    }


@pytest.mark.parametrize(
    ("name", "used", "problem"),
    [("long", 1, "column rules"), ("a", 2, "parents are missing")],
)
def test_audited_run_commits_nothing_when_audit_fails(
    frame, warehouse, name, used, problem
):
    with pytest.raises(AuditError, match=problem), audited_run(warehouse) as run:
        run.replace(PARENT, frame(PARENT.ddl, (1, name)))
        run.replace(CHILD, frame(CHILD.ddl, (1, used)))
    assert warehouse.tables() == {}


def test_validate_and_deduplicate_accepts_or_rejects_every_row(frame):
    rows = [(1, "a"), (2, "b"), (2, "b"), (2, "c"), (3, "long"), (3, "z")]
    rows += [(None, "a"), (None, "a"), (4, None), (4, None)]
    accepted, rejected = validate_and_deduplicate(
        frame("id int, t string", *rows), ["id"], [max_length("t", 2)]
    )
    assert collect_sorted_rows(accepted) == [(1, "a"), (2, "b"), (3, "z"), (4, None)]
    assert collect_sorted_rows(rejected) == [
        (None, "a", "id", "missing", 2),
        (2, "b", "id", "duplicate_key", 1),
        (2, "c", "id", "duplicate_key", 1),
        (3, "long", "t", "too_long", 1),
        (4, None, "id", "duplicate_key", 1),
    ]


def test_validate_and_deduplicate_handles_skewed_key(spark, as_if_large):
    df = spark.range(1, 30_001).select(
        when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("k"), "id"
    )
    accepted, rejected = validate_and_deduplicate(df, ["k"], [])
    assert (accepted.count(), rejected.count()) == (20_001, 9_999)
    assert collect_sorted_rows(accepted.filter("k = 0")) == [(0, 3)]
