import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from tallyhouse.operators.diff import table_diff
from tallyhouse.operators.lookup import JOIN_TYPES, find_hot_keys, skew_join
from tallyhouse.operators.matching import not_in, semi_join, without_match
from tallyhouse.session import settings
from tests.support import get_executed_plan, collect_sorted_values

ROW_COUNT = 60_000


@pytest.fixture
def facts(spark):
    """Return skewed facts: a third have join key 7, a third have a null key, and the rest span matched and unmatched keys."""
    bucket = col("id") % 3
    return spark.range(ROW_COUNT).withColumn(
        "k", when(bucket == 0, 7).when(bucket == 1, col("id") % 4999)
    )


@pytest.fixture
def parent(spark):
    return spark.range(4000).select(col("id").alias("k"), (col("id") * 2).alias("v"))


def get_max_partition_rows(df):
    return max(collect_sorted_values(df.groupBy(spark_partition_id()).count(), "count"))


@pytest.mark.parametrize("how", JOIN_TYPES)
def test_salted_join_matches_unsalted_join(as_if_large, facts, parent, how):
    lookup_df = parent.union(parent.filter("k = 7")).union(
        parent.limit(1).withColumn("k", lit(None))
    )
    salted_df = skew_join(facts, lookup_df, "k", how, spread_by="id")
    assert "_salt" in get_executed_plan(salted_df)
    assert table_diff(salted_df, facts.join(lookup_df, "k", how)).count() == 0


def test_hot_keys_are_distributed_evenly_across_partitions(
    spark, as_if_large, facts, parent
):
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        assert collect_sorted_values(find_hot_keys(facts, ["k"]), "k") == [None, 7]
        assert get_max_partition_rows(facts.join(parent, "k", "left")) >= ROW_COUNT / 3
        assert (
            get_max_partition_rows(
                skew_join(facts, parent, "k", "left", spread_by="id")
            )
            < 2 * ROW_COUNT / 16
        )


def test_uniform_keys_are_not_salted(spark, as_if_large, parent):
    assert "_salt" not in get_executed_plan(
        skew_join(
            spark.range(ROW_COUNT).withColumn("k", col("id")),
            parent,
            "k",
            spread_by="id",
        )
    )


def test_small_lookup_is_broadcast_even_when_derived_from_join(spark, parent):
    large_df = spark.range(10**12).withColumn("k", col("id") % 10)
    lookup_df = parent.join(parent.withColumnRenamed("v", "w"), "k")
    assert "Exchange hashpartitioning" not in get_executed_plan(
        skew_join(large_df, lookup_df, "k", spread_by="id")
    )


def test_skew_join_rejects_join_types_that_duplicate_unmatched_lookup_rows(
    facts, parent
):
    with pytest.raises(ValueError):
        skew_join(facts, parent, "k", "full", spread_by="id")


def test_null_fact_key_matches_nothing_in_semi_and_anti_joins(frame):
    entities_df = frame("k int", 1, 2)
    facts_df = frame("k int", 1, 1, None)
    assert collect_sorted_values(semi_join(entities_df, facts_df, "k"), "k") == [1]
    assert collect_sorted_values(without_match(entities_df, facts_df, "k"), "k") == [2]


@pytest.mark.parametrize(
    ("listed", "expected"), [([1, 1], [2]), ([1, None], []), ([], [None, 1, 2])]
)
def test_not_in_follows_sql_null_semantics(frame, listed, expected):
    assert (
        collect_sorted_values(
            not_in(
                frame("k int", 1, 2, None), "k", frame("v int", *listed), spread_by="k"
            ),
            "k",
        )
        == expected
    )


def test_not_in_does_not_broadcast_large_subquery(spark, as_if_large):
    unmatched_df = not_in(spark.range(100), "id", spark.range(98), spread_by="id")
    assert "Broadcast" not in get_executed_plan(unmatched_df)
    assert collect_sorted_values(unmatched_df, "id") == [98, 99]
