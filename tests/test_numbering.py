import random
from decimal import Decimal
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, input_file_name

from tallyhouse.operators.numbering import (
    forward_fill,
    assign_dense_ids,
    with_running_total,
    with_positions,
)
from tallyhouse.session import settings
from tests.support import collect_sorted_rows, collect_sorted_values


@pytest.mark.parametrize("partitions", ["1", "7"])
def test_ids_are_dense_regardless_of_key_gaps_and_partitioning(
    spark, frame, as_if_large, partitions
):
    keys = [
        (-(2**62), 1),
        *((5, n) for n in range(200)),
        (200_001, 1),
        (2**62, -1),
        (2**62, 4),
    ]
    shuffled = frame("a bigint, b int", *random.Random(0).sample(keys, len(keys)))
    with settings(spark, {"spark.sql.shuffle.partitions": partitions}):
        numbered = assign_dense_ids(shuffled, ["a", "b"], "n")
    assert collect_sorted_rows(numbered) == [(*key, n) for n, key in enumerate(keys, 1)]


def test_skewed_leading_key_is_distributed_across_tasks(spark, as_if_large):
    numbered = assign_dense_ids(
        spark.range(8000).withColumn("a", col("id") % 100 == 0), ["a", "id"], "n"
    )
    assert (
        max(collect_sorted_values(numbered.groupBy(input_file_name()).count(), "count"))
        < 3000
    )


def test_dense_ids_with_fewer_rows_than_tasks(frame, as_if_large):
    assert collect_sorted_rows(assign_dense_ids(frame("a int"), ["a"], "n")) == []
    assert collect_sorted_rows(
        assign_dense_ids(frame("a int", 9, None), ["a"], "n")
    ) == [(None, 1), (9, 2)]


def test_running_totals_accumulate_across_partitions(frame, as_if_large):
    amounts = [
        None if n % 7 == 0 else Decimal(n * 37 % 101 - 50) / 4 for n in range(120)
    ]
    df = frame("id int, amount decimal(9,2)", *enumerate(amounts))
    running_totals = with_running_total(
        df, ["id"], "amount", place_as="place", total_as="so_far"
    )
    assert collect_sorted_rows(running_totals, "place", "so_far") == list(
        enumerate(accumulate(amount or 0 for amount in amounts), 1)
    )


@pytest.mark.parametrize("given", [[], [3], [199], [60, 61, 62, 170]])
def test_forward_fill_propagates_across_all_null_partitions(frame, as_if_large, given):
    df = frame(
        "id int, value int",
        *((n, -n if n in given else None) for n in reversed(range(200))),
    )
    expected = [
        (n, min((-index for index in given if index <= n), default=None))
        for n in range(200)
    ]
    assert collect_sorted_rows(forward_fill(df, ["id"], "value")) == expected


@pytest.mark.parametrize("keys", [[5, 6, 7], [-(2**63), 0, 2**63 - 1], []])
def test_positions_with_and_without_gaps(frame, keys):
    indexed, count = with_positions(frame("id bigint", *reversed(keys)), "id")
    assert count == len(keys)
    assert collect_sorted_rows(indexed, "position", "id") == list(enumerate(keys))
