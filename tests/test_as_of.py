import random
from collections import Counter

import pyarrow.parquet as pq

from tallyhouse.operators.as_of import as_of_join
from tests.support import (
    list_parquet_files,
    get_executed_plan,
    collect_sorted_rows,
    list_scratch_dirs,
)


def test_as_of_join_matches_brute_force_lookup(frame, as_if_large):
    rng = random.Random(0)

    def sample_key_and_time():
        return rng.choice([None, 1, 1, 1, *range(2, 9)]), rng.choice(
            [None, 20, 20, *range(0, 40, 3)]
        )

    history = [(*sample_key_and_time(), rng.randrange(5)) for _ in range(120)]
    rows = [(n // 2, *sample_key_and_time()) for n in range(400)] + [(0, 1, 20)] * 3

    def get_latest_version(key, as_of):
        candidates = (
            row[1:]
            for row in history
            if None not in (*row, as_of) and row[0] == key and row[1] <= as_of
        )
        return max(candidates, default=(None, None))

    left_df = frame("id int, key int, at int", *rows).selectExpr(
        "*", "map('k', id) AS tags"
    )
    joined = as_of_join(
        left_df,
        frame("key long, since int, version int", *history),
        "key",
        "at",
        "since",
    )
    assert Counter(collect_sorted_rows(joined.drop("tags"))) == Counter(
        (*row, *get_latest_version(*row[1:])) for row in rows
    )


def test_skewed_key_and_timestamp_is_split_across_tasks(spark, as_if_large):
    left_df = spark.range(8000).selectExpr(
        "id", "if(id % 10 = 0, id, 0) AS key", "5 AS at"
    )
    history_df = spark.range(8000).selectExpr("0 AS key", "5 AS since", "id AS version")
    existing_dirs = list_scratch_dirs(spark)
    joined = as_of_join(left_df, history_df, "key", "at", "since")
    row_counts = [
        pq.read_metadata(path).num_rows
        for new_dir in list_scratch_dirs(spark) - existing_dirs
        for path in list_parquet_files(new_dir)
    ]
    assert 0 < max(row_counts) < 6000 and "hashpartitioning" not in get_executed_plan(
        joined
    )
    assert collect_sorted_rows(joined.groupBy("version").count()) == [
        (None, 799),
        (7999, 7201),
    ]


def test_handles_empty_input_on_either_side(frame):
    left_df = frame("key int, at int", (1, 1))
    history_df = frame("key int, since int", (1, 1))
    assert collect_sorted_rows(
        as_of_join(left_df, history_df.limit(0), "key", "at", "since")
    ) == [(1, 1, None)]
    assert (
        collect_sorted_rows(
            as_of_join(left_df.limit(0), history_df, "key", "at", "since")
        )
        == []
    )
