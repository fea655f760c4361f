import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.operators.audit import BatchRejectedError
from tallyhouse.sources import key_search
from tallyhouse.sources.key_search import (
    MAX_LISTED_KEYS,
    MAX_RANGES,
    HistogramBin,
    covering_ranges,
    with_keys,
)
from tallyhouse.sources.table import Table, required
from tests.support import collect_sorted_rows, scanned

IDS = Table("ids", required("id", "bigint"))


@given(st.dictionaries(st.integers(-500, 500), st.integers(1, 900), max_size=120))
def test_covering_ranges_respect_range_and_listed_key_limits(counts):
    bins = [
        HistogramBin(key_count, 1000 * bin_index, 1000 * bin_index + key_count - 1)
        for bin_index, key_count in counts.items()
    ]
    ranges = covering_ranges(bins)
    uncovered_bins = [
        key_bin
        for key_bin in bins
        if not any(
            low <= key_bin.lowest and key_bin.highest <= high for low, high in ranges
        )
    ]
    assert (
        len(ranges) <= MAX_RANGES
        and sum(key_bin.ids for key_bin in uncovered_bins) <= MAX_LISTED_KEYS
    )


def test_covering_ranges_merge_across_gaps_below_min_gap():
    bins = [
        HistogramBin(5000, min_key, min_key + 4999)
        for min_key in (0, 5000, 10_050, 20_000)
    ]
    assert covering_ranges(bins, min_gap=1000) == [(0, 15_049), (20_000, 24_999)]


@pytest.mark.parametrize(
    "wanted",
    [
        [],
        [None],
        [None, *range(10)],
        [*range(100, 200), *range(700, 750), 3, 400, 400, -77],
        [-(2**63), 2**63 - 1, None, *range(50)],
        random.Random(0).sample(range(-2000, 2000), 300),
    ],
)
def test_with_keys_returns_each_match_once_for_any_key_distribution(
    frame, as_if_large, monkeypatch, wanted
):
    monkeypatch.setattr(key_search, "MAX_LISTED_KEYS", 10)
    stored_keys = [None, -(2**63), *range(-1000, 1000), 2**63 - 1]
    matched_df = with_keys(
        frame("id long", *stored_keys), frame("id long", *wanted), ["id"]
    )
    assert collect_sorted_rows(matched_df) == [
        (key,) for key in stored_keys if key in wanted
    ]


def test_outlier_keys_in_large_batch_do_not_trigger_full_table_scan(
    spark, frame, warehouse, fixed_plans, as_if_large
):
    warehouse.replace(
        IDS, spark.range(0, 50_000, 1, 10).selectExpr("id * 7919 % 50000 * 2 AS id")
    )
    batch_df = spark.range(100_000, 110_000).union(
        frame("id long", 50_000, *range(1, 100_000, 500))
    )
    assert (
        scanned(warehouse.read_keys(IDS, batch_df), IDS.name, "numOutputRows") == 5000
    )
    with pytest.raises(BatchRejectedError, match="1 of 10201 rows"):
        warehouse.append(IDS, batch_df)
