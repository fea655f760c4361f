import hashlib
from collections import Counter
from datetime import date, datetime, timedelta

from pyspark.sql.functions import col, lit

from tallyhouse.functions.columns import map_label, format_serial_name
from tallyhouse.functions.draws import ValueRange, KeyedRandom, WeightedPeriod
from tallyhouse.functions.layout import BlockAssignment, RoundRobinAssignment
from tallyhouse.operators.fanout import fan_out, fan_out_slots
from tallyhouse.operators.sampling import keyed_sample, mask_fraction, stratified_sample
from tests.support import (
    draw,
    get_executed_plan,
    collect_sorted_rows,
    collect_sorted_values,
)

KEYS = range(-5, 300)


def evaluate_for_keys(spark, column):
    """Evaluate the column expression for each key in KEYS, in key order."""
    return [
        value
        for _, value in collect_sorted_rows(
            spark.range(KEYS.start, KEYS.stop).select("id", column)
        )
    ]


def test_bucket_matches_checksum_of_salt_and_keys(spark):
    assert evaluate_for_keys(spark, KeyedRandom("id").bucket("a", 2**32)) == [
        draw("a", key, 2**32) for key in KEYS
    ]
    assert evaluate_for_keys(spark, KeyedRandom("id", lit("한")).bucket("a", 7)) == [
        draw("a", f"{key}:한", 7) for key in KEYS
    ]


def test_null_key_returns_null(frame):
    rng = KeyedRandom("a", "b")
    df = frame("a int, b int", (1, None)).select(
        rng.bucket("s", 5), rng.weighted("s", {"x": 1, "y": 1})
    )
    assert collect_sorted_rows(df) == [(None, None)]


def test_md5_buckets_are_independent_across_salts_unlike_crc32(spark):
    def count_distinct_pairs(digest):
        rng = KeyedRandom("id", digest=digest)
        return (
            spark.range(100, 1000)
            .select(rng.bucket("a", 4), rng.bucket("b", 4))
            .distinct()
            .count()
        )

    assert (count_distinct_pairs("crc32"), count_distinct_pairs("md5")) == (4, 16)
    expected = [
        int(hashlib.md5(f"a:{key}".encode()).hexdigest()[:8], 16) % 100 for key in KEYS
    ]
    assert (
        evaluate_for_keys(spark, KeyedRandom("id", digest="md5").bucket("a", 100))
        == expected
    )


def test_number_choice_and_weighted_match_reference(spark):
    rng = KeyedRandom("id")
    assert evaluate_for_keys(spark, rng.number("n", 100, 4, step=50)) == [
        100 + 50 * draw("n", key, 4) for key in KEYS
    ]
    assert evaluate_for_keys(spark, rng.choice("c", ["x", "y", "z"])) == [
        "xyz"[draw("c", key, 3)] for key in KEYS
    ]
    weighted = rng.weighted("w", {"x": 1, "never": 0, "y": 3})
    assert evaluate_for_keys(spark, weighted) == [
        "xyyy"[draw("w", key, 4)] for key in KEYS
    ]


def test_value_ranges_and_probabilities_depend_on_segment(spark):
    rng = KeyedRandom("id")
    is_even = col("id") % 2 == 0
    banded = rng.banded("b", is_even, {True: ValueRange(10, 3, 5)})
    assert evaluate_for_keys(spark, banded) == [
        None if key % 2 else 10 + 5 * draw("b", key, 3) for key in KEYS
    ]
    flagged = rng.chance("f", map_label(is_even, {True: 80}, 10))
    assert evaluate_for_keys(spark, flagged) == [
        draw("f", key, 100) < (10 if key % 2 else 80) for key in KEYS
    ]


def test_skewed_distribution_favours_hot_keys(spark):
    rng = KeyedRandom("id")
    key_counts = Counter(
        evaluate_for_keys(
            spark, rng.skewed("w", 60, rng.key("hot", 3), rng.key("all", 99))
        )
    )
    assert 0.5 < (key_counts[1] + key_counts[2] + key_counts[3]) / len(KEYS) < 0.72
    assert set(key_counts) <= set(range(1, 100))


def test_day_month_and_seasonal_day_return_expected_dates(spark):
    rng, start = KeyedRandom("id"), date(2024, 1, 31)
    assert evaluate_for_keys(spark, rng.day("d", start, 40)) == [
        start + timedelta(draw("d", key, 40)) for key in KEYS
    ]
    assert set(evaluate_for_keys(spark, rng.month("m", start, 3))) == {
        start,
        date(2024, 2, 29),
        date(2024, 3, 31),
    }
    seasons = [
        WeightedPeriod("p", date(2030, 1, 1), days=1, weight=1),
        WeightedPeriod("b", start, days=5, weight=2),
    ]
    expected = [
        start + timedelta(draw("b", key, 5)) if draw("s", key, 3) else date(2030, 1, 1)
        for key in KEYS
    ]
    assert evaluate_for_keys(spark, rng.seasonal_day("s", seasons)) == expected


def test_timestamps_ignore_daylight_saving(spark):
    rng = KeyedRandom("id")
    hours = rng.calendar_hour("ymdh", range(2024, 2025), {3: 1})
    assert evaluate_for_keys(spark, hours) == [
        datetime(2024, 3, 1 + draw("d", key, 28), draw("h", key, 24)) for key in KEYS
    ]
    before_dst_gap = lit("2024-03-10 01:30:00").cast("timestamp_ntz")
    assert set(
        evaluate_for_keys(spark, rng.after("a", before_dst_gap, 1, 1, "HOUR"))
    ) == {datetime(2024, 3, 10, 2, 30)}


def test_serial_name_is_padded_but_not_truncated(frame):
    assert collect_sorted_rows(
        frame("n int", 7, 12345).select(format_serial_name("B", "n", 3))
    ) == [("B007",), ("B12345",)]


def test_assignments_map_between_parent_and_child_ids(spark):
    children_df = spark.range(1, 7)
    round_robin = RoundRobinAssignment(3)
    blocks = BlockAssignment(2)
    parents_df = children_df.select(
        "id", round_robin.parent_of("id"), blocks.parent_of("id"), blocks.index_of("id")
    )
    assert collect_sorted_rows(parents_df) == [
        (1, 1, 1, 0),
        (2, 2, 1, 1),
        (3, 3, 2, 0),
        (4, 1, 2, 1),
        (5, 2, 3, 0),
        (6, 3, 3, 1),
    ]
    second_child_df = spark.range(1, 4).select(
        round_robin.child_of("id", lit(1)), blocks.child_of("id", lit(1))
    )
    assert collect_sorted_rows(second_child_df) == [(4, 2), (5, 4), (6, 6)]


def test_fan_out_returns_requested_row_count(frame):
    df = frame("id int, n int", (1, 0), (2, 1), (3, 3), (4, None), (5, -2))
    assert collect_sorted_rows(fan_out(df, "n"), "id", "slot") == [
        (2, 0),
        (3, 0),
        (3, 1),
        (3, 2),
    ]


def test_fan_out_slots_samples_each_slot_separately(spark):
    percents = (100, 0, 50)
    expected = [
        (key, slot)
        for key in range(50)
        for slot in (1, 2, 3)
        if draw(f"s{slot}", key, 100) < percents[slot - 1]
    ]
    assert (
        collect_sorted_rows(fan_out_slots(spark.range(50), "id", "s", percents))
        == expected
    )


def test_keyed_sample_is_independent_of_partitioning_and_other_rows(spark):
    sample_df = keyed_sample(spark.range(200), "id", "s", 30)
    expected = [key for key in range(200) if draw("s", key, 100) < 30]
    assert "Exchange" not in get_executed_plan(sample_df)
    assert collect_sorted_values(sample_df, "id") == expected
    repartitioned_df = keyed_sample(spark.range(100, 200).repartition(7), "id", "s", 30)
    assert collect_sorted_values(repartitioned_df, "id") == [
        key for key in expected if key >= 100
    ]


def test_stratified_sample_keeps_full_rate_strata_and_flagged_rows(frame):
    ddl = "id int, kind string, keep boolean"
    df = frame(ddl, (1, "all", None), (2, None, None), (3, "x", True), (4, "x", False))
    sample_df = stratified_sample(
        df, "id", "s", "kind", {"all": 1000}, 0, keep=col("keep")
    )
    assert collect_sorted_rows(sample_df, "id", "rate") == [(1, 1000), (3, 1000)]


def test_mask_fraction_is_idempotent(spark):
    masked_df = mask_fraction(
        spark.range(100).withColumn("secret", lit(1)), "secret", "id", "m", 12
    )
    expected = [
        (key, None, True) if draw("m", key, 100) < 12 else (key, 1, False)
        for key in range(100)
    ]
    assert (
        collect_sorted_rows(masked_df)
        == collect_sorted_rows(mask_fraction(masked_df, "secret", "id", "m", 12))
        == expected
    )
