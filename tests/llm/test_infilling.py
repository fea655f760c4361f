"""The fill-in-the-middle transformation. All texts are made up for the tests."""

import hashlib
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import coalesce, lit

from tallyhouse.llm.infilling import (
    InfillingConfig,
    compute_split_lengths,
    fill_in_middle,
    restore_text,
)
from tallyhouse.llm.queries import infilled_documents
from tests.llm.support import (
    STATEMENTS,
    TEXT_SCHEMA,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import (
    assert_matches_sql,
    get_feed_dir,
    get_executed_plan,
    collect_sorted_rows,
)

ADDED_COLUMNS = ("n", "form", "prefix_chars", "middle_chars")


def split_prefix_middle_suffix(text, first_draw, second_draw):
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    start, end = sorted((first_draw % (len(units) + 1), second_draw % (len(units) + 1)))
    return (
        len(units),
        "".join(units[:start]),
        "".join(units[start:end]),
        "".join(units[end:]),
    )


def reference_infill(doc_id, text):
    digest = hashlib.sha256(
        f"1:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    first_draw, second_draw, fim_draw, spm_draw = (
        int(digest[start : start + 8], 16) for start in range(0, 32, 8)
    )
    n, prefix, middle, suffix = split_prefix_middle_suffix(
        text or "", first_draw, second_draw
    )
    if not text or re.search("<[PSM]>", text) or fim_draw % 100 >= 90:
        return doc_id, text or "", n, "plain", None, None
    if spm_draw % 100 < 20:
        return (
            doc_id,
            f"<S>{suffix}<P>{prefix}<M>{middle}",
            n,
            "spm",
            len(prefix),
            len(middle),
        )
    return (
        doc_id,
        f"<P>{prefix}<S>{suffix}<M>{middle}",
        n,
        "psm",
        len(prefix),
        len(middle),
    )


@given(st.text("ab Z\n\r\0é한😀<"), st.integers(0, 2**32), st.integers(0, 2**32))
def test_split_lengths_match_reference(text, first_draw, second_draw):
    n, prefix, middle, _ = split_prefix_middle_suffix(text, first_draw, second_draw)
    assert compute_split_lengths(
        InfillingConfig().units, text, first_draw, second_draw
    ) == (n, len(prefix), len(middle))


def test_split_lengths_scale_to_millions_of_units():
    assert compute_split_lengths(
        InfillingConfig().units, "ab " * 4_000_000, 8_000_000, 3
    ) == (8_000_000, 5, 12_000_000 - 5)


def test_edge_case_rows_match_reference_and_round_trip_with_all_columns(frame):
    edge_case_texts = ["<P", "<<S <M >", "P>S>M><", "a<M>b", "<S>", "😀é\n" * 5, "x"]
    rows = [
        *make_edge_case_rows(-3),
        *enumerate(edge_case_texts * 30 + [prose(n, n) for n in range(40)], 100),
    ]
    documents_df = with_conflicting_columns(frame(TEXT_SCHEMA, *rows))
    infilled_df = fill_in_middle(
        documents_df.withColumns({"form": lit(0), "cuts": lit(1)})
    )
    actual = collect_sorted_rows(infilled_df, "doc_id", "text", *ADDED_COLUMNS)
    assert sorted(actual, key=repr) == sorted(
        (reference_infill(*row) for row in rows), key=repr
    )
    assert {row[3] for row in actual} == {"plain", "psm", "spm"} and any(
        row[5] == 0 for row in actual
    )
    restored_df = infilled_df.withColumn("text", restore_text()).drop(
        "cuts", *ADDED_COLUMNS
    )
    assert collect_sorted_rows(restored_df) == collect_sorted_rows(
        documents_df.withColumn("text", coalesce("text", lit("")))
    )


def test_supports_custom_units_and_sentinels(frame):
    line_config = InfillingConfig(
        r"([^\n])*\n",
        100,
        100,
        prefix_mark="[pre]",
        middle_mark="[mid]",
        suffix_mark="[suf]",
    )
    infilled_df = fill_in_middle(
        frame(TEXT_SCHEMA, *((n, "one <P>\ntwo\n!") for n in range(40))), line_config
    )
    assert set(collect_sorted_rows(infilled_df, "n", "form", "prefix_chars")) == {
        (3, "spm", chars) for chars in (0, 8, 12, 13)
    }
    assert set(collect_sorted_rows(infilled_df.select(restore_text(line_config)))) == {
        ("one <P>\ntwo\n!",)
    }


@pytest.mark.parametrize(
    "options",
    [
        {"unit": "a*"},
        {"prefix_mark": "<M>"},
        {"middle_mark": "##"},
        {"suffix_mark": ""},
    ],
)
def test_rejects_irreversible_config(options):
    with pytest.raises(ValueError):
        InfillingConfig(**options)


def test_empty_input_returns_no_rows(frame):
    assert fill_in_middle(frame(TEXT_SCHEMA)).collect() == []


def test_corpus_matches_sql_with_single_udf_call_and_no_shuffle(spark):
    infilled_df = infilled_documents(spark, get_feed_dir("sf0.01"))
    assert (
        "Exchange" not in get_executed_plan(infilled_df)
        and get_executed_plan(infilled_df).count("of_batch(") == 1
    )
    assert_matches_sql(
        infilled_df.toArrow(), STATEMENTS["infilled_documents"], get_feed_dir("sf0.01")
    )
