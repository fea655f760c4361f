"""Parallel reader for text files whose records may contain line breaks inside quotes.

A task that starts in the middle of a file does not know whether it is inside quotes, but it can compute each line's
state transition for both cases: a line preserves the quote state, toggles it, or resets it to a fixed value. These
transitions compose into one per split, and the split transitions determine each split's initial state. Each split then
assigns its lines up to the first record boundary to an earlier split, and assembles the remaining lines into records.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    bool_and,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    format_string,
    inline,
    isnotnull,
    last,
    lead,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    regexp_replace,
    sort_array,
    struct,
    when,
)

from tallyhouse.operators.lookup import skew_join
from tallyhouse.sources.scratch import materialize

SPLIT_KEY = ["file", "split"]

MAX_RECORD_BYTES = 64 << 20


class LineTransition(NamedTuple):
    """Parser state after the line in ``value``: whether a quote is still open, and whether the line ends a record."""

    is_open: Column
    ends: Column


def assemble_records(
    text_df: DataFrame,
    outside: LineTransition,
    inside: LineTransition,
    max_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Assemble records from an LF-delimited text scan, given the line transitions from outside and inside quotes.

    Each ``record`` comes with its ``file``, the ``split`` and ``line`` that order it within the file, and an
    ``is_first`` flag. The CR of a terminating CRLF is stripped. An unterminated record runs to the end of its file.
    A record that continues onto another line after ``max_bytes`` (e.g. after an unmatched quote) raises an error, so
    that no task buffers the rest of a file.
    """
    lines = text_df.select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("line"),
        "value",
        _as_struct(outside).alias("outside"),
        _as_struct(inside).alias("inside"),
    )
    # Materialize to pin the split boundaries, which Spark may choose differently for each scan.
    lines = materialize(lines)
    joined = skew_join(
        lines,
        materialize(_resolve_split_boundaries(lines, max_bytes)),
        SPLIT_KEY,
        spread_by="line",
    )
    joined = joined.withColumn(
        "is_first", (col("split") == 0) & (col("line") == col("first_line"))
    )
    stays_in_split = (col("line") > col("first_end")).eqNullSafe(True)
    is_complete_record = stays_in_split & col("is_plain")
    fragments = joined.filter(~is_complete_record).withColumn(
        "owner", when(stays_in_split, col("split")).otherwise(col("began"))
    )
    records = (
        joined.filter(is_complete_record)
        .select(*SPLIT_KEY, "line", "is_first", "value")
        .unionByName(_concat_record_lines(fragments, max_bytes))
    )
    return records.withColumn("record", regexp_replace("value", r"\r\z", "")).drop(
        "value"
    )


def _resolve_split_boundaries(lines: DataFrame, max_bytes: int) -> DataFrame:
    """Return each split's ``first_end`` of a record, the split where that record ``began``, and its ``is_plain`` flag."""
    preceding = _preceding_rows_window(Window.partitionBy("file").orderBy("split"))
    splits = _with_prior_quote_state(
        _compute_split_transitions(lines), preceding
    ).withColumn("first_end", _select_transition()["ends"])
    splits = splits.withColumn(
        "began", F.max(when(isnotnull("first_end"), col("split"))).over(preceding)
    )
    bytes_spanned = col("split") - F.min("split").over(
        Window.partitionBy("file", "began")
    )
    is_plain = (col("is_plain") & ~_starts_inside_quotes()).alias("is_plain")
    return splits.select(
        *SPLIT_KEY,
        "first_line",
        "first_end",
        is_plain,
        _enforce_max_record_bytes("began", bytes_spanned, max_bytes),
    )


def _compute_split_transitions(lines: DataFrame) -> DataFrame:
    """Compute each split's transition for both initial states; ``ends`` is the ID of the first line to end a record.

    A plain line preserves the quote state, and ends a record when outside quotes. Only the first and last plain
    lines of each split are evaluated.
    """
    is_plain = col("outside.ends") & col("inside.is_open")
    bounds = array_distinct(array(F.min("line"), F.max("line"))).alias("bounds")
    relevant_lines = lines.groupBy(
        *SPLIT_KEY, "outside", "inside", when(~is_plain, col("line")).alias("own")
    ).agg(bounds)
    line_window = Window.partitionBy(*SPLIT_KEY).orderBy("line")
    relevant_lines = _with_prior_quote_state(
        relevant_lines.withColumn("line", explode("bounds")),
        _preceding_rows_window(line_window),
    )
    relevant_lines = relevant_lines.withColumn(
        "plain_follows", lead("line").over(line_window) > col("line") + 1
    )

    def aggregate_transition(initially_quoted: bool) -> Column:
        is_open, ends = (
            _select_transition(initially_quoted)[name]
            for name in LineTransition._fields
        )
        end_line = when(ends, col("line")).when(
            col("plain_follows") & ~is_open, col("line") + 1
        )
        return _as_struct(LineTransition(max_by(is_open, "line"), F.min(end_line)))

    return relevant_lines.groupBy(*SPLIT_KEY).agg(
        F.min("line").alias("first_line"),
        bool_and(is_plain).alias("is_plain"),
        aggregate_transition(initially_quoted=False).alias("outside"),
        aggregate_transition(initially_quoted=True).alias("inside"),
    )


def _concat_record_lines(lines: DataFrame, max_bytes: int) -> DataFrame:
    """Concatenate lines into records within each ``owner`` group, whose first line must start a record."""
    preceding = _preceding_rows_window(
        Window.partitionBy("file", "owner").orderBy("split", "line")
    )
    line_bytes = octet_length("value") + 1
    offset = col("offset")
    annotated = _with_prior_quote_state(
        lines.withColumn("offset", coalesce(F.sum(line_bytes).over(preceding), lit(0))),
        preceding,
    )
    last_end = F.max(when(_select_transition()["ends"], offset + line_bytes)).over(
        preceding
    )
    annotated = annotated.withColumn("start", coalesce(last_end, lit(0)))
    part = struct(
        "split",
        "line",
        "is_first",
        _enforce_max_record_bytes("value", offset - col("start"), max_bytes),
    )
    records = annotated.groupBy("file", "owner", "start").agg(
        sort_array(collect_list(part)).alias("parts")
    )
    record = col("parts")[0].withField("value", array_join("parts.value", "\n"))
    return records.select("file", inline(array(record)))


def _with_prior_quote_state(df: DataFrame, preceding: WindowSpec) -> DataFrame:
    """Add the toggle parity of preceding rows (``flipped``) and the base state from their last reset (``settled``)."""
    opens_quote = col("outside.is_open")
    stays_open = col("inside.is_open")
    df = df.withColumn(
        "flipped", count_if(opens_quote & ~stays_open).over(preceding) % 2 == 1
    )
    base_state = when(opens_quote == stays_open, opens_quote != col("flipped"))
    return df.withColumn("settled", last(base_state, ignorenulls=True).over(preceding))


def _starts_inside_quotes(initially_quoted: bool = False) -> Column:
    return coalesce("settled", lit(initially_quoted)) != col("flipped")


def _select_transition(initially_quoted: bool = False) -> Column:
    return when(_starts_inside_quotes(initially_quoted), col("inside")).otherwise(
        col("outside")
    )


def _enforce_max_record_bytes(
    column_name: str, bytes_spanned: Column, max_bytes: int
) -> Column:
    message = f"[MALFORMED_RECORD] %s has a record of over {max_bytes} bytes; is a quote left open?"
    error = raise_error(format_string(message, "file"))
    return (
        when(bytes_spanned > max_bytes, error)
        .otherwise(col(column_name))
        .alias(column_name)
    )


def _as_struct(transition: LineTransition) -> Column:
    return struct(
        *(column.alias(name) for name, column in transition._asdict().items())
    )


def _preceding_rows_window(ordered_window: WindowSpec) -> WindowSpec:
    return ordered_window.rowsBetween(Window.unboundedPreceding, -1)
