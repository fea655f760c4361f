"""Look up a batch's keys in a large table, using predicate pushdown to skip row groups.

A batch usually has a few dense ID ranges, such as today's IDs, plus sparse IDs from across the table. A single range
covering them all would prune nothing. Dense IDs are therefore pushed down as range predicates, which use Parquet's
min/max statistics, and sparse IDs as an IN list, which uses its Bloom filters. Each needs a separate scan, since
Parquet skips a row group only if one kind of index rules out the whole predicate.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit
from pyspark.sql.types import IntegralType

from tallyhouse.operators.merge import filter_by_keys, union_all
from tallyhouse.sources.sizes import is_small, shuffled_if_many

# With an IN list of this size, a row group containing none of the IDs has at most a 2% chance of being read.
MAX_LISTED_KEYS = 2000
MAX_RANGES = 32

# Splitting a range at a smaller gap would enlarge the query plan while pruning almost nothing.
MIN_GAP = 1000

# Approximate number of equal-width histogram bins for batches that exceed MAX_LISTED_KEYS.
HISTOGRAM_BINS = 4096


class HistogramBin(NamedTuple):
    """The count, minimum and maximum of the IDs in a histogram bin."""

    ids: int
    lowest: int
    highest: int


def with_keys(
    stored_df: DataFrame, keys_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the stored rows whose key is in ``keys_df``, which is read several times and should be materialized.

    Only the first key column is used to prune the scan. The ID distribution does not affect the result.
    """
    return filter_tables_by_keys([stored_df], keys_df, key)[0]


def filter_tables_by_keys(
    dfs: Sequence[DataFrame], keys_df: DataFrame, key: Sequence[str]
) -> list[DataFrame]:
    """Filter multiple tables as in ``with_keys``, analyzing the keys only once."""
    if not all(map(is_small, dfs)):
        predicates = _build_pushdown_predicates(keys_df.select(key[0]))
        dfs = [
            df if is_small(df) else union_all(map(df.where, predicates)) for df in dfs
        ]
    lookup_keys_df = shuffled_if_many(keys_df.select(*key), keys_df.count())
    return [filter_by_keys(df, lookup_keys_df, key) for df in dfs]


def covering_ranges(
    bins: Sequence[HistogramBin], min_gap: int = 0
) -> list[tuple[int, int]]:
    """Return up to ``MAX_RANGES`` ranges at least ``min_gap`` apart, ignoring sparse bins that fit in the IN list."""
    bins_by_count = sorted(bins)
    num_sparse_bins = sum(
        total <= MAX_LISTED_KEYS for total in accumulate(b.ids for b in bins_by_count)
    )
    dense_bins = sorted(bins_by_count[num_sparse_bins:], key=lambda b: b.lowest)
    widest_gaps = sorted(
        range(1, len(dense_bins)),
        key=lambda i: dense_bins[i - 1].highest - dense_bins[i].lowest,
    )[: MAX_RANGES - 1]
    splits = sorted(
        {
            0,
            *(
                i
                for i in widest_gaps
                if dense_bins[i].lowest - dense_bins[i - 1].highest >= min_gap
            ),
            len(dense_bins),
        }
    )
    return [
        (dense_bins[start].lowest, dense_bins[end - 1].highest)
        for start, end in zip(splits, splits[1:])
    ]


def _build_pushdown_predicates(ids: DataFrame) -> list[Column]:
    """Build Parquet pushdown predicates such that each ID matches exactly one."""
    (field,) = ids.schema
    id_column = col(field.name)
    if not isinstance(field.dataType, IntegralType):
        min_id, max_id = (
            ids.agg(agg_func(id_column)).scalar() for agg_func in (F.min, F.max)
        )
        return [id_column.between(min_id, max_id) | id_column.isNull()]

    range_predicate, in_list = lit(False), {
        value for (value,) in ids.distinct().take(MAX_LISTED_KEYS + 1)
    }
    if len(in_list) > MAX_LISTED_KEYS:
        range_predicate = reduce(
            or_,
            (
                id_column.between(*bounds)
                for bounds in covering_ranges(_build_id_histogram(ids), MIN_GAP)
            ),
            range_predicate,
        )
        in_list = {
            value
            for (value,) in ids.filter(~range_predicate | id_column.isNull())
            .distinct()
            .collect()
        }
    if None in in_list:
        range_predicate |= id_column.isNull()
    in_list_sql = ", ".join(map(str, sorted(in_list - {None})))
    return (
        [range_predicate, expr(f"`{field.name}` IN ({in_list_sql})")]
        if in_list_sql
        else [range_predicate]
    )


def _build_id_histogram(ids: DataFrame) -> list[HistogramBin]:
    non_null_df = ids.dropna().toDF("id")
    min_id, max_id = non_null_df.agg(F.min("id"), F.max("id")).first()
    bins = non_null_df.groupBy(
        expr(f"bigint(id) div {(max_id - min_id) // HISTOGRAM_BINS + 1}")
    )
    return [
        HistogramBin(*stats)
        for _, *stats in bins.agg(count("*"), F.min("id"), F.max("id")).collect()
    ]
