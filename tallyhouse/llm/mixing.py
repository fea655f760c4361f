"""Mix sources to target weights using capped water-filling.

A word budget is allocated to sources by weight. Each source is capped at ``max_epochs`` times its size, and the excess
is redistributed until no source exceeds its cap. A source allocated 2.4 epochs emits every document twice, then
samples third copies in seeded hash order until 0.4 of its words are covered. The last one sampled is the document that
best fills the remaining gap, so the target is met closely without truncating any text.

Only native Spark expressions are used. No task processes more than 1/1,024 of a source, and texts are not shuffled as
long as the sources table is small enough to broadcast.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tallyhouse.llm.rows import WORD_PATTERN, pack_row
from tallyhouse.operators.lookup import skew_join, salt_for_duplicates
from tallyhouse.operators.numbering import assign_dense_ids
from tallyhouse.sources.scratch import materialize, materialize_steps

# Documents are bucketed into 2 ** 10 hash ranges by the leading bits of their 63-bit sampling hash.
HASH_RANGE_SHIFT = 63 - 10

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> Weighting:
    """Assign weights by source name. The key None matches documents with a null source."""

    def add_weights(sources_df: DataFrame) -> DataFrame:
        cases = (
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources_df.withColumn(
            "weight", coalesce(*cases, lit(float(default_weight)))
        )

    return add_weights


def cycling_weights(*pattern: float) -> Weighting:
    """Assign weights by cycling through ``pattern``, with sources sorted in code-point order, nulls last."""

    def add_weights(sources_df: DataFrame) -> DataFrame:
        ranked_df = assign_dense_ids(sources_df, [asc_nulls_last("source")], "rank")
        weights = lit([float(weight) for weight in pattern])
        return ranked_df.withColumn(
            "weight", weights[(col("rank") - 1) % len(pattern)]
        ).drop("rank")

    return add_weights


@dataclass(frozen=True)
class MixConfig:
    """Mixing settings. ``budget_share`` of all words is allocated by weight, capped at ``max_epochs`` per source."""

    weighting: Weighting
    max_epochs: int = 3
    budget_share: float = 1.0
    seed: int = 0

    def __post_init__(self) -> None:
        if self.max_epochs < 1 or self.budget_share < 0:
            raise ValueError(
                "max_epochs must be at least 1, and budget_share must not be negative"
            )


def plan_mix(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row's sampling plan: doc_id, size, source_size, target, taken, copies and source.

    Sizes, the source's ``target`` and the sampled amount ``taken`` are word counts. Null and empty texts have size 0,
    and a null source is treated as its own source. Sources with no words or no positive weight are not sampled. If the
    budget exceeds the sum of all caps, every source stops at its cap.

    Each source's sample is within half a document of its target. Duplicate rows are sampled together, so they count as
    one large document; texts are never truncated. Ties for filling the final gap are broken by seeded hash order.
    Other columns are ignored, and empty input gives empty output.
    """
    sizes_df = materialize(_compute_document_sizes(documents, config))
    planned_df = _with_copy_counts(
        sizes_df,
        materialize_steps(
            lambda: _build_source_plans(sizes_df, config), documents.sparkSession
        ),
    )
    sampled_words = (col("copies") * col("size")).alias("taken")
    return planned_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "key.source"
    )


def mix_documents(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Return the mixed dataset, repeating each row with all its columns by the copy count from ``plan_mix``."""
    plans_df = materialize_steps(
        lambda: _build_source_plans(
            materialize(_compute_document_sizes(documents, config)), config
        ),
        documents.sparkSession,
    )
    planned_df = _with_copy_counts(
        documents.select(pack_row(), _key(), _sampling_hash(config)), plans_df
    )
    return planned_df.select("row", explode(array_repeat(lit(True), "copies"))).select(
        "row.*"
    )


def allocate_targets(
    sources_df: DataFrame, max_epochs: int, budget_share: float
) -> DataFrame:
    """Add a ``target`` word count to a materialized DataFrame with source_size and weight columns.

    Each iteration raises the water level (words per unit of weight) to redistribute the excess from capped sources.
    """
    cap = col("source_size") * max_epochs
    weight = greatest(col("weight"), lit(0.0))
    level = 0.0
    while True:
        is_capped = cap <= weight * level
        total_words, capped_words, uncapped_weight = sources_df.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight.cast("decimal(38, 18)"))),
        ).first()
        next_level = (
            (budget_share * total_words - capped_words) / float(uncapped_weight)
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources_df.withColumn(
                "target", least(cap.cast("double"), weight * level)
            )
        level = next_level


def _key() -> Column:
    """Wrap the source in a struct to get a null-safe join key."""
    return struct("source").alias("key")


def _sampling_hash(config: MixConfig) -> Column:
    return shiftrightunsigned(xxhash64(lit(config.seed), "doc_id", "text"), 1).alias(
        "draw"
    )


def _compute_document_sizes(documents: DataFrame, config: MixConfig) -> DataFrame:
    word_count = regexp_count(coalesce("text", lit("")), lit(WORD_PATTERN)).cast("long")
    return documents.select(
        "doc_id", _key(), _sampling_hash(config), word_count.alias("size")
    )


def _build_source_plans(sizes_df: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's size, target, number of full epochs (``whole``) and which hashes get an extra copy."""
    sources_df = sizes_df.groupBy("key.source").agg(F.sum("size").alias("source_size"))
    targets_df = allocate_targets(
        config.weighting(materialize(sources_df)),
        config.max_epochs,
        config.budget_share,
    )
    full_epochs = coalesce(floor(try_divide("target", "source_size")), lit(0)).cast(
        "int"
    )
    remainder = col("target") - full_epochs * col("source_size")
    plans_df = targets_df.select(
        _key(),
        "source_size",
        "target",
        full_epochs.alias("whole"),
        remainder.alias("rest"),
    )
    cutoffs_df = materialize(
        _find_sampling_cutoffs(
            sizes_df, plans_df.select("key", "rest").filter("rest > 0")
        )
    )
    return plans_df.drop("rest").join(
        _select_fillers(sizes_df, cutoffs_df), "key", "left"
    )


def _find_sampling_cutoffs(sizes_df: DataFrame, remainders_df: DataFrame) -> DataFrame:
    """Find the hash cutoff (``last_draw``) that fits each source's remaining budget (``rest``), and the budget left.

    The search first finds the hash range that contains the cutoff, then the hash within that range.
    """

    def find_first_over_budget(df: DataFrame, order_col: str) -> DataFrame:
        words_before = F.sum("size").over(
            Window.partitionBy("key").orderBy(order_col)
        ) - col("size")
        return (
            df.withColumn("rest", col("rest") - words_before)
            .filter("rest >= 0 AND rest < size")
            .drop("size")
        )

    sizes_df = sizes_df.withColumn("stretch", shiftright("draw", HASH_RANGE_SHIFT))
    total_size = F.sum("size").alias("size")
    cutoff_ranges_df = find_first_over_budget(
        sizes_df.groupBy("key", "stretch").agg(total_size).join(remainders_df, "key"),
        "stretch",
    )
    in_range_df = skew_join(
        sizes_df,
        materialize(cutoff_ranges_df),
        ["key", "stretch"],
        spread_by=salt_for_duplicates("draw"),
    )
    cutoffs_df = find_first_over_budget(
        in_range_df.groupBy("key", "rest", "draw").agg(total_size), "draw"
    )
    return cutoffs_df.select("key", (col("draw") - 1).alias("last_draw"), "rest")


def _select_fillers(sizes_df: DataFrame, cutoffs_df: DataFrame) -> DataFrame:
    """Return each source's cutoff (``last_draw``) and the hash above it, if any, that best fills the gap (``filler``)."""
    candidates_df = skew_join(
        sizes_df, cutoffs_df, "key", spread_by=salt_for_duplicates("draw")
    )
    candidates_df = candidates_df.filter("draw > last_draw AND size < 2 * rest")
    residuals_df = candidates_df.groupBy("key", "rest", "draw").agg(
        F.abs(F.sum("size") - col("rest")).alias("miss")
    )
    fillers_df = (
        residuals_df.filter("miss < rest")
        .groupBy("key")
        .agg(F.min(struct("miss", "draw"))["draw"].alias("filler"))
    )
    return cutoffs_df.drop("rest").join(fillers_df, "key", "left")


def _with_copy_counts(df: DataFrame, plans_df: DataFrame) -> DataFrame:
    extra_copy = when(
        (col("draw") <= col("last_draw")) | (col("draw") == col("filler")), 1
    ).otherwise(0)
    planned_df = skew_join(df, plans_df, "key", spread_by=salt_for_duplicates("draw"))
    return planned_df.withColumn("copies", col("whole") + extra_copy)
