"""Quality rules with risk-controlled cutoffs, calibrated by "Learn then Test" (Angelopoulos et al., 2021).

A rule rejects a document when a ratio, such as symbols to characters, exceeds a cutoff.

1. One third of the labelled documents is used to propose, for each rule, the cutoff that best separates good from bad.
2. Adding a common slack to all proposed cutoffs gives increasingly lenient filters. These are tested per stratum on the
   other two thirds (the holdout), from lenient to strict, with an exact binomial test on the false rejections.
3. Each stratum gets the strictest filter that passed. Fixed-sequence testing needs no multiple-testing correction, and
   a Bonferroni correction is applied across strata, so the guarantees hold for all strata simultaneously, provided
   that the labelled documents are a random sample.

Only native Spark expressions are used, and the texts are read once and never shuffled.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    ceil,
    coalesce,
    col,
    collect_list,
    count_distinct,
    desc,
    exp,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    log,
    log1p,
    percentile_approx,
    pmod,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tallyhouse.llm.rows import WORD_PATTERN, deduplicate_labels
from tallyhouse.operators.lookup import skew_join, salt_for_duplicates
from tallyhouse.sources.scratch import materialize, materialize_steps

SYMBOL_PATTERN = r"[#*$%&|<>]"
UPPERCASE_PATTERN = r"\p{Lu}"
REPEAT_WINDOW = 8

# The fixed rules that every document must pass.
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# The calibrated rules, as (numerator, denominator) metrics. Each rule caps that ratio, expressed as a percentage.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "short_words": ("n_words", "word_chars"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "repeats": ("n_repeat_words", "n_words"),
}

# With this much slack no percentage exceeds its cutoff.
MAX_SLACK = 100


@dataclass(frozen=True)
class RiskTolerance:
    """With probability ``confidence``, cutoffs reject at most ``false_rejection`` of good documents in every stratum."""

    false_rejection: float = 0.03
    confidence: float = 0.9

    def __post_init__(self) -> None:
        if not (0 < self.false_rejection < 1 and 0.5 <= self.confidence < 1):
            raise ValueError(
                "false_rejection must lie between 0 and 1, and confidence from 0.5 to below 1"
            )


def compute_text_metrics(
    documents: DataFrame, *passthrough_cols: Column | str
) -> DataFrame:
    """Return ``passthrough_cols`` and the rule metrics for each full text. Null text is treated as empty.

    n_lines counts lines containing a word, and n_dup_lines counts those that duplicate an earlier line. n_repeat_words
    counts the words covered by 8-word windows that occur more than once.
    """
    text = coalesce("text", lit(""))
    tokenized = documents.select(
        struct(*passthrough_cols).alias("keep"),
        regexp_extract_all(text, lit(WORD_PATTERN), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        regexp_count(text, lit(SYMBOL_PATTERN)).alias("n_symbols"),
        regexp_count(text, lit(UPPERCASE_PATTERN)).alias("n_capitals"),
    )
    metrics = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": col("n_symbols"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("words")),
        "n_lines": size("lines"),
        "n_capitals": col("n_capitals"),
    }
    return tokenized.select(
        "keep.*", *(metric.cast("long").alias(name) for name, metric in metrics.items())
    )


def apply_quality_rules(
    documents: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    label_col: str = "quality",
    risk: RiskTolerance = RiskTolerance(),
) -> DataFrame:
    """Return each row's doc_id, ``compute_text_metrics`` metrics, base_failed, kept and calibrated failed_rules.

    ``labels`` uses 1 for good and 0 for bad; labels are deduplicated by id, and other values are ignored. Null is its
    own stratum. A stratum with no good holdout documents, or too few for a guarantee, gets only the fixed rules. Null
    and empty texts fail the fixed rules, and texts are never truncated. A document exactly at a cutoff is kept, and
    ties between proposed cutoffs resolve to the median. Duplicate rows are preserved, empty input gives empty output,
    and other columns are ignored.
    """
    metrics = compute_text_metrics(
        documents, "doc_id", struct(col(stratum_col).alias("name")).alias("stratum")
    )
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    metrics = materialize(
        metrics.withColumn("base_failed", (col("n_words") < MIN_WORDS) | too_repetitive)
    )
    cutoffs = materialize_steps(
        lambda: calibrate_cutoffs(metrics, labels, label_col, risk),
        documents.sparkSession,
    )

    with_cutoffs = skew_join(
        metrics, cutoffs, "stratum", "left", spread_by=salt_for_duplicates("doc_id")
    )
    failed_rules = array_compact(
        array(*(when(_rule_percent(rule) > col(rule), rule) for rule in RULES))
    )
    passes_rules = ~col("base_failed") & (size(failed_rules) == 0)
    return with_cutoffs.select(
        *metrics.drop("stratum").columns,
        passes_rules.alias("kept"),
        failed_rules.alias("failed_rules")
    )


def calibrate_cutoffs(
    metrics: DataFrame, labels: DataFrame, label_col: str, risk: RiskTolerance
) -> DataFrame:
    """Return one row per holdout stratum with each rule's cutoff in percent, or null for an uninformative rule."""
    unique_labels = deduplicate_labels(labels, label_col).toDF("doc_id", "good")
    percents = struct("stratum", *(_rule_percent(rule).alias(rule) for rule in RULES))
    passing = (
        metrics.filter(~col("base_failed"))
        .groupBy("doc_id")
        .agg(F.max(percents).alias("percents"))
    )
    labelled = materialize(
        passing.join(unique_labels, "doc_id").select("doc_id", "good", "percents.*")
    )

    in_proposal_split = pmod(xxhash64("doc_id"), lit(3)) == 0
    proposed_cutoffs = _propose_cutoffs(labelled.filter(in_proposal_split))
    excess = array_max(
        array(
            lit(0), *(col(rule) - cutoff for rule, cutoff in proposed_cutoffs.items())
        )
    )
    holdout = labelled.filter(~in_proposal_split & (col("good") == 1)).select(
        "stratum", excess.alias("excess")
    )
    cutoffs = (
        (col("slack") + lit(proposed_cutoffs.get(rule))).alias(rule) for rule in RULES
    )
    return _find_certified_slack(holdout, risk).select("stratum", *cutoffs)


def max_allowed_failures(trials: Column, rate: float, alpha: Column) -> Column:
    """Return the largest k with P(Binomial(trials, rate) <= k) <= alpha, or -1 if none exists. Requires alpha <= 0.5.

    The CDF is accumulated term by term in log space, which avoids underflow without using an approximation.
    """

    def add_term(acc: Column, k: Column) -> Column:
        log_pmf = acc["term"] + log((trials - k) / (k + 1) * rate / (1 - rate))
        log_cdf = greatest(acc["tail"], log_pmf) + log1p(
            exp(-F.abs(acc["tail"] - log_pmf))
        )
        return _binomial_state(
            log_pmf, log_cdf, when(acc["tail"] <= log(alpha), k).otherwise(acc["k"])
        )

    log_prob_no_failures = trials * log1p(lit(-rate))
    initial_state = _binomial_state(log_prob_no_failures, log_prob_no_failures, lit(-1))
    return aggregate(sequence(lit(0), floor(trials * rate)), initial_state, add_term)[
        "k"
    ]


def _binomial_state(log_pmf: Column, log_cdf: Column, k: Column) -> Column:
    return struct(log_pmf, log_cdf, k).cast(
        "struct<term: double, tail: double, k: bigint>"
    )


def _propose_cutoffs(labelled: DataFrame) -> dict[str, int]:
    """Return the median of the cutoffs that maximize bad minus good rejections, for each rule with a positive gain."""
    rule_percents = labelled.unpivot("good", list(RULES), "rule", "percent")
    net_counts = rule_percents.groupBy("rule", "percent").agg(
        F.sum(1 - 2 * col("good")).alias("net")
    )
    candidates = net_counts.filter("percent > 0").withColumn(
        "cutoff", explode(sequence(lit(0), col("percent") - 1))
    )
    gains = candidates.groupBy("rule", "cutoff").agg(F.sum("net").alias("gain"))
    best_cutoffs = gains.withColumn(
        "best", F.max("gain").over(Window.partitionBy("rule"))
    ).filter("gain = best AND gain > 0")
    return dict(
        best_cutoffs.groupBy("rule").agg(percentile_approx("cutoff", 0.5)).collect()
    )


def _find_certified_slack(holdout: DataFrame, risk: RiskTolerance) -> DataFrame:
    """Return the smallest ``slack`` per stratum that passes the test. An excess above the slack is a false rejection."""
    counts = materialize(holdout.groupBy("stratum", "excess").count())
    alpha = (1 - risk.confidence) / counts.agg(count_distinct("stratum")).scalar()
    excess_histogram = sort_array(collect_list(struct("excess", "count")), asc=False)
    strata = counts.groupBy("stratum").agg(
        F.sum("count").alias("trials"), excess_histogram.alias("levels")
    )
    max_rejections = max_allowed_failures(
        col("trials"), risk.false_rejection, col("level")
    )
    with_limits = strata.withColumn("level", alpha).select(
        "stratum", max_rejections.alias("tolerable"), "levels"
    )
    cumulative_rejections = F.sum("count").over(
        Window.partitionBy("stratum").orderBy(desc("excess"))
    )
    with_limits = with_limits.select(
        "stratum", "tolerable", inline("levels")
    ).withColumn("lost", cumulative_rejections)
    required_slack = when(col("tolerable") < 0, MAX_SLACK).when(
        col("lost") > col("tolerable"), col("excess")
    )
    return with_limits.groupBy("stratum").agg(
        F.max(required_slack.otherwise(0)).alias("slack")
    )


def _rule_percent(rule: str) -> Column:
    numerator, denominator = RULES[rule]
    return ceil(try_divide(100 * col(numerator), denominator))


def _count_repeated_words(words: Column) -> Column:
    """Count the words in repeated windows. A hash check rules out most texts; the rest use an exact sort and compare."""
    starts = sequence(lit(1), size(words) - REPEAT_WINDOW + 1)
    hashes = transform(
        starts, lambda start: xxhash64(F.slice(words, start, REPEAT_WINDOW))
    )

    def build_window(start: Column) -> Column:
        return struct(
            array_join(F.slice(words, start, REPEAT_WINDOW), " ").alias("words"),
            start.alias("start"),
        )

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def has_duplicate(window: Column, index: Column) -> Column:
            return window["words"].isin(
                get(sorted_windows, index - 1)["words"],
                get(sorted_windows, index + 1)["words"],
            )

        return sort_array(F.filter(sorted_windows, has_duplicate)["start"])

    def count_covered_words(sorted_starts: Column) -> Column:
        gaps = transform(
            sorted_starts, lambda start, index: get(sorted_starts, index + 1) - start
        )
        return aggregate(
            gaps, lit(0), lambda acc, gap: acc + least(gap, lit(REPEAT_WINDOW))
        )

    exact_count = _evaluate_once(
        _evaluate_once(
            sort_array(transform(starts, build_window)), find_duplicate_starts
        ),
        count_covered_words,
    )
    all_distinct = size(array_distinct(hashes)) == size(starts)
    return (
        when(size(words) <= REPEAT_WINDOW, 0)
        .when(all_distinct, 0)
        .otherwise(exact_count)
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), lambda x: func(x))[0]
