"""Binary classification model: a baseline rate per segment, adjusted by logistic regression.

The segment, such as a channel or root category, carries most of the signal and may have high cardinality,
so it is target-encoded as a table of smoothed rates. The other features adjust a row's odds from that baseline.
They have low cardinality, so the training data is aggregated to one weighted row per combination in a single
pass, and the regression's iterations never rescan the fact table.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import compress

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    struct,
)

from tallyhouse.operators.lookup import skew_join
from tallyhouse.sources.scratch import materialize

# Keep a feature only if its coefficient is at least this many standard errors from zero, to avoid fitting noise.
MIN_Z_SCORE = 3.0

# Round coefficients to this precision; further digits depend only on task completion order.
DECIMALS = 6

# Clip log-odds so that every predicted probability is strictly between 0 and 1.
MAX_LOG_ODDS = 30.0


@dataclass(frozen=True)
class RiskModel:
    """Fitted model. ``segments`` maps ``_segment`` to ``log_odds``; unseen segments use ``overall_log_odds``."""

    segment: str
    segments: DataFrame
    overall_log_odds: float
    intercept: float
    effects: dict[str, float]

    def predict(self, df: DataFrame, id_col: str) -> DataFrame:
        """Add a ``probability`` column with the prediction for each row."""
        with_segment_key = df.withColumn("_segment", _segment_key(self.segment))
        with_log_odds = skew_join(
            with_segment_key, self.segments, "_segment", "left", spread_by=id_col
        )
        baseline = coalesce("log_odds", lit(self.overall_log_odds)) + self.intercept
        log_odds = sum(
            (col(name) * coefficient for name, coefficient in self.effects.items()),
            start=baseline,
        )
        clipped_log_odds = greatest(
            least(log_odds, lit(MAX_LOG_ODDS)), lit(-MAX_LOG_ODDS)
        )
        return with_log_odds.select(
            *df.columns, (1 / (1 + exp(-clipped_log_odds))).alias("probability")
        )


def fit_risk_model(
    df: DataFrame, label_col: str, segment_col: str, feature_cols: Sequence[str]
) -> RiskModel:
    """Fit a model to the 0/1 ``label_col``. ``feature_cols`` must be numeric, non-null and low-cardinality."""
    grouped = df.groupBy(_segment_key(segment_col).alias("_segment"), *feature_cols)
    group_stats = grouped.agg(
        count("*").alias("trials"), F.sum(label_col).alias("events")
    )
    events = F.sum("events")
    trials = F.sum("trials")
    segment_window = Window.partitionBy("_segment")
    rate_exprs = {
        "rate": col("events") / col("trials"),
        "log_odds": _smoothed_log_odds(
            events.over(segment_window), trials.over(segment_window)
        ),
    }
    group_stats = materialize(group_stats.withColumns(rate_exprs))

    variation_checks = (F.min(name) < F.max(name) for name in ("rate", *feature_cols))
    total_trials, overall_log_odds, rate_varies, *feature_varies = group_stats.agg(
        trials, _smoothed_log_odds(events, trials), *variation_checks
    ).first()
    # Constant features carry no signal, and a constant rate leaves nothing to fit.
    candidate_cols = list(compress(feature_cols, feature_varies)) if rate_varies else []
    intercept, coefficients = _fit_significant_effects(
        group_stats, candidate_cols, total_trials
    )
    return RiskModel(
        segment_col,
        group_stats.select("_segment", "log_odds").distinct(),
        overall_log_odds or 0.0,
        intercept,
        coefficients,
    )


def _segment_key(segment_col: str) -> Column:
    """Wrap the segment in a struct to make a null-safe join key, so null is treated as its own segment."""
    return struct(col(segment_col).alias("value"))


def _smoothed_log_odds(events: Column, trials: Column) -> Column:
    """Compute log-odds with Laplace (add-one) smoothing, so no segment has a probability of exactly 0 or 1."""
    return log((events + 1) / (trials - events + 1))


def _fit_significant_effects(
    group_stats: DataFrame, feature_cols: list[str], total_trials: int
) -> tuple[float, dict[str, float]]:
    """Fit a regression offset by the segment log-odds, dropping insignificant features and refitting as needed."""
    regression = GeneralizedLinearRegression(
        family="binomial",
        labelCol="rate",
        weightCol="trials",
        offsetCol="log_odds",
        tol=1e-3,
    )
    while feature_cols:
        training_df = VectorAssembler(
            inputCols=feature_cols, outputCol="features"
        ).transform(group_stats)
        model = regression.setRegParam(1 / total_trials).fit(training_df)
        significant_cols = [
            name
            for name, z in zip(feature_cols, model.summary.tValues)
            if abs(z) >= MIN_Z_SCORE
        ]
        if significant_cols == feature_cols:
            intercept, *coefficients = (
                round(float(value), DECIMALS)
                for value in (model.intercept, *model.coefficients)
            )
            return intercept, dict(zip(feature_cols, coefficients))
        feature_cols = significant_cols
    return 0.0, {}
