"""Trains and evaluates a model that predicts incident risk from the usage patterns of labelled tenants."""

import math
from dataclasses import dataclass
from functools import partial
from statistics import fmean
from typing import NamedTuple, Self

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    floor,
    get,
    lit,
    pmod,
    when,
    xxhash64,
)

from tenantframe.session import run_concurrently, create_small_dataframe
from tenantframe.sources.table import Table
from tenantframe.sources.workspace import materialize

LABEL_COLUMN = "had_incident"
FEATURES = {
    "traffic": "ln(1 + requests)",
    "burst": "ln(1 + peak_minute)",
    "storage": "ln(1 + stored_rows)",
    "is_idle": "CAST(requests = 0 AS double)",
    "is_free": "CAST(plan_name = 'free' AS double)",
}

_INTERCEPT = "intercept"
# Ridge (L2) penalty strength as an equivalent tenant count: it stabilizes small samples and diminishes on large ones.
_PRIOR_TENANTS = 3
_SCORE_BINS = 1000


@dataclass(frozen=True)
class RiskModel:
    """A logistic regression model with one weight per entry in ``FEATURES``, plus an intercept."""

    weights: dict[str, float]

    def score(self) -> Column:
        """Return the predicted incident probability for each usage profile row."""
        terms = (
            f"{weight!r}D * {FEATURES.get(name, '1')}"
            for name, weight in self.weights.items()
        )
        return F.expr(f"1 / (1 + exp(-({' + '.join(terms)})))")

    def save(self, table: Table) -> None:
        table.replace(
            create_small_dataframe(
                table.spark, self.weights.items(), "term string, weight double"
            )
        )

    @classmethod
    def load(cls, table: Table) -> Self:
        return cls(dict(table.read().collect()))


class CrossFitResult(NamedTuple):
    """The output of ``cross_fit``."""

    scored: DataFrame
    """The input profiles with a ``risk_score`` column."""
    model: RiskModel
    """The average of the per-fold models, used to score unlabelled tenants."""
    constant_folds: int
    """The number of intercept-only fold models (e.g. from single-class training data), which predict a base rate."""


def cross_fit(profiles_df: DataFrame, num_folds: int = 5) -> CrossFitResult:
    """Score every tenant, using out-of-fold predictions for labelled tenants.

    Folds are assigned by hashing the tenant id, so a tenant's label never leaks into its own score.
    """
    fold = pmod(xxhash64("tenant_id"), lit(num_folds)).cast("int")
    # Collapse identical examples into one weighted row, so the training set is far smaller than the tenant directory.
    examples = materialize(
        profiles_df.filter(col(LABEL_COLUMN).isNotNull())
        .groupBy(
            fold.alias("fold"),
            col(LABEL_COLUMN).cast("double").alias("label"),
            *(F.expr(expr).alias(name) for name, expr in FEATURES.items()),
        )
        .agg(count("*").alias("tenants"))
    )
    fit_tasks = (
        partial(_fit_risk_model, examples.filter(col("fold") != held_out))
        for held_out in range(num_folds)
    )
    models = run_concurrently(profiles_df.sparkSession, *fit_tasks)
    mean_model = RiskModel(
        {
            term: fmean(model.weights[term] for model in models)
            for term in models[0].weights
        }
    )
    held_out_score = get(array(*(model.score() for model in models)), fold)
    score = when(col(LABEL_COLUMN).isNull(), mean_model.score()).otherwise(
        held_out_score
    )
    constant_folds = sum(not any(map(model.weights.get, FEATURES)) for model in models)
    return CrossFitResult(
        profiles_df.withColumn("risk_score", score), mean_model, constant_folds
    )


def evaluate_held_out_scores(scored_df: DataFrame) -> DataFrame:
    """Return one row of metrics for the labelled tenants: ROC AUC, Brier score and calibration.

    The ROC curve is approximated with a fixed number of score bins; tenants in the same bin count as ties.
    """
    label = col(LABEL_COLUMN).cast("int")
    bins = (
        scored_df.filter(label.isNotNull())
        .groupBy(floor(col("risk_score") * _SCORE_BINS))
        .agg(
            F.sum(label),
            F.sum(1 - label),
            F.sum("risk_score"),
            F.sum((col("risk_score") - label) ** 2),
        )
        .collect()
    )
    positives = negatives = 0
    concordant_pairs = score_total = squared_error_total = 0.0
    for _, bin_positives, bin_negatives, bin_score_sum, bin_squared_error in sorted(
        bins
    ):
        concordant_pairs += bin_positives * (negatives + bin_negatives / 2)
        positives, negatives = positives + bin_positives, negatives + bin_negatives
        score_total, squared_error_total = (
            score_total + bin_score_sum,
            squared_error_total + bin_squared_error,
        )
    num_labelled = positives + negatives
    roc_auc = (
        concordant_pairs / (positives * negatives) if positives and negatives else None
    )
    means = (
        total / num_labelled if num_labelled else None
        for total in (positives, score_total, squared_error_total)
    )
    schema = "tenants bigint, roc_area double, incident_share double, mean_score double, brier_score double"
    return create_small_dataframe(
        scored_df.sparkSession, [(num_labelled, roc_auc, *means)], schema
    )


def _fit_risk_model(examples: DataFrame) -> RiskModel:
    class_counts = dict(examples.groupBy("label").sum("tenants").collect())
    positives = class_counts.get(1.0, 0)
    negatives = class_counts.get(0.0, 0)
    if not positives or not negatives:
        # A classifier needs both classes, so fall back to the Laplace-smoothed base rate.
        return RiskModel(
            {
                **dict.fromkeys(FEATURES, 0.0),
                _INTERCEPT: math.log((positives + 1) / (negatives + 1)),
            }
        )
    estimator = LogisticRegression(
        weightCol="tenants", regParam=_PRIOR_TENANTS / (positives + negatives), tol=1e-4
    )
    model = estimator.fit(
        VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
            examples
        )
    )
    weights = dict(zip(FEATURES, map(float, model.coefficients), strict=True))
    return RiskModel({**weights, _INTERCEPT: model.intercept})
