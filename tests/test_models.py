"""Tests that trained models hold up against simple baselines on held-out tenants and can be saved and reloaded."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tenantframe.operators import risk
from tenantframe.operators.segments import (
    MEASURES,
    ConvergenceError,
    SegmentModel,
    segment_tenants,
)
from tenantframe.operators.usage import build_usage_profiles
from tenantframe.plans.models import jobs
from tenantframe.sources.fleet import FleetExport
from tenantframe.sources.table import JobOutputs
from tenantframe.sources.workspace import materialize
from tests.support import at, collect_sorted, write_export


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def fleet(request, spark, samples):
    return FleetExport(spark, samples / request.param)


@pytest.fixture(scope="module")
def profiles(fleet):
    return materialize(
        build_usage_profiles(
            fleet["tenants"], fleet["api_requests"], fleet["tenant_rows"]
        )
    )


def roc_area(tenants_pdf, score_col):
    ranks = tenants_pdf[score_col].rank()
    is_positive = tenants_pdf.had_incident.astype(bool)
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def test_held_out_scores_have_good_auc_and_calibration(fleet, profiles, tmp_path):
    report = jobs.predict_incident_tenants(fleet.spark, fleet.data_dir, tmp_path)
    outputs = JobOutputs(fleet.spark, tmp_path)
    rescored_df = profiles.withColumn(
        "rescored", risk.RiskModel.load(outputs.table("incident_model")).score()
    )
    tenants_pdf = report.join(
        rescored_df.select("tenant_id", "peak_minute", "rescored"), "tenant_id"
    ).toPandas()
    labelled = tenants_pdf.dropna()
    unlabelled = tenants_pdf[tenants_pdf.had_incident.isna()]

    assert tenants_pdf.risk_score.between(0, 1).all()
    auc = roc_area(labelled, "risk_score")
    assert (
        auc
        >= max(roc_area(labelled, "requests"), roc_area(labelled, "peak_minute")) - 0.05
    )
    assert labelled.risk_score.mean() == pytest.approx(
        labelled.had_incident.mean(), abs=0.03
    )
    assert outputs.table(
        "incident_model_quality"
    ).read().first().roc_area == pytest.approx(auc, abs=0.005)
    assert np.allclose(unlabelled.risk_score, unlabelled.rescored)


def test_tenant_label_does_not_leak_into_own_score(spark):
    def compute_scores(first_tenant_label):
        synthetic_df = spark.range(200).selectExpr(
            "id AS tenant_id",
            "id AS requests",
            "id % 9 AS peak_minute",
            "0 AS stored_rows",
            "'free' AS plan_name",
            f"if(id = 0, {first_tenant_label}, id % 9 > 5) AS had_incident",
        )
        return [
            score
            for _, score in collect_sorted(
                risk.cross_fit(synthetic_df).scored, "tenant_id", "risk_score"
            )
        ]

    with_incident = compute_scores(True)
    without_incident = compute_scores(False)
    assert with_incident[0] == pytest.approx(without_incident[0], abs=1e-12)
    assert with_incident != pytest.approx(without_incident, abs=1e-6)


def within_cluster_sum_of_squares(points, labels):
    return sum(
        ((points[labels == label] - points[labels == label].mean(0)) ** 2).sum()
        for label in set(labels)
    )


def assert_valid_segments(segmented_df):
    tenants_pdf = segmented_df.orderBy("requests", "tenant_id").toPandas()
    points = np.log1p(tenants_pdf[list(MEASURES)].to_numpy(float))
    labels = tenants_pdf.segment_no.to_numpy()
    assert set(labels) == {1, 2, 3, 4}
    assert tenants_pdf.groupby(list(MEASURES)).segment_no.nunique().max() == 1
    centroids = np.array([points[labels == label].mean(0) for label in (1, 2, 3, 4)])
    assert list(centroids[:, 0]) == sorted(centroids[:, 0])
    nearest_labels = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(1) + 1
    assert (nearest_labels == labels).mean() >= 0.95
    quartile_labels = np.concatenate(
        [[n] * len(quartile) for n, quartile in enumerate(np.array_split(points, 4))]
    )
    assert within_cluster_sum_of_squares(
        points, labels
    ) <= within_cluster_sum_of_squares(points, quartile_labels)
    return centroids


def test_segments_are_compact_and_centroids_are_persisted(fleet, tmp_path):
    centroids = assert_valid_segments(
        jobs.segment_tenants_by_usage(fleet.spark, fleet.data_dir, tmp_path)
    )
    loaded_model = SegmentModel.load(
        JobOutputs(fleet.spark, tmp_path).table("segment_means")
    )
    assert np.allclose(loaded_model.centres, centroids)
    new_tenant_df = fleet.spark.range(1).select(
        *(lit(10**6).alias(measure) for measure in MEASURES)
    )
    assert loaded_model.assign(new_tenant_df).first().segment_no == 4


def test_all_segments_are_used_when_most_tenants_are_idle(spark):
    usage_exprs = (
        f"if(id < 150, pmod(hash(id, '{measure}'), 500), 0) AS {measure}"
        for measure in MEASURES
    )
    assert_valid_segments(
        segment_tenants(spark.range(2000).selectExpr("id AS tenant_id", *usage_exprs))[
            0
        ]
    )


def test_each_distinct_point_gets_own_segment_when_fewer_points_than_segments(frame):
    rows = [(n, n % 2, 0, 0) for n in range(9)]
    profiles_df = frame(
        "tenant_id int, requests int, peak_minute int, stored_rows int", *rows
    )
    assert set(
        collect_sorted(segment_tenants(profiles_df)[0], "requests", "segment_no")
    ) == {(0, 1), (1, 2)}


@pytest.mark.parametrize(
    ("per_day", "expected"),
    [([3], (3, 0, 3)), ([1, 2, 3], (2, 1, 10)), ([5, 0, 1], (2, -2, 0))],
)
def test_forecast_includes_idle_days_and_is_non_negative(
    spark, tmp_path, per_day, expected
):
    requests = [
        {"requested_at": at(86400 * day)}
        for day, count in enumerate(per_day)
        for _ in range(count)
    ]
    assert collect_sorted(
        jobs.forecast_shard_load(spark, write_export(tmp_path, api_requests=requests))
    ) == [(1, *expected)]


def test_cross_fit_learns_from_few_incidents_and_reports_constant_folds_with_none(
    spark,
):
    def fit(num_incidents):
        feature_exprs = [
            "id AS requests",
            "id AS peak_minute",
            "0 AS stored_rows",
            "'free' AS plan_name",
        ]
        tenants_df = spark.range(60).selectExpr(
            "id AS tenant_id", *feature_exprs, f"id < {num_incidents} AS had_incident"
        )
        return risk.cross_fit(tenants_df)

    few_incidents_fit = fit(4)
    assert few_incidents_fit.model.weights["traffic"] < 0
    assert (few_incidents_fit.constant_folds, fit(0).constant_folds) == (0, 5)


def test_segmentation_raises_when_not_converged(spark):
    usage_exprs = (
        f"bigint(pow(1.01, pow(id, 2) / 500)) AS {measure}" for measure in MEASURES
    )
    with pytest.raises(ConvergenceError):
        segment_tenants(
            spark.range(1000).selectExpr("id AS tenant_id", *usage_exprs), max_steps=1
        )
