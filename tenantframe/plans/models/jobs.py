"""Jobs that fit models to usage data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tenantframe.operators import risk, segments, trends
from tenantframe.operators.usage import compute_usage_by_measure, build_usage_profiles
from tenantframe.session import run_concurrently
from tenantframe.sources.fleet import FleetExport
from tenantframe.sources.table import JobOutputs
from tenantframe.sources.workspace import materialize


def fit_usage_power_law(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a power law to tenant usage to estimate how heavy the tail is and where it starts."""
    fleet = FleetExport(spark, data_dir)
    return trends.fit_power_laws(
        compute_usage_by_measure(fleet["api_requests"], fleet["tenant_rows"])
    )


def forecast_shard_load(
    spark: SparkSession, data_dir: str, days_ahead: int = 7
) -> DataFrame:
    """Forecast each shard's daily requests from its trend to identify shards that will need more capacity."""
    return trends.forecast_load(
        FleetExport(spark, data_dir)["api_requests"], days_ahead
    )


def predict_incident_tenants(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train an incident risk model on usage profiles, scoring each tenant out-of-fold to avoid label leakage.

    Stores the model, which ``RiskModel.load`` can read, and its evaluation metrics on held-out tenants.
    """
    outputs = JobOutputs(spark, out_dir)
    scored_df, model, constant_folds = risk.cross_fit(
        _load_usage_profiles(FleetExport(spark, data_dir), "plan_name", "had_incident")
    )
    metrics_df = risk.evaluate_held_out_scores(scored_df).withColumn(
        "constant_folds", lit(constant_folds)
    )
    run_concurrently(
        spark,
        lambda: model.save(outputs.table("incident_model")),
        lambda: outputs.table("incident_model_quality").replace(metrics_df),
    )
    return scored_df.select("tenant_id", "had_incident", "requests", "risk_score")


def segment_tenants_by_usage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, count: int = 4
) -> DataFrame:
    """Cluster tenants into ``count`` usage segments by traffic, burstiness and storage.

    Stores the segment centroids, which ``Segments.load`` can read to assign new tenants.
    """
    segmented_df, centroids = segments.segment_tenants(
        _load_usage_profiles(FleetExport(spark, data_dir)), count
    )
    centroids.save(JobOutputs(spark, out_dir).table("segment_means"))
    return segmented_df


def _load_usage_profiles(fleet: FleetExport, *columns: str) -> DataFrame:
    tenants_df = fleet["tenants"].select("tenant_id", *columns)
    return materialize(
        build_usage_profiles(tenants_df, fleet["api_requests"], fleet["tenant_rows"])
    )
