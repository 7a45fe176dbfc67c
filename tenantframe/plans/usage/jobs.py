"""Jobs that analyse tenant usage, measure noisy-neighbour impact and simulate rate limits."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tenantframe.operators import peak_load, rate_limits, sketches, usage
from tenantframe.sources.fleet import FleetExport


def tenant_pareto(spark: SparkSession, data_dir: str, share: float = 0.8) -> DataFrame:
    """Rank tenants by requests and by stored rows, and flag the smallest set that accounts for ``share`` of each."""
    fleet = FleetExport(spark, data_dir)
    return usage.compute_pareto_ranking(
        usage.compute_usage_by_measure(fleet["api_requests"], fleet["tenant_rows"]),
        share,
    )


def tenant_cost_to_serve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each tenant's storage, traffic and server time as a basis for pricing."""
    fleet = FleetExport(spark, data_dir)
    return usage.compute_cost_to_serve(
        fleet["tenants"],
        fleet["tenant_rows"],
        fleet["api_requests"],
        fleet["row_writes"],
    )


def noisy_neighbours(
    spark: SparkSession, data_dir: str, share: float = 0.5
) -> DataFrame:
    """Find tenants that account for most of a shared shard's requests on a given day."""
    daily_counts = usage.count_requests(
        FleetExport(spark, data_dir)["api_requests"],
        "shard_id",
        usage.request_day("load_day"),
    )
    return usage.find_dominant_tenants(daily_counts, ["shard_id", "load_day"], share)


def noisy_neighbour_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each tenant's response times on days with and without a noisy neighbour."""
    return usage.compute_neighbour_impact(FleetExport(spark, data_dir)["api_requests"])


def shard_peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each shard's daily peak of concurrent requests and the tenant that contributed most to it."""
    return peak_load.compute_daily_peak_concurrency(
        FleetExport(spark, data_dir)["api_requests"]
    )


def usual_suspects(spark: SparkSession, data_dir: str, min_days: int = 2) -> DataFrame:
    """List tenants that exceeded their quota on at least ``min_days`` days."""
    fleet = FleetExport(spark, data_dir)
    return usage.find_repeat_quota_violators(
        fleet["api_requests"], fleet["tenants"], min_days
    )


def plan_quota_sizing(
    spark: SparkSession,
    data_dir: str,
    trial_quotas: Sequence[int] = (5, 10, 30, 100, 300),
) -> DataFrame:
    """Simulate the effect of each candidate rate limit on each plan, before a usage policy is published."""
    fleet = FleetExport(spark, data_dir)
    return usage.simulate_quotas(fleet["api_requests"], fleet["tenants"], trial_quotas)


def rate_limit_fixed_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the requests that exceed a tenant's quota in each fixed one-minute window."""
    fleet = FleetExport(spark, data_dir)
    return rate_limits.apply_fixed_window_limit(fleet["api_requests"], fleet["tenants"])


def rate_limit_token_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the requests that a token bucket rejects, including those in bursts that span a minute boundary."""
    fleet = FleetExport(spark, data_dir)
    return rate_limits.apply_token_bucket_limit(fleet["api_requests"], fleet["tenants"])


def approx_working_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many distinct rows and sessions each shard serves, per day and overall."""
    requests = FleetExport(spark, data_dir)["api_requests"].select(
        "*", usage.request_day("period_name")
    )
    distinct_columns = {"distinct_rows": "row_id", "distinct_sessions": "session_id"}
    return sketches.estimate_distinct_per_period(
        requests, "shard_id", "period_name", distinct_columns
    )


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p95 and p99 latency for each shard and route."""
    completed_requests = FleetExport(spark, data_dir)["api_requests"].filter(
        "duration_ms IS NOT NULL"
    )
    deduplicated_requests = completed_requests.select(
        "request_id", "shard_id", "route", "duration_ms"
    ).distinct()
    percentiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    estimates = sketches.estimate_percentiles(
        deduplicated_requests, ["shard_id", "route"], "duration_ms", percentiles
    )
    return estimates.withColumnRenamed("row_count", "requests")


def approx_heavy_keys(
    spark: SparkSession, data_dir: str, share: float = 0.002
) -> DataFrame:
    """Find the heavy-hitter tenants, shards and rows in the request log using a low-memory sketch."""
    return sketches.find_heavy_hitters(
        FleetExport(spark, data_dir)["api_requests"],
        ["tenant_id", "shard_id", "row_id"],
        share,
    )
