"""Tenant usage, noisy-neighbour and quota metrics derived from the request log.

The log may contain duplicate requests, which are counted once. Every function pre-aggregates its input, so a
skewed tenant is reduced to a few rows before any grouping or join by tenant.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    get,
    lit,
    octet_length,
    posexplode,
    row_number,
    struct,
    unix_date,
)

from tenantframe.functions import ColumnOrName
from tenantframe.functions.clock import MINUTE_MICROS, floor_time
from tenantframe.functions.numbers import excess_over_quota, coalesce_zero
from tenantframe.operators.joins import lookup, union_all
from tenantframe.operators.ordered import (
    descending_key,
    running_count,
    running_sum,
    with_running_aggregates,
)
from tenantframe.operators.tenants import count_rows_per_tenant, join_tenant_metrics
from tenantframe.sources.workspace import materialize


def deduplicate_tenant_requests(
    requests: DataFrame, *columns: ColumnOrName
) -> DataFrame:
    """Return the distinct ``request_id``, ``tenant_id`` and ``columns`` of requests with a non-null tenant."""
    return (
        requests.filter("tenant_id IS NOT NULL")
        .select("request_id", "tenant_id", *columns)
        .distinct()
    )


def count_requests(requests: DataFrame, *group_by: ColumnOrName) -> DataFrame:
    """Count distinct ``requests`` by tenant and the ``group_by`` columns."""
    deduped = deduplicate_tenant_requests(requests, *group_by)
    return deduped.groupBy(*deduped.columns[1:]).agg(count("*").alias("requests"))


def count_requests_per_minute(requests: DataFrame) -> DataFrame:
    """Count distinct ``requests`` per tenant in one-minute tumbling windows, keyed by ``window_start``."""
    return count_requests(
        requests, floor_time("requested_at", MINUTE_MICROS).alias("window_start")
    )


def compute_usage_by_measure(requests: DataFrame, tenant_rows: DataFrame) -> DataFrame:
    """Return each tenant's ``usage_count`` by ``measure_name``: 'requests' made and 'rows' stored."""
    dfs_by_measure = {
        "requests": deduplicate_tenant_requests(requests),
        "rows": tenant_rows,
    }
    return union_all(
        df.groupBy(lit(name).alias("measure_name"), "tenant_id").agg(
            count("*").alias("usage_count")
        )
        for name, df in dfs_by_measure.items()
    )


def compute_pareto_ranking(usage: DataFrame, share: float = 0.8) -> DataFrame:
    """Rank tenants within each measure and flag as ``in_head`` the smallest set that covers ``share`` of the total."""
    usage = materialize(usage)
    aggs = {"rank_no": running_count(), "so_far": running_sum("usage_count")}
    ranked = with_running_aggregates(
        usage, ["measure_name"], [descending_key("usage_count"), "tenant_id"], aggs
    )
    totals = usage.groupBy("measure_name").agg(F.sum("usage_count").alias("total"))
    exact_share = Fraction(str(share))
    return lookup(ranked, totals, "measure_name").selectExpr(
        *usage.columns,
        "rank_no",
        "so_far / total AS running_share",
        f"(so_far - usage_count) * {exact_share.denominator}BD < total * {exact_share.numerator}BD AS in_head",
    )


def compute_cost_to_serve(
    tenants: DataFrame, rows: DataFrame, requests: DataFrame, writes: DataFrame
) -> DataFrame:
    """Return storage, traffic, server time and write metrics for each tenant in ``tenants``."""
    storage = rows.groupBy("tenant_id").agg(
        count("*").alias("stored_rows"),
        F.sum(octet_length("content_text")).alias("stored_bytes"),
    )
    deduped = deduplicate_tenant_requests(
        requests, "duration_ms", "response_bytes", request_day("day")
    )
    traffic = deduped.groupBy("tenant_id").agg(
        count("*").alias("requests"),
        F.sum("duration_ms").alias("busy_ms"),
        F.sum("response_bytes").alias("sent_bytes"),
        count_distinct("day").alias("active_days"),
    )
    write_counts = writes.groupBy("tenant_id").agg(
        count_distinct("write_id").alias("write_count")
    )
    return join_tenant_metrics(
        tenants.select("tenant_id", "plan_name"), storage, traffic, write_counts
    )


def build_usage_profiles(
    tenants: DataFrame, requests: DataFrame, tenant_rows: DataFrame
) -> DataFrame:
    """Add each tenant's total ``requests``, peak requests per minute and stored row count."""
    traffic = (
        count_requests_per_minute(requests)
        .groupBy("tenant_id")
        .agg(
            F.sum("requests").alias("requests"), F.max("requests").alias("peak_minute")
        )
    )
    return join_tenant_metrics(
        tenants, traffic, count_rows_per_tenant(tenant_rows, "stored_rows")
    )


def request_day(name: str) -> Column:
    """Return the request date as ``name``, based on event time rather than arrival time."""
    return col("requested_at").cast("date").alias(name)


def find_dominant_tenants(
    request_counts: DataFrame, window_keys: Sequence[str], share: float = 0.5
) -> DataFrame:
    """Given per-tenant ``requests`` counts, return multi-tenant windows whose busiest tenant exceeds ``share``."""
    window_stats = request_counts.groupBy(*window_keys).agg(
        F.max(struct("requests", "tenant_id")).alias("busiest"),
        F.sum("requests").alias("shard_requests"),
        (count("*") - 1).alias("neighbours"),
    )
    return window_stats.filter(
        f"neighbours > 0 AND busiest.requests > {share}BD * shard_requests"
    ).selectExpr(
        *window_keys,
        "busiest.tenant_id",
        "busiest.requests",
        "shard_requests",
        "busiest.requests / shard_requests AS load_share",
        "neighbours",
    )


def compute_neighbour_impact(requests: DataFrame) -> DataFrame:
    """Compare each affected tenant's request count and mean latency with and without a noisy neighbour."""
    window_keys = ["shard_id", "day"]
    daily = (
        deduplicate_tenant_requests(
            requests, "shard_id", request_day("day"), "duration_ms"
        )
        .groupBy(*window_keys, "tenant_id")
        .agg(
            count("*").alias("requests"),
            count("duration_ms").alias("timed"),
            F.sum("duration_ms").alias("busy_ms"),
        )
    )
    daily = materialize(daily)
    noisy_tenants = find_dominant_tenants(daily, window_keys).selectExpr(
        *window_keys, "tenant_id AS noisy_id"
    )
    conditions = {
        "crowded": "noisy_id != tenant_id",
        "calm": "(noisy_id != tenant_id) IS NOT TRUE",
    }
    count_exprs = [
        f"sum(if({condition}, requests, 0)) AS {label}_requests"
        for label, condition in conditions.items()
    ]
    mean_exprs = [
        f"try_divide(sum(if({condition}, busy_ms, 0)), sum(if({condition}, timed, 0))) AS {label}_mean_ms"
        for label, condition in conditions.items()
    ]
    metrics = (
        lookup(daily, noisy_tenants, window_keys)
        .groupBy("tenant_id")
        .agg(*map(expr, count_exprs + mean_exprs))
    )
    return metrics.filter("crowded_requests > 0")


def find_repeat_quota_violators(
    requests: DataFrame, tenants: DataFrame, min_days: int = 2
) -> DataFrame:
    """Return tenants that exceeded their quota on at least ``min_days`` days, with their longest streak."""
    quotas = tenants.filter("minute_quota IS NOT NULL").select(
        "tenant_id", "minute_quota"
    )
    daily_excess = (
        lookup(count_requests_per_minute(requests), quotas, "tenant_id", "inner")
        .withColumn("excess", excess_over_quota("requests", "minute_quota"))
        .filter("excess > 0")
        .groupBy("tenant_id", col("window_start").cast("date").alias("day"))
        .agg(F.sum("excess").alias("excess"))
    )
    # Gaps and islands: with one row per tenant and day, date minus row number is constant over consecutive days.
    streak_id = unix_date("day") - row_number().over(
        Window.partitionBy("tenant_id").orderBy("day")
    )
    streaks = (
        daily_excess.withColumn("streak", streak_id)
        .groupBy("tenant_id", "streak")
        .agg(
            count("*").alias("days"),
            F.max("day").alias("last_day"),
            F.sum("excess").alias("excess"),
        )
    )
    violators = streaks.groupBy("tenant_id").agg(
        F.sum("days").alias("days_over"),
        F.max("days").alias("longest_streak"),
        F.max("last_day").alias("last_day_over"),
        F.sum("excess").alias("excess_requests"),
    )
    return violators.filter(col("days_over") >= min_days)


def simulate_quotas(
    requests: DataFrame, tenants: DataFrame, trial_quotas: Sequence[int]
) -> DataFrame:
    """For each plan and trial quota, count the requests and tenants that would have been rate limited."""
    excess_by_quota = array(
        *(F.sum(excess_over_quota("requests", lit(quota))) for quota in trial_quotas)
    )
    tenant_totals = (
        count_requests_per_minute(requests)
        .groupBy("tenant_id")
        .agg(F.sum("requests").alias("requests"), excess_by_quota.alias("excesses"))
    )
    excess = get("excesses", "trial")
    return (
        tenants.join(tenant_totals, "tenant_id", "left")
        .select("*", posexplode(lit(list(trial_quotas))).alias("trial", "trial_quota"))
        .groupBy("plan_name", "trial_quota")
        .agg(
            coalesce_zero(F.sum("requests")).alias("requests"),
            coalesce_zero(F.sum(excess)).alias("limited_requests"),
            count_if(excess > 0).alias("limited_tenants"),
        )
    )
