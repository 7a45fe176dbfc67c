"""Peak request concurrency per shard, computed with a sweep line over request start and end times."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from tenantframe.operators.joins import lookup
from tenantframe.operators.ordered import (
    descending_key,
    first_per_key,
    running_sum,
    with_running_aggregates,
)
from tenantframe.sources.workspace import materialize

_SHARD_DAY_KEYS = ["shard_id", "load_day"]


def compute_daily_peak_concurrency(requests_df: DataFrame) -> DataFrame:
    """Return each shard's daily peak concurrency, when it first occurred, and the tenant contributing most to it.

    Concurrency is measured at request start times. Requests are deduplicated and their end times are exclusive.
    No self-join is needed: concurrency is a running sum, which is distributed across tasks for a hot shard.
    """
    timed_df = requests_df.filter("duration_ms > 0").selectExpr(
        "request_id",
        "shard_id",
        "tenant_id",
        "requested_at",
        "requested_at + INTERVAL 0.001 SECOND * duration_ms ends",
    )
    intervals_df = materialize(timed_df.distinct().drop("request_id"))
    events_df = intervals_df.selectExpr(
        "shard_id", "stack(2, requested_at, 1, ends, -1) AS (peak_at, step)"
    )
    deltas_df = events_df.groupBy("shard_id", "peak_at").agg(
        F.sum("step").alias("net"), F.max("step").alias("step")
    )
    concurrency_df = with_running_aggregates(
        deltas_df,
        ["shard_id"],
        ["peak_at"],
        {"peak_requests": running_sum("net")},
        like=events_df,
    )
    starts_df = concurrency_df.filter("step = 1").selectExpr(
        "shard_id", "date(peak_at) AS load_day", "peak_requests", "peak_at"
    )
    peaks_df = materialize(
        first_per_key(
            starts_df, _SHARD_DAY_KEYS, [descending_key("peak_requests"), "peak_at"]
        )
    )

    day_offsets = expr("explode(sequence(0, datediff(date(ends), date(requested_at))))")
    request_days_df = intervals_df.withColumn("later", day_offsets).withColumn(
        "load_day", expr("date(requested_at) + later")
    )
    tenant_counts_df = (
        lookup(
            request_days_df.filter("tenant_id IS NOT NULL"),
            peaks_df,
            _SHARD_DAY_KEYS,
            "inner",
        )
        .filter("requested_at <= peak_at AND peak_at < ends")
        .groupBy(*_SHARD_DAY_KEYS, col("tenant_id").alias("top_tenant_id"))
        .agg(count("*").alias("top_requests"))
    )
    top_tenants_df = first_per_key(
        tenant_counts_df,
        _SHARD_DAY_KEYS,
        [descending_key("top_requests"), "top_tenant_id"],
    )
    return peaks_df.join(top_tenants_df, _SHARD_DAY_KEYS, "left").fillna(
        {"top_requests": 0}
    )
