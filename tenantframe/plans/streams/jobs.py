"""Streaming jobs that process all available files of an export and then stop.

Rerun a job with the same ``out_dir`` to ingest new files or to resume after an interruption. For a long-running
query, call the ``follow`` method that the job uses with a trigger interval in its settings.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tenantframe.operators.evolution import BATCH_BYTES
from tenantframe.plans.migrations.columns import CONTENT_BYTES_FIELD
from tenantframe.session import run_concurrently
from tenantframe.sources.fleet import FleetExport
from tenantframe.sources.table import JobOutputs
from tenantframe.streaming.access import GuardedIngest, StreamingGrants
from tenantframe.streaming.changes import OnlineBackfill, LatestRowStates
from tenantframe.streaming.runner import StreamSettings
from tenantframe.streaming.traffic import (
    NoisyNeighbourMonitor,
    QuotaUsage,
    FinalizedOverages,
)


def stream_session_grants(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update a session's grant on every incoming login, so that a reused session never retains stale privileges."""
    fleet = FleetExport(spark, data_dir)
    outputs = JobOutputs(spark, out_dir)
    grants = StreamingGrants(outputs.table("live_sessions"))
    grants.follow(
        fleet.stream("logins"), _build_stream_settings(outputs, "grants")
    ).awaitTermination()
    return grants.read()


def stream_guarded_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Check incoming inserts against the security policy, storing accepted rows and quarantining the rest."""
    fleet = FleetExport(spark, data_dir)
    outputs = JobOutputs(spark, out_dir)
    ingest = GuardedIngest(
        outputs.table("ingested_rows"),
        outputs.table("refused_rows"),
        fleet["session_details"],
    )
    ingest.follow(
        fleet.stream("row_writes"), _build_stream_settings(outputs, "ingest")
    ).awaitTermination()
    return ingest.read().select("write_id", "tenant_id", "content_text", "outcome")


def stream_merge_writes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the latest state of each written row, handling late, duplicate and out-of-order writes."""
    fleet = FleetExport(spark, data_dir)
    outputs = JobOutputs(spark, out_dir)
    states = LatestRowStates(outputs.table("row_states"))
    states.follow(
        fleet.stream("row_writes"), _build_stream_settings(outputs, "row_states")
    ).awaitTermination()
    return states.read()


def stream_migration_catch_up(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    min_batches: int = 4,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Backfill ``content_bytes`` in bounded batches while concurrently streaming updates to ``content_text``."""
    fleet = FleetExport(spark, data_dir)
    outputs = JobOutputs(spark, out_dir)
    table, part_bytes = fleet.checkout_in_parts(
        "tenant_rows", outputs, "row_id", min_batches
    )
    migration = OnlineBackfill(
        table,
        outputs.table("text_updates"),
        CONTENT_BYTES_FIELD,
        min(batch_bytes, part_bytes),
    )
    query = migration.follow(
        fleet.stream("row_writes"), _build_stream_settings(outputs, "migration")
    )
    run_concurrently(spark, migration.backfill.run, query.awaitTermination)
    return migration.finish().select(
        "row_id", "content_text", "content_bytes", "last_write_id"
    )


def stream_quota_usage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update each tenant's per-minute request count and quota overage as requests arrive."""
    fleet = FleetExport(spark, data_dir)
    outputs = JobOutputs(spark, out_dir)
    usage = QuotaUsage(outputs.table("quota_usage"), fleet["tenants"])
    usage.follow(
        fleet.stream("api_requests"), _build_stream_settings(outputs, "quota")
    ).awaitTermination()
    return usage.read()


def stream_noisy_neighbours(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Raise hourly noisy-neighbour alerts from the request stream, routing very late requests to ``late_requests``."""
    fleet = FleetExport(spark, data_dir)
    outputs = JobOutputs(spark, out_dir)
    monitor = NoisyNeighbourMonitor(
        *map(outputs.table, ("hourly_requests", "neighbour_alerts", "late_requests"))
    )
    monitor.follow(
        fleet.stream("api_requests"), _build_stream_settings(outputs, "neighbours")
    ).awaitTermination()
    return monitor.read()


def stream_settled_overages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_delay_hours: float = 48,
    close_at: str | None = None,
) -> DataFrame:
    """Append an immutable billing record for each finalized one-minute window in which a tenant exceeded its quota.

    After catching up, finalizes the windows that ended by ``close_at`` (UTC), by default ``max_delay_hours`` ago.
    Every request of a tenant is either counted in ``quota_usage`` or listed in ``late_requests``.
    """
    fleet = FleetExport(spark, data_dir)
    outputs = JobOutputs(spark, out_dir)
    tables = map(outputs.table, ("quota_usage", "settled_overages", "late_requests"))
    overages = FinalizedOverages(
        *tables, fleet["tenants"], timedelta(hours=max_delay_hours)
    )
    overages.follow(
        fleet.stream("api_requests"), _build_stream_settings(outputs, "overages")
    ).awaitTermination()
    return overages.close(close_at)


def _build_stream_settings(outputs: JobOutputs, name: str) -> StreamSettings:
    return StreamSettings(outputs.path(f"progress/{name}"))
