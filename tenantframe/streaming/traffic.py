"""Quota usage and noisy-neighbour alerts computed from a request stream."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from tenantframe.functions.clock import (
    HOUR_MICROS,
    MINUTE_MICROS,
    epoch_micros,
    floor_time,
    micros_to_timestamp,
    utc_timestamp_literal,
)
from tenantframe.functions.numbers import excess_over_quota
from tenantframe.operators.joins import lookup
from tenantframe.operators.usage import find_dominant_tenants
from tenantframe.session import run_concurrently
from tenantframe.sources.snapshot import BatchId
from tenantframe.sources.table import Table
from tenantframe.streaming.runner import StreamSettings, start_deduplicated_stream
from tenantframe.streaming.upserts import UpsertTable

TENANT_MINUTE_KEYS = ("tenant_id", "window_start")
SHARD_HOUR_KEYS = ("shard_id", "window_start")

_CLOSED_UNTIL_KEY = "closed_until_micros"


class QuotaUsage:
    """Tracks requests and quota overage per tenant and minute. Late requests count in their event-time window."""

    def __init__(self, table: Table, tenants: DataFrame):
        self._usage = UpsertTable(
            table, TENANT_MINUTE_KEYS, {"requests": F.sum, "minute_quota": F.max}
        )
        self._quotas = tenants.select("tenant_id", "minute_quota")

    def follow(self, requests: DataFrame, settings: StreamSettings) -> StreamingQuery:
        """Start a streaming query that deduplicates and counts incoming requests."""
        window_start = floor_time("requested_at", MINUTE_MICROS).alias("window_start")
        tenant_requests_df = requests.filter("tenant_id IS NOT NULL").select(
            "request_id", "received_at", "tenant_id", window_start
        )
        return start_deduplicated_stream(
            tenant_requests_df, "request_id", self.count, settings
        )

    def read(self) -> DataFrame:
        """Return usage as of the last micro-batch, including windows that are still open."""
        return _with_excess_requests(self._usage.read())

    def count(self, requests: DataFrame, batch: BatchId) -> None:
        """Add ``requests`` to the usage counts. They must be deduplicated and have a ``window_start`` column."""
        counts_df = requests.groupBy(*TENANT_MINUTE_KEYS).agg(
            F.count("*").alias("requests")
        )
        self._usage.upsert(lookup(counts_df, self._quotas, "tenant_id"), batch)


class FinalizedOverages:
    """An immutable record of the one-minute windows in which tenants exceeded their quota.

    Incoming requests only increment an exact ``usage`` table. Windows are finalized by calling ``close``, never by
    an event-time watermark, so batch boundaries and bad timestamps on other requests do not affect the result.
    A request is routed to ``late_requests`` instead if its delay exceeds ``max_delay`` or its window is closed.
    """

    def __init__(
        self,
        usage: Table,
        finalized: Table,
        late_requests: Table,
        tenants: DataFrame,
        max_delay: timedelta,
    ):
        self._usage = QuotaUsage(usage, tenants)
        self._settled = finalized
        self._too_late = late_requests
        self._max_delay = max_delay

    def follow(self, requests: DataFrame, settings: StreamSettings) -> StreamingQuery:
        """Start ingesting deduplicated requests. Anonymous requests have no quota and are ignored."""
        tenant_requests_df = requests.filter("tenant_id IS NOT NULL").select(
            "request_id", "tenant_id", "requested_at", "received_at"
        )
        return start_deduplicated_stream(
            tenant_requests_df, "request_id", self._store, settings
        )

    def close(self, as_of: datetime | str | None = None) -> DataFrame:
        """Finalize the windows that ended by ``as_of`` (UTC) and return all finalized overages.

        Call this once the stream has caught up. ``as_of`` defaults to ``max_delay`` ago, since any further
        request for those windows would be late anyway.
        """
        cutoff = utc_timestamp_literal(as_of or datetime.now(UTC) - self._max_delay)
        cutoff_micros = (
            self._settled.spark.range(1)
            .select(epoch_micros(floor_time(cutoff, MINUTE_MICROS)))
            .first()[0]
        )
        current = self._settled.snapshot()
        if cutoff_micros > current.properties.get(_CLOSED_UNTIL_KEY, cutoff_micros - 1):
            closing_df = self._usage.read().filter(
                ~self._is_closed()
                & (col("window_start") < micros_to_timestamp(lit(cutoff_micros)))
            )
            draft = self._settled.draft(
                closing_df.filter("excess_requests > 0"), current, append=True
            )
            self._settled.commit(
                draft.with_properties(**{_CLOSED_UNTIL_KEY: cutoff_micros})
            )
        return self._settled.read()

    def _is_closed(self) -> Column:
        cutoff_micros = self._settled.snapshot().properties.get(_CLOSED_UNTIL_KEY)
        return (
            lit(False)
            if cutoff_micros is None
            else col("window_start") < micros_to_timestamp(lit(cutoff_micros))
        )

    def _store(self, requests: DataFrame, batch: BatchId) -> None:
        windowed_df = requests.withColumn(
            "window_start", floor_time("requested_at", MINUTE_MICROS)
        )
        delay_micros = epoch_micros("received_at") - epoch_micros("requested_at")
        is_late = self._is_closed() | (
            delay_micros > self._max_delay // timedelta(microseconds=1)
        )
        run_concurrently(
            requests.sparkSession,
            lambda: self._too_late.append(windowed_df.filter(is_late), batch=batch),
            lambda: self._usage.count(windowed_df.filter(~is_late), batch),
        )


class NoisyNeighbourMonitor:
    """Maintains hourly alerts for tenants that make more than half of a shared shard's requests.

    Each micro-batch increments ``counts`` and re-evaluates all windows from its earliest request onward, so later
    data can retract an alert. Requests that took longer than ``max_delay`` to reach the collector are routed to
    ``late_requests`` instead; lateness depends only on the request itself, not on arrival order.
    """

    def __init__(
        self,
        counts: Table,
        alerts: Table,
        late_requests: Table,
        min_requests: int = 20,
        max_delay: str = "1 hour",
    ):
        self._counts = UpsertTable(
            counts, (*SHARD_HOUR_KEYS, "tenant_id"), {"requests": F.sum}
        )
        self._alerts = UpsertTable(alerts, SHARD_HOUR_KEYS, {"verdict": F.max})
        self._too_late = late_requests
        self._min_requests = min_requests
        self._is_late = expr(f"received_at > requested_at + INTERVAL {max_delay}")

    def follow(self, requests: DataFrame, settings: StreamSettings) -> StreamingQuery:
        """Start a streaming query that counts deduplicated requests and updates the alerts."""
        late_record = when(self._is_late, struct(*requests.columns)).alias("late")
        projected_df = requests.select(
            "request_id",
            "tenant_id",
            "shard_id",
            "requested_at",
            "received_at",
            late_record,
        )
        return start_deduplicated_stream(
            projected_df, "request_id", self._store, settings
        )

    def read(self) -> DataFrame:
        """Return the active alerts."""
        return (
            self._alerts.read()
            .select(*SHARD_HOUR_KEYS, "verdict.*")
            .filter("tenant_id IS NOT NULL")
            .drop("batch_no")
        )

    def _store(self, requests: DataFrame, batch: BatchId) -> None:
        window_start = floor_time("requested_at", HOUR_MICROS).alias("window_start")
        on_time_df = requests.filter(~self._is_late).filter("tenant_id IS NOT NULL")
        increments_df = on_time_df.select(
            "shard_id", window_start, "tenant_id", lit(1).alias("requests")
        )
        *_, (earliest_hour,) = run_concurrently(
            requests.sparkSession,
            lambda: self._too_late.append(
                requests.filter(self._is_late).select("late.*"), batch=batch
            ),
            lambda: self._counts.upsert(increments_df, batch),
            lambda: on_time_df.agg(
                floor_time(F.min("requested_at"), HOUR_MICROS)
            ).first(),
        )

        # This predicate is pushed down to the Parquet reader, which skips the counts for older windows.
        is_recent = (
            col("window_start") >= utc_timestamp_literal(earliest_hour)
            if earliest_hour
            else lit(False)
        )
        dominant_df = find_dominant_tenants(
            self._counts.read().filter(is_recent), SHARD_HOUR_KEYS
        )
        dominant_df = dominant_df.filter(col("shard_requests") >= self._min_requests)
        active_alerts_df = (
            self.read().filter(is_recent)
            if self._alerts.table.exists()
            else increments_df.limit(0)
        )
        alert_state = struct(
            lit(batch.number).alias("batch_no"),
            "tenant_id",
            "requests",
            "shard_requests",
        )
        updates_df = active_alerts_df.select(*SHARD_HOUR_KEYS).join(
            dominant_df, list(SHARD_HOUR_KEYS), "full"
        )
        self._alerts.upsert(
            updates_df.select(*SHARD_HOUR_KEYS, alert_state.alias("verdict")), batch
        )


def _with_excess_requests(usage_df: DataFrame) -> DataFrame:
    return usage_df.select(
        *TENANT_MINUTE_KEYS,
        "requests",
        excess_over_quota("requests", "minute_quota").alias("excess_requests"),
    )
