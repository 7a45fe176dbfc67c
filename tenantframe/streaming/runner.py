"""Starts streaming queries that write each micro-batch to tables exactly once."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, unix_date
from pyspark.sql.streaming import StreamingQuery

from tenantframe.session import run_concurrently
from tenantframe.sources.layout import KeyPartitionedLayout
from tenantframe.sources.snapshot import BatchId
from tenantframe.sources.table import Table
from tenantframe.sources.workspace import briefly_stored
from tenantframe.streaming.upserts import COMPACTION_FAN_IN, append_layer

type BatchHandler = Callable[[DataFrame, BatchId], object]

_ARRIVAL_DAY_COLUMN = "arrival_day"


class StreamSettings(NamedTuple):
    """Checkpoint location and trigger settings for a streaming query."""

    progress: str
    """Shared folder for the query's checkpoint and deduplication state. Retain it as long as the query's tables."""
    every: str | None = None
    """Processing-time trigger interval, such as '10 minutes'. If unset, process all available data and stop."""


def follow(
    stream: DataFrame, handler: BatchHandler, settings: StreamSettings
) -> StreamingQuery:
    """Start a streaming query that calls ``handler`` with each micro-batch and its ``BatchId``."""
    trigger = (
        {"processingTime": settings.every} if settings.every else {"availableNow": True}
    )
    writer = stream.writeStream.trigger(**trigger).option(
        "checkpointLocation", f"{settings.progress}/checkpoint"
    )
    return writer.foreachBatch(
        lambda df, batch_number: handler(df, BatchId(settings.progress, batch_number))
    ).start()


def start_deduplicated_stream(
    stream: DataFrame, key: str, handler: BatchHandler, settings: StreamSettings
) -> StreamingQuery:
    """Like ``follow``, but deduplicate across micro-batches. Rows with the same ``key`` must be identical."""
    dedup_store = DeduplicationStore(
        Table(stream.sparkSession, f"{settings.progress}/arrivals"), key
    )

    def process_batch(df: DataFrame, batch: BatchId) -> None:
        with briefly_stored(dedup_store.unseen(df, batch)) as new_df:
            run_concurrently(
                df.sparkSession,
                lambda: dedup_store.record(new_df, batch),
                lambda: handler(new_df, batch),
            )

    return follow(stream, process_batch, settings)


class DeduplicationStore(NamedTuple):
    """Stores the keys a stream has processed, partitioned by arrival day. Keys never expire.

    A duplicate has the same ``received_at`` as its original, so a micro-batch reads only the partitions for its
    own days. Earlier batches are compacted, so each day spans few folders however long the stream has run.
    """

    table: Table
    key: str
    fan_in: int = COMPACTION_FAN_IN

    def unseen(self, df: DataFrame, batch: BatchId) -> DataFrame:
        """Return the distinct rows not seen in earlier batches. Replaying a batch returns the same rows."""
        previous = self.table.snapshot_before(batch)
        if not previous.segments:
            return df.distinct()
        days = {
            day
            for (day,) in self._entries(df)
            .select(_ARRIVAL_DAY_COLUMN)
            .distinct()
            .collect()
        }
        seen_df = self.table.read(
            previous.changed(
                segments=tuple(s for s in previous.segments if s.bucket in days)
            )
        )
        return df.join(seen_df, self.key, "anti").distinct()

    def record(self, df: DataFrame, batch: BatchId) -> None:
        append_layer(
            self.table,
            self._entries(df),
            batch,
            self.fan_in,
            KeyPartitionedLayout(_ARRIVAL_DAY_COLUMN),
        )

    def _entries(self, df: DataFrame) -> DataFrame:
        return df.select(
            self.key,
            unix_date(col("received_at").cast("date")).alias(_ARRIVAL_DAY_COLUMN),
        )
