"""Applies streaming updates and deletes to tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, struct
from pyspark.sql.streaming import StreamingQuery

from tenantframe.operators.constraints import check
from tenantframe.operators.evolution import BATCH_BYTES, Backfill, MigrationError
from tenantframe.operators.versioning import VersionedTable
from tenantframe.operators.writes import WRITE_ORDER
from tenantframe.sources.snapshot import BatchId, Field
from tenantframe.sources.table import Table
from tenantframe.streaming.runner import (
    StreamSettings,
    follow,
    start_deduplicated_stream,
)
from tenantframe.streaming.upserts import UpsertTable


class LatestRowStates:
    """Tracks the latest write per row. Deletes are kept as tombstones so a late update cannot restore the row."""

    def __init__(self, table: Table):
        self._states = UpsertTable(
            table, ["row_id"], {"latest": F.max, "write_count": F.sum}
        )

    def follow(self, writes: DataFrame, settings: StreamSettings) -> StreamingQuery:
        """Start a streaming query that merges the updates and deletes in ``writes``."""
        changes_df = writes.filter(
            "row_id IS NOT NULL AND write_kind IN ('update', 'delete')"
        ).selectExpr(
            "row_id",
            *WRITE_ORDER,
            "received_at",
            "write_kind = 'delete' AS is_deleted",
            "if(write_kind = 'delete', NULL, content_text) AS content_text",
        )
        return start_deduplicated_stream(changes_df, "write_id", self._store, settings)

    def read(self) -> DataFrame:
        """Return each row's state and distinct write count as of the last micro-batch."""
        return self._states.read().selectExpr(
            "row_id",
            "latest.write_id AS last_write_id",
            "latest.is_deleted",
            "latest.content_text",
            "write_count",
        )

    def _store(self, writes: DataFrame, batch: BatchId) -> None:
        row_state = struct(*WRITE_ORDER, "is_deleted", "content_text")
        self._states.upsert(
            writes.select(
                "row_id", row_state.alias("latest"), lit(1).alias("write_count")
            ),
            batch,
        )


class OnlineBackfill:
    """Backfills a ``column`` whose default is derived from ``content_text``, while that text is being updated.

    The backfill rewrites only ``rows`` and the stream writes only to ``updates``, so the two can run concurrently
    and restart independently. Each row's latest update is merged on read, so the backfill cannot overwrite it,
    until ``finish`` merges the updates into the base table.
    """

    def __init__(
        self, rows: Table, updates: Table, column: Field, batch_bytes: int = BATCH_BYTES
    ):
        self.backfill = Backfill(
            rows, column, Field("last_write_id", "bigint"), batch_bytes=batch_bytes
        )
        self._updates = UpsertTable(updates, ["row_id"], {"latest": F.max})
        self._column = column

    def follow(self, writes: DataFrame, settings: StreamSettings) -> StreamingQuery:
        """Start upserting incoming updates with both the text and the new column. Duplicates have no effect."""
        derived_column = (
            expr(self._column.default).cast(self._column.type).alias(self._column.name)
        )
        text_updates_df = writes.filter(
            "write_kind = 'update' AND row_id IS NOT NULL AND content_text IS NOT NULL"
        )
        updates_df = text_updates_df.select(
            "row_id",
            struct(*WRITE_ORDER, "content_text", derived_column).alias("latest"),
        )
        return follow(updates_df, self._updates.upsert, settings)

    def read(self) -> DataFrame:
        """Return the table with updates applied, including the ``last_write_id`` of each updated row."""
        base_df = self.backfill.table.read()
        if not self._updates.table.exists():
            return base_df
        merged_columns = {
            name: coalesce(f"latest.{name}", name)
            for name in ("content_text", self._column.name)
        }
        joined_df = base_df.join(self._updates.read(), "row_id", "left")
        return joined_df.withColumns(
            {**merged_columns, "last_write_id": col("latest.write_id")}
        ).drop("latest")

    def finish(self) -> DataFrame:
        """Merge the updates into the base table, validate the new column on every row, and mark it required."""
        table = self.backfill.table
        name = self._column.name
        if self.backfill.pending():
            raise MigrationError(f"The backfill of {name} has not reached every row")
        updates_batch = BatchId(
            self._updates.table.path, self._updates.table.snapshot().version
        )
        if updates_batch.number:
            latest_df = self._updates.read().selectExpr(
                "row_id",
                "latest.content_text",
                f"latest.`{name}`",
                "latest.write_id AS last_write_id",
            )
            VersionedTable(table).merge(
                latest_df.join(table.read(), ["row_id", "last_write_id"], "anti"),
                batch=updates_batch,
            )
        constraint = check(
            f"{name}_fits",
            f"`{name}` <=> ({self._column.default})",
            name,
            "content_text",
        )
        return self.backfill.finish(constraint)
