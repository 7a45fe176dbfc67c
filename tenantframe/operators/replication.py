"""Commits queued writes in numbered runs, records a change data feed, and syncs a replica from that feed."""

from operator import methodcaller

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tenantframe.operators.versioning import (
    ACTION_COLUMN,
    IS_DELETE_COLUMN,
    RewritePlan,
    VersionedTable,
)
from tenantframe.operators.write_queue import HANDLED, WriteQueue
from tenantframe.operators.writes import last_writes
from tenantframe.sources.snapshot import BatchId
from tenantframe.sources.table import Table

CHANGE_FEED_TABLE = "change_feed"
REPLICATED_COLUMNS = ("row_id", "tenant_id", "content_text", "row_version")

_RUN_BATCH_SOURCE = "queue runs"


class ReplicaMismatchError(RuntimeError):
    """Raised when a replica differs from its source table after applying the entire change feed."""


def commit_run(table: Table, queued_df: DataFrame, run_no: int = 1) -> None:
    """Commit unprocessed writes together with their change feed rows and processed write ids.

    Each row that existed before the first run gets this run's latest delete or update with non-null text. Inserts
    with no null fields are appended. The run uses the next unused number, at least ``run_no``. This is a no-op if
    ``run_no`` is already committed and there are no new writes.
    """
    versioned_table = VersionedTable(table)
    queue = WriteQueue(table, queued_df)
    last_run = _get_last_applied_run(table)
    if run_no <= last_run and not queue.has_work():
        return
    run_no = max(run_no, last_run + 1)
    is_original_row = (
        col("row_id")
        <= table.snapshot_before(BatchId(_RUN_BATCH_SOURCE)).properties["highest_id"]
    )
    pending_df = queue.stored()
    edits_df = pending_df.filter(
        "write_kind = 'delete' OR (write_kind = 'update' AND content_text IS NOT NULL)"
    )
    changes_df = last_writes(
        edits_df.filter(is_original_row), "write_kind", "content_text"
    )
    inserts_df = pending_df.filter("write_kind = 'insert'").selectExpr(
        "write_id last_write_id", *REPLICATED_COLUMNS[1:3]
    )

    def build_companion_records(changed_df: DataFrame) -> dict[str, DataFrame]:
        feed_df = changed_df.selectExpr(
            f"{run_no} AS run_no",
            "row_id",
            "last_write_id AS write_id",
            f"if({IS_DELETE_COLUMN}, 'delete', if({ACTION_COLUMN} = 'inserted', 'insert', 'update')) AS write_kind",
            "tenant_id",
            f"if({IS_DELETE_COLUMN}, NULL, content_text) AS content_text",
            "row_version",
        )
        return {CHANGE_FEED_TABLE: feed_df, HANDLED: pending_df.select("write_id")}

    versioned_table.merge(
        changes_df.selectExpr(
            "row_id",
            "content_text",
            "write_id last_write_id",
            f"write_kind = 'delete' {IS_DELETE_COLUMN}",
        ),
        inserts=inserts_df.dropna(),
        insert_order=["last_write_id"],
        batch=BatchId(_RUN_BATCH_SOURCE, run_no),
        records=build_companion_records,
        overwrite=["content_text"],
    )


def apply_change_feed(table: Table, replica: Table) -> None:
    """Apply outstanding change feed runs to the replica, one commit per run, without scanning the source table."""
    for run_no in range(
        _get_last_applied_run(replica) + 1, _get_last_applied_run(table) + 1
    ):
        feed_df = table.read_companion(CHANGE_FEED_TABLE).filter(
            col("run_no") == run_no
        )
        rewrite_plan = RewritePlan.around(
            replica, replica.snapshot(), methodcaller("join", feed_df, "row_id", "semi")
        )
        changes_df = feed_df.withColumn(IS_DELETE_COLUMN, col("write_kind") == "delete")
        replica.commit(
            rewrite_plan.draft("row_id", changes_df), BatchId(_RUN_BATCH_SOURCE, run_no)
        )


def verify_replica(table: Table, replica: Table) -> None:
    """Raise ``ReplicaMismatchError`` if the tables differ in row count or checksum (the sum of row hashes)."""
    row_hash = f"CAST(xxhash64(to_json(struct({', '.join(REPLICATED_COLUMNS)}))) AS decimal(28, 0))"
    signed_hashes_df = (
        table.read()
        .selectExpr("1 AS n", f"{row_hash} AS hash")
        .union(replica.read().selectExpr("-1", f"-{row_hash}"))
    )
    if any(signed_hashes_df.agg(F.sum("n"), F.sum("hash")).first()):
        raise ReplicaMismatchError(f"{replica.path} differs from {table.path}")


def _get_last_applied_run(table: Table) -> int:
    return table.snapshot().applied.get(_RUN_BATCH_SOURCE, 0)
