"""Jobs that modify versioned rows, extract changes, and detect concurrency anomalies."""

import json
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tenantframe.functions.clock import utc_timestamp_literal
from tenantframe.functions.numbers import (
    bytes_to_long,
    long_to_hex,
    low_int,
    coalesce_zero,
)
from tenantframe.operators import concurrency, replication, writes
from tenantframe.operators.comparison import find_stale_rows, compare_tables
from tenantframe.operators.extracts import extract_changes
from tenantframe.operators.history import row_history, rows_as_of
from tenantframe.operators.joins import lookup
from tenantframe.operators.sharding import get_home_shards
from tenantframe.operators.versioning import VersionedTable
from tenantframe.operators.write_queue import HANDLED, REJECTED, WriteQueue
from tenantframe.sources.fleet import FleetExport
from tenantframe.sources.layout import Layout
from tenantframe.sources.snapshot import BatchId
from tenantframe.sources.table import JobOutputs
from tenantframe.sources.workspace import materialize

OLD_DRAFTS_FILTER = "row_state = 'draft' AND updated_at < TIMESTAMP_NTZ '2024-01-01'"
ARCHIVE_ASSIGNMENTS = {
    "row_state": "'archived'",
    "ref_code": "row_state || ':' || coalesce(ref_code, '')",
}

_WRITE_METADATA_COLUMNS = ("write_kind", "row_id", "write_at")
_VALUE_COLUMNS = ("tenant_id", "content_text")
_NOT_APPLIED_FILTER = "outcome != 'applied'"


def versioned_insert_and_update(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert and then update rows in a table with auto-generated IDs and row versions.

    Inserted rows are not assigned to a shard yet, so ``shard_id`` is nullable in this table.
    """
    fleet = FleetExport(spark, data_dir)
    table = VersionedTable(
        fleet.checkout("tenant_rows", JobOutputs(spark, out_dir), optional=["shard_id"])
    )
    writes_df = fleet.writes(
        *_WRITE_METADATA_COLUMNS, *_VALUE_COLUMNS, kinds=["insert", "update"]
    ).filter("content_text IS NOT NULL")
    queue = WriteQueue(table.table, writes_df)
    if queue.has_work():
        table.merge(
            queue.last_writes("write_kind = 'update'", "content_text").select(
                "row_id", "content_text"
            ),
            inserts=queue.fresh.filter("write_kind = 'insert'")
            .select("write_id", *_VALUE_COLUMNS)
            .dropna(),
            insert_order=["write_id"],
            records=lambda _: {HANDLED: queue.fresh.drop(*_VALUE_COLUMNS)},
        )
    return table.read_after().selectExpr(
        "row_id",
        "tenant_id",
        "content_text",
        "last_action AS row_change",
        "if(last_action = 'kept', row_version, NULL) AS kept_version",
        "row_version",
        "hex(version_bytes) AS version_hex",
    )


def optimistic_update(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply queued updates with optimistic locking: the version the client read must still be current."""
    fleet = FleetExport(spark, data_dir)
    table = VersionedTable(fleet.checkout("tenant_rows", JobOutputs(spark, out_dir)))
    writes_df = fleet.writes(
        "row_id", "read_version", "content_text", "write_at", kinds=["update"]
    )
    queue = WriteQueue(table.table, writes_df)
    if queue.has_work():
        checked_df = materialize(
            writes.check_version_conflicts(queue.fresh, table.read())
        )

        def build_audit_records(changed_df: DataFrame) -> dict[str, DataFrame]:
            versions_df = changed_df.selectExpr(
                "row_id", "'applied' AS outcome", "row_version AS new_version"
            )
            outcomes_df = checked_df.select(
                "write_id", "row_id", "outcome", "winner_write_id"
            )
            return {
                HANDLED: lookup(outcomes_df, versions_df, ["row_id", "outcome"]),
                REJECTED: checked_df.filter(_NOT_APPLIED_FILTER),
            }

        table.merge(
            checked_df.filter("outcome = 'applied'").select("row_id", "content_text"),
            records=build_audit_records,
        )
    return queue.on_record()


def merge_row_writes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge queued updates and deletes into the table as a last-writer-wins upsert.

    An update to a missing row inserts it with the values provided, so only IDs and versions are required here.
    """
    fleet = FleetExport(spark, data_dir)
    table = VersionedTable(
        fleet.checkout(
            "tenant_rows",
            JobOutputs(spark, out_dir),
            optional=["shard_id", *_VALUE_COLUMNS],
        )
    )
    queue = WriteQueue(
        table.table,
        fleet.writes(
            *_WRITE_METADATA_COLUMNS, *_VALUE_COLUMNS, kinds=["update", "delete"]
        ),
    )
    if queue.has_work():
        changes_df = queue.last_writes(
            "true", "write_kind", *_VALUE_COLUMNS
        ).selectExpr(
            "row_id",
            *_VALUE_COLUMNS,
            "write_id AS last_write_id",
            "write_kind = 'delete' AS is_delete",
        )
        table.merge(
            changes_df,
            create_missing=True,
            records=lambda _: {HANDLED: queue.fresh.drop(*_VALUE_COLUMNS)},
        )
    return table.read_after().selectExpr(
        "row_id",
        *_VALUE_COLUMNS,
        "last_action AS merge_action",
        "if(last_action = 'kept', NULL, last_write_id) AS last_write_id",
        "row_version",
    )


def governed_write_batch(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Commit the writes that pass validation, row-level security, shard assignment and version checks.

    Rows, write outcomes and quarantined writes are committed atomically, so reruns are idempotent.
    """
    fleet = FleetExport(spark, data_dir)
    table = VersionedTable(fleet.checkout("tenant_rows", JobOutputs(spark, out_dir)))
    queue = WriteQueue(
        table.table,
        fleet.writes(
            *_WRITE_METADATA_COLUMNS,
            *_VALUE_COLUMNS,
            "session_id",
            "login_id",
            "read_version",
        ),
    )
    if queue.has_work():
        home_shards_df = get_home_shards(fleet["tenants"], fleet["shards"])
        checked_df = materialize(
            writes.validate_writes(
                queue.fresh, fleet["session_details"], table.read(), home_shards_df
            )
        )
        valid_df = checked_df.filter("outcome = 'applied'")
        kind = col("write_kind")
        outcomes_df = checked_df.select("write_id", "outcome", "new_shard_id")
        table.merge(
            valid_df.filter(kind != "insert").select(
                "row_id", *_VALUE_COLUMNS, (kind == "delete").alias("is_delete")
            ),
            inserts=valid_df.filter(kind == "insert").selectExpr(
                "write_id", *_VALUE_COLUMNS, "new_shard_id AS shard_id"
            ),
            insert_order=["write_id"],
            records=lambda _: {
                HANDLED: outcomes_df,
                REJECTED: checked_df.filter(_NOT_APPLIED_FILTER),
            },
        )
    return queue.on_record()


def bulk_update_where(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    where: str = OLD_DRAFTS_FILTER,
    assignments: Mapping[str, str] = ARCHIVE_ASSIGNMENTS,
    run_at: str | None = "2024-03-19",
    run_id: str | None = None,
) -> DataFrame:
    """Set multiple columns of the matching rows in a single update and advance their row versions.

    ``where`` and ``assignments`` are SQL expressions over the pre-update values; the defaults archive old drafts.
    ``run_at`` is the UTC time written to ``updated_at``, or ``None`` for the current time. Runs are idempotent: a
    rerun only returns the result again. The idempotency key is ``run_id``, or else the statement and its time.
    """
    table = VersionedTable(
        FleetExport(spark, data_dir).checkout("tenant_rows", JobOutputs(spark, out_dir))
    )
    batch_id = BatchId(
        run_id
        or json.dumps(
            [where, dict(assignments), run_at or uuid.uuid4().hex], sort_keys=True
        )
    )
    update_exprs = {name: F.expr(expr) for name, expr in assignments.items()}
    table.update_where(
        F.expr(where),
        {"updated_at": utc_timestamp_literal(run_at), **update_exprs},
        batch_id,
    )
    return table.read_after(batch_id).selectExpr(
        "row_id",
        "last_action = 'updated' AS was_matched",
        "row_state",
        "ref_code",
        "updated_at",
        "row_version",
    )


def commit_and_replicate_changes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoffs: Sequence[str] = ("2024-03-18 08:00", "2024-03-18 16:00"),
) -> DataFrame:
    """Commit queued writes incrementally, keep a replica in sync, and return the change feed.

    Each UTC time in ``cutoffs`` defines a run over the writes received before it. A final run covers all writes.
    """
    fleet = FleetExport(spark, data_dir)
    outputs = JobOutputs(spark, out_dir)
    table = fleet.checkout("tenant_rows", outputs, replication.REPLICATED_COLUMNS)
    replica = outputs.table("replica")
    if not replica.exists():
        replica.adopt(
            fleet.path("tenant_rows"),
            table.read().select(*replication.REPLICATED_COLUMNS).schema,
        )
    writes_df = fleet.writes(*_WRITE_METADATA_COLUMNS, *_VALUE_COLUMNS, "received_at")
    batch_dfs = [
        *(
            writes_df.filter(col("received_at") < utc_timestamp_literal(cutoff))
            for cutoff in cutoffs
        ),
        writes_df,
    ]
    for run_no, batch_df in enumerate(batch_dfs, 1):
        replication.commit_run(table, batch_df, run_no)
        replication.apply_change_feed(table, replica)
        replication.verify_replica(table, replica)
    return table.read_companion(replication.CHANGE_FEED_TABLE)


def build_row_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: str | None = None,
) -> DataFrame:
    """Build a row history table from the snapshot and the write log, so overwritten values can be recovered.

    If the UTC time ``as_of`` is given, return only the row states that were valid at that point in time.
    """
    fleet = FleetExport(spark, data_dir)
    table = JobOutputs(spark, out_dir).table("row_history")
    batch_id = fleet.batch("history", "tenant_rows", "row_writes")
    if not table.has_applied(batch_id):
        history_df = row_history(
            fleet["tenant_rows"],
            fleet.writes(
                *_WRITE_METADATA_COLUMNS, "content_text", kinds=["update", "delete"]
            ),
        )
        table.replace(history_df, Layout("row_id", "state_no"), batch_id)
    return (
        rows_as_of(table.read(), utc_timestamp_literal(as_of))
        if as_of
        else table.read()
    )


def changes_since_version(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract the rows changed since each shard's last extract, in change order.

    The first run starts from the high-water marks in the shard directory. Later runs resume from the stored marks.
    """
    fleet = FleetExport(spark, data_dir)
    outputs = JobOutputs(spark, out_dir)
    rows_df = fleet["tenant_rows"].select(
        "row_id", "shard_id", "row_version", "content_text"
    )
    changed_df = extract_changes(
        rows_df,
        fleet["shards"],
        outputs.table("changed_rows"),
        outputs.table("extract_marks"),
    )
    return changed_df.select(*rows_df.columns, "change_no", "next_synced_version")


def decode_version_bytes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Decode each request's 8-byte row version into comparable numbers and store them alongside the bytes."""
    requests_df = (
        FleetExport(spark, data_dir)["api_requests"]
        .select("request_id", "version_bytes")
        .distinct()
    )
    decoded_df = requests_df.withColumn(
        "version_no", bytes_to_long("version_bytes")
    ).withColumns(
        {
            "version_or_zero": coalesce_zero("version_no"),
            "low_int": low_int("version_no"),
            "version_hex": long_to_hex("version_no"),
        }
    )
    return (
        JobOutputs(spark, out_dir)
        .table("served_versions")
        .replace(decoded_df)
        .drop("version_bytes")
    )


def lost_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find updates that overwrote a change made after they read the row."""
    return concurrency.find_lost_updates(
        FleetExport(spark, data_dir)["row_writes"].filter("write_kind = 'update'")
    )


def timestamp_guarded_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate optimistic locking on an application-managed timestamp, showing updates lost when it is not advanced."""
    fleet = FleetExport(spark, data_dir)
    return concurrency.simulate_optimistic_locking(
        fleet["row_writes"].filter("write_kind = 'update'"), fleet["tenant_rows"]
    )


def unreliable_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows whose application-managed timestamp is inconsistent with the row version order."""
    return concurrency.find_backdated_rows(FleetExport(spark, data_dir)["tenant_rows"])


def stamp_omissions_by_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which application releases fail to advance the timestamp on update."""
    updates_df = FleetExport(spark, data_dir).writes(
        "app_release", "row_id", "read_stamp", "new_stamp", kinds=["update"]
    )
    return concurrency.summarise_missed_timestamp_updates(updates_df)


def champion_challenger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the same writes with last-writer-wins and with optimistic locking, and compare the resulting rows."""
    fleet = FleetExport(spark, data_dir)
    rows_df = fleet["tenant_rows"]
    writes_df = fleet["row_writes"].filter("write_kind IN ('update', 'delete')")

    def apply_writes(accepted_df: DataFrame) -> DataFrame:
        joined_df = rows_df.join(
            accepted_df.withColumnRenamed("content_text", "new_text"), "row_id", "left"
        )
        return joined_df.filter("NOT write_kind <=> 'delete'").selectExpr(
            "row_id", "if(write_kind IS NULL, content_text, new_text) AS text"
        )

    champion_df = apply_writes(
        writes.last_writes(writes_df, "write_kind", "content_text")
    )
    challenger_df = apply_writes(
        writes.get_first_current_version_writes(
            writes_df, rows_df, "write_kind", "content_text"
        )
    )
    return compare_tables(champion_df, challenger_df, ["row_id"]).selectExpr(
        "row_id",
        "champion.text AS champion_text",
        "challenger.text AS challenger_text",
        "verdict",
    )


def reconcile_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows that, after a restore, are missing or older than the version served to clients."""
    fleet = FleetExport(spark, data_dir)
    requests_df = fleet["api_requests"].filter(
        "row_id IS NOT NULL AND octet_length(version_bytes) = 8"
    )
    served_versions_df = requests_df.select(
        "row_id", bytes_to_long("version_bytes").alias("row_version")
    )
    return find_stale_rows(
        fleet["tenant_rows"], served_versions_df, ["row_id"], "row_version"
    )
