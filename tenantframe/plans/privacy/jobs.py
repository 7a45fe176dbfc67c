"""Jobs that erase tenant data, track erasure deadlines and check data residency."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tenantframe.functions.clock import utc_timestamp_literal
from tenantframe.operators.constraints import publish_delete_only
from tenantframe.operators.copy_register import CopyRegister
from tenantframe.operators.deletes import find_cascade_deletes
from tenantframe.operators.erasure import (
    ErasureScope,
    TenantTable,
    erase,
    report_erasure_progress,
    get_tenants_to_erase,
)
from tenantframe.operators.sharding import find_misplaced_rows
from tenantframe.sources.fleet import FleetExport
from tenantframe.sources.table import JobOutputs

# Maps each table containing tenant data to its foreign key into the shared table, if it has one.
TENANT_TABLES = {
    "tenants": None,
    "tenant_rows": None,
    "logins": None,
    "session_details": None,
    "row_writes": "row_id",
    "api_requests": "row_id",
}


def erase_tenants(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    copy_dirs: Sequence[str] = (),
) -> DataFrame:
    """Delete the data of tenants that requested erasure from all related tables and return an audit report.

    The ``erasure_leftovers`` table lists where the data still exists: in the export, in older table versions, and
    in the Parquet copies of the shared table listed in ``copy_dirs``.
    """
    fleet = FleetExport(spark, data_dir)
    outputs = JobOutputs(spark, out_dir)
    tenant_tables = {
        name: TenantTable(fleet.checkout(name, outputs), foreign_key)
        for name, foreign_key in TENANT_TABLES.items()
    }
    scope = ErasureScope.requested(fleet["tenants"], fleet["tenant_rows"], outputs)
    return erase(
        scope, tenant_tables, outputs, fleet.batch("erasure", *TENANT_TABLES), copy_dirs
    )


def purge_registered_copies(
    spark: SparkSession, data_dir: str, register: str, out_dir: str | None = None
) -> DataFrame:
    """Propagate an erasure to existing snapshots, lookup copies and archives, and report each directory's status.

    ``register`` is the path of a Parquet table with ``copy_name``, ``period_name``, ``location`` and ``beyond_use``.
    Each directory containing erased rows gets a verified replacement, recorded in the ``copy_register`` table.
    Delete the directories listed in the ``awaiting_removal`` table and rerun the job to mark them as purged.
    """
    fleet = FleetExport(spark, data_dir)
    outputs = JobOutputs(spark, out_dir)
    copy_register = CopyRegister(outputs.table("copy_register"))
    copy_register.include(spark.read.parquet(str(register)))
    copy_register.purge(
        ErasureScope.requested(fleet["tenants"], fleet["tenant_rows"], outputs)
    )
    copy_register.confirm_removals()
    outputs.table("awaiting_removal").replace(copy_register.awaiting_removal())
    return copy_register.table.read().select(
        "copy_name",
        "period_name",
        "rows_before",
        "erased_rows",
        "rows_after",
        "folder_state",
    )


def overdue_erasures(
    spark: SparkSession,
    data_dir: str,
    report_at: str | None = "2024-03-18",
    deadline_days: int = 30,
) -> DataFrame:
    """Track erasure requests against their legal deadline as of ``report_at`` (UTC; ``None`` means now)."""
    fleet = FleetExport(spark, data_dir)
    return report_erasure_progress(
        fleet["tenants"],
        fleet["tenant_rows"],
        fleet["api_requests"],
        utc_timestamp_literal(report_at),
        deadline_days,
    )


def cascade_delete(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Remove rows targeted by deletes, rows of erased tenants, and all of their transitive dependents."""
    fleet = FleetExport(spark, data_dir)
    deletes_df = fleet["row_writes"].filter("write_kind = 'delete'")
    rows_to_delete_df = find_cascade_deletes(
        fleet["tenant_rows"], get_tenants_to_erase(fleet["tenants"]), deletes_df
    )
    table = fleet.checkout("tenant_rows", JobOutputs(spark, out_dir))
    publish_delete_only(
        table, table.draft(table.read().join(rows_to_delete_df, "row_id", "anti"))
    )
    return rows_to_delete_df


def residency_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows stored outside their tenant's jurisdiction."""
    fleet = FleetExport(spark, data_dir)
    row_locations_df = fleet["tenant_rows"].select("row_id", "tenant_id", "shard_id")
    return find_misplaced_rows(row_locations_df, fleet["tenants"], fleet["shards"])
