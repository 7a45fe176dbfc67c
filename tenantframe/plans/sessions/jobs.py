"""Jobs that maintain the session table and audit its grants."""

from pyspark.sql import DataFrame, SparkSession

from tenantframe.operators import security, sessions
from tenantframe.operators.constraints import overwrite_with_primary_key
from tenantframe.operators.sessions import GrantRule
from tenantframe.sources.fleet import FleetExport
from tenantframe.sources.generate import SLOT_COUNT
from tenantframe.sources.table import JobOutputs


def seed_session_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    slots: int = SLOT_COUNT,
) -> DataFrame:
    """Rebuild the session table with one unprivileged row for each possible session."""
    fleet = FleetExport(spark, data_dir)
    seeded_sessions = sessions.reset_session_grants(
        fleet["session_details"], fleet["logins"], slots
    )
    return overwrite_with_primary_key(
        JobOutputs(spark, out_dir).table("session_details"),
        seeded_sessions,
        "session_id",
    )


def refresh_session_grants(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rule: GrantRule = "first_known",
) -> DataFrame:
    """Upsert each session's tenant and read-all flag from the role checks of its latest login."""
    fleet = FleetExport(spark, data_dir)
    table = fleet.checkout("session_details", JobOutputs(spark, out_dir))
    refreshed_sessions = sessions.upsert_grants(
        table, sessions.get_current_grants(fleet["logins"], rule)
    )
    return refreshed_sessions.select(
        "session_id", *sessions.GRANT_COLUMNS, "merge_action"
    )


def stale_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reused sessions that still hold another login's grant."""
    fleet = FleetExport(spark, data_dir)
    return sessions.find_stale_sessions(fleet["session_details"], fleet["logins"])


def stale_grant_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows wrongly exposed to or hidden from each session if the policy checked only the session id."""
    fleet = FleetExport(spark, data_dir)
    current_grants = sessions.get_current_grants(fleet["logins"])
    return security.compute_stale_grant_exposure(
        fleet["session_details"], current_grants, fleet["tenant_rows"]
    )


def grant_rule_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List logins whose privileged role is masked by an earlier role check that returned false."""
    return sessions.find_masked_roles(FleetExport(spark, data_dir)["logins"])


def cross_tenant_access_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List served requests that the policy should have denied, based on the session's login at request time."""
    fleet = FleetExport(spark, data_dir)
    return sessions.find_unauthorized_reads(
        fleet["api_requests"], fleet["logins"], fleet["tenant_rows"]
    )
