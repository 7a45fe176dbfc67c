"""The session table: one stored grant per session slot, derived from the role flags of its login.

Storing the grant keeps role lookups out of the per-row predicate. The trade-off is that slots are reused, so
a stored grant can outlive its login. The audit functions in this module detect such stale grants.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, struct, when

from tenantframe.functions import is_true
from tenantframe.operators.constraints import publish
from tenantframe.operators.joins import lookup, union_all
from tenantframe.operators.ordered import as_of_join, last_per_key
from tenantframe.sources.generate import SLOT_COUNT, generate_number_series
from tenantframe.sources.snapshot import schema_to_fields
from tenantframe.sources.table import Table

GrantRule = Literal["first_known", "any"]

# Role flags recorded at login, in order of precedence when deriving a grant.
ROLE_FLAG_COLUMNS = {"reader": "is_reader", "owner": "is_owner", "admin": "is_admin"}
LOGIN_ORDER = ("login_at", "login_id")
GRANT_COLUMNS = ("login_id", "tenant_id", "read_all")


def has_read_all_access(rule: GrantRule = "first_known") -> Column:
    """Return whether a login can read all tenants, based on its first non-null role flag or on any true flag."""
    combine_flags = {"first_known": coalesce, "any": greatest}[rule]
    return combine_flags(*ROLE_FLAG_COLUMNS.values(), lit(False))


def get_current_grants(logins: DataFrame, rule: GrantRule = "first_known") -> DataFrame:
    """Return the expected grant for each session, derived from its latest login."""
    grants = logins.select(
        "session_id",
        "tenant_id",
        *LOGIN_ORDER,
        has_read_all_access(rule).alias("read_all")
    )
    return last_per_key(grants, ["session_id"], LOGIN_ORDER).select(
        "session_id", *GRANT_COLUMNS
    )


def merge_grants(sessions: DataFrame, grants: DataFrame) -> DataFrame:
    """Upsert ``grants`` into ``sessions`` and record a ``merge_action`` for every session."""
    existing = sessions.select("session_id", struct(*GRANT_COLUMNS).alias("old"))
    incoming = grants.select("session_id", struct(*GRANT_COLUMNS).alias("new"))
    merged = existing.join(incoming, "session_id", "full").selectExpr(
        "session_id",
        "coalesce(new, old) AS kept",
        "CASE WHEN old IS NULL THEN 'inserted' WHEN new != old THEN 'updated' ELSE 'unchanged' END"
        " AS merge_action",
    )
    return merged.select("session_id", "kept.*", "merge_action")


def upsert_grants(sessions: Table, grants: DataFrame) -> DataFrame:
    """Upsert ``grants`` into a stored session table in a single commit and return the table's rows."""
    if sessions.snapshot().segments:
        merged = merge_grants(sessions.read(), grants)
    else:
        merged = grants.select(
            "session_id", *GRANT_COLUMNS, lit("inserted").alias("merge_action")
        )
    return publish(
        sessions,
        sessions.draft(
            merged, sessions.snapshot().including(*schema_to_fields(merged.schema))
        ),
    )


def reset_session_grants(
    sessions: DataFrame,
    logins: DataFrame,
    slot_count: int = SLOT_COUNT,
    first_slot: int = 1,
) -> DataFrame:
    """Return an empty grant for every slot and known session, with ``revoked`` set if it previously had a grant."""
    all_sessions = union_all(
        [
            sessions.selectExpr(
                "session_id", "read_all OR tenant_id IS NOT NULL AS revoked"
            ),
            logins.select("session_id"),
            generate_number_series(
                sessions.sparkSession, slot_count, first_slot, "session_id"
            ),
        ]
    )
    return (
        all_sessions.groupBy("session_id")
        .agg(is_true(F.max("revoked")).alias("revoked"))
        .selectExpr(
            "session_id",
            "false AS read_all",
            "CAST(NULL AS bigint) AS tenant_id",
            "CAST(NULL AS bigint) AS login_id",
            "revoked",
        )
    )


def find_stale_sessions(sessions: DataFrame, logins: DataFrame) -> DataFrame:
    """Return sessions whose stored grant came from a login other than their current one."""
    current_grants = get_current_grants(logins).selectExpr(
        "session_id", "login_id AS current_login_id", "tenant_id AS current_tenant_id"
    )
    return (
        sessions.join(current_grants, "session_id")
        .filter("login_id != current_login_id")
        .selectExpr(
            "session_id",
            "login_id AS granted_login_id",
            "current_login_id",
            "read_all",
            "tenant_id IS NOT NULL AND NOT tenant_id <=> current_tenant_id AS other_tenant",
        )
    )


def find_masked_roles(logins: DataFrame) -> DataFrame:
    """Return logins where the two grant rules disagree, with the false role flag and the true one it masks."""
    first_known = coalesce(
        *(when(col(flag).isNotNull(), role) for role, flag in ROLE_FLAG_COLUMNS.items())
    )
    first_true = coalesce(
        *(when(col(flag), role) for role, flag in ROLE_FLAG_COLUMNS.items())
    )
    return logins.filter(
        has_read_all_access("first_known") != has_read_all_access("any")
    ).select(
        "login_id",
        "principal",
        first_known.alias("hidden_by"),
        first_true.alias("hidden_role"),
    )


def find_unauthorized_reads(
    requests: DataFrame, logins: DataFrame, tenant_rows: DataFrame
) -> DataFrame:
    """Return successful requests not covered by the grant of the session's login as of the request time."""
    reads = requests.filter("status_code < 400 AND row_id IS NOT NULL").select(
        "request_id", "row_id", "session_id", "requested_at"
    )
    grants = logins.withColumn(
        "login",
        struct("login_id", "tenant_id", has_read_all_access().alias("read_all")),
    )
    reads_with_login = as_of_join(
        reads.distinct(),
        grants,
        ["session_id"],
        ["requested_at", "request_id"],
        LOGIN_ORDER,
        "login",
        reads,
    )
    return (
        lookup(
            reads_with_login,
            tenant_rows.selectExpr("row_id", "tenant_id AS row_tenant_id"),
            "row_id",
            "inner",
        )
        .filter(
            "login IS NULL OR NOT (login.read_all OR login.tenant_id <=> row_tenant_id)"
        )
        .selectExpr(
            "request_id",
            "row_id",
            "row_tenant_id",
            "login.login_id",
            "if(login IS NULL, 'no_login', 'other_tenant') AS finding",
        )
    )
