"""Jobs that read and write the shared table under row-level security."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit, when

from tenantframe.operators import security
from tenantframe.operators.grants import (
    PREDICATE_FORMS,
    BoundPolicy,
    Caller,
    bind_policy,
)
from tenantframe.operators.joins import union_all
from tenantframe.operators.ordered import first_per_key
from tenantframe.operators.security import DENY_ALL, Policy, SecuredTables
from tenantframe.operators.sessions import has_read_all_access, upsert_grants
from tenantframe.operators.versioning import Records, VersionedTable
from tenantframe.operators.write_queue import HANDLED, REJECTED, WriteQueue
from tenantframe.operators.writes import (
    authorize_inserts,
    authorize_updates,
    last_writes,
)
from tenantframe.session import create_small_dataframe
from tenantframe.sources.files import Location
from tenantframe.sources.fleet import FleetExport
from tenantframe.sources.schemas import schema_of
from tenantframe.sources.snapshot import BatchId
from tenantframe.sources.table import JobOutputs, write_with_quarantine
from tenantframe.sources.workspace import materialize

# These queries do not reference a policy: their results depend on the policy bound to the tables they read.
COUNT_ALL_ROWS_SQL = "SELECT count(*) FROM tenant_rows"
COUNT_OWN_ROWS_SQL = f"{COUNT_ALL_ROWS_SQL} WHERE tenant_id = :tenant"
ROW_COUNTS_SQL = (
    f"SELECT ({COUNT_ALL_ROWS_SQL}) AS all_rows, ({COUNT_OWN_ROWS_SQL}) AS own_rows"
)
ROUTE_REPORT_SQL = """
    SELECT route, sum(requests) AS requests, count(*) AS rows_served
    FROM (SELECT route, row_id, count(DISTINCT request_id) AS requests FROM api_requests GROUP BY ALL)
    SEMI JOIN tenant_rows USING (row_id)
    GROUP BY route"""

ACTIVE_TENANT_SQL = "SELECT 1 FROM tenant_directory WHERE tenant_id = tenant AND erase_requested_at IS NULL"


def secured_row_count(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    login_ids: Sequence[int] = (),
) -> DataFrame:
    """Count the rows visible to a login before and after its grant is upserted into the session table.

    If ``login_ids`` is empty, uses the first login with read-all access and the first without it.
    """
    fleet = FleetExport(spark, data_dir)
    sessions = JobOutputs(spark, out_dir).table("caller_sessions")
    grants = fleet["logins"].select(
        "login_id", "session_id", "tenant_id", has_read_all_access().alias("read_all")
    )
    if login_ids:
        selected_grants = grants.filter(col("login_id").isin(*login_ids))
    else:
        selected_grants = first_per_key(grants, ["read_all"], ["login_id"]).select(
            *grants.columns
        )
    tables = SecuredTables(spark, {"tenant_rows": fleet["tenant_rows"]})

    def count_rows_for_login(login: Row) -> DataFrame:
        tables.bind(
            Policy.for_caller(sessions.read(), Caller(login.session_id, login.login_id))
        )
        return tables.sql(ROW_COUNTS_SQL, tenant=login.tenant_id)

    reports = []
    for login in selected_grants.collect():
        sessions.commit(sessions.blank(schema_of("session_details")))
        rows_before = count_rows_for_login(login).select("all_rows").scalar()
        upsert_grants(sessions, create_small_dataframe(spark, [login], grants.schema))
        counts_after = count_rows_for_login(login).withColumnRenamed(
            "all_rows", "rows_after"
        )
        reports.append(
            _add_label_columns(counts_after, **login.asDict(), rows_before=rows_before)
        )
    return _union_reports(
        spark,
        reports,
        f"{grants.schema.toDDL()}, rows_before bigint, rows_after bigint, own_rows bigint",
    )


def secured_rows_for_session(
    spark: SparkSession, data_dir: str, caller: Sequence[int] = ()
) -> DataFrame:
    """Return the rows of the shared table that a session's grant allows it to read.

    ``caller`` is a (session id, login id) pair and defaults to the first session with a single-tenant grant.
    """
    fleet = FleetExport(spark, data_dir)
    visible_rows = _resolve_policy(fleet["session_details"], caller).visible(
        fleet["tenant_rows"]
    )
    return visible_rows.select(
        "row_id", "tenant_id", "shard_id", "content_text", "row_version"
    )


def compare_predicate_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the same two counts under each form of the security predicate to show that the results match."""
    fleet = FleetExport(spark, data_dir)
    sessions = fleet["session_details"]
    tables = SecuredTables(spark, {"tenant_rows": fleet["tenant_rows"]})
    reports = []
    for grant in _get_first_complete_grants(sessions).collect():
        for name, form in PREDICATE_FORMS.items():
            tables.bind(
                Policy.for_caller(
                    sessions, Caller(grant.session_id, grant.login_id), form
                )
            )
            counts = tables.sql(ROW_COUNTS_SQL, tenant=grant.tenant_id)
            reports.append(
                _add_label_columns(
                    counts,
                    session_id=grant.session_id,
                    form_name=name,
                    read_all=grant.read_all,
                )
            )
    schema = "session_id bigint, form_name string, read_all boolean, all_rows bigint, own_rows bigint"
    return _union_reports(spark, reports, schema)


def secured_view_lifecycle(
    spark: SparkSession, data_dir: str, caller: Sequence[int] = ()
) -> DataFrame:
    """Run the same report over two secured tables with their policy enabled, disabled and dropped."""
    fleet = FleetExport(spark, data_dir)
    policy = _resolve_policy(fleet["session_details"], caller)
    tables = SecuredTables(
        spark, {name: fleet[name] for name in ("tenant_rows", "api_requests")}, policy
    )
    reports = {"on": tables.sql(ROUTE_REPORT_SQL)}
    tables.switch(enabled=False)
    reports["off"] = tables.sql(ROUTE_REPORT_SQL)
    tables.drop_policy()
    reports["dropped"] = tables.sql(ROUTE_REPORT_SQL)
    return union_all(
        report.select(lit(state).alias("policy_state"), "*")
        for state, report in reports.items()
    )


def role_policy_counts(
    spark: SparkSession, data_dir: str, role: str = "is_owner"
) -> DataFrame:
    """Count the rows visible to each user under a policy that allows all rows to one role and denies everyone else."""
    fleet = FleetExport(spark, data_dir)
    visible_count = when(
        col("is_member"), security.row_count(fleet["tenant_rows"])
    ).otherwise(0)
    return security.get_role_membership(fleet["logins"], role).withColumn(
        "visible_rows", visible_count
    )


def sql_predicate_counts(
    spark: SparkSession, data_dir: str, allowed_if: str = ACTIVE_TENANT_SQL
) -> DataFrame:
    """Dry-run a SQL security predicate, counting the visible and hidden rows per shard.

    ``allowed_if`` is a query on ``tenant`` and the view ``tenant_directory`` that returns a row for an allowed
    tenant. The default hides tenants that are missing from the directory or pending erasure.
    """
    fleet = FleetExport(spark, data_dir)
    policy = Policy(
        security.build_sql_predicate(
            spark, "tenant_is_allowed", allowed_if, tenant_directory=fleet["tenants"]
        )
    )
    return security.summarize_policy_visibility(
        policy, fleet["tenant_rows"], "shard_id"
    )


def visible_counts_all_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows visible to each session, including sessions with no visible rows."""
    fleet = FleetExport(spark, data_dir)
    return security.count_visible_rows(fleet["session_details"], fleet["tenant_rows"])


def owner_level_visibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the visible and hidden rows per login when users can only read the rows they own."""
    fleet = FleetExport(spark, data_dir)
    return security.count_owner_visible_rows(fleet["logins"], fleet["tenant_rows"])


def guarded_insert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the queued inserts authorized by their writer's grant, and quarantine the rest.

    Writes already stored in either table are skipped, regardless of which file redelivers them.
    """
    fleet = FleetExport(spark, data_dir)
    outputs = JobOutputs(spark, out_dir)
    tables = [outputs.table("accepted_inserts"), outputs.table("refused_inserts")]
    queued_writes = fleet.writes(
        "session_id",
        "login_id",
        "tenant_id",
        "content_text",
        "write_at",
        kinds=["insert"],
    )
    existing_dfs = [table.read() for table in tables if table.exists()]
    new_writes = (
        queued_writes.join(union_all(existing_dfs), "write_id", "anti")
        if existing_dfs
        else queued_writes
    )
    checked_writes = authorize_inserts(new_writes, fleet["session_details"])
    stored_df = write_with_quarantine(
        checked_writes, col("outcome") != "accepted", *tables, append=True
    )
    report = stored_df.select("write_id", "session_id", "tenant_id", "outcome")
    return report.join(queued_writes, "write_id", "semi") if existing_dfs else report


def guarded_update(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply updates only to rows visible to the writer, rejecting any that would make a row invisible to that writer."""
    fleet = FleetExport(spark, data_dir)
    value_columns = ("tenant_id", "content_text")
    table = VersionedTable(fleet.checkout("tenant_rows", JobOutputs(spark, out_dir)))
    queued_writes = fleet.writes(
        "row_id", "session_id", "login_id", *value_columns, "write_at", kinds=["update"]
    )
    queue = WriteQueue(table.table, queued_writes)
    if queue.has_work():
        checked_writes = materialize(
            authorize_updates(queue.fresh, fleet["session_details"], table.read())
        )
        outcomes = checked_writes.select(
            "write_id", "old_tenant_id", "new_tenant_id", "outcome"
        )
        table.merge(
            last_writes(
                checked_writes.filter("outcome = 'accepted'"), *value_columns
            ).select("row_id", *value_columns),
            records=lambda _: {
                HANDLED: outcomes,
                REJECTED: checked_writes.filter("outcome = 'refused'"),
            },
        )
    return queue.on_record()


def table_bound_policy_writes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    caller: Sequence[int] = (),
) -> DataFrame:
    """Bind the policy to a versioned table, and run an update, a merge, a delete and an append on it as one caller.

    The update archives drafts, and the others apply the queued writes. None references the policy or row versions.
    Rejected changes are quarantined in the companion table ``refused_changes``. Returns the rows of all tenants.
    """
    fleet = FleetExport(spark, data_dir)
    value_columns = ("tenant_id", "content_text")
    columns = [name for name in schema_of("tenant_rows").names if name != "shard_id"]
    table = VersionedTable(
        fleet.checkout("tenant_rows", JobOutputs(spark, out_dir), columns)
    ).table
    policy = BoundPolicy(
        Location(spark, fleet.path("session_details")).absolute(), quarantine=True
    )
    bind_policy(table, policy)
    writer = _resolve_caller(fleet["session_details"], caller)
    secured_table = VersionedTable(table, caller=writer)

    def build_queue(kind: str, *required_columns: str) -> tuple[WriteQueue, Records]:
        queued_writes = fleet.writes(
            "write_kind", "row_id", "write_at", *required_columns, kinds=[kind]
        )
        queue = WriteQueue(
            table, queued_writes.dropna(subset=["write_id", *required_columns])
        )
        return queue, lambda _: {HANDLED: queue.fresh.drop(*required_columns)}

    secured_table.update_where(
        col("row_state") == "draft",
        {"row_state": lit("archived")},
        BatchId(f"archive by {writer}"),
    )
    updates, records = build_queue("update", *value_columns)
    secured_table.merge(
        updates.last_writes("write_kind = 'update'", *value_columns).select(
            "row_id", *value_columns
        ),
        records=records,
    )
    deletes, records = build_queue("delete")
    secured_table.delete(deletes.fresh, records=records)
    inserts, records = build_queue("insert", *value_columns)
    secured_table.insert(
        inserts.fresh.select("write_id", *value_columns), ["write_id"], records=records
    )

    bind_policy(table, policy._replace(enabled=False))
    try:
        all_rows = VersionedTable(table).read()
    finally:
        bind_policy(table, policy)
    kept_version_expr = "if(last_statement = 'none', row_version, NULL) AS kept_version"
    return all_rows.selectExpr(
        "row_id",
        "tenant_id",
        "row_state",
        "content_text",
        "last_statement",
        kept_version_expr,
        "row_version",
    )


def _add_label_columns(counts: DataFrame, **labels: object) -> DataFrame:
    return counts.withColumns({name: lit(value) for name, value in labels.items()})


def _union_reports(
    spark: SparkSession, reports: Sequence[DataFrame], schema: str
) -> DataFrame:
    """Union the reports into one DataFrame with the columns of ``schema``, even if ``reports`` is empty."""
    return union_all([create_small_dataframe(spark, [], schema), *reports])


def _get_first_complete_grants(sessions: DataFrame) -> DataFrame:
    """Return the lowest-id session with a non-null login and tenant for each value of ``read_all``."""
    return first_per_key(
        sessions.filter("login_id IS NOT NULL AND tenant_id IS NOT NULL"),
        ["read_all"],
        ["session_id"],
    )


def _resolve_caller(sessions: DataFrame, caller: Sequence[int]) -> Caller | None:
    caller = (
        caller
        or _get_first_complete_grants(sessions)
        .filter("NOT read_all")
        .select(*Caller._fields)
        .first()
    )
    return Caller(*caller) if caller else None


def _resolve_policy(sessions: DataFrame, caller: Sequence[int]) -> Policy:
    return (
        Policy.for_caller(sessions, resolved_caller)
        if (resolved_caller := _resolve_caller(sessions, caller))
        else DENY_ALL
    )
