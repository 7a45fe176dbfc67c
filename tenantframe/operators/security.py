"""Row-level security: tenant predicates, the policies that apply them, and secured tables.

A policy only applies to queries that go through it. It is not a security boundary: anyone with direct access
to the Parquet files can read every row.
"""

import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when

from tenantframe.functions import is_true
from tenantframe.functions.numbers import coalesce_zero
from tenantframe.operators.constraints import publish
from tenantframe.operators.grants import (
    AccessDenied,
    Caller,
    Guard,
    Predicate,
    session_first_form,
)
from tenantframe.operators.joins import lookup
from tenantframe.operators.ordered import last_per_key
from tenantframe.operators.sessions import LOGIN_ORDER, has_read_all_access
from tenantframe.operators.tenants import count_rows_per_tenant
from tenantframe.operators.versioning import VersionedTable, update_where
from tenantframe.sources.table import Table


def get_role_membership(logins: DataFrame, role_column: str = "is_owner") -> DataFrame:
    """Return each principal and whether ``role_column`` is true for their latest login."""
    latest = last_per_key(
        logins.select("principal", role_column, *LOGIN_ORDER),
        ["principal"],
        LOGIN_ORDER,
    )
    return latest.select("principal", is_true(role_column).alias("is_member"))


def build_role_predicate(
    logins: DataFrame, principal: str, role_column: str = "is_owner"
) -> Predicate:
    """Build a predicate that allows all rows if ``principal`` is a member of the role, and none otherwise."""
    membership = get_role_membership(
        logins.filter(col("principal") == principal), role_column
    ).first()
    return lambda _: lit(bool(membership and membership.is_member))


def build_sql_predicate(
    spark: SparkSession, name: str, query: str, **tables: DataFrame
) -> Predicate:
    """Register ``query`` as a table function and return a predicate that is true when it yields any row.

    The query can reference the ``tenant`` parameter and ``tables``. Spark inlines the function as a semi join,
    so multiple matches for a tenant never duplicate a row. The function and its views are named ``name`` plus a
    unique suffix, so callers sharing a session never overwrite each other's definitions.
    """
    name = f"{name}_{uuid.uuid4().hex}"
    for alias, df in tables.items():
        df.createTempView(f"{name}_{alias}")
    ctes = ", ".join(f"{alias} AS (FROM {name}_{alias})" for alias in tables)
    body = f"{ctes and 'WITH'} {ctes} SELECT true AS allowed FROM ({query}\n)"
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(tenant BIGINT) RETURNS TABLE RETURN {body}"
    )
    return lambda tenant_column: expr(
        f"EXISTS (SELECT 1 FROM {name}(`{tenant_column}`))"
    )


@dataclass(frozen=True)
class Policy:
    """Independent predicates for reads, inserted rows and updated rows. An unset predicate allows all rows.

    Writes to a versioned table are delegated to ``VersionedTable``, so they are assigned ids and versions and
    must also satisfy any policy and constraints stored with that table.
    """

    read: Predicate | None = None
    after_insert: Predicate | None = None
    after_update: Predicate | None = None
    tenant_column: str = "tenant_id"
    enabled: bool = True
    caller: Caller | None = None

    @classmethod
    def for_caller(
        cls,
        sessions: DataFrame,
        caller: Caller,
        predicate_factory: Callable[
            [DataFrame, Caller], Predicate
        ] = session_first_form,
    ) -> Self:
        """Build the standard policy, which limits reads and writes to the rows covered by the caller's grant."""
        predicate = predicate_factory(sessions, caller)
        return cls(predicate, predicate, predicate, caller=caller)

    def visible(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the rows allowed by the read predicate."""
        return df.filter(self._allows(self.read))

    def insert(self, table: Table, df: DataFrame) -> None:
        """Append ``df`` atomically. If any row violates the policy, raise and commit nothing."""
        if table.snapshot().versioned_by:
            return self._guarded(table).insert(df)
        draft = table.draft(df, append=True)
        self._refuse_any(table.read(draft.beyond(table.snapshot())), self.after_insert)
        publish(table, draft)

    def update(
        self, table: Table, condition: Column, assignments: Mapping[str, Column]
    ) -> None:
        """Atomically update visible rows matching ``condition``. Raise if any updated row violates the policy."""
        if table.snapshot().versioned_by:
            return self._guarded(table).update_where(condition, assignments)
        df = table.read()
        update_condition = condition & self._allows(self.read)
        updated_df = df.filter(update_condition).withColumns(dict(assignments))
        self._refuse_any(updated_df, self.after_update)
        publish(
            table,
            table.draft(update_where(df, update_condition, assignments)),
            changed=updated_df,
        )

    def _guarded(self, table: Table) -> VersionedTable:
        guard = Guard(
            *map(self._allows, (self.read, self.after_insert, self.after_update))
        )
        return VersionedTable(table, caller=self.caller, guard=guard)

    def _allows(self, predicate: Predicate | None) -> Column:
        return (
            predicate(self.tenant_column) if self.enabled and predicate else lit(True)
        )

    def _refuse_any(self, df: DataFrame, predicate: Predicate | None) -> None:
        if denied_count := df.filter(~is_true(self._allows(predicate))).count():
            raise AccessDenied(f"The policy refuses {denied_count} rows")


DENY_ALL = Policy(*[lambda _: lit(False)] * 3)


class SecuredTables:
    """Named tables filtered by one caller's policy, so SQL queries get row-level security transparently.

    Table names are scoped to each statement, so any number of callers can share a Spark session without
    seeing each other's tables. A statement keeps the policy that was bound when it was created.
    """

    def __init__(
        self,
        spark: SparkSession,
        tables: Mapping[str, DataFrame],
        policy: Policy = DENY_ALL,
    ):
        self._spark = spark
        self._tables = dict(tables)
        self._policy = policy

    def bind(self, policy: Policy) -> None:
        """Replace the policy for subsequent statements."""
        self._policy = policy

    def switch(self, enabled: bool) -> None:
        """Enable or disable the policy."""
        self._policy = replace(self._policy, enabled=enabled)

    def drop_policy(self) -> None:
        """Remove the policy, making all rows visible to subsequent statements."""
        self._policy = Policy()

    def __getitem__(self, name: str) -> DataFrame:
        return self._policy.visible(self._tables[name])

    def sql(self, query: str, **parameters: object) -> DataFrame:
        """Run a query against the secured tables, binding ``parameters`` to its ``:name`` markers."""
        ctes = ", ".join(
            f"`{name}` AS (SELECT * FROM {{table_{i}}})"
            for i, name in enumerate(self._tables)
        )
        secured_tables = {
            f"table_{i}": self[name] for i, name in enumerate(self._tables)
        }
        escaped_query = query.replace("{", "{{").replace("}", "}}")
        return self._spark.sql(
            f"WITH {ctes} ({escaped_query}\n)", parameters or None, **secured_tables
        )


def row_count(df: DataFrame) -> Column:
    """Return the row count as a scalar subquery that can be used in any other DataFrame."""
    return df.agg(count("*")).scalar()


def summarize_policy_visibility(policy: Policy, df: DataFrame, key: str) -> DataFrame:
    """Count visible and hidden rows for each value of ``key``, evaluating the policy per tenant, not per row."""
    counts = df.groupBy(key, policy.tenant_column).count()
    visible_counts = (
        policy.visible(counts).groupBy(key).agg(F.sum("count").alias("shown"))
    )
    total_counts = counts.groupBy(key).agg(F.sum("count").alias("total"))
    return lookup(total_counts, visible_counts, key, null_matches=True).select(
        key,
        coalesce_zero("shown").alias("visible_rows"),
        (col("total") - coalesce_zero("shown")).alias("hidden_rows"),
    )


def count_visible_rows(sessions: DataFrame, df: DataFrame) -> DataFrame:
    """Count the rows visible to each session, using pre-aggregated per-tenant counts."""
    visible_count = (
        when(col("login_id").isNull(), 0)
        .when(col("read_all"), row_count(df))
        .otherwise(coalesce_zero("row_count"))
    )
    with_counts = lookup(sessions, count_rows_per_tenant(df), "tenant_id")
    return with_counts.select(
        "session_id", "read_all", "tenant_id", visible_count.alias("visible_rows")
    )


def count_owner_visible_rows(logins: DataFrame, df: DataFrame) -> DataFrame:
    """For each login, count the rows visible under owner-only access and its tenant's rows that are withheld."""
    owned = df.groupBy("tenant_id", col("owner_name").alias("principal")).agg(
        count("*").alias("owned")
    )
    with_counts = lookup(
        lookup(logins, owned, ["tenant_id", "principal"]),
        count_rows_per_tenant(df),
        "tenant_id",
    )
    read_all = has_read_all_access()
    return with_counts.select(
        "login_id",
        read_all.alias("read_all"),
        when(read_all, row_count(df))
        .otherwise(coalesce_zero("owned"))
        .alias("visible_rows"),
        when(read_all, 0)
        .otherwise(coalesce_zero("row_count") - coalesce_zero("owned"))
        .alias("withheld_rows"),
    )


def compute_stale_grant_exposure(
    sessions: DataFrame, current_grants: DataFrame, df: DataFrame
) -> DataFrame:
    """Count the rows that each session's stored grant wrongly exposes or hides, relative to ``current_grants``."""
    expected_grants = current_grants.selectExpr(
        "session_id",
        "login_id AS current_login_id",
        "read_all AS due_all",
        "tenant_id AS due_tenant",
    )
    mismatched = sessions.join(expected_grants, "session_id").filter(
        "read_all != due_all OR (NOT read_all AND NOT tenant_id <=> due_tenant)"
    )
    with_counts = lookup(mismatched, count_rows_per_tenant(df, "shown"), "tenant_id")
    with_counts = lookup(
        with_counts, count_rows_per_tenant(df, "due"), {"due_tenant": "tenant_id"}
    )
    return (
        with_counts.withColumns(
            {
                "shown": coalesce_zero("shown"),
                "due": coalesce_zero("due"),
                "total": row_count(df),
            }
        )
        .selectExpr(
            "session_id",
            "current_login_id",
            "CASE WHEN due_all THEN 0 WHEN read_all THEN total - due ELSE shown END AS exposed_rows",
            "CASE WHEN read_all THEN 0 WHEN due_all THEN total - shown ELSE due END AS hidden_rows",
        )
        .filter("exposed_rows > 0 OR hidden_rows > 0")
    )
