"""Batch validation of queued writes from many callers, usually treating each write as its own statement.

The validation functions expect deduplicated writes and add an ``outcome`` column. The caller is responsible
for applying the accepted writes.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, length, when

from tenantframe.functions import is_true
from tenantframe.operators.constraints import (
    get_enforced_row_constraints,
    with_first_violation,
    read_parent_tables,
)
from tenantframe.operators.joins import lookup
from tenantframe.operators.ordered import first_per_key, last_per_key
from tenantframe.sources.table import Table
from tenantframe.sources.workspace import materialize

WRITE_KINDS = ("insert", "update", "delete")
WRITE_ORDER = ("write_at", "write_id")
MAX_CONTENT_LENGTH = 2000

_GRANT_COLUMNS = ("grant_reads_all", "grant_tenant_id")


def last_writes(writes_df: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` from the latest write to each row. Duplicate writes do not affect the result."""
    return last_per_key(
        _select_writes_with_row_id(writes_df, columns), ["row_id"], WRITE_ORDER
    )


def get_first_writes(writes_df: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` from the earliest write to each row. Duplicate writes do not affect the result."""
    return first_per_key(
        _select_writes_with_row_id(writes_df, columns), ["row_id"], WRITE_ORDER
    )


def get_first_current_version_writes(
    writes_df: DataFrame, target_df: DataFrame, *columns: str
) -> DataFrame:
    """Return the first write that read each row's current version, i.e. the one that passes the version check."""
    first_per_version_df = first_per_key(
        _select_writes_with_row_id(writes_df, ("read_version", *columns)),
        ["row_id", "read_version"],
        WRITE_ORDER,
    )
    current_versions_df = target_df.selectExpr("row_id", "row_version AS read_version")
    return first_per_version_df.join(
        current_versions_df, ["row_id", "read_version"], "semi"
    ).drop("read_version")


def authorize_inserts(inserts_df: DataFrame, sessions_df: DataFrame) -> DataFrame:
    """Mark inserts 'accepted' if the writer's grant covers the new row's tenant, else 'no_grant' or 'wrong_tenant'."""
    outcome = (
        when(col("grant_reads_all").isNull(), "no_grant")
        .when(_grant_covers_tenant("tenant_id"), "accepted")
        .otherwise("wrong_tenant")
    )
    return (
        _join_session_grants(inserts_df, sessions_df)
        .withColumn("outcome", outcome)
        .drop(*_GRANT_COLUMNS)
    )


def authorize_updates(
    updates_df: DataFrame, sessions_df: DataFrame, target_df: DataFrame
) -> DataFrame:
    """Mark updates 'no_rows' if the row is hidden from the writer, 'refused' if the result would be, else 'accepted'.

    Hidden and missing rows get the same outcome, so an update cannot reveal whether a row exists.
    """
    row_tenants_df = target_df.selectExpr("row_id", "tenant_id AS old_tenant_id")
    outcome = (
        when(
            col("old_tenant_id").isNull() | ~_grant_covers_tenant("old_tenant_id"),
            "no_rows",
        )
        .when(~_grant_covers_tenant("new_tenant_id"), "refused")
        .otherwise("accepted")
    )
    return (
        lookup(_join_session_grants(updates_df, sessions_df), row_tenants_df, "row_id")
        .withColumn("new_tenant_id", coalesce("tenant_id", "old_tenant_id"))
        .withColumn("outcome", outcome)
        .drop(*_GRANT_COLUMNS)
    )


def check_version_conflicts(updates_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Apply optimistic concurrency control: only the first update that read a row's current version is 'applied'.

    Later updates that read the same version are a 'conflict' with ``winner_write_id``. Updates that read any
    other version are 'stale', and updates to a nonexistent row are 'missing'.
    """
    winners_df = get_first_current_version_writes(updates_df, target_df).selectExpr(
        "row_id", "write_id AS winner_write_id"
    )
    versions_with_winner_df = target_df.select("row_id", "row_version").join(
        winners_df, "row_id", "left"
    )
    outcome = (
        when(col("row_version").isNull(), "missing")
        .when(~col("read_version").eqNullSafe(col("row_version")), "stale")
        .when(col("write_id") == col("winner_write_id"), "applied")
        .otherwise("conflict")
    )
    return (
        lookup(updates_df, versions_with_winner_df, "row_id")
        .withColumn("outcome", outcome)
        .drop("row_version")
    )


def validate_writes(
    writes_df: DataFrame,
    sessions_df: DataFrame,
    target_df: DataFrame,
    home_shards_df: DataFrame,
) -> DataFrame:
    """Run input validation, row-level security, shard placement and version checks on all writes, in that order.

    Applied inserts also get their tenant's home shard as ``new_shard_id``.
    """
    write_kind = col("write_kind")
    stores_values = write_kind.isin("insert", "update")
    requires_existing_row = write_kind.isin("update", "delete")
    has_valid_values = col("tenant_id").isNotNull() & is_true(
        length("content_text") <= MAX_CONTENT_LENGTH
    )
    rejection_reason = (
        when(
            ~write_kind.isin(*WRITE_KINDS) | (stores_values & ~has_valid_values),
            "invalid",
        )
        .when(
            requires_existing_row
            & (col("row_version").isNull() | ~_grant_covers_tenant("old_tenant_id")),
            "not_found",
        )
        .when(stores_values & ~_grant_covers_tenant("tenant_id"), "refused")
        .when((write_kind == "insert") & col("home_shard_id").isNull(), "no_shard")
        .when(
            requires_existing_row & ~col("read_version").eqNullSafe(col("row_version")),
            "stale",
        )
    )
    existing_df = target_df.selectExpr(
        "row_id", "tenant_id AS old_tenant_id", "row_version"
    )
    checked_df = lookup(
        lookup(_join_session_grants(writes_df, sessions_df), existing_df, "row_id"),
        home_shards_df,
        "tenant_id",
    )
    new_shard_id = when(
        (write_kind == "insert") & rejection_reason.isNull(), col("home_shard_id")
    ).alias("new_shard_id")
    checked_df = materialize(
        checked_df.select(
            *writes_df.columns, rejection_reason.alias("outcome"), new_shard_id
        )
    )

    winners_df = get_first_writes(
        checked_df.filter(requires_existing_row & col("outcome").isNull())
    )
    is_conflict = requires_existing_row & (col("write_id") != col("winner"))
    return (
        lookup(
            checked_df, winners_df.selectExpr("row_id", "write_id AS winner"), "row_id"
        )
        .withColumn(
            "outcome",
            coalesce("outcome", when(is_conflict, "conflict").otherwise("applied")),
        )
        .drop("winner")
    )


def validate_statements(
    writes_df: DataFrame, table: Table, statement_key: Sequence[str]
) -> DataFrame:
    """Validate inserts and updates against a table's enforced constraints, atomically per ``statement_key``.

    Adds ``broken_rule`` and ``outcome``: 'no_row' for an update of a missing row (not a violation), 'rejected'
    for a write that violates a constraint, 'rolled_back' for the rest of its statement, otherwise 'committed'.
    """
    checked_df = with_first_violation(
        writes_df, get_enforced_row_constraints(table), read_parent_tables(table)
    )
    checked_df = lookup(
        checked_df, table.read().selectExpr("row_id", "true AS has_row"), "row_id"
    )
    checked_df = checked_df.withColumn(
        "has_row", expr("write_kind = 'insert' OR has_row IS TRUE")
    )
    checked_df = materialize(
        checked_df.withColumn("broken_rule", when(col("has_row"), col("broken_rule")))
    )
    failed_statements_df = (
        checked_df.filter("broken_rule IS NOT NULL")
        .selectExpr(*statement_key, "true AS failed")
        .distinct()
    )
    outcome = (
        when(~col("has_row"), "no_row")
        .when(col("broken_rule").isNotNull(), "rejected")
        .when(col("failed"), "rolled_back")
        .otherwise("committed")
    )
    return (
        lookup(checked_df, failed_statements_df, statement_key)
        .withColumn("outcome", outcome)
        .drop("has_row", "failed")
    )


def _select_writes_with_row_id(
    writes_df: DataFrame, columns: tuple[str, ...]
) -> DataFrame:
    return writes_df.filter("row_id IS NOT NULL").select(
        "row_id", *WRITE_ORDER, *columns
    )


def _join_session_grants(writes_df: DataFrame, sessions_df: DataFrame) -> DataFrame:
    grants_df = sessions_df.select("session_id", "login_id", "read_all", "tenant_id")
    return lookup(
        writes_df,
        grants_df.toDF("session_id", "login_id", *_GRANT_COLUMNS),
        ["session_id", "login_id"],
    )


def _grant_covers_tenant(tenant_column: str) -> Column:
    return is_true(
        col("grant_reads_all") | (col("grant_tenant_id") == col(tenant_column))
    )
