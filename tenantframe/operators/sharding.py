"""Shard routing and placement audits. Each tenant must be stored on exactly one shard, in its own jurisdiction."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    max_by,
    struct,
    trim,
)

from tenantframe.functions.text import ascii_lower
from tenantframe.operators.constraints import publish
from tenantframe.operators.graph import connected_components
from tenantframe.operators.joins import lookup
from tenantframe.operators.ordered import descending_key
from tenantframe.sources.layout import KeyPartitionedLayout
from tenantframe.sources.snapshot import BatchId
from tenantframe.sources.table import Table
from tenantframe.sources.workspace import materialize

TENANT_DIRECTORY_TABLE = "tenants"


class RowCountMismatchError(RuntimeError):
    """Raised when a shard migration would change a tenant's row count."""


def get_home_shards(tenants: DataFrame, shards: DataFrame) -> DataFrame:
    """Return each tenant with its ``home_shard_id``, which is null if the assigned shard does not exist."""
    existing_shards = shards.selectExpr("shard_id", "shard_id AS home_shard_id")
    return lookup(tenants, existing_shards, "shard_id").select(
        "tenant_id", "home_shard_id"
    )


def route(df: DataFrame, home_shards: DataFrame) -> DataFrame:
    """Add each row's ``shard_id`` and an ``outcome``: 'routed', or the reason the row cannot be routed."""
    shard_map = home_shards.selectExpr(
        "tenant_id",
        "home_shard_id AS shard_id",
        "if(home_shard_id IS NULL, 'no_shard', 'routed') AS outcome",
    )
    unmatched_reason = expr("if(tenant_id IS NULL, 'no_tenant', 'unknown_tenant')")
    return lookup(df, shard_map, "tenant_id").withColumn(
        "outcome", coalesce("outcome", unmatched_reason)
    )


def route_to_home_shards(df: DataFrame, home_shards: DataFrame) -> DataFrame:
    """Set ``shard_id`` to the tenant's home shard, if it has one, and add ``old_shard_id`` and ``outcome``."""
    outcome_sql = """
        CASE WHEN home_shard_id IS NULL THEN 'no_home'
             WHEN home_shard_id = shard_id THEN 'in_place'
             ELSE 'moved' END"""
    placement_columns = {
        "old_shard_id": col("shard_id"),
        "shard_id": coalesce("home_shard_id", "shard_id"),
        "outcome": expr(outcome_sql),
    }
    return (
        lookup(df, home_shards, "tenant_id")
        .withColumns(placement_columns)
        .drop("home_shard_id")
    )


def move_home(
    table: Table, home_shards: DataFrame, staging: Table, batch_id: BatchId
) -> DataFrame:
    """Rewrite ``table`` partitioned by shard, moving rows to their home shards. Publish only after verification.

    The rewrite is first committed to ``staging``, so a retry after a later failure does not repeat it.
    """
    if not table.has_applied(batch_id):
        snapshot = table.snapshot()
        df = table.read(snapshot)
        layout = KeyPartitionedLayout("shard_id", "tenant_id", "row_id")
        verify_row_counts(
            df, staging.replace(route_to_home_shards(df, home_shards), layout, batch_id)
        )
        staged = staging.snapshot()
        publish(
            table,
            snapshot.including(*staged.fields).changed(segments=staged.segments),
            batch=batch_id,
        )
    return table.read()


def move_tenants(
    table: Table, tenants: DataFrame, moves: DataFrame, batch_id: BatchId
) -> None:
    """Migrate all rows of the tenants in ``moves`` to their ``to_shard_id``. Other rows keep their shard.

    The table is rewritten partitioned by shard and its row counts are verified. The updated tenant directory is
    stored as the companion table ``tenants``, so both changes become visible in one atomic commit.
    """

    def apply_moves(df: DataFrame) -> DataFrame:
        with_targets = lookup(df, moves.select("tenant_id", "to_shard_id"), "tenant_id")
        return with_targets.withColumn(
            "shard_id", coalesce("to_shard_id", "shard_id")
        ).drop("to_shard_id")

    if not table.has_applied(batch_id):
        draft = table.draft(
            apply_moves(table.read()),
            layout=KeyPartitionedLayout("shard_id", "tenant_id", "row_id"),
        )
        verify_row_counts(table.read(), table.read(draft))
        companions = {
            TENANT_DIRECTORY_TABLE: table.draft_companion(apply_moves(tenants))
        }
        publish(table, draft.with_companions(companions, append=False), batch=batch_id)


def verify_row_counts(before: DataFrame, after: DataFrame) -> None:
    """Raise ``RowCountMismatchError`` if any tenant's row count differs between ``before`` and ``after``."""
    deltas = before.selectExpr("tenant_id", "1 AS sign").union(
        after.selectExpr("tenant_id", "-1")
    )
    if (
        mismatch_count := deltas.groupBy("tenant_id")
        .agg(F.sum("sign").alias("gap"))
        .filter("gap != 0")
        .count()
    ):
        raise RowCountMismatchError(f"{mismatch_count} tenants would gain or lose rows")


def find_split_tenants(df: DataFrame) -> DataFrame:
    """Return tenants that span multiple shards, with the shard holding the most rows and the row count elsewhere."""
    return (
        _count_rows_by_tenant_shard(df)
        .groupBy("tenant_id")
        .agg(
            count("*").alias("shard_count"),
            F.sum("row_count").alias("row_count"),
            max_by("shard_id", struct("row_count", descending_key("shard_id"))).alias(
                "main_shard_id"
            ),
            (F.sum("row_count") - F.max("row_count")).alias("stray_rows"),
        )
        .filter("shard_count > 1")
    )


def normalize_jurisdiction() -> Column:
    """Normalize ``jurisdiction`` for comparison by trimming spaces and lowercasing ASCII letters."""
    return ascii_lower(trim("jurisdiction"))


def find_misplaced_rows(
    df: DataFrame, tenants: DataFrame, shards: DataFrame
) -> DataFrame:
    """Return rows stored outside their tenant's jurisdiction. A null on only one side counts as a mismatch."""
    joined = lookup(
        df,
        tenants.select("tenant_id", normalize_jurisdiction().alias("required_in")),
        "tenant_id",
    )
    joined = lookup(
        joined,
        shards.select("shard_id", normalize_jurisdiction().alias("stored_in")),
        "shard_id",
    )
    return joined.filter("NOT required_in <=> stored_in")


def compute_colocation_groups(df: DataFrame) -> DataFrame:
    """Group tenants into connected components by parent-row references. ``group_id`` is the lowest tenant id."""
    parents = df.selectExpr("row_id AS parent_row_id", "tenant_id AS b")
    children = df.filter("parent_row_id IS NOT NULL").selectExpr(
        "parent_row_id", "tenant_id AS a"
    )
    edges = (
        lookup(children, parents, "parent_row_id", "inner")
        .filter("a != b")
        .select("a", "b")
        .distinct()
    )
    members = lookup(
        _count_rows_by_tenant_shard(df),
        connected_components(materialize(edges)),
        {"tenant_id": "node"},
    )
    members = members.withColumn("component", coalesce("component", "tenant_id"))
    groups = members.groupBy("component").agg(
        F.min("tenant_id").alias("group_id"),
        count_distinct("tenant_id").alias("group_tenants"),
        F.sum("row_count").alias("group_rows"),
        count_distinct("shard_id").alias("group_shards"),
    )
    return lookup(
        members.select("tenant_id", "component").distinct(), groups, "component"
    ).drop("component")


def _count_rows_by_tenant_shard(df: DataFrame) -> DataFrame:
    return df.groupBy("tenant_id", "shard_id").agg(count("*").alias("row_count"))
