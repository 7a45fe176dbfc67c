"""Deletes that preserve referential integrity, either by rejecting the delete or by cascading to dependent rows."""

from pyspark.sql import DataFrame

from tenantframe.operators.constraints import publish_delete_only
from tenantframe.operators.graph import find_nearest_marked_ancestor
from tenantframe.operators.joins import lookup
from tenantframe.operators.tenants import count_rows_per_tenant, join_tenant_metrics
from tenantframe.sources.snapshot import BatchId
from tenantframe.sources.table import Table
from tenantframe.sources.workspace import materialize


def publish_deletes(
    table: Table, deleted: DataFrame, violations: Table, batch: BatchId
) -> DataFrame:
    """Delete the ``deleted`` row ids, all or nothing per tenant, and return a summary for every tenant.

    A tenant's deletes are rejected if they would orphan any row in that tenant. The would-be orphans are
    written to ``violations``. The new table version is committed atomically, after validation.
    """
    current = table.read(table.snapshot_before(batch))
    delete_ids = deleted.select("row_id").distinct()
    to_delete = materialize(
        current.select("row_id", "tenant_id").join(delete_ids, "row_id", "semi")
    )
    parent_links = current.select("row_id", "tenant_id", "parent_row_id")
    children = lookup(
        parent_links,
        to_delete,
        {"parent_row_id": "row_id", "tenant_id": "tenant_id"},
        "semi",
    )
    orphans = violations.replace(children.join(to_delete, "row_id", "anti"))
    orphan_counts = count_rows_per_tenant(orphans, "violations")
    if not table.has_applied(batch):
        allowed_deletes = lookup(to_delete, orphan_counts, "tenant_id", "anti")
        publish_delete_only(
            table, table.draft(current.join(allowed_deletes, "row_id", "anti")), batch
        )

    to_count = {
        "current_rows": current,
        "removed_rows": to_delete,
        "live_rows": table.read(),
    }
    return join_tenant_metrics(
        *(count_rows_per_tenant(rows, name) for name, rows in to_count.items()),
        orphan_counts
    ).selectExpr(
        "tenant_id",
        "current_rows",
        "current_rows - removed_rows AS proposed_rows",
        "violations",
        "violations = 0 AS published",
        "live_rows",
    )


def find_cascade_deletes(
    rows: DataFrame, tenants: DataFrame, deleted: DataFrame
) -> DataFrame:
    """Return the ``deleted`` rows, the rows belonging to ``tenants``, and all of their descendants."""
    flagged = lookup(
        rows, tenants.selectExpr("tenant_id", "true AS leaves"), "tenant_id"
    )
    flagged = flagged.join(
        deleted.selectExpr("row_id", "true AS deleted").distinct(), "row_id", "left"
    )
    nodes = flagged.selectExpr(
        "row_id AS node",
        "tenant_id",
        "parent_row_id AS parent",
        "(leaves OR deleted) IS TRUE AS marked",
    )
    nodes = materialize(nodes.filter("marked OR parent IS NOT NULL"))
    # Traverse only the parent nodes. Children can be far more numerous, so they get the result from a single join.
    parents = nodes.join(
        nodes.filter("NOT marked").selectExpr("parent AS node").distinct(),
        "node",
        "semi",
    )
    to_delete = lookup(
        nodes, find_nearest_marked_ancestor(materialize(parents)), {"parent": "node"}
    ).filter("marked OR hops IS NOT NULL")
    return materialize(
        to_delete.selectExpr(
            "node AS row_id",
            "tenant_id",
            "if(marked, node, target) AS cause_row_id",
            "CAST(if(marked, 0, hops + 1) AS int) AS link_count",
        )
    )
