"""Compute the effect of index statements on a catalog, either individually or as a sequence.

'create' replaces the entries of the named index, 'drop' removes them, and 'rename' moves them to the new name, keeping
any entries already there. Other statement kinds are no-ops.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    expr,
    lit,
    size,
    struct,
)

from tenantframe.functions.clock import epoch_micros
from tenantframe.functions.numbers import coalesce_zero
from tenantframe.operators.catalog import (
    INDEX_COLUMN_FIELDS,
    INDEX_KEY,
    OBJECT_KEY,
    SHARD_INDEX_KEY,
)
from tenantframe.operators.conformance import DesiredState
from tenantframe.operators.graph import find_nearest_marked_ancestor
from tenantframe.operators.joins import lookup, union_all
from tenantframe.operators.ordered import (
    descending_key,
    first_per_key,
    last_non_null,
    with_running_aggregates,
)
from tenantframe.sources.workspace import materialize

CHANGE_ORDER = ("issued_at", "change_id")

_IS_RENAME_SQL = "(change_kind = 'rename' AND NOT new_name <=> index_name)"


def preflight(
    desired: DesiredState, actual_df: DataFrame, changes_df: DataFrame
) -> DataFrame:
    """Dry-run each statement in isolation: count the entries it breaks and repairs, and add the guard's verdict."""
    index_matches_df = desired.fits(actual_df)
    satisfied_counts_df = (
        index_matches_df.join(desired.indexes(), list(INDEX_KEY))
        .groupBy("shard_id")
        .agg(F.sum(size(array_intersect("fits", "needs"))).alias("met"))
    )
    enriched_df = lookup(
        desired.with_new_fits(changes_df), satisfied_counts_df, "shard_id"
    )
    for prefix, name_col in {"own": "index_name", "target": "new_name"}.items():
        join_keys = dict(zip((*OBJECT_KEY, name_col), INDEX_KEY, strict=True))
        enriched_df = lookup(
            lookup(enriched_df, desired.indexes(), join_keys),
            index_matches_df,
            {"shard_id": "shard_id", **join_keys},
        )
        entry_cols = {
            f"{prefix}_{column}": coalesce(column, array())
            for column in ("needs", "fits")
        }
        enriched_df = enriched_df.withColumns(entry_cols).drop("needs", "fits")

    effects_df = enriched_df.select(
        "change_id",
        (desired.size - coalesce_zero("met")).alias("violations_before"),
        expr(f"""
            CASE WHEN change_kind = 'create'
                     THEN size(array_except(array_intersect(own_needs, own_fits), new_fits))
                 WHEN change_kind = 'drop' OR {_IS_RENAME_SQL} THEN size(array_intersect(own_needs, own_fits))
                 ELSE 0L END AS broken"""),
        expr(f"""
            CASE WHEN change_kind = 'create'
                     THEN size(array_except(array_intersect(own_needs, new_fits), own_fits))
                 WHEN {_IS_RENAME_SQL} THEN size(array_except(array_intersect(target_needs, own_fits), target_fits))
                 ELSE 0L END AS repaired"""),
    )
    return effects_df.withColumn(
        "verdict",
        expr("if(violations_before + broken = repaired, 'allowed', 'blocked')"),
    )


def get_entries_after_changes(actual_df: DataFrame, applied_df: DataFrame) -> DataFrame:
    """Return every shard's index entries after the statements in ``applied_df`` have run.

    An index definition keeps its name until the next statement on that name, which either removes the definition
    or renames it. Traversing these rename chains resolves all definitions at once.
    """
    effective_changes_df = applied_df.filter(
        f"change_kind IN ('create', 'drop') OR {_IS_RENAME_SQL}"
    )
    end_events_df = effective_changes_df.select(
        *SHARD_INDEX_KEY,
        *CHANGE_ORDER,
        struct("change_id", "change_kind").alias("ending"),
    )
    final_names_df = _resolve_final_names(effective_changes_df, end_events_df)

    created_df = effective_changes_df.filter("change_kind = 'create'").join(
        final_names_df, "change_id"
    )
    created_df = created_df.selectExpr(
        "shard_id", *OBJECT_KEY, "final_name AS index_name", "inline(new_columns)"
    )
    first_changes_df = first_per_key(end_events_df, SHARD_INDEX_KEY, CHANGE_ORDER)
    outcomes_df = first_changes_df.join(
        final_names_df.withColumn("lasts", lit(True)), "change_id", "left"
    )
    retained_df = (
        lookup(actual_df, outcomes_df, SHARD_INDEX_KEY)
        .filter("ending IS NULL OR (ending.change_kind = 'rename' AND lasts)")
        .withColumn("index_name", expr("if(ending IS NULL, index_name, final_name)"))
    )
    return union_all(
        df.select(*SHARD_INDEX_KEY, *INDEX_COLUMN_FIELDS)
        for df in (retained_df, created_df)
    )


def _resolve_final_names(changes_df: DataFrame, end_events_df: DataFrame) -> DataFrame:
    """Return the final index name for each create or rename whose definition survives all later statements."""
    start_events_df = changes_df.filter("change_kind != 'drop'").selectExpr(
        "shard_id",
        *OBJECT_KEY,
        "if(change_kind = 'rename', new_name, index_name) AS index_name",
        *CHANGE_ORDER,
    )
    # Sort latest first. A create's end event sorts after its start event, so it never ends its own definition.
    reverse_order = [
        descending_key(epoch_micros("issued_at")),
        descending_key("change_id"),
        col("ending").isNotNull(),
    ]
    linked_df = with_running_aggregates(
        union_all([start_events_df, end_events_df]),
        SHARD_INDEX_KEY,
        reverse_order,
        {"next": last_non_null("ending")},
    )
    nodes_df = linked_df.filter("ending IS NULL").selectExpr(
        "change_id AS node",
        "if(next.change_kind = 'rename', next.change_id, NULL) AS parent",
        "next IS NULL AS marked",
        "index_name AS final_name",
    )
    nodes_df = materialize(nodes_df)
    surviving_df = lookup(
        find_nearest_marked_ancestor(nodes_df),
        nodes_df.select("node", "final_name"),
        {"target": "node"},
    )
    return surviving_df.selectExpr("node AS change_id", "final_name")
