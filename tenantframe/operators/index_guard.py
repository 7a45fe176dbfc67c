"""Replay each shard's index statements in order under a guard that enforces the desired state.

The guard only needs to know which required entries an index matches, so Spark first reduces every definition to
that set. The sequential replay then takes only a few operations on small sets.
"""

from collections.abc import Iterator, Mapping
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    collect_list,
    expr,
    flatten,
    inline,
    last,
    lit,
    struct,
    xxhash64,
)

from tenantframe.operators.catalog import INDEX_KEY, OBJECT_KEY, SHARD_INDEX_KEY
from tenantframe.operators.conformance import DesiredState
from tenantframe.operators.graph import connected_components
from tenantframe.operators.index_changes import CHANGE_ORDER
from tenantframe.operators.joins import lookup, union_all
from tenantframe.operators.ordered import as_of_join
from tenantframe.operators.replay import Machine, replay, slice_oversized_groups
from tenantframe.sources.workspace import materialize

# Not a ``type`` statement: that would be pickled by name, and executors do not have this package.
EntriesByIndex = Mapping[tuple, frozenset[int]]

_NO_ENTRIES = frozenset()
_SLICE_KEY = ["shard_id", "slice"]
# Repeat change_id so the as-of join compares it as part of the time, not just as a tie-breaker between states.
_STATEMENT_ORDER = (*CHANGE_ORDER, "change_id")
_STEP_SCHEMA = """
    shard_id bigint, slice int, change_id bigint, outcome string,
    schema_name string, object_name string, index_name string, entries array<bigint>"""


def run_guarded(
    desired: DesiredState, actual_df: DataFrame, changes_df: DataFrame
) -> DataFrame:
    """Replay each shard's statements in order, rolling back any guarded one that leaves a required entry unmet.

    Returns each statement's ``outcome`` and ``violations``, plus the unmet ``entries`` for blocked statements.

    On a skewed shard with too many statements for one task, only statements whose index is required, or connected to
    a required index by renames, are replayed. The rest cannot change the unmet entries and get them from an as-of
    join. If too many remain, they are split into slices that run in parallel, each from a speculative initial state.
    Slices whose initial state disagrees with the results of earlier slices are rerun. Each iteration corrects at
    least the first incorrect slice, so the result is exact.
    """
    statements_df = desired.with_new_fits(changes_df).select(
        *SHARD_INDEX_KEY,
        *CHANGE_ORDER,
        "change_kind",
        "new_name",
        "guard_on",
        col("new_fits").alias("fits"),
    )
    index_matches_df = desired.fits(actual_df)
    state_machine = partial(
        _guard,
        {
            tuple(index_key): frozenset(needs)
            for *index_key, needs in desired.indexes().collect()
        },
    )
    if skewed_shards := slice_oversized_groups(changes_df, ["shard_id"], CHANGE_ORDER):
        steps_df = _run_skewed_shards(
            desired,
            state_machine,
            index_matches_df.filter(skewed_shards.is_split),
            statements_df.filter(skewed_shards.is_split),
        )
        steps_df = union_all(
            [
                steps_df,
                _run_slices(
                    state_machine,
                    index_matches_df.filter(~skewed_shards.is_split),
                    statements_df.filter(~skewed_shards.is_split),
                ),
            ]
        )
    else:
        steps_df = _run_slices(state_machine, index_matches_df, statements_df)
    return steps_df.filter("change_id IS NOT NULL").selectExpr(
        "change_id",
        "shard_id",
        "bigint(size(entries)) AS violations",
        "outcome",
        "if(outcome = 'blocked', entries, NULL) AS entries",
    )


def mark_relevant(desired: DesiredState, statements_df: DataFrame) -> DataFrame:
    """Add ``is_relevant``: whether the statement's index is required or connected to one by the shard's renames."""
    # Index keys are hashed into node IDs; a collision can only mark extra statements as relevant.
    node = xxhash64(*SHARD_INDEX_KEY).alias("node")
    renames_df = statements_df.filter("change_kind = 'rename' AND new_name IS NOT NULL")
    target = xxhash64("shard_id", *OBJECT_KEY, "new_name")
    components_df = materialize(
        connected_components(
            materialize(renames_df.select(node, target).toDF("a", "b").distinct())
        )
    )

    def with_component(df: DataFrame) -> DataFrame:
        joined_df = lookup(df.withColumn("node", node), components_df, "node")
        return joined_df.withColumn("family", coalesce("component", "node")).drop(
            "node", "component"
        )

    names_df = union_all(
        [statements_df, renames_df.withColumn("index_name", col("new_name"))]
    )
    required_df = with_component(
        names_df.join(desired.indexes(), list(INDEX_KEY), "semi")
        .select(*SHARD_INDEX_KEY)
        .distinct()
    )
    flagged_df = lookup(
        with_component(statements_df),
        required_df.selectExpr("family", "true AS is_relevant").distinct(),
        "family",
    )
    return flagged_df.drop("family").fillna({"is_relevant": False})


def _run_skewed_shards(
    desired: DesiredState,
    state_machine: Machine,
    index_matches_df: DataFrame,
    statements_df: DataFrame,
) -> DataFrame:
    flagged_df = materialize(mark_relevant(desired, statements_df))
    relevant_df = flagged_df.filter("is_relevant")
    if slices := slice_oversized_groups(relevant_df, ["shard_id"], CHANGE_ORDER):
        sliced_df = materialize(
            slices.number(relevant_df.filter(slices.is_split), "slice")
        )
        initial_states_df = _resolve_initial_states(
            desired, state_machine, index_matches_df.filter(slices.is_split), sliced_df
        )
        unsplit_steps_df = _run_slices(
            state_machine,
            index_matches_df.filter(~slices.is_split),
            relevant_df.filter(~slices.is_split),
        )
        steps_df = unsplit_steps_df.union(
            _run_slices(state_machine, initial_states_df, sliced_df)
        )
    else:
        steps_df = _run_slices(state_machine, index_matches_df, relevant_df)
    steps_df = materialize(steps_df)

    states_df = steps_df.filter("outcome = 'applied'").join(
        relevant_df.select(*CHANGE_ORDER), "change_id"
    )
    irrelevant_df = as_of_join(
        flagged_df.filter("NOT is_relevant"),
        states_df,
        ["shard_id"],
        _STATEMENT_ORDER,
        _STATEMENT_ORDER,
        "entries",
    )
    met_entries = flatten(collect_list(array_intersect("fits", "needs"))).alias("met")
    initial_unmet = expr(
        f"array_except(array_remove(sequence(0L, {desired.size}L), 0L), coalesce(met, array()))"
    )
    evaluated_df = (
        lookup(
            irrelevant_df,
            index_matches_df.join(desired.indexes(), list(INDEX_KEY))
            .groupBy("shard_id")
            .agg(met_entries),
            "shard_id",
        )
        .withColumn("entries", coalesce("entries", initial_unmet))
        .withColumn(
            "outcome", expr("if(guard_on AND size(entries) > 0, 'blocked', 'applied')")
        )
    )
    return union_all(
        [steps_df, evaluated_df.select("change_id", "shard_id", "outcome", "entries")]
    )


def _resolve_initial_states(
    desired: DesiredState,
    state_machine: Machine,
    index_matches_df: DataFrame,
    statements_df: DataFrame,
) -> DataFrame:
    """Derive each slice's initial state from the preceding slices. Iterations materialize states, never statements."""
    # A slice depends on the indexes that its statements reference and on all required indexes.
    referenced_df = statements_df.selectExpr(
        *_SLICE_KEY, *OBJECT_KEY, "explode(array(index_name, new_name)) AS index_name"
    )
    required_indexes = desired.indexes().agg(collect_list(struct(*INDEX_KEY))).scalar()
    dependencies_df = (
        statements_df.select(*_SLICE_KEY)
        .distinct()
        .withColumn("required", required_indexes)
    )
    dependencies_df = dependencies_df.select(*_SLICE_KEY, inline("required")).union(
        referenced_df.filter("index_name IS NOT NULL")
    )
    baseline_df = lookup(
        dependencies_df.distinct(), index_matches_df, SHARD_INDEX_KEY
    ).withColumn("fits", coalesce("fits", array()))
    initial_states_df = baseline_df = materialize(baseline_df)
    final_states_df = materialize(
        _run_slices(state_machine, initial_states_df, statements_df).filter(
            "change_id IS NULL"
        )
    )

    # Each window partition has at most one row per slice.
    preceding_slices = (
        Window.partitionBy(*SHARD_INDEX_KEY)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    inherited_entries = coalesce(
        last("entries", ignorenulls=True).over(preceding_slices), "fits"
    )
    while True:
        final_entries_df = final_states_df.select(*_SLICE_KEY, *INDEX_KEY, "entries")
        corrected_df = baseline_df.join(
            final_entries_df, [*_SLICE_KEY, *INDEX_KEY], "left"
        ).withColumn("fits", inherited_entries)
        corrected_df = materialize(corrected_df.drop("entries"))
        stale_slices_df = materialize(
            corrected_df.join(initial_states_df, initial_states_df.columns, "anti")
            .select(*_SLICE_KEY)
            .distinct()
        )
        if stale_slices_df.isEmpty():
            return initial_states_df
        initial_states_df = corrected_df
        rerun_df = _run_slices(
            state_machine,
            initial_states_df.join(stale_slices_df, _SLICE_KEY, "semi"),
            statements_df.join(stale_slices_df, _SLICE_KEY, "semi"),
        )
        final_states_df = materialize(
            final_states_df.join(stale_slices_df, _SLICE_KEY, "anti").unionByName(
                rerun_df.filter("change_id IS NULL")
            )
        )


def _run_slices(
    state_machine: Machine, initial_states_df: DataFrame, statements_df: DataFrame
) -> DataFrame:
    """Replay each slice, returning a row per statement, then a row with a null ``change_id`` per modified index.

    If there is no ``slice`` column, each shard is treated as a single slice.
    """
    input_cols = [
        "change_id",
        "change_kind",
        "guard_on",
        *INDEX_KEY,
        "new_name",
        "fits",
    ]
    input_df = union_all([statements_df, initial_states_df])
    input_df = (
        input_df
        if "slice" in input_df.columns
        else input_df.withColumn("slice", lit(0))
    )
    # Initial state rows have a null timestamp, so they sort first.
    return replay(
        input_df, _SLICE_KEY, CHANGE_ORDER, input_cols, state_machine, _STEP_SCHEMA
    )


def _guard(needs: EntriesByIndex, key: tuple, rows: Iterator[tuple]) -> Iterator[tuple]:
    """Replay one slice. Its initial state comes first, as rows with a null ``change_id``."""
    state = {}
    modified_indexes = set()
    unmet = _NO_ENTRIES.union(*needs.values())
    for (
        change_id,
        kind,
        is_guarded,
        schema,
        table,
        index_name,
        new_name,
        matched_entries,
    ) in rows:
        index_key = (schema, table, index_name)
        target = (schema, table, new_name)
        updates = _compute_state_changes(
            "create" if change_id is None else kind,
            index_key,
            target,
            matched_entries,
            state,
        )
        unmet_after = unmet
        for affected_key in updates.keys() & needs.keys():
            unmet_after = (unmet_after - needs[affected_key]) | (
                needs[affected_key] - updates[affected_key]
            )
        if is_guarded and unmet_after:
            yield *key, change_id, "blocked", None, None, None, sorted(unmet_after)
            continue
        state.update(updates)
        unmet = unmet_after
        if change_id is not None:
            modified_indexes.update(updates)
            yield *key, change_id, "applied", None, None, None, sorted(unmet)
    for index_key in modified_indexes:
        yield *key, None, None, *index_key, sorted(state[index_key])


def _compute_state_changes(
    kind: str,
    index_key: tuple,
    target: tuple,
    matched_entries: list[int],
    state: EntriesByIndex,
) -> EntriesByIndex:
    """Map each index that a statement would change to the required entries it would then match."""
    if kind == "create":
        return {index_key: frozenset(matched_entries)}
    if kind == "drop":
        return {index_key: _NO_ENTRIES}
    if kind == "rename" and target != index_key:
        source_entries = state.get(index_key, _NO_ENTRIES)
        target_entries = state.get(target, _NO_ENTRIES)
        # Omit an unchanged target so that an incorrect speculative state does not propagate to later slices.
        return (
            {index_key: _NO_ENTRIES}
            if source_entries <= target_entries
            else {index_key: _NO_ENTRIES, target: target_entries | source_entries}
        )
    return {}
