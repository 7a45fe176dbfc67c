"""Jobs that validate shard catalogs and pending index statements against the desired state."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, explode

from tenantframe.operators import (
    catalog,
    conformance,
    index_changes,
    index_guard,
    index_repair,
)
from tenantframe.operators.conformance import DesiredState
from tenantframe.session import run_concurrently
from tenantframe.sources.fleet import FleetExport
from tenantframe.sources.table import JobOutputs
from tenantframe.sources.workspace import materialize

log = logging.getLogger(__name__)


def actual_index_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all shard catalogs to one row per index column, with names resolved."""
    fleet = FleetExport(spark, data_dir)
    id_fields = ("shard_id", "object_id", "index_id", "index_column_id")
    index_fields = ("index_type", "is_unique", "is_primary_key", "is_unique_constraint")
    column_fields = (
        "column_id",
        "column_name",
        "key_ordinal",
        "is_descending",
        "is_included",
    )
    entries_df = catalog.index_entries(
        fleet["catalog_indexes"], fleet["catalog_objects"]
    )
    return entries_df.select(
        *id_fields, *catalog.INDEX_KEY, *index_fields, *column_fields
    )


def ensure_indexes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    return_rows: bool = True,
    log_errors: bool = False,
    ignore_case: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Report each desired index column that is missing from a shard or differs from its declaration.

    Any error fails the whole check: with ``strict`` the job raises ``ConformanceError``, whose ``report`` holds
    the rows; otherwise it logs a warning. Errors in the declarations themselves are also logged and stored.
    """
    fleet = FleetExport(spark, data_dir)
    desired_state, actual_df = _load_desired_and_actual(fleet)
    report = conformance.ensure_conformance(
        desired_state,
        actual_df,
        fleet["shards"],
        JobOutputs(spark, out_dir),
        return_rows,
        log_errors,
        ignore_case,
    )
    if declaration_error_count := report.declaration_faults.count():
        log.warning(
            "The desired state has %d faults; see table desired_state_faults",
            declaration_error_count,
        )
    if strict:
        report.raise_if_failed()
    elif report.failed:
        log.warning(
            "The fleet does not meet its desired state: %d errors", report.error_count
        )
    return report.errors


def violation_messages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a human-readable log line for each missing or mismatched index column on each shard."""
    fleet = FleetExport(spark, data_dir)
    desired_state, actual_df = _load_desired_and_actual(fleet)
    violations_df = desired_state.unmet(actual_df, fleet["shards"])
    messages_df = materialize(
        violations_df.select(
            "shard_id", "desired_id", conformance.violation_message().alias("message")
        )
    )
    conformance.write_log(
        messages_df.select("message"), JobOutputs(spark, out_dir).path("log")
    )
    return messages_df


def shard_conformance_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each shard conforms to the desired state, and how far it has drifted."""
    fleet = FleetExport(spark, data_dir)
    desired_state, actual_df = _load_desired_and_actual(fleet)
    return desired_state.status(actual_df, fleet["shards"])


def desired_state_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which declarations are never checked, and how many shards have each named index."""
    fleet = FleetExport(spark, data_dir)
    return DesiredState(fleet["desired_state"]).coverage(
        fleet["catalog_indexes"], fleet["catalog_objects"]
    )


def renamed_index_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find desired indexes that exist on a shard under another name and therefore need no rebuild."""
    return index_repair.find_renamed_indexes(
        *_load_desired_and_actual(FleetExport(spark, data_dir), under_any_name=True)
    )


def plan_index_repairs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store and return the index statements that would restore every shard to the desired state.

    A statement with ``blocked_by`` set can run only after the missing object or columns are added to the shard.
    """
    fleet = FleetExport(spark, data_dir)
    desired_state, actual_df = _load_desired_and_actual(fleet, under_any_name=True)
    repairs_df = index_repair.build_repair_statements(
        desired_state, actual_df, fleet["shards"], fleet["catalog_objects"]
    )
    stored_df = JobOutputs(spark, out_dir).table("index_repairs").replace(repairs_df)
    return stored_df.withColumn("column_count", array_size("new_columns")).drop(
        "new_columns", "absent_columns"
    )


def fleet_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift: columns where a shard differs from the rest of the fleet."""
    return catalog.detect_schema_drift(FleetExport(spark, data_dir)["catalog_objects"])


def validate_index_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check submitted index definitions against the constraints that desired-state entries must meet."""
    problems_df = conformance.find_definition_problems(
        FleetExport(spark, data_dir)["index_changes"]
    )
    return problems_df.select("change_id", "problem", "shard_id")


def preflight_index_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run each pending index statement in isolation and report what it would break or repair."""
    fleet = FleetExport(spark, data_dir)
    return index_changes.preflight(
        *_load_desired_and_actual(fleet, under_any_name=True), fleet["index_changes"]
    )


def guarded_index_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run each shard's index statements in order, rolling back any that leave the desired state violated.

    Stores the resulting index entries for all shards and the violations behind each blocked statement.
    """
    fleet = FleetExport(spark, data_dir)
    outputs = JobOutputs(spark, out_dir)
    desired_state = DesiredState(fleet["desired_state"])
    changes_df = fleet["index_changes"]
    entries_df = catalog.index_entries(
        fleet["catalog_indexes"], fleet["catalog_objects"]
    )
    initial_entries_df = materialize(
        entries_df.select(*catalog.SHARD_INDEX_KEY, *catalog.INDEX_COLUMN_FIELDS)
    )
    outcomes_df = materialize(
        index_guard.run_guarded(desired_state, initial_entries_df, changes_df)
    )

    violations_df = desired_state.describe(
        outcomes_df.select(
            "change_id", "shard_id", explode("entries").alias("entry_no")
        )
    )
    applied_df = changes_df.join(
        outcomes_df.filter("outcome = 'applied'"), "change_id", "semi"
    )
    run_concurrently(
        spark,
        lambda: outputs.table("blocked_change_violations").replace(violations_df),
        lambda: outputs.table("index_entries").replace(
            index_changes.get_entries_after_changes(initial_entries_df, applied_df)
        ),
    )
    return outcomes_df.drop("entries")


def _load_desired_and_actual(
    fleet: FleetExport, under_any_name: bool = False
) -> tuple[DesiredState, DataFrame]:
    desired_state = DesiredState(fleet["desired_state"])
    return desired_state, desired_state.relevant_entries(
        fleet["catalog_indexes"], fleet["catalog_objects"], under_any_name
    )
