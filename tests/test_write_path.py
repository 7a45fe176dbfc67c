"""Tests that writes respect versioning, policies and constraints, apply exactly once, and minimize rewrites."""

import os
from datetime import datetime

import pytest
from pyspark.sql.functions import col, lit

from tenantframe.operators import constraints, replication
from tenantframe.operators.versioning import VersionedTable
from tenantframe.operators.writes import check_version_conflicts
from tenantframe.plans.security.jobs import (
    guarded_insert,
    guarded_update,
    table_bound_policy_writes,
)
from tenantframe.plans.versions import jobs
from tenantframe.sources.fleet import FleetExport
from tenantframe.sources.schemas import schema_of
from tenantframe.sources.snapshot import ConstraintViolationError
from tenantframe.sources.table import JobOutputs, Table
from tests.support import (
    add_file,
    at,
    collect_sorted,
    stopped_before_commit,
    write_export,
    written_plans,
)

NEW_ROW_SCHEMA = "tenant_id bigint, shard_id bigint, content_text string"
REPLICATED_ROW_SCHEMA = (
    "row_id bigint, tenant_id bigint, content_text string, row_version bigint"
)
DIRECTORY_TABLES = {
    "shards": [{}],
    "tenants": [{"shard_id": 1}],
    "session_details": [{"login_id": 1, "tenant_id": 1}],
}
EXISTING_ROWS = [
    {"content_text": "mine", "row_version": 7},
    {"tenant_id": 2, "row_version": 8},
]


def write(write_id, kind, text=None, **overrides):
    row_id = None if kind == "insert" else 1
    defaults = {
        "row_id": row_id,
        "tenant_id": 1,
        "login_id": 1,
        "read_version": 7,
        "write_at": at(write_id),
    }
    return {
        "write_id": write_id,
        "write_kind": kind,
        "content_text": text,
        **defaults,
        **overrides,
    }


@pytest.fixture
def fleet(spark, tmp_path):
    return FleetExport(
        spark,
        write_export(
            tmp_path / "my export+1", tenant_rows=EXISTING_ROWS, **DIRECTORY_TABLES
        ),
    )


@pytest.fixture
def stored(fleet, tmp_path):
    return VersionedTable(
        fleet.checkout("tenant_rows", JobOutputs(fleet.spark, tmp_path / "out"))
    ).table


def test_not_null_and_enforced_constraints_apply_only_to_written_rows(
    fleet, stored, frame
):
    tenant_fk = constraints.foreign_key("fk", "tenants", {"tenant_id": "tenant_id"})
    constraints.enforce_constraints(
        stored, tenant_fk, parent_paths={"tenants": fleet.path("tenants")}
    )
    table = VersionedTable(stored)
    snapshot_before = stored.snapshot()
    with pytest.raises(ConstraintViolationError, match="shard_id_required"):
        table.insert(frame(NEW_ROW_SCHEMA, (1, None, "homeless")))
    with pytest.raises(ConstraintViolationError, match="1 rows break fk"):
        table.update_where(col("row_id") == 1, {"tenant_id": lit(9)})
    assert stored.snapshot() == snapshot_before
    table.update_where(
        col("row_id") == 1, {"content_text": lit("beside an unlisted tenant's row")}
    )
    assert collect_sorted(stored.read(), "row_id", "last_action") == [
        (1, "updated"),
        (2, "kept"),
    ]


def test_single_row_update_rewrites_only_affected_file_of_partitioned_export(
    spark, table, tmp_path
):
    df = spark.range(0, 30, 1, 3).selectExpr(
        "id AS row_id", "id AS row_version", "0 AS n", "id % 2 AS shard_id"
    )
    df.write.parquet(str(tmp_path / "export"), partitionBy="shard_id")
    table.adopt(str(tmp_path / "export"), df.schema)
    files_before = set(table.read().inputFiles())
    for row_id in (4, 25):
        VersionedTable(table).update_where(col("row_id") == row_id, {"n": lit(1)})
    assert (len(files_before), len(files_before & set(table.read().inputFiles()))) == (
        6,
        4,
    )
    assert collect_sorted(table.read(), "row_id", "shard_id", "n") == [
        (n, n % 2, n in (4, 25)) for n in range(30)
    ]


@pytest.mark.parametrize(
    ("job", "name", "texts"),
    [
        (
            jobs.versioned_insert_and_update,
            "tenant_rows",
            ["a", "b", "c", "edited", "x"],
        ),
        (jobs.governed_write_batch, "tenant_rows", ["a", "b", "c", "edited", "x"]),
        (guarded_update, "tenant_rows", ["edited", "x"]),
        (guarded_insert, "accepted_inserts", ["a", "b", "c"]),
    ],
)
def test_writes_are_not_duplicated_when_files_are_touched_added_or_reexported(
    spark, tmp_path, job, name, texts
):
    writes = [write(1, "insert", "a"), write(2, "update", "edited")]
    table = Table(spark, tmp_path / "out" / name)
    first_export_dir = write_export(
        tmp_path / "monday",
        tenant_rows=EXISTING_ROWS,
        row_writes=writes,
        **DIRECTORY_TABLES,
    )
    first_report = collect_sorted(job(spark, first_export_dir, tmp_path / "out"))
    initial_rows = collect_sorted(table.read())
    for file in (tmp_path / "monday").rglob("part-*"):
        os.utime(file, (1, 1))
    assert (
        collect_sorted(job(spark, first_export_dir, tmp_path / "out")) == first_report
    )

    add_file(tmp_path / "monday", "row_writes", [*writes, write(3, "insert", "b")])
    job(spark, first_export_dir, tmp_path / "out")
    second_export_dir = write_export(
        tmp_path / "tuesday",
        tenant_rows=EXISTING_ROWS,
        row_writes=[write(4, "insert", "c")],
        **DIRECTORY_TABLES,
    )
    job(spark, second_export_dir, tmp_path / "out")
    final_rows = table.read().collect()
    assert sorted(row.content_text for row in final_rows) == texts
    assert set(initial_rows) <= set(final_rows)
    for column in {"row_id", "row_version", "write_id"} & set(table.read().columns):
        assert len({row[column] for row in final_rows}) == len(final_rows)


def test_late_arriving_write_does_not_overwrite_newer_write(spark, tmp_path):
    data_dir = write_export(
        tmp_path / "export",
        tenant_rows=EXISTING_ROWS,
        row_writes=[write(5, "update", "newer")],
    )
    jobs.merge_row_writes(spark, data_dir, tmp_path / "out")
    add_file(
        tmp_path / "export",
        "row_writes",
        [write(4, "delete"), write(6, "update", "other", row_id=2)],
    )
    merged_df = jobs.merge_row_writes(spark, data_dir, tmp_path / "out")
    assert collect_sorted(merged_df, "row_id", "content_text", "merge_action") == [
        (1, "newer", "kept"),
        (2, "other", "updated"),
    ]


def test_reset_from_export_does_not_reuse_ids_or_versions(stored, frame, tmp_path):
    VersionedTable(stored).insert(frame(NEW_ROW_SCHEMA, (1, 1, "given up")))
    new_export_dir = write_export(tmp_path / "tuesday", tenant_rows=EXISTING_ROWS[:1])
    stored.adopt(
        f"{new_export_dir}/tenant_rows.parquet",
        schema_of("tenant_rows"),
        discard_writes=True,
    )
    VersionedTable(stored).insert(frame(NEW_ROW_SCHEMA, (1, 1, "new")))
    assert collect_sorted(stored.read(), "row_id", "row_version") == [(1, 7), (4, 10)]


def test_bulk_update_is_idempotent_and_reports_only_its_own_matches(
    spark, fleet, tmp_path
):
    def run_update(condition, **options):
        assignments = {"ref_code": "coalesce(ref_code, '') || '+'"}
        report_df = jobs.bulk_update_where(
            spark, fleet.data_dir, tmp_path / "out", condition, assignments, **options
        )
        return collect_sorted(report_df, "row_id", "was_matched", "ref_code")[0][1:]

    assert [run_update("true"), run_update("false"), run_update("true")] == [
        (True, "+"),
        (False, "+"),
        (True, "+"),
    ]
    assert run_update("true", run_id="again") == (True, "++")


def test_changes_are_replicated_exactly_once_after_failure(spark, frame, tmp_path):
    received_at_noon = {"received_at": datetime(2024, 3, 18, 12)}
    received_at_night = {"received_at": datetime(2024, 3, 18, 23)}
    writes = [
        write(9, "insert", "a"),
        write(2, "update", "b"),
        write(3, "delete", **received_at_noon),
    ]
    writes += [
        write(4, "update", "too late", **received_at_night),
        write(1, "insert", "c", **received_at_night),
    ]
    data_dir = write_export(
        tmp_path / "export", tenant_rows=EXISTING_ROWS, row_writes=writes
    )
    out_dir = tmp_path / "out"
    with stopped_before_commit("replica", 3):
        jobs.commit_and_replicate_changes(spark, data_dir, out_dir)
    report_df = jobs.commit_and_replicate_changes(spark, data_dir, out_dir)
    change_feed = collect_sorted(
        report_df, "row_version", "run_no", "row_id", "write_id"
    )
    assert [change[1:] for change in change_feed] == [
        (1, 3, 9),
        (1, 1, 2),
        (2, 1, 3),
        (3, 4, 1),
    ]
    assert change_feed[0][0] > 8

    table = Table(spark, out_dir / "tenant_rows")
    replica = Table(spark, out_dir / "replica")
    assert collect_sorted(replica.read(), "row_id", "content_text") == [
        (2, "x"),
        (3, "a"),
        (4, "c"),
    ]
    replica.replace(replica.read().replace("a", "tampered"))
    with pytest.raises(replication.ReplicaMismatchError):
        replication.verify_replica(table, replica)


def test_commit_run_scans_write_queue_and_stored_content_once(spark, tmp_path):
    writes = [write(1, "update", "a"), write(2, "insert", "b")]
    fleet = FleetExport(
        spark,
        write_export(tmp_path / "export", tenant_rows=EXISTING_ROWS, row_writes=writes),
    )
    add_file(tmp_path / "export", "tenant_rows", [{"row_id": 3}])
    table = fleet.checkout(
        "tenant_rows",
        JobOutputs(spark, tmp_path / "out"),
        replication.REPLICATED_COLUMNS,
    )
    files_before = set(table.read().inputFiles())
    with written_plans(spark) as plans:
        replication.commit_run(table, fleet["row_writes"])
    scans = [line for plan in plans for line in plan.splitlines() if "FileScan" in line]
    assert sum("row_writes.parquet" in scan for scan in scans) == 1
    assert (
        sum("tenant_rows.parquet" in scan and "content_text" in scan for scan in scans)
        == 1
    )
    assert (len(files_before), len(files_before & set(table.read().inputFiles()))) == (
        2,
        1,
    )


def test_commit_run_updates_all_duplicate_rows_and_skips_null_ids_and_content(
    frame, table
):
    rows = [
        (1, 7, "twice", 1),
        (1, 7, "twice", 1),
        (2, None, None, 2),
        (3, 8, "x", 3),
        (None, 9, "", 4),
    ]
    table.replace(frame(REPLICATED_ROW_SCHEMA, *rows))
    writes = [
        ("update", 1, "a"),
        ("update", 1, None),
        ("update", 2, "b"),
        ("delete", 3, None),
    ]
    writes += [("update", None, "c"), ("delete", 0, None)]
    schema = "write_id bigint, write_at timestamp_ntz, tenant_id bigint, write_kind string, row_id bigint"
    writes_df = frame(
        f"{schema}, content_text string",
        *((n, at(n), 5, *fields) for n, fields in enumerate(writes)),
    )
    replication.commit_run(table, writes_df)
    columns = replication.REPLICATED_COLUMNS[:3]
    updated_rows = [(1, 7, "a"), (1, 7, "a"), (2, None, "b")]
    assert collect_sorted(table.read(), *columns) == [(None, 9, ""), *updated_rows]
    assert collect_sorted(
        table.read_companion(replication.CHANGE_FEED_TABLE), *columns
    ) == [*updated_rows, (3, 8, None)]
    assert table.read().select("version_bytes").dropna().distinct().count() == 4
