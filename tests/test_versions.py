"""Tests for monotonic row versions, idempotent writes and exactly-once incremental extracts."""

import pytest
from pyspark.sql.functions import col, desc, lit

from tenantframe.operators.comparison import compare_tables
from tenantframe.operators.extracts import extract_changes
from tenantframe.operators.versioning import (
    VersionedTable,
    assign_identity,
    assign_row_versions,
    update_where,
)
from tenantframe.plans.versions import jobs
from tenantframe.sources.layout import BUCKET_COLUMN, BucketedLayout
from tenantframe.sources.table import JobOutputs
from tests.support import (
    add_file,
    at,
    collect_sorted,
    stopped_before_commit,
    write_export,
    written_plans,
)

WRITE_JOBS = [
    jobs.versioned_insert_and_update,
    jobs.optimistic_update,
    jobs.merge_row_writes,
    jobs.governed_write_batch,
    jobs.bulk_update_where,
]


@pytest.fixture
def notes(frame, table):
    table.replace(frame("row_id bigint, content string, row_version bigint"))
    versioned_table = VersionedTable(table)
    versioned_table.insert(
        frame("turn int, content string", (2, "second"), (1, "first")), ["turn"]
    )
    return versioned_table


def collect_rows_by_version_desc(versioned_table):
    return (
        versioned_table.read()
        .orderBy(desc("row_version"))
        .select("row_id", "content", "row_version")
        .collect()
    )


def test_updated_row_gets_highest_version_and_other_row_is_unchanged(notes):
    rows_before = collect_rows_by_version_desc(notes)
    assert [row[:2] for row in rows_before] == [(2, "second"), (1, "first")]
    notes.update_where(col("row_id") == 1, {"content": lit("changed")})
    updated_row, unchanged_row = collect_rows_by_version_desc(notes)
    assert updated_row[:2] == (1, "changed")
    assert unchanged_row == rows_before[0]


def test_id_and_version_of_deleted_latest_row_are_not_reused(notes, frame):
    deleted_row = collect_rows_by_version_desc(notes)[0]
    notes.merge(frame("row_id bigint, is_delete boolean", (deleted_row.row_id, True)))
    VersionedTable(notes.table).insert(frame("content string", ("third",)), ["content"])
    inserted_row = collect_rows_by_version_desc(notes)[0]
    assert inserted_row.row_id == 3
    assert inserted_row.row_version > deleted_row.row_version


def test_insert_does_not_rewrite_existing_files(notes, frame):
    files_before = set(notes.read().inputFiles())
    notes.insert(frame("content string", ("third",)), ["content"])
    assert files_before < set(notes.read().inputFiles())


def test_rewrites_preserve_configured_layout(notes):
    bucketed_table = VersionedTable(notes.table, layout=BucketedLayout("row_id"))
    bucketed_table.update_where(lit(True), {"content": lit("rewritten")})
    bucketed_table.update_where(col("row_id") == 1, {"content": lit("changed")})
    lookup_df = notes.table.read_key("row_id", 1)
    rows_scanned = notes.table.spark.read.parquet(*lookup_df.inputFiles()).count()
    assert (collect_sorted(lookup_df, "content"), rows_scanned) == ([("changed",)], 1)


def test_assignments_use_pre_update_values(frame):
    df = frame("a int, b int", (1, 2), (5, 6), (None, 7))
    swapped_df = update_where(df, col("a") == 1, {"a": col("b"), "b": col("a")})
    assert collect_sorted(swapped_df) == [(None, 7), (2, 1), (5, 6)]


def test_versions_are_independent_of_partitioning_and_leave_few_gaps(spark):
    single_partition_rows, multi_partition_rows = (
        collect_sorted(assign_row_versions(spark.range(0, 20_000, 1, n), "id", 100))
        for n in (1, 13)
    )
    versions = {version for _, version in single_partition_rows}
    assert single_partition_rows == multi_partition_rows
    assert len(versions) == 20_000
    assert 100 < min(versions) <= max(versions) < 30_000


def test_identity_values_follow_seed_and_step(frame):
    numbered_df = assign_identity(
        frame("name string", ("b",), ("a",)), "id", ["name"], after=100, step=10
    )
    assert collect_sorted(numbered_df) == [("a", 110), ("b", 120)]


@pytest.mark.parametrize("job", WRITE_JOBS)
def test_changed_rows_get_new_versions_and_other_rows_are_unchanged(export, job):
    original_rows = export.sql("FROM tenant_rows")
    stored_rows = export.table(job, "tenant_rows").read().collect()
    new_versions = [row.row_version for row in stored_rows if row.last_action != "kept"]
    assert len(set(new_versions)) == len(new_versions)
    assert not new_versions or min(new_versions) > max(row[-1] for row in original_rows)
    assert {row[:12] for row in stored_rows if row.last_action == "kept"} <= set(
        original_rows
    )
    assert all(
        row.version_bytes == row.row_version.to_bytes(8, signed=True)
        for row in stored_rows
    )
    assert len({row.row_id for row in stored_rows}) == len(stored_rows)


def test_updates_get_higher_versions_than_inserts(export):
    changed_df = export.report(jobs.versioned_insert_and_update).filter(
        "row_change != 'kept'"
    )
    change_types = [
        change_type
        for _, change_type in collect_sorted(changed_df, "row_version", "row_change")
    ]
    assert change_types == sorted(change_types)


def test_new_version_is_reported_only_for_applied_updates_and_matches_table(export):
    report_df = export.report(jobs.optimistic_update)
    updated_df = (
        export.table(jobs.optimistic_update, "tenant_rows")
        .read()
        .filter("last_action = 'updated'")
    )
    assert report_df.filter("(outcome = 'applied') = (new_version IS NULL)").isEmpty()
    assert collect_sorted(
        report_df.dropna(), "row_id", "new_version"
    ) == collect_sorted(updated_df, "row_id", "row_version")


def test_governed_batch_persists_exactly_the_applied_writes(export):
    outcomes = dict(
        collect_sorted(export.report(jobs.governed_write_batch), "write_id", "outcome")
    )
    expected = {
        row[0]: row[1:]
        for row in export.sql("SELECT row_id, tenant_id, content_text FROM tenant_rows")
    }
    next_id = max(expected, default=0) + 1
    queued_writes = export.sql(
        "SELECT DISTINCT write_id, write_kind, row_id, tenant_id, content_text FROM row_writes"
    )
    for _, kind, row_id, *values in (
        write for write in queued_writes if outcomes[write[0]] == "applied"
    ):
        if kind == "delete":
            del expected[row_id]
        elif kind == "update":
            expected[row_id] = tuple(values)
        else:
            expected[next_id], next_id = tuple(values), next_id + 1
    stored_df = export.table(jobs.governed_write_batch, "tenant_rows").read()
    assert {
        row[0]: row[1:]
        for row in collect_sorted(stored_df, "row_id", "tenant_id", "content_text")
    } == expected
    assert stored_df.filter("shard_id IS NULL").isEmpty()


@pytest.fixture
def two_rival_saves(spark, tmp_path):
    """Write an export in which two concurrent updates read the same row version and neither advances its timestamp."""
    base_update = {
        "write_kind": "update",
        "row_id": 1,
        "tenant_id": 1,
        "login_id": 1,
        "read_version": 1,
    }
    base_update |= {"read_at": at(1), "read_stamp": at(0)}
    return write_export(
        tmp_path / "export",
        shards=[{}],
        tenants=[{"shard_id": 1}],
        tenant_rows=[{"content_text": "old", "updated_at": at(0)}],
        session_details=[{"login_id": 1, "tenant_id": 1}],
        row_writes=[
            {**base_update, "write_at": at(2), "content_text": "first"},
            {**base_update, "write_at": at(3), "content_text": "second"},
            {
                **base_update,
                "write_kind": "insert",
                "row_id": None,
                "content_text": "new",
            },
        ],
    )


def test_version_check_prevents_lost_update_that_timestamp_check_allows(
    spark, two_rival_saves
):
    assert collect_sorted(
        jobs.lost_updates(spark, two_rival_saves), "write_id", "lost_write_id"
    ) == [(2, 1)]
    timestamp_report_df = jobs.timestamp_guarded_update(spark, two_rival_saves)
    assert collect_sorted(
        timestamp_report_df, "write_id", "accepted", "lost_write_id"
    ) == [(1, True, None), (2, True, 1)]
    version_report_df = jobs.optimistic_update(spark, two_rival_saves)
    assert collect_sorted(version_report_df, "write_id", "outcome") == [
        (1, "applied"),
        (2, "conflict"),
    ]


@pytest.mark.parametrize(
    ("job", "last_version"),
    [
        (jobs.governed_write_batch, 3),
        (jobs.optimistic_update, 3),
        (jobs.merge_row_writes, 3),
    ],
)
def test_reruns_after_failure_are_idempotent(
    spark, two_rival_saves, tmp_path, job, last_version
):
    def run_job(output_name):
        report_df = job(spark, two_rival_saves, tmp_path / output_name)
        return collect_sorted(report_df), collect_sorted(
            JobOutputs(spark, tmp_path / output_name).table("tenant_rows").read()
        )

    with stopped_before_commit("tenant_rows", last_version):
        run_job("stopped")
    assert collect_sorted(
        JobOutputs(spark, tmp_path / "stopped").table("tenant_rows").read(),
        "content_text",
    ) == [("old",)]
    assert run_job("stopped") == run_job("stopped") == run_job("undisturbed")


def test_changes_are_extracted_exactly_once_after_failure(spark, tmp_path):
    rows = [{"row_id": n, "row_version": 10 * n} for n in (1, 2, 3, 4)]
    data_dir = write_export(
        tmp_path / "export", shards=[{"synced_version": 10}], tenant_rows=rows[:3]
    )

    def run_extract():
        return collect_sorted(
            jobs.changes_since_version(spark, data_dir, tmp_path / "out"),
            "row_id",
            "change_no",
        )

    with stopped_before_commit("extract_marks", 1):
        run_extract()
    add_file(tmp_path / "export", "tenant_rows", rows[3:])
    assert [run_extract(), run_extract(), run_extract()] == [
        [(2, 1), (3, 2)],
        [(4, 1)],
        [],
    ]


def test_new_extract_is_not_read_back_per_bucket(spark, frame, tmp_path):
    extract_table, watermark_table = map(
        JobOutputs(spark, tmp_path).table, ["extract", "marks"]
    )
    source_df = spark.range(40).selectExpr(
        "id AS row_id", "id % 20 AS shard_id", "id AS row_version"
    )
    with written_plans(spark) as plans:
        changes_df = extract_changes(
            source_df,
            frame("shard_id bigint, synced_version bigint"),
            extract_table,
            watermark_table,
        )
    assert len(extract_table.snapshot().segments) == 20
    assert not [
        text
        for text in [*plans, *changes_df.inputFiles()]
        if f"/{BUCKET_COLUMN}=" in text
    ]
    assert not [plan for plan in plans if "SortMergeJoin" in plan]


def test_extract_result_matches_stored_table_with_nulls_and_duplicates(
    spark, frame, tmp_path
):
    extract_table, watermark_table = map(
        JobOutputs(spark, tmp_path).table, ["extract", "marks"]
    )
    rows = [
        (1, 1, 5, "a"),
        (2, 1, 6, None),
        (2, 1, 6, None),
        (3, None, 7, ""),
        (4, 2, None, "b"),
        (None, 9, 1, "c"),
    ]
    changes_df = extract_changes(
        frame(
            "row_id bigint, shard_id bigint, row_version bigint, content_text string",
            *rows,
        ),
        frame("shard_id bigint, synced_version bigint", (1, 5), (2, 3), (3, None)),
        extract_table,
        watermark_table,
    )
    assert changes_df.schema == extract_table.read().schema
    assert collect_sorted(changes_df) == collect_sorted(extract_table.read())
    expected = [(None, 1, 1), (2, 1, 6), (2, 2, 6), (3, 1, None), (4, 1, None)]
    assert (
        collect_sorted(changes_df, "row_id", "change_no", "next_synced_version")
        == expected
    )
    assert collect_sorted(watermark_table.read()) == [
        (None, None),
        (1, 6),
        (2, 3),
        (3, None),
        (9, 1),
    ]


def test_compare_tables_supports_arbitrary_keyed_tables(frame):
    schema = "k int, j string, a int, b string"
    baseline_df = frame(schema, (1, None, None, "x"), (2, "", 1, None), (3, "", 1, "x"))
    candidate_df = frame(
        schema, (1, None, None, "x"), (2, "", 1, ""), (4, "", None, None)
    )
    results = collect_sorted(
        compare_tables(baseline_df, candidate_df, ["k", "j"]), "k", "verdict"
    )
    assert results == [(1, "same"), (2, "changed"), (3, "missing"), (4, "extra")]
