"""Tests that erasure deletes exactly the requesting tenants' data and reports any data it could not delete."""

import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tenantframe.operators.erasure import (
    TableCopy,
    ErasureScope,
    TenantTable,
    purge_copies,
    restore_backup,
    read_stored_links,
)
from tenantframe.plans.privacy import jobs
from tenantframe.plans.versions.jobs import governed_write_batch
from tenantframe.sources.layout import KeyPartitionedLayout
from tenantframe.sources.table import JobOutputs
from tests.support import (
    assert_matches_equivalent_sql,
    at,
    get_executed_plan,
    collect_sorted,
    stopped_before_commit,
    write_export,
)

PENDING_ERASURE_TENANTS_SUBQUERY = (
    "(SELECT tenant_id FROM tenants WHERE erase_requested_at IS NOT NULL)"
)


@pytest.mark.parametrize("name", jobs.TENANT_TABLES)
def test_each_table_retains_exactly_the_rows_outside_erasure_scope(export, name):
    erasure_predicate = f"tenant_id IN {PENDING_ERASURE_TENANTS_SUBQUERY}"
    if jobs.TENANT_TABLES[name]:
        erasure_predicate += f" OR row_id IN (SELECT row_id FROM tenant_rows WHERE tenant_id IN {PENDING_ERASURE_TENANTS_SUBQUERY})"
    stored_df = export.table(jobs.erase_tenants, name).read()
    assert collect_sorted(stored_df) == export.sql(
        f"FROM {name} WHERE ({erasure_predicate}) IS NOT TRUE"
    )


def test_source_export_is_reported_as_still_containing_erased_rows(export):
    leftovers_df = export.table(jobs.erase_tenants, "erasure_leftovers").read()
    removed_counts = (
        export.report(jobs.erase_tenants).groupBy("table_name").sum("removed_rows")
    )
    assert collect_sorted(leftovers_df) == [
        (name, f"file:{export.data_dir}/{name}.parquet", count)
        for name, count in collect_sorted(removed_counts)
        if count
    ]


def test_interrupted_erasure_resumes_with_same_report(spark, awkward_dir, tmp_path):
    with stopped_before_commit("api_requests", 2):
        jobs.erase_tenants(spark, awkward_dir, tmp_path)
    assert_matches_equivalent_sql(
        jobs.erase_tenants,
        jobs.erase_tenants(spark, awkward_dir, tmp_path),
        awkward_dir,
    )
    assert {
        JobOutputs(spark, tmp_path).table(name).snapshot().version
        for name in jobs.TENANT_TABLES
    } == {2}


def test_copies_are_purged_or_marked_beyond_use_or_awaiting_removal(
    spark, frame, tmp_path
):
    outputs = JobOutputs(spark, tmp_path)
    rows_df = frame("row_id bigint, tenant_id bigint", (1, 1), (2, 2), (3, 9))
    tenants_df = frame(
        "tenant_id bigint, erase_requested_at timestamp_ntz", (1, at(0)), (2, None)
    )
    scope = ErasureScope.requested(tenants_df, rows_df, outputs)
    copies = {
        name: TableCopy(outputs.table(name), name == "backup")
        for name in ("lookup", "backup", "foreign")
    }
    copies["lookup"].table.replace(rows_df.select("row_id"))
    copies["backup"].table.replace(rows_df)
    rows_df.write.parquet(outputs.path("elsewhere"))
    copies["foreign"].table.adopt(outputs.path("elsewhere"), rows_df.schema)

    assert collect_sorted(purge_copies(scope, copies)) == [
        ("backup", "beyond_use", []),
        ("foreign", "awaiting_removal", [f"file:{tmp_path}/elsewhere"]),
        ("lookup", "purged", []),
    ]
    row_ids_per_file = [
        pq.read_table(file)["row_id"].to_pylist()
        for file in (tmp_path / "lookup").rglob("*.parquet")
    ]
    assert sorted(sum(row_ids_per_file, [])) == [2, 3]
    assert copies["backup"].table.read().count() == 3
    assert collect_sorted(
        restore_backup(scope, copies["backup"].table, outputs.table("restored"))
    ) == [(2, 2), (3, 9)]


def test_erasure_reports_copies_and_persists_scope_after_tenant_is_deleted(
    spark, frame, tmp_path
):
    copy_dir = str(tmp_path / "copy")
    out_dir = tmp_path / "out"
    frame("row_id bigint", (1,), (2,)).write.parquet(copy_dir)
    rows = [{"tenant_id": 1}, {"tenant_id": 2}]
    first_export_dir = write_export(
        tmp_path / "monday", tenants=[{"erase_requested_at": at(0)}], tenant_rows=rows
    )
    jobs.erase_tenants(spark, first_export_dir, out_dir, copy_dirs=[copy_dir])
    assert ("copy", copy_dir, 1) in collect_sorted(
        JobOutputs(spark, out_dir).table("erasure_leftovers").read()
    )

    jobs.erase_tenants(spark, write_export(tmp_path / "tuesday"), out_dir)
    assert collect_sorted(
        ErasureScope.recorded(JobOutputs(spark, out_dir)).remainder(
            spark.read.parquet(copy_dir), "row_id"
        )
    ) == [(2,)]


def test_cascade_delete_leaves_no_orphaned_rows(export):
    deleted_ids = {
        row_id
        for (row_id,) in collect_sorted(export.report(jobs.cascade_delete), "row_id")
    }
    remaining_df = export.table(jobs.cascade_delete, "tenant_rows").read()
    assert collect_sorted(remaining_df) == [
        row for row in export.sql("FROM tenant_rows") if row[0] not in deleted_ids
    ]
    assert deleted_ids.isdisjoint(
        parent_id for (parent_id,) in collect_sorted(remaining_df, "parent_row_id")
    )


def test_directories_of_all_versions_are_read_in_single_scan(spark, table):
    for _ in range(2):
        table.replace(
            spark.range(15).selectExpr("id AS tenant_id"),
            KeyPartitionedLayout("tenant_id"),
        )
    links_df, directories = read_stored_links(TenantTable(table))
    assert (
        len(directories),
        links_df.count(),
        get_executed_plan(links_df).count("FileScan"),
    ) == (30, 30, 1)


def test_registered_copies_are_rewritten_and_marked_purged_once_originals_are_removed(
    spark, tmp_path
):
    rows = [{"tenant_id": 1}, {"tenant_id": 2}]
    data_dir = write_export(
        tmp_path / "export", tenants=[{"erase_requested_at": at(0)}], tenant_rows=rows
    )
    row_ids_by_copy = {
        ("archive", "mixed"): [1, 2, 2, None],
        ("lookup", "clean"): [2],
        ("lookup", "emptied"): [1],
    }
    register_rows = [
        {
            "copy_name": "backup",
            "period_name": "sealed",
            "location": "/nowhere",
            "beyond_use": True,
        }
    ]
    for (name, period), row_ids in row_ids_by_copy.items():
        pq.write_to_dataset(pa.table({"row_id": row_ids}), tmp_path / period)
        register_rows.append(
            {
                "copy_name": name,
                "period_name": period,
                "location": str(tmp_path / period),
            }
        )
    pq.write_table(pa.Table.from_pylist(register_rows), tmp_path / "register.parquet")
    outputs = JobOutputs(spark, tmp_path / "out")

    def run_purge():
        report = jobs.purge_registered_copies(
            spark, data_dir, tmp_path / "register.parquet", outputs.root
        )
        return [row[1:] for row in collect_sorted(report)], collect_sorted(
            outputs.table("awaiting_removal").read(), "location"
        )

    with stopped_before_commit("copy_register", 3):
        run_purge()
    assert run_purge()[1] == [
        (f"file:{tmp_path}/emptied",),
        (f"file:{tmp_path}/mixed",),
    ]
    shutil.rmtree(tmp_path / "mixed")
    assert run_purge()[0] == [
        ("mixed", 4, 1, 3, "purged"),
        ("sealed", None, None, None, "beyond_use"),
        ("clean", 1, 0, 1, "clean"),
        ("emptied", 1, 1, 0, "awaiting_removal"),
    ]
    location_by_period = dict(
        collect_sorted(outputs.table("copy_register").read(), "period_name", "location")
    )
    assert location_by_period["clean"] == f"file:{tmp_path}/clean"
    assert collect_sorted(spark.read.parquet(location_by_period["mixed"])) == [
        (None,),
        (2,),
        (2,),
    ]
    assert (tmp_path / "emptied").exists()
