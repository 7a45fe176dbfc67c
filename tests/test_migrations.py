"""Tests that schema migrations minimize rewrites, preserve data and resume after an interruption."""

import re

import pytest
from pyspark.sql.functions import col, count, lit

from tenantframe.operators import constraints
from tenantframe.operators.versioning import VersionedTable, add_row_version
from tenantframe.plans.migrations import columns, jobs
from tenantframe.sources.table import JobOutputs, Table
from tests.awkward import REF_CODES
from tests.support import (
    add_file,
    assert_matches_equivalent_sql,
    collect_sorted,
    stopped_before_commit,
    read_in_storage_order,
)

UUID_PATTERN = re.compile(r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}")


def test_version_column_added_in_place_increases_on_update(spark, table):
    constraints.overwrite_with_primary_key(
        table, spark.range(3).withColumn("n", lit(0)), "id"
    )
    add_row_version(table, "data_version", "id")
    VersionedTable(table, "id", "data_version").update_where(
        col("id") == 0, {"n": lit(1)}
    )
    assert [key for _, key in collect_sorted(table.read(), "data_version", "id")] == [
        1,
        2,
        0,
    ]


def test_backfill_processes_source_files_in_bounded_batches(spark, tmp_path):
    for part in range(6):
        add_file(
            tmp_path / "export",
            "tenant_rows",
            [{"row_id": 10 * part + n} for n in range(10)],
        )
    max_file_size = max(
        file.stat().st_size for file in (tmp_path / "export").rglob("part-*")
    )

    def run_backfill():
        return jobs.resumable_column_backfill(
            spark, tmp_path / "export", tmp_path / "out", 1, 2 * max_file_size - 99
        )

    with stopped_before_commit("tenant_rows", 4):
        run_backfill()
    partial_df = JobOutputs(spark, tmp_path / "out").table("tenant_rows").read()
    assert partial_df.agg(count("*"), count("row_token")).first() == (60, 20)
    assert sum("/export/" in file for file in partial_df.inputFiles()) == 4
    assert collect_sorted(run_backfill().dropna(), "row_id") == [
        (n,) for n in range(60)
    ]


@pytest.mark.parametrize("rewrite", [True, False])
def test_revert_restores_ref_codes_and_keeps_appended_rows(frame, table, rewrite):
    original_rows = list(enumerate(REF_CODES))
    table.replace(frame("row_id int, ref_code string", *original_rows))
    swap = columns.build_ref_code_split_swap(table)
    swap.expand(rewrite)
    swap.verify()
    swap.contract()
    table.append(
        frame("row_id int, ref_prefix string, ref_number bigint", (99, "AB", 1234567))
    )
    swap.revert()
    assert collect_sorted(table.read()) == [*original_rows, (99, "AB-1234567")]


def test_interrupted_migration_resumes_from_last_phase(spark, awkward_dir, tmp_path):
    with stopped_before_commit("tenant_rows", 4):
        jobs.expand_contract_migration(spark, awkward_dir, tmp_path)
    report = jobs.expand_contract_migration(spark, awkward_dir, tmp_path)
    assert_matches_equivalent_sql(jobs.expand_contract_migration, report, awkward_dir)
    table = JobOutputs(spark, tmp_path).table("tenant_rows")
    assert columns.build_amount_to_cents_swap(table).phases() == {
        "expanded": 2,
        "verified": 3,
        "contracted": 4,
    }
    assert "amount_text" not in table.read().columns


def test_full_migration_rewrites_once_and_is_idempotent(spark, awkward_dir, tmp_path):
    first_run_rows = collect_sorted(
        jobs.online_schema_change(spark, awkward_dir, tmp_path)
    )
    table = JobOutputs(spark, tmp_path).table("tenant_rows")
    assert len(list((tmp_path / "tenant_rows" / "data").iterdir())) == 1
    assert all(constraint.trusted for constraint in table.snapshot().constraints)
    assert read_in_storage_order(table, "row_id") == [row[:1] for row in first_run_rows]
    assert (
        collect_sorted(jobs.online_schema_change(spark, awkward_dir, tmp_path))
        == first_run_rows
    )


@pytest.mark.parametrize(
    ("job", "column"),
    [
        (jobs.online_schema_change, "filler_id"),
        (jobs.resumable_column_backfill, "row_token"),
    ],
)
def test_generated_identifiers_are_unique_valid_uuids(export, job, column):
    identifiers = [value for (value,) in collect_sorted(export.report(job), column)]
    assert len(set(identifiers)) == len(identifiers)
    assert all(UUID_PATTERN.fullmatch(value) for value in identifiers)
