"""Tests for stored tables, their layouts, and the jobs that build and load them."""

import math
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tenantframe.operators.profiling import find_outlier_keys
from tenantframe.plans.tables import jobs
from tenantframe.sources.files import delete_owned_folder
from tenantframe.sources.fleet import SchemaMismatchError
from tenantframe.sources.generate import generate_tenant_table
from tenantframe.sources.layout import BucketedLayout
from tenantframe.sources.snapshot import BatchId
from tenantframe.sources.table import (
    ConcurrentWriteError,
    JobOutputs,
    Table,
    write_with_quarantine,
)
from tenantframe.sources.workspace import materialize, get_shared_folder
from tests.support import (
    get_executed_plan,
    collect_sorted,
    stopped_before_commit,
    read_in_storage_order,
    write_export,
)


def test_draft_is_visible_only_after_commit(spark, table):
    previous_df = table.replace(spark.range(2))
    draft = table.draft(spark.range(5))
    assert Table(spark, table.path).read().count() == 2
    table.commit(draft)
    assert Table(spark, table.path).read().count() == 5
    assert previous_df.count() == 2


def test_committing_stale_draft_raises_concurrent_write_error(spark, table):
    stale_draft = table.draft(spark.range(1))
    table.replace(spark.range(2))
    with pytest.raises(ConcurrentWriteError):
        table.commit(stale_draft)
    assert table.read().count() == 2


def test_append_matches_columns_by_name_and_is_idempotent_per_batch(frame, table):
    table.replace(frame("a int, b string", (1, "x")))
    for _ in range(2):
        table.append(frame("b string, a int", ("y", 2)), batch=BatchId("queue", 0))
    table.append(frame("a int", (3,)), batch=BatchId("queue", 1))
    assert collect_sorted(table.read()) == [(1, "x"), (2, "y"), (3, None)]
    with pytest.raises(ValueError, match="no columns"):
        table.append(frame("c int", (1,)))


@pytest.mark.parametrize(
    ("key", "folders"), [(-3, None), (77, None), (-3, 20), (0, 20)]
)
def test_key_lookup_reads_single_bucket(spark, table, key, folders):
    table.replace(
        spark.range(100).selectExpr("id", "id % 20 - 10 AS key"),
        BucketedLayout("key", count=folders),
    )
    lookup_df = table.read_key("key", key)
    assert collect_sorted(lookup_df) == [
        (n, key) for n in range(100) if n % 20 - 10 == key
    ]
    assert len({Path(file).parent for file in lookup_df.inputFiles()}) == 1


def test_retry_after_failure_between_quarantine_and_table_commits_adds_no_duplicates(
    spark, tmp_path
):
    valid_table, quarantine_table = map(
        JobOutputs(spark, tmp_path).table, ("good", "bad")
    )

    def write_batch():
        return write_with_quarantine(
            spark.range(5),
            col("id") < 2,
            valid_table,
            quarantine_table,
            append=True,
            batch=BatchId("queue"),
        )

    with stopped_before_commit("good", 1):
        write_batch()
    assert write_batch().count() == 5
    assert (
        collect_sorted(valid_table.read()),
        collect_sorted(quarantine_table.read()),
    ) == ([(2,), (3,), (4,)], [(0,), (1,)])


def test_cleanup_never_deletes_external_files(spark, table, tmp_path):
    external_path = str(tmp_path / "foreign")
    spark.range(3).write.parquet(external_path)
    table.adopt(external_path, spark.range(0).schema)
    owned_file = table.replace(spark.range(2)).inputFiles()[0]
    table.replace(spark.range(1))
    assert table.discard_superseded() == [f"file:{external_path}"]
    assert not delete_owned_folder(spark, external_path)
    assert spark.read.parquet(external_path).count() == 3
    assert not Path(owned_file.removeprefix("file://")).exists()


def test_materialize_writes_to_checkpoint_dir(spark):
    assert (
        spark.conf.get("spark.checkpoint.dir")
        in materialize(spark.range(1)).inputFiles()[0]
    )


def test_cluster_requires_checkpoint_dir():
    cluster_session = mock.Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_generated_tenants_are_uniform_and_deterministic_per_seed(spark):
    row_count = 20_000
    rows = collect_sorted(generate_tenant_table(spark, row_count, seed=1))
    assert rows[:1000] == collect_sorted(generate_tenant_table(spark, 1000, seed=1))
    assert rows[:1000] != collect_sorted(generate_tenant_table(spark, 1000, seed=2))
    quartiles = [4 * tenant_id // 32767 for _, tenant_id in rows]
    assert set(quartiles) == {0, 1, 2, 3}
    assert all(
        abs(quartiles.count(quartile) - row_count / 4) < 3 * math.sqrt(row_count)
        for quartile in range(4)
    )


@pytest.mark.parametrize(
    ("job", "name", "order"),
    [
        (jobs.build_tenant_table, "numbered_rows", ("tenant_id", "row_no")),
        (jobs.load_tenant_rows, "loaded_rows", ("tenant_id", "row_id")),
        (jobs.covering_projection, "active_rows_by_tenant", ("tenant_id",)),
        (jobs.export_newest_first, "rows_newest_first", ("row_no",)),
    ],
)
def test_tables_are_stored_in_key_order(export, job, name, order):
    keys = read_in_storage_order(export.table(job, name), *order)
    assert keys == sorted(keys)


def test_reload_overwrites_previous_load(spark, awkward_dir, tmp_path):
    first_load = collect_sorted(jobs.load_tenant_rows(spark, awkward_dir, tmp_path))
    assert (
        collect_sorted(jobs.load_tenant_rows(spark, awkward_dir, tmp_path))
        == first_load
    )


@pytest.mark.parametrize(
    "spoil",
    [
        lambda arrow_table: arrow_table.drop_columns("quantity"),
        lambda arrow_table: arrow_table.drop_columns("quantity").append_column(
            "quantity", pa.array([1], pa.int64())
        ),
        lambda arrow_table: arrow_table.append_column("surplus", pa.array([1])),
        lambda arrow_table: arrow_table.drop_columns("tenant_id").append_column(
            "tenant_id", pa.array([None], pa.int64())
        ),
    ],
)
def test_export_with_schema_mismatch_is_rejected(spark, tmp_path, spoil):
    data_dir = write_export(tmp_path, tenant_rows=[{}])
    (file,) = (tmp_path / "tenant_rows.parquet").iterdir()
    pq.write_table(spoil(pq.read_table(file)), file)
    with pytest.raises(SchemaMismatchError):
        jobs.load_tenant_rows(spark, data_dir)


def test_tenant_filter_is_pushed_down_to_scan(spark, sample_dir):
    tenant_df = jobs.top_rows_per_tenant(spark, sample_dir, tenant_id=1)
    assert collect_sorted(tenant_df) == collect_sorted(
        jobs.top_rows_per_tenant(spark, sample_dir).filter("tenant_id = 1")
    )
    assert "EqualTo(tenant_id,1)" in get_executed_plan(tenant_df)


def test_top_rows_applies_window_group_limit_before_shuffle(spark, sample_dir):
    plan = get_executed_plan(jobs.top_rows_per_tenant(spark, sample_dir))
    assert "WindowGroupLimit" in plan.partition("Exchange hashpartitioning")[2]


def test_finds_outlier_keys_across_whole_table(frame):
    df = frame("key int", *[(1,)] * 7, (2,), (None,))
    assert collect_sorted(find_outlier_keys(df, "key", 2)) == [(1, 7, 7 / 3)]
    assert collect_sorted(find_outlier_keys(df, "key", 2.5)) == []
