"""Tests that routing, moving and rebalancing preserve all rows and respect shard capacity and jurisdiction."""

import random
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tenantframe.operators import sharding
from tenantframe.plans.sharding import jobs
from tenantframe.sources.fleet import FleetExport
from tenantframe.sources.layout import KeyPartitionedLayout
from tenantframe.sources.table import Table
from tests.support import (
    assert_matches_equivalent_sql,
    collect_sorted,
    fetch_sql_rows,
    stopped_before_commit,
    write_export,
)


def assert_valid_rebalance_plan(plan, data_dir):
    shards = fetch_sql_rows(
        data_dir, "SELECT shard_id, jurisdiction, capacity_rows FROM shards"
    )
    jurisdictions = {shard: jurisdiction for shard, jurisdiction, _ in shards}
    free_capacity_before = Counter({shard: capacity for shard, _, capacity in shards})
    free_capacity_after = free_capacity_before.copy()
    for _, size, source, target in plan:
        free_capacity_before[source] -= size
        free_capacity_after[target] -= size

    def is_move_allowed(size, source, target):
        same_jurisdiction = (
            jurisdictions[source] is not None
            and jurisdictions[source] == jurisdictions[target]
        )
        return (
            size > 0
            and same_jurisdiction
            and free_capacity_before[source] < 0 <= free_capacity_before[target]
        )

    for _, size, source, target in plan:
        if source != target:
            assert is_move_allowed(size, source, target)
            assert free_capacity_after[target] >= 0
            assert free_capacity_after[source] < size, "the tenant could return"
        elif free_capacity_after[source] < 0:
            assert not any(
                is_move_allowed(size, source, other)
                and size <= free_capacity_after[other]
                for other in jurisdictions
            )


def test_rebalance_plan_is_valid(export):
    assert_valid_rebalance_plan(
        collect_sorted(export.report(jobs.shard_rebalance_plan)), export.data_dir
    )


@pytest.mark.parametrize(
    "rooms",
    [[9] * 30, [2000, 3, 3], [25, 14, 7, 1]],
    ids=["narrow", "one roomy", "scarce"],
)
def test_multi_pool_plan_is_valid_and_independent_of_spark_config(
    spark, strained, tmp_path, rooms
):
    rng = random.Random(3)
    data_dir = write_export(
        tmp_path,
        shards=[
            {"jurisdiction": "eu", "capacity_rows": capacity}
            for capacity in [40, 10, *rooms]
        ],
        tenants=[{"shard_id": rng.choice([1, 1, 2])} for _ in range(40)],
        tenant_rows=[
            {"tenant_id": tenant_id}
            for tenant_id in range(1, 41)
            for _ in range(rng.randrange(11))
        ],
    )
    plan = collect_sorted(jobs.shard_rebalance_plan(strained, data_dir, pool_size=8))
    assert [tenant_id for tenant_id, *_ in plan] == list(range(1, 41))
    assert_valid_rebalance_plan(plan, data_dir)
    if max(rooms) > 1000:
        assert (
            collect_sorted(jobs.shard_rebalance_plan(spark, data_dir, pool_size=8))
            == plan
        )


def test_small_capacity_overflow_moves_small_tenant(spark, tmp_path):
    data_dir = write_export(
        tmp_path,
        shards=[
            {"jurisdiction": "eu", "capacity_rows": 52},
            {"jurisdiction": "eu", "capacity_rows": 100},
        ],
        tenants=[{"tenant_id": size, "shard_id": 1} for size in (50, 3, 1)],
        tenant_rows=[{"tenant_id": size} for size in (50, 3, 1) for _ in range(size)],
    )
    assert collect_sorted(
        jobs.shard_rebalance_plan(spark, data_dir).filter("to_shard_id = 2"),
        "row_count",
    ) == [(3,)]


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (jobs.route_writes_to_shards, "routed_writes"),
        (jobs.move_rows_to_home_shard, "tenant_rows"),
    ],
)
def test_output_is_partitioned_by_shard(export, job, name):
    report = export.report(job)
    shard_df = export.table(job, name).read_key("shard_id", 1)
    assert collect_sorted(shard_df, *report.columns) == collect_sorted(
        report.filter("shard_id = 1")
    )
    shard_ids_by_dir = defaultdict(set)
    for file in export.table(job, name).read().inputFiles():
        shard_ids_by_dir[Path(file).parent] |= set(
            pq.ParquetFile(file.removeprefix("file://")).read()["shard_id"].to_pylist()
        )
    assert sorted(map(tuple, shard_ids_by_dir.values())) == collect_sorted(
        report.select("shard_id").dropna().distinct()
    )


def test_hot_shard_is_written_by_multiple_tasks_to_one_partition_directory(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    table = Table(session, tmp_path)
    skewed_df = session.range(0, 60_000, 1, 6).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 20) AS shard_id"
    )
    table.replace(skewed_df, KeyPartitionedLayout("shard_id"))
    hot_shard_files = table.read_key("shard_id", 0).inputFiles()
    assert len(table.snapshot().segments) == 20
    assert (
        len(hot_shard_files) > 1 == len({Path(file).parent for file in hot_shard_files})
    )


def test_relocation_moves_exactly_the_misplaced_tenants_that_fit(export):
    job = jobs.relocate_tenants_to_jurisdiction
    plan = export.report(job).collect()
    table = export.table(job, "tenant_rows")
    jurisdictions = {
        entity: {
            key: jurisdiction and jurisdiction.strip(" ").encode().lower()
            for key, jurisdiction in export.sql(query)
        }
        for entity in ("tenant", "shard")
        if (query := f"SELECT {entity}_id, jurisdiction FROM {entity}s")
    }
    free_capacity = Counter(
        dict(export.sql("SELECT shard_id, capacity_rows FROM shards"))
    )
    for tenant in plan:
        free_capacity.subtract(
            dict.fromkeys({tenant.from_shard_id, tenant.to_shard_id}, tenant.row_count)
        )
    moves = {}
    for tenant in plan:
        eligible_shards = [
            shard
            for shard, jurisdiction in jurisdictions["shard"].items()
            if jurisdiction == jurisdictions["tenant"][tenant.tenant_id]
        ]
        if tenant.to_shard_id != tenant.from_shard_id:
            moves[tenant.tenant_id] = tenant.to_shard_id
            assert (
                tenant.misplaced
                and tenant.to_shard_id in eligible_shards
                and free_capacity[tenant.to_shard_id] >= 0
            )
            assert tenant.rows_at_home == tenant.row_count
        elif tenant.misplaced:
            assert all(
                free_capacity[shard] < tenant.row_count for shard in eligible_shards
            )
    original_rows = export.sql("SELECT row_id, tenant_id, shard_id FROM tenant_rows")
    assert collect_sorted(table.read(), "row_id", "shard_id") == [
        (row_id, moves.get(tenant_id, old_shard))
        for row_id, tenant_id, old_shard in original_rows
    ]
    assert export.table(job, "tenants_without_room").read().count() == sum(
        t.misplaced for t in plan
    ) - len(moves)


def test_move_to_home_shard_is_idempotent(export):
    fleet = FleetExport(export.spark, export.data_dir)
    moved_df = export.table(jobs.move_rows_to_home_shard, "tenant_rows").read()
    rerouted_df = sharding.route_to_home_shards(
        moved_df, sharding.get_home_shards(fleet["tenants"], fleet["shards"])
    )
    assert rerouted_df.filter("outcome = 'moved'").isEmpty()


def test_resumed_move_does_not_rewrite_table_again(spark, awkward_dir, tmp_path):
    with stopped_before_commit("tenant_rows", 2):
        jobs.move_rows_to_home_shard(spark, awkward_dir, tmp_path)
    written_files = set(tmp_path.rglob("*.parquet"))
    report = jobs.move_rows_to_home_shard(spark, awkward_dir, tmp_path)
    assert_matches_equivalent_sql(jobs.move_rows_to_home_shard, report, awkward_dir)
    assert set(tmp_path.rglob("*.parquet")) == written_files


def test_verify_row_counts_raises_on_per_tenant_mismatch(frame):
    with pytest.raises(sharding.RowCountMismatchError, match="2 tenants"):
        sharding.verify_row_counts(
            frame("tenant_id int", (1,), (2,), (3,)),
            frame("tenant_id int", (1,), (1,), (3,)),
        )
