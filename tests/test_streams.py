"""Tests that streaming results match batch results regardless of arrival order, batch boundaries and restarts."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tenantframe.plans.migrations.columns import CONTENT_BYTES_FIELD
from tenantframe.plans.streams import jobs
from tenantframe.sources.fleet import FleetExport
from tenantframe.sources.layout import BucketedLayout
from tenantframe.sources.snapshot import BatchId
from tenantframe.sources.table import JobOutputs
from tenantframe.streaming.access import StreamingGrants
from tenantframe.streaming.changes import OnlineBackfill
from tenantframe.streaming.runner import DeduplicationStore, StreamSettings
from tenantframe.streaming.upserts import UpsertTable
from tests.support import (
    add_file,
    assert_matches_equivalent_sql,
    at,
    collect_sorted,
    write_export,
)


def test_alert_is_retracted_when_later_requests_invalidate_it(spark, tmp_path):
    def ingest_requests(tenant_id, request_ids, delay=0):
        requests = [
            {"request_id": n, "tenant_id": tenant_id, "received_at": at(delay)}
            for n in request_ids
        ]
        add_file(tmp_path / "export", "api_requests", requests)
        alerts_df = jobs.stream_noisy_neighbours(
            spark, tmp_path / "export", tmp_path / "out"
        )
        return collect_sorted(alerts_df, "tenant_id", "requests", "shard_requests")

    assert ingest_requests(1, range(19)) == []
    assert ingest_requests(2, [19]) == [(1, 19, 20)]
    assert ingest_requests(2, range(100, 150), delay=3601) == [(1, 19, 20)]
    assert ingest_requests(2, range(19, 38)) == []
    assert (
        JobOutputs(spark, tmp_path / "out").table("late_requests").read().count() == 50
    )


def test_finalized_window_is_immutable_and_all_requests_are_accounted_for(
    spark, tmp_path
):
    data_dir = write_export(tmp_path / "export", tenants=[{"minute_quota": 1}])
    outputs = JobOutputs(spark, tmp_path / "out")

    def ingest_requests(*seconds, cutoff, delay=0):
        requests = [
            {
                "request_id": n,
                "requested_at": at(n),
                "received_at": at(min(n, 4000) + delay),
            }
            for n in seconds
        ]
        add_file(
            Path(data_dir),
            "api_requests",
            [{"tenant_id": 1, **request} for request in requests],
        )
        return collect_sorted(
            jobs.stream_settled_overages(
                spark, data_dir, outputs.root, 1, at(cutoff).isoformat()
            )
        )

    assert ingest_requests(1, 2, 1800, 10**9, cutoff=59) == []
    assert ingest_requests(2, 3, cutoff=60) == [(1, at(0), 3, 2)]
    assert ingest_requests(4, 1801, cutoff=0) == [(1, at(0), 3, 2)]
    assert ingest_requests(1802, delay=3601, cutoff=3600) == [
        (1, at(0), 3, 2),
        (1, at(1800), 2, 1),
    ]
    assert collect_sorted(outputs.table("late_requests").read(), "request_id") == [
        (4,),
        (1802,),
    ]
    assert outputs.table("quota_usage").read().agg(F.sum("requests")).first()[0] == 6


def test_overages_are_independent_of_micro_batch_boundaries(
    spark, sample_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr("tenantframe.sources.fleet.BYTES_PER_MICRO_BATCH", 1)
    requests = pq.read_table(Path(sample_dir, "api_requests.parquet")).to_pylist()
    for part in range(6):
        add_file(
            tmp_path,
            "api_requests",
            [request for request in requests if request["shard_id"] % 6 == part],
        )
    shutil.copy(Path(sample_dir, "tenants.parquet"), tmp_path)
    overages_df = jobs.stream_settled_overages(spark, tmp_path, tmp_path / "out")
    assert (
        JobOutputs(spark, tmp_path / "out").table("quota_usage").snapshot().version == 6
    )
    assert_matches_equivalent_sql(jobs.stream_settled_overages, overages_df, sample_dir)


def test_migrated_table_matches_report(export):
    job = jobs.stream_migration_catch_up
    stored_df = (
        export.table(job, "tenant_rows").read().select(*export.report(job).columns)
    )
    assert_matches_equivalent_sql(job, stored_df, export.data_dir)


def test_backfill_does_not_overwrite_streamed_update(spark, tmp_path):
    update = {"write_kind": "update", "row_id": 1, "content_text": "ß😀"}
    fleet = FleetExport(
        spark,
        write_export(
            tmp_path / "export", tenant_rows=[{}, {}, {}], row_writes=[update]
        ),
    )
    outputs = JobOutputs(spark, tmp_path / "out")
    outputs.table("rows").replace(
        fleet["tenant_rows"], BucketedLayout("row_id", count=3)
    )
    migration = OnlineBackfill(
        outputs.table("rows"), outputs.table("updates"), CONTENT_BYTES_FIELD
    )

    migration.backfill.run(max_batches=1)
    migration.follow(
        fleet.stream("row_writes"), StreamSettings(outputs.path("progress"))
    ).awaitTermination()
    assert collect_sorted(migration.read(), "row_id", "content_bytes") == [
        (1, 6),
        (2, None),
        (3, 1),
    ]
    migration.backfill.run()
    assert collect_sorted(migration.finish(), "row_id", "content_bytes") == [
        (1, 6),
        (2, 1),
        (3, 1),
    ]


def test_running_query_keeps_table_up_to_date(spark, table, tmp_path):
    fleet = FleetExport(
        spark, write_export(tmp_path / "export", logins=[{"is_admin": True}])
    )
    grants = StreamingGrants(table)
    query = grants.follow(
        fleet.stream("logins"),
        StreamSettings(str(tmp_path / "progress"), every="200 milliseconds"),
    )
    try:
        query.processAllAvailable()
        assert collect_sorted(grants.read(), "login_id", "read_all") == [(1, True)]
        add_file(tmp_path / "export", "logins", [{"login_id": 2, "login_at": at(1)}])
        query.processAllAvailable()
        assert collect_sorted(grants.read(), "login_id", "read_all") == [(2, False)]
    finally:
        query.stop()


def test_upserts_are_idempotent_and_segments_are_compacted(frame, table):
    totals = UpsertTable(table, ["key"], {"n": F.sum}, fan_in=2)
    for batch_number in range(7):
        for _ in range(2):
            totals.upsert(
                frame("key int, n bigint", (0, 1), (0, 1), (batch_number + 1, 5)),
                BatchId("stream", batch_number),
            )
    assert collect_sorted(totals.read()) == [
        (0, 14),
        *((key, 5) for key in range(1, 8)),
    ]
    assert len(table.snapshot().segments) == 3
    assert len(list(Path(table.path.removeprefix("file:"), "data").iterdir())) == 4


def test_deduplication_store_never_expires_ids_and_reads_only_matching_days(
    frame, table
):
    dedup_store = DeduplicationStore(table, "id")

    def deduplicate_batch(batch_number, *ids):
        batch_df = frame(
            "id int, received_at timestamp_ntz, payload string",
            *((n, at(3600 * n), "x") for n in ids)
        )
        unseen_df = dedup_store.unseen(batch_df, BatchId("stream", batch_number))
        dedup_store.record(unseen_df, BatchId("stream", batch_number))
        return [n for (n,) in collect_sorted(unseen_df, "id")], len(
            unseen_df.inputFiles()
        )

    assert deduplicate_batch(0, 1, 1, 2, 100) == ([1, 2, 100], 0)
    assert deduplicate_batch(1) == ([], 0)
    assert deduplicate_batch(2, 2, 500) == deduplicate_batch(2, 2, 500) == ([500], 1)
    assert deduplicate_batch(3, 1, 500) == ([], 2)
    assert "payload" not in table.read().columns
