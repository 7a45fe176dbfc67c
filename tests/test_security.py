"""Tests that row-level security policies restrict reads and writes to the rows covered by the caller's grant."""

import itertools

import pytest
from pyspark.sql.functions import col
from tenantframe.operators.security import (
    Policy,
    SecuredTables,
    build_role_predicate,
    build_sql_predicate,
)
from tenantframe.operators.sessions import has_read_all_access
from tenantframe.plans.security import jobs
from tenantframe.plans.sessions import jobs as session_jobs
from tenantframe.sources.table import JobOutputs
from tests.support import (
    at,
    get_executed_plan,
    collect_sorted,
    fetch_sql_rows,
    stopped_before_commit,
    read_in_storage_order,
)

FACT_ROWS = [(1, 1), (2, 1), (3, 2), (4, 3), (5, None)]


@pytest.fixture
def facts(frame):
    return frame("id int, tenant_id int", *FACT_ROWS)


def test_table_without_bound_policy_returns_no_rows(spark, facts):
    assert SecuredTables(spark, {"facts": facts})["facts"].isEmpty()


def test_sql_predicate_with_multiple_matches_does_not_duplicate_rows(spark, facts):
    predicate = build_sql_predicate(
        spark,
        "listed_twice",
        "SELECT 1 FROM VALUES (1), (1) AS listed(id) WHERE listed.id = tenant",
    )
    assert collect_sorted(Policy(predicate).visible(facts)) == FACT_ROWS[:2]


def test_sql_predicates_with_same_name_do_not_overwrite_each_other(spark, facts, frame):
    query = "SELECT 1 FROM listed WHERE listed.id = tenant"
    first, second = (
        build_sql_predicate(
            spark, "allowed", query, listed=frame("id int", (tenant_id,))
        )
        for tenant_id in (1, 2)
    )
    assert [
        collect_sorted(Policy(predicate).visible(facts))
        for predicate in (first, second)
    ] == [FACT_ROWS[:2], FACT_ROWS[2:3]]


def test_role_policy_uses_latest_login(frame, facts):
    # The user names are synthetic test data.
    login_rows = [
        (1, "ann", at(2), True),
        (2, "ann", at(1), False),
        (3, "bo", at(1), True),
        (4, "bo", at(1), None),
    ]
    logins_df = frame(
        "login_id int, principal string, login_at timestamp_ntz, is_owner boolean",
        *login_rows
    )
    visible_counts = {
        name: Policy(build_role_predicate(logins_df, name)).visible(facts).count()
        for name in ("ann", "Ann", "bo")
    }
    assert visible_counts == {"ann": 5, "Ann": 0, "bo": 0}


def test_both_grant_rules_for_all_role_flag_combinations(frame):
    combinations = itertools.product([True, False, None], repeat=3)
    logins_df = frame(
        "is_reader boolean, is_owner boolean, is_admin boolean", *combinations
    )
    for *role_flags, first_non_null, any_true in logins_df.select(
        "*", has_read_all_access(), has_read_all_access("any")
    ).collect():
        assert first_non_null is next(
            (flag for flag in role_flags if flag is not None), False
        )
        assert any_true is any(role_flags)


def test_single_tenant_grant_is_pushed_down_to_parquet(spark, sample_dir):
    plan = get_executed_plan(jobs.secured_rows_for_session(spark, sample_dir))
    assert "EqualTo(tenant_id" in plan
    assert "Join" not in plan


def test_caller_without_grant_triggers_no_file_scan(spark, sample_dir):
    assert "FileScan" not in get_executed_plan(
        jobs.secured_rows_for_session(spark, sample_dir, caller=(1, -1))
    )


def test_secured_row_count_reports_only_requested_logins(spark, sample_dir):
    report = jobs.secured_row_count(spark, sample_dir, login_ids=[7, -1])
    assert collect_sorted(report, "login_id", "rows_before") == [(7, 0)]


def test_refused_inserts_are_stored_separately(export):
    for table_name, is_accepted in {
        "accepted_inserts": True,
        "refused_inserts": False,
    }.items():
        stored_df = export.table(jobs.guarded_insert, table_name).read()
        assert stored_df.filter((col("outcome") == "accepted") != is_accepted).isEmpty()


def test_only_accepted_updates_are_applied(export):
    accepted_ids = {
        row.write_id
        for row in export.report(jobs.guarded_update).collect()
        if row.outcome == "accepted"
    }
    expected = {
        row[0]: row
        for row in export.sql("SELECT row_id, tenant_id, content_text FROM tenant_rows")
    }
    queued_writes = export.sql(
        "SELECT write_at, write_id, row_id, tenant_id, content_text FROM row_writes"
    )
    last_accepted = {
        new_row[0]: new_row
        for _, write_id, *new_row in queued_writes
        if write_id in accepted_ids
    }
    for row_id, new_row in last_accepted.items():
        expected[row_id] = tuple(
            old if new is None else new for old, new in zip(expected[row_id], new_row)
        )
    stored_df = export.table(jobs.guarded_update, "tenant_rows").read()
    assert collect_sorted(stored_df, "row_id", "tenant_id", "content_text") == list(
        expected.values()
    )


def test_seeded_sessions_are_stored_sorted_with_trusted_key(export):
    table = export.table(session_jobs.seed_session_table, "session_details")
    session_ids = read_in_storage_order(table, "session_id")
    assert session_ids == sorted(set(session_ids))
    assert [constraint.trusted for constraint in table.snapshot().constraints] == [True]


def test_grant_refresh_is_atomic_and_idempotent(spark, awkward_dir, tmp_path):
    with stopped_before_commit("session_details", 2):
        session_jobs.refresh_session_grants(spark, awkward_dir, tmp_path)
    stored_df = JobOutputs(spark, tmp_path).table("session_details").read()
    assert collect_sorted(stored_df) == fetch_sql_rows(
        awkward_dir, "FROM session_details ORDER BY session_id"
    )

    refreshed_rows = collect_sorted(
        session_jobs.refresh_session_grants(spark, awkward_dir, tmp_path)
    )
    rerun_rows = collect_sorted(
        session_jobs.refresh_session_grants(spark, awkward_dir, tmp_path)
    )
    assert rerun_rows == [(*row[:-1], "unchanged") for row in refreshed_rows]
