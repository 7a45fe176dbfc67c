"""Tests for index conformance and the index guard, using explicit cases and a sequential reference simulation."""

from collections import defaultdict
from unittest import mock

import pytest
from pyspark.sql import functions as F

from tenantframe.operators import catalog, conformance, index_changes, index_guard
from tenantframe.operators.conformance import DesiredState, ConformanceError
from tenantframe.operators.replay import slice_oversized_groups
from tenantframe.plans.indexes import jobs
from tenantframe.sources.fleet import FleetExport
from tenantframe.sources.table import JobOutputs
from tests.support import (
    assert_matches_equivalent_sql,
    at,
    get_executed_plan,
    sort_rows,
    collect_sorted,
    fetch_sql_rows,
    write_export,
)

COLUMNS = ["id", "pad1", "c1", "pad2", "c2"]


def shape(keys, included=(), descending=False):
    ordinal_name_pairs = [*enumerate(keys, 1), *((0, name) for name in included)]
    return [
        {
            "column_name": name,
            "key_ordinal": ordinal,
            "is_descending": descending,
            "is_included": ordinal == 0,
        }
        for ordinal, name in ordinal_name_pairs
    ]


def create(index_name, *args, **kwargs):
    return {
        "change_kind": "create",
        "index_name": index_name,
        "new_columns": shape(*args, **kwargs),
    }


def write_conforming_fleet(data_dir, num_shards, changes=(), declared=()):
    """Write an export whose shards have ix_a on (c1, c2) and ix_b on (c2, c1) including pad1 and pad2.

    The desired state requires only a subset of those columns. One extra shard is listed without a catalog.
    """
    desired = {"ix_a": shape(["c1"]), "ix_b": shape(["c2", "c1"], ["pad1"])}
    existing = {
        "ix_a": shape(["c1", "c2"]),
        "ix_b": shape(["c2", "c1"], ["pad1", "pad2"]),
    }
    columns = [{"column_id": n, "column_name": name} for n, name in enumerate(COLUMNS)]
    return write_export(
        data_dir,
        shards=[{"shard_id": shard} for shard in range(num_shards + 1)],
        desired_state=[
            {"entry_kind": "index", "index_name": index} for index in desired
        ]
        + [
            {"entry_kind": "column", "index_name": index, **col}
            for index in desired
            for col in desired[index]
        ]
        + list(declared),
        catalog_objects=[
            {"shard_id": shard, "object_columns": columns}
            for shard in range(num_shards)
        ],
        catalog_indexes=[
            {
                "shard_id": shard,
                "index_id": index_id,
                "index_name": index,
                "index_columns": [
                    {**col, "column_id": COLUMNS.index(col["column_name"])}
                    for col in index_columns
                ],
            }
            for shard in range(num_shards)
            for index_id, (index, index_columns) in enumerate(existing.items())
        ],
        index_changes=list(changes),
    )


def simulate_index_changes(data_dir):
    """Apply index changes sequentially in plain Python and return the verdicts, violations and final entries."""
    requirements = fetch_sql_rows(
        data_dir,
        """SELECT desired_id, schema_name, object_name, index_name, column_name, key_ordinal, is_included, is_descending
           FROM desired_state
           QUALIFY entry_kind = 'column'
               AND bool_or(entry_kind = 'index') OVER (PARTITION BY schema_name, object_name, index_name)""",
    )
    entries = defaultdict(list)
    catalog_query = """SELECT shard_id, object_columns, index_columns, schema_name, object_name, index_name
                  FROM catalog_indexes JOIN catalog_objects USING (shard_id, object_id) WHERE NOT is_system"""
    for shard, columns, index_columns, *index_key in fetch_sql_rows(
        data_dir, catalog_query
    ):
        names_by_id = {column["column_id"]: column["column_name"] for column in columns}
        entries[shard] += [
            (
                *index_key,
                names_by_id.get(col["column_id"]),
                *map(col.get, catalog.INDEX_COLUMN_FIELDS[1:]),
            )
            for col in index_columns
        ]

    verdicts, violations = [], []
    changes_query = """SELECT change_id, shard_id, change_kind, new_name, new_columns, guard_on,
                        schema_name, object_name, index_name FROM index_changes ORDER BY issued_at, change_id"""
    for (
        change_id,
        shard,
        kind,
        new_name,
        new_columns,
        guard_on,
        *index_key,
    ) in fetch_sql_rows(data_dir, changes_query):
        matched = [entry for entry in entries[shard] if list(entry[:3]) == index_key]
        replacements = {
            "create": [
                (*index_key, *map((col or {}).get, catalog.INDEX_COLUMN_FIELDS))
                for col in new_columns or []
            ],
            "drop": [],
            "rename": [(*index_key[:2], new_name, *entry[3:]) for entry in matched],
        }
        updated = [
            entry for entry in entries[shard] if list(entry[:3]) != index_key
        ] + replacements.get(kind, matched)
        unmet_ids = [
            row[0] for row in requirements if None in row or row[1:] not in updated
        ]
        verdicts.append(
            (
                change_id,
                shard,
                len(unmet_ids),
                "blocked" if unmet_ids and guard_on else "applied",
            )
        )
        if unmet_ids and guard_on:
            violations += [(change_id, desired_id) for desired_id in unmet_ids]
        else:
            entries[shard] = updated
    return (
        sorted(verdicts),
        sorted(violations),
        sort_rows((s, *entry) for s in entries for entry in entries[s]),
    )


def assert_guard_matches_simulation(report, outputs, data_dir):
    verdicts, violations, entries = simulate_index_changes(data_dir)
    assert collect_sorted(report) == verdicts
    assert (
        collect_sorted(
            outputs.table("blocked_change_violations").read(), "change_id", "desired_id"
        )
        == violations
    )
    assert collect_sorted(outputs.table("index_entries").read()) == entries


def test_guard_matches_sequential_simulation(export):
    outputs = JobOutputs(export.spark, export.out_root / "guarded_index_changes")
    assert_guard_matches_simulation(
        export.report(jobs.guarded_index_changes), outputs, export.data_dir
    )


def test_dependent_slices_of_skewed_shard_converge(strained, tmp_path):
    # The index is renamed twice and then back to its original name, so each slice depends on the earlier ones.
    names = ["ix_a", "first stop", "second stop", "ix_a"]
    changes = []
    for old, new in zip(names, names[1:]):
        changes.append(
            {
                "change_kind": "rename",
                "index_name": old,
                "new_name": new,
                "guard_on": new == "ix_a",
            }
        )
        changes += [
            {**create("spare", [COLUMNS[n % 5]]), "guard_on": True} for n in range(35)
        ]
    changes = [
        {**change, "shard_id": 0, "issued_at": at(n // 3)}
        for n, change in enumerate(changes)
    ]
    data_dir = write_conforming_fleet(tmp_path / "export", 1, changes)
    assert (
        slice_oversized_groups(
            FleetExport(strained, data_dir)["index_changes"],
            ["shard_id"],
            ["change_id"],
        ).count
        > 3
    )
    report = jobs.guarded_index_changes(strained, data_dir, tmp_path / "out")
    assert_guard_matches_simulation(
        report, JobOutputs(strained, tmp_path / "out"), data_dir
    )


@pytest.mark.parametrize(("filler", "most_passes"), [("spare", 2), ("ix_b", 9)])
def test_long_rename_chain_on_skewed_shard_has_bounded_passes_and_slice_size(
    strained, tmp_path, filler, most_passes
):
    names = ["ix_a", *(f"stop {n}" for n in range(29)), "ix_a"]
    renames = [
        {"change_kind": "rename", "index_name": old, "new_name": new}
        for old, new in zip(names, names[1:])
    ]
    rebuilds = [
        {**create(filler, ["c2", "c1"], [f"pad{1 + n % 2}"]), "guard_on": True}
        for n in range(400)
    ]
    changes = [{**change, "shard_id": 0} for change in (*rebuilds, *renames, *rebuilds)]
    data_dir = write_conforming_fleet(tmp_path / "export", 1, changes)
    with mock.patch.object(
        index_guard, "replay", wraps=index_guard.replay
    ) as replay_spy:
        report = jobs.guarded_index_changes(strained, data_dir, tmp_path / "out")
    assert_guard_matches_simulation(
        report, JobOutputs(strained, tmp_path / "out"), data_dir
    )
    assert replay_spy.call_count <= most_passes
    assert all(
        call.args[0].groupBy("slice").count().filter("count > 80").isEmpty()
        for call in replay_spy.call_args_list
    )


def test_blocks_only_changes_that_violate_desired_state(spark, tmp_path):
    cases = [
        (
            {"change_kind": "rename", "index_name": "ix_a", "new_name": "other"},
            ("ix_a", "c1"),
        ),
        ({"change_kind": "drop", "index_name": "ix_a"}, ("ix_a", "c1")),
        (create("ix_a", ["id", "c1"]), ("ix_a", "c1")),
        (create("ix_a", ["c1"], descending=True), ("ix_a", "c1")),
        (create("ix_b", ["c2", "c1"], ["pad2"]), ("ix_b", "pad1")),
        (create("ix_a", ["c1"]), None),
        (create("ix_a", ["c1", "c2"]), None),
        (create("ix_a", ["c1"], ["c2"]), None),
        (create("ix_b", ["c2", "c1"], ["pad1"]), None),
    ]
    changes = [
        {**change, "shard_id": shard, "guard_on": True}
        for shard, (change, _) in enumerate(cases)
    ]
    data_dir = write_conforming_fleet(tmp_path / "export", len(cases), changes)

    predicted = collect_sorted(
        jobs.preflight_index_changes(spark, data_dir), "change_id", "verdict"
    )
    assert [verdict for _, verdict in predicted] == [
        "blocked" if violation else "allowed" for _, violation in cases
    ]
    jobs.guarded_index_changes(spark, data_dir, tmp_path / "out")
    violations_df = (
        JobOutputs(spark, tmp_path / "out").table("blocked_change_violations").read()
    )
    assert collect_sorted(violations_df, "shard_id", "index_name", "column_name") == [
        (shard, *violation) for shard, (_, violation) in enumerate(cases) if violation
    ]


def test_shard_without_catalog_fails_in_every_reporting_mode(spark, tmp_path):
    data_dir = write_conforming_fleet(tmp_path / "export", 2)
    out_dir = tmp_path / "out"
    assert (
        collect_sorted(jobs.ensure_indexes(spark, data_dir, out_dir), "shard_id")
        == [(2,)] * 4
    )
    assert not (out_dir / "log").exists()

    assert jobs.ensure_indexes(
        spark, data_dir, out_dir, return_rows=False, log_errors=True
    ).isEmpty()
    lines = [
        line
        for file in out_dir.glob("log/*/part-*")
        for line in file.read_text().splitlines()
    ]
    assert len(lines) == 4
    assert all(line.startswith("ERROR: ") for line in lines)
    with pytest.raises(ConformanceError, match="4 required"):
        jobs.ensure_indexes(spark, data_dir, strict=True)


def test_ignore_case_suppresses_only_case_mismatches(spark, awkward_dir):
    case_insensitive_counts = (
        jobs.ensure_indexes(spark, awkward_dir, ignore_case=True)
        .groupBy("shard_id")
        .count()
    )
    status_df = jobs.shard_conformance_status(spark, awkward_dir)
    assert collect_sorted(case_insensitive_counts) == collect_sorted(
        status_df, "shard_id", "violations_any_case"
    )
    assert not status_df.filter("violations_any_case < violations").isEmpty()


def test_invalid_declarations_are_reported_and_still_required(spark, tmp_path):
    column = {"entry_kind": "column", "index_name": "ix_a"}
    invalid = [
        {**column, "column_name": "c1", "key_ordinal": -1},
        {**column, "column_name": "c2", "key_ordinal": 1},
    ]
    desired = DesiredState(
        FleetExport(spark, write_conforming_fleet(tmp_path, 1, declared=invalid))[
            "desired_state"
        ]
    )
    assert desired.size == 6
    assert collect_sorted(desired.faults()) == [
        (3, "repeated_name"),
        (3, "repeated_ordinal"),
        (7, "negative_ordinal"),
        (7, "repeated_name"),
        (8, "repeated_ordinal"),
    ]


@pytest.mark.parametrize(
    "job",
    [jobs.ensure_indexes, jobs.shard_conformance_status, jobs.preflight_index_changes],
)
def test_large_desired_state_is_joined_without_broadcast(
    strained, awkward_dir, monkeypatch, job
):
    monkeypatch.setattr(conformance, "MAX_BROADCAST_ROWS", 3)
    report = job(strained, awkward_dir)
    assert_matches_equivalent_sql(job, report, awkward_dir)
    assert "Broadcast" not in get_executed_plan(report)


def test_repair_plan_maximizes_renames_and_flags_blocked_repairs(spark, tmp_path):
    desired = {"a": shape(["c1"]), "b": shape(["c1", "c2"]), "c": shape(["gone"])}
    rename_candidates = {"x": [(2, 1), (4, 2)], "y": [(2, 1)]}
    flags = {"is_descending": False, "is_included": False}
    data_dir = write_export(
        tmp_path,
        shards=[{}, {}],
        desired_state=[
            {"entry_kind": "index", "index_name": index} for index in desired
        ]
        + [
            {"entry_kind": "column", "index_name": index, **col}
            for index in desired
            for col in desired[index]
        ],
        catalog_objects=[
            {
                "object_columns": [
                    {"column_id": n, "column_name": c} for n, c in enumerate(COLUMNS)
                ]
            }
        ],
        catalog_indexes=[
            {"shard_id": 1, "index_name": name, "index_columns": index_columns}
            for name, keys in rename_candidates.items()
            if (
                index_columns := [
                    {"column_id": column_id, "key_ordinal": ordinal, **flags}
                    for column_id, ordinal in keys
                ]
            )
        ],
    )
    repairs = collect_sorted(
        jobs.plan_index_repairs(spark, data_dir),
        "shard_id",
        "index_name",
        "new_name",
        "blocked_by",
    )
    assert repairs[:3] == [
        (1, "c", None, "no_column"),
        (1, "x", "b", None),
        (1, "y", "a", None),
    ]
    assert repairs[3:] == [(2, index, None, "no_object") for index in desired]


def test_planned_repairs_make_fleet_conform(spark, sample_dir, tmp_path):
    fleet = FleetExport(spark, sample_dir)
    report = jobs.plan_index_repairs(spark, sample_dir, tmp_path)
    broken_index_count = (
        jobs.shard_conformance_status(spark, sample_dir)
        .agg(F.sum("broken_indexes"))
        .first()[0]
    )
    assert report.count() == broken_index_count
    assert {kind for (kind,) in collect_sorted(report, "change_kind")} == {
        "create",
        "rename",
    }

    repairs_df = JobOutputs(spark, tmp_path).table("index_repairs").read()
    changes_df = repairs_df.selectExpr(
        "*", "xxhash64(*) AS change_id", "TIMESTAMP_NTZ '2024-01-01' AS issued_at"
    )
    entries_df = catalog.index_entries(
        fleet["catalog_indexes"], fleet["catalog_objects"]
    )
    repaired_df = index_changes.get_entries_after_changes(entries_df, changes_df)
    assert (
        DesiredState(fleet["desired_state"])
        .unmet(repaired_df, fleet["shards"])
        .isEmpty()
    )
