"""Constraints on Parquet tables: declaring them, finding violations, and tracking which ones are trusted.

Adding a constraint is a metadata-only operation. It becomes trusted once a full scan finds no violations, and
stays trusted as long as changes go through ``publish``. An enforced constraint applies to new and changed rows
immediately, and the table then rejects unvalidated writes.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    lit,
    map_from_arrays,
    when,
)

from tenantframe.functions import ColumnOrName, as_column
from tenantframe.functions.numbers import coalesce_zero
from tenantframe.operators.joins import lookup, union_all
from tenantframe.sources.layout import ClusteredLayout
from tenantframe.sources.snapshot import (
    BatchId,
    Constraint,
    ConstraintViolationError,
    Snapshot,
)
from tenantframe.sources.table import Table

type Parents = Mapping[str, DataFrame]
"""Tables referenced by foreign keys, keyed by the parent name used in the constraint."""

_ROW_LEVEL_KINDS = ("check", "foreign_key")


def check(name: str, condition: str, *columns: str) -> Constraint:
    """Create a check constraint: the SQL ``condition`` on ``columns`` must not be false. A null result passes."""
    return Constraint(name, "check", list(columns), condition)


def not_null(column: str, name: str | None = None) -> Constraint:
    """Create a NOT NULL constraint on ``column``."""
    return check(name or f"{column}_required", f"`{column}` IS NOT NULL", column)


def unique(name: str, *columns: str, where: str = "true") -> Constraint:
    """Create a unique constraint on ``columns`` for rows matching ``where``. Nulls are treated as equal."""
    return Constraint(name, "unique", list(columns), where)


def primary_key(name: str, *columns: str) -> Constraint:
    """Create a primary key constraint: ``columns`` must be unique in combination and contain no nulls."""
    return Constraint(name, "primary_key", list(columns))


def foreign_key(name: str, parent: str, columns: Mapping[str, str]) -> Constraint:
    """Create a foreign key from a child-to-parent ``columns`` mapping. Rows with a null in any key column pass."""
    return Constraint(
        name,
        "foreign_key",
        list(columns),
        parent=parent,
        parent_columns=list(columns.values()),
    )


def find_check_violations(
    rows: DataFrame, checks: Sequence[Constraint], name: str = "constraint_name"
) -> DataFrame:
    """Return each row once per check constraint it violates, using a single scan."""
    violated_names = array(*(when(_violates_any(rule), rule.name) for rule in checks))
    return (
        rows.filter(_violates_any(*checks))
        .withColumn(name, explode(violated_names))
        .filter(col(name).isNotNull())
    )


def find_key_violations(
    rows: DataFrame, key: Constraint, *aggregates: Column
) -> DataFrame:
    """Return the key values that violate a unique or primary key, with ``row_count`` and any extra ``aggregates``."""
    groups = (
        rows.filter(key.condition)
        .groupBy(*key.columns)
        .agg(F.count("*").alias("row_count"), *aggregates)
    )
    null_conditions = [
        f"`{column}` IS NULL" for column in key.columns if key.kind == "primary_key"
    ]
    return groups.filter(" OR ".join(["row_count > 1", *null_conditions]))


def find_duplicate_key_rows(
    rows: DataFrame, key: Sequence[ColumnOrName], *aggregates: Column
) -> DataFrame:
    """Return all rows with duplicate values for the ``key`` expressions, along with their group's aggregates."""
    key_columns = {f"_key_{i}": as_column(column) for i, column in enumerate(key)}
    keyed = rows.withColumns(key_columns)
    duplicate_keys = find_key_violations(
        keyed, unique("key", *key_columns), *aggregates
    )
    return lookup(
        keyed, duplicate_keys, list(key_columns), "inner", null_matches=True
    ).drop(*key_columns)


def find_orphans(
    rows: DataFrame, constraint: Constraint, parents: Parents
) -> DataFrame:
    """Return the rows that violate a foreign key constraint."""
    parent_keys = (
        parents[constraint.parent].select(*constraint.parent_columns).distinct()
    )
    join_keys = dict(zip(constraint.columns, constraint.parent_columns, strict=True))
    return lookup(
        rows.filter(" AND ".join(f"`{name}` IS NOT NULL" for name in join_keys)),
        parent_keys,
        join_keys,
        "anti",
    )


def with_first_violation(
    rows: DataFrame, rules: Sequence[Constraint], parents: Parents
) -> DataFrame:
    """Add ``broken_rule``: the name of the first check or foreign key that each row violates, or null."""
    columns, violation_exprs = rows.columns, []
    for i, rule in enumerate(rules):
        if rule.kind == "check":
            violation_exprs.append(when(_violates_any(rule), rule.name))
        elif rule.kind == "foreign_key":
            parent_keys = parents[rule.parent].select(*rule.parent_columns).distinct()
            join_keys = dict(zip(rule.columns, rule.parent_columns, strict=True))
            rows = lookup(
                rows, parent_keys.withColumn(f"_found_{i}", lit(True)), join_keys
            )
            is_orphan = " AND ".join(
                [
                    f"_found_{i} IS NULL",
                    *(f"`{column}` IS NOT NULL" for column in join_keys),
                ]
            )
            violation_exprs.append(when(expr(is_orphan), rule.name))
    return rows.select(
        *columns,
        coalesce(*violation_exprs, lit(None).cast("string")).alias("broken_rule"),
    )


def count_violations(
    rows: DataFrame, constraints: Sequence[Constraint], parents: Parents | None = None
) -> dict[str, int]:
    """Count the rows that violate each constraint. Checks share one scan; each key reads only its own columns."""
    counts = []
    if checks := [rule for rule in constraints if rule.kind == "check"]:
        names = lit([rule.name for rule in checks])
        # Filter first so that, for simple checks, predicate pushdown can skip most files using Parquet statistics.
        invalid_rows = rows.filter(_violates_any(*checks))
        totals = invalid_rows.agg(
            array(*(count_if(_violates_any(rule)) for rule in checks)).alias("totals")
        )
        counts.append(totals.select(explode(map_from_arrays(names, "totals"))))
    for rule in constraints:
        if rule.kind == "check":
            continue
        if rule.kind == "foreign_key":
            groups = find_orphans(
                rows.groupBy(*rule.columns).agg(F.count("*").alias("row_count")),
                rule,
                parents or {},
            )
        else:
            groups = find_key_violations(rows, rule)
        counts.append(
            groups.agg(
                lit(rule.name).alias("key"),
                coalesce_zero(F.sum("row_count")).alias("value"),
            )
        )
    return dict(union_all(counts).collect()) if counts else {}


def require_constraints(
    rows: DataFrame, constraints: Sequence[Constraint], parents: Parents | None = None
) -> None:
    """Raise ``ConstraintViolationError`` unless the rows satisfy all of the constraints."""
    if violations := {
        name: count
        for name, count in count_violations(rows, constraints, parents).items()
        if count
    }:
        raise ConstraintViolationError(violations)


def add_constraints(table: Table, *constraints: Constraint) -> None:
    """Add constraints as untrusted without scanning the table, replacing any with the same names."""
    table.commit(_with_constraints(table.snapshot(), constraints))


def enforce_constraints(
    table: Table,
    *constraints: Constraint,
    parent_paths: Mapping[str, str] | None = None,
) -> None:
    """Enforce the constraints on all future writes, without validating existing rows.

    ``parent_paths`` gives the Parquet paths of tables referenced by foreign keys and is saved in the table properties.
    """
    current = table.snapshot()
    draft = _with_constraints(
        current, [replace(rule, enforced=True) for rule in constraints]
    )
    draft = draft.with_properties(
        parents={**current.properties.get("parents", {}), **(parent_paths or {})}
    )
    if draft != current:
        table.commit(draft)


def get_enforced_row_constraints(table: Table) -> list[Constraint]:
    """Return the enforced row-level constraints in the order they were added."""
    return [
        rule
        for rule in table.snapshot().constraints
        if rule.enforced and rule.kind in _ROW_LEVEL_KINDS
    ]


def read_parent_tables(table: Table) -> Parents:
    return {
        name: table.spark.read.parquet(path)
        for name, path in table.snapshot().properties.get("parents", {}).items()
    }


def drop_constraints(table: Table, *names: str) -> None:
    """Drop the named constraints if they exist."""
    current = table.snapshot()
    table.commit(
        current.changed(
            constraints=tuple(r for r in current.constraints if r.name not in names)
        )
    )


def validate_constraints(
    table: Table, parents: Parents | None = None, names: Sequence[str] = ()
) -> dict[str, int]:
    """Validate the table against the named constraints (all by default) and record which ones are trusted."""
    current = table.snapshot()
    rules = [rule for rule in current.constraints if not names or rule.name in names]
    violations = count_violations(
        table.read(current), rules, parents or read_parent_tables(table)
    )
    table.commit(
        current.with_trust({name: count == 0 for name, count in violations.items()})
    )
    return violations


def publish(
    table: Table,
    draft: Snapshot,
    *required: Constraint,
    parents: Parents | None = None,
    batch: BatchId | None = None,
    changed: DataFrame | None = None,
) -> DataFrame:
    """Commit ``draft`` only if it satisfies the table's trusted and enforced constraints and the ``required`` ones.

    Otherwise raise ``ConstraintViolationError``; readers still see the current version. Row-level constraints
    are checked on the ``changed`` rows, which default to all rows in new files. Returns the published rows.
    """
    current = table.snapshot()
    parents = parents or read_parent_tables(table)
    trusted_names = {rule.name for rule in current.constraints if rule.trusted} - {
        rule.name for rule in required
    }
    trusted_rules = [rule for rule in draft.constraints if rule.name in trusted_names]
    added = draft.beyond(current)
    to_validate = [
        rule
        for rule in draft.constraints
        if added.segments and (rule.enforced or rule in trusted_rules)
    ]
    if row_rules := [rule for rule in to_validate if rule.kind in _ROW_LEVEL_KINDS]:
        require_constraints(
            table.read(added) if changed is None else changed, row_rules, parents
        )
    if table_rules := [
        *(rule for rule in to_validate if rule not in row_rules),
        *required,
    ]:
        require_constraints(table.read(draft), table_rules, parents)
    trust_flags = dict.fromkeys(
        (rule.name for rule in (*trusted_rules, *required)), True
    )
    return table.read(
        table.commit(_with_constraints(draft, required).with_trust(trust_flags), batch)
    )


def publish_delete_only(
    table: Table, draft: Snapshot, batch: BatchId | None = None
) -> None:
    """Publish a draft that only deletes rows. Remaining rows are not checked against newer row-level constraints."""
    publish(table, draft, batch=batch, changed=table.read(draft.changed(segments=())))


def overwrite_with_primary_key(table: Table, rows: DataFrame, *key: str) -> DataFrame:
    """Overwrite a table with ``rows`` clustered by a primary key, which is validated before the commit."""
    draft = table.draft(rows, table.blank(rows.schema), ClusteredLayout(*key))
    return publish(table, draft, primary_key("primary_key", *key))


def _violates_any(*checks: Constraint) -> Column:
    return expr(" OR ".join(f"NOT ({rule.condition})" for rule in checks))


def _with_constraints(
    snapshot: Snapshot, constraints: Sequence[Constraint]
) -> Snapshot:
    by_name = {rule.name: rule for rule in (*snapshot.constraints, *constraints)}
    untrusted = {rule.name: False for rule in constraints}
    return snapshot.changed(constraints=tuple(by_name.values())).with_trust(untrusted)
