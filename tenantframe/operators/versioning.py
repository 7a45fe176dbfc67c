"""Tables with auto-generated row ids and row versions.

Versions are unique and increasing, but not contiguous: a higher version only indicates a later change.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from tenantframe.functions import is_true
from tenantframe.operators.constraints import publish
from tenantframe.operators.grants import AccessDenied, BoundPolicy, Caller, Guard
from tenantframe.operators.joins import union_all
from tenantframe.operators.ordered import with_row_number
from tenantframe.session import get_shuffle_partitions, run_concurrently
from tenantframe.sources.layout import DEFAULT_LAYOUT, Layout
from tenantframe.sources.snapshot import BatchId, Field, Snapshot, schema_to_fields
from tenantframe.sources.table import FILE_COLUMN, Table, file_path
from tenantframe.sources.workspace import materialize

type Records = Callable[[DataFrame], Mapping[str, DataFrame]]
"""Callback that maps a write's changed rows, including deletes, to the rows to append to each companion table."""

VERSION_BYTES_COLUMN = "version_bytes"
ACTION_COLUMN = "last_action"
STATEMENT_COLUMN = "last_statement"
IS_DELETE_COLUMN = "is_delete"
REJECTED_CHANGES_TABLE = "refused_changes"

_BUCKETS_PER_PARTITION = 8
_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")


def update_where(
    df: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Update the rows matching ``condition``. The condition and assignments are evaluated on pre-update values."""
    return df.withColumns(
        {
            name: when(condition, value).otherwise(col(name))
            for name, value in assignments.items()
        }
    )


def assign_row_versions(
    df: DataFrame, key: str, base_version: int, version_column: str = "row_version"
) -> DataFrame:
    """Assign each row a unique version greater than ``base_version``, deterministically across retries.

    Rows are hashed into buckets with interleaved version sequences, so tasks need no coordination
    and gaps stay small.
    """
    num_buckets = _BUCKETS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    index_in_bucket = (
        row_number().over(Window.partitionBy("_lane").orderBy(key)).cast("bigint") - 1
    )
    return (
        df.withColumn("_lane", pmod(xxhash64(key), lit(num_buckets)))
        .withColumn(
            version_column,
            index_in_bucket * num_buckets + col("_lane") + (base_version + 1),
        )
        .drop("_lane")
    )


def assign_identity(
    df: DataFrame, id_column: str, order: Sequence[str], after: int, step: int = 1
) -> DataFrame:
    """Assign gapless sequential ids following ``after``, sorted by ``order``."""
    return with_row_number(df, order, id_column).withColumn(
        id_column, col(id_column) * step + after
    )


def add_row_version(table: Table, version_column: str, key: str) -> None:
    """Add a version column for use by ``VersionedTable``, without rewriting the table.

    The order of earlier changes is unknown, so initial versions only need to be unique. Existing rows use
    their integer ``key`` as the initial version, so it must be a trusted primary key.
    """
    snapshot = table.snapshot()
    if not any(
        rule.trusted and (rule.kind, rule.columns) == ("primary_key", [key])
        for rule in snapshot.constraints
    ):
        raise ValueError(f"{key} is not a trusted primary key")
    table.commit(
        snapshot.with_fields(Field(version_column, "bigint", initial=f"`{key}`"))
    )


class RewritePlan(NamedTuple):
    """A copy-on-write plan that splits a snapshot into files to rewrite (``touched``) and to keep (``rest``)."""

    table: Table
    touched: Snapshot
    rest: Snapshot

    @classmethod
    def around(
        cls,
        table: Table,
        snapshot: Snapshot,
        row_filter: Callable[[DataFrame], DataFrame],
    ) -> Self:
        """Plan a rewrite of the files with rows matching ``row_filter``, scanning only the columns it needs."""
        return cls.holding(
            table, snapshot, row_filter(table.read(snapshot, located=True))
        )

    @classmethod
    def holding(cls, table: Table, snapshot: Snapshot, matched_df: DataFrame) -> Self:
        """Plan a rewrite of the source files of ``matched_df``, which must include the file column."""
        files_df = matched_df.select(FILE_COLUMN).distinct().select(file_path())
        return cls(
            table, *table.split(snapshot, [path for (path,) in files_df.collect()])
        )

    def rows(self) -> DataFrame:
        return self.table.read(self.touched)

    def draft(
        self, key: str, changed_df: DataFrame, layout: Layout = DEFAULT_LAYOUT
    ) -> Snapshot:
        """Draft a snapshot that upserts the full rows in ``changed_df`` and deletes those flagged ``is_delete``."""
        upserts_df = changed_df.filter(~col(IS_DELETE_COLUMN)).select(*self.rest.names)
        merged_df = union_all([self.rows().join(changed_df, key, "anti"), upserts_df])
        return self.table.draft(merged_df, self.rest, layout, append=True)


class VersionedTable:
    """The sole write interface for a table with an integer ``key`` and ``version``. Each write is a single commit.

    Every write bumps the versions of the changed rows, checks required columns and enforced constraints, and
    applies both ``guard`` and the table's stored policy for ``caller``. Only files containing changed rows are
    rewritten, using the given ``layout``.

    The id and version high-water marks are stored as table properties rather than derived from the rows, so
    values are never reused after a delete. ``version_bytes`` is kept in sync with the version.
    ``last_action`` records whether a row is unchanged ('kept'), 'inserted', 'updated' or 'created', and
    ``last_statement`` records the operation responsible: 'append', 'update' or 'merge'.
    """

    def __init__(
        self,
        table: Table,
        key: str = "row_id",
        version: str = "row_version",
        layout: Layout = DEFAULT_LAYOUT,
        caller: Caller | None = None,
        guard: Guard = Guard(),
    ):
        snapshot = table.snapshot()
        policy = BoundPolicy.of(table)
        self.table = table
        self.key, self.version = snapshot.versioned_by or (key, version)
        self.layout = layout
        self._guard = guard & policy.guard(table, caller) if policy else guard
        self._quarantines = bool(policy and policy.quarantine)
        if VERSION_BYTES_COLUMN not in snapshot.names:
            version_bytes_sql = f"unhex(lpad(hex(`{self.version}`), 16, '0'))"
            versioned_snapshot = snapshot.changed(
                versioned_by=[self.key, self.version]
            ).with_fields(
                Field(
                    VERSION_BYTES_COLUMN,
                    "binary",
                    initial=version_bytes_sql,
                    computed=version_bytes_sql,
                ),
                Field(ACTION_COLUMN, "string", initial="'kept'"),
                Field(STATEMENT_COLUMN, "string", initial="'none'"),
            )
            table.commit(
                versioned_snapshot.with_properties(**self._marks(table.read(snapshot)))
            )

    @property
    def highest_id(self) -> int:
        return self.table.snapshot().properties["highest_id"]

    @property
    def highest_version(self) -> int:
        return self.table.snapshot().properties["highest_version"]

    def read(self) -> DataFrame:
        """Return the rows visible to the caller."""
        return self._reachable(self.table.read())

    def read_after(self, batch: BatchId | None = None) -> DataFrame:
        """Return the rows as of ``batch`` (default: the latest write). ``last_action`` reflects only that write."""
        snapshot = self.table.snapshot(
            batch and self.table.snapshot_before(batch).version + 1
        )
        is_unchanged = col(self.version) <= snapshot.properties.get(
            "untouched_up_to", snapshot.properties["highest_version"]
        )
        visible_df = self._reachable(self.table.read(snapshot))
        return visible_df.withColumn(
            ACTION_COLUMN, when(is_unchanged, "kept").otherwise(col(ACTION_COLUMN))
        )

    def insert(
        self,
        df: DataFrame,
        order: Sequence[str] = (),
        batch: BatchId | None = None,
        records: Records | None = None,
    ) -> None:
        """Append rows by column name without rewriting files. Ids follow ``order`` (default: all columns)."""
        snapshot = self.table.snapshot()
        if not snapshot.has_applied(batch):
            plan = RewritePlan(self.table, snapshot.changed(segments=()), snapshot)
            self._write("append", plan, batch, records, inserts=df, order=order)

    def update_where(
        self,
        condition: Column,
        assignments: Mapping[str, Column],
        batch: BatchId | None = None,
    ) -> None:
        """Update the rows matching ``condition``. The condition and assignments are evaluated on pre-update values."""
        snapshot = self.table.snapshot()
        if invalid_columns := assignments.keys() - (
            set(snapshot.names) - {self.key, self.version}
        ):
            raise ValueError(f"An update cannot set {sorted(invalid_columns)}")
        if not snapshot.has_applied(batch):
            plan = RewritePlan.around(
                self.table, snapshot, lambda df: self._reachable(df).filter(condition)
            )
            matched_df = self._reachable(plan.rows()).filter(condition)
            changes_df = matched_df.withColumns(
                {
                    **assignments,
                    ACTION_COLUMN: lit("updated"),
                    IS_DELETE_COLUMN: lit(False),
                }
            )
            self._write("update", plan, batch, None, changes_df)

    def delete(
        self,
        keys_df: DataFrame,
        batch: BatchId | None = None,
        records: Records | None = None,
    ) -> None:
        """Delete the rows whose key appears in ``keys_df``."""
        self.merge(
            keys_df.select(self.key).distinct().withColumn(IS_DELETE_COLUMN, lit(True)),
            batch=batch,
            records=records,
        )

    def merge(
        self,
        changes_df: DataFrame,
        create_missing: bool = False,
        inserts: DataFrame | None = None,
        insert_order: Sequence[str] = (),
        batch: BatchId | None = None,
        records: Records | None = None,
        overwrite: Sequence[str] = (),
    ) -> None:
        """Atomically apply ``changes_df`` (at most one change per key) and any ``inserts``.

        Each change has the key, the columns to set (null keeps the existing value) and an optional
        ``is_delete`` flag. New columns are added to the table's schema. Unmatched changes are ignored unless
        ``create_missing`` is set, which makes this an upsert. Changed rows get higher versions than inserted ones.

        Columns in ``overwrite`` are set even when the new value is null, so their existing values need not be read.
        """
        if self.table.has_applied(batch):
            return
        values_df = changes_df.drop(self.key, self.version, IS_DELETE_COLUMN)
        if missing_columns := set(overwrite) - set(values_df.columns):
            raise ValueError(f"The changes do not set {sorted(missing_columns)}")
        snapshot = self.table.snapshot().including(*schema_to_fields(values_df.schema))
        is_delete = (
            is_true(IS_DELETE_COLUMN)
            if IS_DELETE_COLUMN in changes_df.columns
            else lit(False)
        )
        source_df = changes_df.select(
            self.key,
            is_delete.alias(IS_DELETE_COLUMN),
            struct(self.key, *values_df.columns).alias("_new"),
        )
        source_df = materialize(source_df)
        plan, matched_df = self._match(snapshot, source_df, overwrite)
        merged_df = matched_df.withColumn(ACTION_COLUMN, lit("updated"))
        if create_missing:
            unmatched_df = source_df.filter(~col(IS_DELETE_COLUMN)).join(
                plan.rows(), self.key, "anti"
            )
            merged_df = union_all(
                [
                    merged_df,
                    _with_defaults(unmatched_df, snapshot).withColumn(
                        ACTION_COLUMN, lit("created")
                    ),
                ]
            )
        new_values = col("_new")
        merged_df = merged_df.withColumns(
            {
                name: (
                    new_values[name]
                    if name in overwrite
                    else coalesce(new_values[name], name)
                )
                for name in values_df.columns
            }
        )
        self._write(
            "merge", plan, batch, records, merged_df.drop("_new"), inserts, insert_order
        )

    def _match(
        self, snapshot: Snapshot, changes_df: DataFrame, overwrite: Sequence[str]
    ) -> tuple[RewritePlan, DataFrame]:
        """Return the rewrite plan for ``changes_df`` and the changes joined to their visible target rows.

        When an overwrite retains only integer columns, the scan for affected files also fetches them, avoiding a
        second pass. Wider columns, and full rows needed by a guard or constraint, are read from affected files only.
        """
        replaced_columns = {
            *overwrite,
            self.version,
            VERSION_BYTES_COLUMN,
            ACTION_COLUMN,
            STATEMENT_COLUMN,
        }
        retains_only_integers = all(
            field.type in _INTEGER_TYPES
            for field in snapshot.fields
            if field.name not in replaced_columns
        )
        has_row_checks = snapshot.constraints or any(
            predicate is not None for predicate in self._guard
        )
        if overwrite and retains_only_integers and not has_row_checks:
            matched_df = materialize(
                self.table.read(snapshot, located=True)
                .drop(*replaced_columns)
                .join(changes_df, self.key)
            )
            return RewritePlan.holding(
                self.table, snapshot, matched_df
            ), matched_df.drop(FILE_COLUMN)
        plan = RewritePlan.around(
            self.table, snapshot, lambda df: df.join(changes_df, self.key, "semi")
        )
        return plan, self._reachable(plan.rows()).join(changes_df, self.key)

    def _write(
        self,
        statement: str,
        plan: RewritePlan,
        batch: BatchId | None,
        records: Records | None,
        changes_df: DataFrame | None = None,
        inserts: DataFrame | None = None,
        order: Sequence[str] = (),
    ) -> None:
        """Authorize the changed rows, assign ids and versions, and publish them with their companion records."""
        snapshot = plan.rest
        changed_dfs = [self.table.read(snapshot.changed(segments=()))]
        rejected_dfs = []
        base_version = self.highest_version
        if inserts is not None:
            values_df = inserts.drop(self.key, self.version)
            if (
                unknown_columns := set(values_df.columns)
                - set(snapshot.names)
                - set(order)
            ):
                raise ValueError(f"The table has no columns {sorted(unknown_columns)}")
            accepted_df = materialize(
                self._screened(
                    _with_defaults(values_df, snapshot),
                    self._guard.after_insert,
                    rejected_dfs,
                )
            )
            with_ids_df = assign_identity(
                accepted_df, self.key, order or values_df.columns, self.highest_id
            )
            generated_columns = {
                self.version: col(self.key) - self.highest_id + base_version,
                ACTION_COLUMN: lit("inserted"),
            }
            changed_dfs.append(
                with_ids_df.withColumns(
                    {**generated_columns, IS_DELETE_COLUMN: lit(False)}
                )
            )
            base_version += accepted_df.count() if changes_df is not None else 0
        if changes_df is not None:
            for action, predicate in {
                "updated": self._guard.after_update,
                "created": self._guard.after_insert,
            }.items():
                if predicate is not None:
                    changes_df = self._screened(
                        changes_df,
                        col(IS_DELETE_COLUMN)
                        | (col(ACTION_COLUMN) != action)
                        | predicate,
                        rejected_dfs,
                    )
            changed_dfs.append(
                assign_row_versions(changes_df, self.key, base_version, self.version)
            )
        all_changes_df = materialize(
            union_all(changed_dfs).withColumn(STATEMENT_COLUMN, lit(statement))
        )

        companion_dfs = dict(records(all_changes_df)) if records else {}
        if rejected_dfs:
            quarantined_df = union_all(rejected_dfs).drop(
                VERSION_BYTES_COLUMN, ACTION_COLUMN, STATEMENT_COLUMN, IS_DELETE_COLUMN
            )
            companion_dfs[REJECTED_CHANGES_TABLE] = quarantined_df.withColumn(
                "statement", lit(statement)
            )
        draft, high_water_marks, *companion_drafts = run_concurrently(
            self.table.spark,
            partial(plan.draft, self.key, all_changes_df, self.layout),
            partial(self._marks, all_changes_df),
            *(partial(self.table.draft_companion, df) for df in companion_dfs.values()),
        )
        draft = draft.with_companions(
            dict(zip(companion_dfs, companion_drafts, strict=True))
        )
        draft = draft.with_properties(
            **high_water_marks, untouched_up_to=self.highest_version
        )
        publish(
            self.table,
            draft,
            batch=batch,
            changed=all_changes_df.filter(~col(IS_DELETE_COLUMN)),
        )

    def _reachable(self, df: DataFrame) -> DataFrame:
        return df if self._guard.reach is None else df.filter(self._guard.reach)

    def _screened(
        self, df: DataFrame, predicate: Column | None, rejected_dfs: list[DataFrame]
    ) -> DataFrame:
        """Return the rows matching ``predicate``. Others go to ``rejected_dfs`` if quarantining, or fail the write."""
        if predicate is None:
            return df
        rejected_df = df.filter(~is_true(predicate))
        if self._quarantines:
            rejected_dfs.append(rejected_df)
        elif rejected_count := rejected_df.count():
            raise AccessDenied(f"The policy refuses {rejected_count} rows")
        return df.filter(predicate)

    def _marks(self, written_df: DataFrame) -> dict[str, int]:
        properties = self.table.snapshot().properties
        max_values_df = written_df.agg(
            F.max(self.key).alias("highest_id"),
            F.max(self.version).alias("highest_version"),
        )
        return {
            name: max(
                (
                    candidate
                    for candidate in (value, properties.get(name))
                    if candidate is not None
                ),
                default=0,
            )
            for name, value in max_values_df.first().asDict().items()
        }


def _with_defaults(df: DataFrame, snapshot: Snapshot) -> DataFrame:
    missing_fields = (
        field for field in snapshot.fields if field.name not in df.columns
    )
    return df.withColumns(
        {
            field.name: expr(field.default or "NULL").cast(field.type)
            for field in missing_fields
        }
    )
