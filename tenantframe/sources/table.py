"""Parquet tables with atomic commits.

Spark writes rows to a new folder under ``data/``; a small commit file under ``commits/`` then lists the folders
that make up the table. Readers therefore see a consistent snapshot, partial writes from a failed job are never
visible, and rows can be validated between write and commit. A table supports one writer at a time.
"""

import logging
from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, expr, lit
from pyspark.sql.types import StructType

from tenantframe.sources.files import Location, delete_owned_folder, new_folder_path
from tenantframe.sources.layout import (
    DEFAULT_LAYOUT,
    BUCKET_COLUMN,
    BucketedLayout,
    Layout,
)
from tenantframe.sources.snapshot import (
    BatchId,
    ConstraintViolationError,
    Field,
    Segment,
    Snapshot,
    schema_to_fields,
    get_field_types,
)
from tenantframe.sources.workspace import get_shared_folder

COMPRESSION = "zstd"
FILE_COLUMN = "file_of_row"
_REJECTED_COLUMN = "row_is_refused"

log = logging.getLogger(__name__)


class ConcurrentWriteError(RuntimeError):
    """Raised when the table has changed since the draft's base version."""


class GovernedTableError(RuntimeError):
    """Raised when a direct write would bypass the table's versioning, policy or enforced constraints."""


class Table:
    """A handle to the table stored under ``path``. The table is created by its first commit."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = Location(spark, str(path)).absolute()
        self._last_seen = Snapshot()

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at ``version``, or the latest. Version 0 is the table before its first commit."""
        if version is None:
            version = self._latest_version()
        snapshot = self._last_seen
        if snapshot.version != version:
            snapshot = (
                Snapshot.from_json(self._commit_file(version).read_text())
                if version
                else Snapshot()
            )
            self._last_seen = snapshot
        return snapshot

    def history(self) -> list[Snapshot]:
        """Return all committed snapshots, oldest first."""
        return [
            self.snapshot(version) for version in range(1, self._latest_version() + 1)
        ]

    def snapshot_before(self, batch: BatchId) -> Snapshot:
        """Return the snapshot that ``batch`` was applied to, or the latest if it has not been applied yet."""
        snapshot = self.snapshot()
        while snapshot.has_applied(batch):
            snapshot = self.snapshot(snapshot.version - 1)
        return snapshot

    def exists(self) -> bool:
        return self.snapshot().version > 0

    def has_applied(self, batch: BatchId | None) -> bool:
        return self.snapshot().has_applied(batch)

    def read(
        self, snapshot: Snapshot | None = None, located: bool = False
    ) -> DataFrame:
        """Read a snapshot or draft. If ``located`` is set, add each row's source file as ``FILE_COLUMN``.

        Files written with an older schema are conformed to the snapshot's schema on read.
        """
        snapshot = snapshot or self.snapshot()
        if not snapshot.fields:
            raise FileNotFoundError(f"No table has been committed at {self.path}")
        fields = (
            *snapshot.fields,
            *[Field(FILE_COLUMN, "string", initial="_metadata.file_path")] * located,
        )
        path_groups = defaultdict(list)
        for segment in snapshot.segments:
            # Partition discovery needs the base path when reading individual files of a partitioned export.
            base_path = (
                segment.path
                if any("/" in name for name in segment.files or ())
                else None
            )
            path_groups[tuple(segment.columns.items()), base_path] += segment.paths
        if not path_groups:
            return (
                self.spark.range(0)
                .selectExpr(*(_build_cast_expr("NULL", field) for field in fields))
                .limit(0)
            )
        dfs = (
            self._scan(paths, base_path, dict(types), fields)
            for (types, base_path), paths in path_groups.items()
        )
        return reduce(DataFrame.union, dfs)

    def read_key(self, column: str, value: int) -> DataFrame:
        """Read the rows where ``column`` equals ``value``, pruning segments before any file is listed or opened."""
        current = self.snapshot()
        segments = tuple(
            segment for segment in current.segments if segment.may_hold(column, value)
        )
        return self.read(current.changed(segments=segments)).filter(
            col(column) == value
        )

    def read_companion(self, name: str) -> DataFrame | None:
        """Read the named companion table of the current snapshot, or return None if there is none."""
        segments = self.snapshot().companions.get(name, ())
        column_types = {
            column: data_type
            for segment in segments
            for column, data_type in segment.columns.items()
        }
        fields = tuple(Field(*column) for column in column_types.items())
        return (
            self.read(Snapshot(fields=fields, segments=segments)) if segments else None
        )

    def draft_companion(self, rows: DataFrame) -> Segment:
        """Write ``rows`` as an uncommitted segment for ``Snapshot.with_companions``."""
        folder = new_folder_path(f"{self.path}/companions")
        _write(rows, folder)
        return Segment(folder, get_field_types(schema_to_fields(rows.schema)))

    def split(
        self, snapshot: Snapshot, files: Collection[str]
    ) -> tuple[Snapshot, Snapshot]:
        """Split a snapshot into the part stored in ``files`` (paths as returned by ``file_path``) and the rest."""
        files, selected, remaining = set(files), [], []
        parent_folders = {
            path[:index]
            for path in files
            for index, char in enumerate(path)
            if char == "/"
        }
        for segment in snapshot.segments:
            if segment.path not in parent_folders:
                (selected if segment.path in files else remaining).append(segment)
                continue
            names = segment.files or Location(self.spark, segment.path).file_sizes()
            selected.append(
                replace(
                    segment,
                    files=[name for name in names if f"{segment.path}/{name}" in files],
                )
            )
            if other_names := [
                name for name in names if f"{segment.path}/{name}" not in files
            ]:
                remaining.append(replace(segment, files=other_names))
        if sum(len(segment.paths) for segment in selected) != len(files):
            raise FileNotFoundError(f"Some of the files are not part of {self.path}")
        return snapshot.changed(segments=tuple(selected)), snapshot.changed(
            segments=tuple(remaining)
        )

    def blank(self, schema: StructType) -> Snapshot:
        """Return an empty draft that resets the table to ``schema``, with no data or other metadata."""
        return Snapshot(self.snapshot().version, schema_to_fields(schema))

    def draft(
        self,
        rows: DataFrame,
        base: Snapshot | None = None,
        layout: Layout = DEFAULT_LAYOUT,
        append: bool = False,
    ) -> Snapshot:
        """Stage ``rows`` to overwrite or append to ``base``. They are not visible to readers until ``commit``.

        Columns are matched by name; missing ones take their default, and a null in a required column raises
        ``ConstraintViolationError``. Constraints are marked untrusted because the new rows are not validated;
        use ``operators.constraints.publish`` to validate the rows and keep the constraints trusted.
        """
        base = self._with_columns(base or self.snapshot(), rows)
        folder = new_folder_path(f"{self.path}/data")
        _write(_conform_to_schema(layout.arrange(rows), base.fields), folder)
        return self._extended(
            base, _build_segments(rows, folder, "", base.fields, layout), append
        )

    def commit(self, draft: Snapshot, batch: BatchId | None = None) -> Snapshot:
        """Atomically commit ``draft`` as the next version and record ``batch`` as applied."""
        applied = (
            {**draft.applied, batch.source: batch.number} if batch else draft.applied
        )
        committed = draft.changed(version=draft.version + 1, applied=applied)
        try:
            self._commit_file(committed.version).publish_text(
                committed.to_json(), f"{self.path}/staging"
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.path} is already past version {draft.version}"
            ) from error
        self._last_seen = committed
        return committed

    def replace(
        self,
        rows: DataFrame,
        layout: Layout = DEFAULT_LAYOUT,
        batch: BatchId | None = None,
        read_back: bool = True,
    ) -> DataFrame:
        """Overwrite the table with ``rows``, unless ``batch`` was already applied, and return the stored rows.

        If ``read_back`` is false, newly written ``rows`` are returned as is, to avoid listing or opening files.
        """
        if not self.has_applied(batch):
            self._require_ungoverned()
            self.commit(self.draft(rows, self.blank(rows.schema), layout), batch)
            if not read_back:
                return rows
        return self.read()

    def append(
        self,
        rows: DataFrame,
        layout: Layout = DEFAULT_LAYOUT,
        batch: BatchId | None = None,
    ) -> None:
        """Append ``rows`` by column name, unless ``batch`` was already applied. Existing files are not modified."""
        if not self.has_applied(batch):
            self._require_ungoverned()
            self.commit(self.draft(rows, layout=layout, append=True), batch)

    def adopt(
        self, path: str, schema: StructType, discard_writes: bool = False
    ) -> None:
        """Initialize the table from existing Parquet files without copying or ever modifying them.

        This is a no-op if the table was already initialized from the same files, so a restarted job can resume.
        A versioned table is also left unchanged, since the files may lack its committed writes, unless
        ``discard_writes`` is set. Even then it keeps its maximum id and version, policy and processed-write log.
        """
        source = Location(self.spark, path)
        current = self.snapshot()
        source_batch = BatchId(source.fingerprint())
        if current.has_applied(source_batch):
            return
        if current.versioned_by and not discard_writes:
            log.warning(
                "%s keeps its own rows and does not start again from %s",
                self.path,
                path,
            )
            return
        fields = schema_to_fields(schema, declared=True)
        base = current.with_trust(
            {constraint.name: False for constraint in current.constraints}
        )
        base = base if current.versioned_by else Snapshot(current.version)
        self.commit(
            base.changed(
                fields=fields,
                segments=(Segment(source.absolute(), get_field_types(fields)),),
            ),
            source_batch,
        )

    def discard_superseded(self) -> list[str]:
        """Delete unused folders of old versions and abandoned drafts that this run wrote. Return those not deleted."""
        folders = {
            segment.folder
            for snapshot in self.history()
            for segment in snapshot.segments
        }
        folders |= {
            f"{self.path}/data/{name}"
            for name in Location(self.spark, f"{self.path}/data").child_names()
        }
        in_use = {segment.folder for segment in self.snapshot().segments}
        return [
            folder
            for folder in sorted(folders - in_use)
            if not delete_owned_folder(self.spark, folder)
        ]

    def _latest_version(self) -> int:
        """Find the latest version by exponential search from the cached one, to avoid listing commit files."""
        version, step = self._last_seen.version, 1
        while self._commit_file(version + step).exists():
            version, step = version + step, 2 * step
        while step := step // 2:
            version += step * self._commit_file(version + step).exists()
        return version

    def _require_ungoverned(self) -> None:
        current = self.snapshot()
        if current.versioned_by or any(
            constraint.enforced for constraint in current.constraints
        ):
            raise GovernedTableError(
                f"Write to {self.path} through a VersionedTable or constraints.publish"
            )

    def _extended(
        self, base: Snapshot, segments: tuple[Segment, ...], append: bool
    ) -> Snapshot:
        if null_checks := {
            f"{f.name}_required": col(f"`{f.name}`").isNull()
            for f in base.fields
            if f.required
        }:
            # Parquet stores null counts per row group, so validating a write with no nulls only reads the footers.
            invalid_df = self.read(base.changed(segments=segments)).filter(
                reduce(Column.__or__, null_checks.values())
            )
            counts = invalid_df.agg(
                *(
                    count_if(is_null).alias(name)
                    for name, is_null in null_checks.items()
                )
            ).first()
            if any(counts):
                raise ConstraintViolationError(
                    {name: count for name, count in counts.asDict().items() if count}
                )
        untrusted = base.with_trust(
            {constraint.name: False for constraint in base.constraints}
        )
        return untrusted.changed(
            segments=base.segments + segments if append else segments
        )

    def _commit_file(self, version: int) -> Location:
        return Location(self.spark, f"{self.path}/commits/{version:010d}.json")

    def _with_columns(self, base: Snapshot, rows: DataFrame) -> Snapshot:
        return (
            base if base.fields else base.changed(fields=schema_to_fields(rows.schema))
        )

    def _scan(
        self,
        paths: list[str],
        base_path: str | None,
        stored_types: dict[str, str],
        fields: Sequence[Field],
    ) -> DataFrame:
        schema = ", ".join(
            f"`{name}` {data_type}" for name, data_type in stored_types.items()
        )
        df = (
            self.spark.read.schema(schema)
            .options(**({"basePath": base_path} if base_path else {}))
            .parquet(*paths)
        )
        if list(stored_types.items()) == [(field.name, field.type) for field in fields]:
            return df
        exprs = (
            f"`{field.name}`" if field.name in stored_types else field.initial
            for field in fields
        )
        return df.selectExpr(*map(_build_cast_expr, exprs, fields))


class JobOutputs:
    """A job's output tables, stored under ``out_dir`` or in a new subfolder of the cluster's shared folder.

    Rerunning a job with the same ``out_dir`` resumes or overwrites the previous run.
    """

    def __init__(self, spark: SparkSession, out_dir: str | None = None):
        self.spark = spark
        self.root = Location(
            spark,
            str(out_dir or new_folder_path(f"{get_shared_folder(spark)}/outputs")),
        ).absolute()

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, name: str) -> Table:
        return Table(self.spark, self.path(name))


def file_path() -> Column:
    """Convert the URI in ``FILE_COLUMN`` to the segment path format. Expensive, so apply it to distinct files."""
    return expr(
        f"regexp_replace(url_decode(replace({FILE_COLUMN}, '+', '%2B')), '^([a-z]+):///', '$1:/')"
    )


def write_with_quarantine(
    rows: DataFrame,
    is_rejected: Column,
    table: Table,
    quarantine: Table,
    layout: Layout = DEFAULT_LAYOUT,
    append: bool = False,
    batch: BatchId | None = None,
) -> DataFrame:
    """Route each row to either ``table`` or ``quarantine``, computing ``rows`` once. Return the union of both."""
    if not table.has_applied(batch):
        table._require_ungoverned()
        folder = new_folder_path(f"{table.path}/data")
        quarantine_folder = new_folder_path(f"{quarantine.path}/data")
        bases = [
            (
                target._with_columns(target.snapshot(), rows)
                if append
                else target.blank(rows.schema)
            )
            for target in (table, quarantine)
        ]
        flagged_df = rows.withColumn(
            _REJECTED_COLUMN, coalesce(is_rejected, lit(False))
        )
        _write(
            _conform_to_schema(
                layout.arrange(flagged_df, _REJECTED_COLUMN), bases[0].fields
            ),
            folder,
        )
        rejected_partition = Location(table.spark, f"{folder}/{_REJECTED_COLUMN}=true")
        if rejected_partition.exists():
            rejected_partition.move_to(Location(table.spark, quarantine_folder))
        # Commit the quarantine first, so that a batch recorded in the main table is always fully written.
        if not quarantine.has_applied(batch):
            segments = _build_segments(
                rows, quarantine_folder, "", bases[0].fields, layout
            )
            quarantine.commit(quarantine._extended(bases[1], segments, append), batch)
        segments = _build_segments(
            rows, folder, f"/{_REJECTED_COLUMN}=false", bases[0].fields, layout
        )
        table.commit(table._extended(bases[0], segments, append), batch)
    return table.read().unionByName(quarantine.read(), allowMissingColumns=True)


def _build_cast_expr(value: str | None, column: Field) -> str:
    return f"CAST({value or 'NULL'} AS {column.type}) AS `{column.name}`"


def _get_partition_columns(rows: DataFrame) -> list[str]:
    return [name for name in (_REJECTED_COLUMN, BUCKET_COLUMN) if name in rows.columns]


def _conform_to_schema(rows: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Conform ``rows`` to the table schema. Runs after any shuffle so that filled-in values are not shuffled."""
    input_columns = set(rows.columns)
    partition_columns = _get_partition_columns(rows)
    if (
        unknown_columns := input_columns
        - {field.name for field in fields}
        - set(partition_columns)
    ):
        raise ValueError(f"The table has no columns {sorted(unknown_columns)}")
    exprs = (
        f"`{field.name}`" if field.name in input_columns else field.default
        for field in fields
    )
    conformed_df = rows.selectExpr(
        *map(_build_cast_expr, exprs, fields), *partition_columns
    )
    computed_columns = {
        field.name: expr(field.computed).cast(field.type)
        for field in fields
        if field.computed
    }
    return (
        conformed_df.withColumns(computed_columns) if computed_columns else conformed_df
    )


def _write(rows: DataFrame, folder: str) -> None:
    rows.write.parquet(
        folder,
        partitionBy=_get_partition_columns(rows) or None,
        compression=COMPRESSION,
    )


def _build_segments(
    rows: DataFrame,
    folder: str,
    subfolder: str,
    fields: tuple[Field, ...],
    layout: Layout,
) -> tuple[Segment, ...]:
    location = Location(rows.sparkSession, folder + subfolder)
    column_types = get_field_types(fields)
    if not isinstance(layout, BucketedLayout):
        return (Segment(folder, column_types, subfolder),) if location.exists() else ()
    num_buckets = layout.count(rows)
    bucket_values = {
        name: name.partition("=")[2]
        for name in location.child_names()
        if name.startswith(BUCKET_COLUMN)
    }
    return tuple(
        Segment(
            folder,
            column_types,
            f"{subfolder}/{name}",
            layout.bucket_by,
            num_buckets,
            None if "_" in value else int(value),
        )
        for name, value in bucket_values.items()
    )
