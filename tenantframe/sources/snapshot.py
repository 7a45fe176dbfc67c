"""Table snapshot metadata: the columns, Parquet segments and constraints of one table version."""

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field, replace
from typing import Any, Literal, NamedTuple, Self

from pyspark.sql.types import StructType


class BatchId(NamedTuple):
    """An idempotency key for an input batch, which lets a table detect batches it has already applied."""

    source: str
    number: int = 0


@dataclass(frozen=True)
class Field:
    """A column. ``default``, ``initial`` and ``computed`` are SQL expressions that may reference stored columns."""

    name: str
    type: str
    default: str | None = None
    """Value used when a write omits the column."""
    initial: str | None = None
    """Value read for rows that were written before the column was added."""
    computed: str | None = None
    """Evaluated and stored on every write, overriding any supplied value."""
    required: bool = False
    """Whether writes with a null in this column are rejected."""


@dataclass(frozen=True)
class Segment:
    """Parquet files written together, with the names and types of their columns that have not been dropped."""

    folder: str
    columns: dict[str, str]
    subfolder: str = ""
    bucket_by: str | None = None
    bucket_count: int | None = None
    bucket: int | None = None
    """``bucket_by`` modulo ``bucket_count`` for all rows, or the key value itself if ``bucket_count`` is unset."""
    files: list[str] | None = None
    """The segment's files, or ``None`` for all files in its folder."""

    @property
    def path(self) -> str:
        return self.folder + self.subfolder

    @property
    def paths(self) -> list[str]:
        """The paths to read for this segment."""
        return (
            [self.path]
            if self.files is None
            else [f"{self.path}/{name}" for name in self.files]
        )

    def may_hold(self, column: str, value: int) -> bool:
        """Return False if the segment can be pruned when filtering on ``column == value``."""
        return self.bucket_by != column or self.bucket == (
            value % self.bucket_count if self.bucket_count else value
        )


@dataclass(frozen=True)
class Constraint:
    """A constraint on ``columns``. It is trusted only while every stored row is known to satisfy it."""

    name: str
    kind: Literal["check", "unique", "primary_key", "foreign_key"]
    columns: list[str]
    condition: str = "true"
    """A SQL predicate. For a check, it must not be false; for a key, it selects the rows the key applies to."""
    parent: str | None = None
    parent_columns: list[str] = field(default_factory=list)
    trusted: bool = False
    enforced: bool = False
    """Whether inserted and updated rows must satisfy it, even if existing rows have not been validated."""


class ConstraintViolationError(ValueError):
    """Raised when rows violate constraints. ``violations`` maps each constraint name to its violation count."""

    def __init__(self, violations: Mapping[str, int]):
        super().__init__(
            ", ".join(
                f"{count} rows break {name}" for name, count in violations.items()
            )
        )
        self.violations = dict(violations)


@dataclass(frozen=True)
class Snapshot:
    """A committed table version, or an uncommitted draft that still has its base version number."""

    version: int = 0
    fields: tuple[Field, ...] = ()
    segments: tuple[Segment, ...] = ()
    constraints: tuple[Constraint, ...] = ()
    applied: dict[str, int] = field(default_factory=dict)
    properties: dict[str, Any] = field(default_factory=dict)
    companions: dict[str, tuple[Segment, ...]] = field(default_factory=dict)
    """Auxiliary tables committed atomically with the rows, such as the log of processed writes."""
    versioned_by: list[str] | None = None
    """The key and version columns, if the table is managed by a ``VersionedTable``."""

    @property
    def names(self) -> list[str]:
        return [column.name for column in self.fields]

    def has_applied(self, batch_id: BatchId | None) -> bool:
        """Return whether this batch, or a later one from the same source, has been applied."""
        return (
            batch_id is not None
            and self.applied.get(batch_id.source, -1) >= batch_id.number
        )

    def changed(self, **changes: Any) -> Self:
        """Return a copy with the given attributes replaced."""
        return replace(self, **changes)

    def beyond(self, base: Self) -> Self:
        """Return a copy with only the segments that are not in ``base``."""
        base_paths = {segment.path for segment in base.segments}
        return replace(
            self,
            segments=tuple(
                segment for segment in self.segments if segment.path not in base_paths
            ),
        )

    def with_properties(self, **properties: Any) -> Self:
        return replace(self, properties={**self.properties, **properties})

    def with_companions(
        self, new_segments: Mapping[str, Segment], append: bool = True
    ) -> Self:
        """Append segments to companion tables, or overwrite those tables if ``append`` is false."""
        existing = self.companions if append else {}
        return replace(
            self,
            companions=self.companions
            | {
                n: (*existing.get(n, ()), segment)
                for n, segment in new_segments.items()
            },
        )

    def with_fields(self, *new_fields: Field) -> Self:
        """Add columns. Raises ``ValueError`` if any already exist."""
        if duplicate_names := {column.name for column in new_fields} & set(self.names):
            raise ValueError(f"The table already has columns {sorted(duplicate_names)}")
        return replace(self, fields=self.fields + new_fields)

    def including(self, *fields: Field) -> Self:
        """Add columns, skipping any that already exist."""
        return self.with_fields(
            *(column for column in fields if column.name not in self.names)
        )

    def with_field_changed(self, name: str, **changes: Any) -> Self:
        if name not in self.names:
            raise ValueError(f"The table has no column {name}")
        return replace(
            self,
            fields=tuple(
                replace(f, **changes) if f.name == name else f for f in self.fields
            ),
        )

    def without_fields(self, *names: str) -> Self:
        """Drop columns and their constraints. Re-adding a column with the same name does not restore its data."""
        return replace(
            self,
            fields=tuple(column for column in self.fields if column.name not in names),
            segments=tuple(
                replace(
                    segment,
                    columns={
                        n: t for n, t in segment.columns.items() if n not in names
                    },
                )
                for segment in self.segments
            ),
            constraints=tuple(
                constraint
                for constraint in self.constraints
                if set(names).isdisjoint(constraint.columns)
            ),
        )

    def with_trust(self, trusted_by_name: dict[str, bool]) -> Self:
        """Set the ``trusted`` flag of the named constraints."""
        constraints = (
            replace(c, trusted=trusted_by_name.get(c.name, c.trusted))
            for c in self.constraints
        )
        return replace(self, constraints=tuple(constraints))

    def to_json(self) -> str:
        return json.dumps(asdict(self), indent=1)

    @classmethod
    def from_json(cls, text: str) -> Self:
        data = json.loads(text)
        for key, item_cls in {
            "fields": Field,
            "segments": Segment,
            "constraints": Constraint,
        }.items():
            data[key] = tuple(item_cls(**item) for item in data[key])
        companions = data.pop("companions", {}).items()
        return cls(
            **data,
            companions={
                name: tuple(Segment(**item) for item in items)
                for name, items in companions
            },
        )


def schema_to_fields(schema: StructType, declared: bool = False) -> tuple[Field, ...]:
    """Convert a schema to fields. NOT NULL applies only if ``declared``, as DataFrame nullability is just inferred."""
    return tuple(
        Field(f.name, f.dataType.simpleString(), required=declared and not f.nullable)
        for f in schema
    )


def get_field_types(fields: tuple[Field, ...]) -> dict[str, str]:
    return {column.name: column.type for column in fields}
