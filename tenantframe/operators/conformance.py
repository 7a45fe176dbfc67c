"""Validates the index catalog of every shard against a single desired state.

The check is one-way: each required column must appear in its index as declared, but extra indexes and columns
on a shard are not violations. Uniqueness and index type are not compared.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from tenantframe.functions.numbers import coalesce_zero
from tenantframe.functions.text import ascii_lower, fill_template, quote_identifier
from tenantframe.operators.catalog import (
    INDEX_COLUMN_FIELDS,
    INDEX_KEY,
    OBJECT_KEY,
    index_entries,
)
from tenantframe.operators.constraints import (
    check,
    find_check_violations,
    find_duplicate_key_rows,
)
from tenantframe.operators.joins import find_missing_items, union_all
from tenantframe.operators.ordered import with_row_number
from tenantframe.session import run_concurrently, create_small_dataframe
from tenantframe.sources.files import new_folder_path
from tenantframe.sources.table import JobOutputs
from tenantframe.sources.workspace import materialize

# The desired state is a manually maintained list of one database's indexes, so it does not grow with shard count.
MAX_BROADCAST_ROWS = 100_000

# Log message template for a missing or mismatched entry.
VIOLATION_MESSAGE = (
    "ERROR: Index or its column does not match desired state. "
    "Object={schema_name}.{object_name} - Index={index_name} - Column={column_name}"
)

DEFINITION_FIELDS = ("column_name", "key_ordinal", "is_descending", "is_included")
_ALL_DISTINCT_SQL = "size({0}) = size(array_distinct({0}))"
_IS_COMPLETE_SQL = " AND ".join(
    f"part.{name} IS NOT NULL" for name in DEFINITION_FIELDS
)
DEFINITION_RULES = (
    check("no_columns", "new_columns IS NOT NULL AND size(new_columns) > 0"),
    check("null_field", f"forall(new_columns, part -> {_IS_COMPLETE_SQL})"),
    check("negative_ordinal", "array_min(new_columns.key_ordinal) >= 0"),
    check(
        "repeated_column",
        _ALL_DISTINCT_SQL.format("array_compact(new_columns.column_name)"),
    ),
    check(
        "repeated_ordinal",
        _ALL_DISTINCT_SQL.format("filter(new_columns.key_ordinal, place -> place > 0)"),
    ),
)


class ConformanceError(RuntimeError):
    """Raised when a shard does not match the desired state. ``report`` contains the violations."""

    def __init__(self, report: "ConformanceReport"):
        super().__init__(
            f"{report.error_count} required index columns are not as declared"
        )
        self.report = report


class DesiredState:
    """The declared indexes, broadcast in joins if there are at most ``MAX_BROADCAST_ROWS`` declarations.

    A 'column' row is a required entry only if its index also has an 'index' row. ``entries`` holds the required
    entries, numbered from 1 by ``entry_no``. ``size`` counts them and ``index_count`` counts their indexes.
    """

    def __init__(self, declared: DataFrame):
        self.declared = declared
        rows = declared.limit(MAX_BROADCAST_ROWS + 1).collect()
        self._is_small = len(rows) <= MAX_BROADCAST_ROWS
        if self._is_small:
            get_index_key = operator.itemgetter(*INDEX_KEY)
            index_keys = {
                get_index_key(row) for row in rows if row.entry_kind == "index"
            }
            required = [
                row
                for row in rows
                if row.entry_kind == "column" and get_index_key(row) in index_keys
            ]
            numbered = [
                (n, *row)
                for n, row in enumerate(
                    sorted(required, key=lambda row: row.desired_id), 1
                )
            ]
            schema_ddl = ", ".join(f"{name} {dtype}" for name, dtype in declared.dtypes)
            self.entries = create_small_dataframe(
                declared.sparkSession, numbered, f"entry_no bigint, {schema_ddl}"
            )
            self.size = len(required)
            self.index_count = len(set(map(get_index_key, required)))
        else:
            index_keys = declared.filter("entry_kind = 'index'").select(*INDEX_KEY)
            required = declared.filter("entry_kind = 'column'").join(
                index_keys, list(INDEX_KEY), "semi"
            )
            self.entries = materialize(
                with_row_number(required, ["desired_id"], "entry_no")
            )
            self.size, self.index_count = self.entries.agg(
                count("*"), count_distinct(*INDEX_KEY)
            ).first()

    def hinted(self, df: DataFrame) -> DataFrame:
        """Add a broadcast hint if the desired state is small. ``df`` must be no larger than the declarations."""
        return broadcast(df) if self._is_small else df

    def indexes(self) -> DataFrame:
        """Return each required index with its required entry numbers in ``needs``."""
        entries = self.entries.coalesce(1) if self._is_small else self.entries
        return self.hinted(
            entries.groupBy(*INDEX_KEY).agg(
                sort_array(collect_list("entry_no")).alias("needs")
            )
        )

    def faults(self) -> DataFrame:
        """Return the ``desired_id`` and ``problem`` of each conflicting or unsatisfiable declaration."""
        columns = self.declared.filter("entry_kind = 'column'")
        problems = {
            "repeated_name": find_duplicate_key_rows(
                self.declared, ["entry_kind", *INDEX_KEY, "column_name"]
            ),
            "negative_ordinal": columns.filter("key_ordinal < 0"),
            "repeated_ordinal": find_duplicate_key_rows(
                columns.filter("key_ordinal > 0"), [*INDEX_KEY, "key_ordinal"]
            ),
        }
        return union_all(
            rows.select("desired_id", lit(name).alias("problem"))
            for name, rows in problems.items()
        )

    def relevant_entries(
        self, indexes: DataFrame, objects: DataFrame, under_any_name: bool = False
    ) -> DataFrame:
        """Return the catalog entries that can affect a check: those of declared indexes, matched case-insensitively.

        If indexes may be renamed, set ``under_any_name`` to include every index on the declared objects.
        """
        if not under_any_name:
            indexes = self._named(indexes, ["index_name"])
        return index_entries(indexes, self._named(objects, OBJECT_KEY))

    def unmet(
        self, actual: DataFrame, shards: DataFrame, ignore_case: bool = False
    ) -> DataFrame:
        """Return one row per shard and missing required entry. A shard with no catalog is missing every entry."""
        matched = self._matches(actual, ignore_case)
        missing = find_missing_items(
            shards.select("shard_id"), matched, "shard_id", "entry_no", self.size
        )
        return self.describe(missing)

    def describe(self, missing: DataFrame) -> DataFrame:
        """Replace ``entry_no`` with the columns of the entry's declaration."""
        declarations = self.entries.select(
            "entry_no", "desired_id", *INDEX_KEY, *INDEX_COLUMN_FIELDS
        )
        return missing.join(self.hinted(declarations), "entry_no").drop("entry_no")

    def status(self, actual: DataFrame, shards: DataFrame) -> DataFrame:
        """Count each shard's missing entries, incomplete indexes, and entries still missing when case is ignored."""
        per_index = (
            self._matches(actual, ignore_case=True)
            .groupBy("shard_id", *INDEX_KEY)
            .agg(
                size(collect_set("entry_no")).alias("met_any_case"),
                size(collect_set(when(col("exact"), col("entry_no")))).alias("met"),
            )
            .join(self.indexes(), list(INDEX_KEY))
        )
        per_shard = per_index.groupBy("shard_id").agg(
            F.sum("met").alias("met"),
            F.sum("met_any_case").alias("met_any_case"),
            count_if(col("met") == size("needs")).alias("whole_indexes"),
        )
        return shards.join(per_shard, "shard_id", "left").select(
            "shard_id",
            (coalesce_zero("met") == self.size).alias("conforms"),
            (self.size - coalesce_zero("met")).alias("violations"),
            (self.index_count - coalesce_zero("whole_indexes")).alias("broken_indexes"),
            (self.size - coalesce_zero("met_any_case")).alias("violations_any_case"),
        )

    def fits(self, actual: DataFrame) -> DataFrame:
        """Return the required entries that each index on each shard would satisfy, ignoring the index name."""
        definitions = self.hinted(
            self.entries.select("entry_no", *OBJECT_KEY, *INDEX_COLUMN_FIELDS)
        )
        return (
            actual.filter("index_name IS NOT NULL")
            .join(definitions, [*OBJECT_KEY, *INDEX_COLUMN_FIELDS])
            .groupBy("shard_id", *INDEX_KEY)
            .agg(sort_array(collect_set("entry_no")).alias("fits"))
        )

    def with_new_fits(self, changes: DataFrame) -> DataFrame:
        """Add ``new_fits``: the required entries that a statement's ``new_columns`` would satisfy."""
        entries_by_object = self.entries.groupBy(*OBJECT_KEY).agg(
            collect_list(struct("entry_no", *INDEX_COLUMN_FIELDS)).alias("wanted")
        )
        match_sql = " AND ".join(
            f"given.{field} = entry.{field}" for field in INDEX_COLUMN_FIELDS
        )
        entries_sql = f"coalesce(filter(wanted, entry -> exists(new_columns, given -> {match_sql})).entry_no, array())"
        joined = changes.join(self.hinted(entries_by_object), list(OBJECT_KEY), "left")
        return joined.withColumn("new_fits", expr(entries_sql)).drop("wanted")

    def coverage(self, indexes: DataFrame, objects: DataFrame) -> DataFrame:
        """Report whether each declaration is checked and how many shards have an index with its name."""
        kind_flags = self.declared.groupBy(*INDEX_KEY).agg(
            expr("bool_or(entry_kind = 'index') AS has_header"),
            expr("bool_or(entry_kind = 'column') AS has_columns"),
        )
        shard_counts = (
            self._named(indexes, ["index_name"])
            .join(
                objects.filter("NOT is_system").hint("merge"), ["shard_id", "object_id"]
            )
            .join(self.hinted(self.declared), list(INDEX_KEY), "semi")
            .groupBy(*INDEX_KEY)
            .agg(count_distinct("shard_id").alias("holders"))
        )
        return (
            self.declared.join(self.hinted(kind_flags), list(INDEX_KEY))
            .join(self.hinted(shard_counts), list(INDEX_KEY), "left")
            .selectExpr(
                "desired_id",
                "entry_kind",
                """CASE entry_kind WHEN 'index' THEN if(has_columns, 'checked', 'no_columns')
                                   WHEN 'column' THEN if(has_header, 'checked', 'no_header')
                                   ELSE 'unknown_kind' END AS coverage""",
                "coalesce(holders, 0) AS shards_with_index",
            )
        )

    def _named(self, rows: DataFrame, name_columns: Sequence[str]) -> DataFrame:
        lowercase_keys = {
            f"folded_{column}": ascii_lower(column) for column in name_columns
        }
        declared_names = self.hinted(
            self.declared.withColumns(lowercase_keys).select(*lowercase_keys)
        )
        return (
            rows.withColumns(lowercase_keys)
            .join(declared_names, list(lowercase_keys), "semi")
            .drop(*lowercase_keys)
        )

    def _matches(self, actual: DataFrame, ignore_case: bool) -> DataFrame:
        """Join shards to the required entries they satisfy. ``exact`` is true if the names match case-sensitively."""
        name_columns = [*INDEX_KEY, "column_name"]
        attributes = list(INDEX_COLUMN_FIELDS[1:])
        join_keys = {
            f"key_{column}": ascii_lower(column) if ignore_case else col(column)
            for column in name_columns
        }
        keyed = actual.withColumns(join_keys).select(
            "shard_id", *join_keys, *attributes, struct(*name_columns).alias("found")
        )
        matched = keyed.join(
            self.hinted(self.entries.withColumns(join_keys)), [*join_keys, *attributes]
        )
        return matched.withColumn("exact", col("found") == struct(*name_columns))


def violation_message() -> Column:
    """Build the log message for a missing or mismatched entry."""
    return fill_template(
        VIOLATION_MESSAGE,
        **{name: quote_identifier(name) for name in (*INDEX_KEY, "column_name")},
    )


def write_log(messages: DataFrame, log_dir: str) -> str:
    """Write a single-column DataFrame as text to a new subdirectory of ``log_dir`` and return its path."""
    path = new_folder_path(log_dir)
    messages.write.text(path)
    return path


def find_definition_problems(changes: DataFrame) -> DataFrame:
    """Return one row per submitted index definition and ``problem`` that makes it invalid for a desired state."""
    return find_check_violations(
        changes.filter("change_kind = 'create'"), DEFINITION_RULES, "problem"
    )


@dataclass(frozen=True)
class ConformanceReport:
    """The result of a conformance check across all shards. ``errors`` is empty if ``return_rows`` was false."""

    errors: DataFrame
    error_count: int
    declaration_faults: DataFrame
    log_path: str | None

    @property
    def failed(self) -> bool:
        return self.error_count > 0

    def raise_if_failed(self) -> None:
        if self.failed:
            raise ConformanceError(self)


def ensure_conformance(
    desired: DesiredState,
    actual: DataFrame,
    shards: DataFrame,
    outputs: JobOutputs,
    return_rows: bool = True,
    log_errors: bool = False,
    ignore_case: bool = False,
) -> ConformanceReport:
    """Validate both the shards and the desired state itself, and write the errors to the output tables."""
    violations = desired.unmet(actual, shards, ignore_case).select(
        "shard_id",
        "desired_id",
        lit("ERROR").alias("outcome"),
        *INDEX_KEY,
        *INDEX_COLUMN_FIELDS,
    )
    errors, faults = run_concurrently(
        outputs.spark,
        lambda: outputs.table("index_errors").replace(violations),
        lambda: outputs.table("desired_state_faults").replace(desired.faults()),
    )
    log_path = (
        write_log(errors.select(violation_message()), outputs.path("log"))
        if log_errors
        else None
    )
    return ConformanceReport(
        errors if return_rows else errors.limit(0), errors.count(), faults, log_path
    )
