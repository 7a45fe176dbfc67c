"""Erase tenant data from related tables and their copies, and report the deleted row counts."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    exists,
    explode,
    expr,
    get,
    lit,
    map_from_arrays,
    when,
)

from tenantframe.functions.numbers import coalesce_zero
from tenantframe.operators.constraints import publish_delete_only
from tenantframe.operators.joins import lookup, union_all
from tenantframe.session import run_concurrently, create_small_dataframe
from tenantframe.sources.files import Location
from tenantframe.sources.snapshot import BatchId, Field, Snapshot
from tenantframe.sources.table import FILE_COLUMN, JobOutputs, Table, file_path


class ErasureIncomplete(RuntimeError):
    """Raised when a table draft still contains rows of a tenant being erased."""


class TenantTable(NamedTuple):
    """A table with a ``tenant_id`` column and an optional foreign key (``row_link``) to the shared table."""

    table: Table
    row_link: str | None = None

    @property
    def links(self) -> list[str]:
        """The key columns that can associate a row with a tenant being erased."""
        return ["tenant_id", self.row_link] if self.row_link else ["tenant_id"]


class TableCopy(NamedTuple):
    """A copy of the shared table. A ``beyond_use`` copy is left unmodified and filtered only on restore."""

    table: Table
    beyond_use: bool = False


class ErasureScope(NamedTuple):
    """The data to erase: ``tenants`` by ``tenant_id``, and their ``rows`` by ``row_id`` and ``tenant_id``."""

    tenants: DataFrame
    rows: DataFrame

    @classmethod
    def requested(
        cls, tenants_df: DataFrame, rows_df: DataFrame, outputs: JobOutputs
    ) -> Self:
        """Append new erasure requests to those recorded in ``outputs`` and return the combined scope.

        The record is retained after the data is deleted, because a backup may be restored years later. Persisting it
        also gives Spark its size, so while it is small the large tables are filtered without a shuffle.
        """
        erased_tenants_df = _append_new_rows(
            outputs.table("erased_tenants"),
            get_tenants_to_erase(tenants_df).select("tenant_id"),
        )
        tenant_rows_df = lookup(
            rows_df.select("row_id", "tenant_id"),
            erased_tenants_df,
            "tenant_id",
            "semi",
        )
        return cls(
            erased_tenants_df,
            _append_new_rows(outputs.table("erased_rows"), tenant_rows_df),
        )

    @classmethod
    def recorded(cls, outputs: JobOutputs) -> Self:
        """Load the scope of all erasures recorded in ``outputs``."""
        return cls(
            outputs.table("erased_tenants").read(), outputs.table("erased_rows").read()
        )

    def charge(self, df: DataFrame, row_link: str | None = None) -> DataFrame:
        """Add ``charged_to``: the tenant whose erasure deletes the row, or null if the row is retained."""
        columns = df.columns
        if "tenant_id" in columns:
            df = lookup(
                df,
                self.tenants.selectExpr("tenant_id", "tenant_id AS _own"),
                "tenant_id",
            )
        if row_link:
            df = lookup(
                df,
                self.rows.selectExpr("row_id", "tenant_id AS _linked"),
                {row_link: "row_id"},
            )
        return df.select(
            *columns, coalesce(*df.columns[len(columns) :]).alias("charged_to")
        )

    def remainder(self, df: DataFrame, row_link: str | None = None) -> DataFrame:
        """Return the rows outside the erasure scope."""
        return self.charge(df, row_link).filter("charged_to IS NULL").drop("charged_to")


def get_tenants_to_erase(tenants_df: DataFrame) -> DataFrame:
    return tenants_df.filter("erase_requested_at IS NOT NULL")


def erase(
    erasure: ErasureScope,
    tenant_tables: Mapping[str, TenantTable],
    outputs: JobOutputs,
    batch: BatchId,
    copy_dirs: Sequence[str] = (),
) -> DataFrame:
    """Publish every table without the erased rows, and return the deleted row count per tenant and table.

    The ledger is written before any table changes and each table records ``batch``, so a rerun processes the
    remaining tables and returns the same report. The ``erasure_leftovers`` table lists the older versions, and the
    Parquet copies of the shared table in ``copy_dirs``, that still contain erased rows. The erasure is complete only
    when their owners have deleted them.
    """
    spark = outputs.spark
    count_dfs = [
        _count_erasures_by_folder(erasure, name, holding)
        for name, holding in tenant_tables.items()
    ]
    for path in copy_dirs:
        copy_df = spark.read.parquet(path)
        keys_df = copy_df.select(
            *(name for name in ("tenant_id", "row_id") if name in copy_df.columns)
        )
        copy_counts_df = _count_erasures(
            erasure, keys_df.withColumn("location", lit(path)), "location", "row_id"
        )
        count_dfs.append(
            copy_counts_df.withColumns(
                {"table_name": lit("copy"), "was_current": lit(False)}
            )
        )
    ledger_df = outputs.table("erasure_ledger").replace(
        union_all(count_dfs), batch=batch
    )
    leftovers_df = ledger_df.groupBy("table_name", "location").agg(
        F.sum("row_count").alias("rows_held")
    )
    *remaining_counts, _ = run_concurrently(
        spark,
        *(
            partial(_erase_from_table, erasure, holding, batch)
            for holding in tenant_tables.values()
        ),
        lambda: outputs.table("erasure_leftovers").replace(leftovers_df),
    )

    removed_df = (
        ledger_df.filter("was_current")
        .groupBy("tenant_id", "table_name")
        .agg(F.sum("row_count").alias("rows"))
    )
    counts_by_table = map_from_arrays(
        lit(list(tenant_tables)), lit(remaining_counts).cast("array<bigint>")
    )
    return (
        erasure.tenants.select(
            "tenant_id", explode(counts_by_table).alias("table_name", "table_rows_left")
        )
        .join(removed_df, ["tenant_id", "table_name"], "left")
        .select(
            "tenant_id",
            "table_name",
            coalesce_zero("rows").alias("removed_rows"),
            "table_rows_left",
        )
    )


def purge_copies(erasure: ErasureScope, copies: Mapping[str, TableCopy]) -> DataFrame:
    """Rewrite each usable copy without the erased rows, and report every copy's ``state``.

    A copy is 'purged' once none of its files contains an erased row, and 'beyond_use' if it is flagged as such. Files
    that this run did not write are never deleted: the copy is then 'awaiting_removal' of ``old_folders``.
    """

    def purge_copy(name: str, copy: TableCopy) -> tuple:
        if copy.beyond_use:
            return name, "beyond_use", []
        publish_delete_only(
            copy.table, copy.table.draft(erasure.remainder(copy.table.read(), "row_id"))
        )
        old_folders = copy.table.discard_superseded()
        return name, "awaiting_removal" if old_folders else "purged", old_folders

    spark = erasure.tenants.sparkSession
    states = run_concurrently(
        spark, *(partial(purge_copy, name, copy) for name, copy in copies.items())
    )
    return create_small_dataframe(
        spark, states, "copy_name string, state string, old_folders array<string>"
    )


def restore_backup(erasure: ErasureScope, backup: Table, target: Table) -> DataFrame:
    """Restore a backup into ``target``, excluding erased rows."""
    return target.replace(erasure.remainder(backup.read(), "row_id"))


def report_erasure_progress(
    tenants_df: DataFrame,
    rows_df: DataFrame,
    requests_df: DataFrame,
    report_at: Column,
    deadline_days: int,
) -> DataFrame:
    """Report the remaining data for each erasure request and whether it is overdue at ``report_at``."""
    tenants_to_erase_df = get_tenants_to_erase(tenants_df).select(
        "tenant_id", "erase_requested_at"
    )
    row_counts_df = (
        lookup(rows_df, tenants_to_erase_df, "tenant_id", "semi")
        .groupBy("tenant_id")
        .agg(
            count("*").alias("rows_held"),
            count_distinct("shard_id").alias("shards_holding"),
        )
    )
    request_counts_df = (
        lookup(requests_df, tenants_to_erase_df, "tenant_id", "inner")
        .filter("requested_at > erase_requested_at")
        .groupBy("tenant_id")
        .agg(count_distinct("request_id").alias("requests_since"))
    )
    state = when(col("rows_held") == 0, "cleared").when(
        col("due_at") < report_at, "overdue"
    )
    return (
        tenants_to_erase_df.selectExpr(
            "tenant_id",
            f"erase_requested_at + INTERVAL '{deadline_days:d}' DAY AS due_at",
        )
        .join(row_counts_df, "tenant_id", "left")
        .join(request_counts_df, "tenant_id", "left")
        .fillna(0, ["rows_held", "shards_holding", "requests_since"])
        .withColumn("erasure_state", state.otherwise("pending"))
    )


def _append_new_rows(table: Table, df: DataFrame) -> DataFrame:
    """Append the rows whose key (the first column) is not yet in ``table``, and return the full table."""
    table.append(df.join(table.read(), df.columns[0], "anti") if table.exists() else df)
    return table.read()


def read_stored_links(holding: TenantTable) -> tuple[DataFrame, list[str]]:
    """Read the key columns and source file of each row in every folder a table or its companions ever used.

    Returns the rows and the folder paths. Folders with the same schema share one scan; deleted folders are skipped.
    """
    table = holding.table
    latest_by_path = {}
    for snapshot in table.history():
        latest_by_path |= {
            segment.path: (snapshot.fields, segment) for segment in snapshot.segments
        }
        for name in _get_companions_with_tenant_id(snapshot):
            latest_by_path |= {
                segment.path: ((Field("tenant_id", "bigint"),), segment)
                for segment in snapshot.companions[name]
            }
    existing_paths = [
        path for path in latest_by_path if Location(table.spark, path).exists()
    ]
    segments_by_schema = defaultdict(list, {table.snapshot().fields: []})
    for fields, segment in map(latest_by_path.get, existing_paths):
        segments_by_schema[fields].append(replace(segment, files=None))
    scan_dfs = (
        table.read(Snapshot(0, fields, tuple(segments)), located=True)
        for fields, segments in segments_by_schema.items()
    )
    return (
        union_all(
            df.select(FILE_COLUMN, *(c for c in holding.links if c in df.columns))
            for df in scan_dfs
        ),
        existing_paths,
    )


def _count_erasures_by_folder(
    erasure: ErasureScope, table_name: str, holding: TenantTable
) -> DataFrame:
    keys_df, folders = read_stored_links(holding)
    current_paths = [
        path for segment in holding.table.snapshot().segments for path in segment.paths
    ]
    path_prefixes = expr(
        "transform(sequence(size(split(path, '/')), 1), depth -> substring_index(path, '/', depth))"
    )
    return (
        _count_erasures(erasure, keys_df, FILE_COLUMN, holding.row_link)
        .withColumn("path", file_path())
        .withColumn(
            "location", get(F.filter(path_prefixes, lambda path: path.isin(folders)), 0)
        )
        .withColumn(
            "was_current", exists(path_prefixes, lambda path: path.isin(current_paths))
        )
        .groupBy(
            lit(table_name).alias("table_name"), "location", "was_current", "tenant_id"
        )
        .agg(F.sum("row_count").alias("row_count"))
    )


def _count_erasures(
    erasure: ErasureScope, keys_df: DataFrame, location_col: str, row_link: str | None
) -> DataFrame:
    """Count the rows to erase per ``location_col`` and tenant."""
    return (
        erasure.charge(keys_df.groupBy(*keys_df.columns).count(), row_link)
        .filter("charged_to IS NOT NULL")
        .groupBy(location_col, col("charged_to").alias("tenant_id"))
        .agg(F.sum("count").alias("row_count"))
    )


def _erase_from_table(
    erasure: ErasureScope, holding: TenantTable, batch: BatchId
) -> int:
    """Rewrite a table and its companions, validate and publish the draft, and return the remaining row count."""
    table = holding.table
    if table.has_applied(batch):
        return table.read().count()
    draft = table.draft(erasure.remainder(table.read(), holding.row_link))
    draft_counts_df = erasure.charge(
        table.read(draft).groupBy(*holding.links).count(), holding.row_link
    )
    remaining_count, unerased_key_count = draft_counts_df.agg(
        coalesce_zero(F.sum("count")), count("charged_to")
    ).first()
    if unerased_key_count:
        raise ErasureIncomplete(f"Erased rows remain in the draft of {table.path}")
    retained_dfs = {
        name: erasure.remainder(table.read_companion(name))
        for name in _get_companions_with_tenant_id(draft)
    }
    companions = {name: table.draft_companion(df) for name, df in retained_dfs.items()}
    publish_delete_only(table, draft.with_companions(companions, append=False), batch)
    return remaining_count


def _get_companions_with_tenant_id(snapshot: Snapshot) -> list[str]:
    return [
        name
        for name, segments in snapshot.companions.items()
        if any("tenant_id" in segment.columns for segment in segments)
    ]
