"""Incremental extracts by row version, which, unlike a timestamp, never misses a change."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantframe.operators.joins import lookup
from tenantframe.operators.ordered import with_row_number
from tenantframe.sources.layout import KeyPartitionedLayout
from tenantframe.sources.snapshot import BatchId
from tenantframe.sources.table import Table
from tenantframe.sources.workspace import materialize


def get_changes_since(rows: DataFrame, marks: DataFrame) -> DataFrame:
    """Rows above their shard's ``synced_version`` in ``marks``, numbered in order of change per shard.

    A shard without a mark gives all its rows. ``next_synced_version`` is the mark to store afterwards.
    """
    marked = lookup(rows, marks.select("shard_id", "synced_version"), "shard_id")
    changed = materialize(
        marked.filter("(row_version <= synced_version) IS NOT TRUE").drop(
            "synced_version"
        )
    )
    # Stored, its size is known in time to spare the rows a shuffle for the lookup.
    newest = materialize(
        changed.groupBy("shard_id").agg(
            F.max("row_version").alias("next_synced_version")
        )
    )
    return lookup(
        with_row_number(changed, ["row_version", "row_id"], "change_no", ["shard_id"]),
        newest,
        "shard_id",
    )


def extract_changes(
    rows: DataFrame, first_marks: DataFrame, extract: Table, marks: Table
) -> DataFrame:
    """Store the next extract by shard, and only then the marks that it reaches. Returns its rows.

    An extract is named after the version of the marks it started from. A run that stopped between the two
    commits therefore finds its extract again and just stores the marks, skipping and repeating nothing.
    """
    reached = (marks.read() if marks.exists() else first_marks).select(
        "shard_id", "synced_version"
    )
    batch = BatchId(marks.path, marks.snapshot().version)
    if extract.has_applied(batch):
        stored = extract.read()
    else:
        # The extract has a file for every shard, however small, so the marks and the caller read a compact copy.
        changed = materialize(get_changes_since(rows, reached))
        stored = extract.replace(
            changed,
            KeyPartitionedLayout("shard_id", "change_no"),
            batch,
            read_back=False,
        )
    advanced = reached.union(stored.select("shard_id", "next_synced_version"))
    marks.replace(
        advanced.groupBy("shard_id").agg(
            F.max("synced_version").alias("synced_version")
        )
    )
    return stored
