"""Applies an erasure to data copies written by other processes and tracks the status of each of their folders.

The library never deletes files it did not create. A folder containing erased rows is therefore rewritten to a
new location and listed as awaiting removal. It counts as purged once its owner has deleted the original.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, explode, regexp_replace

from tenantframe.operators.erasure import ErasureScope, ErasureIncomplete
from tenantframe.operators.joins import lookup
from tenantframe.session import create_small_dataframe
from tenantframe.sources.files import Location, new_folder_path
from tenantframe.sources.table import COMPRESSION, FILE_COLUMN, Table, file_path
from tenantframe.sources.workspace import materialize

LISTING_SCHEMA = (
    "copy_name string, period_name string, location string, beyond_use boolean"
)

_ENTRY_SCHEMA = f"""{LISTING_SCHEMA}, folder_state string, rows_before bigint, erased_rows bigint, rows_after bigint,
    superseded array<string>, erasure_size bigint"""
_FOLDER_COLUMN = "folder_of_row"


class RegisterEntry(NamedTuple):
    """A registered folder. ``location`` is the current path of its data."""

    copy_name: str
    period_name: str
    location: str
    beyond_use: bool
    folder_state: str | None = None
    rows_before: int | None = None
    erased_rows: int | None = None
    rows_after: int | None = None
    superseded: list[str] | None = None
    """Previous locations that have not been deleted yet."""
    erasure_size: int | None = None
    """Number of tenants and rows recorded as erased when the folder was last scanned. It never decreases."""


class CopyRegister:
    """The register stored in ``table``. Entries are held on the driver, like a file listing; row data stays in Spark."""

    def __init__(self, table: Table):
        self.table = table
        self._spark = table.spark
        self._folders = (
            {row[:2]: RegisterEntry(*row) for row in table.read().collect()}
            if table.exists()
            else {}
        )

    def include(self, listing: DataFrame) -> None:
        """Register new folders from a ``LISTING_SCHEMA`` DataFrame. Each must directly contain its Parquet files."""
        for name, period, location, beyond_use in listing.select(
            *RegisterEntry._fields[:4]
        ).collect():
            entry = RegisterEntry(
                name,
                period,
                Location(self._spark, location).absolute(),
                bool(beyond_use),
            )
            self._folders.setdefault(
                (name, period),
                entry._replace(folder_state="beyond_use" if beyond_use else None),
            )
        self._record([])

    def purge(self, erasure: ErasureScope) -> None:
        """Rewrite every usable folder containing erased rows. Each copy is scanned as one batch, then checkpointed."""
        size = erasure.tenants.count() + erasure.rows.count()
        pending = [
            entry
            for entry in self._folders.values()
            if not entry.beyond_use and entry.erasure_size != size
        ]
        for name in sorted({entry.copy_name for entry in pending}):
            processed = self._purge_copy(
                erasure, [entry for entry in pending if entry.copy_name == name]
            )
            self._record([entry._replace(erasure_size=size) for entry in processed])

    def awaiting_removal(self) -> DataFrame:
        """Return the ``location`` of each superseded folder. These folders still contain erased rows."""
        return self.table.read().select(
            "copy_name", "period_name", explode("superseded").alias("location")
        )

    def confirm_removals(self) -> None:
        """Mark folders as purged once their superseded files have been deleted."""
        updated = []
        for entry in (entry for entry in self._folders.values() if entry.superseded):
            remaining = [
                path
                for path in entry.superseded
                if Location(self._spark, path).child_names()
            ]
            updated.append(
                entry._replace(
                    superseded=remaining,
                    folder_state="awaiting_removal" if remaining else "purged",
                )
            )
        self._record(updated)

    def _record(self, entries: list[RegisterEntry]) -> None:
        self._folders |= {entry[:2]: entry for entry in entries}
        self.table.replace(
            create_small_dataframe(
                self._spark, self._folders.values(), _ENTRY_SCHEMA
            ).coalesce(1)
        )

    def _purge_copy(
        self, erasure: ErasureScope, entries: list[RegisterEntry]
    ) -> list[RegisterEntry]:
        counts = self._count(erasure, [entry.location for entry in entries])
        replacements = self._rewrite(
            erasure, [path for path, (_, to_erase) in counts.items() if to_erase]
        )
        written_counts = self._count(erasure, list(replacements.values()))
        processed = []
        for entry in entries:
            total, to_erase = counts[entry.location]
            if to_erase:
                if written_counts[replacement := replacements[entry.location]] != (
                    total - to_erase,
                    0,
                ):
                    raise ErasureIncomplete(
                        f"The replacement of {entry.location} does not hold just its other rows"
                    )
                superseded = [*(entry.superseded or ()), entry.location]
                entry = entry._replace(
                    location=replacement,
                    superseded=superseded,
                    folder_state="awaiting_removal",
                )
            entry = entry._replace(folder_state=entry.folder_state or "clean")
            processed.append(
                entry._replace(
                    rows_before=total, erased_rows=to_erase, rows_after=total - to_erase
                )
            )
        return processed

    def _count(
        self, erasure: ErasureScope, folders: list[str]
    ) -> dict[str, tuple[int, int]]:
        """Return each folder's total row count and number of rows to erase."""
        counts = dict.fromkeys(folders, (0, 0))
        if folders:
            per_file = (
                self._charged(erasure, folders)
                .groupBy(FILE_COLUMN)
                .agg(count("*"), count("charged_to"))
            )
            per_folder = (
                per_file.toDF(FILE_COLUMN, "held", "due")
                .groupBy(_input_file_folder())
                .sum("held", "due")
            )
            counts |= {
                folder: (total, to_erase)
                for folder, total, to_erase in per_folder.collect()
            }
        if subfolders := counts.keys() - set(folders):
            raise ValueError(
                f"Register these folders themselves instead of their parents: {sorted(subfolders)}"
            )
        return counts

    def _rewrite(self, erasure: ErasureScope, folders: list[str]) -> dict[str, str]:
        """Write the retained rows of all folders in one partitioned write and return each folder's new path."""
        if not folders:
            return {}
        root = new_folder_path(f"{self.table.path}/replacements")
        rows = self._charged(erasure, folders)
        folder_ids = create_small_dataframe(
            self._spark, enumerate(folders), f"{_FOLDER_COLUMN} int, folder string"
        )
        files = (
            rows.select(FILE_COLUMN)
            .distinct()
            .join(folder_ids, _input_file_folder() == col("folder"))
            .drop("folder")
        )
        retained = lookup(
            rows.filter("charged_to IS NULL"), materialize(files), FILE_COLUMN
        ).drop(FILE_COLUMN, "charged_to")
        retained.write.parquet(
            root, partitionBy=_FOLDER_COLUMN, compression=COMPRESSION
        )
        replacements = {
            folder: f"{root}/{_FOLDER_COLUMN}={folder_id}"
            for folder_id, folder in enumerate(folders)
        }
        for empty_partition in (
            path
            for path in replacements.values()
            if not Location(self._spark, path).exists()
        ):
            retained.drop(_FOLDER_COLUMN).limit(0).write.parquet(empty_partition)
        return replacements

    def _charged(self, erasure: ErasureScope, folders: list[str]) -> DataFrame:
        rows = self._spark.read.parquet(
            *folders, mergeSchema=True, recursiveFileLookup=True
        )
        rows_with_path = rows.withColumn(FILE_COLUMN, col("_metadata.file_path"))
        return erasure.charge(
            rows_with_path, "row_id" if "row_id" in rows.columns else None
        )


def _input_file_folder() -> Column:
    return regexp_replace(file_path(), "/[^/]*$", "")
