"""Reader for a fleet export: a folder with one Parquet file or folder per declared table."""

import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructField, StructType

from tenantframe.sources.files import Location
from tenantframe.sources.layout import BucketedLayout
from tenantframe.sources.schemas import schema_of
from tenantframe.sources.snapshot import BatchId, schema_to_fields, get_field_types
from tenantframe.sources.table import JobOutputs, Table

BYTES_PER_MICRO_BATCH = 64 * 1024**3


class SchemaMismatchError(ValueError):
    """Raised when an export does not match its declared columns, types or NOT NULL constraints."""


class FleetExport:
    """Read-only access to the export under ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(schema_of(name)).parquet(self.path(name))

    def verified(self, name: str) -> DataFrame:
        """Read a table after validating its columns, types and NOT NULL constraints against the declared schema."""
        expected_types = get_field_types(schema_to_fields(schema_of(name)))
        actual_types = dict(
            self.spark.read.option("mergeSchema", True).parquet(self.path(name)).dtypes
        )
        if actual_types != expected_types:
            mismatched_columns = sorted(
                {column for column, _ in actual_types.items() ^ expected_types.items()}
            )
            raise SchemaMismatchError(
                f"{name} differs from its declaration in columns {mismatched_columns}"
            )
        df = self[name]
        required_columns = [
            column.name for column in schema_of(name) if not column.nullable
        ]
        if null_row_count := df.filter(
            " OR ".join(f"{column} IS NULL" for column in required_columns)
        ).count():
            raise SchemaMismatchError(
                f"{null_row_count} rows of {name} have a null in one of {required_columns}"
            )
        return df

    def writes(self, *columns: str, kinds: Sequence[str] = ()) -> DataFrame:
        """Return ``write_id`` and ``columns`` of the deduplicated queued writes, optionally filtered by ``kinds``.

        Duplicates of a write are identical, so deduplicating on the selected columns is sufficient.
        """
        writes_df = self["row_writes"]
        if kinds:
            writes_df = writes_df.filter(col("write_kind").isin(*kinds))
        return writes_df.select("write_id", *columns).distinct()

    def stream(self, name: str) -> DataFrame:
        """Read a table as a file stream with its declared schema, in size-limited micro-batches."""
        # The file stream source requires a folder unless the path is a glob; this glob also matches a single file.
        glob_pattern = f"{self.data_dir}/{{{name}.parquet}}"
        reader = self.spark.readStream.schema(schema_of(name))
        return reader.option("maxBytesPerTrigger", BYTES_PER_MICRO_BATCH).parquet(
            glob_pattern
        )

    def batch(self, step: str, *table_names: str) -> BatchId:
        """Build a batch ID from ``step`` and the tables' current file fingerprints, so reruns are idempotent."""
        return BatchId(
            " ".join(
                [
                    step,
                    *(
                        Location(self.spark, self.path(name)).fingerprint()
                        for name in table_names
                    ),
                ]
            )
        )

    def checkout(
        self,
        name: str,
        outputs: JobOutputs,
        columns: Sequence[str] = (),
        optional: Sequence[str] = (),
    ) -> Table:
        """Return a writable table whose first version references the export, optionally limited to ``columns``.

        Columns declared NOT NULL are required on write, unless they are listed in ``optional``.
        """
        selected_fields = (
            f for f in schema_of(name) if not columns or f.name in columns
        )
        schema = StructType(
            [
                StructField(f.name, f.dataType, f.nullable or f.name in optional)
                for f in selected_fields
            ]
        )
        table = outputs.table(name)
        table.adopt(self.path(name), schema)
        return table

    def checkout_in_parts(
        self, name: str, outputs: JobOutputs, key: str, min_groups: int
    ) -> tuple[Table, int]:
        """Like ``checkout``, but also return a group size in bytes that yields at least ``min_groups`` file groups.

        The export is copied, bucketed by ``key``, only if it has too few files to form that many groups.
        """
        file_sizes = Location(self.spark, self.path(name)).file_sizes()
        if len(file_sizes) >= min_groups:
            return self.checkout(name, outputs), sum(file_sizes.values()) // min_groups
        table = outputs.table(name)
        if not table.snapshot().versioned_by:
            table.replace(
                self[name],
                BucketedLayout(key, count=min_groups),
                self.batch("copy", name),
            )
        return table, sys.maxsize
