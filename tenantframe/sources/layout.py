"""Parquet file layouts, which determine the partition pruning and data skipping available to readers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, pmod

from tenantframe.session import get_shuffle_partitions

BUCKET_COLUMN = "bucket_of_row"
# Up to this many folders, every task can write a file to each without causing a small-files problem.
_MAX_FOLDERS_WITHOUT_SHUFFLE = 8


class Layout:
    """Write rows with their existing partitioning (no shuffle), optionally sorted within each file."""

    bucket_by: str | None = None

    def __init__(self, *order: str | Column):
        self.order = order

    def arrange(self, df: DataFrame, *partition_columns: str) -> DataFrame:
        """Distribute and sort ``df``. ``partition_columns`` are extra columns the writer partitions the output by."""
        return (
            df.sortWithinPartitions(*partition_columns, *self.order)
            if self.order
            else df
        )


class ClusteredLayout(Layout):
    """Range-partition and sort rows across files, so a filter on the leading key skips nearly all files.

    End the sort order with a unique column so that a skewed leading value is spread over multiple files.
    """

    def arrange(self, df: DataFrame, *partition_columns: str) -> DataFrame:
        return super().arrange(
            df.repartitionByRange(*partition_columns, *self.order), *partition_columns
        )


class BucketedLayout(Layout):
    """Bucket rows by an integer key modulo the bucket count, with one folder per bucket and files sorted by key.

    A key lookup reads a single bucket, which is shared with other keys. ``count`` defaults to the number of shuffle
    partitions, so a high-cardinality key does not produce a tiny file per value.
    Spark splits a skewed bucket across multiple tasks.
    """

    def __init__(self, key: str, *order: str | Column, count: int | None = None):
        super().__init__(BUCKET_COLUMN, key, *order)
        self.bucket_by = key
        self._count = count

    def count(self, df: DataFrame) -> int | None:
        """Return the number of buckets, or ``None`` if it is not fixed."""
        return self._count or get_shuffle_partitions(df.sparkSession)

    def arrange(self, df: DataFrame, *partition_columns: str) -> DataFrame:
        num_buckets = self.count(df)
        bucketed_df = df.withColumn(
            BUCKET_COLUMN, coalesce(pmod(self.bucket_by, lit(num_buckets)), lit(0))
        )
        if num_buckets > _MAX_FOLDERS_WITHOUT_SHUFFLE:
            bucketed_df = bucketed_df.hint(
                "rebalance", *partition_columns, BUCKET_COLUMN
            )
        return super().arrange(bucketed_df, *partition_columns)


class KeyPartitionedLayout(BucketedLayout):
    """Partition by an integer key, so each folder holds a single key's rows and can be shared with its owner.

    The key column is kept in the data files. Spark splits a skewed partition across multiple tasks.
    """

    def count(self, df: DataFrame) -> None:
        return None

    def arrange(self, df: DataFrame, *partition_columns: str) -> DataFrame:
        rebalanced_df = df.withColumn(BUCKET_COLUMN, col(self.bucket_by)).hint(
            "rebalance", *partition_columns, BUCKET_COLUMN
        )
        return Layout.arrange(self, rebalanced_df, *partition_columns)


DEFAULT_LAYOUT = Layout()
