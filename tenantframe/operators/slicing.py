"""Skew handling: range-partition groups that are too large for one task into contiguous, ordered slices.

Slice boundaries come from a bounded sample and are embedded in the plan as literals. Slice assignment is
therefore deterministic across task retries, and the sample affects only load balance, never results.
"""

import itertools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    from_json,
    get,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from tenantframe.functions import ColumnOrName, as_column
from tenantframe.session import get_shuffle_partitions

GROUP_ROWS_SETTING = "spark.tenantframe.groupRows"
DEFAULT_GROUP_ROWS = 50_000
MAX_SLICES = 16_384

_SLICES_PER_PARTITION = 8
_SAMPLES_PER_SLICE = 20
_MIN_SLICES_PER_HOT_GROUP = 4
_LARGE_INPUT_ROWS = 100_000_000
_JSON_TIMESTAMP_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def group_rows(spark: SparkSession) -> int:
    """Return the row count up to which a group always runs in one task, because splitting it would cost more."""
    return int(spark.conf.get(GROUP_ROWS_SETTING, str(DEFAULT_GROUP_ROWS)))


def build_sort_key(columns: Sequence[ColumnOrName]) -> Column:
    """Combine ``columns`` into a struct that sorts by them in ascending order, nulls first."""
    return struct(
        *(as_column(column).alias(f"part_{i}") for i, column in enumerate(columns))
    )


@dataclass(frozen=True)
class SliceBoundaries:
    """Range boundaries for the split groups. Slices are numbered consecutively from 0 across all of them."""

    group: Column
    """Hash of the row's group key."""
    position: Column
    """Sort key: the group hash followed by the ordering columns."""
    cuts: Sequence[str]
    """Sorted, JSON-encoded sort keys at which a new slice begins."""
    last_slices: Mapping[int, int]
    """Mapping from each split group's hash to the number of its last slice."""

    @property
    def count(self) -> int:
        return len(self.cuts) + 1

    @property
    def is_split(self) -> Column:
        """Whether the row belongs to a split group."""
        return self.group.isin(*self.last_slices)

    @property
    def last_of_group(self) -> Column:
        """The number of the last slice in the row's group."""
        entries = ", ".join(
            f"{group_hash}L, {last_slice}"
            for group_hash, last_slice in self.last_slices.items()
        )
        return expr(f"map({entries})")[self.group]

    def number(self, df: DataFrame, name: str) -> DataFrame:
        """Add the slice number, which increases with the sort key, as ``name``. An unsplit group has one slice.

        This is a binary search with one projection per step, which Spark compiles into a single loop-free
        function. Do not filter on the new column before a shuffle: predicate pushdown would inline every step.
        """
        result = df.withColumns(
            {"_position": when(self.is_split, self.position), name: lit(0)}
        )
        array_type = ArrayType(result.schema["_position"].dataType)
        for level in reversed(range(max(len(self.cuts).bit_length(), 1))):
            midpoints = self.cuts[2**level - 1 :: 2 ** (level + 1)]
            midpoint = get(
                from_json(
                    lit(f"[{','.join(midpoints)}]"), array_type, _JSON_TIMESTAMP_OPTIONS
                ),
                name,
            )
            in_upper_half = when(midpoint <= col("_position"), 1).otherwise(0)
            result = result.withColumn(name, col(name) * 2 + in_upper_half)
        return result.drop("_position")


def slice_all_rows(df: DataFrame, order_by: Sequence[ColumnOrName]) -> SliceBoundaries:
    """Compute boundaries that split all rows into roughly one slice per shuffle partition."""
    group_expr = lit(0)
    sort_key = build_sort_key([group_expr, *order_by])
    sample, _ = _sample_sort_keys(df, sort_key, df.count())
    step = _get_sample_size(df.sparkSession) // min(
        get_shuffle_partitions(df.sparkSession), MAX_SLICES
    )
    boundaries = [
        key_json for _, key_json in sample[step : len(sample) - step // 2 : step]
    ]
    return SliceBoundaries(group_expr, sort_key, boundaries, {0: len(boundaries)})


def slice_hot_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    min_rows: int | None = None,
) -> SliceBoundaries | None:
    """Compute boundaries for groups larger than both ``min_rows`` and half a shuffle partition, if there are any."""
    total_rows = df.count()
    min_rows = min_rows or group_rows(df.sparkSession)
    if total_rows <= min_rows:
        return None
    group_expr = xxhash64(*keys)
    sort_key = build_sort_key([group_expr, *order_by])
    sample, fraction = _sample_sort_keys(df, sort_key, total_rows)
    boundaries, last_slices = [], {}
    for group_hash, group_sample in itertools.groupby(sample, key=lambda row: row[0]):
        sampled_keys = [key_json for _, key_json in group_sample]
        if len(sampled_keys) > max(
            _MIN_SLICES_PER_HOT_GROUP * _SAMPLES_PER_SLICE, min_rows * fraction
        ):
            boundaries += sampled_keys[_SAMPLES_PER_SLICE::_SAMPLES_PER_SLICE]
            last_slices[group_hash] = len(boundaries)
    return (
        SliceBoundaries(group_expr, sort_key, boundaries, last_slices)
        if boundaries
        else None
    )


def _get_sample_size(spark: SparkSession) -> int:
    return (
        min(_SLICES_PER_PARTITION * get_shuffle_partitions(spark), MAX_SLICES)
        * _SAMPLES_PER_SLICE
    )


def _sample_sort_keys(
    df: DataFrame, sort_key: Column, total_rows: int
) -> tuple[list, float]:
    """Return a sorted sample of ``(group hash, sort key as JSON)`` pairs and the sampling fraction."""
    sample_size = _get_sample_size(df.sparkSession)
    fraction = min(1.0, sample_size / max(total_rows, 1))
    sample_df = df.sample(fraction, seed=0).select(sort_key.alias("position"))
    if total_rows > _LARGE_INPUT_ROWS:
        # Shuffle the sample into a few partitions first to avoid merging a sorted run from every scan task.
        sample_df = sample_df.repartition(8, "position")
    sorted_df = sample_df.orderBy("position").limit(2 * sample_size)
    return (
        sorted_df.select(
            "position.part_0", to_json("position", _JSON_TIMESTAMP_OPTIONS)
        ).collect(),
        fraction,
    )
