"""Skew-resistant row numbering, running aggregates and as-of joins.

A plain window sorts each group in a single task. Here oversized groups are first range-partitioned into slices. The
window is evaluated per slice, then combined with a prefix aggregate built from one-row summaries of earlier slices.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    broadcast,
    coalesce,
    greatest,
    last,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from tenantframe.functions import ColumnOrName, as_column
from tenantframe.operators.joins import lookup, union_all
from tenantframe.operators.slicing import (
    SliceBoundaries,
    slice_hot_groups,
    slice_all_rows,
    build_sort_key,
)


def descending_key(col: ColumnOrName) -> Column:
    """Return an ascending sort key that orders integers from highest to lowest without overflow."""
    return bitwise_not(col)


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate over a group's ordered rows. Create one with the factory functions below."""

    value: Column
    aggregate: Callable[[Column], Column]
    summarize: Callable[[Column, Column], Column]
    """Aggregates an entire slice, given its values and their sort keys."""
    combine: Callable[[Column, Column], Column]
    """Merges the partial aggregates of two consecutive row ranges, earlier range first."""
    include_current: bool = True

    def over(self, window: WindowSpec) -> Column:
        frame_end = Window.currentRow if self.include_current else -1
        return self.aggregate(self.value).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )


def running_sum(col: ColumnOrName) -> RunningAggregate:
    """Return the cumulative sum over the current and all preceding rows."""
    return RunningAggregate(
        as_column(col), F.sum, lambda v, _: F.sum(v), lambda a, b: coalesce(a + b, a, b)
    )


def running_count() -> RunningAggregate:
    """Return the 1-based row number within the group as a 64-bit integer."""
    return running_sum(lit(1))


def running_max(col: ColumnOrName) -> RunningAggregate:
    """Return the cumulative maximum over the current and all preceding rows."""
    return RunningAggregate(as_column(col), F.max, lambda v, _: F.max(v), greatest)


def last_non_null(col: ColumnOrName, include_current: bool = True) -> RunningAggregate:
    """Return the latest non-null value. Wrap ``col`` in a struct to get the previous row's value even if null."""
    return RunningAggregate(
        as_column(col),
        lambda v: last(v, ignorenulls=True),
        lambda v, sort_key: max_by(v, when(v.isNotNull(), sort_key)),
        lambda earlier, later: coalesce(later, earlier),
        include_current,
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    aggregates: Mapping[str, RunningAggregate],
    like: DataFrame | None = None,
) -> DataFrame:
    """Add running aggregates partitioned by ``keys`` and sorted ascending by ``order_by``, which must have no ties.

    With empty ``keys`` all rows form one group, and the result is range-partitioned by ``order_by``.
    ``df`` may be evaluated more than once and must be deterministic. If it is expensive to compute, pass as
    ``like`` a cheaper DataFrame to sample with a similar distribution of keys and sort values, such as the raw scan.
    """
    sampling_df = df if like is None else like
    slices = (
        slice_hot_groups(sampling_df, keys, order_by)
        if keys
        else slice_all_rows(sampling_df, order_by)
    )
    if slices is None:
        group_window = Window.partitionBy(*keys).orderBy(*order_by)
        return df.withColumns(
            {name: agg.over(group_window) for name, agg in aggregates.items()}
        )

    sliced_df = slices.number(df, "_slice")
    partitioned_df = (
        sliced_df if keys else sliced_df.repartitionById(slices.count, "_slice")
    )
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    partial_df = partitioned_df.withColumns(
        {name: agg.over(slice_window) for name, agg in aggregates.items()}
    )
    if slices.count == 1:
        return partial_df.drop("_slice")
    # Safe to broadcast: one row per slice boundary, so at most 2 * slicing.MAX_SLICES rows at any data size.
    prefix_df = broadcast(
        _compute_prefix_aggregates(sliced_df, slices, keys, order_by, aggregates)
    )
    combined_cols = {
        name: agg.combine(F.col(f"_before_{name}"), F.col(name))
        for name, agg in aggregates.items()
    }
    joined_df = lookup(partial_df, prefix_df, [*keys, "_slice"], null_matches=True)
    return joined_df.withColumns(combined_cols).select(
        *partial_df.drop("_slice").columns
    )


def with_row_number(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    output_col: str = "row_no",
    keys: Sequence[str] = (),
    like: DataFrame | None = None,
) -> DataFrame:
    """Add consecutive 1-based row numbers, either globally or within each group of ``keys``."""
    return with_running_aggregates(
        df, keys, order_by, {output_col: running_count()}, like
    )


def as_of_join(
    events_df: DataFrame,
    states_df: DataFrame,
    keys: Sequence[str],
    event_order: Sequence[ColumnOrName],
    state_order: Sequence[ColumnOrName],
    value_col: str,
    like: DataFrame | None = None,
) -> DataFrame:
    """Join each event to ``value_col`` of the latest state with the same keys at or before the event.

    Each ordering is one or more time columns followed by a unique id, which breaks ties between states.
    Both sides are unioned and sorted once, so an event never fans out to multiple states.
    """
    sort_cols = [f"_mark_{i}" for i in range(len(event_order) + 1)]

    def with_sort_cols(
        df: DataFrame, order_by: Sequence[ColumnOrName], side: int
    ) -> DataFrame:
        sort_exprs = [*order_by[:-1], lit(side), order_by[-1]]
        return df.withColumns(
            dict(zip(sort_cols, map(as_column, sort_exprs), strict=True))
        )

    changes_df = with_sort_cols(states_df, state_order, 0).select(
        *keys, *sort_cols, F.col(value_col).alias("_state")
    )
    union_df = union_all([with_sort_cols(events_df, event_order, 1), changes_df])
    sampling_df = (
        None
        if like is None
        else union_all([with_sort_cols(like, event_order, 1), changes_df])
    )
    matched_df = with_running_aggregates(
        union_df, keys, sort_cols, {value_col: last_non_null("_state")}, sampling_df
    )
    return matched_df.filter(F.col(sort_cols[-2]) == 1).select(
        *events_df.columns, value_col
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row for each key. Map-side aggregation keeps the shuffle small even for hot keys."""
    return _one_per_key(df, keys, order_by, min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the last row for each key, using the same approach as ``first_per_key``."""
    return _one_per_key(df, keys, order_by, max_by)


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str = "rank_no",
) -> DataFrame:
    """Return the first ``n`` rows for each key, with their rank."""
    if n <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        # Up to this threshold, Spark applies the per-key limit before the shuffle.
        ranked_df = df.withColumn(
            rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        )
    else:
        ranked_df = with_row_number(df, order_by, rank_col, keys)
    return ranked_df.filter(F.col(rank_col) <= n).withColumn(
        rank_col, F.col(rank_col).cast("int")
    )


def _one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    agg_func: Callable[..., Column],
) -> DataFrame:
    value_struct = struct(*(name for name in df.columns if name not in keys))
    return (
        df.groupBy(*keys)
        .agg(agg_func(value_struct, build_sort_key(order_by)).alias("_row"))
        .select(*keys, "_row.*")
    )


def _compute_prefix_aggregates(
    sliced_df: DataFrame,
    slices: SliceBoundaries,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """For each slice, compute the aggregates over all preceding slices in its group."""
    # Null values do not affect the aggregates. In an as-of join, filtering them out avoids scanning the events here.
    has_value = reduce(
        Column.__or__, (agg.value.isNotNull() for agg in aggregates.values())
    )
    summaries_df = (
        sliced_df.filter(slices.is_split & has_value)
        .groupBy(*keys, "_slice")
        .agg(
            *(
                agg.summarize(agg.value, build_sort_key(order_by)).alias(name)
                for name, agg in aggregates.items()
            )
        )
    )
    # ``_slice < 0`` is always false. Partitioning by it suppresses Spark's single-partition window warning when
    # there are no keys; the input is only a few rows.
    window = Window.partitionBy(*keys, F.col("_slice") < 0).orderBy("_slice")
    prefix_cols = {
        f"_before_{name}": agg.aggregate(F.col(name)).over(window)
        for name, agg in aggregates.items()
    }
    return (
        summaries_df.withColumns(
            {
                **prefix_cols,
                "_until": coalesce(lead("_slice").over(window), slices.last_of_group),
            }
        )
        .filter("_slice < _until")
        .selectExpr(
            *keys, "explode(sequence(_slice + 1, _until)) AS _slice", *prefix_cols
        )
    )
