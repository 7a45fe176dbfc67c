"""Runs a small state machine over each group's sorted rows, for logic that cannot be expressed as an aggregate."""

import itertools
from collections.abc import Callable, Iterable, Iterator, Sequence
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tenantframe.functions import ColumnOrName
from tenantframe.operators.slicing import SliceBoundaries, group_rows, slice_hot_groups
from tenantframe.session import map_batches

type Machine = Callable[[tuple, Iterator[tuple]], Iterable[tuple]]

_OUTPUT_BATCH_ROWS = 10_000
# Distributing a replay across tasks takes several passes, so its size threshold is much higher than a window's.
_GROUP_SIZE_FACTOR = 10


def slice_oversized_groups(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> SliceBoundaries | None:
    """Return slice boundaries for groups too large to replay in a single task, or ``None`` if there are none."""
    return slice_hot_groups(
        rows, keys, order, _GROUP_SIZE_FACTOR * group_rows(rows.sparkSession)
    )


def replay(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    inputs: Sequence[ColumnOrName],
    machine: Machine,
    schema: str,
) -> DataFrame:
    """Call ``machine(key, rows)`` for each group and return the tuples it yields as rows of ``schema``.

    Spark handles the shuffle and sort. The state machine receives an iterator of ``inputs`` tuples, so a group is
    never held in memory. Timestamps are passed and returned as microseconds. Each group still runs in a single task,
    so callers should pre-aggregate or slice potentially large groups.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    num_keys = len(keys)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        keyed_rows = itertools.chain.from_iterable(
            _iter_keyed_rows(batch, num_keys) for batch in batches
        )
        results = itertools.chain.from_iterable(
            machine(key, map(itemgetter(1), group))
            for key, group in itertools.groupby(keyed_rows, itemgetter(0))
        )
        for chunk in itertools.batched(results, _OUTPUT_BATCH_ROWS):
            columns = zip(zip(*chunk), arrow_schema.types, strict=True)
            yield pa.record_batch(
                [pa.array(values, dtype) for values, dtype in columns],
                schema=arrow_schema,
            )

    sorted_df = rows.repartition(*keys).sortWithinPartitions(*keys, *order)
    return map_batches(sorted_df.select(*keys, *inputs), process_partition, schema)


def _iter_keyed_rows(
    batch: pa.RecordBatch, num_keys: int
) -> Iterator[tuple[tuple, tuple]]:
    columns = [_to_python_list(column) for column in batch.columns]
    return zip(zip(*columns[:num_keys]), zip(*columns[num_keys:]))


def _to_python_list(column: pa.Array) -> list:
    if pa.types.is_timestamp(column.type):
        column = column.cast(pa.int64())
    if not pa.types.is_integer(column.type):
        return column.to_pylist()
    # Converting via NumPy is an order of magnitude faster than converting integers one by one.
    values = column.fill_null(0).to_numpy().astype(object)
    values[column.is_null().to_numpy(zero_copy_only=False)] = None
    return values.tolist()
