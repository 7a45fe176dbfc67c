"""Runs numpy and Arrow code over text columns in slices of bounded size."""

import itertools
import typing
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

import tenantframe
from tenantframe.functions import ColumnOrName

SLICE_BYTES = 1 << 20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Have Spark hand over texts a few slices at a time, unless the session names a size of its own.

    At the default size, buffers on both sides of each Python worker grow to hundreds of megabytes.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, 4 * SLICE_BYTES)


def sanitize_text(text: ColumnOrName) -> Column:
    """A text that Python can always decode: null is empty, and a malformed byte is the replacement character."""
    return coalesce(make_valid_utf8(text), lit(""))


def iter_slices(values: pa.Array) -> Iterator[slice]:
    """Cut texts or binaries into runs that exceed ``SLICE_BYTES`` by less than their last value."""
    sizes = pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // SLICE_BYTES, prepend=-1)
    )
    return itertools.starmap(slice, itertools.pairwise([*starts.tolist(), len(values)]))


def sliced_arrow_udf(
    work: Callable[..., pa.Array], result_type: str
) -> Callable[..., Column]:
    """A column function that calls ``work`` on Arrow arrays, cut by the size of its first argument.

    The code travels with the job, so executors need no copy of this package. ``work`` must be a pure function.
    It is declared nondeterministic only so that Spark never copies it into a filter and computes it twice.
    """

    def run(
        batches: typing.Iterator[typing.Tuple[pa.Array, ...]],
    ) -> typing.Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for rows in iter_slices(columns[0]):
                yield work(*(column[rows] for column in columns))

    run.__name__ = work.__name__
    cloudpickle.register_pickle_by_value(tenantframe)
    return arrow_udf(run, result_type).asNondeterministic()


def to_list_array(sizes: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Consecutive runs of ``values`` as lists of the given sizes."""
    return pa.ListArray.from_arrays(np.r_[0, np.cumsum(sizes)].astype(np.int32), values)


class WorkerSingleton[T]:
    """A costly object that each Python worker builds once from plain values, and keeps from task to task."""

    def __init__(
        self, spark: SparkSession, build: Callable[..., T], *arguments: object
    ):
        self._build = build
        self._shipped = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> T:
        held = self._shipped.value
        if "built" not in held:
            held["built"] = self._build(*held["arguments"])
        return held["built"]
