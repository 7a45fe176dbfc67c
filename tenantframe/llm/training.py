"""Size-limited training samples and the optimizer shared by the models."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, count, expr, log2, xxhash64

from tenantframe.llm.batches import sanitize_text
from tenantframe.operators.joins import lookup
from tenantframe.sources.workspace import materialize

ROW_KEY = ("id", "draw")

_LEVELS_PER_HALVING = 32


@dataclass(frozen=True)
class SampleLimits:
    """The maximum number of rows and bytes of text in a training sample. Sampled texts are never truncated."""

    rows: int = 20_000
    bytes: int = 48 << 20


def with_sampling_hash(docs: DataFrame) -> DataFrame:
    """Add ``bytes``, the size of ``text``, and ``draw``, a sampling hash of all columns except ``id``."""
    sampling_hash = xxhash64(*docs.drop("id").columns)
    return docs.withColumns(
        {"draw": sampling_hash, "bytes": expr("coalesce(octet_length(text), 0)")}
    )


def sample_within_limits(df: DataFrame, limits: SampleLimits) -> DataFrame:
    """Sample the rows whose ``draw`` is closest to zero, nearly filling the row and byte limits.

    The cutoff comes from a histogram of about 2,000 buckets, so no rows are sorted or collected. Any row larger
    than a quarter of the byte limit is skipped.
    """
    bucket = ceil(log2(F.abs(col("draw").cast("double")) + 1) * _LEVELS_PER_HALVING)
    eligible = df.filter(col("bytes") <= limits.bytes // 4)
    remaining_rows = limits.rows
    remaining_bytes = limits.bytes
    selected_buckets = []
    for bucket_id, num_rows, num_bytes in sorted(
        eligible.groupBy(bucket).agg(count("*"), F.sum("bytes")).collect()
    ):
        if num_rows <= remaining_rows and num_bytes <= remaining_bytes:
            remaining_rows = remaining_rows - num_rows
            remaining_bytes = remaining_bytes - num_bytes
            selected_buckets.append(bucket_id)
    return eligible.filter(bucket.isin(selected_buckets))


def fetch_sampled_texts(docs: DataFrame, sampled: DataFrame) -> DataFrame:
    """Materialize the ``(id, text)`` rows selected by ``sample_within_limits``, with their ``draw`` and ``target``.

    The sample limits keep the selected keys small enough to broadcast, so no text is shuffled.
    """
    targets = broadcast(sampled.groupBy(*ROW_KEY).agg(F.max("target").alias("target")))
    sampled_docs = lookup(
        with_sampling_hash(docs), targets, ROW_KEY, "inner", null_matches=True
    )
    return materialize(sampled_docs.withColumn("text", sanitize_text("text")))


def build_labelled_sample(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits
) -> DataFrame:
    """Materialize a sample of the ``(id, text)`` rows that have an ``(id, label)`` row, with ``draw`` and ``target``.

    Null labels and ids are ignored, and multiple labels for the same id are averaged.
    """
    targets = (
        labels.filter("label IS NOT NULL")
        .groupBy("id")
        .agg(expr("avg(double(label))").alias("target"))
    )
    labelled = materialize(
        lookup(
            with_sampling_hash(docs).select("id", "draw", "bytes"),
            targets,
            "id",
            "inner",
        )
    )
    return fetch_sampled_texts(docs, sample_within_limits(labelled, limits))


def collect_examples(
    sample: DataFrame, features: Column
) -> tuple[pa.Array, np.ndarray]:
    """Collect a sample's features and targets, in an order that is independent of ids and partitioning."""
    examples = sample.select("draw", "target", features.alias("features")).toArrow()
    examples = examples.sort_by([("draw", "ascending"), ("target", "ascending")])
    return examples["features"].combine_chunks(), examples["target"].to_numpy()


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


class Adam:
    """Adam optimizer that updates arrays in place. The learning rate decays linearly to zero over ``steps``."""

    def __init__(
        self, parameters: Sequence[np.ndarray], learning_rate: float, steps: int
    ):
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._rate = learning_rate
        self._steps = steps
        self._taken = 0

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        step_size = self._rate * (1 - self._taken / self._steps)
        self._taken += 1
        step_size *= (1 - 0.99**self._taken) ** 0.5 / (1 - 0.9**self._taken)
        for (param, first_moment, second_moment), gradient in zip(
            self._state, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
