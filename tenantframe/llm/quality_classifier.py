"""Scores document quality with a factorisation machine over hashed words, structural features and metadata."""

import string
import zlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, floor, lit, log2, pmod, signum, xxhash64
from pyspark.sql.types import NumericType

from tenantframe.llm.batches import sliced_arrow_udf, sanitize_text
from tenantframe.llm.factorisation import FactorisationMachine
from tenantframe.llm.training import (
    SampleLimits,
    collect_examples,
    build_labelled_sample,
    sigmoid,
)
from tenantframe.llm.words import SPARSE_ROW_TYPE, SparseRows, Words

# The fraction of a text's bytes in each of these character classes is a feature.
CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n",
    ".,;:",
    "!?",
    "\"'()-",
    "#$%&*+/<=>@[\\]^_`{|}~",
)
NUM_HASHED_FEATURES = 1 << 17

_NUM_STATISTICS = len(CHARACTER_CLASSES) + 6
_NUM_BINS = 10
_DEFAULT_LOGIT = 2.0


@dataclass(frozen=True)
class QualityModel:
    machine: FactorisationMachine
    metadata: Sequence[str]

    def score(self, texts: pa.Array, metadata: pa.Array) -> pa.Array:
        return pa.array(
            sigmoid(self.machine.logits(extract_quality_features(texts, metadata)))
        )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    metadata_columns: Sequence[str] = (),
    rank: int = 8,
    epochs: int = 2,
    sample_limits: SampleLimits = SampleLimits(rows=10_000, bytes=32 << 20),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> QualityModel:
    """Fit a quality model on a sample of the labelled documents. ``labels`` holds the id and a ``label``, 1 for good.

    ``metadata_columns`` lists extra feature columns: numbers are bucketed by order of magnitude, and all other
    values, including null, are categorical. If no document is labelled, every text scores 0.88.
    """
    input_df = docs.select(
        id_column, text_column, _hash_metadata(docs, metadata_columns)
    ).toDF("id", "text", "metadata")
    examples_df = build_labelled_sample(
        input_df, labels.select(id_column, "label").toDF("id", "label"), sample_limits
    )

    def extract_features(texts: pa.Array, hashed_metadata: pa.Array) -> pa.Array:
        return extract_quality_features(texts, hashed_metadata).to_arrow()

    features, targets = collect_examples(
        examples_df,
        sliced_arrow_udf(extract_features, SPARSE_ROW_TYPE)("text", "metadata"),
    )
    num_features = NUM_HASHED_FEATURES + _NUM_STATISTICS * (1 + _NUM_BINS)
    fm_model = FactorisationMachine.fit(
        features, targets, num_features, rank, epochs, _DEFAULT_LOGIT
    )
    return QualityModel(fm_model, tuple(metadata_columns))


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    threshold: float = 0.7,
    text_column: str = "text",
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least ``threshold``, otherwise 0).

    An empty text is scored normally, using its metadata and all-zero statistics.
    """
    score = sliced_arrow_udf(model.score, "double")(
        sanitize_text(text_column), _hash_metadata(docs, model.metadata)
    )
    return docs.withColumn("score", score).withColumn(
        "predicted", (col("score") >= threshold).cast("int")
    )


def extract_quality_features(texts: pa.Array, metadata: pa.ListArray) -> SparseRows:
    """Build a sparse row per text: a unit-norm hashed bag of words, hashed metadata, and raw and binned statistics."""
    words = Words.of(texts)
    encoded = words.strings.dictionary_encode()
    hashes = np.fromiter(
        map(
            zlib.crc32,
            encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False),
        ),
        np.int64,
    )
    hashes = hashes[encoded.indices.to_numpy()]
    term_counts = SparseRows.counting(
        words.rows, hashes % NUM_HASHED_FEATURES, len(texts)
    )
    statistics = _compute_structural_features(texts, words, hashes, term_counts).ravel()
    stat_rows, stat_indices = np.divmod(np.arange(len(statistics)), _NUM_STATISTICS)
    stat_columns = NUM_HASHED_FEATURES + stat_indices * (1 + _NUM_BINS)
    bins = np.minimum(statistics * _NUM_BINS, _NUM_BINS - 1).astype(int)
    metadata_indices = metadata.flatten().to_numpy()
    feature_groups = [
        (
            term_counts.rows,
            term_counts.columns,
            np.sqrt(term_counts.values / words.counts[term_counts.rows]),
        ),
        (
            np.repeat(np.arange(len(texts)), metadata.value_lengths()),
            metadata_indices,
            np.ones(len(metadata_indices)),
        ),
        (stat_rows, stat_columns, 2 * statistics),
        (stat_rows, stat_columns + 1 + bins, np.full(len(bins), 0.5)),
    ]
    rows, columns, values = map(np.concatenate, zip(*feature_groups))
    row_order = np.argsort(rows, kind="stable")
    return SparseRows(
        np.bincount(rows), columns[row_order], values[row_order].astype(np.float32)
    )


def _compute_structural_features(
    texts: pa.Array, words: Words, hashes: np.ndarray, term_counts: SparseRows
) -> np.ndarray:
    """Compute character class, length and repetition features for each text, scaled to the range 0 to 1."""
    raw_texts = texts.cast(pa.large_binary()).to_pylist()
    byte_counts = np.array(
        [
            np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            for text in raw_texts
        ]
    )
    num_bytes = np.maximum(byte_counts.sum(axis=1), 1)
    num_words = np.maximum(words.counts, 1)
    rows = words.rows
    adjacent_repeats = np.bincount(
        rows[1:][(hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1])],
        minlength=len(texts),
    )
    in_same_text = rows[2:] == rows[:-2]
    trigram_hashes = (hashes[2:] + 31 * hashes[1:-1] + 961 * hashes[:-2]) % 2**31
    trigram_counts = SparseRows.counting(
        rows[2:][in_same_text], trigram_hashes[in_same_text], len(texts)
    )
    ratios = [
        *(
            byte_counts[:, list(char_class.encode())].sum(axis=1) / num_bytes
            for char_class in CHARACTER_CLASSES
        ),
        term_counts.sizes / num_words,
        term_counts.reduce(term_counts.values - 1, np.maximum) / num_words,
        adjacent_repeats / num_words,
        trigram_counts.reduce(trigram_counts.values - 1) / num_words,
    ]
    return np.column_stack(
        [
            *np.sqrt(ratios),
            np.log1p(words.counts) / 12,
            np.log(num_bytes / num_words) / 4,
        ]
    ).clip(0, 1)


def _hash_metadata(docs: DataFrame, metadata_columns: Sequence[str]) -> Column:
    def hash_column(name: str) -> Column:
        value = col(name)
        if isinstance(docs.schema[name].dataType, NumericType):
            value = signum(value) * floor(log2(F.abs(value.cast("double")) + 1))
        return pmod(xxhash64(lit(name), value), lit(NUM_HASHED_FEATURES))

    return array(*map(hash_column, metadata_columns)).cast("array<int>")
