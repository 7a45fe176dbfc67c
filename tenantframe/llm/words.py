"""Batch word tokenization and sparse matrices for the classifiers, backed by Arrow and NumPy arrays."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tenantframe.llm.batches import to_list_array

SPARSE_ROW_TYPE = "struct<columns array<int>, values array<float>>"

_SEPARATOR_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)


@dataclass(frozen=True)
class Words:
    """The lowercased words (sequences of letters, marks and digits) of a batch of texts, flattened in order."""

    strings: pa.Array
    rows: np.ndarray
    """The index of the text that each word belongs to."""
    counts: np.ndarray
    """The number of words in each text."""

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        lowered = pc.replace_substring_regex(
            pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pM\pN]", " "
        )
        # ASCII separators are so frequent that a byte translation table is much faster than a regex.
        _, offsets, data = lowered.buffers()
        translated = pa.py_buffer(data.to_pybytes().translate(_SEPARATOR_TO_SPACE))
        parts = pc.ascii_split_whitespace(
            pa.Array.from_buffers(lowered.type, len(texts), [None, offsets, translated])
        )
        is_word = pc.not_equal(parts.values, "")
        rows = parts.value_parent_indices().filter(is_word).to_numpy()
        return cls(
            parts.values.filter(is_word), rows, np.bincount(rows, minlength=len(texts))
        )

    def find(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and vocabulary index of each word that is in ``vocabulary``."""
        indices = (
            pc.index_in(self.strings, value_set=vocabulary).fill_null(-1).to_numpy()
        )
        return self.rows[indices >= 0], indices[indices >= 0]


@dataclass(frozen=True)
class SparseRows:
    """A CSR-style sparse matrix: the entry count of each row, and column indices and values in row-major order."""

    sizes: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def counting(
        cls, rows: np.ndarray, columns: np.ndarray, row_count: int
    ) -> "SparseRows":
        """Build a matrix that counts the occurrences of each (row, column) pair."""
        pairs, counts = np.unique(
            rows.astype(np.int64) << 32 | columns, return_counts=True
        )
        return cls(
            np.bincount(pairs >> 32, minlength=row_count),
            pairs.astype(np.int32),
            counts.astype(np.float32),
        )

    @classmethod
    def from_arrow(cls, rows: pa.StructArray) -> "SparseRows":
        columns, values = rows.flatten()
        return cls(
            columns.value_lengths().to_numpy(),
            columns.flatten().to_numpy(),
            values.flatten().to_numpy(),
        )

    def to_arrow(self) -> pa.StructArray:
        lists = [
            to_list_array(self.sizes, self.columns.astype(np.int32)),
            to_list_array(self.sizes, np.float32(self.values)),
        ]
        return pa.StructArray.from_arrays(lists, ["columns", "values"])

    @property
    def rows(self) -> np.ndarray:
        """The row index of each entry."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def reduce(self, terms: np.ndarray, ufunc: np.ufunc = np.add) -> np.ndarray:
        """Reduce per-entry ``terms`` to one value per row using ``ufunc``. Empty rows yield zero."""
        results = np.zeros((len(self.sizes), *terms.shape[1:]), terms.dtype)
        non_empty = self.sizes > 0
        results[non_empty] = ufunc.reduceat(
            terms, (np.cumsum(self.sizes) - self.sizes)[non_empty]
        )
        return results
