"""Tokenizer files and the token id storage format: little-endian unsigned 32-bit integers in a binary column."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from tenantframe.functions import ColumnOrName
from tenantframe.llm.batches import to_list_array, sliced_arrow_udf

ID_TYPE = np.dtype("<u4")


def tokenizer_path(file_name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to the environment variable ``TOKENIZER_DIR``."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"Name the folder of {file_name}, as tokenizer_dir or in TOKENIZER_DIR"
        )
    return str(Path(directory, file_name))


def byte_symbols() -> list[str]:
    """Return the character that represents each byte in a byte-level vocabulary.

    Visible Latin-1 characters map to themselves; the other bytes map to consecutive characters starting at U+0100.
    """
    substitutes = map(chr, range(256, 512))
    return [
        symbol if symbol.isprintable() and symbol != " " else next(substitutes)
        for symbol in map(chr, range(256))
    ]


def id_lists(packed: pa.Array) -> pa.ListArray:
    """Decode packed token ids into Arrow lists. Null becomes an empty list."""
    packed = packed.fill_null(b"")
    ids = np.frombuffer(b"".join(packed.to_pylist()), ID_TYPE).astype(np.int32)
    return to_list_array(pc.binary_length(packed).to_numpy() // ID_TYPE.itemsize, ids)


def unpack_ids(ids: ColumnOrName) -> Column:
    """Decode a column of packed token ids into integer arrays."""
    return sliced_arrow_udf(id_lists, "array<int>")(ids)
