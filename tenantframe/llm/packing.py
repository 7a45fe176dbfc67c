"""Pack tokenised documents into training sequences, splitting only those that exceed the sequence length."""

import json
from collections.abc import Iterator, Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)
from tokenizers import Tokenizer

from tenantframe.llm.batches import WorkerSingleton, iter_slices, sanitize_text
from tenantframe.llm.best_fit import PlacementRun, plan_best_fit
from tenantframe.llm.bpe import BYTE_LEVEL_SPLIT_PATTERN
from tenantframe.llm.vocabulary import ID_TYPE, byte_symbols
from tenantframe.operators.ordered import descending_key, with_row_number
from tenantframe.session import map_batches, create_small_dataframe
from tenantframe.sources.workspace import materialize

_PIECE_SCHEMA = pa.schema(
    {"piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids": pa.binary()}
)


def tokenise_and_split(
    docs_df: DataFrame,
    tokenizer_file: str,
    capacity: int = 2048,
    eos_token_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenise each text, append ``eos_token_id`` and split the result into pieces of at most ``capacity`` tokens.

    Only a document's first piece can be shorter than ``capacity``. Returns one row per piece, containing only the
    document id, ``piece`` (zero-based index), ``start`` (token offset in the document), ``length`` and ``ids``.
    A null or empty text yields one piece containing ``eos_token_id``. Input rows are not deduplicated.
    """
    encoder = WorkerSingleton(
        docs_df.sparkSession, _Encoder, Path(tokenizer_file).read_text(encoding="utf-8")
    )
    eos = np.array([eos_token_id], ID_TYPE)

    def iter_pieces(texts: Sequence[str]) -> Iterator[tuple]:
        for row_index, text in enumerate(texts):
            token_ids = np.concatenate([encoder.get().encode(text), eos], dtype=ID_TYPE)
            for piece_index, stop in enumerate(
                reversed(range(len(token_ids), 0, -capacity))
            ):
                start = max(stop - capacity, 0)
                yield row_index, piece_index, start, stop - start, token_ids[
                    start:stop
                ].tobytes()

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                row_indices, *columns = zip(
                    *iter_pieces(batch["text"][row_slice].to_pylist())
                )
                yield pa.record_batch(columns, _PIECE_SCHEMA).add_column(
                    0, "id", batch["id"][row_slice].take(list(row_indices))
                )

    texts_df = docs_df.select(id_column, sanitize_text(text_column)).toDF("id", "text")
    schema = f"id {texts_df.dtypes[0][1]}, piece int, start bigint, length bigint, ids binary"
    return map_batches(texts_df, split_batches, schema).withColumnRenamed(
        "id", id_column
    )


def pack_pieces(
    pieces_df: DataFrame,
    capacity: int = 2048,
    order: Sequence[str] = ("doc_id", "piece"),
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` by bin packing the whole table on ``length`` with best-fit decreasing.

    Spark counts and ranks the pieces by length; only the per-length counts (at most ``capacity`` rows) are
    collected to the driver to plan the packing. Pieces of equal length are sorted by ``order``, and remaining ties
    are broken arbitrarily. Raises ``ValueError`` if a length is null or outside the range 1 to ``capacity``.
    """
    indexed_df = pieces_df.drop("sequence_id", "offset").select(
        struct("*"), monotonically_increasing_id()
    )
    rows_df = materialize(indexed_df.toDF("row", "serial")).withColumn(
        "length", col("row.length")
    )
    runs = plan_best_fit(
        dict(rows_df.groupBy("length").count().take(capacity + 1)), capacity
    )
    plan_df = create_small_dataframe(
        pieces_df.sparkSession,
        runs,
        ", ".join(f"{name} bigint" for name in PlacementRun._fields),
    )
    ranked_df = with_row_number(
        rows_df,
        [descending_key("length"), *(col("row")[name] for name in order), "serial"],
        "item",
    )
    # Safe to broadcast: each length adds at most two bin ranges, so the capacity bounds the plan's size.
    assigned_df = ranked_df.join(broadcast(plan_df), "length").filter(
        "item BETWEEN first_item AND last_item"
    )
    return assigned_df.selectExpr(
        "row.*",
        "first_bin + (item - first_item) div per_bin AS sequence_id",
        "used + (item - first_item) % per_bin * length AS `offset`",
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids``, total ``length`` and piece start ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    sequences_df = packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_pieces.alias("pieces")
    )
    return sequences_df.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        "length",
        col("pieces.offset").alias("offsets"),
    )


class _Encoder:
    """Encodes text to the same token ids as the ``tokenizers`` library, without adding special tokens.

    Plain byte-level vocabularies whose ids follow their merge ranks use tiktoken, which gives the same ids several
    times faster. Other tokenizer files, and texts that exceed tiktoken's regex limits, fall back to ``tokenizers``.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self._ranked = _to_tiktoken_encoding(json.loads(tokenizer_json))

    @cached_property
    def _library(self) -> Tokenizer:
        return Tokenizer.from_str(
            json.dumps(
                json.loads(self._definition) | {"truncation": None, "padding": None}
            )
        )

    def encode(self, text: str) -> np.ndarray:
        if self._ranked:
            try:
                return self._ranked.encode_to_numpy(
                    text, allowed_special="all", disallowed_special=()
                )
            except ValueError:
                pass
        return np.array(
            self._library.encode(text, add_special_tokens=False).ids, ID_TYPE
        )


def _to_tiktoken_encoding(spec: dict) -> tiktoken.Encoding | None:
    match spec:
        case {
            "normalizer": None,
            "pre_tokenizer": {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "use_regex": True,
            },
            "model": {
                "type": "BPE",
                "dropout": None,
                "vocab": vocabulary,
                "merges": [[_, _], *_] as merges,
            },
        } if not any(
            token[flag]
            for token in spec["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        ):
            if [vocabulary.get(a + b) for a, b in merges] == list(
                range(256, len(vocabulary))
            ):
                symbol_to_byte = {
                    ord(symbol): byte for byte, symbol in enumerate(byte_symbols())
                }
                ranks = {
                    token.translate(symbol_to_byte).encode("latin-1"): rank
                    for token, rank in vocabulary.items()
                }
                added_tokens = {
                    token["content"]: token["id"] for token in spec["added_tokens"]
                }
                return tiktoken.Encoding(
                    "file",
                    pat_str=BYTE_LEVEL_SPLIT_PATTERN,
                    mergeable_ranks=ranks,
                    special_tokens=added_tokens,
                )
    return None
