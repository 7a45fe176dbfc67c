"""Byte-level byte-pair encoding (BPE) and decoding for vocabularies in the ``tokenizers`` JSON format."""

import json
import re
import struct
import unicodedata
from collections.abc import Callable
from functools import partial
from heapq import heapify, heappop, heappush
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from tokenizers import Tokenizer

from tenantframe.llm.batches import WorkerSingleton, sliced_arrow_udf, sanitize_text
from tenantframe.llm.vocabulary import ID_TYPE, byte_symbols, id_lists

# Default word-splitting regex for byte-level pre-tokenizers that do not define their own pattern.
BYTE_LEVEL_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_MAX_CACHED_WORDS = 650_000
_MAX_CACHED_WORD_LENGTH = 32
_TOMBSTONE = -1
_POSITION_BITS = 32


def encode_texts(
    docs: DataFrame,
    tokenizer_file: str,
    text_column: str = "text",
    decoded: bool = False,
) -> DataFrame:
    """Tokenize text, adding ``ids``, ``n_tokens`` and optionally ``decoded``, which saves a ``decode_ids`` pass.

    No special tokens, truncation or padding are applied, but special tokens found in the text are encoded as their
    ids. Null or empty text produces no ids. The tokenizer file is read on the driver and broadcast to executors.
    """
    codec = _get_shared_codec(docs, tokenizer_file)

    def encode(texts: pa.Array) -> pa.Array:
        ids = pa.array(map(codec.get().encode, texts.to_pylist()), pa.binary())
        decoded_texts = (
            codec.get().decode(ids) if decoded else pa.nulls(len(ids), pa.string())
        )
        return pa.StructArray.from_arrays([ids, decoded_texts], ["ids", "decoded"])

    encoded_df = docs.withColumn(
        "ids",
        sliced_arrow_udf(encode, "ids binary, decoded string")(
            sanitize_text(text_column)
        ),
    )
    columns = {
        "ids": col("ids.ids"),
        "n_tokens": expr(f"octet_length(ids.ids) div {ID_TYPE.itemsize}"),
    }
    return encoded_df.withColumns(
        columns | ({"decoded": col("ids.decoded")} if decoded else {})
    )


def decode_ids(
    df: DataFrame, tokenizer_file: str, ids_column: str = "ids"
) -> DataFrame:
    """Add ``decoded``, preserving special tokens. Null decodes as empty, and out-of-vocabulary ids are skipped."""
    codec = _get_shared_codec(df, tokenizer_file)

    def decode(ids: pa.Array) -> pa.Array:
        return codec.get().decode(ids)

    return df.withColumn("decoded", sliced_arrow_udf(decode, "string")(ids_column))


def _get_shared_codec(df: DataFrame, tokenizer_file: str) -> "PerWorker[Codec]":
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    _validate_tokenizer_spec(json.loads(tokenizer_json))
    return WorkerSingleton(df.sparkSession, Codec, tokenizer_json)


class MergeTable:
    """Ranked BPE merge rules over symbol ids."""

    def __init__(self, merges: list[tuple[int, int, int]], vocab_size: int):
        self._merges = merges
        # Allocate one extra entry so that _TOMBSTONE (-1) indexes a symbol with no merges.
        self._ranks: list[dict[int, int]] = [{} for _ in range(vocab_size + 1)]
        for rank, (left, right, _) in enumerate(merges):
            self._ranks[left][right] = rank << _POSITION_BITS

    def apply(self, word: list[int]) -> list[int]:
        """Merge adjacent symbols, lowest rank first and leftmost on ties, in O(n log n) time.

        Symbols form a doubly linked list, and candidate merges are kept in a min-heap keyed by (rank, position).
        An entry whose symbols have changed since it was pushed is stale and is skipped when popped.
        """
        merges = self._merges
        ranks = self._ranks
        pos_mask = (1 << _POSITION_BITS) - 1
        symbols = [*word, _TOMBSTONE]
        next_links = list(range(1, len(word) + 1))
        prev_links = list(range(-1, len(word)))
        heap = [
            rank | pos
            for pos, left in enumerate(word)
            if (rank := ranks[left].get(symbols[pos + 1])) is not None
        ]
        heapify(heap)
        while heap:
            entry = heappop(heap)
            pos = entry & pos_mask
            left, right, merged = merges[entry >> _POSITION_BITS]
            if symbols[pos] != left or symbols[right_pos := next_links[pos]] != right:
                continue
            symbols[pos], symbols[right_pos] = merged, _TOMBSTONE
            next_links[pos] = next_pos = next_links[right_pos]
            prev_links[next_pos] = pos
            if (rank := ranks[merged].get(symbols[next_pos])) is not None:
                heappush(heap, rank | pos)
            if (
                rank := ranks[symbols[prev_pos := prev_links[pos]]].get(merged)
            ) is not None:
                heappush(heap, rank | prev_pos)
        return [symbol for symbol in symbols if symbol != _TOMBSTONE]


class Codec:
    """BPE encoder and decoder built from a tokenizer JSON definition."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        vocab = spec["model"]["vocab"]
        suffix = spec["model"].get("end_of_word_suffix") or ""
        added_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
        id_to_token = {
            token_id: token for token, token_id in (vocab | added_tokens).items()
        }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        )
        self._merges = MergeTable(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], max(id_to_token) + 1
        )
        self._inner = [vocab[symbol] for symbol in byte_symbols()]
        self._final = [vocab[symbol + suffix] for symbol in byte_symbols()]
        self._added = {
            token: struct.pack("<I", token_id)
            for token, token_id in added_tokens.items()
        }
        self._at_added = re.compile(
            f"({'|'.join(map(re.escape, sorted(added_tokens, key=len, reverse=True))) or '(?!)'})"
        )
        self._words = _PreTokenizer(spec)
        self._known = _WordCache(self._encode_word)

        self._spells_bytes = spec["decoder"] is not None
        id_to_bytes = {
            i: self._words.to_bytes(t)
            for i, t in id_to_token.items()
            if self._spells_bytes and t not in added_tokens
        }
        id_to_bytes = {
            token_id: token.encode() for token_id, token in id_to_token.items()
        } | id_to_bytes
        self._strings = pa.array(
            [id_to_bytes.get(token_id) for token_id in range(max(id_to_token) + 1)],
            pa.large_binary(),
        )

    def encode(self, text: str) -> bytes:
        ids = []
        for i, part in enumerate(self._at_added.split(text)):
            ids += (
                [self._added[part]]
                if i % 2
                else map(self._known.__getitem__, self._words.split(part))
            )
        return b"".join(ids)

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode ids to text, concatenating token bytes with a byte-level decoder or joining with spaces otherwise."""
        list_array = id_lists(packed_ids)
        ids = list_array.values.to_numpy()
        tokens = self._strings.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._strings)))
        )
        offsets = list_array.offsets
        if tokens.null_count:
            valid_cumsum = pc.cumulative_sum(tokens.is_valid().cast(pa.int32()))
            offsets = pa.concat_arrays([pa.array([0], pa.int32()), valid_cumsum]).take(
                offsets
            )
        separator = pa.scalar(b"" if self._spells_bytes else b" ", pa.large_binary())
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens.drop_null()), separator
        )
        if self._spells_bytes:
            return pa.array(
                [text.decode(errors="replace") for text in joined.to_pylist()],
                pa.string(),
            )
        return joined.cast(pa.string())

    def _encode_word(self, word: str) -> bytes:
        word_bytes = word.encode()
        symbols = [self._inner[byte] for byte in word_bytes]
        symbols[-1] = self._final[word_bytes[-1]]
        ids = self._merges.apply(symbols)
        return struct.pack(f"<{len(ids)}I", *ids)


class _WordCache(dict):
    """Cache of token ids for short words, cleared when it reaches its size limit."""

    def __init__(self, encode: Callable[[str], bytes]):
        self._encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = self._encode(word)
        if len(self) >= _MAX_CACHED_WORDS:
            self.clear()
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = ids
        return ids


class _PreTokenizer:
    """Normalises text and splits it into words. BPE merges never cross word boundaries.

    Python and the ``tokenizers`` library use different Unicode versions. They agree on Unicode 3.2 characters,
    so text containing newer ones falls back to the library's slower normaliser and pre-tokenizer.
    """

    def __init__(self, spec: dict):
        self._normalisers = [
            _build_normaliser(step)
            for step in _steps(spec["normalizer"], "normalizers")
        ]
        *splits, _ = _steps(spec["pre_tokenizer"], "pretokenizers")
        self._pattern = regex.compile(
            splits[0]["pattern"]["Regex"] if splits else BYTE_LEVEL_SPLIT_PATTERN
        )
        empty_vocab_spec = {
            "added_tokens": [],
            "model": {**spec["model"], "vocab": {}, "merges": []},
        }
        self._library = Tokenizer.from_str(json.dumps(spec | empty_vocab_spec))
        self._bytes = {ord(symbol): byte for byte, symbol in enumerate(byte_symbols())}
        unicode_3_2_chars = (
            char
            for char in map(chr, range(1 << 16))
            if unicodedata.ucd_3_2_0.category(char) != "Cn"
        )
        self._all_old = re.compile(
            f"[{re.escape(''.join(unicode_3_2_chars))}]*+"
        ).fullmatch

    def split(self, text: str) -> list[str]:
        if self._all_old(text):
            for normalise in self._normalisers:
                text = normalise(text)
            return self._pattern.findall(text, concurrent=False)
        if self._library.normalizer:
            text = self._library.normalizer.normalize_str(text)
        return [
            self.to_bytes(word).decode()
            for word, _ in self._library.pre_tokenizer.pre_tokenize_str(text)
        ]

    def to_bytes(self, symbols: str) -> bytes:
        return symbols.translate(self._bytes).encode("latin-1")


def _steps(component: dict | None, steps_key: str) -> list[dict]:
    return [] if component is None else component.get(steps_key, [component])


def _build_normaliser(step: dict) -> Callable[[str], str]:
    match step:
        case {"type": "NFC" | "NFD" | "NFKC" | "NFKD" as form}:
            return partial(unicodedata.normalize, form)
        case {"type": "Lowercase"}:
            # The tokenizers library lowercases each character independently, so bypass Python's final-sigma rule.
            return lambda text: text.replace("Σ", "σ").lower()
        case {"type": "Replace", "pattern": {"Regex": pattern}, "content": content}:
            return partial(
                regex.compile(pattern).sub,
                content.replace("\\", r"\\"),
                concurrent=False,
            )
    raise ValueError(f"Unsupported normaliser: {step}")


def _validate_tokenizer_spec(spec: dict) -> None:
    model = spec["model"]
    if model["type"] != "BPE" or any(
        map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
    ):
        raise ValueError("Only plain BPE models are supported")
    if any(
        token[flag]
        for token in spec["added_tokens"]
        for flag in ("single_word", "lstrip", "rstrip")
    ):
        raise ValueError("Added tokens must match exactly as they are written")
    if spec["normalizer"] and any(
        token["normalized"] for token in spec["added_tokens"]
    ):
        raise ValueError("Added tokens must match before the text is normalised")
    if spec["decoder"] and spec["decoder"]["type"] != "ByteLevel":
        raise ValueError(f"Unsupported decoder: {spec['decoder']}")
    for step in _steps(spec["normalizer"], "normalizers"):
        _build_normaliser(step)
    match _steps(spec["pre_tokenizer"], "pretokenizers"):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return
        case [
            {
                "type": "Split",
                "pattern": {"Regex": _},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return
    raise ValueError(f"Unsupported pre-tokenizer: {spec['pre_tokenizer']}")
