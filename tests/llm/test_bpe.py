"""Tests that BPE encoding and decoding match the tokenizers library."""

import hashlib
import json
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tenantframe.llm import jobs
from tenantframe.llm.bpe import Codec, MergeTable, decode_ids, encode_texts
from tenantframe.llm.vocabulary import ID_TYPE, tokenizer_path, unpack_ids
from tests.llm.support import DOCS_SCHEMA, EDGE_CASE_TEXTS, read_table_rows
from tests.support import collect_sorted

TEXT_FRAGMENTS = [
    *"aAeélnst'!.,0٣ \n\tΣİǅ\u0301\u0323\u2003\x1c中😀",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "'ll",
    "</w>",
    "the",
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizer_file(request):
    return tokenizer_path(request.param)


def reference_tokenize(tokenizer_file, texts):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    encoded = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    return [
        (
            np.array(ids, ID_TYPE).tobytes(),
            tokenizer.decode(ids, skip_special_tokens=False),
        )
        for ids in encoded
    ]


def test_merges_lowest_rank_first_and_breaks_ties_leftmost():
    a, b, aa, ab, aab = range(5)
    merges = MergeTable([(a, b, ab), (a, a, aa), (a, ab, aab)], 5)
    assert [
        merges.apply(word) for word in ([b], [a, a, a], [a, a, b], [a, a, a, b])
    ] == [[b], [aa, a], [aab], [aa, ab]]


def test_codec_matches_reference_on_random_texts_and_first_two_unicode_planes(
    tokenizer_file,
):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 12))) for _ in range(3000)
    ] + ["ab" * 50_000]
    texts += [
        f"a{chr(n)}\u0323 {chr(n)}1" for n in (*range(0xD800), *range(0xE000, 0x20000))
    ]
    codec = Codec(Path(tokenizer_file).read_text(encoding="utf-8"))
    ids = [codec.encode(text) for text in texts]
    results = zip(ids, codec.decode(pa.array(ids)).to_pylist())
    assert [
        text
        for text, actual, expected in zip(
            texts, results, reference_tokenize(tokenizer_file, texts)
        )
        if actual != expected
    ] == []


def test_byte_level_round_trip_in_spark_is_lossless(frame):
    vocab_path = tokenizer_path("byte_bpe_50k.json")
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "x"), (None, "x")]
    encoded_df = encode_texts(
        frame(DOCS_SCHEMA, *rows).withColumns({"ids": lit(1), "decoded": lit(2)}),
        vocab_path,
    )
    decoded_rows = (
        decode_ids(encoded_df, vocab_path)
        .withColumn("unpacked", unpack_ids("ids"))
        .collect()
    )
    assert [(row.doc_id, row.decoded) for row in decoded_rows] == [
        (doc_id, text or "") for doc_id, text in rows
    ]
    assert all(len(row.unpacked) == row.n_tokens for row in decoded_rows)


def test_decode_skips_null_and_unknown_ids(frame):
    ids_df = frame(
        "ids binary", (None,), (np.array([2**32 - 1, 0, 60_000, 1], ID_TYPE).tobytes(),)
    )
    assert collect_sorted(
        decode_ids(ids_df, tokenizer_path("word_bpe_49k.json")), "decoded"
    ) == [("",), ('! "',)]


def test_rejects_unsupported_pre_tokenizer(frame, tokenizer_file, tmp_path):
    spec = json.loads(Path(tokenizer_file).read_text(encoding="utf-8")) | {
        "pre_tokenizer": {"type": "Whitespace"}
    }
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="Unsupported pre-tokenizer"):
        encode_texts(frame(DOCS_SCHEMA), tmp_path / "other.json")


def test_job_digests_match_reference_tokenizer(spark, sample_dir):
    docs = read_table_rows(sample_dir, "documents")
    tokenized = reference_tokenize(
        tokenizer_path("word_bpe_49k.json"), [doc["text"] for doc in docs]
    )
    assert collect_sorted(jobs.bpe_round_trip(spark, sample_dir)) == sorted(
        (
            doc["doc_id"],
            len(ids) // 4,
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for doc, (ids, text) in zip(docs, tokenized, strict=True)
    )
