"""Tests that the histogram-based plan matches best-fit decreasing and that packing preserves every token."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tenantframe.llm import jobs
from tenantframe.llm.best_fit import plan_best_fit
from tenantframe.llm.packing import assemble_sequences, tokenise_and_split, pack_pieces
from tenantframe.llm.vocabulary import ID_TYPE, tokenizer_path
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    read_table_rows,
)
from tests.support import sort_rows, collect_sorted


def reference_bin_loads(lengths, capacity):
    loads = []
    for length in sorted(lengths, reverse=True):
        if candidate_loads := [load for load in loads if load + length <= capacity]:
            loads[loads.index(max(candidate_loads))] += length
        else:
            loads.append(length)
    return sorted(loads)


def get_contiguous_bin_loads(placements):
    loads = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == loads[sequence_id]
        loads[sequence_id] += length
    return sorted(loads.values())


def reference_chunks(vocab_path, docs, capacity):
    tokenizer = Tokenizer.from_file(vocab_path)
    for doc_id, text in docs:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], ID_TYPE
        )
        starts = [0, *range(len(ids) % capacity or capacity, len(ids), capacity)]
        for chunk_index, (start, chunk) in enumerate(
            zip(starts, np.split(ids, starts[1:]))
        ):
            yield doc_id, chunk_index, start, len(chunk), chunk.tobytes()


@pytest.mark.parametrize("capacity", [1, 7, 64, 100])
def test_plan_matches_reference_best_fit_decreasing(capacity):
    rng = random.Random(capacity)
    for _ in range(50):
        lengths = rng.choices(
            [rng.randint(1, capacity) for _ in range(rng.randint(1, 20))],
            k=rng.randint(0, 200),
        )
        placements = [
            (
                run.first_bin + n // run.per_bin,
                run.used + n % run.per_bin * run.length,
                run.length,
            )
            for run in plan_best_fit(Counter(lengths), capacity)
            for n in range(run.last_item - run.first_item + 1)
        ]
        assert get_contiguous_bin_loads(placements) == reference_bin_loads(
            lengths, capacity
        )


def test_plan_stays_small_for_trillions_of_chunks():
    assert (
        len(
            plan_best_fit(
                {length: 10**12 // (length + 50) for length in range(1, 2049)}, 2048
            )
        )
        < 20_000
    )


@pytest.mark.parametrize("file_name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_packing_preserves_all_tokens_of_edge_case_documents(frame, file_name):
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                " a" * 15,
                " a" * 16,
                " a" * 31,
                "x<|endoftext|>y",
                generate_text(1, 99),
            ]
        ),
        (None, "b"),
    ] * 2
    docs_df = frame(DOCS_SCHEMA, *rows).withColumns(
        dict.fromkeys(["id", "length", "offset"], lit("x"))
    )
    packed_df = pack_pieces(
        tokenise_and_split(docs_df, tokenizer_path(file_name), 16).withColumn(
            "item", lit("x")
        ),
        16,
    )
    chunks = packed_df.collect()
    assert sort_rows(row[:5] for row in chunks) == sort_rows(
        reference_chunks(tokenizer_path(file_name), rows, 16)
    )
    sequences = dict(
        collect_sorted(assemble_sequences(packed_df), "sequence_id", "ids")
    )
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in chunks
    )
    assert sorted(len(ids) // 4 for ids in sequences.values()) == reference_bin_loads(
        (row.length for row in chunks), 16
    )


def test_chunking_preserves_all_tokens_when_fast_encoder_overflows(frame):
    chunks_df = tokenise_and_split(
        frame(DOCS_SCHEMA, (1, " " * 1_200_000 + "x")),
        tokenizer_path("byte_bpe_50k.json"),
    )
    assert chunks_df.agg(F.sum("length")).first()[0] == 1_200_001


@pytest.mark.parametrize("length", [None, 0, 17])
def test_rejects_invalid_chunk_length(frame, length):
    with pytest.raises(ValueError, match="between 1 and 16"):
        pack_pieces(frame("length bigint", (length,)), 16, order=[])


def test_job_matches_global_best_fit_packing(spark, sample_dir):
    docs = [
        (doc["doc_id"], doc["text"]) for doc in read_table_rows(sample_dir, "documents")
    ]
    expected_chunks = reference_chunks(tokenizer_path("byte_bpe_50k.json"), docs, 2048)
    actual = collect_sorted(jobs.packed_sequences(spark, sample_dir))
    assert [row[:5] for row in actual] == sorted(
        (*metadata, zlib.crc32(ids)) for *metadata, ids in expected_chunks
    )
    assert get_contiguous_bin_loads(
        (*row[5:], row[3]) for row in actual
    ) == reference_bin_loads((row[3] for row in actual), 2048)
