"""SimHash fingerprints match a reference implementation, and covering masks miss no near-duplicate pair."""

import itertools
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import lit

from tenantframe.llm import jobs
from tenantframe.llm.simhash import (
    covering_masks,
    drop_simhash_duplicates,
    fingerprint,
    find_hamming_edges,
)
from tenantframe.session import create_small_dataframe
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    reference_component_ids,
    read_table_rows,
)
from tests.support import collect_sorted


def reference_simhash(text):
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def find_near_duplicate_pairs(fingerprints):
    bits = np.array([value % 2**64 for value in fingerprints], np.uint64)
    return np.argwhere(np.bitwise_count(bits ^ bits[:, None]) <= 3)


def test_fingerprints_match_reference_for_edge_case_and_long_texts(frame):
    texts = [*EDGE_CASE_TEXTS, "a b c d", "Same " * 70_000, generate_text(1, 40_000)]
    actual = collect_sorted(
        frame(DOCS_SCHEMA, *enumerate(texts)).select("doc_id", fingerprint("text"))
    )
    assert [value % 2**64 for _, value in actual] == [
        reference_simhash(text) for text in texts
    ]


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_all_bit_flips_within_radius_at_every_depth(radius):
    parent_mask = 0
    while len(
        free_bits := [bit for bit in range(64) if not parent_mask >> bit & 1]
    ) > 2 * (radius + 1):
        masks = covering_masks(radius, parent_mask)
        assert all(mask & parent_mask == parent_mask != mask for mask in masks)
        for flipped_bits in itertools.combinations(free_bits, radius):
            assert any(
                mask & sum(1 << bit for bit in flipped_bits) == 0 for mask in masks
            )
        parent_mask = min(masks, key=lambda mask: (mask % 2**64).bit_count())


def test_splitting_oversized_buckets_preserves_connected_components(strained):
    rng = random.Random(2)
    centres = [rng.getrandbits(64) for _ in range(2)]
    neighbours = (
        c ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        for c in centres
        for _ in range(90)
    )
    fingerprints = sorted({value - 2**63 for value in neighbours})
    edges = find_hamming_edges(
        create_small_dataframe(strained, zip(fingerprints), "node bigint"),
        3,
        bucket_rows=16,
    ).collect()
    index_pairs = [(fingerprints.index(a), fingerprints.index(b)) for a, b in edges]
    assert reference_component_ids(
        fingerprints, index_pairs
    ) == reference_component_ids(fingerprints, find_near_duplicate_pairs(fingerprints))


def test_job_matches_brute_force(spark, sample_dir):
    docs = read_table_rows(sample_dir, "documents")
    ids = [doc["doc_id"] for doc in docs]
    fingerprints = [reference_simhash(doc["text"]) for doc in docs]
    expected = zip(
        ids,
        (f"{value:016x}" for value in fingerprints),
        reference_component_ids(ids, find_near_duplicate_pairs(fingerprints)),
    )
    assert collect_sorted(jobs.simhash_near_duplicates(spark, sample_dir)) == sorted(
        expected
    )


def test_keeps_exactly_one_row_per_duplicate_group(frame):
    text_a, text_b, text_c, text_d = (generate_text(n, 600) for n in range(4))
    rows = [
        (5, text_a),
        (5, text_a),
        (6, f"{text_a} more"),
        (None, text_a),
        (5, text_b),
        (None, text_c),
        (None, text_c),
        (9, text_d),
    ]
    docs_df = frame(DOCS_SCHEMA, *rows, (8, None), (7, " ")).withColumns(
        dict.fromkeys(["id", "row", "text_hash"], lit(1))
    )
    deduplicated_df = drop_simhash_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted(deduplicated_df, "doc_id", "text") == [
        (None, text_c),
        *sorted([(5, text_a), (5, text_b)]),
        (7, " "),
        (9, text_d),
    ]
