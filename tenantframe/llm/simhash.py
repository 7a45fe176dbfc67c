"""SimHash near-duplicate detection, using covering locality-sensitive hashing (LSH) to avoid false negatives.

Assign each bit a non-zero vector of ``radius + 1`` binary digits. Every non-zero vector v then defines a mask: the
bits whose vector has an odd dot product with v. The vectors of any ``radius`` bits are all orthogonal to some v, so
two fingerprints within the Hamming radius agree under at least one mask (Pagh, "Locality-sensitive hashing without
false negatives", 2016).

Fingerprints are deduplicated before the search. An oversized bucket is split by applying the same scheme to its
unmasked bits. Each round halves the unmasked bits, so a few rounds bound the bucket size without losing any pair.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    bit_count,
    col,
    explode,
    lit,
    min_by,
    struct,
    xxhash64,
)

from tenantframe.functions import ColumnOrName
from tenantframe.llm.batches import sliced_arrow_udf, sanitize_text
from tenantframe.llm.components import SpanningForest, label_components
from tenantframe.operators.joins import lookup, union_all
from tenantframe.session import map_batches, create_small_dataframe
from tenantframe.sources.workspace import materialize

BUCKET_ROWS = 2048
HASH_SEED = 42

_SHINGLES_PER_BATCH = 1 << 15


def fingerprint(text: ColumnOrName, shingle_words: int = 3) -> Column:
    """Compute a 64-bit SimHash: the bits set in over half of the text's XXH64 word shingle hashes, repeats included.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than ``shingle_words``
    words forms one shingle; a text without words has fingerprint zero.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        lowercased = pc.ascii_lower(texts).cast(pa.large_binary()).to_pylist()
        return pa.array(
            np.frombuffer(
                b"".join(_simhash(text.split(), shingle_words) for text in lowercased),
                np.int64,
            )
        )

    return sliced_arrow_udf(fingerprint_batch, "bigint")(sanitize_text(text))


def find_simhash_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``radius``.

    Returns for each row only its id, ``text_hash``, ``fingerprint``, ``component`` (a representative fingerprint)
    and ``component_id`` (the component's smallest id; null if all its ids are null). Texts without words all have
    fingerprint zero and are linked like any others.
    """
    fingerprints_df = materialize(
        docs.select(
            col(id_column).alias("id"),
            xxhash64(text_column).alias("text_hash"),
            fingerprint(text_column, shingle_words).alias("node"),
        )
    )
    nodes_df = materialize(
        fingerprints_df.groupBy("node").agg(F.min("id").alias("first_id"))
    )
    edges_df = materialize(
        find_hamming_edges(nodes_df.select("node"), radius, bucket_rows)
    )
    # Materialize so that the join below has its own shuffles and Spark can split partitions skewed by a hot fingerprint.
    components_df = materialize(label_components(nodes_df, edges_df))
    return lookup(fingerprints_df, components_df, "node").select(
        col("id").alias(id_column),
        "text_hash",
        col("node").alias("fingerprint"),
        "component",
        "component_id",
    )


def drop_simhash_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate to exactly one row per component, keeping the smallest id (nulls last) and the input columns.

    Ties are broken by the smallest text hash, and arbitrarily among rows with the same id and text.
    """
    components_df = find_simhash_duplicates(
        docs, shingle_words, radius, id_column, text_column
    )
    canonical_df = materialize(
        components_df.filter(col(id_column).eqNullSafe(col("component_id")))
        .groupBy("component", "component_id", "text_hash")
        .count()
        .groupBy("component", col("component_id").alias("id"))
        .agg(
            F.min("text_hash").alias("text_hash"),
            (min_by("count", "text_hash") > 1).alias("repeated"),
        )
    )
    join_keys = ["id", "text_hash"]
    keyed_df = docs.select(col(id_column), xxhash64(text_column), struct("*")).toDF(
        *join_keys, "row"
    )
    deduplicated_df = lookup(
        keyed_df,
        canonical_df.filter("NOT repeated"),
        join_keys,
        "semi",
        null_matches=True,
    )
    if not (duplicate_keys_df := canonical_df.filter("repeated")).isEmpty():
        duplicates_df = lookup(
            keyed_df, duplicate_keys_df, join_keys, "semi", null_matches=True
        )
        deduplicated_df = deduplicated_df.union(
            duplicates_df.groupBy(*join_keys).agg(any_value("row"))
        )
    return deduplicated_df.select("row.*")


def find_hamming_edges(
    fingerprints_df: DataFrame, radius: int, bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """Return ``(a, b)`` edges between distinct ``node`` values, with the same connectivity as all pairs within ``radius``."""
    spark = fingerprints_df.sparkSession
    bucket_keys = ["mask", "bucket"]
    members_df = fingerprints_df.select(
        "node", explode(lit(np.array(covering_masks(radius)))).alias("mask")
    )
    bounded_dfs = []
    while True:
        members_df = members_df.selectExpr("node", "mask", "node & mask AS bucket")
        # Skip buckets with few unmasked bits: they have too few possible members to be worth splitting.
        bucket_sizes_df = (
            members_df.filter(64 - bit_count("mask") > 2 * (radius + 1))
            .groupBy(*bucket_keys)
            .count()
        )
        oversized_df = materialize(bucket_sizes_df.filter(col("count") > bucket_rows))
        masks = [row.mask for row in oversized_df.select("mask").distinct().collect()]
        if not masks:
            break
        bounded_dfs.append(lookup(members_df, oversized_df, bucket_keys, "anti"))
        refined_masks_df = create_small_dataframe(
            spark,
            ((m, covering_masks(radius, m)) for m in masks),
            "mask bigint, finer array<bigint>",
        )
        overflow_df = materialize(lookup(members_df, oversized_df, bucket_keys, "semi"))
        members_df = lookup(overflow_df, refined_masks_df, "mask", "inner").selectExpr(
            "node", "explode(finer) AS mask"
        )

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for nodes, bucket_ids in _iter_complete_buckets(batches):
            roots = nodes[_link_within_buckets(nodes, bucket_ids, radius)]
            yield pa.record_batch({"a": nodes, "b": roots}).filter(nodes != roots)

    sorted_df = (
        union_all([*bounded_dfs, members_df])
        .repartition(*bucket_keys)
        .sortWithinPartitions(*bucket_keys, "node")
    )
    return map_batches(sorted_df, generate_edges, "a bigint, b bigint")


def covering_masks(radius: int, base_mask: int = 0) -> list[int]:
    """Return signed 64-bit masks extending ``base_mask``, such that any ``radius`` other bits are unset in at least one."""
    # Unit vectors come first, so that every mask gains a bit even when few are free.
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    free_bits = [bit for bit in range(64) if not base_mask >> bit & 1]
    assignments = list(zip(free_bits, itertools.cycle(vectors)))
    masks = (
        base_mask
        | sum(
            1 << bit
            for bit, bit_vector in assignments
            if (bit_vector & v).bit_count() % 2
        )
        for v in vectors
    )
    return [(mask + 2**63) % 2**64 - 2**63 for mask in masks]


def _simhash(words: list[bytes], shingle_words: int) -> bytes:
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, itertools.repeat(HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _iter_complete_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rebatch sorted ``(node, mask, bucket)`` rows on bucket boundaries, yielding ``(nodes, bucket_ids)`` arrays."""
    pending = np.empty((3, 0), np.int64)
    for batch in batches:
        rows = np.hstack([pending, [column.to_numpy() for column in batch.columns]])
        bucket_ids = np.r_[0, (rows[1:, 1:] != rows[1:, :-1]).any(axis=0).cumsum()]
        last_bucket_start = np.searchsorted(bucket_ids, bucket_ids[-1])
        yield rows[0, :last_bucket_start], bucket_ids[:last_bucket_start]
        pending = rows[:, last_bucket_start:]
    yield pending[0], np.zeros(pending.shape[1], np.int64)


def _link_within_buckets(
    nodes: np.ndarray, bucket_ids: np.ndarray, radius: int
) -> np.ndarray:
    """Link pairs within ``radius`` in each bucket, vectorised across buckets, and return each node's root index."""
    forest = SpanningForest(len(nodes))
    bits = nodes.view(np.uint64)
    indices = np.arange(len(nodes))
    bucket_ends = np.searchsorted(bucket_ids, bucket_ids, side="right")
    for offset in itertools.count(1):
        indices = indices[indices + offset < bucket_ends[indices]]
        if not len(indices):
            return forest.roots()
        matches = indices[
            np.bitwise_count(bits[indices] ^ bits[indices + offset]) <= radius
        ]
        forest.join(matches, matches + offset)
