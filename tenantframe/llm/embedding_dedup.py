"""Exact near-duplicate detection for embeddings, using tiled int8 matrix products with proven error bounds.

A unit vector u is stored as ``scale * code + e`` with an int8 code. By the Cauchy-Schwarz inequality, the dot
product of two quantised vectors differs from their cosine similarity by at most ``|e_u| + |e_v| + |e_u| |e_v|``,
which is no more than the sum of their error bounds (``slack``), ``|e| + |e|² / 2``. Only pairs within that sum
of the threshold are recomputed in double precision, so the matches equal those of a brute-force comparison.

Identical vectors are deduplicated first. The distinct vectors are hash-partitioned into blocks of bounded size,
and each block pair is one group in a shuffle that carries only the codes. A second shuffle sends full vectors
only to the groups in which they have a borderline pair. Each group returns at most one row per vector, never one
per match. The number of dot products is still quadratic in the number of distinct vectors.
"""

import itertools
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    exists,
    explode,
    expr,
    forall,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
)

import tenantframe
from tenantframe.llm.components import SpanningForest, label_components
from tenantframe.operators.joins import lookup
from tenantframe.sources.workspace import materialize

BLOCK_COMPONENTS = 1 << 23
TILE_ROWS = 1024

_MAX_QUANTISED_VALUE = 127
# Allows for rounding scales and bounds to single precision, where errors stay below 1e-6.
_ROUNDING_TOLERANCE = 1e-5
_GROUPS_PER_CORE = 2
_QUANTISED_SCHEMA = "codes binary, scale float, slack float"
_BLOCK_PAIR_KEY = ("width", "low", "high")


def find_embedding_duplicates(
    vectors: DataFrame,
    threshold: float = 0.9,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Match vectors with cosine similarity of at least ``threshold`` and flag the smallest id in each cluster.

    Returns one row per input row, containing only its id, ``n_links`` (number of other rows it matches directly),
    ``component_id`` (smallest id in its connected component) and ``kept`` (whether its id is ``component_id``).
    Vectors that are null, empty or zero, or contain a null or non-finite element, match nothing. Vectors of
    different dimensions never match. Duplicate rows match each other and get the same result. A row with a null
    id still connects other rows but is never kept.

    ``block_components`` is the approximate number of vector elements per block; each task holds two blocks.
    """
    if not -1 <= threshold <= 1:
        raise ValueError(f"A cosine lies between -1 and 1, unlike {threshold}")
    input_df = vectors.select(
        col(id_column).alias("id"), col(vector_column).alias("vector")
    )
    is_valid = forall("vector", lambda x: F.abs(x) < math.inf) & exists(
        "vector", lambda x: x != 0
    )
    cloudpickle.register_pickle_by_value(tenantframe)
    distinct_df = materialize(
        input_df.filter(is_valid)
        .groupBy("vector")
        .agg(count("*").alias("copies"), F.min("id").alias("first_id"))
        .withColumns(
            {
                "node": monotonically_increasing_id(),
                "coded": arrow_udf(quantise, _QUANTISED_SCHEMA)("vector"),
            }
        )
    )
    matches_df = _compare_blocks(distinct_df, threshold, block_components)
    match_counts_df = matches_df.groupBy("node").agg(F.sum("links").alias("links"))
    edges_df = matches_df.filter("node != root").selectExpr("node AS a", "root AS b")
    components_df = lookup(
        label_components(distinct_df, edges_df), match_counts_df, "node"
    )
    component_id = coalesce("component_id", "id")
    return lookup(input_df, components_df, "vector").select(
        col("id").alias(id_column),
        expr("coalesce(copies - 1, 0) + coalesce(links, 0)").alias("n_links"),
        component_id.alias("component_id"),
        coalesce(col("id") == component_id, lit(False)).alias("kept"),
    )


def quantise(vectors: pa.Array) -> pa.Array:
    """Quantise finite, non-zero vectors of any dimension to int8 ``codes``, ``scale`` and ``slack`` (error bound)."""
    values = vectors.flatten().to_numpy().astype(np.float64)
    sizes = vectors.value_lengths().to_numpy()
    starts = np.cumsum(sizes) - sizes
    scaled = (
        values
        / np.repeat(np.maximum.reduceat(np.abs(values), starts), sizes)
        * _MAX_QUANTISED_VALUE
    )
    codes = np.rint(scaled).astype(np.int8)
    scales = np.add.reduceat(scaled**2, starts) ** -0.5
    errors = scales * np.add.reduceat((scaled - codes) ** 2, starts) ** 0.5
    error_bounds = errors + errors**2 / 2 + _ROUNDING_TOLERANCE
    arrays = [
        pa.array(map(bytes, np.split(codes, starts[1:]))),
        scales.astype(np.float32),
        error_bounds.astype(np.float32),
    ]
    return pa.StructArray.from_arrays(arrays, ["codes", "scale", "slack"])


@dataclass(frozen=True)
class Tile:
    """A batch of quantised vectors and their row indices within a group."""

    rows: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    slacks: np.ndarray

    @classmethod
    def of(cls, quantised: pa.StructArray, rows: np.ndarray) -> "Tile":
        codes, scales, error_bounds = quantised.take(rows).flatten()
        matrix = np.frombuffer(b"".join(codes.to_pylist()), np.int8).reshape(
            len(rows), -1
        )
        return cls(rows, matrix, scales.to_numpy(), error_bounds.to_numpy())

    def estimates(self, other: "Tile") -> np.ndarray:
        """Estimate pairwise cosine similarities, each to within the sum of the two vectors' error bounds."""
        # BLAS has no integer matrix multiply, but floats represent these sums exactly if they fit in the mantissa.
        dtype = (
            np.float32
            if self.codes.shape[1] * _MAX_QUANTISED_VALUE**2 < 2**24
            else np.float64
        )
        products = self.codes.astype(dtype) @ other.codes.astype(dtype).T
        products *= self.scales[:, None]
        products *= other.scales
        return products

    def screen(self, other: "Tile", threshold: float) -> tuple[np.ndarray, np.ndarray]:
        """Return the definite matches and the borderline pairs, each as a ``(2, n)`` array of row indices."""
        estimates = self.estimates(other)
        is_candidate = estimates + other.slacks >= (threshold - self.slacks)[:, None]
        left, right = np.divmod(
            np.flatnonzero(np.triu(is_candidate, 1) if other is self else is_candidate),
            len(other.rows),
        )
        is_definite = (
            estimates[left, right] - self.slacks[left] - other.slacks[right]
            >= threshold
        )
        pairs = np.stack([self.rows[left], other.rows[right]])
        return pairs[:, is_definite], pairs[:, ~is_definite]


def _compare_blocks(
    distinct_df: DataFrame, threshold: float, block_components: int
) -> DataFrame:
    """Compare all block pairs, returning each ``node``'s match count (``links``) and component ``root`` per pair."""
    total_elements = distinct_df.agg(F.sum(octet_length("coded.codes"))).first()[0] or 0
    min_blocks = math.isqrt(
        2 * _GROUPS_PER_CORE * distinct_df.sparkSession.sparkContext.defaultParallelism
    )
    num_blocks = max(math.ceil(total_elements / block_components), min_blocks)
    blocks_df = distinct_df.drop("first_id").withColumn(
        "block", pmod(F.hash("node"), lit(num_blocks))
    )

    def compare_block_pair(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        matches = _compare_group(group, key[1].as_py(), key[2].as_py(), threshold)
        result = pa.table(matches | {name: group[name] for name in _BLOCK_PAIR_KEY})
        return result.filter(matches["in_doubt"] | (matches["links"] > 0))

    def run_comparison(df: DataFrame) -> DataFrame:
        schema = "node bigint, links bigint, root bigint, in_doubt boolean, width int, low int, high int"
        return materialize(
            df.groupBy(*_BLOCK_PAIR_KEY).applyInArrow(compare_block_pair, schema)
        )

    replicated_df = blocks_df.drop("vector").withColumn(
        "other", explode(sequence(lit(0), lit(num_blocks - 1)))
    )
    key_exprs = (
        "octet_length(coded.codes) AS width",
        "least(block, other) AS low",
        "greatest(block, other) AS high",
    )
    first_pass_df = run_comparison(replicated_df.selectExpr("*", *key_exprs))
    borderline_df = first_pass_df.filter("in_doubt").select("node", *_BLOCK_PAIR_KEY)
    return (
        first_pass_df
        if borderline_df.isEmpty()
        else first_pass_df.union(
            run_comparison(lookup(borderline_df, blocks_df, "node", "inner"))
        )
    )


def _compare_group(
    group: pa.Table, low_block: int, high_block: int, threshold: float
) -> dict[str, np.ndarray]:
    """Count a block pair's definite matches or, if full vectors are present, its verified borderline matches."""
    block_ids, nodes, copies = (
        group[name].to_numpy() for name in ("block", "node", "copies")
    )
    quantised = group["coded"].combine_chunks()
    vectors = None
    if "vector" in group.column_names:
        vectors = (
            group["vector"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(nodes), -1)
        )

    def build_tiles(block_id: int) -> list[Tile]:
        # Sort by node so that both passes round a pair's bounds identically.
        rows = (sort_order := np.argsort(nodes))[block_ids[sort_order] == block_id]
        return [
            Tile.of(quantised, rows[start : start + TILE_ROWS])
            for start in range(0, len(rows), TILE_ROWS)
        ]

    match_counts = np.zeros(len(nodes), np.int64)
    is_borderline = np.zeros(len(nodes), bool)
    forest = SpanningForest(len(nodes))
    intra_block_pairs = itertools.combinations_with_replacement(
        low_tiles := build_tiles(low_block), 2
    )
    for left_tile, right_tile in (
        intra_block_pairs
        if low_block == high_block
        else itertools.product(low_tiles, build_tiles(high_block))
    ):
        definite, borderline = left_tile.screen(right_tile, threshold)
        left, right = (
            definite
            if vectors is None
            else borderline[:, _cosine_similarities(vectors, borderline) >= threshold]
        )
        is_borderline[borderline] = True
        np.add.at(match_counts, left, copies[right])
        np.add.at(match_counts, right, copies[left])
        forest.join(left, right)
    return {
        "node": nodes,
        "links": match_counts,
        "root": nodes[forest.roots()],
        "in_doubt": is_borderline,
    }


def _cosine_similarities(vectors: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    similarities = np.empty(pairs.shape[1])
    for start in range(0, len(similarities), TILE_ROWS):
        pair_vectors = vectors[pairs[:, start : start + TILE_ROWS]].astype(np.float64)
        # Scaling by a power of two preserves cosine similarity and prevents overflow or underflow when squaring.
        pair_vectors = np.ldexp(
            pair_vectors, -np.frexp(np.abs(pair_vectors).max(axis=2, keepdims=True))[1]
        )
        similarities[start : start + TILE_ROWS] = np.vecdot(
            *pair_vectors
        ) / np.linalg.norm(pair_vectors, axis=2).prod(axis=0)
    return similarities
