"""Tests that quantised, tiled similarity search finds the same pairs as a brute-force comparison."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tenantframe.llm.embedding_dedup import Tile, find_embedding_duplicates, quantise
from tests.llm.support import reference_component_ids
from tests.support import sort_rows, collect_sorted

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def cosine_similarity_matrix(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T


@pytest.mark.parametrize("width", [1, 2, 64, 1500])
def test_similarity_estimates_stay_within_error_bounds(width):
    rng = np.random.default_rng(width)
    vectors = np.r_[
        rng.normal(size=(80, width)),
        rng.standard_cauchy((80, width)),
        np.ones((2, width)),
    ]
    tile = Tile.of(quantise(pa.array(vectors.tolist())), np.arange(len(vectors)))
    assert tile.codes.dtype == np.int8
    assert (
        np.abs(tile.estimates(tile) - cosine_similarity_matrix(vectors))
        <= tile.slacks + tile.slacks[:, None]
    ).all()


def test_edges_and_components_match_brute_force_across_blocks(frame):
    rng = np.random.default_rng(1)
    vectors = np.repeat(rng.normal(size=(40, 16)), 8, axis=0) + rng.normal(
        0, 0.35, (320, 16)
    )
    vectors = np.r_[vectors, np.repeat(vectors[:1], 150, axis=0)]
    ids = rng.permutation(len(vectors)).tolist()
    adjacency = cosine_similarity_matrix(vectors) >= 0.9
    assert (np.abs(cosine_similarity_matrix(vectors) - 0.9) < 0.002).any()

    component_ids = reference_component_ids(ids, np.argwhere(adjacency))
    expected = [
        (vec_id, degree - 1, component_id, vec_id == component_id)
        for vec_id, degree, component_id in zip(
            ids, adjacency.sum(axis=1), component_ids
        )
    ]
    result_df = find_embedding_duplicates(
        frame(VECTORS_SCHEMA, *zip(ids, vectors.tolist())).repartition(3),
        block_components=600,
    )
    assert collect_sorted(result_df) == sort_rows(expected)


def test_handles_edge_case_vectors_and_ids(frame):
    def vector_with_cosine(cosine):
        return [cosine, math.copysign(math.sqrt(1 - cosine**2), cosine - 0.9)]

    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [math.inf, 1.0],
    ]
    rows = [
        (1, [1e300, 0.0]),
        (1, [1e300, 0.0]),
        (None, [1e-300, 0.0]),
        (2, vector_with_cosine(0.9 + 1e-12)),
    ]
    rows += [
        (3, vector_with_cosine(0.9 - 1e-12)),
        (4, [1.0, 0.0, 0.0]),
        *enumerate(invalid_vectors, 10),
    ]
    conflicting_columns_df = frame(VECTORS_SCHEMA, *rows).withColumns(
        dict.fromkeys(["node", "kept", "vector", "id"], lit("x"))
    )
    assert collect_sorted(find_embedding_duplicates(conflicting_columns_df)) == [
        (None, 3, 1, False),
        (1, 3, 1, True),
        (1, 3, 1, True),
        (2, 3, 1, False),
        *((vec_id, 0, vec_id, True) for vec_id in (3, 4, *range(10, 18))),
    ]
