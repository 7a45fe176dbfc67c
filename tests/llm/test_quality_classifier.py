"""Tests for the factorisation machine's linear-time pairwise scoring and for document quality classification."""

import itertools

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tenantframe.llm.factorisation import FactorisationMachine
from tenantframe.llm.quality_classifier import fit_quality, score_quality
from tenantframe.llm.words import SparseRows
from tests.llm.support import DOCS_SCHEMA, EDGE_CASE_TEXTS, generate_text
from tests.support import collect_sorted

LABELS_SCHEMA = "doc_id bigint, label int"


def test_linear_time_logits_match_explicit_pairwise_sum():
    rng = np.random.default_rng(0)
    model = FactorisationMachine(0.3, rng.normal(size=9), rng.normal(size=(9, 4)))
    dense = rng.normal(size=(6, 9)) * (
        rng.random((6, 9)) < np.linspace(0, 1, 6)[:, None]
    )
    rows = SparseRows((dense != 0).sum(axis=1), dense.nonzero()[1], dense[dense != 0])
    pairs = itertools.combinations(range(9), 2)
    interactions = sum(
        dense[:, i] * dense[:, j] * (model.factors[i] @ model.factors[j])
        for i, j in pairs
    )
    assert model.logits(rows) == pytest.approx(
        0.3 + dense @ model.weights + interactions
    )


def test_learns_non_linear_feature_interaction():
    rows = SparseRows(np.full(4, 2), np.array([0, 2, 0, 3, 1, 2, 1, 3]), np.ones(8))
    model = FactorisationMachine.fit(
        rows.to_arrow(), np.array([1.0, 0, 0, 1]), width=4, rank=4, epochs=1
    )
    assert (model.logits(rows) * [1, -1, -1, 1] > 2).all()


def test_uses_metadata_features_and_scores_edge_case_rows(frame):
    rows = [
        (n, generate_text(n // 2, 40), ["forum", "journal"][n % 2], float(n))
        for n in range(300)
    ]
    edge_case_rows = [
        (None, text, None, size)
        for text in [*EDGE_CASE_TEXTS, generate_text(0, 50_000)]
        for size in (None, float("nan"), -1e308)
    ]
    docs_df = frame(
        f"{DOCS_SCHEMA}, metadata string, size double", *rows, *edge_case_rows
    ).withColumn("predicted", lit("x"))
    labels_df = frame(
        LABELS_SCHEMA, *((n, n % 2) for n in range(200)), (0, 0), (1, None), (None, 1)
    )
    scored_rows = score_quality(
        docs_df, fit_quality(docs_df, labels_df, ["metadata", "size"])
    ).collect()
    assert [row.predicted for row in scored_rows[200:300]] == [0, 1] * 50
    assert [0 <= row.score <= 1 for row in scored_rows] == [True] * (
        len(rows) + len(edge_case_rows)
    )


def test_accepts_all_documents_when_labels_are_empty(frame):
    docs_df = frame(DOCS_SCHEMA, (1, "!!! ### $$$"), (2, None))
    assert collect_sorted(
        score_quality(docs_df, fit_quality(docs_df, frame(LABELS_SCHEMA))), "predicted"
    ) == [(1,), (1,)]


def test_scores_are_independent_of_doc_ids(frame):
    def compute_scores(id_offset):
        docs_df = frame(
            DOCS_SCHEMA,
            *(
                (n + id_offset, generate_text(n, 20) + " $$$" * (n % 3))
                for n in range(40)
            ),
        )
        model = fit_quality(
            docs_df,
            frame(
                LABELS_SCHEMA, *((n + id_offset, int(n % 3 == 0)) for n in range(30))
            ),
        )
        return collect_sorted(score_quality(docs_df, model), "text", "score")

    assert compute_scores(0) == compute_scores(1000)
