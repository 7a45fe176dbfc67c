"""Tests for PII patterns, the BiLSTM-CRF and redaction. All addresses, numbers, names and credentials are synthetic."""

import hashlib
import itertools
import random
import re
from dataclasses import astuple

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, size

from tenantframe.llm import jobs, pii
from tenantframe.llm.bilstm_crf import WINDOW, BiLstmCrf
from tenantframe.llm.pii_examples import generate_synthetic_examples
from tenantframe.llm.pii_patterns import BASE_KINDS, find_base_spans
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    read_table_rows,
)
from tests.support import collect_sorted

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+){3}",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def reference_spans(text):
    for kind, pattern in REFERENCE_PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = re.findall("[0-9]", match[0])
            luhn_sum = sum(
                sum(divmod(int(digit) << position % 2, 10))
                for position, digit in enumerate(reversed(digits))
            )
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 13 <= len(digits) <= 19 and luhn_sum % 10 == 0)
                or (kind == "phone" and 9 <= len(digits) <= 15)
            ):
                yield kind, *match.span()


def compute_path_scores(network, emissions):
    paths = np.array(
        list(itertools.product(range(emissions.shape[1]), repeat=len(emissions)))
    )
    transition_scores = network.transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
    return dict(
        zip(
            map(tuple, paths),
            emissions[range(len(emissions)), paths].sum(axis=1) + transition_scores,
        )
    )


@pytest.fixture
def network():
    rng = np.random.default_rng(1)
    return BiLstmCrf(
        *(
            param + rng.normal(0, 0.3, param.shape)
            for param in astuple(BiLstmCrf.initial(3, rng))
        )
    )


@pytest.fixture(scope="module")
def tagger(spark, sample_dir):
    return pii.bootstrap_tagger(spark.read.parquet(f"{sample_dir}/documents.parquet"))


def test_linear_time_matchers_agree_with_reference_regexes():
    rng = random.Random(9)
    fragments = [
        *"a.@-+ (1٣é",
        "25",
        "256",
        "0007",
        "1.2.3",
        ".4",
        "@b.c",
        "4111111111111111",
        "4111 1111-",
        "+49 30 5550",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(20_000)
    ]
    assert [
        text for text in texts if find_base_spans(text) != list(reference_spans(text))
    ] == []
    assert {span.kind for text in texts for span in find_base_spans(text)} == set(
        BASE_KINDS
    )
    assert find_base_spans("a" * 10**6 + "1" * 10**5 + ".1.1.1 " + "@" * 10**5) == []


def test_decode_returns_highest_scoring_path(network):
    emissions = np.random.default_rng(2).normal(0, 3, (5, 3, 200))
    emissions[:, 0] += np.linspace(0, 12, 200)
    best_paths = [
        max(path_scores, key=path_scores.get)
        for path_scores in (
            compute_path_scores(network, emissions[:, :, n]) for n in range(200)
        )
    ]
    assert list(map(tuple, network.decode(emissions).T)) == best_paths


def test_gradients_match_finite_differences(network):
    rng = np.random.default_rng(3)
    symbols = rng.integers(131, size=(5, 1))
    tags = rng.integers(3, size=(5, 1))

    def compute_loss(param_index, delta):
        perturbed = BiLstmCrf(
            *(
                param + delta if n == param_index else param
                for n, param in enumerate(astuple(network))
            )
        )
        path_scores = compute_path_scores(perturbed, perturbed.scores(symbols)[:, :, 0])
        return (
            np.logaddexp.reduce(list(path_scores.values()))
            - path_scores[tuple(tags[:, 0])]
        )

    for param_index, gradient in enumerate(network.gradients(symbols, tags, leak=0.0)):
        delta = rng.normal(0, 1e-7, gradient.shape)
        assert (
            compute_loss(param_index, delta) - compute_loss(param_index, -delta)
        ) / 2 == pytest.approx((gradient * delta).sum(), rel=1e-4)


def test_tagger_has_high_precision_and_recall_on_held_out_examples(tagger):
    examples = list(
        generate_synthetic_examples(
            [generate_text(n, 50) for n in range(50)], 300, seed=1
        )
    )
    true_positives = num_labelled = num_predicted = 0
    for (_, labelled_spans), (_, base_spans, model_spans) in zip(
        examples, tagger.find(pa.array([text for text, _ in examples]))
    ):
        labelled, predicted = (
            {n for span in spans for n in range(span.start, span.end)}
            for spans in (labelled_spans, base_spans + model_spans)
        )
        true_positives = true_positives + len(labelled & predicted)
        num_labelled = num_labelled + len(labelled)
        num_predicted = num_predicted + len(predicted)
    assert min(true_positives / num_labelled, true_positives / num_predicted) > 0.95


def test_detects_full_span_across_window_boundaries(tagger):
    secret = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"
    filler = generate_text(1, 200)
    texts = [f'{filler[:n]} token = "{secret}" {filler}' for n in range(2 * WINDOW)]
    detections = tagger.find(pa.array(texts))
    assert {
        tuple(text[span.start : span.end] for span in model_spans)
        for text, _, model_spans in detections
    } == {(secret,)}


def test_redaction_replaces_only_pii(frame, tagger):
    clean_texts = [
        *EDGE_CASE_TEXTS,
        generate_text(2, 40_000),
        "Version 2.0 came out on 2024-03-18 at 10:30, and cost $1,299.00 in all.",
    ]
    cases = {text: text for text in clean_texts} | {
        "😀 Write to jo.1@mail.example.com today": "😀 Write to [EMAIL] today",
        "from 10.20.30.40 with 4111 1111 1111 1111": "from [IP] with [CARD]",
        "call +1 (202) 555-0143 or (202) 555-0199 now": "call [PHONE] or [TELEPHONE] now",
        "use password=3f9a0c1be47d2a6c58 there": "use password=[SECRET] there",
        "ann@10.0.0.1": "[EMAIL]",
    }
    docs_df = frame(DOCS_SCHEMA, *enumerate(cases), *enumerate(cases)).withColumn(
        "spans", lit(1)
    )
    expected = [
        (doc_id, text, 1)
        for doc_id, text in enumerate(cases.values())
        for _ in range(2)
    ]
    assert collect_sorted(pii.redact_pii(docs_df, tagger)) == expected
    span_counts_df = (
        pii.detect_pii(docs_df, tagger).select("doc_id", size("spans")).distinct()
    )
    assert [count for _, count in collect_sorted(span_counts_df)] == [0] * len(
        clean_texts
    ) + [1, 2, 2, 1, 2]


def test_redacts_short_secrets_and_addresses(frame, tagger):
    # These passwords and addresses are synthetic test data.
    cases = {
        "use password=Xk3p9Qz2 there": "use password=[SECRET] there",
        "use password=q7Rt2m there": "use password=[SECRET] there",
        "the router at fe80::1 answers": "the router at [HOST] answers",
    }
    cases |= {
        text: text
        for text in [
            "Note: This one is on page=12 now",
            "Year: 2024 and more",
            "use std::vector here",
        ]
    }
    redacted_df = pii.redact_pii(frame(DOCS_SCHEMA, *enumerate(cases)), tagger)
    assert collect_sorted(redacted_df) == list(enumerate(cases.values()))


def test_learns_new_entity_type_from_labelled_spans(frame):
    def make_example(seed):
        prefix = f"{generate_text(seed, 6)} Dr. "
        name = generate_text(-seed, 1).strip(".") + "son"
        return f"{prefix}{name} {generate_text(seed + 0.5, 6).lower()}", [
            ("name", len(prefix), len(prefix) + len(name))
        ]

    schema = "text string, spans array<struct<kind string, start int, end int>>"
    train_df = frame(
        schema,
        *map(make_example, range(300)),
        (None, None),
        ("x", [None, (None, 0, 1)]),
    )
    holdout_df = frame(schema, *map(make_example, range(300, 320))).withColumnRenamed(
        "spans", "truth"
    )
    predictions = pii.detect_pii(
        holdout_df, pii.fit_tagger(train_df, steps=200)
    ).collect()
    assert (
        sum([span[:3] for span in row.spans] == row.truth for row in predictions) >= 18
    )


def test_job_reports_all_base_spans_and_no_spans_in_plain_prose(
    spark, sample_dir, tagger, monkeypatch
):
    monkeypatch.setattr(pii, "bootstrap_tagger", lambda docs: tagger)
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_table_rows(sample_dir, "documents")
    }
    for doc_id, *counts, digest, spans in jobs.personal_data_spans(
        spark, sample_dir
    ).collect():
        base_spans = list(reference_spans(text := texts.pop(doc_id)))
        serialised_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in base_spans
        )
        assert counts == [
            sum(span[0] == kind for span in base_spans) for kind in BASE_KINDS
        ]
        assert digest == hashlib.sha256(serialised_spans.encode()).hexdigest()
        assert spans.startswith(serialised_spans)
        assert re.search("[0-9]|AKIA", text) or not spans
    assert not texts
