"""The label model weights voters without ground truth and supervises the classifier. All abusive text is synthetic."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tenantframe.llm.label_model import LabelModel
from tenantframe.llm.toxicity import fit_toxicity, score_toxicity
from tenantframe.llm.toxicity_voters import Voters
from tenantframe.llm.training import (
    SampleLimits,
    with_sampling_hash,
    sample_within_limits,
)
from tenantframe.llm.words import Words
from tests.llm.support import DOCS_SCHEMA, EDGE_CASE_TEXTS, generate_text
from tests.support import collect_sorted

LABELS_SCHEMA = "doc_id bigint, label int"


def test_tokenizes_sliced_arrow_array():
    words = Words.of(pa.array(["skipped", "Über—ALL, it's 2!", "", "...", "é"])[1:])
    assert words.strings.to_pylist() == ["über", "all", "it", "s", "2", "é"]
    assert (words.rows.tolist(), words.counts.tolist()) == (
        [0, 0, 0, 0, 0, 3],
        [5, 0, 0, 1],
    )


def test_each_voter_fires_on_its_own_pattern():
    voters = Voters()
    votes = voters.parse(
        voters.vote(pa.array(["You IDIOT, shut up.", "Thanks for the trashcan", ""]))
    )
    assert [set(np.compress(row, voters.names)) for row in votes] == [
        {"stupidity", "dismissal", "dense_abuse"},
        {"no_abuse", "courtesy"},
        {"no_abuse"},
    ]


def test_label_model_estimates_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    true_labels = rng.random(20_000) < 0.3
    fire_rates = np.where(
        true_labels[:, None],
        [0.8, 0.7, 0.6, 0.7, 0.75, 0.4, 0.1],
        [0.02, 0.05, 0.1, 0.03, 0.04, 0.25, 0.7],
    )
    votes = (rng.random(fire_rates.shape) < fire_rates).astype(int)[
        :, [0, 1, 2, 3, 4, 5, 5, 5, 6]
    ]
    voter_labels = np.array([1] * 8 + [0])
    vote_patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(
        vote_patterns, counts, np.full(len(counts), np.nan), voter_labels
    )

    accuracies = [
        (true_labels[fired == 1] == label).mean()
        for fired, label in zip(votes.T, voter_labels)
    ]
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert model.correlations[5, 6] > 0.99
    assert abs(model.correlations[0, 1]) < 0.05
    assert ((model.posterior(votes) > 0.5) == true_labels).mean() > 0.97


def test_sample_respects_row_and_byte_limits_regardless_of_partitioning(spark):
    def sample_ids(num_partitions, limits):
        docs_df = spark.range(0, 3000, 1, num_partitions).selectExpr(
            "id", "lpad(if(id % 3 = 0, 0, id), 10) AS text"
        )
        return collect_sorted(
            sample_within_limits(with_sampling_hash(docs_df), limits), "id"
        )

    assert 180 < len(sample_ids(1, SampleLimits(rows=200))) <= 200
    assert 40 < len(sample_ids(1, SampleLimits(bytes=500))) <= 50
    assert sample_ids(1, SampleLimits(rows=200)) == sample_ids(
        7, SampleLimits(rows=200)
    )


def test_words_learned_from_labels_generalize_to_unseen_documents(frame):
    slurs = ["grobnak", "zilchwit", "snorfle", "quagmuck", "blargh"]
    rows = [
        (
            n,
            generate_text(n, 40)
            + f" {slurs[n % 5]} {slurs[n // 7 % 5]}" * (n % 7 == 0),
        )
        for n in range(420)
    ]
    labels_df = frame(
        LABELS_SCHEMA,
        *((n, int(n % 7 == 0)) for n in range(210)),
        (0, 1),
        (1, None),
        (None, 1),
        (999, 1),
    )
    model = fit_toxicity(
        frame(DOCS_SCHEMA, *rows, *((None, text) for text in EDGE_CASE_TEXTS)),
        labels_df,
    )

    unseen_texts = [
        *EDGE_CASE_TEXTS,
        generate_text("long", 30_000),
        generate_text("long", 30_000) + " Snorfle! GROBNAK.",
        "blargh zilchwit",
    ]
    docs_df = frame(
        DOCS_SCHEMA, *rows[210:], *enumerate(unseen_texts, 1000)
    ).withColumns({"score": lit("x"), "votes": lit(1)})
    predicted = [
        label
        for _, label in collect_sorted(
            score_toxicity(docs_df, model), "doc_id", "predicted"
        )
    ]
    assert predicted == [n % 7 == 0 for n in range(210, 420)] + [0] * (
        len(unseen_texts) - 2
    ) + [1, 1]


def test_classifier_learns_word_unknown_to_voters_without_labels(frame):
    insults = [
        "idiot loser",
        "stupid scum",
        "pathetic trash",
        "worthless moron",
        "vile clown",
    ]
    rows = [
        (n, generate_text(n, 30) + f" {insults[n % 5]} grobnak" * (n % 6 == 0))
        for n in range(300)
    ]
    model = fit_toxicity(frame(DOCS_SCHEMA, *rows), frame(LABELS_SCHEMA))
    scored_df = score_toxicity(
        frame(DOCS_SCHEMA, (1, "grobnak grobnak"), (2, generate_text("new", 30))), model
    )
    assert collect_sorted(scored_df, "doc_id", "predicted") == [(1, 1), (2, 0)]


def test_benign_words_in_heavily_duplicated_toxic_text_are_not_flagged(frame):
    duplicated_text = f"{generate_text('copied', 200)} zanzibar quokka"
    rows = [
        (n, generate_text(n, 40) + " grobnak grobnak" * (n % 8 == 0))
        for n in range(160)
    ]
    rows += [(n, f"{duplicated_text} {n} grobnak") for n in range(200, 280)]
    model = fit_toxicity(
        frame(DOCS_SCHEMA, *rows),
        frame(LABELS_SCHEMA, *((n, int("grobnak" in text)) for n, text in rows)),
    )
    scored_df = score_toxicity(
        frame(DOCS_SCHEMA, (1, duplicated_text), (2, f"{duplicated_text} grobnak")),
        model,
    )
    assert collect_sorted(scored_df, "doc_id", "predicted") == [(1, 0), (2, 1)]
