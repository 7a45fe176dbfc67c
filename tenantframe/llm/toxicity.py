"""Scores toxicity using weak supervision.

1. Any available labels are used to learn additional lexicons, alongside the built-in ones.
2. Lexicons and patterns vote on every document, and a label model estimates each voter's reliability from all votes.
3. A linear classifier is trained on the label model's posteriors, so it generalizes to words that no voter covers.
"""

from collections import Counter, defaultdict
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, explode, expr

from tenantframe.llm.batches import to_list_array, sliced_arrow_udf, sanitize_text
from tenantframe.llm.label_model import LabelModel
from tenantframe.llm.toxicity_voters import Voters
from tenantframe.llm.training import (
    ROW_KEY,
    Adam,
    SampleLimits,
    fetch_sampled_texts,
    collect_examples,
    build_labelled_sample,
    sigmoid,
    with_sampling_hash,
    sample_within_limits,
)
from tenantframe.llm.words import SPARSE_ROW_TYPE, SparseRows, Words
from tenantframe.sources.workspace import materialize

MAX_VOCABULARY_SIZE = 20_000

_NO_VOTERS = Voters({}, {})
_NUM_LEARNED_LEXICONS = 4
_MIN_LEXICON_PRECISION = 0.75
_FEW_TEXTS, _OWN_SHARE = 3, 0.1
_MIN_DOCUMENT_FREQUENCY = 2
_RESTARTS, _STEPS, _RATE, _L1 = 3, 200, 0.2, 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression on log-scaled counts of each vocabulary word, their total, and pattern matches."""

    voters: Voters
    label_model: LabelModel
    vocabulary: pa.Array
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> pa.Array:
        features = _extract_features(texts, self.vocabulary, self.voters)
        return pa.array(
            sigmoid(
                self.bias
                + features.reduce(features.values * self.weights[features.columns])
            )
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    voters: Voters = Voters(),
    sample_limits: SampleLimits = SampleLimits(),
    max_vocabulary_size: int = MAX_VOCABULARY_SIZE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ToxicityModel:
    """Fit a toxicity model to documents and to ``labels`` for a subset of them.

    ``labels`` has the document id and a ``label`` (1 for toxic), and may be empty. The label model is fitted on the
    votes of all documents. ``sample_limits`` caps both the labelled sample used to learn lexicons and the weakly
    labelled sample used to fit the classifier; ``max_vocabulary_size`` caps the words selected from either.
    """
    docs = docs.select(id_column, text_column).toDF("id", "text")
    labelled = build_labelled_sample(
        docs, labels.select(id_column, "label").toDF("id", "label"), sample_limits
    )
    learned_words = _select_predictive_words(labelled, max_vocabulary_size)
    learned_lexicons = {
        f"learned_{i}": learned_words[i::_NUM_LEARNED_LEXICONS]
        for i in range(_NUM_LEARNED_LEXICONS)
    }
    voters = replace(voters, lexicons={**voters.lexicons, **learned_lexicons})

    votes = sliced_arrow_udf(voters.vote, "string")(sanitize_text("text")).alias(
        "votes"
    )
    doc_votes = materialize(with_sampling_hash(docs).select(*ROW_KEY, "bytes", votes))
    label_model = _fit_label_model(doc_votes, labelled, voters)

    def posterior(votes: pa.Array) -> pa.Array:
        return pa.array(label_model.posterior(voters.parse(votes)))

    sampled = sample_within_limits(doc_votes, sample_limits).withColumn(
        "target", sliced_arrow_udf(posterior, "double")("votes")
    )
    weakly_labelled = fetch_sampled_texts(docs, sampled)
    words = {
        *_drop_low_precision_words(voters.vocabulary, weakly_labelled),
        *_select_predictive_words(weakly_labelled, max_vocabulary_size),
    }
    vocabulary = pa.array(sorted(words), pa.string())
    weights, bias = _fit_logistic_regression(
        *_build_examples(weakly_labelled, vocabulary, voters),
        len(words) + 1 + len(voters.patterns),
    )
    return ToxicityModel(voters, label_model, vocabulary, weights, bias)


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.3,
    text_column: str = "text",
) -> DataFrame:
    """Add ``score``, from 0 to 1, and ``predicted``, which is 1 if the score is at least ``threshold``.

    Weights are non-negative, so adding clean text cannot mask abuse, and an empty text has the lowest score.
    """
    scored = docs.withColumn(
        "score", sliced_arrow_udf(model.score, "double")(sanitize_text(text_column))
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _fit_label_model(
    doc_votes: DataFrame, labelled: DataFrame, voters: Voters
) -> LabelModel:
    known_labels = broadcast(
        labelled.select(*ROW_KEY, F.round("target").alias("label")).distinct()
    )
    # Collects at most three rows per combination of votes, regardless of corpus size.
    counts = (
        doc_votes.join(known_labels, list(ROW_KEY), "left")
        .groupBy("votes", "label")
        .count()
        .toArrow()
    )
    counts = counts.sort_by([("votes", "ascending"), ("label", "ascending")])
    votes = voters.parse(counts["votes"])
    return LabelModel.fit(
        votes, counts["count"].to_numpy(), counts["label"].to_numpy(), voters.says
    )


def _select_predictive_words(sample: DataFrame, max_words: int) -> list[str]:
    """Return the words that predict toxicity in a sample, most predictive first."""
    # Sum integer thousandths so that the result does not depend on row order.
    toxic_count = F.sum(F.round(col("target") * 1000).cast("bigint")) / 1000
    ranked_words = (
        sample.withColumn(
            "words", sliced_arrow_udf(_distinct_words, "array<string>")("text")
        )
        .select(explode("words").alias("word"), "target")
        .groupBy("word")
        .agg(toxic_count.alias("toxic"), (count("*") - toxic_count).alias("clean"))
        .filter(f"toxic > clean AND round(toxic) >= {_MIN_DOCUMENT_FREQUENCY}")
        .orderBy(expr("-toxic / (clean + 1)"), "word")
    )
    candidates = pa.array(
        [row.word for row in ranked_words.take(max_words)], pa.string()
    )
    return _select_independent_words(candidates, *_build_examples(sample, candidates))


def _drop_low_precision_words(words: pa.Array, sample: DataFrame) -> list[str]:
    """Drop words that occur mostly in clean texts in this corpus, e.g. those that are harmless in another language."""
    features, targets = _build_examples(sample, words)
    toxic_margin = np.bincount(
        features.columns, targets[features.rows] - 0.5, len(words)
    )
    return words.filter(toxic_margin[: len(words)] >= 0).to_pylist()


def _build_examples(
    sample: DataFrame, vocabulary: pa.Array, voters: Voters = _NO_VOTERS
) -> tuple[SparseRows, np.ndarray]:
    def featurize(texts: pa.Array) -> pa.Array:
        return _extract_features(texts, vocabulary, voters).to_arrow()

    rows, targets = collect_examples(
        sample, sliced_arrow_udf(featurize, SPARSE_ROW_TYPE)("text")
    )
    return SparseRows.from_arrow(rows), targets


def _distinct_words(texts: pa.Array) -> pa.Array:
    words = Words.of(texts)
    encoded = words.strings.dictionary_encode()
    word_counts = SparseRows.counting(
        words.rows, encoded.indices.to_numpy(), len(texts)
    )
    return to_list_array(
        word_counts.sizes, encoded.dictionary.take(word_counts.columns)
    )


def _extract_features(
    texts: pa.Array, vocabulary: pa.Array, voters: Voters
) -> SparseRows:
    rows, columns = Words.of(texts).find(vocabulary)
    extra_rows = [rows, *map(np.flatnonzero, voters.match_patterns(texts))]
    extra_columns = len(vocabulary) + np.repeat(
        np.arange(len(extra_rows)), [len(hits) for hits in extra_rows]
    )
    counts = SparseRows.counting(
        np.concatenate([rows, *extra_rows]), np.r_[columns, extra_columns], len(texts)
    )
    return replace(counts, values=np.log2(1 + counts.values))


def _select_independent_words(
    vocabulary: pa.Array, features: SparseRows, targets: np.ndarray
) -> list[str]:
    """Greedily select words that predict toxic texts beyond those covered by any single higher-ranked word.

    Without this check, every rare word in a heavily duplicated toxic text would be treated as abusive.
    """
    order = np.argsort(features.columns, kind="stable")
    postings = np.split(
        features.rows[order],
        np.searchsorted(features.columns[order], range(len(vocabulary) + 1)),
    )
    selected_by_row, lexicon = defaultdict(list), []
    for word, rows in zip(vocabulary.to_pylist(), postings[1:-1], strict=True):
        toxic_rows = rows[targets[rows] > 0.5].tolist()
        overlaps = Counter(
            selected_word
            for row in toxic_rows
            for selected_word in selected_by_row[row]
        )
        num_new = len(toxic_rows) - max(overlaps.values(), default=0)
        num_clean = len(rows) - len(toxic_rows)
        is_independent = num_new >= max(_FEW_TEXTS, num_clean) or (
            len(toxic_rows) > _FEW_TEXTS and num_new >= _OWN_SHARE * len(toxic_rows)
        )
        # A pseudocount of one clean text excludes words that occur only in toxic texts by chance.
        if is_independent and len(toxic_rows) >= _MIN_LEXICON_PRECISION * (
            len(rows) + 1
        ):
            lexicon.append(word)
            for row in toxic_rows:
                selected_by_row[row].append(word)
    return lexicon


def _fit_logistic_regression(
    features: SparseRows, targets: np.ndarray, num_features: int
) -> tuple[np.ndarray, float]:
    """Fit to soft targets, with non-negative L1-regularized weights and one clean, empty pseudo-example."""
    weights = np.zeros(num_features)
    bias = np.array([-3.0])
    rows = features.rows
    # Large early gradients dominate Adam's moments, so unneeded weights barely shrink. Restart it a few times.
    for _ in range(_RESTARTS):
        optimizer = Adam([weights, bias], _RATE, _STEPS)
        for _ in range(_STEPS):
            errors = (
                sigmoid(
                    bias + features.reduce(features.values * weights[features.columns])
                )
                - targets
            )
            gradients = np.bincount(
                features.columns, errors[rows] * features.values, num_features
            )
            optimizer.step([gradients + _L1, errors.sum() + sigmoid(bias)])
            np.maximum(weights, 0, out=weights)
    return weights, bias.item()
