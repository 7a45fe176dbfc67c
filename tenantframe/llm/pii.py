"""Detects and redacts PII, using validated regexes for fixed formats and a sequence tagger run on all text."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr

from tenantframe.llm.batches import sliced_arrow_udf, sanitize_text
from tenantframe.llm.bilstm_crf import MARGIN, BiLstmCrf, encode_symbols
from tenantframe.llm.pii_examples import generate_synthetic_examples
from tenantframe.llm.pii_patterns import Span, find_base_spans
from tenantframe.llm.training import (
    SampleLimits,
    with_sampling_hash,
    sample_within_limits,
)

TRAINING_STEPS = 900

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "base": pa.bool_(),
        }
    )
)
_EXAMPLES_PER_STEP = 6


@dataclass(frozen=True)
class Tagger:
    """A trained BiLSTM-CRF, the PII kinds for its tags (numbered from 1), and the minimum span length to report."""

    network: BiLstmCrf
    kinds: Sequence[str]
    shortest: int

    @classmethod
    def train(
        cls,
        examples: Iterable[tuple[str, Sequence[Span]]],
        steps: int,
        min_span_length: int,
    ) -> "Tagger":
        examples = list(examples)
        kinds = sorted({span.kind for _, spans in examples for span in spans}) or [
            "none"
        ]
        padding = np.zeros(MARGIN, np.uint8)
        symbols, tags = [padding], [padding]
        for text, spans in examples:
            char_tags = np.zeros(len(text), np.uint8)
            for span in spans:
                char_tags[span.start : span.end] = 1 + kinds.index(span.kind)
            symbols += [encode_symbols(text), padding]
            tags += [char_tags, padding]
        return cls(
            BiLstmCrf.fit(
                np.concatenate(symbols), np.concatenate(tags), 1 + len(kinds), steps
            ),
            kinds,
            min_span_length,
        )

    def find(self, texts: pa.Array) -> list[tuple[str, list[Span], list[Span]]]:
        """Return each text with its base (regex) spans and the additional spans predicted by the model."""
        strings = texts.to_pylist()
        has_digit_or_at = pc.match_substring_regex(texts, "[0-9@]").to_pylist()
        base_spans = [
            find_base_spans(text) if may_match else []
            for text, may_match in zip(strings, has_digit_or_at, strict=True)
        ]
        tags = self.network.tag([encode_symbols(text) for text in strings])
        return list(
            zip(
                strings,
                base_spans,
                map(self._added_spans, tags, base_spans),
                strict=True,
            )
        )

    def _added_spans(self, tags: np.ndarray, base: Sequence[Span]) -> list[Span]:
        """Merge consecutive tagged characters into spans across windows, each labelled with its most frequent kind.

        A span is kept only if at least ``shortest`` of its characters fall outside the base spans.
        """
        if not tags.any():
            return []
        uncovered = np.ones(len(tags), bool)
        for span in base:
            uncovered[span.start : span.end] = False
        runs = (
            np.flatnonzero(np.diff(tags > 0, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        return sorted(
            Span(self.kinds[np.bincount(tags[start:end]).argmax() - 1], start, end)
            for start, end in runs
            if uncovered[start:end].sum() >= self.shortest
        )


def fit_tagger(
    labelled_df: DataFrame,
    sample_limits: SampleLimits = SampleLimits(),
    steps: int = TRAINING_STEPS,
    min_span_length: int = 3,
) -> Tagger:
    """Train a tagger on a sample of rows with ``text`` and ``spans`` (structs of ``kind``, ``start`` and ``end``).

    Null spans and spans with a null field are skipped. The tagger ignores spans under ``min_span_length`` characters.
    """
    valid_spans = expr(
        "filter(spans, span -> span.kind IS NOT NULL AND span.start >= 0 AND span.end > span.start)"
    )
    hashed_df = with_sampling_hash(
        labelled_df.select(
            sanitize_text("text").alias("text"), valid_spans.alias("spans")
        )
    )
    examples = sorted(
        (row.text, row.spans or [])
        for row in sample_within_limits(hashed_df, sample_limits).collect()
    )
    return Tagger.train(examples, steps, min_span_length)


def bootstrap_tagger(
    docs: DataFrame,
    sample_limits: SampleLimits = SampleLimits(rows=2_000, bytes=2 << 20),
    steps: int = TRAINING_STEPS,
    min_span_length: int = 3,
    text_column: str = "text",
) -> Tagger:
    """Train a tagger without labelled data by injecting synthetic PII into a sample of the corpus.

    It learns passwords and access keys (``secret``), ``iban``, and formats that the base patterns miss: obfuscated
    e-mail addresses (``mailbox``), IPv6 (``host``), mistyped card numbers (``account``) and national phone numbers
    (``telephone``). It does not learn names, and ignores spans under ``min_span_length`` characters.
    """
    hashed_df = with_sampling_hash(docs.select(col(text_column).alias("text")))
    texts = sorted(
        {
            text
            for (text,) in sample_within_limits(hashed_df, sample_limits)
            .select(sanitize_text("text"))
            .collect()
        }
    )
    return Tagger.train(
        generate_synthetic_examples(texts, _EXAMPLES_PER_STEP * steps),
        steps,
        min_span_length,
    )


def detect_pii(docs: DataFrame, tagger: Tagger, text_column: str = "text") -> DataFrame:
    """Add a ``spans`` column: structs of ``kind``, ``start``, ``end`` (code points, end exclusive) and ``base``.

    Regex spans come first and have ``base`` set to true. Model spans follow, sorted by kind and start, and never
    replace regex spans. A text without PII gets an empty list.
    """

    def detect_batch(texts: pa.Array) -> pa.Array:
        results = tagger.find(texts)
        return pa.array(
            [
                [(*s, True) for s in base] + [(*s, False) for s in predicted]
                for _, base, predicted in results
            ],
            _SPANS_TYPE,
        )

    detect_udf = sliced_arrow_udf(
        detect_batch,
        "array<struct<kind string, start bigint, end bigint, base boolean>>",
    )
    return docs.withColumn("spans", detect_udf(sanitize_text(text_column)))


def redact_pii(docs: DataFrame, tagger: Tagger, text_column: str = "text") -> DataFrame:
    """Replace each PII span with a placeholder for its kind, such as ``[EMAIL]``. Overlapping spans are merged.

    Null texts and texts without PII are left unchanged.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        redacted = [
            _redact_spans(text, base + predicted) if base or predicted else None
            for text, base, predicted in tagger.find(texts)
        ]
        return pa.array(redacted, pa.string())

    return docs.withColumn(
        text_column,
        coalesce(
            sliced_arrow_udf(redact_batch, "string")(sanitize_text(text_column)),
            text_column,
        ),
    )


def _redact_spans(text: str, spans: Sequence[Span]) -> str:
    parts, offset = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= offset:
            parts += [text[offset : span.start], f"[{span.kind.upper()}]"]
        offset = max(offset, span.end)
    return "".join([*parts, text[offset:]])
