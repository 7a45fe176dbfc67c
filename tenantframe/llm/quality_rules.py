"""Removes boilerplate lines repeated within a host, and rejects short, repetitive or mostly boilerplate documents.

Everything here runs in the JVM. Only line hashes are counted, so the text is shuffled only if it is selected.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    count_distinct,
    expr,
    least,
    length,
    lit,
    lower,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    transform,
    xxhash64,
)

from tenantframe.llm.text_statistics import STATISTICS, let, text_statistics
from tenantframe.operators.joins import lookup
from tenantframe.sources.workspace import materialize

_DOCUMENT_KEY = ["id", "digest"]


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for removing boilerplate lines and rejecting documents."""

    line_documents: int = 10
    """A line is removed if its document count in a host exceeds both this and ``line_share`` of the host's total."""
    line_share: float = 0.0
    """At 0 the limit is independent of host size. Above 0, larger hosts may repeat a line more often."""
    line_ceiling: int = 1000
    """A line whose document count in a host exceeds this is removed regardless of host size."""
    remaining_share: float = 0.2
    """A document is flagged ``depleted`` if less than this fraction of its characters remains, excluding newlines."""
    min_words: int = 20
    repeat_percent: int = 30
    """The maximum percentage of a document's words that may be in repeated runs."""


def apply_quality_rules(
    docs: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    id_column: str = "doc_id",
    text_column: str = "text",
    host_column: str = "source",
) -> DataFrame:
    """Add text statistics, ``base_failed``, ``n_removed_lines``, ``clean_text``, ``depleted`` and ``kept``.

    ``base_failed`` is true if the original text is too short (including null or empty) or too repetitive. ``kept``
    is true unless ``base_failed`` or ``depleted`` is. Lines are compared in lower case, with numbers masked and
    punctuation and whitespace ignored; a line without letters or digits is never removed. Rows with the same id,
    host and text count as one document, and all rows with a null host count as one host.
    """
    text = coalesce(text_column, lit(""))
    # Pass input columns through under numbered aliases, not in a struct, so Spark can prune them before the join's shuffle.
    input_aliases = {f"given_{i}": name for i, name in enumerate(docs.columns)}
    keyed_df = docs.select(
        id_column, xxhash64(host_column, text), xxhash64(host_column), text, "*"
    )
    keyed_df = keyed_df.toDF(*_DOCUMENT_KEY, "host", "text", *input_aliases)
    stats_df = keyed_df.withColumns(
        {
            "counts": text_statistics("text"),
            "chars": length(replace("text", lit("\n"), lit(""))),
        }
    )
    joined_df = lookup(
        stats_df,
        _find_lines_to_remove(keyed_df, thresholds),
        _DOCUMENT_KEY,
        null_matches=True,
    )

    num_words = col("counts.n_words")
    removed_indices = coalesce("places", array())
    base_failed = (num_words < thresholds.min_words) | (
        100 * col("counts.n_repeat_words") > thresholds.repeat_percent * num_words
    )
    depleted = expr(
        "chars - coalesce(removed_chars, 0)"
    ) < thresholds.remaining_share * col("chars")
    new_columns = {
        **{name: col("counts")[name] for name in STATISTICS},
        "base_failed": base_failed,
        "n_removed_lines": size(removed_indices).cast("bigint"),
        "clean_text": _remove_lines(col("text"), removed_indices),
        "depleted": depleted,
        "kept": ~base_failed & ~depleted,
    }
    passthrough_columns = docs.drop(*new_columns).columns
    passthrough_aliases = {
        alias: name
        for alias, name in input_aliases.items()
        if name in passthrough_columns
    }
    return joined_df.select(*passthrough_aliases, *new_columns.values()).toDF(
        *passthrough_aliases.values(), *new_columns
    )


def normalise_line(line: Column) -> Column:
    """Lowercase a line, strip non-alphanumeric characters and replace each run of digits with 0."""
    return regexp_replace(
        regexp_replace(lower(line), r"[^\p{L}\p{N}]+", ""), r"\p{N}+", "0"
    )


def _find_lines_to_remove(
    keyed_df: DataFrame, thresholds: QualityThresholds
) -> DataFrame:
    """Return the zero-based line indices (``places``) and ``removed_chars`` for each document with boilerplate."""
    exploded_df = keyed_df.select(
        *_DOCUMENT_KEY,
        "host",
        posexplode(split("text", "\n")).alias("place", "content"),
    )
    hashed_df = exploded_df.withColumns(
        {"line": xxhash64(normalise_line(col("content"))), "chars": length("content")}
    )
    lines_df = materialize(hashed_df.drop("content"))
    doc_count = count_distinct(xxhash64(*_DOCUMENT_KEY))
    host_counts_df = (
        lines_df.filter("place = 0")
        .groupBy("host")
        .agg(doc_count.alias("host_documents"))
    )
    frequent_lines_df = (
        lines_df.filter(col("line") != xxhash64(lit("")))
        .groupBy("host", "line")
        .agg(doc_count.alias("documents"))
        .filter(
            col("documents") > min(thresholds.line_documents, thresholds.line_ceiling)
        )
    )
    host_limit = least(
        thresholds.line_share * col("host_documents"), lit(thresholds.line_ceiling)
    )
    boilerplate_df = materialize(
        lookup(frequent_lines_df, host_counts_df, "host", "inner").filter(
            col("documents") > host_limit
        )
    )
    removed_df = (
        lookup(lines_df, boilerplate_df, ["host", "line"], "semi")
        .select(*_DOCUMENT_KEY, "place", "chars")
        .distinct()
    )
    return removed_df.groupBy(*_DOCUMENT_KEY).agg(
        collect_list("place").alias("places"), F.sum("chars").alias("removed_chars")
    )


def _remove_lines(text: Column, removed_indices: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), removed_indices
        )
        return array_join(transform(remaining_indices, lambda i: lines[i]), "\n")

    return let(split(text, "\n"), join_remaining_lines)
