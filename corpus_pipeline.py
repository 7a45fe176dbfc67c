"""Pipeline that filters, deduplicates, redacts and packs a corpus into training sequences or their packing layout.

Each stage takes the session, the previous stage's output, and the corpus directory. Every stage except the last
preserves its input columns. Null text is treated as empty, and every stage accepts an empty table.
"""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from tenantframe.llm import pii, steps
from tenantframe.llm.corpus import read_table
from tenantframe.llm.simhash import drop_simhash_duplicates
from tenantframe.sources.workspace import briefly_stored, materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Duplicate rows are kept or dropped together."""
    return (
        steps.classify_toxicity(_wrap_documents(docs), sf_dir)
        .filter("predicted = 0")
        .select("document.*")
    )


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents classified as high quality. Duplicate rows are kept or dropped together."""
    return (
        steps.classify_quality(_wrap_documents(docs), sf_dir)
        .filter("predicted = 1")
        .select("document.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate exact and near duplicates, keeping the row with the smallest id in each group."""
    return drop_simhash_duplicates(docs, shingle_words=3, radius=3)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and update ``n_chars`` where the text changed. No rows are dropped."""
    redacted_df = pii.redact_pii(_wrap_documents(docs), pii.bootstrap_tagger(docs))
    columns = {name: col("document")[name] for name in docs.columns} | {
        "text": col("text")
    }
    if "n_chars" in columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = when(
            col("text") != col("document.text"), length
        ).otherwise(columns["n_chars"])
    return redacted_df.select(*(column.alias(name) for name, column in columns.items()))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 2,048-token sequence."""
    return steps.build_packing_layout(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_classifier", drop_low_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii", redact_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in the shared directory."""
    _, final_stage = STAGES[-1]
    with cleaned_documents(spark, sf_dir) as docs:
        return materialize(final_stage(spark, docs, sf_dir))


def training_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the tokenized sequences for the layout from ``run``: ``sequence_id``, ``ids``, ``length``, ``offsets``."""
    with cleaned_documents(spark, sf_dir) as docs:
        return materialize(steps.build_packed_sequences(docs))


@contextmanager
def cleaned_documents(spark: SparkSession, sf_dir: str) -> Iterator[DataFrame]:
    """Run every stage except packing and yield the documents, materialized until the context exits.

    A stage's files are deleted once the next stage's are written, so at most two copies of the corpus are stored.
    """
    docs = read_table(spark, sf_dir, "documents")
    with ExitStack() as stack:
        for _, stage in STAGES[:-1]:
            with stack.pop_all():
                docs = stack.enter_context(briefly_stored(stage(spark, docs, sf_dir)))
        yield docs


def _wrap_documents(docs: DataFrame) -> DataFrame:
    """Select the operator input columns, plus the full row as a ``document`` struct that outputs cannot overwrite."""
    input_columns = [
        name for name in ("doc_id", "text", "n_chars") if name in docs.columns
    ]
    return docs.select(*input_columns, struct("*").alias("document"))
