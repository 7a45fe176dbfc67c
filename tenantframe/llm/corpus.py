"""Readers for a corpus directory, which contains one Parquet file or subdirectory per table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

NUM_FOLDS = 4
HELD_OUT_FOLD = 2


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(corpus_dir).rstrip('/')}/{name}.parquet")


def held_out() -> Column:
    """Check whether ``doc_id`` hashes to the evaluation fold, one of four. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % NUM_FOLDS).eqNullSafe(
        HELD_OUT_FOLD
    )


def read_training_labels(
    spark: SparkSession, corpus_dir: str, label_column: str
) -> DataFrame:
    """Read ``(doc_id, label)`` from ``label_column`` of the ``labels`` table, excluding held-out rows."""
    return (
        read_table(spark, corpus_dir, "labels")
        .filter(~held_out())
        .select("doc_id", col(label_column).alias("label"))
    )
