"""Steps with production settings, shared by jobs and pipeline stages. Each operates on the documents passed in."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import crc32

from tenantframe.llm.batches import configure_arrow_batch_size
from tenantframe.llm.corpus import read_training_labels
from tenantframe.llm.packing import assemble_sequences, tokenise_and_split, pack_pieces
from tenantframe.llm.quality_classifier import fit_quality, score_quality
from tenantframe.llm.toxicity import fit_toxicity, score_toxicity
from tenantframe.llm.vocabulary import tokenizer_path

TOXICITY_THRESHOLD = 0.3
QUALITY_THRESHOLD = 0.7

_PIECE_ORDER = ("doc_id", "piece", "ids_crc32")


def classify_toxicity(docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Add ``score`` and ``predicted`` from a model fitted to these documents and the corpus's training labels."""
    configure_arrow_batch_size(docs.sparkSession)
    return score_toxicity(
        docs,
        fit_toxicity(
            docs, read_training_labels(docs.sparkSession, corpus_dir, "toxic")
        ),
        TOXICITY_THRESHOLD,
    )


def classify_quality(docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Add ``score`` and ``predicted`` from a quality model, fitted as in ``classify_toxicity``.

    The only metadata feature is ``n_chars``, because language and source must not bias the score.
    """
    configure_arrow_batch_size(docs.sparkSession)
    labels = read_training_labels(docs.sparkSession, corpus_dir, "quality")
    metadata_columns = ["n_chars"] if "n_chars" in docs.columns else []
    return score_quality(
        docs, fit_quality(docs, labels, metadata_columns), QUALITY_THRESHOLD
    )


def build_packing_layout(
    docs: DataFrame, capacity: int = 2048, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed sequences, with a checksum in place of its token ids."""
    return pack_pieces(
        _build_checksummed_pieces(docs, capacity, tokenizer_dir).drop("ids"),
        capacity,
        _PIECE_ORDER,
    )


def build_packed_sequences(
    docs: DataFrame, capacity: int = 2048, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the sequences laid out by ``build_packing_layout``, each with its token ids."""
    return assemble_sequences(
        pack_pieces(
            _build_checksummed_pieces(docs, capacity, tokenizer_dir),
            capacity,
            _PIECE_ORDER,
        )
    )


def _build_checksummed_pieces(
    docs: DataFrame, capacity: int, tokenizer_dir: str | None
) -> DataFrame:
    pieces_df = tokenise_and_split(
        docs, tokenizer_path("byte_bpe_50k.json", tokenizer_dir), capacity
    )
    return pieces_df.withColumn("ids_crc32", crc32("ids"))
