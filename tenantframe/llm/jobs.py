"""Jobs that run each corpus operator, with its production settings, on a full table in a corpus directory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_overlap,
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from tenantframe.llm import bpe, pii, style_tree, url_filter
from tenantframe.llm.corpus import held_out, read_table
from tenantframe.llm.embedding_dedup import find_embedding_duplicates
from tenantframe.llm.pii_patterns import BASE_KINDS
from tenantframe.llm.quality_rules import apply_quality_rules
from tenantframe.llm.simhash import find_simhash_duplicates
from tenantframe.llm.steps import (
    classify_quality,
    classify_toxicity,
    build_packing_layout,
)
from tenantframe.llm.text_statistics import STATISTICS
from tenantframe.llm.urls import url_tokens
from tenantframe.llm.vocabulary import tokenizer_path
from tenantframe.session import create_small_dataframe
from tenantframe.sources.workspace import materialize

# Explicit allow and block rules, as (verdict, host, path prefix).
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
# Hostname keywords that indicate gambling, advertising, drug and adult sites.
BLOCKED_HOST_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)


def embedding_near_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = 0.9
) -> DataFrame:
    """Cluster near-duplicate embeddings by cosine similarity and mark the smallest id in each cluster as kept."""
    return find_embedding_duplicates(
        read_table(spark, data_dir, "embeddings"), threshold
    )


def simhash_near_duplicates(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Cluster documents whose SimHash fingerprints are within Hamming distance ``radius``."""
    clusters_df = find_simhash_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words, radius
    )
    return clusters_df.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    unwanted_words: Sequence[str] = BLOCKED_HOST_WORDS,
) -> DataFrame:
    """Allow or block each page's URL using the explicit rules, falling back to mined association rules.

    The corpus has no URL labels, so the labels for rule mining come from the explicit rules' verdicts. URLs that
    match no explicit rule are labelled as blocked if their host contains one of ``unwanted_words``.
    """
    urls_df = read_table(spark, data_dir, "pages").select("page_id", "url")
    rules_df = create_small_dataframe(spark, URL_RULES, url_filter.LISTED_RULES_SCHEMA)
    has_unwanted_word = arrays_overlap(
        url_tokens("url"), array(*(lit(f"host:{word}") for word in unwanted_words))
    )
    is_blocked = coalesce(col("verdict") == "block", has_unwanted_word).alias("blocked")
    labelled_df = materialize(
        url_filter.apply_listed_rules(urls_df, rules_df).select("url", is_blocked)
    )
    verdicts_df = url_filter.filter_urls(
        urls_df, rules_df, url_filter.mine_block_rules(labelled_df)
    )
    return verdicts_df.select(
        "page_id", "host", "path", "rule", "verdict", "mined_rule", "confidence"
    )


def packed_sequences(
    spark: SparkSession,
    data_dir: str,
    capacity: int = 2048,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Assign all documents to training sequences using best-fit decreasing bin packing."""
    return build_packing_layout(
        read_table(spark, data_dir, "documents"), capacity, tokenizer_dir
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and hashes of the token ids and decoded text."""
    vocabulary_path = tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    encoded_df = bpe.encode_texts(
        read_table(spark, data_dir, "documents"), vocabulary_path, decoded=True
    )
    return encoded_df.select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, training on all labels except the 25% holdout set."""
    return _build_score_report(
        classify_toxicity(read_table(spark, data_dir, "documents"), data_dir)
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing menus, adverts and other site boilerplate."""
    pages_df = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    extracted_df = style_tree.extract_main_text(
        pages_df, style_tree.build_style_trees(pages_df)
    )
    return extracted_df.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that are short, repetitive, or consist mostly of their source's boilerplate lines."""
    verdicts_df = apply_quality_rules(read_table(spark, data_dir, "documents"))
    return verdicts_df.select(
        "doc_id", *STATISTICS, "base_failed", "kept", "n_removed_lines", "depleted"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII spans in each document, with per-kind counts and a hash of the pattern-matched spans."""
    docs_df = read_table(spark, data_dir, "documents")
    pii_df = pii.detect_pii(docs_df, pii.bootstrap_tagger(docs_df))
    base_spans = F.filter("spans", lambda span: span["base"])

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    digest = sha2(format_spans(base_spans), 256).alias("base_sha256")
    return pii_df.select(
        "doc_id",
        *map(count_spans, BASE_KINDS),
        digest,
        format_spans(col("spans")).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for quality, training on all labels except the 25% holdout set."""
    return _build_score_report(
        classify_quality(read_table(spark, data_dir, "documents"), data_dir)
    )


def _build_score_report(scored_df: DataFrame) -> DataFrame:
    return scored_df.select(
        "doc_id", held_out().alias("held_out"), "score", "predicted"
    )
