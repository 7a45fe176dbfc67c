"""Tests for the corpus jobs on sample data and empty tables."""

import re
import zlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from tenantframe.cli import build_parser
from tenantframe.llm import jobs
from tenantframe.plans import get_module_jobs
from tests.llm.support import read_table_rows, write_corpus
from tests.support import assert_matches_equivalent_sql, collect_sorted, written_plans

SCORES_SCHEMA = "doc_id bigint, held_out boolean, score double, predicted int"
EXPECTED_SCHEMAS = {
    jobs.embedding_near_duplicates: "vec_id bigint, n_links bigint, component_id bigint, kept boolean",
    jobs.simhash_near_duplicates: "doc_id bigint, fingerprint string, component_id bigint",
    jobs.url_verdicts: "page_id bigint, host string, path string, rule string, verdict string",
    jobs.packed_sequences: "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, "
    "sequence_id bigint, offset bigint",
    jobs.bpe_round_trip: "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    jobs.toxicity_scores: SCORES_SCHEMA,
    jobs.page_main_text: "page_id bigint, url string, text string, n_chars bigint",
    jobs.quality_rule_verdicts: "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, "
    "n_dup_lines bigint, n_repeat_words bigint, base_failed boolean, kept boolean",
    jobs.personal_data_spans: "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, "
    "base_sha256 string, spans string",
    jobs.quality_scores: SCORES_SCHEMA,
}


def test_all_jobs_return_expected_schema_on_empty_tables(spark, sample_dir, tmp_path):
    empty_corpus_dir = write_corpus(
        tmp_path, sample_dir, documents=[], labels=[], pages=[], embeddings=[]
    )
    all_jobs = list(get_module_jobs(jobs).values())
    with ThreadPoolExecutor(4) as pool:
        for job, result_df in zip(
            all_jobs, pool.map(lambda job: job(spark, empty_corpus_dir), all_jobs)
        ):
            assert ", ".join(map(" ".join, result_df.dtypes)).startswith(
                EXPECTED_SCHEMAS[job]
            )
            assert result_df.collect() == []


def test_embedding_near_duplicates_match_equivalent_sql(spark, sample_dir):
    job = jobs.embedding_near_duplicates
    assert_matches_equivalent_sql(job, job(spark, sample_dir), sample_dir)


@pytest.mark.parametrize("job", [jobs.url_verdicts, jobs.quality_rule_verdicts])
def test_native_job_matches_equivalent_sql_without_python_udfs(spark, sample_dir, job):
    session = spark.newSession()
    with written_plans(session) as plans:
        result_df = job(session, sample_dir)
        result_df.write.format("noop").mode("append").save()
    assert not re.search(
        "Python|Pandas|Arrow|CartesianProduct|NestedLoopJoin", "".join(plans)
    )
    assert_matches_equivalent_sql(job, result_df, sample_dir)


@pytest.mark.parametrize(
    ("job", "label", "accuracy"),
    [(jobs.toxicity_scores, "toxic", 0.93), (jobs.quality_scores, "quality", 0.97)],
)
def test_classifier_meets_holdout_accuracy_without_leakage(
    spark, sample_dir, tmp_path, job, label, accuracy
):
    scores = collect_sorted(job(spark, sample_dir))
    labels = read_table_rows(sample_dir, "labels")
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, held_out, *_ in scores
    )
    holdout_predictions = {
        doc_id: predicted for doc_id, held_out, _, predicted in scores if held_out
    }
    is_correct = [
        holdout_predictions[row["doc_id"]] == row[label]
        for row in labels
        if row["doc_id"] in holdout_predictions
    ]
    assert sum(is_correct) >= accuracy * len(is_correct)

    flipped_labels = [
        row | {label: 1 - row[label]} if row["doc_id"] in holdout_predictions else row
        for row in labels
    ]
    masked_docs = [
        doc | {"lang": None, "source": "x"}
        for doc in reversed(read_table_rows(sample_dir, "documents"))
    ]
    assert (
        collect_sorted(
            job(
                spark,
                write_corpus(
                    tmp_path, sample_dir, documents=masked_docs, labels=flipped_labels
                ),
            )
        )
        == scores
    )


def test_cli_exposes_corpus_jobs():
    assert (
        build_parser(get_module_jobs(jobs))
        .parse_args("simhash_near_duplicates corpus --radius 2".split())
        .radius
        == 2
    )
