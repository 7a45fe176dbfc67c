"""Tests that each pipeline stage applies to the previous stage's output. Toxic text and addresses are synthetic."""

import numpy as np
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from tenantframe.llm.corpus import read_table
from tenantframe.llm.vocabulary import ID_TYPE, tokenizer_path
from tenantframe.sources.workspace import materialize
from tests.llm.support import generate_text, write_corpus
from tests.support import collect_sorted

TOXIC = range(0, 200, 10)
JUNK = range(1, 200, 10)
COPIES = range(200, 210)
PRIVATE = 2


@pytest.fixture
def corpus(sample_dir, tmp_path):
    texts = {n: generate_text(n, 300) for n in range(200)}
    texts |= {n: f"{texts[n]} stupid worthless scum" for n in TOXIC}
    texts |= {n: texts[n].upper().replace(" ", "!! ") for n in JUNK}
    texts |= {n: f"{texts[3]}\n" for n in COPIES}
    texts |= {
        PRIVATE: f"{texts[PRIVATE]} jo@mail.example.com",
        None: generate_text("no id", 300),
        300: None,
        301: "",
    }
    docs = [
        {"doc_id": n, "text": text, "n_chars": len(text or "")}
        for n, text in texts.items()
    ]
    labels = [
        {"doc_id": n, "quality": int(n not in JUNK), "toxic": int(n in TOXIC)}
        for n in range(150)
    ]
    return write_corpus(tmp_path, sample_dir, documents=[*docs, docs[4]], labels=labels)


def test_stages_remove_only_injected_bad_documents_and_redact_pii(spark, corpus):
    conflicting_columns = dict.fromkeys(
        ["score", "predicted", "document", "spans", "fingerprint", "length"], lit("own")
    )
    stage_dfs = [
        read_table(spark, corpus, "documents").withColumns(conflicting_columns)
    ]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], corpus)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])

    ids_by_stage = [
        {doc_id for (doc_id,) in collect_sorted(df, "doc_id")} - {300, 301}
        for df in stage_dfs
    ]
    assert [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ] == [set(TOXIC), set(JUNK), set(COPIES), set(), set()]
    assert stage_dfs[3].filter("doc_id = 4").count() == 1
    redacted_text = f"{generate_text(PRIVATE, 300)} [EMAIL]"
    changed_df = stage_dfs[4].exceptAll(stage_dfs[3])
    assert collect_sorted(changed_df, "doc_id", "text", "n_chars", "score") == [
        (PRIVATE, redacted_text, len(redacted_text), "own")
    ]


def test_training_sequences_decode_to_cleaned_documents(spark, corpus):
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    sequences = corpus_pipeline.training_sequences(spark, corpus).collect()
    chunks = [
        ids
        for row in sequences
        for ids in np.split(np.frombuffer(row.ids, ID_TYPE), row.offsets[1:])
    ]
    assert max(row.length for row in sequences) <= 2048
    assert {ids[-1] for ids in chunks} == {0}

    expected_seeds = {*range(200), "no id"} - {*TOXIC, *JUNK}
    texts = (tokenizer.decode(ids[:-1].tolist()) for ids in chunks)
    assert sorted(filter(None, texts)) == sorted(
        generate_text(seed, 300) + " [EMAIL]" * (seed == PRIVATE)
        for seed in expected_seeds
    )


def test_empty_corpus_returns_empty_layout(spark, sample_dir, tmp_path):
    layout_df = corpus_pipeline.run(
        spark, write_corpus(tmp_path, sample_dir, documents=[], labels=[])
    )
    assert (layout_df.columns[-2:], layout_df.count()) == (["sequence_id", "offset"], 0)
