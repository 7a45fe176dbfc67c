"""Text statistics match a pure-Python reference, and only lines repeated within a host are removed."""

import random
import re
from collections import Counter

from pyspark.sql.functions import lit

from tenantframe.llm.jobs import quality_rule_verdicts
from tenantframe.llm.quality_rules import QualityThresholds, apply_quality_rules
from tenantframe.llm.text_statistics import text_statistics
from tests.llm.support import DOCS_SCHEMA, EDGE_CASE_TEXTS, generate_text, write_corpus
from tests.support import get_executed_plan, collect_sorted

DOCS_WITH_SOURCE_SCHEMA = f"{DOCS_SCHEMA}, source string"


def reference_statistics(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[n : n + 8]) for n in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        n + offset
        for n, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_statistics_match_reference_for_edge_case_repetitive_and_long_texts(frame):
    rng = random.Random(8)
    texts = [
        "".join(rng.choices(["a ", "a ", "b\n", "<😀> "], k=rng.randrange(150)))
        for _ in range(150)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        generate_text(1, 60_000) + " x" * 20_000,
    ]
    stats_df = frame(DOCS_SCHEMA, *enumerate(texts)).select(
        "doc_id", text_statistics("text")
    )
    assert collect_sorted(stats_df) == [
        (n, reference_statistics(text or "")) for n, text in enumerate(texts)
    ]


def test_removes_line_only_on_hosts_that_repeat_it(frame):
    notice = generate_text("notice", 30)
    rare_line = generate_text("rare", 30)
    bodies = [generate_text(n, 25) for n in range(4)]
    rows = [
        (n, f"{body}\n\n{notice.upper()}, {2000 + n}!", None)
        for n, body in enumerate(bodies)
    ]
    rows += [
        (4, f"{notice} 7\nHi", None),
        (5, f"{notice} 7", "other"),
        *[(6, rare_line, None)] * 5,
        (None, None, None),
    ]
    docs_df = frame(DOCS_WITH_SOURCE_SCHEMA, *rows).withColumns(
        dict.fromkeys(["kept", "host", "row", "places"], lit("x"))
    )
    result_df = apply_quality_rules(docs_df, QualityThresholds(line_documents=3))
    assert collect_sorted(
        result_df,
        "doc_id",
        "clean_text",
        "n_removed_lines",
        "base_failed",
        "depleted",
        "kept",
        "host",
    ) == [
        (None, "", 0, True, False, False, "x"),
        *(
            (n, f"{body}\n", 1, False, False, True, "x")
            for n, body in enumerate(bodies)
        ),
        (4, "Hi", 1, False, True, False, "x"),
        (5, f"{notice} 7", 0, False, False, True, "x"),
        *[(6, rare_line, 0, False, False, True, "x")] * 5,
    ]


def test_large_host_may_repeat_line_up_to_ceiling(frame):
    rows = [
        (n, generate_text(n, 5) + "\nseldom" * (n < 4) + "\noften" * (n < 7), "a")
        for n in range(40)
    ]
    result_df = apply_quality_rules(
        frame(DOCS_WITH_SOURCE_SCHEMA, *rows),
        QualityThresholds(line_documents=2, line_share=0.5, line_ceiling=6),
    )
    assert collect_sorted(result_df, "doc_id", "clean_text") == [
        (n, text.removesuffix("\noften")) for n, text, _ in rows
    ]


def test_default_line_limit_is_independent_of_host_size(frame):
    notice = generate_text("notice", 30)
    host_sizes = {"large": 12_000, "small": 20}
    rows = [
        (n, notice if n < 11 else "", host)
        for host, size in host_sizes.items()
        for n in range(size)
    ]
    result_df = apply_quality_rules(frame(DOCS_WITH_SOURCE_SCHEMA, *rows)).filter(
        "doc_id < 11"
    )
    expected = [(host, 1, True, False) for host in host_sizes for _ in range(11)]
    assert (
        collect_sorted(result_df, "source", "n_removed_lines", "depleted", "kept")
        == expected
    )


def test_text_is_not_shuffled_unless_selected(strained, sample_dir):
    verdicts_df = apply_quality_rules(
        strained.read.parquet(f"{sample_dir}/documents.parquet"), QualityThresholds(2)
    ).select("kept")
    post_shuffle_plan = get_executed_plan(verdicts_df).partition("Exchange")[0]
    assert "Join" in post_shuffle_plan
    assert "text#" not in post_shuffle_plan


def test_full_report_does_not_shuffle_text(strained, sample_dir, tmp_path):
    docs = [
        {
            "doc_id": n,
            "text": f"{generate_text(n, 30)}\nAll rights reserved",
            "source": "a",
        }
        for n in range(20)
    ]
    report_df = quality_rule_verdicts(
        strained, write_corpus(tmp_path, sample_dir, documents=docs)
    )
    post_shuffle_plan = get_executed_plan(report_df).partition("Exchange")[0]
    assert "Join" in post_shuffle_plan
    assert "text#" not in post_shuffle_plan
