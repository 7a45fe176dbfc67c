"""Helpers for small test corpora and brute-force reference implementations. All text is synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

DOCS_SCHEMA = "doc_id bigint, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Two\x0bwords",
    "É ß İ ΟΔΟΣ 😀 中文\u00a0x\x85y\x1fz",
    "a\r\nb\n\na\r\nb\n",
    "\0",
]

_SYLLABLES = "ba de ki lo mu na pe ri so tu va ze".split()


def generate_text(seed: object, num_words: int) -> str:
    rng = random.Random(str(seed))
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words).capitalize()


def reference_component_ids(ids: list, edges: Iterable[tuple[int, int]]) -> list:
    """Return the smallest non-null ID in each node's connected component. Edges are pairs of indices into ``ids``."""
    components = [{node} for node in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            for node in components[dst]:
                components[node] = components[src]
    return [
        min((ids[node] for node in component if ids[node] is not None), default=None)
        for component in components
    ]


def read_table_rows(corpus_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(corpus_dir, f"{name}.parquet")).to_pylist()


def write_corpus(output_dir: Path, template_dir: str, **tables: list[dict]) -> str:
    """Write tables as Parquet, using the schemas of the matching tables in ``template_dir``."""
    for name, rows in tables.items():
        schema = pq.read_schema(Path(template_dir, f"{name}.parquet"))
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
