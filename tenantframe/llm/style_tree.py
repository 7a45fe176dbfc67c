"""Extracts the main text of web pages with site style trees (Yi, Liu and Li, 2003).

The DOM trees of a host's pages are merged by path. Layout and text that recur across pages have low entropy and
belong to the site template; whatever varies is page-specific content. The merge is a regular aggregation over
hashes, so a host's pages never have to be processed in a single task.
"""

import re
from collections import defaultdict
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    expr,
    inline,
    length,
    size,
    struct,
    xxhash64,
)

from tenantframe.llm.batches import WorkerSingleton, sliced_arrow_udf, sanitize_text
from tenantframe.llm.dom import Page, hash_text
from tenantframe.llm.page_pruning import (
    SITE_WIDE_SHARE,
    SiteNode,
    get_main_text,
    names_furniture,
    verbatim_hash,
)
from tenantframe.llm.urls import url_host
from tenantframe.operators.joins import lookup
from tenantframe.sources.workspace import materialize

MAX_BROADCAST_BYTES = 32 << 20

_FEATURES_TYPE = pa.list_(
    pa.struct({"node": pa.int64(), "feature": pa.int64(), "chars": pa.int32()})
)
_NUMBER = re.compile("[0-9]+")
# Approximate memory footprint of one tree entry in a Python worker.
_ENTRY_BYTES = 400


def build_style_trees(
    pages: DataFrame, url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """Compute ``pages``, ``presentation``, ``content`` and ``mean_chars`` for each ``host`` and ``node``.

    ``presentation`` is the entropy of the node's layouts. ``content`` is one minus the mean entropy of its text
    blocks' distribution over pages, ignoring numbers. Both are 0 if all pages are identical and 1 if all differ.
    Pages are not sampled. A node is included if it appears on at least two pages, regardless of the host's size.
    Pages without a host are excluded. ``fixed_blocks`` lists each text ``block`` that appears verbatim on nearly
    all of the node's pages, with the count of those ``pages``. The aggregates are materialized.
    """
    features_udf = sliced_arrow_udf(
        _page_features, "array<struct<node bigint, feature bigint, chars int>>"
    )
    host_pages = pages.select(
        url_host(url_column).alias("host"), col(html_column).alias("html")
    ).filter("host != ''")
    feature_counts = materialize(
        host_pages.select("host", features_udf(sanitize_text("html")).alias("features"))
        .select("host", inline("features"))
        .groupBy("host", "node", "feature")
        .agg(count("*").alias("n"), F.sum("chars").alias("chars"))
    )
    node_stats = materialize(
        feature_counts.groupBy("host", "node")
        .agg(
            expr("sum(n) FILTER (WHERE chars = 0)").alias("pages"),
            expr("sum(n * ln(n)) FILTER (WHERE chars = 0)").alias("layout_repeats"),
            F.sum("chars").alias("all_chars"),
            expr("sum(chars * ln(n))").alias("text_repeats"),
        )
        .filter("pages > 1")
    )
    fixed_blocks = materialize(
        lookup(
            feature_counts.filter("n > 1 AND feature >= 0"),
            node_stats,
            ["host", "node"],
            "inner",
        )
        .filter(col("n") >= SITE_WIDE_SHARE * col("pages"))
        .groupBy("host", "node")
        .agg(
            expr(
                "sort_array(collect_list(struct(feature AS block, n AS pages)))"
            ).alias("fixed_blocks")
        )
    )
    return lookup(node_stats, fixed_blocks, ["host", "node"]).selectExpr(
        "host",
        "node",
        "pages",
        "round(1 - layout_repeats / (pages * ln(pages)), 4) AS presentation",
        "round(1 - text_repeats / (greatest(all_chars, 1) * ln(pages)), 4) AS content",
        "round(all_chars / pages, 4) AS mean_chars",
        "coalesce(fixed_blocks, array()) AS fixed_blocks",
    )


def extract_main_text(
    pages: DataFrame,
    trees: DataFrame,
    threshold: float = 0.3,
    trust_markup: bool = True,
    url_column: str = "url",
    html_column: str = "html",
    broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add ``text``: the page's main content blocks in order, joined by spaces; empty for null or empty markup.

    Entropy cannot detect ads and user comments that differ on every page, or any boilerplate on a single-page
    host. With ``trust_markup``, elements that are marked up as boilerplate, or lie outside a marked article, are
    therefore given zero importance. The trees are broadcast if their total size is at most ``broadcast_bytes``.
    Otherwise each page is joined to only its own nodes, so no task holds a host's whole tree. Both strategies
    produce the same text.
    """

    def extract(markups: pa.Array, sites: Iterable[dict[int, SiteNode]]) -> pa.Array:
        texts = (
            get_main_text(Page(markup, names_furniture), site, threshold, trust_markup)
            for markup, site in zip(markups.to_pylist(), sites, strict=True)
        )
        return pa.array(texts, pa.string())

    def extract_by_host(markups: pa.Array, hosts: pa.Array) -> pa.Array:
        return extract(
            markups, (sites_by_host.get().get(host, {}) for host in hosts.to_pylist())
        )

    def extract_by_nodes(markups: pa.Array, nodes: pa.Array) -> pa.Array:
        return extract(
            markups,
            (_build_site_lookup(page_nodes.as_py() or ()) for page_nodes in nodes),
        )

    # Cast hosts to binary, since Python cannot decode a malformed one.
    trees = trees.select(col("host").cast("binary"), "node", *SiteNode._fields)
    rows = pages.select(
        url_host(url_column).cast("binary").alias("host"), struct("*").alias("row")
    )
    markup = sanitize_text(col("row")[html_column])
    node_bytes = length("host") + _ENTRY_BYTES * (
        1 + size("fixed_blocks").cast("bigint")
    )
    if (trees.agg(F.sum(node_bytes)).first()[0] or 0) <= broadcast_bytes:
        sites_by_host = WorkerSingleton(
            pages.sparkSession, _collect_sites_by_host, trees.toArrow()
        )
        text = sliced_arrow_udf(extract_by_host, "string")(markup, "host")
    else:
        rows = _join_page_nodes(rows, markup, trees)
        text = sliced_arrow_udf(extract_by_nodes, "string")(markup, "nodes")
    return rows.select(
        *(col("row")[name].alias(name) for name in pages.drop("text").columns),
        text.alias("text")
    )


def _join_page_nodes(rows: DataFrame, markup: Column, trees: DataFrame) -> DataFrame:
    """Add ``nodes``: the host's tree nodes that occur in each page. A digest collision only adds unused nodes."""
    rows = rows.withColumn("digest", xxhash64(markup))
    keyed = rows.select(
        "host",
        "digest",
        sliced_arrow_udf(_node_keys, "array<bigint>")(markup).alias("keys"),
    )
    matched = lookup(
        keyed.select("host", "digest", explode("keys").alias("node")),
        trees,
        ["host", "node"],
        "inner",
    )
    nodes = matched.groupBy("host", "digest").agg(
        collect_set(struct("node", *SiteNode._fields)).alias("nodes")
    )
    return lookup(rows, nodes, ["host", "digest"])


def _build_site_lookup(nodes: Iterable[dict]) -> dict[int, SiteNode]:
    return {node["node"]: SiteNode(*map(node.get, SiteNode._fields)) for node in nodes}


def _collect_sites_by_host(trees: pa.Table) -> dict[bytes, dict[int, SiteNode]]:
    nodes_by_host = defaultdict(list)
    for node in trees.to_pylist():
        nodes_by_host[node["host"]].append(node)
    return {host: _build_site_lookup(nodes) for host, nodes in nodes_by_host.items()}


def _node_keys(markups: pa.Array) -> pa.Array:
    pages = (Page(markup, names_furniture) for markup in markups.to_pylist())
    return pa.array(
        [list({element.key for element in page.elements}) for page in pages],
        pa.list_(pa.int64()),
    )


def _page_features(markups: pa.Array) -> pa.Array:
    """Return each page's features: per node, one layout (with ``chars`` = 0) and its distinct text blocks.

    A block that contains numbers is also emitted verbatim, with null ``chars``, so it is counted but adds no entropy.
    """

    def extract_features(page: Page) -> list[tuple[int, int, int]]:
        layouts = {
            e.key: " ".join(dict.fromkeys(child.label for child in e.children))
            for e in page.elements
        }
        blocks = {
            (element.key, hash_text(_NUMBER.sub("0", text))): len(text)
            for element, text in page.blocks
        }
        verbatim = dict.fromkeys(
            (element.key, verbatim_hash(text)) for element, text in page.blocks
        )
        return [
            *((node, ~hash_text(layout), 0) for node, layout in layouts.items()),
            *(
                (node, feature, chars)
                for (node, feature), chars in (verbatim | blocks).items()
            ),
        ]

    return pa.array(
        [
            extract_features(Page(markup, names_furniture))
            for markup in markups.to_pylist()
        ],
        _FEATURES_TYPE,
    )
