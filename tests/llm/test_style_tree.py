"""Site style trees separate a site's template boilerplate from its article text."""

import html
import math
import re

import pytest
from pyspark.sql.functions import lit

from tenantframe.llm import jobs
from tenantframe.llm.dom import Page
from tenantframe.llm.page_pruning import get_main_text, names_furniture
from tenantframe.llm.style_tree import build_style_trees, extract_main_text
from tests.llm.support import generate_text, read_table_rows
from tests.support import collect_sorted

PAGES_SCHEMA = "page_id bigint, url string, html string"


def extract_single_page_text(markup):
    return get_main_text(Page(markup, names_furniture), {}, 0.3)


def load_article_texts(corpus_dir):
    pages = read_table_rows(corpus_dir, "pages")
    bodies = {
        page["page_id"]: re.search("(?s)<article>(.*)</article>", page["html"])[1]
        for page in pages
    }
    return {
        page_id: " ".join(html.unescape(re.sub("<[^>]*>", " ", body)).split())
        for page_id, body in bodies.items()
    }


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("", ""),
        ("just 1 < 2 &amp;amp; text&#33;", "just 1 < 2 &amp; text!"),
        (
            "<P title='a>b'>un<b>bro</B>ken<br>line\n\t two<p>next",
            "unbroken line two next",
        ),
        (
            '<title>t</title><script>s="</p><p>x"</script ><style>p{}</style>a<!-- <p>b -->c<!-- open',
            "ac",
        ),
        (
            "<p>a<span hidden>x</span>b<svg><text>y</text></svg><button>z</button><i style='display: none'>w</i>",
            "ab",
        ),
        (
            "<div>before<p>inside</p>after</div><script>never closed",
            "before inside after",
        ),
        ("<nav><b>menu</nav><p>text</b> on</p></span></div><footer>end", "text on"),
        (
            "<header><h1>Site</h1></header><article><header><h1>Title</h1></header><p>Text</article>",
            "Title Text",
        ),
        (
            "<article><h1>A</h1><ul><li>b<li><a href=/>c</a></ul><table><tr><td>d<td>e</table></article>",
            "A b c d e",
        ),
        (
            "<article><p>Text<aside>x</aside><div class=ad-box>y</div><form>z</form></article><div>out</div>",
            "Text",
        ),
        (
            "<main><p>Text</p><section id=userComments><article>A far longer remark</article></section></main>",
            "Text",
        ),
        (
            "<form><div class=has-sidebar><h1>Title</h1><p>Text</p><div role=navigation>x</div></div>",
            "Title Text",
        ),
        (
            "<div class=a><h1>Title</h1><p>Its text</div><div class=b><p>A reader's remark</div>",
            "Title Its text",
        ),
        (
            "<nav>x</nav><article class=tag-social><h2>Title</h2><p>Text</article>",
            "Title Text",
        ),
        ("<nav>menu</nav><article></article><footer>end</footer>", ""),
    ],
)
def test_extracts_main_text_without_style_tree(markup, text):
    assert extract_single_page_text(markup) == text


@pytest.mark.parametrize(
    "piece",
    ["<div>", "<b>", "</p>", "<a href='", "<!--", "<", '<p a="', "<div></b>", "&#1"],
)
def test_deeply_nested_and_malformed_markup_parses_in_linear_time(piece):
    assert extract_single_page_text(
        "<article><b><p>start</p>" + piece * 30_000
    ).startswith("start")


def test_importance_scores_match_entropy_definitions(frame):
    bodies = ["<p>same<h2>aa", "<p>same<h2>aa", "<p>same<h2>bb", "<p>same"]
    trees_df = build_style_trees(
        frame(
            PAGES_SCHEMA,
            *((n, f"http://Site/{n}", body) for n, body in enumerate(bodies)),
        )
    )
    layout_entropy = -(0.75 * math.log(0.75, 4) + 0.25 * math.log(0.25, 4))
    assert collect_sorted(
        trees_df, "mean_chars", "pages", "presentation", "content"
    ) == [
        (0, 4, round(layout_entropy, 4), 1),
        (2, 3, 0, round(1 - 2 / 3 * math.log(2, 3), 4)),
        (4, 4, 0, 0),
    ]


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_entropy_alone_removes_template_without_semantic_markup(frame, broadcast_bytes):
    def build_page(n):
        blocks = [
            generate_text("welcome", 80),
            f"<h1>{generate_text(-n, 4)}</h1><p>{generate_text(n, 20)}</p>",
            f"{generate_text('legal', 60)} {n}",
        ]
        return "".join(f"<div>{block}</div>" for block in blocks)

    rows = [(n, f"http://a.test/{n}", build_page(n)) for n in range(1, 7)]
    edge_cases = [
        *[(7, "http://copies.test/", "<div>Twice</div>")] * 2,
        (8, None, "No host"),
        (None, "http://a.test/", None),
    ]
    pages_df = frame(PAGES_SCHEMA, *rows, *edge_cases).withColumns(
        dict.fromkeys(["text", "host", "site", "row"], lit(0))
    )
    extracted_df = extract_main_text(
        pages_df,
        build_style_trees(pages_df),
        trust_markup=False,
        broadcast_bytes=broadcast_bytes,
    )
    expected = [
        (None, ""),
        *((n, f"{generate_text(-n, 4)} {generate_text(n, 20)}") for n in range(1, 7)),
        (7, "Twice"),
        (7, "Twice"),
    ]
    assert collect_sorted(extracted_df, "page_id", "text") == [
        *expected,
        (8, "No host"),
    ]


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_removes_template_from_small_section_of_large_host(frame, broadcast_bytes):
    def build_page(n):
        blocks = [
            generate_text("welcome", 80),
            f"<h1>{generate_text(-n, 4)}</h1><p>{generate_text(n, 20)}</p>",
            generate_text("legal", 60),
        ]
        return "".join(f"<div>{block}</div>" for block in blocks)

    section_rows = [(n, f"http://a.test/{n}", build_page(n)) for n in range(1, 7)]
    other_rows = [
        (n, f"http://a.test/{n}", f"<section><p>{generate_text(n, 9)}</section>")
        for n in range(7, 707)
    ]
    pages_df = frame(PAGES_SCHEMA, *section_rows, *other_rows)
    extracted_df = extract_main_text(
        pages_df, build_style_trees(pages_df), broadcast_bytes=broadcast_bytes
    )
    assert collect_sorted(extracted_df, "page_id", "text") == [
        *((n, f"{generate_text(-n, 4)} {generate_text(n, 20)}") for n in range(1, 7)),
        *((n, generate_text(n, 9)) for n in range(7, 707)),
    ]


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_removes_only_site_boilerplate_from_article_element(frame, broadcast_bytes):
    def build_article(n):
        quote = f"<blockquote>{generate_text('quote', 9)}</blockquote>" * (n < 3)
        return f"<h1>{generate_text(-n, 4)}</h1><h2>Summary</h2><p>{generate_text(n, 20)}</p><p>Price: {n - 1}</p>{quote}"

    notices = f"<p>{generate_text('legal', 60)}</p><p>Printed since 1990</p>"
    cases = [("a", build_article(n), notices * (n < 12)) for n in range(1, 13)]
    cases += [("copies", build_article(1), "")] * 2
    cases += [
        ("revised", f"{build_article(1)}<p>{ending}</p>", "")
        for ending in ("Draft", "Final")
    ]
    rows = [
        (f"http://{host}.test/", f"<article>{content}{boilerplate}</article>")
        for host, content, boilerplate in cases
    ]
    pages_df = frame(PAGES_SCHEMA, *((n, *row) for n, row in enumerate(rows)))
    extracted_df = extract_main_text(
        pages_df, build_style_trees(pages_df), broadcast_bytes=broadcast_bytes
    )
    expected = [
        " ".join(re.sub("<[^>]*>", " ", content).split()) for _, content, _ in cases
    ]
    assert collect_sorted(extracted_df, "page_id", "text") == list(enumerate(expected))


def test_keeps_page_specific_headline_inside_site_header(frame):
    def build_page(n):
        return f"<header><a href=/>Home</a><h1>{generate_text(-n, 3)}</h1></header><article><p>{generate_text(n, 9)}</article>"

    pages_df = frame(
        PAGES_SCHEMA, *((n, "http://a.test/", build_page(n)) for n in (1, 2, 3))
    )
    actual = collect_sorted(
        extract_main_text(pages_df, build_style_trees(pages_df)), "page_id", "text"
    )
    assert actual == [
        (n, f"{generate_text(-n, 3)} {generate_text(n, 9)}") for n in (1, 2, 3)
    ]


def test_job_extracts_every_article_exactly(spark, sample_dir):
    actual = collect_sorted(
        jobs.page_main_text(spark, sample_dir), "page_id", "text", "n_chars"
    )
    assert actual == sorted(
        (page_id, text, len(text))
        for page_id, text in load_article_texts(sample_dir).items()
    )


def test_style_tree_extracts_most_articles_without_trusting_markup(spark, sample_dir):
    pages_df = spark.read.parquet(f"{sample_dir}/pages.parquet")
    expected = load_article_texts(sample_dir)
    actual = collect_sorted(
        extract_main_text(pages_df, build_style_trees(pages_df), trust_markup=False),
        "page_id",
        "text",
    )
    assert len(expected.items() & actual) > 0.95 * len(expected)
