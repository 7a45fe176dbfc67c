"""Tests for selecting, restyling and rendering site pages."""

import pytest

from tenantframe.operators import pages
from tenantframe.operators.pages import Markers
from tenantframe.plans.sites import jobs
from tenantframe.sources.fleet import FleetExport
from tests.support import get_executed_plan, collect_sorted


@pytest.mark.parametrize(
    ("text", "expected", "blocks"),
    [
        ("a(GO)old\n(Stop)b", r"a$1\b", 1),
        ("(go)1(stop)between(go)2(stop)😀", r"$1\between$1\😀", 2),
        ("(go)(go)nested(stop)(stop)(go)", r"$1\(stop)(go)", 1),
        ("(stop)reversed(go)", "(stop)reversed(go)", 0),
        ("", "", 0),
        (None, None, 0),
    ],
)
def test_marked_blocks_are_replaced_literally(frame, text, expected, blocks):
    page_df = frame("file_text string, fragment string", (text, "$1\\"))
    replaced_df = pages.replace_marked_blocks(
        page_df, "fragment", Markers("(go)", "(stop)")
    )
    assert collect_sorted(replaced_df, "file_text", "blocks", "changed") == [
        (expected, blocks, blocks > 0)
    ]


def test_large_page_with_unclosed_markers_is_fully_processed(frame):
    unclosed_markers = "<!-- CSS -->" * 200_000
    page_df = frame(
        "file_text string, fragment string",
        (f"<!-- CSS -->{'x' * 500_000}<!-- End CSS -->{unclosed_markers}", "new"),
    )
    assert collect_sorted(
        pages.replace_marked_blocks(page_df, "fragment"), "file_text"
    ) == [(f"new{unclosed_markers}",)]


def test_restyling_is_idempotent(spark, sample_dir):
    files_df = FleetExport(spark, sample_dir)["site_files"]
    restyled_df = pages.inline_stylesheets(files_df)
    assert not restyled_df.filter("changed").isEmpty()
    assert (
        pages.inline_stylesheets(restyled_df.select(*files_df.columns))
        .filter("changed")
        .isEmpty()
    )


def test_restyling_leaves_other_files_unchanged(export):
    stored_df = export.table(jobs.restyle_site_pages, "site_files").read()
    original_df = FleetExport(export.spark, export.data_dir)["site_files"]
    diff_df = original_df.exceptAll(stored_df.select(*original_df.columns))
    assert stored_df.count() == original_df.count()
    assert collect_sorted(diff_df, "file_id") == collect_sorted(
        export.report(jobs.restyle_site_pages).filter("changed"), "file_id"
    )


def test_rendered_page_contains_language_title_and_article(export):
    for post in export.report(jobs.render_posts).collect():
        head, _, main = post.page_html.partition("<main>\n")
        assert head.startswith(f'<!DOCTYPE html>\n<html lang="{post.lang}">')
        assert f"<h1>{post.site_title}</h1>" in head
        assert main.startswith(f"{post.article_html}</main>")


def test_directory_tree_is_read_recursively(spark, tmp_path):
    root = tmp_path / "my site"
    expected_pages = {
        "index.html": "one\r\ntwo\n",
        "_drafts/.é.HTML": "😀",
        "a/b/c/d/empty.html": "",
    }
    for path, text in {
        **expected_pages,
        "_layouts/post.html": "x",
        "a/b/c/notes.md": "x",
    }.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(text.encode())
    # These synthetic bytes are deliberately invalid UTF-8.
    (root / "broken.html").write_bytes(b"\xff\xfe")

    pages_df = jobs.select_site_pages(spark, root, is_file_tree=True)
    assert dict(collect_sorted(pages_df, "file_path", "file_text")) == {
        **expected_pages,
        "broken.html": "\ufffd\ufffd",
    }
    notes_df = jobs.select_site_pages(
        spark, root, include=["a/*"], exclude=["*.html"], is_file_tree=True
    )
    assert collect_sorted(notes_df, "file_name") == [("notes.md",)]
    plan_between_listing_and_read = get_executed_plan(notes_df).split("MapInArrow")[1]
    assert "RLIKE" in plan_between_listing_and_read
