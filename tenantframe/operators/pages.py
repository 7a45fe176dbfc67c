"""Document-level transformations for static site files: page filtering, stylesheet inlining and rendering."""

import re
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_size,
    call_function,
    coalesce,
    col,
    concat,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    split,
    substr,
    when,
)

from tenantframe.functions import is_true
from tenantframe.functions.clock import format_date
from tenantframe.functions.numbers import coalesce_zero
from tenantframe.functions.text import fill_template, matches_wildcard, default_if_empty
from tenantframe.operators.joins import lookup, union_all

# Site conventions: the stylesheet path, the settings file path and the fallback language.
STYLESHEET_PATH = "style.css"
SETTINGS_PATH = "_config.yml"
DEFAULT_LANGUAGE = "en-US"

# Template and line separator for an inlined stylesheet.
STYLE_BLOCK_TEMPLATE = "{start}\n    <style>\n        {lines}\n    </style>\n    {end}"
STYLE_LINE_SEPARATOR = "\r\n        "

# Templates for a post, its tags and the enclosing page.
ARTICLE_TEMPLATE = (
    "<small>{date}</small>\n<h1>{title}</h1>\n\n{file_text}\n\n{tag_block}\n"
)
TAG_BLOCK_TEMPLATE = "\n  <small>tags: <em>{tags}</em></small>\n"
TAG_SEPARATOR = "</em> - <em>"
PAGE_TEMPLATE = """<!DOCTYPE html>
<html lang="{lang}">
<head>
<meta charset="utf-8">
<title>{site_title}</title>
<link rel="stylesheet" href="/style.css">
</head>
<body>
<header><h1>{site_title}</h1></header>
<main>
{article_html}</main>
</body>
</html>
"""

_LINE_BREAK = r"(\r\n|\n|\r)"


class PathFilter(NamedTuple):
    """Selects paths that match at least one ``include`` wildcard pattern and no ``exclude`` pattern."""

    include: tuple[str, ...] = ("*.html",)
    exclude: tuple[str, ...] = ("*_layouts*",)

    def matches(self) -> Column:
        def matches_any(patterns: tuple[str, ...]) -> Column:
            return reduce(
                Column.__or__,
                (matches_wildcard("file_path", p) for p in patterns),
                lit(False),
            )

        return matches_any(self.include) & ~matches_any(self.exclude)


class Markers(NamedTuple):
    """Start and end delimiters of a generated block. Matching is ASCII case-insensitive."""

    start: str = "<!-- CSS -->"
    end: str = "<!-- End CSS -->"


DEFAULT_PAGE_FILTER = PathFilter()
STYLE_MARKERS = Markers()


def find_pages_missing_markers(
    pages_df: DataFrame, markers: Markers = STYLE_MARKERS
) -> DataFrame:
    """Return pages missing either marker, with ``has_start`` and ``has_end`` flags."""
    marker_flags = {
        f"has_{side}": is_true(col("file_text").rlike(f"(?i){re.escape(marker)}"))
        for side, marker in markers._asdict().items()
    }
    return pages_df.withColumns(marker_flags).filter("NOT (has_start AND has_end)")


def replace_marked_blocks(
    pages_df: DataFrame, fragment_col: str, markers: Markers = STYLE_MARKERS
) -> DataFrame:
    """Replace each span from a start marker to the next end marker with the literal text in ``fragment_col``.

    Overwrites ``file_text`` and adds ``blocks`` and ``changed``. A null fragment leaves the page unchanged.
    """
    start, end = map(re.escape, markers)
    text = col("file_text")
    # Search only up to the last end marker to avoid quadratic time on pages with many unclosed start markers.
    prefix = when(
        col(fragment_col).isNotNull(), regexp_extract(text, rf"(?is)\A.*{end}", 0)
    )
    suffix = substr(text, length("_closed") + 1)
    new_text = coalesce(
        concat(call_function("array_join", "_kept", fragment_col), suffix), text
    )
    return (
        pages_df.withColumn("_closed", prefix)
        .withColumn("_kept", split("_closed", f"(?is){start}.*?{end}"))
        .withColumns(
            {"_new": new_text, "blocks": coalesce_zero(array_size("_kept") - 1)}
        )
        .withColumns(
            {"file_text": col("_new"), "changed": ~text.eqNullSafe(col("_new"))}
        )
        .drop("_closed", "_kept", "_new")
    )


def inline_stylesheets(
    files_df: DataFrame,
    page_filter: PathFilter = DEFAULT_PAGE_FILTER,
    markers: Markers = STYLE_MARKERS,
) -> DataFrame:
    """Inline each site's stylesheet into its pages. Returns all files, with pages flagged by ``is_page``."""
    lines = regexp_replace(
        regexp_replace("file_text", rf"{_LINE_BREAK}\z", ""),
        _LINE_BREAK,
        STYLE_LINE_SEPARATOR,
    )
    fragment = fill_template(
        STYLE_BLOCK_TEMPLATE,
        start=lit(markers.start),
        lines=lines,
        end=lit(markers.end),
    )
    stylesheets_df = files_df.filter(col("file_path") == STYLESHEET_PATH).filter(
        "file_text IS NOT NULL"
    )
    fragments_df = stylesheets_df.select("site_id", fragment.alias("fragment"))
    flagged_df = files_df.withColumn("is_page", is_true(page_filter.matches()))
    joined_df = union_all(
        [
            lookup(flagged_df.filter("is_page"), fragments_df, "site_id"),
            flagged_df.filter("NOT is_page"),
        ]
    )
    return replace_marked_blocks(joined_df, "fragment", markers).drop("fragment")


def render_posts(files_df: DataFrame) -> DataFrame:
    """Render each post to ``article_html`` and, with its site's layout, to ``page_html``. HTML is not escaped."""
    settings_df = files_df.filter(col("file_path") == SETTINGS_PATH).selectExpr(
        "site_id", "front_matter.lang AS lang", "front_matter.title AS site_title"
    )
    tags = col("front_matter.tags")
    article_html = fill_template(
        ARTICLE_TEMPLATE,
        date=format_date("front_matter.post_date"),
        title=col("front_matter.title"),
        tag_block=when(
            tags.isNotNull(),
            fill_template(TAG_BLOCK_TEMPLATE, tags=array_join(tags, TAG_SEPARATOR, "")),
        ),
    )
    return (
        lookup(files_df.filter("front_matter.layout = 'post'"), settings_df, "site_id")
        .select(
            "file_id",
            "site_id",
            "file_path",
            default_if_empty("lang", lit(DEFAULT_LANGUAGE)).alias("lang"),
            default_if_empty("site_title", col("site_name")).alias("site_title"),
            article_html.alias("article_html"),
        )
        .withColumn("page_html", fill_template(PAGE_TEMPLATE))
    )
