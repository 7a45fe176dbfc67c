"""Jobs that select, restyle and render the pages of many static sites."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring_index

from tenantframe.operators import pages
from tenantframe.operators.pages import DEFAULT_PAGE_FILTER, PathFilter
from tenantframe.sources.fleet import FleetExport
from tenantframe.sources.folders import read_file_tree
from tenantframe.sources.table import JobOutputs


def select_site_pages(
    spark: SparkSession,
    data_dir: str,
    include: Sequence[str] = DEFAULT_PAGE_FILTER.include,
    exclude: Sequence[str] = DEFAULT_PAGE_FILTER.exclude,
    is_file_tree: bool = False,
) -> DataFrame:
    """Select whole files by path glob patterns, at any directory depth.

    If ``is_file_tree`` is set, ``data_dir`` is the root directory of one site instead of an export.
    """
    path_matches = PathFilter(tuple(include), tuple(exclude)).matches()
    files = (
        read_file_tree(spark, data_dir, where=path_matches)
        if is_file_tree
        else FleetExport(spark, data_dir)["site_files"]
    )
    return files.filter(path_matches).select(
        "file_id",
        "site_id",
        "file_path",
        substring_index("file_path", "/", -1).alias("file_name"),
        "file_text",
    )


def missing_style_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pages that cannot be restyled because a style marker is missing."""
    unmarked_pages = pages.find_pages_missing_markers(
        FleetExport(spark, data_dir)["site_files"].filter(DEFAULT_PAGE_FILTER.matches())
    )
    return unmarked_pages.select(
        "file_id", "site_id", "file_path", "has_start", "has_end"
    )


def restyle_site_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Inline each site's current stylesheet between the style markers of its pages, and write all files."""
    restyled_files = pages.inline_stylesheets(
        FleetExport(spark, data_dir)["site_files"]
    )
    stored_df = JobOutputs(spark, out_dir).table("site_files").replace(restyled_files)
    return stored_df.filter("is_page").selectExpr(
        "file_id", "file_text AS new_text", "blocks", "changed"
    )


def render_posts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Render each post's date, title, content and tags with the post layout and its site's layout."""
    rendered_posts = pages.render_posts(FleetExport(spark, data_dir)["site_files"])
    return (
        JobOutputs(spark, out_dir)
        .table("rendered_posts")
        .replace(rendered_posts)
        .drop("site_id", "file_path")
    )
