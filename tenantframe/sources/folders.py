"""Reader that loads a directory tree of documents as a DataFrame."""

import itertools
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, xxhash64

from tenantframe.session import (
    map_batches,
    get_shuffle_partitions,
    create_small_dataframe,
)
from tenantframe.sources.files import Location

_ENTRY_SCHEMA = "file_path string, is_folder boolean"
_FILES_PER_BATCH = 64


def read_file_tree(
    spark: SparkSession, root: str, site_id: int = 0, where: Column | str = "true"
) -> DataFrame:
    """Read the files under ``root`` as one site, with one row per file holding its relative path and full text.

    Only files whose ``file_path`` matches ``where`` are opened. Invalid UTF-8 bytes are decoded as the replacement
    character. Spark's built-in readers skip names starting with an underscore or a dot, which sites use for drafts
    and settings, so the executors list and read the files directly.
    """
    uri = Location(spark, str(root)).uri().replace("s3a://", "s3://", 1)
    entries_df = create_small_dataframe(spark, [("", True)], _ENTRY_SCHEMA)
    # List the first two levels non-recursively, to get enough subtrees to distribute across tasks.
    for recursive in (False, False, True):
        listing_df = map_batches(
            entries_df, partial(_list_folders, uri, recursive), _ENTRY_SCHEMA
        )
        entries_df = listing_df.repartition(get_shuffle_partitions(spark), "file_path")
    site_col = lit(site_id).cast("bigint")
    return map_batches(
        entries_df.filter(where),
        partial(_read_files, uri),
        "file_path string, file_text string",
    ).select(
        xxhash64(site_col, "file_path").alias("file_id"),
        site_col.alias("site_id"),
        "file_path",
        "file_text",
    )


def _list_folders(
    uri: str, recursive: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = fs.FileSystem.from_uri(uri)
    prefix = root.rstrip("/") + "/"
    for batch in batches:
        entries = [entry for entry in batch.to_pylist() if not entry["is_folder"]]
        for folder in batch.filter(batch["is_folder"])["file_path"].to_pylist():
            entries += (
                {
                    "file_path": child.path.removeprefix(prefix),
                    "is_folder": not child.is_file,
                }
                for child in filesystem.get_file_info(
                    fs.FileSelector(prefix + folder, recursive=recursive)
                )
                if child.is_file
                or (child.type == fs.FileType.Directory and not recursive)
            )
        yield pa.RecordBatch.from_pylist(entries, batch.schema)


def _read_files(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = fs.FileSystem.from_uri(uri)

    def read_text(path: str) -> str:
        with filesystem.open_input_file(f"{root.rstrip('/')}/{path}") as stream:
            return stream.read().decode(errors="replace")

    for batch in batches:
        for paths in itertools.batched(
            batch["file_path"].to_pylist(), _FILES_PER_BATCH
        ):
            yield pa.record_batch(
                {"file_path": paths, "file_text": list(map(read_text, paths))}
            )
