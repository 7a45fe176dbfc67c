"""Scratch storage in the cluster's shared folder, for intermediate results that must survive executor loss."""

import atexit
import shutil
import tempfile
import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tenantframe.sources.files import delete_owned_folder, new_folder_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_shared_folder_lock = threading.Lock()
_scratch_folders: list[str] = []


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    with _shared_folder_lock:
        folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
        if folder:
            return folder.rstrip("/")
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="tenantframe-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
        sc.setCheckpointDir(folder)
        return sc.getCheckpointDir()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet in the shared folder and read them back.

    This truncates the lineage, survives executor loss, and gives downstream joins accurate size statistics.
    """
    _scratch_folders.append(path := _new_scratch_path(rows.sparkSession))
    return _write_and_read_back(rows, path)


@contextmanager
def briefly_stored(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the files when the context exits. Intended for long-running processes."""
    path = _new_scratch_path(rows.sparkSession)
    try:
        yield _write_and_read_back(rows, path)
    finally:
        delete_owned_folder(rows.sparkSession, path)


def release_scratch(spark: SparkSession) -> None:
    """Delete the files that ``materialize`` has written so far. Call this once all results have been consumed."""
    while _scratch_folders:
        delete_owned_folder(spark, _scratch_folders.pop())


def _new_scratch_path(spark: SparkSession) -> str:
    return new_folder_path(f"{get_shared_folder(spark)}/scratch")


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
