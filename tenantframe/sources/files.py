"""Small-file I/O on any file system available through Spark's Hadoop configuration."""

import uuid

from pyspark.sql import SparkSession


class Location:
    """A file or folder path. Used for table metadata and file listings; row data always goes through Spark."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def absolute(self) -> str:
        return self._fs.makeQualified(self._path).toString()

    def uri(self) -> str:
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    def child_names(self) -> list[str]:
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def fingerprint(self) -> str:
        """Return a string that changes when files at this path are added, removed or replaced."""
        status = self._fs.getFileStatus(self._path)
        if status.isFile():
            return f"{self.absolute()}:{status.getLen()}:{status.getModificationTime()}"
        # Object stores have no folder modification time, so hash the file listing. No file content is read.
        files_df = self.spark.read.load(
            self.path, "binaryFile", recursiveFileLookup=True
        )
        return f"{self.absolute()}:{files_df.selectExpr('bit_xor(xxhash64(path, length, modificationTime))').first()[0]}"

    def file_sizes(self) -> dict[str, int]:
        """Return data file sizes, keyed and sorted by relative path. Spark lists the files in parallel."""
        prefix = f"{self.absolute()}/"
        files_df = self.spark.read.load(
            self.path, "binaryFile", recursiveFileLookup=True
        ).select("path", "length")
        return {
            path.removeprefix(prefix): size
            for path, size in sorted(files_df.collect())
            if path.startswith(prefix)
        }

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str, staging_folder: str) -> None:
        """Create this file atomically. Raises ``FileExistsError`` if it already exists."""
        staged_file = Location(self.spark, f"{staging_folder}/{uuid.uuid4().hex}")
        stream = self._fs.create(staged_file._path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        staged_file.move_to(self)

    def move_to(self, target: "Location") -> None:
        """Rename to ``target`` without overwriting it."""
        self._fs.mkdirs(target._path.getParent())
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise FileExistsError(target.path)


_created_folders: set[str] = set()


def new_folder_path(parent: str) -> str:
    """Return a folder path under ``parent`` that is unique across runs and tasks."""
    path = f"{parent}/{uuid.uuid4().hex}"
    _created_folders.add(path)
    return path


def delete_owned_folder(spark: SparkSession, path: str) -> bool:
    """Delete a folder only if this run created it. Return True if the folder no longer exists."""
    location = Location(spark, path)
    if path in _created_folders:
        location._fs.delete(location._path, True)
        _created_folders.remove(path)
    return not location.exists()
