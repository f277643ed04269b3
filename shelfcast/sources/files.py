"""Helpers for directories and small marker files on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def full_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, as required by non-Spark readers."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a directory's direct children, or an empty list if it is missing."""
    fs, hadoop_path = _locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory, raising ``FileExistsError`` if it already exists."""
    fs, hadoop_path = _locate(spark, folder)
    if fs.exists(hadoop_path):
        raise FileExistsError(folder)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"could not create {folder}")


class TemporaryFolder:
    """A temporary directory under ``parent``, deleted on application exit if not removed earlier.

    These directories are the only data this library ever deletes.
    """

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/shelfcast-{uuid.uuid4().hex}"
        make_folder(spark, self.path)
        self._system, self._location = _locate(spark, self.path)
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small UTF-8 file."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file atomically by writing a temporary file and renaming it."""
    fs, hadoop_path = _locate(spark, path)
    temp_path = hadoop_path.suffix(".draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not create {path}")
