"""Hadoop FileSystem helpers that use the path's file system and the session's credentials."""

import re
from collections.abc import Iterable
from contextlib import closing
from urllib.parse import unquote
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it doesn't exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def hidden_paths(spark: SparkSession, folder: str) -> list[str]:
    """Recursively list the paths that Spark readers skip: names starting with `_` or `.`.

    Empty marker files are excluded.
    """
    fs, _ = _resolve_hadoop_path(spark, folder)

    def glob_status(pattern: str) -> JavaObject:
        return fs.globStatus(_resolve_hadoop_path(spark, pattern)[1]) or []

    hidden_paths = []
    dir_glob = re.sub(r"[][*?{}\\]", r"\\\g<0>", qualify_path(spark, folder))
    while len(glob_status(f"{dir_glob}/*")):
        for status in glob_status(f"{dir_glob}/[_.]*"):
            # Spark still reads partition directories such as "_day=1".
            is_partition_dir = re.match("_.*=", status.getPath().getName())
            if not is_partition_dir and (status.isDirectory() or status.getLen()):
                hidden_paths.append(status.getPath().toString())
        dir_glob += "/[^_.]*"
    return hidden_paths


def parquet_rows(spark: SparkSession, uris: Iterable[str]) -> int:
    """Sum the row counts in the footers of the given Parquet files."""
    reader_cls, input_file_cls, path_cls = (
        getattr(spark._jvm, f"org.apache.{class_name}")
        for class_name in (
            "parquet.hadoop.ParquetFileReader",
            "parquet.hadoop.util.HadoopInputFile",
            "hadoop.fs.Path",
        )
    )
    conf = spark._jsc.hadoopConfiguration()
    row_count = 0
    for uri in uris:
        with closing(
            reader_cls.open(input_file_cls.fromPath(path_cls(unquote(uri)), conf))
        ) as reader:
            row_count += reader.getRecordCount()
    return row_count


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory, failing if the target already exists."""
    fs, source = _resolve_hadoop_path(spark, path)
    _, target = _resolve_hadoop_path(spark, new_path)
    if fs.exists(target) or not fs.rename(source, target):
        raise FileExistsError(new_path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file, failing if it already exists."""
    fs, temp_file = _resolve_hadoop_path(
        spark, temp_path := f"{path}.{uuid4().hex}.draft"
    )
    stream = fs.create(temp_file, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    rename(spark, temp_path, path)


class OwnedDirectory:
    """A new, uniquely named directory that its creator can safely delete."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.path = f"{parent}/tastemill-{uuid4().hex}"
        self._file_system, self._location = _resolve_hadoop_path(spark, self.path)
        self._file_system.mkdirs(self._location)

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._file_system.delete(self._location, True)


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
