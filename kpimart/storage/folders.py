"""Folder and marker file utilities for any Hadoop file system configured in the session."""

import re

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def escape_glob(location: str) -> str:
    """Escape glob characters in ``location`` so that Spark readers treat it as a literal path."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", location)


def validate_folder_name(name: str) -> str:
    """Validate that ``name`` is a single folder name, safe from path traversal, and return it."""
    if not re.fullmatch(r"\w[\w.-]*", name):
        raise ValueError(f"not usable as a folder name: {name!r}")
    return name


def make_folder(spark: SparkSession, location: str) -> None:
    filesystem, path = _resolve(spark, location)
    filesystem.mkdirs(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as an absolute path with a scheme, so that it resolves the same way on every node."""
    filesystem, path = _resolve(spark, location)
    return filesystem.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    filesystem, path = _resolve(spark, location)
    return filesystem.exists(path)


def list_entry_names(spark: SparkSession, location: str) -> list[str]:
    """Return a folder's entry names, or an empty list if it does not exist. Intended for small folders."""
    filesystem, path = _resolve(spark, location)
    return (
        [entry.getPath().getName() for entry in filesystem.listStatus(path)]
        if filesystem.exists(path)
        else []
    )


def get_size_bytes(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    filesystem, path = _resolve(spark, location)
    return filesystem.getContentSummary(path).getLength()


def write_marker(spark: SparkSession, location: str, text: str) -> None:
    filesystem, path = _resolve(spark, location)
    stream = filesystem.create(path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_marker(spark: SparkSession, location: str) -> str:
    """Return the contents of a marker file, or an empty string if it does not exist."""
    filesystem, path = _resolve(spark, location)
    if not filesystem.exists(path):
        return ""
    stream = filesystem.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
