"""Read landed files as rows of ``path``, ``landed_at`` and ``content``.

The same schema is used for folders, file streams and the Parquet archive that stores
millions of small files. Paths have the form ``<folder name>/<file name>``.
"""

import os
import re
from collections.abc import Iterator, Sequence
from contextlib import suppress
from functools import partial, reduce
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, timestamp_micros
from pyspark.sql.pandas.types import from_arrow_schema

from kpimart.functions.text import extract_parent_dir
from kpimart.runtime import register_module_by_value
from kpimart.storage.folders import exists, make_folder, qualify_path

register_module_by_value(__name__)

# Landing folders for initial deliveries and corrections.
LANDING, RESENT = "landing", "resent"

FILE_SCHEMA = "path string, landed_at timestamp_ntz, content binary"
_LISTING_SCHEMA = pa.schema({"name": pa.string(), "modified": pa.int64()})
_NAMES_PER_BATCH = 10_000
_BYTES_PER_BATCH = 16 << 20


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Return a location's file system and path for use on executors. A ``file:`` path must be a shared mount."""
    scheme, colon, path = location.partition(":")
    if not colon or "/" in scheme:
        return fs.LocalFileSystem(), os.path.abspath(location)
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + path.lstrip("/")
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", location))


def _iter_file_entries(folder: str) -> Iterator[tuple[str, int]]:
    """Yield the name and mtime (microseconds) of each file directly in ``folder``. Local folders are listed lazily."""
    filesystem, path = resolve_filesystem(folder)
    if isinstance(filesystem, fs.LocalFileSystem):
        with os.scandir(path) as entries:
            for entry in entries:
                # An upload may be renamed between the listing and the stat call.
                with suppress(FileNotFoundError):
                    if entry.is_file():
                        yield entry.name, entry.stat().st_mtime_ns // 1000
    else:
        file_infos = filesystem.get_file_info(fs.FileSelector(path))
        yield from (
            (info.base_name, info.mtime_ns // 1000)
            for info in file_infos
            if info.is_file
        )


def _list_file_batches(
    folder: str, _: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    entries = _iter_file_entries(folder)
    while chunk := list(islice(entries, _NAMES_PER_BATCH)):
        yield pa.RecordBatch.from_struct_array(
            pa.array(chunk, pa.struct(_LISTING_SCHEMA))
        )


def _try_read_bytes(filesystem: fs.FileSystem, path: str) -> bytes | None:
    try:
        with filesystem.open_input_file(path) as file:
            return file.read()
    except (FileNotFoundError, PermissionError):
        return None


def _add_content(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, base_path = resolve_filesystem(folder)
    for batch in batches:
        contents, buffered_bytes = [], 0
        for end, path in enumerate(batch["path"].to_pylist(), 1):
            contents.append(
                _try_read_bytes(filesystem, f"{base_path}/{_basename(path)}")
            )
            buffered_bytes += len(contents[-1] or b"")
            if buffered_bytes >= _BYTES_PER_BATCH or end == len(batch):
                yield batch[end - len(contents) : end].append_column(
                    "content", pa.array(contents, pa.binary())
                )
                contents, buffered_bytes = [], 0


def _basename(path: str) -> str:
    return path.rpartition("/")[2]


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``path`` of every file directly in ``folder``, with its modification time as ``landed_at``.

    Spark's built-in file sources skip empty files, such as interrupted uploads, and names that
    start with a dot or an underscore. This listing runs on an executor and includes them.
    """
    qualified_path = qualify_path(spark, folder)
    if not exists(spark, qualified_path):
        raise FileNotFoundError(f"no folder {folder}")
    listing_df = spark.range(1, numPartitions=1).mapInArrow(
        partial(_list_file_batches, qualified_path), from_arrow_schema(_LISTING_SCHEMA)
    )
    return listing_df.select(
        concat(lit(f"{_basename(qualified_path)}/"), "name").alias("path"),
        timestamp_micros("modified").cast("timestamp_ntz").alias("landed_at"),
    )


def read_file_contents(listing_df: DataFrame, folder: str) -> DataFrame:
    """Add a ``content`` column to the output of ``list_folder``. It is null for missing or inaccessible files."""
    spark = listing_df.sparkSession
    # The listing is small but the files are not, so fix the partition count to stop Spark from coalescing.
    repartitioned_df = listing_df.repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions")), "path"
    )
    return repartitioned_df.select("path", "landed_at").mapInArrow(
        partial(_add_content, qualify_path(spark, folder)), FILE_SCHEMA
    )


def scan_folders(spark: SparkSession, *folders: str) -> DataFrame:
    """Read every file directly in ``folders``. Each folder is listed once; reads are distributed across executors."""
    paths = [qualify_path(spark, folder) for folder in folders]
    if len(set(map(_basename, paths))) < len(paths):
        raise ValueError(
            f"folders of the same name would give their files the same paths: {folders}"
        )
    return reduce(
        DataFrame.unionByName,
        (read_file_contents(list_folder(spark, path), path) for path in paths),
    )


def filter_by_folders(files_df: DataFrame, folders: Sequence[str]) -> DataFrame:
    """Return the files whose parent folder is one of ``folders``."""
    return files_df.filter(extract_parent_dir(col("path")).isin(*folders))


def _write_files(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, base_path = resolve_filesystem(root)
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            with filesystem.open_output_stream(
                f"{base_path}/{path}", compression=None
            ) as file:
                file.write(content.as_buffer())
        yield batch.select(["path"])


def restore_folders(
    archive_df: DataFrame, folders: Sequence[str], root: str
) -> list[str]:
    """Restore archived folders under ``root`` with their original contents, and return their paths.

    Files are written on the executors. Task retries are idempotent because they rewrite the same bytes.
    """
    root = qualify_path(archive_df.sparkSession, root)
    restored_paths = [f"{root}/{folder}" for folder in folders]
    for folder in restored_paths:
        make_folder(archive_df.sparkSession, folder)
    files_df = filter_by_folders(archive_df, folders).select("path", "content")
    files_df.mapInArrow(partial(_write_files, root), "path string").write.format(
        "noop"
    ).mode("append").save()
    return restored_paths
