"""Download the expected files from their publisher into a landing folder, on the executors."""

import uuid
from collections.abc import Iterator
from functools import partial
from http import HTTPStatus
from http.client import HTTPException
from urllib import parse, request

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from kpimart.runtime import checkpointed, register_module_by_value
from kpimart.sources.files import resolve_filesystem
from kpimart.storage.folders import make_folder, qualify_path

register_module_by_value(__name__)

_TIMEOUT_SECONDS = 60
_FETCH_RESULT_SCHEMA = pa.schema(
    [
        ("file_name", pa.string()),
        ("status", pa.string()),
        ("size_bytes", pa.int64()),
        ("error", pa.string()),
    ]
)


def _download(publisher: str, file_name: str) -> bytes:
    if publisher.startswith(("http://", "https://")):
        with request.urlopen(
            f"{publisher}/{parse.quote(file_name)}", timeout=_TIMEOUT_SECONDS
        ) as response:
            return response.read()
    filesystem, path = resolve_filesystem(publisher)
    with filesystem.open_input_file(f"{path}/{file_name}") as file:
        return file.read()


def _write_atomically(content: bytes, folder: str, file_name: str) -> None:
    """Write to a unique temporary file and rename it, so that a failed write cannot corrupt an existing copy."""
    filesystem, path = resolve_filesystem(folder)
    temp_path = f"{path}/{file_name}.{uuid.uuid4().hex}.part"
    with filesystem.open_output_stream(temp_path, compression=None) as file:
        file.write(content)
    filesystem.move(temp_path, f"{path}/{file_name}")


def fetch_file(publisher: str, file_name: str, folder: str) -> dict:
    """Fetch one file and return a status record. The file appears at its final path only once fully written."""
    if "/" in file_name:
        return {
            "file_name": file_name,
            "status": "failed",
            "error": "not a plain file name",
        }
    content = None
    try:
        content = _download(publisher.rstrip("/"), file_name)
        _write_atomically(content, folder, file_name)
    except (OSError, HTTPException) as exc:
        is_missing = (
            isinstance(exc, FileNotFoundError)
            or getattr(exc, "code", None) == HTTPStatus.NOT_FOUND
        )
        if content is None and is_missing:
            return {"file_name": file_name, "status": "not_found"}
        return {
            "file_name": file_name,
            "status": "failed",
            "error": f"{type(exc).__name__}: {exc}",
        }
    return {"file_name": file_name, "status": "fetched", "size_bytes": len(content)}


def _fetch_batches(
    publisher: str, folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        results = [
            fetch_file(publisher, file_name, folder)
            for file_name in batch["file_name"].to_pylist()
        ]
        yield pa.RecordBatch.from_pylist(results, _FETCH_RESULT_SCHEMA)


def fetch_files(
    manifest: DataFrame, publisher: str, folder: str, max_connections: int = 8
) -> DataFrame:
    """Eagerly fetch each ``file_name`` in ``manifest`` from a base URL or source folder into ``folder``.

    Returns each file's ``status``: ``fetched``, ``not_found`` or ``failed``. An unsuccessful fetch does
    not affect other files and leaves any existing copy in place. ``max_connections`` limits the number
    of concurrent downloads from the publisher.
    """
    folder = qualify_path(manifest.sparkSession, folder)
    make_folder(manifest.sparkSession, folder)
    file_names = (
        manifest.select("file_name")
        .repartition(max_connections, "file_name")
        .distinct()
    )
    return checkpointed(
        file_names.mapInArrow(
            partial(_fetch_batches, publisher, folder),
            from_arrow_schema(_FETCH_RESULT_SCHEMA),
        )
    )
