"""Executor-side helpers for transferring whole files, for which Spark has no sink.

Paths are fully qualified and accessed through Arrow's file systems (local, HDFS, S3, GCS, Azure). A *payload*
is a row that holds either a file's bytes in ``content`` or its location in ``path``.
"""

import http.client
import io
import os
import shutil
import time
import urllib.error
import urllib.request
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from http import HTTPStatus
from typing import BinaryIO
from urllib.parse import quote

from pyarrow import fs

_ARROW_SCHEME_ALIASES = {"s3a": "s3", "s3n": "s3"}
_COPY_CHUNK_BYTES = 1 << 20
_BUFFER_BYTES = 1 << 16
_URL_SAFE_CHARS = "%/:=&?~#+!$,;'@()*[]"
_RETRYABLE_STATUSES = (HTTPStatus.TOO_MANY_REQUESTS, HTTPStatus.SERVICE_UNAVAILABLE)
_MAX_RETRY_DELAY_SECONDS = 60


class SourceReadError(Exception):
    """Raised when reading from a source fails. It does not imply that the content is corrupt."""


class _SourceStream:
    """Stream wrapper that raises ``SourceReadError`` on read failures, to distinguish them from consumer errors."""

    def __init__(self, stream):
        self._stream = stream

    def __getattr__(self, name):
        return getattr(self._stream, name)

    def __enter__(self):
        return self

    def __exit__(self, *_):
        self._stream.close()

    def read(self, size: int = -1) -> bytes:
        try:
            data = self._stream.read(None if size < 0 else size)
        except (OSError, http.client.HTTPException) as error:
            raise SourceReadError(str(error)) from error
        if size and not data and getattr(self._stream, "length", None):
            raise SourceReadError("the answer is shorter than announced")
        return data


def locate(path: str) -> tuple[fs.FileSystem, str]:
    scheme, _, remainder = path.partition(":")
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEME_ALIASES.get(scheme, scheme)}:{quote(remainder, safe='/:@')}"
    )


def open_payload(row: dict) -> BinaryIO:
    """Open a payload as a seekable stream. A file at ``path`` is read lazily, so it can be of any size."""
    if "content" in row:
        return io.BytesIO(row["content"])
    filesystem, path = locate(row["path"])
    return _SourceStream(filesystem.open_input_file(path))


@contextmanager
def whole_file(destination: str) -> Iterator[BinaryIO]:
    """Open a stream that writes a file atomically, so that failed or retried tasks are safe."""
    filesystem, path = locate(destination)
    parent_dir = path.rpartition("/")[0]
    filesystem.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.part"
    try:
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=_BUFFER_BYTES
        ) as target:
            yield target
    except SourceReadError:
        filesystem.delete_file(temp_path)
        raise
    filesystem.move(temp_path, path)


def write_file(source: BinaryIO, destination: str) -> int:
    """Copy a stream to a file atomically and return its size in bytes."""
    with whole_file(destination) as target:
        shutil.copyfileobj(source, target, _COPY_CHUNK_BYTES)
        return target.tell()


def _has_same_content(source: BinaryIO, path: str) -> bool:
    filesystem, path = locate(path)
    if filesystem.get_file_info(path).size != source.seek(0, io.SEEK_END):
        return False
    source.seek(0)
    with filesystem.open_input_file(path) as existing:
        return all(
            chunk == existing.read(len(chunk))
            for chunk in iter(partial(source.read, _COPY_CHUNK_BYTES), b"")
        )


def land_payload(row: dict, root: str) -> Iterator[dict]:
    """Write a payload to its ``destfile`` under ``root``.

    An identical existing file is left untouched, so that it is not picked up as new.
    """
    destination = f"{root}/{row['destfile']}"
    with open_payload(row) as source:
        if not _has_same_content(source, destination):
            source.seek(0)
            write_file(source, destination)
        yield {"n_bytes": source.tell()}


def _open_url_with_retries(url: str, timeout: float, retries: int):
    """Open a URL, retrying on HTTP 429 and 503 after the ``Retry-After`` delay or with exponential backoff."""
    for attempt in range(retries + 1):
        try:
            return urllib.request.urlopen(
                quote(url, safe=_URL_SAFE_CHARS), timeout=timeout
            )
        except urllib.error.HTTPError as error:
            if error.code not in _RETRYABLE_STATUSES or attempt == retries:
                raise
            retry_after = error.headers.get("Retry-After", "")
            time.sleep(
                min(
                    int(retry_after) if retry_after.isdecimal() else 2**attempt,
                    _MAX_RETRY_DELAY_SECONDS,
                )
            )


def download(
    row: dict, spool: str, schemes: Sequence[str], timeout: float, retries: int = 0
) -> Iterator[dict]:
    """Download the row's ``url`` into the ``spool`` directory. A failed download yields no row."""
    if row["url"].partition(":")[0].lower() not in schemes:
        return
    try:
        response = _open_url_with_retries(row["url"], timeout, retries)
    except (OSError, ValueError, http.client.HTTPException):
        return
    download_path = f"{spool}/{uuid.uuid4().hex}"
    try:
        with _SourceStream(response) as source:
            write_file(source, download_path)
    except SourceReadError:
        return
    yield {"answer": download_path}


def scan_subfolders(row: dict) -> Iterator[dict]:
    """Lazily yield the subdirectory names of a locally mounted ``folder``, or nothing if it does not exist."""
    if os.path.isdir(path := locate(row["folder"])[1]):
        with os.scandir(path) as entries:
            yield from ({"name": entry.name} for entry in entries if entry.is_dir())


def get_file_status(row: dict) -> Iterator[dict]:
    """Yield the size and modification time of the file at ``path``, or nothing if there is no such file."""
    filesystem, path = locate(row["path"])
    file_info = filesystem.get_file_info(path)
    if file_info.type == fs.FileType.File:
        yield {"n_bytes": file_info.size, "modified_ns": file_info.mtime_ns}
