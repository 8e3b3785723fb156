"""Single-file I/O by URI for local paths, object stores, HDFS and HTTP(S)."""

import re
import time
import urllib.error
import urllib.parse
import urllib.request
import uuid
from collections.abc import Iterable

from pyarrow import fs

_URI_PATTERN = re.compile(r"([a-z][a-z0-9]*)://([^/]*)(.*)", re.DOTALL)
_HTTP_MAX_ATTEMPTS = 3
_HTTP_TIMEOUT_SECONDS = 60
# Large enough to fetch the whole header of a cloud-optimised GeoTIFF in one request.
_HTTP_HEAD_BYTES = 32 << 10

_filesystem_cache: dict[tuple[str, str], tuple[fs.FileSystem, str]] = {}


def _locate(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI to a filesystem and path. As in Hadoop, the path is never percent-decoded."""
    uri_match = _URI_PATTERN.fullmatch(uri)
    if not uri_match or uri_match[1] == "file":
        return fs.LocalFileSystem(), re.sub(r"^file:(//)?", "", uri)
    scheme, authority, path = uri_match.groups()
    if (scheme, authority) not in _filesystem_cache:
        root = f"{'s3' if scheme in ('s3a', 's3n') else scheme}://{authority}/"
        _filesystem_cache[scheme, authority] = fs.FileSystem.from_uri(root)
    filesystem, root = _filesystem_cache[scheme, authority]
    return filesystem, root.rstrip("/") + path


def open_file(uri: str):
    """Open a file as a context manager that provides ``size()`` and ``read_at(length, offset)``.

    ``FileNotFoundError`` and ``PermissionError`` are not retryable; other errors may be transient.
    """
    if uri.startswith(("http://", "https://")):
        return HttpFile(uri)
    filesystem, path = _locate(uri)
    try:
        return filesystem.open_input_file(path)
    except OSError as error:
        if re.search("ACCESS_DENIED|PERMISSION_DENIED|is a directory", str(error)):
            raise PermissionError(str(error)) from error
        raise


def read_file(uri: str) -> bytes:
    """Read an entire file as bytes."""
    with open_file(uri) as file:
        return file.read_at(file.size(), 0)


def file_exists(uri: str) -> bool:
    """Return whether a file or folder exists at the URI."""
    filesystem, path = _locate(uri)
    return filesystem.get_file_info(path).type != fs.FileType.NotFound


def list_folder(uri: str) -> list[str]:
    """Return the entry names in a folder, or an empty list if it does not exist."""
    filesystem, path = _locate(uri)
    entries = filesystem.get_file_info(fs.FileSelector(path, allow_not_found=True))
    return [entry.base_name for entry in entries]


def write_file_atomically(uri: str, content: bytes | Iterable[bytes]) -> None:
    """Write a file atomically so that tasks can be retried safely.

    An iterable of chunks is streamed, so the file need not fit in memory.
    """
    filesystem, path = _locate(uri)
    is_bytes = isinstance(content, bytes)
    if is_bytes and filesystem.type_name in ("s3", "gcs"):
        # No staging file is needed: object store uploads become visible only once complete.
        with filesystem.open_output_stream(path, compression=None) as stream:
            stream.write(content)
        return
    folder = path.rpartition("/")[0] or "."
    staging_path = f"{folder}/.{uuid.uuid4().hex}.partial"
    filesystem.create_dir(folder)
    with filesystem.open_output_stream(staging_path, compression=None) as stream:
        stream.writelines([content] if is_bytes else content)
    filesystem.move(staging_path, path)


class HttpFile:
    """A random-access file backed by HTTP(S) range requests."""

    def __init__(self, url: str):
        self._url = urllib.parse.quote(url, safe="%/:?&=+@,;~")
        self._head, self._size = self._fetch(0, _HTTP_HEAD_BYTES)

    def __enter__(self):
        return self

    def __exit__(self, *_):
        self._head = b""

    def size(self) -> int:
        """Return the file size in bytes."""
        return self._size

    def read_at(self, length: int, offset: int) -> bytes:
        """Read up to ``length`` bytes starting at ``offset``."""
        if not length or min(offset + length, self._size) <= len(self._head):
            return self._head[offset : offset + length]
        return self._fetch(offset, length)[0]

    def _fetch(self, offset: int, length: int) -> tuple[bytes, int]:
        """Fetch a byte range and the file size. Servers without range support send all bytes."""
        headers = {"Range": f"bytes={offset}-{offset + length - 1}"}
        request = urllib.request.Request(self._url, headers=headers)
        for attempt in range(1, _HTTP_MAX_ATTEMPTS + 1):
            try:
                with urllib.request.urlopen(
                    request, timeout=_HTTP_TIMEOUT_SECONDS
                ) as response:
                    body = response.read()
                    byte_range = response.headers.get("Content-Range")
                    return body, (
                        int(byte_range.rpartition("/")[2]) if byte_range else len(body)
                    )
            except OSError as error:
                status = (
                    error.code if isinstance(error, urllib.error.HTTPError) else None
                )
                if status in (404, 410):
                    raise FileNotFoundError(self._url) from error
                if status == 416:
                    return b"", 0
                if status in (400, 401, 403):
                    raise PermissionError(f"HTTP status {status}") from error
                if attempt == _HTTP_MAX_ATTEMPTS:
                    raise
                time.sleep(2**attempt / 10)
