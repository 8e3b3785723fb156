"""Build WARC 1.1 records as DataFrame rows, and read and write ``.warc.gz`` files.

Each record is a row with two binary columns. ``header`` holds the exact bytes before the payload:
the WARC fields and, if the block is an HTTP message, its HTTP header. ``payload`` holds the rest.
"""

import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    format_string,
    length,
    lit,
    md5,
    nullif,
    regexp_extract,
    regexp_replace,
    rtrim,
    sha1,
    sha2,
    substring_index,
    when,
)

from tilewright.formats.files import open_file, write_file_atomically
from tilewright.functions.columns import ColumnOrName, as_column
from tilewright.kernels import map_batches, map_rows
from tilewright.operators.joins import join_lookup
from tilewright.runtime import get_parallelism, qualify_path, materialize

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BLANK_LINE = b"\r\n\r\n"
_CONTENT_LENGTH = re.compile(rb"\r\ncontent-length:[ \t]*(\d+)", re.IGNORECASE)
_HTTP_CONTENT_TYPE = re.compile(
    rb"\r\ncontent-type:[ \t]*application/http", re.IGNORECASE
)
_FILE_BYTES = 32 << 20
_READ_BYTES = 1 << 20
_GZIP_WBITS = 31


def build_page_records(
    pages: DataFrame, min_revisit_bytes: int = 1000, date: str = "1970-01-01T00:00:00Z"
) -> DataFrame:
    """Build a WARC record, captured at ``date``, for each row of ``page_id``, ``url`` and ``html``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id gets a
    response record and the others get revisit records that refer to it and have no payload. Smaller
    payloads always get response records.

    Null html becomes an empty payload, a null url becomes ``about:blank``, and whitespace and
    control characters in a url become ``%20``. A null id sorts lowest and omits the ``Page-ID``
    field. Duplicate rows produce duplicate records. Other columns are ignored.
    """
    payload = coalesce(col("html").cast("binary"), lit(b"")).alias("payload")
    rows = pages.select("page_id", "url", payload).withColumn(
        "digest", sha2("payload", 256)
    )
    by_digest = rows.filter(length("payload") >= min_revisit_bytes).groupBy("digest")
    digest_stats = by_digest.agg(
        F.max("page_id").alias("original"), count("*").alias("n_pages")
    )
    rows = join_lookup(
        rows, digest_stats.filter("n_pages > 1").drop("n_pages"), ["digest"], "left"
    )

    is_revisit = col("original").isNotNull() & ~col("original").eqNullSafe(
        col("page_id")
    )
    http_header = format_string(_HTTP_HEADER, length("payload"))
    stored_payload = when(is_revisit, lit(b"")).otherwise(col("payload"))
    uri = regexp_replace(coalesce("url", lit("about:blank")), r"[\x00-\x20\x7F]", "%20")
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id"),
        "WARC-Date": lit(date),
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": concat(lit("sha1:"), sha1("payload")),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id("original")),
        "Page-ID": col("page_id"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length(http_header) + length(stored_payload),
    }
    lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    header = concat_ws("\r\n", lit("WARC/1.1"), *lines, lit(""), http_header)
    return rows.select(
        header.cast("binary").alias("header"), stored_payload.alias("payload")
    )


def _record_id(page_id_col: str) -> Column:
    """Build a name-based UUID from page id and payload, so a revisit can derive its target's id."""
    md5_hex = md5(concat_ws(" ", col(page_id_col).cast("string"), "digest"))
    return regexp_replace(
        md5_hex, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def header_field(name: str, header: ColumnOrName = "header") -> Column:
    """Extract a WARC header field by case-insensitive name, or null if it is missing."""
    fields = substring_index(as_column(header).cast("string"), _BLANK_LINE.decode(), 1)
    value = regexp_extract(fields, rf"(?i)\r\n{re.escape(name)}:[ \t]*([^\r\n]*)", 1)
    return nullif(rtrim(value), lit(""))


def describe_captures(records: DataFrame) -> DataFrame:
    """Return the ``page_id``, ``record_type`` and payload metadata of each record.

    ``payload_bytes`` and ``payload_digest`` (SHA-1) are computed from the payload. For a revisit
    they come from the referenced record, whose page id is in ``refers_to``; they are null if that
    record is not in ``records``.
    """
    metadata = materialize(
        records.select(
            header_field("Page-ID").try_cast("bigint").alias("page_id"),
            header_field("WARC-Type").alias("record_type"),
            header_field("WARC-Record-ID").alias("record_id"),
            header_field("WARC-Refers-To").alias("target"),
            length("payload").cast("bigint").alias("payload_bytes"),
            sha1("payload").alias("payload_digest"),
        )
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits = metadata.filter(is_revisit).select("page_id", "record_type", "target")
    originals = metadata.filter(~is_revisit).drop("target")
    candidates = originals.withColumnsRenamed(
        {"record_id": "target", "page_id": "refers_to"}
    )
    referenced = candidates.join(
        revisits.select("target").distinct(), "target", "left_semi"
    )
    targets = referenced.drop("record_type").dropDuplicates(["target"])
    resolved = join_lookup(revisits, targets, ["target"], "left")
    captures = originals.unionByName(resolved, allowMissingColumns=True)
    return captures.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def write_warc_files(
    records: DataFrame, folder: str, file_bytes: int = _FILE_BYTES
) -> DataFrame:
    """Write files of about ``file_bytes``, one gzip member per record, and return a manifest.

    Files are named by content hash and written atomically. Rely on the returned ``path`` and
    ``n_records`` rather than a directory listing, as a retried task may leave orphaned files.
    """
    folder = qualify_path(records.sparkSession, folder)

    def write_file(members: list[bytes]) -> dict:
        content = b"".join(members)
        path = f"{folder}/{hashlib.sha256(content).hexdigest()[:32]}.warc.gz"
        write_file_atomically(path, content)
        return {"path": path, "n_records": len(members)}

    def write_partition(batches: Iterator[list[dict]]) -> Iterator[dict]:
        members, buffered_bytes = [], 0
        for record in (record for batch in batches for record in batch):
            serialized = record["header"] + (record["payload"] or b"") + _BLANK_LINE
            members.append(zlib.compress(serialized, level=3, wbits=_GZIP_WBITS))
            buffered_bytes += len(members[-1])
            if buffered_bytes >= file_bytes:
                yield write_file(members)
                members, buffered_bytes = [], 0
        if members:
            yield write_file(members)

    valid = records.filter(col("header").isNotNull()).select("header", "payload")
    return materialize(
        map_batches(valid, write_partition, [], "path string, n_records bigint")
    )


def read_warc_files(files: DataFrame) -> DataFrame:
    """Read the plain or gzipped file at each ``path`` into records with their ``position`` in it.

    Files are streamed from a file system or object store, so only one record has to fit in memory.
    A truncated or non-WARC file raises an error, since records would otherwise be silently lost.
    """

    def read_file(row: dict) -> Iterator[dict]:
        with open_file(row["path"]) as source:
            is_gzip = source.read_at(2, 0) == b"\x1f\x8b"
            raw = source.get_stream(0, source.size())
            stream = pa.CompressedInputStream(raw, "gzip") if is_gzip else raw
            for position, (header, payload) in enumerate(
                _split_records(stream, row["path"])
            ):
                yield {"position": position, "header": header, "payload": payload}

    paths = (
        files.select("path")
        .dropna()
        .repartition(2 * get_parallelism(files.sparkSession), "path")
    )
    return map_rows(
        paths, read_file, ["path"], "position bigint, header binary, payload binary"
    )


def _split_records(stream: pa.NativeFile, path: str) -> Iterator[tuple[bytes, bytes]]:
    buffer, start = b"", 0
    while True:
        while buffer.find(_BLANK_LINE, start) < 0 and (
            chunk := stream.read(_READ_BYTES)
        ):
            buffer, start = buffer[start:] + chunk, 0
            if not buffer.startswith(b"WARC/"):
                break
        if start == len(buffer):
            return
        header_end = buffer.find(_BLANK_LINE, start) + len(_BLANK_LINE)
        length_match = _CONTENT_LENGTH.search(buffer, start, header_end)
        if not (length_match and buffer.startswith(b"WARC/", start)):
            raise ValueError(f"{path} holds something that is no WARC record")
        end = header_end + int(length_match[1])
        buffer += stream.read(max(end + len(_BLANK_LINE) - len(buffer), 0))
        if not buffer.startswith(_BLANK_LINE, end):
            raise ValueError(
                f"{path} has a record that is cut off or of the wrong length"
            )
        http_end = buffer.find(_BLANK_LINE, header_end, end)
        if http_end >= 0 and _HTTP_CONTENT_TYPE.search(buffer, start, header_end):
            header_end = http_end + len(_BLANK_LINE)
        yield buffer[start:header_end], buffer[header_end:end]
        start = end + len(_BLANK_LINE)
