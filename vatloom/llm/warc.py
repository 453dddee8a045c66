"""Write pages to WARC archives, normalise whole-file gzip streams, and read records by offset.

An archive gzipped as a single stream is not splittable: one task must read it from the start.
Normalisation decompresses it once and rewrites each record as a separate gzip member, with a
sidecar index of offsets. This allows random access to records and parallel reads of one file.
Tasks open archives through PyArrow, so they may be on a shared mount, HDFS, S3 or GCS.
"""

import gzip
import io
import json
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vatloom.llm.batches import (
    Columns,
    rows_to_columns,
    flat_map_batches,
    text_or_empty,
)
from vatloom.operators.joins import lookup_join
from vatloom.sources.hadoop import HadoopPath
from vatloom.sources.scratch import materialize

ARCHIVE_SUFFIX, INDEX_SUFFIX = ".warc.gz", ".idx"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_MAX_HEADER_BYTES = 1 << 24
_BUFFER_BYTES = 1 << 20
_GZIP_MEMBER = zlib.MAX_WBITS | 16
# Index fields other than offset and length, mapped to their source WARC headers.
_INDEXED_HEADERS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "payload_digest": "warc-payload-digest",
}


class CorruptArchiveError(ValueError):
    """Raised when an archive contains a malformed or truncated WARC record."""


def write_archives(
    pages: DataFrame, folder: str, captured_at: datetime, min_revisit_bytes: int = 1000
) -> None:
    """Write one record per row (page_id, url, html) to a new folder, one gzip stream per task.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the highest page_id is
    the response, and the others are revisit records that reference it and store no payload. Null
    html becomes an empty payload and a null url becomes `about:blank`. Pages with a null id are
    never referenced, and duplicate rows produce duplicate records.
    """
    payload = text_or_empty("html")
    pages = pages.select(
        "page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest")
    )
    responses = (
        pages.filter(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.max(F.struct("page_id", "url")).alias("response"),
            F.count("*").alias("copies"),
        )
        .filter("copies > 1")
    )
    records = lookup_join(pages, materialize(responses), "digest").select(
        _format_record(captured_at)
    )
    records.write.option("zlib.compress.level", "BEST_SPEED").text(
        folder, compression="gzip", lineSep=_BLANK_LINE.decode()
    )


def normalise_archives(
    spark: SparkSession, source: str, target: str, pattern: str = "*.gz", level: int = 4
) -> DataFrame:
    """Rewrite the archives in `source` to `target`, each with a JSON Lines sidecar index.

    Returns source, archive, n_records and error for each non-empty file. For a corrupt file, the
    records before the corruption are kept and `error` describes it. Each task holds one compressed
    record at a time. Files are renamed into place once complete, index last, so reruns are safe.
    """
    folder = HadoopPath(spark, target).uri()
    if folder == HadoopPath(spark, source).uri():
        raise ValueError("archives can't be normalised into their own folder")
    fs, path = FileSystem.from_uri(folder)
    fs.create_dir(path)

    def normalise_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        for uri in batch["file_path"].to_pylist():
            name = (
                uri.rpartition("/")[2]
                .removesuffix(ARCHIVE_SUFFIX)
                .removesuffix(".txt.gz")
            )
            yield rows_to_columns(
                [_normalise_archive(uri, f"{folder}/{name}{ARCHIVE_SUFFIX}", level)]
            )

    files = spark.read.load(source, "binaryFile", pathGlobFilter=pattern)
    schema = "source string, archive string, n_records long, error string"
    return materialize(
        flat_map_batches(files.select("_metadata.file_path"), normalise_batch, schema)
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read offset, length, record_id, record_type, url, payload_digest and archive per record."""
    schema = "offset long, length long, " + ", ".join(
        f"{name} string" for name in _INDEXED_HEADERS
    )
    entries = spark.read.json(
        folder, schema, pathGlobFilter=f"*{ARCHIVE_SUFFIX}{INDEX_SUFFIX}"
    )
    path = F.col("_metadata.file_path")
    return entries.withColumn(
        "archive", F.left(path, F.length(path) - len(INDEX_SUFFIX))
    )


def read_records(index: DataFrame) -> DataFrame:
    """Fetch the record for each index row: archive, offset, headers, http_headers, payload.

    Header names are lowercased. The payload is the raw body that follows the HTTP headers.
    """

    def fetch_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        for (uri, _), entries in groupby(
            batch.to_pylist(), itemgetter("archive", "region")
        ):
            with _open_input(uri) as archive:
                yield rows_to_columns(
                    [{**entry, **_fetch_record(archive, entry)} for entry in entries]
                )

    # Index rows are far smaller than their records, so partitions must not be coalesced by size.
    n_partitions = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    regions = (
        index.selectExpr(
            "archive", "offset", "length", f"offset DIV {_BUFFER_BYTES} AS region"
        )
        .repartition(n_partitions, "archive", "region")
        .sortWithinPartitions("archive", "offset")
    )
    schema = """archive string, offset long, headers map<string, string>,
        http_headers map<string, string>, payload binary"""
    return flat_map_batches(regions, fetch_batch, schema)


def _format_record(captured_at: datetime) -> Column:
    is_revisit = F.expr(
        "response.page_id IS NOT NULL AND NOT page_id <=> response.page_id"
    )
    block = F.concat(
        F.lit(
            "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
        ),
        F.octet_length("payload"),
        F.lit(_BLANK_LINE.decode()),
        F.when(is_revisit, "").otherwise(F.col("payload")),
    )
    date = F.lit(captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
    headers = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id", "url", date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri("url"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(
            is_revisit, _record_id("response.page_id", "response.url", date)
        ),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, _target_uri("response.url")),
        "WARC-Refers-To-Date": F.when(is_revisit, date),
        "Page-ID": F.col("page_id"),
        "Refers-To-Page-ID": F.when(is_revisit, F.col("response.page_id")),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(block),
    }
    # A null value makes the whole header line null, so concat_ws skips it.
    lines = (F.concat(F.lit(f"{name}: "), value) for name, value in headers.items())
    return F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, F.lit(""), block)


def _record_id(page_id_col: str, url_col: str, date: Column) -> Column:
    """Build a deterministic, name-based UUID so that retried tasks write identical records."""
    name_hash = F.md5(F.concat_ws(" ", page_id_col, url_col, "digest", date))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(name_hash, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _target_uri(url_col: str) -> Column:
    uri = F.coalesce(url_col, F.lit("about:blank"))
    for character in "\t\n\r ":
        uri = F.replace(uri, F.lit(character), F.lit(f"%{ord(character):02X}"))
    return uri


def _normalise_archive(source: str, target: str, level: int) -> Columns:
    n_records, offset, error = 0, 0, None
    with (
        _open_input(source) as compressed,
        _open_atomic_output(target + INDEX_SUFFIX) as index,
        _open_atomic_output(target) as archive,
    ):
        try:
            for headers, member in _iter_gzip_members(
                gzip.GzipFile(fileobj=compressed, mode="rb"), level
            ):
                entry = {
                    name: headers.get(header)
                    for name, header in _INDEXED_HEADERS.items()
                }
                line = json.dumps({"offset": offset, "length": len(member), **entry})
                archive.write(member)
                index.write(f"{line}\n".encode())
                n_records, offset = n_records + 1, offset + len(member)
        except (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as exc:
            error = str(exc)
    return {"source": source, "archive": target, "n_records": n_records, "error": error}


def _iter_gzip_members(
    stream: BinaryIO, level: int
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield (headers, gzip member) for each record in a decompressed stream."""
    while raw_headers := _read_head(stream):
        headers = _parse_headers(raw_headers)
        content_length = headers.get("content-length", "")
        if not content_length.isdecimal() or len(content_length) > 20:
            raise CorruptArchiveError("a record has no valid Content-Length")
        compressor = zlib.compressobj(level, wbits=_GZIP_MEMBER)
        member = [compressor.compress(raw_headers)]
        remaining = int(content_length)
        while remaining and (chunk := stream.read(min(remaining, _BUFFER_BYTES))):
            member.append(compressor.compress(chunk))
            remaining -= len(chunk)
        if remaining or stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
            raise CorruptArchiveError(
                "a record doesn't end where its Content-Length says"
            )
        yield headers, b"".join(
            [*member, compressor.compress(_BLANK_LINE), compressor.flush()]
        )


def _read_head(stream: BinaryIO) -> bytes:
    """Read the next record's version line, headers and blank line. Return empty bytes at EOF."""
    while (line := stream.readline(_MAX_HEADER_BYTES)).isspace():
        continue
    if line and not line.startswith(b"WARC/"):
        raise CorruptArchiveError("a record doesn't start with a WARC version")
    raw_headers = bytearray(line)
    while line.rstrip(b"\r\n"):
        raw_headers += (line := stream.readline(_MAX_HEADER_BYTES))
        if len(raw_headers) > _MAX_HEADER_BYTES:
            raise CorruptArchiveError("a record's headers don't end")
    return bytes(raw_headers)


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    unfolded = (
        raw_headers.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\n")[1:])
    return {
        name.lower(): value.strip(" \t\r") for name, colon, value in fields if colon
    }


def _fetch_record(archive: BinaryIO, entry: Columns) -> Columns:
    archive.seek(entry["offset"])
    record = io.BytesIO(zlib.decompress(archive.read(entry["length"]), _GZIP_MEMBER))
    headers = _parse_headers(_read_head(record))
    http_head = b""
    payload = record.read(int(headers["content-length"]))
    if headers.get("content-type", "").startswith("application/http"):
        http_head, _, payload = payload.partition(_BLANK_LINE)
    return {
        "headers": headers,
        "http_headers": _parse_headers(http_head),
        "payload": payload,
    }


def _open_input(uri: str) -> BinaryIO:
    fs, path = FileSystem.from_uri(uri)
    return io.BufferedReader(fs.open_input_file(path), _BUFFER_BYTES)


@contextmanager
def _open_atomic_output(uri: str) -> Iterator[BinaryIO]:
    fs, path = FileSystem.from_uri(uri)
    temp_path = f"{path.rpartition('/')[0]}/.unfinished-{uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as file:
        yield file
    fs.move(temp_path, path)
