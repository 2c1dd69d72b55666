"""Converts legacy ARC crawls to WARC with payload deduplication, and reads WARC files as DataFrames.

Tasks stream one file at a time, so files must be accessible to PyArrow on every executor: a
shared mount, HDFS, S3 or GCS. Payloads are never shuffled; only their digests are.
"""

import gzip
import io
import posixpath
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timezone
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, isnotnull, min_by, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardvigil.llm.archive_records import (
    ArcRecord,
    CorruptRecord,
    compute_digest,
    read_arc,
    read_warc,
    split_http_response,
    build_warc_record,
)
from cardvigil.primitives.execution import materialize, materialize_and_count
from cardvigil.primitives.skew import salted_join

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_CAPTURE_SCHEMA = """path string, position bigint, problem string, record_id string, record_type string, url string,
    captured_at timestamp, http_head string, payload_bytes bigint, payload_digest string"""
# Maps output columns to the WARC header fields they are copied from.
_HEADER_COLUMNS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "ip_address": "warc-ip-address",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
}
_BATCH_BYTES = 2**23


@dataclass(frozen=True)
class ConversionResult:
    """The files written and the corrupt input skipped by an ARC-to-WARC conversion.

    Attributes:
        files: One row per `arc_path`, with the `path` of its WARC file and the number of `records` written.
        damage: The `path`, byte `position` and `problem` of each skipped section of input.
    """

    files: DataFrame
    damage: DataFrame


def list_archive_files(
    spark: SparkSession, directory: str, pattern: str = "*.{arc,arc.gz}"
) -> DataFrame:
    """Recursively list the `path` of every file under `directory` that matches `pattern`."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return reader.load(directory).select("path")


def convert_arc_to_warc(
    files: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 1000,
    priority: Column | None = None,
) -> ConversionResult:
    """Write one WARC file, gzipped record by record, for each plain or gzipped ARC file.

    The version block becomes `warcinfo`, an HTTP exchange a `response`, and anything else a
    `resource`. Record ids are derived from the file path and position, so a rerun or a retried task
    writes the same bytes. Each file is written atomically.

    Args:
        files: The `path` of each ARC file. Null and duplicate paths are dropped.
        output_dir: The directory for the WARC files.
        min_revisit_bytes: Minimum payload size to deduplicate. One response keeps the payload, and
            its duplicates become `revisit` records with only their HTTP status line and headers.
        priority: The response with the smallest value keeps the payload; ties are broken by path and
            position. May reference `url`, `captured_at` and `http_head`. Defaults to `captured_at`.
    """
    files, file_count = materialize_and_count(files.select("path").dropna().distinct())
    captures = materialize(
        _flat_map_files(files, file_count, _read_captures, _CAPTURE_SCHEMA)
    )
    responses = captures.where(
        (col("record_type") == "response") & (col("payload_bytes") >= min_revisit_bytes)
    )
    sort_key = struct(
        (col("captured_at") if priority is None else priority).alias("priority"),
        "path",
        "position",
    )
    original = min_by(struct("record_id", "url", "captured_at"), sort_key).alias(
        "original"
    )
    originals = (
        responses.groupBy("payload_digest")
        .agg(original, F.count("*").alias("copies"))
        .where("copies > 1")
    )
    # Each collected list is bounded by its file's record count, no matter how many duplicates a payload has.
    revisits = (
        salted_join(
            responses.select("payload_digest", "path", "position", "record_id"),
            originals,
            ["payload_digest"],
        )
        .where(col("record_id") != col("original.record_id"))
        .groupBy("path")
        .agg(collect_list(struct("position", "original")).alias("revisits"))
    )

    def convert_file(path: str, revisits: list[dict] | None) -> Iterator[dict]:
        originals_by_position = {
            revisit["position"]: revisit["original"] for revisit in revisits or ()
        }
        stem = re.sub(r"(\.arc)?(\.gz)?$", "", posixpath.basename(path), count=1)
        output_path = f"{output_dir.rstrip('/')}/{stem}-{uuid.uuid5(uuid.NAMESPACE_URL, path).hex[:16]}.warc.gz"
        with _open_archive(path) as stream:
            valid_records = (
                record for record in read_arc(stream) if isinstance(record, ArcRecord)
            )
            record_count = write_gzip_members(
                output_path,
                (
                    _to_warc_record(
                        path, record, originals_by_position.get(record.position)
                    )
                    for record in valid_records
                ),
            )
        yield {"arc_path": path, "path": output_path, "records": record_count}

    files_with_revisits = files.join(revisits, "path", "left")
    converted = materialize(
        _flat_map_files(
            files_with_revisits,
            file_count,
            convert_file,
            "arc_path string, path string, records bigint",
        )
    )
    return ConversionResult(
        converted,
        captures.where(isnotnull("problem")).select("path", "position", "problem"),
    )


def read_warc_records(files: DataFrame) -> DataFrame:
    """Read the WARC files listed in `path` into one row per record: header columns, `http_head` and `payload`.

    Lengths and block digests are verified, and a corrupt file fails the job.
    """

    def read_records(path: str) -> Iterator[dict]:
        with _open_archive(path) as stream:
            for fields, block in read_warc(stream):
                http_head, payload = split_http_response(block)
                header = {
                    column: fields.get(name) for column, name in _HEADER_COLUMNS.items()
                }
                yield {
                    "path": path,
                    **header,
                    "http_head": http_head.decode("latin-1"),
                    "payload": payload,
                }

    string_columns_ddl = ", ".join(
        f"{column} string" for column in ("path", *_HEADER_COLUMNS, "http_head")
    )
    files, file_count = materialize_and_count(files.select("path").dropna().distinct())
    return _flat_map_files(
        files, file_count, read_records, f"{string_columns_ddl}, payload binary"
    )


def write_gzip_members(path: str, records: Iterable[bytes]) -> int:
    """Write each record as a gzip member to a hidden temp file, move it to `path`, and return the record count."""
    file_system, final_path = _resolve_filesystem(path)
    directory = posixpath.dirname(final_path)
    count = 0
    temp_path = f"{directory}/.{uuid.uuid4().hex}.partial"
    file_system.create_dir(directory)
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        for record in records:
            stream.write(gzip.compress(record, compresslevel=1, mtime=0))
            count += 1
    file_system.move(temp_path, final_path)
    return count


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:") or "://" not in path:
        return fs.LocalFileSystem(), re.sub("^file:(//)?", "", path)
    return fs.FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", path), safe=":/@"))


@contextmanager
def _open_archive(path: str) -> Iterator[BinaryIO]:
    file_system, resolved_path = _resolve_filesystem(path)
    with io.BufferedReader(
        file_system.open_input_stream(resolved_path, compression=None), 2**20
    ) as stream:
        yield (
            gzip.GzipFile(fileobj=stream, mode="rb")
            if stream.peek(2).startswith(b"\x1f\x8b")
            else stream
        )


def _flat_map_files(
    files: DataFrame,
    file_count: int,
    process_file: Callable[..., Iterator[dict]],
    schema_ddl: str,
) -> DataFrame:
    """Flat-map `process_file` over `files`, passing columns as keyword arguments, with about one file per task."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows, estimated_bytes = [], 0
        for row in (
            row
            for batch in batches
            for file in batch.to_pylist()
            for row in process_file(**file)
        ):
            rows.append(row)
            estimated_bytes += 1000 + len(row.get("payload", b""))
            if estimated_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                rows, estimated_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return files.repartition(max(file_count, 1)).mapInArrow(
        process_partition, schema_ddl
    )


def _record_id(path: str, record: ArcRecord) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{path}#{record.position}').urn}>"


def _record_type(record: ArcRecord, http_head: bytes) -> str:
    return (
        "warcinfo"
        if record.url.startswith("filedesc:")
        else "response" if http_head else "resource"
    )


def _read_captures(path: str) -> Iterator[dict]:
    with _open_archive(path) as stream:
        for record in read_arc(stream):
            location = {"path": path, "position": record.position}
            if isinstance(record, CorruptRecord):
                yield location | {"problem": record.problem}
                continue
            http_head, payload = split_http_response(record.content)
            yield location | {
                "record_id": _record_id(path, record),
                "record_type": _record_type(record, http_head),
                "url": record.url,
                "captured_at": record.captured_at,
                "http_head": http_head.decode("latin-1"),
                "payload_bytes": len(payload),
                "payload_digest": compute_digest(payload),
            }


def _to_warc_record(path: str, record: ArcRecord, original: dict | None) -> bytes:
    """Convert an ARC record to WARC, emitting a revisit record if its payload duplicates that of `original`."""
    http_head, payload = split_http_response(record.content)
    record_type = _record_type(record, http_head)
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": _record_id(path, record),
        "WARC-Date": _format_iso_timestamp(record.captured_at),
    }
    if record_type == "warcinfo":
        return build_warc_record(
            fields | {"Content-Type": "text/plain"}, record.content
        )
    fields |= {
        "WARC-Target-URI": _escape_url_whitespace(record.url),
        "WARC-Payload-Digest": compute_digest(payload),
    }
    fields["Content-Type"] = (
        "application/http; msgtype=response" if http_head else record.content_type
    )
    if record.ip_address not in ("-", "0.0.0.0"):
        fields["WARC-IP-Address"] = record.ip_address
    if original is None:
        return build_warc_record(fields, record.content)
    fields |= {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": _escape_url_whitespace(original["url"]),
        "WARC-Refers-To-Date": _format_iso_timestamp(original["captured_at"]),
    }
    return build_warc_record(fields, http_head)


def _format_iso_timestamp(timestamp: datetime) -> str:
    return timestamp.astimezone(timezone.utc).isoformat().replace("+00:00", "Z")


def _escape_url_whitespace(url: str) -> str:
    return re.sub(r"\s", lambda match: quote(match[0]), url)
