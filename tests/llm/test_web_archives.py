"""Round-trip tests for ARC-to-WARC conversion. All crawl data, including corrupt records, is synthetic."""

import gzip
import io
from pathlib import Path

import pytest
from pyspark.sql.functions import length

from cardvigil.functions.columns import create_literal_df
from cardvigil.llm.archive_records import (
    ArcRecord,
    CorruptRecord,
    compute_digest,
    read_arc,
    read_warc,
    build_warc_record,
)
from cardvigil.llm.web_archives import (
    list_archive_files,
    convert_arc_to_warc,
    read_warc_records,
)
from tests.llm.corpus import with_conflicting_columns
from tests.support.results import collect_rows, collect_sorted_values

HTTP_HEADERS = b"HTTP/1.0 200 OK\r\nServer: caf\xe9\r\n\r\n"
DATE = "19961104142103"
SHARED_PAYLOAD = bytes(range(250)) * 4


def entry(version, url, content, date=DATE, kind="text/html"):
    v2_fields = (
        " 200 fac069150613fe55599cc7fa88aa089d - 209 old.arc" if version == 2 else ""
    )
    return (
        f"{url} 192.0.2.7 {date} {kind}{v2_fields} {len(content)}\n".encode()
        + content
        + b"\n"
    )


def opening(version):
    return entry(
        version,
        "filedesc://old.arc",
        f"{version} 0 Somebody\nURL and so on\n".encode(),
        kind="text/plain",
    )


def outcomes(stream):
    return [
        record.problem if isinstance(record, CorruptRecord) else record.url
        for record in read_arc(stream)
    ][1:]


@pytest.mark.parametrize("version", [1, 2])
def test_declared_length_determines_record_boundary(version):
    content = b"\n\n" + entry(version, "http://inner/", b"not a record")
    data = opening(version) + entry(
        version, "http://a/b c", content, DATE[:12], "text/html; charset=x"
    )
    _, record = read_arc(io.BytesIO(data))
    assert isinstance(record, ArcRecord) and record.position == len(opening(version))
    assert (record.url, record.content_type, record.content) == (
        "http://a/b c",
        "text/html; charset=x",
        content,
    )
    assert record.captured_at.isoformat() == "1996-11-04T14:21:00+00:00"


def test_reports_corrupt_records_and_continues_reading():
    valid_record = entry(1, "http://good/", b"fine")
    corrupt_records = [
        b"some\nrubbish\n",
        entry(1, "http://x/", b"", "19961304142103"),
        valid_record.replace(b" 4\n", b" 2\n"),
    ]
    assert outcomes(
        io.BytesIO(
            opening(1)
            + valid_record.join(corrupt_records)
            + valid_record
            + valid_record[:-3]
        )
    ) == [
        *("unreadable header", "http://good/") * 2,
        *("wrong length", "http://good/", "wrong length"),
    ]
    assert outcomes(io.BytesIO(opening(2) + valid_record)) == ["unreadable header"]
    assert list(read_arc(io.BytesIO(opening(3)))) == [
        CorruptRecord(0, "unknown version")
    ]
    truncated = gzip.compress(opening(1)) + gzip.compress(valid_record)[:20]
    assert outcomes(gzip.GzipFile(fileobj=io.BytesIO(truncated))) == [
        "broken compression"
    ]


def test_warc_record_has_standard_format_and_digest_is_verified():
    record = build_warc_record({"WARC-Type": "resource"}, b"")
    assert record == (
        b"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Block-Digest: sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ\r\n"
        b"Content-Length: 0\r\n\r\n\r\n\r\n"
    )
    with pytest.raises(ValueError, match="does not match"):
        list(
            read_warc(
                io.BytesIO(
                    build_warc_record({}, b"payload").replace(b"payload", b"pay1oad")
                )
            )
        )


def test_conversion_preserves_records_and_deduplicates_large_payloads(
    strained, tmp_path
):
    payloads = {
        "empty": b"",
        "long": b"\r\n\r\nWARC/1.1\r\n" * 300_000,
        "small": SHARED_PAYLOAD[1:],
        "small too": SHARED_PAYLOAD[1:],
    }
    v1_entries = [
        entry(1, f"http://a/{name}", HTTP_HEADERS + payload)
        for name, payload in payloads.items()
    ]
    v1_entries += [entry(1, "http://a/copy", HTTP_HEADERS + SHARED_PAYLOAD)] * 40 + [
        entry(1, "ftp://a/file", SHARED_PAYLOAD)
    ]
    v2_entries = [
        opening(2),
        entry(2, "http://b/oldest", HTTP_HEADERS + SHARED_PAYLOAD, "19950101000000"),
        b"rubbish\n",
    ]
    source_dir = tmp_path / "old crawl"
    source_dir.mkdir()
    (source_dir / "one.arc").write_bytes(opening(1) + b"".join(v1_entries))
    (source_dir / "two.arc.gz").write_bytes(b"".join(map(gzip.compress, v2_entries)))
    (source_dir / "none.arc").touch()
    listing_df = list_archive_files(strained, str(source_dir))
    files_df = with_conflicting_columns(
        listing_df.union(listing_df).union(
            create_literal_df(strained, [(None,)], "path string")
        )
    )

    conversion = convert_arc_to_warc(files_df, str(tmp_path / "new"))
    records = collect_rows(read_warc_records(conversion.files))
    by_url = {row["url"]: row for row in records}
    assert (
        len({row["record_id"] for row in records})
        == len(records)
        == len(v1_entries) + 3
    )
    assert {
        name: by_url[f"http://a/{name}".replace(" ", "%20")]["payload"]
        for name in payloads
    } == payloads
    assert [by_url[url]["record_type"] for url in (None, "ftp://a/file")] == [
        "warcinfo",
        "resource",
    ]
    original = by_url["http://b/oldest"]
    revisits = [row for row in records if row["record_type"] == "revisit"]
    assert {
        "payload": SHARED_PAYLOAD,
        "date": "1995-01-01T00:00:00Z",
        "ip_address": "192.0.2.7",
    }.items() <= original.items()
    revisit_fields = [
        (row["refers_to"], row["payload_digest"], row["http_head"], row["payload"])
        for row in revisits
    ]
    assert (
        revisit_fields
        == [
            (
                original["record_id"],
                compute_digest(SHARED_PAYLOAD),
                HTTP_HEADERS.decode("latin-1"),
                b"",
            )
        ]
        * 40
    )
    assert collect_sorted_values(conversion.damage, "position", "problem") == [
        (len(b"".join(v2_entries[:2])), "unreadable header")
    ]

    written_files = {path: path.read_bytes() for path in (tmp_path / "new").iterdir()}
    rerun = convert_arc_to_warc(
        files_df, str(tmp_path / "new"), priority=-length("url")
    )
    assert {
        path: path.read_bytes()
        for path in map(Path, collect_sorted_values(rerun.files, "path"))
    } == written_files


def test_empty_directory_produces_no_records(spark, tmp_path):
    conversion = convert_arc_to_warc(
        list_archive_files(spark, str(tmp_path)), str(tmp_path / "new")
    )
    assert conversion.damage.isEmpty() and read_warc_records(conversion.files).isEmpty()
