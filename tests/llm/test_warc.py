"""Tests for WARC archives of synthetic pages, including deliberately corrupted archives."""

import gzip
from datetime import UTC, datetime

import pyarrow as pa
import pytest

from tests.compare import assert_matches_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    write_tables,
    generate_prose,
    collect_records,
    with_conflicting_columns,
)
from vatloom.llm import warc
from vatloom.llm.queries import archived_pages_query
from vatloom.specs import load_spec_sql


def make_warc_record(page_id, block):
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI:\r\n https://example.com/{page_id}"
    return (
        f"{header}\r\nContent-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


RECORDS = [
    make_warc_record(0, b""),
    make_warc_record(1, make_warc_record(9, b"nested")),
    make_warc_record(2, bytes(range(256)) * 9000),
]


def test_pages_round_trip_and_large_duplicates_become_revisits(spark, tmp_path):
    fake_header = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
    html = [
        *EDGE_CASE_TEXTS,
        fake_header,
        "x" * 999,
        "é" * 500,
        generate_prose(400_000, 1),
    ] * 2
    html += ["y" * 2000] * 200
    urls = [None, "https://example.com/a b\r\nPage-ID: 7"]
    urls += ["https://example.com/é"] * (len(html) - 2)
    pages = pa.table({"page_id": range(len(html)), "url": urls, "html": html})
    folder = write_tables(tmp_path, pages=pages)
    assert_matches_sql(
        archived_pages_query(spark, folder), load_spec_sql("archived_pages"), folder
    )


def test_each_record_becomes_gzip_member_at_indexed_offset(spark, tmp_path):
    source = tmp_path / "in 100%"
    target = tmp_path / "out put"
    source.mkdir()
    single_stream = gzip.compress(b"".join(RECORDS))
    files = {
        "one stream.warc.gz": single_stream,
        "members.warc.gz": b"".join(map(gzip.compress, RECORDS)),
        "cut.warc.gz": single_stream[:-200],
        "junk.warc.gz": b"not gzip",
        "short.warc.gz": gzip.compress(RECORDS[0] + RECORDS[1][:-9]),
    }
    for name, content in files.items():
        (source / name).write_bytes(content)
    for _ in range(2):
        results = collect_records(
            warc.normalise_archives(spark, str(source), str(target)), "source"
        )
    assert [row["n_records"] for row in results] == [2, 0, 3, 3, 1]
    assert [bool(row["error"]) for row in results] == [True, True, False, False, True]
    assert len(list(target.iterdir())) == 2 * len(files)

    index_df = warc.read_index(spark, str(target)).filter(
        "archive LIKE '%stream.warc.gz'"
    )
    archive = (target / "one stream.warc.gz").read_bytes()
    members = [
        archive[row["offset"] :][: row["length"]]
        for row in collect_records(index_df, "offset")
    ]
    assert b"".join(members) == archive
    assert list(map(gzip.decompress, members)) == RECORDS
    (record,) = warc.read_records(
        index_df.filter("url = 'https://example.com/1'")
    ).collect()
    assert record.payload == make_warc_record(9, b"nested")


def test_revisits_reference_responses_with_null_and_duplicate_page_ids(spark, tmp_path):
    pages = pa.table(
        {"page_id": [5, 5, 3, None], "url": list("aabc"), "html": ["x" * 1000] * 4}
    )
    captured_at = datetime(2025, 1, 2, tzinfo=UTC)
    warc.write_archives(
        with_conflicting_columns(spark, pages), f"{tmp_path}/a", captured_at
    )
    warc.normalise_archives(spark, f"{tmp_path}/a", f"{tmp_path}/b")
    rows = warc.read_records(warc.read_index(spark, f"{tmp_path}/b")).collect()
    response_ids = [row.headers["warc-record-id"] for row in rows if row.payload]
    assert [
        row.headers["warc-refers-to"] for row in rows if not row.payload
    ] == response_ids
    assert {row.headers["warc-date"] for row in rows} == {"2025-01-02T00:00:00Z"}
    with pytest.raises(ValueError, match="their own folder"):
        warc.normalise_archives(spark, f"{tmp_path}/b", f"{tmp_path}/b/")
