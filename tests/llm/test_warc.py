"""Test WARC archives with exact round trips. Records are synthetic, and some are deliberately corrupted."""

import gzip
import hashlib
import json
import random
from pathlib import Path

import pytest

from tests.llm.corpora import add_placeholder_columns
from tests.support import collect_sorted_rows
from venturelake.llm.warc import (
    archive_pages,
    read_archived_pages,
    normalise_archives,
    read_index,
    read_records,
)
from venturelake.llm.warc_files import normalise_file
from venturelake.runtime import create_small_dataframe

PAGES_SCHEMA = "page_id long, url string, html string"


def make_warc_record(record_id, block):
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID:\r\n <urn:n:{record_id}>\r\nContent-Length: {len(block)}"
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


BLOCKS = [
    b"",
    b"\r\n\r\n",
    make_warc_record(99, b"nested"),
    random.Random(0).randbytes(3 << 20),
    gzip.compress(b"inner"),
    b"end",
]
RECORDS = [make_warc_record(record_id, block) for record_id, block in enumerate(BLOCKS)]


def test_each_record_is_a_gzip_member_at_its_indexed_offset(spark, tmp_path):
    source_dir = tmp_path / "in put"
    target_dir = tmp_path / "out put%"
    for name, compressed in [
        ("whole", gzip.compress(b"".join(RECORDS))),
        ("cut", b"".join(map(gzip.compress, RECORDS))),
    ]:
        (source_dir / name).mkdir(parents=True)
        (source_dir / name / "crawl.warc.gz").write_bytes(compressed)
    manifest_df = normalise_archives(spark, str(source_dir), str(target_dir))
    assert collect_sorted_rows(manifest_df, "records", "damage") == [(6, None)] * 2

    for archive in (
        Path(row.archive.removeprefix("file:")) for row in manifest_df.collect()
    ):
        data, entries = archive.read_bytes(), list(
            map(json.loads, Path(f"{archive}.idx").read_text().splitlines())
        )
        assert gzip.decompress(data) == b"".join(RECORDS)
        assert [
            gzip.decompress(data[entry["offset"] :][: entry["length"]])
            for entry in entries
        ] == RECORDS

    index_df = read_index(spark, str(target_dir))
    assert collect_sorted_rows(
        read_records(index_df, split_bytes=200), "payload"
    ) == sorted((block,) for block in BLOCKS * 2)
    assert (
        collect_sorted_rows(
            read_records(index_df.filter("record_id = '<urn:n:5>'")), "payload"
        )
        == [(b"end",)] * 2
    )
    with pytest.raises(FileExistsError):
        normalise_archives(spark, str(source_dir), str(target_dir))


@pytest.mark.parametrize(
    ("ending", "damage"),
    [
        (gzip.compress(RECORDS[3])[:9_000], "ended before"),
        (gzip.compress(RECORDS[2][:-9]), "cut short"),
        (gzip.compress(b"<html>"), "WARC version"),
        (gzip.compress(b"WARC/1.0\r\nContent-Length: -1\r\n\r\n"), "Content-Length"),
        (gzip.compress(b"WARC/1.0\r\nContent-Le"), "does not end"),
        (b"no gzip", "Not a gzipped file"),
    ],
    ids=range(6),
)
def test_recovers_records_before_corruption(tmp_path, ending, damage):
    (tmp_path / "in.gz").write_bytes(gzip.compress(b"".join(RECORDS[:3])) + ending)
    record_count, error_message = normalise_file(
        f"file:{tmp_path}/in.gz", f"file:{tmp_path}/out.gz", level=1
    )
    assert record_count == 3 and damage in error_message
    assert gzip.decompress((tmp_path / "out.gz").read_bytes()) == b"".join(RECORDS[:3])


def test_normalise_file_is_idempotent(tmp_path):
    (tmp_path / "in.gz").write_bytes(gzip.compress(b"".join(RECORDS[:3])))
    snapshots = []
    for _ in range(2):
        normalise_file(f"file:{tmp_path}/in.gz", f"file:{tmp_path}/out.gz", level=6)
        snapshots.append({file.name: file.read_bytes() for file in tmp_path.iterdir()})
    assert snapshots[0] == snapshots[1] and set(snapshots[0]) == {
        "in.gz",
        "out.gz",
        "out.gz.idx",
    }


def test_edge_case_pages_round_trip(spark, tmp_path):
    duplicate_html = "é" * 50
    short_html = "x" * 99
    long_html = "<p>\r\n\r\nWARC/1.1\r\n\x00🙂</p>" * 400_000
    expected = [
        (1, short_html, "response", None),
        (2, short_html, "response", None),
        (3, duplicate_html, "response", None),
        (3, duplicate_html, "response", None),
        (4, duplicate_html, "revisit", 3),
        (5, None, "response", None),
        (6, "", "response", None),
        (7, long_html, "response", None),
        (8, long_html, "revisit", 7),
        (None, duplicate_html, "revisit", 3),
    ]
    urls = [None, "", "x://a/\r\nContent-Length: 0\r\n\r\n", "x://é/ b"]
    rows = [
        (page_id, urls[i % 4], html)
        for i, (page_id, html, *_) in enumerate(reversed(expected))
    ]
    archive_pages(
        add_placeholder_columns(
            create_small_dataframe(spark, PAGES_SCHEMA, rows), "digest", "original"
        ),
        str(tmp_path),
    )
    assert collect_sorted_rows(read_archived_pages(spark, str(tmp_path))) == [
        (
            page_id,
            len(payload := (html or "").encode()),
            hashlib.sha256(payload).hexdigest(),
            *rest,
        )
        for page_id, html, *rest in expected
    ]
    revisits_df = read_records(
        read_index(spark, str(tmp_path)).filter("record_type = 'revisit'")
    )
    assert collect_sorted_rows(revisits_df, "payload") == [(b"",)] * 3


def test_empty_table_round_trips(spark, tmp_path):
    archive_pages(create_small_dataframe(spark, PAGES_SCHEMA), str(tmp_path))
    assert read_archived_pages(spark, str(tmp_path)).collect() == []
