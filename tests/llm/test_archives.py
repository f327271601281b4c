"""Tests for WARC archiving and fixity audits, using synthetic, deliberately corrupted archives."""

from __future__ import annotations

import gzip
import hashlib
import shutil
from datetime import datetime
from itertools import accumulate

from flowsift.llm import fixity, queries, warc
from tests.llm.texts import (
    sort_rows,
    edge_case_rows,
    pages,
    random_text,
    collect_sorted_tuples,
)

ARCHIVE_SCHEMA = "replica string, file string, content binary, level string"


def record(number, edition=0):
    block = (
        b"HTTP/1.1 200 OK\r\n\r\n" + random_text(number, 900).encode() + b"%d" % edition
    )
    header = (
        f"WARC/1.0\r\nWARC-Type: response\r\nWARC-Target-URI: {number}\r\n"
        f"WARC-Block-Digest: sha1:{hashlib.sha1(block).hexdigest()}\r\nContent-Length: {len(block)}\r\n\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


def flip_bit(data, offset):
    return data[:offset] + bytes([data[offset] ^ 1]) + data[offset + 1 :]


def test_edge_case_pages_round_trip_through_valid_gzip_files(spark, tmp_path):
    large_page = 1, None, "WARC/1.1\r\n\r\n" + "x" * (17 << 20)
    rows = [
        *((n, f"http://host/{n}", text) for n, text in edge_case_rows()),
        large_page,
    ]
    archive_dir = tmp_path / "with space"
    warc.write_archives(
        pages(spark, rows), str(archive_dir), datetime(2025, 3, 1), records_per_file=4
    )
    archived_df = warc.extract_archived_pages(
        warc.read_archives(spark, str(archive_dir))
    )
    assert collect_sorted_tuples(archived_df, "url", "html") == sort_rows(
        (url or "about:blank", text or "") for _, url, text in rows
    )
    files = list(archive_dir.glob("*.warc.gz"))
    assert {name for name, in collect_sorted_tuples(archived_df, "file")} == {
        file.name for file in files
    }
    decompressed = b"".join(gzip.decompress(file.read_bytes()) for file in files)
    assert decompressed.count(b"WARC-Date: 2025-03-01T00:00:00Z") == len(rows)


def test_split_records_resumes_after_corruption_and_covers_every_byte():
    for encode in (bytes, gzip.compress):
        data = (
            b"junk"
            + encode(record(1))
            + flip_bit(encode(record(2)), 400)
            + encode(record(3))
            + encode(record(4))[:-9]
        )
        records = list(warc.split_records(data))
        assert [rec.offset for rec in records] + [len(data)] == list(
            accumulate((rec.length for rec in records), initial=0)
        )
        assert [rec.fields["warc-target-uri"] for rec in records if rec.intact] == [
            "1",
            "3",
        ]


def test_audit_locates_and_classifies_every_corruption_type(spark, without_broadcasts):
    valid_records = [record(number) for number in range(4)]
    records_by_file = {
        "same": valid_records,
        "rot": [
            *valid_records[:1],
            flip_bit(valid_records[1], 400),
            *valid_records[2:],
        ],
        "rewritten": [*valid_records[:2], record(2, edition=1), valid_records[3]],
        "shortened": [valid_records[0], valid_records[1], valid_records[3]],
        "grown": [*valid_records, record(9)],
        "lost": [],
    }
    rows = [
        ("a", name, b"".join(records) or None, "extra")
        for name, records in records_by_file.items()
    ]
    rows += [
        (replica, name, b"".join(valid_records), "extra")
        for replica in "bcc"
        for name in records_by_file
    ]
    rows += [(replica, None, b"junk everywhere", "extra") for replica in "abc"]
    findings_df = fixity.audit_replicas(
        spark.createDataFrame(rows, ARCHIVE_SCHEMA), ["a", "b", "c"]
    )
    offsets = list(accumulate(map(len, valid_records), initial=0))
    assert collect_sorted_tuples(
        findings_df,
        "replica",
        "file",
        "offset",
        "target_uri",
        "problem",
        "restore_from",
    ) == sort_rows(
        [
            ("a", "rot", offsets[1], "1", "unreadable", "b"),
            ("a", "rewritten", offsets[2], "2", "altered", "b"),
            ("a", "shortened", offsets[2], "2", "altered", "b"),
            ("a", "shortened", offsets[3], "3", "moved", "b"),
            ("a", "grown", offsets[4], "9", "extra", None),
            *(
                ("a", "lost", offsets[number], str(number), "missing", "b")
                for number in range(4)
            ),
            *((replica, "", 0, None, "unreadable", None) for replica in "abc"),
        ]
    )


def test_merkle_search_traverses_only_corrupted_branch(spark):
    content = b"".join(map(record, range(400)))
    rows = [("a", "f", content, ""), ("b", "f", flip_bit(content, 2_000_000), "")]
    suspects_df = fixity.find_suspect_records(
        fixity.build_merkle_trees(spark.createDataFrame(rows, ARCHIVE_SCHEMA)),
        ["a", "b"],
    )
    assert {
        offset >> 16 for offset, in collect_sorted_tuples(suspects_df, "offset")
    } == {2_000_000 >> 16}


def test_audit_of_empty_archives_returns_no_findings(spark, tmp_path):
    warc.write_archives(pages(spark, []), str(tmp_path / "empty"), datetime(2025, 3, 1))
    assert queries.audit_archives(spark, str(tmp_path / "empty")).isEmpty()


def test_jobs_archive_pages_and_detect_bit_flip_with_two_replicas(
    spark, small_dir, tmp_path
):
    primary = tmp_path / "primary"
    mirror = tmp_path / "mirror"
    manifest = queries.archive_pages(spark, small_dir, str(primary)).collect()
    assert {row.file: row.n_bytes for row in manifest} == {
        path.name: path.stat().st_size for path in primary.glob("*.warc.gz")
    }
    shutil.copytree(primary, mirror, ignore=shutil.ignore_patterns("*.crc"))
    corrupted_file = mirror / manifest[0].file
    corrupted_file.write_bytes(flip_bit(corrupted_file.read_bytes(), 50))
    findings_df = queries.audit_archives(spark, f"{mirror},{primary}")
    actual = collect_sorted_tuples(
        findings_df, "replica", "file", "offset", "problem", "restore_from"
    )
    assert actual == [(str(mirror), corrupted_file.name, 0, "unreadable", str(primary))]
