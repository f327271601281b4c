"""Read and write web archives (WARC 1.1, ISO 28500), either uncompressed or with one gzip member per record."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from datetime import datetime
from itertools import batched
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    md5,
    regexp_replace,
    sha2,
)

from flowsift.llm.corpus import split_batches_by_bytes, prepare_for_arrow_tasks
from flowsift.operators.partitioning import union_all
from flowsift.storage import list_names, commit_staged_path, qualify_path

RECORDS_PER_FILE = 20_000

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_RECORD_START_PATTERN = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
_HEADER_PATTERN = re.compile(rb"WARC/1\.[01]\r\n((?:[^\r\n]++\r\n)++)\r\n")
_READ_BYTES = 1 << 13
_PAGES_PER_BATCH = 256


class Record(NamedTuple):
    """A byte range of an archive. ``fields`` holds headers by lowercase name and is empty for unparseable data."""

    offset: int
    length: int
    fields: dict[str, str]
    block: bytes
    intact: bool


def _digest_matches(expected_digest: str, block: bytes) -> bool:
    algorithm, _, value = expected_digest.lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(algorithm, block).digest()
    return value == digest.hex() or value.rstrip("=") == base64.b32encode(
        digest
    ).decode().lower().rstrip("=")


def _parse_plain_record(data: bytes, offset: int) -> Record | None:
    if not (header := _HEADER_PATTERN.match(data, offset)):
        return None
    lines = (
        line.partition(":")
        for line in header[1].decode(errors="replace").split("\r\n")[:-1]
    )
    fields = {name.lower(): value.strip() for name, _, value in lines}
    if not re.fullmatch("[0-9]{1,18}", fields.get("content-length", "")):
        return None
    end = header.end() + int(fields["content-length"])
    if not data.startswith(_BLANK_LINE, end):
        return None
    block = data[header.end() : end]
    is_intact = _digest_matches(fields.get("warc-block-digest", ""), block)
    return Record(offset, end + len(_BLANK_LINE) - offset, fields, block, is_intact)


def _parse_gzipped_record(data: bytes, offset: int) -> Record | None:
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    chunks = []
    position = offset
    try:
        while not decompressor.eof and (
            chunk := data[position : position + _READ_BYTES]
        ):
            chunks.append(decompressor.decompress(chunk))
            position += len(chunk)
    except zlib.error:
        return None
    content = b"".join(chunks)
    length = position - len(decompressor.unused_data) - offset
    record = _parse_plain_record(content, 0) if content else Record(0, 0, {}, b"", True)
    return (
        record._replace(offset=offset, length=length)
        if record and decompressor.eof
        else None
    )


def split_records(data: bytes) -> Iterator[Record]:
    """Yield records covering every byte of a file. After corrupt data, parsing resumes at the next record."""
    offset = 0
    while offset < len(data):
        record = _parse_plain_record(data, offset) or _parse_gzipped_record(
            data, offset
        )
        if not record:
            next_match = _RECORD_START_PATTERN.search(data, offset + 1)
            record = Record(
                offset,
                (next_match.start() if next_match else len(data)) - offset,
                {},
                b"",
                False,
            )
        yield record
        offset += record.length


def _build_resource_record(captured_at: datetime) -> Column:
    block = coalesce("html", lit("")).cast("binary")
    uri = regexp_replace(coalesce("url", lit("about:blank")), r"[\x00-\x20]", "%20")
    digest = sha2(block, 256)
    id_hash = md5(concat_ws(" ", col("page_id").cast("string"), uri, digest))
    fields = {
        "WARC-Type": lit("resource"),
        "WARC-Record-ID": regexp_replace(
            id_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
        ),
        "WARC-Date": lit(f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": uri,
        "WARC-Block-Digest": concat(lit("sha256:"), digest),
        "Content-Type": lit("text/html; charset=utf-8"),
        "Content-Length": F.length(block).cast("string"),
    }
    lines = (
        concat(lit(f"{field}: "), value, lit("\r\n")) for field, value in fields.items()
    )
    return concat(
        concat(lit("WARC/1.1\r\n"), *lines, lit("\r\n")).cast("binary"),
        block,
        lit(_BLANK_LINE),
    )


def _compress_records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gzip each record and strip the member's trailing zero byte, which the writer restores as the line separator."""

    def gzip_record(record: bytes) -> bytes:
        member = zlib.compress(record, wbits=_GZIP_WBITS)
        # The last byte is the high byte of the record size. It is nonzero from 16 MiB, so append an empty member.
        return (
            member + zlib.compress(b"", wbits=_GZIP_WBITS) if member[-1] else member
        )[:-1]

    for batch in split_batches_by_bytes(batches, "record"):
        yield pa.record_batch(
            {
                "line": pa.array(
                    map(gzip_record, batch["record"].to_pylist()), pa.binary()
                )
            }
        )


def write_archives(
    pages_df: DataFrame,
    output_dir: str,
    captured_at: datetime,
    records_per_file: int = RECORDS_PER_FILE,
) -> None:
    """Write each row as a resource record to ``.warc.gz`` files in a new directory. ``captured_at`` is in UTC.

    Uses Spark's text writer, so any file system is supported and failed tasks leave no partial output.
    Null HTML is written as empty and a null URL as ``about:blank``. Duplicates are kept; other columns are ignored.
    """
    spark = pages_df.sparkSession
    prepared_df = prepare_for_arrow_tasks(pages_df.select("page_id", "url", "html"))
    records_df = prepared_df.select(_build_resource_record(captured_at).alias("record"))
    lines_df = records_df.mapInArrow(_compress_records, "line binary").select(
        col("line").cast("string")
    )
    lines_df.write.option("maxRecordsPerFile", records_per_file).text(
        output_dir, compression="none", lineSep="\0"
    )
    for name in list_names(spark, output_dir):
        if match := re.fullmatch(r"part-(\d+)-.*-c(\d+)\.txt", name):
            commit_staged_path(
                spark,
                f"{output_dir}/{name}",
                f"{output_dir}/pages-{match[1]}-{match[2]}.warc.gz",
            )


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read archives recursively, one row each, with the relative path in ``file`` and the bytes in ``content``.

    Archives are conventionally rolled over at about 1 GB, and Spark rejects files larger than 2 GB.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    depth = len(re.findall("[^/]+", qualify_path(spark, input_dir)))
    return reader.load(input_dir).select(
        regexp_replace("path", f"^([^/]+/+){{{depth}}}", "").alias("file"), "content"
    )


def read_replicas(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Union the archives of several directories, setting ``replica`` to each directory's key in ``paths``."""
    return union_all(
        read_archives(spark, path).withColumn("replica", lit(name))
        for name, path in paths.items()
    )


def extract_archived_pages(archives_df: DataFrame) -> DataFrame:
    """Return ``file``, ``offset``, ``url`` and UTF-8 ``html`` for each intact resource or HTTP response record."""

    def iter_pages(file: str, content: bytes) -> Iterator[dict]:
        for record in split_records(content):
            record_type = record.fields.get("warc-type")
            if record.intact and record_type in ("resource", "response"):
                body = (
                    record.block.partition(_BLANK_LINE)[2]
                    if record_type == "response"
                    else record.block
                )
                url = record.fields.get("warc-target-uri", "")
                yield {
                    "file": file,
                    "offset": record.offset,
                    "url": url,
                    "html": body.decode(errors="replace"),
                }

    def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(*batch.columns, strict=True):
                pages = iter_pages(file.as_py() or "", content.as_py() or b"")
                yield from map(
                    pa.RecordBatch.from_pylist, batched(pages, _PAGES_PER_BATCH)
                )

    return archives_df.select("file", "content").mapInArrow(
        unpack, "file string, offset bigint, url string, html string"
    )
