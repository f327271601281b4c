"""Raw zone storage: byte-for-byte copies of delivered files, with a manifest per dataset.

Lines are first sorted and concatenated within small blocks, which distributes the work across all tasks
regardless of file size. The remaining per-file steps, hashing and writing, only stream the blocks' bytes.
Each file is stored as numbered parts of at most ``PART_BLOCKS`` blocks, which are hashed and written in
parallel. Concatenating the parts in manifest order reproduces the delivered bytes. The part containing the
first non-empty line (the header, if there is one) is marked ``leading``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    greatest,
    isnull,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
    when,
)

from flowsift.functions.values import timestamp_ntz_literal, utc_now
from flowsift.operators.joins import lookup_join, lookup_join_materialized
from flowsift.operators.lines import Delivery
from flowsift.schemas import DATASET_VERSION, LAYOUTS, TABLES, Layout
from flowsift.sources.flow_files import number_lines
from flowsift.sources.tables import JSON_OPTIONS, create_empty_df
from flowsift.storage import cached, exists, materialize

BLOCK_LINES = 256
PART_BLOCKS = 16_384
FOLDERS = ("dataset_id", "dataset_version")
MANIFEST_SCHEMA = (
    f"{TABLES['landing_files']}, dataset_version string, sha256 string, n_bytes bigint, n_rows bigint, "
    "parts array<struct<part: bigint, sha256: string>>, leading_part bigint, accepted boolean, "
    "ingested_at timestamp_ntz"
)

_PART = ("file_id", "part")


def _blocks(lines: DataFrame, *group_cols: str) -> DataFrame:
    sorted_lines = sort_array(collect_list(struct("line_no", "line_text")))["line_text"]
    return lines.groupBy(
        *group_cols, expr(f"line_no DIV {BLOCK_LINES}").alias("block")
    ).agg(
        array_join(sorted_lines, "\n").alias("text"),
        count_if(col("line_text") != "").alias("n_lines"),
    )


def to_text_blocks(lines: DataFrame) -> DataFrame:
    """Group each file's lines into numbered blocks with ``text``, ``part`` and ``n_lines`` (non-empty line count)."""
    return _blocks(lines, "file_id").withColumn(
        "part", expr(f"block DIV {PART_BLOCKS}")
    )


def _compute_checksums(blocks: DataFrame) -> DataFrame:
    """Compute the SHA-256 checksum for each ``file_id`` and ``part``.

    SHA-256 is sequential, so each part is streamed through a single task, one Arrow batch at a time.
    """

    def hash_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for (file_id, part), part_rows in groupby(
            rows, lambda row: (row["file_id"], row["part"])
        ):
            digest = hashlib.sha256()
            for row in part_rows:
                digest.update(row["text"] + b"\n")
            yield {"file_id": file_id, "part": part, "sha256": digest.hexdigest()}

    def to_checksum_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            pa.RecordBatch.from_pylist(list(rows))
            for rows in batched(hash_parts(batches), 1000)
        )

    sorted_blocks = blocks.repartition(*_PART).sortWithinPartitions(*_PART, "block")
    binary_blocks = sorted_blocks.select(*_PART, col("text").cast("binary"))
    return binary_blocks.mapInArrow(
        to_checksum_batches, "file_id bigint, part bigint, sha256 string"
    )


def _aggregate_part_checksums(blocks: DataFrame) -> DataFrame:
    parts = sort_array(collect_list(struct("part", "sha256"))).alias("parts")
    return _compute_checksums(blocks).groupBy("file_id").agg(parts)


def build_manifest(
    files: DataFrame, blocks: DataFrame, *, hash_whole_files: bool
) -> DataFrame:
    """Return each file's checksums, size and row count, marking it ``accepted`` if the count equals ``declared_rows``.

    ``sha256`` always covers the whole file. For multipart files this requires an extra single-task pass,
    so it is null unless ``hash_whole_files`` is set.
    """
    sizes = blocks.groupBy("file_id").agg(
        F.sum(octet_length("text") + 1).alias("n_bytes"),
        F.sum("n_lines").alias("n_lines"),
        F.min(when(col("n_lines") > 0, col("part"))).alias("leading_part"),
    )
    parts = materialize(_aggregate_part_checksums(blocks))
    is_multipart = size("parts") > 1
    checksums = parts.filter(~is_multipart).select(
        "file_id", col("parts")[0]["sha256"].alias("sha256")
    )
    if hash_whole_files:
        multipart_blocks = lookup_join_materialized(
            blocks,
            parts.filter(is_multipart).select("file_id"),
            ["file_id"],
            "inner",
            ["block"],
        )
        checksums = checksums.union(
            _compute_checksums(multipart_blocks.withColumn("part", lit(0))).drop("part")
        )
    files = (
        files.join(sizes, "file_id", "left")
        .join(parts, "file_id", "left")
        .join(checksums, "file_id", "left")
    )
    empty_file_checksum = when(isnull("parts"), hashlib.sha256().hexdigest())
    files = files.withColumn("sha256", coalesce("sha256", empty_file_checksum))
    files = files.fillna({"n_bytes": 0, "n_lines": 0})
    has_header = col("dataset_id").isin(
        [layout.dataset_id for layout in LAYOUTS if layout.has_header]
    )
    n_rows = greatest(col("n_lines") - has_header.cast("int"), lit(0))
    return files.withColumns(
        {
            "dataset_version": lit(DATASET_VERSION),
            "n_rows": n_rows,
            "accepted": n_rows.eqNullSafe(col("declared_rows")),
            "ingested_at": timestamp_ntz_literal(utc_now()),
        }
    ).drop("n_lines")


def dataset_folder(raw_dir: str, layout: Layout) -> str:
    """Return the dataset's directory, which contains one subdirectory per landed file."""
    return f"{raw_dir}/files/dataset_id={layout.dataset_id}/dataset_version={DATASET_VERSION}"


def read_manifest(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Read the manifest, which has one entry per landed file."""
    if not exists(spark, f"{raw_dir}/manifest"):
        return create_empty_df(spark, MANIFEST_SCHEMA)
    return (
        spark.read.schema(MANIFEST_SCHEMA)
        .options(**JSON_OPTIONS)
        .json(f"{raw_dir}/manifest")
    )


def _list_stored_parts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """List the parts in the raw zone without reading their contents."""
    if exists(spark, f"{raw_dir}/files"):
        listing = spark.read.format("binaryFile").load(f"{raw_dir}/files")
        if "file_id" in listing.columns:
            return listing.select(*(col(name).cast("bigint") for name in _PART))
    return create_empty_df(spark, "file_id bigint, part bigint")


def _write_accepted_files(blocks: DataFrame, manifest: DataFrame, raw_dir: str) -> None:
    """Append accepted files not yet in the raw zone, then their manifest entries. Existing data is never modified.

    Parts written by an interrupted run are kept. An empty file gets only a manifest entry.
    """
    spark = blocks.sparkSession
    new_entries = manifest.filter("accepted").join(
        read_manifest(spark, raw_dir), "file_id", "left_anti"
    )
    new_blocks = lookup_join(
        blocks,
        new_entries.select("file_id", "leading_part", *FOLDERS),
        ["file_id"],
        "inner",
        ["block"],
    )
    missing_blocks = new_blocks.join(
        _list_stored_parts(spark, raw_dir), list(_PART), "left_anti"
    )
    missing_blocks = missing_blocks.withColumn(
        "leading", col("part").eqNullSafe(col("leading_part")).cast("int")
    )
    partition_by = (*FOLDERS, *_PART, "leading")
    sorted_blocks = (
        missing_blocks.repartition(*_PART)
        .sortWithinPartitions(*partition_by, "block")
        .select(*partition_by, "text")
    )
    sorted_blocks.write.mode("append").partitionBy(*partition_by).text(
        f"{raw_dir}/files"
    )
    new_entries.write.mode("append").options(**JSON_OPTIONS).partitionBy(*FOLDERS).json(
        f"{raw_dir}/manifest"
    )


def land(
    delivery: Delivery, raw_dir: str, *, hash_whole_files: bool = False
) -> DataFrame:
    """Store files that match their declared row count. Return the delivery's manifest, including rejected files."""
    lines = lookup_join(
        delivery.lines,
        delivery.files.select("file_id"),
        ["file_id"],
        "inner",
        spread_by=["line_no"],
    )
    with cached(to_text_blocks(lines)) as blocks:
        manifest = materialize(
            build_manifest(delivery.files, blocks, hash_whole_files=hash_whole_files)
        )
        _write_accepted_files(blocks, manifest, raw_dir)
    return manifest


def _read_stored_lines(
    spark: SparkSession, raw_dir: str, *numbered_by: str
) -> DataFrame:
    if not exists(spark, f"{raw_dir}/files"):
        return create_empty_df(spark, f"{TABLES['raw_lines']}, part bigint")
    schema = "value string, dataset_id string, dataset_version string, file_id bigint, part bigint, leading int"
    text_df = spark.read.schema(schema).text(f"{raw_dir}/files", lineSep="\n")
    return number_lines(text_df, *numbered_by).select(
        "file_id", "line_no", "line_text", "part"
    )


def read_raw_zone(spark: SparkSession, raw_dir: str) -> Delivery:
    """Read the landed files from the raw zone as a ``Delivery``."""
    columns = (
        "file_id",
        "dataset_id",
        "split",
        "file_name",
        "declared_rows",
        "landed_at",
    )
    return Delivery(
        read_manifest(spark, raw_dir).select(*columns),
        _read_stored_lines(spark, raw_dir, *_PART).drop("part"),
    )


def verify_checksums(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the manifest with an ``intact`` flag, true if the stored parts and checksums exactly match the entry."""
    actual_parts = _aggregate_part_checksums(
        _blocks(_read_stored_lines(spark, raw_dir), *_PART)
    ).withColumnRenamed("parts", "found")
    joined_df = read_manifest(spark, raw_dir).join(actual_parts, "file_id", "left")
    return joined_df.withColumn("intact", col("parts").eqNullSafe(col("found"))).drop(
        "found"
    )
