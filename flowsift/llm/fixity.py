"""Fixity auditing of replicated web archives using Merkle trees.

Level 0 of a file's tree holds the SHA-256 of each record's raw bytes. Each level 1 node hashes, in order, the
records that start in its 64 KiB range, and each higher node hashes its 16 child ranges. Ranges have fixed
offsets, so trees align across replicas. Trees can be built and persisted at each replica's location; the
audit compares their roots and traverses only the branches that differ.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_set,
    every,
    lit,
    posexplode,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from flowsift.llm.warc import split_records
from flowsift.operators.joins import broadcast_if_small
from flowsift.sources.tables import stage

# Number of offset bits spanned by a node at each level. The root spans 4 GiB.
RANGE_BITS = (0, 16, 20, 24, 28, 32)
ROOT_LEVEL = len(RANGE_BITS) - 1

_TREE_SCHEMA = pa.schema(
    {
        "replica": pa.string(),
        "file": pa.string(),
        "level": pa.int32(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "digest": pa.binary(),
        "intact": pa.bool_(),
        "record_id": pa.string(),
        "target_uri": pa.string(),
    }
)


class _MerkleNode(NamedTuple):
    level: int
    offset: int
    length: int
    digest: bytes
    intact: bool
    record_id: str | None = None
    target_uri: str | None = None


def _build_parent_node(
    level: int, offset: int, children: list[_MerkleNode]
) -> _MerkleNode:
    payload = b"".join(child.offset.to_bytes(8) + child.digest for child in children)
    digest = hashlib.sha256(level.to_bytes() + payload).digest()
    length = sum(child.length for child in children)
    intact = all(child.intact for child in children)
    return _MerkleNode(level, offset, length, digest, intact)


def _tree(content: bytes) -> Iterator[_MerkleNode]:
    nodes = []
    for record in split_records(content):
        digest = hashlib.sha256(
            content[record.offset : record.offset + record.length]
        ).digest()
        identifiers = record.fields.get("warc-record-id"), record.fields.get(
            "warc-target-uri"
        )
        nodes.append(
            _MerkleNode(
                0, record.offset, record.length, digest, record.intact, *identifiers
            )
        )
    for level, bits in enumerate(RANGE_BITS[1:], 1):
        yield from nodes
        ranges = groupby(nodes, lambda node, bits=bits: node.offset >> bits << bits)
        nodes = [
            _build_parent_node(level, offset, list(children))
            for offset, children in ranges
        ]
    yield from nodes


def build_merkle_trees(archives: DataFrame) -> DataFrame:
    """Return all Merkle tree nodes for each (``replica``, ``file``, ``content``) row.

    Partition the output by ``level`` when writing it. A node is ``intact`` if all records under it are readable and
    match their checksums. Null names become empty strings. Null or empty content yields no nodes, like a missing file.
    """

    def build_trees(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for replica, file, content in zip(*batch.columns, strict=True):
                source = {"replica": replica.as_py() or "", "file": file.as_py() or ""}
                nodes = [
                    source | node._asdict() for node in _tree(content.as_py() or b"")
                ]
                yield pa.RecordBatch.from_pylist(nodes, _TREE_SCHEMA)

    return archives.select("replica", "file", "content").mapInArrow(
        build_trees, from_arrow_schema(_TREE_SCHEMA)
    )


def find_suspect_records(trees: DataFrame, replicas: Sequence[str]) -> DataFrame:
    """Return all replicas' records in level 1 ranges that differ, are missing from a replica or are not intact."""
    trees = trees.where(col("replica").isin(*replicas))
    has_mismatch = (F.min("digest") != F.max("digest")) | (
        size(collect_set("replica")) < len(set(replicas))
    )
    nodes = trees.where(col("level") == ROOT_LEVEL)
    for level in range(ROOT_LEVEL, 0, -1):
        ranges = nodes.groupBy("file", col("offset").alias("range"))
        suspect_ranges = stage(
            ranges.agg((has_mismatch | ~every("intact")).alias("suspect")).where(
                "suspect"
            )
        )
        children = trees.where(col("level") == level - 1)
        with_parent_range = children.withColumn(
            "range", col("offset").bitwiseAND(-(1 << RANGE_BITS[level]))
        )
        nodes = with_parent_range.join(
            broadcast_if_small(suspect_ranges), ["file", "range"], "left_semi"
        ).drop("range")
    return nodes


def _majority_version(versions: Column) -> Column:
    """Return the version held by the most replicas, where null means the record is absent.

    Corrupt versions rank last. Ties prefer a non-null version, then the earlier replica.
    """

    def ranking_key(version: Column, replica_index: Column) -> Column:
        votes = size(
            F.filter(
                versions, lambda other: other["digest"].eqNullSafe(version["digest"])
            )
        )
        is_intact_or_absent = coalesce(version["intact"], lit(True))
        return struct(
            is_intact_or_absent,
            votes,
            version.isNotNull(),
            -replica_index,
            version.alias("version"),
        )

    return array_max(transform(versions, ranking_key))["version"]


def locate_corruption(trees: DataFrame, replicas: Sequence[str]) -> DataFrame:
    """Compare the stored Merkle trees of ``replicas`` and return one row per discrepancy in each replica.

    ``problem`` is ``unreadable``, ``altered``, ``missing``, ``moved`` (present, but at another offset) or
    ``extra``. Each row includes the expected record's ``file``, ``offset``, ``length``, ``record_id`` and
    ``target_uri``, and a replica to ``restore_from`` if available. Duplicate nodes count once, and
    replicas that are consistent and intact produce no rows.
    """
    records = stage(find_suspect_records(trees, replicas))
    version = struct("digest", "intact", "length", "record_id", "target_uri", "replica")
    versions = array(
        *(F.max(when(col("replica") == name, version)) for name in replicas)
    )
    per_offset = records.groupBy("file", "offset").agg(versions.alias("versions"))
    per_offset = per_offset.withColumn("expected", _majority_version(col("versions")))
    per_replica = per_offset.select(
        "file", "offset", "expected", posexplode("versions").alias("place", "found")
    )
    expected = col("expected")
    found = col("found")
    mismatches = per_replica.where(
        ~found["digest"].eqNullSafe(expected["digest"]) | ~found["intact"]
    )
    mismatches = stage(
        mismatches.withColumn("replica", lit(list(replicas))[col("place")])
    )

    # A record missing at one offset but present at another in the same replica and file is classified as moved.
    missing, unexpected = (
        mismatches.select("replica", "file", f"{side}.digest")
        for side in ("expected", "found")
    )
    moved = missing.intersect(unexpected).withColumn("moved", lit(True))
    record = coalesce(expected, found)
    with_moved = mismatches.withColumn("digest", record["digest"]).join(
        moved, ["replica", "file", "digest"], "left"
    )
    problem = (
        when(col("moved") & record["intact"], when(expected.isNotNull(), "moved"))
        .when(found.isNull(), "missing")
        .when(~found["intact"], "unreadable")
        .when(expected.isNull(), "extra")
        .otherwise("altered")
    )
    detail_cols = (
        record[name].alias(name) for name in ("length", "record_id", "target_uri")
    )
    restore_from = when(expected["intact"], expected["replica"]).alias("restore_from")
    findings = with_moved.select(
        "replica",
        "file",
        "offset",
        *detail_cols,
        problem.alias("problem"),
        restore_from,
    )
    return findings.dropna(subset="problem")


def audit_replicas(archives: DataFrame, replicas: Sequence[str]) -> DataFrame:
    """Materialize Merkle trees for ``warc.read_replicas`` rows and locate corruption. Extra columns are ignored."""
    return locate_corruption(stage(build_merkle_trees(archives), ["level"]), replicas)
