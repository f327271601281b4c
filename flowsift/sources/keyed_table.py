"""A Parquet table that supports upserts."""

from __future__ import annotations

import uuid
from bisect import bisect_left
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from flowsift.operators.dedup import first_row_per_key
from flowsift.operators.joins import broadcast_if_small
from flowsift.sources.tables import create_empty_df
from flowsift.storage import (
    exists,
    materialize,
    commit_staged_path,
    read_json_document,
    write_json_document,
    write_text,
)


class _Snapshot(NamedTuple):
    """Table state after an increment, listing the active version directories, oldest first."""

    increment: str | None
    versions: list[int]


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, updated by named increments.

    An upsert writes only the changed rows to a new version directory, then commits a small snapshot listing the
    active directories. Readers take the latest row per key from the directories in the latest snapshot, so
    upserts are atomic and idempotent. Concurrent writers are not supported.

    Compaction is tiered: by default, every 16th upsert compacts the previous 15, every 256th the previous 255, and
    so on. Readers therefore merge few directories, and each row is rewritten only a few times.

    A key lookup first scans only the key columns, then reads just the files that contain a matching key.
    ``clustered_by`` optionally names an ID column that increases over time. Compaction sorts by it, so recent
    IDs are colocated in a few files and Parquet can skip older data even during the key scan.
    """

    spark: SparkSession
    path: str
    key: Sequence[str]
    schema: str
    compact_every: int = 16
    clustered_by: str | None = None

    def __post_init__(self) -> None:
        if self.compact_every < 2:
            raise ValueError("A compaction needs at least two upserts")

    def increments(self) -> list[str]:
        """Return the names of the applied increments, oldest first."""
        return [
            self._snapshot(version).increment for version in range(self._n_versions())
        ]

    def last_increment(self) -> str | None:
        return self._current().increment

    def has_increment(self, name: str) -> bool:
        return (
            exists(self.spark, f"{self.path}/_applied/{name}")
            or name == self.last_increment()
        )

    def read(self, lookup_keys: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally semi-joined to ``lookup_keys``. The join columns must be immutable."""
        return self._read(self._current().versions, lookup_keys)

    def upsert(self, df: DataFrame, increment: str) -> None:
        """Insert or replace rows by key. ``df`` must contain one row per key."""
        if self.has_increment(increment):
            return
        previous_increment, versions = self._current()
        version, compaction_span = versions[-1] + 1 if versions else 0, 1
        while (version + 1) % (compaction_span * self.compact_every) == 0:
            compaction_span *= self.compact_every
        retained_versions = [v for v in versions if v <= version - compaction_span]
        if versions_to_compact := versions[len(retained_versions) :]:
            df = df.unionByName(
                self._read(versions_to_compact).join(
                    df.select(*self.key), list(self.key), "left_anti"
                )
            )
            if self.clustered_by:
                df = df.sort(self.clustered_by, *self.key)
        df.write.mode("overwrite").parquet(f"{self.path}/version={version}")

        if previous_increment is not None:
            write_text(self.spark, f"{self.path}/_applied/{previous_increment}", "")
        staged_path = f"{self.path}/_snapshots/draft-{uuid.uuid4().hex}"
        write_json_document(
            self.spark,
            staged_path,
            _Snapshot(increment, [*retained_versions, version])._asdict(),
        )
        commit_staged_path(self.spark, staged_path, self._snapshot_path(version))

    def merge(
        self, df: DataFrame, merge_fn: Callable[[DataFrame], DataFrame], increment: str
    ) -> None:
        """Union ``df`` with the existing rows for its keys, reduce to one row per key with ``merge_fn``, and upsert."""
        if not self.has_increment(increment):
            existing_df = self.read(df.select(*self.key)).select(*df.columns)
            self.upsert(merge_fn(df.unionByName(existing_df)), increment)

    def _snapshot_path(self, version: int) -> str:
        return f"{self.path}/_snapshots/{version:09d}.json"

    def _n_versions(self) -> int:
        """Count committed versions using exponential search, to avoid listing the snapshot directory."""

        def is_missing(version: int) -> bool:
            return not exists(self.spark, self._snapshot_path(version))

        upper_bound = 1
        while not is_missing(upper_bound - 1):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound), True, lo=upper_bound // 2, key=is_missing
        )

    def _snapshot(self, version: int) -> _Snapshot:
        return _Snapshot(**read_json_document(self.spark, self._snapshot_path(version)))

    def _current(self) -> _Snapshot:
        n_versions = self._n_versions()
        return self._snapshot(n_versions - 1) if n_versions else _Snapshot(None, [])

    def _scan(self, subpaths: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(f"{self.schema}, version int").option(
            "basePath", self.path
        )
        return reader.parquet(
            *(f"{self.path}/version={subpath}" for subpath in subpaths)
        )

    def _read(
        self, versions: list[int], lookup_keys: DataFrame | None = None
    ) -> DataFrame:
        subpaths = list(map(str, versions))
        key_filter = (
            self._matcher(lookup_keys) if subpaths and lookup_keys is not None else None
        )
        if key_filter:
            files = key_filter(
                self._scan(subpaths).withColumn("_file", col("_metadata.file_name"))
            )
            subpaths = [
                f"{version}/{name}"
                for version, name in files.select("version", "_file")
                .distinct()
                .collect()
            ]
        if not subpaths:
            return create_empty_df(self.spark, self.schema)
        df = self._scan(subpaths)
        data_cols = df.columns[:-1]
        if key_filter:
            df = key_filter(df)
        if len(versions) > 1:
            df = first_row_per_key(df, self.key, [desc("version")])
        return df.selectExpr(*(f"`{name}`" for name in data_cols))

    def _matcher(self, lookup_keys: DataFrame) -> Callable[[DataFrame], DataFrame]:
        distinct_keys, in_range = materialize(lookup_keys.distinct()), lit(True)
        if self.clustered_by in distinct_keys.columns:
            min_id, max_id = distinct_keys.agg(
                F.min(self.clustered_by), F.max(self.clustered_by)
            ).first()
            in_range = col(self.clustered_by).between(min_id, max_id)
        distinct_keys = broadcast_if_small(distinct_keys)
        return lambda df: df.filter(in_range).join(
            distinct_keys, distinct_keys.columns, "left_semi"
        )
