"""Shared storage helpers for job directories, checkpoints and small documents on any Hadoop file system."""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="flowsift-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def job_dir(spark: SparkSession, out_dir: str | None = None) -> str:
    """Return a job's output directory: ``out_dir`` if given, otherwise a unique path in shared storage."""
    return (
        out_dir.rstrip("/")
        if out_dir
        else f"{shared_dir(spark)}/flowsift/{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame so that it is computed once and survives executor loss."""
    shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the DataFrame for the duration of the ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _resolve_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def file_size(spark: SparkSession, uri: str) -> int:
    """Return a file's size in bytes, given a percent-encoded URI as returned by ``DataFrame.inputFiles``."""
    file_system, hadoop_path = _resolve_path(spark, unquote(uri))
    return file_system.getFileStatus(hadoop_path).getLen()


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a small directory, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_path(spark, directory)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def commit_staged_path(spark: SparkSession, staged_path: str, final_path: str) -> None:
    """Atomically publish a file or directory staged by this run by renaming it to ``final_path``."""
    file_system, source = _resolve_path(spark, staged_path)
    _, target = _resolve_path(spark, final_path)
    file_system.mkdirs(target.getParent())
    if file_system.exists(target) or not file_system.rename(source, target):
        raise OSError(f"Could not publish {staged_path} as {final_path}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    file_system, hadoop_path = _resolve_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def write_json_document(
    spark: SparkSession, path: str, document: dict[str, Any]
) -> None:
    """Write a small JSON document, such as model metadata or a report."""
    write_text(spark, path, json.dumps(document, indent=2, default=str) + "\n")


def read_json_document(spark: SparkSession, path: str) -> dict[str, Any]:
    file_system, hadoop_path = _resolve_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()
