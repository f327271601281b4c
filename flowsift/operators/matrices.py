"""Executor-side NumPy helpers for converting feature vectors to and from Arrow columns."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions with the tasks that use them, so it need not be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def serialize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Serialize a batch into one compressed ``block``, which Spark treats as opaque binary."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return pa.record_batch({"block": [sink.getvalue().to_pybytes()]})


def from_block(block: pa.BinaryScalar) -> pa.Table:
    return pa.ipc.open_stream(
        block.as_py(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()


def deterministic_matmul(matrix: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute ``matrix @ weights`` with bit-identical results for equal rows, regardless of batch position."""
    return np.einsum("ij,jk->ik", matrix, weights)


register_pickle_by_value(__name__)
