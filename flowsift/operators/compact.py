"""Compact, lossless binary encoding of dense vectors for sorts and shuffles.

Flow vectors are mostly zeros, so a packed vector stores its width, a bitmask and only the nonzero values.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from flowsift.operators.matrices import register_pickle_by_value, to_matrix

_WIDTH_BYTES = 4


def pack_vectors(vectors: Column | str) -> Column:
    @arrow_udf("binary")
    def pack(column: pa.Array) -> pa.Array:
        matrix = to_matrix(column).astype("<f8", copy=False)
        is_nonzero = matrix.view(np.int64) != 0
        width = matrix.shape[1].to_bytes(_WIDTH_BYTES)
        values = matrix[is_nonzero].tobytes()
        ends = (8 * is_nonzero.sum(axis=1).cumsum()).tolist()
        rows = zip(np.packbits(is_nonzero, axis=1), [0, *ends], ends)
        return pa.array(
            [width + mask.tobytes() + values[start:end] for mask, start, end in rows],
            pa.binary(),
        )

    return pack(vectors)


def unpack_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode ``pack_vectors`` output into a matrix. Requires a non-empty column of equal-width vectors."""
    rows = vectors.to_numpy(zero_copy_only=False)
    width = int.from_bytes(rows[0][:_WIDTH_BYTES])
    header_size = _WIDTH_BYTES + (width + 7) // 8
    masks = np.frombuffer(
        b"".join([row[_WIDTH_BYTES:header_size] for row in rows]), np.uint8
    ).reshape(len(rows), -1)
    matrix = np.zeros((len(rows), width))
    is_nonzero = np.unpackbits(masks, axis=1, count=width).view(bool)
    matrix[is_nonzero] = np.frombuffer(
        b"".join([row[header_size:] for row in rows]), "<f8"
    )
    return matrix


register_pickle_by_value(__name__)
