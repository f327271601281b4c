from __future__ import annotations

import numpy as np

from flowsift.operators.compact import pack_vectors, unpack_vectors


def test_vector_packing_is_compact_and_lossless(spark):
    vectors = np.zeros((3, 115))
    vectors[1, [0, 7, 8, 114]] = -0.0, 5e-324, 0.1, -np.inf
    vectors[2, :15] = np.arange(1, 16) / 7
    df = spark.createDataFrame(
        [(vector.tolist(),) for vector in vectors], "features array<double>"
    ).coalesce(1)
    packed_column = df.select(pack_vectors("features").alias("features")).toArrow()[
        "features"
    ]
    assert unpack_vectors(packed_column).tobytes() == vectors.tobytes()
    assert [len(packed) for packed in packed_column.to_pylist()] == [
        19,
        19 + 4 * 8,
        19 + 15 * 8,
    ]
