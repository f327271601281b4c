from __future__ import annotations

import numpy as np
import pyarrow as pa

from flowsift.detectors import forest
from flowsift.detectors.bins import BinEdges
from flowsift.detectors.forest import Forest
from flowsift.sources.tables import write_table


def test_save_does_not_copy_trees_into_arrow_memory(spark, tmp_path, monkeypatch):
    # Use random bytes as placeholders for serialized trees.
    rng = np.random.default_rng(1)
    allocated_bytes = []
    model = Forest(
        BinEdges([np.array([0.5])]), [rng.bytes(50_000) for _ in range(40)], [1.0]
    )

    def write_table_spy(*args):
        allocated_bytes.append(pa.total_allocated_bytes() - baseline_bytes)
        return write_table(*args)

    monkeypatch.setattr(forest, "write_table", write_table_spy)
    baseline_bytes = pa.total_allocated_bytes()
    model.save(spark, str(tmp_path))
    assert (
        max(allocated_bytes) < 50_000
        and Forest.load(spark, str(tmp_path)).trees == model.trees
    )
