"""The amount of data per training task must not grow with the table size."""

from __future__ import annotations

from flowsift.detectors.training import sample_and_repartition


def test_wide_vectors_use_more_partitions(spark, capsys):
    df = spark.range(100_000).selectExpr(
        "id AS row_id", "0 AS y", "array_repeat(double(id), 3200) AS features"
    )
    sample_and_repartition(df, 20_000)[0].explain()
    assert ", 20), REPARTITION_BY_NUM" in capsys.readouterr().out
