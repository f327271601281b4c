"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    when,
)

from flowsift.operators.joins import lookup_join, lookup_join_materialized
from flowsift.sources.tables import stage


def find_component_roots(edge_list: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in a two-column edge list to its ``root``, the minimum id in its component.

    Every step is a partially aggregated minimum or a lookup join, so high-degree nodes are safe. Intermediate
    results are materialized, and the iteration count is logarithmic in the length of the longest path.
    """
    endpoints = least(*edge_list.columns).alias("low"), greatest(
        *edge_list.columns
    ).alias("high")
    low = col("low")
    high = col("high")
    root = col("root")
    edges = stage(edge_list.select(*endpoints).filter(low < high).distinct())
    while True:
        incident_edges = edges.select(explode(array(low, high)).alias("node"), low)
        nodes = incident_edges.groupBy("node").agg(
            F.min(low).alias("root"), count("*").alias("degree")
        )
        nodes = stage(nodes.filter(root < col("node")))
        if nodes.filter(col("degree") > 1).isEmpty():
            return nodes.drop("degree")

        with_low_root = lookup_join_materialized(
            edges,
            nodes.select(col("node").alias("low"), root),
            ["low"],
            "left",
            ["high"],
        )
        large_star = with_low_root.select(coalesce(root, low).alias("low"), high)
        with_high_root = lookup_join(
            large_star,
            large_star.groupBy(high).agg(F.min(low).alias("root")),
            ["high"],
            "inner",
            ["low"],
        )
        other_endpoint = when(low == root, high).otherwise(low)
        edges = stage(
            with_high_root.select(
                root.alias("low"), other_endpoint.alias("high")
            ).distinct()
        )
