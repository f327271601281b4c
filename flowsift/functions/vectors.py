"""Helpers for ``features``: a dense array, or a sparse struct of ``size`` and ``entries`` (``slot``, ``value``)."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    from_json,
    lit,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType


def entry(slot: Column, value: Column) -> Column:
    return struct(slot.cast("int").alias("slot"), value.alias("value"))


def sparse_vector(size: int, entries: Column) -> Column:
    """Build a sparse vector, dropping entries with a null slot. Entries must be sorted by slot."""
    valid_entries = F.filter(entries, lambda x: x["slot"].isNotNull())
    return struct(lit(size).alias("size"), valid_entries.alias("entries"))


def array_index_of(values: Column, value: Column) -> Column:
    """Return the zero-based index of ``value`` in the array, or null if it is absent."""
    position = array_position(values, value)
    return when(position > 0, position - 1)


def is_sparse(df: DataFrame) -> bool:
    return isinstance(df.schema["features"].dataType, StructType)


def vector_size(df: DataFrame) -> Column:
    return col("features.size") if is_sparse(df) else F.size("features")


def to_mllib_vector(df: DataFrame) -> Column:
    """Convert the ``features`` column to an MLlib vector, preserving sparsity."""
    if not is_sparse(df):
        return array_to_vector("features")
    entries = col("features.entries")
    fields = (
        lit(0).alias("type"),
        "features.size",
        entries["slot"].alias("indices"),
        entries["value"].alias("values"),
    )
    # Spark has no built-in function for creating sparse vectors. A JSON round trip avoids a Python UDF.
    vector_json = to_json(struct(struct(*fields).alias("vector")))
    return from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]
