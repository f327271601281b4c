"""Readers for delivered flow files, stored either in tables or on a file system."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    convert_timezone,
    count,
    count_if,
    greatest,
    lit,
    monotonically_increasing_id,
    replace,
    url_decode,
    xxhash64,
)

from flowsift.operators.joins import lookup_join
from flowsift.operators.lines import Delivery
from flowsift.operators.partitioning import spread
from flowsift.schemas import Layout
from flowsift.sources.tables import read_table, stage


def read_delivery(spark: SparkSession, data_dir: str) -> Delivery:
    return Delivery(
        read_table(spark, data_dir, "landing_files"),
        spread(read_table(spark, data_dir, "raw_lines")),
    )


def number_lines(
    text_df: DataFrame, file_col: str = "file_path", part_col: str = "file_path"
) -> DataFrame:
    """Convert a text source scan to rows with ``file_path``, a 1-based ``line_no`` and ``line_text``.

    Large files are read in blocks by multiple tasks. Each task numbers its own lines, which are then offset by
    the line counts of the preceding blocks, so no file has to be sorted or read by a single task. For multipart
    files, ``file_col`` identifies the file and ``part_col`` orders its parts.

    Input splits can differ between scans, so the counts and lines are both read from the same staged copy.
    """
    position_cols = (
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("at"),
    )
    lines = stage(text_df.select("*", *position_cols))
    block_key = ["file_path", "file_block_start"]
    block_stats = lines.groupBy(
        col(file_col).alias("file"), col(part_col).alias("order"), *block_key
    ).agg(F.min("at").alias("first"), count("*").alias("size"))
    n_preceding = F.sum("size").over(
        Window.partitionBy("file").orderBy("order", *block_key)
    ) - col("size")
    offsets = block_stats.select(
        *block_key, (n_preceding - col("first") + 1).alias("shift")
    )
    numbered = lookup_join(lines, offsets, block_key, "inner", spread_by=["at"])
    numbered = numbered.withColumn("line_no", col("at") + col("shift"))
    return numbered.withColumnRenamed("value", "line_text").drop(
        "file_block_start", "at", "shift"
    )


def read_flow_files(
    spark: SparkSession,
    path: str,
    layout: Layout,
    split: str,
    declared_rows: int | None = None,
) -> Delivery:
    """Read the CSV files at ``path`` (a file, directory or glob) as a ``Delivery``.

    ``declared_rows`` is the expected number of data rows per file. If omitted, any row count is accepted.
    """
    file_id = xxhash64("file_path").alias("file_id")
    lines = number_lines(spark.read.text(path)).select(file_id, "line_no", "line_text")
    lines_with_metadata = spark.read.text(path).select("value", "_metadata.*")
    row_counts = lines_with_metadata.groupBy(
        "file_path", "file_name", "file_modification_time"
    ).agg(
        greatest(count_if(col("value") != "") - int(layout.has_header), lit(0)).alias(
            "n_rows"
        )
    )
    files = row_counts.select(
        file_id,
        lit(layout.dataset_id).alias("dataset_id"),
        lit(split).alias("split"),
        url_decode(replace("file_name", lit("+"), lit("%2B"))).alias("file_name"),
        coalesce(lit(declared_rows), "n_rows").cast("bigint").alias("declared_rows"),
        convert_timezone(None, lit("UTC"), "file_modification_time").alias("landed_at"),
    )
    return Delivery(files, lines)


def scan_strict(
    spark: SparkSession, path: str, layout: Layout, *, continued: bool = False
) -> DataFrame:
    """Read CSV files into typed columns, failing on a header mismatch or the first malformed line.

    Set ``continued`` when reading the later parts of a multipart file, which never have a header.
    """
    schema = ", ".join(
        f"`{name}` {'double' if name in layout.numeric else 'string'}"
        for name in layout.fields
    )
    has_header = layout.has_header and not continued
    return spark.read.csv(
        path, schema, header=has_header, enforceSchema=False, quote="", mode="FAILFAST"
    )
