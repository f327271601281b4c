"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. Every output is written to Parquet and read back, so losing an
executor recomputes at most the current stage. All stages except the last preserve their input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from flowsift.llm import (
    decontamination,
    host_quality,
    line_dedup,
    near_duplicates,
    packing,
)
from flowsift.llm.queries import END_OF_DOCUMENT, SEQUENCE_TOKENS, read
from flowsift.sources.tables import stage, write_table
from flowsift.storage import job_dir


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule (including null and empty ones) or come from mostly failing sources."""
    return host_quality.drop_rejected(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest id per group. Null and empty texts form one group."""
    return near_duplicates.drop_near_duplicates(docs)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines and passages, and update ``n_chars``.

    Documents left blank by the removal are dropped. Documents without duplicates, including null ones, are unchanged.
    """
    nested_df = docs.select("doc_id", "text", struct("*").alias("row"))
    is_modified = size("removed") > 0
    deduped_df = line_dedup.remove_duplicate_spans(nested_df).filter(
        ~is_modified | col("text").rlike(r"\S")
    )
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", when(is_modified, length("text")).otherwise(col("row.n_chars"))
        )
    return deduped_df.select(row.alias("row")).select("row.*")


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that hold a benchmark item, copied or edited. Null and empty ones stay."""
    return decontamination.drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def pack_sequences(
    spark: SparkSession, docs: DataFrame, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the tokenized training sequences to ``sequences`` and return the placement of each document chunk.

    A null or empty text is encoded as just the end-of-document token id.
    """
    chunks_df = stage(
        packing.tokenize_and_split(docs, SEQUENCE_TOKENS, END_OF_DOCUMENT)
    )
    placements_df = packing.pack(chunks_df, SEQUENCE_TOKENS)
    write_table(
        packing.assemble_sequences(chunks_df, placements_df),
        f"{job_dir(spark, out_dir)}/sequences",
    )
    return placements_df


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_text),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the chunk placements.

    Stage outputs and ``sequences`` are written to ``out_dir``, which defaults to a new directory in shared storage.
    """
    output_dir = job_dir(spark, out_dir)
    docs = read(spark, sf_dir, "documents")
    *cleaning_stages, (final_stage_name, pack) = STAGES
    for name, apply_stage in cleaning_stages:
        docs = write_table(apply_stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return write_table(
        pack(spark, docs, sf_dir, output_dir), f"{output_dir}/{final_stage_name}"
    )
