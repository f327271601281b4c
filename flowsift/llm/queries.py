"""Text processing jobs. Each applies one operator, with its production settings, to a full table in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, coalesce, col, crc32, length, lit, lower

from flowsift.functions.values import utc_now
from flowsift.llm import (
    decontamination,
    fixity,
    host_quality,
    html_extraction,
    language_id,
    line_dedup,
    near_duplicates,
    packing,
    sharding,
    token_counts,
    warc,
)
from flowsift.sources.tables import table_path

__all__ = [
    "count_document_tokens",
    "pack_documents",
    "find_near_duplicates",
    "find_benchmark_leaks",
    "judge_document_quality",
    "extract_page_texts",
    "assign_shards",
    "archive_pages",
    "audit_archives",
    "identify_languages",
    "remove_repeated_text",
]

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def count_document_tokens(
    spark: SparkSession,
    data_dir: str,
    limit: int = 512,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Count each document's tokens and report how many characters fit within the token limit."""
    counts = token_counts.count_tokens(
        read(spark, data_dir, "documents"), limit, tokenizer_file
    )
    over_limit = (col("n_tokens") > limit).alias("over_limit")
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit, "fit_chars", "fit_tokens"
    )


def pack_documents(
    spark: SparkSession,
    data_dir: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_OF_DOCUMENT,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Bin-pack documents into training sequences, splitting only those that exceed ``capacity``."""
    docs = read(spark, data_dir, "documents")
    return packing.pack(
        packing.tokenize_and_split(
            docs, capacity, end_id, tokenizer_file, with_ids=False
        ),
        capacity,
    )


def find_near_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Group exact and near duplicates into classes, each identified by its lowest document id."""
    docs = read(spark, data_dir, "documents")
    return near_duplicates.near_duplicate_classes(
        docs, near_duplicates.OrderMinHash(threshold)
    ).drop("text_hash")


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Say for each document whether it holds a benchmark item, copied or edited, and where."""
    return decontamination.contamination_report(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )


def judge_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and flag each document as ``kept`` if both it and its host pass the quality rules."""
    evaluated = host_quality.evaluate_document_quality(
        read(spark, data_dir, "documents")
    )
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    reason_columns = "rule_failed", "host", "host_failure_rate", "host_rejected"
    return evaluated.select(
        "doc_id", *metric_columns, "base_failed", "kept", *reason_columns
    )


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page using per-host wrapper induction."""
    extracted = html_extraction.extract_main_text(read(spark, data_dir, "pages"))
    return extracted.withColumn("n_chars", length("text").cast("bigint"))


def assign_shards(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Assign each document a shard and a slot within it, balancing shards by size in bytes."""
    text = col("text")
    metadata_columns = {
        "size": sharding.document_size(text),
        "text_crc32": crc32(coalesce(text, lit("")).cast("binary")),
    }
    sharded = sharding.shard_documents(
        read(spark, data_dir, "documents"), shards
    ).withColumns(metadata_columns)
    # Shards are balanced by bytes, so a row's assignment after adding a shard cannot be predicted.
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", *metadata_columns, strategy, "shard", "slot", grown_shard
    )


def archive_pages(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write pages as WARC files to a new directory and return each file's size and Merkle root."""
    warc.write_archives(read(spark, data_dir, "pages"), out_dir, utc_now())
    trees = fixity.build_merkle_trees(warc.read_replicas(spark, {out_dir: out_dir}))
    roots = trees.filter(col("level") == fixity.ROOT_LEVEL)
    return roots.select(
        "file", col("length").alias("n_bytes"), lower(F.hex("digest")).alias("root")
    )


def audit_archives(spark: SparkSession, replicas: str) -> DataFrame:
    """Compare a comma-separated list of WARC replica directories and locate every record that differs."""
    replica_dirs = replicas.split(",")
    return fixity.audit_replicas(
        warc.read_replicas(spark, {path: path for path in replica_dirs}), replica_dirs
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identifier on 75% of the documents, then label spans in all documents."""
    docs = read(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)
    labelled = language_id.label_spans(
        docs, language_id.fit_model(docs.filter(~held_out))
    )
    prediction_columns = col("lang").alias("lang_pred"), col("share").alias("score")
    return labelled.select(
        "doc_id", held_out.alias("held_out"), *prediction_columns, "spans"
    )


def remove_repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines and long passages that occur earlier in the corpus, and report the removed spans."""
    cleaned = line_dedup.remove_duplicate_spans(read(spark, data_dir, "documents"))
    n_removed = aggregate(
        "removed",
        lit(0).cast("bigint"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return cleaned.select(
        "doc_id", "text", n_removed.alias("n_chars_removed"), "removed"
    )
