"""Ingestion jobs: load delivered flow files into the raw zone, validated curated tables and typed training tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, forall, isnull, lit, size

from flowsift.functions.labels import attack_flag, clean_label
from flowsift.operators import lines as line_ops
from flowsift.operators.joins import lookup_join
from flowsift.operators.lines import Delivery
from flowsift.operators.ordering import with_row_numbers
from flowsift.operators.partitioning import union_all, with_columns_evaluated_once
from flowsift.plans.inputs import read_taxonomy
from flowsift.schemas import CATEGORICAL, FEATURES, LAYOUTS, NSL, UNSW, Layout
from flowsift.sources import raw_zone
from flowsift.sources.flow_files import read_delivery, read_flow_files, scan_strict
from flowsift.sources.tables import (
    create_empty_df,
    read_if_exists,
    read_table,
    register_table,
    stage,
    build_default_taxonomy,
    table_path,
    write_json,
    write_table,
)
from flowsift.storage import exists, job_dir, materialize

__all__ = [
    "import_flow_files",
    "land_raw_files",
    "validate_raw_files",
    "curate_nsl_flows",
    "curate_unsw_flows",
    "nsl_label_counts",
    "unsw_category_counts",
    "cast_nsl_features",
    "build_labelled_flows",
    "verify_raw_zone",
    "convert_raw_zone",
]

_VALIDATION_COLUMNS = (
    "file_id",
    "dataset_id",
    "n_rows",
    "header_ok",
    "n_bad_width",
    "n_bad_label",
    "count_ok",
    "passed",
)


def import_flow_files(
    spark: SparkSession,
    data_dir: str,
    *,
    files: str,
    dataset_id: str = NSL.dataset_id,
    split: str = "train",
    declared_rows: int | None = None,
) -> DataFrame:
    """Append CSV files to the delivery tables in ``data_dir`` and return all files delivered so far.

    ``files`` is a file, directory or glob. Previously imported paths are skipped. The default label
    taxonomy is also written if ``data_dir`` has none.
    """
    layouts = {layout.dataset_id: layout for layout in LAYOUTS}
    if dataset_id not in layouts:
        raise ValueError(
            f"Unknown data set {dataset_id!r}; choose from {', '.join(layouts)}"
        )
    delivery = read_flow_files(spark, files, layouts[dataset_id], split, declared_rows)
    for name, df in (("raw_lines", delivery.lines), ("landing_files", delivery.files)):
        existing = read_if_exists(
            spark, table_path(data_dir, name), "file_id bigint"
        ).distinct()
        joined = lookup_join(
            df,
            existing.withColumn("known", lit(True)),
            ["file_id"],
            "left",
            spread_by=df.columns,
        )
        joined.filter(isnull("known")).drop("known").write.mode("append").parquet(
            table_path(data_dir, name)
        )
    build_default_taxonomy(spark).write.mode("ignore").parquet(
        table_path(data_dir, "attack_families")
    )
    return read_table(spark, data_dir, "landing_files")


def land_raw_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    part_checksums_only: bool = False,
) -> DataFrame:
    """Land delivered files in the raw zone, with a manifest of checksums, sizes and row counts.

    Only files that match their declared row count are landed; rejected files are listed in ``refused_files``.
    The job is idempotent: a rerun adds missing files and never modifies landed ones. A whole-file SHA-256 is
    computed in a single task, so set ``part_checksums_only`` for files of many gigabytes.
    """
    output_root = job_dir(spark, out_dir)
    manifest = raw_zone.land(
        read_delivery(spark, data_dir),
        f"{output_root}/raw",
        hash_whole_files=not part_checksums_only,
    )
    write_json(manifest.filter(~col("accepted")), f"{output_root}/refused_files")
    return manifest.select(
        "file_id",
        "dataset_id",
        "dataset_version",
        "file_name",
        "sha256",
        "n_bytes",
        "n_rows",
        "accepted",
    )


def validate_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivered file's header, field counts, labels and declared row count."""
    delivery = line_ops.with_header_checks(read_delivery(spark, data_dir))
    return line_ops.validate_files(delivery, read_taxonomy(spark, data_dir)).select(
        *_VALIDATION_COLUMNS
    )


def _curate_flows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    raw_dir: str | None,
    layout: Layout,
) -> DataFrame:
    """Curate one layout's files that pass validation and register the result as the table ``flows_<layout>``."""
    output_root = job_dir(spark, out_dir)
    delivery = (
        raw_zone.read_raw_zone(spark, raw_dir)
        if raw_dir
        else read_delivery(spark, data_dir)
    )
    taxonomy = read_taxonomy(spark, data_dir) if layout is NSL else None
    files = materialize(
        line_ops.validate_files(
            line_ops.with_header_checks(delivery, [layout]), taxonomy
        )
    )
    rejected_files = files.filter(~col("passed")).select(
        "file_name", "faults", "declared_rows", *_VALIDATION_COLUMNS
    )
    write_json(rejected_files, f"{output_root}/refused/{layout.dataset_id}")

    lines = line_ops.extract_data_lines(
        Delivery(files.filter("passed"), delivery.lines)
    )
    flows = line_ops.with_labels(
        line_ops.with_flow_id(line_ops.with_shape_checks(lines, taxonomy)), layout
    )
    flows = line_ops.select_fields(
        flows, layout, ["file_id", "line_no", *line_ops.IDENTITY_COLUMNS], typed=False
    )
    path = f"{output_root}/curated/{layout.dataset_id}"
    curated = write_table(flows, path)
    register_table(
        spark,
        f"flows_{layout.sql_name}",
        path,
        curated.select(*layout.catalog_columns).schema,
    )
    return curated.select("file_id", "line_no", *layout.catalog_columns)


def curate_nsl_flows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    raw_dir: str | None = None,
) -> DataFrame:
    """Curate NSL-KDD files (43 fields, no header) into the catalog table ``flows_nsl_kdd``.

    A file that fails any check is rejected entirely and reported. Fields keep their raw string values.
    With ``raw_dir``, files are read from that raw zone instead of the delivery tables.
    """
    return _curate_flows(spark, data_dir, out_dir, raw_dir, NSL)


def curate_unsw_flows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    raw_dir: str | None = None,
) -> DataFrame:
    """Curate UNSW-NB15 files (45 fields, with a header) into the catalog table ``flows_unsw_nb15``.

    A file that fails any check is rejected entirely and reported. Fields keep their raw string values.
    With ``raw_dir``, files are read from that raw zone instead of the delivery tables.
    """
    return _curate_flows(spark, data_dir, out_dir, raw_dir, UNSW)


def nsl_label_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Land the NSL-KDD files, curate them from the raw zone, and count normal and attack flows."""
    output_root = job_dir(spark, out_dir)
    files, lines = read_delivery(spark, data_dir)
    raw_zone.land(
        Delivery(files.filter(col("dataset_id") == NSL.dataset_id), lines),
        f"{output_root}/raw",
    )
    curate_nsl_flows(spark, data_dir, output_root, raw_dir=f"{output_root}/raw")
    return spark.sql(
        "SELECT binary_label, count(*) AS n_flows FROM flows_nsl_kdd GROUP BY binary_label"
    )


def unsw_category_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Curate the UNSW-NB15 files and rank their raw attack categories by flow count."""
    curate_unsw_flows(spark, data_dir, out_dir)
    counts = spark.sql("""
        SELECT attack_cat, count(*) AS n_flows, -count(*) AS rarity, attack_cat IS NULL AS unnamed
        FROM flows_unsw_nb15 GROUP BY attack_cat
        """)
    ranked = with_row_numbers(
        materialize(counts), [], ["rarity", "unnamed", "attack_cat"], "place", start=1
    )
    return ranked.select(col("place").cast("int"), "attack_cat", "n_flows")


def _parse_nsl_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse NSL-KDD lines, adding a ``numbers`` array and a ``kept`` flag for lines that are valid for training."""
    lines = line_ops.extract_data_lines(
        line_ops.with_header_checks(read_delivery(spark, data_dir), [NSL])
    )
    is_valid = (
        size("fields").isin(len(NSL.fields) - 1, len(NSL.fields))
        & line_ops.field(NSL, "label").isNotNull()
        & forall("numbers", lambda number: number.isNotNull())
    )
    return with_columns_evaluated_once(lines, numbers=line_ops.numbers(NSL)).withColumn(
        "kept", is_valid
    )


def cast_nsl_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Strictly parse NSL-KDD lines into typed features and a target, and report reject counts per file.

    The trailing difficulty field is optional and dropped. Malformed lines are not repaired, and unknown
    labels are treated as attacks.
    """
    output_root = job_dir(spark, out_dir)
    parsed = _parse_nsl_lines(spark, data_dir).select(
        "file_id",
        "line_no",
        *(line_ops.field(NSL, name).alias(name) for name in CATEGORICAL),
        "numbers",
        attack_flag(line_ops.field(NSL, "label")).alias("y"),
        "kept",
    )
    typed_lines = write_table(parsed, f"{output_root}/typed_lines")
    counts_by_file = typed_lines.groupBy("file_id").agg(
        count_if("kept").alias("n_kept"), count_if(~col("kept")).alias("n_rejected")
    )
    write_json(counts_by_file, f"{output_root}/rejected_lines")
    return typed_lines.filter("kept").drop("kept")


def build_labelled_flows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build ``labelled_flows``, the input table of the training jobs, from the valid NSL-KDD lines.

    ``row_id`` is assigned in order of landing time, file and line, as sequence models require. The job
    fails rather than overwrite an existing table.
    """
    sort_keys = ["landed_at", "file_id", "line_no"]
    lines = _parse_nsl_lines(spark, data_dir).filter("kept")
    lines = lines.withColumn("clean_label", clean_label(line_ops.field(NSL, "label")))
    flows = with_row_numbers(
        stage(line_ops.select_fields(lines, NSL, [*sort_keys, "split"], typed=True)),
        [],
        sort_keys,
        "row_id",
    )
    flows = flows.select(
        "row_id", "split", *FEATURES, "label", col("difficulty").try_cast("int")
    )
    output_root = job_dir(spark, out_dir)
    flows.write.parquet(table_path(output_root, "labelled_flows"))
    return read_table(spark, output_root, "labelled_flows")


def verify_raw_zone(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Recompute each landed file's part checksums and report whether they still match the manifest."""
    return raw_zone.verify_checksums(spark, raw_dir).select(
        "file_id", "dataset_id", "file_name", "intact"
    )


def convert_raw_zone(
    spark: SparkSession, raw_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert the landed files to typed Parquet with the fail-fast CSV reader, and count flows per file.

    An invalid header or a malformed line fails the job. Use this for trusted sources, where bad data
    should stop the pipeline rather than be quarantined.
    """
    output_root = job_dir(spark, out_dir)
    counts = [
        create_empty_df(
            spark, "dataset_id string, file_id bigint, n_flows bigint, n_attacks bigint"
        )
    ]
    for layout in LAYOUTS:
        dataset_dir = raw_zone.dataset_folder(raw_dir, layout)
        if exists(spark, dataset_dir):
            first_parts = scan_strict(spark, dataset_dir, layout).filter(
                col("leading") == 1
            )
            later_parts = scan_strict(
                spark, dataset_dir, layout, continued=True
            ).filter(col("leading") == 0)
            flows = write_table(
                first_parts.union(later_parts).drop("leading"),
                f"{output_root}/typed/{layout.dataset_id}",
            )
            flows_by_file = flows.groupBy(
                lit(layout.dataset_id).alias("dataset_id"),
                col("file_id").cast("bigint"),
            )
            is_attack = clean_label() != layout.normal_label
            counts.append(
                flows_by_file.agg(
                    count("*").alias("n_flows"), count_if(is_attack).alias("n_attacks")
                )
            )
    return union_all(counts)
