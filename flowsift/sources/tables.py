"""Read input tables, write output tables and register them in the catalog."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline
from pyspark.sql.types import ArrayType, StructType

from flowsift.functions.values import typed_literal
from flowsift.schemas import FAMILY_LABELS, TABLES, require_columns
from flowsift.storage import exists, job_dir, qualify_path

# Spark's default JSON timestamp format has only millisecond precision.
JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table and enforce its declared schema, raising on missing or incompatible columns."""
    df = spark.read.parquet(table_path(data_dir, name))
    schema = StructType.fromDDL(TABLES[name])
    require_columns(df.columns, schema.names, f"Table {name}")
    return df if df.schema == schema else df.to(schema)


def create_small_df(
    spark: SparkSession, rows: Iterable[tuple | dict], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few rows, such as fitted parameters, without a Python worker."""
    row_type = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(row_type.names, row, strict=True))
        for row in rows
    ]
    df = spark.range(1, numPartitions=1).select(
        inline(typed_literal(records, ArrayType(row_type)))
    )
    return df if records else df.limit(0)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    return create_small_df(spark, [], schema)


def build_default_taxonomy(spark: SparkSession) -> DataFrame:
    """Return the built-in label-to-family mapping with the ``attack_families`` schema."""
    families = enumerate(FAMILY_LABELS.items())
    rows = [
        (label, family, code)
        for code, (family, labels) in families
        for label in labels.split()
    ]
    return create_small_df(spark, rows, TABLES["attack_families"])


def read_if_exists(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if ``path`` does not exist."""
    return (
        spark.read.schema(schema).parquet(path)
        if exists(spark, path)
        else create_empty_df(spark, schema)
    )


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a DataFrame that reads from it."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path)
    stored_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return stored_df.select(*df.columns) if partition_by else stored_df


def stage(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize a wide DataFrame in shared storage so downstream steps can prune columns and partitions."""
    return write_table(df, job_dir(df.sparkSession), partition_by)


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_by).parquet(path)


def write_json(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a report as a directory of JSON Lines files."""
    writer = df.write.mode("overwrite").options(ignoreNullFields=False, **JSON_OPTIONS)
    writer.partitionBy(*partition_by).json(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a report as a directory of CSV files with headers."""
    df.write.mode("overwrite").csv(path, header=True)


def register_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: StructType,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Register existing Parquet files as an external catalog table with the columns in ``schema``."""
    if spark.catalog.tableExists(name):
        # Dropping a managed table would delete its files; dropping an external table only removes its metadata.
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(
                f"The catalog already holds {name}, and it is not an external table."
            )
        spark.sql(f"DROP TABLE {name}")
    location = qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    partition_clause = (
        f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    )
    spark.sql(
        f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet {partition_clause} LOCATION '{location}'"
    )
    if partition_by:
        spark.catalog.recoverPartitions(name)
    return spark.table(name)
