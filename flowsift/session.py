"""SparkSession setup with recommended defaults. The jobs also run on any other session."""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import SparkSession

from flowsift.storage import shared_dir

DEFAULT_CONFIG = {"spark.sql.session.timeZone": "UTC"}
# Applied only when this process launches the JVM. Under spark-submit, the cluster configuration is used instead.
STANDALONE_CONFIG = {
    "spark.driver.memory": "6g",
    "spark.ui.enabled": "false",
    # Iterative jobs repeat more distinct stages than fit in Spark's default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The process has a single session, so class loader isolation is unnecessary.
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    app_name: str = "flowsift", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``settings`` and the cluster configuration override ``DEFAULT_CONFIG``."""
    starts_jvm = (
        "PYSPARK_GATEWAY_PORT" not in os.environ
        and SparkSession.getActiveSession() is None
    )
    options = (STANDALONE_CONFIG if starts_jvm else {}) | dict(settings or {})
    spark = SparkSession.builder.appName(app_name).config(map=options).getOrCreate()
    defaults = dict(DEFAULT_CONFIG)
    sc = spark.sparkContext
    if sc.master.startswith("local"):
        defaults["spark.sql.shuffle.partitions"] = str(sc.defaultParallelism)
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    shared_dir(spark)
    return spark
