"""Strict JSON parsing."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    get,
    lit,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)


def parse_json_object(spark: SparkSession, body: Column) -> Column:
    """Parse ``body`` as a variant, returning null unless it is exactly one complete JSON object.

    Spark's parser ignores trailing content after the first value. To detect it, the body is wrapped in a
    JSON array followed by its own hash as a sentinel, which must be parsed as the second element.
    Duplicate keys keep their last value. Spark only supports this through a session config, which is set here.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    sentinel = xxhash64(body)
    parsed = try_parse_json(
        concat(lit("["), body, lit(","), sentinel.cast("string"), lit("]"))
    )
    validated = F.filter(
        array(parsed), lambda pair: try_variant_get(pair, "$[1]", "bigint") == sentinel
    )
    return when(
        body.rlike(r"\A\s*\{"), try_variant_get(get(validated, 0), "$[0]", "variant")
    )
