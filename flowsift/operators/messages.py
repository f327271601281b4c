"""Validate and parse JSON flow messages: ``{"flow_id": ..., "record": {the 41 features}}``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    exists,
    get,
    isnotnull,
    isnull,
    lit,
    map_keys,
    map_values,
    nullif,
    schema_of_variant,
    sort_array,
    transform,
    try_variant_get,
    when,
)

from flowsift.functions.documents import parse_json_object
from flowsift.functions.values import typed_literal, parse_numbers
from flowsift.operators.partitioning import with_columns_evaluated_once
from flowsift.schemas import FEATURES, NUMERIC

# A variant stores an object's fields sorted by key, so a complete record has every feature at a known index.
_SORTED_FEATURES = sorted(FEATURES)


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse ``body`` into ``document`` and its ``record`` map. Each is null if it is not a JSON object."""
    parsed = with_columns_evaluated_once(
        messages, document=parse_json_object(messages.sparkSession, col("body"))
    )
    return with_columns_evaluated_once(
        parsed, record=try_variant_get("document", "$.record", "map<string, string>")
    )


def envelope_error() -> Column:
    """Return the error that prevents ingesting a parsed message, or null. Record contents are not validated."""
    flow_id = try_variant_get("document", "$.flow_id", "string")
    return (
        when(col("document").isNull(), "bad_json")
        .when(coalesce(flow_id, lit("")) == "", "no_flow_id")
        .when(col("record").isNull(), "no_record")
    )


def extract_flow_id() -> Column:
    """Return a parsed message's flow ID if it is a non-empty JSON string, otherwise null."""
    is_string = (
        schema_of_variant(try_variant_get("document", "$.flow_id", "variant"))
        == "STRING"
    )
    return when(
        is_string, nullif(try_variant_get("document", "$.flow_id", "string"), lit(""))
    )


def validate_records(messages: DataFrame) -> DataFrame:
    """Check that each record has exactly the 41 features and that every numeric feature is finite.

    Adds ``outcome`` ('ok' or the first error), the sorted lists ``missing_fields``, ``extra_fields``
    and ``bad_fields``, and the parsed ``numbers``. Numbers may be sent as strings.
    """
    expected_keys = typed_literal(_SORTED_FEATURES, "array<string>")
    actual_keys = map_keys("record")
    records = with_columns_evaluated_once(
        parse_messages(messages),
        texts=when(actual_keys == expected_keys, map_values("record")),
    )
    numeric_indices = typed_literal(
        [_SORTED_FEATURES.index(name) for name in NUMERIC], "array<int>"
    )
    numbers = parse_numbers(
        transform(numeric_indices, lambda index: get("texts", index))
    )
    parsed = with_columns_evaluated_once(
        records, numbers=when(isnotnull("texts"), numbers)
    )
    outcome = (
        when(isnull("document"), "bad_json")
        .when(isnull("record"), "no_record")
        .when(isnull("texts"), "wrong_fields")
        .when(exists("numbers", lambda number: number.isNull()), "bad_number")
        .otherwise("ok")
    )

    def get_error_fields(error_code: str, names: Column) -> Column:
        return when(col("outcome") == error_code, sort_array(names)).otherwise(array())

    bad_fields = F.filter(
        typed_literal(NUMERIC, "array<string>"),
        lambda _, index: get("numbers", index).isNull(),
    )
    return with_columns_evaluated_once(parsed, outcome=outcome).withColumns(
        {
            "missing_fields": get_error_fields(
                "wrong_fields", array_except(expected_keys, actual_keys)
            ),
            "extra_fields": get_error_fields(
                "wrong_fields", array_except(actual_keys, expected_keys)
            ),
            "bad_fields": get_error_fields("bad_number", bad_fields),
        }
    )


def extract_record_features(
    validated_messages: DataFrame, *keep_cols: str
) -> DataFrame:
    """Select ``keep_cols`` and the 41 features as typed columns from validated messages."""

    def get_source_sql(name: str) -> str:
        return (
            f"numbers[{NUMERIC.index(name)}]"
            if name in NUMERIC
            else f"texts[{_SORTED_FEATURES.index(name)}]"
        )

    return validated_messages.selectExpr(
        *keep_cols, *(f"{get_source_sql(name)} AS `{name}`" for name in FEATURES)
    )
