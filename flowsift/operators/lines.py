"""Validate, parse and fingerprint the lines of delivered flow files."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    get,
    lit,
    sha2,
    size,
    split,
    transform,
    trim,
    when,
)

from flowsift.functions.labels import binary_label, clean_label
from flowsift.functions.values import typed_literal, parse_numbers
from flowsift.operators.joins import broadcast_if_small, lookup_join
from flowsift.operators.partitioning import with_columns_evaluated_once
from flowsift.schemas import DATASET_VERSION, LAYOUTS, NSL, Layout
from flowsift.storage import materialize

IDENTITY_COLUMNS = (
    "flow_id",
    "binary_label",
    "attack_family",
    "dataset_id",
    "dataset_version",
)


class Delivery(NamedTuple):
    """File metadata (``landing_files`` schema) and file contents (``raw_lines`` schema)."""

    files: DataFrame
    lines: DataFrame


def _select_by_layout(
    value_fn: Callable[[Layout], Column | int | bool | str],
) -> Column:
    return coalesce(
        *(
            when(col("dataset_id") == layout.dataset_id, value_fn(layout))
            for layout in LAYOUTS
        )
    )


def _field_sql(layout: Layout, name: str) -> str:
    return f"get(fields, {layout.fields.index(name)})"


def field(layout: Layout, name: str) -> Column:
    """Return a field's raw value from a split line, or null if it is empty or missing."""
    return F.expr(_field_sql(layout, name))


def numbers(layout: Layout) -> Column:
    """Parse the numeric fields of a split line as doubles, with null for invalid values."""
    return parse_numbers(
        F.expr(
            f"array({', '.join(_field_sql(layout, name) for name in layout.numeric)})"
        )
    )


def _flow_fingerprint(layout: Layout) -> Column:
    """Compute the flow ID: the SHA-256 of the raw non-empty fields, with the label cleaned."""
    label_index = layout.fields.index("label")
    before = F.slice("fields", 1, label_index)
    after = F.slice("fields", label_index + 2, len(layout.fields))
    return sha2(concat_ws("|", before, "clean_label", after), 256)


def with_header_checks(
    delivery: Delivery, layouts: Sequence[Layout] = LAYOUTS
) -> Delivery:
    """Filter to files with the given layouts and add ``header_line`` and ``header_ok``."""
    files = delivery.files.filter(
        col("dataset_id").isin([layout.dataset_id for layout in layouts])
    )
    header_layouts = [layout for layout in layouts if layout.has_header]
    if not header_layouts:
        header_defaults = {
            "header_line": lit(None).cast("bigint"),
            "header_ok": lit(True),
        }
        return Delivery(files.withColumns(header_defaults), delivery.lines)

    text = col("line_text")
    header_positions = (
        delivery.lines.filter(text != "")
        .groupBy("file_id")
        .agg(
            F.min("line_no").alias("first_line"),
            *(
                F.min(when(text == layout.header, col("line_no"))).alias(
                    layout.sql_name
                )
                for layout in header_layouts
            ),
        )
    )

    def is_header_valid(layout: Layout) -> Column | bool:
        return (
            col(layout.sql_name) == col("first_line")
            if layout in header_layouts
            else True
        )

    checked_files = files.join(header_positions, "file_id", "left").select(
        *files.columns,
        when(
            _select_by_layout(lambda layout: layout.has_header), col("first_line")
        ).alias("header_line"),
        coalesce(_select_by_layout(is_header_valid), lit(False)).alias("header_ok"),
    )
    return Delivery(materialize(checked_files), delivery.lines)


def extract_data_lines(checked_delivery: Delivery) -> DataFrame:
    """Return the non-empty lines after the header, with file metadata and the split ``fields``."""
    non_empty_lines = checked_delivery.lines.filter(col("line_text") != "")
    lines = lookup_join(
        non_empty_lines,
        checked_delivery.files,
        ["file_id"],
        "inner",
        spread_by=["line_no"],
    )
    return with_fields(lines.filter(~col("line_no").eqNullSafe(col("header_line"))))


def with_fields(lines: DataFrame) -> DataFrame:
    """Split ``line_text`` on every comma into ``fields``, replacing empty values with null."""
    return with_columns_evaluated_once(
        lines,
        fields=transform(split("line_text", ","), lambda text: when(text != "", text)),
    )


def with_shape_checks(lines: DataFrame, taxonomy: DataFrame | None) -> DataFrame:
    """Add ``clean_label``, its ``family``, ``width_ok`` and ``label_ok`` to data lines.

    NSL labels must be in the taxonomy. The other layout uses the labels '0' and '1' and needs no taxonomy.
    """
    raw_label = _select_by_layout(lambda layout: field(layout, "label"))
    lines = lines.withColumns(
        {"raw_label": raw_label, "clean_label": clean_label(raw_label)}
    )
    if taxonomy is None:
        lines = lines.withColumn("family", lit(None).cast("string"))
    else:
        families = taxonomy.select(col("label").alias("clean_label"), "family")
        lines = lines.join(broadcast_if_small(families), "clean_label", "left")
    is_nsl = col("dataset_id") == NSL.dataset_id
    label_ok = when(is_nsl, col("family").isNotNull()).otherwise(
        col("raw_label").isin("0", "1")
    )
    return lines.withColumns(
        {
            "width_ok": size("fields")
            == _select_by_layout(lambda layout: len(layout.fields)),
            "label_ok": coalesce(label_ok, lit(False)),
        }
    )


def validate_lines(lines: DataFrame, taxonomy: DataFrame | None) -> DataFrame:
    """Add the parsed ``numbers`` and each data line's first validation error as ``reason`` (null if valid).

    For 'bad_number', ``bad_field`` names the first numeric field that failed to parse.
    """
    lines = with_columns_evaluated_once(
        with_shape_checks(lines, taxonomy), numbers=_select_by_layout(numbers)
    )
    first_null_pos = array_position(
        transform("numbers", lambda number: number.isNull()), True
    )
    numeric_names = _select_by_layout(
        lambda layout: typed_literal(layout.numeric, "array<string>")
    )
    reason = (
        when(~col("header_ok"), "bad_header")
        .when(~col("width_ok"), "bad_width")
        .when(~col("label_ok"), "bad_label")
        .when(first_null_pos > 0, "bad_number")
    )
    bad_field = when(
        col("reason") == "bad_number",
        get(numeric_names, first_null_pos.cast("int") - 1),
    )
    return with_columns_evaluated_once(lines, reason=reason).withColumn(
        "bad_field", bad_field
    )


def select_invalid_lines(validated_lines: DataFrame) -> DataFrame:
    """Return the invalid lines with their text, source and rejection reason."""
    return validated_lines.filter(col("reason").isNotNull()).select(
        "file_id",
        "line_no",
        "dataset_id",
        "reason",
        "bad_field",
        "line_text",
        "file_name",
        "landed_at",
    )


def validate_files(checked_delivery: Delivery, taxonomy: DataFrame | None) -> DataFrame:
    """Add each file's data line counts, its failed checks as ``faults``, and an overall ``passed`` flag."""
    count_exprs = {
        "n_rows": count("*"),
        "n_bad_width": count_if(~col("width_ok")),
        "n_bad_label": count_if(col("width_ok") & ~col("label_ok")),
    }
    lines = with_shape_checks(extract_data_lines(checked_delivery), taxonomy)
    line_counts = lines.groupBy("file_id").agg(
        *(expr.alias(name) for name, expr in count_exprs.items())
    )
    files = checked_delivery.files.join(line_counts, "file_id", "left").fillna(
        0, list(count_exprs)
    )
    files = files.withColumn("count_ok", col("n_rows").eqNullSafe(col("declared_rows")))
    error_conditions = {
        "bad_header": ~col("header_ok"),
        "bad_width": col("n_bad_width") > 0,
        "bad_label": col("n_bad_label") > 0,
        "bad_row_count": ~col("count_ok"),
    }
    errors = array_compact(
        array(*(when(condition, name) for name, condition in error_conditions.items()))
    )
    return files.withColumns({"faults": errors, "passed": size(errors) == 0})


def with_flow_id(lines: DataFrame) -> DataFrame:
    """Add the ``flow_id`` fingerprint to validated lines of either layout."""
    return lines.withColumn("flow_id", _select_by_layout(_flow_fingerprint))


def with_labels(lines: DataFrame, layout: Layout) -> DataFrame:
    """Add ``binary_label``, ``attack_family`` and ``dataset_version`` to validated lines."""
    is_attack = col("clean_label") != layout.normal_label
    family = col("family")
    if "attack_cat" in layout.fields:
        family = when(is_attack, trim(field(layout, "attack_cat"))).otherwise("Normal")
    return lines.withColumns(
        {
            "binary_label": binary_label(is_attack),
            "attack_family": family,
            "dataset_version": lit(DATASET_VERSION),
        }
    )


def select_fields(
    lines: DataFrame, layout: Layout, keep_cols: Sequence[str], *, typed: bool
) -> DataFrame:
    """Select ``keep_cols`` and one column per field. The label is cleaned; empty fields are null.

    With ``typed``, numeric fields come from ``numbers``; otherwise they remain raw strings.
    """

    def get_source_sql(name: str) -> str:
        if name == "label":
            return "clean_label"
        if typed and name in layout.numeric:
            return f"numbers[{layout.numeric.index(name)}]"
        return _field_sql(layout, name)

    return lines.selectExpr(
        *keep_cols, *(f"{get_source_sql(name)} AS `{name}`" for name in layout.fields)
    )
