"""Normalization and binary encoding of raw traffic labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lower, trim, when


def clean_label(label: Column | str = "label") -> Column:
    """Trim and lowercase the label."""
    return lower(trim(label))


def attack_flag(label: Column | str = "label") -> Column:
    """Return 0 for normal traffic and 1 otherwise. Unknown and null labels count as attacks."""
    return when(clean_label(label) == "normal", 0).otherwise(1)


def binary_label(is_attack: Column) -> Column:
    return when(is_attack, "attack").otherwise("normal")
