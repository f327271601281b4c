"""Helpers for comparing result rows, ignoring row order and allowing for floating-point error."""

from __future__ import annotations

import math
from pathlib import Path
from typing import Any

import duckdb
import numpy as np
from pyspark.sql import DataFrame

from flowsift.schemas import TABLES


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def query_duckdb(data_dir: str, sql: str) -> list[dict]:
    """Run a SQL statement in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        cursor = connection.execute(sql)
        column_names = [column[0] for column in cursor.description]
        return [dict(zip(column_names, row)) for row in cursor.fetchall()]


def _flatten(value: Any) -> list:
    if isinstance(value, dict):
        return [
            item for name, field in value.items() for item in (name, *_flatten(field))
        ]
    if isinstance(value, list):
        return [len(value), *(item for element in value for item in _flatten(element))]
    return [value]


def _sort_key(row: list) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        math.inf if math.isnan(value) else value
        for value in row
        if isinstance(value, float)
    ]


def _values_equal(left: Any, right: Any) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return type(left) is type(right) and left == right


def assert_same_rows(actual_rows: list[dict], expected_rows: list[dict]) -> None:
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual, expected in zip(
        *(
            sorted(map(_flatten, rows), key=_sort_key)
            for rows in (actual_rows, expected_rows)
        )
    ):
        assert len(actual) == len(expected) and all(
            map(_values_equal, actual, expected)
        ), f"{actual} instead of {expected}"


def roc_auc(rows: list[dict], score_col: str = "p_attack") -> float:
    """Compute ROC AUC as the fraction of attack-normal pairs where the attack scores higher. Ties count as half."""
    attack_scores, normal_scores = (
        [row[score_col] for row in rows if row["y"] == y] for y in (1, 0)
    )
    return float(
        (1 + np.sign(np.subtract.outer(attack_scores, normal_scores)).mean()) / 2
    )


def attack_f1(rows: list[dict]) -> float:
    return (
        2
        * sum(row["y"] * row["prediction"] for row in rows)
        / sum(row["y"] + row["prediction"] for row in rows)
    )


def accuracy(rows: list[dict]) -> float:
    return sum(row["y"] == row["prediction"] for row in rows) / len(rows)
