"""Check that every job expressible in SQL returns the same rows as its reference query."""

from __future__ import annotations

from importlib import import_module
from importlib.util import find_spec

import pytest

from flowsift.cli import JOBS
from tests.comparing import assert_same_rows, collect_rows, query_duckdb


def _get_reference_sql(name: str) -> str | None:
    module = f"{JOBS[name].__module__}_sql"
    return (
        getattr(import_module(module), name.upper(), None)
        if find_spec(module)
        else None
    )


STATEMENTS = {
    name: statement for name in JOBS if (statement := _get_reference_sql(name))
}


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(spark, awkward_dir, name):
    assert_same_rows(
        collect_rows(JOBS[name](spark, awkward_dir)),
        query_duckdb(awkward_dir, STATEMENTS[name]),
    )


@pytest.mark.parametrize(
    "name",
    [
        "quarantine_bad_lines",
        "curate_lake_by_day",
        "join_late_labels",
        "one_hot_encode",
        "stream_host_sequences",
    ],
)
def test_job_matches_reference_sql_without_broadcast_joins(
    spark, awkward_dir, without_broadcasts, name
):
    assert_same_rows(
        collect_rows(JOBS[name](spark, awkward_dir)),
        query_duckdb(awkward_dir, STATEMENTS[name]),
    )
