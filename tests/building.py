"""Builders for small test input tables. All generated rows are synthetic."""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flowsift.schemas import FAMILY_LABELS, FEATURES, NSL, TABLES, UNSW

NAN, INF = float("nan"), float("inf")
TAXONOMY = [
    {"label": label, "family": family, "family_code": code}
    for code, (family, labels) in enumerate(FAMILY_LABELS.items())
    for label in labels.split()
]


def at(**offset: float) -> datetime:
    return datetime(2025, 3, 1) + timedelta(**offset)


def features(**changes: object) -> dict:
    return (
        dict.fromkeys(FEATURES, 0.0)
        | {"protocol_type": "tcp", "service": "http", "flag": "SF"}
        | changes
    )


def labelled_flow(
    row_id: int, label: str | None = "normal", split: str = "train", **changes: object
) -> dict:
    return {
        "row_id": row_id,
        "split": split,
        "label": label,
        "difficulty": 20,
    } | features(**changes)


def live_flow(
    record_id: int, flow_id: int, arrived_at: datetime, **changes: object
) -> dict:
    metadata = {
        "record_id": record_id,
        "flow_id": flow_id,
        "host_id": 1,
        "event_time": arrived_at,
        "ingest_time": arrived_at,
    }
    return metadata | features(**changes)


def body(flow_id: object = "f-1", **changes: object) -> str:
    return json.dumps(
        {"flow_id": flow_id, "record": features(**changes)}, ensure_ascii=False
    )


def message(
    message_id: int, payload: str | None, arrived_at: datetime | None = None
) -> dict:
    return {"message_id": message_id, "arrived_at": arrived_at or at(), "body": payload}


def approval(
    approval_id: int,
    model: str,
    version: int,
    decided_at: datetime,
    decision: str | None,
) -> dict:
    model_key = {"model": model, "model_version": version}
    return model_key | {
        "approval_id": approval_id,
        "decided_at": decided_at,
        "decision": decision,
    }


def nsl_line(**changes: str) -> str:
    fields = dict.fromkeys(NSL.fields, "0") | {
        "protocol_type": "tcp",
        "service": "http",
        "label": "normal",
    }
    return ",".join((fields | changes).values())


def unsw_line(**changes: str) -> str:
    return ",".join(
        (
            dict.fromkeys(UNSW.fields, "0")
            | {"proto": "tcp", "attack_cat": "Normal"}
            | changes
        ).values()
    )


def landed_file(
    file_id: int,
    dataset_id: str,
    lines: list[str],
    declared_rows: int | None,
    **offset: float,
) -> dict:
    """Build the ``landing_files`` and ``raw_lines`` rows for one file. Line numbers are non-consecutive."""
    metadata = {
        "file_id": file_id,
        "dataset_id": dataset_id,
        "split": "train",
        "file_name": f"{file_id}.csv",
    }
    return {
        "landing_files": [
            metadata | {"declared_rows": declared_rows, "landed_at": at(**offset)}
        ],
        "raw_lines": [
            {"file_id": file_id, "line_no": 3 * n, "line_text": line}
            for n, line in enumerate(lines)
        ],
    }


def concat_tables(*datasets: dict) -> dict:
    return {
        name: [row for dataset in datasets for row in dataset.get(name, [])]
        for dataset in datasets
        for name in dataset
    }


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def write_tables(folder: Path, **rows_by_table: list[dict]) -> str:
    rows_by_table.setdefault("attack_families", TAXONOMY)
    for name, ddl in TABLES.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        pq.write_table(
            pa.Table.from_pylist(rows_by_table.get(name, []), schema),
            folder / f"{name}.parquet",
        )
    return str(folder)
