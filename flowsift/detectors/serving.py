"""Load approved detectors from the model registry for serving."""

from __future__ import annotations

import json
from dataclasses import replace
from datetime import datetime

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, desc

from flowsift.detectors.detector import Detector
from flowsift.functions.decisions import APPROVED
from flowsift.operators.messages import validate_records, extract_record_features
from flowsift.schemas import CATEGORICAL, NUMERIC
from flowsift.sources.registry import read_registry
from flowsift.sources.tables import create_small_df


def smoke_test(spark: SparkSession, detector: Detector) -> None:
    """Raise an error unless a valid record is scored with a probability and a malformed record is rejected."""
    valid_record = dict.fromkeys(NUMERIC, 0) | dict.fromkeys(CATEGORICAL, "smoke test")
    records = {
        "valid": valid_record,
        "malformed": valid_record | {NUMERIC[0]: "no number"},
    }
    payloads = [
        (name, json.dumps({"record": record})) for name, record in records.items()
    ]
    validated_df = validate_records(
        create_small_df(spark, payloads, "name string, body string")
    )
    scored_rows = detector.score(
        extract_record_features(validated_df.filter(col("outcome") == "ok"), "name"),
        "name",
    ).collect()
    if [row.name for row in scored_rows] != ["valid"] or not 0 <= scored_rows[
        0
    ].p_attack <= 1:
        raise RuntimeError(
            f"Version {detector.version} of the {detector.kind} detector failed its smoke test"
        )


def load_approved_detector(
    spark: SparkSession,
    registry: str,
    model_name: str,
    version: int | None = None,
    as_of: datetime | None = None,
) -> Detector:
    """Load and smoke-test an approved model version, defaulting to the highest one.

    Approval status is read at ``as_of`` if given, otherwise from the current registry state.
    Raises ``ValueError`` if the version is pending, rejected or not registered.
    """
    approved_df = read_registry(spark, registry, as_of).filter(
        (col("model") == model_name) & (col("approval") == APPROVED)
    )
    if version is not None:
        approved_df = approved_df.filter(col("model_version") == version)
    entry = approved_df.orderBy(desc("model_version")).first()
    if not entry:
        raise ValueError(
            f"The registry has no approved version {version or 'at all'} of {model_name}"
        )
    detector = replace(
        Detector.load(spark, entry.artifact_uri), version=entry.model_version
    )
    smoke_test(spark, detector)
    return detector
