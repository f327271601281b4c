"""Tests that job results are unchanged after simulated executor loss (lost cached blocks and shuffle outputs)."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from flowsift.cli import JOBS
from flowsift.detectors.detector import Detector
from flowsift.plans.inputs import read_usable_flows
from tests.comparing import assert_same_rows, collect_rows, query_duckdb
from tests.test_against_sql import STATEMENTS


@contextmanager
def losing_local_data(spark) -> Iterator[None]:
    """Simulate executor loss by dropping shuffle outputs and cached blocks every few Spark jobs."""
    jvm_context = spark.sparkContext._jsc.sc()
    stop_event = threading.Event()
    job_counts_at_loss = []

    def drop_executor_data() -> None:
        last_job_count = jvm_context.dagScheduler().numTotalJobs()
        while not stop_event.wait(0.05):
            if (
                job_count := jvm_context.dagScheduler().numTotalJobs()
            ) >= last_job_count + 4:
                jvm_context.env().mapOutputTracker().removeOutputsOnExecutor(
                    jvm_context.env().executorId()
                )
                for rdd_id in list(spark.sparkContext._jsc.getPersistentRDDs()):
                    jvm_context.env().blockManager().master().removeRdd(rdd_id, False)
                job_counts_at_loss.append(last_job_count := job_count)

    thread = threading.Thread(target=drop_executor_data)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()
    assert job_counts_at_loss


@pytest.mark.parametrize(
    "name",
    [
        "nsl_label_counts",
        "host_sequence_windows",
        "rare_attack_neighbours",
        "stream_dedup_flows",
    ],
)
def test_jobs_match_reference_sql_after_executor_loss(spark, awkward_dir, name):
    with losing_local_data(spark):
        rows = collect_rows(JOBS[name](spark, awkward_dir))
    assert_same_rows(rows, query_duckdb(awkward_dir, STATEMENTS[name]))


@pytest.mark.parametrize(
    ("kind", "settings"),
    [("boosted_trees", {"rounds": 40}), ("random_forest", {"trees": 10})],
)
def test_training_is_deterministic_under_executor_loss(
    spark, small_dir, kind, settings
):
    flows_df = read_usable_flows(spark, small_dir, "train")
    with losing_local_data(spark):
        recovered_detector = Detector.fit(kind, flows_df, **settings)
    assert recovered_detector.model.importances == pytest.approx(
        Detector.fit(kind, flows_df, **settings).model.importances
    )
