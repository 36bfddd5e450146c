"""Tests for running steps concurrently."""

import threading
import time

import pytest

from license_atlas.actions import run_per_state, run_concurrently


def test_steps_run_concurrently_and_inherit_job_description(spark):
    barrier = threading.Barrier(2, timeout=30)

    def step(state):
        barrier.wait()
        return state, spark.sparkContext.getLocalProperty("spark.job.description")

    spark.sparkContext.setJobDescription("daily")
    try:
        assert run_per_state(spark, ["FL", "TX"], step) == {
            s: (s, "daily") for s in ("FL", "TX")
        }
    finally:
        spark.sparkContext.setJobDescription(None)


def test_error_propagates_only_after_other_steps_finish(spark):
    finished = threading.Event()

    def slow_step():
        time.sleep(0.3)
        finished.set()

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, slow_step)
    assert finished.is_set()
