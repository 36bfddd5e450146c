"""Tests that jobs produce the same rows and counts despite repeated loss of shuffle output."""

import contextlib
import threading

import pytest
from license_atlas.queries import (
    changes,
    changes_sql,
    maps,
    maps_sql,
    market,
    market_sql,
)
from license_atlas.schemas import KEY
from tests.support import assert_matches_sql, assert_same_rows, data_dir

pytestmark = pytest.mark.usefixtures("as_if_large")

JOBS_BETWEEN_LOSSES = 5


@contextlib.contextmanager
def simulate_shuffle_loss(spark):
    """Simulate executor loss by unregistering all shuffle output every few jobs."""
    jvm_context = spark.sparkContext._jsc.sc()
    get_job_count = jvm_context.dagScheduler().numTotalJobs
    spark_env = jvm_context.env()
    stop_event = threading.Event()
    loss_job_counts = [get_job_count()]

    def drop_shuffle_outputs():
        while not stop_event.wait(0.02):
            if get_job_count() >= loss_job_counts[-1] + JOBS_BETWEEN_LOSSES:
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )
                loss_job_counts.append(get_job_count())

    thread = threading.Thread(target=drop_shuffle_outputs)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()
    assert len(loss_job_counts) > 1


def test_request_numbering_is_deterministic_under_shuffle_loss(spark):
    input_dir = data_dir("sf0.01")
    with simulate_shuffle_loss(spark):
        requests = maps.plan_geocode_requests(spark, input_dir).toArrow()
    assert_matches_sql(requests.select(KEY), maps_sql.UNCACHED_KEYS, input_dir)
    assert_same_rows(requests, maps.plan_geocode_requests(spark, input_dir))


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (changes.license_status_history, changes_sql.LICENSE_STATUS_HISTORY),
        (market.top_locations_per_city, market_sql.TOP_LOCATIONS_PER_CITY),
    ],
    ids=["predecessors", "ranking"],
)
def test_cross_partition_results_match_sql_under_shuffle_loss(spark, query, sql):
    input_dir = data_dir("sf0.01")
    with simulate_shuffle_loss(spark):
        result = query(spark, input_dir).toArrow()
    assert_matches_sql(result, sql, input_dir)
