import pytest

from tests.support import settings


@pytest.fixture(autouse=True)
def small_batches_and_no_broadcasts(spark):
    """Simulate a large corpus by splitting groups across Arrow batches and forcing shuffle joins."""
    conf_overrides = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, conf_overrides):
        yield
