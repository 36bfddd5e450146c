"""Job results and report logging."""

import json
import logging
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

log = logging.getLogger("license_atlas")


@dataclass(frozen=True)
class JobResult:
    """A job's output rows and the metrics used to audit the run."""

    rows: DataFrame
    report: dict[str, Any]


def finish(job_name: str, df: DataFrame, report: dict[str, Any]) -> JobResult:
    """Log the report as single-line JSON and return it with the output rows."""
    log.info("%s: %s", job_name, json.dumps(report, default=str))
    return JobResult(df, report)
