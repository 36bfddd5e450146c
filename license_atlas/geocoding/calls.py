"""Call a geocoder from the executors within its limits, persisting every paid response.

Spark may recompute a plan at any time, so nothing downstream depends directly on the API calls.
Each task persists responses as soon as they return, along with the requested keys, and points are
parsed from the stored data. Task retries and job restarts never resend a persisted call. Keep
speculative execution disabled.

A run requests each key once, regardless of outcome, and is then closed. If the latest run is still
open, the job is a restart and resumes it. Otherwise the job starts a new run, which ignores earlier
responses and therefore retries every key that has no hit.
"""

import contextlib
import dataclasses
import logging
import signal
import threading
import uuid
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructField, StructType

from license_atlas.geocoding.cache import exclude_known_keys
from license_atlas.geocoding.providers import BATCH, Client, Provider
from license_atlas.geocoding.replies import parse_batch_hits, parse_single_hits
from license_atlas.geocoding.requests import address_query, build_batch_payloads
from license_atlas.operators.groups import aggregate, first_per_key
from license_atlas.schemas import KEY, POINT, schema_of
from license_atlas.sources.files import Folder, TaskFile
from license_atlas.sources.scratch import release, stage
from license_atlas.sources.tables import Table

log = logging.getLogger(__name__)

_CLOSED = "_CLOSED"
_CALL_KEY = ["provider", "state", "call_id"]
_ITEM_STRUCT_SQL = f"struct(item_no, {', '.join(KEY)})"

_REQUEST_SCHEMA = schema_of(*KEY, "item_no", "batch_no", "provider")
_RESPONSE_SCHEMA = StructType(
    [
        *schema_of("file", *_CALL_KEY),
        StructField("items", ArrayType(schema_of("item_no", *KEY))),
        *schema_of("http_status", "body", "error"),
    ]
)


class GeocodeRun:
    """A geocoding run's numbered requests and received responses, stored under one folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.requests = Table(spark, f"{path}/requests", _REQUEST_SCHEMA)
        self._spark = spark
        self._folder = Folder(spark, path)

    @classmethod
    def resume_or_begin(cls, spark: SparkSession, base_path: str) -> "GeocodeRun":
        """Return the latest run under `base_path` if it is still open, otherwise a new run."""
        last_run_no = max(map(int, Folder(spark, base_path).names()), default=0)
        is_open = (
            last_run_no and not cls.numbered(spark, base_path, last_run_no).is_closed()
        )
        return cls.numbered(
            spark, base_path, last_run_no if is_open else last_run_no + 1
        )

    @classmethod
    def numbered(cls, spark: SparkSession, base_path: str, run_no: int) -> "GeocodeRun":
        return cls(spark, f"{base_path}/{run_no:06d}")

    def start(self, requests: DataFrame) -> DataFrame:
        """Overwrite the run's requests and return them. Existing responses remain valid."""
        return self.requests.replace(requests)

    def close(self) -> None:
        self._folder.touch(_CLOSED)

    def is_closed(self) -> bool:
        return self._folder.holds_match(_CLOSED)

    def provider(self) -> str | None:
        """Return the provider for a state's run, or None if it has no requests."""
        first_request = (
            self.requests.exists() and self.requests.read().select("provider").first()
        )
        return first_request.provider if first_request else None

    def has_replies(self) -> bool:
        return self._folder.holds_match("replies")

    def replies(self, wave: str = "") -> DataFrame:
        """Read the stored responses, optionally for a single wave of calls."""
        if not self.has_replies():
            return _empty_responses(self._spark)
        reader = self._spark.read.schema(_RESPONSE_SCHEMA)
        return reader.parquet(
            f"{self._folder.uri}/replies/{wave}", recursiveFileLookup=True
        )

    def send(self, provider: Provider, client: Client) -> Iterator[DataFrame]:
        """Send the provider's pending requests in waves and yield each wave's responses."""
        requests = self.requests.read().where(F.col("provider") == provider.name)
        sent_keys = self.replies().selectExpr("inline(items)")
        wave_name_sql = (
            f"concat('{uuid.uuid4().hex}-', call_id div {provider.calls_per_wave})"
        )
        file_name_sql = (
            f"concat(wave, '/', hex(state), '-', call_id div {provider.calls_per_file})"
        )
        pending = stage(
            _build_payloads(exclude_known_keys(requests, sent_keys), provider)
            .withColumn("wave", F.expr(wave_name_sql))
            .withColumn("file", F.expr(file_name_sql))
            .sortWithinPartitions("wave")
        )
        waves = sorted(wave for (wave,) in pending.select("wave").distinct().collect())
        for wave_no, wave in enumerate(waves, 1):
            calls = pending.where(F.col("wave") == wave)
            _call_and_store(calls, provider, client, f"{self._folder.uri}/replies")
            log.info(
                "%s geocoder: wave %d of %d sent", provider.name, wave_no, len(waves)
            )
            responses = self.replies(wave)
            _log_failed_calls(responses, provider)
            yield responses
        release(pending)

    def finish(self, provider: Provider, client: Client) -> DataFrame:
        """Send all pending requests and return the hits for the run's requests."""
        for _ in self.send(dataclasses.replace(provider, calls_per_wave=2**62), client):
            pass
        return extract_hits(self.replies()).join(self.requests.read(), KEY, "left_semi")


def extract_hits(responses: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Extract each matched key and its point from stored responses, optionally per `group_cols`."""
    call_key = [*group_cols, "file", "call_id"]
    batch_items = responses.where(F.col("provider") == BATCH.name).selectExpr(
        *call_key, "inline(items)"
    )
    matches = parse_batch_hits(responses.select(*call_key, "provider", "body"))
    # Avoid a broadcast join: size estimates miss that one response explodes into thousands of rows.
    joined = batch_items.hint("merge").join(matches, [*call_key, "item_no"])
    batch_hits = first_per_key(
        joined.select(*group_cols, *KEY, *POINT), [*group_cols, *KEY], POINT
    )
    single_hits = parse_single_hits(responses).selectExpr(
        *group_cols, "inline(items)", *POINT
    )
    return batch_hits.unionByName(single_hits.drop("item_no"))


def read_run_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each key requested by a run at `<folder>/<state>/<run_no>`, with `provider` and point.

    The point is null for a miss or a failed call. Responses from all runs are read in one scan.
    """
    if Folder(spark, folder).holds_match("*/*/replies"):
        reader = spark.read.schema(_RESPONSE_SCHEMA).option("recursiveFileLookup", True)
        run_no_sql = "bigint(regexp_extract(_metadata.file_path, '.*/([0-9]+)/replies/')) AS run_no"
        responses = reader.parquet(f"{folder}/*/*/replies").selectExpr("*", run_no_sql)
    else:
        responses = _empty_responses(spark).selectExpr("*", "0L AS run_no")
    sent_keys = responses.selectExpr("run_no", "inline(items)", "provider").drop(
        "item_no"
    )
    return sent_keys.hint("merge").join(
        extract_hits(responses, ["run_no"]), ["run_no", *KEY], "left"
    )


def summarize_runs(history: DataFrame) -> DataFrame:
    """Count requested and found keys in `read_run_history` output by run, state and provider."""
    group_cols = ["run_no", "state", "provider"]
    return aggregate(
        history, group_cols, "count(*) AS keys", "count(lat) AS found"
    ).orderBy(*group_cols)


def _empty_responses(spark: SparkSession) -> DataFrame:
    return spark.range(0).select().to(_RESPONSE_SCHEMA).limit(0)


def _log_failed_calls(responses: DataFrame, provider: Provider) -> None:
    failed = responses.where("http_status IS DISTINCT FROM 200")
    causes = failed.selectExpr(
        "coalesce(error, concat('status ', http_status)) AS cause"
    )
    for cause, num_calls in causes.groupBy("cause").count().collect():
        log.warning(
            "%s geocoder: %d calls failed with %s", provider.name, num_calls, cause
        )


def _build_payloads(requests: DataFrame, provider: Provider) -> DataFrame:
    if provider.name == BATCH.name:
        calls = requests.withColumnRenamed("batch_no", "call_id")
        return build_batch_payloads(
            calls, _CALL_KEY, f"collect_list({_ITEM_STRUCT_SQL}) AS items"
        )
    return requests.withColumns(
        {"call_id": F.col("item_no"), "payload": address_query()}
    ).selectExpr(*_CALL_KEY, f"array({_ITEM_STRUCT_SQL}) AS items", "payload")


def _call_and_store(
    calls: DataFrame, provider: Provider, client: Client, folder: str
) -> None:
    """Send the calls from `provider.calls_at_once` tasks and write responses grouped by `file`."""
    arrow_schema = to_arrow_schema(_RESPONSE_SCHEMA)

    def send_partition(partition: Iterator[Row]) -> None:
        pending_calls = (row.asDict(recursive=True) for row in partition)
        for file_name, group in groupby(pending_calls, itemgetter("file")):
            file = TaskFile(folder, f"{file_name}.parquet")
            if file.exists():
                continue
            # Open the file first to avoid paying for calls whose responses cannot be written.
            with file.create() as stream:
                responses = [
                    call | _send_request(client, call["payload"], provider.time_limit_s)
                    for call in group
                ]
                pq.write_table(pa.Table.from_pylist(responses, arrow_schema), stream)

    partition_key_sql = f"call_id div {provider.calls_per_file} + hash(state)"
    partition_id = F.expr(f"int(pmod({partition_key_sql}, {provider.calls_at_once}))")
    partitioned = calls.repartitionById(provider.calls_at_once, partition_id)
    partitioned.sortWithinPartitions("state", "call_id").foreachPartition(
        send_partition
    )


def _send_request(client: Client, payload: str, seconds: float) -> dict[str, int | str]:
    try:
        with _enforce_timeout(seconds):
            status, body = client(payload, seconds)
    except Exception as error:
        # Record only the exception type: the message may include a URL with the access token.
        return {"error": type(error).__name__}
    return {"http_status": status, "body": body}


@contextlib.contextmanager
def _enforce_timeout(seconds: float) -> Iterator[None]:
    """Raise `TimeoutError` after `seconds`. Without SIGALRM, the client must enforce the timeout."""
    if (
        not hasattr(signal, "SIGALRM")
        or threading.current_thread() is not threading.main_thread()
    ):
        yield
        return

    def raise_timeout(*_: object) -> None:
        raise TimeoutError

    previous_handler = signal.signal(signal.SIGALRM, raise_timeout)
    signal.setitimer(signal.ITIMER_REAL, seconds)
    try:
        yield
    finally:
        signal.setitimer(signal.ITIMER_REAL, 0)
        signal.signal(signal.SIGALRM, previous_handler)
