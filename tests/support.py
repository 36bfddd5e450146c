"""Helpers for building small test tables and comparing results."""

import contextlib
import datetime
import itertools
import math
import os
import uuid
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from license_atlas.schemas import INPUT_TABLES
from license_atlas.sources.database import SETTINGS_PREFIX
from license_atlas.sources.files import Folder

# Disable automatic broadcast joins and partition coalescing to get the query plans used at scale,
# and set a session time zone far from UTC.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.session.timeZone": "Asia/Kathmandu",
}


def data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def march_timestamp(day: int, hour: int = 8, seconds: float = 0) -> datetime.datetime:
    """Return a UTC timestamp in March 2025."""
    start = datetime.datetime(2025, 3, day, hour, tzinfo=datetime.UTC)
    return start + datetime.timedelta(seconds=seconds)


_KEY = {
    "address_clean": "1 OAK ST",
    "city_clean": "MIAMI",
    "state": "FL",
    "zip_clean": "33101",
}
_LOCATION = {
    **_KEY,
    "total_licenses": 1,
    "count_barber": 0,
    "count_cosmetologist": 0,
    "count_salon": 1,
    "count_barbershop": 0,
    "count_school": 0,
    "address_type": "Commercial",
}
_FL_RECORD = {
    "license_type": "CL",
    "address_line1": "1 Oak St",
    "city": "MIAMI",
    "state": "FL",
    "zip": "33101",
    "primary_status": "C",
    "secondary_status": "A",
}
_CALL = {"call_id": 1, "provider": "batch"}
_DEFAULTS = {
    "fl_licenses": {"source_file": "Cosmetology", **_FL_RECORD},
    "fl_updates": {
        "extracted_at": march_timestamp(4),
        "received_at": march_timestamp(4, 9),
        "change_kind": "upsert",
        "license_number": "1",
        **_FL_RECORD,
    },
    "tx_licenses": {
        "source_file": "practitioners",
        "license_type": "Cosmo Operator",
        "license_subtype": "OP",
    },
    "tax_outlets": {"outlet_city": "DALLAS", "outlet_zip": "75201"},
    "stored_locations": {"source_state": "FL", **_LOCATION},
    "state_exports": {**_LOCATION, "lat": 26.0, "lon": -80.5},
    "geo_cache": {**_KEY, "lat": 26.0, "lon": -80.5},
    "geocode_requests": {**_CALL, "item_no": 0, "sent_at": march_timestamp(3), **_KEY},
    "geocode_replies": {**_CALL, "received_at": march_timestamp(3), "http_status": 200},
    "address_labels": {"held_out": False, "license_count": 1},
    "match_labels": {"held_out": False},
}


def make_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an input table, numbering rows from 1 and filling omitted columns with defaults."""
    schema = to_arrow_schema(INPUT_TABLES[name])
    records = [
        {schema.names[0]: row_no, **_DEFAULTS.get(name, {}), **row}
        for row_no, row in enumerate(rows, 1)
    ]
    assert all(row.keys() <= set(schema.names) for row in records)
    return pa.Table.from_pylist(records, schema)


def table(spark: SparkSession, name: str, *rows: dict) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows))


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def write_tables(output_dir: Path, **tables: list[dict]) -> str:
    output_dir.mkdir(exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), output_dir / f"{name}.parquet")
    return str(output_dir)


def make_feed_lines(file_id: int, feed: str, day: int, *lines: bytes) -> list[dict]:
    """Build the `feed_lines` rows for one downloaded file."""
    metadata = {
        "file_id": file_id,
        "feed": feed,
        "fetched_at": march_timestamp(day, 23),
    }
    return [
        {**metadata, "line_no": n, "line_bytes": line}
        for n, line in enumerate(lines, 1)
    ]


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only the given columns."""
    arrow_table = result.toArrow() if isinstance(result, DataFrame) else result
    values = [
        arrow_table[name].to_pylist() for name in columns or arrow_table.column_names
    ]

    def sort_key(row: tuple) -> list:
        return [
            (v is not None, round(v, 4) if isinstance(v, float) else v) for v in row
        ]

    return sorted(zip(*values, strict=True), key=sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    assert len(actual_rows) == len(expected_rows), (
        set(actual_rows) - set(expected_rows),
        set(expected_rows) - set(actual_rows),
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        for a, b in zip(actual_row, expected_row, strict=True):
            both_floats = isinstance(a, float) and isinstance(b, float)
            matches = (
                math.isclose(a, b, rel_tol=1e-11, abs_tol=1e-8)
                if both_floats
                else a == b
            )
            assert matches, (actual_row, expected_row)


def run_sql(sql: str, input_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for path in Path(input_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def column_types(arrow_table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, field.dataType.simpleString())
        for field in from_arrow_schema(arrow_table.schema)
    ]


def assert_matches_sql(result: DataFrame | pa.Table, sql: str, input_dir: str) -> None:
    result = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(sql, input_dir)
    assert column_types(result) == column_types(expected)
    assert_same_rows(result, expected)


def new_derby_settings(spark: SparkSession) -> dict[str, str]:
    """Return the connection settings for a new in-memory Derby database."""
    # Without this, Derby leaves a log file in the working directory.
    spark._jvm.System.setProperty("derby.stream.error.field", "java.lang.System.err")
    return {
        f"{SETTINGS_PREFIX}url": f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    }


@contextlib.contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_plan_metrics(
    collected_df: DataFrame, node_prefix: str, metric: str
) -> list[int]:
    """Return `metric` for each executed plan node whose name starts with `node_prefix`.

    Call `collect` on the DataFrame first so that the metrics are populated.
    """
    values = []
    nodes = [collected_df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName().startswith(node_prefix) and node.metrics().contains(metric):
            values.append(node.metrics().apply(metric).value())
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        nodes += map(node.children().apply, range(node.children().size()))
    return values


@contextlib.contextmanager
def fail_at_write(number: int, committed: bool = False) -> Iterator[None]:
    """Fail a job just before its `number`th write commits, or just after if `committed` is set."""
    write_counter = itertools.count(1)

    def inject_failure(commit: Callable) -> Callable:
        def wrapper(*args: object) -> None:
            should_fail = next(write_counter) >= number
            if committed or not should_fail:
                commit(*args)
            if should_fail:
                raise RuntimeError("stopped by the test")

        return wrapper

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the"
    ):
        patch.setattr(Folder, "touch", inject_failure(Folder.touch))
        patch.setattr(
            DataFrameWriter, "insertInto", inject_failure(DataFrameWriter.insertInto)
        )
        yield
