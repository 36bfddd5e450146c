"""A stream's final table is independent of batch boundaries, arrival order and restarts."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from license_atlas.queries import streams, streams_sql
from tests.support import assert_matches_sql, fail_at_write

STREAMED_TABLES = {
    "stream_gold_fl": ["fl_licenses"],
    "stream_tx_backfill": ["tx_licenses"],
    "stream_license_state": ["fl_updates"],
    "stream_new_geocode_keys": ["fl_updates"],
    "stream_cache_hits": ["geocode_replies"],
    "stream_geocoder_health": ["geocode_replies"],
    "stream_call_timeouts": ["geocode_requests", "geocode_replies"],
}
NUM_PARTS = 3


def land_part(
    source_dir: Path, landing_dir: Path, streamed_tables: list[str], batch_id: int
) -> None:
    """Write a random third of each streamed table. All static data goes in the first batch."""
    for path in source_dir.iterdir():
        source_table = pq.read_table(path)
        batch_ids = np.random.default_rng(len(source_table)).integers(
            NUM_PARTS, size=len(source_table)
        )
        if path.stem not in streamed_tables:
            batch_ids[:] = 0
        elif path.stem == "tx_licenses":
            batch_ids[source_table["source_file"].to_numpy() != "practitioners"] = 0
        (landing_dir / path.name).mkdir(parents=True, exist_ok=True)
        batch = source_table.filter(batch_ids == batch_id)
        pq.write_table(batch, landing_dir / path.name / f"{batch_id}.parquet")


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_restart_does_not_lose_or_duplicate_rows(
    spark, awkward_dir, tmp_path, out, name
):
    landing_dir = tmp_path / "tables"
    job = getattr(streams, name)

    land_part(Path(awkward_dir), landing_dir, STREAMED_TABLES[name], 0)
    job(spark, str(landing_dir), out)

    # Fail the second batch before its first write commits, then again just after the commit.
    land_part(Path(awkward_dir), landing_dir, STREAMED_TABLES[name], 1)
    for committed in (False, True):
        with fail_at_write(1, committed):
            job(spark, str(landing_dir), out)

    land_part(Path(awkward_dir), landing_dir, STREAMED_TABLES[name], 2)
    sql = getattr(streams_sql, name.upper())
    assert_matches_sql(job(spark, str(landing_dir), out), sql, awkward_dir)
    assert_matches_sql(job(spark, str(landing_dir), out), sql, awkward_dir)
