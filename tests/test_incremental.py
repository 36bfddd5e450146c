"""Tests for incremental loads with late-arriving updates, duplicate deliveries and restarts."""

import pytest
from pyspark.sql import functions as F

from license_atlas.plans.incremental import IncrementalGold, LicenseStore
from license_atlas.queries import changes, changes_sql
from license_atlas.sources.buckets import BUCKETS_SETTING
from license_atlas.sources.inputs import Inputs
from tests.support import (
    assert_matches_sql,
    march_timestamp,
    collect_sorted_rows,
    settings,
    fail_at_write,
    table,
)


def test_stale_update_does_not_override_newer_update_or_delete(spark, out):
    store = LicenseStore(spark, out)
    store.start(table(spark, "fl_licenses", *[{"license_number": n} for n in "1123"]))
    newer = [
        {
            "license_number": "1",
            "extracted_at": march_timestamp(9),
            "change_kind": "delete",
        },
        {"license_number": "2", "extracted_at": march_timestamp(9), "city": "NEWER"},
        {"license_number": "N/A"},
    ]
    older = [
        {"update_id": 10 + n, "license_number": str(n), "city": "OLDER"}
        for n in (1, 2, 4)
    ]
    for delivery in (newer, older, newer):
        store.merge(table(spark, "fl_updates", *delivery))
    assert collect_sorted_rows(store.records(), "license_number", "city") == [
        ("2", "NEWER"),
        ("3", "MIAMI"),
        ("4", "OLDER"),
    ]
    assert store.changes.read().count() == 3
    assert collect_sorted_rows(store.set_aside.read(), "update_id") == [(3,)]


def test_delivery_writes_only_affected_buckets(spark, out):
    gold = IncrementalGold(spark, out)
    licenses = [
        {"license_number": str(n), "address_line1": f"{n} Oak St"} for n in range(50)
    ]
    with settings(spark, {BUCKETS_SETTING: "16"}):
        gold.start(table(spark, "fl_licenses", *licenses))
    gold.catch_up(
        table(spark, "fl_updates", {"address_line1": "2 Oak St"}), max_deliveries=1
    )
    assert (
        sum(
            commit.tag is not None
            for commit in gold.counts.stored.partitions().values()
        )
        <= 2
    )
    totals = dict(collect_sorted_rows(gold.gold(), "address_clean", "total_licenses"))
    assert (len(totals), totals.get("1 OAK ST"), totals["2 OAK ST"]) == (49, None, 2)


@pytest.mark.parametrize("stop", [2, 4, 5, 6, 9])
def test_deliveries_are_applied_exactly_once_across_restart(
    spark, awkward_dir, out, stop
):
    with fail_at_write(stop):
        changes.incremental_gold_fl(spark, awkward_dir, out, max_deliveries=3)
    resumed = changes.incremental_gold_fl(spark, awkward_dir, out, max_deliveries=1)
    assert_matches_sql(resumed, changes_sql.INCREMENTAL_GOLD_FL, awkward_dir)


def test_catch_up_processes_only_days_with_new_updates(spark, awkward_dir, out):
    inputs = Inputs(spark, awkward_dir)
    gold = IncrementalGold(spark, out)
    updates = inputs["fl_updates"]
    early_updates = updates.filter(F.col("received_at") < march_timestamp(10))
    gold.start(inputs["fl_licenses"])
    gold.catch_up(early_updates.filter("update_id > 40"), 1)
    assert [d.first_day.day for d in gold.catch_up(early_updates, 1)] == [4]
    assert [d.first_day.day for d in gold.catch_up(updates, 1)] == [10]
    assert gold.catch_up(updates, 1) == []
    assert_matches_sql(gold.gold(), changes_sql.INCREMENTAL_GOLD_FL, awkward_dir)


def test_table_rewrite_preserves_applied_delivery_history(spark, awkward_dir, out):
    inputs = Inputs(spark, awkward_dir)
    gold = IncrementalGold(spark, out)
    with settings(spark, {BUCKETS_SETTING: "1"}):
        gold.start(inputs["fl_licenses"])
        assert len(gold.catch_up(inputs["fl_updates"], 3)) == 3
    assert gold.licenses.changes.stored.superseded_folders()
    assert gold.catch_up(inputs["fl_updates"], 3) == []
    assert_matches_sql(gold.gold(), changes_sql.INCREMENTAL_GOLD_FL, awkward_dir)
