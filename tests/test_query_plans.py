"""Tests for physical plan properties that determine job performance at scale."""

import re

import pytest

from license_atlas.geocoding.cache import GeoCache, filter_by_state
from license_atlas.operators import florida, texas
from license_atlas.operators.locations import repair_keys
from license_atlas.queries import gold, maps, market, matching, quality
from license_atlas.sources.inputs import Inputs
from tests.support import data_dir, settings


@pytest.fixture
def inputs(spark, as_if_large):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        yield Inputs(spark, data_dir("sf0.001"))


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_florida_gold_uses_one_pruned_scan_and_one_shuffle(inputs):
    plan_text = plan(florida.gold(inputs["fl_licenses"]))
    assert plan_text.count("FileScan") == plan_text.count("Exchange") == 1
    assert re.search(r"PushedFilters: .*EqualTo\(secondary_status,A\)", plan_text)
    assert "licensee_name" not in plan_text
    assert plan_text.count("regexp_replace(upper(") == 1


def test_texas_records_with_address_skip_joins(inputs):
    plan_text = plan(
        texas.resolve_license_addresses(inputs["tx_licenses"], inputs["tax_outlets"])
    )
    own_address_branch = plan_text[
        plan_text.index("Union") : plan_text.index("FileScan")
    ]
    assert "Exchange" not in own_address_branch
    assert re.search(r"PushedFilters: .*In\(source_file", plan_text)
    assert len(re.findall(r"PartitionFilters: \[\w+\(reject_reason", plan_text)) == 3
    assert "tx_licenses" not in plan_text


def test_state_filter_is_pushed_down_to_cache_scan(inputs):
    assert "PushedFilters: [In(state, [FL,FL.0])]" in plan(
        filter_by_state(inputs["geo_cache"], "FL")
    )


def test_stored_cache_prunes_partitions_by_state(inputs, out):
    cache = GeoCache(inputs.spark, out).import_files(inputs.files("geo_cache"))
    cache.append(repair_keys(inputs["geo_cache"]))
    assert re.search(r"PartitionFilters: .*map_state#\d+ = FL", plan(cache.rows("FL")))
    (copies,) = cache.rows("FL").groupBy().sum("copies").first()
    assert copies == 2 * filter_by_state(inputs["geo_cache"], "FL").count()


def test_sampling_applies_group_limit_before_shuffle(inputs):
    plan_text = plan(quality.review_sample(inputs.spark, inputs.data_dir))
    assert len(re.findall("WindowGroupLimit .* Partial", plan_text)) == 2


@pytest.mark.parametrize(
    "query",
    [
        gold.audit_funnel_tx,
        maps.geocode_request_outcomes,
        maps.license_map_points,
        quality.unclassified_license_codes,
        matching.fuzzy_shop_backfill,
        matching.similar_business_names,
        market.frequent_business_names,
        market.competitors_within_radius,
        market.nearest_shop_to_homes,
    ],
)
def test_plan_has_no_python_udfs_or_cross_joins(inputs, query):
    plan_text = plan(query(inputs.spark, inputs.data_dir))
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan_text)
