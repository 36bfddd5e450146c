"""Tests that compare approximate aggregates and samples with exact results."""

import pandas as pd
import pytest

from license_atlas.functions.text import NULL_MARKERS
from license_atlas.operators.locations import union_states
from license_atlas.operators.market import estimate_distinct_licensees
from license_atlas.operators.quality import stratified_sample
from license_atlas.queries import market, quality
from license_atlas.sources.inputs import Inputs
from tests.support import data_dir, collect_sorted_rows

STRATUM_COLUMNS = ["source_state", "address_type"]


@pytest.fixture(params=["sample", "awkward"])
def folder(request, awkward_dir):
    return data_dir("sf0.1") if request.param == "sample" else awkward_dir


def test_approx_distinct_licensees_are_within_five_percent(spark, folder):
    licenses = union_states(Inputs(spark, folder).licenses_by_state())
    keys_by_group = {}
    for state, feed, name in collect_sorted_rows(
        licenses, "source_state", "source_file", "licensee_name"
    ):
        key = (
            ""
            if name is None or name in NULL_MARKERS
            else name.replace(",", "").strip().upper()
        )
        for group in ((state, feed), (state, None), (None, None)):
            keys_by_group.setdefault(group, []).append(key)

    estimates = collect_sorted_rows(market.approx_distinct_licensees(spark, folder))
    assert len(estimates) == len(keys_by_group)
    for state, feed, record_count, licensee_count in estimates:
        assert record_count == len(keys_by_group[state, feed])
        assert licensee_count == pytest.approx(
            len(set(keys_by_group[state, feed]) - {""}), rel=0.05, abs=2
        )
    estimates_with_duplicates = estimate_distinct_licensees(
        licenses.union(licenses).repartition(5)
    )
    assert [row[-1] for row in collect_sorted_rows(estimates_with_duplicates)] == [
        row[-1] for row in estimates
    ]


def test_approx_quantiles_are_within_rank_error(spark, folder):
    strata = pd.read_parquet(f"{folder}/stored_locations.parquet").groupby(
        STRATUM_COLUMNS
    )
    estimates = market.approx_location_size_quantiles(spark, folder).collect()
    assert len(estimates) == strata.ngroups
    for row in estimates:
        totals = strata.get_group(row[:2]).total_licenses
        assert (row.locations, row.max_total) == (len(totals), totals.max())
        for quantile, value in zip([0.5, 0.9, 0.99, 0.999], row[3:7], strict=True):
            assert (totals == value).any()
            assert (totals < value).sum() <= (quantile + 0.0005) * len(totals) + 1
            assert (totals <= value).sum() >= (quantile - 0.0005) * len(totals) - 1


def test_sample_is_uniform_and_weighted_per_stratum(spark, folder):
    strata = pd.read_parquet(f"{folder}/stored_locations.parquet").groupby(
        STRATUM_COLUMNS
    )
    sample_strata = (
        quality.review_sample(spark, folder).toPandas().groupby(STRATUM_COLUMNS)
    )
    for stratum, population in strata:
        sample = sample_strata.get_group(stratum)
        assert len(sample) == len(set(sample.location_id) & set(population.location_id))
        assert len(sample) == min(200, len(population))
        assert sample.weight.sum() == pytest.approx(len(population))
        assert (
            0.35
            <= (sample.location_id <= population.location_id.median()).mean()
            <= 0.65
        )


def test_sample_depends_on_seed_but_not_on_partitioning(spark):
    locations = Inputs(spark, data_dir("sf0.01"))["stored_locations"]
    sample = collect_sorted_rows(stratified_sample(locations, seed=1))
    assert sample == collect_sorted_rows(
        stratified_sample(locations.repartition(7, "city_clean"), seed=1)
    )
    assert sample != collect_sorted_rows(stratified_sample(locations, seed=2))
