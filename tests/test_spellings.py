"""Tests for address variants and building-level coordinate imputation, on synthetic addresses."""

from license_atlas.operators import spellings
from tests.support import collect_sorted_rows, table


def test_variant_with_most_licenses_is_canonical(spark):
    locations_df = table(
        spark,
        "stored_locations",
        {"address_clean": "1 OAK ST STE 4", "total_licenses": 2},
        {"address_clean": "1 OAK STREET # 4", "total_licenses": 2},
        {"address_clean": "1 OAK STREET # 4", "zip_clean": "33101-1234"},
        {"address_clean": "1 Oak St., Suite #4"},
        {"address_clean": "1 OAK ST STE 5"},
        {"address_clean": "1 OAK ST APT 4", "zip_clean": "33102"},
        {"address_clean": "OAK ST"},
        {"address_clean": "OAK STREET"},
        {"address_clean": None},
    )
    variants_df = spellings.find_address_variants(locations_df)
    assert collect_sorted_rows(variants_df, "address_clean", "licenses") == [
        ("1 OAK ST STE 4", 2),
        ("1 OAK STREET # 4", 3),
        ("1 Oak St., Suite #4", 1),
    ]
    summary_rows = collect_sorted_rows(
        variants_df, "postal_address", "usual_address", "spellings", "place_licenses"
    )
    assert set(summary_rows) == {("1 OAK ST # 4", "1 OAK STREET # 4", 3, 6)}


def test_imputes_from_building_only_when_cached_coordinates_agree(spark):
    cache_df = table(
        spark,
        "geo_cache",
        {"address_clean": "1 OAK ST STE 1", "lat": 26.001},
        {"address_clean": "1 OAK STREET"},
        {"address_clean": "1 OAK ST STE 2", "lat": 0.0, "lon": 0.0},
        {"address_clean": "2 ELM ST STE 1"},
        {"address_clean": "2 ELM ST STE 2", "lat": 27.0},
    )
    addresses = ["1 OAK ST STE 9", "1 OAK ST STE 2", "2 ELM ST STE 9", "3 OAK ST"]
    locations_df = table(
        spark, "stored_locations", *[{"address_clean": a} for a in addresses]
    )
    imputed_df = spellings.impute_points_from_building(locations_df, cache_df)
    assert collect_sorted_rows(imputed_df) == [(1, "1 OAK ST", 2, 26.0, -80.5)]
