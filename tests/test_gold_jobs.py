"""Tests for the business rules and output of the per-state gold jobs. All people are fictional."""

import os

import pyarrow.parquet as pq
import pytest
from license_atlas.operators import florida, locations, texas
from license_atlas.queries import gold
from license_atlas.schemas import GOLD, KEY
from license_atlas.sources.tables import Table
from tests.support import data_dir, collect_sorted_rows, table, write_tables


def make_shop_record(name, street, feed="establishments", **overrides):
    address = {"business_line1": street, "business_locality": "AUSTIN, TX 78701"}
    return {"source_file": feed, "business_name": name, **address, **overrides}


def resolve_last_license(spark, licenses, outlets=()):
    resolved = texas.resolve_license_addresses(
        table(spark, "tx_licenses", *licenses), table(spark, "tax_outlets", *outlets)
    )
    return collect_sorted_rows(resolved, *texas.RESOLVED_COLUMNS)[-1][1:]


def test_florida_keeps_zero_totals_and_groups_by_case_sensitive_city(spark):
    licenses = table(
        spark, "fl_licenses", {}, {}, {"city": "Miami", "license_type": "OR"}
    )
    counts = collect_sorted_rows(
        florida.gold(licenses), "city_clean", "count_owner", "total_licenses"
    )
    assert counts == [("MIAMI", 0, 2), ("Miami", 1, 0)]


def test_texas_can_count_license_twice_and_drops_zero_totals(spark):
    dual_category_shop = make_shop_record(
        "A", "1 Oak St", license_type="Barber Establishment", license_subtype="bs"
    )
    licenses = table(
        spark,
        "tx_licenses",
        dual_category_shop,
        make_shop_record("B", "2 Elm St", license_subtype="ZZ"),
    )
    gold_df = texas.gold(licenses, table(spark, "tax_outlets"))
    assert collect_sorted_rows(gold_df, "address_clean", "total_licenses") == [
        ("1 OAK ST", 2)
    ]


def test_mailing_address_fallback_applies_per_field(spark):
    partial_address = {
        "business_line1": "1 Oak Ave",
        "business_line2": "N/A",
        "mailing_line2": "Apt 4",
    }
    assert resolve_last_license(spark, [partial_address])[:2] == (
        "own",
        "1 OAK AVE APT 4",
    )
    po_box_address = {"business_line1": "PO Box 9", "mailing_line1": "5 Elm St"}
    assert resolve_last_license(spark, [po_box_address])[:2] == ("none", None)


def test_backfills_street_but_not_city_from_first_matching_shop(spark):
    licenses = [
        make_shop_record("OAK", "2 Late St", row_ord=2),
        make_shop_record("OAK", "1 Early St", "cosmo_schools", row_ord=1),
        make_shop_record("OAK", "0 Person St", "practitioners", row_ord=0),
        {"business_name": "OAK", "mailing_locality": "WACO TX 76701"},
    ]
    assert resolve_last_license(spark, licenses) == (
        "shop",
        "1 EARLY ST",
        "WACO",
        "76701",
    )


def test_missing_names_do_not_match(spark):
    outlets = [{"taxpayer_name": "nan", "outlet_address": "9 Elm St"}]
    assert (
        resolve_last_license(spark, [make_shop_record(None, "1 Oak St"), {}], outlets)[
            0
        ]
        == "none"
    )


@pytest.mark.parametrize(
    ("names_and_addresses", "expected"),
    [
        ([(" doe jane", "9 Elm St.")], ("registry", "9 Elm St.", "DALLAS", "75201")),
        (
            [("JANE DOE", "9 Elm St"), ("DOE, JANE", "9 Elm St")],
            ("none", None, None, None),
        ),
        (
            [("DOE JANE", "c/o po box 1"), ("DOE JANE", "9 Elm St")],
            ("none", None, None, None),
        ),
        ([("DOE JANE", None), ("DOE JANE", "9 Elm St")], ("none", None, None, None)),
    ],
)
def test_registry_backfill_uses_only_first_matching_outlet(
    spark, names_and_addresses, expected
):
    outlets = [
        {"taxpayer_name": n, "outlet_address": a} for n, a in names_and_addresses
    ]
    assert (
        resolve_last_license(spark, [{"licensee_name": "Doe, Jane"}], outlets)
        == expected
    )


def test_gold_files_match_schema_and_are_sorted_by_key(spark, as_if_large, out):
    files = sorted(gold.gold_locations_tx(spark, data_dir("sf0.001"), out).inputFiles())
    rows = [row for path in files for row in pq.read_table(path).to_pylist()]
    keys = [[row[column] for column in KEY] for row in rows]
    assert len(files) > 1 and keys == sorted(keys)
    assert spark.read.parquet(*files).schema == GOLD["TX"]


def test_texas_runs_without_registry(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        tx_licenses=[make_shop_record("OAK", "1 Oak St"), {"business_name": "OAK"}],
    )
    assert collect_sorted_rows(
        gold.gold_locations_tx(spark, input_dir), "total_licenses"
    ) == [(2,)]
