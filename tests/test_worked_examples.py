"""Test report queries against small, hand-computed examples. All people and shops are fictional."""

import pytest

from license_atlas.queries import changes, maps, market, matching, quality
from license_atlas.schemas import INPUT_TABLES
from tests.support import march_timestamp, collect_sorted_rows, write_tables


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a query on the given tables. Other input tables default to empty."""

    def run_query(query, *columns, **tables):
        input_dir = write_tables(
            tmp_path, **{**dict.fromkeys(INPUT_TABLES, []), **tables}
        )
        return collect_sorted_rows(query(spark, input_dir), *columns)

    return run_query


def make_texas_record(business=None, street=None, locality=None, **fields):
    address_fields = {"business_line1": street, "business_locality": locality}
    return {"business_name": business, **address_fields, **fields}


def make_shop_record(business, street, locality="WACO, TX 76701", **fields):
    defaults = {
        "source_file": "establishments",
        "license_type": "Salon",
        "license_subtype": "CS",
    }
    return make_texas_record(business, street, locality, **{**defaults, **fields})


def update(day, **fields):
    return {"extracted_at": march_timestamp(day), **fields}


def test_backfill_accuracy_excludes_self_matches_for_duplicate_shops(run):
    salon = make_shop_record("CURLS", "1 Oak St")
    staff = [
        make_texas_record("CURLS", street, "WACO TX 76701")
        for street in ("1 N Oak St", "9 Elm St")
    ]
    actual = run(quality.backfill_accuracy, tx_licenses=[salon, salon, *staff])
    assert actual == [("shop", "practitioners", 2, 1, 2)]


def test_misplaced_backfills_include_only_gold_locations(run):
    backfill_targets = [
        make_texas_record("CURLS", locality="TYLER, TX 75701"),
        make_texas_record(
            "CURLS", locality="PARIS, TX 75460", license_subtype="UNKNOWN"
        ),
    ]
    actual = run(
        quality.misplaced_backfills,
        tx_licenses=[make_shop_record("CURLS", "1 Oak St"), *backfill_targets],
    )
    assert actual == [("1 OAK ST", "TYLER", "75701", "76701", 1)]


def test_distinct_licensee_count_is_zero_for_empty_tables(run):
    assert run(market.approx_distinct_licensees) == [(None, None, 0, 0)]


def test_license_moves_ignore_address_spelling_changes(run):
    updates = [
        update(4, address_line1="1 N. Oak St"),
        update(5, address_line1="2 Elm St"),
    ]
    actual = run(
        changes.license_moves, fl_licenses=[{"license_number": "1"}], fl_updates=updates
    )
    assert actual == [
        (2, "1", march_timestamp(5), "1 OAK ST", "33101", "2 ELM ST", "33101")
    ]


def test_status_history_periods_are_contiguous(run):
    superseded_update = update(6, secondary_status="I")
    updates = [update(4), update(5), superseded_update, update(6, change_kind="delete")]
    assert run(changes.license_status_history, fl_updates=updates) == [
        ("1", march_timestamp(4), march_timestamp(6), "active", 2),
        ("1", march_timestamp(6), None, "removed", 1),
    ]


def test_location_history_skips_net_zero_changes_and_periods_without_licenses(run):
    updates = [
        update(4, change_kind="delete"),
        update(4, license_number="2"),
        update(5, license_number="2", secondary_status="I"),
        update(7, license_type="OR"),
    ]
    columns = ["version", "valid_from", "valid_to", "count_owner", "total_licenses"]
    tables = {"fl_licenses": [{"license_number": "1"}], "fl_updates": updates}
    assert run(changes.location_history_fl, *columns, **tables) == [
        (1, None, march_timestamp(5), 0, 1),
        (2, march_timestamp(7), None, 1, 0),
    ]


def test_shop_backfill_matches_branch_by_zip_then_city_then_name(run):
    branches = [
        make_shop_record("CURLS", "1 Oak St"),
        make_shop_record("CURLS", "2 Elm St", "TYLER, TX 75701"),
    ]
    staff = [
        make_texas_record("CURLS", locality=locality)
        for locality in ("TX 75701", "Tyler TX 75799", None)
    ]
    assert run(matching.local_shop_backfill, tx_licenses=branches + staff) == [
        (3, "zip", 2, "2 ELM ST", True),
        (4, "city", 2, "2 ELM ST", True),
        (5, "name", 1, "1 OAK ST", False),
    ]


def test_registry_match_ignores_name_token_order_and_skips_po_boxes(run):
    outlets = [
        {
            "taxpayer_number": "1",
            "taxpayer_name": "DOE JANE",
            "outlet_address": "PO Box 4",
        },
        {
            "taxpayer_number": "2",
            "taxpayer_name": "jane doe",
            "outlet_address": "9 Elm",
        },
        {
            "taxpayer_number": "3",
            "taxpayer_name": "DOE,JANE",
            "outlet_address": "5 Ash",
        },
    ]
    licenses = [{"licensee_name": name} for name in ("Doe, Jane", "Doe, Jane Jane")]
    actual = run(
        matching.registry_match_any_order, tx_licenses=licenses, tax_outlets=outlets
    )
    assert actual == [(1, 2, "9 Elm", "DALLAS", "75201", 2)]


def test_cross_state_licensees_match_on_name_and_address(run):
    mailing_fields = {
        "licensee_name": "doe jane",
        "mailing_locality": "MIAMI FL 33101-1234",
    }
    actual = run(
        matching.licensees_in_both_states,
        fl_licenses=[{"licensee_name": "DOE, JANE"}] * 2,
        tx_licenses=[
            {**mailing_fields, "mailing_line1": street}
            for street in ("1 S Oak St", "2 Oak St")
        ],
    )
    assert actual == [("DOE JANE", "1 OAK ST", "33101", 2, 1)]


def test_city_repair_suggests_most_common_city_for_zip(run):
    actual = run(
        quality.repair_city_from_zip, fl_licenses=[{}, {}, {}, {"city": "MAIMI"}]
    )
    assert actual == [(4, "33101", "MAIMI", "MIAMI", 0.75)]


def test_export_validation_reports_every_violation(run):
    residential_point = {"address_clean": "1 OAK APT 2"}
    invalid_total_point = {"zip_clean": "", "count_salon": 2}
    points = [{}, {"lat": 40.0}, residential_point, invalid_total_point]
    assert run(
        quality.validate_state_exports, "point_id", "violation", state_exports=points
    ) == [
        (2, "outside_box"),
        (2, "repeated_key"),
        (3, "wrong_type"),
        (4, "missing_key"),
        (4, "wrong_total"),
    ]


def test_market_rollup_totals_are_consistent_across_levels(run):
    points = [
        {},
        {"city_clean": " Miami", "zip_clean": "33101-1234"},
        {"zip_clean": "33102"},
    ]
    assert run(
        market.market_rollup, "area_level", "zip5", "locations", state_exports=points
    ) == [
        ("city", None, 3),
        ("nation", None, 3),
        ("state", None, 3),
        ("zip", "33101", 2),
        ("zip", "33102", 1),
    ]


def test_two_points_share_a_tile_only_at_low_zoom_levels(run):
    points = [{"lat": 26.0, "lon": -80.5}, {"lat": 27.0, "lon": -86.5}]
    columns = ["zoom", "tile_x", "tile_y", "locations", "mean_lon"]
    assert run(market.map_tile_pyramid, *columns, state_exports=points)[:4] == [
        (4, 4, 6, 2, -83.5),
        (5, 8, 13, 2, -83.5),
        (6, 16, 27, 1, -86.5),
        (6, 17, 27, 1, -80.5),
    ]


def test_chain_footprint_requires_three_distinct_locations(run):
    actual = run(
        market.chain_footprint,
        fl_licenses=[{"business_name": "curls ", "license_type": "CE"}],
        tx_licenses=[
            make_shop_record(name, f"{n} Oak St")
            for name in ("CURLS", "CUTS")
            for n in (1, 2, 2)
        ],
    )
    assert actual == [("CURLS", 1, 2, 4)]


def test_counts_repeated_geocode_requests_after_miss_or_match(run):
    response_bodies = ['0,,"No_Match"', '0,,Match,,,"-80.5,26.5"']
    actual = run(
        maps.wasted_geocode_requests,
        geocode_requests=[
            {"call_id": day, "sent_at": march_timestamp(day)} for day in (3, 4, 5)
        ],
        geocode_replies=[
            {"call_id": day, "body": body}
            for day, body in enumerate(response_bodies, 3)
        ],
    )
    assert [row[2:] for row in actual] == [(1, 0, 0, 0), (1, 0, 1, 1), (1, 1, 0, 0)]


def test_shop_gap_is_positive_for_zip_with_barbers_and_no_shops(run):
    points = [
        {"count_barber": 1},
        {"zip_clean": "33102", "count_barber": 3, "count_salon": 0},
    ]
    actual = run(
        market.shop_gaps_by_zip, "zip5", "shop_gap", state_exports=points + points
    )
    assert actual == [("33101", -0.75), ("33102", 0.75)]


def test_shop_listing_uses_most_common_name_and_its_first_licensee(run):
    shop_by_licensee = {"AL": "CUTS", "BO": " curls", "CY": "CURLS", "DI": "N/A"}
    shops = [
        make_shop_record(name, "1 Oak St", licensee_name=licensee)
        for licensee, name in shop_by_licensee.items()
    ]
    staff = [
        make_texas_record("CUTS", licensee_name=name) for name in ("Ed", "ED ", "FLO")
    ]
    cache_entry = {"city_clean": "WACO", "state": "TX", "zip_clean": "76701.0"}
    assert run(
        market.shop_listings, tx_licenses=shops + staff, geo_cache=[cache_entry]
    ) == [("1 OAK ST", "WACO", "TX", "76701", 7, "CURLS", "BO", 2, 2, 26.0, -80.5)]


def test_registry_only_shops_exclude_outlets_at_licensed_shop_addresses(run):
    beauty_outlet = {
        "industry_code": "9101",
        "outlet_zip": "76701-1234",
        "taxpayer_number": "7",
    }
    addresses = ["1 Oak St", "2 elm st", "The Mall", "* 123"]
    actual = run(
        market.registry_only_shops,
        tax_outlets=[
            {**beauty_outlet, "outlet_address": address} for address in addresses
        ],
        tx_licenses=[
            make_shop_record("CURLS", "1 N Oak St"),
            make_texas_record("CURLS", "2 Elm St", "TX 76701"),
        ],
    )
    assert actual == [("2 ELM ST", "76701", 2, None, "DALLAS", 1, 1)]
