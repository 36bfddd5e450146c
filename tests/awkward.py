"""Small input tables randomly generated from edge-case values.

All names, addresses and replies are synthetic, and many are deliberately malformed. The value pools
are small, so duplicate keys are common and edge cases occur in combination.
"""

import random
import re

from license_atlas.profiles import FLORIDA, REGISTRY, TEXAS, FeedLayout
from tests.support import march_timestamp, make_feed_lines

NULL_LIKE_VALUES = [None, None, "", "N/A", "nan", " ", "\xa0"]
STREETS = [
    *[
        "100 N Oak St",
        "100 S. Oak St",
        "100 Oak St NW",
        "100 north oak st",
        "100 OAK ST",
    ],
    *[
        "100 N ST",
        "7 Peña Dr",
        "7 Straße",
        "12 1/2 Charlotte Blvd",
        "100 #4",
        "5  APT  N",
    ],
    *[
        "po box 9",
        "P.O. Box 9",
        "\tPO BOX 1",
        "...",
        "ab",
        "C/O Al 5 Elm St",
        "9\xa0Elm\tSt",
    ],
    "3 " + "VERY LONG NOTE " * 140,
]
UNITS = ["Apt 4", "#4", "STE W", "Lot", *NULL_LIKE_VALUES, *NULL_LIKE_VALUES]
PEOPLE = [
    *["DOE, JANE", "doe jane", "JANE\tDOE", " Doe,  Jane "],
    *["ROE, AL AL", "AL ROE", "GROß, ÉD", ","],
]
BUSINESSES = [
    *[
        "OAK SALON",
        "oak salon ",
        "OAK SALOM",
        "AK SALON",
        "OAK SALÓN",
        "OAK SALONS",
        "OAK SALON",
    ],
    *[
        "ELM CUTS AND CURLS",
        "ELM CUTS AND CURL",
        "ELM 💈 CUTS",
        "ELM CUTS",
        "CUTS",
        "CUTZ",
        "AAAA",
    ],
]
CITIES = ["MIAMI"] * 12 + ["Miami", " MIAMI\xa0", "TAMPA", ""]
ZIPS = ["33101"] * 6 + ["33101.0", "33101-1234", "01134", "331", "33101.0.0"]
LOCALITIES = [
    *[
        "WACO, TX 76701-1234",
        "Waco TX\xa076701",
        "WACO ,, TX76702",
        "TX 76701",
        "MIAMI FL 33101",
    ],
    *["TX CITY, TX 1234 TX 76703", "waco, tx 76701", "EL\nPASO TX 79901"],
]
FL_TYPES = [
    "BB",
    "CL",
    "CE",
    "MCS",
    "BS",
    "OR",
    "XPROV",
    "bb",
    "CL ",
    "BB\n",
    "NA",
    None,
]
TX_TYPES = [
    "Class A Barber",
    "cosmo op",
    "Cosmetology",
    "Barber Establishment",
    "Booth",
    "",
    None,
]
CLEAN_ADDRESSES = [
    *[
        "100 OAK ST",
        "100 OAK ST APT 4",
        "100 OAK ST # 4",
        "100 oak st",
        "100 OAK STT",
        "7 PEA DR",
    ],
    *['9 "Elm", Rear ', "", " ", "#1 ~*+%/ñ", "8.0", "N/A"],
    *["1 A\\", "2 A\r\nB", "3 A\rB", '""', '"'],
]
PARSER_LABELS = [
    "AddressNumber",
    "StreetName",
    "StreetName",
    "OccupancyType",
    "Recipient",
    None,
]
JSON_BODIES = [
    '{"features": [{"center": [-80.5, 26.25]}, {"center": [1, 2]}]}',
    '{"features": [{"center": [-97, 3.1e1, "up"], "id": {}}, 7]}',
    ' {"features": [{"center": [-80.125, 26.25]}]}\n',
    '{"features": [{"center": [-120.5, 40.5]}]}',
    '{"features": [{"center": [-80.5, 0.0]}]}',
    '{"features": [{"center": ["-80.5", "26.5"]}]}',
    '{"features": [{"center": [null, 26.5]}, {"center": [-80.5, 26.5]}]}',
    '{"features": [{"center": [-80.5]}]}',
    '{"features": {"center": [-80.5, 26.5]}}',
    '[{"features": [{"center": [-80.5, 26.5]}]}]',
    '{"features": [{"center": [-80.5, 26.5]}]',
    '{"features": [{"center": [-80.5, 26.5]}]}]',
    '{"features": [{"center": [-80.5, 26.5]}]} and more',
    "{'features': [{'center': [-80.5, 26.5]}]}",
    *['{"features": []}', "<html>", "", None],
]
REPLY_LINES = [
    '"{}","A, ""B""","Match","Exact","A","-80.25,26.5","1","L"',
    '{},,Match,,,"-97,+31"',
    '0{},,Match,,,"-80.75,0",',
    '{},,Match,,,"-80.5,26.5",1,L,',
    '{},a"b,Match,,,"-80.5,26.5"',
    '"{},,Match,,,"-80.5,26.5"',
    '{},,match,,,"-80.5,26.5"',
    *[
        '{},,Match,,,"nan,nan"',
        '{},,Match,,,"1,2,3"',
        '{},,Match,,,"1.,2"',
        '"{}","A","Tie"',
        "",
    ],
]


def tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def generate_rows(count: int, **pools) -> list[dict]:
        return [
            {name: rng.choice(pool) for name, pool in pools.items()}
            for _ in range(count)
        ]

    florida_pools = {
        "license_number": [*"1234567", "1 ", "NULL", None],
        "license_type": FL_TYPES,
        "licensee_name": PEOPLE + NULL_LIKE_VALUES,
        "address_line1": STREETS + NULL_LIKE_VALUES,
        "address_line2": UNITS,
        "city": [*CITIES, None],
        "state": ["FL"] * 12 + ["TX", "FL.0", None],
        "zip": [*ZIPS, None],
        "primary_status": [*"CCCCCCPc", None],
        "secondary_status": [*"AAAAAAAAI", None],
    }
    texas_pools = {
        "license_type": TX_TYPES,
        "license_subtype": ["BA", "op", "BS", "cs", "BC", "OP ", "NA", None],
        "license_number": [*map(str, range(200)), None],
        "licensee_name": PEOPLE + NULL_LIKE_VALUES,
        "business_name": BUSINESSES + NULL_LIKE_VALUES,
        "business_line1": STREETS + NULL_LIKE_VALUES * 5,
        "business_line2": UNITS,
        "business_locality": LOCALITIES + NULL_LIKE_VALUES,
        "mailing_line1": STREETS + NULL_LIKE_VALUES * 2,
        "mailing_line2": UNITS,
        "mailing_locality": LOCALITIES + NULL_LIKE_VALUES,
    }
    registry_pools = {
        "taxpayer_name": [*PEOPLE, "GROSS ÉD", "ROE AL AL", *NULL_LIKE_VALUES],
        "outlet_address": [
            "9 Elm St.",
            "5 Ash Rd, Apt 1",
            "100 OAK ST",
            "c/o Po Box 1",
            "NULL",
        ],
        "outlet_city": ["DALLAS", "WACO", None],
        "outlet_zip": ["75201", "76701.0", "None"],
    }
    key_pools = {
        "address_clean": CLEAN_ADDRESSES,
        "city_clean": CITIES,
        "state": ["FL"] * 5 + ["TX"] * 4 + ["FL.0", "fl", "FL "],
        "zip_clean": ZIPS,
    }
    location_pools = {
        **key_pools,
        "address_clean": [*CLEAN_ADDRESSES, None],
        "address_type": ["Commercial", "Commercial", "Residential"],
        "total_licenses": [0, 1, 1, 2, 300],
        "count_salon": [0, 1],
        "count_owner": [None, 0, 1],
        "count_booth": [None, 0, 2],
    }
    coordinate_pools = {
        "lat": [26 + step * 0.0011 for step in range(60)]
        + [26.0002, 24.0, 24.3, 31.1, 37.0, 0.0],
        "lon": [-80.5, -80.5, -80.5002, -80.502, -80.51, -97.0, -79.8, -107.5],
    }
    call_pools = {"call_id": range(40), "provider": ["batch", "single"]}

    updates = generate_rows(
        150,
        **{
            **florida_pools,
            "license_number": [*map(str, range(3, 20)), *"3333", "N/A", None],
        },
        extracted_at=[march_timestamp(day) for day in range(4, 12)],
        received_at=[march_timestamp(day, 23) for day in range(4, 18)],
        change_kind=["upsert"] * 5 + ["delete"],
    )
    updates_with_ids = [
        {"update_id": update_id, **row} for update_id, row in enumerate(updates)
    ]
    replies = generate_rows(
        110,
        **{**call_pools, "call_id": range(3, 45)},
        received_at=[
            march_timestamp(3, 23, seconds)
            for seconds in (0, 10, 10.5, 300, 301, 600, 90_000)
        ],
        http_status=[200] * 6 + [429, 503, None],
    )
    for reply in replies:
        lines = (rng.choice(REPLY_LINES).format(rng.randrange(6)) for _ in range(8))
        batch_body = rng.choice(["\n", "\r\n"]).join(lines)
        reply["body"] = (
            batch_body if reply["provider"] == "batch" else rng.choice(JSON_BODIES)
        )

    def generate_csv_lines(layout: FeedLayout, pools: dict) -> list[bytes]:
        headers = dict(
            zip(layout.columns, layout.header_names or layout.columns, strict=True)
        )
        columns = list(headers)
        if layout.header_names:
            extra_columns = rng.choice([[], [], ["EXTRA"], [columns[0]], [""]])
            columns = rng.sample(
                columns + extra_columns,
                len(columns) + rng.choice([0, len(extra_columns)]),
            )
        records = generate_rows(
            25, **{name: pools.get(name, [None]) for name in columns}
        )
        lines = []
        for record in [headers, *records] if layout.header_names else records:
            fields = [
                (record.get(name, name) or "").replace("\n", " ") for name in columns
            ]
            quoted_fields = [
                '"' + field.replace('"', '""') + '"' if "," in field else field
                for field in fields
            ]
            line = ",".join(quoted_fields).encode(layout.encoding, "replace")
            malformed_lines = [
                line + b",",
                line + b'"',
                b"",
                line[:20],
                line + b"\xff",
                b'"a""b"',
            ]
            lines.append(rng.choice([line] * 25 + malformed_lines))
        return lines

    pools_by_layout = {
        FLORIDA.layout: florida_pools,
        TEXAS.layout: texas_pools,
        REGISTRY: registry_pools,
    }
    downloads = [
        (feed, day, generate_csv_lines(layout, pools))
        for layout, pools in pools_by_layout.items()
        for feed in layout.feeds
        for day in rng.choices([1, 2, 4], k=4)
    ]
    shop_pools = {**texas_pools, "business_name": BUSINESSES[::3] + NULL_LIKE_VALUES}
    generated_tables = {
        "fl_licenses": generate_rows(
            500,
            source_file=FLORIDA.layout.feeds,
            business_name=BUSINESSES,
            **florida_pools,
        ),
        "tx_licenses": generate_rows(400, **texas_pools)
        + generate_rows(150, source_file=TEXAS.layout.feeds, **shop_pools),
        "tax_outlets": generate_rows(
            60, taxpayer_number=["1", "2", "3", "", None], **registry_pools
        ),
        "feed_lines": [
            line
            for file_id, (feed, day, lines) in enumerate(reversed(downloads))
            for line in make_feed_lines(file_id, feed, day, *lines)
        ],
        "fl_updates": rng.sample(updates_with_ids + updates_with_ids[:30], 180),
        "stored_locations": generate_rows(
            400, source_state=["FL", "FL", "TX"], **location_pools
        ),
        "state_exports": generate_rows(
            500,
            **{
                **location_pools,
                "city_clean": [*CITIES, None],
                "zip_clean": [*ZIPS, None],
            },
            **coordinate_pools,
        ),
        "geo_cache": generate_rows(90, **key_pools, **coordinate_pools),
        "geocode_requests": generate_rows(
            500,
            **call_pools,
            **key_pools,
            item_no=range(7),
            sent_at=[
                march_timestamp(3, 23),
                march_timestamp(3, 23),
                march_timestamp(4, 1),
                march_timestamp(14),
            ],
        ),
        "geocode_replies": replies,
    }

    def generate_address_parse(raw_address: str) -> dict:
        address = re.sub("[^A-Z0-9 #-]", "", raw_address.strip().upper())
        word_tokens = [
            {"word": word, "label": rng.choice(PARSER_LABELS)}
            for word in address.split()
        ]
        fixed_tokens = [{"word": "100 OAK ST", "label": "StreetName"}]
        return {
            "address": address,
            "tokens": rng.choice([word_tokens, word_tokens, fixed_tokens, [], None]),
        }

    for outlet in generated_tables["tax_outlets"]:
        outlet["industry_code"] = rng.choice(["9101", "9103", "9101 ", "4400", None])
    raw_addresses = [
        f"{street} {unit or ''}" for street in STREETS[1:] for unit in UNITS[:6]
    ]
    return {
        **generated_tables,
        "address_parses": list(map(generate_address_parse, raw_addresses)),
    }
