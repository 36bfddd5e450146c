"""Tests for address rules against known examples and a pure-Python reference."""

import itertools

from pyspark.sql import functions as F

from license_atlas.functions import addresses
from license_atlas.functions.addresses import DIRECTIONS, UNIT_TYPES
from license_atlas.operators.records import with_address
from tests.support import make_df


def evaluate_columns(spark, texts, *columns):
    df = make_df(spark, "text string", [(text,) for text in texts]).select(
        "text", *columns
    )
    return {row[0]: row[1] if len(row) == 2 else row[1:] for row in df.collect()}


def standardized(spark, texts):
    df = with_address(
        make_df(spark, "text string", [(t,) for t in texts]), "text", F.lit(None)
    )
    return dict(df.select("text", "address_clean").collect())


def test_standardizes_example_addresses(spark):
    expected = {
        "100 N Main St.": "100 MAIN ST",
        "100 main st nw apt 4": "100 MAIN ST APT 4",
        "100 N ST": "100 N ST",
        "100 N BROADWAY S": "100 N BROADWAY",
        "100 MAIN STREET": "100 MAIN STREET",
        "100 MAIN ST APT N": "100 MAIN ST APT N",
        "100  Main St #12": "100 MAIN ST # 12",
        "100  #12": "100  #12",
        "12 1/2 Peña Dr.": "12 12 PEA DR",
        "7 Straße": "7 STRASSE",
        "P.O. Box 12": "PO BOX 12",
        "...": "",
        "\xa0po box 12": None,
        "\tab ": None,
        None: None,
    }
    assert standardized(spark, expected) == expected


def reference_standardize(text):
    words = text.split()
    unit = words[-2:] if len(words) > 1 and words[-2] in UNIT_TYPES else []
    base_address = words[: len(words) - len(unit)]
    if len(base_address) < 2 or not base_address[0][0].isdigit():
        return text
    house_number, *street = base_address
    if len(street) > 1 and street[-1] in DIRECTIONS:
        street.pop()
    if len(street) > 2 and street[0] in DIRECTIONS:
        street.pop(0)
    return " ".join([house_number, *street, *unit])


def test_all_short_word_sequences_match_reference(spark):
    words = ["100", "N", "WEST", "OAK", "APT", "#"]
    sequences_by_length = (
        itertools.product(words, repeat=length) for length in range(2, 7)
    )
    texts = ["  ".join(sequence) for sequence in itertools.chain(*sequences_by_length)]
    assert standardized(spark, texts) == {
        text: reference_standardize(text) for text in texts
    }


def test_standardizes_long_input_without_truncation(spark):
    long_text = "1 N " + "LONG " * 50_000 + "ST W APT 4"
    assert standardized(spark, [long_text])[long_text] == reference_standardize(
        long_text
    )


def test_extracts_city_and_zip_from_locality(spark):
    expected = {
        "EL PASO, TX 79901-1234": ("EL PASO", "79901"),
        " Waco\xa0,\tTX\xa076701": ("Waco", "76701"),
        "WACO,, TX76701": ("WACO,", "76701"),
        "TX 78701": ("", "78701"),
        "A TX 123, TX 76701 TX 76702": ("A TX 123", "76701"),
        "TULSA OK 74101": (None, None),
        "waco tx 76701": (None, None),
        None: (None, None),
    }
    columns = addresses.extract_locality_city("text"), addresses.extract_locality_zip(
        "text"
    )
    assert evaluate_columns(spark, expected, *columns) == expected


def test_residential_requires_marker_and_at_most_one_license(spark):
    expected = {
        "1 OAK AVE APT 4": ("Residential", "Commercial"),
        "1 CHARLOTTE BLVD": ("Residential", "Commercial"),
        "1 Oak Ave Apt 4": ("Commercial", "Commercial"),
        None: ("Commercial", "Commercial"),
    }
    columns = [
        addresses.address_type("text", F.lit(license_count)) for license_count in (1, 2)
    ]
    assert evaluate_columns(spark, expected, *columns) == expected
