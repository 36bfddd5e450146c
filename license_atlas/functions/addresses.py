"""Column expressions for street addresses, localities and ZIP codes."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from license_atlas.functions.text import (
    ColumnOrName,
    as_column,
    contains_any,
    strip,
    null_if_empty,
)

MIN_ADDRESS_LENGTH = 3
PO_BOX = "PO BOX"

DIRECTIONS = (
    "N",
    "S",
    "E",
    "W",
    "NE",
    "NW",
    "SE",
    "SW",
    "NORTH",
    "SOUTH",
    "EAST",
    "WEST",
)
UNIT_TYPES = ("APT", "UNIT", "STE", "SUITE", "LOT", "TRLR", "RM", "#")

# Substrings that suggest a residential address. They also match inside longer words.
RESIDENTIAL_MARKERS = ("APT", "UNIT", "TRLR", "LOT")

# USPS abbreviations for common street suffixes.
SUFFIX_ABBREVIATIONS = {
    "AVENUE": "AVE",
    "BOULEVARD": "BLVD",
    "CIRCLE": "CIR",
    "COURT": "CT",
    "DRIVE": "DR",
    "HIGHWAY": "HWY",
    "LANE": "LN",
    "PARKWAY": "PKWY",
    "PLACE": "PL",
    "ROAD": "RD",
    "STREET": "ST",
    "TERRACE": "TER",
    "TRAIL": "TRL",
}

# List the characters explicitly: Java compiles a plain character class to a single bit set, but
# multiple ranges to nested predicates, which are many times slower on a busy executor.
_DISALLOWED_CHARS = f"[^{string.ascii_uppercase}{string.digits} #-]"

_DIRECTION = "|".join(DIRECTIONS)
_UNIT = f"(?:{'|'.join(UNIT_TYPES)}) [^ ]++"
_NUMBER_AND_STREET = rf"^(\d[^ ]*+) (?!{_UNIT}$)"
_UNDER_TWO_STREET_WORDS = f"(?:{_UNIT}|[^ ]++(?: (?:{_DIRECTION}))?(?: {_UNIT})?)$"

# Capture groups: 1 house number, 2 predirectional, 3 street, 4 postdirectional, 5 unit.
_STREET_ADDRESS = (
    f"{_NUMBER_AND_STREET}"
    f"(?:({_DIRECTION}) (?!{_UNDER_TWO_STREET_WORDS}))?"
    f"(.+?)(?: ({_DIRECTION}))?( {_UNIT})?$"
)

_TEXAS_ZIP = r"(?U)TX\s*+([0-9]{5})"
_AFTER_CITY = r"(?sU)(?:,\s*+T|T)X\s*+[0-9]{5}.*+"


def join_address_lines(line1: ColumnOrName, line2: ColumnOrName) -> Column:
    """Concatenate both address lines and strip the result. Never returns null."""
    return strip(F.concat_ws(" ", line1, line2))


def reject_reason(raw_address: ColumnOrName) -> Column:
    """Return the rejection reason (`Too Short` or `PO Box Filter`), or null if accepted."""
    prefix = F.upper(F.substring(raw_address, 1, len(PO_BOX)))
    is_too_short = F.length(raw_address) < MIN_ADDRESS_LENGTH
    return F.when(is_too_short, "Too Short").when(prefix == PO_BOX, "PO Box Filter")


def contains_po_box(address: ColumnOrName) -> Column:
    return F.upper(address).contains(PO_BOX)


def clean_address_text(raw_address: ColumnOrName) -> Column:
    """Uppercase, then remove all characters except A-Z, digits, spaces, `-` and `#`."""
    return F.regexp_replace(F.upper(raw_address), _DISALLOWED_CHARS, "")


def normalize_spacing(address: ColumnOrName) -> Column:
    """Separate a cleaned address's tokens with single spaces, treating each `#` as a token."""
    return F.trim(
        F.regexp_replace(F.replace(address, F.lit("#"), F.lit(" # ")), "  +", " ")
    )


def extract_street_address(normalized: ColumnOrName) -> Column:
    """Extract the house number, street and unit, dropping directionals.

    Returns null unless the address has a house number and a street. A directional is kept if it
    could be the street name, as in `100 N ST`.
    """
    return F.when(
        as_column(normalized).rlike(_NUMBER_AND_STREET),
        F.regexp_replace(normalized, _STREET_ADDRESS, "$1 $3$5"),
    )


def extract_directionals(normalized: ColumnOrName) -> Column:
    """Return the directionals that `extract_street_address` drops, abbreviated, or null if none."""
    directionals = F.trim(F.regexp_replace(normalized, _STREET_ADDRESS, "$2 $4"))
    abbreviated = F.regexp_replace(directionals, "([NSEW])(?:ORTH|OUTH|AST|EST)", "$1")
    return F.when(
        as_column(normalized).rlike(_NUMBER_AND_STREET), null_if_empty(abbreviated)
    )


def to_postal_format(address: ColumnOrName) -> Column:
    """Clean the address, abbreviate street suffixes and replace the unit designator with `#`."""
    suffix_map = F.create_map(
        *[F.lit(word) for pair in SUFFIX_ABBREVIATIONS.items() for word in pair]
    )
    unit_pattern = f" (?:{'|'.join(UNIT_TYPES)})(?: #)? ([^ ]++)$"
    words = F.split(
        F.regexp_replace(
            normalize_spacing(clean_address_text(address)), unit_pattern, " # $1"
        ),
        " ",
    )
    return F.array_join(
        F.transform(words, lambda word: F.coalesce(suffix_map[word], word)), " "
    )


def strip_unit(postal_address: ColumnOrName) -> Column:
    return F.regexp_replace(postal_address, " # [^ ]++$", "")


def extract_locality_zip(locality: ColumnOrName) -> Column:
    """The ZIP of a locality like `EL PASO, TX 79901-1234`; null outside Texas."""
    return null_if_empty(F.regexp_extract(locality, _TEXAS_ZIP, 1))


def extract_locality_city(locality: ColumnOrName) -> Column:
    """Extract the city, which may be empty, from a Texas locality; null outside Texas."""
    # Avoid `split`, which recompiles its pattern for every row.
    city = strip(F.regexp_replace(locality, _AFTER_CITY, ""))
    return F.when(extract_locality_zip(locality).isNotNull(), city)


def zip5(zip_code: ColumnOrName) -> Column:
    """Return the first five characters, dropping any ZIP+4 extension."""
    return F.substring(zip_code, 1, 5)


def first_five_digits(text: ColumnOrName) -> Column:
    """Return the first five consecutive digits anywhere in the text, or null."""
    return null_if_empty(F.regexp_extract(text, r"\d{5}", 0))


def house_number(address: ColumnOrName) -> Column:
    """Return the leading digits of an address, or null."""
    return null_if_empty(F.regexp_extract(address, r"^\d+", 0))


def address_type(address: ColumnOrName, total_licenses: ColumnOrName) -> Column:
    """Return `Residential` given a residential marker and at most one license, else `Commercial`."""
    is_residential = (as_column(total_licenses) <= 1) & contains_any(
        address, RESIDENTIAL_MARKERS
    )
    return F.when(is_residential, "Residential").otherwise("Commercial")
