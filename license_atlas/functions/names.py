"""Normalized join keys for matching variants of person and company names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from license_atlas.functions.text import ColumnOrName, strip_and_upper

_WORD = r"(?U)[^,\s]++"


def licensee_key(name: ColumnOrName) -> Column:
    """Normalize a name to the tax registry format: `Doe, Jane` becomes `DOE JANE`."""
    return strip_and_upper(F.replace(name, F.lit(",")))


def tokenize_name(name: ColumnOrName) -> Column:
    """Split a name into uppercase tokens on commas and whitespace."""
    return F.regexp_extract_all(F.upper(name), F.lit(_WORD), 0)


def normalize_name(name: ColumnOrName) -> Column:
    """Join the name's tokens with single spaces, preserving their order."""
    return F.array_join(tokenize_name(name), " ")


def token_sorted_name(name: ColumnOrName) -> Column:
    """Join the name's tokens in sorted order, so that `Jane Doe` matches `DOE, JANE`."""
    return F.array_join(F.sort_array(tokenize_name(name)), " ")
