"""General-purpose string expressions."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Strings that represent null in the feeds. They must match the entire untrimmed field.
NULL_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def null_if_marker(col_name: str) -> Column:
    """Replace null markers in the named feed column with null."""
    return F.expr(f"if(`{col_name}` IN {NULL_MARKERS}, NULL, `{col_name}`)")


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace; `trim` only removes spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def strip_and_upper(text: ColumnOrName) -> Column:
    """Strip and uppercase, for comparisons that ignore padding and case."""
    return F.upper(strip(text))


def null_if_empty(text: ColumnOrName) -> Column:
    return F.nullif(text, F.lit(""))


def contains_any(text: ColumnOrName, substrings: Iterable[str]) -> Column:
    """Check whether the text contains any of the literal `substrings`."""
    return as_column(text).rlike(
        "|".join(re.escape(substring) for substring in substrings)
    )


def split_words(text: ColumnOrName) -> Column:
    """Split on spaces and drop empty tokens."""
    return F.array_remove(F.split(text, " "), "")


def trigrams(text: ColumnOrName) -> Column:
    """Return the distinct character trigrams (three consecutive code points)."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)(?=(...))."), 1))
