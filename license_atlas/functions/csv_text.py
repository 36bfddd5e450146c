"""Strict line-by-line CSV parsing and quoting.

Spark's CSV reader repairs malformed quoting and cannot detect an extra empty field. Both would let
corrupt records into the tables, so lines are validated with these regexes instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from license_atlas.functions.text import ColumnOrName, as_column

# Double quotes must either enclose a whole field or be doubled inside a quoted field. Possessive
# quantifiers keep matching linear and avoid stack overflows, regardless of line length.
FIELD = '(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_FIELD_CONTENT = r'\G"?+((?<=")[^"]*+(?:""[^"]*+)*+|[^",]*+)"?,'


def is_well_quoted(line: ColumnOrName) -> Column:
    return as_column(line).rlike(rf"\A{FIELD}(?:,{FIELD})*+\z")


def split_fields(line: ColumnOrName) -> Column:
    """Split a well-formed line into fields without enclosing quotes. Inner quotes stay escaped."""
    return F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD_CONTENT), 1)


def unescape_quotes(field: ColumnOrName) -> Column:
    return F.replace(field, F.lit('""'), F.lit('"'))


def quote_field(name: str) -> Column:
    """Format the named column as a CSV field, quoting only when necessary."""
    quoted = F.concat(F.lit('"'), F.replace(name, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(F.col(name).rlike('[",\r\n]'), quoted).otherwise(F.col(name))
