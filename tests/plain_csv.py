"""Sequential CSV parser used as a reference for the distributed loader."""

import re
from collections.abc import Iterator
from itertools import count

from license_atlas.functions.text import NULL_MARKERS
from license_atlas.profiles import TEXAS

_FIELD = re.compile(r'(?:"((?:[^"]|"")*+)"|([^",\n]*?))(,|\r?\n)')


def records(text: str) -> Iterator[tuple[int, int, list[str] | None]]:
    """Yield `(first_line, last_line, fields)` per record. `fields` is None for a malformed line."""
    start, line_no = 0, 1
    while start < len(text):
        fields, stop = [], start
        while match := _FIELD.match(text, stop):
            fields.append(match[2] if match[1] is None else match[1].replace('""', '"'))
            stop = match.end()
            if match[3] != ",":
                break
        else:
            fields, stop = None, text.index("\n", start) + 1
        next_line_no = line_no + text.count("\n", start, stop)
        if text[start:stop] not in ("\n", "\r\n"):
            yield line_no, next_line_no - 1, fields
        start, line_no = stop, next_line_no


def parse_texas_cells(text: str) -> Iterator[tuple[int, str, str]]:
    """Yield the record number, column name and value of each cell, skipping null markers."""
    header, *rows = [fields for *_, fields in records(text) if fields] or [[]]
    if set(header).isdisjoint(TEXAS.layout.header_names):
        return
    columns = []
    for name in header:
        suffixed = (
            f"{name}.{n}" for n in count(1) if f"{name}.{n}" not in header + columns
        )
        columns.append(next(suffixed) if name in columns else name)
    for record_no, fields in enumerate(
        (row for row in rows if len(row) <= len(header)), 1
    ):
        cells = zip(columns, fields, strict=False)
        yield from (
            (record_no, name, value)
            for name, value in cells
            if value not in NULL_MARKERS
        )
