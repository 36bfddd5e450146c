"""Small test corpora. All texts here are synthetic."""

import random
import re
import string

import pyarrow.parquet as pq

from license_atlas.llm.corpus import WORD
from tests.support import data_dir, make_df

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = """_salt bucket checksum component_id content_hash copies count fingerprint group_size
ids keep_id kept kept_id key label length node offset point row score sequence_id shard size
source_key start target variant vector weight""".split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lower(text):
    return (text or "").translate(_LOWER)


def words(text):
    return re.findall(WORD, text or "")


def random_text(seed, num_words, vocabulary=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def edge_case_rows():
    """Return `(doc_id, text, source)` rows: nulls, blanks, Unicode, duplicates and a long text."""
    duplicate_row = (7, random_text(7, 80), "web")
    return [
        (1, None, None),
        (2, "", "web"),
        (3, " \t\n\x0b\x0c\r ", "web"),
        (4, "One", "Books"),
        (5, "oNE", None),
        (
            6,
            "ÉCOLE\xa0école \x00 \x1c straße\u2028İ 日本語 🙂  two\r\n\r\nlines \u3000 x ",
            "é",
        ),
        duplicate_row,
        duplicate_row,
        (8, random_text(8, 60), "web"),
        (8, random_text(9, 60), "Books"),
        (-(2**63), random_text(10, 40), ""),
        (2**63 - 1, "x" * 5000, "web"),
        (11, random_text(11, 450_000), "web"),
        (None, random_text(12, 50), "web"),
    ]


def drop_null_ids(rows):
    return [row for row in rows if row[0] is not None]


def with_conflicting_columns(df):
    return df.selectExpr(
        "*",
        *[
            f"'extra' AS {name}"
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ],
    )


def documents(spark, rows):
    """Build a DataFrame from `(doc_id, text[, source])` rows and add `CONFLICTING_COLUMNS`."""
    padded_rows = [(*row, "web")[:3] for row in rows]
    return with_conflicting_columns(
        make_df(spark, "doc_id long, text string, source string", padded_rows)
    )


def sample_rows(table_name, *columns, scale="sf0.01"):
    table = pq.read_table(f"{data_dir(scale)}/{table_name}.parquet")
    return list(zip(*(table[column].to_pylist() for column in columns), strict=True))


def reference_component_ids(ids, edges):
    """Return the minimum ID in each node's connected component. Edges are index pairs into `ids`."""
    components = [{index} for index in range(len(ids))]
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            for member in components[b]:
                components[member] = components[a]
    return [min(ids[member] for member in component) for component in components]
