"""Tests for license detection from file text and inheritance from the nearest ancestor license file."""

import math
import random
import re
import textwrap
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from license_atlas.llm import queries
from license_atlas.llm.license_scan import UNRECOGNIZED, scan_licenses
from license_atlas.llm.license_templates import (
    _TEXTS,
    _TITLES,
    ALL_RIGHTS_RESERVED,
    read_license_text,
)
from tests.llm.corpora import (
    edge_case_rows,
    random_text,
    sample_rows,
    with_conflicting_columns,
)
from tests.llm.plain_license_scan import reference_scan
from tests.support import data_dir, make_df, collect_sorted_rows


def files(spark, rows):
    return with_conflicting_columns(
        make_df(spark, "doc_id long, path string, text string", rows)
    )


def run_scan(spark, text_by_path, **options):
    rows = [(n, *file) for n, file in enumerate(text_by_path.items())]
    return scan_licenses(files(spark, rows), **options)


def test_detects_headers_and_notices_anywhere_in_file(spark):
    # The copyright holder is fictional.
    copyright_line = "Copyright 2020 Example Ltd. All rights reserved."
    headers = {
        spdx: textwrap.fill(text, 70, initial_indent="# ", subsequent_indent="# ")
        for spdx, text in _TEXTS.items()
    }
    text_by_path = {
        f"{k}/a.py": f"# {copyright_line}\n#\n{v}\n\nimport os"
        for k, v in headers.items()
    }
    text_by_path |= {
        f"{spdx}/deep/COPYING": f"{copyright_line}\n\n{text}"
        for spdx, text in _TEXTS.items()
    }
    notices = {
        "MIT": "Released under the MIT licence.",
        "Apache-2.0": "// SPDX-License-Identifier: Apache-2.0",
        "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
        ALL_RIGHTS_RESERVED: copyright_line,
    }
    text_by_path |= {
        f"{k}/b.md": f"{random_text(1, 9000)}\n{v}\n{random_text(2, 50)}"
        for k, v in notices.items()
    }
    actual = collect_sorted_rows(
        run_scan(spark, text_by_path), "path", "license", "origin"
    )
    assert actual == sorted((path, path.split("/")[0], "text") for path in text_by_path)


def test_inherits_from_nearest_license_file(spark):
    licensed_files = {
        "LICENSE": "MIT License",
        "lib/LICENSE.txt": "Licensed under the Apache License, Version 2.0",
        "lib/COPYING": "All rights reserved.",
        "lib/vendor/licence": "Ask our lawyers first.",
        "lib/own.c": "SPDX-License-Identifier: ISC",
    }
    expected_by_path = {
        "a.c": ("MIT", "LICENSE"),
        "library/a.c": ("MIT", "LICENSE"),
        "lib/a.c": ("Apache-2.0", "lib/LICENSE.txt"),
        "./lib//x/y/license.py": ("Apache-2.0", "lib/LICENSE.txt"),
        "lib/vendor/z/a.c": (UNRECOGNIZED, "lib/vendor/licence"),
    }
    result_df = run_scan(
        spark,
        licensed_files
        | dict.fromkeys(expected_by_path, "She renewed her driving license in May."),
    )
    inherited = collect_sorted_rows(
        result_df.filter("origin = 'directory'"), "path", "license", "license_path"
    )
    assert inherited == sorted(
        (path, *source) for path, source in expected_by_path.items()
    )
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()


def test_similarity_matches_tf_idf_cosine(spark):
    templates = [
        ("A", "free to copy to all"),
        ("B", "not free to sell"),
        ("B", "never sell"),
    ]

    def count_terms(text):
        tokens = re.findall("[a-z]+", text)
        return Counter([*tokens, *pairwise(tokens)])

    def compute_tf_idf(text):
        weights = {}
        for term, count in count_terms(text).items():
            doc_freq = len(
                {name for name, template in templates if term in count_terms(template)}
            )
            weights[term] = (1 + math.log(count)) * (
                1 + math.log(3 / (1 + max(doc_freq, 1)))
            )
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    text = "quite free to copy, free to all"
    cosine = sum(
        w * compute_tf_idf(text).get(t, 0)
        for t, w in compute_tf_idf(templates[0][1]).items()
    )
    result_df = run_scan(
        spark, {"LICENSE": text}, templates=templates, min_similarity=0.1
    )
    assert collect_sorted_rows(result_df, "license", "similarity") == [
        ("A", pytest.approx(cosine))
    ]


def test_detects_header_by_template_terms(spark):
    code = "\n".join(
        f"if a in (1, 2, {n}):\n  foo()\n  bar()\n  baz()\n  go()" for n in range(500)
    )
    text_by_path = {
        "LICENSE": "MIT License",
        "a.md": f"CC-BY-SA-4.0\n{random_text(1, 50)}",
        "b.py": f"{_TEXTS['ISC']}\n{code}",
    }
    actual = collect_sorted_rows(run_scan(spark, text_by_path), "path", "license")
    assert actual == [("LICENSE", "MIT"), ("a.md", "CC-BY-SA-4.0"), ("b.py", "ISC")]


@pytest.mark.parametrize("min_similarity", [0.3, 0.6])
def test_sentence_matches_identically_in_source_and_license_files(
    spark, min_similarity
):
    templates = [
        ("A", "free to copy to all"),
        ("B", "not free to sell"),
        ("C", "no no no"),
    ]
    rng = random.Random(0)
    word_pool = "free to copy all not sell no no no red blue green".split()
    lines = [" ".join(rng.choices(word_pool, k=rng.randint(1, 12))) for _ in range(400)]
    text_by_path = {
        f"{name}/{n}/{name}": v
        for name in ("LICENSE", "a.c")
        for n, v in enumerate(lines)
    }
    result_df = run_scan(
        spark, text_by_path, templates=templates, min_similarity=min_similarity
    )
    matches = collect_sorted_rows(
        result_df.filter("similarity IS NOT NULL"), "doc_id", "license", "similarity"
    )
    license_matches = [row for row in matches if row[0] < len(lines)]
    source_matches = [
        (n - len(lines), *rest) for n, *rest in matches[len(license_matches) :]
    ]

    def get_terms(text):
        return {*text.split(), *pairwise(text.split())}

    single_term_ids = {
        n
        for n, name, _ in license_matches
        if len(get_terms(lines[n]) & get_terms(dict(templates)[name])) == 1
    }
    assert len(license_matches) - len(single_term_ids) > 20
    assert [r for r in source_matches if r[0] not in single_term_ids] == [
        r for r in license_matches if r[0] not in single_term_ids
    ]


def test_single_word_of_longer_name_matches_only_as_entire_license_file(spark):
    text_by_path = {
        "a/LICENSE": "MIT",
        "b/de.txt": "Kommst du? Mit. MIT!!",
        "c/a.c": "// Unlicense",
    }
    text_by_path["d/LICENSE"] = f"{random_text(1, 50)}\nMit."
    actual = collect_sorted_rows(run_scan(spark, text_by_path), "path", "license")
    assert actual == list(
        zip(text_by_path, ["MIT", None, "Unlicense", UNRECOGNIZED], strict=True)
    )


def test_distinguishes_license_names_and_versions(spark):
    # The project and its copyright line are fictional.
    rewrapped = {
        spdx: "Widgets\nCopyright 2020 Example Ltd.\n"
        + textwrap.fill(read_license_text(spdx)[:-400], 200)
        for spdx in _TITLES
    }
    text_by_path = {f"{spdx}/LICENSE": text for spdx, text in rewrapped.items()}
    text_by_path |= {f"{spdx}/terms.html": read_license_text(spdx) for spdx in _TITLES}
    notices = [
        ("None", "Version 2.0"),
        ("None", "Licensed under the Example License, Version 2.0"),
        ("CC-BY-NC-ND-4.0", "CC BY-NC-ND 4.0"),
        ("GPL-2.0", "Released under the GNU GPL v2.0"),
        (
            "LGPL-3.0",
            "Licensed under the GNU Lesser General Public License, version 3.0",
        ),
        (UNRECOGNIZED, "Licensed under the Apache License, Version 1.1"),
        (UNRECOGNIZED, "Licensed under the GNU General Public License"),
        (UNRECOGNIZED, "This work is licensed under the CC BY-SA 3.0"),
        (UNRECOGNIZED, f"GNU GPL v2\n{random_text(1, 9)}\nGNU GPL v3"),
    ]
    text_by_path |= {
        f"{spdx}/{n}/NOTES": text for n, (spdx, text) in enumerate(notices)
    }
    result_df = run_scan(spark, text_by_path)
    assert collect_sorted_rows(result_df) == reference_scan(
        (n, *file) for n, file in enumerate(text_by_path.items())
    )
    for path, spdx, origin in collect_sorted_rows(
        result_df, "path", "license", "origin"
    ):
        assert (str(spdx), origin) == (path.split("/")[0], "text" if spdx else "none")


def test_sample_corpus_as_file_tree_matches_reference(spark):
    def build_path(n, source):
        return f"{source}/{n % 3}/{n % 2}"[: len(source) + n % 5] + (
            "/a" if n % 9 else "/LICENSE"
        )

    rows = sample_rows("documents", "doc_id", "source", "text")
    path_expr = """concat(
        left(concat_ws('/', source, doc_id % 3, doc_id % 2), length(source) + doc_id % 5),
        if(doc_id % 9 = 0, '/LICENSE', '/a'))"""
    actual = collect_sorted_rows(
        queries.file_licenses(spark, data_dir("sf0.01"), F.expr(path_expr))
    )
    assert actual == reference_scan(
        (n, build_path(n, source), text) for n, source, text in rows
    )
    assert {"text", "directory", "none"} == {row[-1] for row in actual}
    assert len({row[2] for row in actual}) > 5


def test_edge_case_rows(spark):
    license_row = (20, "other/LICENSE", "ISC License")
    rows = [(doc_id, source, text) for doc_id, text, source in edge_case_rows()]
    rows += [
        license_row,
        license_row,
        (21, None, "ISC License"),
        (22, "blank/LICENSE", None),
    ]
    actual = Counter(
        collect_sorted_rows(scan_licenses(files(spark, rows)), "license", "origin")
    )
    assert actual == {(None, "none"): 13, ("ISC", "text"): 3, (UNRECOGNIZED, "text"): 1}


def test_empty_input(spark):
    assert run_scan(spark, {}).isEmpty()
