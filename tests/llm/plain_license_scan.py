"""Pure-Python reference license scan that compares every sentence and full text to every template."""

import math
import re
from collections import Counter, defaultdict
from functools import cache
from itertools import groupby, pairwise

import pytest

from license_atlas.llm.license_scan import UNRECOGNIZED
from license_atlas.llm.license_templates import ALL_RIGHTS_RESERVED, common_templates

MIN_SIMILARITY = 0.6
LICENSE_PRIORITY = defaultdict(lambda: 2, {UNRECOGNIZED: 0, ALL_RIGHTS_RESERVED: 1})
OPTIONAL_WORDS = {"license", "version", "international", "universal"}


def count_terms(text):
    tokens = re.findall(
        r"[^\W\d_]+|\d+(?:\.\d+)?", text.lower().replace("licenc", "licens")
    )
    words = [re.sub(r"\.0+$", "", token) for token in tokens]
    return Counter([*words, *map(" ".join, pairwise(words))])


@cache
def licenses_by_term():
    inverted_index = defaultdict(set)
    for template in common_templates():
        for term in count_terms(template.wording):
            inverted_index[term].add(template.license)
    return dict(inverted_index), len(
        {template.license for template in common_templates()}
    )


def unit_vector(text):
    inverted_index, num_licenses = licenses_by_term()
    weights = {
        term: (1 + math.log(tf))
        * (1 + math.log((num_licenses + 1) / (1 + len(inverted_index.get(term, "?")))))
        for term, tf in count_terms(text).items()
    }
    norm = math.hypot(*weights.values())
    return {term: weight / norm for term, weight in weights.items()}


@cache
def template_vectors():
    return [
        (template, unit_vector(template.wording)) for template in common_templates()
    ]


@cache
def notice_terms():
    return {
        term
        for template, vector in template_vectors()
        if not template.is_full_text
        for term in vector
    }


def match_templates(text, kind):
    vector = unit_vector(text)
    for template, weights in template_vectors():
        shared_terms = vector.keys() & weights.keys()
        similarity = round(
            sum(vector[term] * weights[term] for term in shared_terms), 9
        )
        has_enough_overlap = len(shared_terms) > 1 or len(weights) == 1
        is_applicable = (
            kind == "license_file"
            or has_enough_overlap
            and template.is_full_text == (kind == "file")
        )
        if is_applicable and similarity >= MIN_SIMILARITY:
            required_terms = [
                term
                for term in count_terms(template.name)
                if OPTIONAL_WORDS.isdisjoint(term.split())
            ]
            missing_terms = set(required_terms) - vector.keys()
            if all(re.search("[0-9]", term) for term in missing_terms):
                spdx = UNRECOGNIZED if missing_terms else template.license
                yield LICENSE_PRIORITY[spdx], kind != "part", similarity, spdx


def is_notice_like(sentence):
    terms = count_terms(sentence)
    known_counts = [tf for term, tf in terms.items() if term in notice_terms()]
    known_weight = (
        known_counts
        and len(known_counts)
        * (1 + math.log(sum(known_counts) / len(known_counts))) ** 2
    )
    return (
        bool(known_counts)
        and known_weight / (known_weight + len(terms) - len(known_counts))
        >= MIN_SIMILARITY**2 - 1e-9
    )


def detect_file_license(text, is_license_file):
    sentences = re.split(r"\r\n|[\n-\r]|(?<=[.!?])\s+(?=[A-ZÀ-Þ])", text)
    candidate_mask = list(map(is_notice_like, sentences))
    block_mask = [
        is_candidate
        or (
            any(candidate_mask[max(i - 2, 0) : i])
            and any(candidate_mask[i + 1 : i + 3])
        )
        for i, is_candidate in enumerate(candidate_mask)
    ]
    runs = groupby(zip(block_mask, sentences, strict=True), lambda pair: pair[0])
    blocks = [
        " ".join(sentence for _, sentence in run) for is_block, run in runs if is_block
    ]
    matches = [
        match
        for part in {*sentences, *blocks, " ".join(blocks)}
        for match in match_templates(part, "part")
    ]
    matches += match_templates(text, "license_file" if is_license_file else "file")
    if not matches:
        return (UNRECOGNIZED, None) if is_license_file else None
    *best_rank, max_spdx = max(matches)
    min_spdx = min(spdx for *rank, spdx in matches if rank == best_rank)
    is_version_tie = min_spdx != max_spdx and min_spdx.rstrip(
        "0123456789."
    ) == max_spdx.rstrip("0123456789.")
    return UNRECOGNIZED if is_version_tie else max_spdx, best_rank[-1]


def reference_scan(files):
    """Return sorted scan results for `(doc_id, path, text)` rows. License files are named LICENSE."""
    detections = [
        (doc_id, path, detect_file_license(text, path.endswith("/LICENSE")))
        for doc_id, path, text in files
    ]

    def get_directory_parts(path):
        return tuple(filter(None, path.split("/")[:-1]))

    licenses_by_dir = defaultdict(list)
    for _, path, detection in detections:
        if path.endswith("/LICENSE"):
            licenses_by_dir[get_directory_parts(path)].append(
                (
                    LICENSE_PRIORITY[detection[0]],
                    detection[1] or 0,
                    detection[0],
                    path,
                    detection[1],
                )
            )

    def build_row(doc_id, path, detection):
        ancestors = [
            get_directory_parts(path)[:depth]
            for depth in range(len(get_directory_parts(path)) + 1)
        ]
        ancestor_licenses = [
            max(licenses_by_dir[ancestor])
            for ancestor in ancestors
            if licenses_by_dir[ancestor]
        ]
        if not detection and not ancestor_licenses:
            return doc_id, path, None, None, None, "none"
        spdx, source_path, similarity = (
            (detection[0], path, detection[1])
            if detection
            else ancestor_licenses[-1][2:]
        )
        return (
            doc_id,
            path,
            spdx,
            pytest.approx(similarity),
            source_path,
            "text" if detection else "directory",
        )

    return [build_row(*file) for file in sorted(detections)]
