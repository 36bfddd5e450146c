"""Tests for the quality classifier against reference kernel ridge regression and held-out labels."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from license_atlas.llm import queries
from license_atlas.llm.quality import (
    NEUTRAL_SCORE,
    fit_isotonic_regression,
    predict_quality,
    train_quality_model,
)
from license_atlas.llm.text_statistics import (
    STATISTICS,
    document_statistics,
    compute_batch_statistics,
)
from tests.llm.corpora import (
    documents,
    drop_null_ids,
    edge_case_rows,
    random_text,
    sample_rows,
    with_conflicting_columns,
)
from tests.support import data_dir, make_df, collect_sorted_rows


def reference_statistics(text):
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]

    def ratio(count, items):
        return count / max(len(items), 1)

    def match_ratio(pattern, items):
        return ratio(
            sum(bool(re.search(pattern, item, re.DOTALL)) for item in items), items
        )

    byte_classes = [
        rb"\x00-\x08\x0e-\x1f\x7f",
        b"a-z",
        b"A-Z",
        b"0-9",
        rb"\s",
        b".,;:",
        b"!?",
    ]
    byte_classes += [b"\"'()-", rb"#$%&*+/<=>@\[\\\]^_`{|}~", rb"\x80-\xff"]
    return [
        *(
            ratio(len(re.findall(b"[%s]" % byte_class, data)), data)
            for byte_class in byte_classes
        ),
        math.log1p(len(words)),
        math.log1p(ratio(sum(map(len, words)), words)),
        match_ratio(rb"^.{1,3}$", words),
        match_ratio(rb".{21}", words),
        match_ratio(rb"^[^A-Za-z\x80-\xff]+$", words),
        match_ratio(rb"[.!?]$", words),
        ratio(len(words) - len(set(words)), words),
        ratio(max(Counter(words).values(), default=1) - 1, words),
        ratio(len(ngrams) - len(set(ngrams)), words),
        match_ratio(rb"^.{1,29}$", lines),
        match_ratio(rb"[.!?]\r?$", lines),
        ratio(len(b"".join(lines)) - len(b"".join(set(lines))), b"".join(lines)),
    ]


def make_labels_df(spark, rows):
    return with_conflicting_columns(make_df(spark, "doc_id long, quality int", rows))


def train_and_score(spark, rows, labels):
    stats_df = document_statistics(documents(spark, rows))
    return predict_quality(
        stats_df, train_quality_model(stats_df, make_labels_df(spark, labels))
    )


@given(st.lists(st.text("ab A.!#7é\x00\r\n\t", max_size=80), min_size=1, max_size=6))
def test_batch_statistics_match_reference(texts):
    expected = [reference_statistics(text) for text in texts]
    np.testing.assert_allclose(
        compute_batch_statistics(pa.array(texts)), expected, rtol=1e-6
    )


def test_statistics_match_reference_on_sample_and_edge_case_rows(spark):
    rows = (
        sample_rows("documents", "doc_id", "text", "source", scale="sf0.001")
        + edge_case_rows()
    )
    actual = collect_sorted_rows(document_statistics(documents(spark, rows)))
    expected = sorted(
        (doc_id, np.float32(reference_statistics(text or "")).tolist())
        for doc_id, text, _ in drop_null_ids(rows)
    )
    assert actual == expected
    assert {len(values) for _, values in actual} == {len(STATISTICS)}


@given(
    st.lists(st.tuples(st.integers(0, 4), st.integers(1, 4)), min_size=1, max_size=12)
)
def test_isotonic_regression_matches_max_min_formula(bins):
    positives = np.array([min(bin_counts) for bin_counts in bins])
    counts = np.array([count for _, count in bins])
    num_bins = len(bins)

    def mean(first, last):
        return positives[first : last + 1].sum() / counts[first : last + 1].sum()

    expected = [
        max(
            min(mean(first, last) for last in range(i, num_bins))
            for first in range(i + 1)
        )
        for i in range(num_bins)
    ]
    assert fit_isotonic_regression(np.arange(num_bins), positives, counts)[
        1
    ] == pytest.approx(expected)


def test_distributed_fit_matches_ridge_and_features_approximate_rbf_kernel(
    spark, monkeypatch
):
    monkeypatch.setattr("license_atlas.llm.quality._EXAMPLES_PER_TASK", 20)
    text_by_id = dict(sample_rows("documents", "doc_id", "text"))
    labels = sample_rows("labels", "doc_id", "quality")
    stats_df = document_statistics(documents(spark, text_by_id.items()).repartition(7))
    model = train_quality_model(stats_df, make_labels_df(spark, labels), bandwidth=1.5)

    labels_by_stats = {}
    for doc_id, label in labels:
        labels_by_stats.setdefault(
            tuple(np.float32(reference_statistics(text_by_id[doc_id]))), []
        ).append(label)
    points = np.array(list(labels_by_stats))
    targets = np.array(
        [np.mean(group_labels) for group_labels in labels_by_stats.values()]
    )
    fourier_features = model.features(points)[:, :-1]
    centered = fourier_features - fourier_features.mean(axis=0)
    augmented_features = np.vstack(
        [centered, math.sqrt(model.penalty) * np.eye(fourier_features.shape[1])]
    )
    augmented_targets = np.append(
        targets - targets.mean(), np.zeros(fourier_features.shape[1])
    )
    assert model.weights[:-1] == pytest.approx(
        np.linalg.lstsq(augmented_features, augmented_targets)[0], abs=1e-6
    )

    scaled = model.features.standardized(points)
    squared_distances = ((scaled[:, None] - scaled) ** 2).sum(axis=2)
    kernel = np.exp(-squared_distances / (2 * 1.5**2 * len(STATISTICS)))
    assert np.abs(fourier_features @ fourier_features.T - kernel).mean() < 0.03


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_held_out_accuracy_and_calibration(spark, scale):
    scores_df = queries.quality_scores(spark, data_dir(scale))
    assert scores_df.columns[:4] == ["doc_id", "held_out", "score", "predicted"]
    rows = collect_sorted_rows(scores_df)
    assert [row[:1] for row in rows] == sorted(
        sample_rows("documents", "doc_id", scale=scale)
    )
    assert all(
        0 <= score <= 1 and prediction == (score >= 0.3)
        for _, _, score, prediction, _ in rows
    )
    scores_in_ridge_order = [row[2] for row in sorted(rows, key=lambda row: row[4])]
    assert scores_in_ridge_order == sorted(scores_in_ridge_order)

    label_by_id = dict(sample_rows("labels", "doc_id", "quality", scale=scale))
    held_out_rows = [
        (label_by_id[n], s, p)
        for n, held_out, s, p, _ in rows
        if held_out and n in label_by_id
    ]
    label, score, predicted = np.transpose(held_out_rows)
    assert predicted[label == 1].mean() >= 0.97
    assert predicted[label == 0].mean() <= 0.1
    assert np.mean((score - label) ** 2) <= 0.02


def test_edge_case_rows_and_labels(spark):
    clean_rows = [(100 + n, random_text(n, 40 + n), "web") for n in range(30)]
    # Synthetic spam.
    spam_rows = [(200 + n, "BUY!!! $$$ " * (5 + n), "web") for n in range(30)]
    labels = [(n, int(n < 200)) for n, *_ in clean_rows[:20] + spam_rows[:20]]
    labels += [
        labels[0],
        (1, 0),
        (4, None),
        (5, 7),
        (7, 0),
        (7, 1),
        (None, 1),
        (999, 0),
    ]
    rows = edge_case_rows() + clean_rows + spam_rows
    actual = collect_sorted_rows(
        train_and_score(spark, rows, labels), "doc_id", "score"
    )
    assert [doc_id for doc_id, _ in actual] == sorted(
        row[0] for row in drop_null_ids(rows)
    )
    scores = dict(actual)
    assert all(0 <= value <= 1 for value in scores.values())
    assert scores[1] == pytest.approx(scores[2])
    assert (
        min(scores[n] for n, *_ in clean_rows[20:])
        > 0.7
        > 0.3
        > max(scores[n] for n, *_ in spam_rows[20:])
    )


def test_duplicates_count_as_one_training_example(spark):
    rows = [(n, random_text(n, 20 + n) if n % 2 else "!! " * n) for n in range(1, 41)]
    duplicates = [(n, rows[0][1]) for n in range(100, 400)]
    labels = [(n, n % 2) for n, _ in rows]
    baseline_df = train_and_score(spark, rows + duplicates, labels)
    result_df = train_and_score(
        spark, rows + duplicates, labels + [(n, 1) for n, _ in duplicates]
    )
    assert np.array(collect_sorted_rows(result_df)) == pytest.approx(
        np.array(collect_sorted_rows(baseline_df)), abs=1e-6
    )


@pytest.mark.parametrize(
    "labels, expected",
    [([], NEUTRAL_SCORE), ([(1, 1)], 1), ([(1, 0), (2, 0), (3, 0)], 0)],
)
def test_empty_or_single_class_labels_yield_constant_score(spark, labels, expected):
    rows = [(1, "One."), (2, None), (3, random_text(3, 50)), (4, "!!!")]
    assert (
        collect_sorted_rows(train_and_score(spark, rows, labels), "score")
        == [(expected,)] * 4
    )


def test_empty_input(spark):
    assert train_and_score(spark, [], [(1, 1)]).isEmpty()
