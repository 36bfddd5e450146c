"""Tests that mixing meets per-source targets and the flight phase preserves inclusion probabilities."""

from collections import Counter
from itertools import product

import numpy as np
import pytest

from license_atlas.llm import queries
from license_atlas.llm.mixing import (
    LANDING_PHASE_DOCUMENTS,
    assign_cyclic_weights,
    run_flight_phase,
    run_landing_phase,
    mix_sources,
    repeat_documents,
)
from tests.llm.corpora import (
    documents,
    drop_null_ids,
    edge_case_rows,
    sample_rows,
    words,
)
from tests.support import data_dir, make_df, collect_sorted_rows


def reference_targets(rows):
    """Allocate targets by weight, cap each at twice its source's size and redistribute the excess."""
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[n % 3] for n, source in enumerate(sorted_sources)}
    capped = {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        shares = {
            source: remaining_budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source in uncapped
            if shares[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return {
                source: (sizes[source], target)
                for source, target in (shares | capped).items()
            }
        capped |= newly_capped


def check_mix_and_get_deviations(mix, rows):
    """Check sizes, targets and copies. Return each source's absolute deviation in words and documents."""
    assert collect_sorted_rows(mix, "doc_id", "size") == sorted(
        (row[0], len(words(row[1]))) for row in rows
    )
    targets = reference_targets(rows)
    deviations = {
        source: np.array([-target, 0.0]) for source, (_, target) in targets.items()
    }
    for row in mix.to_pylist():
        assert (row["source_size"], row["target"]) == pytest.approx(
            targets[row["source"]]
        )
        rate = row["target"] / row["source_size"] if row["source_size"] else 1
        assert (
            abs(row["copies"] - rate) < 1
            and row["taken"] == row["copies"] * row["size"]
        )
        deviations[row["source"]] += row["taken"], row["copies"] - rate
    return abs(np.array(list(deviations.values())))


def test_sample_corpus_mix_meets_source_targets(spark):
    rows = sample_rows("documents", "doc_id", "text", "source")
    deviations = check_mix_and_get_deviations(
        queries.source_mix(spark, data_dir("sf0.01")).toArrow(), rows
    )
    targets = np.array([target for _, target in reference_targets(rows).values()])
    assert (deviations[:, 0] < 0.01 * targets).all()


def test_large_source_is_balanced_across_blocks_regardless_of_partitioning(spark):
    sizes = np.random.default_rng(0).lognormal(3, 1, 6000).astype(int).tolist()
    rows = [(n, "w " * size, "aaaaabbbcd"[n % 10]) for n, size in enumerate(sizes)]
    docs_df = documents(spark, rows)
    mix, repartitioned_mix = (
        mix_sources(
            df, assign_cyclic_weights(docs_df, (3, 1, 2)), 1.5, block_documents=100
        ).toArrow()
        for df in (docs_df, docs_df.repartition(7))
    )
    assert collect_sorted_rows(mix) == collect_sorted_rows(repartitioned_mix)
    assert (check_mix_and_get_deviations(mix, rows) <= [5, 2]).all()


def test_edge_case_rows(spark):
    rows = edge_case_rows() + [
        (20, None, "silent"),
        (21, "a", "\uffff"),
        (22, "a b", "\U00010000"),
    ]
    docs_df = documents(spark, rows)
    weights = collect_sorted_rows(assign_cyclic_weights(docs_df, (3, 1, 2)))
    assert [weight for _, weight in weights] == [1, 3, 1, 2, 3, 1, 2, 3]

    mix_df = queries.build_mixing_plan(docs_df)
    check_mix_and_get_deviations(mix_df.toArrow(), drop_null_ids(rows))
    repeated_df = repeat_documents(docs_df, mix_df)
    assert repeated_df.dtypes == docs_df.dtypes
    expected_ids = [
        (n,)
        for n, copies in collect_sorted_rows(mix_df, "doc_id", "copies")
        for _ in range(copies)
    ]
    assert collect_sorted_rows(repeated_df, "doc_id") == expected_ids


def test_only_rows_with_duplicate_ids_are_compared(spark):
    docs_df = documents(spark, [(1, "b"), (1, "a"), (1, "c"), (2, "d"), (3, "e")])
    mix_rows = [
        (1, "web", 1),
        (1, "web", 0),
        (1, "web", 2),
        (2, "web", 2),
        (3, "web", 0),
    ]
    mix_df = make_df(spark, "doc_id long, source string, copies long", mix_rows)
    assert (
        collect_sorted_rows(repeat_documents(docs_df, mix_df), "text")
        == [("a",)] * 3 + [("d",)] * 2
    )
    unique_id_result_df = repeat_documents(
        docs_df.filter("doc_id > 1"), mix_df.filter("doc_id > 1")
    )
    assert (
        "Sort"
        not in unique_id_result_df._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize("seed", range(5))
def test_landing_phase_rounding_is_pareto_optimal(seed):
    rng = np.random.default_rng(seed)
    inclusion_probs = np.append(rng.random(9), [0, 1])
    sizes = rng.integers(1, 500, 11).astype(float)

    def compute_errors(rounded):
        return np.abs(
            [(rounded - inclusion_probs) @ sizes, (rounded - inclusion_probs).sum()]
        )

    selection = run_landing_phase(inclusion_probs, sizes)
    assert set(selection) <= {0, 1} and selection[-2:].tolist() == [0, 1]
    for rounding in product([0, 1], repeat=9):
        improvements = compute_errors(selection) - compute_errors(
            np.array([*rounding, 0, 1])
        )
        assert improvements.min() < -1e-9 or improvements.max() < 1e-9


def test_source_without_weight_gets_zero_copies(spark):
    docs_df = documents(spark, [(1, "a b", "listed"), (2, "a b c d e f", "other")])
    mix_df = mix_sources(
        docs_df, make_df(spark, "source string, weight int", [("listed", 1)])
    )
    assert collect_sorted_rows(mix_df, "doc_id", "target", "copies") == [
        (1, 4.0, 2),
        (2, 0.0, 0),
    ]


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(0)
    inclusion_probs = rng.random(60)
    sizes = np.sort(rng.integers(0, 12, 60) ** 2).astype(float)
    samples = np.array(
        [run_flight_phase(inclusion_probs, sizes, rng) for _ in range(1500)]
    )
    assert ((samples % 1 != 0).sum(axis=1) <= LANDING_PHASE_DOCUMENTS).all()
    assert samples.sum(axis=1) == pytest.approx(inclusion_probs.sum())
    assert samples @ sizes == pytest.approx(inclusion_probs @ sizes)
    assert samples.mean(axis=0) == pytest.approx(inclusion_probs, abs=0.05)


def test_empty_input(spark):
    assert queries.build_mixing_plan(documents(spark, [])).isEmpty()
