"""Tests that embedding deduplication matches a brute-force pairwise comparison."""

import math

import numpy as np
import pytest

from license_atlas.llm import queries
from license_atlas.llm.cover_tree import (
    CoverTree,
    build_tree_layout,
    find_close_node_pairs,
    distance_lower_bound,
    depth_for_threshold,
)
from license_atlas.llm.embedding_dedup import _partition_points, group_similar_vectors
from tests.llm.corpora import (
    sample_rows,
    reference_component_ids,
    with_conflicting_columns,
)
from tests.support import data_dir, make_df, collect_sorted_rows


def make_embeddings_df(spark, rows, element_type="float"):
    df = make_df(
        spark, f"vec_id long, embedding array<{element_type}>, label int", rows
    )
    return with_conflicting_columns(df)


def brute_force_dedup(rows, threshold):
    ids, vectors, labels = map(np.array, zip(*rows, strict=True))
    norms = np.linalg.norm(vectors, axis=1)
    cosines = vectors @ vectors.T / np.outer(norms, norms)
    adjacency = (cosines >= threshold) & (labels[:, None] == labels)
    np.fill_diagonal(adjacency, False)
    component_ids = np.array(reference_component_ids(ids, np.argwhere(adjacency)))
    return sorted(
        zip(
            ids, adjacency.sum(axis=1), component_ids, component_ids == ids, strict=True
        )
    )


def make_clustered_vectors(dimensions, count):
    """Generate outliers and clusters ranging from exact duplicates to wider than the threshold."""
    rng = np.random.default_rng(dimensions)
    centers = rng.normal(size=(6, dimensions))
    spreads = np.array([0, 0.01, 0.1, 0.14, 0.2, 30])
    cluster_ids = rng.integers(6, size=count)
    noise = rng.normal(size=(count, dimensions)) * spreads[cluster_ids, None]
    return ((centers[cluster_ids] + noise) * rng.integers(1, 90, (count, 1))).astype(
        np.float32
    )


def test_sample_embeddings_match_brute_force(spark):
    expected = brute_force_dedup(
        sample_rows("embeddings", "vec_id", "embedding", "label"), 0.98
    )
    assert (
        collect_sorted_rows(queries.embedding_groups(spark, data_dir("sf0.01")))
        == expected
    )


@pytest.mark.parametrize(
    ("dimensions", "threshold", "task_vectors"),
    [(64, 0.98, 4096), (16, 0.98, 200), (3, 0.999, 40)],
)
def test_clusters_of_varying_spread_match_brute_force(
    spark, dimensions, threshold, task_vectors
):
    vectors = make_clustered_vectors(dimensions, 1200).tolist()
    rows = [
        (7919 * n % 1201, vector, min(n % 5, 1)) for n, vector in enumerate(vectors)
    ]
    result_df = group_similar_vectors(
        make_embeddings_df(spark, rows), threshold, task_vectors
    )
    assert collect_sorted_rows(result_df) == brute_force_dedup(rows, threshold)


@pytest.mark.parametrize("threshold", [24 / 25, math.nextafter(24 / 25, 1)])
def test_cosine_threshold_is_inclusive(spark, threshold):
    vectors = [[3.0, 4.0], [4.0, 3.0], [-3.0, 4.0], [-4.0, 3.0], [0.0, -5.0]]
    rows = [(n, vector, 0) for n, vector in enumerate(vectors)]
    rows += [(10 + n, vector, 1) for n, vector in enumerate(vectors[:2])]
    actual = collect_sorted_rows(
        group_similar_vectors(
            make_embeddings_df(spark, rows), threshold, task_vectors=2
        )
    )
    assert actual == brute_force_dedup(rows, threshold)
    assert sum(n_links for _, n_links, *_ in actual) == (
        6 if threshold == 24 / 25 else 0
    )


def test_hyperplane_bound_separates_clusters_with_overlapping_bounding_balls():
    rng = np.random.default_rng(0)
    depth = depth_for_threshold(0.98)
    trees = []
    for center in rng.normal(size=(2, 64)):
        vectors = center + rng.normal(size=(500, 64)) / 2
        order, levels = build_tree_layout(vectors, depth)
        trees.append(CoverTree(vectors[order], np.ones(500, np.int64), levels, depth))
    left, right = (tree.vectors / tree.norms[:, None] for tree in trees)
    assert np.linalg.norm(left[0] - right[0]) < sum(tree.radii[0][0] for tree in trees)
    assert (
        0.2 < distance_lower_bound(*trees) <= math.sqrt(2 - 2 * (left @ right.T).max())
    )


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [(10 + n, vector, 0) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(30, [1.0, 0.0], None), (31, [1.0, 0.0], None), (32, [1.0, 0.0], 1)]
    rows += [(33, [1.0, 0.0, 0.0], 0), (34, [-1.0, 0.0], 0)]
    singletons = [(row[0], 0, row[0], True) for row in rows]
    rows += [
        (1, [1.0, 0.0], 0),
        (1, [1.0, 0.0], 0),
        (2, [1.7e308, -0.0], 0),
        (3, [5e-324, 0.0], 0),
    ]
    result_df = group_similar_vectors(
        make_embeddings_df(spark, [*rows, (None, [1.0, 0.0], 0)], "double")
    )
    assert (
        collect_sorted_rows(result_df)
        == [(n, 3, 1, n == 1) for n in (1, 1, 2, 3)] + singletons
    )


def test_radii_halve_per_level_and_tight_cluster_yields_one_node_pair():
    vectors = 1 + np.random.default_rng(0).normal(size=(2000, 8)) / 100
    depth = depth_for_threshold(0.98)
    order, levels = build_tree_layout(vectors, depth)
    tree = CoverTree(vectors[order], np.ones(2000, np.int64), levels, depth)
    assert all(
        radii.max() <= 2 / 2**level + 1e-5 for level, radii in enumerate(tree.radii)
    )
    assert (
        sum(
            len(left_nodes)
            for _, left_nodes, _ in find_close_node_pairs(tree, tree, 0.98)
        )
        == 1
    )


def test_partitioning_prunes_distant_node_pairs(spark):
    unit_circle_expr = "array(cos(id / 500), sin(id / 500)) AS vector"
    points_df = spark.range(3000).selectExpr(
        "'' AS node", "id AS point", "1L AS copies", unit_circle_expr
    )
    members_df, pairs_df = _partition_points(points_df, reach=0.01, task_vectors=200)
    sizes = [size for _, size in members_df.groupBy("node").count().collect()]
    assert max(sizes) <= 200 and 2 * len(sizes) - 1 <= pairs_df.count() < 4 * len(sizes)


def test_empty_input(spark):
    assert group_similar_vectors(make_embeddings_df(spark, [])).isEmpty()
