"""Near-duplicate detection for embeddings: an exact cosine self-join by dual-tree traversal.

The top levels of the tree are built and traversed with DataFrames. A node with too many vectors for
one task is split around sampled centers, and node pairs are pruned when their centers are farther
apart than their covering radii and the threshold allow. Each remaining node gets a cover tree,
which is written once to the shared folder, so the number of times a vector is shuffled does not
depend on how many pairs its node is in. Each task loads a few trees and traverses them pairwise.
Tasks read and write trees with PyArrow, which needs access to the shared folder.

Pruning effectiveness depends on the data. Uniformly distributed high-dimensional vectors cannot be
pruned, in which case all node pairs within a label are compared by blocked matrix multiplication.
"""

from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import feather
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from license_atlas.llm.cover_tree import (
    DISTANCE_TOLERANCE,
    CoverTree,
    build_tree_layout,
    cosine_to_chord,
    join_trees,
    depth_for_threshold,
)
from license_atlas.operators.components import with_component_totals
from license_atlas.operators.groups import aggregate, top_per_key
from license_atlas.operators.joins import lookup_join, get_shuffle_partitions
from license_atlas.operators.ordering import with_group_position
from license_atlas.sources.files import TaskFile, TemporaryFolder
from license_atlas.sources.scratch import (
    release,
    get_shared_folder,
    stage,
    stage_result,
)

VECTORS_PER_TASK = 2**12

_MAX_CHILDREN = 16
_TILE_NODES = 6
_NEIGHBORS_SCHEMA = "point long, near long, linked_to long"

# Scaling by a power of two preserves cosines and prevents overflow or underflow when squaring.
_VECTOR_SQL = """
    CASE WHEN label IS NOT NULL
          AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))
          AND exists(embedding, x -> x != 0)
    THEN zip_with(
        embedding,
        array_repeat(
            pow(2, least(floor(log2(greatest(array_max(embedding), -array_min(embedding)))), 1023)),
            size(embedding)),
        (x, scale) -> x / scale)
    END AS vector"""


def group_similar_vectors(
    embeddings: DataFrame, threshold: float = 0.98, task_vectors: int = VECTORS_PER_TASK
) -> DataFrame:
    """Link rows with the same `label` whose `embedding` cosine similarity is at least `threshold`.

    For each row, returns `vec_id`, `n_links` (the number of other rows linked to it),
    `component_id` (the smallest id in its connected component) and `kept` (whether it has that id).

    A row has no links if its label is null, or if its vector is null, empty, all zeros, or contains
    a null, NaN or infinity. Vectors of different dimensions are never linked. Duplicate rows are
    linked to each other, and rows with a null id are ignored.
    """
    if not -1 < threshold < 1:
        raise ValueError("the threshold must lie between -1 and 1")
    vectors = (
        embeddings.filter("vec_id IS NOT NULL")
        .select(
            F.col("vec_id").cast("long"),
            "label",
            F.col("embedding").cast("array<double>"),
        )
        .selectExpr(
            "vec_id",
            "to_json(struct(label, size(embedding) AS size)) AS node",
            _VECTOR_SQL,
        )
    )
    return stage_result(lambda: _link_rows(stage(vectors), threshold, task_vectors))


def _link_rows(vectors: DataFrame, threshold: float, task_vectors: int) -> DataFrame:
    # Deduplicate identical vectors so that they become a single point in the tree.
    valid_rows = vectors.filter("vector IS NOT NULL")
    point_keys = ["node", "vector"]
    unique_vectors = aggregate(
        valid_rows, point_keys, "min(vec_id) AS first_id", "count(*) AS copies"
    )
    points = stage(unique_vectors.withColumn("point", F.monotonically_increasing_id()))

    members, pairs = _partition_points(
        points, float(cosine_to_chord(threshold)), task_vectors
    )
    neighbors = _join_nodes(members, pairs, threshold)
    # From here on, use a 128-bit hash as the join key instead of the full vector.
    digest_sql = (
        "struct(xxhash64(0, node, vector), xxhash64(1, node, vector)) AS digest"
    )
    link_counts = aggregate(neighbors, ["point"], "sum(near) - 1 AS n_links")
    vertices = points.selectExpr("point", "first_id", digest_sql).join(
        link_counts, "point"
    )
    edges = neighbors.selectExpr("point AS a", "linked_to AS b")
    components = with_component_totals(
        vertices, "point", edges, "min(first_id) AS component_id"
    )

    with_components = lookup_join(
        valid_rows.selectExpr("vec_id", digest_sql),
        components,
        ["digest"],
        spread_by="vec_id",
    )
    invalid_rows = vectors.filter("vector IS NULL").selectExpr("vec_id", "0L", "vec_id")
    all_rows = with_components.select("vec_id", "n_links", "component_id").union(
        invalid_rows
    )
    return all_rows.withColumn("kept", F.expr("vec_id = component_id"))


def _partition_points(
    points: DataFrame, reach: float, task_vectors: int
) -> tuple[DataFrame, DataFrame]:
    """Split nodes until each fits in a task. Return the points by node and the pairs to join."""
    members = points.selectExpr(
        "*", "bigint(NULL) AS center", "double(NULL) AS distance"
    )
    nodes = stage(aggregate(members, ["node"], "count(*) AS size"))
    pairs = nodes.selectExpr("node AS a", "node AS b")
    while not (oversized := nodes.filter(f"size > {task_vectors}")).isEmpty():
        previous_dfs = [members, nodes, pairs]
        num_children_sql = (
            f"least(ceil(2 * size / {task_vectors}), {_MAX_CHILDREN}) AS children"
        )
        members = stage(
            _split_oversized_nodes(
                members, oversized.selectExpr("node", num_children_sql)
            )
        )
        agg_exprs = [
            "count(*) AS size",
            f"max(distance) + {DISTANCE_TOLERANCE} AS radius",
        ]
        node_stats = aggregate(members, ["parent", "node", "center"], *agg_exprs)
        nodes = stage(
            node_stats.join(
                members.selectExpr("point AS center", "vector"), "center", "left"
            )
        )
        pairs = stage(_find_child_pairs(pairs, nodes, reach))
        release(*previous_dfs)
    return members.select("node", "point", "copies", "vector"), pairs


def _split_oversized_nodes(members: DataFrame, oversized: DataFrame) -> DataFrame:
    """Sample centers from each oversized node and assign its members to the nearest one.

    Every other node becomes its own single child and keeps its center.
    """
    candidates = lookup_join(
        members.select("node", "point"), oversized, ["node"], "point", how="inner"
    )
    ranked = top_per_key(
        candidates, ["node"], [F.xxhash64("node", "point"), "point"], _MAX_CHILDREN
    )
    sampled = members.join(ranked.filter("rank <= children"), "point", "left_semi")
    centers_sql = (
        f"collect_list(struct(point, {_normalize_sql('vector')} AS unit)) AS centers"
    )
    centers = stage(aggregate(sampled, ["node"], centers_sql))
    # Break ties between equidistant centers by hash, so that nodes still shrink.
    nearest_sql = f"""array_min(zip_with(centers, array_repeat({_normalize_sql("vector")}, size(centers)),
        (center, unit) -> struct(ceil({_distance_sql("unit", "center.unit")} * 1e9) / 1e9 AS distance,
                                 xxhash64(point, center.point) AS draw, center.point AS point)))"""
    with_centers = lookup_join(members, centers, ["node"], spread_by="point")
    return with_centers.withColumn("nearest", F.expr(nearest_sql)).selectExpr(
        "node AS parent",
        "concat_ws('/', node, nearest.point) AS node",
        "coalesce(nearest.point, center) AS center",
        "coalesce(nearest.distance, distance) AS distance",
        "point",
        "copies",
        "vector",
    )


def _find_child_pairs(pairs: DataFrame, nodes: DataFrame, reach: float) -> DataFrame:
    """Expand node pairs into the child pairs that may contain vectors within distance `reach`."""
    child_sql = f"struct(node, radius, {_normalize_sql('vector')} AS unit)"
    left, right = (
        nodes.selectExpr(f"parent AS {side}", f"{child_sql} AS {side}_child")
        for side in "ab"
    )
    min_distance_sql = f"{_distance_sql('a_child.unit', 'b_child.unit')} - a_child.radius - b_child.radius"
    return (
        pairs.join(left, "a")
        .join(right, "b")
        .filter("a != b OR a_child.node <= b_child.node")
        .filter(f"a_child.node = b_child.node OR {min_distance_sql} <= {reach}D")
        .selectExpr("a_child.node AS a", "b_child.node AS b")
    )


def _join_nodes(members: DataFrame, pairs: DataFrame, threshold: float) -> DataFrame:
    """Return the neighbor count (`near`) and component root (`linked_to`) per node pair and point.

    The task that builds a node's tree runs its self-join, and writes the tree out if the node is
    paired with others. Cross-node pairs are then distributed in square tiles, as node ids only.
    """
    depth = depth_for_threshold(threshold)
    spark = members.sparkSession
    folder = TemporaryFolder(spark, get_shared_folder(spark), "license-atlas-trees")
    trees_uri = folder.uri

    def build_and_self_join(node: pa.Table) -> pa.Table:
        node = node.sort_by("point")
        order, levels = build_tree_layout(_to_matrix(node), depth)
        tree_table = node.select(["point", "copies", "vector"]).take(order)
        tree_table = tree_table.append_column("level", [levels])
        if node["number"][0].is_valid:
            with TaskFile(trees_uri, str(node["number"][0])).create() as file:
                feather.write_feather(tree_table, file)
        return _find_neighbors([(tree_table, _load_tree(tree_table, depth))], threshold)

    def join_tile(tile: pa.Table) -> pa.Table:
        id_pairs = list(zip(tile["a"].to_pylist(), tile["b"].to_pylist(), strict=True))
        trees = {}
        for node_id in set(chain(*id_pairs)):
            with TaskFile(trees_uri, str(node_id)).open() as file:
                tree_table = feather.read_table(file, use_threads=False)
            trees[node_id] = tree_table, _load_tree(tree_table, depth)
        return pa.concat_tables(
            _find_neighbors([trees[a], trees[b]], threshold) for a, b in id_pairs
        )

    cross_pairs = pairs.filter("a != b")
    paired_nodes = cross_pairs.selectExpr("explode(array(a, b)) AS node").distinct()
    node_ids = stage(
        with_group_position(paired_nodes, [], ["node"]).selectExpr(
            "node", "position AS number"
        )
    )
    # Both steps are expensive for their input size, so their partitions must not be coalesced.
    nodes = members.repartition(get_shuffle_partitions(members), "node").join(
        node_ids, "node", "left"
    )
    intra_node_neighbors = stage(
        nodes.groupBy("node").applyInArrow(build_and_self_join, _NEIGHBORS_SCHEMA)
    )

    for side in "ab":
        with_node_id = cross_pairs.join(node_ids.withColumnRenamed("node", side), side)
        cross_pairs = with_node_id.drop(side).withColumnRenamed("number", side)
    tiled_pairs = cross_pairs.withColumn(
        "tile", F.expr(f"array(a div {_TILE_NODES}, b div {_TILE_NODES})")
    )
    tiles = tiled_pairs.repartition(
        get_shuffle_partitions(tiled_pairs), "tile"
    ).groupBy("tile")
    cross_node_neighbors = stage(tiles.applyInArrow(join_tile, _NEIGHBORS_SCHEMA))
    folder.remove()
    return intra_node_neighbors.union(cross_node_neighbors)


def _load_tree(tree_table: pa.Table, depth: int) -> CoverTree:
    copies, levels = (tree_table[name].to_numpy() for name in ("copies", "level"))
    return CoverTree(_to_matrix(tree_table), copies, levels, depth)


def _find_neighbors(
    join_sides: list[tuple[pa.Table, CoverTree]], threshold: float
) -> pa.Table:
    neighbor_counts, roots = join_trees(join_sides[0][1], join_sides[-1][1], threshold)
    point_ids = np.concatenate(
        [tree_table["point"].to_numpy() for tree_table, _ in join_sides]
    )
    return pa.table(
        {"point": point_ids, "near": neighbor_counts, "linked_to": point_ids[roots]}
    ).filter(neighbor_counts > 0)


def _to_matrix(points: pa.Table) -> np.ndarray:
    return (
        points["vector"].combine_chunks().flatten().to_numpy().reshape(len(points), -1)
    )


def _norm_sql(vector: str) -> str:
    return f"sqrt(aggregate({vector}, 0D, (total, x) -> total + x * x))"


def _normalize_sql(vector: str) -> str:
    norms_sql = f"array_repeat({_norm_sql(vector)}, size({vector}))"
    return f"zip_with({vector}, {norms_sql}, (x, length) -> x / length)"


def _distance_sql(a: str, b: str) -> str:
    return _norm_sql(f"zip_with({a}, {b}, (p, q) -> p - q)")
