"""Connected components over DataFrame edge lists.

The graph is reduced by randomized contraction (Bögeholz, Brand and Todor, "In-database connected
component analysis", 2020): each node merges into the lowest-hash node among itself and its
neighbors. An iteration removes at least a quarter of the nodes on average, whether the graph is a
long chain or one large star, and needs only aggregations and lookup joins.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from license_atlas.operators.groups import aggregate
from license_atlas.operators.joins import lookup_join, lookup_join_all
from license_atlas.sources.scratch import release, stage

# Once the edge count is at or below this limit (4 MB), a single task labels the remaining graph.
MAX_LOCAL_LINKS = 250_000


def connected_components(
    edges: DataFrame, max_local_edges: int = MAX_LOCAL_LINKS
) -> DataFrame:
    """Label each `node` of the edges `(a, b)` with its `component`, identified by a member's ID."""
    edges = _stage_distinct(edges)
    mappings = []
    while edges.count() > max_local_edges:
        mapping = stage(_merge_into_neighbors(edges, seed=len(mappings)))
        lookups = [
            (mapping.selectExpr(f"node AS {c}", f"component AS new_{c}"), [c])
            for c in "ab"
        ]
        remapped = lookup_join_all(edges, lookups, spread_by="a, b")
        previous = edges
        edges = _stage_distinct(remapped.selectExpr("new_a AS a", "new_b AS b"))
        release(previous)
        mappings.append(mapping)

    labels = stage(
        edges.coalesce(1).mapInArrow(
            _label_components_locally, "node long, component long"
        )
    )
    release(edges)
    for mapping in reversed(mappings):
        previous = labels
        labels = stage(_relabel(mapping, "node", labels))
        release(previous, mapping)
    return labels


def with_component_totals(
    df: DataFrame, id_column: str, edges: DataFrame, *agg_exprs: str
) -> DataFrame:
    """Add `component` and per-component aggregates. Rows without edges form singletons."""
    singletons = df.withColumn("component", F.col(id_column))
    labels = connected_components(edges)
    labeled = stage(_relabel(singletons, id_column, labels))
    release(labels)
    totals = aggregate(labeled, ["component"], *agg_exprs)
    return lookup_join(labeled, totals, ["component"], spread_by=id_column)


def links_by_shared_key(df: DataFrame, id_column: str, keys: list[str]) -> DataFrame:
    """Link rows that share `keys` to their group's minimum ID, avoiding all-pairs edges."""
    hubs = aggregate(df, keys, f"min({id_column}) AS b", "count(*) AS members")
    matched = lookup_join(
        df, hubs.filter("members > 1"), keys, spread_by=id_column, how="inner"
    )
    return matched.selectExpr(f"{id_column} AS a", "b")


def union_components(
    root: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Run union-find on index pairs within one task. A component's `root` is its lowest index."""
    while (root[left] != root[right]).any():
        endpoint_roots = root[left], root[right]
        np.minimum.at(root, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (root != root[root]).any():
            root = root[root]
    return root


def _stage_distinct(edges: DataFrame) -> DataFrame:
    canonical = edges.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return stage(canonical.distinct())


def _merge_into_neighbors(edges: DataFrame, seed: int) -> DataFrame:
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node",
        f"if(xxhash64({seed}, a) < xxhash64({seed}, b), a, b) AS choice",
    )
    return aggregate(
        candidates, ["node"], f"min_by(choice, xxhash64({seed}, choice)) AS component"
    )


def _relabel(df: DataFrame, id_column: str, labels: DataFrame) -> DataFrame:
    """Remap each row's `component` through `labels`, leaving unmatched values unchanged."""
    mapping = labels.selectExpr("node AS component", "component AS wider")
    joined = lookup_join(df, mapping, ["component"], spread_by=id_column)
    return joined.withColumn("component", F.coalesce("wider", "component")).select(
        *df.columns
    )


def _label_components_locally(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    endpoints = [np.stack([batch["a"], batch["b"]]) for batch in batches]
    if not endpoints:
        return
    nodes, indices = np.unique(np.hstack(endpoints), return_inverse=True)
    root = union_components(np.arange(len(nodes)), *indices.reshape(2, -1))
    yield pa.record_batch({"node": nodes, "component": nodes[root]})
