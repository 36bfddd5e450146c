"""Skew-aware operators match their standard equivalents and distribute hot keys across tasks."""

import random
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from license_atlas.operators.components import connected_components
from license_atlas.operators.groups import top_per_key
from license_atlas.operators.joins import _find_hot_keys, frequent_items, lookup_join
from license_atlas.operators.ordering import exact_medians, with_group_position
from tests.support import (
    assert_same_rows,
    make_df,
    get_plan_metrics,
    collect_sorted_rows,
    settings,
)

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the keys are 0 and a third are null."""
    key = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id % 1000 END AS key"
    return spark.range(30_000).selectExpr(
        "id", key, "double(pmod(hash(id), 50)) AS value"
    )


def largest_task_share(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, skewed, how):
    lookup_df = spark.range(0, 1000, 2).selectExpr("id AS key", "string(id) AS name")
    joined_df = lookup_join(skewed, lookup_df, ["key"], "id", how)
    assert_same_rows(joined_df, skewed.join(lookup_df, "key", how))
    assert (
        largest_task_share(joined_df)
        < 0.2
        < largest_task_share(skewed.join(lookup_df, "key", how))
    )


def test_lookup_is_broadcast_only_below_size_threshold(spark, skewed):
    def get_plan(num_keys):
        joined_df = lookup_join(
            skewed, spark.range(num_keys).toDF("key"), ["key"], "id"
        )
        return joined_df._jdf.queryExecution().executedPlan().toString()

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        assert "Broadcast" in get_plan(100) and "Broadcast" not in get_plan(100_000)


def test_sketch_finds_frequent_values_in_long_tailed_data(spark):
    value = (
        "CASE WHEN id % 80 = 0 THEN -1 WHEN id % 200 = 1 THEN -2 ELSE id END AS value"
    )
    sketch_df = frequent_items(spark.range(1_000_000).selectExpr("id", value), 0.01)
    assert collect_sorted_rows(sketch_df) == [
        (1, -1, pytest.approx(12_500, abs=2_000), 1_000_000)
    ]


def test_sketch_does_not_coalesce_input_partitions(spark):
    sketch_df = frequent_items(spark.range(0, 1000, 1, 100), 0.01)
    assert "Coalesce" not in sketch_df._jdf.queryExecution().executedPlan().toString()
    assert frequent_items(spark.range(0), 0.01).isEmpty()


def test_salt_count_is_proportional_to_hot_key_frequency(spark):
    key = "CASE WHEN id < 3000 THEN 1 WHEN id < 33000 THEN 2 END AS key"
    (salt_counts,) = _find_hot_keys(spark.range(100_000).selectExpr(key), [["key"]])
    assert sorted(salt_counts.values()) == [2, 20, 43]


def test_group_position_matches_window_functions(skewed):
    df = skewed.dropna()
    group_window = Window.partitionBy("key")
    ordered_window = group_window.orderBy("value", "id")
    position_and_size = [
        F.row_number().over(ordered_window) - 1,
        F.count("*").over(group_window),
    ]
    expected_df = df.select(
        "*",
        *position_and_size,
        F.sum("id").over(ordered_window),
        F.lag("id").over(ordered_window),
    )
    ordered_df = with_group_position(
        df, ["key"], ["value", "id"], carry=["id"], running=["id"]
    )
    assert_same_rows(
        ordered_df.withColumn("previous", F.col("previous.id")), expected_df
    )
    assert largest_task_share(ordered_df.filter("key = 0 AND position >= 0")) < 0.75


def test_medians_are_exact(skewed):
    groups = {}
    for _, key, value in skewed.dropna().collect():
        groups.setdefault(key, []).append(value)
    expected = sorted((key, statistics.median(v), len(v)) for key, v in groups.items())
    assert (
        collect_sorted_rows(exact_medians(skewed.dropna(), ["key"], ["value"]))
        == expected
    )


def test_top_per_key_matches_row_number_window(skewed):
    rank = F.row_number().over(Window.partitionBy("key").orderBy("value", "id"))
    expected_df = skewed.withColumn("rank", rank).filter("rank <= 3")
    assert_same_rows(top_per_key(skewed, ["key"], ["value", "id"], 3), expected_df)


@pytest.mark.parametrize("finishing_links", [0, 300, 10_000])
def test_connected_components_of_chain_star_and_random_graphs(spark, finishing_links):
    rng = random.Random(3)
    chain_edges = [(n, n + 1) for n in range(-500, 500)]
    star_edges = [(1500, n) for n in range(1000, 2000)]
    random_edges = [
        (rng.randrange(3000, 4000), rng.randrange(3000, 4000)) for _ in range(500)
    ]
    edges = chain_edges + star_edges + random_edges + star_edges[:9]

    components = {}
    for a, b in (edge for edge in edges if edge[0] != edge[1]):
        merged = components.get(a, frozenset([a])) | components.get(b, frozenset([b]))
        components.update(dict.fromkeys(merged, merged))

    labels_df = connected_components(
        make_df(spark, "a long, b long", edges), finishing_links
    )
    actual = labels_df.groupBy("component").agg(F.collect_list("node")).collect()
    assert sorted(sorted(nodes) for _, nodes in actual) == sorted(
        map(sorted, set(components.values()))
    )
    assert all(component in nodes for component, nodes in actual)


def test_groups_within_one_partition_are_not_reshuffled(spark):
    df = spark.range(3000).selectExpr("id div 3 AS key", "id")
    ordered_df = with_group_position(df, ["key"], ["id"], carry=["id"], running=["id"])
    assert all(
        (row.position, row.group_size) == (row.id % 3, 3)
        for row in ordered_df.collect()
    )
    assert sum(get_plan_metrics(ordered_df, "Exchange", "shuffleRecordsWritten")) < 3100


def test_ordering_preserves_null_keys_null_sort_values_and_duplicates(spark):
    edge_cases = [
        (None, 1, 5),
        ("", None, 1),
        ("", 2, 2),
        ("a", 1, 3),
        ("a", 1, 3),
        ("a", 2, 4),
    ]
    df = make_df(spark, "key string, step long, amount long", edge_cases)
    ordered_df = with_group_position(df, ["key"], ["step"], running=["amount"])
    assert collect_sorted_rows(
        ordered_df, "key", "position", "group_size", "running_amount"
    ) == [
        (None, 0, 1, 5),
        ("", 0, 2, 1),
        ("", 1, 2, 3),
        ("a", 0, 3, 6),
        ("a", 1, 3, 6),
        ("a", 2, 3, 10),
    ]
    assert with_group_position(df.limit(0), ["key"], ["step"]).isEmpty()
