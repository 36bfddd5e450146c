"""Tests for the ML jobs and their accuracy on held-out rows. Inline addresses are synthetic."""

import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from license_atlas.learning import examples
from license_atlas.learning.classifier import BINARY_LABELS, Classifier
from license_atlas.learning.tagger import AddressTagger
from license_atlas.plans.training import train_scorer
from license_atlas.queries import gold
from license_atlas.sources.inputs import Inputs
from tests.support import data_dir, collect_sorted_rows, table


def read(name, scale="sf0.1"):
    return pd.read_parquet(f"{data_dir(scale)}/{name}.parquet")


def area_under_roc(labels, scores):
    labels = labels.astype(bool)
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def test_classifier_learns_rare_predictive_token_in_large_dataset(spark):
    noise_df = spark.range(90_000).selectExpr(
        "array(hex(id % 7)) AS tokens", "id % 2 = 0 AS label"
    )
    rare_df = spark.range(10).selectExpr("array('TRAILER') AS tokens", "true AS label")
    classifier = Classifier.train(noise_df.union(rare_df), BINARY_LABELS)
    assert classifier.score(rare_df, "score").first().score > 0.75


def test_tagger_supports_many_distinct_tags(spark):
    words = [letter * length for letter in "ABCDEFGHIJKLM" for length in range(3, 8)]
    labels = table(
        spark, "address_labels", *[{"address": w, "tags": [w]} for w in words * 5]
    )
    tagged = AddressTagger.train(labels, width=2**10).tag(labels)
    assert tagged.where("word = predicted_tag").select("word").distinct().count() == 65


def test_held_out_labels_affect_metrics_but_not_scores(spark, out):
    dataset = examples.build_premises_examples(
        Inputs(spark, data_dir("sf0.01"))["address_labels"]
    )
    _, baseline = train_scorer(dataset, "score", out)
    flipped_dataset = dataset.withColumn("label", F.col("label") != F.col("held_out"))
    _, flipped_result = train_scorer(flipped_dataset, "score", out)
    reloaded_scores = Classifier.load(spark, out).score(dataset, "score")
    for scored in (flipped_result.rows, reloaded_scores):
        assert collect_sorted_rows(scored, "label_id", "score") == collect_sorted_rows(
            baseline.rows, "label_id", "score"
        )

    test_set = baseline.rows.where("held_out AND label IS NOT NULL").toPandas()
    auc = area_under_roc(test_set.label, test_set.score)
    assert baseline.report["area_under_roc"] == pytest.approx(auc)
    assert flipped_result.report["area_under_roc"] == pytest.approx(1 - auc)


def test_model_scores_in_session_with_observed_metrics(spark):
    ids = spark.newSession().range(20)
    ids.observe(Observation(), F.count("*")).collect()
    examples = ids.selectExpr("array(string(id % 2)) AS tokens", "id % 2 = 0 AS label")
    scored = Classifier.train(examples, BINARY_LABELS, steps=5).score(examples, "score")
    assert all(label == (score > 0.5) for label, score in scored.collect())
