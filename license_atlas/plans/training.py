"""Training jobs: fit a model on the training split, save it, and report holdout metrics."""

from pyspark.sql import DataFrame

from license_atlas.actions import run_concurrently
from license_atlas.learning.classifier import (
    BINARY_LABELS,
    Classifier,
    evaluate_binary_classifier,
)
from license_atlas.learning.tagger import AddressTagger
from license_atlas.plans.results import JobResult, finish
from license_atlas.sources.scratch import stage


def train_tagger(labels: DataFrame, model_path: str) -> tuple[AddressTagger, JobResult]:
    """Train and save the tagger, and return it with the tagged tokens of all labeled addresses."""
    spark = labels.sparkSession
    tagger = AddressTagger.train(labels)
    _, metrics = run_concurrently(
        spark,
        lambda: tagger.classifier.save(spark, model_path),
        lambda: tagger.quality(labels),
    )
    tagged = tagger.tag(labels.select("label_id", "address"))
    return tagger, finish("address tagger on held-out rows", tagged, metrics)


def train_scorer(
    examples: DataFrame, score_col: str, model_path: str, penalty: float = 1.0
) -> tuple[Classifier, JobResult]:
    """Train and save a binary classifier.

    Returns the classifier and all examples with their predicted probability in `score_col`.
    """
    spark = examples.sparkSession
    examples = stage(examples)
    training = examples.filter("NOT held_out AND label IS NOT NULL")
    classifier = Classifier.train(training, BINARY_LABELS, penalty)
    scored = classifier.score(examples, score_col)
    _, metrics = run_concurrently(
        spark,
        lambda: classifier.save(spark, model_path),
        lambda: evaluate_binary_classifier(scored.filter("held_out"), score_col),
    )
    return classifier, finish(f"{score_col} on held-out rows", scored, metrics)
