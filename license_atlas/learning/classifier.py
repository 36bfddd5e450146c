"""Logistic regression over sets of text features, shared by all ML jobs."""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from license_atlas.errors import NoInputError
from license_atlas.operators.groups import aggregate
from license_atlas.sources.commits import VersionedOutput

# Feature hashing dimension (weights per label). Rare features are not dropped.
NUM_FEATURES = 2**16

_EXAMPLES_PER_TASK = 100_000

BINARY_LABELS = ["false", "true"]


def features(feature_exprs: dict[str, str]) -> Column:
    """Build an array of `name=value` tokens, one for each named SQL expression."""
    tokens = [
        f"concat('{name}=', coalesce(string({expr}), '?'))"
        for name, expr in feature_exprs.items()
    ]
    return F.expr(f"array({', '.join(tokens)})")


@dataclass(frozen=True)
class Classifier:
    """Predicts a label from the array of text features in a row's `tokens`."""

    model: PipelineModel

    @classmethod
    def train(
        cls,
        examples: DataFrame,
        labels: list[str],
        l2_penalty: float = 1.0,
        steps: int = 40,
        width: int = NUM_FEATURES,
    ) -> "Classifier":
        """Fit on `tokens` and `label`. `l2_penalty` is relative to the summed log loss."""
        classes = labels if len(labels) > 1 else labels * 2
        class_index = (
            F.array_position(F.lit(classes), F.col("label").cast("string")) - 1
        )
        # Add one dummy example per class so the fit is well defined with little or no training data.
        dummy_examples = examples.sparkSession.range(len(classes), numPartitions=1)
        padded = examples.select("tokens", class_index.alias("class_no")).union(
            dummy_examples.selectExpr("array('')", "id")
        )
        num_examples = padded.count()
        vectorizer = HashingTF(
            numFeatures=width, binary=True, inputCol="tokens", outputCol="features"
        )
        # Duplicates are common and every iteration scans all examples, so collapse them into weighted
        # rows. Sorting makes each iteration's sums deterministic.
        group_cols = ["features", "class_no"]
        weighted_examples = (
            aggregate(
                vectorizer.transform(padded), group_cols, "double(count(*)) AS weight"
            )
            .repartition(math.ceil(num_examples / _EXAMPLES_PER_TASK), *group_cols)
            .sortWithinPartitions(*group_cols)
        )
        estimator = LogisticRegression(
            labelCol="class_no",
            weightCol="weight",
            regParam=l2_penalty / num_examples,
            standardization=False,
            maxIter=steps,
        )
        model = estimator.fit(weighted_examples)
        # Clear the training summary: it would pull the session into every task that applies the
        # model, and a session that has used an `Observation` cannot be serialized.
        model._java_obj.setSummary(examples.sparkSession._jvm.scala.Option.empty())
        label_decoder = IndexToString(
            inputCol="prediction", outputCol="predicted", labels=classes
        )
        return cls(PipelineModel([vectorizer, model, label_decoder]))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Classifier":
        commits = VersionedOutput(spark, path).commits()
        if not commits:
            raise NoInputError(f"there is no model at {path}")
        return cls(PipelineModel.load(commits[-1].path))

    def save(self, spark: SparkSession, path: str) -> None:
        VersionedOutput(spark, path).commit(self.model.save, full=True)

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Replace `tokens` with the predicted label."""
        return self._replace_tokens(df, F.col("predicted").alias(output_col))

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Replace `tokens` with the positive-class probability, for a `BINARY_LABELS` model."""
        return self._replace_tokens(
            df, vector_to_array(F.col("probability"))[1].alias(output_col)
        )

    def _replace_tokens(self, df: DataFrame, result: Column) -> DataFrame:
        return self.model.transform(df).select(*df.drop("tokens").columns, result)


def evaluate_binary_classifier(
    scored: DataFrame, score_col: str
) -> dict[str, float | None]:
    """Compute the row count, accuracy and ROC AUC of `score_col` against a boolean `label`."""
    # Truncating scores to four decimals limits the collected histogram to 10,001 rows.
    binned = scored.selectExpr(f"floor({score_col} * 1e4) / 1e4 AS level", "label")
    histogram = aggregate(
        binned, ["level"], "count_if(label)", "count_if(NOT label)"
    ).collect()
    scores, positives, negatives = (
        np.array(sorted(histogram), dtype=float).reshape(-1, 3).T
    )
    num_rows = positives.sum() + negatives.sum()
    num_pairs = positives.sum() * negatives.sum()
    return {
        "rows": int(num_rows),
        "accuracy": (
            float(np.where(scores >= 0.5, positives, negatives).sum() / num_rows)
            if num_rows
            else None
        ),
        "area_under_roc": (
            float(positives @ (negatives.cumsum() - negatives / 2) / num_pairs)
            if num_pairs
            else None
        ),
    }
