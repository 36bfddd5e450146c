"""A quality classifier: kernel ridge regression on text statistics, calibrated to probabilities.

Random Fourier features (Rahimi and Recht, "Random features for large-scale kernel machines", 2007)
reduce Gaussian kernel regression to a fixed-size linear problem. Its normal equations are sums over
the examples, so they can be aggregated across tasks and training scales to any number of labels.
The sums are computed per fold, which allows cross-validation without extra passes and provides
out-of-fold scores for isotonic calibration.

    measured = stage(document_statistics(docs))
    scores = predict_quality(measured, train_quality_model(measured, labels))
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from license_atlas.llm.batches import Batches
from license_atlas.llm.text_statistics import STATISTICS
from license_atlas.operators.groups import aggregate
from license_atlas.operators.joins import lookup_join
from license_atlas.sources.scratch import scratch_scope, stage

NUM_FOLDS = 5
NEUTRAL_SCORE = 0.5

_EXAMPLES_PER_TASK = 2**17
_ROWS_PER_BATCH = 2048

# Floor the scale to avoid amplifying near-constant statistics, and clip z-scores so that no single
# statistic dominates the distances.
_MIN_SCALE = 0.02
_MAX_DEVIATIONS = 5

# The intercept is effectively unregularized. This only keeps the system solvable with no examples.
_INTERCEPT_PENALTY = 1e-9

# Bin width of the calibration histogram, which covers ridge scores in [-1, 2].
_SCORE_STEP = 2**-10


@dataclass(frozen=True)
class FourierFeatures:
    """Maps statistics to vectors whose dot products approximate a Gaussian kernel."""

    center: np.ndarray
    spread: np.ndarray
    frequencies: np.ndarray

    def __len__(self) -> int:
        return 2 * self.frequencies.shape[1] + 1

    def standardized(self, statistics: np.ndarray) -> np.ndarray:
        return np.clip(
            (statistics - self.center) / self.spread, -_MAX_DEVIATIONS, _MAX_DEVIATIONS
        )

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        """Return cosine and sine features for each frequency, followed by an intercept column."""
        angles = self.standardized(statistics) @ self.frequencies
        features = np.hstack([np.cos(angles), np.sin(angles)]) / math.sqrt(
            angles.shape[1]
        )
        return np.column_stack([features, np.ones(len(features))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge `weights` and an isotonic calibration curve defined by `knots` and `levels`."""

    features: FourierFeatures
    penalty: float
    weights: np.ndarray
    knots: np.ndarray
    levels: np.ndarray


@scratch_scope()
def train_quality_model(
    measured: DataFrame,
    labels: DataFrame,
    frequencies: int = 256,
    bandwidth: float = 1.5,
    penalties: Sequence[float] = (10, 1, 0.1, 0.01),
    seed: int = 0,
) -> QualityModel:
    """Train on the `document_statistics` rows whose `doc_id` has a `quality` label of 0 or 1.

    Statistics are standardized over all rows, labeled or not. The kernel width is `bandwidth`
    standard deviations per statistic. The first value in `penalties` with the lowest
    cross-validated squared error is selected.

    Null and other labels are ignored. Multiple labels for one id are averaged. Duplicate texts are
    merged into one example with their mean label, so duplicates are not overweighted. If only one
    class is labeled, the model always predicts that class; with no labels, `NEUTRAL_SCORE`.
    `measured` is scanned multiple times.
    """
    num_dimensions = len(STATISTICS)
    kernel_width = bandwidth * math.sqrt(num_dimensions)
    projection = np.random.default_rng(seed).normal(
        0, 1 / kernel_width, (num_dimensions, frequencies)
    )
    features = FourierFeatures(*_fit_scaler(measured), projection)

    examples = stage(_build_examples(measured, labels))
    fold_grams = _normal_equations(examples, features)
    total_gram = fold_grams.sum(axis=0)
    cv_weights = {
        p: np.stack([_solve_ridge(total_gram - gram, p) for gram in fold_grams])
        for p in penalties
    }
    penalty = min(
        penalties, key=lambda p: sum(map(_squared_error, fold_grams, cv_weights[p]))
    )

    calibration = fit_isotonic_regression(
        *_score_histogram(examples, features, cv_weights[penalty])
    )
    return QualityModel(
        features, penalty, _solve_ridge(total_gram, penalty), *calibration
    )


def predict_quality(measured: DataFrame, model: QualityModel) -> DataFrame:
    """Return `doc_id`, `ridge_score` and calibrated `score` for each `document_statistics` row.

    The score is the estimated probability of quality 1 and depends only on the text, so identical
    texts score the same. Null and empty texts are scored on their all-zero statistics. Scores for
    out-of-distribution texts tend toward the score of the average example.
    """

    def score_batches(batches: Batches) -> Batches:
        for rows, feature_matrix in _featurize_batches(batches, model.features):
            ridge_score = NEUTRAL_SCORE + feature_matrix @ model.weights
            score = np.interp(ridge_score, model.knots, model.levels)
            yield pa.record_batch(
                {"doc_id": rows["doc_id"], "ridge_score": ridge_score, "score": score}
            )

    schema = "doc_id long, ridge_score double, score double"
    return measured.select("doc_id", "statistics").mapInArrow(score_batches, schema)


def fit_isotonic_regression(
    scores: np.ndarray, positives: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a non-decreasing curve to the positive rate at each of the sorted `scores`.

    Uses the pool adjacent violators algorithm (PAVA).
    """
    if not len(scores):
        return np.zeros(1), np.full(1, NEUTRAL_SCORE)
    pools: list[np.ndarray] = []
    for pool in np.column_stack([positives, counts, np.ones(len(scores))]):
        while pools and pools[-1][0] * pool[1] >= pool[0] * pools[-1][1]:
            pool = pool + pools.pop()
        pools.append(pool)
    pooled_positives, pooled_counts, pool_sizes = np.transpose(pools)
    return scores, np.repeat(
        pooled_positives / pooled_counts, pool_sizes.astype(int)
    ).clip(0, 1)


def _fit_scaler(measured: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    columns = [F.col("statistics")[i] for i in range(len(STATISTICS))]
    moments = [
        [F.zeroifnull(agg_fn(column)) for column in columns]
        for agg_fn in (F.avg, F.stddev_pop)
    ]
    means, stddevs = measured.agg(*map(F.array, moments)).first()
    return np.array(means), np.maximum(stddevs, _MIN_SCALE)


def _build_examples(measured: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each distinct labeled `statistics` vector with its mean `label` and its `fold`."""
    typed_labels = labels.selectExpr(
        "bigint(doc_id) AS doc_id", "double(quality) AS quality"
    )
    labels_by_id = stage(
        aggregate(
            typed_labels.filter("quality IN (0, 1)"),
            ["doc_id"],
            "avg(quality) AS label",
        )
    )
    doc_stats = measured.selectExpr("doc_id", "statistics")
    labeled = lookup_join(
        doc_stats.distinct(),
        labels_by_id,
        ["doc_id"],
        spread_by="statistics",
        how="inner",
    )
    deduplicated = aggregate(labeled, ["statistics"], "avg(label) AS label")
    return deduplicated.withColumn(
        "fold", F.expr(f"pmod(xxhash64(statistics), {NUM_FOLDS})")
    )


def _featurize_batches(
    batches: Batches, features: FourierFeatures
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batches of at most `_ROWS_PER_BATCH` rows, each with its feature matrix."""
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            rows = batch[start : start + _ROWS_PER_BATCH]
            yield rows, features(
                rows["statistics"].flatten().to_numpy().reshape(len(rows), -1)
            )


def _normal_equations(examples: DataFrame, features: FourierFeatures) -> np.ndarray:
    """Compute each fold's Gram matrix of the features, with the target as the last column.

    The amount of data collected to the driver does not grow with the number of examples.
    """
    size = len(features) + 1
    upper_indices = np.triu_indices(size)

    def accumulate_grams(batches: Batches) -> Batches:
        fold_grams: dict[int, np.ndarray] = {}
        for rows, feature_matrix in _featurize_batches(batches, features):
            design = np.column_stack(
                [feature_matrix, rows["label"].to_numpy() - NEUTRAL_SCORE]
            )
            folds = rows["fold"].to_numpy()
            for fold in np.unique(folds):
                fold_design = design[folds == fold]
                fold_grams[fold] = fold_grams.get(fold, 0) + fold_design.T @ fold_design
        for fold, gram in fold_grams.items():
            flat_indices = np.ravel_multi_index(
                (fold, *upper_indices), (NUM_FOLDS, size, size)
            )
            yield pa.record_batch({"cell": flat_indices, "amount": gram[upper_indices]})

    # A task's partial sums are as large as thousands of examples, so use large partitions that each
    # contain a single fold.
    shards_per_fold = examples.count() // (NUM_FOLDS * _EXAMPLES_PER_TASK) + 1
    partition_id = F.expr(
        f"int(fold * {shards_per_fold} + pmod(hash(statistics), {shards_per_fold}))"
    )
    partial_sums = examples.repartitionById(
        NUM_FOLDS * shards_per_fold, partition_id
    ).mapInArrow(accumulate_grams, "cell long, amount double")
    totals = aggregate(partial_sums, ["cell"], "sum(amount) AS amount").toArrow()
    upper_triangles = np.zeros((NUM_FOLDS, size, size))
    upper_triangles.put(totals["cell"].to_numpy(), totals["amount"].to_numpy())
    return upper_triangles + np.triu(upper_triangles, 1).transpose(0, 2, 1)


def _solve_ridge(equations: np.ndarray, penalty: float) -> np.ndarray:
    penalties = np.append(np.full(len(equations) - 2, penalty), _INTERCEPT_PENALTY)
    return np.linalg.solve(equations[:-1, :-1] + np.diag(penalties), equations[:-1, -1])


def _squared_error(equations: np.ndarray, weights: np.ndarray) -> float:
    augmented_weights = np.append(weights, -1)
    return augmented_weights @ equations @ augmented_weights


def _score_histogram(
    examples: DataFrame, features: FourierFeatures, cv_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sorted bins of out-of-fold ridge scores, with their positive and total counts."""

    def score_batches(batches: Batches) -> Batches:
        for rows, feature_matrix in _featurize_batches(batches, features):
            ridge_score = NEUTRAL_SCORE + np.vecdot(
                feature_matrix, cv_weights[rows["fold"].to_numpy()]
            )
            bins = np.rint(ridge_score.clip(-1, 2) / _SCORE_STEP).astype(np.int64)
            yield pa.record_batch({"step": bins, "label": rows["label"]})

    scored = examples.mapInArrow(score_batches, "step long, label double")
    histogram = aggregate(
        scored, ["step"], "sum(label) AS positives", "count(*) AS examples"
    )
    bins, positives, counts = (
        c.to_numpy() for c in histogram.toArrow().sort_by("step").columns
    )
    return bins * _SCORE_STEP, positives, counts
