"""A toxicity classifier trained with weak supervision.

1. Hand labels, if any, are used to mine corpus-specific lexicons of abusive terms as extra voters.
2. The voters label all documents, and a label model is fitted to the counts of each vote vector.
3. A logistic regression is trained on a sample of all documents, using posteriors as soft labels
   where there is no hand label. This lets it learn terms that no voter covers.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from license_atlas.llm.batches import Batches, from_bytes, slice_batches, to_bytes
from license_atlas.llm.corpus import select_texts, sanitized_text
from license_atlas.llm.label_model import LabelModel, fit_label_model
from license_atlas.llm.terms import (
    MAX_EXAMPLES,
    MAX_TERMS,
    Examples,
    Terms,
    count_pattern_matches,
    extract_term_features,
)
from license_atlas.llm.voters import (
    LEXICONS,
    PATTERNS,
    NUM_VOTE_VALUES,
    VoterEnsemble,
    parse_lexicons,
    mine_lexicons,
)
from license_atlas.operators.groups import aggregate
from license_atlas.sources.scratch import scratch_scope, stage

_PENALTY = 0.5
_SHARED_PENALTY = 0.01
_STEPS = 600
_LEARNING_RATE = 0.3


@dataclass(frozen=True)
class Classifier:
    """A logistic regression on the log counts of `terms`, followed by the log votes of `patterns`.

    The last three `weights` are for the log of the total term count (which lets rare terms borrow
    strength from the others), the log length of the text, and the intercept.
    """

    terms: pa.Array
    patterns: list[str]
    weights: np.ndarray

    def score(self, batch: pa.Array) -> np.ndarray:
        batch_terms = Terms(batch)
        pattern_matches = count_pattern_matches(batch, self.patterns)
        features = _features(
            len(self.terms),
            batch_terms.words_per_text,
            pattern_matches,
            *batch_terms.count(self.terms),
        )
        return _predict(self.weights, *features)


@dataclass(frozen=True)
class ToxicityModel:
    """The trained `classifier`, the names of the `voters`, and the `label_model` fitted to them."""

    voters: list[str]
    label_model: LabelModel
    classifier: Classifier


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    lexicons: Mapping[str, str] = LEXICONS,
    patterns: Mapping[str, str] = PATTERNS,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Train a model on `docs` and on `labels` (`doc_id`, `toxic` 0 or 1), which may be empty.

    Null labels and labels of missing documents are ignored, and conflicting ones are averaged. The
    lexicons are mined from at most `max_examples` hand-labeled documents, and the classifier is
    fitted on at most as many documents with posterior labels. The label model uses all documents.
    The classifier adds at most `max_terms` new terms to those in the lexicons.
    """
    texts = select_texts(docs)
    limits = {"max_examples": max_examples, "max_terms": max_terms}
    with scratch_scope():
        valid_labels = labels.filter("toxic IN (0, 1)").selectExpr(
            "bigint(doc_id) AS doc_id", "toxic"
        )
        hand_labels = aggregate(valid_labels, ["doc_id"], "avg(toxic) AS label")
        hand_labels = stage(hand_labels.join(texts, "doc_id", "left_semi"))
        labeled_sample = _sample(texts, hand_labels, hand_labels.count(), max_examples)
        labeled_examples = extract_term_features(
            labeled_sample, pa.array([], pa.large_string()), **limits
        )
        ensemble = VoterEnsemble(
            {**mine_lexicons(labeled_examples), **parse_lexicons(lexicons)}, patterns
        )

        doc_votes = stage(
            _compute_votes(texts, ensemble).join(hand_labels, "doc_id", "left")
        )
        label_model, posteriors = _fit_vote_posteriors(doc_votes, len(ensemble.names))
        label_expr = "avg(coalesce(label, posterior)) AS label"
        weak_labels = aggregate(
            doc_votes.join(posteriors, "votes"), ["doc_id"], label_expr
        )
        sample = _sample(texts, weak_labels, doc_votes.count(), max_examples)
        examples = extract_term_features(
            sample, ensemble.terms, ensemble.patterns, **limits
        )
    return ToxicityModel(
        ensemble.names, label_model, _fit_classifier(examples, ensemble.patterns)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's `doc_id` and a `score` from 0 to 1 that depends only on its text."""
    return select_texts(docs).select(
        "doc_id", _build_scorer(docs, model)("text").alias("score")
    )


def remove_toxic_documents(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that score below `threshold`, preserving all columns. Requires no shuffle."""
    return docs.filter("doc_id IS NOT NULL").filter(
        _build_scorer(docs, model)(sanitized_text()) < threshold
    )


def _build_scorer(
    docs: DataFrame, model: ToxicityModel
) -> Callable[[Column | str], Column]:
    classifier_bc = docs.sparkSession.sparkContext.broadcast(vars(model.classifier))

    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        batches = slice_batches([pa.record_batch({"text": text})])
        scores = [
            Classifier(**classifier_bc.value).score(batch["text"]) for batch in batches
        ]
        return pa.array(np.concatenate([np.empty(0), *scores]))

    return score


def _sample(
    texts: DataFrame, labels: DataFrame, num_ids: int, sample_size: int
) -> DataFrame:
    """Sample up to `sample_size` ids and return their `text` and `label`, without shuffling text."""
    # Prefilter to about twice the sample size so that the final top-k stays small on any corpus.
    fraction = min(2 * sample_size / max(num_ids, 1), 1)
    candidates = labels.filter(
        f"pmod(xxhash64(doc_id), 1L << 52) <= {int(fraction * 2**52)}L"
    )
    sampled_labels = stage(
        candidates.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_size)
    )
    return texts.join(F.broadcast(sampled_labels), "doc_id").select("text", "label")


def _compute_votes(texts: DataFrame, ensemble: VoterEnsemble) -> DataFrame:
    def compute_partition_votes(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            votes = ensemble.vote(batch["text"])
            packed = from_bytes(
                votes.ravel(), np.arange(len(votes) + 1) * votes.shape[1]
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "votes": packed})

    return texts.mapInArrow(compute_partition_votes, "doc_id long, votes binary")


def _fit_vote_posteriors(
    doc_votes: DataFrame, num_voters: int
) -> tuple[LabelModel, DataFrame]:
    """Fit the label model and return it with the `posterior` of each distinct `votes` vector.

    There are at most `3 ** num_voters` distinct vectors, regardless of corpus size.
    """
    vote_counts = aggregate(
        doc_votes,
        ["votes"],
        "count_if(label IS NULL) AS unlabeled",
        "coalesce(sum(1 - label), 0) AS clean",
        "coalesce(sum(label), 0) AS toxic",
    )
    vote_counts = vote_counts.toArrow().sort_by("votes")
    votes = to_bytes(vote_counts["votes"].combine_chunks())[0].reshape(-1, num_voters)
    labeled_counts = np.column_stack([vote_counts["clean"], vote_counts["toxic"]])
    model = fit_label_model(votes, vote_counts["unlabeled"].to_numpy(), labeled_counts)
    posteriors = pa.table(
        {"votes": vote_counts["votes"], "posterior": model.posterior(votes)}
    )
    return model, F.broadcast(doc_votes.sparkSession.createDataFrame(posteriors))


def _features(
    num_terms: int,
    word_counts: np.ndarray,
    pattern_matches: np.ndarray,
    text_idx: np.ndarray,
    term_ids: np.ndarray,
    term_counts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build the sparse feature matrix in COO format: rows, columns and values."""
    num_texts = len(word_counts)
    dense_features = list(np.log1p(np.minimum(pattern_matches.T, NUM_VOTE_VALUES - 1)))
    dense_features += [
        np.log1p(np.bincount(text_idx, term_counts, num_texts)),
        np.log1p(word_counts) / 10,
        np.ones(num_texts),
    ]
    rows = np.concatenate(
        [text_idx, np.tile(np.arange(num_texts), len(dense_features))]
    )
    columns = np.concatenate(
        [term_ids, np.repeat(num_terms + np.arange(len(dense_features)), num_texts)]
    )
    return rows, columns, np.concatenate([np.log1p(term_counts), *dense_features])


def _predict(
    weights: np.ndarray, rows: np.ndarray, columns: np.ndarray, values: np.ndarray
) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(np.bincount(rows, weights[columns] * values) / 2)


def _fit_classifier(examples: Examples, patterns: list[str]) -> Classifier:
    """Minimize cross-entropy against the posterior labels, using Adam with learning rate decay."""
    num_terms = len(examples.terms)
    sparse_counts = examples.example, examples.term, examples.count
    rows, columns, values = _features(
        num_terms, examples.words, examples.pattern_matches, *sparse_counts
    )
    # Regularize toward a prior that flags any text matching two terms or two distinct patterns.
    prior_weights = np.append(
        np.zeros(num_terms), [3.5] * len(patterns) + [4.0, 0.0, -4.0]
    )
    penalty = np.append(
        np.full(num_terms + len(patterns), _PENALTY), np.full(3, _SHARED_PENALTY)
    )
    weights = prior_weights.copy()
    first_moment = 0.0
    second_moment = 0.0
    for step in range(1, _STEPS + 1):
        errors = examples.weight * (
            _predict(weights, rows, columns, values) - examples.label
        )
        gradient = np.bincount(columns, errors[rows] * values, len(weights))
        gradient = gradient + penalty * (weights - prior_weights)
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        direction = first_moment / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12)
        weights -= _LEARNING_RATE * (1 - step / _STEPS) * direction
    return Classifier(examples.terms, patterns, weights)
