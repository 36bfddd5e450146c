"""Tests for the toxicity classifier's held-out accuracy and the label model's voter estimates.

The abusive texts and words here are synthetic test data.
"""

import math
import random
import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from license_atlas.llm import queries
from license_atlas.llm.label_model import fit_label_model
from license_atlas.llm.terms import (
    Terms,
    cluster_near_duplicates,
    extract_term_features,
)
from license_atlas.llm.toxicity import (
    score_toxicity,
    train_toxicity,
    remove_toxic_documents,
)
from license_atlas.llm.voters import LEXICONS, PATTERNS, VoterEnsemble, parse_lexicons
from tests.llm.corpora import (
    documents,
    drop_null_ids,
    edge_case_rows,
    random_text,
    sample_rows,
)
from tests.support import data_dir, make_df, collect_sorted_rows


def make_labels_df(spark, rows):
    return make_df(spark, "doc_id long, toxic int", rows)


def get_flagged_ids(docs_df, model):
    return {
        doc_id
        for doc_id, score in collect_sorted_rows(score_toxicity(docs_df, model))
        if score >= 0.5
    }


def test_held_out_precision_and_recall_on_sample_corpus(spark):
    input_dir = data_dir("sf0.1")
    scores = queries.toxicity_scores(spark, input_dir).toPandas()
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= 0.5)).all()
    )
    test_set = scores[scores.held_out].merge(
        pd.read_parquet(f"{input_dir}/labels.parquet")
    )
    assert test_set[test_set.predicted == 1].toxic.mean() >= 0.97
    # About 5% of toxic labels are on junk text with no abusive words left, which limits recall.
    assert test_set[test_set.toxic == 1].predicted.mean() >= 0.93


def test_learns_unknown_insults_without_overfitting_to_near_duplicates(spark):
    rng = random.Random(0)
    insults = ["grobnik", "snarfle", "vexmuck", "drizzlot", "quabble"]

    def add_insults(text):
        return " ".join([text, *rng.sample(insults, 2)])

    def perturb(text):
        return " ".join(
            w if rng.random() < 0.9 else random_text(rng.random(), 1)
            for w in text.split()
        )

    spam = random_text("spam", 100)
    rows = [(n, random_text(n, 100)) for n in range(1800)]
    rows += [(n, add_insults(random_text(n, 100))) for n in range(1800, 2000)]
    rows += [(n, f"{perturb(spam)} grobnik snarfle") for n in range(2000, 3000)]
    docs_df = documents(spark, rows)
    labels_df = make_labels_df(spark, [(n, int(n >= 1800)) for n in range(0, 3000, 3)])
    assert get_flagged_ids(
        docs_df, train_toxicity(docs_df, labels_df, max_examples=2000)
    ) == set(range(1800, 3000))


TOXIC_TEXTS = [
    "I will kill you.",
    "Go to hell.",
    "Shut up, nobody likes you",
    "f**k",
    "What?!? NO!!!",
]


def test_flags_abuse_matched_only_by_patterns(spark):
    def make_toxic_text(seed):
        return " ".join(
            [random_text(seed, 40), *random.Random(seed).sample(TOXIC_TEXTS, 3)]
        )

    rows = [
        (n, make_toxic_text(n) if n < 60 else random_text(n, 50)) for n in range(1000)
    ]
    benign_text = "Nobody will kill time with you. Go up to k, what? No, f. I shut hell. He likes it."
    rows += [(n, f"{random_text(n, 30)} {benign_text}") for n in range(1000, 1300)]
    docs_df = documents(spark, rows)
    assert get_flagged_ids(
        docs_df, train_toxicity(docs_df, make_labels_df(spark, []))
    ) == set(range(60))


def test_votes_posteriors_and_scores_match_reference(spark):
    rows = sample_rows("documents", "doc_id", "text") + [
        (-1, " ".join(TOXIC_TEXTS)),
        (-2, ""),
    ]
    docs_df = documents(spark, rows)
    model = train_toxicity(
        docs_df, make_labels_df(spark, sample_rows("labels", "doc_id", "toxic"))
    )
    terms = model.classifier.terms.to_pylist()
    label_model = model.label_model
    lexicons = {"some": terms[::2], "all": terms, **parse_lexicons(LEXICONS)}

    def score_text(text):
        words = [f"{word} " for word in re.findall(r"[^\W_]+", text.lower())]
        word_forms = [
            {word, *(word[:n] for n in range(4, min(len(word), 8)))} for word in words
        ]
        hits = [
            sum(not forms.isdisjoint(lexicon) for forms in word_forms)
            for lexicon in lexicons.values()
        ]
        hits += [
            len(re.findall(pattern, text, re.ASCII)) for pattern in PATTERNS.values()
        ]
        votes = [min(hit_count, 2) for hit_count in hits]

        tables = list(zip(label_model.tables, label_model.parents, votes, strict=True))
        joint = [
            prior
            * math.prod(table[y, votes[parent], vote] for table, parent, vote in tables)
            for y, prior in enumerate(label_model.classes)
        ]
        counts = [sum(term in forms for forms in word_forms) for term in terms]
        raw_features = [*counts, *votes[len(lexicons) :], sum(counts)]
        features = [*map(math.log1p, raw_features), math.log1p(len(words)) / 10, 1]
        logit = math.sumprod(features, model.classifier.weights)
        return votes, joint[1] / sum(joint), 1 / (1 + math.exp(-logit))

    votes, posteriors, scores = zip(
        *(score_text(text) for _, text in sorted(rows)), strict=True
    )
    actual_votes = VoterEnsemble(lexicons, PATTERNS).vote(
        pa.array(text for _, text in sorted(rows))
    )
    assert actual_votes.tolist() == list(votes)
    assert label_model.posterior(actual_votes) == pytest.approx(posteriors)
    assert [
        score for _, score in collect_sorted_rows(score_toxicity(docs_df, model))
    ] == pytest.approx(scores)
    assert scores[0] < 0.5 < scores[1]


def test_data_collected_to_driver_does_not_grow_with_text_size(spark, monkeypatch):
    collected = []
    to_arrow = type(spark.range(0)).toArrow
    monkeypatch.setattr(
        type(spark.range(0)),
        "toArrow",
        lambda df: collected.append(to_arrow(df)) or collected[-1],
    )
    rows = [(f"{random_text(0, 5000)} grobnik", 1.0)] * 100 + [
        (random_text(n, 9), 0.0) for n in range(900)
    ]
    sample_df = make_df(spark, "text string, label double", rows)
    examples = extract_term_features(
        sample_df, pa.array(["grobnik "], pa.large_string())
    )
    assert len(examples.count) == 100
    assert sum(table.nbytes for table in collected) < 500_000


def test_texts_sharing_only_a_footer_are_not_near_duplicates():
    footer = random_text("footer", 15)
    texts = [f"{random_text(n, 100)} {footer}" for n in range(300)] + [
        "",
        "so",
        "so long",
        "so far",
    ]
    cluster_ids = cluster_near_duplicates(
        Terms(pa.array(texts + texts[::-1])).signatures()
    ).tolist()
    assert len(set(cluster_ids)) == len(texts) and cluster_ids == cluster_ids[::-1]


def test_near_duplicates_are_downweighted_not_dropped(spark):
    text = random_text(0, 2000)
    rows = [(text, 1.0)] * 3 + [
        (f"{text} grobnik", 1.0),
        (text, 0.0),
        (random_text(1, 50), 1.0),
    ]
    sample_df = make_df(spark, "text string, label double", rows)
    examples = extract_term_features(
        sample_df, pa.array(["grobnik "], pa.large_string())
    )
    assert len(examples.label) == len(rows)
    assert sorted(examples.weight) == [0.25] * 4 + [1, 1]
    assert examples.support()[0][examples.terms.to_pylist().index("grobnik ")] == 0.25


def test_edge_case_rows_with_null_unmatched_and_duplicate_labels(spark):
    rows = edge_case_rows() + [
        (20, "You are a STUPID, worthless idiot!!!"),
        (21, "Take out the trash."),
    ]
    docs_df = documents(spark, rows)
    model = train_toxicity(
        docs_df, make_labels_df(spark, [(1, None), (None, 1), (99, 1), (4, 0), (4, 0)])
    )
    assert len(collect_sorted_rows(score_toxicity(docs_df, model))) == len(
        drop_null_ids(rows)
    )
    assert get_flagged_ids(docs_df, model) == {20}
    assert collect_sorted_rows(
        remove_toxic_documents(docs_df, model)
    ) == collect_sorted_rows(docs_df.where("doc_id != 20"))


def test_label_model_recovers_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    y_true = rng.random(200_000) < 0.2
    positive_rates = np.where(
        y_true[:, None], [0.9, 0.7, 0.6, 0.5, 0.1], [0.02, 0.05, 0.1, 0.2, 0.1]
    )
    votes = rng.random(positive_rates.shape) < positive_rates
    correlated_votes = votes[:, 3] ^ (rng.random(len(y_true)) < 0.01)
    votes = np.column_stack([votes, correlated_votes]).astype(np.uint8)

    unique_votes, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(unique_votes, counts, np.zeros((len(counts), 2)))
    assert model.classes[1] == pytest.approx(0.2, abs=0.02)
    assert model.accuracies == pytest.approx(
        (votes == y_true[:, None]).mean(axis=0), abs=0.02
    )
    assert model.correlations[3, 5] > 0.9 and abs(model.correlations[0, 1]) < 0.1
    assert model.posterior(np.array([[0, 0, 0, 1, 0, 1]]))[0] < 0.1


def test_empty_input(spark):
    docs_df = documents(spark, [])
    assert score_toxicity(
        docs_df, train_toxicity(docs_df, make_labels_df(spark, []))
    ).isEmpty()
