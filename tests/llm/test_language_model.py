"""Tests for language model normalization, exact token counts and held-out prediction."""

import math
import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from license_atlas.llm import queries, queries_sql
from license_atlas.llm.corpus import in_fold, read_table
from license_atlas.llm.language_model import (
    LanguageModelConfig,
    score_documents,
    train_language_model,
)
from license_atlas.llm.maxent import NUM_CLASSES, Maxent, TokenizedTexts, build_classes
from tests.llm.corpora import (
    documents,
    drop_null_ids,
    lower,
    edge_case_rows,
    random_text,
    words,
)
from tests.support import assert_matches_sql, data_dir, collect_sorted_rows

SMALL_SETTINGS = LanguageModelConfig(table_bits=12, head_words=300)


def test_sample_corpus_matches_sql_and_beats_unigram_baseline(spark):
    input_dir = data_dir("sf0.01")
    scores = queries.language_model_scores(spark, input_dir).toArrow()
    assert_matches_sql(
        scores.drop_columns("score"), queries_sql.UNIGRAM_SCORES, input_dir
    )
    held_out = scores.filter(scores["held_out"]).to_pandas()
    assert (held_out.score - held_out.base_score).sum() > 0.08 * held_out.n_tokens.sum()


def test_edge_case_rows_with_most_tokens_in_rare_class(spark):
    docs_df = documents(spark, edge_case_rows())
    model = train_language_model(docs_df.where("doc_id != 6"), SMALL_SETTINGS)

    tokenized_docs = [
        (row[0], [*words(lower(row[1])), None])
        for row in drop_null_ids(edge_case_rows())
    ]
    counts = Counter(
        token for doc_id, tokens in tokenized_docs if doc_id != 6 for token in tokens
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    expected = sorted(
        (
            doc_id,
            len(tokens),
            sum(token in counts for token in tokens),
            sum(math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens),
        )
        for doc_id, tokens in tokenized_docs
    )
    actual = collect_sorted_rows(score_documents(docs_df, model))
    assert [row[:4] for row in actual] == [pytest.approx(row) for row in expected]
    assert all(-math.inf < row[4] < 0 for row in actual)


def test_learns_skip_gram_dependency_across_tasks(spark):
    rng = random.Random(0)

    def make_text(shift):
        pair_ids = [rng.randrange(20) for _ in range(30)]
        return " ".join(
            f"a{n} w{rng.randrange(200)} b{(n + shift) % 20}" for n in pair_ids
        )

    train_df = documents(spark, [(n, make_text(0)) for n in range(1500)]).repartition(3)
    test_df = documents(spark, [(0, make_text(0)), (1, make_text(1))])
    model = train_language_model(train_df, LanguageModelConfig(table_bits=16))
    (_, matched_score), (_, mismatched_score) = collect_sorted_rows(
        score_documents(test_df, model), "doc_id", "score"
    )
    assert matched_score - mismatched_score > 30 * 1.0


def reference_score(model, counts, text):
    """Compute the log10 probability of a text by walking the class hierarchy for each token."""
    head_ids = {token: index for index, token in enumerate(model.head.to_pylist())}
    rare_total = 1 + sum(
        count for token, count in counts.items() if token not in head_ids
    )
    features, (node_slots, log_frequency) = model.settings.features, model.classes
    tokens = [f"{word} ".encode() for word in words(lower(text))] + [b""]

    def hash_context(feature, position):
        state = (features.index(feature) + 1) * 0x9E3779B97F4A7C15 % 2**64
        for distance in feature:
            token_hash = (
                xxhash.xxh3_64_intdigest(tokens[position - distance])
                if position >= distance
                else 0
            )
            state = (state ^ state >> 32 ^ token_hash) * 0x9E3779B97F4A7C15 % 2**64
        return state >> 32

    log_prob = sum(
        math.log10(counts.get(token, 1) / rare_total)
        for token in tokens
        if token not in head_ids
    )
    for position, token in enumerate(tokens):
        node = head_ids.get(token, len(head_ids))
        while node_slots[node] >= 0:
            parent, slot = divmod(int(node_slots[node]), NUM_CLASSES)
            weight_rows = [
                (hash_context(f, position) + parent) % len(model.weights)
                for f in features
            ]
            exp_logits = np.exp(
                log_frequency[parent]
                + model.weights[weight_rows].sum(axis=0, dtype=float)
            )
            log_prob += math.log10(exp_logits[slot] / exp_logits.sum())
            node = len(head_ids) + 1 + parent
    return log_prob


def test_score_matches_reference_hierarchical_softmax(spark):
    rows = [row for row in drop_null_ids(edge_case_rows()) if row[0] != 11]
    rows += [(20 + n, random_text(n, 300, vocabulary=600)) for n in range(12)]
    docs_df = documents(spark, rows)
    model = train_language_model(docs_df.where("doc_id NOT IN (6, 20)"), SMALL_SETTINGS)
    counts = dict(collect_sorted_rows(model.counts))
    expected = sorted(
        (doc_id, reference_score(model, counts, text)) for doc_id, text, *_ in rows
    )
    actual = collect_sorted_rows(score_documents(docs_df, model), "doc_id", "score")
    assert actual == [pytest.approx(row, rel=1e-5) for row in expected]


def test_rare_words_are_still_used_as_context(spark):
    rng = random.Random(0)

    def make_text(shift):
        return " ".join(
            f"r{n} b{(n + shift) % 10}" for n in rng.choices(range(300), k=30)
        )

    train_df = documents(spark, [(n, make_text(0)) for n in range(600)])
    model = train_language_model(
        train_df, LanguageModelConfig(table_bits=16, head_words=11)
    )
    assert not any(token.startswith(b"r") for token in model.head.to_pylist())
    test_df = documents(spark, [(0, make_text(0)), (1, make_text(1))])
    (_, matched_score), (_, mismatched_score) = collect_sorted_rows(
        score_documents(test_df, model), "doc_id", "score"
    )
    assert matched_score - mismatched_score > 30 * 1.0


def test_distributed_training_retains_most_of_single_task_gain(spark, monkeypatch):
    monkeypatch.setattr("license_atlas.llm.language_model._POOLED_AT_ONCE", 8)
    docs_df = read_table(spark, data_dir("sf0.01"), "documents")

    def compute_gain(task_tokens):
        train_df = docs_df.where(~in_fold(1)).repartition(32)
        model = train_language_model(
            train_df, LanguageModelConfig(task_tokens=task_tokens)
        )
        scores_df = score_documents(docs_df.where(in_fold(1)), model)
        return scores_df.selectExpr("sum(score - base_score) / sum(n_tokens)").first()[
            0
        ]

    assert compute_gain(task_tokens=10_000) > 0.9 * compute_gain(task_tokens=10**7) > 0


@pytest.mark.parametrize("vocabulary", [1, 2, 16, 17, 300])
def test_next_word_probabilities_sum_to_one(vocabulary):
    rng = np.random.default_rng(0)
    weights = rng.normal(size=(2**8, NUM_CLASSES)).astype(np.float32)
    model = Maxent(
        SMALL_SETTINGS.features, *build_classes(rng.zipf(1.5, vocabulary)), weights
    )
    texts = np.array([[0, vocabulary - 1, word] for word in range(vocabulary)])
    tokens = texts.ravel()
    scores = model.log10_probabilities(
        TokenizedTexts(tokens, tokens + 1, 3 * np.arange(vocabulary + 1))
    )
    assert (10 ** scores[2::3]).sum() == pytest.approx(1, abs=1e-5)


def train_one_step(token_ids, counts, table_rows):
    """Run one training step on single-word texts; return the model and per-row update counts."""
    weights = np.zeros((table_rows, NUM_CLASSES), np.float32)
    update_counts = np.zeros(table_rows)
    model = Maxent(SMALL_SETTINGS.features, *build_classes(counts), weights)
    texts = TokenizedTexts(token_ids, token_ids + 1, np.arange(len(token_ids) + 1))
    model.learn(texts, update_counts, SMALL_SETTINGS.learning_rate)
    return model, update_counts


@pytest.mark.parametrize("common", [0, 1, 99])
def test_gradients_for_same_weight_row_accumulate_within_step(common):
    token_ids = np.array([0] * common + [1])
    model, update_counts = train_one_step(token_ids, np.ones(NUM_CLASSES), 2**12)
    assert update_counts[update_counts > 0].tolist() == [len(token_ids)] * len(
        SMALL_SETTINGS.features
    )

    gradient = (
        np.bincount(token_ids, minlength=NUM_CLASSES) - len(token_ids) / NUM_CLASSES
    )
    expected = gradient / (1 / SMALL_SETTINGS.learning_rate + len(token_ids) / 2)
    for row in model.weights[update_counts > 0]:
        assert row == pytest.approx(expected, abs=1e-5)


def test_training_step_is_independent_of_text_order():
    token_ids = np.random.default_rng(0).integers(300, size=500)
    counts = np.arange(1, 301)
    forward_model, _ = train_one_step(token_ids, counts, 2**5)
    reversed_model, _ = train_one_step(token_ids[::-1], counts, 2**5)
    assert forward_model.weights == pytest.approx(reversed_model.weights, abs=1e-5)


def test_empty_input(spark):
    model = train_language_model(documents(spark, []), SMALL_SETTINGS)
    assert score_documents(documents(spark, []), model).isEmpty()
    assert collect_sorted_rows(
        score_documents(documents(spark, [(1, "a b")]), model)
    ) == [(1, 3, 0, 0, 0)]
