import math
import random
from collections import Counter

import numpy as np
import pytest

from stafftally.llm.arrays import lengths_to_offsets
from stafftally.llm.gru import END_TOKEN_ID, GRUConfig, Network
from stafftally.llm.language_model import score_documents, train_language_model
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    make_edge_case_corpus,
)

SMALL_ARCHITECTURE = GRUConfig(hidden=5, classes=3, class_size=4)


def random_network() -> Network:
    return Network(
        SMALL_ARCHITECTURE,
        np.random.default_rng(0).normal(
            0, 0.5, len(Network(SMALL_ARCHITECTURE).vector)
        ),
    )


def reference_unigram_scores(train_texts, texts: dict) -> dict:
    """Return each text's token count, known token count and smoothed unigram log10 probability."""

    def tokenize(text):
        return [*(text or "").encode().lower().split(), None]

    counts = Counter(token for text in train_texts for token in tokenize(text))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    scores = {}
    for doc_id, text in texts.items():
        token_counts = [counts[token] for token in tokenize(text)]
        score = sum(
            math.log10((count + 0.1) / smoothed_total) for count in token_counts
        )
        scores[doc_id] = (
            len(token_counts),
            sum(map(bool, token_counts)),
            pytest.approx(score, 1e-9),
        )
    return scores


def test_gradients_match_finite_differences():
    network = random_network()
    rng = np.random.default_rng(1)
    (inputs, targets), state = rng.integers(0, 13, (2, 6, 7)), rng.normal(size=(5, 7))
    gradient = network.backpropagate(inputs, targets, state)[1].vector
    for i, perturbation in enumerate(np.eye(len(gradient)) * 1e-6):
        perturbed_networks = (
            Network(SMALL_ARCHITECTURE, network.vector + step)
            for step in (perturbation, -perturbation)
        )
        loss_plus, loss_minus = (
            net.backpropagate(inputs, targets, state)[0] for net in perturbed_networks
        )
        assert gradient[i] == pytest.approx((loss_plus - loss_minus) / 2e-6, abs=1e-6)


def test_hidden_state_persists_within_documents_and_resets_between_them():
    network = random_network()
    rng = np.random.default_rng(1)
    sequences = [
        np.append(rng.integers(1, 13, length), END_TOKEN_ID)
        for length in (3, 0, 9000, 40, 3)
    ]
    batch_scores = network.log_likelihoods(
        np.concatenate(sequences), lengths_to_offsets(list(map(len, sequences)))
    )
    for token_ids, score in zip(sequences, batch_scores):
        unbatched_result = network.backpropagate(
            np.roll(token_ids, 1)[:, None], token_ids[:, None], np.zeros((5, 1))
        )
        assert score == pytest.approx(-unbatched_result[0], 1e-9)


def test_factored_softmax_sums_to_one():
    network, state = random_network(), np.ones((5, 1))
    losses = [
        network.backpropagate(np.array([[3]]), np.array([[token_id]]), state)[0]
        for token_id in range(13)
    ]
    assert np.exp(-np.array(losses)).sum() == pytest.approx(1)


def test_model_learns_word_order_and_long_range_dependencies(spark):
    rng = random.Random(0)
    sentences = ["red one two apple", "blue one two sky"]
    train_texts = [" ".join(rng.choices(sentences, k=10)) for _ in range(1500)]
    model = train_language_model(
        make_corpus(spark, train_texts), GRUConfig(classes=2, class_size=4)
    )
    eval_texts = [
        "red one two apple " * 5,
        "red one two sky " * 5,
        "apple two one red " * 5,
    ]
    natural, mismatched, reversed_ = sorted(
        score_documents(make_corpus(spark, eval_texts), model).collect()
    )
    assert natural.base_score == pytest.approx(reversed_.base_score)
    assert (
        natural.score > natural.base_score + 5 and natural.base_score > reversed_.score
    )
    assert natural.score > mismatched.score + 3


@pytest.mark.parametrize("trained", [True, False])
def test_handles_edge_case_rows_with_most_words_looked_up_by_join(spark, trained):
    documents_df = make_edge_case_corpus(spark)
    train_texts = {i: text for i, text in EDGE_CASE_TEXTS.items() if trained and i != 7}
    model = train_language_model(
        documents_df.filter(documents_df.doc_id.isin(*train_texts)),
        SMALL_ARCHITECTURE,
        20,
    )
    scores = collect_by_id(score_documents(documents_df, model))
    assert {i: row[1:4] for i, row in scores.items()} == reference_unigram_scores(
        train_texts.values(), EDGE_CASE_TEXTS
    )
    assert all(-math.inf < row.score < 0 for row in scores.values())
    assert scores[1].score == pytest.approx(scores[3].score)
