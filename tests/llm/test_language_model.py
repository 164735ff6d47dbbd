from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    documents,
    edge_case_documents,
    random_text,
    read_documents,
    utf8,
)
from tests.support import assert_same_rows
from touchledger.llm.arrays import lengths_to_bounds
from touchledger.llm.gru import END_TOKEN_ID, Gru
from touchledger.llm.language_model import Settings, train_language_model
from touchledger.llm.queries import language_model_scores

NETWORK = Gru(np.array([0, 2, 5, 6]), width=3)


def tokens(text: str | None) -> list[bytes | None]:
    return [*utf8(text).lower().split(), None]


def expected_unigram_scores(train_rows, rows) -> list[tuple]:
    counts = Counter(token for _, text in train_rows for token in tokens(text))
    smoothed_total = counts.total() + len(counts) + 1
    return [
        (
            doc_id,
            len(tokens(text)),
            sum(token in counts for token in tokens(text)),
            sum(
                math.log10((counts[token] + 1) / smoothed_total)
                for token in tokens(text)
            ),
        )
        for doc_id, text in rows
    ]


def random_weights() -> np.ndarray:
    return np.random.default_rng(1).normal(
        size=NETWORK.initial_weights(np.ones(6)).size
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = random_weights()
    inputs = rng.integers(0, 6, (7, 4))
    targets = rng.integers(-1, 6, (7, 4))
    hidden_state = rng.normal(size=(3, 4))

    def loss(delta: np.ndarray) -> float:
        return NETWORK.gradient(weights + delta, inputs, targets, hidden_state)[0]

    numerical_grad = [
        (loss(delta) - loss(-delta)) / 2e-6 for delta in np.eye(weights.size) * 1e-6
    ]
    assert NETWORK.gradient(weights, inputs, targets, hidden_state)[1] == pytest.approx(
        numerical_grad, abs=1e-6
    )


def test_next_token_probabilities_sum_to_one():
    hidden_state = np.full((3, 1), 0.3)
    steps = ((np.array([[4]]), np.array([[token]])) for token in range(6))
    losses = [
        NETWORK.gradient(random_weights(), *step, hidden_state)[0] for step in steps
    ]
    assert np.exp(np.negative(losses)).sum() == pytest.approx(1)


def test_hidden_state_resets_only_at_document_boundaries():
    rng = np.random.default_rng(0)
    weights = random_weights()
    sequences = [
        np.append(rng.integers(1, 6, n), END_TOKEN_ID)
        for n in (9000, 0, 3, 8000, 40, 7000, 1)
    ]

    def single_window_log_likelihood(sequence: np.ndarray) -> float:
        inputs = np.append(END_TOKEN_ID, sequence[:-1])[:, None]
        return -NETWORK.gradient(weights, inputs, sequence[:, None], np.zeros((3, 1)))[
            0
        ]

    bounds = lengths_to_bounds(np.array([len(sequence) for sequence in sequences]))
    batch_scores = NETWORK.log_likelihoods(weights, np.concatenate(sequences), bounds)
    assert batch_scores == pytest.approx(
        [single_window_log_likelihood(sequence) for sequence in sequences], rel=1e-10
    )


@pytest.mark.parametrize("broadcast_words", [1, 5000, 1 << 21])
def test_edge_case_counts_are_exact_for_any_broadcast_size(spark, broadcast_words):
    train_rows = edge_case_documents()
    rows = [*train_rows, (50, "never seen w10 W10 before")]
    model = train_language_model(
        documents(spark, train_rows), Settings(), broadcast_words
    )
    scored_rows = model.score(documents(spark, rows)).collect()
    assert_same_rows(
        [row[:4] for row in scored_rows],
        expected_unigram_scores(train_rows, rows),
        rel=1e-9,
    )
    assert all(-math.inf < row.score < 0 for row in scored_rows)


def test_long_words_are_counted_exactly_but_not_broadcast(spark):
    # Text without spaces, such as Chinese or encoded data, is tokenized as one long word.
    rows = [
        (n, random_text(n, 2000).replace(" ", "") + " common" * 3) for n in range(40)
    ]
    model = train_language_model(
        documents(spark, rows), Settings(), broadcast_words=200
    )
    assert model.lexicon.value.words.to_pylist() == [b"common"]
    scored_rows = model.score(documents(spark, rows)).collect()
    assert_same_rows(
        [row[:4] for row in scored_rows], expected_unigram_scores(rows, rows), rel=1e-9
    )


def test_untrained_network_matches_unigram_baseline(spark):
    docs = documents(
        spark, [(n, random_text(n, 200, 900) + " common" * 9) for n in range(20)]
    )
    model = train_language_model(docs, Settings(network_words=50, learning_rate=0), 600)
    for row in model.score(
        documents(spark, [(1, random_text(99, 300, 1000) + " common")])
    ).collect():
        assert row.score == pytest.approx(row.base_score, rel=1e-3)


def test_model_learns_word_order(spark):
    def generate_words(seed: int) -> list[str]:
        pair_ids = random.Random(seed).choices(range(8), k=60)
        return " ".join(
            f"open{pair_id} and then close{pair_id}" for pair_id in pair_ids
        ).split()

    docs = documents(
        spark, [(n, " ".join(generate_words(n))) for n in range(600)]
    ).coalesce(2)
    words = generate_words(-1)
    texts = [" ".join(words), " ".join(random.Random(0).sample(words, len(words)))]
    scored_df = train_language_model(docs).score(documents(spark, enumerate(texts)))
    ordered, shuffled = scored_df.orderBy("doc_id").collect()
    # The model must remember the opening word to beat two independent 1-in-8 guesses per sentence.
    assert ordered.score > 1.5 * 60 * math.log10(1 / 8)
    assert shuffled.score < shuffled.base_score


def test_empty_input(spark):
    model = train_language_model(documents(spark, []))
    assert model.score(documents(spark, [])).collect() == []
    (row,) = model.score(documents(spark, [(1, "some words")])).collect()
    assert row[:4] == (1, 3, 0, 0.0) and row.score < 0


def test_query_beats_unigram_baseline_on_held_out_documents(spark, test_data):
    rows = read_documents(test_data / "sf0.01")
    train_rows = [row for row in rows if zlib.crc32(str(row[0]).encode()) % 7 != 2]
    scored_rows = language_model_scores(spark, str(test_data / "sf0.01")).collect()
    assert_same_rows(
        [
            (row.doc_id, row.n_tokens, row.n_known, row.base_score)
            for row in scored_rows
        ],
        expected_unigram_scores(train_rows, rows),
        rel=1e-9,
    )
    assert {row.train_tokens for row in scored_rows} == {
        sum(len(tokens(text)) for _, text in train_rows)
    }
    held_out_rows = [row for row in scored_rows if row.held_out]
    assert len(held_out_rows) == len(rows) - len(train_rows)
    assert sum(row.score > row.base_score for row in held_out_rows) > 0.9 * len(
        held_out_rows
    )
