"""The hidden Markov recursions against sums over all paths of states."""

import itertools

import numpy as np
import pytest

from cartwheel.llm import hmm


@pytest.mark.parametrize("window", [1, 3, 256])
def test_recursions_equal_sums_over_all_paths(monkeypatch, window):
    monkeypatch.setattr(hmm, "TRAINING_WINDOW", window)
    rng, states = np.random.default_rng(4), 2
    start, move = rng.dirichlet(np.ones(states)), rng.dirichlet(np.ones(states), states)
    emit = np.zeros((hmm.SYMBOLS, states))
    emit[:5] = rng.dirichlet(np.ones(5), states).T
    model = hmm.Hmm(start, move, emit)
    texts = [rng.integers(0, 5, n) for n in (7, 1, 3, 4, 8, 6, 3, 0)]

    first, moves, uses, likelihoods = np.zeros(states), np.zeros((states, states)), np.zeros_like(emit), []
    for text in texts:
        chances = {}
        for path in itertools.product(range(states), repeat=len(text)):
            chance = 1.0
            for t, (state, symbol) in enumerate(zip(path, text)):
                chance *= (move[path[t - 1], state] if t else start[state]) * emit[symbol, state]
            chances[path] = chance
        whole = sum(chances.values())
        likelihoods.append(np.log10(whole))
        for path, chance in chances.items():
            for t, (state, symbol) in enumerate(zip(path, text)):
                uses[symbol, state] += chance / whole
                if t:
                    moves[path[t - 1], state] += chance / whole
                else:
                    first[state] += chance / whole

    assert hmm.log10_likelihood(model, texts) == pytest.approx(likelihoods)
    for got, wanted in zip(hmm.expected_counts(model, texts), (first, moves, uses)):
        np.testing.assert_allclose(got, wanted, atol=1e-9)


def test_no_texts():
    model = hmm.Hmm(np.ones(1), np.ones((1, 1)), np.ones((hmm.SYMBOLS, 1)))
    assert not any(x.any() for x in hmm.expected_counts(model, []))
