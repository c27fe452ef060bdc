"""The toxicity machine on terms made up for these tests."""

import numpy as np

from tidewater.llm.toxicity import BUCKETS, FACTORS, FactorizationMachine, train


def test_scores_equal_the_sum_over_all_pairs():
    rng = np.random.default_rng(3)
    machine = FactorizationMachine(-0.3, rng.normal(0, 0.2, BUCKETS), rng.normal(0, 0.3, (BUCKETS, FACTORS)))
    texts = [rng.choice(BUCKETS, n, replace=False) for n in (0, 1, 2, 7, 0, 30)]
    expected = []
    for terms in texts:
        logit = machine.bias + machine.weights[terms].sum()
        logit += sum(machine.vectors[a] @ machine.vectors[b] for i, a in enumerate(terms) for b in terms[:i])
        expected.append(1 / (1 + np.exp(-logit)))
    first = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    assert np.allclose(machine.scores(np.concatenate(texts), first), expected)


def test_pair_of_neutral_terms_is_learned():
    """Two terms are as frequent in toxic texts as in others; only together they are toxic."""
    rng = np.random.default_rng(5)
    one, other, insult = 7, 8, 9

    def text(*terms):
        return np.unique(np.concatenate([rng.integers(100, 3000, 60), np.array(terms, dtype=np.int64)]))

    kinds = [((), 0, 1200), ((one,), 0, 450), ((other,), 0, 450), ((one, other), 1, 60), ((insult,), 1, 200)]
    rows = [(text(*terms), label) for terms, label, n in kinds for _ in range(n)]
    machine = train([r[0] for r in rows], [r[1] for r in rows])

    def found(*terms):
        texts = [text(*terms) for _ in range(40)]
        first = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
        return (machine.scores(np.concatenate(texts), first) >= 0.3).sum()

    assert found(one, other) >= 35 and found(insult) >= 38
    assert found(one) + found(other) + found() <= 4
