"""Word weights against a dense Newton fit of the same model."""

import numpy as np
import pytest

from ordgrove.operators.word_weights import fit_word_weights


@pytest.mark.parametrize("most_shared", [10, 9])
def test_weights_match_a_dense_fit(spark, most_shared):
    rng = np.random.default_rng(5)
    x = (rng.random((120, 9)) < np.linspace(0.1, 0.7, 9)).astype(float)
    x[:, 8] = x[:, 7]  # two words that always stand together
    level = np.clip(np.rint(2.5 + x[:, 0] - x[:, 5] + rng.standard_normal(120)), 1, 4).astype(int)
    # made for the test: words repeat within a text and one text has none
    x[0] = 0
    texts = [(i, int(r), 4, [f"w{j}" for j in np.flatnonzero(row) for _ in range(1 + j % 2)]) for i, (r, row) in enumerate(zip(level, x))]
    table = spark.createDataFrame(texts, "id int, level int, n_levels int, words array<string>")
    found = {r.word: r for r in fit_word_weights(table, most_shared=most_shared).collect()}

    full, w = np.column_stack([np.ones(120), x]), np.zeros(10)
    w[0] = -level.mean()
    ridge = np.append(0.0, np.ones(9))
    for _ in range(50):
        chi = full @ w
        upper = np.where(level < 4, 1 / (1 + np.exp(-(level + 0.5 + chi))), 1.0)
        lower = np.where(level > 1, 1 / (1 + np.exp(-(level - 0.5 + chi))), 0.0)
        slope = 1 - upper - lower  # of ln(upper - lower)
        bend = upper * (1 - upper) + lower * (1 - lower)
        w += np.linalg.solve(full.T @ (bend[:, None] * full) + np.diag(ridge), full.T @ slope - ridge * w)
    assert [found[f"w{j}"].weight for j in range(9)] == pytest.approx(w[1:], abs=1e-7)
    assert found[""].weight == pytest.approx(w[0], abs=1e-7) and found[""].n == 120
    assert [found[f"w{j}"].n for j in range(9)] == x.sum(axis=0).tolist()
    assert fit_word_weights(table.limit(0)).count() == 0
